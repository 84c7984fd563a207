"""Built-in queries: functions of `(spark, data_dir)` over a directory of table snapshots.

The directory contains `log_lines` (the archive), `log_messages` (the topic), `parsed_logs`,
`analytic_records` and `conversation_records` (the warehouse) and `export_files`, each as
`<name>.parquet`. Queries that run a whole job create new outputs under `spark.checkpoint.dir` and
return what the job wrote there, so the input is never modified. They therefore serve as a dry run
of the job on a copy of production data. `sql/` contains the equivalent queries in DuckDB SQL.
"""
