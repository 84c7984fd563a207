"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatledger.jobs import compaction, repair
from chatledger.jobs.backfill import run_backfill
from chatledger.jobs.batch import Scope, run_batch
from chatledger.jobs.incremental import IncrementalJob
from chatledger.jobs.intake import RejectedLinesError, normalize
from chatledger.plans.directory import parameters, discover_queries
from chatledger.rules import Rules, Timing
from chatledger.runtime import Scratch
from chatledger.session import STREAM_SETTINGS, build_session, tune_shuffle_partitions
from chatledger.sinks.outputs import Outputs
from chatledger.sources.archive import read_log_files
from chatledger.sources.exports import ExportFiles
from chatledger.sources.topic import read_topic
from chatledger.streaming.admission import start_admission
from chatledger.streaming.conversations import ConversationStream
from chatledger.streaming.heartbeat import Heartbeat
from chatledger.streaming.launch import LaunchConfig
from chatledger.streaming.monitors import MONITORS
from chatledger.streaming.refire import RefiringStream
from chatledger.streaming.totals import start_totals

log = logging.getLogger("chatledger")

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

STREAMING_VIEWS = {monitor.name: monitor.start for monitor in MONITORS} | {
    "admission": start_admission,
    "session_totals": start_totals,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"chatledger {args.command}", STREAM_SETTINGS
    )
    try:
        args.run(spark, args)
    except (RejectedLinesError, compaction.NothingToCompactError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> Parser:
    """Build the argument parser, using each handler's docstring as its subcommand help text."""
    parser = Parser(
        prog="chatledger", description="Chatbot logs to conversation records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[Parser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser.add_argument

    archive_options = (_add_archive_options, _add_output_options, _add_rule_options)
    add = add_command(
        "batch", _batch, *archive_options, _add_strict_option, _add_scope_options
    )
    add(
        "--run-name",
        help="a retry under the same name replaces the rows of the failed attempt",
    )

    add_command("normalize", _normalize, *archive_options, _add_strict_option)

    add = add_command(
        "backfill", _backfill, *archive_options, _add_strict_option, _add_scope_options
    )
    add(
        "--replace",
        action="store_true",
        help="also replace the conversations already stored",
    )

    add = add_command("incremental", _incremental, *archive_options)
    add(
        "--state",
        required=True,
        help="folder for the files taken and the rows parsed so far",
    )

    add = add_command(
        "stream", _stream, _add_topic_options, _add_output_options, _add_rule_options
    )
    add(
        "--refire", action="store_true", help="publish at once, and again for late rows"
    )
    add(
        "--idle-flush",
        action="store_true",
        help="close conversations by the wall clock too",
    )

    add = add_command("monitor", _monitor, _add_topic_options, _add_rule_options)
    add("view", choices=STREAMING_VIEWS)
    add("--warehouse", required=True, help="folder of the tables")

    add = add_command("compact", _compact)
    add("--exports", required=True, help="folder of the CSV exports")
    add("--pattern", required=True, help="literal text to look for in the file paths")
    add("--by-key", action="store_true", help="look for it in the record keys instead")

    add = add_command("dedupe", _dedupe)
    add("--warehouse", required=True, help="folder of the tables")
    add(
        "--into",
        help="folder for the cleaned tables; by default they are cleaned in place",
    )

    add = add_command("merge", _merge)
    add("--warehouse", required=True, help="folder of the tables")
    add("--into", required=True, help="folder for the merged tables")
    add(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="take days that end by then",
    )

    add = add_command("restore", _restore)
    add("--exports", required=True, help="folder of the CSV exports")
    add("--warehouse", required=True, help="folder of the tables")

    add = add_command("query", _query, _add_query_name_argument)
    add("--data", required=True, help="a warehouse, or a folder of captured tables")
    add(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    add(
        "--out",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    return parser


def _batch(spark: SparkSession, args: Arguments) -> None:
    """Turn archived log files into summaries and transcripts."""
    with Scratch(spark) as scratch:
        lines = _lines(spark, args)
        outputs = _build_outputs(spark, args)
        run_batch(
            scratch,
            lines,
            outputs,
            _build_rules(args),
            _build_scope(args),
            args.strict,
            args.run_name,
        )


def _normalize(spark: SparkSession, args: Arguments) -> None:
    """Flatten archived log files into one typed table."""
    with Scratch(spark) as scratch:
        lines = _lines(spark, args)
        normalize(
            scratch, lines, _build_outputs(spark, args), _build_rules(args), args.strict
        )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Insert the archived conversations that the outputs lack, keyed as the stream keys them."""
    with Scratch(spark) as scratch:
        lines = _lines(spark, args)
        outputs = _build_outputs(spark, args)
        run_backfill(
            scratch,
            lines,
            outputs,
            _build_rules(args),
            _build_scope(args),
            args.strict,
            args.replace,
        )


def _incremental(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the conversations that new log files touch."""
    IncrementalJob(
        args.logs, args.state, _build_outputs(spark, args), _build_rules(args)
    ).run()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Publish each conversation on the topic when it has gone idle."""
    stream_cls = RefiringStream if args.refire else ConversationStream
    job = stream_cls(
        _build_outputs(spark, args), _build_rules(args), _build_timing(args)
    )
    heartbeat = Heartbeat(job, f"{args.checkpoint}/ticks") if args.idle_flush else None
    query = (heartbeat or job).start(
        _read_messages(spark, args), _build_launch_config(args)
    )
    # A one-off run cannot distinguish an idle topic from the end of its bounded input.
    if heartbeat and not args.once:
        heartbeat.accompany(query, args.every)
    query.awaitTermination()


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Keep one live view of the topic in a table."""
    start_view = STREAMING_VIEWS[args.view]
    outputs = Outputs(spark, args.warehouse)
    query = start_view(
        _read_messages(spark, args),
        _build_launch_config(args),
        outputs,
        _build_rules(args),
        _build_timing(args),
    )
    query.awaitTermination()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the CSV exports that match a pattern into one batch per family."""
    with Scratch(spark) as scratch:
        files = ExportFiles.in_folder(scratch, args.exports)
        if args.by_key:
            compaction.compact_by_key(scratch, files, args.pattern, args.exports)
        else:
            compaction.compact(files, args.pattern, args.exports)


def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Remove what reruns have repeated in both tables."""
    source = Outputs(spark, args.warehouse)
    target = Outputs(spark, args.into or args.warehouse)
    source.summary_table.recover()
    source.transcript_table.recover()
    with Scratch(spark) as scratch:
        repair.deduplicate_summary_table(scratch, source.summary_table.read(), target)
        repair.deduplicate_transcript_table(
            scratch, source.transcript_table.read(), target
        )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Copy the finished days of both tables to another warehouse, as one load for each day."""
    source = Outputs(spark, args.warehouse)
    target = Outputs(spark, args.into)
    repair.compact_completed_days(
        source.summary_table, target.summary_table, args.cutoff
    )
    repair.compact_completed_days(
        source.transcript_table, target.transcript_table, args.cutoff
    )


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Load the conversations that exist only as CSV exports into the tables."""
    with Scratch(spark) as scratch:
        repair.restore(
            scratch, ExportFiles.in_folder(scratch, args.exports), args.warehouse
        )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    query = discover_queries()[args.name]
    result = query(
        spark, args.data, **parameters(query, _parse_key_value_pairs(args.set))
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _add_query_name_argument(parser: Parser) -> None:
    queries = discover_queries()
    help_lines = (
        f"  {name:33}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    parser.epilog = "\n".join(["queries:", *help_lines])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )


def _add_archive_options(parser: Parser) -> None:
    parser.add_argument(
        "--logs", required=True, help="root of <year>/<month>/<day>/<name>.json"
    )


def _add_strict_option(parser: Parser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail if any line is refused"
    )


def _add_output_options(parser: Parser) -> None:
    add = parser.add_argument_group("outputs").add_argument
    add("--warehouse", help="folder of the tables")
    add("--exports", help="folder of the CSV exports")
    add("--catalog", help="database whose two tables also get the records")
    add("--rejects", help="folder of the quarantine tables; by default the warehouse")
    add(
        "--numbered-lines",
        action="store_true",
        help="also store the lines with their position",
    )


def _add_rule_options(parser: Parser) -> None:
    add = parser.add_argument_group("corrections").add_argument
    for rule in fields(Rules):
        add(
            f"--{rule.name.replace('_', '-')}",
            action="store_true",
            help=rule.metadata["help"],
        )


def _add_scope_options(parser: Parser) -> None:
    add = parser.add_argument_group("scope (ISO times, UTC unless stated)").add_argument
    add(
        "--start",
        type=datetime.fromisoformat,
        help="skip conversations that start earlier",
    )
    add(
        "--end",
        type=datetime.fromisoformat,
        help="skip conversations that start then or later",
    )
    add(
        "--cutoff",
        type=datetime.fromisoformat,
        help="hold back those that may be open then",
    )
    add(
        "--gap",
        type=int,
        default=Timing.gap_seconds,
        help="idle seconds that end a conversation",
    )


def _add_topic_options(parser: Parser) -> None:
    add = parser.add_argument_group("topic").add_argument
    add("--source", required=True, help="folder of message files, or Kafka topic")
    add("--format", default="parquet", help="a file format, or kafka")
    add(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the source",
    )
    add(
        "--checkpoint", required=True, help="folder for progress and open conversations"
    )
    add("--every", type=float, default=60, help="seconds between micro-batches")
    add("--once", action="store_true", help="read what has been published, then stop")
    add(
        "--gap",
        type=int,
        default=Timing.gap_seconds,
        help="idle seconds that end a conversation",
    )
    add("--lateness", type=int, default=Timing.lateness_seconds, help="seconds allowed")
    add(
        "--disorder",
        type=int,
        default=Timing.disorder_seconds,
        help="seconds tolerated",
    )


def _lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return tune_shuffle_partitions(read_log_files(spark, args.logs))


def _build_outputs(spark: SparkSession, args: Arguments) -> Outputs:
    if not (args.warehouse or args.exports or args.catalog):
        raise SystemExit("give at least one of --warehouse, --exports and --catalog")
    locations = (args.warehouse, args.exports, args.rejects, args.catalog)
    return Outputs(spark, *locations, numbered_lines=args.numbered_lines)


def _build_rules(args: Arguments) -> Rules:
    return Rules(**{rule.name: getattr(args, rule.name) for rule in fields(Rules)})


def _build_scope(args: Arguments) -> Scope:
    return Scope(args.start, args.end, args.cutoff, args.gap)


def _build_timing(args: Arguments) -> Timing:
    return Timing(args.gap, args.lateness, args.disorder)


def _build_launch_config(args: Arguments) -> LaunchConfig:
    return LaunchConfig(args.checkpoint, None if args.once else args.every)


def _read_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_topic(
        spark, args.source, args.format, _parse_key_value_pairs(args.option)
    )


def _parse_key_value_pairs(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)
