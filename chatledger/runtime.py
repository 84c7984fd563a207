"""Shared scratch storage, file system helpers and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from threading import Thread
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OBSERVATION_SECONDS = 60
_MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, used for intermediate data.

    Only local mode falls back to a temporary directory, as cluster nodes do not share local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chatledger-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique subdirectory of the shared directory, for materializing reused DataFrames.

    Materialized data survives executor loss. When used as a context manager, the directory is
    deleted on exit; otherwise it is retained so results can be read after the job returns.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None) -> None:
        self.spark = spark
        self._folder = (
            f"{parent_dir or get_shared_dir(spark)}/chatledger-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of `name` in the scratch directory."""
        return f"{self._folder}/{name}"

    def new_path(self) -> str:
        """Return a unique, unused path in the scratch directory."""
        return self.path(uuid.uuid4().hex)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and read them back, truncating their lineage."""
        path = self.new_path()
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` like `keep`, collecting small `aggregates` in the same pass."""
        observation = Observation()
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        materialized_df = self.keep(rows.observe(observation, *agg_exprs))
        return (
            materialized_df,
            _get_observed_metrics(observation)
            or materialized_df.agg(*agg_exprs).head().asDict(),
        )

    def remove(self) -> None:
        """Recursively delete the scratch directory, which this instance owns exclusively."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any Hadoop file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in `directory` whose names match a glob; empty if the directory is missing.

    Globbing the full path would fail if any other entry had a colon in its name.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [status.getPath().toString() for status in statuses]


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return its path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing and renaming a temporary file."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to `new_path`, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI, matching how Spark reports file paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path).toString()
    return _resolve_hadoop_path(spark, qualified_path)[1].toUri().toString()


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_observed_metrics(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict on timeout.

    Metrics arrive through a listener event, which an overloaded cluster may drop.
    """
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_SECONDS)
    return metrics


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
