"""Cluster utilities: checkpointing, scratch storage, size limits and shipping code to executors."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lanegauge.sources.paths import resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.lanegauge.maxGroupRows"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

_DEFAULT_MAX_GROUP_ROWS = 200_000
_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, from ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lanegauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's outputs."""
    return f"{get_checkpoint_dir(spark)}/lanegauge/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which has two advantages.

    Later scans of a large result benefit from column pruning. Spark also knows the table's actual
    size, whereas a checkpoint inherits the plan's estimate. After a step that multiplies rows, that
    estimate is low enough to trigger unsafe broadcasts; in iterative self-joins, it is squared on
    every iteration.
    """
    return _write_and_read_back(frame, new_scratch_dir(frame.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_table` whose tables are deleted on exit.

    Results needed after the block must be written elsewhere or passed to :func:`materialize`.
    """
    scratch_dir = new_scratch_dir(spark, "table")
    try:
        yield lambda frame: _write_and_read_back(
            frame, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Intended for jobs that materialize every step and so never reuse an earlier shuffle.
    """
    return changed_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for actions that run within the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Ensure at least one partition per core for a scan whose rows are expensive to decode.

    A scan that already has enough partitions is returned as is, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get(BROADCAST_THRESHOLD_KEY).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _BYTE_UNITS[unit]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
