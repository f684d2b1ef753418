"""Spark session utilities: configuration, scratch storage and DataFrame helpers."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.errors import OptionError

Item = TypeVar("Item")
Result = TypeVar("Result")

_ANALYZER_PASSES_PER_LEVEL = 20
_MAX_CONCURRENT_JOBS = 8

_conf_lock = threading.RLock()


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config for one short statement, then restore its previous value."""
    with _conf_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def allow_nesting(spark: SparkSession, depth: int) -> None:
    """Raise the analyzer's iteration limit as needed to resolve expressions for a deeply nested schema."""
    conf_key = "spark.sql.analyzer.maxIterations"
    required_iterations = _ANALYZER_PASSES_PER_LEVEL * depth
    if int(spark.conf.get(conf_key)) < required_iterations:
        spark.conf.set(conf_key, str(required_iterations))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def new_scratch_path(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which every executor can reach.

    A cluster must have that setting. Only a session that runs in a single process may do without it.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.partition("[")[0] != "local":
        raise OptionError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return (
        f"{(checkpoint_dir or _local_scratch_dir()).rstrip('/')}/millrace-{uuid4().hex}"
    )


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="millrace-")


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage to truncate its lineage. The result survives executor loss."""
    spark = frame.sparkSession
    scratch_path = new_scratch_path(spark)
    frame.write.parquet(scratch_path)
    return spark.read.schema(frame.schema).parquet(scratch_path)


def materialize_and_count(frame: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition``, for use in loop termination checks."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, expr(f"count_if({condition}) AS rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    # Without this, a cached aggregate keeps every shuffle partition, and each one becomes a small file.
    with temporary_conf(
        frame.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def write_and_count(frame: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Call ``write`` on a DataFrame and return the input row count without a second pass."""
    observation = Observation()
    write(frame.observe(observation, expr("count(1) AS rows")))
    return observation.get["rows"]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as job counters, without using Python workers."""
    spark_schema = StructType.fromDDL(ddl)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
