"""Spark session helpers for concurrent jobs, reads with config overrides and per-partition Python functions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import linkwright

Result = TypeVar("Result")

_ROWS_PER_BATCH = 256

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(linkwright)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave executors idle.

    The jobs inherit the caller's job group. A failure is raised only after all jobs have finished.
    """
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def read_with_conf(
    spark: SparkSession,
    conf_overrides: Mapping[str, object],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Call `read_fn` with config overrides and return its DataFrame bound to `spark`, whose config is unchanged."""
    isolated_session = spark.newSession()
    view_name = f"linkwright_{uuid4().hex}"
    inherited_conf = isolated_session.conf.getAll
    for name, value in {**spark.conf.getAll, **conf_overrides}.items():
        if inherited_conf.get(name) != value:
            isolated_session.conf.set(name, value)
    read_fn(isolated_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def map_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `partition_fn` to each partition's rows as dicts. Use for file and HTTP I/O that Spark does not support.

    A task may run more than once, so `partition_fn` must be idempotent.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = partition_fn(row for batch in batches for row in batch.to_pylist())
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)
