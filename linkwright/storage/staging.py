"""Staging folders on the cluster's shared storage.

Intermediate results are materialized as Parquet. This truncates lineage, gives Spark accurate size statistics
and tolerates executor loss.
"""

import tempfile
from collections.abc import Callable
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from linkwright.schemas import HIGH_CARDINALITY_COLUMNS
from linkwright.storage.location import Location


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, below the folder named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _get_local_temp_dir().name
    return Location(spark, f"{checkpoint_dir}/linkwright/{prefix}-{uuid4().hex}").uri


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback staging root for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="linkwright-", ignore_cleanup_errors=True)


def observe_counts(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return the observed DataFrame and a getter for its row count (`rows`) and `metrics`, ready after an action."""
    observation = Observation()
    metrics = {"rows": "count(*)", **metrics}
    observed_df = rows.observe(
        observation, *[F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()]
    )
    return observed_df, lambda: {
        name: value or 0 for name, value in observation.get.items()
    }


def write_with_counts(
    rows: DataFrame, write: Callable[[DataFrame], object], /, **metrics: str
) -> dict[str, int]:
    """Write the rows and return the metrics from `observe_counts` in a single pass."""
    observed_df, get_counts = observe_counts(rows, **metrics)
    write(observed_df)
    return get_counts()


def make_staging_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for short-lived Parquet. Dictionary encoding is off, as it would take a third of the time."""
    return rows.write.option("parquet.enable.dictionary", False)


def make_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for long-lived Parquet, with dictionary encoding off for high-cardinality columns."""
    return rows.write.options(
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in HIGH_CARDINALITY_COLUMNS
        }
    )


class Staging:
    """A unique folder for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = new_staging_path(spark, "staging")

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info: object) -> None:
        staging_dir = Location(self.spark, self._folder)
        staging_dir.files.delete(staging_dir.path(), True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet and return a DataFrame that reads them back."""
        path = self.new_path()
        make_staging_writer(rows).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def keep_counting(
        self, rows: DataFrame, /, **metrics: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Materialize the rows like `keep`, and also return the metrics from `observe_counts`."""
        path = self.new_path()
        counts = write_with_counts(
            rows, lambda df: make_staging_writer(df).parquet(path), **metrics
        )
        return self.spark.read.schema(rows.schema).parquet(path), counts

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"


def materialize_with_staging(
    spark: SparkSession, compute: Callable[[Staging], DataFrame]
) -> DataFrame:
    """Run `compute` with a temporary staging folder, materialize its result and delete the intermediate data."""
    with Staging(spark) as temp_staging:
        return Staging(spark).keep(compute(temp_staging))
