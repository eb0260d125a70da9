"""Helpers for building inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linkwright.schemas import SCHEMAS
from linkwright.storage.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session configuration for the duration of the block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month, tzinfo=UTC)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = (tuple(map(_to_hashable, row.values())) for row in rows.to_pylist())
    return Counter(rows)


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value.values()) if isinstance(value, dict) else value


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table in `SCHEMAS` to the folder as Parquet; tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(","))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def run_duckdb_query(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def seed_warehouse(warehouse: Warehouse, **tables: DataFrame) -> None:
    tx = warehouse.begin()
    for name, df in tables.items():
        tx.replace(name, df)
    tx.commit("set up")


def collect_tables(warehouse: Warehouse, *names: str) -> dict[str, Counter]:
    snapshot = warehouse.snapshot()
    return {name: to_multiset(snapshot[name]) for name in names or snapshot}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = to_multiset(df.selectExpr("spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def list_staging_folders(spark: SparkSession) -> set[Path]:
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("linkwright/staging-*")
    )
