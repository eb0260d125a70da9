"""DataFrame helpers shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkwright.functions.expressions import literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggs: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates. With no keys, always return exactly one row."""
    return rows.groupBy(*keys).agg(
        *[F.expr(f"{agg_expr} AS {name}") for name, agg_expr in aggs.items()]
    )


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], /, **aggs: str
) -> DataFrame:
    """Return the lexicographically greatest values of `order_cols` for each key, with nulls ranked lowest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    `aggs` are additional aggregates over all rows of the key.
    """
    max_df = aggregate(rows, keys, _best=f"max(struct({quoted(*order_cols)}))", **aggs)
    return max_df.selectExpr(*map(quoted, keys), "_best.*", *aggs)


def collect_timestamp_literal(rows: DataFrame, agg_expr: str) -> str:
    """Eagerly evaluate a timestamp aggregate such as `max(as_at)` to a SQL literal, which enables file skipping."""
    micros = rows.selectExpr(f"unix_micros({agg_expr})").collect()[0][0]
    return f"timestamp_micros(bigint({literal(micros)}))"


def explode_structs(
    rows: DataFrame, array_expr: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into one row per element, with its fields alongside `passthrough_cols`."""
    # For a bare column, Spark infers an empty-array filter, which would evaluate a parsed array twice.
    return rows.selectExpr(
        *passthrough_cols, f"inline(coalesce({array_expr}, array()))"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and launches no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
