"""Read and write bucketed Parquet folders, which Spark can join on the bucket columns without a shuffle.

Spark supports bucketing only through its catalog, so a folder is temporarily registered as an external table
while it is written or opened. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkwright.functions.expressions import literal, quoted
from linkwright.storage.staging import make_table_writer


def write_buckets(
    df: DataFrame, folder: str, bucket_columns: Sequence[str], num_buckets: int
) -> None:
    """Write bucketed Parquet. Partition `df` to match the buckets first, or each task writes to every bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            make_table_writer(df)
            .bucketBy(num_buckets, *bucket_columns)
            .sortBy(*bucket_columns)
        )
        writer.saveAsTable(table_name, format="parquet", path=folder)


def read_buckets(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    bucket_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read identically bucketed sibling folders in a single scan.

    A union of separate scans does not work: Spark 4.1 plans it as bucketed, but executes it as a concatenation.
    """
    parent_dir = dirname(folders[0])
    folder_names = ",".join(map(basename, folders))
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
                CLUSTERED BY ({quoted(*bucket_columns)}) SORTED BY ({quoted(*bucket_columns)}) INTO {num_buckets} BUCKETS
                LOCATION {literal(parent_dir + "/{" + folder_names + "}")}""")
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"linkwright_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
