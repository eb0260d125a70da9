"""Table access by name. Jobs accept any mapping of name to DataFrame, whether backed by Parquet, a catalog or JDBC."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from linkwright.schemas import SCHEMAS
from linkwright.storage.location import Location

Tables = Mapping[str, DataFrame]

# Each row in these tables is a whole document, which costs far more to parse than to shuffle.
_DOCUMENT_TABLES = ("landed_files", "result_pages", "crm_answers")
_MIN_BYTES_TO_REPARTITION = 4 << 20


class ParquetTables(Mapping[str, DataFrame]):
    """A folder with one `<name>.parquet` file or directory per table.

    Tables are read with their schema from `SCHEMAS`, or with the schema of their files if none is declared.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._root = Location(spark, folder)
        self.folder = self._root.uri
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.on_all_cores(name) if name in _DOCUMENT_TABLES else self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def on_all_cores(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it across all cores if needed.

        Spark cannot split a row group, and single-node tools tend to write one file with very few row groups.
        Only such tables are repartitioned.
        """
        df = self._open(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_row_groups = self._root.row_groups(
            f"{name}.parquet", _MIN_BYTES_TO_REPARTITION
        )
        if num_row_groups is None or num_row_groups * 2 > parallelism:
            return df
        return df.repartition(parallelism, "_metadata.row_index").select(*df.columns)

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]
