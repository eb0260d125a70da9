"""A table stored as a list of immutable Parquet folders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkwright.functions.expressions import mapped, quoted
from linkwright.operators.frames import aggregate, create_literal_df, union_all
from linkwright.storage.buckets import read_buckets, write_buckets
from linkwright.storage.staging import make_table_writer


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table: base data in `folders`, with `patches` applied in order as upserts on `key`.

    If `buckets` is set, all folders are bucketed identically by `key`, so a join on the key does not shuffle them.
    `runs` maps each run to the folder that a rerun replaces. `untouched` means that the last update wrote no
    rows, so the change metadata columns in the table's files are stale.
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] | None = None
    buckets: int | None = None
    runs: dict[str, str] = field(default_factory=dict)
    untouched: bool = False

    def rows(
        self,
        spark: SparkSession,
        with_metadata: bool = False,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows. `keep` is a filter on the key, applied before the patches are merged."""
        if with_metadata and self.untouched:
            return union_all(
                [self.scan(spark, [], with_metadata), self.rows(spark, keep=keep)]
            )
        df = keep(self.scan(spark, self.folders, with_metadata and not self.patches))
        older_patches = self.patches[:-1]
        latest_patch = self.patches[-1:]
        if older_patches:
            df = self._overlay(df, self.patched_rows(spark, older_patches, keep))
        return (
            self._overlay(df, keep(self.scan(spark, latest_patch, with_metadata)))
            if latest_patch
            else df
        )

    def patched_rows(
        self,
        spark: SparkSession,
        patches: Sequence[str],
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key across the given patches."""
        df = self.scan(spark, patches)
        if len(patches) == 1:
            return keep(df)
        folder_expr = "split_part(_metadata.file_path, '/', -2)"
        patch_index = mapped(
            folder_expr,
            {basename(patch): index for index, patch in enumerate(patches)},
            "int",
        )
        latest_row = f"max_by(struct({quoted(*df.columns)}), _turn)"
        return aggregate(
            keep(df.selectExpr("*", f"{patch_index} AS _turn")),
            self.key,
            _row=latest_row,
        ).select("_row.*")

    def scan(
        self, spark: SparkSession, folders: Sequence[str], with_metadata: bool = False
    ) -> DataFrame:
        fields = [
            column
            for column in self.schema["fields"]
            if with_metadata or not column["name"].startswith("_")
        ]
        read_schema = StructType.fromJson({"fields": fields})
        if not folders:
            return create_literal_df(spark, [], read_schema.simpleString())
        if self.buckets:
            return read_buckets(spark, folders, read_schema, self.key, self.buckets)
        return spark.read.schema(read_schema).parquet(*folders)

    def write(self, df: DataFrame, folder: str) -> None:
        if self.buckets:
            write_buckets(df, folder, self.key, self.buckets)
        else:
            make_table_writer(df).parquet(folder)

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition to match the table's buckets, if any. Spark skips the shuffle if `df` already matches."""
        return df.repartition(self.buckets, *self.key) if self.buckets else df

    def _overlay(self, base_df: DataFrame, patch_df: DataFrame) -> DataFrame:
        return union_all([patch_df, base_df.join(patch_df, self.key, "left_anti")])
