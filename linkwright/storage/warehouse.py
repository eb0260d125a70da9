"""Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so a job writes new folders and then publishes a small JSON commit record
listing the folders in each table. Readers see all of a commit or none of it, watermarks and stream offsets
are committed with the data they describe, and rolling back a load only takes another commit record. Committed
files are never modified or deleted.

A small update to a large table writes only the affected rows, as a patch. Once patches accumulate, the next
update rewrites the whole table. Both strategies produce the same rows, change metadata and counts.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwright.functions.expressions import quoted
from linkwright.marks import Marks, format_instant
from linkwright.operators.joins import estimate_size_bytes, fits_broadcast
from linkwright.operators.merge import (
    ACTION,
    KEPT,
    MERGE_TOTALS,
    MergeCounts,
    MergeRule,
    merge,
)
from linkwright.storage.location import Location
from linkwright.storage.staging import write_with_counts
from linkwright.storage.stored_table import StoredTable

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

MAX_PATCH_SHARE = 0.2
MAX_FOLDERS = 16
BUCKET_BYTES = 128 << 20
# A table that would fill fewer buckets is cheap to shuffle and is left unbucketed.
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 16

_COMMIT_FILE = "commit.json"


class CommitConflict(RuntimeError):
    """Another job committed after this transaction began. None of this job's changes are visible; retry it."""


class Snapshot(Mapping[str, DataFrame]):
    """All tables and the job `state` as of one commit."""

    def __init__(self, spark: SparkSession, record: Mapping) -> None:
        self.spark = spark
        self.version: int = record["version"]
        self.job: str | None = record.get("job")
        self.report = record.get("report")
        self.state: dict = dict(record["state"])
        self.tables = {
            name: StoredTable(**table) for name, table in record["tables"].items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    @property
    def marks(self) -> Marks:
        return Marks(self.state.get("marks", {}))

    @property
    def folders(self) -> set[str]:
        return {
            folder
            for table in self.tables.values()
            for folder in (*table.folders, *table.patches)
        }

    def stored(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise KeyError(
                f"the warehouse has no table {name}, only {sorted(self.tables)}"
            )
        return self.tables[name]

    def read(self, name: str, notes: bool = False) -> DataFrame:
        """Read a table.

        Columns prefixed with `_`, such as the merge action, hold metadata about the table's last change.
        They are included only if `notes` is set, and are null for rows that the change did not affect.
        """
        return self.stored(name).rows(self.spark, notes)

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`. Other rows are not shuffled if `keys` is small or the table is bucketed."""
        distinct_keys_df = keys.distinct()
        return self.stored(name).rows(
            self.spark,
            keep=lambda df: df.join(distinct_keys_df, keys.columns, "left_semi").select(
                *df.columns
            ),
        )


class Transaction(Snapshot):
    """Changes on top of a snapshot, written immediately but visible only to this transaction until `commit`.

    Different tables may be modified from different threads.
    """

    def __init__(self, spark: SparkSession, root: Location, record: Mapping) -> None:
        super().__init__(spark, record)
        self._root = root

    def set_marks(self, watermarks: Marks) -> None:
        self.state["marks"] = dict(watermarks.times)

    def create(
        self, name: str, schema: StructType, folders: Sequence[str] = ()
    ) -> None:
        """Create a table if it does not exist: empty, or as a shallow clone of Parquet data that is never modified."""
        self.tables.setdefault(name, StoredTable(schema.jsonValue(), list(folders)))

    def replace(self, name: str, rows: DataFrame, /, **metrics: str) -> dict[str, int]:
        """Overwrite a table, preserving its bucketing. Return the row count (`rows`) and the `metrics`."""
        existing = self.tables.get(name)
        has_key = existing and set(existing.key or ()) <= set(rows.columns)
        return self._replace(
            name, existing if has_key else StoredTable({}), rows, metrics
        )

    def append(self, name: str, rows: DataFrame, key: list[str] | None = None) -> int:
        """Append rows and return their count. If the table is also updated by key, their keys must be new.

        If a lookup `key` is given, the table is rebucketed by it each time it doubles in size.
        """
        row_count = self._add(name, rows)["rows"]
        table = self.tables[name]
        if key and ((layout := _layout_for(self[name], key)).buckets or 0) > (
            table.buckets or 0
        ):
            self._replace(name, layout, self[name], {})
        elif (
            len(
                compactable := [
                    path for path in table.folders if path not in table.runs.values()
                ]
            )
            > MAX_FOLDERS
        ):
            smallest = sorted(
                compactable,
                key=lambda path: estimate_size_bytes(table.scan(self.spark, [path])),
            )[: MAX_FOLDERS // 2]
            compacted_folder, _ = self._write(
                name, table, table.scan(self.spark, smallest), {}
            )
            remaining_folders = [path for path in table.folders if path not in smallest]
            self.tables[name] = replace(
                table, folders=[*remaining_folders, compacted_folder]
            )
        return row_count

    def append_once(self, name: str, rows: DataFrame, run: str | None = None) -> int:
        """Append idempotently, replacing earlier rows from the same `run`, which defaults to a hash of the rows."""
        counts = self._add(
            name,
            rows,
            digest=f"sum(CAST(xxhash64({quoted(*rows.columns)}) AS decimal(28)))",
        )
        table, run = self.tables[name], run or str(counts["digest"])
        runs = {
            run_id: folder for run_id, folder in table.runs.items() if run_id != run
        }
        folders = [folder for folder in table.folders if folder != table.runs.get(run)]
        self.tables[name] = replace(
            table,
            folders=folders,
            runs=runs | {run: folders[-1]} if counts["rows"] else runs,
        )
        return counts["rows"]

    def update(
        self, name: str, keys: DataFrame, transform: Transform, /, **metrics: str
    ) -> dict[str, int]:
        """Apply `transform` to a table. It may update or insert rows with the given `keys`, but must not delete any.

        If `keys` is small, only the matching rows are transformed and written. `transform` must therefore pass
        other rows through unchanged, with null change metadata, and they must not contribute to `metrics`.
        """
        table = self.stored(name)
        if self._patch_pays(table, keys):
            if len(table.patches) >= MAX_FOLDERS:
                compacted_folder, _ = self._write(
                    name, table, table.patched_rows(self.spark, table.patches), {}
                )
                table = self.tables[name] = replace(table, patches=[compacted_folder])
            patch_df = transform(self.matching(name, keys))
            patch_folder, counts = self._write(name, table, patch_df, metrics)
            table = replace(
                table,
                schema=patch_df.schema.jsonValue(),
                key=keys.columns,
                untouched=not counts["rows"],
            )
            self.tables[name] = (
                table
                if table.untouched
                else replace(table, patches=[*table.patches, patch_folder])
            )
        else:
            current_df = self[name]
            layout = _layout_for(current_df, keys.columns)
            counts = self._replace(
                name, layout, transform(layout.in_buckets(current_df)), metrics
            )
        return {metric: counts[metric] for metric in metrics}

    def merge(self, name: str, source: DataFrame, rule: MergeRule) -> MergeCounts:
        """Merge `source` into a table by key; see `MergeRule`."""

        def apply_merge(rows: DataFrame) -> DataFrame:
            return merge(rows, source, rule).withColumn(
                ACTION, F.nullif(ACTION, F.lit(KEPT))
            )

        if rule.reset or not rule.unique_target:
            counts = self.replace(name, apply_merge(self[name]), **MERGE_TOTALS)
        else:
            counts = self.update(
                name, source.select(*rule.match), apply_merge, **MERGE_TOTALS
            )
        return MergeCounts(**{metric: counts[metric] for metric in MERGE_TOTALS})

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> MergeCounts:
        """Upsert rows, which must be unique by `key`, creating the table if needed."""
        if name not in self or not (
            self.tables[name].folders or self.tables[name].patches
        ):
            return MergeCounts(
                updated=0, changed=0, inserted=self.replace(name, rows)["rows"]
            )
        value_columns = [column for column in rows.columns if column not in key]
        return self.merge(
            name, rows, MergeRule(key, value_columns, insert=True, unique_source=True)
        )

    def commit(self, job: str, report: object = None) -> int:
        """Atomically commit all changes with the job's report, and return the new version."""
        version = self.version + 1
        metadata = {
            "version": version,
            "job": job,
            "committed_at": format_instant(datetime.now(UTC)),
            "report": report,
        }
        record = {**metadata, "state": self.state, "tables": self.tables}
        if not self._root.publish_json(_commit_folder(version), _COMMIT_FILE, record):
            raise CommitConflict(f"another job has committed version {version}")
        logger.info("%s committed version %d: %s", job, version, report)
        self.version = version
        return version

    def _write(
        self,
        name: str,
        layout: StoredTable,
        rows: DataFrame,
        metrics: Mapping[str, str],
    ) -> tuple[str, dict[str, int]]:
        folder = f"{self._root.uri}/tables/{name}/{self.version + 1:08d}-{uuid4().hex}"
        return folder, write_with_counts(
            layout.in_buckets(rows), lambda df: layout.write(df, folder), **metrics
        )

    def _replace(
        self,
        name: str,
        layout: StoredTable,
        rows: DataFrame,
        metrics: Mapping[str, str],
    ) -> dict[str, int]:
        folder, counts = self._write(name, layout, rows, metrics)
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), [folder], key=layout.key, buckets=layout.buckets
        )
        return counts

    def _add(self, name: str, rows: DataFrame, /, **metrics: str) -> dict[str, int]:
        self.create(name, rows.schema)
        table = self.tables[name]
        folder, counts = self._write(name, table, rows, metrics)
        if counts["rows"]:
            fields = {
                field["name"]: field
                for field in (
                    *table.schema["fields"],
                    *rows.schema.jsonValue()["fields"],
                )
            }
            self.tables[name] = replace(
                table,
                schema={"fields": [*fields.values()]},
                folders=[*table.folders, folder],
            )
        return counts

    def _patch_pays(self, table: StoredTable, keys: DataFrame) -> bool:
        """Return whether the table is large, its patches would stay small, and merging them would not shuffle it."""
        base_df = table.scan(self.spark, table.folders)
        if (
            not table.folders
            or fits_broadcast(base_df)
            or (table.key and table.key != keys.columns)
        ):
            return False
        if table.patches:
            keys = keys.union(table.scan(self.spark, table.patches).select(*table.key))
        within_limit = estimate_size_bytes(
            keys
        ) <= MAX_PATCH_SHARE * estimate_size_bytes(base_df.select(*keys.columns))
        return within_limit and (table.buckets is not None or fits_broadcast(keys))


class Warehouse:
    """A folder containing tables and their commit log.

    Concurrency is optimistic: of two concurrent writers, the second to commit fails. Conflict detection relies on
    atomic rename, as on HDFS and POSIX file systems. On an object store without it, allow only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._root = Location(spark, folder)
        self.folder = self._root.uri

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest by default."""
        return Snapshot(self.spark, _read_commit_record(self._root, version))

    def begin(self) -> Transaction:
        return Transaction(self.spark, self._root, _read_commit_record(self._root))

    def restore(self, version: int) -> int:
        """Roll back to an earlier version, including its watermarks, without reading or writing any rows.

        Rolled-back commits remain readable by version. Streams do not replay rolled-back batches.
        """
        target_snapshot = self.snapshot(version)
        tx = self.begin()
        tx.tables, tx.state = target_snapshot.tables, target_snapshot.state
        return tx.commit("restore", {"restored": version, "withdrawn": tx.version})

    def history(self, last: int) -> list[Snapshot]:
        """Return snapshots of the `last` most recent commits, newest first."""
        latest_version = self.snapshot().version
        return [
            self.snapshot(version)
            for version in range(latest_version, max(latest_version - last, 0), -1)
        ]

    def unused_folders(self, last: int) -> list[str]:
        """List managed folders referenced only by commits older than the `last` most recent, for manual cleanup."""
        if last < 1:
            raise ValueError("the current commit is always needed")
        commits = self.history(self.snapshot().version)
        retained = {folder for commit in commits[:last] for folder in commit.folders}
        candidates = {folder for commit in commits[last:] for folder in commit.folders}
        return sorted(
            folder
            for folder in candidates - retained
            if folder.startswith(f"{self.folder}/tables/")
        )


def _layout_for(rows: DataFrame, key: list[str]) -> StoredTable:
    """Choose bucketing, if any, by data size. The bucket count is a power of two, so growth rarely changes it."""
    num_buckets = min(
        MAX_BUCKETS, 1 << (estimate_size_bytes(rows) // BUCKET_BYTES).bit_length()
    )
    return (
        StoredTable({}, key=key, buckets=num_buckets)
        if num_buckets >= MIN_BUCKETS
        else StoredTable({})
    )


def _commit_folder(version: int) -> str:
    return f"commits/{version:012d}"


def _read_commit_record(root: Location, version: int | None = None) -> dict:
    if version is None:
        version = int(root.last_name("commits/*") or 0)
    elif version and not root.last_name(_commit_folder(version)):
        raise ValueError(f"{root.uri} has no version {version}")
    if version == 0:
        return {"version": 0, "state": {}, "tables": {}}
    return root.read_json(f"{_commit_folder(version)}/{_COMMIT_FILE}")
