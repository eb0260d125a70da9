"""Change history partitioned by run, for teams that want to retain extracts instead of overwriting them.

Partitions are stored under `history/attempt=<id>/kind=<model>/run=<time>` in a warehouse. The `history_runs` table
maps each run to its current attempt, so a rerun replaces all of its own partitions in one commit, and no others.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.functions.times import file_stamp
from linkwright.operators.frames import create_literal_df
from linkwright.operators.joins import lookup, estimate_task_count
from linkwright.schemas import SCHEMAS
from linkwright.session import read_with_conf, run_concurrently
from linkwright.storage.staging import make_table_writer
from linkwright.storage.warehouse import Warehouse

HISTORY_RUNS = "history_runs"

# Partition values are derived from the model and run time, but the files retain both columns: a partition value
# cannot distinguish an empty string from null, and Spark would format and parse timestamps in the session time zone.
_PARTITION_EXPRS = {
    "kind": "if(length(url_encode(model)) <= 200, url_encode(model), md5(model))",
    "run": file_stamp("as_at"),
}
_BYTES_PER_TASK = 64 << 20


def write_history(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Write one partition per model and run time, superseding any existing partitions for those runs."""
    tx = warehouse.begin()
    attempt_id = f"{tx.version + 1:08d}-{uuid4().hex}"
    # Range partitioning writes a small run to one file and spreads a very large run across many tasks.
    num_partitions = estimate_task_count(changes_df, _BYTES_PER_TASK)
    repartitioned_df = changes_df.repartitionByRange(
        num_partitions, "as_at", "model", F.xxhash64(*changes_df.columns)
    )
    output_df = repartitioned_df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in _PARTITION_EXPRS.items()]
    )
    runs_df = (
        changes_df.select("as_at")
        .distinct()
        .selectExpr(f"{_PARTITION_EXPRS['run']} AS run", f"'{attempt_id}' AS attempt")
    )
    output_path = f"{warehouse.folder}/history/attempt={attempt_id}"
    jobs = {
        "folders": lambda: make_table_writer(output_df)
        .partitionBy(*_PARTITION_EXPRS)
        .parquet(output_path),
        "runs": lambda: tx.upsert(HISTORY_RUNS, runs_df, ["run"]),
    }
    tx.commit("land_history", run_concurrently(tx.spark, jobs)["runs"])


def read_history(warehouse: Warehouse, run_time: datetime | None = None) -> DataFrame:
    """Read the change history for all runs or a single run, listing only the relevant attempt folders."""
    runs_df, partition_glob = warehouse.snapshot()[HISTORY_RUNS], ""
    if run_time is not None:
        run_stamp = f"{run_time.astimezone(UTC):%Y%m%dT%H%M%S%f}"
        runs_df, partition_glob = (
            runs_df.filter(f"run = '{run_stamp}'"),
            f"/kind=*/run={run_stamp}",
        )
    attempt_paths = [
        f"attempt={row.attempt}{partition_glob}"
        for row in runs_df.select("attempt").distinct().collect()
    ]
    changes_df = lookup(
        _open(warehouse, attempt_paths), runs_df, ["run", "attempt"], "left_semi"
    )
    return changes_df.drop("attempt", "file", *_PARTITION_EXPRS)


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the partition folders from superseded or failed attempts, for manual cleanup."""
    snapshot = warehouse.snapshot()
    if HISTORY_RUNS not in snapshot:
        return []
    # An attempt with a higher version than the latest commit may still be running.
    finished_df = _open(warehouse, [""]).filter(
        f"bigint(left(attempt, 8)) <= {snapshot.version}"
    )
    folders_df = finished_df.selectExpr(
        "run", "attempt", "regexp_replace(file, '/[^/]*$', '') AS folder"
    ).distinct()
    unreferenced_df = folders_df.join(
        snapshot[HISTORY_RUNS], ["run", "attempt"], "left_anti"
    )
    return sorted(unquote(row.folder) for row in unreferenced_df.collect())


def _open(warehouse: Warehouse, subpaths: Sequence[str]) -> DataFrame:
    """Read the given history subpaths, adding each row's source path as `file`."""
    root = f"{warehouse.folder}/history"
    schema = f"{SCHEMAS['change_feed']}, attempt string, kind string, run string"
    if not subpaths:
        return create_literal_df(warehouse.spark, [], f"{schema}, file string")

    def read_partitions(session: SparkSession) -> DataFrame:
        df = (
            session.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{path}" for path in subpaths))
        )
        return df.withColumn("file", F.col("_metadata.file_path"))

    # Cap the listing parallelism; by default, Spark launches a separate task for every small folder.
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    return read_with_conf(
        warehouse.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        read_partitions,
    )
