"""Replay a stored table as a stream, to test a streaming job against a separate warehouse."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from linkwright.sources.tables import ParquetTables
from linkwright.storage.location import Location
from linkwright.storage.staging import Staging, make_staging_writer
from linkwright.storage.warehouse import Warehouse
from linkwright.streaming.arrivals import watch_table
from linkwright.streaming.runner import StreamJob


class Replay:
    """A source that delivers all rows of a table, unchanged, to `stream` in several batches.

    Rows are hash-partitioned into batches, so they arrive out of chronological order.
    """

    def __init__(
        self, tables: ParquetTables, name: str, staging: Staging, deliveries: int = 3
    ) -> None:
        self._folder = Location(staging.spark, staging.new_path())
        self._deliveries = deliveries
        batched_df = tables.on_all_cores(name).selectExpr(
            "*", f"pmod(xxhash64(*), {deliveries}) AS delivery"
        )
        make_staging_writer(batched_df).partitionBy("delivery").parquet(
            f"{self._folder.uri}/waiting"
        )
        self._folder.files.mkdirs(self._folder.path("arrived"))
        self.stream = watch_table(staging.spark, f"{self._folder.uri}/arrived", name)

    def arrivals(self) -> Iterator[int]:
        """Move the next batch into the watched folder on each iteration, and yield its index."""
        folder = self._folder
        for batch_index in range(self._deliveries):
            pending_path = folder.path(f"waiting/delivery={batch_index}")
            if folder.files.exists(pending_path):
                if not folder.files.rename(
                    pending_path, folder.path(f"arrived/{batch_index}")
                ):
                    raise OSError(
                        f"delivery {batch_index} could not be released in {folder.uri}"
                    )
                yield batch_index


def replay_table(
    tables: ParquetTables,
    name: str,
    make_job: Callable[[DataFrame], StreamJob],
    warehouse: Warehouse,
) -> None:
    """Simulate scheduled runs by restarting the job for each batch of the table, then once more with no new data."""
    with Staging(warehouse.spark) as staging:
        source = Replay(tables, name, staging)
        job = make_job(source.stream)
        for _ in source.arrivals():
            job.drain(warehouse)
        job.drain(warehouse)
