"""Run Structured Streaming jobs that write to a warehouse.

Spark checkpoints its progress after processing a batch, so it replays that batch after a failure. To keep writes
idempotent, each commit records its batch ID and batches that are already committed are skipped. No job sets
an event-time watermark, so late-arriving changes are never dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkwright.storage.warehouse import CommitConflict, Transaction, Warehouse

# Writes a batch's changes to a transaction and returns the commit report.
Step = Callable[[Transaction, DataFrame], object]

# Maximum attempts per step when its commit conflicts with concurrent jobs.
_ATTEMPTS = 5


@dataclass(frozen=True)
class StreamJob:
    """A stream and the steps to run on each micro-batch. Each step commits separately and is applied exactly once.

    `name` identifies the job's progress within a warehouse. `tables` are created empty on the first start,
    so they can be queried before any input arrives. All job state is stored in those tables.
    """

    name: str
    stream: DataFrame
    steps: Sequence[Step]
    tables: Mapping[str, StructType] = field(default_factory=dict)

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as `5 minutes`, or `availableNow` if omitted."""
        tx = warehouse.begin()
        if any(table not in tx for table in self.tables):
            for table, schema in self.tables.items():
                tx.create(table, schema)
            tx.commit(f"{self.name}.create")
        return (
            self.stream.writeStream.option(
                "checkpointLocation", f"{warehouse.folder}/streams/{self.name}"
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(
                lambda batch, batch_id: self.handle(warehouse, batch, batch_id)
            )
            .start()
        )

    def drain(self, warehouse: Warehouse) -> None:
        """Process all available input and return, as in a scheduled run."""
        self.start(warehouse).awaitTermination()

    def handle(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Run the steps that have not yet been committed for this batch."""
        for index, step in enumerate(self.steps):
            for attempt in range(1, _ATTEMPTS + 1):
                try:
                    _run_step(
                        warehouse.begin(), f"{self.name}.{index}", step, batch, batch_id
                    )
                    break
                except CommitConflict:
                    if attempt == _ATTEMPTS:
                        raise


def _run_step(
    tx: Transaction, label: str, step: Step, batch: DataFrame, batch_id: int
) -> None:
    last_batch_id = tx.state.get(f"batch of {label}", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{label} has committed batch {last_batch_id}, but its checkpoint offers {batch_id}"
        )
    if batch_id > last_batch_id:
        tx.state[f"batch of {label}"] = batch_id
        tx.commit(label, step(tx, batch))
