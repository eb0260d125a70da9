"""Per-entity watermarks that record the time up to which CRM changes have been extracted."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

# Extraction start time for an entity without a valid watermark.
INITIAL_WATERMARK = datetime(2023, 1, 1, 0, 0, 1, tzinfo=UTC)
# Maximum delay between the CRM timestamping a change and making it visible.
VISIBILITY_LAG = timedelta(seconds=2)
MAX_ENTITIES = 10_000


def get_run_cutoff() -> datetime:
    """Return the latest time up to which all changes are visible. Newer changes are left to the next run."""
    return datetime.now(UTC) - VISIBILITY_LAG


def format_instant(timestamp: datetime) -> str:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(UTC).isoformat(timespec="microseconds")


def parse_instant(text: str | None) -> datetime | None:
    """Parse a timezone-aware ISO 8601 timestamp and convert it to UTC. Return None for any other input."""
    if text is None or "T" not in text:
        return None
    try:
        timestamp = datetime.fromisoformat(text)
        return timestamp.astimezone(UTC) if timestamp.tzinfo else None
    except (ValueError, OverflowError):
        return None


@dataclass(frozen=True)
class Marks:
    """A mapping of entity to ISO 8601 watermark. Entries that a run does not update are preserved verbatim."""

    times: Mapping[str, str | None] = field(default_factory=dict)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Marks":
        """Load watermarks from a table with `entity` and `last_checked` columns."""
        rows = table.select("entity", "last_checked").take(MAX_ENTITIES + 1)
        if len(rows) > MAX_ENTITIES:
            raise ValueError(
                f"a table of marks has one row per entity, but this one has over {MAX_ENTITIES}"
            )
        return cls(dict(rows))

    def of(self, entity: str) -> datetime:
        """Return the entity's watermark.

        Falls back to `INITIAL_WATERMARK` if it is missing or invalid, since re-reading is always safe.
        """
        return parse_instant(self.times.get(entity)) or INITIAL_WATERMARK

    def reset(self, entities: Iterable[str]) -> "Marks":
        return Marks(
            {**self.times, **dict.fromkeys(entities, format_instant(INITIAL_WATERMARK))}
        )

    def advance(self, entities: Iterable[str], cutoff: datetime) -> "Marks":
        """Advance the watermarks of `entities` to `cutoff`, never moving one backwards."""
        return Marks(
            {
                **self.times,
                **{
                    entity: format_instant(max(self.of(entity), cutoff))
                    for entity in entities
                },
            }
        )
