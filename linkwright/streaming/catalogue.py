"""Registry of the streaming jobs available from the CLI, with each job's input schema name and factory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN
from linkwright.plans.lookups import CONTENT_TYPES_TABLE, ContentTypes
from linkwright.sources.tables import Tables
from linkwright.storage.warehouse import Warehouse
from linkwright.streaming import changes, orphans, result_sets, targets
from linkwright.streaming.runner import StreamJob

# Only some jobs need the CRM tables, so they are loaded lazily.
CrmLoader = Callable[[], Tables]
JobFactory = Callable[[DataFrame, Warehouse, CrmLoader], StreamJob]


def _wrap_job_factory(make_job: Callable[[DataFrame], StreamJob]) -> JobFactory:
    return lambda stream, warehouse, crm: make_job(stream)


def _build_identity_updates_job(
    stream: DataFrame, warehouse: Warehouse, crm: CrmLoader
) -> StreamJob:
    return targets.identity_updates(
        stream, ContentTypes.read(warehouse.snapshot()[CONTENT_TYPES_TABLE])
    )


def _build_owner_enrichment_job(
    stream: DataFrame, warehouse: Warehouse, crm: CrmLoader
) -> StreamJob:
    return changes.enrich_with_owners(stream, crm()["crm_accounts"])


def _build_orphan_updates_job(
    stream: DataFrame, warehouse: Warehouse, crm: CrmLoader
) -> StreamJob:
    orphans.initialize_orphan_tables(warehouse, crm())
    return orphans.orphan_updates(stream)


STREAMS: dict[str, tuple[str, JobFactory]] = {
    "entity_updates": ("change_feed", _wrap_job_factory(targets.entity_updates)),
    "identity_updates": ("change_feed", _build_identity_updates_job),
    "file_updates": (
        "landed_files",
        _wrap_job_factory(partial(targets.file_updates, within_file=[VERSION_COLUMN])),
    ),
    "complete_answers": (
        "result_pages",
        _wrap_job_factory(result_sets.complete_answers),
    ),
    "distinct_changes": ("change_feed", _wrap_job_factory(changes.distinct_changes)),
    "live_statistics": ("change_feed", _wrap_job_factory(changes.live_statistics)),
    "current_lookup": ("change_feed", _wrap_job_factory(changes.current_lookup)),
    "changes_with_owners": ("change_feed", _build_owner_enrichment_job),
    "orphans": ("change_feed", _build_orphan_updates_job),
}
