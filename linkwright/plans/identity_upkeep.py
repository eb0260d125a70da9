"""Maintenance jobs that prune and repair the identity table, which the sync itself only upserts into."""

from functools import partial

from pyspark.sql import DataFrame

from linkwright.functions.keys import RECORD_KEY, is_valid_id
from linkwright.operators.frames import aggregate, union_all
from linkwright.operators.joins import lookup, prefilter_by_keys
from linkwright.operators.merge import MergeRule
from linkwright.plans.lookups import CONTENT_TYPES_TABLE, LINKS_TABLE, ContentTypes
from linkwright.session import run_concurrently
from linkwright.sources.application import union_entity_tables
from linkwright.sources.crm import union_crm_records
from linkwright.sources.tables import Tables
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse

REMOVED_LINKS_TABLE = "removed_links"
LINK_REPAIRS_TABLE = "link_repairs"

_LINK_OBJECT_KEY = ["object_id", "model"]


def prune_links(warehouse: Warehouse) -> int:
    """Move orphaned and duplicate links to `removed_links`, keeping the lowest link id per existing object."""
    tx = warehouse.begin()
    with Staging(tx.spark) as staging:
        removed = staging.keep(find_prunable_links(tx))
        retained = tx[LINKS_TABLE].join(removed.select("id"), "id", "left_anti")
        jobs = {
            "kept": partial(tx.replace, LINKS_TABLE, retained),
            "removed": partial(tx.append, REMOVED_LINKS_TABLE, removed),
        }
        removed_count = run_concurrently(tx.spark, jobs)["removed"]
    tx.commit("prune_links", {"removed": removed_count})
    return removed_count


def find_prunable_links(tables: Tables) -> DataFrame:
    """Return orphaned and duplicate links, each with its `reason` and, for duplicates, the `kept_id`."""
    links = (
        ContentTypes.read(tables[CONTENT_TYPES_TABLE])
        .own_links(tables[LINKS_TABLE])
        .filter("object_id IS NOT NULL")
    )
    links = links.select("id", "model", "object_id", "crm_id")
    objects = union_entity_tables(tables).selectExpr(
        "model", "id AS object_id", "true AS present"
    )
    links_and_objects = union_all([links, objects])
    key_stats = aggregate(
        links_and_objects,
        _LINK_OBJECT_KEY,
        first_id="min(id)",
        links="count(id)",
        present="max(present)",
    )
    orphaned_or_duplicate_keys = key_stats.filter("present IS NULL OR links > 1")
    return (
        lookup(links, orphaned_or_duplicate_keys, _LINK_OBJECT_KEY, "inner")
        .filter("present IS NULL OR id != first_id")
        .selectExpr(
            *links.columns,
            "if(present, 'duplicate', 'object_gone') AS reason",
            "if(present, first_id, NULL) AS kept_id",
        )
    )


def repair_links(warehouse: Warehouse, crm_tables: Tables) -> dict[str, int]:
    """Fill each null `object_id` with the application id on the link's CRM record, unless that creates a duplicate.

    The `outcome` for each such link (`repaired`, `taken` or `unknown`) is written to `link_repairs`.
    """
    tx = warehouse.begin()
    links = ContentTypes.read(tx[CONTENT_TYPES_TABLE]).own_links(tx[LINKS_TABLE])
    broken_links = links.filter("object_id IS NULL").select("id", "model", "crm_id")
    records = (
        union_crm_records(crm_tables)
        .filter(is_valid_id("id"))
        .selectExpr("model", "crm_id", "id AS object_id")
    )
    with Staging(tx.spark) as staging:
        candidates = staging.keep(lookup(broken_links, records, RECORD_KEY))
        existing_keys = prefilter_by_keys(
            links, candidates.select(*_LINK_OBJECT_KEY)
        ).selectExpr(*_LINK_OBJECT_KEY, "true AS held")
        combined = union_all([candidates, existing_keys]).filter(
            "object_id IS NOT NULL"
        )
        assignments = aggregate(
            combined, _LINK_OBJECT_KEY, granted_id="min(id)", held="max(held)"
        ).filter("held IS NULL")
        outcomes = lookup(candidates, assignments, _LINK_OBJECT_KEY).selectExpr(
            *broken_links.columns,
            "if(id = granted_id, object_id, NULL) AS object_id",
            """CASE WHEN object_id IS NULL THEN 'unknown' WHEN id = granted_id THEN 'repaired'
                    ELSE 'taken' END AS outcome""",
        )
        metrics = {
            outcome: f"count_if(outcome = '{outcome}')"
            for outcome in ("repaired", "taken", "unknown")
        }
        report = tx.replace(LINK_REPAIRS_TABLE, outcomes, **metrics)
    repaired = tx[LINK_REPAIRS_TABLE].filter("outcome = 'repaired'")
    tx.merge(
        LINKS_TABLE,
        repaired,
        MergeRule(
            match=("id",),
            update=("object_id",),
            beside_versions=True,
            unique_source=True,
        ),
    )
    tx.commit("repair_links", report)
    return report
