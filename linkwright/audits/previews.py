"""Dry-run reports that show what a sync would do without writing anything."""

from datetime import datetime

from pyspark.sql import DataFrame

from linkwright.entities import (
    ALL_ENTITIES,
    SYNCED_ENTITIES,
    VERSION_COLUMN,
    EntitySpec,
)
from linkwright.functions.expressions import literal
from linkwright.functions.keys import is_non_empty, is_valid_id
from linkwright.marks import Marks
from linkwright.operators.frames import aggregate, union_all, max_per_key
from linkwright.operators.joins import prefilter_by_keys
from linkwright.plans.lookups import (
    CONTENT_TYPES_TABLE,
    LINK_KEY,
    LINKS_TABLE,
    ValidatedLookup,
    ContentTypes,
)
from linkwright.sources.application import union_entity_tables
from linkwright.sources.crm import CrmTables, union_crm_records
from linkwright.sources.tables import Tables


def preview_pending_changes(
    tables: Tables, watermarks: Marks, run_time: datetime
) -> DataFrame:
    """Return the value updates and link inserts that the next incremental sync would make."""
    content_types = ContentTypes.read(tables[CONTENT_TYPES_TABLE])
    key_columns = ["object_id", "model"]
    records = (
        union_crm_records(tables, watermarks, run_time)
        .filter(is_valid_id("id"))
        .withColumnRenamed("id", "object_id")
    )
    latest = max_per_key(records, key_columns, [VERSION_COLUMN, "crm_id"]).selectExpr(
        "*", f"{content_types.type_of_model} AS content_type_id"
    )
    app_rows = union_entity_tables(tables).selectExpr(
        "model", "id AS object_id", "struct(crm_id) AS entity"
    )
    object_ids = records.select("object_id")
    links = content_types.first_links(
        prefilter_by_keys(tables[LINKS_TABLE], object_ids, count_first=True)
    )
    joined = latest.join(
        prefilter_by_keys(app_rows, object_ids, count_first=True), key_columns, "left"
    ).join(links, LINK_KEY, "left")
    actions = joined.selectExpr(
        "model",
        "object_id",
        """stack(2, if(entity IS NULL, NULL, 'update_entity'), entity.crm_id,
                    if(link_id IS NULL, 'add_link', 'update_link'), link_crm_id) AS (action, old_crm_id)""",
        "crm_id AS new_crm_id",
    )
    return actions.filter("action IS NOT NULL AND NOT old_crm_id <=> new_crm_id")


def summarize_backlog(tables: Tables, watermarks: Marks) -> DataFrame:
    """Return the count and timestamp range of the records newer than each entity's watermark."""

    def summarize_entity(spec: EntitySpec) -> DataFrame:
        watermark = literal(watermarks.of(spec.entity))
        is_pending = f"{VERSION_COLUMN} > {watermark}"
        return (
            CrmTables(tables)
            .records(spec.without_parent(), None, None)
            .selectExpr(
                f"{literal(spec.entity)} AS entity",
                f"{watermark} AS mark",
                "count(*) AS records",
                f"count_if({is_pending}) AS pending",
                f"count_if({is_pending} AND NOT {is_non_empty('external_id__c')}) AS pending_null_keys",
                f"min({VERSION_COLUMN}) FILTER (WHERE {is_pending}) AS oldest_pending",
                f"max({VERSION_COLUMN}) FILTER (WHERE {is_pending}) AS newest_pending",
            )
        )

    return union_all(map(summarize_entity, ALL_ENTITIES))


def entity_update_balance(tables: Tables, watermarks: Marks) -> DataFrame:
    """Count each model's records since its watermark by expected outcome: null key, superseded, unmatched or updated."""

    def count_outcomes(spec: EntitySpec) -> DataFrame:
        records = union_crm_records(tables, watermarks, specs=[spec]).selectExpr(
            "nullif(id, '') AS id", "crm_id", VERSION_COLUMN
        )
        app_rows = tables[spec.target].selectExpr("id", "struct(crm_id) AS stored")
        joined = max_per_key(
            records, ["id"], [VERSION_COLUMN, "crm_id"], offered="count(*)"
        ).join(app_rows, "id", "left")
        return joined.selectExpr(
            f"{literal(spec.model)} AS model",
            "coalesce(sum(offered), 0) AS extracted",
            "coalesce(sum(if(id IS NULL, offered, 0)), 0) AS null_keys",
            "coalesce(sum(if(id IS NULL, 0, offered - 1)), 0) AS superseded",
            "count_if(id IS NOT NULL AND stored IS NULL) AS unmatched",
            "count(stored) AS updated",
            "count_if(stored IS NOT NULL AND NOT stored.crm_id <=> crm_id) AS changed",
        )

    return union_all(map(count_outcomes, SYNCED_ENTITIES))


def reconcile_identity_sync(tables: Tables, lookup_rows: DataFrame) -> DataFrame:
    """Return the actual and expected counts that each identity sync phase would report for `lookup_rows`."""
    validated_lookup = ValidatedLookup(
        lookup_rows, ContentTypes.read(tables[CONTENT_TYPES_TABLE])
    )
    totals = aggregate(
        validated_lookup.resolve_keys(tables[LINKS_TABLE]),
        [],
        staged="coalesce(sum(offered), 0)",
        typed="coalesce(sum(typed), 0)",
        existing="coalesce(sum(if(link_id IS NULL, 0, offered)), 0)",
        updates="count(link_id)",
        inserts="count_if(link_id IS NULL)",
    )
    phases = totals.selectExpr(
        """stack(3, 'content_type_updates', typed, staged,
                    'existing_updates', updates, existing,
                    'new_inserts', inserts, staged - existing) AS (phase, actual, expected)"""
    )
    return phases.selectExpr("*", "actual = expected AS ok")
