"""Checks for malformed stored values and missing or incorrect run statistics."""

from pyspark.sql import DataFrame

from linkwright.functions.keys import RECORD_KEY, is_non_empty, is_too_long
from linkwright.functions.times import epoch_text
from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup
from linkwright.plans.lookups import CONTENT_TYPES_TABLE, LINKS_TABLE
from linkwright.plans.statistics import RUN_STATS, delivered_counts
from linkwright.sources.application import union_entity_tables
from linkwright.sources.crm import union_crm_records
from linkwright.sources.tables import Tables

# The CRM's UI truncates record ids to this length, and users copy them from there.
SHORT_ID_LENGTH = 15

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def invalid_links(tables: Tables) -> DataFrame:
    """Return one row per link and violated column rule, in preparation for enforcing constraints on the table."""
    content_types = tables[CONTENT_TYPES_TABLE].selectExpr(
        "id AS content_type_id", "true AS listed"
    )
    violation_conditions = {
        "no_object": f"NOT {is_non_empty('object_id')}",
        "unknown_type": "listed IS NULL",
        "too_long": f"{is_too_long('object_id')} OR {is_too_long('crm_id')}",
        "bad_batch": f"NOT regexp_like(batch, r'{_UUID_PATTERN}')",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in violation_conditions.items()
    )
    joined = lookup(tables[LINKS_TABLE], content_types, ["content_type_id"])
    return joined.selectExpr(
        *tables[LINKS_TABLE].columns, f"explode(array({violations_sql})) AS fault"
    ).filter("fault IS NOT NULL")


def mangled_crm_ids(tables: Tables) -> DataFrame:
    """Return application rows whose CRM id has no exact match but is a truncated or lowercased record id.

    `repaired_crm_id` is that record's id, or null if there are several `candidates`.
    """
    records = union_crm_records(tables).select(*RECORD_KEY)
    app_rows = (
        union_entity_tables(tables)
        .filter("crm_id IS NOT NULL")
        .select("id", *RECORD_KEY)
    )
    unmatched_ids = (
        app_rows.select(*RECORD_KEY).distinct().join(records, RECORD_KEY, "left_anti")
    )
    variants_expr = (
        f"array_distinct(array(lower(crm_id), left(crm_id, {SHORT_ID_LENGTH})))"
    )
    id_variants = records.selectExpr(
        "model", "crm_id AS meant", f"explode({variants_expr}) AS form"
    )
    matched_variants = lookup(
        id_variants.withColumnRenamed("form", "crm_id"),
        unmatched_ids,
        RECORD_KEY,
        "left_semi",
    )
    repairs = aggregate(
        matched_variants, RECORD_KEY, candidates="count(*)", meant="min(meant)"
    )
    return lookup(app_rows, repairs, RECORD_KEY, "inner").selectExpr(
        "model",
        "id",
        "crm_id",
        "if(candidates = 1, meant, NULL) AS repaired_crm_id",
        "candidates",
    )


def miscounted_runs(tables: Tables) -> DataFrame:
    """Return the feed's runs and entities whose recorded count is missing or incorrect, even if 0 rows were delivered."""
    run_counts = delivered_counts(tables["change_feed"]).selectExpr(
        "entity",
        f"{epoch_text('as_at')} AS as_at_datetime",
        "as_at",
        "records AS delivered",
    )
    joined = run_counts.join(tables[RUN_STATS], ["entity", "as_at_datetime"], "left")
    return joined.filter("NOT delivered <=> records").selectExpr(
        "entity", "as_at", "delivered", "records AS recorded"
    )
