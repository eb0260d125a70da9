"""Checks for CRM data quality issues that cause the sync to skip a record or select the wrong one."""

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN
from linkwright.functions.keys import (
    OBJECT_KEY,
    is_non_empty,
    may_need_normalising,
    normalise_numeric_id,
)
from linkwright.operators.frames import aggregate, union_all, max_per_key
from linkwright.operators.joins import lookup
from linkwright.sources.application import union_entity_tables
from linkwright.sources.crm import union_crm_records
from linkwright.sources.tables import Tables


def competing_records(tables: Tables) -> DataFrame:
    """Return records with a duplicate application id, along with their count and the record the sync selects."""
    records = union_crm_records(tables).filter(is_non_empty("id"))
    duplicate_keys = max_per_key(
        records, OBJECT_KEY, [VERSION_COLUMN, "crm_id"], records="count(*)"
    ).filter("records > 1")
    winners = duplicate_keys.selectExpr(
        *OBJECT_KEY, "records", "crm_id AS winner_crm_id"
    )
    duplicate_records = lookup(
        records.select(*OBJECT_KEY, "crm_id"), winners, OBJECT_KEY, "inner"
    )
    return duplicate_records.select("model", "crm_id", "id", "records", "winner_crm_id")


def broken_references(tables: Tables) -> DataFrame:
    """Return dangling references to application ids, owners and parent domains, checked in a single join."""
    records = union_crm_records(tables)
    references = records.selectExpr(
        "model",
        "crm_id",
        """stack(3, 'external_id__c', id, 'app ' || model,
                    'organisation__c', organisation__c, 'crm organisation',
                    'parent_domain__c', parent_domain__c, 'crm domain') AS (field, value, among)""",
    )
    app_ids = union_entity_tables(tables).selectExpr(
        "'app ' || model AS among", "id AS value"
    )
    crm_ids = records.selectExpr("'crm ' || model AS among", "crm_id AS value")
    unmatched = lookup(
        references.filter(is_non_empty("value")),
        app_ids.union(crm_ids),
        ["value", "among"],
        "left_anti",
    )
    return unmatched.select("model", "crm_id", "field", "value")


def mangled_ids(tables: Tables) -> DataFrame:
    """Return unmatched application ids, such as `12.0` or `0012`, that match after numeric normalisation.

    `taken` indicates that another record already uses the `repaired_id`.
    """
    records = union_crm_records(tables).select(*OBJECT_KEY, "crm_id")
    all_ids = union_all([records, union_entity_tables(tables).select(*OBJECT_KEY)])
    id_presence = aggregate(
        all_ids,
        OBJECT_KEY,
        in_app="bool_or(crm_id IS NULL)",
        in_crm="bool_or(crm_id IS NOT NULL)",
    )
    may_be_malformed = may_need_normalising("id")
    unmatched_ids = id_presence.filter(f"{may_be_malformed} AND NOT in_app")
    normalised_ids = unmatched_ids.selectExpr(
        *OBJECT_KEY, f"{normalise_numeric_id('id')} AS repaired_id"
    )
    app_ids = id_presence.filter("in_app").selectExpr(
        "model", "id AS repaired_id", "in_crm AS taken"
    )
    repairs = normalised_ids.join(app_ids, ["repaired_id", "model"])
    return lookup(
        records.filter(may_be_malformed), repairs, OBJECT_KEY, "inner"
    ).selectExpr("model", "crm_id", "id AS external_id__c", "repaired_id", "taken")
