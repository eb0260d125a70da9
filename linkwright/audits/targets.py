"""Consistency checks of the application's tables against the CRM and against each other."""

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN
from linkwright.functions.keys import OBJECT_KEY, RECORD_KEY, is_non_empty
from linkwright.operators.frames import aggregate, union_all, max_per_key
from linkwright.operators.joins import lookup
from linkwright.plans.lookups import (
    CONTENT_TYPES_TABLE,
    LINK_KEY,
    LINKS_TABLE,
    ContentTypes,
)
from linkwright.sources.application import union_entity_tables
from linkwright.sources.crm import union_crm_records
from linkwright.sources.tables import Tables


def drift(tables: Tables) -> DataFrame:
    """Compare the expected and actual CRM ids for every application id found in either system."""
    expected = max_per_key(
        union_crm_records(tables).filter(is_non_empty("id")),
        OBJECT_KEY,
        [VERSION_COLUMN, "crm_id"],
    )
    actual = union_entity_tables(tables).selectExpr(
        *OBJECT_KEY, "crm_id AS app_crm_id", "true AS in_app"
    )
    return expected.join(actual, OBJECT_KEY, "full").selectExpr(
        "model",
        "id",
        "crm_id AS source_crm_id",
        "app_crm_id",
        """CASE WHEN in_app IS NULL THEN 'missing_in_app'
                WHEN crm_id IS NULL THEN 'missing_in_crm'
                WHEN app_crm_id IS NULL THEN 'unlinked'
                WHEN app_crm_id = crm_id THEN 'in_sync'
                ELSE 'different' END AS status""",
    )


def link_disagreements(tables: Tables) -> DataFrame:
    """Return objects whose CRM id differs from their first link's, or that have a CRM id but no link."""
    content_types = ContentTypes.read(tables[CONTENT_TYPES_TABLE])
    app_rows = union_entity_tables(tables).selectExpr(
        "model",
        "id AS object_id",
        "crm_id",
        f"{content_types.type_of_model} AS content_type_id",
    )
    joined = app_rows.join(
        content_types.first_links(tables[LINKS_TABLE]), LINK_KEY, "left"
    )
    return joined.filter("NOT crm_id <=> link_crm_id").selectExpr(
        "model",
        "object_id AS id",
        "crm_id AS entity_crm_id",
        "link_id",
        "link_crm_id",
        "coalesce(links, 0) AS links",
        "if(link_id IS NULL, 'no_link', 'differs') AS problem",
    )


def deleted_references(tables: Tables) -> DataFrame:
    """Return stored CRM ids whose record no longer exists. Incremental syncs do not capture deletes."""
    own_links = ContentTypes.read(tables[CONTENT_TYPES_TABLE]).own_links(
        tables[LINKS_TABLE]
    )
    references = union_all(
        [
            union_entity_tables(tables).selectExpr(
                "model AS place", "id AS object_id", *RECORD_KEY
            ),
            tables["app_domains"].selectExpr(
                "'domain_owner' AS place",
                "id AS object_id",
                "'organisation' AS model",
                "crm_organisation_id AS crm_id",
            ),
            own_links.selectExpr(
                "'identity' AS place", "object_id", "id AS link_id", *RECORD_KEY
            ),
        ]
    )
    orphaned = lookup(
        references.filter("crm_id IS NOT NULL"),
        union_crm_records(tables).select(*RECORD_KEY),
        RECORD_KEY,
        "left_anti",
    )
    return orphaned.select("place", "object_id", "link_id", "crm_id")


def shared_ids(tables: Tables) -> DataFrame:
    """Return application rows with a duplicate CRM id. `confirmed` flags the row that the CRM record references."""
    app_rows = (
        union_entity_tables(tables)
        .filter(is_non_empty("crm_id"))
        .select("id", *RECORD_KEY)
    )
    duplicate_keys = aggregate(app_rows, RECORD_KEY, holders="count(*)").filter(
        "holders > 1"
    )
    back_references = duplicate_keys.join(
        union_crm_records(tables).selectExpr(*RECORD_KEY, "id AS claimed_id"),
        RECORD_KEY,
        "left",
    )
    duplicate_rows = lookup(app_rows, back_references, RECORD_KEY, "inner")
    return duplicate_rows.selectExpr(
        "model", "id", "crm_id", "holders", "id <=> claimed_id AS confirmed"
    )


def domain_coverage(tables: Tables) -> DataFrame:
    """Count how many of each account's domains have an application id, exist in the application and are in sync."""
    domains = tables["crm_domains"].filter("organisation__c IS NOT NULL")
    app_domains = (
        tables["app_domains"]
        .filter("id != ''")
        .selectExpr("id AS external_id__c", "struct(crm_id) AS app")
    )
    joined = lookup(
        domains.select("id", "organisation__c", "external_id__c", VERSION_COLUMN),
        app_domains,
        ["external_id__c"],
    )
    count_exprs = {
        "domains": "count(*)",
        "keyed": f"count_if({is_non_empty('external_id__c')})",
        "known": "count(app)",
        "in_sync": "count_if(app.crm_id = id)",
    }
    account_stats = aggregate(
        joined, ["organisation__c"], **count_exprs, last_change=f"max({VERSION_COLUMN})"
    )
    accounts = tables["crm_accounts"].selectExpr("id AS organisation__c", "name")
    return accounts.join(account_stats, "organisation__c", "left").selectExpr(
        "organisation__c AS crm_id",
        "name",
        *[f"coalesce({name}, 0) AS {name}" for name in count_exprs],
        "last_change",
    )


def domains_in_app_ids(tables: Tables) -> DataFrame:
    """Map each CRM domain, its parent and its owner to application ids using the identity table."""
    type_ids = ContentTypes.read(tables[CONTENT_TYPES_TABLE]).ids
    links = tables[LINKS_TABLE].filter("object_id IS NOT NULL AND crm_id IS NOT NULL")
    domain_ids, organisation_ids = (
        aggregate(
            links.filter(f"content_type_id = {type_ids[model]}"),
            ["crm_id"],
            app_id="min_by(object_id, id)",
        )
        for model in ("domain", "organisation")
    )
    domains = tables["crm_domains"].selectExpr(
        "id AS crm_id", "parent_domain__c AS parent", "organisation__c AS owner"
    )
    joined = domains.join(domain_ids.toDF("crm_id", "domain_id"), "crm_id", "left")
    joined = lookup(
        joined, domain_ids.toDF("parent", "parent_id"), ["parent"], like=domains
    )
    joined = lookup(
        joined,
        organisation_ids.toDF("owner", "organisation_id"),
        ["owner"],
        like=domains,
    )
    return joined.select("crm_id", "domain_id", "parent_id", "organisation_id")
