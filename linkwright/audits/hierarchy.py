"""Audits of the domain hierarchy. The CRM does not prevent missing parents or cycles."""

from pyspark.sql import DataFrame

from linkwright.operators.ancestry import find_roots
from linkwright.operators.joins import lookup
from linkwright.storage.staging import Staging


def roots(domains: DataFrame, staging: Staging) -> DataFrame:
    """Return each domain's root, depth and status: `rooted`, `dangling` (missing ancestor) or `cycle`."""
    nodes = domains.selectExpr(
        "id AS node",
        "parent_domain__c AS parent",
        "struct(id, parent_domain__c IS NULL AS is_top) AS label",
    )
    return find_roots(nodes, staging).selectExpr(
        "node AS crm_id",
        "label.id AS root_id",
        "int(steps) AS depth",
        "CASE WHEN label IS NULL THEN 'cycle' WHEN label.is_top THEN 'rooted' ELSE 'dangling' END AS status",
    )


def inherited_owners(
    domains: DataFrame, accounts: DataFrame, staging: Staging
) -> DataFrame:
    """Resolve each domain's owner to an existing account, falling back to the nearest ancestor that has one."""
    owners = accounts.selectExpr("id AS organisation__c", "true AS owned")
    flagged_domains = lookup(
        domains.select("id", "parent_domain__c", "organisation__c"),
        owners,
        ["organisation__c"],
    )
    # Null out the parent of each owned domain so that traversal stops there, even within a cycle.
    nodes = flagged_domains.selectExpr(
        "id AS node",
        "if(owned, NULL, parent_domain__c) AS parent",
        "if(owned, struct(id, organisation__c), NULL) AS label",
    )
    return find_roots(staging.keep(nodes), staging).selectExpr(
        "node AS crm_id",
        "label.organisation__c AS organisation_crm_id",
        "label.id AS from_domain_id",
        "if(label IS NULL, NULL, int(steps)) AS distance",
    )
