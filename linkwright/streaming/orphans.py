"""Incrementally maintain the list of organisations without domains as domains are added or reassigned.

Two tables are maintained: each domain's current owner, and each account with its domain count. A batch only
applies count deltas to the affected accounts, without a full recount.
"""

from pyspark.sql import DataFrame

from linkwright.entities import DOMAIN, VERSION_COLUMN
from linkwright.functions.expressions import literal
from linkwright.operators.frames import aggregate
from linkwright.operators.merge import SOURCE_VERSION, MergeRule, merge
from linkwright.session import run_concurrently
from linkwright.sources.tables import Tables
from linkwright.storage.warehouse import Transaction, Warehouse
from linkwright.streaming.runner import StreamJob

DOMAIN_OWNERS = "domain_owners"
ACCOUNT_DOMAINS = "account_domains"

_LATEST_OWNER_RULE = MergeRule(
    match=("crm_id",),
    update=("owner",),
    order=(VERSION_COLUMN,),
    insert=True,
    versioned=True,
)


def initialize_orphan_tables(warehouse: Warehouse, crm_tables: Tables) -> None:
    """Populate both tables from the current CRM snapshot, unless they are already initialized."""
    tx = warehouse.begin()
    if ACCOUNT_DOMAINS in tx:
        return
    owners = crm_tables["crm_domains"].selectExpr(
        "id AS crm_id",
        "organisation__c AS owner",
        f"struct({VERSION_COLUMN}) AS {SOURCE_VERSION}",
    )
    accounts = crm_tables["crm_accounts"].selectExpr(
        "id AS crm_id", "external_id__c AS object_id", "name", "0L AS domains"
    )
    accounts_with_counts = _apply_domain_count_deltas(
        accounts, owners.selectExpr("owner AS crm_id", "1 AS gain")
    )
    jobs = {
        "domains": lambda: tx.replace(DOMAIN_OWNERS, owners),
        "accounts": lambda: tx.replace(ACCOUNT_DOMAINS, accounts_with_counts),
    }
    tx.commit("orphans.start", run_concurrently(tx.spark, jobs))


def orphan_updates(feed: DataFrame) -> StreamJob:
    """Build the streaming job that applies domain changes from the feed.

    `initialize_orphan_tables` must have run on the warehouse first.
    """
    domains = feed.filter(f"model = {literal(DOMAIN.model)}")
    return StreamJob(
        "orphans",
        domains.selectExpr("crm_id", "organisation__c AS owner", VERSION_COLUMN),
        [_update_domain_owners],
    )


def get_orphan_accounts(tables: Tables) -> DataFrame:
    """Return the accounts that own no domains as of the last committed batch."""
    return tables[ACCOUNT_DOMAINS].filter("domains = 0").drop("domains")


def _update_domain_owners(tx: Transaction, versions: DataFrame) -> dict[str, int]:
    def upsert_owners(existing: DataFrame) -> DataFrame:
        merged = merge(
            existing.selectExpr("*", "owner AS former"), versions, _LATEST_OWNER_RULE
        )
        return merged.selectExpr(
            *existing.columns, "if(owner <=> former, NULL, struct(former)) AS _move"
        )

    metrics = tx.update(
        DOMAIN_OWNERS, versions.select("crm_id"), upsert_owners, moved="count(_move)"
    )
    if metrics["moved"]:
        owner_changes = tx.read(DOMAIN_OWNERS, notes=True).filter("_move IS NOT NULL")
        deltas = owner_changes.selectExpr(
            "stack(2, owner, 1, _move.former, -1) AS (crm_id, gain)"
        )
        tx.update(
            ACCOUNT_DOMAINS,
            deltas.select("crm_id"),
            lambda accounts: _apply_domain_count_deltas(accounts, deltas),
        )
    return metrics


def _apply_domain_count_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    accounts_with_deltas = accounts.join(
        aggregate(deltas, ["crm_id"], gain="sum(gain)"), "crm_id", "left"
    )
    return accounts_with_deltas.selectExpr(
        "crm_id", "object_id", "name", "domains + coalesce(gain, 0) AS domains"
    )
