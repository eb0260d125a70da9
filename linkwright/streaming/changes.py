"""Streaming jobs that maintain tables derived from the change feed."""

from pyspark.sql import DataFrame

from linkwright.entities import DOMAIN, VERSION_COLUMN
from linkwright.functions.expressions import literal, quoted
from linkwright.functions.keys import OBJECT_KEY
from linkwright.operators.frames import aggregate, max_per_key
from linkwright.sources.crm import join_parent
from linkwright.sources.feed import CHANGE_COLUMNS
from linkwright.storage.warehouse import Transaction
from linkwright.streaming.runner import StreamJob

LANDED_CHANGES = "landed_changes"
LIVE_STATS = "live_run_stats"
CURRENT_LOOKUP = "current_lookup"
DOMAIN_CHANGES = "domain_changes"


def distinct_changes(feed: DataFrame) -> StreamJob:
    """Append deduplicated changes to `landed_changes`, however often or late they are redelivered.

    The table itself is the deduplication state, looked up by `change_hash` and bucketed by it once large.
    `dropDuplicates` would keep an unbounded second copy in the state store and send all copies of a change to one task.
    """
    key = ["change_hash"]
    changes_df = feed.selectExpr(
        *CHANGE_COLUMNS, f"xxhash64({quoted(*CHANGE_COLUMNS)}) AS change_hash"
    )

    def append_new_changes(tx: Transaction, batch_df: DataFrame) -> int:
        existing_df = tx.matching(LANDED_CHANGES, batch_df.select(*key))
        combined_df = batch_df.selectExpr("*", "false AS landed").union(
            existing_df.selectExpr(*batch_df.columns, "true")
        )
        new_df = aggregate(combined_df, batch_df.columns, landed="max(landed)").filter(
            "NOT landed"
        )
        return tx.append(LANDED_CHANGES, new_df.drop("landed"), key)

    return StreamJob(
        "distinct_changes",
        changes_df,
        [append_new_changes],
        {LANDED_CHANGES: changes_df.schema},
    )


def live_statistics(feed: DataFrame) -> StreamJob:
    """Maintain `live_run_stats`: counts and the earliest and latest change times per run and model.

    Partial aggregation means each task shuffles only one row per run and model, regardless of the feed's size.
    """
    key = ["as_at", "model"]
    agg_funcs = {
        "records": "sum",
        "null_keys": "sum",
        "oldest_change": "min",
        "newest_change": "max",
    }
    stats_df = feed.selectExpr(
        *key,
        "1L AS records",
        "bigint(id IS NULL) AS null_keys",
        f"{VERSION_COLUMN} AS oldest_change",
        f"{VERSION_COLUMN} AS newest_change",
    )

    def update_stats(tx: Transaction, batch_df: DataFrame) -> dict[str, int]:
        agg_exprs = {name: f"{func}({name})" for name, func in agg_funcs.items()}
        return tx.replace(
            LIVE_STATS,
            aggregate(tx[LIVE_STATS].unionByName(batch_df), key, **agg_exprs),
        )

    return StreamJob(
        "live_statistics", stats_df, [update_stats], {LIVE_STATS: stats_df.schema}
    )


def current_lookup(feed: DataFrame) -> StreamJob:
    """Maintain `current_lookup`: the latest CRM id and the delivery count per model and application id."""
    key = OBJECT_KEY
    order_by = [VERSION_COLUMN, "crm_id"]
    changes_df = feed.filter("id IS NOT NULL").selectExpr(
        *key, *order_by, "1L AS deliveries"
    )

    def update_lookup(tx: Transaction, batch_df: DataFrame) -> dict[str, int]:
        def merge_batch(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                batch_df.selectExpr("*", "true AS _delivered"), allowMissingColumns=True
            )
            return max_per_key(
                combined_df,
                key,
                order_by,
                deliveries="sum(deliveries)",
                _delivered="max(_delivered)",
            )

        return tx.update(
            CURRENT_LOOKUP, batch_df.select(*key), merge_batch, keys="count(_delivered)"
        )

    return StreamJob(
        "current_lookup",
        changes_df,
        [update_lookup],
        {CURRENT_LOOKUP: changes_df.schema},
    )


def enrich_with_owners(feed: DataFrame, accounts_df: DataFrame) -> StreamJob:
    """Append each domain change to `domain_changes`, with its owner's id and name as `organisation__r`.

    The join runs per micro-batch so that a skewed owner key can be spread across several tasks.
    """
    domains_df = feed.filter(f"model = {literal(DOMAIN.model)}")
    changes_df = domains_df.select(
        "crm_id", "id", "organisation__c", VERSION_COLUMN, "as_at"
    )
    output_schema = changes_df.selectExpr(
        "*", "struct('' AS id, '' AS name) AS organisation__r"
    ).schema

    def append_enriched_changes(tx: Transaction, batch_df: DataFrame) -> int:
        enriched_df = join_parent(batch_df, accounts_df, DOMAIN.parent, ["id", "name"])
        return tx.append(
            DOMAIN_CHANGES,
            enriched_df.withColumnRenamed(DOMAIN.parent.name, "organisation__r"),
        )

    return StreamJob(
        "changes_with_owners",
        changes_df,
        [append_enriched_changes],
        {DOMAIN_CHANGES: output_schema},
    )
