"""The streaming jobs, each fed a stored table in several deliveries and restarted between them."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from linkwright.functions.keys import is_non_empty
from linkwright.operators.merge import SOURCE_VERSION
from linkwright.plans.apply import backfill
from linkwright.plans.identity import get_max_link_id
from linkwright.plans.lookups import CONTENT_TYPES_TABLE, LINKS_TABLE, ContentTypes
from linkwright.queries import sql_parts as sql
from linkwright.queries.trial import (
    ENTITY_TABLES,
    PlannedStop,
    read_committed_entities,
    read_committed_links,
    set_up_trial,
)
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Warehouse
from linkwright.streaming import changes, orphans, result_sets, targets
from linkwright.streaming.replay import Replay, replay_table


def _read_entities_with_version(
    warehouse: Warehouse, name: str, data_type: str
) -> DataFrame:
    rows = read_committed_entities(warehouse)
    # The tables have no versions before their first batch.
    version = (
        f"{SOURCE_VERSION}.{name}"
        if SOURCE_VERSION in rows.columns
        else f"CAST(NULL AS {data_type})"
    )
    return rows.selectExpr("model", "id", "crm_id", f"{version} AS {name}")


def stream_entity_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the entity tables current from the feed. Returns them, with the time of each row's version."""
    tables, warehouse = set_up_trial(spark, data_dir, *ENTITY_TABLES)
    replay_table(tables, "change_feed", targets.entity_updates, warehouse)
    return _read_entities_with_version(warehouse, "last_modified", "timestamp")


STREAM_ENTITY_UPDATES_SQL = f"WITH {sql.OBJECTS} {sql.select_updated_objects(sql.select_latest_per_key('change_feed'), 'last_modified')}"


def stream_with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, with a full re-read of the CRM committed between two batches. The newest version wins."""
    tables, warehouse = set_up_trial(spark, data_dir, *ENTITY_TABLES)
    with Staging(spark) as staging:
        feed = Replay(tables, "change_feed", staging)
        job = targets.entity_updates(feed.stream.filter(is_non_empty("id")))
        arrivals = feed.arrivals()
        next(arrivals, None)
        job.drain(warehouse)
        backfill(warehouse, tables)
        for _ in arrivals:
            job.drain(warehouse)
    return _read_entities_with_version(warehouse, "last_modified", "timestamp")


STREAM_WITH_BACKFILL_SQL = f"""
WITH {sql.FULL_LOAD_RECORDS}, {sql.OBJECTS}, versions AS (SELECT * FROM change_feed UNION ALL BY NAME SELECT * FROM taken)
{sql.select_updated_objects(sql.select_latest_per_key("versions WHERE id != ''"), "last_modified")}"""


def stream_identity_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the identity table current from the feed. Returns it; added links have no `old_id`."""
    tables, warehouse = set_up_trial(spark, data_dir, LINKS_TABLE)
    types = ContentTypes.read(tables[CONTENT_TYPES_TABLE])
    replay_table(
        tables,
        "change_feed",
        lambda feed: targets.identity_updates(feed, types),
        warehouse,
    )
    return read_committed_links(warehouse, get_max_link_id(tables[LINKS_TABLE]))


STREAMED_LINKS_SQL = f"WITH {sql.build_synced_links_cte('change_feed', sql.NEWEST_FIRST)} SELECT * FROM synced_links"


def stream_restart_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill on the current lookup, whose delivery counts would show any batch applied twice.

    Besides the restarts between batches, the second batch is made to fail after its commit, before Spark has
    saved its progress, so that it is offered again.
    """
    tables, warehouse = set_up_trial(spark, data_dir)

    def stop(*_: object) -> None:
        raise PlannedStop("after the commit")

    with Staging(spark) as staging:
        feed = Replay(tables, "change_feed", staging)
        job = changes.current_lookup(feed.stream)
        for delivery in feed.arrivals():
            if delivery == 1:
                try:
                    replace(job, steps=[*job.steps, stop]).drain(warehouse)
                except StreamingQueryException as failure:
                    if PlannedStop.__name__ not in str(failure):
                        raise
            job.drain(warehouse)
        job.drain(warehouse)
    return warehouse.snapshot()[changes.CURRENT_LOOKUP].select(
        "model", "id", "crm_id", "last_modified", "deliveries"
    )


CURRENT_LOOKUP_SQL = f"""
SELECT DISTINCT ON (model, id) model, id, crm_id, last_modified,
       count(*) OVER (PARTITION BY model, id) AS deliveries
FROM change_feed WHERE id IS NOT NULL ORDER BY {sql.NEWEST_FIRST}"""


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and archive CSV extracts as they arrive. Returns the entity rows, each with its winning file."""
    tables, warehouse = set_up_trial(spark, data_dir, *ENTITY_TABLES)
    replay_table(tables, "landed_files", targets.file_updates, warehouse)
    return _read_entities_with_version(warehouse, "file_name", "string")


STREAM_LANDED_FILES_SQL = f"WITH {sql.FILES}, {sql.OBJECTS} {sql.select_updated_objects('file_winners', 'file_name')}"


def stream_result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect result pages in any order. Returns the records of the answers that became complete."""
    tables, warehouse = set_up_trial(spark, data_dir)
    replay_table(tables, "result_pages", result_sets.complete_answers, warehouse)
    records = result_sets.get_complete_set_records(warehouse.snapshot())
    return records.select("entity", "as_at", "page_no", "crm_id", "id", "name")


STREAM_RESULT_SETS_SQL = f"""
WITH {sql.PAGES}
SELECT entity, as_at, page_no, item ->> 'Id' AS crm_id, item ->> 'external_id__c' AS id, item ->> 'Name' AS name
FROM complete_records"""


def stream_land_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each change once, although overlapping runs and retries deliver it again."""
    tables, warehouse = set_up_trial(spark, data_dir)
    replay_table(tables, "change_feed", changes.distinct_changes, warehouse)
    return warehouse.snapshot()[changes.LANDED_CHANGES].drop("change_hash")


DISTINCT_CHANGES_SQL = "SELECT DISTINCT * EXCLUDE (as_at) FROM change_feed"


def stream_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep statistics per run and model while the changes stream in."""
    tables, warehouse = set_up_trial(spark, data_dir)
    replay_table(tables, "change_feed", changes.live_statistics, warehouse)
    return warehouse.snapshot()[changes.LIVE_STATS]


STREAM_RUN_STATS_SQL = """
SELECT as_at, model, count(*) AS records, count(*) - count(id) AS null_keys,
       min(last_modified) AS oldest_change, max(last_modified) AS newest_change
FROM change_feed GROUP BY ALL"""


def stream_parent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each streamed domain change with the id and name of its owner."""
    tables, warehouse = set_up_trial(spark, data_dir)
    replay_table(
        tables,
        "change_feed",
        lambda feed: changes.enrich_with_owners(feed, tables["crm_accounts"]),
        warehouse,
    )
    return warehouse.snapshot()[changes.DOMAIN_CHANGES]


STREAM_PARENT_LOOKUP_SQL = """
SELECT crm_id, f.id, organisation__c, f.last_modified, as_at,
       if(a.id IS NULL, NULL, {'id': a.id, 'name': a.name}) AS organisation__r
FROM change_feed f LEFT JOIN crm_accounts a ON a.id = organisation__c WHERE model = 'domain'"""


def stream_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the list of organisations without domains current from the feed, and return it."""
    tables, warehouse = set_up_trial(spark, data_dir)
    orphans.initialize_orphan_tables(warehouse, tables)
    replay_table(tables, "change_feed", orphans.orphan_updates, warehouse)
    return orphans.get_orphan_accounts(warehouse.snapshot())


STREAM_ORPHANS_SQL = """
WITH versions AS (
    SELECT crm_id, organisation__c, last_modified FROM change_feed WHERE model = 'domain'
    UNION ALL SELECT id, organisation__c, last_modified FROM crm_domains),
owners AS (
    SELECT DISTINCT ON (crm_id) organisation__c FROM versions
    ORDER BY last_modified DESC NULLS LAST, organisation__c DESC NULLS LAST)
SELECT id AS crm_id, external_id__c AS object_id, name FROM crm_accounts ANTI JOIN owners ON organisation__c = id"""
