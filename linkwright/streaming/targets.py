"""Streaming jobs that keep the application's tables up to date.

Each updated row stores its source version, so a late or duplicate change never overwrites a newer
one, and the result is independent of arrival order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from linkwright.entities import SYNCED_ENTITIES, VERSION_COLUMN, EntitySpec
from linkwright.functions.expressions import is_in
from linkwright.operators.frames import union_all
from linkwright.plans.apply import (
    ApplyReport,
    ChangeBatch,
    build_batch_from_files,
    write_change_batch,
)
from linkwright.plans.identity import get_max_link_id, plan_links
from linkwright.plans.lookups import (
    LINK_KEY,
    LINKS_TABLE,
    REJECTED_LOOKUP_TABLE,
    ValidatedLookup,
    ContentTypes,
)
from linkwright.plans.quarantine import SKIPPED_FILES_TABLE
from linkwright.session import run_concurrently
from linkwright.storage.landing import LOOKUP_COLUMNS
from linkwright.storage.staging import Staging
from linkwright.storage.warehouse import Transaction
from linkwright.streaming.runner import StreamJob

ARCHIVED_FILES = "archived_files"
FIRST_LINKS = "first_links"


def entity_updates(
    feed: DataFrame, specs: Sequence[EntitySpec] = SYNCED_ENTITIES
) -> StreamJob:
    """Build a job that updates all entity tables from the change feed in a single commit per batch."""
    columns = dict.fromkeys(name for spec in specs for name in spec.applied_columns)
    changes_df = feed.filter(is_in("model", [spec.model for spec in specs])).select(
        "model", *columns, VERSION_COLUMN
    )

    def apply_changes(tx: Transaction, batch: DataFrame) -> ApplyReport:
        return write_change_batch(tx, ChangeBatch(batch, specs=specs), versioned=True)

    return StreamJob("entity_updates", changes_df, [apply_changes])


def identity_updates(feed: DataFrame, types: ContentTypes) -> StreamJob:
    """Build a job that upserts identity links from the change feed. Existing links keep their IDs.

    Links are stored by ID but looked up by object, so the job maintains an index by object (`first_links`) and
    the maximum link ID. Both are recomputed only after another job has modified the links.
    """

    def upsert_links(tx: Transaction, batch: DataFrame) -> ApplyReport:
        validated = ValidatedLookup(batch, types)
        max_link_id = _refresh_link_index(tx, types)
        existing_links_df = tx.matching(
            FIRST_LINKS, validated.staged.select(*LINK_KEY)
        ).selectExpr("*", "string(NULL) AS crm_id")
        with Staging(tx.spark) as staging:
            plan = plan_links(validated, existing_links_df, staging, max_link_id)
            new_links_df = plan.links.filter(f"id > {max_link_id}").select(
                *LINK_KEY, "id"
            )
            jobs = {
                "links": lambda: plan.write(tx, versioned=True),
                "index": lambda: tx.append(FIRST_LINKS, new_links_df, LINK_KEY),
                "last_id": lambda: get_max_link_id(new_links_df),
                "rejected": lambda: tx.append(
                    REJECTED_LOOKUP_TABLE, validated.rejected
                ),
            }
            results = run_concurrently(tx.spark, jobs)
        tx.state[FIRST_LINKS] = {
            "of": _get_index_dependencies(tx, types),
            "last_id": max(max_link_id, results["last_id"]),
        }
        return ApplyReport(
            {}, {REJECTED_LOOKUP_TABLE: results["rejected"]}, results["links"]
        )

    return StreamJob(
        "identity_updates", feed.select(*LOOKUP_COLUMNS, VERSION_COLUMN), [upsert_links]
    )


def file_updates(
    files: DataFrame,
    specs: Sequence[EntitySpec] = SYNCED_ENTITIES,
    within_file: Sequence[str] = (),
) -> StreamJob:
    """Build a job that applies incoming CSV extracts and archives them once the changes are committed.

    Precedence follows `build_batch_from_files`. Files whose model is not in `specs` are recorded in
    `skipped_files` as unlisted and left in place.
    """
    is_listed = is_in("model", [spec.model for spec in specs])

    def apply_files(tx: Transaction, batch: DataFrame) -> ApplyReport:
        unlisted_df = batch.filter(f"NOT {is_listed}").selectExpr(
            "file_name", "model", "'unlisted' AS reason"
        )
        with Staging(tx.spark) as staging:
            change_batch = build_batch_from_files(batch, specs, staging, within_file)
            skipped = {
                SKIPPED_FILES_TABLE: union_all(
                    [change_batch.set_aside[SKIPPED_FILES_TABLE], unlisted_df]
                )
            }
            return write_change_batch(
                tx,
                replace(change_batch, set_aside=skipped, streamed=True),
                versioned=True,
            )

    def archive_files(tx: Transaction, batch: DataFrame) -> int:
        return tx.append(
            ARCHIVED_FILES, batch.filter(f"{is_listed} AND body IS NOT NULL")
        )

    return StreamJob("file_updates", files, [apply_files, archive_files])


def _refresh_link_index(tx: Transaction, types: ContentTypes) -> int:
    """Rebuild `first_links` if it is missing or stale, and return the maximum link ID."""
    index_state = tx.state.get(FIRST_LINKS)
    if index_state and index_state["of"] == _get_index_dependencies(tx, types):
        return index_state["last_id"]
    tx.replace(
        FIRST_LINKS,
        types.first_links(tx[LINKS_TABLE]).selectExpr(*LINK_KEY, "link_id AS id"),
    )
    return get_max_link_id(tx[LINKS_TABLE])


def _get_index_dependencies(tx: Transaction, types: ContentTypes) -> list:
    """Return the values used to detect a stale index. Any change to a table changes its storage folders."""
    links_table = tx.stored(LINKS_TABLE)
    return [links_table.folders, links_table.patches, types.ids]
