"""Reports on past runs and link history, derived from the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame

from linkwright.entities import SYNCED_MODELS, VERSION_COLUMN
from linkwright.functions.expressions import literal, is_in
from linkwright.functions.keys import OBJECT_KEY, RECORD_KEY, is_non_empty
from linkwright.operators.components import connected_components
from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup
from linkwright.operators.numbering import assign_row_numbers
from linkwright.operators.periods import build_validity_periods
from linkwright.storage.staging import Staging

_IS_SYNCED_MODEL = is_in("model", SYNCED_MODELS)


def run_quality(feed: DataFrame, staging: Staging) -> DataFrame:
    """Count each run's new, redelivered, late-arriving (`late`) and future-dated (`ahead`) record versions."""
    run_counts = aggregate(
        feed,
        ["as_at"],
        delivered="count(*)",
        undated=f"count_if({VERSION_COLUMN} IS NULL)",
    )
    numbered_runs, _ = assign_row_numbers(run_counts, ["as_at"], staging)
    previous_runs = numbered_runs.selectExpr(
        "position + 1 AS position", "as_at AS previous_as_at"
    )
    runs = staging.keep(numbered_runs.join(previous_runs, "position", "left"))
    versions = aggregate(
        feed.filter(f"{VERSION_COLUMN} IS NOT NULL"),
        [*RECORD_KEY, VERSION_COLUMN],
        as_at="min(as_at)",
    )
    run_versions = lookup(
        versions.select("as_at", VERSION_COLUMN),
        runs.select("as_at", "previous_as_at"),
        ["as_at"],
        like=feed,
    )
    new_version_counts = aggregate(
        run_versions,
        ["as_at"],
        fresh="count(*)",
        late=f"count_if({VERSION_COLUMN} <= previous_as_at)",
        ahead=f"count_if({VERSION_COLUMN} > as_at)",
    )
    return runs.join(new_version_counts, "as_at", "left").selectExpr(
        "as_at",
        "previous_as_at",
        "delivered",
        "undated",
        "coalesce(fresh, 0) AS new_versions",
        "delivered - undated - coalesce(fresh, 0) AS repeats",
        "coalesce(late, 0) AS late",
        "coalesce(ahead, 0) AS ahead",
    )


def link_periods(feed: DataFrame) -> DataFrame:
    """Return the validity periods of each application object's links to CRM records."""
    versioned = feed.filter(
        f"{_IS_SYNCED_MODEL} AND id IS NOT NULL AND {VERSION_COLUMN} IS NOT NULL"
    )
    return build_validity_periods(
        versioned, OBJECT_KEY, VERSION_COLUMN, "crm_id"
    ).select("model", "id", "valid_from", "valid_to", "crm_id")


def get_changes_between(
    feed: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Compare the feed as of two delivery times and return records that were added or changed key or owner."""
    state_expr = f"struct({VERSION_COLUMN}, as_at, id, organisation__c AS owner)"
    states = aggregate(
        feed.filter(f"{_IS_SYNCED_MODEL} AND as_at <= {literal(new_time)}"),
        RECORD_KEY,
        old=f"max(if(as_at <= {literal(old_time)}, {state_expr}, NULL))",
        new=f"max({state_expr})",
    )
    return states.filter(
        "old IS NULL OR NOT (old.id <=> new.id AND old.owner <=> new.owner)"
    ).selectExpr(
        "model",
        "crm_id",
        "if(old IS NULL, 'added', 'changed') AS change",
        "old.id AS old_id",
        "new.id AS new_id",
        "old.owner AS old_owner",
        "new.owner AS new_owner",
    )


def tangles(feed: DataFrame, staging: Staging) -> DataFrame:
    """Cluster application ids connected by shared CRM ids, labelling each cluster with its smallest id.

    Each CRM id is first mapped to its smallest application id (its anchor). One-to-one pairs then produce
    no edges, so connected components only runs on the remaining ids.
    """
    id_pairs = feed.filter(f"{_IS_SYNCED_MODEL} AND {is_non_empty('id')}").select(
        "id", *RECORD_KEY
    )
    anchors = aggregate(id_pairs, RECORD_KEY, anchor="min(id)")
    anchored_pairs = staging.keep(
        lookup(id_pairs.distinct(), anchors, RECORD_KEY, "inner", like=id_pairs)
    )
    edges = anchored_pairs.filter("id != anchor").selectExpr(
        "model || ' ' || id AS a", "model || ' ' || anchor AS b"
    )
    app_ids = aggregate(anchored_pairs, OBJECT_KEY, anchored="count_if(id = anchor)")
    components = connected_components(edges, staging)
    nodes = app_ids.selectExpr("*", "model || ' ' || id AS node").join(
        components, "node", "left"
    )

    singletons = nodes.filter("component IS NULL").selectExpr(
        "model", "id", "id", "1L", "anchored"
    )
    connected_nodes = nodes.filter("component IS NOT NULL").drop("node")
    clusters = aggregate(
        connected_nodes,
        ["component"],
        cluster_id="min(id)",
        app_ids="count(*)",
        crm_ids="sum(anchored)",
    )
    members = lookup(connected_nodes, clusters, ["component"], "inner", like=components)
    return members.select("model", "id", "cluster_id", "app_ids", "crm_ids").union(
        singletons
    )
