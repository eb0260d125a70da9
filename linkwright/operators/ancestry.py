"""Resolve root ancestors in a parent-child hierarchy by pointer jumping."""

from pyspark.sql import DataFrame

from linkwright.operators.frames import union_all
from linkwright.operators.joins import fits_broadcast, lookup
from linkwright.storage.staging import Staging

# Broadcast joins need no shuffle, so one iteration can make several jumps.
_BROADCAST_JUMPS = 3


def find_roots(nodes_df: DataFrame, staging: Staging) -> DataFrame:
    """Return each node's root `label` and distance in `steps`, given `node`, `parent` and `label` columns.

    A root is a node whose parent is null or unknown. If a path reaches a cycle, `label` and `steps` are null.
    Each iteration at least doubles the distance covered, so a million-node chain needs twenty, and rewrites
    only the unresolved paths. The result is backed by `staging`.
    """
    paths_df = nodes_df.selectExpr(
        "node", "parent", "label", "0L AS steps", "node AS lowest"
    )
    active_df = paths_df.filter("parent IS NOT NULL")
    resolved_dfs = [paths_df.filter("parent IS NULL")]
    while True:
        parent_paths_df = paths_df.selectExpr(
            "node AS parent", "struct(parent, label, steps, lowest) AS onward"
        )
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(parent_paths_df) else 1):
            active_df = _jump_pointers(active_df, parent_paths_df)
        extended_df, counts = staging.keep_counting(
            active_df,
            open="count(parent)",
            arrived="count_if(parent IS NULL AND steps IS NOT NULL)",
        )
        active_df = extended_df.filter("parent IS NOT NULL")
        resolved_dfs.append(extended_df.filter("parent IS NULL"))
        # Acyclic paths exist at every length up to the maximum, so if none reached a root, only cycles remain.
        if not counts["open"] or not counts["arrived"]:
            return union_all([*resolved_dfs, active_df.select("node")]).select(
                "node", "label", "steps"
            )
        paths_df = extended_df.unionByName(paths_df.filter("parent IS NULL"))
        if not fits_broadcast(paths_df):
            # Prune the lookup table: later iterations only reach nodes that an active path currently points to.
            frontier_df = active_df.selectExpr("parent AS node").distinct()
            paths_df = staging.keep(paths_df.join(frontier_df, "node", "left_semi"))


def _jump_pointers(active_df: DataFrame, parent_paths_df: DataFrame) -> DataFrame:
    """Extend each path with its parent's path. If both have the same minimum node, there is a cycle."""
    has_cycle = "onward.lowest = lowest"
    return lookup(active_df, parent_paths_df, ["parent"]).selectExpr(
        "node",
        f"if({has_cycle}, NULL, onward.parent) AS parent",
        f"if(onward IS NULL, label, if({has_cycle}, NULL, onward.label)) AS label",
        f"if(onward IS NULL, steps, if({has_cycle}, NULL, steps + 1 + onward.steps)) AS steps",
        "if(onward.parent IS NULL, NULL, least(lowest, onward.lowest)) AS lowest",
    )
