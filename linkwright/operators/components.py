"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration merges
every node into the neighbour with the lowest hash. This takes one min aggregation per node and two lookup joins,
so adjacency lists are never materialised, and even a long chain shrinks by a constant factor per iteration.
"""

from pyspark.sql import DataFrame

from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup
from linkwright.storage.staging import Staging


def connected_components(edges_df: DataFrame, staging: Staging) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges between `a` and `b`.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted. The result
    is backed by `staging`.
    """
    leader_dfs: list[DataFrame] = []
    while True:
        canonical_df = (
            edges_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges_df, counts = staging.keep_counting(canonical_df)
        if not counts["rows"]:
            break
        leader_dfs.append(staging.keep(_elect_leaders(edges_df, seed=len(leader_dfs))))
        edges_df = _contract_edges(edges_df, leader_dfs[-1])

    labels_df = (leader_dfs.pop() if leader_dfs else edges_df).toDF("node", "component")
    for leaders_df in reversed(leader_dfs):
        joined_df = lookup(
            leaders_df, labels_df.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels_df = staging.keep(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels_df


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS offer"
    )
    return aggregate(
        candidates_df, ["node"], leader=f"min_by(offer, xxhash64({seed}, offer))"
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    joined_df = edges_df
    for endpoint in ("a", "b"):
        joined_df = lookup(
            joined_df,
            leaders_df.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            "inner",
            like=edges_df,
        )
    return joined_df.selectExpr("a_leader AS a", "b_leader AS b")
