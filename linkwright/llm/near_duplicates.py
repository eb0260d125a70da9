"""Cluster near-duplicate documents without enumerating all pairs within a group.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each member of a MinHash bucket with the bucket's hub, the member with the most collisions overall.
   This takes linear time and resolves a dense cluster of near-duplicates of any size.
3. Compare members of the same hub that are still unconnected, as they may be similar to each other. Prune those
   with too many shingles found in no other document, and split the rest into blocks. Block pairs are compared in
   tasks of bounded size that return only spanning edges, so no bucket is capped and no collision is skipped.
4. Compute connected components over the edges.

Every edge is verified against the full shingle sets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.minhash import (
    SimilaritySettings,
    compute_shingle_sets,
    compute_sketches,
)
from linkwright.llm.ragged import Ragged
from linkwright.operators.components import connected_components
from linkwright.operators.frames import aggregate
from linkwright.operators.joins import lookup
from linkwright.storage.staging import Staging

# Per-document overhead in shingles, so that the block size also bounds the number of documents per block.
_DOCUMENT_WEIGHT = 256
_SHINGLES_PER_PRODUCT = 4096


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = 1 << 18,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the smallest id in its duplicate group.

    Shingles are word n-grams over the full text, with ASCII letters lowercased; a text with fewer than n words
    is one shingle. The similarity threshold is inclusive. A task holds two blocks of about `block_size` shingles.

    A text that is null or has no words has no shingles and forms a singleton group. Rows with a null id are
    dropped. Rows with the same id count as one document; if their texts differ, one is chosen deterministically.
    Empty input gives empty output, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    with Staging(spark) as scratch:
        sketches = scratch.keep(compute_sketches(texts, similarity))
        members = scratch.keep(
            _assign_hubs(
                scratch.keep(_find_shared_buckets(sketches, similarity, scratch))
            )
        )
        candidate_ids = scratch.keep(
            members.selectExpr("explode(array(doc_id, hub)) AS doc_id").distinct()
        )
        sets = scratch.keep(
            compute_shingle_sets(
                texts.join(candidate_ids, "doc_id", "left_semi"), similarity
            )
        )

        hub_edges = scratch.keep(_find_edges_to_hubs(members, sets, similarity))
        member_edges = _find_edges_between_members(
            _find_unresolved_members(members, hub_edges, scratch),
            sets,
            similarity,
            block_size,
            scratch,
        )
        components = connected_components(
            hub_edges.selectExpr("doc_id AS a", "hub AS b").union(member_edges), scratch
        )

        min_ids = lookup(
            components,
            aggregate(components, ["component"], least="min(node)"),
            ["component"],
        )
        representatives = aggregate(
            sketches.filter("size > 0"), ["digest"], node="min(doc_id)"
        ).join(min_ids, "node", "left")
        groups = lookup(sketches.drop("buckets"), representatives, ["digest"])
        return Staging(spark).keep(
            groups.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(least, node, doc_id) AS component_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, for each group from `find_duplicate_groups`."""
    canonical_ids = (
        find_duplicate_groups(docs, similarity)
        .filter("doc_id = component_id")
        .selectExpr("doc_id AS first")
    )
    rows = docs.selectExpr("doc_id", "struct(*) AS document")
    return (
        rows.join(canonical_ids, F.expr("doc_id = first"), "left_semi")
        .dropDuplicates(["doc_id"])
        .select("document.*")
    )


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilaritySettings, scratch: Staging
) -> DataFrame:
    """Return each distinct set's smallest `doc_id` with each shared `bucket` and its count of `others`."""
    # Skip very small sets, which can only match their exact duplicates.
    eligible = sketches.filter(f"100 * size >= {similarity.percent} * (size + 1)")
    representatives = aggregate(
        eligible, ["digest"], doc_id="min(doc_id)", buckets="first(buckets)"
    )
    doc_buckets = representatives.selectExpr("explode(buckets) AS bucket", "doc_id")
    bucket_counts = scratch.keep(
        aggregate(doc_buckets, ["bucket"], others="count(*) - 1").filter("others > 0")
    )
    return lookup(
        doc_buckets,
        bucket_counts,
        ["bucket"],
        "inner",
        like=eligible.selectExpr("explode(buckets) AS bucket"),
    )


def _assign_hubs(shared_buckets: DataFrame) -> DataFrame:
    """Pair each `doc_id` with the `hub` of each of its shared buckets and that hub's `collisions` count."""
    with_collisions = shared_buckets.withColumn(
        "collisions", F.expr("sum(others) OVER (PARTITION BY doc_id)")
    )
    hubs = aggregate(
        with_collisions, ["bucket"], best="max(struct(collisions, doc_id AS hub))"
    ).select("bucket", "best.*")
    return (
        lookup(shared_buckets.drop("others"), hubs, ["bucket"], "inner")
        .filter("doc_id != hub")
        .drop("bucket")
        .distinct()
    )


def _find_edges_to_hubs(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    pairs = lookup(members, sets.toDF("hub", "theirs"), ["hub"], "inner").join(
        sets, "doc_id"
    )
    intersection_size = "bigint(size(array_intersect(shingles, theirs)))"
    total_size = "bigint(size(shingles)) + size(theirs)"
    is_similar = f"{100 + similarity.percent} * {intersection_size} >= {similarity.percent} * ({total_size})"
    return pairs.filter(is_similar).select(*members.columns)


def _find_unresolved_members(
    members: DataFrame, hub_edges: DataFrame, scratch: Staging
) -> DataFrame:
    """Return the members of each hub whose members are not all known to be connected.

    Members with the same `family` are already connected. `at_hub` flags those in the hub's own family.
    """
    families = aggregate(
        hub_edges, ["doc_id"], family="max_by(hub, struct(collisions, hub))"
    )
    with_families = lookup(members, families.toDF("hub", "hub_family"), ["hub"]).join(
        families, "doc_id", "left"
    )
    with_families = scratch.keep(
        with_families.selectExpr(
            "hub",
            "doc_id",
            "coalesce(family, doc_id) AS family",
            "coalesce(family, doc_id) = coalesce(hub_family, hub) AS at_hub",
        )
    )
    unresolved_hubs = (
        aggregate(with_families, ["hub"], mixed="min(family) != max(family)")
        .filter("mixed")
        .drop("mixed")
    )
    return lookup(with_families, unresolved_hubs, ["hub"], "left_semi")


def _find_edges_between_members(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilaritySettings,
    block_size: int,
    scratch: Staging,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all similar members of the same hub."""
    percent = similarity.percent
    sets = scratch.keep(sets.join(members, "doc_id", "left_semi"))
    shingles = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    doc_frequencies = aggregate(
        shingles, ["shingle"], doc_id="min(doc_id)", holders="count(*)"
    )
    unshared_counts = aggregate(
        doc_frequencies.filter("holders = 1"), ["doc_id"], private="count(*)"
    )
    sizes = sets.selectExpr("doc_id", "bigint(size(shingles)) AS size").join(
        unshared_counts, "doc_id", "left"
    )
    # Upper bound on the size of a matching set, given how many of the document's shingles occur elsewhere.
    max_match_size = (
        f"(size - coalesce(private, 0)) * {100 + percent} DIV {percent} - size AS reach"
    )
    candidates = sizes.selectExpr("doc_id", "size", max_match_size).filter(
        f"100 * reach >= {percent} * size"
    )

    tiles = _tiles(
        scratch.keep(members.join(candidates, "doc_id")), block_size, scratch
    ).join(sets, "doc_id")
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _compare_tile(tile, percent), "a bigint, b bigint"
    )


def _tiles(members: DataFrame, block_size: int, scratch: Staging) -> DataFrame:
    """Return the block pairs that could contain a new edge, as rows of `tile`, `side` (0 or 1) and `doc_id`.

    Each hub's members are ordered by `at_hub` and size before being split into blocks, so most block pairs can
    be pruned entirely.
    """
    group_keys = ["hub", "at_hub", "size"]
    weight = f"(size + {_DOCUMENT_WEIGHT})"
    group_offsets = aggregate(members, group_keys, alike="count(*)").withColumn(
        "end",
        F.expr(f"sum(alike * {weight}) OVER (PARTITION BY hub ORDER BY at_hub, size)"),
    )
    block_id = F.expr(
        f"(end - (1 + pmod(xxhash64(doc_id), alike)) * {weight}) DIV {block_size}"
    )
    blocks = scratch.keep(
        aggregate(
            lookup(members, group_offsets, group_keys, "inner").withColumn(
                "block", block_id
            ),
            ["hub", "block"],
            ids="collect_list(doc_id)",
            smallest="min(size)",
            reach="max(reach)",
            at_hub="every(at_hub)",
            family="if(min(family) = max(family), min(family), NULL)",
        )
    )
    other_blocks = blocks.filter("NOT at_hub").selectExpr("hub", "struct(*) AS other")
    block_pairs = lookup(blocks, other_blocks, ["hub"], "inner").filter(
        "other.block <= block AND other.smallest <= reach AND smallest <= other.reach"
        " AND (other.family = family) IS NOT TRUE"
    )
    tile_key = "array(hub, other.block, block) AS tile"
    sides = block_pairs.selectExpr(
        tile_key, "posexplode(array(other.ids, ids)) AS (side, ids)"
    )
    return sides.selectExpr("tile", "side", "explode(ids) AS doc_id")


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare the tile's two sides and return edges that span each connected component of similar pairs."""
    sides = [tile.filter(tile["side"].to_numpy() == side) for side in (0, 1)]
    left, right = (Ragged.of_arrow(side["shingles"].combine_chunks()) for side in sides)
    is_similar = (100 + percent) * _compute_intersection_sizes(
        left, right
    ) >= percent * np.add.outer(left.lengths, right.lengths)

    ids, nodes = np.unique(
        np.concatenate([side["doc_id"].to_numpy() for side in sides]),
        return_inverse=True,
    )
    rows, columns = np.nonzero(is_similar)
    edges = np.array([nodes[rows], nodes[len(left) + columns]])
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = ids != ids[roots]
    return pa.table({"a": ids[is_non_root], "b": ids[roots][is_non_root]})


def _compute_intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shared shingles."""
    common = np.intersect1d(left.values, right.values)
    sparse_matrices = []
    for sets in (left, right):
        is_shared = np.isin(sets.values, common)
        sparse_matrices.append(
            (
                len(sets),
                sets.owners()[is_shared],
                np.searchsorted(common, sets.values[is_shared]),
            )
        )

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        matrices = []
        for num_rows, rows, columns in sparse_matrices:
            in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
            matrices.append(
                np.zeros(
                    (num_rows, min(_SHINGLES_PER_PRODUCT, len(common) - start)),
                    np.float32,
                )
            )
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection_sizes
