import numpy as np
import pyarrow.parquet as pq
import pytest

from linkwright.llm import queries
from linkwright.llm.dimension_scan import DimensionScan, normalise_vectors
from linkwright.llm.neighbours import IndexSettings, VectorIndex, build_index
from tests.llm.corpus import add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors, query_ids, k):
    """Return recall@k against a brute-force search, asserting that results are ranked and scores are exact."""
    hits = 0
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        true_neighbours = [
            n for n in np.lexsort((np.arange(len(vectors)), -scores)) if n != query_id
        ][:k]
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_results] == list(range(1, k + 1))
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_results] == [
            scores[row.vec_id] for row in query_results
        ]
        hits += len({row.vec_id for row in query_results} & set(true_neighbours))
    return hits / (k * len(query_ids))


def test_dimension_scan_prunes_distant_candidates_and_keeps_near_ones():
    scan = DimensionScan.of(64, 16, 0.01, seed=0)
    unit_vectors = normalise_vectors(np.random.default_rng(1).normal(size=(300, 64)))[0]
    blocks = scan.vectors(
        np.arange(300), unit_vectors, scan.rotate(unit_vectors)
    ).blocks
    distances = 2 - 2 * unit_vectors @ unit_vectors.T
    assert 0.96 < len(scan.survivors(blocks, blocks, distances)[0]) / distances.size < 1
    assert (
        len(scan.survivors(blocks[:2], blocks[:2], distances / 2)[0]) / distances.size
        < 0.1
    )


def test_recall_on_clusters_with_mixed_norms_and_duplicate_vectors(
    spark, frame, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(12, 40))[rng.integers(12, size=1500)]
        + rng.normal(size=(1500, 40)) / 2
    )
    vectors *= rng.uniform(0.2, 3, size=(1500, 1))
    vectors[::3] = 3 * vectors[0]
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    build_index(
        vectors_df,
        str(tmp_path),
        IndexSettings(max_samples=500, shard_rows=100, slice_rows=8),
    )
    index = VectorIndex(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    results_df = index.search(queries_df, k=10)
    recall = compute_recall(results_df.collect(), vectors, range(0, 1500, 50), 10)
    assert recall >= 0.9 and index.measure_recall(
        queries_df, results_df, k=10
    ) == pytest.approx(recall)


def test_finds_high_norm_vectors_missing_from_sample(frame):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(15, 32))[rng.integers(15, size=4000)]
        + rng.normal(size=(4000, 32)) / 3
    )
    vectors[1::500] *= 50
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    results_df = build_index(
        vectors_df, settings=IndexSettings(max_samples=200)
    ).search(vectors_df.filter("vec_id % 50 = 0"), k=3)
    assert compute_recall(results_df.collect(), vectors, range(0, 4000, 50), 3) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = add_conflicting_columns(
        frame(
            VECTORS_SCHEMA,
            *valid_rows,
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, 10)
        ),
        "vector",
        "list",
        "score",
    )
    results = sorted(build_index(vectors_df).search(vectors_df, k=20).collect())
    assert results[:3] == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)]
    assert [row.query_id for row in results] == sorted([1, 2, 3, 4] * 3)


def test_search_returns_empty_without_candidates_or_queries(frame):
    single_row_df = frame(VECTORS_SCHEMA, (1, [1.0]))
    empty_df = frame(VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert build_index(vectors_df).search(queries_df, k=3).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_nearest_neighbours_query_reaches_90_percent_recall(spark, data_root, scale):
    table = pq.read_table(data_root / scale / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_neighbours(spark, str(data_root / scale)).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9
