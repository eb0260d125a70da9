from itertools import combinations
from random import Random

import numpy as np
import pytest

from linkwright.llm import near_duplicates
from linkwright.llm.minhash import CirculantMinHash, SimilaritySettings
from linkwright.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.llm.corpus import (
    DOCS_SCHEMA,
    mutate_text,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_max_partition_share, settings


def cluster_by_brute_force(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    shingles.pop(None, None)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and b not in groups[a]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_percent * len(shingles[a] | shingles[b])
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return to_multiset(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles
    )


def make_numbered_text(start, num_shingles):
    return " ".join(f"w{n}" for n in range(start, start + num_shingles + 4))


def test_signature_match_rate_estimates_jaccard_similarity():
    hasher = CirculantMinHash(64, 16, seed=0)
    shingles = np.random.default_rng(0).integers(1 << 62, size=2000)
    matches = hasher.signature(shingles[:1600]) == hasher.signature(shingles[400:])
    assert matches.mean() == pytest.approx(0.6, abs=0.05)


def test_low_threshold_uses_fewer_rows_per_band_and_finds_all_pairs(frame):
    assert [
        SimilaritySettings(threshold_percent).rows
        for threshold_percent in (100, 85, 80, 70, 60)
    ] == [6, 6, 6, 3, 2]
    rows = [
        (2 * pair + side, make_numbered_text(200 * pair + 20 * side, 80))
        for pair in range(50)
        for side in (0, 1)
    ]
    assert to_multiset(
        find_duplicate_groups(frame(DOCS_SCHEMA, *rows), SimilaritySettings(60))
    ) == to_multiset((n, 80, n - n % 2) for n in range(100))
    with pytest.raises(ValueError, match="use more"):
        SimilaritySettings(10)


def test_edge_case_rows_match_brute_force(odd_docs):
    docs = add_conflicting_columns(
        odd_docs, "made", "digest", "hub", "component_id", "first"
    )
    expected = cluster_by_brute_force(make_edge_case_rows(), 80)
    assert to_multiset(find_duplicate_groups(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and to_multiset(
        deduplicated_df.select("doc_id")
    ) == to_multiset({row[2:] for row in expected})


def test_chains_borderline_pairs_and_sparse_clusters_match_brute_force_with_small_blocks(
    frame, any_size
):
    random = Random(1)
    base_text = prose(random, 150)
    boilerplate = prose(random, 60)
    texts = [mutate_text(random, base_text, random.randint(1, 4)) for _ in range(150)]
    texts += [
        " ".join(base_text.split()[offset : offset + 125]) for offset in range(0, 25, 3)
    ]
    texts += [
        f"{boilerplate} {prose(random, random.randint(1, 25))}" for _ in range(60)
    ]
    texts += [make_numbered_text(7 * step, 100) for step in range(40)]
    texts += [
        make_numbered_text(1000, 100),
        make_numbered_text(1000, 85),
        make_numbered_text(2000, 100),
        make_numbered_text(2000, 84),
    ]
    texts += [texts[0].upper()] * 120
    rows = list(zip(random.sample(range(-500, 500), len(texts)), texts))
    assert to_multiset(
        find_duplicate_groups(
            frame(DOCS_SCHEMA, *rows), SimilaritySettings(85), block_size=5000
        )
    ) == cluster_by_brute_force(rows, 85)


def test_large_near_duplicate_cluster_needs_only_hub_comparisons(frame, monkeypatch):
    random = Random(2)
    original_tiles = near_duplicates._tiles
    tile_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: tile_counts.append((tiles_df := original_tiles(*args)).count())
        or tiles_df,
    )
    base_text = prose(random, 150)
    rows = enumerate(
        [
            base_text,
            *(
                mutate_text(random, base_text, random.randint(1, 2))
                for _ in range(3000)
            ),
        ]
    )
    assert to_multiset(
        find_duplicate_groups(frame(DOCS_SCHEMA, *rows), SimilaritySettings(85)).select(
            "component_id"
        )
    ) == {(0,): 3001}
    assert tile_counts == [0]


def test_skewed_bucket_is_distributed_across_partitions(spark, staging, no_broadcast):
    sketches_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "binary(string(id)) AS digest",
        "100L AS size",
        "array(if(id < 10000, 0, id DIV 2)) AS buckets",
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        shared_buckets_df = near_duplicates._find_shared_buckets(
            sketches_df, SimilaritySettings(), staging
        )
        assert to_multiset(shared_buckets_df.select("others")) == {
            (9999,): 10_000,
            (1,): 20_000,
        }
        assert get_max_partition_share(shared_buckets_df) < 0.15


def test_collapses_duplicate_ids_and_handles_empty_input(frame):
    rows = [
        (1, make_numbered_text(0, 9)),
        (1, make_numbered_text(50, 9)),
        (2, make_numbered_text(0, 10)),
        (3, make_numbered_text(50, 10)),
    ]
    assert to_multiset(find_duplicate_groups(frame(DOCS_SCHEMA, *rows))) in [
        cluster_by_brute_force([retained_row, *rows[2:]], 80)
        for retained_row in rows[:2]
    ]
    assert find_duplicate_groups(frame(DOCS_SCHEMA)).collect() == []
