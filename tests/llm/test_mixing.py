from collections import Counter
from random import Random

import pytest

from linkwright.llm.mixing import apply_mix, plan_mix, assign_round_robin_weights
from tests.llm.corpus import make_edge_case_rows, add_conflicting_columns, split_words
from tests.support import to_multiset

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(frame):
    sources = ["", "B", "a", "￠", "😀", None]
    docs = frame(
        SOURCE_DOCS_SCHEMA, *[(1, "x", source) for source in sources[::-1] * 2]
    )
    assert to_multiset(assign_round_robin_weights(docs, [3, 1, 2, 5])) == to_multiset(
        zip(sources, [3, 1, 2, 5, 3, 1])
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(frame):
    sizes = {"tiny": 10, "small": 150, "large": 400, None: 440, "unweighed": 0}
    docs = frame(
        SOURCE_DOCS_SCHEMA,
        *[(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    )
    weights = frame(
        WEIGHTS_SCHEMA,
        ("tiny", 4),
        ("small", 1),
        ("large", 1),
        ("large", 0.5),
        (None, 1),
        ("absent", 9),
    )
    targets = dict(
        plan_mix(docs, weights, volume=1.5).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"tiny": 20, "small": 300, "large": 708, None: 472, "unweighed": 0}
    )


def test_deep_tree_sampling_meets_targets_and_is_unbiased_and_partition_independent(
    frame, any_size
):
    random = Random(0)
    rows = [
        (
            n,
            "w " * random.choice([0, 2, 9, 60]),
            random.choice(["hot", "hot", "b", None]),
        )
        for n in range(6000)
    ]
    docs = frame(SOURCE_DOCS_SCHEMA, *rows)
    weights = frame(WEIGHTS_SCHEMA, ("hot", 6), ("b", 1), (None, 3))
    plan_rows = plan_mix(docs, weights, fan_in=8).collect()
    assert sorted(row.doc_id for row in plan_rows) == list(range(6000))
    assert to_multiset(plan_mix(docs.repartition(5), weights, fan_in=8)) == to_multiset(
        plan_rows
    )
    for source in ("hot", "b", None):
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 30
        )
        assert {row.copies for row in source_rows if row.size} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        for size in (2, 9, 60):
            copies = [row.copies for row in source_rows if row.size == size]
            assert sum(copies) / len(copies) == pytest.approx(sampling_rate, abs=0.15)


def test_apply_mix_replicates_edge_case_rows_as_planned_and_preserves_columns(odd_docs):
    with_source_df = odd_docs.selectExpr(
        "*", "if(doc_id % 2 = 0, 'even', NULL) AS source"
    )
    docs = add_conflicting_columns(with_source_df, "copies", "origin", "col")
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, [1]), volume=1.5)
    sizes = Counter()
    for doc_id, text in make_edge_case_rows():
        sizes[doc_id] += len(split_words(text))
    assert to_multiset(plan_df.select("doc_id", "size")) == to_multiset(sizes.items())
    copies = dict(plan_df.select("doc_id", "copies").collect())
    mixed_df = apply_mix(docs, plan_df)
    assert all(
        0 <= copies[doc_id] <= (2 if size else 0) for doc_id, size in sizes.items()
    )
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df.select("doc_id", "text")) == to_multiset(
        row for row in make_edge_case_rows() for _ in range(copies[row[0]])
    )


def test_empty_input_returns_empty_plan(frame):
    assert (
        plan_mix(
            frame(SOURCE_DOCS_SCHEMA),
            assign_round_robin_weights(frame(SOURCE_DOCS_SCHEMA), [1]),
        ).collect()
        == []
    )
