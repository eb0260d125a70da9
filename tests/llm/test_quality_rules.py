from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
import pytest

from linkwright.llm import queries
from linkwright.llm.quality_rules import QualityRule, apply_rules
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference_on_edge_cases(odd_docs):
    result_df = apply_rules(
        add_conflicting_columns(
            odd_docs, "words", "counts", "body", "i", "n_words", "passed"
        )
    )
    assert to_multiset(
        result_df.select("doc_id", *COUNT_COLUMNS, "words")
    ) == to_multiset(
        (doc_id, *compute_expected_counts(text), "clash")
        for doc_id, text in make_edge_case_rows()
    )


def test_each_low_quality_text_fails_only_its_matching_rule(frame):
    words = prose(Random(1), 300).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 300, 10)]
    text_by_rule = {
        "": "\n".join(lines),
        "n_words": lines[0],
        "mean_word_length": " ".join(
            word * 5 if len(word) > 4 else word for word in words
        ),
        "symbol_ratio": " ".join(
            word + "#" if len(word) > 4 else word for word in words
        ),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 4),
        "repeat_word_ratio": " ".join(words * 2),
        "dup_line_ratio": "\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    for row in apply_rules(
        frame("rule string, text string", *text_by_rule.items())
    ).collect():
        assert (row.failed_rules, row.passed) == (row.rule.split(), not row.rule)


def test_thresholds_are_inclusive_and_null_ratios_pass(frame):
    docs_df = frame(DOCS_SCHEMA, (1, "a# b"), (2, "a# b#"), (3, None))
    result_df = apply_rules(docs_df, [QualityRule("symbol_ratio", least=0.5, most=0.5)])
    assert to_multiset(result_df.select("doc_id", "passed")) == to_multiset(
        [(1, True), (2, False), (3, True)]
    )
    assert to_multiset(apply_rules(docs_df, [], []).select("passed")) == {(True,): 3}
    assert apply_rules(frame(DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="no such measures"):
        apply_rules(docs_df, [QualityRule("beauty", least=1)])


def test_query_matches_reference_sql_and_splits_text_once_in_jvm(spark, data_root):
    result_df = queries.quality_rules(spark, str(data_root / "sf0.01"))
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.01/documents.parquet")
        ).create_view("documents")
        expected = pa.table(connection.sql(queries.TEXT_MEASURES_SQL))
    assert to_multiset(result_df.select(expected.column_names)) == to_multiset(expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    plan = get_physical_plan(result_df)
    assert (
        plan.count("sort_array") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
