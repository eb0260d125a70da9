"""Tests for the quality classifier and the language identification network."""

from dataclasses import astuple
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linkwright.llm import queries
from linkwright.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from linkwright.llm.language import fit_language_model
from linkwright.llm.quality_classifier import fit_quality_model, with_statistics
from linkwright.llm.ragged import Ragged
from linkwright.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LANGUAGES,
    OUT_OF_DISTRIBUTION_TEXTS,
    junk,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"
LANG_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def make_quality_docs(seed, count):
    random = Random(seed)
    return [
        (n, (prose if n % 3 else junk)(random, random.randint(20, 300)))
        for n in range(count)
    ]


def make_quality_labels(count):
    return [(n, int(n % 3 > 0)) for n in range(count)]


@pytest.fixture(scope="module")
def quality(spark):
    docs = create_literal_df(spark, make_quality_docs(1, 300), DOCS_SCHEMA)
    labels = create_literal_df(spark, make_quality_labels(300), LABELS_SCHEMA)
    return fit_quality_model(with_statistics(docs), labels)


@pytest.fixture(scope="module")
def language_docs(spark):
    random = Random(2)
    rows = [
        (n, prose(random, 80, lang), lang) for n, lang in enumerate([*LANGUAGES] * 40)
    ]
    return create_literal_df(spark, rows, LANG_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def languages(language_docs):
    return fit_language_model(language_docs, steps=150)


def test_quality_filter_keeps_only_prose_on_unseen_docs(quality, frame):
    filtered_df = quality.keep_good(frame(DOCS_SCHEMA, *make_quality_docs(3, 90)))
    assert to_multiset(filtered_df) == to_multiset(
        row for row in make_quality_docs(3, 90) if row[0] % 3
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_quality_scores_match_regularized_gaussian_posterior(frame):
    features_df = with_statistics(frame(DOCS_SCHEMA, *make_quality_docs(1, 120)))
    noisy_labels = [(None, 1), (0, None), (0, 0), (119, 0), (119, 1), (500, 1)]
    model = fit_quality_model(
        features_df,
        frame(LABELS_SCHEMA, *[(n, n % 2) for n in range(119)], *noisy_labels),
        pooling=0.3,
        shrinkage=0.2,
    )
    rows = sorted(model.score(features_df).collect())
    features = np.array([row.statistics for row in rows])
    samples_by_class = [features[:119][label::2] for label in (0, 1)]
    pooled_covariance = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 119
    )

    def compute_weighted_density(samples):
        covariance = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        ) + np.diag(0.2 * features[:119].var(0) + 1e-4)
        deviations = features - samples.mean(0)
        squared_distances = (
            deviations * np.linalg.solve(covariance, deviations.T).T
        ).sum(1)
        return (
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(compute_weighted_density, samples_by_class)
    assert [row.score for row in rows] == pytest.approx(
        positive_density / (positive_density + negative_density), abs=1e-8
    )


def test_quality_scoring_handles_edge_cases_regardless_of_partitioning(
    quality, odd_docs
):
    docs = add_conflicting_columns(odd_docs, "statistics", "score", "label")
    scored_rows = (
        quality.score(with_statistics(docs))
        .select("doc_id", "text", "score", "statistics")
        .collect()
    )
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(
        make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= (1 if split_words(row.text) else 0) for row in scored_rows
    )
    single_partition_stats = dict(
        with_statistics(docs.coalesce(1)).select("doc_id", "statistics").collect()
    )
    assert single_partition_stats == {row.doc_id: row.statistics for row in scored_rows}
    assert quality.keep_good(docs).columns == docs.columns


def test_fit_computes_text_statistics_once(frame, staging, monkeypatch):
    docs = staging.keep(frame(DOCS_SCHEMA, *make_quality_docs(1, 30)))
    plans = []
    original_collect = type(docs).collect
    monkeypatch.setattr(
        type(docs),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    fit_quality_model(
        with_statistics(docs), frame(LABELS_SCHEMA, *make_quality_labels(30))
    )
    assert "".join(plans).count("EvalPython") == 1


def test_score_falls_back_to_prior_when_a_class_is_missing(frame):
    features_df = with_statistics(
        frame(DOCS_SCHEMA, (1, "some words"), (2, "more words"), (3, None))
    )
    for labels, prior in (([], 0.5), ([(1, 1), (2, 1), (3, 0)], 0.75)):
        model = fit_quality_model(features_df, frame(LABELS_SCHEMA, *labels))
        assert [
            row.score for row in sorted(model.score(features_df).collect())
        ] == pytest.approx([prior, prior, 0])
        assert model.keep_good(features_df).count() == 2
    empty_df = with_statistics(frame(DOCS_SCHEMA))
    assert (
        fit_quality_model(empty_df, frame(LABELS_SCHEMA)).score(empty_df).collect()
        == []
    )


def test_windows_cover_every_byte_once():
    texts = [b"", b"a", b"b" * WINDOW_BYTES, bytes(range(200)) * 3]
    windows, text_indices, lengths = split_into_windows(
        Ragged.of_texts(pa.array(texts))
    )
    chunks = list(
        zip(
            text_indices,
            (window[:length].tobytes() for window, length in zip(windows, lengths)),
        )
    )
    assert [
        b"".join(chunk for text_index, chunk in chunks if text_index == n)
        for n in range(len(texts))
    ] == texts


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    windows = random.integers(0, 255, (6, WINDOW_BYTES + 4), np.uint8)
    labels = np.arange(6) % 3
    weights = [
        values.astype(float)
        for values in astuple(ByteNetwork.train(windows, labels, steps=1, seed=0))
    ]
    network = ByteNetwork(*weights)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for values, gradient in zip(weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        perturbation = 1e-7 * random.normal(size=values.shape) * (values != 0)
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_handles_extreme_class_imbalance():
    random = Random(3)

    def make_windows(language, num_words):
        return split_into_windows(
            Ragged.of_texts(pa.array([prose(random, num_words, language)]))
        )[0]

    majority = make_windows("en", 80_000)
    minority = make_windows("fr", 80)
    network = ByteNetwork.train(
        np.vstack([majority, minority]),
        np.repeat([0, 1], [len(majority), len(minority)]),
        50,
        seed=0,
    )
    for label, language in enumerate(["en", "fr"]):
        assert (
            network.probabilities(make_windows(language, 2000)).argmax(axis=1) == label
        ).mean() > 0.9


def test_language_id_uses_full_text_and_rejects_mixed_languages(languages, frame):
    random = Random(4)
    unseen_rows = [
        (n, prose(random, 15, lang), lang) for n, lang in enumerate([*LANGUAGES] * 10)
    ]
    mostly_french_row = (
        100,
        f"{prose(random, 2000, 'en')} {prose(random, 6000, 'fr')}",
        "fr",
    )
    assert all(
        row.lang_pred == row.lang
        for row in languages.identify(
            frame(LANG_DOCS_SCHEMA, *unseen_rows, mostly_french_row)
        ).collect()
    )
    mixed_row = (101, " ".join(prose(random, 300, lang) for lang in LANGUAGES), "en")
    filtered_df = languages.keep_identified(
        frame(
            LANG_DOCS_SCHEMA,
            *unseen_rows,
            mixed_row,
            (102, "12 %", "en"),
            (103, None, "en"),
        )
    )
    assert to_multiset(filtered_df) == to_multiset(unseen_rows)


def test_keep_known_drops_unknown_languages_but_keeps_mixed_and_short_texts(
    languages, frame
):
    random = Random(5)
    mixed_text = " ".join(prose(random, 300, lang) for lang in LANGUAGES)
    expected = list(
        enumerate(
            [mixed_text, f"{prose(random, 300)} {OUT_OF_DISTRIBUTION_TEXTS[0]}", "xqzv"]
        )
    )
    docs = frame(
        DOCS_SCHEMA,
        *expected,
        *enumerate([*OUT_OF_DISTRIBUTION_TEXTS, "12 %", None], 10),
    )
    assert to_multiset(
        languages.keep_known(add_conflicting_columns(docs, "known")).select(
            "doc_id", "text"
        )
    ) == to_multiset(expected)
    out_of_distribution_rows = languages.identify(
        frame(DOCS_SCHEMA, *enumerate(OUT_OF_DISTRIBUTION_TEXTS))
    ).collect()
    assert all(
        row.lang_pred in LANGUAGES and row.score <= row.known < 0.5
        for row in out_of_distribution_rows
    )


def test_only_texts_without_letters_are_undetermined(languages, odd_docs):
    predictions_df = languages.identify(
        add_conflicting_columns(odd_docs, "score", "lang_pred", "draw")
    )
    rows = predictions_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(make_edge_case_rows())
    assert (
        get_physical_plan(predictions_df).split("== Initial")[0].count("EvalPython")
        == 1
    )
    for row in rows:
        assert (
            (row.lang_pred in LANGUAGES)
            == any(map(str.isalpha, row.text or ""))
            == (row.lang_pred != "und")
        )
        assert 0 <= row.score <= 1


def test_training_ignores_partitioning_and_unlabelled_rows(language_docs, frame):
    unlabelled_df = frame(
        LANG_DOCS_SCHEMA, (900, "no label", None), (901, "no language", "und")
    )
    inputs = (
        language_docs,
        add_conflicting_columns(
            language_docs.union(unlabelled_df).repartition(5), "draw", "excerpt"
        ),
    )
    first_model, second_model = (
        fit_language_model(docs, max_samples=30, steps=3) for docs in inputs
    )
    assert first_model.languages == ("de", "en", "fr") and np.array_equal(
        first_model.network.filters, second_model.network.filters
    )


def test_model_without_training_data_predicts_undetermined(frame):
    docs = frame(LANG_DOCS_SCHEMA, (1, "words", None), (2, None, "en"))
    assert to_multiset(
        fit_language_model(docs).identify(docs).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert fit_language_model(docs).keep_identified(docs).count() == 1
    assert (
        fit_language_model(frame(LANG_DOCS_SCHEMA))
        .identify(frame(LANG_DOCS_SCHEMA))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess"),
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.language_id, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_recall_is_high_for_every_class(
    spark, data_root, query, table, truth, guess
):
    labels_df = spark.read.parquet(str(data_root / f"sf0.1/{table}.parquet"))
    held_out_df = (
        query(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_by_class = dict(
        held_out_df.selectExpr(truth, f"int({truth} = {guess}) AS hit")
        .groupBy(truth)
        .avg("hit")
        .collect()
    )
    assert len(recall_by_class) > 1 and min(recall_by_class.values()) > 0.97
