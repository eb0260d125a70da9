"""Test approximate aggregates against exact results, and link suggestions against held-out accounts."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from linkwright.audits.estimates import flooding_keys
from linkwright.plans.suggestions import (
    SPELLINGS_TABLE,
    SUGGESTIONS_TABLE,
    _normalise_names,
    _build_signatures,
    suggest,
    suggest_links,
)
from linkwright.queries import feed, reports
from tests.support import (
    to_multiset,
    day,
    run_duckdb_query,
    get_max_partition_share,
    settings,
    write_tables,
)


@pytest.fixture(params=["sf0.001", "sf0.1", "odd", "empty"])
def folder(request, data_root, odd_folder, tmp_path) -> str:
    if request.param == "empty":
        return write_tables(tmp_path, {})
    return odd_folder if request.param == "odd" else str(data_root / request.param)


def test_approx_changed_records_is_within_five_percent(spark, folder):
    exact_sql = """SELECT model, coalesce(month, 'all') AS period, count(*) AS n, count(DISTINCT crm_id) AS records
               FROM (SELECT *, strftime(make_timestamp(epoch_us(as_at)), '%Y-%m') AS month FROM change_feed)
               GROUP BY GROUPING SETS ((model, month), (model))"""
    estimates = sorted(to_multiset(feed.approx_changed_records(spark, folder)))
    for estimate, expected in zip(
        estimates, sorted(to_multiset(run_duckdb_query(folder, exact_sql))), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_sql = """SELECT model, list_sort(list(floor((epoch_us(as_at) - epoch_us(last_modified)) * 0.000001))) AS lags
               FROM change_feed WHERE last_modified IS NOT NULL GROUP BY model ORDER BY model"""
    estimates = sorted(feed.approx_delivery_lag(spark, folder).collect())
    for row, expected in zip(
        estimates, run_duckdb_query(folder, exact_sql).to_pylist(), strict=True
    ):
        lags = expected["lags"]
        assert (row.model, row.deliveries, row.max_lag) == (
            expected["model"],
            len(lags),
            lags[-1],
        )
        for quantile, lag in (
            (0.5, row.p50_lag),
            (0.9, row.p90_lag),
            (0.99, row.p99_lag),
        ):
            assert lag in lags
            assert bisect_left(lags, lag) <= (quantile + 0.002) * len(lags) + 1
            assert bisect_right(lags, lag) >= (quantile - 0.002) * len(lags) - 1


def assert_hot_keys(hot_keys_df, exact_counts):
    total = exact_counts.total()
    rows_by_key = {(row.model, row.id): row for row in hot_keys_df.collect()}
    assert {
        key for key, count in exact_counts.items() if count >= total * 0.001
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        assert row.total == total and exact_counts[key] >= total * 0.0005
        assert abs(row.deliveries - exact_counts[key]) <= ceil(total * 0.0005)


def test_detects_all_hot_keys(spark, folder):
    exact_counts = to_multiset(
        run_duckdb_query(
            folder, "SELECT model, id FROM change_feed WHERE id IS NOT NULL"
        )
    )
    assert_hot_keys(feed.approx_hot_keys(spark, folder), exact_counts)


def test_detects_hot_keys_near_threshold_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 1000 < 100 THEN id % 1000 WHEN id % 2001 < 200 THEN 1000 + id % 2001 ELSE -id END"
    df = spark.range(0, 600_000, 1, 300).selectExpr(
        "'two words' AS model", f"'key ' || {key_expr} AS id"
    )
    assert_hot_keys(flooding_keys(df), to_multiset(df))


def test_suggestions_meet_name_match_baseline_on_held_out_accounts(
    spark, folder, data_root
):
    held_out_sql = """
        WITH names AS (SELECT lower(name) AS name, min(id) AS id FROM app_organisations GROUP BY 1 HAVING count(*) = 1)
        SELECT a.id, a.name, o.id AS truth, n.id AS by_name
        FROM crm_accounts a LEFT JOIN app_organisations o ON o.id = external_id__c
        LEFT JOIN names n ON n.name = lower(a.name) AND a.name != ''
        WHERE o.id IS NULL OR last_modified >= TIMESTAMPTZ '2024-07-01 00:00:00+00' ORDER BY a.id"""
    linked_count = correct_count = baseline_correct_count = 0
    suggestions = sorted(reports.suggest_organisation_links(spark, folder).collect())
    for row, account in zip(
        suggestions, run_duckdb_query(folder, held_out_sql).to_pylist(), strict=True
    ):
        assert (row.crm_id, row.linked) == (account["id"], account["truth"] is not None)
        assert (row.score is None) == (row.suggested_id is None) and 0 <= (
            row.score or 0
        ) <= 1
        assert account["name"] or row.suggested_id is None
        linked_count += row.linked
        correct_count += row.linked and row.suggested_id == account["truth"]
        baseline_correct_count += row.linked and account["by_name"] == account["truth"]
    assert correct_count >= baseline_correct_count
    if folder.startswith(str(data_root)):
        assert correct_count >= 0.7 * linked_count


def test_learns_spelling_variants_from_training_pairs(frame, warehouse, any_size):
    # Synthetic names: the first four pairs are the training set.
    pairs = [
        ("Alm Fire Brigade", "Alm FB"),
        ("Bok Fire Brigade", "Bok FB"),
        ("Cur Trust", "Ye Cur Trust"),
        ("Dal Trust", "Ye Dal Trust"),
        ("Esk Fire Brigade", "ye ESK fb."),
        ("Esk Trust", "Trust, Esk"),
        ("Fénwick Trust", "Fewnick Trust"),
    ]
    accounts = [
        (f"a{n}", name, str(n), day(1 if n < 4 else 9))
        for n, (name, _) in enumerate(pairs)
    ]
    organisations_df = frame(
        "app_organisations",
        *[(str(n), name, None) for n, (_, name) in enumerate(pairs)],
    )
    unmatched_account = ("stranger", "Nothing Alike", None, day(1))
    report = suggest_links(
        warehouse,
        frame("crm_accounts", *accounts, unmatched_account),
        organisations_df,
        day(5),
    )
    snapshot = warehouse.snapshot()
    assert dict(snapshot[SPELLINGS_TABLE].collect()) == {
        "fb": ["fire", "brigade"],
        "ye": [],
    }
    assert (report["linked"], report["share_right"]) == (3, 1)
    assert ("stranger", False, None, None) in to_multiset(snapshot[SUGGESTIONS_TABLE])
    assert (
        suggest(snapshot, frame("name string", ("Esk fire brigade",)))
        .first()
        .suggested_id
        == "4"
    )


def test_typos_match_in_long_words_and_ambiguous_names_score_low(frame, warehouse):
    word = "".join(chr(ord("a") + n * n % 26) for n in range(200))
    edits = [("", 1), ("x", 0)]
    typos = [
        word[:position] + insertion + word[position + delete_count :]
        for position in (0, 39, 40, 199)
        for insertion, delete_count in edits
    ]
    typos.append(word[:79] + word[80] + word[79] + word[81:])
    organisations = [(str(n), f"Trust{n} {typo}", None) for n, typo in enumerate(typos)]
    organisations += [(f"shared {n}", "Parish Council", None) for n in range(200)]
    accounts = [(str(n), f"Trust{n} {word}", None, day(9)) for n in range(len(typos))]
    accounts.append(("common", "Parish Council", None, day(9)))
    suggest_links(
        warehouse,
        frame("crm_accounts", *accounts),
        frame("app_organisations", *organisations),
        day(5),
    )
    *typo_matches, ambiguous_match = sorted(
        warehouse.snapshot()[SUGGESTIONS_TABLE].collect()
    )
    assert all(row.suggested_id == row.crm_id for row in typo_matches)
    assert (
        ambiguous_match.suggested_id.startswith("shared")
        and 0 < ambiguous_match.score < 0.01
    )


def test_frequent_name_does_not_cause_partition_skew(
    spark, frame, staging, no_broadcast
):
    name_expr = "if(id % 3 = 0, 'Parish Council', md5(string(id))) AS name"
    names_df = staging.keep(spark.range(30_000).selectExpr("id AS key", name_expr))
    normalised_df = staging.keep(
        _normalise_names(names_df, frame("word string, replacement array<string>"))
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        signatures_df = _build_signatures(
            normalised_df, staging.keep(spark.range(1000))
        )
        assert get_max_partition_share(signatures_df.filter("signature & 7 = 0")) < 0.15
