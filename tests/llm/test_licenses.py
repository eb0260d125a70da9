from itertools import combinations, pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from linkwright.llm import queries
from linkwright.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from linkwright.llm.licenses import scan_licenses
from linkwright.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def ascending(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@settings(database=None, deadline=None)
@given(st.permutations(range(7)))
def test_finds_longest_increasing_subsequence(permutation):
    pairs = list(enumerate(permutation))
    subsequence = longest_increasing_subsequence(pairs)
    assert (
        ascending(subsequence)
        and set(subsequence) <= set(pairs)
        and not any(map(ascending, combinations(pairs, len(subsequence) + 1)))
    )


@settings(database=None, deadline=None)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert ascending(pairs) and all(text[i] == template[j] for i, j in pairs)
    assert len(align(f"xy{template}z", template)) == len(template)


def test_align_matches_repeated_words_between_anchors():
    assert align("A x the y B x the y C".split(), "A the B the C".split()) == [
        (0, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (8, 4),
    ]


def test_each_template_matches_only_its_license_with_correct_offsets(frame):
    prefix = f"😀 {prose(Random(0), 40)}\n"
    rows = [
        (template.license, f"{prefix}{template.text.upper()}\nthe end")
        for template in COMMON_LICENSES
    ]
    for row, template in zip(
        scan_licenses(frame("truth string, text string", *rows)).collect(),
        COMMON_LICENSES,
    ):
        assert row.notices == [
            (row.truth, 1, len(prefix), len(prefix) + len(template.text.rstrip(".")))
        ]


def test_detects_modified_repeated_and_trailing_notices_without_false_positives(frame):
    mit_text = next(
        template.text for template in COMMON_LICENSES if template.marks == "sublicense"
    )
    long_text = prose(Random(1), 100_000)
    cases = {
        mit_text.replace("Software", "Work").replace(", ", ",\n# really "): ["MIT"],
        "Licensed under the terms of the Apache License (version 2.0)": ["Apache-2.0"],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        f"Released under the MIT License. {long_text} Licensed under CC BY-NC 4.0": [
            "MIT",
            "CC-BY-NC-4.0",
        ],
        "Released under the BSD License.": [],
        "Licensed under the Apache License, Version 1.1": [],
        "reserved seats for all, rights for none": [],
        "Wir gehen mit, the license is under review": [],
    }
    scanned_df = scan_licenses(frame(DOCS_SCHEMA, *enumerate(cases)))
    assert [
        [notice.license for notice in row.notices] for row in scanned_df.collect()
    ] == list(cases.values())
    assert (
        0.8 <= scanned_df.first().coverage < 1
        and "Exchange" not in get_physical_plan(scanned_df)
    )


def test_custom_templates_support_non_latin_scripts(frame):
    custom_templates = [LicenseTemplate("own", "защищены", "Все права защищены")]
    assert (
        scan_licenses(frame(DOCS_SCHEMA, (1, "ВСЕ ПРАВА ЗАЩИЩЕНЫ!")), custom_templates)
        .first()
        .license
        == "own"
    )


def test_edge_case_rows_have_no_notices(odd_docs, frame):
    scanned_df = scan_licenses(
        add_conflicting_columns(odd_docs, "license", "notices", "each")
    )
    assert to_multiset(
        scanned_df.select("doc_id", "text", "license", "coverage")
    ) == to_multiset((*row, None, None) for row in make_edge_case_rows())
    assert scan_licenses(frame(DOCS_SCHEMA)).collect() == []


def test_license_scan_query_detects_licenses_in_sample_data(spark, data_root):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "General Public": "GPL-3.0",
        "MIT License": "MIT",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_phrase["All rights reserved"] = "LicenseRef-All-Rights-Reserved"
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    for row in (
        queries.license_scan(spark, str(data_root / "sf0.01"))
        .join(docs, "doc_id")
        .collect()
    ):
        assert set(row.licenses.split(",")) - {""} == {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row.text
        }
