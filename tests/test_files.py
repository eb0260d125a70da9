"""Test file archiving and run-partitioned history."""

from pathlib import Path

import pytest
from linkwright.storage.history import (
    write_history,
    read_history,
    list_superseded_folders,
)
from linkwright.storage.named_files import sanitize_file_name
from tests.support import to_multiset, day

FILES = [
    ("a.csv", "domain", "x"),
    ("b.csv", "domain", "x"),
    ("c.csv", "domain", ""),
    ("lost.csv", "domain", None),
]


def read_file_texts(folder) -> dict[str, str]:
    return {
        file.name: file.read_text()
        for file in Path(str(folder).removeprefix("file:")).iterdir()
    }


def test_sanitize_file_name_prevents_path_traversal_and_collisions():
    names = [
        "a b:é.csv",
        "",
        ".",
        "..",
        "../a",
        "a/b",
        "a%2Fb",
        "a\\b",
        "\0",
        "n" * 256,
        "n" * 257,
    ]
    sanitized_names = [sanitize_file_name(name) for name in names]
    assert sanitized_names[0] == names[0] and len(set(sanitized_names)) == len(names)
    assert all(
        Path(name).name == name != ".." and len(name.encode()) <= 255
        for name in sanitized_names
    )


@pytest.fixture
def change(frame):
    return lambda *rows: frame(
        "change_feed",
        *[
            (key, model, "", None, None, None, run_time)
            for key, model, run_time in rows
        ],
    )


def test_rerun_replaces_only_its_own_partitions(warehouse, change):
    initial_rows = [
        ("a", "domain", day(1)),
        ("b", "domain", day(2)),
        ("c", "orphan", day(1)),
        ("gone", "orphan", day(2)),
    ]
    write_history(warehouse, change(*initial_rows))
    history_path = Path(warehouse.folder.removeprefix("file:"), "history")
    earlier_run_files = set(
        history_path.glob("*/*/run=20240101T000000000000/*.parquet")
    )
    write_history(warehouse, change(("d", "domain", day(2))))
    assert len(earlier_run_files) == 2 and earlier_run_files == set(
        history_path.glob("*/*/run=20240101T000000000000/*.parquet")
    )
    assert to_multiset(read_history(warehouse).select("crm_id")) == to_multiset(
        zip("acd")
    )
    assert to_multiset(read_history(warehouse, day(2))) == to_multiset(
        change(("d", "domain", day(2)))
    )
    assert (
        sum(
            "/history/" in file for file in read_history(warehouse, day(2)).inputFiles()
        )
        == 1
    )
    assert read_history(warehouse, day(3)).isEmpty()
    superseded_folders = sorted(
        f"file:{folder}"
        for folder in history_path.glob(
            "attempt=00000001-*/*/run=20240102T000000000000"
        )
    )
    assert (
        len(superseded_folders) == 2
        and list_superseded_folders(warehouse) == superseded_folders
    )
