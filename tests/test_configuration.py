import json
from dataclasses import asdict, replace
from datetime import UTC, datetime

import pytest

from linkwright.entities import ALL_ENTITIES, DOMAIN, ORGANISATION, EntitySpec
from linkwright.marks import (
    INITIAL_WATERMARK,
    VISIBILITY_LAG,
    Marks,
    format_instant,
    get_run_cutoff,
)
from tests.support import day


def test_column_renames_are_applied_simultaneously():
    assert ORGANISATION.columns == ("crm_id", "name", "id", "model", "last_modified")
    assert DOMAIN.column("Organisation__r.Id") == "organisation__r_id"


@pytest.mark.parametrize("spec", ALL_ENTITIES)
def test_entity_spec_round_trips_through_json(spec):
    assert EntitySpec.from_dict(json.loads(json.dumps(asdict(spec)))) == spec


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"fields": ("Id", "id", "external_id__c")}, r"\['Id', 'id'\] would share"),
        ({"update": ("colour",)}, "not extracted"),
        ({"entity": "../elsewhere"}, "only letters"),
        ({"fields": (*ORGANISATION.fields, "Owner.Name")}, "same relation"),
    ],
)
def test_invalid_entity_spec_is_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(ORGANISATION, **change)


@pytest.mark.parametrize(
    "text",
    [None, "", "soon", "2024-05-01", "2024-05-01T00:00:00", "2024-13-01T00:00:00Z"],
)
def test_invalid_watermark_falls_back_to_initial_watermark(text):
    assert Marks({"a": text}).of("a") == Marks().of("a") == INITIAL_WATERMARK


def test_watermarks_are_timezone_aware_with_microsecond_precision():
    assert Marks({"a": "2024-05-01T02:00:00.000001+02:00"}).of("a") == datetime(
        2024, 5, 1, 0, 0, 0, 1, UTC
    )


def test_advance_is_monotonic_and_preserves_other_watermarks():
    watermarks = Marks(
        {
            "early": format_instant(day(1)),
            "late": format_instant(day(9)),
            "other": "as it was",
        }
    ).advance(["early", "late"], day(5))
    assert (
        watermarks.of("early"),
        watermarks.of("late"),
        watermarks.times["other"],
    ) == (day(5), day(9), "as it was")


def test_run_cutoff_allows_for_crm_visibility_lag():
    assert get_run_cutoff() <= datetime.now(UTC) - VISIBILITY_LAG


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="no time zone"):
        format_instant(datetime(2024, 1, 1))
