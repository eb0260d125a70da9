"""Small tables in which nearly every row is an edge case. All data, including the malformed values, is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from linkwright.marks import INITIAL_WATERMARK
from linkwright.queries.trial import MID_YEAR, RUN_TIME

WATERMARKS = [
    ("organisation", "2024-08-27T04:00:08.082406+02:00"),
    ("domainRelation", "2024-10-15T00:00:00Z"),
    ("orphanOrganisation", "2024-03-01T00:00:00"),
    ("contact", "2024-02-02T02:02:02.5-05:00"),
]
_TIME_BOUNDARIES = [
    INITIAL_WATERMARK,
    MID_YEAR,
    RUN_TIME,
    *(datetime.fromisoformat(watermark) for _, watermark in WATERMARKS[:2]),
]
# Two instants that share a wall-clock time in New York when daylight saving time ends.
_DST_OVERLAP_TIMES = [
    datetime(2024, 11, 3, hour, 30, 0, 250_000, UTC) for hour in (5, 6)
]
TIMES = [
    *(
        boundary.astimezone(UTC) + timedelta(microseconds=offset)
        for boundary in _TIME_BOUNDARIES
        for offset in (-1, 0, 1)
    ),
    *_DST_OVERLAP_TIMES * 3,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2024, 9, 20, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
]
RUN_TIMES = [
    MID_YEAR - timedelta(microseconds=1),
    MID_YEAR,
    *_DST_OVERLAP_TIMES,
    RUN_TIME,
    RUN_TIME + timedelta(seconds=10),
]

_NUMERIC_STRINGS = [
    "12 ",
    " 12",
    "12.0",
    "0012",
    " 013.0 ",
    "000",
    "12.00",
    "7\n",
    "1" * 30,
    "0" + "1" * 30,
]
_TEXTS = [
    "",
    " ",
    "NA",
    "None",
    "a",
    "A",
    "é",
    "é",
    "￠",
    "\U0001f600",
    "a,b",
    'say "hi"',
    "it's",
]
_SPECIAL_CHAR_STRINGS = [
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
    "back\\",
    '\\"',
    '"',
    "#1",
    "\t",
]
_LONG_STRINGS = ["x" * 255, "x" * 256, "\U0001d518" * 255, "\U0001d518" * 256]
APP_IDS = [
    *map(str, range(40)),
    *_NUMERIC_STRINGS,
    *_TEXTS,
    *_SPECIAL_CHAR_STRINGS,
    *_LONG_STRINGS,
]
NAMES = [
    None,
    *_TEXTS,
    *_SPECIAL_CHAR_STRINGS,
    " padded  ",
    "Tolvar Water Board",
    "y" * 5000,
]
CRM_IDS = [
    *(f"0A7Zq000hSYp{number:03d}KQN" for number in range(70)),
    "0A7Zq000hSYp001AAA",
    "1",
    "￠",
    "\U0001f600",
]
STORED_IDS = [
    None,
    "",
    "gone",
    *CRM_IDS,
    *(crm_id.lower() for crm_id in CRM_IDS[:8]),
    *(c[:15] for c in CRM_IDS[:8]),
]
MODELS = [*["organisation", "domain"] * 6, "orphan", "Domain", "domain ", "", "a/b=c é"]
CONTENT_TYPES = [
    (34, "core", "organisation"),
    (81, "imports", "domain"),
    (36, "core", "domain"),
    (5, "core", "orphan"),
]
PULL_STATUSES = [
    "complete",
    "no_token",
    "not_asked",
    "loop",
    "bad_page",
    "missing_page",
    "tangled",
    "count_mismatch",
]


def make_edge_case_tables(
    seed: int, content_types: list = CONTENT_TYPES, watermarks: list = WATERMARKS
) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_skewed(values: list, hot_key: object) -> object:
        return choice(
            [
                hot_key,
                choice(values),
                choice([None, *values] if rng.random() < 0.8 else [None]),
            ]
        )

    def sample_app_id() -> str | None:
        return sample_skewed(APP_IDS, "12")

    def sample_stored_id() -> str | None:
        return sample_skewed(STORED_IDS, CRM_IDS[0])

    feed = [
        (
            choice([CRM_IDS[0], *rng.sample(CRM_IDS, 2)]),
            choice(MODELS),
            sample_app_id(),
            choice(NAMES),
            sample_stored_id(),
        )
        for _ in range(200)
    ]
    feed = [(*change, choice([None, *TIMES])) for change in rng.choices(feed, k=400)]
    content_type_ids = [34, 34, 36, 36, 36, 81, 5, 0, 0, None]
    batch_ids = [
        None,
        "",
        "manual",
        "123E4567-e89b-12d3-a456-426614174000",
        "123e4567-e89b-12d3-a456-426614174000\n",
    ]
    return {
        "crm_accounts": [
            (key, choice(NAMES), sample_app_id(), choice(TIMES))
            for key in rng.sample(CRM_IDS, 60)
        ],
        "crm_domains": [
            (
                key,
                choice(NAMES),
                choice([None, sample_stored_id()]),
                sample_stored_id(),
                choice(NAMES),
                sample_app_id(),
                choice(TIMES),
            )
            for key in rng.sample(CRM_IDS, 68)
        ],
        "change_feed": [
            (*change, choice(RUN_TIMES)) for change in rng.choices(feed, k=700)
        ],
        "lookup_rows": [
            (
                sample_app_id(),
                choice(
                    [
                        None,
                        sample_stored_id(),
                        sample_stored_id(),
                        choice(_LONG_STRINGS),
                    ]
                ),
                choice([None, *MODELS]),
            )
            for _ in range(300)
        ],
        "landed_files": _make_landed_files(rng),
        "result_pages": _pages(rng),
        "app_organisations": [
            (key, choice(NAMES), sample_stored_id()) for key in rng.sample(APP_IDS, 55)
        ],
        "app_domains": [
            (key, choice(NAMES), sample_stored_id(), sample_stored_id())
            for key in rng.sample(APP_IDS, 55)
        ],
        "identity_links": [
            (
                key,
                choice([None, *[sample_app_id()] * 4]),
                choice(content_type_ids),
                sample_stored_id(),
                choice(batch_ids),
            )
            for key in range(-6, 600, 3)
        ],
        "crm_answers": _make_crm_responses(),
        "content_types": content_types,
        "sync_marks": watermarks,
        "run_stats": [
            ("organisation", f"{RUN_TIME.timestamp()}", 7),
            ("domainRelation", f"{RUN_TIME.timestamp():.0f}", 8),
            ("orphanOrganisation", f"{_DST_OVERLAP_TIMES[0].timestamp()}", 9),
        ],
    }


def _make_crm_responses() -> list[tuple]:
    """Build responses for one CRM instance per organisation pull status, in `PULL_STATUSES` order."""

    def make_page(next_url: str | None, *timestamps: str | None, total: int = 4) -> str:
        records = [
            {"Id": f"r{n}", "external_id__c": str(n), "LastModifiedDate": timestamp}
            for n, timestamp in enumerate(timestamps)
        ]
        return json.dumps(
            {"totalSize": total, "nextRecordsUrl": next_url, "records": records}
        )

    token = ("token", '{"access_token": "made-up"}')
    error = '[{"errorCode": "BUSY"}]'
    first_page = (
        "organisation",
        make_page("/2", WATERMARKS[0][1], "2024-08-27T02:00:08.082407Z"),
    )
    last_page = ("/2", make_page(None, "2020-01-01T00:00:00", None))
    instances = [
        [
            token,
            ("/2", error),
            last_page,
            ("/2", None),
            first_page,
            ("/abandoned", make_page(None, None)),
        ],
        [("token", '{"error": "unknown_client"}'), first_page, last_page],
        [token],
        [token, first_page, ("/2", make_page("/3")), ("/3", make_page("/2"))],
        [token, first_page, ("/2", last_page[1][:-1])],
        [token, first_page],
        [token, first_page, last_page, ("/stray", make_page("/2"))],
        [token, first_page, ("/2", make_page(None))],
    ]
    rows = [
        (instance, request, None, body)
        for instance, responses in enumerate(instances)
        for request, body in responses
    ]
    return [(number, *row) for number, row in enumerate(rows)]


def format_csv_line(values: list[str | None]) -> str:
    fields = [value or "" for value in values]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in fields
    )


def _make_landed_files(rng: Random) -> list[tuple]:
    names = [f"changes-{number}.csv" for number in range(70)]
    names += ["../up", "a/b", "a%2Fb", ".", "_x", "é: z.gz", "", "n" * 300]
    mutations = [
        lambda body: None,
        lambda body: "",
        lambda body: body + "\n",
        lambda body: body + "one too few\n",
        lambda body: body + '"never closed\n',
        lambda body: body[:-1] + ",\n",
        lambda body: body[:-1] + 'stray"\n',
        lambda body: body.replace("crm_id", "Crm_id"),
        *[lambda body: body[:-1]] * 4,
        *[lambda body: body] * 12,
    ]
    files = []
    for name in names:
        optional_columns = rng.sample(
            ["name", "model", "notes,more", "organisation__c"], rng.randrange(5)
        )
        header = rng.sample(
            ["id", "crm_id", *optional_columns], len(optional_columns) + 2
        )
        value_pools = [
            {"id": [None, *APP_IDS], "crm_id": STORED_IDS[:12]}.get(column, NAMES)
            for column in header
        ]
        lines = [
            header,
            *(
                [rng.choice(pool) for pool in value_pools]
                for _ in range(rng.randrange(12))
            ),
        ]
        body = rng.choice(mutations)(
            "".join(format_csv_line(line) + "\n" for line in lines)
        )
        files.append((name, rng.choice([None, *MODELS]), body))
    return files


def _pages(rng: Random) -> list[tuple]:
    choice = rng.choice

    def make_record() -> object:
        owner = choice(
            [
                None,
                "text",
                [1],
                {"Id": choice(CRM_IDS)},
                {"Name": choice(NAMES), "Id": "x", "id": "y"},
            ]
        )
        fields = {
            "Id": choice(STORED_IDS[:20]),
            "Name": choice(NAMES),
            "external_id__c": choice([None, *APP_IDS]),
        }
        fields |= {
            "id": "wrong case",
            "attributes": {"Id": "nested"},
            "Organisation__r": owner,
        }
        record = dict(rng.sample(list(fields.items()), choice([5, 6, 6, 6])))
        return record if rng.random() < 0.95 else choice([None, 5, "text", {}])

    invalid_bodies = [
        *[
            "",
            "[]",
            "null",
            "<html>busy</html>",
            '{"done": true}',
            '{"records": {}}',
            '{"records": null}',
        ],
        *[
            "{'records': []}",
            '{"records": []} and more',
            '{"records": []}}',
            '[{"records": []}]',
            '{"Records": []}',
        ],
        *[
            '{"totalSize":1,"records":[{"Id":"a"}]}' + suffix
            for suffix in (',"x":1', ',"x":{}', ',"ended":true}<html>')
        ],
        *['{"records":[]}},"entries":{"x":{"records":[]}', '{"records":[]}}}'],
        *[
            '[{"errorCode": "BUSY", "message": "a\\n\\u00e9"}, 5]',
            ' [ {"errorCode": ""}]',
            '{"errorCode": "LONE"}',
        ],
        *[
            '[{"message": "no code"}, {"errorCode": "LATER"}]',
            '[{"errorCode": "CUT"}',
            '[{"errorCode": null}]',
        ],
    ]
    pages = []
    for entity in ("organisation", "domainRelation", "orphanOrganisation", "contact"):
        for as_at in sorted({*RUN_TIMES, *TIMES}):
            records_by_page = [
                [make_record() for _ in range(rng.randrange(5))]
                for _ in range(rng.randint(1, 4))
            ]
            total = choice([*[sum(map(len, records_by_page))] * 10, 99, None])
            for number, records in enumerate(records_by_page, 1):
                next_link = (
                    {"nextRecordsUrl": "/query/next"}
                    if number < len(records_by_page) or rng.random() < 0.05
                    else {}
                )
                page = {
                    "records": records,
                    **next_link,
                    **({} if total is None else {"totalSize": total}),
                }
                body = json.dumps(
                    page, indent=choice([None, 1]), ensure_ascii=choice([True, False])
                )
                payloads = choice(
                    [
                        *[[body]] * 25,
                        [],
                        [body, body],
                        [body[:-1]],
                        [body[: len(body) // 2]],
                    ]
                )
                pages += [(entity, as_at, number, payload) for payload in payloads]
    pages += [(*choice(pages)[:2], choice([0, 5]), body) for body in invalid_bodies]
    return [(f"page-{number}.json", *page) for number, page in enumerate(pages)]
