"""Read changed records directly from the CRM's REST API.

A query returns its first page and a next-page link of the form `<cursor>-<offset>`. The remaining results are
split into equal offset ranges, and each task paginates through its own ranges. This avoids skew regardless of
how the changes are distributed over time, and all tasks see the same snapshot of the CRM.
"""

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlencode

from pyspark.sql import DataFrame

from linkwright.entities import VERSION_COLUMN, EntitySpec
from linkwright.marks import format_instant
from linkwright.operators.frames import create_literal_df, explode_structs
from linkwright.session import map_partitions
from linkwright.sources.pages import parse_pages
from linkwright.storage.staging import Staging
from linkwright.web import Request, RetryingTransport, ServiceError, Transport

VERSION_FIELD = "LastModifiedDate"

_PAGE_SCHEMA = "body string, wanted int"


def build_query(
    spec: EntitySpec, after: datetime | None, until: datetime | None
) -> str:
    """Build a query that pushes filters, projection and parent lookups to the CRM, transferring only changed records."""
    bounds = ((">", after), ("<=", until))
    conditions = [
        f"{VERSION_FIELD} {operator} {format_instant(timestamp)}"
        for operator, timestamp in bounds
        if timestamp
    ]
    if spec.childless:
        conditions.append(
            f"Id NOT IN (SELECT {spec.childless.via} FROM {spec.childless.crm_object})"
        )
    base_query = (
        f"SELECT {', '.join([*spec.fields, VERSION_FIELD])} FROM {spec.crm_object}"
    )
    return (
        f"{base_query} WHERE {' AND '.join(conditions)}" if conditions else base_query
    )


@dataclass(frozen=True)
class CrmAccess:
    """CRM endpoints and OAuth client credentials."""

    base_url: str
    client_id: str
    client_secret: str = field(repr=False)
    token_path: str = "/services/oauth2/token"
    query_path: str = "/services/data/v60.0/query"
    transport: Transport = RetryingTransport()


@dataclass(frozen=True)
class Page:
    body: str
    records: int
    total_size: int
    next_link: str | None


class CrmClient:
    """A CRM API client that reuses one access token across requests and refreshes it on HTTP 401."""

    def __init__(self, config: CrmAccess, token: str | None = None) -> None:
        self._access = config
        self.token = token or self._new_token()

    def page(self, link: str) -> Page:
        """Fetch the data page at `link`. Raise `ServiceError` on an error or malformed response."""
        if not link.startswith("/"):
            raise ServiceError(f"refusing to follow a link that leaves the CRM: {link}")
        response = self._access.transport(self._request(link))
        if response.status == 401:
            self.token = self._new_token()
            response = self._access.transport(self._request(link))
        try:
            payload = json.loads(response.text)
            if response.ok and isinstance(payload["records"], list):
                record_count = len(payload["records"])
                return Page(
                    response.text,
                    record_count,
                    payload["totalSize"],
                    payload.get("nextRecordsUrl"),
                )
        except (ValueError, TypeError, KeyError):
            pass
        raise ServiceError(
            f"the CRM answered {link} with status {response.status}: {response.text[:500]}"
        )

    def _request(self, link: str) -> Request:
        return Request(
            self._access.base_url + link, {"Authorization": f"Bearer {self.token}"}
        )

    def _new_token(self) -> str:
        config = self._access
        credentials = {
            "client_id": config.client_id,
            "client_secret": config.client_secret,
        }
        form = urlencode({"grant_type": "client_credentials", **credentials})
        headers = {"Content-Type": "application/x-www-form-urlencoded"}
        response = config.transport(
            Request(config.base_url + config.token_path, headers, form)
        )
        if not response.ok:
            raise ServiceError(
                f"the CRM refused the client credentials with status {response.status}"
            )
        return json.loads(response.text)["access_token"]


@dataclass(frozen=True)
class CrmService:
    """A CRM source backed by the REST API. Results are materialized in `staging` to avoid repeating requests."""

    access: CrmAccess
    staging: Staging
    records_per_range: int = 20_000
    max_connections: int = 16

    def records(
        self, spec: EntitySpec, after: datetime | None, until: datetime | None
    ) -> DataFrame:
        client = CrmClient(self.access)
        first_page = client.page(
            f"{self.access.query_path}?{urlencode({'q': build_query(spec, after, until)})}"
        )
        pages_df = create_literal_df(
            self.staging.spark, [(first_page.body, first_page.records)], _PAGE_SCHEMA
        )
        if first_page.next_link:
            pages_df = pages_df.union(self._later_pages(first_page, client.token))
        parsed_df = parse_pages(pages_df, [*spec.fields, VERSION_FIELD])
        records_df = explode_structs(parsed_df, "slice(records, 1, wanted)", [])
        staged_df, counts = self.staging.keep_counting(
            records_df.selectExpr(
                "*", f"timestamp({VERSION_FIELD}) AS {VERSION_COLUMN}"
            )
        )
        if counts["rows"] != first_page.total_size:
            raise ServiceError(
                f"{spec.entity}: {first_page.total_size} records announced, {counts['rows']} sent"
            )
        return staged_df.drop(VERSION_FIELD)

    def _later_pages(self, first_page: Page, token: str) -> DataFrame:
        """Return the remaining pages. `wanted` counts a page's in-range records; the rest belong to the next range."""
        config = self.access
        start_offset = first_page.records
        total_size = first_page.total_size
        cursor_match = re.fullmatch(rf"(.*-){start_offset}", first_page.next_link)
        # Links without an offset can only be followed sequentially.
        prefix, range_size = (
            (cursor_match[1], self.records_per_range)
            if cursor_match
            else (None, max(total_size, 1))
        )
        second_page_link = first_page.next_link

        def fetch_pages(ranges: Iterator[dict]) -> Iterator[dict]:
            client = CrmClient(config, token)
            for offset in (row["id"] for row in ranges):
                link = (
                    second_page_link if offset == start_offset else f"{prefix}{offset}"
                )
                remaining = range_size
                while link and remaining > 0:
                    page = client.page(link)
                    yield {"body": page.body, "wanted": min(remaining, page.records)}
                    link = page.next_link
                    remaining = remaining - page.records

        num_partitions = max(
            1,
            min(
                self.max_connections,
                math.ceil((total_size - start_offset) / range_size),
            ),
        )
        return map_partitions(
            self.staging.spark.range(
                start_offset, total_size, range_size, num_partitions
            ),
            fetch_pages,
            _PAGE_SCHEMA,
        )
