"""Test the HTTP clients with mock transports. All URLs, credentials and responses are synthetic."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from linkwright.entities import ORGANISATION, ORPHAN
from linkwright.plans.push import RECEIPTS_TABLE, push_pages
from linkwright.sources.crm_service import CrmAccess, CrmClient, CrmService, build_query
from linkwright.storage.app_service import IDEMPOTENCY_HEADER, AppService
from linkwright.web import (
    Request,
    Response,
    RetryingTransport,
    ServiceError,
    over_network,
)
from tests.support import to_multiset, day

TOTAL_RECORDS = 100


def make_fake_crm(next_url_template="/query/c-{}", faults=()):
    """Return a fake CRM config with three to seven records per page; `faults` overrides responses by offset."""
    faults = dict(faults)

    def handle_request(request):
        if request.body is not None:
            return Response(
                200 if "client_secret=s3" in request.body else 400,
                '{"access_token": "t"}',
            )
        offset = (
            0 if "?" in request.url else int("".join(filter(str.isdigit, request.url)))
        )
        if offset in faults:
            return faults[offset]
        end = min(TOTAL_RECORDS, offset + 3 + offset % 5)
        timestamp_field = {"LastModifiedDate": "2024-01-02T00:00:00.000+0000"}
        records = [
            {"Id": f"r{n}", "external_id__c": str(n), **timestamp_field}
            for n in range(offset, end)
        ]
        pagination = (
            {"nextRecordsUrl": next_url_template.format(end)}
            if end < TOTAL_RECORDS
            else {}
        )
        return Response(
            200,
            json.dumps({"totalSize": TOTAL_RECORDS, "records": records, **pagination}),
        )

    return CrmAccess("https://crm.example", "client", "s3", transport=handle_request)


def make_mock_transport(*responses):
    """Return a transport that replays the responses in order, raising any exceptions, and its request log."""
    pending_responses, requests = list(responses), []

    def handle_request(request):
        requests.append(request)
        if isinstance(pending_responses[0], Exception):
            raise pending_responses.pop(0)
        return pending_responses.pop(0)

    return handle_request, requests


def test_build_query_filters_by_time_window():
    assert build_query(ORPHAN, day(1), day(2)) == (
        "SELECT Id, Name, external_id__c, LastModifiedDate FROM Account"
        " WHERE LastModifiedDate > 2024-01-01T00:00:00.000000+00:00"
        " AND LastModifiedDate <= 2024-01-02T00:00:00.000000+00:00"
        " AND Id NOT IN (SELECT Organisation__c FROM Domain__c)"
    )


@pytest.mark.parametrize("link", ["/query/c-{}", "/query/opaque{}cursor"])
def test_each_record_is_fetched_once_with_variable_page_sizes(staging, link):
    records_df = CrmService(make_fake_crm(link), staging, records_per_range=16).records(
        ORGANISATION, day(1), day(3)
    )
    assert to_multiset(records_df) == to_multiset(
        (f"r{n}", None, str(n), day(2)) for n in range(TOTAL_RECORDS)
    )


def test_expired_token_is_refreshed_once():
    transport, requests = make_mock_transport(
        Response(401, "[]"),
        Response(200, '{"access_token": "new"}'),
        Response(200, '{"totalSize": 0, "records": []}'),
    )
    assert (
        CrmClient(replace(make_fake_crm(), transport=transport), "old")
        .page("/query")
        .records
        == 0
    )
    assert [request.headers.get("Authorization") for request in requests] == [
        "Bearer old",
        None,
        "Bearer new",
    ]


def test_secrets_do_not_leak_to_messages_or_other_hosts():
    invalid_config = replace(make_fake_crm(), client_secret="mistyped")
    with pytest.raises(
        ServiceError, match="refused the client credentials"
    ) as exc_info:
        CrmClient(invalid_config)
    assert "mistyped" not in f"{exc_info.value} {invalid_config}"
    with pytest.raises(ServiceError, match="leaves the CRM"):
        CrmClient(make_fake_crm()).page("@elsewhere.example/query")


def test_only_transient_errors_are_retried():
    transport, requests = make_mock_transport(
        TimeoutError(), Response(429, ""), Response(404, ""), *[Response(503, "")] * 4
    )
    retrying_transport = RetryingTransport(transport, pauses=(0, 0, 0))
    assert (retrying_transport(Request("a")).status, len(requests)) == (404, 3)
    assert (retrying_transport(Request("b")).status, len(requests)) == (503, 7)


def test_network_transport_posts_body_and_returns_http_error_response(monkeypatch):
    def raise_http_error(request, timeout):
        request_summary = f"{request.get_method()} {request.get_header('Authorization')} {request.data.decode()} {timeout}"
        raise urllib.error.HTTPError(
            request.full_url, 422, "", None, io.BytesIO(request_summary.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert over_network(
        Request("https://app.example", {"Authorization": "t"}, "é")
    ) == Response(422, "POST t é 20")


def test_push_is_idempotent(odd, warehouse, tmp_path):
    outbox = tmp_path / "outbox"
    outbox.mkdir()

    def record_request(request):
        (outbox / f"{request.headers[IDEMPOTENCY_HEADER]}.json").write_bytes(
            request.body.encode()
        )
        return Response(202, "")

    service = AppService(
        "https://app.example", "t", record_request, changes_per_request=5
    )
    report = push_pages(warehouse, odd["result_pages"], service)
    request_bodies = {file.stem: file.read_text() for file in outbox.iterdir()}
    assert to_multiset(
        warehouse.snapshot()[RECEIPTS_TABLE].select("request_key", "body")
    ) == to_multiset(request_bodies.items())
    assert max(len(json.loads(body)) for body in request_bodies.values()) == 5
    assert push_pages(warehouse, odd["result_pages"].repartition(7), service) == report
    assert len(list(outbox.iterdir())) == report["rows"]


def test_push_records_rejected_requests_but_fails_on_auth_error(odd, warehouse):
    service = AppService(
        "https://app.example",
        "t",
        lambda request: Response(422 if "/domain" in request.url else 200, ""),
    )
    assert push_pages(warehouse, odd["result_pages"], service) == {
        "rows": 2,
        "refused": 1,
    }
    with pytest.raises(PythonException, match="status 401"):
        push_pages(
            warehouse,
            odd["result_pages"],
            replace(service, transport=lambda request: Response(401, "")),
        )
