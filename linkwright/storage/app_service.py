"""Send changes to the application through its HTTP API."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from linkwright.functions.expressions import literal, quoted
from linkwright.operators.frames import aggregate
from linkwright.operators.numbering import assign_row_numbers
from linkwright.session import map_partitions
from linkwright.storage.staging import Staging
from linkwright.web import Request, RetryingTransport, ServiceError, Transport

IDEMPOTENCY_HEADER = "Idempotency-Key"
# Status codes that reject a single request's payload. Any other failure would affect all requests.
_REJECTION_STATUS_CODES = frozenset({400, 409, 413, 422})


@dataclass(frozen=True)
class AppService:
    """A client for an application that accepts a JSON array of changes via POST to `<base_url>/<model>`."""

    base_url: str
    token: str = field(repr=False)
    transport: Transport = RetryingTransport()
    changes_per_request: int = 200
    max_connections: int = 8

    def requests(
        self,
        model: str,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        staging: Staging,
    ) -> DataFrame:
        """Batch changes into request bodies, ordered by the unique `key_columns` so that requests are deterministic."""
        numbered_df, _ = assign_row_numbers(changes_df, key_columns, staging)
        json_expr = f"to_json(struct({quoted(*changes_df.columns)}), map('ignoreNullFields', 'false'))"
        batch_expr = f"(position - 1) div {self.changes_per_request}"
        batched_df = numbered_df.selectExpr(
            f"{batch_expr} AS batch", "position", f"{json_expr} AS change"
        )
        payloads_df = aggregate(
            batched_df,
            ["batch"],
            listed="array_sort(collect_list(struct(position, change))).change",
        )
        return payloads_df.selectExpr(
            f"{literal(model)} AS model",
            "'[' || array_join(listed, ',') || ']' AS body",
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Return a DataFrame that posts the requests when evaluated, adding `request_key`, `status` and `answer`.

        A request's checksum is its idempotency key, so the application can deduplicate task or job retries.
        A request rejected for its payload just has its response recorded; any other error fails the job.
        """
        response_schema = (
            "model string, body string, request_key string, status int, answer string"
        )
        post_partition = partial(_post, self.base_url, self.token, self.transport)
        return map_partitions(
            requests_df.repartition(self.max_connections, "body"),
            post_partition,
            response_schema,
        )


def _post(
    base_url: str, token: str, transport: Transport, requests: Iterator[dict]
) -> Iterator[dict]:
    headers = {"Authorization": f"Bearer {token}", "Content-Type": "application/json"}
    for request in requests:
        url = f"{base_url}/{request['model']}"
        idempotency_key = hashlib.sha256(
            f"{url} {request['body']}".encode()
        ).hexdigest()
        response = transport(
            Request(
                url, {**headers, IDEMPOTENCY_HEADER: idempotency_key}, request["body"]
            )
        )
        if not response.ok and response.status not in _REJECTION_STATUS_CODES:
            raise ServiceError(
                f"{url} answered with status {response.status}: {response.text[:500]}"
            )
        yield {
            **request,
            "request_key": idempotency_key,
            "status": response.status,
            "answer": response.text,
        }
