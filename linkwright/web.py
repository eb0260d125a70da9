"""HTTP client helpers. The transport is a plain function, so network access can be stubbed out."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

TIMEOUT_SECONDS = 20
# Status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = frozenset({408, 429, 500, 502, 503, 504})


@dataclass(frozen=True)
class Request:
    """A GET request, or a POST if it has a body. Headers and body may contain secrets, so `repr` omits them."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: str | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Response:
    status: int
    text: str

    @property
    def ok(self) -> bool:
        return 200 <= self.status < 300


Transport = Callable[[Request], Response]


class ServiceError(RuntimeError):
    """Raised when a web service rejects a request or returns an invalid response."""


def over_network(request: Request) -> Response:
    http_request = urllib.request.Request(
        request.url, None if request.body is None else request.body.encode()
    )
    for name, value in request.headers.items():
        # Avoid leaking the auth token to another host on redirect.
        http_request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(http_request, timeout=TIMEOUT_SECONDS) as response:
            return Response(response.status, response.read().decode())
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode(errors="replace"))


@dataclass(frozen=True)
class RetryingTransport:
    """A transport that retries transient failures and connection errors with backoff."""

    transport: Transport = over_network
    pauses: tuple[float, ...] = (1, 4, 16)

    def __call__(self, request: Request) -> Response:
        for delay in self.pauses:
            try:
                response = self.transport(request)
                if response.status not in RETRYABLE_STATUS_CODES:
                    return response
            except OSError:
                pass
            time.sleep(delay)
        return self.transport(request)
