"""Fetch a single API page with retries. This code runs in Python workers."""

import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException, HTTPResponse
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode

# Records per page for incremental loads and for backfills.
PAGE_SIZE = 100
BACKFILL_PAGE_SIZE = 500

# Default retry policy: attempts per page, exponential backoff base in seconds, and the relevant HTTP status codes.
MAX_ATTEMPTS = 3
BACKOFF_BASE = 2
OK = 200
RATE_LIMITED = 429
FIRST_SERVER_ERROR = 500


class PageResponse(NamedTuple):
    """The result of one request. All fields are None if no response was received."""

    http_status: int | None = None
    retry_after: int | None = None
    response_body: str | None = None


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> PageResponse:
    """Send a GET request. HTTP errors, timeouts and connection failures return a response instead of raising."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with _open(request, timeout) as response:
            retry_after = response.headers.get("Retry-After", "").strip()
            body = response.read().decode(errors="replace")
            return PageResponse(
                response.status,
                int(retry_after) if retry_after.isdecimal() else None,
                body,
            )
    except (OSError, HTTPException):
        return PageResponse()


def _open(request: urllib.request.Request, timeout: float) -> HTTPResponse | HTTPError:
    try:
        return urllib.request.urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        return error_response


@dataclass(frozen=True)
class Endpoint:
    """A paginated API endpoint.

    Attributes:
        address: The URL, in which ``{entity}`` is a placeholder for the entity name.
        token: The bearer token. It is never logged or forwarded on redirects.
        timeout: The request timeout in seconds.
        max_attempts: The maximum number of attempts per page.
        backoff_base: The exponential backoff base; the delay after attempt n is ``backoff_base ** n`` seconds.
        page_size: Records per page for incremental loads (with a watermark).
        backfill_page_size: Records per page for backfills (without a watermark).
        get: Sends one request.
        sleep: Waits between attempts.
    """

    address: str
    token: str | None = field(default=None, repr=False)
    timeout: float = 60
    max_attempts: int = MAX_ATTEMPTS
    backoff_base: float = BACKOFF_BASE
    page_size: int = PAGE_SIZE
    backfill_page_size: int = BACKFILL_PAGE_SIZE
    get: Callable[[str, Mapping[str, str], float], PageResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def attempts(
        self, entity: str, since: str | None, per_page: int, page_no: int
    ) -> Iterator[PageResponse]:
        """Request one page up to ``max_attempts`` times, retrying transient failures and yielding every response."""
        query = {"page": page_no, "per_page": per_page} | (
            {"since": since} if since else {}
        )
        base_url = self.address.replace("{entity}", quote(entity, safe=""))
        url = f"{base_url}{'&' if '?' in base_url else '?'}{urlencode(query)}"
        headers = {"Authorization": f"Bearer {self.token}"} if self.token else {}
        for attempt in range(1, self.max_attempts + 1):
            response = self.get(url, headers, self.timeout)
            yield response
            if not _is_transient(response.http_status):
                return
            if delay := self._pause(response, attempt):
                self.sleep(delay)

    def _pause(self, response: PageResponse, attempt: int) -> float:
        """Return the backoff delay in seconds.

        Rate limits are honored even after the last attempt, because the next page request would hit them too.
        """
        if response.http_status == RATE_LIMITED:
            return (
                self.backoff_base**attempt
                if response.retry_after is None
                else response.retry_after
            )
        return self.backoff_base**attempt if attempt < self.max_attempts else 0


def _is_transient(status: int | None) -> bool:
    return status is None or status == RATE_LIMITED or status >= FIRST_SERVER_ERROR
