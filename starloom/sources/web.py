"""Fetch a column of URLs over HTTP on the executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from time import sleep, time
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes a URL and returns (HTTP status, body); both are None if there is no response.
HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str], HttpResponse]

_NO_RESPONSE = (None, None)
_RETRYABLE_STATUSES = {None, 408, 429, 500, 502, 503, 504}
_MAX_BUFFERED_RESPONSES = 500


@dataclass(frozen=True)
class RetryingHttpTransport:
    """A transport that retries timeouts and transient server errors with exponential backoff.

    It honors the `Retry-After` header. If the requested delay exceeds `longest_pause_seconds`, it
    returns the error response and leaves the request for a later run.
    """

    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 120.0

    def __call__(self, url: str) -> HttpResponse:
        response, retry_after = self._once(url)
        for retry in range(self.attempts - 1):
            if (
                response[0] not in _RETRYABLE_STATUSES
                or retry_after > self.longest_pause_seconds
            ):
                break
            sleep(max(self.first_pause_seconds * 2**retry, retry_after))
            response, retry_after = self._once(url)
        return response

    def _once(self, url: str) -> tuple[HttpResponse, float]:
        try:
            try:
                response = urlopen(url, timeout=self.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                result = response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
                return result, _parse_retry_after(
                    response.headers.get("Retry-After", "0")
                )
        except (OSError, HTTPException):
            return _NO_RESPONSE, 0


def _parse_retry_after(retry_after: str) -> float:
    """Parse `Retry-After` (seconds or an HTTP date) into a delay in seconds, or 0 if invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        return parsedate_to_datetime(retry_after).timestamp() - time()
    except ValueError:
        return 0


def fetch_all(
    requests: DataFrame,
    transport: Transport,
    connections: int,
    order: Sequence[str] = (),
) -> DataFrame:
    """Fetch each row's `url` across `connections` tasks, adding `status_code` and `body` columns.

    Each task sends its requests sorted by `order`, which avoids sorting the response bodies later.
    Recomputing the result resends the requests, so write it to storage immediately.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                urls = chunk["url"].to_pylist()
                statuses, bodies = zip(
                    *(transport(url) if url else _NO_RESPONSE for url in urls)
                )
                chunk = chunk.append_column(
                    "status_code", pa.array(statuses, pa.int32())
                )
                yield chunk.append_column("body", pa.array(bodies, pa.string()))

    schema = (
        StructType(list(requests.schema))
        .add("status_code", "integer")
        .add("body", "string")
    )
    partitioned_requests = requests.repartition(connections, "url")
    return (
        partitioned_requests.sortWithinPartitions(*order)
        if order
        else partitioned_requests
    ).mapInArrow(fetch_batches, schema)
