"""Rate-limited reverse-geocoding client that runs on the executors."""

import http.client
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Serialize the client by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status and body; both are None if no response was received.
ServiceResponse = tuple[int | None, str | None]

_TIMEOUT_SECONDS = 10
_CELLS_PER_BATCH = 500


def http_get(url: str) -> ServiceResponse:
    try:
        try:
            response = urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class MapService:
    """Reverse-geocoding client. ``url`` is a template with ``{longitude}`` and ``{latitude}`` placeholders.

    ``$NAME`` in the URL is expanded from each executor's environment, which keeps the API key out of
    command lines, query plans and logs. Each of the ``connections`` is one task with an equal share of
    ``requests_per_second``. Speculative tasks would exceed the rate limit, so leave ``spark.speculation`` off.
    """

    url: str
    requests_per_second: float = 10
    connections: int = 4
    attempts: int = 3
    backoff_seconds: float = 1
    get: Callable[[str], ServiceResponse] = http_get

    def ask(self, cells_df: DataFrame) -> DataFrame:
        """Return one response per (geohash, longitude, latitude) row. Every Spark action calls the service again."""
        responses_df = (
            cells_df.select("geohash", "longitude", "latitude")
            .repartition(self.connections, "geohash")
            .mapInArrow(
                self.answer,
                "geohash string, fetched_at timestamp_ntz, http_status int, body string",
            )
        )
        return responses_df.selectExpr("xxhash64(geohash, fetched_at) AS reply_id", "*")

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reverse-geocode one partition, retrying timeouts, throttling and server errors with exponential backoff."""
        url, request_interval = (
            os.path.expandvars(self.url),
            self.connections / self.requests_per_second,
        )
        schema = pa.schema(
            {
                "geohash": pa.string(),
                "fetched_at": pa.timestamp("us"),
                "http_status": pa.int32(),
                "body": pa.string(),
            }
        )
        next_request_at = time.monotonic()

        def geocode_cell(cell: dict) -> dict:
            nonlocal next_request_at
            coordinates = {
                axis: f"{cell[axis]:.6f}" for axis in ("longitude", "latitude")
            }
            for attempt in range(self.attempts):
                time.sleep(max(0, next_request_at - time.monotonic()))
                next_request_at = time.monotonic() + request_interval
                status, body = self.get(url.format(**coordinates))
                if status is not None and status != 429 and status < 500:
                    break
                next_request_at += self.backoff_seconds * 2**attempt
            now = datetime.now(UTC).replace(tzinfo=None)
            return {
                "geohash": cell["geohash"],
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }

        for batch in batches:
            for offset in range(0, batch.num_rows, _CELLS_PER_BATCH):
                cells = batch.slice(offset, _CELLS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [geocode_cell(cell) for cell in cells], schema
                )
