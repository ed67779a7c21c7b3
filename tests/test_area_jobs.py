"""Tests for area library builds, corrections and the map service client. Responses and the API key are fake."""

import io
import json
import urllib.error
from unittest.mock import patch

import pyarrow as pa

from tagloom.plans.areas import (
    read_library_with_origin,
    build_area_library,
    check_area_updates,
    correct_area_library,
    fetch_geocoder_replies,
)
from tagloom.sources import map_service
from tagloom.sources.map_service import MapService, http_get
from tagloom.sources.schemas import AREA_UPDATES, GEOCODER_REPLIES, LOG
from tagloom.sources.tables import Table
from tests.support import (
    NOON,
    bisect_geohash,
    log_rows,
    published,
    rows_moved,
    stopping_before,
    tuples,
    write,
)

URL = "https://maps.invalid/reverse?location={longitude},{latitude}&key=$MAP_KEY"
GEOHASHES = [bisect_geohash(longitude, 0) for longitude in range(4)]


def make_geocoder_response(
    reply_id: int, geohash: str, area_name: str, status: int = 200
) -> dict:
    body = json.dumps(
        {"regeocode": {"addressComponent": {"businessAreas": [{"name": area_name}]}}}
    )
    return {
        "reply_id": reply_id,
        "geohash": geohash,
        "fetched_at": NOON,
        "http_status": status,
        "body": body,
    }


def updates(path, *rows: tuple) -> str:
    update_rows = (
        {"update_id": update_id, "updated_at": NOON, "geohash": geohash, "area": area}
        for update_id, geohash, area in rows
    )
    return write(path, AREA_UPDATES, update_rows)


def read_area_library(spark, library_path: str) -> list[tuple]:
    return tuples(
        read_library_with_origin(spark, library_path), "geohash", "area", "origin"
    )


def test_incremental_build_retries_only_unresolved_geohashes(spark, tmp_path):
    log_path = write(
        tmp_path / "log.parquet",
        LOG,
        log_rows(*({"longitude": x, "latitude": 0} for x in (0, 0, 1, 2))),
    )
    responses_dir = tmp_path / "replies"
    target = str(tmp_path / "library")
    write(
        responses_dir / "first.parquet",
        GEOCODER_REPLIES,
        [
            make_geocoder_response(1, GEOHASHES[0], "Quay"),
            make_geocoder_response(2, GEOHASHES[1], "Park", 503),
        ],
    )
    build_area_library(spark, log_path, str(responses_dir), target)
    first_build = [
        (GEOHASHES[0], "Quay", "inserted"),
        (GEOHASHES[1], "", "inserted"),
        (GEOHASHES[2], None, "inserted"),
    ]
    assert read_area_library(spark, target) == first_build

    write(
        responses_dir / "second.parquet",
        GEOCODER_REPLIES,
        [
            make_geocoder_response(3 + n, geohash, "Gate")
            for n, geohash in enumerate(GEOHASHES)
        ],
    )
    with stopping_before("library", publication=2):
        build_area_library(spark, log_path, str(responses_dir), target)
    assert read_area_library(spark, target) == first_build
    build_area_library(spark, log_path, str(responses_dir), target)
    second_build = [
        (GEOHASHES[0], "Quay", "kept"),
        (GEOHASHES[1], "", "kept"),
        (GEOHASHES[2], "Gate", "retried"),
    ]
    assert read_area_library(spark, target) == second_build


def test_corrections_create_library_and_are_idempotent(spark, tmp_path):
    batch_path = updates(
        tmp_path / "updates.parquet",
        (1, "a", "Quay"),
        (2, "a", None),
        (3, None, "Park"),
    )
    target = str(tmp_path / "library")
    for _ in range(2):
        correct_area_library(spark, batch_path, target)
        assert published(spark, target, "geohash", "area", "update_id") == [
            ("a", None, 2)
        ]
        assert published(spark, f"{target}_rejected", "update_id", "reason") == [
            (3, "null_key")
        ]


def test_correction_rewrites_only_affected_partitions(spark, tmp_path):
    other_zone_updates = [
        (update_id, bisect_geohash(100 + update_id / 1000, 30), "Park")
        for update_id in range(2000)
    ]
    target = str(tmp_path / "library")
    correct_area_library(
        spark,
        updates(
            tmp_path / "first.parquet",
            *other_zone_updates,
            (2000, GEOHASHES[0], "Quay"),
        ),
        target,
    )
    files_before = set(Table(spark, target).read().inputFiles())
    with rows_moved(spark) as metrics:
        correct_area_library(
            spark,
            updates(tmp_path / "second.parquet", (2001, GEOHASHES[1], "Gate")),
            target,
        )
    library_df = Table(spark, target).read()
    assert {
        "zone=s0" in file for file in files_before ^ set(library_df.inputFiles())
    } == {True}
    assert library_df.count() == 2002 and 0 < metrics.total() < 100


def test_key_violation_rejects_entire_batch(spark, tmp_path):
    valid_path = updates(tmp_path / "good.parquet", (1, "a", "Quay"))
    invalid_path = updates(
        tmp_path / "bad.parquet", (2, "a", "Park"), (3, "b", None), (4, "b", "")
    )
    target = str(tmp_path / "library")
    assert check_area_updates(spark, valid_path, target) == {"status": "done"}
    assert check_area_updates(spark, invalid_path, target) == {
        "status": "refused",
        "bad_keys": 1,
    }
    assert published(spark, target, "geohash", "area", "update_id") == [
        ("a", "Quay", 1)
    ]
    assert published(spark, f"{target}_violations") == [("b", "conflicting_key", 2, 3)]


class FakeClock:
    """A fake clock that advances only when ``sleep`` is called."""

    now = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def test_requests_are_rate_limited_per_connection_and_retried_with_backoff(monkeypatch):
    clock = FakeClock()
    calls = []
    statuses = iter([200, 429, None, 200, 404, 500, 500, 500])
    monkeypatch.setattr(map_service, "time", clock)
    monkeypatch.setenv("MAP_KEY", "made-up")

    def fake_get(url: str):
        calls.append((clock.now, url))
        return next(statuses), "body"

    request_batch = pa.record_batch(
        {
            "geohash": GEOHASHES,
            "longitude": [0.0, 1.0, 2.0, 3.0],
            "latitude": [-1e-5] * 4,
        }
    )
    [responses] = MapService(
        URL, requests_per_second=8, connections=4, get=fake_get
    ).answer(iter([request_batch]))
    assert responses["http_status"].to_pylist() == [200, 200, 404, 500]
    assert [time for time, _ in calls] == [0, 0.5, 2, 4.5, 5, 5.5, 7, 9.5]
    assert (
        calls[0][1]
        == "https://maps.invalid/reverse?location=0.000000,-0.000010&key=made-up"
    )


def test_http_get_does_not_raise_on_http_errors_or_timeouts():
    http_error = urllib.error.HTTPError(
        URL, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
    )
    with patch("urllib.request.urlopen", side_effect=[http_error, TimeoutError()]):
        assert [http_get(URL), http_get(URL)] == [(429, "slow down"), (None, None)]


def test_geohashes_with_successful_responses_are_not_refetched(spark, tmp_path):
    def fake_get(url: str):
        return (
            (404, None)
            if "location=1." in url
            else (200, '{"regeocode": {"businessAreas": []}}')
        )

    pending_df = spark.sql(
        "SELECT string(id) geohash, double(id) longitude, 0D latitude, id row_count FROM range(3)"
    )
    service = MapService(URL, 1000, get=fake_get)
    responses_table = Table(spark, str(tmp_path / "replies"), GEOCODER_REPLIES)
    assert (
        fetch_geocoder_replies(pending_df, service, responses_table, cells_per_write=2)
        == 3
    )
    assert fetch_geocoder_replies(pending_df, service, responses_table) == 1
    assert tuples(responses_table.read(), "geohash", "http_status") == [
        ("0", 200),
        ("1", 404),
        ("1", 404),
        ("2", 200),
    ]
