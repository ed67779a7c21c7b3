"""Tests that streaming output matches batch output across micro-batches, out-of-order input and a restart."""

from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagloom.functions.funnel import cast_money_to_bigint
from tagloom.queries import areas, audiences, campaigns, history, identity, log, reports
from tagloom.queries.inputs import TABLE_NAMES, Inputs
from tagloom.sources.schemas import GEOCODER_REPLIES, LOG
from tagloom.sources.tables import publish, require_table
from tagloom.streaming.areas import stream_lookup_queue, stream_replies_into_library
from tagloom.streaming.clicks import stream_click_matches
from tagloom.streaming.identity import read_current_identities, stream_identities
from tagloom.streaming.log import get_file_load_stats, stream_log
from tagloom.streaming.profiles import stream_audience_entries, stream_tag_weights
from tagloom.streaming.reports import stream_hourly_funnel, stream_region_counts
from tests.odd_tables import write_tables
from tests.support import (
    NOON,
    assert_same_rows,
    bisect_geohash,
    log_rows,
    published,
    rows_moved,
    run_sql,
    settings,
    stopping_before,
    write,
)


class StreamReplayer:
    """Replays an unordered edge-case table through a stream as three files."""

    def __init__(self, spark, data_dir: Path, work_dir: Path):
        self.spark = spark
        self.data = data_dir
        self.arriving = work_dir / "arriving"
        self.target = str(work_dir / "target")

    def location(self, table: str) -> str:
        return str(self.data / f"{TABLE_NAMES[table]}.parquet")

    def run(self, stream, source: str, *static_tables: str, stop_at: int = 2) -> None:
        """Interrupt the stream after a batch has written every table except the target, then restart it."""
        source_table = pq.read_table(self.location(source))
        self.arriving.mkdir()
        for part in range(3):
            pq.write_table(source_table[part::3], self.arriving / f"{part}.parquet")
        stream_kwargs = {name: self.location(name) for name in static_tables} | {
            source: str(self.arriving)
        }
        with stopping_before("target", stop_at):
            stream(self.spark, target=self.target, files_per_batch=1, **stream_kwargs)
        stream(self.spark, target=self.target, files_per_batch=1, **stream_kwargs)

    def check(self, expected_sql: str, suffix: str = "") -> None:
        expected = run_sql(expected_sql, self.data)
        assert expected.num_rows > 0
        actual_df = cast_money_to_bigint(
            require_table(self.spark, self.target + suffix)
        )
        assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def replay(spark, odd_data, tmp_path) -> StreamReplayer:
    return StreamReplayer(spark, odd_data, tmp_path)


def test_log(spark, odd_data, replay):
    replay.run(stream_log, "lines")
    replay.check(log.LOG_LOAD_SQL)
    load_stats = get_file_load_stats(spark, replay.target).toArrow()
    assert_same_rows(load_stats, run_sql(log.STREAM_LOG_LOAD_SQL, odd_data))
    assert len(published(spark, f"{replay.target}_rejected")) == sum(
        load_stats["rejected"].to_pylist()
    )


def test_region_counts(replay):
    replay.run(stream_region_counts, "log")
    replay.check(reports.STREAM_REGION_REPORT_SQL)
    replay.check(
        "SELECT log_id FROM ad_log WHERE region IS NULL OR city IS NULL", "_rejected"
    )


def test_hourly_funnel(replay):
    replay.run(stream_hourly_funnel, "log")
    replay.check(reports.STREAM_ADS_KPI_HOURLY_SQL)
    replay.check(
        "SELECT log_id FROM ad_log WHERE ts IS NULL OR received_at > ts + INTERVAL 1 HOUR",
        "_diverted",
    )


def test_click_matches(replay):
    replay.run(stream_click_matches, "log")
    replay.check(campaigns.STREAM_SHOW_CLICK_MATCH_SQL)


def test_lookup_queue(spark, replay):
    replay.run(stream_lookup_queue, "log", "library")
    replay.check(f"SELECT geohash, reason FROM ({areas.PENDING_AREAS_SQL})")
    queued_rows = published(spark, replay.target, "geohash", "longitude", "latitude")
    assert all(geohash == bisect_geohash(*point) for geohash, *point in queued_rows)


def test_area_library(replay):
    replay.run(stream_replies_into_library, "replies", "library", stop_at=3)
    replay.check(areas.STREAM_AREA_LIBRARY_SQL)
    replay.check(
        f"SELECT reply_id FROM ({areas.PARSE_AREA_REPLIES_SQL}) WHERE outcome = 'unreadable'",
        "_rejected",
    )


def test_tag_weights(replay):
    replay.run(stream_tag_weights, "log", "library")
    replay.check(history.STREAM_TAG_DECAY_SQL)


def test_identities(spark, odd_data, replay):
    replay.run(stream_identities, "log")
    assert_same_rows(
        read_current_identities(spark, replay.target),
        run_sql(identity.STREAM_IDENTITY_COMPONENTS_SQL, odd_data),
    )


def test_audience_entries(replay):
    replay.run(stream_audience_entries, "log", "library", "rules")
    replay.check(audiences.STREAM_AUDIENCE_ENTRY_SQL)


@pytest.mark.parametrize(
    "stream",
    [
        stream_identities,
        stream_tag_weights,
        stream_audience_entries,
        stream_lookup_queue,
        stream_replies_into_library,
    ],
)
def test_single_row_batch_does_not_shuffle_state(spark, tmp_path, stream):
    """The new row has a known device and geohash, and gives the identity shared by all IDs a smaller canonical ID."""

    def make_row(row_id: int, device_id: int) -> dict:
        coordinates = {"longitude": device_id / 1000, "latitude": 0.0}
        reply = {
            "reply_id": row_id,
            "geohash": bisect_geohash(**coordinates),
            "fetched_at": NOON,
        }
        ids = {
            "imei": f"i{device_id}",
            "mac": "hub",
            "idfa": "a" if row_id < 0 else None,
        }
        return {"log_id": row_id, "sex": "F"} | ids | coordinates | reply

    inputs = Inputs(
        spark, write_tables(tmp_path, {"audience_rules": [{"segment_id": 1}]})
    )
    parameters = signature(stream).parameters
    source, spec = (
        ("log", LOG) if "log" in parameters else ("replies", GEOCODER_REPLIES)
    )
    stream_kwargs = {
        name: inputs.location(name)
        for name in ("library", "rules")
        if name in parameters
    }
    stream_kwargs |= {
        source: str(tmp_path / "arriving"),
        "target": str(tmp_path / "target"),
    }
    write(
        tmp_path / "arriving/many.parquet",
        spec,
        log_rows(*(make_row(i, i) for i in range(5000))),
    )
    with settings(
        spark,
        {"parquet.page.row.count.limit": "20", "parquet.page.size.row.check.min": "20"},
    ):
        stream(spark, **stream_kwargs)
    write(tmp_path / "arriving/one.parquet", spec, log_rows(make_row(-1, 77)))
    with rows_moved(spark) as metrics:
        stream(spark, **stream_kwargs)
    assert 0 < metrics["shuffled"] < 200 and metrics["read"] < 2500


def test_skips_missing_source_and_rejects_published_source(spark, tmp_path):
    source = str(tmp_path / "log")
    target = str(tmp_path / "target")
    assert stream_identities(spark, source, target)["status"] == "skipped"
    publish(spark.range(1), source)
    with pytest.raises(ValueError, match="published table"):
        stream_identities(spark, source, target)
