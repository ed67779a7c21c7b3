"""Tests for exactly-once processing across consecutive nightly runs, including late data and interrupted runs."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tagloom.plans.history import require_profiles
from tagloom.plans.nightly import run_night
from tagloom.queries.inputs import Inputs
from tests.odd_tables import write_tables
from tests.support import NOON, published, stopping_before

RUN_DATES = [date(2025, 3, 17) + timedelta(days=offset) for offset in range(3)]
ALTON = {"region": "North", "city": "Alton"}


class NightlyHarness:
    """Rewrites a growing log before each run. Each row's keyword is its log ID, so tag weights act as row counts."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.warehouse = base_dir / "warehouse"
        self.log = []
        self.runs = 0

    def land(self, log_id: int, received_at: datetime = NOON, **columns) -> None:
        row = {
            "log_id": log_id,
            "received_at": received_at,
            "mac": "m1",
            "keywords": str(log_id),
        }
        self.log.append(row | ALTON | columns)

    def night(self, day_index: int, lines: tuple[int, ...] = (), **options) -> dict:
        defaults = {
            "received_at": f"{RUN_DATES[day_index]}T01:00:00.000",
            "mac": "m1",
        } | ALTON
        payloads = [
            "",
            *(
                json.dumps({"log_id": log_id, "keywords": str(log_id)} | defaults)
                for log_id in lines
            ),
        ]
        response_body = json.dumps({"regeocode": {"businessAreas": [{"name": "Quay"}]}})
        tables = {
            "ad_log": self.log,
            "log_lines": [
                {"line_id": n, "source_file": "f", "payload": text}
                for n, text in enumerate(payloads)
            ],
            "geocoder_replies": [
                {
                    "reply_id": 1,
                    "geohash": "s0000000",
                    "fetched_at": NOON,
                    "http_status": 200,
                    "body": response_body,
                }
            ],
            "profile_history": [
                {
                    "profile_id": 1,
                    "profile_date": RUN_DATES[0] - timedelta(days=1),
                    "main_id": "i2",
                    "tags": "KW1:8",
                }
            ],
            "id_denylist": [{"id_value": "m1"}],
        }
        self.runs += 1
        inputs = Inputs(
            self.spark, write_tables(self.folder / f"run{self.runs}", tables)
        )
        input_names = [
            "log",
            "lines",
            "replies",
            "history",
            *(["denylist"] if "link" in options else []),
        ]
        paths = {name: inputs.location(name) for name in input_names}
        return run_night(
            self.spark,
            target=str(self.warehouse),
            run_date=RUN_DATES[day_index],
            **paths,
            **options,
        )

    def weights(self, kind: str = "KW") -> dict:
        rows = (
            require_profiles(self.spark, str(self.warehouse / "profiles"))
            .weights()
            .collect()
        )
        return {
            (identity, tag.removeprefix(kind)): weight
            for identity, tag, weight in rows
            if tag.startswith(kind)
        }

    def table(self, name: str, *columns: str) -> list[tuple]:
        return published(self.spark, self.warehouse / name, *columns)


@pytest.fixture
def platform(spark, tmp_path) -> NightlyHarness:
    return NightlyHarness(spark, tmp_path)


def test_rows_are_processed_exactly_once_regardless_of_timestamp(platform):
    platform.land(1)
    platform.land(2, datetime.max)
    assert platform.night(0, lines=(1, 3), factor=1)["rows"] == 3

    for log_id, received_at in enumerate(
        [NOON - timedelta(seconds=1), NOON, datetime(1999, 1, 1), datetime.max], 4
    ):
        platform.land(log_id, received_at)
    # Add a row already loaded from a raw line, two copies of a new row, and two redeliveries of an old row.
    for log_id in (3, 8, 8, 1, 1):
        platform.land(log_id)
    assert platform.night(1, lines=(3, 4, 9), factor=1)["rows"] == 9
    assert platform.night(2, lines=(9,), factor=1)["rows"] == 0

    delivery_counts = {
        ("m1", str(log_id)): {1: 3, 8: 2}.get(log_id, 1) for log_id in range(1, 10)
    }
    assert platform.weights() == delivery_counts | {("i2", "1"): 8}
    assert platform.table("report_data_region", "report_date", "count") == [
        (RUN_DATES[0], 3),
        (RUN_DATES[1], 9),
    ]
    assert platform.table("loaded_log", "log_id", "run_date") == [
        (3, RUN_DATES[0]),
        (9, RUN_DATES[1]),
    ]


def test_interrupted_run_resumes_without_losing_new_rows(platform):
    platform.land(1, imei="i2", longitude=0.0, latitude=0.0)
    platform.land(2, mac=" ")
    with stopping_before("night_log"):
        platform.night(0, lines=(3,), factor=0.5)
    with pytest.raises(ValueError, match=f"{RUN_DATES[0]} isn't finished"):
        platform.night(1)
    platform.land(3)
    with stopping_before("identities"):
        platform.night(0, lines=(3,), factor=0.5)
    platform.land(4)
    with stopping_before("profile_summary"):
        platform.night(0, lines=(3,), factor=0.5)
    result = platform.night(0, lines=(3,), factor=0.5)
    assert "profiles" in result["skipped_stages"] and result["rows_without_id"] == 1
    assert platform.weights() == {("i2", "1"): 5, ("i2", "3"): 1} and platform.weights(
        "A"
    ) == {("i2", "Quay"): 1}
    assert platform.table("profile_summary") == [("i2", 2, 2, 5, 11.0)]

    assert platform.night(1, factor=0.5)["skipped_stages"] == []
    assert "profiles" in platform.night(1, factor=0.5)["skipped_stages"]
    assert platform.weights() == {("i2", "1"): 2.5, ("i2", "3"): 0.5, ("i2", "4"): 1}
    assert platform.table("rows_without_id", "log_id") == [(2,)]
    assert platform.table("rejected_lines", "line_id") == [(0,)]


def test_out_of_range_price_rejects_its_group_without_failing_the_run(platform):
    flags = dict.fromkeys(("iseffective", "isbilling", "isbid", "iswin"), 1)
    win_fields = flags | {
        "adplatformproviderid": 100000,
        "adorderid": 20001,
        "adcreativeid": 200001,
        "requestmode": 3,
    }
    for log_id, (city, price) in enumerate(
        [("Alton", 1e22), ("Alton", 2000.0), ("Bree", 1e308), ("Cray", 3000.0)]
    ):
        platform.land(log_id, **win_fields, city=city, winprice=price)
    assert platform.night(0)["status"] == "done"
    assert platform.table("report_ads_region", "city", "dsp_pay_money") == [("Cray", 3)]
    rejected = platform.table(
        "report_ads_region_rejected", "city", "dsp_pay_money", "reason"
    )
    assert rejected == [
        ("Alton", 10**19 + 2, "money_out_of_range"),
        ("Bree", 10**25, "money_out_of_range"),
    ]


def test_nightly_run_respects_link_option(platform):
    platform.land(1, imei="i1", idfa="shared")
    platform.land(2, imei="i3", idfa="shared")
    platform.land(3)
    assert platform.night(0, link="main_ids", factor=1)["rows_without_id"] == 1
    assert platform.weights() == {("i1", "1"): 1, ("i2", "1"): 8, ("i3", "2"): 1}
