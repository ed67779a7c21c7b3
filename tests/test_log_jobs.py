"""Tests for loading collector log lines. The lines are synthetic, and some are deliberately malformed."""

import json
from datetime import date

from tagloom.operators.log_lines import parse_lines
from tagloom.plans.log import load_log
from tagloom.sources.schemas import LOG_LINES
from tests.support import make_dataframe, published, write


def payload(**fields) -> str:
    return json.dumps({"log_id": 1, "received_at": "2025-03-17T08:15:00.250"} | fields)


def lines(payloads: dict[int, str | None]) -> list[dict]:
    return [
        {"line_id": line_id, "source_file": "file", "payload": text}
        for line_id, text in payloads.items()
    ]


def test_parse_lines_reports_rejection_reason(spark):
    expected_reasons = {
        payload(city="", winprice=3, iswin=None, sdk={"log_id": "x"}): None,
        f" {payload()}\n": None,
        None: "no_payload",
        payload()[:-1]: "not_a_json_object",
        payload() + "]": "not_a_json_object",
        f"{payload()},{payload()}": "not_a_json_object",
        payload().replace('"', "'"): "not_a_json_object",
        payload(winprice=float("nan")): "not_a_json_object",
        payload(log_id=None): "missing:log_id",
        payload(received_at=None): "missing:received_at",
        payload(age=20): "bad_value:age",
        payload(iswin="1"): "bad_value:iswin",
        payload(iswin=2**31): "bad_value:iswin",
        payload(winprice="NaN"): "bad_value:winprice",
        payload(winprice={"amount": 1}): "bad_value:winprice",
        payload(ts="2025-02-30T08:15:00.250"): "bad_value:ts",
        payload(ts="2025-03-17"): "bad_value:ts",
    }
    parsed_df = parse_lines(
        make_dataframe(spark, LOG_LINES, lines(dict(enumerate(expected_reasons))))
    )
    assert [
        row.reason for row in sorted(parsed_df.select("line_id", "reason").collect())
    ] == list(expected_reasons.values())


def test_load_log_keeps_latest_line_per_log_id_regardless_of_load_order(
    spark, tmp_path
):
    next_day_payload = payload(received_at="2025-03-18T00:00:00.000")
    first_batch = write(
        tmp_path / "first.parquet",
        LOG_LINES,
        lines({1: payload(), 2: "junk", 9: payload(log_id=2)}),
    )
    second_batch = write(
        tmp_path / "second.parquet",
        LOG_LINES,
        lines({3: next_day_payload, 4: payload(log_id=2)}),
    )
    target = str(tmp_path / "log")
    for batch in (first_batch, second_batch, first_batch):
        load_log(spark, batch, target)
    loaded_rows = published(spark, target, "log_id", "line_id", "received_date")
    assert loaded_rows == [(1, 3, date(2025, 3, 18)), (2, 9, date(2025, 3, 17))]
    assert published(spark, f"{target}_rejected") == [
        (2, "file", "junk", "not_a_json_object")
    ]
