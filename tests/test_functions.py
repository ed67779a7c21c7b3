"""Tests for geohashes, blank strings, device IDs and funnel measures against hand-computed results."""

import math
import random
import sys
from datetime import datetime

import pytest

from tagloom.functions.clock import epoch_micros
from tagloom.functions.device_ids import ID_COLUMNS
from tagloom.functions.funnel import MEASURES
from tagloom.functions.geohash import (
    cell_at,
    grid_position,
    register_geohash,
    with_geohash,
)
from tagloom.functions.text import is_not_blank
from tagloom.operators.areas import with_area
from tagloom.operators.identity import main_ids
from tagloom.operators.reports import aggregate_funnel
from tagloom.operators.tagging import explode_tags
from tagloom.sources.schemas import AREA_LIBRARY, LOG
from tagloom.sources.spec import TableSpec
from tests.odd_tables import INVALID_POINTS, POINTS
from tests.support import bisect_geohash, make_dataframe, log_rows, tuples

POSITIONS = TableSpec("longitude double, latitude double")


def make_positions_df(spark, points):
    return make_dataframe(
        spark,
        POSITIONS,
        (
            {"longitude": longitude, "latitude": latitude}
            for longitude, latitude in points
        ),
    )


def make_boundary_points() -> list[tuple[float, float]]:
    rng, points = random.Random(0), list(POINTS)
    for _ in range(500):
        grid_size = 2 ** rng.randint(1, 30)
        boundary = (
            rng.randrange(1, grid_size) * 360 / grid_size - 180,
            rng.randrange(1, grid_size) * 180 / grid_size - 90,
        )
        points += [
            boundary,
            tuple(math.nextafter(degrees, -math.inf) for degrees in boundary),
        ]
        points.append((rng.uniform(-180, 180), rng.uniform(-90, 90)))
    return points


@pytest.mark.parametrize("length", [1, 5, 8, 12])
def test_geohash_matches_bisection_reference(spark, length):
    encoded_rows = with_geohash(
        make_positions_df(spark, make_boundary_points()), length=length
    ).collect()
    assert [
        row
        for row in encoded_rows
        if row.geohash != bisect_geohash(row.longitude, row.latitude, length)
    ] == []


def test_geohash_is_null_for_invalid_coordinates(spark):
    points = [*INVALID_POINTS, (-math.inf, 0.0), (0.0, 1e300)]
    assert set(tuples(with_geohash(make_positions_df(spark, points)), "geohash")) == {
        (None,)
    }


def test_geohash_sql_function_supports_all_valid_lengths(spark):
    register_geohash(spark)
    by_length_df = spark.sql(
        "SELECT id, GeoHash(10.40744, 57.64911, int(id)) FROM range(14)"
    )
    expected = bisect_geohash(10.40744, 57.64911, 12)
    assert expected.startswith("u4pruydqqvj")
    assert dict(by_length_df.collect()) == {0: None, 13: None} | {
        length: expected[:length] for length in range(1, 13)
    }
    assert spark.sql("SELECT geohash(0, 0), geohash(180, 90)").first() == (
        "s0000000",
        "zzzzzzzz",
    )


def test_grid_wraps_at_antimeridian_but_not_at_poles(spark):
    corner_df = spark.sql("SELECT 'zzzzzzzz' AS cell").select(*grid_position("cell"))
    positions = [
        ("grid_column", "grid_row"),
        ("grid_column + 1", "grid_row"),
        ("grid_column", "grid_row + 1"),
    ]
    assert corner_df.select(
        *(cell_at(*position) for position in positions)
    ).first() == ("zzzzzzzz", bisect_geohash(-180, 90), None)


def test_blank_characters_match_breaking_whitespace(spark):
    code_points = [
        code
        for code in range(min(sys.maxunicode, 0x1FFFF))
        if not 0xD800 <= code <= 0xDFFF
    ]
    characters_df = make_dataframe(
        spark,
        TableSpec("code int, text string"),
        ({"code": code, "text": chr(code)} for code in code_points),
    )
    blank_code_points = {
        row.code for row in characters_df.filter(~is_not_blank("text")).collect()
    }
    ranges = [
        (0x09, 0x0D),
        (0x1C, 0x20),
        (0x2000, 0x2006),
        (0x2008, 0x200A),
        (0x2028, 0x2029),
    ]
    assert blank_code_points == {
        code for first, last in ranges for code in range(first, last + 1)
    } | {0x1680, 0x205F, 0x3000}


def test_epoch_micros_ignores_dst_transition(spark):
    timestamps = [
        datetime(2025, 3, 9, 1, 59),
        datetime(2025, 3, 9, 3, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    micros_df = make_dataframe(
        spark, TableSpec("ts timestamp_ntz"), ({"ts": ts} for ts in timestamps)
    ).select(epoch_micros("ts"))
    before, after, pre_epoch = (row[0] for row in micros_df.collect())
    assert (after - before, pre_epoch) == (61 * 60 * 10**6 + 1, -(10**6))


def test_main_id_is_first_non_blank_id(spark):
    rows = [
        {
            name: name if i >= first_non_blank else "\t"
            for i, name in enumerate(ID_COLUMNS)
        }
        for first_non_blank in range(13)
    ]
    actual = (
        main_ids(make_dataframe(spark, LOG, log_rows(*rows)))
        .orderBy("log_id")
        .drop("log_id")
        .collect()
    )
    assert actual == [
        *((name, name, 12 - i, False) for i, name in enumerate(ID_COLUMNS)),
        (None, None, 0, True),
    ]


def test_explode_tags_emits_all_eight_kinds_without_duplicates(spark):
    row = {
        "adspacetype": 1,
        "channelid": "c",
        "region": "R",
        "city": "C",
        "sex": "F",
        "age": "20",
    }
    log_df = make_dataframe(
        spark,
        LOG,
        log_rows(
            row | {"keywords": "a, a,,a, ", "longitude": 0.0, "latitude": 0.0},
            {"sex": " "},
        ),
    )
    library_df = make_dataframe(
        spark, AREA_LIBRARY, [{"geohash": "s0000000", "area": "D1,D1,"}]
    )
    assert set(
        tuples(
            explode_tags(with_area(log_df, library_df), [])
            .groupBy("kind", "tag")
            .count()
        )
    ) == {
        ("AD", "AD1", 1),
        ("A", "AD1", 1),
        ("CH", "CHc", 1),
        ("PN", "PNR", 1),
        ("CN", "CNC", 1),
        ("GD", "GDF", 1),
        ("AG", "AG20", 1),
        ("KW", "KWa", 1),
        ("KW", "KW a", 1),
    }


def test_funnel_measures_at_their_thresholds(spark):
    billable = {"adplatformproviderid": 100000, "iseffective": 1, "isbilling": 1}
    winning_bid = billable | {
        "iswin": 1,
        "adorderid": 20001,
        "adcreativeid": 200001,
        "winprice": 2999.0,
        "adpayment": -0.5,
    }
    cases = [
        ({"requestmode": 1, "processnode": 0}, {}),
        ({"requestmode": 1, "processnode": 1}, {"orginal_req_cnt": 1}),
        (
            {"requestmode": 1, "processnode": 3},
            {"orginal_req_cnt": 1, "valid_req_cnt": 1, "ad_req_cnt": 1},
        ),
        (
            {"requestmode": 1, "processnode": 4},
            {"orginal_req_cnt": 1, "valid_req_cnt": 1},
        ),
        ({"requestmode": 2, "iseffective": 1}, {"ad_show_cnt": 1}),
        (billable | {"requestmode": 2}, {"ad_show_cnt": 1, "media_show_cnt": 1}),
        (billable | {"requestmode": 3}, {"ad_click_cnt": 1, "media_click_cnt": 1}),
        (billable | {"isbid": 1, "adorderid": 0}, {}),
        (billable | {"isbid": 1, "adorderid": -1}, {"join_rtx_cnt": 1}),
        (winning_bid, {"success_rtx_cnt": 1, "dsp_pay_money": 2, "dsp_cost_money": -1}),
        (
            winning_bid | {"winprice": math.nan},
            {"success_rtx_cnt": 1, "dsp_pay_money": None, "dsp_cost_money": -1},
        ),
        (winning_bid | {"adorderid": 20000}, {"success_rtx_cnt": 1}),
        (winning_bid | {"adcreativeid": 200000}, {"success_rtx_cnt": 1}),
        (winning_bid | {"adplatformproviderid": 99999}, {}),
    ]
    funnel_rows = (
        aggregate_funnel(
            make_dataframe(spark, LOG, log_rows(*(row for row, _ in cases))), "log_id"
        )
        .orderBy("log_id")
        .collect()
    )
    nonzero_measures = [
        {name: row[name] for name in MEASURES if row[name] != 0} for row in funnel_rows
    ]
    assert nonzero_measures == [expected for _, expected in cases]
