"""Tests for queries on small inputs with hand-computed expected results."""

import hashlib
import json
from datetime import date, timedelta

import pytest

from tagloom.queries.catalog import QUERIES
from tests.odd_tables import write_tables
from tests.support import NOON, bisect_geohash, log_rows, tuples

SHOW, CLICK = (
    {"requestmode": mode, "iseffective": 1, "adorderid": 7} for mode in (2, 3)
)


@pytest.fixture
def result(spark, tmp_path_factory):
    def run_query(query: str, rows: list[dict], **tables: list[dict]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path_factory.mktemp(query), tables | {"ad_log": log_rows(*rows)}
        )
        return tuples(QUERIES[query](spark, str(data_dir)))

    return run_query


def cell_center(east: int, north: int = 0) -> dict:
    """Return the center coordinates of the geohash cell at the given offset, in cells, from (0, 0)."""
    return {
        "longitude": (east + 0.5) * 360 / 2**20,
        "latitude": (north + 0.5) * 180 / 2**20,
    }


def cell(east: int, north: int = 0) -> str:
    return bisect_geohash(**cell_center(east, north))


def library(*areas: str | None) -> list[dict]:
    return [{"geohash": cell(east), "area": area} for east, area in enumerate(areas)]


def ts_after_noon(**offset: float) -> dict:
    return {"ts": NOON + timedelta(**offset)}


def make_stored_profile(main_id: str, tags: str = "", *mac_ids: str) -> dict:
    ids = [{"id_type": "mac", "id_value": value} for value in mac_ids]
    return {
        "profile_date": date(2025, 3, 3),
        "main_id": main_id,
        "ids": ids,
        "tags": tags,
    }


def history(*profiles: dict) -> list[dict]:
    return [
        {"profile_id": profile_id} | profile
        for profile_id, profile in enumerate(profiles)
    ]


def test_click_is_attributed_to_users_last_impression_within_30_minutes(result):
    rows = [
        SHOW | {"imei": "a", "mac": "m"},
        SHOW | {"imei": "a"},
        CLICK | {"mac": "m"} | ts_after_noon(minutes=30),
        CLICK | {"mac": "m"} | ts_after_noon(minutes=30, seconds=1),
        CLICK | {"imei": "a", "adorderid": 8},
        CLICK | {"imei": "b"},
        CLICK,
    ]
    unmatched = [
        (4, "a", None, None),
        (5, "a", None, None),
        (6, "b", None, None),
        (7, None, None, None),
    ]
    assert result("click_attribution", rows) == [(3, "a", 2, 1800), *unmatched]


def test_transitions_count_primary_area_changes_within_six_hours(result):
    visits_by_imei = {
        "a": [(0, 0), (1, 2), (2, 1), (8, 0), (15, 1)],
        "b": [(0, 0), (1, 0), (2, 1), (3, 0), (4, 1)],
    }
    rows = [
        {"imei": imei} | ts_after_noon(hours=hour) | cell_center(east)
        for imei, visits in visits_by_imei.items()
        for hour, east in visits
    ]
    transitions = result(
        "area_transitions", rows, business_area=library(",Quay,Gate", "Park", "")
    )
    assert transitions == [("Park", "Quay", 2, 2), ("Quay", "Park", 3, 2)]


def test_footfall_counts_unique_visitors_and_first_visits(result):
    visits = [("a", 0, 0), ("a", 0, 1), ("a", 1, 1), ("b", 1, 0)]
    rows = [
        {"imei": imei} | ts_after_noon(days=day) | cell_center(east)
        for imei, day, east in visits
    ]
    first_day = date(2025, 3, 10)
    second_day = date(2025, 3, 11)
    assert result(
        "area_footfall",
        [*rows, rows[0] | {"log_id": 1}],
        business_area=library("Quay", "Quay,Park"),
    ) == [
        ("Park", first_day, 1, 1, 1),
        ("Park", second_day, 1, 1, 0),
        ("Quay", first_day, 2, 1, 1),
        ("Quay", second_day, 2, 2, 1),
    ]


def test_neighbor_fill_selects_area_names_by_majority_vote(result):
    areas = library("Quay,Park,Park", "Quay,Gate", "Gate,Quay", " ")
    imputed_areas = result(
        "area_neighbor_fill",
        [cell_center(1, 1), cell_center(0, -1), cell_center(4), cell_center(9)],
        business_area=areas,
    )
    assert imputed_areas == [(cell(0, -1), 2, "Quay"), (cell(1, 1), 3, "Gate,Quay")]


def test_adjacent_dense_cells_form_hotspot(result):
    imeis_by_cell = {(0, 0): "abc", (1, 1): "abcd", (2, 1): "aab", (3, 1): "xyz"}
    rows = [
        {"imei": imei} | cell_center(*offset)
        for offset, imeis in imeis_by_cell.items()
        for imei in imeis
    ]
    expected = [
        (cell(0), 3, cell(0), 2),
        (cell(1, 1), 4, cell(0), 2),
        (cell(3, 1), 3, cell(3, 1), 1),
    ]
    assert result("location_hotspots", rows) == expected


def test_colocation_ignores_high_traffic_cells(result):
    imeis_by_cell = ["ab", "abc", "a", "bc" + "DEFGHIJKLMNOPQRSTUV"]
    rows = [
        {"imei": imei} | cell_center(east)
        for east, imeis in enumerate(imeis_by_cell)
        for imei in imeis
    ]
    assert result("colocated_identities", rows) == [("a", "b", 2, 2 / 3)]


def test_users_leave_segment_on_decay_and_enter_on_new_activity(result):
    """After 14 days, a weight decays to 0.95^14 = 0.49 of its original value."""
    profiles = history(
        make_stored_profile("fades", "KWcars:2"),
        make_stored_profile("stays", "KWcars:2.1"),
        make_stored_profile("topped_up", "KWcars:1"),
    )
    rules = [
        {"segment_id": 1, "all_tags": [{"kind": "KW", "tag": "KWcars"}]},
        {"segment_id": 2},
    ]
    rows = [{"imei": imei, "keywords": "cars"} for imei in ("topped_up", "new")]
    changes = result(
        "segment_changes", rows, profile_history=profiles, audience_rules=rules
    )
    assert changes == [(1, "fades", "left"), (1, "new", "entered")]


def test_segment_affinity_ranks_tags_by_lift(result):
    interests = ["cars,pets,news"] * 4 + ["cars,news"] * 2 + ["news"] * 3 + ["pets"] * 3
    rows = [
        {"imei": f"i{i}", "keywords": keywords} for i, keywords in enumerate(interests)
    ]
    rules = [{"segment_id": 1, "any_tags": [{"kind": "KW", "tag": "KWcars"}]}]
    expected = [
        (1, 1, "KW", "KWcars", 6, 2),
        (1, 2, "KW", "KWnews", 6, pytest.approx(12 / 9)),
    ]
    assert result("segment_tag_affinity", rows, audience_rules=rules) == expected


def test_frequent_tag_sets_require_min_support_of_five(result):
    users = (
        [{"keywords": "cars,pets", "sex": "F"}] * 5
        + [{"keywords": "cars", "age": "20"}] * 4
        + [{"city": "x"}]
    )
    assert result(
        "frequent_tag_sets", [row | {"imei": f"i{i}"} for i, row in enumerate(users)]
    ) == [
        ("GDF", "KWcars", "KWpets", 5, pytest.approx(0.5 / (0.5 * 0.9 * 0.5))),
        ("GDF", "KWcars", None, 5, pytest.approx(1 / 0.9)),
        ("GDF", "KWpets", None, 5, pytest.approx(2)),
        ("KWcars", "KWpets", None, 5, pytest.approx(1 / 0.9)),
    ]


def test_previous_identities_are_classified_as_merged_kept_or_dormant(result):
    profiles = history(
        make_stored_profile("b"),
        make_stored_profile("c", "", "x"),
        make_stored_profile("k"),
        make_stored_profile("z"),
    )
    rows = [{"imei": "b", "mac": "x"}, {"imei": "k", "mac": "a"}, {"imei": "n"}]
    merged = [("b", "b", "merged"), ("b", "c", "merged")]
    new_and_dormant = [("n", None, "new"), ("z", "z", "dormant")]
    assert result("identity_changes", rows, profile_history=profiles) == [
        ("a", "k", "kept"),
        *merged,
        *new_and_dormant,
    ]


def test_hashed_id_links_only_when_id_type_and_algorithm_match(result):
    md5 = hashlib.md5(b"!id").hexdigest().upper()
    sha1 = hashlib.sha1(b"!id").hexdigest()
    linked_ids = result(
        "identity_hash_linking", [{"imei": "!id"}, {"imeimd5": md5}, {"macsha1": sha1}]
    )
    assert dict(linked_ids) == {"!id": "!id", md5: "!id", sha1: sha1}


def test_typed_ids_link_only_within_their_type(result):
    rows = [{"imei": "x", "mac": "m"}, {"mac": "x"}]
    expected = [("imei", "x", "imei:x"), ("mac", "m", "imei:x"), ("mac", "x", "mac:x")]
    assert result("identity_components_typed", rows) == expected


def test_secondary_id_merges_profiles_only_if_also_used_as_main_id(result):
    ids = [
        {"imei": "a", "idfa": "x"},
        {"imei": "b", "idfa": "x"},
        {"imei": "b", "mac": "m"},
        {"mac": "m"},
    ]
    assert result("tag_profiles_main_ids", [row | {"sex": "F"} for row in ids]) == [
        ("a", "GDF:1"),
        ("b", "GDF:3"),
    ]


def test_pending_cells_are_resolved_from_geocoder_replies(result):
    body = json.dumps(
        {"regeocode": {"businessAreas": [{"name": "Gate"}, {"name": "Park"}]}}
    )
    reply = {"fetched_at": NOON, "http_status": 200, "body": body}
    replies = [reply | {"reply_id": east, "geohash": cell(east)} for east in (0, 1)]
    tables = {"business_area": library("", None), "geocoder_replies": replies}
    lookup_results = result(
        "pending_area_lookup",
        [cell_center(0), cell_center(1), cell_center(2)],
        **tables,
    )
    assert lookup_results == [
        (cell(1), "null_area", "Gate,Park"),
        (cell(2), "absent", None),
    ]


def test_holdout_assignment_is_stable_when_users_and_segments_are_added(result):
    users = [{"imei": f"i{i}"} for i in range(400)]
    initial = result("segment_holdout", users[:200], audience_rules=[{"segment_id": 1}])
    expanded = result(
        "segment_holdout",
        users[::-1],
        audience_rules=[{"segment_id": 2}, {"segment_id": 1}],
    )
    assert (
        set(initial) < set(expanded)
        and 5 < sum(is_control for *_, is_control in initial) < 40
    )
