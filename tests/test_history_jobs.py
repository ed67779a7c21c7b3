"""Tests for the history merge and its downstream jobs, using a few profiles with known tag weights."""

import json
from datetime import date, timedelta

import pytest

from tagloom.operators.history import Decay
from tagloom.plans.audiences import answer_requests, publish_history_segments
from tagloom.plans.history import (
    backfill_profiles,
    merge_history,
    merge_tag_maps,
    parse_history,
    publish_profile_texts,
    require_profiles,
)
from tagloom.queries.inputs import Inputs
from tagloom.sources.schemas import LOG
from tagloom.sources.tables import require_table
from tests.odd_tables import write_tables
from tests.support import (
    NOON,
    log_rows,
    published,
    settings,
    stopping_before,
    tuples,
    write,
)

TODAY = date(2025, 3, 17)


def profile(
    profile_id: int, main_id: str, tags: str | None, days_ago: int = 1, **ids: str
) -> dict:
    id_entries = [
        {"id_type": id_type, "id_value": value} for id_type, value in ids.items()
    ]
    profile_date = TODAY - timedelta(days=days_ago)
    return {
        "profile_id": profile_id,
        "profile_date": profile_date,
        "main_id": main_id,
        "ids": id_entries,
        "tags": tags,
    }


@pytest.fixture
def strangers(spark, tmp_path) -> Inputs:
    """Create three users sharing a placeholder ID (two also share a secondary ID) and two history-only users."""
    requests = [
        {"mac": "hub", "idfa": "shared"},
        {"imei": "new", "mac": "old"},
        {"mac": "hub"},
        {"imei": "untagged"},
    ]
    defaults = {"received_at": "2025-03-17T08:00:00.000", "requestmode": 1}
    payloads = [
        *(json.dumps({"log_id": n} | defaults | ids) for n, ids in enumerate(requests)),
        "no line of the log",
    ]
    tables = {
        "ad_log": log_rows(
            {"imei": "i1", "mac": "hub", "idfa": "shared", "keywords": "cars"},
            {"imei": "i2", "mac": "hub", "idfa": "shared", "keywords": "pets"},
            {"mac": "hub", "openudid": "o3", "keywords": "cars"},
            {"mac": "hub", "keywords": "cars"},
            {"keywords": "cars"},
        ),
        "profile_history": [
            profile(1, "hub", "KWcars:4", imei="i1"),
            profile(2, "old", "KWpets:0.2469,GDF:0.1"),
            profile(3, "hub", "GDM:2"),
            profile(4, "untagged", None),
        ],
        "id_denylist": [{"id_value": "hub"}],
        "audience_rules": [
            {
                "segment_id": 1,
                "min_weight": 2,
                "all_tags": [{"kind": None, "tag": "KWcars"}],
            },
            {"segment_id": 2},
        ],
        "log_lines": [
            {"line_id": n, "source_file": "f", "payload": text}
            for n, text in enumerate(payloads)
        ],
    }
    return Inputs(spark, write_tables(tmp_path / "data", tables))


def read_profile_weights(spark, path) -> dict:
    return {
        (identity, tag): weight
        for identity, tag, weight in require_profiles(spark, str(path))
        .weights()
        .collect()
    }


@pytest.mark.parametrize(("link", "second"), [("all_ids", "i1"), ("main_ids", "i2")])
def test_denylisted_ids_do_not_merge_unrelated_users_across_runs(
    spark, strangers, tmp_path, link, second
):
    target = str(tmp_path / "profiles")
    empty_log = write(tmp_path / "nothing.parquet", LOG, [])
    options = {
        name: strangers.location(name) for name in ("library", "history", "denylist")
    }
    options |= {"target": target, "factor": 0.5, "link": link}
    result = merge_history(spark, strangers.location("log"), run_date=TODAY, **options)
    assert result == {"status": "done", "rows_without_id": 2, "profiles_without_id": 1}
    initial_weights = {("i1", "KWcars"): 3, (second, "KWpets"): 1, ("o3", "KWcars"): 1}
    assert read_profile_weights(spark, target) == initial_weights | {
        ("old", "KWpets"): 0.12345
    }

    merge_history(spark, empty_log, run_date=TODAY + timedelta(days=1), **options)
    assert read_profile_weights(spark, target) == {
        key: weight / 2 for key, weight in initial_weights.items()
    }


def test_saved_profile_is_rekeyed_when_its_identity_id_is_denylisted(
    spark, strangers, tmp_path
):
    history_path = strangers.run(merge_history, denylist=None, factor=1)
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, {"id_denylist": [{"id_value": "hub"}, {"id_value": "old"}]}
        ),
    )
    target = inputs.run(merge_history, history=history_path)
    assert read_profile_weights(spark, target) == {
        ("i1", "KWcars"): 7,
        ("i1", "KWpets"): 1,
        ("i1", "GDM"): 2,
    }
    assert published(spark, f"{target}_rejected_profiles") == [("old", TODAY)]


def test_merge_is_idempotent_across_reruns_and_interruptions(
    spark, strangers, tmp_path
):
    def run_merge(name: str, day_offset: int, *rows: dict) -> None:
        log = write(tmp_path / f"{name}.parquet", LOG, log_rows(*rows))
        run_date = TODAY + timedelta(days=day_offset)
        merge_history(
            spark,
            log,
            strangers.location("library"),
            target,
            run_date,
            str(tmp_path / "absent"),
            0.5,
            0.3,
        )

    target = str(tmp_path / "history")
    new_row = {"imei": "i2", "mac": "a0", "keywords": "cars"}
    run_merge(
        "first",
        0,
        {"imei": "i2", "keywords": "cars", "sex": "F"},
        {"imei": "i2", "keywords": "cars"},
    )
    with stopping_before("history", publication=2):
        run_merge("stopped", 2, new_row)
    assert read_profile_weights(spark, target) == {
        ("i2", "GDF"): 1,
        ("i2", "KWcars"): 2,
    }
    for name in ("second", "again"):
        run_merge(name, 2, new_row)
        assert read_profile_weights(spark, target) == {("a0", "KWcars"): 1.5}


def test_large_identity_merges_into_one_profile_with_highest_priority_id(
    spark, tmp_path
):
    rows = (
        {"mac": "0-hub", "imei": f"i{i:05}", "region": f"a,b:{i}"}
        for i in range(12_000)
    )
    inputs = Inputs(spark, write_tables(tmp_path, {"ad_log": log_rows(*rows)}))
    profiles = require_profiles(spark, inputs.run(merge_history, denylist=None))
    assert tuples(profiles.main_ids()) == [("0-hub", "i00000")]
    assert (
        profiles.ids.count(),
        profiles.weights().filter("tag LIKE 'PNa,b:%' AND weight = 1").count(),
    ) == (12_001, 12_000)


def test_merge_output_is_independent_of_shuffle_partitions(spark, odd_data):
    def run_merge(num_partitions: str) -> list[tuple]:
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, conf):
            return published(
                spark, Inputs(spark, odd_data).run(merge_history, denylist=None)
            )

    assert run_merge("8") == run_merge("3")


def test_merged_profiles_feed_text_segment_export_and_targeting_outputs(
    spark, strangers
):
    profiles_path = strangers.run(merge_history, denylist=None, factor=0.5)
    expected_texts = [
        ("hub", "i1", "GDM:1.0000,KWcars:5.0000,KWpets:1.0000"),
        ("old", "old", "KWpets:0.1235"),
    ]
    assert (
        published(spark, strangers.run(publish_profile_texts, profiles=profiles_path))
        == expected_texts
    )

    members_path = strangers.run(publish_history_segments, profiles=profiles_path)
    assert published(spark, members_path) == [
        (1, "hub", 5),
        (2, "hub", 0),
        (2, "old", 0),
    ]
    exported_df = spark.read.parquet(f"{members_path}_export").filter("segment_id = 2")
    assert tuples(exported_df, "id_value") == [("i1",), ("i2",), ("o3",), ("shared",)]

    responses_path = strangers.run(
        answer_requests, profiles=profiles_path, members=members_path
    )
    matched_rows = [(0, "idfa", "hub", [1, 2]), (1, "mac", "old", [2])]
    assert published(spark, responses_path) == [
        *matched_rows,
        (2, None, None, []),
        (3, None, None, []),
    ]
    assert published(spark, f"{responses_path}_rejected", "line_id") == [(4,)]


def test_rejects_malformed_tag_entries_and_merges_valid_ones_into_maps(spark, tmp_path):
    history = [
        profile(1, "a", "KW16:9:2,KWx, ,GDF:1,GDF:0.5"),
        profile(2, "a", "GDF:1,:3"),
        profile(3, "b", "KWx:-1"),
    ]
    inputs = Inputs(spark, write_tables(tmp_path, {"profile_history": history}))
    assert published(spark, f"{inputs.run(parse_history)}_rejected") == [
        (1, "KWx"),
        (2, ":3"),
        (3, "KWx:-1"),
    ]
    assert require_table(spark, f"{inputs.run(merge_tag_maps)}_maps").collect() == [
        ("a", {"GDF": 2.5, "KW16:9": 2})
    ]


def test_resumed_backfill_matches_daily_decay(spark, tmp_path):
    """KWcars decays to 1/8 and is pruned before it reappears on day 3. KWpets stays above the threshold."""
    events = [(0, "cars,pets,music"), (0, "pets"), (2, "pets"), (3, "cars")]
    rows = (
        {"imei": "i", "keywords": keywords, "received_at": NOON + timedelta(days=day)}
        for day, keywords in events
    )
    inputs = Inputs(spark, write_tables(tmp_path, {"ad_log": log_rows(*rows)}))
    target = str(tmp_path / "rebuilt")
    args = spark, inputs.location("log"), inputs.location("library"), target, 0.5, 0.2
    with stopping_before("rebuilt"):
        backfill_profiles(*args)
    backfill_profiles(*args)
    expected = [("KWcars", 1, date(2025, 3, 13)), ("KWpets", 0.75, date(2025, 3, 12))]
    assert published(spark, target, "tag", "weight", "last_seen") == expected


@pytest.mark.parametrize(
    "arguments", [{"factor": 1.1}, {"factor": -0.1}, {"threshold": -1}]
)
def test_decay_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        Decay(**arguments)
