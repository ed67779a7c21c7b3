"""Tests for the tagging and audience jobs, using a few users with known profiles."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagloom.plans.audiences import Tag, export_segment_ids, select_audience
from tagloom.plans.identity import (
    publish_guarded_identities,
    publish_identities,
    publish_persons,
)
from tagloom.plans.profiles import (
    publish_guarded_profiles,
    publish_tag_profiles,
    publish_tag_weights,
)
from tagloom.queries.inputs import Inputs
from tagloom.sources.schemas import AUDIENCE_RULES, ID_DENYLIST, LOG
from tagloom.sources.spec import ConstraintViolation
from tagloom.sources.tables import require_table
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, make_dataframe, log_rows, published, write

ROWS = log_rows(
    {"imei": "i2", "mac": "m1", "sex": "F", "keywords": "cars,cars"},
    {"mac": "m1", "idfa": "a1", "keywords": "cars", "longitude": 0.0, "latitude": 0.0},
    {"openudid": "o1"},
    {"imei": " ", "sex": "M"},
)


@pytest.fixture
def people(spark, tmp_path) -> Inputs:
    """Create one user with three IDs, one user without tags and one row without IDs."""
    tables = {
        "ad_log": ROWS,
        "business_area": [{"geohash": "s0000000", "area": "Quay"}],
        "id_denylist": [{"id_value": "m1"}],
    }
    return Inputs(spark, write_tables(tmp_path / "data", tables))


def test_tagging_aggregates_by_identity_and_rejects_rows_without_id(
    spark, people, tmp_path
):
    log = people.location("log")
    library = people.location("library")
    target = str(tmp_path / "profiles")
    assert (
        publish_tag_profiles(spark, log, str(tmp_path / "absent"), target)["status"]
        == "skipped"
    )
    assert [path.name for path in tmp_path.iterdir()] == ["data"]

    assert publish_tag_profiles(spark, log, library, target) == {
        "status": "done",
        "rows_without_id": 1,
    }
    assert published(spark, target) == [("i2", "AQuay:1,GDF:1,KWcars:2"), ("o1", "")]
    assert_same_rows(
        require_table(spark, f"{target}_rejected"), make_dataframe(spark, LOG, ROWS[3:])
    )


def test_audiences_use_published_tables_and_exports_remove_stale_ids(
    spark, people, tmp_path
):
    identities_path = people.run(publish_identities)
    paths = {
        "identities": identities_path,
        "weights": people.run(publish_tag_weights, identities=identities_path),
    }
    audience = people.run(
        select_audience,
        any_tags=[Tag.parse("KW=cars"), Tag.parse("GD=F")],
        min_weight=2,
        **paths,
    )
    assert published(spark, audience) == [("a1", "i2", 2)]

    def run_export(
        segment_id: int, denied_id: str, target: Path = tmp_path / "export"
    ) -> list[tuple]:
        rule = {"segment_id": segment_id, "all_tags": [{"kind": "A", "tag": "AQuay"}]}
        rules = write(tmp_path / f"rules{segment_id}.parquet", AUDIENCE_RULES, [rule])
        denylist = write(
            tmp_path / f"denied{segment_id}.parquet",
            ID_DENYLIST,
            [{"id_value": denied_id}],
        )
        export_segment_ids(
            spark,
            *map(people.location, ("log", "library")),
            rules,
            denylist,
            str(target),
            **paths,
        )
        return sorted(
            (str(file.parent.relative_to(target)), value)
            for file in target.rglob("*.parquet")
            for value in pq.read_table(file)["id_value"].to_pylist()
        )

    assert run_export(1, denied_id="m1") == [
        ("segment_id=1/id_type=idfa", "a1"),
        ("segment_id=1/id_type=imei", "i2"),
    ]
    assert run_export(2, denied_id="i2") == [
        ("segment_id=2/id_type=idfa", "a1"),
        ("segment_id=2/id_type=mac", "m1"),
    ]
    assert spark.read.parquet(str(tmp_path / "export")).count() == 2
    with pytest.raises(FileExistsError):
        run_export(3, "m1", target=tmp_path / "data")


def test_profiled_and_rejected_rows_reconcile_with_log(spark, tmp_path):
    ids = [
        {"imei": "i1", "mac": "denied"},
        {"idfa": "i1"},
        {"mac": "denied", "idfa": "a1"},
        {"mac": "denied"},
        {},
        {},
    ]
    tables = {
        "ad_log": log_rows(*(row | {"sex": "F"} for row in ids)),
        "id_denylist": [{"id_value": "denied"}],
    }
    inputs = Inputs(spark, write_tables(tmp_path, tables))
    target = str(tmp_path / "profiles")
    result = publish_guarded_profiles(
        spark, *map(inputs.location, ("log", "library", "denylist")), target
    )
    assert result == {
        "status": "done",
        "rows_without_id": 2,
        "rows_with_only_cut_ids": 1,
    }
    assert published(spark, target) == [
        ("a1", "idfa", "GDF:1"),
        ("i1", "idfa", "GDF:1"),
        ("i1", "imei", "GDF:1"),
    ]
    rejected = published(spark, f"{target}_rejected", "log_id", "reason")
    assert rejected == [(4, "only_cut_ids"), (5, "no_id"), (6, "no_id")]


def test_stale_identities_missing_a_user_raise_constraint_violation(
    spark, people, tmp_path
):
    stale_identities = people.run(
        publish_identities, log=write(tmp_path / "earlier.parquet", LOG, ROWS[:2])
    )
    with pytest.raises(ConstraintViolation, match="o1"):
        people.run(publish_tag_profiles, identities=stale_identities)


def test_guarded_identities_report_exclusion_reason(spark, people):
    target = people.run(publish_guarded_identities, max_partners=1)
    assert published(spark, target, "identity_id") == [
        ("idfa:a1",),
        ("imei:i2",),
        ("openudid:o1",),
    ]
    assert published(spark, f"{target}_cut") == [("m1", "denied_hub", 2, 2)]


def test_person_resolution_splits_on_shared_ids_but_not_on_id_resets(spark, tmp_path):
    digest = hashlib.md5(b"shared").hexdigest()
    shared_ids = {"mac": "shared", "macmd5": digest}
    users = [
        {"age": str(20 + n), "sex": "FM"[n % 2], "city": f"city{n}"} | shared_ids
        for n in range(4)
    ]
    rows = [
        user | {"imei": f"{n}-imei", "idfa": f"{n}-idfa"}
        for n, user in enumerate(users[1:], 1)
    ] * 30
    rows += [users[0] | {"imei": "0-imei", "idfa": f"0-reset{i}"} for i in range(30)]
    resolved = (
        Inputs(spark, write_tables(tmp_path, {"ad_log": log_rows(*rows)}))
        .result_of(publish_persons)
        .collect()
    )
    assert len({row.identity_id for row in resolved}) == 1
    assert {(row.id_value[0], row.person_id) for row in resolved} == {
        ("0", "0-imei"),
        ("1", "1-idfa"),
        ("2", "2-idfa"),
        ("3", "3-idfa"),
        ("s", digest),
        (digest[0], digest),
    }


def test_link_score_includes_every_geohash_cell(spark, tmp_path):
    """The 40 geohash cells are a few metres apart, and each contains 1/40 of the rows."""
    rows = (
        {"imei": "i", "mac": "m", "longitude": n % 8 / 2000, "latitude": n // 8 / 2000}
        for n in range(40)
    )
    target = Inputs(spark, write_tables(tmp_path, {"ad_log": log_rows(*rows)})).run(
        publish_persons
    )
    assert published(spark, f"{target}_links", "score") == [
        (pytest.approx((0.2 + 0.1 / 40) / 0.3),)
    ]
