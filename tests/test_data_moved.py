"""How much jobs shuffle and store on the way to their results. All ids are made up for the tests."""

import hashlib
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, sha1

from tagloom.operators.false_merges import build_pruned_graph, with_retained_id
from tagloom.operators.history import Decay
from tagloom.operators.identity import distinct_id_tuples
from tagloom.operators.merging import HistoryMerge, MergedProfiles, TextProfiles
from tagloom.operators.ownership import resolve_ownership
from tagloom.operators.persons import score_links
from tagloom.operators.segments import get_member_device_ids
from tagloom.operators.similarity import (
    BAND_WIDTH,
    compute_band_count,
    find_similar_pairs,
)
from tagloom.queries.catalog import QUERIES
from tagloom.queries.inputs import Inputs
from tagloom.settings import BROADCAST_BYTES
from tagloom.sources.exports import export
from tagloom.sources.schemas import (
    AREA_LIBRARY,
    ID_DENYLIST,
    LOG,
    MERGED_PROFILES,
    TEXT_PROFILES,
)
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import publish
from tests.support import (
    assert_same_rows,
    make_dataframe,
    log_rows,
    rows_moved,
    run_sql,
    settings,
    get_reference_sql,
    tuples,
)

DAY = date(2025, 3, 17)


def digest(number: int) -> str:
    return hashlib.sha1(str(number).encode()).hexdigest()


@pytest.fixture
def shuffled_joins(spark):
    """Only tables of a few rows are broadcast."""
    with settings(
        spark, {BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        yield


def test_a_short_denylist_adds_no_shuffle_to_linking(spark, shuffled_joins):
    graph = materialize(
        spark.range(1000).selectExpr("array('denied', 'a' || id, 'b' || id) AS members")
    )
    with rows_moved(spark) as plain:
        expected = resolve_ownership(
            graph.selectExpr("slice(members, 2, 2) AS members")
        )
    with rows_moved(spark) as screened:
        found = resolve_ownership(
            graph,
            denylist=make_dataframe(spark, ID_DENYLIST, [{"id_value": "denied"}, {}]),
        )
    assert_same_rows(found.identities, expected.identities)
    assert screened["shuffled"] == plain["shuffled"]


def test_a_long_denylist_gives_the_same_profiles(spark, odd_data):
    with patch("tagloom.operators.ownership.SHORT_DENYLIST", 0):
        merged = QUERIES["history_link_modes"](spark, str(odd_data))
    assert_same_rows(merged, run_sql(get_reference_sql("history_link_modes"), odd_data))


def test_rows_and_profiles_are_shuffled_whole_and_not_tag_by_tag(spark):
    log = make_dataframe(
        spark, LOG, log_rows({"imei": "i", "keywords": ",".join(map(str, range(50)))})
    )
    profile = {
        "profile_id": 1,
        "profile_date": DAY,
        "main_id": "i",
        "tags": ",".join(f"KW{n}:2" for n in range(50)),
    }
    merge = HistoryMerge(
        log, TextProfiles(make_dataframe(spark, TEXT_PROFILES, [profile] * 2))
    )
    weights = merge.weights(AREA_LIBRARY.empty(spark), DAY, Decay())
    with rows_moved(spark) as moved:
        assert tuples(weights, "weight") == [(5,)] * 50
    assert moved["shuffled"] < 10


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_tables_are_compressed_with_zstd_unless_the_session_chooses(
    spark, tmp_path, chosen, codec
):
    with settings(spark, chosen):
        for stored in (
            materialize(spark.range(3)),
            publish(spark.range(3), str(tmp_path / "table")),
        ):
            assert {file.split(".")[-2] for file in stored.inputFiles()} == {codec}


def test_profiles_that_meet_by_chance_are_not_shuffled_as_pairs(spark):
    """All 600 sets share half of their tags, so tens of thousands of pairs meet in a band. Two sets share 15 of 20."""
    tags = "transform(sequence(1, 20), n -> concat(if(n <= 10 OR (id < 2 AND n <= 15), -1, id), ':', n))"
    sets = spark.range(600).selectExpr(
        "string(id) AS identity_id", f"sort_array({tags}) AS tags"
    )
    with rows_moved(spark) as moved:
        assert tuples(find_similar_pairs(sets)) == [("0", "1", 0.6)]
    assert moved["shuffled"] < 1.1 * 600 * compute_band_count(BAND_WIDTH, 0.6, 0.005)


def test_links_are_not_shuffled_once_per_trait_value(spark, shuffled_joins):
    """Each of 50 devices has 15 links between its six ids, and five rows with an age, city and cell of their own."""
    kinds = ("imei", "imeimd5", "mac", "macmd5", "idfa", "openudid")
    traits = [
        {"age": str(20 + n), "city": f"city{n}", "longitude": float(n), "latitude": 1.0}
        for n in range(5)
    ]
    rows = log_rows(
        *(
            {kind: f"{kind}-{n}" for kind in kinds} | trait
            for n in range(50)
            for trait in traits
        )
    )
    with rows_moved(spark) as moved:
        scores = score_links(
            make_dataframe(spark, LOG, rows),
            AREA_LIBRARY.empty(spark),
            ID_DENYLIST.empty(spark),
        )
        assert (
            tuples(scores, "score") == [(pytest.approx((0.2 + 0.65 / 5) / 0.85),)] * 750
        )
    assert moved["shuffled"] < 750 * 15


def test_carried_and_looked_up_traits_give_the_same_scores(spark, odd_data):
    data = Inputs(spark, odd_data)
    with patch.multiple(
        "tagloom.operators.persons", CARRIED_VALUES=4, _ROWS_PER_PART=3
    ):
        looked_up = score_links(data.log, data.library, data.denylist)
    assert_same_rows(looked_up, score_links(data.log, data.library, data.denylist))


def test_the_ids_of_saved_profiles_are_not_shuffled_for_each_reader(
    spark, shuffled_joins
):
    ids = [
        {"identity_id": digest(n), "item": "id", "id_value": digest(n)}
        for n in range(200)
    ]
    tags = [
        {"identity_id": digest(n), "item": "tag", "tag": "GDF", "weight": 1.0}
        for n in range(1, 200)
    ]
    saved = MergedProfiles(
        materialize(make_dataframe(spark, MERGED_PROFILES, ids + tags))
    ).ids
    with rows_moved(spark) as moved:
        assert tuples(saved, "id_value") == sorted((digest(n),) for n in range(1, 200))
    assert moved["shuffled"] == 0


def test_an_exported_id_is_not_shuffled_once_per_segment(
    spark, tmp_path, shuffled_joins
):
    members = materialize(
        spark.range(200).selectExpr(
            "id % 20 AS segment_id", "string(id DIV 20) AS identity_id"
        )
    )
    ids = spark.range(500).selectExpr(
        "string(id % 10) AS identity_id", "'imei' AS id_type", "string(id) AS id_value"
    )
    with rows_moved(spark) as moved:
        export(
            get_member_device_ids(members, ids, ID_DENYLIST.empty(spark)),
            str(tmp_path / "ids"),
            "segment_id",
            "id_type",
        )
    written = tuples(
        spark.read.parquet(str(tmp_path / "ids")), "segment_id", "id_value"
    )
    assert sorted(written) == sorted(
        (segment, str(number)) for segment in range(20) for number in range(500)
    )
    assert moved["shuffled"] < 2000


def test_exported_digests_take_much_less_room_than_their_text(spark, tmp_path):
    export(
        spark.range(5000, numPartitions=1).select(sha1(col("id").cast("string"))),
        str(tmp_path / "ids"),
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "ids").glob("*.parquet"))
        < 0.7 * 5000 * 40
    )


def test_only_rows_whose_main_id_is_cut_are_shuffled_with_all_their_ids(
    spark, shuffled_joins
):
    ids = [
        {"imei": "shared" if n < 50 else digest(n), "mac": digest(-n)}
        for n in range(1000)
    ]
    log = make_dataframe(spark, LOG, log_rows(*ids, {"imei": "shared"}, {}))
    summary = distinct_id_tuples(log)
    cut = materialize(make_dataframe(spark, ID_DENYLIST, [{"id_value": "shared"}]))
    kept = with_retained_id(
        log, summary, materialize(build_pruned_graph(summary, cut)), cut
    )
    with rows_moved(spark) as moved:
        nodes = tuples(kept, "node")
    assert nodes == sorted(
        (f"mac:{digest(-n)}" if n < 50 else f"imei:{digest(n)}",) for n in range(1000)
    )
    assert moved["shuffled"] < 200
