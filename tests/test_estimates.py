"""Tests comparing sketch estimates and approximate similarity search against exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import combinations

import pytest

from tagloom.operators.similarity import find_similar_pairs
from tagloom.operators.sketches import (
    estimate_segment_sizes,
    build_audience_sketches,
    find_heavy_hitter_ids,
    region_reach,
)
from tagloom.plans.sketches import (
    estimate_audience_sizes,
    estimate_tag_reach,
    summarize_daily_reach,
    summarize_tag_holders,
)
from tagloom.queries import audiences, estimates, profiles
from tagloom.queries.inputs import Inputs
from tagloom.sources.schemas import AREA_LIBRARY, AUDIENCE_RULES, LOG
from tagloom.sources.spec import TableSpec
from tests.support import NOON, make_dataframe, log_rows, published, run_sql, write


@pytest.fixture(params=["odd", "sample"])
def data(request, odd_data, sample_data):
    return odd_data if request.param == "odd" else sample_data / "sf0.01"


def index_by_key(table, *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {
        tuple(row[name] for name in key_columns): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == table.num_rows > 0
    return rows_by_key


def pair_estimated_with_exact(
    spark, data_dir, query, exact_sql: str, *key_columns: str
) -> list[tuple[dict, dict]]:
    estimated = index_by_key(query(spark, data_dir).toArrow(), *key_columns)
    exact = index_by_key(run_sql(exact_sql, data_dir), *key_columns)
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_region_reach(spark, data):
    query = estimates.approx_region_reach
    exact_sql = estimates.EXACT_REGION_REACH_SQL
    for estimated, exact in pair_estimated_with_exact(
        spark, data, query, exact_sql, "rollup_level", "region", "city"
    ):
        assert estimated["row_count"] == exact["row_count"]
        assert estimated["reach"] == pytest.approx(exact["reach"], rel=0.05, abs=2)


def test_weekly_tag_reach(spark, data):
    query = estimates.approx_tag_reach_weekly
    exact_sql = estimates.EXACT_TAG_REACH_WEEKLY_SQL
    for estimated, exact in pair_estimated_with_exact(
        spark, data, query, exact_sql, "kind", "tag", "event_date"
    ):
        assert estimated["row_count"] == exact["row_count"]
        assert estimated["reach_7d"] == pytest.approx(
            exact["reach_7d"], rel=0.05, abs=2
        )


def test_stored_sketches_estimate_reach_over_date_range(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    last_date = date(2025, 3, 10)
    date_range = {"first_date": date(2025, 3, 4), "last_date": last_date}
    reach_df = inputs.result_of(
        estimate_tag_reach, summaries=inputs.run(summarize_daily_reach), **date_range
    )
    estimated = index_by_key(reach_df.toArrow(), "kind", "tag")
    exact_sql = f"SELECT * FROM ({estimates.EXACT_TAG_REACH_WEEKLY_SQL}) WHERE event_date = '{last_date}'"
    for tag, row in index_by_key(run_sql(exact_sql, odd_data), "kind", "tag").items():
        assert estimated[tag]["reach"] == pytest.approx(
            row["reach_7d"], rel=0.05, abs=2
        )


def test_incremental_run_preserves_earlier_daily_sketches(spark, odd_data, tmp_path):
    library_path = str(odd_data / "business_area.parquet")
    target = str(tmp_path / "days")
    next_noon = NOON + timedelta(1)
    for sex, since in [("F", None), ("M", next_noon.date())]:
        rows = log_rows(
            {"imei": "i", "sex": sex}, {"imei": "i", "sex": sex, "ts": next_noon}
        )
        summarize_daily_reach(
            spark,
            write(tmp_path / f"{sex}.parquet", LOG, rows),
            library_path,
            target,
            since,
        )
    assert published(spark, target, "tag", "event_date") == [
        ("GDF", NOON.date()),
        ("GDM", next_noon.date()),
    ]


def test_audience_sizes(spark, data):
    query = estimates.approx_audience_size
    exact_sql = estimates.EXACT_AUDIENCE_SIZE_SQL
    for estimated, exact in pair_estimated_with_exact(
        spark, data, query, exact_sql, "segment_id"
    ):
        assert estimated["estimated_size"] == pytest.approx(
            exact["size"], abs=max(2, 0.03 * exact["candidates"])
        )


def test_rejects_rules_exceeding_sketch_max_weight(spark, odd_data):
    inputs = Inputs(spark, odd_data)
    with pytest.raises(ValueError, match="up to 2"):
        inputs.run(
            estimate_audience_sizes,
            summaries=inputs.run(summarize_tag_holders, max_weight=2),
        )


def test_price_quantiles(spark, data):
    query = estimates.approx_winprice_quantiles
    exact_sql = estimates.SORTED_WIN_PRICES_SQL
    for estimated, exact in pair_estimated_with_exact(
        spark, data, query, exact_sql, "adspacetype"
    ):
        prices = exact["prices"]
        assert estimated["win_count"] == len(prices)
        assert (estimated["min_price"], estimated["max_price"]) == (
            prices[0],
            prices[-1],
        )
        for percentile in (50, 90, 99):
            price = estimated[f"p{percentile}"]
            rank_tolerance = 1 + 0.005 * len(prices)
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= percentile / 100 * len(prices)
                <= max_rank + rank_tolerance
            )


def test_heavy_hitter_ids(spark, data):
    exact_counts = {
        row["id_value"]: row["row_count"]
        for row in run_sql(estimates.ID_ROW_COUNTS_SQL, data).to_pylist()
    }
    estimated_counts = dict(estimates.approx_heavy_ids(spark, data).collect())
    row_count = Inputs(spark, data).log.count()
    assert {
        id_value
        for id_value, count in exact_counts.items()
        if count >= row_count / 1000
    } <= estimated_counts.keys()
    for id_value, estimate in estimated_counts.items():
        assert (
            exact_counts[id_value] >= row_count / 2000
            and abs(estimate - exact_counts[id_value]) <= row_count / 2000
        )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    row_count = 400_000
    bot_counts = {"bot0": 40_000, "bot1": 400, "bot3": 400}
    imei = "CASE WHEN id % 10 = 0 THEN 'bot0' WHEN id % 1000 IN (1, 3) THEN 'bot' || id % 10 ELSE string(id) END"
    columns = (
        "id AS log_id",
        f"{imei} AS imei",
        "string(id % 3) AS sex",
        "string(id % 7) AS keywords",
    )
    log_df = (
        spark.range(row_count, numPartitions=2)
        .selectExpr(*columns)
        .unionByName(LOG.empty(spark), True)
    )
    device_count = row_count - sum(bot_counts.values()) + len(bot_counts)
    assert dict(find_heavy_hitter_ids(log_df).collect()) == pytest.approx(
        bot_counts, abs=row_count / 2000
    )
    assert region_reach(log_df).first().reach == pytest.approx(device_count, rel=0.05)

    any_tags = [{"kind": "KW", "tag": f"KW{number}"} for number in (1, 2)]
    rule = {
        "segment_id": 1,
        "all_tags": [{"kind": "GD", "tag": "GD0"}],
        "any_tags": any_tags,
    }
    sketches = build_audience_sketches(log_df, AREA_LIBRARY.empty(spark), max_weight=1)
    estimated_size = (
        estimate_segment_sizes(sketches, make_dataframe(spark, AUDIENCE_RULES, [rule]))
        .first()
        .estimated_size
    )
    assert estimated_size == pytest.approx(
        device_count * 2 / 21, abs=0.03 * device_count * 11 / 21
    )


def test_similar_profiles_have_exact_scores_and_high_recall(spark, data):
    actual_pairs = index_by_key(
        profiles.similar_profiles(spark, data).toArrow(), "identity_a", "identity_b"
    )
    expected_pairs = index_by_key(
        run_sql(profiles.ALL_SIMILAR_PROFILES_SQL, data), "identity_a", "identity_b"
    )
    assert all(expected_pairs.get(pair) == row for pair, row in actual_pairs.items())
    assert len(actual_pairs) >= 0.9 * len(expected_pairs)


def test_finds_all_pairs_in_large_group_of_identical_profiles(spark):
    rng = random.Random(0)
    tag_sets = {
        f"p{n:03}": set(range(10)) if n < 150 else set(rng.sample(range(14), 10))
        for n in range(200)
    }
    rows = (
        {"identity_id": identity_id, "tags": sorted(map(str, tags))}
        for identity_id, tags in tag_sets.items()
    )
    actual_pairs = find_similar_pairs(
        make_dataframe(spark, TableSpec("identity_id string, tags array<string>"), rows)
    ).collect()
    all_pairs = {
        (a, b, len(tag_sets[a] & tag_sets[b]) / len(tag_sets[a] | tag_sets[b]))
        for a, b in combinations(tag_sets, 2)
    }
    expected_pairs = {pair for pair in all_pairs if pair[2] >= 0.6}
    assert (
        {pair for pair in all_pairs if pair[2] == 1}
        <= set(actual_pairs)
        <= expected_pairs
    )
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.97 * len(expected_pairs)


def test_unrelated_profiles_do_not_affect_similar_pairs(spark):
    def collect_pairs(unrelated_count: int) -> set:
        tags = "transform(sequence(1, 8), n -> concat(if(id < 400 AND n > 2, id DIV 2, -id - 1), ':', n))"
        tag_sets_df = spark.range(400 + unrelated_count).selectExpr(
            "string(id) AS identity_id", f"sort_array({tags}) AS tags"
        )
        return set(find_similar_pairs(tag_sets_df, miss_chance=0.3).collect())

    baseline_pairs = collect_pairs(unrelated_count=0)
    assert (
        100 < len(baseline_pairs) < 200
        and collect_pairs(unrelated_count=5000) == baseline_pairs
    )


def test_holdout_is_ten_percent_and_consistent_across_segments(spark, sample_data):
    members = audiences.segment_holdout(spark, sample_data / "sf0.01").toPandas()
    assert (members.groupby("identity_id")["is_control"].nunique() == 1).all()
    for size, control_count in (
        members.groupby("segment_id")["is_control"]
        .agg(["size", "sum"])
        .itertuples(index=False)
    ):
        assert abs(control_count - size / 10) <= 2 + 1.5 * size**0.5
