"""Performance tests for large and skewed tables: partition balance, broadcast size checks and column pruning."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lag, row_number, spark_partition_id

from tagloom.operators.areas import with_area
from tagloom.operators.identity import distinct_id_tuples, rows_without_id
from tagloom.operators.log_lines import parse_lines
from tagloom.operators.ordering import (
    top_n_per_group,
    with_global_row_number,
    with_previous_row,
)
from tagloom.operators.reports import (
    PLACE_KEYS,
    aggregate_funnel,
    funnel_with_subtotals,
)
from tagloom.operators.sketches import region_reach
from tagloom.operators.skew import (
    fits_broadcast,
    detect_hot_keys,
    lookup_join,
    find_pairs_sharing_key,
    repartition_for_parallelism,
)
from tagloom.queries.catalog import QUERIES
from tagloom.queries.inputs import Inputs
from tagloom.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tagloom.sources.schemas import LOG
from tagloom.sources.scratch import materialize
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    make_dataframe,
    log_rows,
    rows_moved,
    settings,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes; they run interpreted.
JIT_LIMIT = 8000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(3000, numPartitions=16).selectExpr("id", key_expr)


def get_query_plan(rows, capsys, mode: str) -> str:
    capsys.readouterr()
    rows.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_on_a_cluster, how):
    lookup_df = spark.range(2000).selectExpr("id DIV 2 AS key", "id AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, as_on_a_cluster
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = lookup_join(skewed, spark.range(3000).toDF("key"), "key", "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 500


def test_broadcast_decision_uses_data_size_not_file_size(spark, capsys):
    def is_broadcast(lookup_df) -> bool:
        return "SortMergeJoin" not in get_query_plan(
            lookup_join(spark.range(9), lookup_df, "id"), capsys, "simple"
        )

    compressible_df = materialize(
        spark.range(4000).selectExpr("id", "array(struct(repeat('x', 10000))) AS text")
    )
    large_df = materialize(
        spark.range(50_000).selectExpr("id", "sha1(string(id)) AS text")
    )
    small_df = large_df.filter("id < 10")
    with settings(spark, {BROADCAST_BYTES: "1000000"}):
        assert (
            is_broadcast(small_df)
            and not is_broadcast(large_df)
            and not is_broadcast(compressible_df)
        )
        assert not fits_broadcast(
            small_df.selectExpr("*", "explode(sequence(1, 10000))")
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not fits_broadcast(small_df)


@pytest.mark.parametrize(
    ("query", "scans"),
    [("tag_profiles", 3), ("history_merge", 3), ("audience_by_tags", 2)],
)
def test_log_scan_count_is_bounded_with_shuffle_joins(spark, tmp_path, query, scans):
    """The log is much larger than any other table or intermediate result, so rows read indicate its scan count."""
    user_attrs = {
        "sex": "F",
        "age": "20",
        "keywords": "fashion",
        "longitude": 0.0,
        "latitude": 0.0,
    }
    rows = log_rows({}, *(user_attrs | {"imei": f"i{i % 3}"} for i in range(4999)))
    data_dir = write_tables(
        tmp_path,
        {"ad_log": rows, "business_area": [{"geohash": "s0000000", "area": "Quay"}]},
    )
    with settings(spark, {BROADCAST_BYTES: "0", ROWS_PER_TASK: "500"}), rows_moved(
        spark
    ) as metrics:
        assert QUERIES[query](spark, data_dir).collect()
    assert 0 < metrics["read"] // len(rows) <= scans


def test_detects_hot_keys_in_deduplicated_id_tuples(spark):
    rows = log_rows(*({"imei": "hot" if i % 3 == 0 else f"i{i}"} for i in range(6000)))
    with settings(spark, {ROWS_PER_TASK: "500"}):
        assert detect_hot_keys(
            distinct_id_tuples(make_dataframe(spark, LOG, rows)), ["imei"]
        ).collect() == [("hot", 4)]


def test_repartitions_only_tables_with_too_few_files(spark, capsys):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS digest"
    )
    single_file_df = materialize(df)
    multi_file_df = materialize(df.repartition(cores))
    assert repartition_for_parallelism(multi_file_df, "id") is multi_file_df
    repartitioned_df = repartition_for_parallelism(single_file_df, "id").select("id")
    assert repartitioned_df.count() == 100_000
    assert (
        cores <= 2
        or repartitioned_df.select(spark_partition_id()).distinct().count() > 2
    )
    assert "digest" not in get_query_plan(repartitioned_df, capsys, "formatted")


def test_finds_all_pairs_for_hot_key(spark, as_on_a_cluster):
    df = materialize(
        spark.range(90).selectExpr("if(id < 60, 0, id DIV 2) AS bucket", "id AS item")
    )
    expected = (
        df.toDF("bucket", "item_a")
        .join(df.toDF("bucket", "item_b"), "bucket")
        .filter("item_a < item_b")
    )
    assert_same_rows(
        find_pairs_sharing_key(df, "bucket", "item"), expected.drop("bucket")
    )


def test_ordering_is_preserved_across_partitions_of_large_group(
    skewed, as_on_a_cluster
):
    df = skewed.dropna()
    expected = df.withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_previous_row(df, "key", ["id"]).selectExpr(
            "id", "key", "previous.id AS before"
        ),
        expected,
    )
    assert (
        with_global_row_number(skewed, [desc("id")], "place")
        .filter("place = 3000 - id")
        .count()
        == 3000
    )


@pytest.mark.parametrize("limit", [3, 30])
def test_top_n_is_correct_with_and_without_window_group_limit(spark, skewed, limit):
    expected = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        top_n_df = top_n_per_group(skewed, ["key"], [desc("id")], limit, "place")
        assert_same_rows(top_n_df, expected.filter(f"place <= {limit}"))


def test_reports_and_area_lookup_prune_columns_and_avoid_python_udfs(
    spark, odd_data, capsys
):
    inputs = Inputs(spark, odd_data)
    for df in (
        aggregate_funnel(inputs.log, *PLACE_KEYS),
        with_area(inputs.log, inputs.library).select("log_id", "area"),
    ):
        plan = get_query_plan(df, capsys, "formatted")
        assert not re.search("imei|keywords|Python|Arrow", plan)
        assert plan.count("hashpartitioning") <= 1


@pytest.mark.parametrize("subtotals", [funnel_with_subtotals, region_reach])
def test_all_rollup_levels_share_one_scan(spark, odd_data, capsys, subtotals):
    rollup_df = subtotals(Inputs(spark, odd_data).log)
    rollup_df.collect()
    assert (
        get_query_plan(rollup_df, capsys, "simple")
        .split("Initial Plan")[0]
        .count("FileScan")
        == 1
    )


def test_loading_and_tagging_codegen_stays_below_jit_limit(spark, odd_data, capsys):
    inputs = Inputs(spark, odd_data)
    for df in (
        parse_lines(inputs.table("lines")),
        inputs.weights,
        inputs.members,
        rows_without_id(inputs.log),
    ):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, capsys, "codegen")
            )
        assert max(map(int, method_sizes)) < JIT_LIMIT
