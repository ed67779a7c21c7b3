"""Tests for model quality on held-out data and for robustness to edge-case rows."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tagloom.models.clusters import cluster_vectors, build_unit_vectors
from tagloom.models.quality import evaluate_classifier
from tagloom.models.suggestions import suggest_keywords
from tagloom.plans.models import (
    cluster_interests,
    estimate_win_prices,
    find_lookalikes,
    predict_show_clicks,
)
from tagloom.queries import models
from tagloom.queries.campaigns import STREAM_SHOW_CLICK_MATCH_SQL
from tagloom.queries.inputs import Inputs
from tagloom.queries.shared_sql import build_query
from tagloom.sources.tables import require_table
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import assert_same_rows, log_rows, published, run_sql

AUCTION_SPLIT = models.AUCTION_SPLIT_DATE
INTEREST_SPLIT = models.INTEREST_SPLIT_DATE


@pytest.fixture(params=["odd", "sample"])
def data(request, odd_data, sample_data):
    return odd_data if request.param == "odd" else sample_data / "sf0.1"


@pytest.fixture
def learnable(data, odd_data) -> bool:
    """Return whether the dataset has a learnable signal. The edge-case rows are random, so they have none."""
    return data != odd_data


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_classifier_auc_counts_concordant_pairs_and_ties_as_half(spark):
    values_sql = "VALUES (true, 0.9D), (true, 0.5D), (false, 0.5D), (false, 0.1D), (NULL, 0.7D) AS t(outcome, chance)"
    metrics = evaluate_classifier(
        spark.sql(f"SELECT * FROM {values_sql}"), "outcome", "chance"
    )
    assert metrics == pytest.approx(
        {"rows": 4, "positive_share": 0.5, "mean_probability": 0.5, "auc": 3.5 / 4}
    )


def test_click_prediction(spark, data, learnable):
    scored_df = models.click_prediction(spark, data)
    holdout_sql = f"""
        SELECT show_id, click_count > 0 AS clicked FROM ({STREAM_SHOW_CLICK_MATCH_SQL})
        WHERE show_id IN (SELECT log_id FROM ad_log WHERE ts >= '{AUCTION_SPLIT}')"""
    assert_same_rows(scored_df.drop("probability"), run_sql(holdout_sql, data))
    impressions = scored_df.toPandas()
    assert impressions["probability"].between(0, 1).all()
    if learnable:
        assert (
            area_under_roc(impressions["clicked"], impressions["probability"]) >= 0.62
        )
        assert impressions["probability"].mean() == pytest.approx(
            impressions["clicked"].mean(), rel=0.2
        )


def test_price_estimates(spark, data, learnable):
    win_filter = "iswin = 1 AND ts IS NOT NULL AND isfinite(winprice) AND winprice > 0"
    wins_sql = f"SELECT DISTINCT log_id, winprice, ts < '{AUCTION_SPLIT}' AS early FROM ad_log WHERE {win_filter}"
    wins = run_sql(wins_sql, data).to_pandas()
    estimates = models.winprice_estimate(spark, data).toPandas()
    assert sorted(estimates["log_id"]) == sorted(wins["log_id"][~wins["early"]])
    assert np.isfinite(np.log(estimates["estimated_price"])).all()
    if learnable:
        baseline_error = (
            np.log(wins["winprice"][wins["early"]].median() / estimates["winprice"])
            .abs()
            .mean()
        )
        assert (
            np.log(estimates["estimated_price"] / estimates["winprice"]).abs().mean()
            <= 0.75 * baseline_error
        )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [(predict_show_clicks, "clicked"), (estimate_win_prices, "winprice")],
)
def test_holdout_labels_do_not_leak_into_saved_models(
    spark, odd_data, tmp_path, job, outcome
):
    def perturb_holdout_labels(row: dict) -> dict:
        if (row["ts"] or datetime.min).date() < AUCTION_SPLIT:
            return row
        mode, price = row["requestmode"], row["winprice"]
        return row | {
            "requestmode": 1 if mode == 3 else mode,
            "winprice": price and price * 9,
        }

    tables = generate_edge_case_rows()
    perturbed = Inputs(
        spark,
        write_tables(
            tmp_path, tables | {"ad_log": map(perturb_holdout_labels, tables["ad_log"])}
        ),
    )
    options = (
        {"library": perturbed.location("library")} if job is predict_show_clicks else {}
    )
    result = job(
        spark,
        perturbed.location("log"),
        target=str(tmp_path / "scores"),
        split_date=AUCTION_SPLIT,
        **options,
    )

    original = Inputs(spark, odd_data)
    rescored_df = original.result_of(
        job, split_date=AUCTION_SPLIT, model=result["model"]
    )
    assert_same_rows(rescored_df, original.result_of(job, split_date=AUCTION_SPLIT))
    assert_same_rows(
        rescored_df.drop(outcome),
        require_table(spark, str(tmp_path / "scores")).drop(outcome),
    )


def test_sex_inference(spark, data, learnable):
    known_sex_sql = build_query("""
        SELECT identity_id, CASE sign(sum(weight * CASE tag WHEN 'GDF' THEN 1 WHEN 'GDM' THEN -1 END))
                                WHEN 1 THEN 'F' WHEN -1 THEN 'M' END AS known_sex
        FROM tag_weights GROUP BY identity_id HAVING bool_or(kind = 'KW')""")
    scored_df = models.sex_tag_inference(spark, data)
    assert_same_rows(scored_df.drop("female_probability"), run_sql(known_sex_sql, data))
    predictions = scored_df.toPandas()
    assert predictions["female_probability"].between(0, 1).all()
    if learnable:
        labeled = predictions.dropna()
        assert (
            area_under_roc(labeled["known_sex"] == "F", labeled["female_probability"])
            >= 0.68
        )


def test_own_sex_tag_does_not_leak_into_score(spark, tmp_path):
    other_users = [
        {"imei": f"i{n}", "sex": "FM"[n % 2], "keywords": f"k{n % 4}"}
        for n in range(20)
    ]
    scores = set()
    for sex in "FM":
        rows = log_rows(*other_users, {"imei": "x", "sex": sex, "keywords": "k0"})
        data_dir = write_tables(tmp_path / sex, {"ad_log": rows})
        scores.add(
            models.sex_tag_inference(spark, data_dir)
            .where("identity_id = 'x'")
            .first()
            .female_probability
        )
    assert len(scores) == 1


def test_lookalikes(spark, data, learnable):
    candidates_sql = build_query(
        """
        SELECT identity_id, bool_or((clicked = chosen AND NOT early) IS TRUE) AS later_click
        FROM timed CROSS JOIN leader GROUP BY ALL
        HAVING bool_or(early) AND NOT bool_or((clicked = chosen AND early) IS TRUE)""",
        timed=f"""
            SELECT identity_id, ts < '{INTEREST_SPLIT}' AS early,
                   if(requestmode = 3 AND iseffective = 1, nullif(adorderid, 0), NULL) AS clicked
            FROM unique_rows WHERE ts IS NOT NULL AND identity_id IS NOT NULL""",
        leader="""
            SELECT clicked AS chosen FROM timed WHERE early AND clicked IS NOT NULL
            GROUP BY clicked ORDER BY count(DISTINCT identity_id) DESC, clicked LIMIT 1""",
    )
    target = Inputs(spark, data).run(find_lookalikes, split_date=INTEREST_SPLIT)
    scored_df = require_table(spark, target)
    assert_same_rows(
        scored_df.select("identity_id", "later_click"), run_sql(candidates_sql, data)
    )
    candidates = scored_df.toPandas().sort_values(
        ["score", "identity_id"], ascending=[False, True]
    )
    assert np.isfinite(candidates["score"]).all()
    assert list(candidates["selected"]) == [
        rank < len(candidates) / 10 for rank in range(len(candidates))
    ]
    assert len(published(spark, f"{target}_audience")) == candidates["selected"].sum()
    if learnable:
        assert (
            candidates["later_click"][candidates["selected"]].mean()
            >= 2 * candidates["later_click"].mean()
        )


def test_interest_clusters(spark, data, learnable):
    vectors_sql = build_query(
        """
        SELECT identity_id, tag, count(*) OVER own AS keyword_count, weight / sqrt(sum(weight * weight) OVER own) AS x
        FROM tag_weights WHERE kind = 'KW' WINDOW own AS (PARTITION BY identity_id) QUALIFY keyword_count >= 3"""
    )
    target = Inputs(spark, data).run(cluster_interests)
    clusters_df = require_table(spark, target)
    assert_same_rows(
        clusters_df.drop("cluster_id"),
        run_sql(f"SELECT DISTINCT * EXCLUDE (tag, x) FROM ({vectors_sql})", data),
    )
    assignments = clusters_df.toPandas()
    sizes = assignments["cluster_id"].value_counts(dropna=False)
    assert set(sizes.index) <= set(range(12))
    assert (
        dict(published(spark, f"{target}_summary", "cluster_id", "size"))
        == sizes.to_dict()
    )
    if learnable:
        # For n unit vectors, the sum of squared distances to the centroid is n - |vector sum|^2 / n.
        coordinates = run_sql(vectors_sql, data).to_pandas().merge(assignments)
        count = len(assignments)
        squared_norms = (
            (coordinates.groupby(["cluster_id", "tag"])["x"].sum() ** 2)
            .groupby("cluster_id")
            .sum()
        )
        total_sum_of_squares = (
            count - (coordinates.groupby("tag")["x"].sum() ** 2).sum() / count
        )
        assert count - (squared_norms / sizes).sum() <= 0.92 * total_sum_of_squares


def test_clustering_is_independent_of_row_order_and_partitioning(spark):
    weights_df = spark.sql("""
        SELECT string(id DIV 5) AS identity_id, 'KW' || pmod(xxhash64(id), 40) AS tag, count(*) AS weight
        FROM range(2000) GROUP BY ALL""")
    vectors_df = build_unit_vectors(weights_df)
    assert_same_rows(
        *(
            cluster_vectors(df, count=4)
            for df in (vectors_df, vectors_df.repartition(3))
        )
    )
    assert cluster_vectors(vectors_df.where("false")).isEmpty()


def test_unit_vectors_have_one_dimension_per_keyword(spark):
    vectors_df = build_unit_vectors(
        spark.range(40_000).selectExpr(
            "'a' AS identity_id", "'KW' || id AS tag", "1L AS weight"
        )
    )
    assert vectors_df.groupBy("x").count().collect() == [(5000, 40_000)]


def test_clustering_converges_to_nearest_centroid_assignments(spark):
    """Point density decreases along a quarter circle, so the cluster boundary takes several iterations to converge."""
    angles = np.linspace(0, 1, 200) ** 6 * np.pi / 2
    points = np.rint(np.column_stack([np.cos(angles), np.sin(angles)]) * 10_000) + 1
    rows = [
        (f"{n:03}", tag, int(weight))
        for n, point in enumerate(points)
        for tag, weight in zip("ab", point)
    ]
    vectors_df = build_unit_vectors(
        spark.createDataFrame(rows, "identity_id string, tag string, weight bigint"), 2
    )
    labels = (
        cluster_vectors(vectors_df, 2, tolerance=0)
        .orderBy("identity_id")
        .toPandas()["cluster_id"]
        .to_numpy()
    )
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in (0, 1)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_suggestions_use_low_weight_tags(spark):
    """All users share the same top five tags, so only the three lower-weight tags identify a new user's group."""
    common_tags = [(f"common{i}", 2) for i in range(5)]
    group_tags = {
        group: [(f"{group}{i}", 1) for i in range(4)] for group in ("cars", "pets")
    }
    users = {
        f"{group}-{n}": common_tags + group_tags[group]
        for group, size in (("cars", 30), ("pets", 5))
        for n in range(size)
    }
    users |= {
        f"new-{group}": common_tags + tags[:3] for group, tags in group_tags.items()
    }
    rows = [
        (identity, *entry) for identity, entries in users.items() for entry in entries
    ]
    weights_df = spark.createDataFrame(
        rows, "identity_id string, tag string, weight bigint"
    )
    suggestions_df = suggest_keywords(weights_df, count=1).where(
        "identity_id LIKE 'new%'"
    )
    assert sorted(suggestions_df.collect()) == [
        ("new-cars", 1, "cars3"),
        ("new-pets", 1, "pets3"),
    ]


def test_keyword_suggestions(spark, data, learnable):
    keywords_sql = build_query(f"""
        SELECT DISTINCT identity_id, tag, ts < '{INTEREST_SPLIT}' AS early
        FROM row_tags t JOIN log_rows USING (row_key) JOIN identities ON id_value = t.main_id
        WHERE kind = 'KW' AND ts IS NOT NULL""")
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    suggestions = defaultdict(dict)
    for row in run_sql(keywords_sql, data).to_pylist():
        (train_tags if row["early"] else holdout_tags)[row["identity_id"]].add(
            row["tag"]
        )
    for identity, rank, tag in models.keyword_tag_suggestions(spark, data).collect():
        suggestions[identity][tag] = rank
    tag_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))

    assert suggestions.keys() <= train_tags.keys()
    hits = baseline_hits = 0
    for identity, seen_tags in train_tags.items():
        baseline_tags = [
            tag for tag in popular_tags[: len(seen_tags) + 5] if tag not in seen_tags
        ][:5]
        assert sorted(suggestions[identity].values()) == list(
            range(1, len(baseline_tags) + 1)
        )
        assert all(
            tag in tag_counts and tag not in seen_tags for tag in suggestions[identity]
        )
        hits += not holdout_tags[identity].isdisjoint(suggestions[identity])
        baseline_hits += not holdout_tags[identity].isdisjoint(baseline_tags)
    if learnable:
        assert hits >= 1.2 * baseline_hits
