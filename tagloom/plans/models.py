"""Jobs that train and apply models on the log. Predictions are stored separately from observed tags."""

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tagloom.models.clicks import label_shows, predict_clicks, train_click_model
from tagloom.models.clusters import (
    TOLERANCE,
    cluster_vectors,
    describe_clusters,
    build_unit_vectors,
)
from tagloom.models.lookalikes import (
    find_clickers,
    most_clicked_order,
    score_seed_similarity,
    select_lookalikes,
)
from tagloom.models.prices import (
    estimate_prices,
    evaluate_price_estimates,
    get_priced_wins,
    train_price_model,
)
from tagloom.models.quality import evaluate_classifier
from tagloom.models.sex import infer_sex
from tagloom.models.suggestions import suggest_keywords
from tagloom.operators.identity import with_identity
from tagloom.operators.profiles import tag_weights, compute_weights_for_kinds
from tagloom.plans.job import load_or_resolve_identities, job, run_concurrently
from tagloom.sources.schemas import AREA_LIBRARY, LOG
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import sibling_location, publish, require_table


def _before_split_sql(split_date: date) -> str:
    return f"ts < TIMESTAMP_NTZ '{split_date}'"


@job
def predict_show_clicks(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    split_date: date,
    model: str | None = None,
) -> dict:
    """Predict clicks for impressions on or after the split date and report evaluation metrics.

    If no model is given, one is trained on the earlier impressions and saved to <target>_model.
    """
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    model_df = require_table(spark, model) if model else None
    impressions = materialize(
        label_shows(
            log_df.filter(f"NOT {_before_split_sql(split_date)}") if model else log_df,
            areas,
        )
    )
    if model_df is None:
        model = sibling_location(target, "model")
        model_df = publish(train_click_model(impressions, split_date), model)
    predictions = publish(
        predict_clicks(
            impressions.filter(f"NOT {_before_split_sql(split_date)}"), model_df
        ),
        target,
    )
    return {
        "model": model,
        **evaluate_classifier(predictions, "clicked", "probability"),
    }


@job
def estimate_win_prices(
    spark: SparkSession,
    log: str,
    target: str,
    split_date: date,
    model: str | None = None,
) -> dict:
    """Estimate prices for auction wins on or after the split date and report the prediction error.

    If no model is given, one is trained on the earlier wins and saved to a new directory under <target>_model.
    """
    wins = get_priced_wins(require_table(spark, log, LOG))
    if not model:
        model = (
            f"{sibling_location(target, 'model')}/{split_date}-{uuid.uuid4().hex[:8]}"
        )
        train_price_model(wins.filter(_before_split_sql(split_date))).save(model)
    predictions = estimate_prices(
        wins.filter(f"NOT {_before_split_sql(split_date)}"), PipelineModel.load(model)
    )
    return {
        "model": model,
        **evaluate_price_estimates(
            publish(predictions.select("log_id", "winprice", "estimated_price"), target)
        ),
    }


@job
def infer_sex_tags(
    spark: SparkSession, log: str, target: str, identities: str | None = None
) -> dict:
    """Publish each identity's probability of being female, predicted from its keywords, and report holdout metrics."""
    log_df = require_table(spark, log, LOG)
    weights = compute_weights_for_kinds(
        log_df, load_or_resolve_identities(spark, log_df, identities), "KW", "GD"
    )
    predictions = publish(infer_sex(weights), target)
    return evaluate_classifier(predictions, "known_sex = 'F'", "female_probability")


@job
def find_lookalikes(
    spark: SparkSession,
    log: str,
    library: str,
    target: str,
    split_date: date,
    order: int | None = None,
    identities: str | None = None,
) -> dict:
    """Score identities by similarity to those that clicked an order's ads before the split date.

    The order defaults to the most clicked one. The top 10% go to <target>_audience. The output records
    whether each identity clicked later, so the scores can be evaluated.
    """
    log_df = require_table(spark, log, LOG)
    areas = require_table(spark, library, AREA_LIBRARY)
    identities_df = load_or_resolve_identities(spark, log_df, identities)
    train_df = log_df.filter(_before_split_sql(split_date))
    clickers, weights = run_concurrently(
        spark,
        lambda: materialize(
            find_clickers(log_df, identities_df, _before_split_sql(split_date))
        ),
        lambda: materialize(tag_weights(train_df, areas, identities_df)),
    )
    order = order or most_clicked_order(clickers)
    order_clickers = clickers.filter(col("adorderid") == order)
    seeds = order_clickers.filter("early")
    seed_count = seeds.count()

    population = (
        with_identity(train_df, identities_df)
        .select("identity_id")
        .distinct()
        .join(order_clickers, "identity_id", "left")
    )
    non_seeds = population.filter("early IS NOT TRUE" if seed_count else "false")
    candidates = non_seeds.selectExpr("identity_id", "later IS TRUE AS later_click")
    ranked = select_lookalikes(candidates, score_seed_similarity(weights, seeds))
    scored = publish(
        ranked.select("identity_id", "score", "selected", "later_click"), target
    )
    publish(
        scored.filter("selected").select("identity_id", "score"),
        sibling_location(target, "audience"),
    )
    return {"order": order, "seeds": seed_count}


@job
def cluster_interests(
    spark: SparkSession,
    log: str,
    target: str,
    clusters: int = 12,
    tolerance: float = TOLERANCE,
    identities: str | None = None,
) -> None:
    """Cluster identities by their keywords. Each cluster's size and top keywords go to <target>_summary."""
    log_df = require_table(spark, log, LOG)
    vectors = build_unit_vectors(
        compute_weights_for_kinds(
            log_df, load_or_resolve_identities(spark, log_df, identities), "KW"
        )
    )
    assignments = cluster_vectors(vectors, clusters, tolerance)
    run_concurrently(
        spark,
        lambda: publish(assignments, target),
        lambda: publish(
            describe_clusters(vectors, assignments), sibling_location(target, "summary")
        ),
    )


@job
def suggest_keyword_tags(
    spark: SparkSession,
    log: str,
    target: str,
    split_date: date,
    count: int = 5,
    topics: int = 16,
    identities: str | None = None,
) -> None:
    """Publish new keyword tag suggestions for each identity, using a model trained on rows before the split date."""
    log_df = require_table(spark, log, LOG)
    weights = compute_weights_for_kinds(
        log_df.filter(_before_split_sql(split_date)),
        load_or_resolve_identities(spark, log_df, identities),
        "KW",
    )
    publish(suggest_keywords(weights, count, topics), target)
