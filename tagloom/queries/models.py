"""Queries that train models on earlier log data and evaluate them on later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans.models import (
    cluster_interests,
    estimate_win_prices,
    find_lookalikes,
    infer_sex_tags,
    predict_show_clicks,
    suggest_keyword_tags,
)
from tagloom.queries.inputs import Inputs

AUCTION_SPLIT_DATE = date(2025, 3, 14)
INTEREST_SPLIT_DATE = date(2025, 3, 10)


def click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier impressions and return the click probability and actual label for each later one."""
    return Inputs(spark, data_dir).result_of(
        predict_show_clicks, split_date=AUCTION_SPLIT_DATE
    )


def winprice_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier auction wins and return the actual and predicted price for each later one."""
    return Inputs(spark, data_dir).result_of(
        estimate_win_prices, split_date=AUCTION_SPLIT_DATE
    )


def sex_tag_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each identity's observed sex and its probability of being female, predicted from keywords only."""
    return Inputs(spark, data_dir).result_of(infer_sex_tags)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score non-seed identities by similarity to the seed audience and flag the top 10%.

    The seed audience consists of the early clickers of the most-clicked ad order.
    """
    return Inputs(spark, data_dir).result_of(
        find_lookalikes, split_date=INTEREST_SPLIT_DATE
    )


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identities with at least three keywords into 12 interest segments."""
    return Inputs(spark, data_dir).result_of(cluster_interests)


def keyword_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most likely next keyword tags for each identity."""
    return Inputs(spark, data_dir).result_of(
        suggest_keyword_tags, split_date=INTEREST_SPLIT_DATE
    )
