"""Click probability prediction for ad impressions (shows).

The model sums the log-odds of an impression's features, as in naive Bayes. It is trained from counts
in a single pass and stored as a DataFrame, so neither the number of impressions nor the number of
features is limited by one machine's memory.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.models.quality import exact_sum_sql
from tagloom.operators.areas import with_area
from tagloom.operators.campaigns import (
    CLICK_WINDOW,
    ad_events,
    clicks_after_shows,
    filter_matchable_rows,
)
from tagloom.operators.skew import lookup_join
from tagloom.operators.tagging import TAGGED_COLUMNS
from tagloom.sources.scratch import materialize

# Pseudo-count of impressions that smooths a value's click rate toward its feature's overall rate.
_PRIOR_SHOWS = 40

# SQL expressions for each feature's name and array of values. Interests and sex matter only in
# relation to what is advertised, so they are crossed with the ad order.
_FEATURES = {
    "'any show'": "array('')",
    "'ad space'": "array(string(adspacetype))",
    "'channel'": "array(channelid)",
    "'hour'": "array(string(hour(ts)))",
    "'area'": "array_distinct(split(area, ','))",
    "'order'": "array(string(adorderid))",
    "'sex for order ' || adorderid": "array(sex)",
    "'keyword for order ' || adorderid": "array_distinct(split(keywords, ','))",
}


def label_shows(log: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return deduplicated matchable impressions with their feature input columns and a ``clicked`` label."""
    columns = ("log_id", "main_id", "adcreativeid", "adorderid", "ts", *TAGGED_COLUMNS)
    impressions = materialize(
        filter_matchable_rows(log).filter("requestmode = 2").select(*columns).distinct()
    )
    matches = clicks_after_shows(
        impressions, ad_events(log).filter("is_click").distinct()
    )
    labels = matches.selectExpr("show_id", "click_count > 0 AS clicked")
    return (
        with_area(impressions, area_lookup)
        .withColumnRenamed("log_id", "show_id")
        .join(labels, "show_id")
    )


def _features(impressions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per impression, ``feature`` and ``value``. ``siblings`` counts that feature's values."""
    features = ", ".join(
        f"struct({name} AS feature, {values} AS values)"
        for name, values in _FEATURES.items()
    )
    return impressions.selectExpr(
        *passthrough_cols, f"inline(array({features}))"
    ).selectExpr(
        *passthrough_cols,
        "feature",
        "size(values) AS siblings",
        "explode(values) AS value",
    )


def train_click_model(impressions: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate the ``effect`` of each feature value on the log-odds of a click.

    To prevent data leakage, only impressions whose click window closed before ``cutoff_date`` are used.
    """
    training_rows = impressions.filter(
        f"ts < TIMESTAMP_NTZ '{datetime.combine(cutoff_date, time()) - CLICK_WINDOW}'"
    )
    counts = (
        _features(training_rows, "clicked")
        .dropna()
        .groupBy("feature", "value")
        .agg(expr("count(*) AS shows"), expr("count_if(clicked) AS clicks"))
    )
    base_rates = counts.groupBy("feature").agg(
        expr("(sum(clicks) + 1) / (sum(shows) + 2) AS usual")
    )
    smoothed_rate = (
        f"(clicks + {_PRIOR_SHOWS} * usual) / (shows + {_PRIOR_SHOWS}) AS rate"
    )
    effect = "ln(rate / (1 - rate)) - if(feature = 'any show', 0, ln(usual / (1 - usual))) AS effect"
    return counts.join(base_rates, "feature").selectExpr(
        "feature", "value", "shows", "clicks", smoothed_rate, effect
    )


def predict_clicks(impressions: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each impression's click ``probability`` from a materialized model, ignoring null and unseen values.

    An impression's keywords are highly correlated, so the values of a multi-valued feature are down-weighted.
    """
    log_odds = f"least(greatest(coalesce({exact_sum_sql('effect / sqrt(siblings)')}, 0), -30), 30)"
    return (
        lookup_join(
            _features(impressions, "show_id", "clicked"),
            model,
            ["feature", "value"],
            "left",
        )
        .groupBy("show_id", "clicked")
        .agg(expr(f"1 / (1 + exp(-{log_odds})) AS probability"))
    )
