"""Auction win price estimation: a ridge regression of the log price on ad space, channel and location."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.functions.funnel import is_finite_sql
from tagloom.sources.scratch import materialize

PRICE_FACTORS = ("adspacetype", "channelid", "region", "city")

# Fallback prediction when there are no wins to train on: one currency unit per impression.
_DEFAULT_PRICE = 1000


def get_priced_wins(log: DataFrame) -> DataFrame:
    """Return deduplicated auction wins that have a timestamp and a positive, finite price."""
    wins = log.filter(
        f"iswin = 1 AND ts IS NOT NULL AND winprice > 0 AND {is_finite_sql('winprice')}"
    )
    return wins.select("log_id", "ts", "winprice", *PRICE_FACTORS).distinct()


def train_price_model(wins: DataFrame) -> PipelineModel:
    """Fit the model to one weighted row per combination of factors.

    This gives the same least-squares fit as the individual wins, but the cost per iteration doesn't grow with the log.
    """
    combinations = wins.groupBy(*PRICE_FACTORS).agg(
        expr("double(avg(CAST(ln(winprice) AS decimal(12, 6)))) AS label"),
        expr("double(count(*)) AS wins"),
    )
    prior = wins.sparkSession.sql(f"SELECT ln({_DEFAULT_PRICE}) AS label, 1e-6 AS wins")
    hasher = FeatureHasher(
        inputCols=list(PRICE_FACTORS),
        categoricalCols=["adspacetype"],
        outputCol="features",
        numFeatures=2**16,
    )
    regression = LinearRegression(
        weightCol="wins", solver="l-bfgs", regParam=0.01, maxIter=30, tol=1e-4
    )
    # Use a fixed row order so the solver's floating-point sums are reproducible across runs.
    examples = combinations.unionByName(prior, allowMissingColumns=True).hint(
        "rebalance", *PRICE_FACTORS
    )
    examples = materialize(examples.sortWithinPartitions(*PRICE_FACTORS, "wins"))
    return Pipeline(stages=[hasher, regression]).fit(examples)


def estimate_prices(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a positive, finite ``estimated_price``. Null and unseen values have no effect."""
    price = "exp(least(greatest(prediction, -700), 700)) AS estimated_price"
    return model.transform(requests).selectExpr(*requests.columns, price)


def evaluate_price_estimates(predictions: DataFrame) -> dict:
    """Return the number of ``wins`` and the mean absolute error of the log prices."""
    error = "avg(abs(ln(estimated_price) - ln(winprice))) AS mean_log_error"
    return predictions.selectExpr("count(*) AS wins", error).first().asDict()
