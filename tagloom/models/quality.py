"""Model evaluation metrics and helpers for reproducible scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_SCORE_BINS = 10_000


def exact_sum_sql(term: str) -> str:
    """Return SQL for a fixed-point sum with nine decimals. Unlike a sum of doubles, it is independent of row order."""
    return f"(sum(floor(({term}) * 1e9)) / 1e9)"


def evaluate_classifier(predictions: DataFrame, label: str, probability: str) -> dict:
    """Return the number of labelled ``rows`` and their ``positive_share``, ``mean_probability`` and ``auc``.

    The area under the ROC curve is computed from a 10,000-bin histogram, regardless of the row count.
    Undefined metrics are ``None``.
    """
    histogram = (
        predictions.filter(f"({label}) IS NOT NULL")
        .groupBy(expr(f"floor({probability} * {_SCORE_BINS}) AS step"))
        .agg(
            expr(f"count_if({label})"),
            expr(f"count_if(NOT ({label}))"),
            F.sum(probability),
        )
    )
    positives = negatives = concordant_pairs = prob_sum = 0
    for _, bin_positives, bin_negatives, bin_prob_sum in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        prob_sum = prob_sum + bin_prob_sum
    row_count = positives + negatives
    return {
        "rows": row_count,
        "positive_share": positives / row_count if row_count else None,
        "mean_probability": prob_sum / row_count if row_count else None,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
