"""Lookalike modelling: expand a seed audience to identities with similar tags."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tagloom.functions.funnel import CLICK
from tagloom.models.quality import exact_sum_sql
from tagloom.operators.identity import with_identity
from tagloom.operators.ordering import with_global_row_number
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# Pseudo-count of identities that smooths a tag's seed rate toward the base rate.
_PRIOR_HOLDERS = 100


def find_clickers(
    log: DataFrame, identities: DataFrame, early_condition: str
) -> DataFrame:
    """Return one row per ad order and identity that clicked it, with flags for ``early`` and ``later`` clicks."""
    return (
        with_identity(
            log.filter(f"{CLICK} AND adorderid != 0 AND ts IS NOT NULL"), identities
        )
        .groupBy("adorderid", "identity_id")
        .agg(
            expr(f"bool_or({early_condition}) AS early"),
            expr(f"bool_or(NOT ({early_condition})) AS later"),
        )
    )


def most_clicked_order(clickers: DataFrame) -> int | None:
    """Return the order with the most early clickers in ``find_clickers`` output, breaking ties by smallest id."""
    top_order = (
        clickers.filter("early")
        .groupBy("adorderid")
        .count()
        .orderBy(desc("count"), "adorderid")
        .first()
    )
    return top_order and top_order.adorderid


def score_seed_similarity(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute a ``score`` for each identity with a tag overrepresented among seeds. Expects materialized inputs.

    Each such tag contributes its log lift (its seed rate relative to the base rate across all tags),
    scaled by ``log1p`` of the identity's weight for that tag.
    """
    labelled = lookup_join(
        weights,
        seeds.selectExpr("identity_id", "true AS is_seed"),
        "identity_id",
        "left",
    )
    tag_counts = materialize(
        labelled.groupBy("kind", "tag").agg(
            expr("count(is_seed) AS seeds"), expr("count(*) AS holders")
        )
    )
    base_rate = tag_counts.selectExpr(
        "(coalesce(sum(seeds), 0) + 1) / (coalesce(sum(holders), 0) + 1)"
    ).first()[0]
    affinity = f"ln((seeds / {base_rate}D + {_PRIOR_HOLDERS}) / (holders + {_PRIOR_HOLDERS})) AS affinity"
    affinity_tags = tag_counts.selectExpr("kind", "tag", affinity).filter(
        "affinity > 0"
    )
    score = expr(f"{exact_sum_sql('affinity * log1p(weight)')} AS score")
    return (
        lookup_join(weights, affinity_tags, ["kind", "tag"])
        .groupBy("identity_id")
        .agg(score)
    )


def select_lookalikes(
    candidates: DataFrame, scores: DataFrame, one_in: int = 10
) -> DataFrame:
    """Return every candidate identity with its ``score``, flagging the top 1/``one_in`` as ``selected``."""
    scored = materialize(
        candidates.join(scores, "identity_id", "left").fillna(0.0, ["score"])
    )
    audience_size = math.ceil(scored.count() / one_in)
    ranked = with_global_row_number(scored, [desc("score"), "identity_id"], "position")
    return ranked.selectExpr(
        *scored.columns, f"position <= {audience_size} AS selected"
    )
