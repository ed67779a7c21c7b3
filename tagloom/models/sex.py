"""Infer the sex tag from keyword interests.

Each keyword shifts the odds by its likelihood ratio between women and men. Identities are hashed into
folds and scored with out-of-fold counts only. An identity's own label therefore never leaks into its score,
and every identity of known sex is a held-out test case.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagloom.models.quality import exact_sum_sql
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

# Pseudo-count of identities that smooths a keyword's female share toward the overall share.
_PRIOR_PEOPLE = 20


def infer_sex(weights: DataFrame, folds: int = 5) -> DataFrame:
    """Compute ``known_sex`` and ``female_probability`` from KW and GD weights for each identity with a keyword."""
    weights = materialize(weights)
    female_margin = "sum(CASE tag WHEN 'GDF' THEN weight WHEN 'GDM' THEN -weight END)"
    identities = materialize(
        weights.groupBy("identity_id")
        .agg(
            expr(
                f"CASE sign({female_margin}) WHEN 1 THEN 'F' WHEN -1 THEN 'M' END AS known_sex"
            ),
            expr("sqrt(sum(if(kind = 'KW', pow(weight, 2), 0))) AS length"),
            expr(f"int(pmod(xxhash64(identity_id), {folds})) AS fold"),
        )
        .filter("length > 0")
    )
    keywords = lookup_join(weights.filter("kind = 'KW'"), identities, "identity_id")

    def oof_count(fold: int, sex: str) -> str:
        return f"count_if(fold != {fold} AND known_sex = '{sex}')"

    female_priors = identities.selectExpr(
        *(
            f"({oof_count(k, 'F')} + 1) / ({oof_count(k, 'F')} + {oof_count(k, 'M')} + 2)"
            for k in range(folds)
        )
    ).first()
    log_ratios = ", ".join(
        f"ln({oof_count(k, 'F')} / {prior}D + {_PRIOR_PEOPLE}) - "
        f"ln({oof_count(k, 'M')} / {1 - prior}D + {_PRIOR_PEOPLE})"
        for k, prior in enumerate(female_priors)
    )
    model = materialize(
        keywords.groupBy("tag").agg(expr(f"array({log_ratios}) AS shifts"))
    )

    prior_male_odds = f"array({', '.join(f'{(1 - prior) / prior}D' for prior in female_priors)})[fold]"
    log_odds_shift = exact_sum_sql("shifts[fold] * weight / length")
    return (
        lookup_join(keywords, model, "tag", keys_like=weights)
        .groupBy("identity_id", "known_sex", "fold")
        .agg(
            expr(
                f"1 / (1 + {prior_male_odds} * exp(-{log_odds_shift})) AS female_probability"
            )
        )
        .drop("fold")
    )
