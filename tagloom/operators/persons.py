"""Split over-merged identities into likely persons.

Ids that belong to one person occur with the same age, sex and locations. An id shared by many people has
a mix of their traits, so it agrees with none of its neighbours. Each link is scored by trait agreement and
by how often its ids co-occur. Persons are the connected components of the high-scoring links. There is no
cap on node degree, so a device that often resets an id isn't split, while an id shared by only a few
people can still be unlinked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode_outer,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tagloom.functions.device_ids import id_values
from tagloom.functions.text import is_not_blank
from tagloom.operators.areas import with_area
from tagloom.operators.components import connected_components
from tagloom.operators.false_merges import pair_counts
from tagloom.operators.skew import (
    SAMPLE_WEIGHT_COLUMN,
    lookup_join,
    estimate_explode_partitions,
    repartition_for_parallelism,
)
from tagloom.sources.scratch import materialize

# Maps each trait's SQL expression to its weight in the link score. Values such as "unknown" carry
# no information about a person, so they are treated as missing.
TRAIT_WEIGHTS = {
    "if(try_cast(age AS int) > 0, trim(age), NULL)": 0.35,
    "if(upper(trim(sex)) IN ('F', 'M'), upper(trim(sex)), NULL)": 0.15,
    "lower(trim(city))": 0.2,
    "coalesce(nullif(area, ''), geohash)": 0.1,
}
COOCCURRENCE_WEIGHT = 0.2
MIN_LINK_SCORE = 0.6

# Ids with up to this many trait values have them inlined in their link rows. Other ids are joined value by value.
CARRIED_VALUES = 64
_ROWS_PER_PART = 1000


def build_id_traits(
    log: DataFrame, library: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Materialize each ``id_value`` with its row count (``rows``), ``traits`` and per-trait ``totals``.

    ``traits`` maps a trait index concatenated with a value to the number of the id's rows with that value. Ids with
    a large ``row_count`` are salted into numbered parts to bound the map size. ``part`` is null for other ids.
    """
    trait_columns = {
        f"trait{index}": expr(trait_sql)
        for index, trait_sql in enumerate(TRAIT_WEIGHTS)
    }
    observations = (
        with_area(
            repartition_for_parallelism(log.withColumn("ids", id_values()), "log_id"),
            library,
            log,
        )
        .withColumns(trait_columns)
        .select(explode_outer("ids").alias("id_value"), *trait_columns)
        .filter("id_value IS NOT NULL")
    )
    hot_ids = row_counts.selectExpr(
        "id_value", f"ceil(row_count / {_ROWS_PER_PART}) AS parts"
    ).filter("parts > 1")
    with_part_count = lookup_join(
        observations,
        hot_ids,
        "id_value",
        "left",
        row_counts.withColumnRenamed("row_count", SAMPLE_WEIGHT_COLUMN),
    )
    # Include the input partition id in the salt so that rows with identical traits are also spread out.
    salt = pmod(xxhash64(*trait_columns, spark_partition_id()), "parts")
    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(trait_columns)
    )
    return materialize(
        with_part_count.select("id_value", *trait_columns, salt.alias("part"))
        .repartition(estimate_explode_partitions(log), "id_value", "part")
        .selectExpr(
            "id_value",
            "part",
            f"stack({len(trait_columns) + 1}, {stack_args}, NULL, 'any') AS (trait, value)",
        )
        .filter(is_not_blank("value"))
        .groupBy("id_value", "part", "trait", "value")
        .count()
        .groupBy("id_value", "part")
        .agg(
            expr("sum(count) FILTER (WHERE trait IS NULL) AS rows"),
            expr(
                "map_from_entries(collect_list(struct(trait || value, count)) FILTER (WHERE trait >= 0)) AS traits"
            ),
            _sum_per_trait("count").alias("totals"),
        )
    )


def _explode_traits(df: DataFrame, *keep: str) -> DataFrame:
    """Explode the ``traits`` map into one row per entry, with ``trait``, ``value`` and ``count``."""
    entries = df.selectExpr(*keep, "explode(traits) AS (entry, count)")
    return entries.selectExpr(
        *keep, "int(left(entry, 1)) AS trait", "substring(entry, 2) AS value", "count"
    )


def _sum_per_trait(value_sql: str) -> Column:
    """Return an array with the exact sum of ``value_sql`` for each trait, or null for a trait without rows."""
    return array(
        *(
            expr(f"double(sum({value_sql}) FILTER (WHERE trait = {n}))")
            for n in range(len(TRAIT_WEIGHTS))
        )
    )


def _inline_trait_agreements() -> Column:
    """Compute the ``_count_trait_agreements`` counts from inline traits; null unless both endpoints have them."""
    pair_count_sql = (
        "double(entry.value) * coalesce(try_element_at(dst_traits, entry.key), 0)"
    )
    trait_sums = (
        f"aggregate(map_entries(src_traits), 0D, (total, entry) -> total + if(entry.key LIKE '{n}%', {pair_count_sql}, 0))"
        for n in range(len(TRAIT_WEIGHTS))
    )
    return expr(
        f"if(src_traits IS NULL OR dst_traits IS NULL, NULL, array({', '.join(trait_sums)}))"
    )


def _count_trait_agreements(links: DataFrame, trait_counts: DataFrame) -> DataFrame:
    """Count the ``agreeing`` row pairs, with one row from each endpoint, per link and trait.

    The endpoint with inline ``traits``, or else the one with fewer values, is the probe side of the join, so a
    placeholder id's many values never fan out across its many links.
    """
    endpoints = links.selectExpr(
        "src",
        "dst",
        "traits",
        "if(src_asks, src, dst) AS id_value",
        "if(src_asks, dst, src) AS other",
    )
    joined_traits = lookup_join(
        endpoints.filter("traits IS NULL"), trait_counts, "id_value"
    ).drop("id_value", "traits")
    probe_traits = _explode_traits(endpoints, "src", "dst", "other").unionByName(
        materialize(joined_traits)
    )
    matched = lookup_join(
        probe_traits,
        trait_counts.toDF("other", "trait", "value", "other_count"),
        ["other", "trait", "value"],
    )
    agreement_counts = _sum_per_trait(
        "CAST(count AS DECIMAL(14)) * CAST(other_count AS DECIMAL(14))"
    )
    return matched.groupBy("src", "dst").agg(agreement_counts.alias("agreeing"))


def score_links(log: DataFrame, library: DataFrame, denylist: DataFrame) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each link (``src``, ``dst``) between non-denied id values.

    The score is a weighted mean of the Jaccard similarity of the two ids' rows and, for each trait that
    both have, the probability that a row of one agrees with a row of the other. A value and its own
    digest identify the same device, so their link always scores 1.
    """
    pairs = materialize(pair_counts(log))
    row_counts = pairs.filter("src = dst").selectExpr("src AS id_value", "row_count")
    allowed_ids = lookup_join(
        build_id_traits(log, library, row_counts),
        denylist.select("id_value"),
        "id_value",
        "left_anti",
    )
    is_inline = expr(f"part IS NULL AND size(traits) <= {CARRIED_VALUES}")
    non_inline_ids = allowed_ids.filter(~is_inline)
    by_trait_value = _explode_traits(non_inline_ids, "id_value").groupBy(
        "id_value", "trait", "value"
    )
    trait_counts = materialize(by_trait_value.agg(F.sum("count").alias("count")))
    trait_totals = trait_counts.groupBy("id_value").agg(
        count("*").alias("values"), _sum_per_trait("count").alias("totals")
    )
    row_totals = non_inline_ids.groupBy("id_value").agg(F.sum("rows").alias("rows"))
    non_inline_stats = materialize(row_totals.join(trait_totals, "id_value", "left"))
    id_stats = (
        allowed_ids.filter(is_inline)
        .drop("part")
        .unionByName(non_inline_stats, allowMissingColumns=True)
    )
    links = all_links = pairs.filter("src < dst")
    for endpoint in ("src", "dst"):
        endpoint_stats = id_stats.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in id_stats.columns[1:])
        )
        links = lookup_join(links, endpoint_stats, endpoint, keys_like=all_links)
    links = materialize(
        links.withColumn("agreeing", _inline_trait_agreements())
        .withColumn(
            "src_asks", expr("coalesce(src_values, -1) <= coalesce(dst_values, -1)")
        )
        .withColumn(
            "traits",
            expr("if(agreeing IS NULL, coalesce(src_traits, dst_traits), NULL)"),
        )
        .drop("src_traits", "dst_traits", "src_values", "dst_values")
    )
    pending_links = links.filter("agreeing IS NULL").drop("agreeing")
    resolved_links = pending_links.join(
        _count_trait_agreements(pending_links, trait_counts), ["src", "dst"], "left"
    )

    score_terms = [
        f"{COOCCURRENCE_WEIGHT}D * row_count / (src_rows + dst_rows - row_count)"
    ]
    weight_terms = [f"{COOCCURRENCE_WEIGHT}D"]
    for index, weight in enumerate(TRAIT_WEIGHTS.values()):
        total_pairs_sql = f"(src_totals[{index}] * dst_totals[{index}])"
        score_terms.append(
            f"{weight}D * coalesce(agreeing[{index}] / {total_pairs_sql}, 0)"
        )
        weight_terms.append(f"if({total_pairs_sql} IS NULL, 0, {weight}D)")
    is_digest_sql = (
        "lower(dst) IN (md5(src), sha1(src)) OR lower(src) IN (md5(dst), sha1(dst))"
    )
    score_sql = f"if({is_digest_sql}, 1, ({' + '.join(score_terms)}) / ({' + '.join(weight_terms)})) AS score"
    return (
        links.filter("agreeing IS NOT NULL")
        .unionByName(resolved_links)
        .selectExpr("src", "dst", "row_count", score_sql)
    )


def split_identities(
    identities: DataFrame, links: DataFrame, min_score: float = MIN_LINK_SCORE
) -> DataFrame:
    """Add ``person_id`` to each id value: the smallest value reachable through links scoring at least ``min_score``."""
    strong_links = links.filter(f"score >= {min_score}D").selectExpr(
        "array(src, dst) AS members"
    )
    persons = connected_components(strong_links).withColumnRenamed("node", "id_value")
    return identities.join(persons, "id_value", "left").selectExpr(
        "id_value", "identity_id", "coalesce(component, id_value) AS person_id"
    )
