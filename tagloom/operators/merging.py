"""Merge the profile history with a log's new tags. The merged profiles become the next run's history.

Merged profiles are stored in long format, with one row per id and per tag. Row size doesn't grow with
the identity, and weights stay exact regardless of the tag text.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode_outer,
    expr,
    get,
    lit,
    struct,
)

from tagloom.functions.device_ids import (
    id_values,
    main_id,
    id_type_priority,
    profile_id_values,
)
from tagloom.operators.areas import with_area
from tagloom.operators.history import Decay, apply_decay
from tagloom.operators.identity import explode_ids, build_id_graph, distinct_id_tuples
from tagloom.operators.ownership import LinkMode, Ownership, resolve_ownership
from tagloom.operators.skew import (
    SAMPLE_WEIGHT_COLUMN,
    detect_hot_keys,
    lookup_join,
    estimate_explode_partitions,
    repartition_for_parallelism,
    sample_summary_keys,
)
from tagloom.operators.tagging import explode_tags
from tagloom.sources.scratch import materialize

# Filters and repartitions rows after ``identity_id`` is assigned and before their tags are exploded.
DataFrameTransform = Callable[[DataFrame], DataFrame]

# Estimated number of tags per log row. Only used to detect identities that are too large for one task.
_TAGS_PER_ROW = 10


def _passthrough(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TextProfiles:
    """A history in the ``TEXT_PROFILES`` schema, with one row per profile and day."""

    rows: DataFrame

    def _records(self, ownership: Ownership) -> DataFrame:
        with_members = self.rows.withColumn("members", profile_id_values())
        return ownership.screened(with_members.withColumn("main_id", get("members", 0)))

    def graph(self, denylist: DataFrame | None = None) -> DataFrame:
        """Build a graph linking all ids of each profile, including denied ones."""
        return self.rows.select(profile_id_values().alias("members"))

    def typed_ids(self) -> DataFrame:
        return self.rows.selectExpr("inline(ids)")

    def tag_volumes(self, ownership: Ownership) -> DataFrame:
        """Return ``main_id`` rows weighted by the number of tags they represent."""
        return self._records(ownership).selectExpr(
            "main_id", f"regexp_count(tags, ',') + 1 AS {SAMPLE_WEIGHT_COLUMN}"
        )

    def remembered(
        self,
        ownership: Ownership,
        run_date: date,
        decay: Decay,
        transform: DataFrameTransform = _passthrough,
    ) -> DataFrame:
        """Return each profile's weights decayed to ``run_date``, keyed by its current ``identity_id``."""
        decayed = apply_decay(
            transform(ownership.owned(self._records(ownership))),
            run_date,
            decay,
            "identity_id",
        )
        return decayed.select("identity_id", "tag", "weight")

    def ownerless(self, ownership: Ownership) -> DataFrame:
        """Return the ``profile`` id and date of each profile with no remaining ids."""
        orphaned = ownership.ownerless(self._records(ownership))
        return orphaned.selectExpr("string(profile_id) AS profile", "profile_date")


@dataclass(frozen=True)
class MergedProfiles:
    """A history written by a merge, in the ``MERGED_PROFILES`` schema. A profile is an identity that has tags."""

    rows: DataFrame
    _changes: dict[Ownership, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def weights(self) -> DataFrame:
        return self.rows.filter("item = 'tag'").select("identity_id", "tag", "weight")

    def names(self) -> DataFrame:
        return self.weights().select("identity_id").distinct()

    def main_ids(self) -> DataFrame:
        return self.rows.filter("item = 'main'").selectExpr(
            "identity_id", "id_value AS main_id"
        )

    @cached_property
    def ids(self) -> DataFrame:
        """The profiles' ids, with one row per value and observed ``id_type``, or one row with a null type."""
        all_ids = self.rows.filter("item = 'id'").select(
            "identity_id", "id_type", "id_value", "profile_date"
        )
        # Anti-join on the untagged identities: unlike the tagged ones, they are few enough to broadcast.
        tag_flags = (
            self.rows.filter("item != 'main'")
            .groupBy("identity_id")
            .agg(expr("bool_or(item = 'tag') AS tagged"))
        )
        return lookup_join(
            all_ids,
            materialize(tag_flags.filter("NOT tagged").drop("tagged")),
            "identity_id",
            "left_anti",
        )

    def graph(self, denylist: DataFrame | None = None) -> DataFrame:
        """Build a graph linking each id, as the first member, to one non-denied id of its profile."""
        ids = self.ids.withColumn("anchor", col("identity_id"))
        if denylist is not None:
            allowed_ids = lookup_join(
                self.ids, denylist.select("id_value"), "id_value", "left_anti"
            )
            anchors = materialize(
                allowed_ids.groupBy("identity_id").agg(
                    F.min("id_value").alias("anchor")
                )
            )
            ids = lookup_join(allowed_ids, anchors, "identity_id")
        return ids.selectExpr("array(id_value, anchor) AS members")

    def typed_ids(self) -> DataFrame:
        return self.ids.select("id_type", "id_value")

    def tag_volumes(self, ownership: Ownership) -> DataFrame:
        """Return ``main_id`` rows weighted by the number of tags they represent."""
        tag_sample = sample_summary_keys(
            self.weights().selectExpr("identity_id", f"1 AS {SAMPLE_WEIGHT_COLUMN}"),
            "identity_id",
        )
        with_successor = lookup_join(
            tag_sample,
            self._successors(ownership).drop("profile_date"),
            "identity_id",
            "left",
        )
        return with_successor.selectExpr(
            "coalesce(successor, identity_id) AS main_id", SAMPLE_WEIGHT_COLUMN
        )

    def _successors(self, ownership: Ownership) -> DataFrame:
        """Materialize the profiles whose ``identity_id`` changes, with their ``successor`` (null if no ids remain)."""
        if ownership not in self._changes:
            current_identities = ownership.identities.withColumnRenamed(
                "identity_id", "successor"
            )
            by_profile = self.ids.join(current_identities, "id_value", "left").groupBy(
                "identity_id", "profile_date"
            )
            successors = by_profile.agg(F.min("successor").alias("successor"))
            self._changes[ownership] = materialize(
                successors.filter("NOT successor <=> identity_id")
            )
        return self._changes[ownership]

    def remembered(
        self,
        ownership: Ownership,
        run_date: date,
        decay: Decay,
        transform: DataFrameTransform = _passthrough,
    ) -> DataFrame:
        """Return each profile's weights decayed to ``run_date``, keyed by its current ``identity_id``."""
        decay_sql = decay.faded_sql(
            "weight", f"greatest(datediff(DATE '{run_date}', profile_date), 0)"
        )
        decayed = (
            self.rows.filter("item = 'tag'")
            .withColumn("weight", expr(decay_sql))
            .filter(decay.survives_sql("weight"))
        )
        id_changes = self._successors(ownership).selectExpr(
            "identity_id", "struct(successor) AS change"
        )
        return transform(
            lookup_join(decayed, id_changes, "identity_id", "left")
            .selectExpr(
                "if(change IS NULL, identity_id, change.successor) AS identity_id",
                "tag",
                "weight",
            )
            .filter("identity_id IS NOT NULL")
        )

    def ownerless(self, ownership: Ownership) -> DataFrame:
        """Return the ``profile`` id and date of each profile with no remaining ids. Only a denylist can cause this."""
        orphaned = (
            self._successors(ownership).filter("successor IS NULL")
            if ownership.denies_ids
            else self.rows.limit(0)
        )
        return orphaned.selectExpr("identity_id AS profile", "profile_date")

    def texts(self) -> DataFrame:
        """Return each profile's ``main_id`` and ``tags`` as ``tag:weight,tag:weight`` (sorted by tag, four decimals)."""
        entries_sql = "sort_array(collect_list(struct(tag, weight)))"
        tags_sql = f"array_join(transform({entries_sql}, it -> format_string('%s:%.4f', it.tag, it.weight)), ',') AS tags"
        return self.main_ids().join(
            self.weights().groupBy("identity_id").agg(expr(tags_sql)), "identity_id"
        )


History = TextProfiles | MergedProfiles


def stable_weight_sum() -> Column:
    """Sum ``weight`` deterministically, regardless of row order.

    Each weight is split into a multiple of 2^-20 and a small remainder. Both parts sum without rounding error.
    """
    quantized_sql = "if(weight < 1e9, rint(weight * 1048576) / 1048576, weight)"
    return expr(
        f"sum({quantized_sql}) + sum(if(weight < 1e9, weight - {quantized_sql}, 0))"
    )


def sum_tag_weights(weights: DataFrame) -> DataFrame:
    return weights.groupBy("identity_id", "tag").agg(
        stable_weight_sum().alias("weight")
    )


class HistoryMerge:
    """Resolves the ids of a log and a history together, so that existing and new identities are merged."""

    def __init__(
        self,
        log: DataFrame,
        history: History,
        link: LinkMode = "all_ids",
        denylist: DataFrame | None = None,
    ):
        self.log = log
        self.history = history
        self.tuples = distinct_id_tuples(log)
        self.ownership = resolve_ownership(
            build_id_graph(self.tuples).union(history.graph(denylist)), link, denylist
        )

    def _records(self, log: DataFrame) -> DataFrame:
        return self.ownership.screened(
            log.select("*", main_id(), id_values(distinct=False).alias("members"))
        )

    def _large_identities(self) -> DataFrame:
        """Return the hot identities, which have too many tags to aggregate in one task."""
        log_volumes = self._records(self.tuples).selectExpr(
            "main_id",
            f"{SAMPLE_WEIGHT_COLUMN} * {_TAGS_PER_ROW} AS {SAMPLE_WEIGHT_COLUMN}",
        )
        sample = sample_summary_keys(
            log_volumes.union(self.history.tag_volumes(self.ownership)), "main_id"
        )
        ids = self.ownership.identities.withColumnRenamed("id_value", "main_id")
        return detect_hot_keys(lookup_join(ids, sample, "main_id"), ["identity_id"])

    def weights(self, library: DataFrame, run_date: date, decay: Decay) -> DataFrame:
        """Sum the log's undecayed counts and the decayed historical weights per identity and tag.

        Rows and profiles are partitioned by identity first, so the tag aggregation needs no further shuffle.
        Only hot identities, such as that of a placeholder id, are aggregated by tag across tasks.
        """
        device_rows = repartition_for_parallelism(
            self._records(self.log).filter("main_id IS NOT NULL"), "log_id"
        )
        matched = self.ownership.owned(
            with_area(device_rows, library, self.tuples),
            keys_like=self._records(self.tuples),
        )
        hot_keys = broadcast(self._large_identities())
        num_partitions = estimate_explode_partitions(self.log, self.history.rows)

        def aggregate_weights(transform: DataFrameTransform) -> DataFrame:
            log_weights = explode_tags(transform(matched), ["identity_id"]).selectExpr(
                "identity_id", "tag", "1D AS weight"
            )
            return sum_tag_weights(
                log_weights.unionByName(
                    self.history.remembered(self.ownership, run_date, decay, transform)
                )
            )

        non_hot_weights = aggregate_weights(
            lambda rows: rows.join(hot_keys, "identity_id", "left_anti").repartition(
                num_partitions, "identity_id"
            )
        )
        if hot_keys.isEmpty():
            return non_hot_weights
        return non_hot_weights.union(
            aggregate_weights(
                lambda rows: rows.join(hot_keys, "identity_id", "left_semi")
            )
        )

    def profiles(self, library: DataFrame, run_date: date, decay: Decay) -> DataFrame:
        """Build the ``MERGED_PROFILES`` rows. The main id is chosen by best priority, then smallest value."""
        typed_ids = (
            explode_ids(self.tuples)
            .select("id_type", "id_value")
            .unionByName(self.history.typed_ids())
        )
        id_types = typed_ids.groupBy("id_value").agg(
            collect_set("id_type").alias("types")
        )
        ids = self.ownership.identities.join(id_types, "id_value", "left")
        ids = ids.withColumn("id_type", explode_outer("types")).drop("types")
        best_id = F.min(
            struct(id_type_priority("id_type"), "id_value", "id_type")
        ).alias("best")
        rows_by_item = {
            "main": ids.groupBy("identity_id")
            .agg(best_id)
            .select("identity_id", "best.id_type", "best.id_value"),
            "id": ids,
            "tag": self.weights(library, run_date, decay),
        }
        labeled = (
            rows.withColumn("item", lit(item)) for item, rows in rows_by_item.items()
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labeled
        )
        return combined.selectExpr("*", f"DATE '{run_date}' AS profile_date")

    def identity_sizes(self) -> DataFrame:
        """Count the distinct id values (``id_count``) and log rows (``log_rows``) of each identity."""
        id_counts = self.ownership.identities.selectExpr(
            "identity_id", "1 AS ids", "0 AS rows"
        )
        row_counts = self.ownership.owned(self._records(self.tuples)).selectExpr(
            "identity_id", "0", SAMPLE_WEIGHT_COLUMN
        )
        return (
            id_counts.union(row_counts)
            .groupBy("identity_id")
            .sum("ids", "rows")
            .toDF("identity_id", "id_count", "log_rows")
        )

    def rows_left_out(self) -> DataFrame:
        """Return the log rows that have no ids or only denied ids."""
        return self.ownership.ownerless(self._records(self.log)).select(
            *self.log.columns
        )

    def profiles_left_out(self) -> DataFrame:
        return self.history.ownerless(self.ownership)
