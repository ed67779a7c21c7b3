"""Match records (log rows or stored profiles) to identities by their id list, which starts with the main id."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, when

from tagloom.operators.identity import join_identity, link_all_ids, link_main_ids
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

LinkMode = Literal["all_ids", "main_ids"]
_LINKERS = {"all_ids": link_all_ids, "main_ids": link_main_ids}

# Denylists up to this size are applied as an inline filter, without a shuffle. Longer ones are joined.
SHORT_DENYLIST = 1000


def _filter_allowed_members(denied_values: tuple[str, ...]) -> Column:
    return F.filter("members", lambda value: ~value.isin(*denied_values))


@dataclass(frozen=True)
class Ownership:
    """Maps records to ``identities``, which holds every resolved ``id_value``, excluding ids via ``denied`` or ``lists``.

    Records must have ``members``, with the first member as ``main_id``, and be passed through ``screened``.
    The join key is ``main_id``, except with a long denylist, where it is the whole ``members`` list.
    """

    identities: DataFrame
    lists: DataFrame | None = None
    denied: tuple[str, ...] = ()

    @property
    def denies_ids(self) -> bool:
        return self.lists is not None or bool(self.denied)

    def screened(self, records: DataFrame) -> DataFrame:
        """Replace each ``main_id`` in ``denied`` with the first allowed member, to avoid shuffling the id list."""
        if not self.denied:
            return records
        main_id = col("main_id")
        fallback_id = when(
            main_id.isin(*self.denied), get(_filter_allowed_members(self.denied), 0)
        )
        return records.withColumn("main_id", fallback_id.otherwise(main_id))

    def owned(
        self, records: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Return the records that have at least one allowed id, with ``identity_id`` added."""
        if self.lists is None:
            return join_identity(records, self.identities, keys_like=keys_like)
        return lookup_join(
            records,
            self.lists.filter("identity_id IS NOT NULL"),
            "members",
            keys_like=keys_like,
        )

    def ownerless(self, records: DataFrame) -> DataFrame:
        """Return the records that have no allowed id."""
        if self.lists is None:
            return records.filter("main_id IS NULL")
        return lookup_join(
            records,
            self.lists.filter("identity_id IS NULL").select("members"),
            "members",
            "left_semi",
        )


def resolve_ownership(
    graph: DataFrame, link: LinkMode = "all_ids", denylist: DataFrame | None = None
) -> Ownership:
    """Resolve identities from the records' ``members``, linking all ids or only main ids and ignoring denied values."""
    denylist_head = (
        []
        if denylist is None
        else denylist.select("id_value").dropna().take(SHORT_DENYLIST + 1)
    )
    if len(denylist_head) <= SHORT_DENYLIST:
        denied_values = tuple(row.id_value for row in denylist_head)
        filtered_graph = (
            graph.select(_filter_allowed_members(denied_values).alias("members"))
            if denied_values
            else graph
        )
        return Ownership(_LINKERS[link](filtered_graph), denied=denied_values)
    id_lists = materialize(graph.distinct())
    exploded = id_lists.selectExpr("members", "explode(members) AS id_value")
    denylist_matches = lookup_join(
        exploded, denylist.select("id_value"), "id_value", "left_semi"
    )
    denied_members = denylist_matches.groupBy("members").agg(
        collect_set("id_value").alias("denied")
    )
    allowed_sql = "array_except(members, coalesce(denied, array())) AS allowed"
    id_lists = materialize(
        id_lists.join(denied_members, "members", "left").selectExpr(
            "members", allowed_sql
        )
    )
    identities = _LINKERS[link](id_lists.selectExpr("allowed AS members"))
    resolved_lists = join_identity(
        id_lists.selectExpr("members", "get(allowed, 0) AS main_id"), identities, "left"
    )
    return Ownership(
        identities, materialize(resolved_lists.select("members", "identity_id"))
    )
