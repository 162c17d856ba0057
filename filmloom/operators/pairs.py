"""Find recurring pairs: a left and a right member that co-occur on several scored items.

The input is a materialized table with one row per ``item``, ``member`` and side (``is_left``). Its other columns
describe the item: an integer ``score``, a ``period`` and any columns that the strata are derived from.

Members with too few items are dropped first, and the rest are joined to their totals before pairing. When a Bloom
filter can avoid that shuffle, the totals are joined to the few recurring pairs instead. Intermediate pairs are never
materialized. Only opposite sides of the same item are joined, and hot items are not expanded into a full cross product.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from filmloom.operators.joins import (
    can_bloom_filter,
    find_hot_keys,
    lookup_join,
    salted_join,
    apply_bloom_filter,
)
from filmloom.operators.reshape import union_all
from filmloom.sources.scratch import materialize, materialize_unless_small
from filmloom.sources.sizes import with_join_hint, is_small, shuffle_partitions

# An item with more left-right combinations than this is treated as hot.
HOT_ITEM_THRESHOLD = 10_000
SIDES = ("left", "right")
TOTAL_COLUMNS = tuple(
    f"{side}_{measure}" for side in SIDES for measure in ("n", "total")
)


def _select_side(members: DataFrame, side: str) -> DataFrame:
    """Select one side's rows and name the member columns after it. Only the right side keeps the item attributes."""
    renames = {"member": side} | {
        name: f"{side}_{name}" for name in ("n", "total", "regular")
    }
    side_df = (
        members.filter(col("is_left") == (side == "left"))
        .drop("is_left")
        .withColumnsRenamed(renames)
    )
    return side_df.drop("score", "period") if side == "left" else side_df


def _find_hot_items(
    members: DataFrame, item_keys: Sequence[str], limit: int
) -> DataFrame:
    """Return each hot item with the number of salt buckets (``ways``) to spread its pairs across."""
    n_left, n_right = (
        greatest(count_if(col("is_left") == is_left), lit(1))
        for is_left in (True, False)
    )
    pair_counts = (
        members.groupBy(*item_keys)
        .agg((n_left * n_right).alias("size"))
        .filter(col("size") > limit)
    )
    num_salts = least(
        ceil(col("size") / limit), lit(shuffle_partitions(members.sparkSession))
    )
    return pair_counts.select(*item_keys, num_salts.alias("ways"))


def _non_hot_cooccurrences(members: DataFrame, item_keys: Sequence[str]) -> DataFrame:
    return _select_side(members, "right").join(
        with_join_hint(_select_side(members, "left")), list(item_keys)
    )


def _hot_cooccurrences(
    members: DataFrame, strata: Sequence[str], non_hot_pairs: DataFrame, min_joint: int
) -> DataFrame:
    """Return only those co-occurrences on hot items that can belong to a recurring pair.

    Either both members are frequent (``regular``), with at least ``min_joint`` hot items each, or the pair must
    also co-occur on a non-hot item. Only frequent members are paired exhaustively; for the other pairs, the
    shared hot items are looked up.
    """
    hot_df = members.filter(col("ways").isNotNull())
    member_keys = ["member", "is_left", *strata]
    frequent_flags = hot_df.groupBy(member_keys).agg(
        (count("*") >= min_joint).alias("regular")
    )
    left, right = (
        _select_side(lookup_join(hot_df, frequent_flags, member_keys), side)
        for side in SIDES
    )

    replicated_left = left.filter("left_regular").withColumn(
        "way", explode(sequence(lit(0), col("ways") - 1))
    )
    salted_right = right.filter("right_regular").withColumn(
        "way", pmod(xxhash64("right"), "ways")
    )
    # A small input can fan out into many pairs, so use all shuffle partitions regardless of its size.
    keys = ["item", *strata, "way"]
    frequent_member_pairs = salted_right.repartition(
        shuffle_partitions(members.sparkSession), *keys
    ).join(replicated_left.drop("ways"), keys)

    # Infrequent members have few hot items, so join each pair on its infrequent member first.
    def join_hot_items(side_df: DataFrame, side: str) -> DataFrame:
        known_pairs = non_hot_pairs.select(*SIDES, *strata).distinct()
        infrequent_df = side_df.filter(~col(f"{side}_regular"))
        hot_keys = find_hot_keys(_select_side(members, side), side)
        return salted_join(
            known_pairs, infrequent_df.drop("ways"), [side, *strata], hot=hot_keys
        )

    from_left = join_hot_items(left, "left").join(right, ["item", "right", *strata])
    from_right = join_hot_items(right, "right").join(
        left.filter("left_regular"), ["item", "left", *strata]
    )
    return union_all([frequent_member_pairs, from_left, from_right]).select(
        *non_hot_pairs.columns
    )


def find_cooccurrences(
    members: DataFrame,
    strata: Sequence[str],
    min_joint: int,
    crowd_limit: int = HOT_ITEM_THRESHOLD,
) -> DataFrame:
    """Return one row per ``left``, ``right`` and shared item for every pair that may share ``min_joint`` items."""
    item_keys = ["item", *strata]
    hot_items = _find_hot_items(members, item_keys, crowd_limit)
    if hot_items.isEmpty():
        return _non_hot_cooccurrences(members, item_keys)
    tagged_df = materialize(
        lookup_join(
            members, materialize_unless_small(hot_items, "crowded"), item_keys, "left"
        ),
        "marked-members",
    )
    non_hot_pairs = _non_hot_cooccurrences(
        tagged_df.filter(col("ways").isNull()).drop("ways"), item_keys
    )
    return non_hot_pairs.unionByName(
        _hot_cooccurrences(tagged_df, strata, non_hot_pairs, min_joint)
    )


def _aggregate_pair_totals(
    cooccurrences: DataFrame, pair_keys: Sequence[str], with_debut: bool
) -> DataFrame:
    """Aggregate co-occurrences per pair. First-period totals (``with_debut``) require an extra aggregation."""
    period_bounds = F.min("period").alias("first_period"), F.max("period").alias(
        "last_period"
    )
    totals = count("*").alias("n_joint"), F.sum("score").alias("joint_total")
    if not with_debut:
        return cooccurrences.groupBy(*pair_keys).agg(*totals, *period_bounds)
    per_period = cooccurrences.groupBy(*pair_keys, "period").agg(*totals)
    return per_period.groupBy(*pair_keys).agg(
        F.sum("n_joint").alias("n_joint"),
        F.sum("joint_total").alias("joint_total"),
        *period_bounds,
        min_by("n_joint", "period").alias("n_debut"),
        min_by("joint_total", "period").alias("debut_total"),
    )


def find_recurring_pairs(
    members: DataFrame,
    min_joint: int,
    strata: Mapping[str, Column] | None = None,
    allow_self: bool = False,
    crowd_limit: int = HOT_ITEM_THRESHOLD,
    *,
    min_apart: int = 0,
    admit: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    with_debut: bool = False,
) -> DataFrame:
    """Find the pairs in each stratum with at least ``min_joint`` shared items and ``min_apart`` other items each.

    ``strata`` maps names to expressions over an item's columns; use ``explode`` to put an item in several strata.
    ``admit`` filters a table with one row per ``member``, side and stratum to the members eligible for pairing.
    Returns the strata with ``left``, ``right``, ``n_joint``, ``joint_total``, ``first_period`` and
    ``last_period``. For each side, ``SIDE_n_apart`` and ``SIDE_total_apart`` cover the member's other items
    in the stratum, computed by subtracting the shared items from the member's totals. ``with_debut`` adds
    ``n_debut`` and ``debut_total`` for the shared items in the pair's first period.
    """
    strata = dict(strata or {})
    member_keys = ["member", "is_left", *strata]
    stratified_df = members.withColumns(strata).select(
        "item", *member_keys, "score", "period"
    )
    totals = stratified_df.groupBy(member_keys).agg(
        count("*").alias("n"), F.sum("score").alias("total")
    )
    totals = materialize_unless_small(
        admit(totals.filter(col("n") >= min_joint + min_apart)), "member-totals"
    )
    eligible_df = totals.select(member_keys)
    use_bloom_filter = not is_small(totals) and can_bloom_filter(
        stratified_df, eligible_df
    )
    candidates = materialize(
        (
            apply_bloom_filter(stratified_df, eligible_df)
            if use_bloom_filter
            else lookup_join(stratified_df, totals, member_keys)
        ),
        "likely-members",
    )
    cooccurrences = find_cooccurrences(candidates, list(strata), min_joint, crowd_limit)
    if not allow_self:
        cooccurrences = cooccurrences.filter(col("left") != col("right"))
    pair_totals = _aggregate_pair_totals(
        cooccurrences,
        [*strata, *SIDES, *(() if use_bloom_filter else TOTAL_COLUMNS)],
        with_debut,
    )
    pairs = pair_totals.filter(col("n_joint") >= min_joint)
    if use_bloom_filter:
        for side in SIDES:
            pairs = lookup_join(
                pairs,
                _select_side(totals, side),
                [side, *strata],
                source=_select_side(candidates, side),
            )
    apart_cols = {
        f"{side}_n_apart": col(f"{side}_n") - col("n_joint") for side in SIDES
    }
    apart_cols |= {
        f"{side}_total_apart": col(f"{side}_total") - col("joint_total")
        for side in SIDES
    }
    meets_min_apart = least("left_n_apart", "right_n_apart") >= min_apart
    return (
        pairs.withColumns(apart_cols)
        .select(*pair_totals.drop(*TOTAL_COLUMNS).columns, *apart_cols)
        .filter(meets_min_apart)
    )
