"""Join operators must match a plain join, regardless of the strategy selected for their input sizes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    md5,
    spark_partition_id,
    when,
)

from filmloom.operators.joins import (
    semi_join,
    materialize_and_join,
    find_hot_keys,
    drop_orphans,
    lookup_join,
    find_missing_ids,
    salted_join,
    apply_bloom_filter,
)
from filmloom.plans.catalog import join_titles
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import estimated_bytes
from tests.support import (
    get_physical_plan,
    rows,
    session_with_broadcast_threshold,
    table,
)

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture(scope="module")
def lopsided(large_scale):
    """A skewed table of 9,000 rows: one hot key accounts for a third of them, and some keys are null."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 100 != 1, concat(lit("k"), col("id") % 500)
    )
    return materialize(large_scale.range(9000).withColumn("key", key), "lopsided")


@pytest.fixture(scope="module")
def labels(large_scale):
    """A lookup table, larger in bytes than ``lopsided``, with one row for the hot key and every second key."""
    key = when(col("id") == 0, "hot").otherwise(concat(lit("k"), col("id") * 2))
    return materialize(
        large_scale.range(9000).select(key.alias("key"), md5(key).alias("label")),
        "labels",
    )


def reload_in_session(session, *materialized_dfs):
    return [session.read.parquet(*df.inputFiles()) for df in materialized_dfs]


def test_hot_keys_are_detected_only_in_large_skewed_inputs(spark, lopsided):
    assert find_hot_keys(lopsided, "key") == ["hot"]
    assert find_hot_keys(lopsided, "id") == []
    assert find_hot_keys(lopsided.limit(0), "key") == []
    assert find_hot_keys(lopsided.replace("hot", None), "key") == [None]
    assert find_hot_keys(spark.read.parquet(*lopsided.inputFiles()), "key") == []


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(large_scale, lopsided, how):
    right_df = table(
        large_scale,
        "key string, tag int",
        [("hot", 1), ("hot", 2), ("k7", 3), ("absent", 4), (None, 5)],
    )
    salted_df = salted_join(lopsided, right_df, "key", how, hot=["hot", "k8"])
    assert rows(salted_df) == rows(lopsided.join(right_df, "key", how))


@pytest.mark.parametrize("hot", ["hot", None])
def test_salting_distributes_hot_key_across_partitions(spark, lopsided, hot):
    session = session_with_broadcast_threshold(spark, -1)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.read.parquet(*lopsided.inputFiles()).replace("hot", hot)
    joined_df = salted_join(
        facts_df, facts_df.groupBy("key").count(), "key", "left", hot=[hot]
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key").eqNullSafe(hot)), F.sum("count")
    )
    assert max(row[1] for row in partition_counts_df.collect()) < 1200


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_respects_broadcast_threshold(spark, lopsided, labels, how):
    expected = rows(lopsided.join(labels, "key", how))
    key_bytes = estimated_bytes(lopsided.select("key"))
    for threshold, expect_shuffle, expect_salting in [
        (estimated_bytes(labels), False, False),
        (key_bytes, True, False),
        (1, True, True),
    ]:
        joined_df = lookup_join(
            *reload_in_session(
                session_with_broadcast_threshold(spark, threshold), lopsided, labels
            ),
            "key",
            how,
        )
        plan = get_physical_plan(joined_df)
        assert ("hashpartitioning" in plan, "_salt" in plan, "Broadcast" in plan) == (
            expect_shuffle,
            expect_salting,
            not expect_salting,
        )
        assert rows(joined_df) == expected


def test_lookup_join_pushes_semi_join_below_aggregation(spark, lopsided, labels):
    small_df, large_df = reload_in_session(
        session_with_broadcast_threshold(
            spark, estimated_bytes(lopsided.select("key"))
        ),
        lopsided,
        labels,
    )
    plan = get_physical_plan(
        lookup_join(small_df, large_df.dropDuplicates(["key"]), "key", "left")
    )
    assert plan.index("LeftSemi") > plan.rindex("Aggregate")


def test_left_side_is_materialized_only_when_right_side_is_large(
    spark, large_scale, lopsided, labels
):
    for session, expect_materialized in ((spark, False), (large_scale, True)):
        facts_df, lookup_df = reload_in_session(session, lopsided, labels)
        joined_df = materialize_and_join(
            facts_df.groupBy("key").count(), lookup_df, "key"
        )
        assert ("Aggregate" not in get_physical_plan(joined_df)) == expect_materialized
        assert rows(joined_df) == rows(
            facts_df.groupBy("key").count().join(lookup_df, "key")
        )


def test_semi_join_does_not_fan_out_on_duplicate_keys(any_scale):
    child_df = table(
        any_scale, "key string, n int", [("a", 1), ("a", 2), ("lost", 3), (None, 4)]
    )
    parent_df = table(any_scale, "parent string", [("a",), ("a",), ("b",), (None,)])
    assert rows(semi_join(child_df, "key", parent_df)) == [("a", 1), ("a", 2)]


def test_find_missing_ids_returns_bitmask_of_referencing_tables(spark):
    parent_df, first_child_df, second_child_df = (
        table(spark, "id string", [(value,) for value in ids])
        for ids in ("abb", "axxy", "yz")
    )
    assert rows(find_missing_ids(parent_df, [first_child_df, second_child_df])) == [
        ("x", 0b01),
        ("y", 0b11),
        ("z", 0b10),
    ]


def test_drop_orphans_removes_unmatched_and_null_keys(any_scale):
    child_df = table(
        any_scale,
        "id int, key string",
        [(1, "a"), (2, "a"), (3, "lost"), (4, None), (5, "b")],
    )
    parent_df = table(any_scale, "parent string", [("a",), ("a",), ("b",), (None,)])
    assert rows(drop_orphans(child_df, "key", parent_df, source=child_df)) == [
        (1, "a"),
        (2, "a"),
        (5, "b"),
    ]


@pytest.fixture(scope="module")
def credits_and_titles(spark):
    """40,000 credits and a title for every tenth id, with the broadcast threshold at half the titles' size."""
    ids_df = spark.range(40_000).withColumn("tconst", md5(col("id").cast("string")))
    materialized_dfs = materialize(ids_df, "credits"), materialize(
        ids_df.filter("id % 10 = 0").select("tconst"), "titles"
    )
    return reload_in_session(
        session_with_broadcast_threshold(
            spark, estimated_bytes(materialized_dfs[1]) // 2
        ),
        *materialized_dfs,
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(credits_and_titles):
    retained_ids = {
        row_id for row_id, _ in rows(apply_bloom_filter(*credits_and_titles))
    }
    assert set(range(0, 40_000, 10)) <= retained_ids and len(retained_ids) < 5_000


def test_bloom_filter_keeps_matches_when_key_types_differ(spark):
    ids_df = spark.range(100)
    assert (
        apply_bloom_filter(ids_df, ids_df.select(col("id").cast("int"))).count() == 100
    )


def test_join_titles_prefilters_credits_before_shuffle(credits_and_titles):
    joined_df = join_titles(*credits_and_titles)
    assert (
        "LeftSemi"
        in get_physical_plan(joined_df).partition("Exchange hashpartitioning(tconst")[2]
    )
    assert sorted(rows(joined_df, "id")) == [
        (row_id,) for row_id in range(0, 40_000, 10)
    ]
