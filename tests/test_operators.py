"""Test operators against brute-force reference implementations on small random inputs."""

import random
from collections import Counter, defaultdict
from contextlib import closing
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, explode, lit, when

from filmloom.operators import ranking, regression
from filmloom.operators.cleaning import deduplicate_table
from filmloom.operators.distributions import (
    Bin,
    histogram,
    interpolated_quantile,
    quantile_bin,
    rank_distinct_values,
)
from filmloom.operators.graphs import (
    resolve_chain_ends,
    connected_components,
    follow_pointers,
    to_undirected_edges,
)
from filmloom.operators.joins import CachedJoinSide
from filmloom.operators.outliers import flag_outliers, group_statistics
from filmloom.operators.pairs import find_cooccurrences, find_recurring_pairs
from filmloom.operators.quality import aggregate_key_groups
from filmloom.operators.regression import fit_additive_effects
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import CREDITS
from tests.support import (
    get_physical_plan,
    records,
    rows,
    session_with_broadcast_threshold,
    table,
)

MEMBERS_SCHEMA = "item string, member string, is_left boolean, score int, period int, strata array<int>"


@pytest.fixture(scope="module")
def numbered_rows():
    """Credit rows with some duplicate keys, whose ``ordering`` values include null and both int32 bounds."""
    rng = random.Random(3)
    orderings = [None, -(2**31), -65, -64, -1, 0, 1, 63, 64, 65, 128, 2**31 - 1]
    keys = list(product([None, *(f"tt{n}" for n in range(300))], orderings))
    keys += rng.choices(keys[:60], k=90)
    return [(*key, f"nm{rng.getrandbits(64)}", None, None, None) for key in keys]


def test_bitmaps_count_duplicate_rows_exactly(spark, numbered_rows):
    groups_df = aggregate_key_groups(
        table(spark, CREDITS.schema, numbered_rows), CREDITS
    )
    expected = Counter(row[0] for row in numbered_rows) - Counter(
        key[0] for key in {row[:2] for row in numbered_rows}
    )
    assert (
        dict(rows(groups_df.filter("surplus > 0").groupBy("tconst").sum("surplus")))
        == expected
    )


@pytest.mark.parametrize(
    ("limit", "bypasses_shuffle"), [(-1, False), (10_000, True), (10**7, False)]
)
def test_deduplication_keeps_smallest_row_per_key(
    spark, numbered_rows, limit, bypasses_shuffle
):
    credits_df = materialize(
        table(
            session_with_broadcast_threshold(spark, limit),
            CREDITS.schema,
            numbered_rows,
        ),
        "credits",
    )
    deduplicated_df = deduplicate_table(credits_df, CREDITS)
    assert ("LeftAnti" in get_physical_plan(deduplicated_df)) == bypasses_shuffle
    expected = {
        row[:2]: row
        for row in sorted(numbered_rows, key=lambda row: row[2], reverse=True)
    }
    assert Counter(rows(deduplicated_df)) == Counter(expected.values())


@pytest.mark.parametrize("n", [3, ranking.RANK_PUSHDOWN_LIMIT + 1])
def test_top_per_group(spark, n):
    numbers_df = spark.range(4000).withColumn("odd", col("id") % 2)
    top_df = ranking.top_per_group(numbers_df, ["odd"], [desc("id")], n)
    expected = [
        (value, value % 2, (3999 - value) // 2 + 1)
        for value in range(4000 - 2 * n, 4000)
    ]
    assert sorted(rows(top_df)) == expected


def test_latest_per_key_preserves_null_in_latest_record(spark):
    log_df = table(
        spark,
        "position int, key string, value string",
        [(1, "a", "x"), (3, "a", None), (2, None, "y")],
    )
    assert rows(ranking.latest_per_key(log_df, "key", "position")) == [
        (2, None, "y"),
        (3, "a", None),
    ]


def test_histogram_edges_and_empty_bins(spark):
    values_df = table(
        spark, "x double", [(0.0,), (1.0,), (2.0,), (2.0,), (9.0,), (None,)]
    )
    bins = [
        Bin("both", 0, 1, "[]"),
        Bin("right", 1, 2, "(]"),
        Bin("left", 2, 9, "[)"),
        Bin("none", 0, 1, "()"),
    ]
    assert rows(histogram(values_df, "x", bins, "n"), "bin_no", "n") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
    ]
    assert rows(histogram(values_df.limit(0), "x", bins, "n"), "n") == [(0,)] * 4


@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_exact_quantiles_and_bins_match_numpy(spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([0.0, 0.5, rng.gauss(0, 1e-5), rng.gauss(0, 50)])
        for _ in range(size)
    ]
    ranked_df = rank_distinct_values(
        table(spark, "x double", [(value,) for value in [*values, None]]), "x"
    )
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    quantiles = ranked_df.agg(
        *(interpolated_quantile("x", probability) for probability in probabilities)
    ).first()
    assert list(quantiles) == pytest.approx(np.quantile(values, probabilities))
    edges = np.quantile(values, [0.25, 0.5, 0.75])
    assert dict(ranked_df.select("x", quantile_bin(4)).collect()) == {
        x: 1 + int((x > edges).sum()) for x in values
    }


def test_outlier_detection_boundary_cases(any_scale):
    groups = {
        "exactly three": [100] * 17 + [93, 107],
        "constant": [90] * 5,
        "alone": [70],
        "long": [*range(90, 130), 400],
    }
    data = [
        (group, n, value)
        for group, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = table(any_scale, "g string, id int, x int", data)
    stats_df = group_statistics(df, "g", "x")
    assert {row["g"]: row["std"] for row in records(stats_df)} == pytest.approx(
        {
            group: np.std(values, ddof=1) if len(values) > 1 else None
            for group, values in groups.items()
        }
    )
    outliers = rows(
        flag_outliers(df, stats_df, "g", "x", 3.0), "g", "x", "z_outlier", "iqr_outlier"
    )
    assert outliers == [
        ("exactly three", 107, False, True),
        ("exactly three", 93, False, True),
        ("long", 400, True, True),
    ]


def brute_force_pairs(members, min_joint, allow_self):
    items_by_member = defaultdict(dict)
    for item, member, is_left, score, period, strata in members:
        for stratum in strata:
            items_by_member[stratum, is_left, member][item] = (score, period)
    pairs = []
    for (stratum, is_left, left), (other_stratum, other_is_left, right) in product(
        items_by_member, repeat=2
    ):
        left_items, right_items = (
            items_by_member[stratum, is_left, left],
            items_by_member[other_stratum, other_is_left, right],
        )
        joint_items = [left_items[item] for item in left_items if item in right_items]
        if (
            is_left
            and not other_is_left
            and stratum == other_stratum
            and len(joint_items) >= min_joint
        ):
            joint_score, periods = sum(score for score, _ in joint_items), [
                period for _, period in joint_items
            ]
            exclusive_stats = [
                len(side) - len(joint_items) for side in (left_items, right_items)
            ]
            exclusive_stats += [
                sum(score for score, _ in side.values()) - joint_score
                for side in (left_items, right_items)
            ]
            pairs.append(
                (
                    stratum,
                    left,
                    right,
                    len(joint_items),
                    joint_score,
                    min(periods),
                    max(periods),
                    *exclusive_stats,
                )
            )
    return sorted(pair for pair in pairs if allow_self or pair[1] != pair[2])


@pytest.mark.parametrize(
    ("min_joint", "crowd_limit", "allow_self"),
    [(2, 10_000, False), (1, 6, True), (3, 6, False)],
)
def test_recurring_pairs_with_and_without_high_fanout_items(
    large_scale, min_joint, crowd_limit, allow_self
):
    rng = random.Random(min_joint)
    members = [
        (
            f"i{item}",
            f"p{member}",
            is_left,
            10 + item,
            1990 + item % 7,
            list(range(item % 2 + 1)),
        )
        for item in range(45)
        for is_left in (True, False)
        for member in rng.sample(range(12), 6 if item < 6 else rng.randrange(3))
    ]
    members_df = materialize(table(large_scale, MEMBERS_SCHEMA, members), "members")
    pairs_df = find_recurring_pairs(
        members_df, min_joint, {"stratum": explode("strata")}, allow_self, crowd_limit
    )
    expected = brute_force_pairs(members, min_joint, allow_self)
    assert expected and sorted(rows(pairs_df)) == expected


def test_single_high_fanout_item_avoids_cross_product(spark):
    """A cross product on the "giant" item would yield 2.5 billion rows; that item alone cannot make a pair recur."""
    people_df = spark.range(100_000).selectExpr(
        "string(id) AS member", "id % 2 = 0 AS is_left"
    )
    members_df = people_df.withColumns({"score": lit(50), "period": lit(2000)})
    second_item = when(col("member").isin("0", "1"), "shared").otherwise(col("member"))
    members_df = members_df.withColumn(
        "item", explode(array(lit("giant"), second_item))
    )
    materialized_df = materialize(members_df, "members")
    assert rows(
        find_recurring_pairs(materialized_df, 2), "left", "right", "n_joint"
    ) == [("0", "1", 2)]


def test_many_high_fanout_items_avoid_cross_product(large_scale):
    """Each of 1,200 items has 11 members per side, only one of which appears in other items."""
    memberships_df = large_scale.range(1_200 * 22).selectExpr(
        "id div 22 AS item", "id % 2 = 0 AS is_left", "id % 22 < 2 AS stays", "id"
    )
    members_df = materialize(
        memberships_df.selectExpr("item", "if(stays, -1, id) AS member", "is_left"),
        "members",
    )
    assert rows(
        find_cooccurrences(members_df, [], 2, crowd_limit=100)
        .groupBy("left", "right")
        .count()
    ) == [(-1, -1, 1_200)]


def walk_pointer_chain(pointers, node, max_hops):
    hops = 0
    while pointers.get(node) is not None and hops < max_hops:
        node, hops = pointers[node], hops + 1
    return node, hops


def test_resolve_chain_ends_handles_long_chains_and_cycles(any_scale):
    pointers = {f"c{n}": f"c{n + 1}" for n in range(21)} | {
        f"fan{n}": "c9" for n in range(30)
    }
    pointers |= {"self": "self", "a": "b", "b": "c", "c": "a", "into": "b"}
    chain_ends = {node: walk_pointer_chain(pointers, node, 99) for node in pointers}
    expected = {
        node: (None, None) if hops == 99 else (end, hops)
        for node, (end, hops) in chain_ends.items()
    }
    result_df = resolve_chain_ends(
        table(any_scale, "node string, target string", list(pointers.items()))
    )
    assert {node: (end, hops) for node, end, hops in rows(result_df)} == expected


@pytest.mark.parametrize("max_hops", [1, 2, 3])
def test_follow_pointers_respects_max_hops(any_scale, max_hops):
    pointers = {
        "a": "b",
        "b": "c",
        "c": "d",
        "dead": "nowhere",
        "loop": "loop",
        "via": "dead",
    }
    result_df = follow_pointers(
        table(any_scale, "node string, target string", list(pointers.items())), max_hops
    )
    assert rows(result_df) == sorted(
        (node, *walk_pointer_chain(pointers, node, max_hops)) for node in pointers
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    subgraphs = [
        [(f"path{n:03}", f"path{n + 1:03}") for n in range(120)],
        [("star", f"ray{n}") for n in range(40)],
        [("x", "y"), ("y", "x"), ("y", "z"), ("z", "x"), ("x", "x")],
    ]
    edges_df = table(
        spark,
        "a string, b string",
        [edge for subgraph in subgraphs for edge in subgraph],
    )
    expected = []
    for subgraph in subgraphs:
        degrees = Counter(
            node
            for edge in {frozenset(edge) for edge in subgraph}
            if len(edge) == 2
            for node in edge
        )
        expected += [
            (node, degree, min(degrees), len(degrees))
            for node, degree in degrees.items()
        ]
    components_df = connected_components(to_undirected_edges(edges_df, "a", "b"))
    assert rows(components_df, "node", "degree", "component", "size") == sorted(
        expected
    )
    assert (
        connected_components(to_undirected_edges(edges_df.limit(0), "a", "b")).count()
        == 0
    )


BLOCKS_SCHEMA = "block string, factor string, level string, response double, sign int"


def test_ridge_matches_closed_form_solution(large_scale):
    blocks = {
        "p": (["a", "b"], ["x", "y:1"], 8.0),
        "q": (["a"], ["y:1", "z"], 5.0),
        "unpaired": (["c"], [], 1.0),
    }
    block_rows = [
        (name, factor, level, response, 1)
        for name, (first_levels, second_levels, response) in blocks.items()
        for factor, levels in (("first", first_levels), ("second", second_levels))
        for level in levels
    ]
    block_rows += [("less", "first", "b", 8.0, -1), ("less", "second", "x", 8.0, -1)]
    effects_df = fit_additive_effects(
        table(large_scale, BLOCKS_SCHEMA, block_rows),
        ["first", "second"],
        penalty=0.5,
        tolerance=1e-12,
    )

    observed_pairs = [("a", "x"), ("a", "y:1"), ("b", "y:1"), ("a", "y:1"), ("a", "z")]
    levels = ["a", "b", "x", "y:1", "z"]
    design = np.array(
        [[level in pair for level in levels] for pair in observed_pairs], dtype=float
    )
    response = np.array([8, 8, 8, 5, 5]) - 6.8
    expected = np.linalg.solve(design.T @ design + 0.5 * np.eye(5), design.T @ response)
    assert rows(effects_df, "level", "n_observations") == list(
        zip(levels, design.sum(axis=0))
    )
    assert [
        effect for _, effect in rows(effects_df, "level", "effect")
    ] == pytest.approx(expected, abs=1e-5)


def test_ridge_converges_quickly_with_skewed_levels(spark, monkeypatch):
    rng, block_rows = random.Random(0), []
    for block in range(4_000):
        era = min(rng.randrange(8), rng.randrange(8))
        levels_by_factor = {
            "first": [rng.randrange(1_500)],
            "second": rng.sample(range(8_000), 5),
            "era": [era],
        }
        response = rng.gauss(6 + era / 4, 1)
        block_rows += [
            (str(block), factor, str(level), response, 1)
            for factor, levels in levels_by_factor.items()
            for level in levels
        ]
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 10)
    effects_df = fit_additive_effects(
        materialize(table(spark, BLOCKS_SCHEMA, block_rows), "blocks"),
        ["first", "second", "era"],
    )
    assert set(rows(effects_df, "factor", "level")) == {
        (factor, level) for _, factor, level, *_ in block_rows
    }


def test_cached_join_side_is_not_reshuffled(large_scale):
    skewed_rows = [(0 if n % 2 else n % 50, n) for n in range(400)] + [(None, 400)]
    lookup_df = table(
        large_scale, "key int, label int", [(key, -key) for key in range(40)]
    )
    with closing(
        CachedJoinSide(
            materialize(table(large_scale, "key int, n int", skewed_rows), "rows"),
            "key",
        )
    ) as cached_side:
        joined_df = cached_side.join(lookup_df)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert sorted(rows(joined_df, "n", "label")) == [
            (n, -key) for key, n in skewed_rows[:-1] if key < 40
        ]


def test_ridge_handles_constant_response_and_empty_input(spark):
    constant_df = table(
        spark,
        BLOCKS_SCHEMA,
        [("p", "first", "a", 7.1, 1), ("p", "second", "x", 7.1, 1)],
    )
    assert rows(fit_additive_effects(constant_df, ["first", "second"]), "effect") == [
        (0.0,),
        (0.0,),
    ]
    assert fit_additive_effects(constant_df.limit(0), ["first", "second"]).count() == 0
