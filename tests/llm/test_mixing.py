import random

import pytest
from pyspark.sql.functions import col

from filmloom.llm.mixing import Level, build_mixture, plan_budgets
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import records, rows, table

MIXTURE_LEVELS = [
    Level("domain", {"web": 3, "books": 1}),
    Level("lang"),
    Level("source"),
]
AVAILABLE_TOKENS = {
    "web/en/a": 1000,
    "web/en/b": 50,
    "web/de/c": 1000,
    "books/en/d": 40,
    "books/en/e": 1000,
}


def compute_leaf_budgets(
    spark, total_tokens, levels=MIXTURE_LEVELS, max_epochs=1, **overrides
):
    available_tokens = {
        path: overrides.get(path[-1], tokens)
        for path, tokens in AVAILABLE_TOKENS.items()
    }
    leaves = table(
        spark,
        "path array<string>, tokens long",
        [(path.split("/"), tokens) for path, tokens in available_tokens.items()],
    )
    return [
        budget
        for _, budget in sorted(
            (row.path[-1], row.budget)
            for row in plan_budgets(leaves, levels, total_tokens, max_epochs).collect()
        )
    ]


def test_shortfall_is_redistributed_to_siblings_first(spark):
    assert compute_leaf_budgets(spark, 800) == [250, 50, 300, 40, 160]


def test_exhausted_subtree_shortfall_propagates_up_one_level_at_a_time(spark):
    assert compute_leaf_budgets(spark, 800, a=100) == [100, 50, 450, 40, 160]
    assert compute_leaf_budgets(spark, 800, a=100, c=200) == [100, 50, 200, 40, 410]


def test_max_epochs_caps_budget_and_zero_weight_excludes_subtree(spark):
    assert compute_leaf_budgets(spark, 800, max_epochs=2.5) == [175, 125, 300, 100, 100]
    levels = [
        MIXTURE_LEVELS[0],
        Level("lang", {("web", "en"): 0}),
        Level("source", {"d": 0}),
    ]
    assert compute_leaf_budgets(spark, 10**12, levels) == [0, 0, 1000, 0, 1000]
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})


def test_each_leaf_selects_longest_prefix_within_budget(large_scale):
    rng = random.Random(0)
    corpus = [
        (
            doc_id,
            generate_text(doc_id, rng.randint(1, 30)),
            rng.choice("eeeed"),
            rng.choice(["hot"] * 8 + ["b", None]),
        )
        for doc_id in range(6000)
    ]
    docs = documents(large_scale, corpus)
    levels = [Level("lang", {"e": 2}), Level("source")]
    mixture = build_mixture(docs, levels, max_epochs=3, seed=7)
    candidates = records(
        build_mixture(
            docs, levels, total_tokens=10**9, max_epochs=3, seed=7
        ).documents.drop("text")
    )
    assert len(candidates) == 3 * len(corpus)
    remaining_budget = {tuple(row.path): row.budget for row in mixture.plan.collect()}
    assert sum(remaining_budget.values()) == pytest.approx(
        sum(len(text.split()) for _, text, *_ in corpus), abs=3
    )
    expected = []
    for row in sorted(candidates, key=lambda row: (row["epoch"], row["draw"])):
        remaining_budget[row["lang"], row["source"]] -= row["n_tokens"]
        expected += [(row["doc_id"], row["epoch"])] * (
            remaining_budget[row["lang"], row["source"]] >= 0
        )
    assert sorted(rows(mixture.documents, "doc_id", "epoch")) == sorted(expected)
    assert sorted(
        rows(
            build_mixture(docs, levels, max_epochs=3, seed=8).documents,
            "doc_id",
            "epoch",
        )
    ) != sorted(expected)


def test_handles_edge_case_rows(large_scale):
    corpus = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (4, "a\tb c"),
        (4, "a\tb c"),
        (5, generate_text(0, 300_000), "x", '"]'),
    ]
    docs = with_clashing_columns(
        documents(large_scale, corpus), "epoch", "n_tokens", "leaf"
    )
    selected = build_mixture(docs, MIXTURE_LEVELS[1:], total_tokens=10**9).documents
    assert_clashing_columns_preserved(selected)
    expected = [(None, 2), (4, 3), (4, 3), (5, 300_000)]
    assert rows(selected.select("epoch", "doc_id", "n_tokens")) == [
        (epoch, *row) for epoch in (0, 1) for row in expected
    ]


def test_handles_precomputed_token_counts_and_empty_input(spark):
    docs = documents(spark, [(doc_id, None, "en", "a", 10) for doc_id in range(20)])
    assert (
        build_mixture(
            docs, MIXTURE_LEVELS[1:], total_tokens=79, tokens=col("n_chars")
        ).documents.count()
        == 7
    )
    assert rows(build_mixture(documents(spark, []), MIXTURE_LEVELS[1:]).documents) == []
