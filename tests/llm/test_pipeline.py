import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from filmloom.llm import queries, recipe
from filmloom.llm.token_store import TokenStore
from filmloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows, table, written_tables

CLEAN_DOCS = [
    (n, generate_text(n, 400), "en" if n % 10 else "de", f"src{n % 7}")
    for n in range(200)
]
# Synthetic low-quality, toxic and duplicate documents, plus one contaminated with the only benchmark item.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 400).upper().replace(" ", "!! "), "en", "src0")
    for n in range(200, 240)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 400)} nitwit", "en", "src0") for n in range(240, 280)
]
DUPLICATE_DOCS = [
    (300, *CLEAN_DOCS[1][1:]),
    (301, CLEAN_DOCS[2][1].replace(" ", "  "), *CLEAN_DOCS[2][2:]),
    CLEAN_DOCS[3],
]
BENCHMARK_ITEM = generate_text(999, 15)
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 400)} {BENCHMARK_ITEM}", "en", "src0")]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 500),
    (None, generate_text(600, 400)),
    (601, generate_text(601, 100_000)),
]


def write_tables(spark, folder, corpus):
    labels = [
        (doc_id, int(doc_id not in range(200, 240)), int(doc_id >= 240))
        for doc_id, *_ in corpus[:280]
        if doc_id % 4
    ]
    with_clashing_columns(documents(spark, corpus), "keep", "domain").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
    )


def collect_regular_doc_ids(docs):
    return sorted(doc_id for (doc_id,) in rows(docs.where("doc_id < 500"), "doc_id"))


def test_each_stage_removes_expected_documents(spark, folder):
    results = [queries.read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    _, filtered, deduplicated, decontaminated, mixed, tokenized = results
    assert all(
        docs.dtypes == documents(spark, []).dtypes
        for docs in (filtered, deduplicated, decontaminated, mixed)
    )
    assert collect_regular_doc_ids(filtered) == sorted([*range(200), 3, 300, 301, 400])
    assert collect_regular_doc_ids(deduplicated) == [
        *range(200),
        400,
    ] and collect_regular_doc_ids(decontaminated) == list(range(200))
    assert len(collect_regular_doc_ids(mixed)) > len(
        set(collect_regular_doc_ids(mixed))
    ) and set(collect_regular_doc_ids(mixed)) <= set(range(200))
    assert rows(tokenized, "doc_id") == rows(mixed, "doc_id")
    token_ids = TokenStore.open(tokenized.first().store).get(10).tolist()
    assert (
        Tokenizer.from_file(recipe.resolve_tokenizer_path()).decode(token_ids[:-1])
        == CLEAN_DOCS[10][1]
    )
    assert rows(corpus_pipeline.run(spark, folder).drop("store")) == rows(
        tokenized.drop("store")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder, name, stage):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_DOCS + EDGE_CASE_DOCS),
        "contaminated",
        "epoch",
        "domain",
        "store",
    )
    assert (None,) in rows(
        stage(spark, docs, folder), "doc_id"
    ) or name == "source_mixing"


def test_handles_empty_input(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.mixed_documents])
def test_line_dedup_and_mixing_plans_have_no_python_udfs_or_cross_joins(
    spark, folder, query
):
    with written_tables(spark) as intermediate_tables:
        result = query(spark, folder)
    plans = [get_physical_plan(df) for df in (*intermediate_tables, result)]
    assert len(plans) > 5
    assert not [
        plan
        for plan in plans
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if operator in plan
    ]
