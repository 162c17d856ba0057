import pytest
from pyspark.sql import functions as F

from filmloom.llm.quality import co_train, score_quality
from filmloom.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import records, rows, sample_dir, table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_held_out_accuracy_and_calibration(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = F.hash("doc_id") % 5 == 0
    predictions = records(
        score_quality(docs, labels.filter(~is_held_out))
        .join(labels.filter(is_held_out), "doc_id")
        .drop("text")
    )

    def compute_keep_rate(**label_filter):
        keep_flags = [
            row["keep"] for row in predictions if label_filter.items() <= row.items()
        ]
        return sum(keep_flags) / len(keep_flags)

    assert (
        compute_keep_rate(quality=1, toxic=0) > 0.985
        and compute_keep_rate(quality=0) < 0.02
        and compute_keep_rate(toxic=1) < 0.1
    )
    # Low-quality documents in the sample can be labeled toxic without containing any toxic terms.
    for target, eval_rows in (
        ("quality", predictions),
        ("toxic", [row for row in predictions if row["quality"]]),
    ):
        assert (
            sum((row[f"{target}_score"] - row[target]) ** 2 for row in eval_rows)
            / len(eval_rows)
            < 0.02
        )


def test_co_training_learns_unlabeled_pattern_from_other_view(spark):
    """Labeled spam contains "cheap". Unlabeled spam from the same source contains "jackpot", as does spam from another."""
    keyword_sources = [
        ("essay", "library"),
        ("cheap", "farm"),
        ("jackpot", "farm"),
        ("essay", "library"),
    ]
    corpus = [
        (
            n,
            f"{generate_text(n, 60)} {keyword_sources[n % 4][0]}",
            "en",
            keyword_sources[n % 4][1],
        )
        for n in range(1200)
    ]
    docs = documents(
        spark, [*corpus, (5000, f"{generate_text(0, 60)} jackpot", "en", "elsewhere")]
    )
    labels = table(
        spark, LABELS_SCHEMA, [(n, 1 - n % 4) for n in range(1200) if n % 4 < 2]
    )
    baseline, co_trained = (
        co_train(docs, labels, ["quality"], rounds=rounds, confidence=0.9)
        for rounds in (0, 2)
    )
    baseline_score, co_trained_score = (
        model.score(docs.filter("doc_id = 5000")).first()["quality_content"]
        for model in (baseline, co_trained)
    )
    assert baseline_score > 0.2 and co_trained_score < 0.05
    assert (
        min(co_trained.classifiers["quality"].pseudo_labels.values())
        > 0
        == max(baseline.classifiers["quality"].pseudo_labels.values())
    )


def test_handles_edge_case_rows_and_labels(large_scale):
    # Every fourth document is synthetic low-quality text: uppercase with exclamation marks.
    regular_rows = [
        (
            n,
            (
                generate_text(n, 40)
                if n % 4
                else generate_text(n, 40).upper().replace(" ", "!! ")
            ),
            "en",
            "a",
        )
        for n in range(200)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, generate_text(1, 40)),
        (2000, generate_text(2, 400_000)),
        regular_rows[0],
        regular_rows[0],
    ]
    labels = [
        *((n, int(n % 4 > 0), 0) for n in range(100)),
        (1, 0, None),
        (2, None, None),
        (None, 0, 1),
        (9999, 0, 1),
    ]
    docs = with_clashing_columns(
        documents(large_scale, regular_rows + edge_case_rows),
        "keep",
        "quality",
        "quality_score",
    )
    scored = score_quality(docs, table(large_scale, LABELS_SCHEMA, labels), rounds=1)
    assert_clashing_columns_preserved(scored)
    predictions = rows(scored.select("doc_id", "keep", "quality_score"))
    assert len(predictions) == len(regular_rows + edge_case_rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    rejected_ids = sorted(
        doc_id
        for doc_id, keep, _ in predictions
        if not keep and doc_id not in range(1000, 2000)
    )
    assert rejected_ids == [0, 0, *range(0, 200, 4)]


@pytest.mark.parametrize("n_docs", [0, 5])
def test_keeps_all_documents_when_labels_are_empty(spark, n_docs):
    scored = score_quality(
        documents(spark, [(n, generate_text(n, 9)) for n in range(n_docs)]),
        table(spark, LABELS_SCHEMA, []),
        rounds=1,
    )
    assert (
        rows(scored, "keep", "quality_score", "toxic_score")
        == [(True, 0.5, 0.5)] * n_docs
    )
