import math
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from filmloom.llm import context_mixing, lm_scoring, recipe, storage
from filmloom.llm.context_mixing import BOUNDARY, Layout, OnlineLearner, Model
from filmloom.llm.lm_scoring import count_contexts, score_corpus, train_language_model
from filmloom.llm.texts import Texts
from filmloom.llm.unigrams import fit_unigrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import records, rows

SMALL_LAYOUT = Layout(table_bits=16)


def make_texts(*values):
    return Texts.of(pa.array(values, pa.string()))


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def model():
    learner = OnlineLearner(SMALL_LAYOUT)
    learner.learn(make_texts(*(generate_text(seed, 200) for seed in range(100))))
    return Model(SMALL_LAYOUT, learner.sums())


@pytest.mark.parametrize("order", [1, 4, 7])
def test_ngrams_cover_every_byte_and_end_marker_without_crossing_documents(order):
    texts = ["", "abcdefghij", "", "é"]
    padded = [
        bytes([BOUNDARY] * order) + text.encode() + bytes([BOUNDARY]) for text in texts
    ]
    expected = [
        int.from_bytes(text[i : i + order + 1], "little")
        for text in padded
        for i in range(len(text) - order)
    ]
    assert Layout((0, order)).grams(make_texts(*texts)).tolist() == expected


@pytest.mark.parametrize("context", [b"ba d", b"????"])
def test_next_byte_probabilities_sum_to_one(model, context):
    margins = model._margins(
        np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
            np.uint64,
        )
    )
    for weights in (context_mixing.FINAL_WEIGHTS, [0.7, -0.1, 0.2]):
        assert (1 / (1 + np.exp(-margins.astype(float) @ weights))).prod(
            axis=1
        ).sum() == pytest.approx(1, abs=1e-4)


def test_code_lengths_match_reference_loop(model):
    texts = [generate_text(900, 300), "", "QXZ!" * 200, generate_text(901, 5)]
    for text, actual_bits in zip(texts, model.code_lengths(make_texts(*texts))):
        weights = context_mixing.FINAL_WEIGHTS.astype(float)
        gradient = 0
        expected_bits = 0
        for n_bytes, byte_margins in enumerate(
            model._margins(SMALL_LAYOUT.grams(make_texts(text))), 1
        ):
            for bit_margins in byte_margins:
                probability = 1 / (1 + math.exp(-bit_margins @ weights))
                expected_bits = expected_bits - math.log2(probability)
                gradient = gradient + (1 - probability) * bit_margins
            if n_bytes % context_mixing.FINAL_STEP_BYTES == 0:
                max_step = context_mixing.FINAL_MAX_STEP
                weights = weights + np.clip(
                    context_mixing.FINAL_RATE * gradient, -max_step, max_step
                )
                gradient = 0
        assert actual_bits == pytest.approx(expected_bits, rel=1e-3)


def test_mixer_training_and_online_adaptation_reduce_code_length(model, monkeypatch):
    unseen_texts = make_texts(generate_text(1000, 2000), "so-ra 12, " * 1000)
    counts_only = np.zeros(SMALL_LAYOUT.size, np.float32)
    SMALL_LAYOUT.parts(counts_only)[0][:] = model.counts
    bits = model.code_lengths(unseen_texts)
    assert bits[0] < Model(SMALL_LAYOUT, counts_only).code_lengths(unseen_texts)[0]
    assert bits[0] < 8 * len(zlib.compress(generate_text(1000, 2000).encode(), 9))
    monkeypatch.setattr(context_mixing, "FINAL_RATE", 0)
    assert bits[1] < model.code_lengths(unseen_texts)[1]


def test_distributed_training_counts_match_local_training(spark, out):
    texts = [generate_text(seed, 50) for seed in range(30)]
    trained_model = train_language_model(
        documents(spark, enumerate(texts), 4), out, layout=SMALL_LAYOUT
    )
    local_learner = OnlineLearner(SMALL_LAYOUT)
    local_learner.learn(make_texts(*texts))
    assert np.array_equal(
        Model(SMALL_LAYOUT, storage.map_arrays(trained_model.path)["sums"]).counts,
        local_learner.counts,
    )


def test_hash_tables_scale_with_distinct_context_count(spark, out):
    # Synthetic random characters, so nearly every four-byte context is unique.
    texts = [
        "".join(map(chr, random.Random(seed).choices(range(32, 127), k=75_000)))
        for seed in range(2)
    ]
    docs = documents(spark, enumerate(texts), 2)
    trained_model = train_language_model(docs, out)
    counts = Model(
        trained_model.layout, storage.map_arrays(trained_model.path)["sums"]
    ).counts.sum(axis=1)
    for slot_counts in np.split(counts, trained_model.layout.table_bounds[1:-1])[1:]:
        assert slot_counts.sum() == 8 * sum(len(text) + 1 for text in texts)
        assert np.count_nonzero(slot_counts) <= len(slot_counts) / 8
    large_layout = Layout(table_bits=40)
    exact_counts = [
        len(np.unique(slots))
        for slots in large_layout.slots(large_layout.grams(make_texts(*texts).lower()))
    ]
    assert count_contexts(docs, large_layout) == pytest.approx(exact_counts, rel=0.15)


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def training_task(monkeypatch):
    monkeypatch.setattr(
        lm_scoring.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    return lambda texts, layout: list(
        lm_scoring._train_partition(
            (pa.record_batch({"text": [text]}) for text in texts), layout
        )
    )


def test_task_and_driver_peak_memory_stay_below_model_size(spark, out, training_task):
    large_layout = Layout(table_bits=(22, 22, 22, 22, 25))
    text = generate_text(0, 200)
    model_bytes = 4 * large_layout.size
    assert (
        measure_peak_bytes(lambda: training_task([text], large_layout))
        < model_bytes / 2
    )
    docs = documents(spark, [(0, text)], 1)
    assert (
        measure_peak_bytes(lambda: train_language_model(docs, out, layout=large_layout))
        < model_bytes / 10
    )


def test_overloaded_hash_tables_reset_without_losing_mixer_updates(
    training_task, monkeypatch
):
    texts = [generate_text(seed, 200) for seed in range(5)]
    original_forget_counts = OnlineLearner.forget_counts
    load_factors = []
    monkeypatch.setattr(lm_scoring, "WORKING_TABLE_BITS", 8)
    monkeypatch.setattr(
        OnlineLearner,
        "forget_counts",
        lambda learner: original_forget_counts(learner)
        or load_factors.append(learner.load()),
    )
    (task_output,) = training_task(texts, SMALL_LAYOUT)
    sums = np.zeros(
        (
            SMALL_LAYOUT.size // lm_scoring.CELLS_PER_CHUNK + 1,
            lm_scoring.CELLS_PER_CHUNK,
        )
    )
    lm_scoring._add_cells(sums, task_output["stretch"], task_output["cells"])
    assert load_factors == [0] * 4
    assert Model(SMALL_LAYOUT, sums.ravel()).use[0].sum() == 8 * sum(
        len(text.encode()) + 1 for text in texts
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 40])
def test_unigram_baseline_is_exact_regardless_of_broadcast_limit(
    large_scale, max_broadcast_words
):
    texts = [
        *(generate_text(seed, seed) for seed in range(60)),
        *EDGE_CASE_TEXTS,
        "unseen " * 500,
        "w" * 100_000,
    ]
    texts += [("long" * 20 + " ") * 90] * 2
    docs = documents(large_scale, enumerate(texts)).withColumn(
        "training", col("doc_id") % 2 == 0
    )
    train_counts = Counter(token for text in texts[::2] for token in tokens(text))
    for row in records(fit_unigrams(docs, max_broadcast_words).score(docs)):
        frequencies = [train_counts[token] for token in tokens(texts[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10((n + 1) / (train_counts.total() + len(train_counts) + 1))
                for n in frequencies
            )
        )


def test_held_out_text_scores_better_than_noise(spark):
    # Synthetic text with deliberately shuffled characters.
    noise = "".join(random.Random(0).sample(generate_text(0, 200), 1000))
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, noise),
        (0, generate_text(0, 100)),
        (600, generate_text(1, 700_000)),
    ]
    corpus = [
        *((doc_id, generate_text(doc_id, 100)) for doc_id in range(200)),
        *edge_case_rows,
    ]
    docs = with_clashing_columns(documents(spark, corpus), "score", "training")
    scores = records(
        score_corpus(docs, recipe.source_to_domain(col("doc_id")), layout=SMALL_LAYOUT)
    )
    held_out_ids = {
        doc_id
        for doc_id, _ in corpus
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert (
        len(scores) == len(corpus)
        and {row["doc_id"] for row in scores if row["held_out"]} == held_out_ids
    )
    assert {row["train_tokens"] for row in scores} == {
        sum(len(tokens(text)) for doc_id, text in corpus if doc_id not in held_out_ids)
    }
    assert all(
        -math.inf < row["score"] < 0
        and row["score"] == pytest.approx(-row["bits"] * math.log10(2))
        for row in scores
    )
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in scores}
    assert (
        max(bits_per_byte[doc_id] for doc_id in held_out_ids & set(range(200))) < 1.5
        and bits_per_byte[None] > 5
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scored = score_corpus(
        documents(spark, [(1, "ab c")]), lit(True), layout=SMALL_LAYOUT
    )
    assert rows(scored, "n_known", "train_tokens", "base_score", "bits") == [
        (0, 0, 0.0, pytest.approx(40))
    ]
    assert (
        rows(score_corpus(documents(spark, []), lit(False), layout=SMALL_LAYOUT)) == []
    )
