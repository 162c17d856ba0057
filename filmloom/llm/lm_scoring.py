"""Score documents with a context-mixing language model trained on the corpus itself.

The predictor tables grow with the corpus, so no single process builds them in full. A first pass counts the
corpus n-grams, which determine both the table sizes and their counts. Each task then trains the mixers online
on its partition (see ``context_mixing``) using task-local tables. Partial sums are tree-aggregated by chunk
(the ``stretch`` column) and written to a file that the scoring tasks memory-map.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from filmloom.llm import storage
from filmloom.llm.arrays import run_start_mask
from filmloom.llm.context_mixing import (
    BYTE_BITS,
    MAX_BLOCK_BYTES,
    Layout,
    OnlineLearner,
    Model,
)
from filmloom.llm.tasks import (
    Columns,
    coalesce_batches,
    map_partitions,
    split_batches,
    with_text_columns,
)
from filmloom.llm.texts import Texts, binary_array, iter_text_chunks
from filmloom.llm.unigrams import fit_unigrams
from filmloom.sources import files
from filmloom.sources.scratch import materialize, new_table_folder

PARTIAL_SUMS_SCHEMA = "stretch long, branch long, cells binary"
CELL_DTYPE = np.dtype([("offset", "<u2"), ("value", "<f4")])
CELLS_PER_CHUNK = 1 << 14
TASKS_PER_BRANCH = 512
ROW_BATCH_SIZE = 256
DISTINCT_NGRAM_BATCH_SIZE = 500_000
NGRAM_SLOT_BATCH_SIZE = 16_384
# Working tables hold only the task's own counts and are reset when their load factor exceeds the limit.
WORKING_TABLE_BITS, MAX_WORKING_LOAD = 22, 0.25


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(values[order], run_starts)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[Columns]:
    distinct_ngrams = counts = np.empty(0, np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            ngrams = layout.grams(texts.lower()).view(np.int64)
            ngrams.sort()
            run_starts = np.flatnonzero(run_start_mask(ngrams))
            run_lengths = np.diff(run_starts, append=len(ngrams))
            distinct_ngrams, counts = _sum_by_key(
                np.append(distinct_ngrams, ngrams[run_starts]),
                np.append(counts, run_lengths),
            )
            if len(distinct_ngrams) >= DISTINCT_NGRAM_BATCH_SIZE:
                yield {"gram": distinct_ngrams, "repeats": counts}
                distinct_ngrams = counts = np.empty(0, np.int64)
    yield {"gram": distinct_ngrams, "repeats": counts}


def _texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(col(text).cast("string").alias("text"))


def _count_ngrams(texts: DataFrame, layout: Layout) -> DataFrame:
    """Return each distinct n-gram (``gram``) with its occurrence count (``repeats``)."""
    counts = map_partitions(
        texts,
        partial(_count_partition_ngrams, layout=layout),
        "gram long, repeats long",
    )
    return counts.groupBy("gram").agg(F.sum("repeats").alias("repeats"))


def count_contexts(docs: DataFrame, layout: Layout, text: str = "text") -> list[int]:
    """Estimate the number of distinct bit-prediction contexts per context length, with about 5% error."""
    return _estimate_context_counts(_count_ngrams(_texts(docs, text), layout), layout)


def _estimate_context_counts(ngrams: DataFrame, layout: Layout) -> list[int]:
    max_order = layout.orders[-1]
    byte_with_sentinel = shiftrightunsigned("gram", 8 * max_order) + 256
    bit_prefixes = ngrams.withColumn(
        "partial",
        explode(array(*(shiftright(byte_with_sentinel, n) for n in range(1, 9)))),
    )
    contexts = (
        shiftrightunsigned("gram", 8 * (max_order - n)).bitwiseAND(2 ** (8 * n) - 1)
        for n in layout.orders
    )
    return list(
        bit_prefixes.agg(
            *(
                approx_count_distinct(xxhash64(context, "partial"))
                for context in contexts
            )
        ).first()
    )


def _pack_cells(
    rows: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ``rows`` and each row's cells packed as one binary value. ``rows`` must be ascending."""
    cells = np.empty(len(rows), CELL_DTYPE)
    cells["offset"], cells["value"] = offsets, values
    starts = np.flatnonzero(run_start_mask(rows))
    return rows[starts], binary_array(
        cells.view(np.uint8), np.append(starts, len(rows)) * CELL_DTYPE.itemsize
    )


def _pack_chunks(
    values: np.ndarray, chunk_ids: np.ndarray, branch_ids: np.ndarray
) -> Columns:
    """Pack the nonzero cells of each chunk (a row of ``values``) into one output row."""
    rows, offsets = np.nonzero(values)
    nonzero_rows, packed = _pack_cells(rows, offsets, values[rows, offsets])
    return {
        "stretch": chunk_ids[nonzero_rows],
        "branch": branch_ids[nonzero_rows],
        "cells": packed,
    }


def _build_partial_sums(positions: np.ndarray, values: np.ndarray) -> Columns:
    """Build this task's partial-sum rows from the values at ascending ``positions`` in the sums vector."""
    chunk_ids, packed = _pack_cells(*np.divmod(positions, CELLS_PER_CHUNK), values)
    branch_id = TaskContext.get().partitionId() // TASKS_PER_BRANCH
    return {
        "stretch": chunk_ids,
        "branch": np.full(len(chunk_ids), branch_id),
        "cells": packed,
    }


def _add_cells(
    totals: np.ndarray, target_rows: np.ndarray, packed: pa.ChunkedArray
) -> None:
    for row, payload in zip(target_rows, packed):
        cells = np.frombuffer(payload.as_buffer(), CELL_DTYPE)
        totals[row, cells["offset"]] += cells["value"]


def _count_bits(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[Columns]:
    for batch in split_batches(batches, NGRAM_SLOT_BATCH_SIZE):
        ngrams = batch["gram"].to_numpy().view(np.uint64)
        positions = 2 * layout.slots(ngrams) + BYTE_BITS[layout.symbols(ngrams)].ravel()
        counts = np.tile(np.repeat(batch["repeats"].to_numpy(), 8), len(layout.orders))
        yield _build_partial_sums(*_sum_by_key(positions.ravel(), counts))


def _train_partition(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[Columns]:
    working_layout = layout.at_most(WORKING_TABLE_BITS)
    learner = OnlineLearner(working_layout)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], MAX_BLOCK_BYTES):
            if working_layout.size < layout.size and learner.load() > MAX_WORKING_LOAD:
                learner.forget_counts()
            learner.learn(texts.lower())
    mixer_sums = learner.sums()[learner.counts.size :]
    nonzero_idx = np.flatnonzero(mixer_sums)
    yield _build_partial_sums(
        layout.size - len(mixer_sums) + nonzero_idx, mixer_sums[nonzero_idx]
    )


def _merge_partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows in coalesce_batches(
        split_batches(batches, ROW_BATCH_SIZE), ROW_BATCH_SIZE, "stretch", "branch"
    ):
        keys = np.array([rows["stretch"].to_numpy(), rows["branch"].to_numpy()])
        keys, target_rows = np.unique(keys, axis=1, return_inverse=True)
        totals = np.zeros((keys.shape[1], CELLS_PER_CHUNK))
        _add_cells(totals, target_rows.ravel(), rows["cells"])
        yield _pack_chunks(totals, *keys)


def _aggregate_sums(sums: DataFrame) -> DataFrame:
    partitioned = sums.repartition("stretch", "branch").sortWithinPartitions(
        "stretch", "branch"
    )
    return map_partitions(partitioned, _merge_partition_sums, PARTIAL_SUMS_SCHEMA)


def _iter_dense_chunks(sums: DataFrame, size: int) -> Iterator[np.ndarray]:
    """Yield the merged ``sums`` vector as consecutive dense chunks."""
    rows = sums.orderBy("stretch").toLocalIterator()
    row = next(rows, None)
    for chunk_id, start in enumerate(range(0, size, CELLS_PER_CHUNK)):
        values = np.zeros(min(CELLS_PER_CHUNK, size - start), CELL_DTYPE["value"])
        if row is not None and row.stretch == chunk_id:
            cells = np.frombuffer(row.cells, CELL_DTYPE)
            values[cells["offset"]] = cells["value"]
            row = next(rows, None)
        yield values


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, defined by its layout and the path to its sums file."""

    layout: Layout
    path: str

    def _score(self, texts: Texts) -> Columns:
        bits = Model(self.layout, storage.map_arrays(self.path)["sums"]).code_lengths(
            texts.lower()
        )
        return {
            "score": -bits * math.log10(2),
            "bits": bits,
            "bits_per_byte": bits / (texts.sizes + 1),
        }

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add each text's total log10 probability (``score``), code length (``bits``) and ``bits_per_byte``.

        A-Z is lowercased. The end-of-text marker is also predicted and counts as one byte.
        """
        storage.distribute_files(docs.sparkSession, [self.path])
        schema = "score double, bits double, bits_per_byte double"
        return with_text_columns(
            docs, self._score, schema, text, piece_bytes=MAX_BLOCK_BYTES
        )


def train_language_model(
    docs: DataFrame, folder: str, *, text: str = "text", layout: Layout | None = None
) -> LanguageModel:
    """Train on the full text of every document and save the model to a new or empty folder.

    Tables are sized by the number of distinct contexts in the corpus, unless ``layout`` fixes their size.
    Counts are independent of partitioning. Mixer weights are learned online, so they vary slightly with
    how the rows are partitioned.
    """
    folder = storage.create_folder(docs.sparkSession, folder)
    texts = _texts(docs, text)
    ngrams = materialize(_count_ngrams(texts, layout or Layout()), "grams")
    layout = layout or Layout().grown_for(_estimate_context_counts(ngrams, Layout()))
    bit_counts = map_partitions(
        ngrams, partial(_count_bits, layout=layout), PARTIAL_SUMS_SCHEMA
    )
    mixer_sums = map_partitions(
        texts, partial(_train_partition, layout=layout), PARTIAL_SUMS_SCHEMA
    )
    merged = _aggregate_sums(
        _aggregate_sums(mixer_sums.unionByName(bit_counts)).withColumn(
            "branch", lit(0).cast("long")
        )
    )
    path = files.join(folder, storage.make_attempt_filename("model", ".arrays"))
    storage.save_vector(
        path,
        "sums",
        CELL_DTYPE["value"],
        layout.size,
        _iter_dense_chunks(materialize(merged, "sums"), layout.size),
    )
    return LanguageModel(layout, path)


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    layout: Layout | None = None,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows with the model and a unigram baseline.

    Each output row has its ``key``, ``held_out``, the columns from ``UnigramModel.score``, the
    ``train_tokens`` count, and the columns from ``LanguageModel.score``. Only held-out rows have
    out-of-sample scores.

    Null text is treated as empty: the end-of-text marker counts as one token and one byte. Rows where
    ``held_out`` is null are held out. Duplicate rows are all counted and returned, regardless of key. With no
    training rows, every byte costs 8 bits. Other columns are ignored, and empty input returns no rows.
    """
    is_training = ~coalesce(held_out, lit(True))
    corpus = docs.select(key, col(text).cast("string"), is_training).toDF(
        "id", "text", "training"
    )
    baseline = fit_unigrams(corpus)
    model = train_language_model(
        corpus.filter("training"),
        new_table_folder(docs.sparkSession, "model"),
        layout=layout,
    )
    return baseline.score(model.score(corpus)).select(
        col("id").alias(key),
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits",
        "bits_per_byte",
    )
