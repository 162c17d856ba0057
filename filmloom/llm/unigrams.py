"""Unigram model with add-one smoothing over the full corpus vocabulary, the baseline for language-model scores.

The vocabulary grows with the corpus, so it is kept in a DataFrame. Only a bounded number of the most frequent
words are broadcast. These cover most tokens and all hot keys. The remaining tokens are joined against the
vocabulary table.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from filmloom.llm.arrays import list_array
from filmloom.llm.tasks import (
    Columns,
    coalesce_batches,
    map_partitions,
    with_text_columns,
)
from filmloom.llm.texts import NOT_SPACE, Texts, iter_chunk_slices
from filmloom.operators.reshape import unique_column_name
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import with_join_hint

SCORE_SCHEMA = "n_tokens long, n_known long, base_score double"
# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""
# Longer words are broadcast as a space followed by their SHA-256 digest, which cannot collide with a real word.
MAX_BROADCAST_WORD_LENGTH = 64
COUNT_BATCH_SIZE = 1_000_000
NOT_FREQUENT = -1


def _count_words_per_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            words = Texts.of(batch["text"][rows]).lower().words(NOT_SPACE)
            is_training = batch["training"][rows].to_numpy(zero_copy_only=False)
            encoded = words.array().dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            count_ids = partial(np.bincount, minlength=len(encoded.dictionary))
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays(
                        [encoded.dictionary, pa.array([END_TOKEN], pa.large_binary())]
                    ),
                    "count": np.append(
                        count_ids(word_ids[np.repeat(is_training, words.counts)]),
                        is_training.sum(),
                    ),
                    "seen": np.append(count_ids(word_ids), len(is_training)),
                }
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for counts in coalesce_batches(_count_words_per_chunk(batches), COUNT_BATCH_SIZE):
        encoded = counts["word"].combine_chunks().dictionary_encode()
        sums = {
            name: np.bincount(encoded.indices.to_numpy(), counts[name].to_numpy())
            for name in ("count", "seen")
        }
        yield {"word": encoded.dictionary} | {
            name: values.astype(np.int64) for name, values in sums.items()
        }


def _score_frequent_words(
    texts: Texts, frequent: Broadcast, end_count: int, rare: str
) -> Columns:
    words = texts.lower().words(NOT_SPACE)
    word_array = words.array()
    encoded = word_array.dictionary_encode()
    lookup_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(
        pc.binary_length(encoded.dictionary).to_numpy() > MAX_BROADCAST_WORD_LENGTH
    ):
        lookup_keys[i] = b" " + hashlib.sha256(lookup_keys[i]).digest()
    counts = np.fromiter(
        map(frequent.value.get, lookup_keys, repeat(NOT_FREQUENT)),
        np.int64,
        len(lookup_keys),
    )
    word_ids = encoded.indices.to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, values[word_ids], len(texts))

    is_rare = counts == NOT_FREQUENT
    return {
        "n_tokens": words.counts + 1,
        "n_known": sum_per_text(counts > 0).astype(np.int64) + (end_count > 0),
        "base_score": sum_per_text(np.log10(np.maximum(counts, 0) + 1))
        + math.log10(end_count + 1),
        rare: list_array(
            sum_per_text(is_rare).astype(np.int64),
            word_array.filter(is_rare[word_ids]).cast(pa.binary()),
        ),
    }


@dataclass(frozen=True)
class UnigramModel:
    """A fitted model: materialized ``counts`` per ``word``, broadcast counts of frequent words, and corpus totals."""

    counts: DataFrame
    frequent: Broadcast
    end_count: int
    tokens: int
    distinct: int

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column of ``docs`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability)."""
        rare_col, row_id_col, stats_col = (
            unique_column_name(docs, name) for name in ("rare", "row", "extra")
        )
        score_frequent = partial(
            _score_frequent_words,
            frequent=self.frequent,
            end_count=self.end_count,
            rare=rare_col,
        )
        scored = with_text_columns(
            docs, score_frequent, f"{SCORE_SCHEMA}, {rare_col} array<binary>", text
        )
        scored = materialize(
            scored.drop(text).withColumn(row_id_col, monotonically_increasing_id()),
            "frequent-scores",
        )
        vocabulary = self.counts.filter(col("count") > 0).select("word", "count")
        rare_tokens = scored.select(row_id_col, explode(rare_col).alias("word")).join(
            with_join_hint(vocabulary), "word"
        )
        rare_stats = struct(
            count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("score")
        )
        joined = scored.drop(rare_col).join(
            rare_tokens.groupBy(row_id_col).agg(rare_stats.alias(stats_col)),
            row_id_col,
            "left",
        )
        log_denominator = col("n_tokens") * math.log10(self.tokens + self.distinct + 1)
        return joined.withColumns(
            {
                "n_known": col("n_known") + coalesce(col(stats_col).known, lit(0)),
                "base_score": col("base_score")
                + coalesce(col(stats_col).score, lit(0))
                - log_denominator,
            }
        ).drop(row_id_col, stats_col)


def fit_unigrams(docs: DataFrame, max_broadcast_words: int = 400_000) -> UnigramModel:
    """Fit a unigram model by counting the tokens in ``text`` for rows where ``training`` is true.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token added per text. Non-training
    rows are used only to determine which words are frequent.
    """
    counts = map_partitions(
        docs.select("text", "training"),
        _count_words,
        "word binary, count long, seen long",
    )
    counts = materialize(
        counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("count", "seen"))
        ),
        "words",
    )
    magnitude = floor(log2("seen"))
    histogram = counts.groupBy(magnitude.alias("magnitude")).agg(
        count("*").alias("words"),
        F.sum("count").alias("tokens"),
        count_if(col("count") > 0).alias("distinct"),
        F.sum(when(col("word") == lit(END_TOKEN), col("count")).otherwise(0)).alias(
            "ends"
        ),
    )
    histogram = sorted(histogram.collect(), reverse=True)
    within_limit = np.cumsum([row.words for row in histogram]) <= max_broadcast_words
    top_words = counts.filter(
        magnitude.isin(
            [row.magnitude for row, fits in zip(histogram, within_limit) if fits]
        )
    )
    hashed_word = when(
        length("word") > MAX_BROADCAST_WORD_LENGTH,
        concat(lit(b" "), unhex(sha2("word", 256))),
    )
    frequent_counts = top_words.select(
        coalesce(hashed_word, "word").alias("word"), "count"
    ).toArrow()
    broadcast = docs.sparkSession.sparkContext.broadcast(
        dict(zip(*frequent_counts.to_pydict().values()))
    )
    totals = (
        sum(row[name] for row in histogram) for name in ("ends", "tokens", "distinct")
    )
    return UnigramModel(counts, broadcast, *totals)
