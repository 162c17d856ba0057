"""Detect benchmark contamination in documents using a prefix-filtered set join (see ``prefix_join``).

The benchmark is partitioned into blocks of bounded size, each stored as a file in the shared directory. A first
corpus scan counts occurrences of each benchmark shingle to rank the shingles by rarity. A second scan performs
a map-side join of the documents against each block's prefixes. Only the shingle counts are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from filmloom.llm import prefix_join, storage
from filmloom.llm.arrays import list_array, concat_ranges, run_start_mask
from filmloom.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    with_text_columns,
)
from filmloom.llm.texts import Texts, Words, iter_text_chunks
from filmloom.sources import files
from filmloom.sources.scratch import materialize, new_table_folder

CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: long, stop: long>>"
BLOCK_FILE_SCHEMA = "block long, path string"


def _save_block(folder: str, block_id: int, arrays: prefix_join.Arrays) -> Columns:
    path = files.join(
        folder, storage.make_attempt_filename(f"block-{block_id:05d}", ".arrays")
    )
    storage.save_arrays(path, **arrays)
    return {"block": [block_id], "path": [path]}


def _write_windows(
    items: pa.Table, folder: str, window_words: int, shingle_words: int
) -> Columns:
    return _save_block(
        folder,
        items["block"][0].as_py(),
        prefix_join.build_windows(items, window_words, shingle_words),
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], paths: dict[int, str]
) -> Iterator[Columns]:
    for texts in (
        texts for batch in batches for texts in iter_text_chunks(batch["text"])
    ):
        words = prefix_join.tokenize_words(texts)
        word_array = words.array()
        for block_id, path in paths.items():
            block = storage.map_arrays(path)
            _, matched_shingles = prefix_join.find_shingle_occurrences(
                words,
                prefix_join.lookup_word_ids(word_array, block),
                block,
                block["shingles"],
            )
            shingles, counts = np.unique(matched_shingles, return_counts=True)
            yield {
                "block": np.full(len(shingles), block_id),
                "shingle": shingles,
                "count": counts,
            }


def _write_prefixes(
    windows: pa.Table, counts: pa.Table, folder: str, containment: float
) -> Columns:
    block = storage.map_arrays(windows["path"][0].as_py())
    frequencies = np.zeros(len(block["shingles"]), np.int64)
    frequencies[counts["shingle"].to_numpy()] = counts["count"].to_numpy()
    return _save_block(
        folder,
        windows["block"][0].as_py(),
        prefix_join.build_prefixes(block, frequencies, containment),
    )


def _build_hit_columns(words: Words, is_hit: np.ndarray) -> Columns:
    hit_positions = np.flatnonzero(is_hit)
    text_indices = np.searchsorted(words.bounds, hit_positions, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(text_indices, hit_positions - np.arange(len(hit_positions)))
    )
    span_starts = hit_positions[run_starts] - words.bounds[text_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + np.diff(run_starts, append=len(hit_positions))],
        ["start", "stop"],
    )
    count_per_text = partial(np.bincount, minlength=len(words.counts))
    return {
        "n_words": words.counts,
        "n_hit": count_per_text(text_indices),
        "hit_spans": list_array(count_per_text(text_indices[run_starts]), spans),
    }


def _find_benchmark_matches(texts: Texts, blocks: list[tuple[str, str]]) -> Columns:
    words = prefix_join.tokenize_words(texts)
    word_array = words.array()
    is_hit = np.zeros(len(words), bool)
    item_ids_by_text = [set() for _ in range(len(texts))]
    for paths in blocks:
        block, prefixes = map(storage.map_arrays, paths)
        word_ids = prefix_join.lookup_word_ids(word_array, block)
        for starts, window_ids in prefix_join.find_contained_windows(
            words, word_ids, block, prefixes
        ):
            is_hit[concat_ranges(starts, block["widths"][window_ids])] = True
            for text_idx, item_id in prefix_join.iter_matched_item_ids(
                block, np.searchsorted(words.bounds, starts, "right") - 1, window_ids
            ):
                item_ids_by_text[text_idx].add(item_id)
    return _build_hit_columns(words, is_hit) | {
        "item_ids": [sorted(item_ids) for item_ids in item_ids_by_text]
    }


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate ``docs`` with each full text's overlap with ``benchmark_df`` (columns ``item_id`` and ``text``).

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It matches
    wherever a document contains at least the fraction ``containment`` of its shingles in the same relative positions;
    1.0 requires an exact word match. ASCII case, punctuation and whitespace are ignored. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``hit_spans``: runs of matched words as zero-based word offsets, with ``stop`` exclusive;
    - ``item_ids``: the distinct IDs of items with a matching window, sorted as strings;
    - ``contaminated``: whether any word matched.

    Existing columns with these names are overwritten. Null text in either input is treated as empty. Items with a
    null ID still match but are omitted from ``item_ids``. Rows are evaluated independently, so duplicates are kept.
    Empty input produces empty output, and an empty benchmark produces no matches.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must be above 0 and at most 1, and sizes at least 1"
        )
    spark = docs.sparkSession
    folder = storage.create_folder(spark, new_table_folder(spark, "benchmark"))
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    n_blocks = max(
        1,
        math.ceil(
            (benchmark_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / block_bytes
        ),
    )
    items_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    write_windows = partial(
        _write_windows,
        folder=folder,
        window_words=window_words,
        shingle_words=shingle_words,
    )
    windows_df = materialize(
        map_groups(items_df, "block", write_windows, BLOCK_FILE_SCHEMA),
        "benchmark-blocks",
    )
    window_paths = dict(windows_df.collect())
    storage.distribute_files(spark, window_paths.values())

    texts_df = docs.select(col(text).cast("string").alias("text"))
    counts_df = map_partitions(
        texts_df,
        partial(_count_shingles, paths=window_paths),
        "block long, shingle long, count long",
    )
    counts_df = counts_df.groupBy("block", "shingle").agg(F.sum("count").alias("count"))
    write_prefixes = partial(_write_prefixes, folder=folder, containment=containment)
    prefix_paths = dict(
        map_cogroups(
            windows_df, counts_df, ["block"], write_prefixes, BLOCK_FILE_SCHEMA
        ).collect()
    )
    storage.distribute_files(spark, prefix_paths.values())

    blocks = [(window_paths[block_id], path) for block_id, path in prefix_paths.items()]
    annotated_df = with_text_columns(
        docs,
        partial(_find_benchmark_matches, blocks=blocks),
        CONTAMINATION_SCHEMA,
        text,
    )
    return annotated_df.withColumn("contaminated", col("n_hit") > 0)
