import math
import re

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm import prefix_join
from filmloom.llm.decontamination import find_contamination
from filmloom.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, records, rows, sample_dir, table

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [(n, generate_text(100 + n, 8 + n)) for n in range(12)]
BENCHMARK_ITEMS += [
    (20, "Zed"),
    (21, "two Wörds"),
    (22, BENCHMARK_ITEMS[9][1]),
    BENCHMARK_ITEMS[3],
    (3, "again item three"),
    (None, "no name"),
]
BENCHMARK_ITEMS += [(23, None), (24, "?!"), (25, "la " * 12)]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, containment):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if words(item_text)
    ):
        for window in (
            item_words[i : i + 10] for i in range(max(1, len(item_words) - 9))
        ):
            shingle_size = min(3, len(window))
            offsets = range(len(window) - shingle_size + 1)
            for start in range(len(doc_words) - len(window) + 1):
                n_matches = sum(
                    doc_words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions |= set(range(start, start + len(window)))
                    matched_ids |= {str(item_id)} - {"None"}
    return (
        len(doc_words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "containment, block_bytes", [(1.0, 1 << 20), (1.0, 300), (0.6, 1 << 20)]
)
def test_contamination_matches_brute_force(spark, containment, block_bytes):
    item_words = BENCHMARK_ITEMS[11][1].split()
    texts = [
        f"{generate_text(n, n)} {text}, {generate_text(n + 1, 9)}"
        for n, (_, text) in enumerate(BENCHMARK_ITEMS)
    ]
    texts += [
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "_\n".join(item_words[2:12]).title(),
        " ".join([*item_words[:5], "other", *item_words[6:12]]),
    ]
    texts += [
        "two",
        "wörds ZED zed",
        "TWO WÖRDS",
        "la " * 40,
        f"{BENCHMARK_ITEMS[10][1]} {BENCHMARK_ITEMS[2][1]}",
        *EDGE_CASE_TEXTS,
    ]
    docs = table(spark, "doc_id long, text string", list(enumerate(texts))).coalesce(1)
    result = find_contamination(
        docs,
        table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        containment=containment,
        block_bytes=block_bytes,
    )
    for row, text in zip(records(result), texts, strict=True):
        hit_positions = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["stop"])
        ]
        assert (
            row["n_words"],
            row["n_hit"],
            hit_positions,
            row["item_ids"],
            row["contaminated"],
        ) == brute_force_contamination(text, containment)


def test_indexes_only_rarest_shingles():
    block = prefix_join.build_windows(
        pa.table({"item_id": ["1"], "text": ["a b c d e f"]}), 6, 3
    )
    frequencies = np.zeros(4, np.int64)
    frequencies[block["members"]] = [50, 7, 2, 9]
    assert prefix_join.build_prefixes(block, frequencies, 1.0)["offset"].tolist() == [2]
    assert sorted(prefix_join.build_prefixes(block, frequencies, 0.75)["offset"]) == [
        1,
        2,
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = documents(
        spark, [(None, "zed"), (1, "a zed"), (1, "a zed"), (2, "la " * 1_000_000)]
    )
    result = find_contamination(
        with_clashing_columns(docs, "n_hit"),
        with_clashing_columns(table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), "block"),
    )
    assert_clashing_columns_preserved(result)
    assert rows(result.select("doc_id", "n_hit")) == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 1_000_000),
    ]
    assert (
        rows(
            find_contamination(
                documents(spark, []), table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    for items_without_words in ([], [(1, None), (2, "...")]):
        assert (
            rows(
                find_contamination(
                    docs, table(spark, BENCHMARK_SCHEMA, items_without_words)
                ),
                "contaminated",
            )
            == [(False,)] * 4
        )


def test_benchmark_overlap_matches_reference_sql(spark):
    expected = run_reference_sql(sample_dir("sf0.01"), "benchmark_overlap")
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(benchmark_overlap(spark, sample_dir("sf0.01")), expected)
