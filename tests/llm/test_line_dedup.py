import random
from os.path import commonprefix

import pytest

from filmloom.llm.line_dedup import remove_duplicate_line_runs
from filmloom.llm.queries import deduplicated_lines
from filmloom.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, table


def brute_force_line_dedup(texts, min_lines, min_bytes):
    """Deduplicate lines by checking every run of consecutive lines against all runs that start earlier."""
    seen_runs, results = set(), []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if run in seen_runs and (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                ):
                    removed_indices |= set(range(start, stop))
                seen_runs.add(run)
        results.append(
            (
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    sequences = [
        "banana",
        "ananas",
        "banana",
        "a" * 17,
        "abababababababb",
        "ababababababab",
        "n",
    ]
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    symbols = [
        (pos, len(suffix), sum(other[0] < suffix[0] for other in suffixes))
        for pos, suffix in enumerate(suffixes)
    ]
    suffix_array = build_suffix_array(
        table(spark, "pos long, length int, rank long", symbols)
    )
    sorted_suffixes = sorted(suffixes)
    assert sorted(rows(suffix_array.suffixes)) == [
        (pos, sorted_suffixes.index(suffix)) for pos, suffix in enumerate(suffixes)
    ]
    distinct_suffixes = sorted(set(suffixes))
    assert sorted(rows(suffix_array.entries, "rank", "copies", "length", "lcp")) == [
        (
            sorted_suffixes.index(suffix),
            sorted_suffixes.count(suffix),
            len(suffix),
            len(commonprefix([suffix, previous])),
        )
        for previous, suffix in zip(["", *distinct_suffixes], distinct_suffixes)
    ]


@pytest.mark.parametrize(
    "scale, min_lines, min_bytes", [("large_scale", 3, 12), ("spark", 1, 100)]
)
def test_line_dedup_matches_brute_force(request, scale, min_lines, min_bytes):
    rng = random.Random(min_lines)
    common_lines = [*"abcdefgh", "medium", "médiums", "a line of its own"]
    texts = [
        "\n".join(
            rng.choice([*common_lines, f"only {n}.{i}"])
            for i in range(rng.randint(1, 14))
        )
        for n in range(80)
    ]
    texts += [texts[3]] * 40 + ["z\n" * 9 + "z"]
    docs = documents(request.getfixturevalue(scale), enumerate(texts, -5))
    actual = sorted(
        rows(
            remove_duplicate_line_runs(docs, min_lines=min_lines, min_bytes=min_bytes),
            "doc_id",
            "text",
            "n_lines_removed",
        )
    )
    assert [row[1:] for row in actual] == brute_force_line_dedup(
        texts, min_lines, min_bytes
    )


def test_query_keeps_only_first_occurrence_regardless_of_length_or_frequency(
    spark, tmp_path
):
    texts = [*(f"menu\nbody {n}" for n in range(12)), "a\nb", "a\nb", "c\nd\nc"]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(
        rows(
            deduplicated_lines(spark, str(tmp_path)),
            "doc_id",
            "text",
            "n_lines_removed",
        )
    )
    expected_bodies = [(f"body {n}", 1) for n in range(1, 12)]
    assert [row[1:] for row in actual] == [
        ("menu\nbody 0", 0),
        *expected_bodies,
        ("a\nb", 0),
        ("", 2),
        ("c\nd", 1),
    ]


def test_handles_edge_case_rows(large_scale):
    passage = generate_text(1, 51)
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    cases = [
        (1, f"a\nb\nc\n{passage}", f"a\nb\nc\n{passage}", []),
        (1, f"a\nb\nc\n{passage}", f"a\nb\nc\n{passage}", []),
        (2, "\nnew\n a\r\n\nb\t\nc\n\nend\n", "\nnew\n\nend\n", [(2, 6)]),
        (3, "a\nb", "a\nb", []),
        (
            4,
            f"{passage}\n{long_text}\n{passage}",
            long_text,
            [(0, 1), (100_001, 100_002)],
        ),
        (5, None, None, []),
        (6, "", "", []),
        (7, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (None, passage, "", [(0, 1)]),
    ]
    docs = with_clashing_columns(
        documents(large_scale, [case[:2] for case in cases]), "removed_runs", "index"
    )
    result = remove_duplicate_line_runs(docs)
    assert_clashing_columns_preserved(result)
    actual = sorted(
        result.select("doc_id", "text", "removed_runs").collect(),
        key=lambda row: row.doc_id or 99,
    )
    assert [tuple(row) for row in actual] == [
        (doc_id, expected_text, spans) for doc_id, _, expected_text, spans in cases
    ]


def test_handles_empty_input(spark):
    assert rows(remove_duplicate_line_runs(documents(spark, []))) == []
