import random
import re
import sys
from fractions import Fraction
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from filmloom.functions import pages, text
from filmloom.functions.numbers import (
    MeanRating,
    safe_corr,
    decade,
    percent_where,
    safe_divide,
)
from filmloom.functions.parsing import (
    parse_json_object,
    parse_cell,
    parse_epoch_seconds,
)
from tests.support import evaluate_expression, rows, table


def random_texts(fragments, n=400, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(n)]


def test_is_blank_matches_empty_or_space_only_strings(spark):
    values = ["", "  ", "\t", " a ", None]
    assert evaluate_expression(spark, text.is_blank("value"), values) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_unicode_spaces_are_complete():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.UNICODE_SPACES)
        == {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - separators
    )


def test_clean_text_collapses_whitespace_before_removing_citations(spark):
    values = ["  One  two\nthree[12]. ", "a [1] b", "   ", "[3]", "x\xa0 y[a]", None]
    assert evaluate_expression(spark, text.clean_text("value"), values) == [
        "One two three.",
        "a  b",
        None,
        None,
        "x\xa0 y[a]",
        None,
    ]


def test_clean_text_and_word_count_match_python_reference(spark):
    values = random_texts(
        [" ", "\t", "\n", "\x0b", "\r", "\xa0", "　", "[1]", "[", "2]", "é", "w"]
    )
    cleaned = [
        re.sub(r"\[[0-9]+\]", "", re.sub(r"\s+", " ", v, flags=re.ASCII)).strip(" ")
        or None
        for v in values
    ]
    assert evaluate_expression(spark, text.clean_text("value"), values) == cleaned
    assert evaluate_expression(spark, text.word_count("value"), values) == [
        len(value.split()) for value in values
    ]


def test_match_key_drops_one_trailing_qualifier(spark):
    values = [
        "Harbour (1979 Film) ",
        "  ADA Érable ",
        "Up (a) (b)",
        "(Un)done",
        "(only)",
    ]
    assert evaluate_expression(spark, text.build_match_key("value"), values) == [
        "harbour",
        "ada érable",
        "up (a)",
        "(un)done",
        "",
    ]
    assert evaluate_expression(spark, text.extract_qualifier("value"), values) == [
        "1979 film",
        "",
        "b",
        "",
        "only",
    ]


def test_contains_any_matches_literal_substrings_ignoring_case(spark):
    values = ["A FILMmaker", "axb", "a.b", None]
    assert evaluate_expression(
        spark, text.contains_any("value", ["film", "a.b"]), values
    ) == [True, False, True, None]


def test_recode_keeps_unmapped_values_unless_default_is_given(spark):
    values = ["zh", "fr", None]
    mapping = {"zh": "cmn"}
    assert evaluate_expression(spark, text.recode("value", mapping), values) == [
        "cmn",
        "fr",
        None,
    ]
    assert evaluate_expression(
        spark, text.recode("value", mapping, lit("?")), values
    ) == ["cmn", "?", "?"]


def test_sections_follow_page_order_and_end_at_any_heading(spark):
    bodies = [
        "Lead.\n\n== Plot ==\nIt begins.\n\n== Cast ==\nSomeone",
        "No headings\xa0",
        "==STORY==\nFirst\n== Plot ==\nSecond",
        "Lead\n== Plot ==\n\n=== Act one ===\nText",
        "Lead\n== Plot and themes ==\nText",
        None,
    ]
    assert evaluate_expression(spark, pages.section("value"), bodies) == [
        "It begins.",
        None,
        "First",
        "",
        None,
        None,
    ]
    assert evaluate_expression(spark, pages.introduction("value"), bodies) == [
        "Lead.",
        "No headings",
        "",
        "Lead",
        "Lead",
        None,
    ]


def find_first_plot(parts):
    sections = zip(parts[1::2], parts[2::2])
    return next(
        (
            body.strip()
            for heading, body in sections
            if heading.lower() in pages.PLOT_HEADINGS
        ),
        None,
    )


def test_sections_match_python_regex_split(spark):
    bodies = random_texts(
        [
            "\n",
            "\n== Plot ==\n",
            "\n=== Cast ===\n",
            "==",
            "Story",
            " ",
            "\xa0",
            "\r",
            "text",
        ]
    )
    split_bodies = [re.split(r"\n==+\s*(.+?)\s*==+\n", "\n" + body) for body in bodies]
    plots = [find_first_plot(parts) for parts in split_bodies]
    assert evaluate_expression(spark, pages.section("value"), bodies) == plots
    assert evaluate_expression(spark, pages.introduction("value"), bodies) == [
        parts[0].strip() for parts in split_bodies
    ]


def test_page_url_path_is_percent_encoded(spark):
    titles = random_texts([*" /~*%+&?()'_.-", "2F", "7E", "é", "😀", "A"])
    expected = [
        pages.PAGE_URL_PREFIX + quote(title.replace(" ", "_")) for title in titles
    ]
    assert evaluate_expression(spark, pages.build_page_url("value"), titles) == expected


@pytest.mark.parametrize(
    ("data_type", "parsed"),
    [
        (
            "int",
            {
                "+7": 7,
                "-0": 0,
                "007": 7,
                " 7": None,
                "7\n": None,
                "7.0": None,
                "2147483648": None,
                "٣": None,
            },
        ),
        (
            "double",
            {
                "7.5": 7.5,
                ".5": 0.5,
                "1e2": 100.0,
                "7,5": None,
                "7.5d": None,
                "NaN": None,
                "-": None,
            },
        ),
        ("boolean", {"0": False, "1": True, "1999": True, "true": None}),
    ],
)
def test_malformed_cells_become_null(spark, data_type, parsed):
    assert evaluate_expression(
        spark, parse_cell("value", data_type), list(parsed)
    ) == list(parsed.values())


def test_parse_json_object_accepts_only_one_complete_object(spark):
    # Synthetic payloads that are deliberately malformed.
    malformed = [
        '{"a":2',
        '{"a":2} x',
        '{"a":2}{"a":3}',
        '{"a":2},{"a":3}',
        '[{"a":2}]',
        "{'a':2}",
        '{"a":2}]',
        "",
        None,
    ]
    payloads_df = table(
        spark, "value string", [(value,) for value in [' {"a":1,"b":[]}\n', *malformed]]
    )
    assert rows(payloads_df.select(parse_json_object("value", "a int"))) == [
        (None,)
    ] * len(malformed) + [(1,)]


def test_out_of_range_timestamps_become_null(spark):
    assert evaluate_expression(
        spark, unix_seconds(parse_epoch_seconds("value")), [60, 2**62], "bigint"
    ) == [60, None]


def test_differences_of_means_are_exact(spark):
    rng = random.Random(2)
    sizes = [(n, m) for n in range(1, 30) for m in (1, 3, 7)]
    cases = [
        (n * rng.randrange(10, 101), n, rng.randrange(10 * m, 100 * m), m)
        for n, m in sizes
    ]
    cases += [(213, 3, 497, 7), (5 * 10**11, 10**10, 10**12, 2 * 10**10)]
    mean_a = MeanRating.of("a", "n")
    mean_b = MeanRating.of("b", "m")
    df = table(spark, "a long, n long, b long, m long", cases)
    for total_a, n, total_b, m, difference in df.select(
        "*", mean_a.minus(mean_a.midpoint(mean_b)).value()
    ).collect():
        assert difference == float((Fraction(total_a, n) - Fraction(total_b, m)) / 20)


def test_degenerate_statistics_are_null(spark):
    df = table(
        spark,
        "x double, same double, flag boolean",
        [(1.0, 0.1, True), (2.0, 0.1, None), (4.0, 0.1, False)],
    )
    summary_df = df.agg(
        safe_corr("x", "same"),
        safe_corr("x", "x"),
        safe_divide(F.sum("x"), lit(0)),
        percent_where(col("flag")),
    )
    assert tuple(summary_df.first()) == (None, pytest.approx(1.0), None, 50.0)


def test_decades_are_floored(spark):
    assert evaluate_expression(
        spark, decade("value"), [1999, 2000, -5, None], "int"
    ) == [1990, 2000, -10, None]
