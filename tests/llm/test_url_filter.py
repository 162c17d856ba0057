import random

import pytest

from filmloom.llm import recipe
from filmloom.llm.queries import url_verdicts
from filmloom.llm.url_filter import RuleIndex, compile_rules, apply_url_rules
from tests.llm.support import (
    assert_clashing_columns_preserved,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    rows,
    sample_dir,
    table,
)

RULES_SCHEMA = "host string, path string, verdict string"


def make_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def production(spark, tmp_path_factory):
    return compile_rules(
        table(spark, RULES_SCHEMA, list(recipe.URL_RULES)),
        str(tmp_path_factory.mktemp("rules")),
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, production):
    long_host = "a." * 50_000 + "net"
    expected = {
        "HTTP://WWW.Example.NET/en/x?q=/de/#f": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.example.com/de/é\n": (
            "É.example.com",
            "/de/é\n",
            "example.com/de/",
            "block",
        ),
        "http://example.com/dé/": ("example.com", "/dé/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a://org/fr/b://net/": ("org", "/fr/b://net/", "org/fr/", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    } | dict.fromkeys([None, "", "example.net/", "://"], ("", "", None, "allow"))
    assert {
        row[0]: row[1:]
        for row in rows(apply_url_rules(make_urls_df(spark, expected), production))
    } == expected


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_rule_index_matches_brute_force_despite_hash_collisions(
    spark, out, digest_bits
):
    rng = random.Random(1)

    def generate_host_path():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 3))
        )

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = {generate_host_path() for _ in range(400)}
    compile_rules(
        table(spark, RULES_SCHEMA, rules),
        out,
        rules_per_shard=30,
        digest_bits=digest_bits,
    )
    verdicts_df = apply_url_rules(
        make_urls_df(spark, [f"http://{host}{path}" for host, path in host_paths]),
        RuleIndex.open(spark, out),
        default="block",
    )

    def find_longest_match(host, path):
        matches = [
            (len(h + p), len(h), h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches, default=(0, 0, None, "block"))[2:]

    assert set(rows(verdicts_df.drop("url"))) == {
        (*pair, *find_longest_match(*pair)) for pair in host_paths
    }


def test_handles_malformed_and_empty_rules(spark, out, tmp_path):
    rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("b/c", "/", "block"),
        ("b", "c", "block"),
        ("A", None, "block"),
    ]
    verdicts_df = apply_url_rules(
        make_urls_df(spark, ["x://a", "x://b/c/", "x://bc", "x:///"]),
        compile_rules(table(spark, RULES_SCHEMA, rules), out),
    )
    assert rows(verdicts_df.filter("verdict = 'block'"), "url", "rule") == [
        ("x://a", "a")
    ]
    empty_index = compile_rules(table(spark, RULES_SCHEMA, []), str(tmp_path / "none"))
    assert (
        rows(
            apply_url_rules(make_urls_df(spark, ["x://a/", None]), empty_index),
            "verdict",
        )
        == [("allow",)] * 2
    )
    with pytest.raises(ValueError, match="verdict"):
        compile_rules(
            table(spark, RULES_SCHEMA, [("a", "/", None)]), str(tmp_path / "bad")
        )


def test_preserves_rows_without_shuffle(spark, production):
    verdicts_df = apply_url_rules(
        with_clashing_columns(make_urls_df(spark, ["x://net/"] * 2), "verdict", "host"),
        production,
    )
    assert_clashing_columns_preserved(verdicts_df)
    assert rows(verdicts_df.select("verdict")) == [
        ("block",)
    ] * 2 and "Exchange" not in get_physical_plan(verdicts_df)
    assert rows(apply_url_rules(make_urls_df(spark, []), production)) == []


def test_url_verdicts_match_reference_sql(spark):
    assert_tables_equal(
        url_verdicts(spark, sample_dir("sf0.01")),
        run_reference_sql(sample_dir("sf0.01"), "url_verdicts"),
    )
