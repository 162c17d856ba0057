from datetime import datetime

from filmloom.plans import enrichment, linking, pages, selection
from tests.builders import cast, film, make_page, person
from tests.support import (
    assert_tables_equal,
    read_result,
    rows,
    sample_dir,
    run_reference_sql,
    written_tables,
)

PLOT_PAGE = "A lead.\n\n== Plot ==\nIt  begins [1] well.\n\n== Cast ==\nNobody"


def make_selected_film_inputs(*film_ids):
    return {
        "title_basics": [film(tconst, 2010) for tconst in film_ids],
        "title_ratings": [(tconst, 7.0, 10) for tconst in film_ids],
    }


def test_selects_people_by_category_then_billing_order(spark, inputs, out):
    credits_by_film = {
        "tt1": [
            ("nm1", "director"),
            ("nm2", "writer"),
            ("nm3", "actor"),
            ("nm3", "actor"),
            ("ghost", "actor"),
        ]
        + [("nm4", "actress"), ("nm5", "actor")],
        "tt2": [
            ("nm6", None),
            ("nm7", "self"),
            ("nm7", "director"),
            ("nm8", "self"),
            ("nm9", "self"),
        ],
    }
    data_dir = inputs(
        **make_selected_film_inputs("tt1", "tt2"),
        title_principals=[
            (t, n, *credit)
            for t, credits in credits_by_film.items()
            for n, credit in enumerate(credits)
        ],
        name_basics=[person(f"nm{n}") for n in range(10)],
    )
    assert rows(
        selection.select_people(spark, data_dir, out), "nconst", "category", "ordering"
    ) == [
        *[("nm1", "director", 0), ("nm3", "actor", 2), ("nm4", "actress", 5)],
        *[("nm6", None, 0), ("nm7", "director", 2), ("nm8", "self", 3)],
    ]
    assert read_result(out, "selection_size") == [{"n_films": "2", "n_people": "6"}]
    assert rows(
        selection.select_films(spark, data_dir, out, per_group=1), "tconst"
    ) == [("tt1",)]
    assert rows(
        selection.select_people(spark, data_dir, out, per_film=1), "nconst"
    ) == [("nm1",)]


def test_note_gives_reason_for_each_missing_synopsis(any_scale, inputs, out):
    links = [
        ("ok", "Old"),
        ("ok", "Alias"),
        ("twin", "Story"),
        ("none", "Story"),
        ("none", None),
        ("bare", "Bare"),
    ]
    data_dir = inputs(
        **make_selected_film_inputs("ok", "twin", "none", "bare", "gone", "unasked"),
        article_links=[
            (n, *link) for n, link in enumerate([*links, ("gone", "No page")])
        ],
        wiki_pages=[
            make_page(1, "Story", "outdated"),
            make_page(2, "Story", PLOT_PAGE),
            make_page(3, "Alias", alias_of="Story"),
            make_page(4, "Bare", "x"),
        ],
    )
    base_url = "https://en.wiki.example/wiki/"
    films_df = enrichment.enrich_films(any_scale, data_dir, out)
    assert rows(
        films_df, "tconst", "synopsis", "source_url", "retrieved_at", "note"
    ) == [
        ("bare", None, base_url + "Bare", "fetch 4", enrichment.NO_PLOT),
        ("gone", None, base_url + "No_page", None, enrichment.NO_PLOT),
        ("none", None, None, None, enrichment.NO_ARTICLE),
        ("ok", "It begins  well.", base_url + "Story", "fetch 2", None),
        ("twin", "It begins  well.", base_url + "Story", "fetch 2", None),
        ("unasked", None, None, None, enrichment.NOT_LOOKED_UP),
    ]
    assert sum(int(row["n"]) for row in read_result(out, "film_coverage")) == 6
    assert [row["primary_title"] for row in read_result(out, "enrichment_preview")] == [
        "Title bare"
    ]


def test_rerun_keeps_cached_texts_and_processes_new_links(spark, inputs, out):
    catalog = make_selected_film_inputs("tt1") | {
        "title_principals": cast({"nm1": ["tt1"], "nm2": ["tt1"]}),
        "name_basics": [person("nm1"), person("nm2")],
    }
    links = [(1, "nm1", "Ada")]
    initial_pages = [make_page(1, "Ada", "First version")]
    enrichment.collect_article_texts(
        spark, inputs(**catalog, article_links=links, wiki_pages=initial_pages), out
    )
    updated_dir = inputs(
        **catalog,
        article_links=[*links, (2, "nm2", "Bo")],
        wiki_pages=[
            *initial_pages,
            make_page(2, "Ada", "Second version"),
            make_page(3, "Bo", PLOT_PAGE),
        ],
    )
    for _ in range(2):
        assert rows(enrichment.enrich_people(spark, updated_dir, out), "biography") == [
            ("A lead.",),
            ("First version",),
        ]
    assert spark.read.text(f"{out}/caches/person_texts/*").count() == 2


def test_collect_article_texts_does_not_materialize_unrelated_pages(
    large_scale, inputs, out
):
    alias_chain = [
        make_page(n, f"Hop {n}", PLOT_PAGE * (n == 0), f"Hop {n - 1}" if n else None)
        for n in range(4)
    ]
    unrelated_pages = [
        make_page(n, f"Other {n}", alias_of="Hop 0") for n in range(10, 60)
    ]
    links = [(n, f"tt{n}", f"Hop {n}") for n in (2, 3)]
    data_dir = inputs(
        **make_selected_film_inputs("tt2", "tt3"),
        wiki_pages=alias_chain + unrelated_pages,
        article_links=links,
    )
    with written_tables(large_scale) as written_dfs:
        texts_df = enrichment.collect_article_texts(large_scale, data_dir, out)
    assert [
        (text, url[-5:])
        for _, text, url in rows(texts_df, "article", "page_text", "source_url")
    ] == [
        ("It  begins [1] well.", "Hop_0"),
        (None, "Hop_1"),
    ]
    assert max(df.count() for df in written_dfs) == 2


def test_alias_resolution_stops_after_two_hops(spark, inputs):
    alias_chain = [
        make_page(n, f"Hop {n}", alias_of=f"Hop {n - 1}" if n else None)
        for n in range(4)
    ]
    data_dir = inputs(
        wiki_pages=alias_chain,
        article_links=[(n, f"id{n}", f"Hop {n}") for n in range(5)],
    )
    assert rows(
        pages.resolve_articles(spark, data_dir),
        "entity_id",
        "page_title",
        "hops",
        "resolved",
    ) == [
        *[(f"id{n}", "Hop 0", n, True) for n in range(3)],
        ("id3", "Hop 1", 2, False),
        ("id4", "Hop 4", 0, False),
    ]


def test_name_linking_selects_first_matching_page_and_resumes_from_cache(
    spark, inputs, out
):
    catalog = {
        "title_basics": [
            film("tt1", 1979, title="Drift"),
            film("tt2", None, title="Ember"),
        ],
        "title_ratings": [("tt1", 7.0, 20), ("tt2", 7.0, 10)],
        "title_principals": cast({"nm1": ["tt1"]}),
        "name_basics": [person("nm1", "Ada Vale")],
    }
    initial_pages = [
        make_page(
            1, "Drift (1979 film)", description="film", page_type="disambiguation"
        ),
        make_page(2, "Drift (film)", summary="A FILM.", revision="7"),
        make_page(3, "Drift", description="film"),
        make_page(4, "Ada Vale", description="River", summary="x" * 297 + "born"),
        make_page(5, "Ember (TV series)", description="Sitcom"),
    ]
    first_run_df = linking.link_entities_by_name(
        spark, inputs(**catalog, wiki_pages=initial_pages), out, n_titles=1
    )
    expected = [("nm1", "not_found", None, None), ("tt1", "ok", "Drift (film)", "7")]
    assert (
        rows(first_run_df, "entity_id", "status", "page_title", "revision") == expected
    )

    updated_dir = inputs(
        **catalog,
        wiki_pages=[*initial_pages, make_page(6, "Ada Vale", description="Actress")],
    )
    second_run_df = linking.link_entities_by_name(spark, updated_dir, out)
    expected.append(("tt2", "ok", "Ember (TV series)", None))
    assert (
        rows(second_run_df, "entity_id", "status", "page_title", "revision") == expected
    )
    assert (
        len(read_result(out, "link_entities_by_name"))
        == spark.read.text(f"{out}/caches/name_links/*").count()
        == 3
    )


def test_name_linking_matches_reference_sql(spark):
    links_df = linking.link_entities_by_name(spark, sample_dir("sf0.01"))
    assert_tables_equal(
        links_df.drop("fetched_at"),
        run_reference_sql(sample_dir("sf0.01"), "top_entity_pages"),
    )
    assert all(
        datetime.fromisoformat(timestamp).tzinfo
        for (timestamp,) in rows(links_df, "fetched_at")
    )
