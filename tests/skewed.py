"""Dirty, skewed inputs with hot keys (title, person, name, article, alias target) and heavily duplicated rows.

All data is synthetic.
"""

from random import Random

from tests.builders import change, make_claim, make_feed, film, make_page

TITLES = [f"tt{n}" for n in range(260)]
CROWDED, ORDINARY = TITLES[:3], TITLES[3:]
PEOPLE = [f"nm{n}" for n in range(220)]
STARS, DIRECTORS = PEOPLE[:14], PEOPLE[8:30]
GENRES = [
    "Drama",
    "Drama,Comedy",
    "Drama,Horror,War",
    "Action",
    "Comedy,War",
    " ",
    None,
]
EDGE_CASE_NAMES = [
    "Harbour",
    "Harbour",
    "harbour ",
    'Say "NA", twice',
    "NA",
    "Ünder (1999)",
    "日本の夏",
    " ",
    None,
]
ARTICLES = ["Harbour", "Harbour (film)", "A/B *~ é", *(f"Page {n}" for n in range(20))]
EPISODES = [
    (f"ep{n}", "series", n // 12 + 1 if n < 36 else None, n % 12) for n in range(40)
]


def _generate_name(rng, default_name):
    return rng.choice(EDGE_CASE_NAMES) if rng.random() < 0.5 else default_name


def _generate_title(rng, tconst):
    name = _generate_name(rng, f"Film {tconst}")
    title_type = rng.choice(["movie"] * 9 + ["tvSeries", None])
    is_adult = rng.choice([False] * 9 + [None, True])
    start_year = rng.choice([*range(1981, 2027, 3), 2010, 2031, None])
    end_year = rng.choice([None, None, 1990])
    runtime = rng.choice([*range(85, 110), 41, 40, 300, 1001, -3, None])
    return (
        tconst,
        title_type,
        name,
        name,
        is_adult,
        start_year,
        end_year,
        runtime,
        rng.choice(GENRES),
    )


def _generate_titles(rng):
    films = [_generate_title(rng, tconst) for tconst in ORDINARY] + [
        film(tconst, title="Harbour") for tconst in CROWDED
    ]
    return [
        *films,
        film("series", kind="tvSeries"),
        *(film(row[0], kind="tvEpisode") for row in EPISODES),
    ]


def _generate_ratings(rng):
    votes = [0, 100, 999, 1000, 5000, 10000, 20000, 20000, 90000, 90000, None]
    rows = [
        (tconst, rng.choice([*range(30, 91), 0, 110]) / 10, rng.choice(votes))
        for tconst in [*ORDINARY, "lost"]
    ]
    rows += [(tconst, 7.5, 90000) for tconst in CROWDED]
    return rows + [
        (row[0], 9.0 - n // 6 / 2, 20 + n % 2) for n, row in enumerate(EPISODES)
    ]


def _generate_crew(rng):
    directors = [*DIRECTORS, "ghost", " ", "nm9,nm10"]
    writers = [None, "nm9", "nm10,nm1"]
    rows = [(tconst, rng.choice(directors), rng.choice(writers)) for tconst in ORDINARY]
    return rows + [(tconst, ",".join(PEOPLE[5:125]), None) for tconst in CROWDED]


def _generate_credits(rng):
    other_categories = ["self", "writer", "editor", "", None]
    credits = [
        (t, p, rng.choice(["actor", "actress"]))
        for t in TITLES
        for p in ["nm0", *rng.sample(STARS, 3)]
    ]
    credits += [(t, rng.choice(DIRECTORS), "director") for t in TITLES]
    credits += [
        (t, rng.choice([*PEOPLE, "ghost"]), rng.choice(other_categories))
        for t in TITLES
    ]
    credits += [(t, p, "actor") for t in CROWDED for p in PEOPLE[10:130]]
    credits += [
        (CROWDED[0], p, category)
        for p in PEOPLE
        for category in ("actress", "director", "self")
    ]
    rows = [(t, n, p, category) for n, (t, p, category) in enumerate(credits)] + [
        ("tt5", None, "nm1", "actor")
    ]
    return rows + [rows[40]] * 600 + [("lost", 1, "nm1", "actor")]


def _generate_alternative_titles(rng, titles):
    languages = ["en", "fr", "zh", "cmn", "", None]
    return [
        (
            tconst,
            n,
            rng.choice([original_title, f" {original_title}".upper(), "Other"]),
            None,
            rng.choice(languages),
        )
        for tconst, _, _, original_title, *_ in titles[: len(TITLES)]
        for n in range(150 if tconst == "tt3" else 3)
    ]


def _generate_pages(rng):
    text = "Lead [1] words\there.\n\n== Plot ==\nIt\xa0begins.  It [22] ends.\n=== More ===\nx"
    bodies = [
        text,
        text,
        "Only an introduction.",
        "== Plot ==\n=== Act ===\nSub",
        "",
        None,
    ]
    titles = ["Harbour"] * 8 + ARTICLES
    descriptions = ["A FILM", "actor", None]
    pages = [
        {
            "title": rng.choice(titles),
            "body": rng.choice(bodies),
            "description": rng.choice(descriptions),
        }
        for _ in range(90)
    ]
    pages += [
        {"title": f"Alias {n}", "alias_of": "Harbour" if n % 2 else f"Alias {n + 2}"}
        for n in range(40)
    ]
    pages += [
        {"title": f"Loop {n}", "alias_of": f"Loop {(n + 1) % 3}"} for n in range(4)
    ]
    return [make_page(n, **fields) for n, fields in enumerate(pages)]


def _generate_people(rng):
    return [
        (
            p,
            _generate_name(rng, f"Person {p}"),
            1950,
            rng.choice([None, 1940, 2000]),
            None,
            "tt1, ,lost",
        )
        for p in PEOPLE
    ]


def _generate_claims(rng):
    films = ["tt0"] * 99 + TITLES
    iso_codes = [None, "", "EN ", "zh", "de"]
    wiki_codes = [None, "pt-br", "zh-yue"]
    return [
        make_claim(
            n, rng.choice(films), rng.choice(iso_codes), None, rng.choice(wiki_codes)
        )
        for n in range(300)
    ]


def _generate_links(rng):
    entities = ["nm0"] * 200 + TITLES + PEOPLE
    targets = (
        ["Harbour"] * 25
        + ARTICLES
        + [f"Alias {n}" for n in range(30, 41)]
        + ["Loop 0", "Nowhere", None, None]
    )
    return [(n, rng.choice(entities), rng.choice(targets)) for n in range(900)]


def _generate_feed(rng):
    titles = ["Harbour"] * 6 + [
        "HARBOUR (1994 film)",
        "Harbour (actor)",
        "Harbour (river)",
        "Film tt7",
        "Ünder",
        "",
    ]
    daily_batches = [
        [
            change(rng.choice(titles), day * 40 + rng.randrange(-45, 60))
            for _ in range(25)
        ]
        for day in range(3)
    ]
    return make_feed(*([*payloads, "{", None] for payloads in daily_batches))


def _generate_dump_lines():
    lines = ["head", 'tt1\tmovie\t"Open\t\\N\t1\t19x4\t+7', "  ", "\t\t", "tt2", "head"]
    return [
        (n, "title_basics", "a.tsv", n, line) for n, line in enumerate(lines, start=1)
    ]


def generate_skewed_inputs(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    titles = _generate_titles(rng)
    ratings = _generate_ratings(rng)
    crew = _generate_crew(rng)
    credits = _generate_credits(rng)
    alternative_titles = _generate_alternative_titles(rng, titles)
    return {
        "title_basics": titles + [titles[5]] * 120,
        "title_ratings": ratings + [ratings[7]] * 120,
        "title_crew": crew + [crew[9]] * 120,
        "title_episode": EPISODES + EPISODES[:2] + [("lost", "series", 3, 13)],
        "title_principals": credits,
        "title_akas": alternative_titles + alternative_titles[:30],
        "wiki_pages": _generate_pages(rng),
        "name_basics": _generate_people(rng),
        "language_claims": _generate_claims(rng),
        "article_links": _generate_links(rng),
        "change_feed": _generate_feed(rng),
        "dump_lines": _generate_dump_lines(),
    }
