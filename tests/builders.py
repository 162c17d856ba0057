"""Builders for small test inputs. All titles, people, pages and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta

DAY_ONE = datetime(2026, 11, 2, tzinfo=UTC)


def film(
    tconst, year=2000, runtime=90, genres="Drama", title=None, kind="movie", adult=False
):
    title = f"Title {tconst}" if title is None else title
    return (tconst, kind, title, title, adult, year, None, runtime, genres)


def person(nconst, name=None):
    return (nconst, name or f"Name {nconst}")


def make_page(fetch_id, title, body=None, alias_of=None, **fields):
    page_type = "redirect" if alias_of else "standard"
    return {
        "fetch_id": fetch_id,
        "title": title,
        "body": body,
        "alias_of": alias_of,
        "page_type": page_type,
    } | ({"retrieved_at": f"fetch {fetch_id}"} | fields)


def make_claim(claim_id, tconst, iso1=None, iso3=None, wm=None):
    entity_uri = f"http://data.example/entity/Q{claim_id}"
    values = {
        "title_ref": tconst,
        "film": entity_uri,
        "iso1": iso1,
        "iso3": iso3,
        "wm": wm,
    }
    bindings = {
        name: None if value is None else {"value": value}
        for name, value in values.items()
    }
    return bindings | {"claim_id": claim_id, "retrieved_at": f"claim {claim_id}"}


def change(title, minute=0, **fields):
    """Return the JSON payload of an edit event that occurs ``minute`` minutes after ``DAY_ONE``."""
    epoch_seconds = int(DAY_ONE.timestamp() + minute * 60)
    return json.dumps(
        {
            "type": "edit",
            "wiki": "enwiki",
            "namespace": 0,
            "title": title,
            "timestamp": epoch_seconds,
        }
        | fields
    )


def make_feed(*daily_payloads):
    """Build feed rows from one list of payloads per arrival day."""
    arrivals = [
        (DAY_ONE + timedelta(days=day, hours=23), payload)
        for day, payloads in enumerate(daily_payloads)
        for payload in payloads
    ]
    return [(feed_id, *arrival) for feed_id, arrival in enumerate(arrivals)]


def cast(films_by_person, category="actor"):
    """Build credit rows from a mapping of people to their films."""
    pairs = [
        (tconst, nconst)
        for nconst, films in films_by_person.items()
        for tconst in films
    ]
    offset = 0 if category == "actor" else 1000
    return [
        (tconst, offset + i, nconst, category)
        for i, (tconst, nconst) in enumerate(pairs)
    ]
