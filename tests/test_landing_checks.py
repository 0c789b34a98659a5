"""Checks of landed batches against a plain count over the parsed bodies."""

import json
from collections import Counter, defaultdict

import pytest

from marquee import jobs
from marquee.schemas import TABLES
from marquee.sources.tables import read_table

FIELDS = {
    "movie_cast": ("cast", ("cast_id", "id", "credit_id", "gender", "name", "order", "character")),
    "crew": ("crew", ("credit_id", "id", "gender", "department", "job", "name")),
    "reviews": ("results", ("id", "author", "content", "url")),
    "production_company": ("production_companies", ("id", "name", "origin_country")),
}
MOVIE = ("id", "title", "overview", "adult", "budget", "homepage", "imdb_id", "status", "release_date", "tagline", "video")


def _staged(response, countries):
    """(table, row) of everything a response holds, in the tables' column order."""
    body, movie = json.loads(response.body), response.movie_id
    if response.endpoint == "now_playing":
        for e in body["results"]:
            if response.region in countries:
                numbers = tuple(None if e.get(k) is None else float(e[k]) for k in ("vote_count", "vote_average", "popularity"))
                yield "now_playing", (e.get("id"), countries[response.region], response.run_date, *numbers)
            yield from (("genre", (e.get("id"), g)) for g in e.get("genre_ids") or [])
    if response.endpoint == "details":
        movie = body["id"]
        yield "movie", tuple(body.get(k) or None if k == "release_date" else body.get(k) for k in MOVIE)
    tables = {"details": ["production_company"], "credits": ["movie_cast", "crew"], "reviews": ["reviews"]}.get(response.endpoint, [])
    for table in tables:
        part, fields = FIELDS[table]
        for e in body.get(part) or []:
            values = (e.get(k) for k in fields)
            yield table, (movie, *(v or None if table == "production_company" else v for v in values))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_broken_rules_equal_a_plain_count(spark, request, which):
    folder = request.getfixturevalue(which)
    countries = {r.country_code: r.country_id for r in read_table(spark, folder, "tracked_country_list").collect()}
    chosen = {r.response_id for r in jobs.current_responses(spark, folder).collect()}
    rows = defaultdict(set)
    for response in read_table(spark, folder, "landed_responses").collect():
        if response.response_id in chosen:
            for table, row in _staged(response, countries):
                rows[response.run_date, table].add(row)
    expected = Counter()
    for (day, table), found in rows.items():
        spec = TABLES[table]
        places = [spec.column_names.index(k) for k in spec.key]
        sharing = Counter(tuple(row[k] for k in places) for row in found)
        for row in found:
            for name, value in zip(spec.column_names, row, strict=True):
                if name in spec.key and value is None:
                    expected[day, table, "not_null", name] += 1
                if name in spec.lengths and value is not None and len(value.rstrip(" ")) > spec.lengths[name]:
                    expected[day, table, "length", name] += 1
            key = tuple(row[k] for k in places)
            if None not in key and sharing[key] > 1:
                expected[day, table, "key", None] += 1
    assert {tuple(r)[:4]: r.failed_rows for r in jobs.check_landed_batch(spark, folder).collect()} == expected
