"""Days loaded late, again or after a new set-up, on small made-up responses."""

import datetime as dt
import json

import pytest

from marquee.operators import checks
from marquee.plans import daily
from marquee.plans.warehouse import Warehouse
from marquee.schemas import TABLES, WAREHOUSE_TABLES
from marquee.session import new_run_dir
from tests.oracle import normalize

FIRST, SECOND = dt.date(2021, 5, 31), dt.date(2021, 6, 1)


def _listing(ids_and_genres, total_pages=1):
    results = [{"id": i, "popularity": 1.0, "vote_count": 3, "vote_average": 5.0, "genre_ids": g} for i, g in ids_and_genres]
    return {"results": results, "total_pages": total_pages}


def _reviews(text):
    return {"results": [{"id": "r1", "author": "A. Viewer", "content": text, "url": "u"}], "total_results": 1, "total_pages": 1}


# Made-up responses: (id, run date, endpoint, region, movie, page, body). Genre 1 is renamed on the second day.
LANDED = [
    (1, FIRST, "genres", None, None, None, {"genres": [{"id": 1, "name": "Old name"}]}),
    (2, FIRST, "now_playing", "GB", None, 1, _listing([(10, [1])], total_pages=2)),
    (3, FIRST, "reviews", None, 10, 1, _reviews("old text")),
    (4, FIRST, "reviews", None, 20, 1, _reviews("only on the first day")),
    (5, SECOND, "genres", None, None, None, {"genres": [{"id": 1, "name": "New name"}]}),
    (6, SECOND, "now_playing", "GB", None, 1, _listing([(10, [2])])),
    (7, SECOND, "reviews", None, 10, 1, _reviews("new text")),
]
LATE = (8, FIRST, "now_playing", "GB", None, 2, _listing([(20, [3])], total_pages=2))


def _landed(spark, rows):
    fetched = dt.datetime(2021, 6, 1, 3)
    made = [(i, 1, end, day, region, movie, page, 200, fetched + dt.timedelta(minutes=i), json.dumps(body)) for i, day, end, region, movie, page, body in rows]
    return spark.createDataFrame(made, TABLES["landed_responses"].schema)


def _warehouse(spark, landed):
    wh = Warehouse(spark, new_run_dir(spark, "late-days"))
    countries = spark.createDataFrame([(1, "GB", "United Kingdom")], TABLES["full_country_list"].schema)
    daily.initialize_warehouse(wh, countries, landed, FIRST)
    return wh, countries


def _state(wh):
    return {n: normalize(wh.read(n).collect()) for n in WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def clean(spark):
    landed = _landed(spark, [*LANDED, LATE])
    wh, _ = _warehouse(spark, landed)
    assert [s for _, s in daily.load_days(wh, landed, [FIRST, SECOND])] == ["loaded", "loaded"]
    return _state(wh)


def test_a_late_page_completes_its_day_and_leaves_later_data(spark, clean):
    before, after = _landed(spark, LANDED), _landed(spark, [*LANDED, LATE])
    wh, _ = _warehouse(spark, before)
    assert [s for _, s in daily.load_days(wh, before, [FIRST, SECOND])] == ["stopped_incomplete_listing", "loaded"]
    daily.daily_load(wh, after, FIRST)
    assert _state(wh) == clean
    assert [r.genre_name for r in wh.read("genre_type").collect()] == ["New name"]
    assert {(r.movie_id, r.genre_id) for r in wh.read("genre").collect()} == {(10, 2), (20, 3)}
    assert {(r.movie_id, r.review_text) for r in wh.read("reviews").collect()} == {(10, "new text"), (20, "only on the first day")}
    assert [r.number_of_movies for r in wh.read("monthly_country_movie_count").collect()] == [2]


def test_a_corrected_page_reloads_a_finished_day(spark, clean):
    landed = _landed(spark, [*LANDED, LATE])
    wh, countries = _warehouse(spark, landed)
    daily.load_days(wh, landed, [FIRST, SECOND])
    corrected = landed.union(_landed(spark, [(9, *LATE[1:6], _listing([(20, [3]), (30, [])], total_pages=2))]))
    daily.daily_load(wh, corrected, FIRST)
    listed = wh.read("now_playing").filter(f"now_playing_date = '{FIRST}'")
    assert {r.movie_id for r in listed.collect()} == {10, 20, 30}
    assert [r.number_of_movies for r in wh.read("monthly_country_movie_count").collect()] == [3]

    # Set up anew, the warehouse loads all days again.
    daily.initialize_warehouse(wh, countries, landed, FIRST, overwrite=True)
    assert wh.read("now_playing").isEmpty()
    daily.load_days(wh, landed, [FIRST, SECOND])
    assert _state(wh) == clean


def test_a_strict_load_with_a_long_value_changes_nothing(spark):
    role = TABLES["movie_cast"].lengths["character_name"] * "x" + "x"
    credits = {"cast": [{"cast_id": 1, "id": 5, "credit_id": "c1", "name": "B. Player", "character": role}], "crew": []}
    added = [(11, SECOND, "details", None, 10, None, {"id": 10, "title": "A film"}), (12, SECOND, "credits", None, 10, None, {"id": 10, **credits})]
    landed = _landed(spark, [*LANDED, *added])
    wh, _ = _warehouse(spark, landed)
    before = _state(wh)
    with pytest.raises(checks.ConstraintViolation, match="length"):
        daily.daily_load(wh, landed, SECOND, strict=True)
    assert _state(wh) == before

    # Otherwise the load reports the value and goes on.
    daily.daily_load(wh, landed, SECOND)
    assert [tuple(r) for r in wh.broken_rules().collect()] == [("movie_cast", "length", "character_name", 1, SECOND)]
    assert [r.character_name for r in wh.read("movie_cast").collect()] == [role]
