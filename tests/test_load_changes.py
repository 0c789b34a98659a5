"""What loads change and leave: reported row counts, reloaded days and files of untouched movies."""

import datetime as dt

import pytest

from marquee import jobs
from marquee.plans import daily
from marquee.plans.warehouse import LOADED_TABLES, Warehouse
from marquee.schemas import TABLES
from marquee.session import new_run_dir
from marquee.sources import responses
from marquee.sources.tables import read_table
from tests.oracle import normalize
from tests.test_late_days import FIRST, LANDED, LATE, SECOND, _landed, _listing, _reviews, _warehouse

THIRD = dt.date(2021, 6, 2)


def _rows(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def test_only_buckets_of_changed_movies_are_rewritten(spark):
    wh = Warehouse(spark, new_run_dir(spark, "buckets"), buckets=8)
    wh.write("genre", _rows(spark, "genre", [(m, 1) for m in range(100)] + [(5, 1)]))
    bucket_of = {r.movie_id: r.bucket for r in wh._bucket_rows("genre", wh.path("genre")).collect()}
    gone = [m for m, b in bucket_of.items() if b == bucket_of[7]]
    other = next(m for m, b in bucket_of.items() if b != bucket_of[7])
    before = set(wh.read("genre").inputFiles())

    # One movie gets a new genre; all movies of another bucket lose theirs.
    movies = spark.createDataFrame([(m,) for m in [other, *gone]], "movie_id long")
    wh.stage_movies("genre", _rows(spark, "genre", [(other, 2)]), movies)
    for _ in range(2):  # finishing the copy again changes nothing
        wh.swap_in("genre")
        want = [(m, 1) for m in [*range(100), 5] if m not in (other, *gone)] + [(other, 2)]
        assert sorted(map(tuple, wh.read("genre").collect())) == sorted(want)
    after = set(wh.read("genre").inputFiles())
    touched = {f"bucket={bucket_of[m]}/" for m in (other, 7)}
    assert {f for f in before if not any(t in f for t in touched)} == {f for f in after if not any(t in f for t in touched)}
    assert len(before & after) >= 6


def test_changes_of_each_load(spark):
    # Made-up responses of a third day: movie 10 is listed again, its page of reviews holds none, movie 30 is new.
    third = [
        (21, THIRD, "now_playing", "GB", None, 1, _listing([(10, [2, 3]), (30, [])])),
        (22, THIRD, "reviews", None, 10, 1, {"results": [], "total_results": 0, "total_pages": 1}),
        (23, THIRD, "details", None, 30, None, {"id": 30, "title": "A film", "production_companies": [{"id": 1, "name": "A"}, {"id": 1, "name": "B"}, {"id": None}]}),
        (24, FIRST, "credits", None, 30, None, {"id": 30, "cast": [{"cast_id": 1}, {"cast_id": None}], "crew": []}),
    ]
    landed = _landed(spark, [*LANDED, *third])
    wh, _ = _warehouse(spark, landed)
    outcome = daily.load_days(wh, landed, [FIRST, SECOND, THIRD], catch_up=False)
    assert [s for _, s in outcome] == ["stopped_incomplete_listing", "loaded", "loaded"]
    found = {(r.run_date, r.table_name): tuple(r)[2:] for r in wh.changes().collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == FIRST} == dict.fromkeys(LOADED_TABLES, (0, 0, 0))
    assert {k[1]: v for k, v in found.items() if k[0] == SECOND and any(v)} == {"now_playing": (1, 0, 0), "genre": (1, 0, 0), "reviews": (1, 0, 0)}
    assert {k[1]: v for k, v in found.items() if k[0] == THIRD} == {
        "now_playing": (2, 0, 1), "genre": (2, 1, 0), "reviews": (0, 1, 0), "movie": (1, 0, 0),
        "production_company": (2, 0, 0), "movie_cast": (1, 0, 0), "crew": (0, 0, 0),
    }


def test_changes_carry_over_to_the_next_day(spark, odd_dir):
    rows = {(r.run_date, r.table_name): r for r in jobs.daily_load_summary(spark, odd_dir).collect()}
    days = sorted({d for d, _ in rows})
    assert len(rows) == len(days) * len(LOADED_TABLES)
    for name in LOADED_TABLES:
        stored = read_table(spark, odd_dir, name).count()
        for day in days:
            r = rows[day, name]
            assert r.rows_kept + r.rows_replaced == stored
            stored = r.rows_kept + r.rows_added
    landed, tracked = (read_table(spark, odd_dir, n) for n in ("landed_responses", "tracked_country_list"))
    stopped = {r.run_date for r in responses.listing_completeness(landed, tracked).filter("not complete").collect()}
    for (day, _), r in rows.items():
        assert day not in stopped or (r.rows_added, r.rows_replaced) == (0, 0)


def test_reloading_an_incomplete_day_fails(spark):
    landed = _landed(spark, LANDED)
    wh, _ = _warehouse(spark, landed)
    with pytest.raises(daily.IncompleteListing):
        daily.daily_load(wh, landed, FIRST, redo=True)
    assert wh.read("now_playing").isEmpty()


def test_reloading_a_day_leaves_reviews_of_later_days(spark):
    # Without movie 20, whose reviews were fetched on the first day only.
    landed = _landed(spark, [*(r for r in LANDED if r[4] != 20), LATE])
    wh, _ = _warehouse(spark, landed)
    daily.load_days(wh, landed, [FIRST, SECOND])
    files, rows = set(wh.read("reviews").inputFiles()), normalize(wh.read("reviews").collect())
    daily.daily_load(wh, landed, FIRST, redo=True)
    assert set(wh.read("reviews").inputFiles()) == files and normalize(wh.read("reviews").collect()) == rows

    # A made-up review of the second day that landed since is still stored.
    corrected = landed.union(_landed(spark, [(31, SECOND, "reviews", None, 10, 1, _reviews("corrected text"))]))
    daily.daily_load(wh, corrected, FIRST, redo=True)
    assert [r.review_text for r in wh.read("reviews").collect()] == ["corrected text"]
