"""Edge cases of loading, on small made-up warehouses and landed responses."""

import datetime as dt
import json

from marquee.operators import flatten, maintain
from marquee.plans import daily
from marquee.plans.warehouse import Warehouse
from marquee.schemas import TABLES
from marquee.session import new_run_dir
from marquee.sources import responses

DAY = dt.date(2021, 6, 2)
T0 = dt.datetime(2021, 6, 2, 3, 0, 0)


def _table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def _landed(spark, rows):
    """Envelope rows (id, endpoint, region, movie_id, page, status, body dict or text)."""
    out = []
    for i, (endpoint, region, movie_id, page, status, body) in enumerate(rows, start=1):
        text = body if isinstance(body, str) else json.dumps(body)
        out.append((i, 1, endpoint, DAY, region, movie_id, page, status, T0 + dt.timedelta(minutes=i), text))
    return _table(spark, "landed_responses", out)


def _listing(results, page=1, total_pages=1):
    return {"page": page, "results": results, "total_pages": total_pages, "total_results": len(results)}


def _tracked(spark):
    return _table(spark, "tracked_country_list", [(1, "GB", dt.date(2019, 6, 1)), (2, "US", dt.date(2019, 6, 1))])


def test_empty_listings_clear_the_day_and_keep_other_days(spark):
    # made-up history: two days stored; the run day's listings landed complete but empty
    stored = _table(
        spark,
        "now_playing",
        [(10, 1, DAY, 1.0, 5.0, 3.0), (11, 2, DAY, 2.0, 6.0, 4.0), (10, 1, DAY - dt.timedelta(days=1), 1.0, 5.0, 2.5)],
    )
    landed = _landed(spark, [("now_playing", "GB", None, 1, 200, _listing([])), ("now_playing", "US", None, 1, 200, _listing([]))])
    tracked = _tracked(spark)
    wh = Warehouse(spark, new_run_dir(spark, "edge-empty"))
    wh.write("now_playing", stored)
    assert maintain.incomplete_listings(landed, tracked, DAY).isEmpty()
    batch, _ = maintain.listing_batch(landed, tracked, DAY)
    wh.overwrite_partition("now_playing", DAY, batch)
    after = wh.read("now_playing").collect()
    assert [(r.movie_id, r.now_playing_date) for r in after] == [(10, DAY - dt.timedelta(days=1))]


def test_a_missing_country_listing_keeps_history(spark):
    # made-up landing: GB arrived, US failed with no retry
    landed = _landed(
        spark,
        [
            ("now_playing", "GB", None, 1, 200, _listing([{"id": 10, "popularity": 1.0, "genre_ids": []}])),
            ("now_playing", "US", None, 1, 500, {"status_code": 11, "success": False}),
        ],
    )
    bad = maintain.incomplete_listings(landed, _tracked(spark), DAY).collect()
    assert [r.country_code for r in bad] == ["US"]


def test_genres_replaced_exactly_and_failed_listing_keeps_genres(spark):
    # made-up genres: movie 10 moves from [1, 2] to [2, 3]; movie 20 is not listed today
    genre = _table(spark, "genre", [(10, 1), (10, 2), (20, 7), (20, 7)])
    landed = _landed(
        spark,
        [
            ("now_playing", "GB", None, 1, 200, _listing([{"id": 10, "genre_ids": [2, 3]}, {"id": 30, "genre_ids": []}])),
            ("now_playing", "US", None, 1, 200, _listing([{"id": 10, "genre_ids": [3]}])),
        ],
    )
    out = sorted(tuple(r) for r in maintain.refresh_genres(genre, landed, DAY).collect())
    assert out == [(10, 2), (10, 3), (20, 7), (20, 7)]


def test_zero_reviews_clears_a_movie_and_a_failed_page_keeps_it(spark):
    # made-up reviews: movie 10 now has none; movie 20's second page failed
    stored = _table(
        spark,
        "reviews",
        [(10, "r1", "kim", "old", "u1"), (20, "r2", "lee", "kept", "u2"), (30, "r3", "ann", "untouched", "u3")],
    )
    landed = _landed(
        spark,
        [
            ("reviews", None, 10, 1, 200, {"id": 10, "page": 1, "results": [], "total_pages": 1, "total_results": 0}),
            (
                "reviews",
                None,
                20,
                1,
                200,
                {"id": 20, "page": 1, "results": [{"id": "r9", "author": "x", "content": "new", "url": "u"}], "total_pages": 2, "total_results": 21},
            ),
            ("reviews", None, 20, 2, 429, {"status_code": 25, "success": False}),
        ],
    )
    fetches = responses.complete_review_fetches(landed)
    refreshed = fetches.select("movie_id").distinct()
    out = maintain.replace_by_scope(stored, flatten.review_elements(fetches).distinct(), refreshed)
    assert sorted(r.review_id for r in out.collect()) == ["r2", "r3"]


def test_details_without_credits_wait_for_the_rerun(spark):
    # made-up landing: details of 40 and 50 arrived, only 50's credits did
    movie = _table(spark, "movie", [(10, "Stored", None, False, 0, None, None, None, None, None, False)])
    details = [
        ("details", None, m, 1, 200, {"id": m, "title": f"M{m}", "budget": 3_000_000_000, "release_date": "",
                                      "production_companies": [{"id": 1, "name": "A", "origin_country": ""}]})
        for m in (40, 50)
    ]
    credits = [("credits", None, 50, 1, 200, {"id": 50, "cast": [], "crew": []}), ("credits", None, 40, 1, 500, {"success": False})]
    landed = _landed(spark, details + credits)
    wh = Warehouse(spark, new_run_dir(spark, "added-movies"))
    wh.write("movie", movie)
    for name in ("production_company", "movie_cast", "crew"):
        wh.create_empty(name)

    def append(responses_so_far):
        added = [r.movie_id for r in maintain.added_movie_ids(wh.read("movie"), responses_so_far).collect()]
        daily.append_new_movies(wh, responses_so_far, spark.createDataFrame([(m,) for m in added], "movie_id bigint"), DAY)
        return added

    assert append(landed) == [50]
    rows = {r.movie_id: r for r in wh.read("movie").collect()}
    assert sorted(rows) == [10, 50]
    assert rows[50].budget == 3_000_000_000 and rows[50].release_date is None
    assert [(r.movie_id, r.company_id, r.origin_country) for r in wh.read("production_company").collect()] == [(50, 1, None)]
    # credits of 40 arrive in a later retry: the rerun adds it, and nothing twice
    retry = _landed(spark, details + credits + [("credits", None, 40, 1, 200, {"id": 40, "cast": [], "crew": []})])
    assert append(retry) == [40]
    assert sorted(r.movie_id for r in wh.read("movie").collect()) == [10, 40, 50]


def test_differing_repeats_are_quarantined_once_however_often_a_day_is_loaded(spark):
    # made-up listing: 1 comes twice alike, 2 with two popularities, 3 once without one
    def listed(movie_id, popularity):
        return {"id": movie_id, "vote_count": 5, "vote_average": None, "popularity": popularity, "genre_ids": []}

    results = [listed(1, 2.0), listed(1, 2.0), listed(2, 1.0), listed(2, 3.0), listed(3, 4.0), listed(3, None)]
    landed = _landed(spark, [("now_playing", "GB", None, 1, 200, _listing(results)), ("genres", None, None, None, 200, {"genres": []})])
    wh = Warehouse(spark, new_run_dir(spark, "rejected"))
    daily.initialize_warehouse(wh, _table(spark, "full_country_list", [(1, "GB", "United Kingdom")]), landed, DAY)
    for _ in range(2):
        daily.daily_load(wh, landed, DAY, redo=True)
    assert [(r.movie_id, r.popularity) for r in wh.read("now_playing").collect()] == [(1, 2.0)]
    rejected = spark.read.parquet(f"{wh.root}/_quarantine/now_playing.parquet").collect()
    assert {r.reason for r in rejected} == {"conflicting_key"}
    assert sorted((r.movie_id, r.popularity or 0.0) for r in rejected) == [(2, 1.0), (2, 3.0), (3, 0.0), (3, 4.0)]
