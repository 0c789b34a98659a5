import pytest

from marquee import jobs
from marquee.operators import flatten
from marquee.sources import responses
from tests.oracle import assert_same_rows

CASES = [
    (jobs.read_responses, responses.READ_RESPONSES_SQL),
    (jobs.current_responses, responses.CURRENT_RESPONSES_SQL),
    (jobs.listing_completeness, responses.LISTING_COMPLETENESS_SQL),
    (jobs.flatten_genre_types, flatten.FLATTEN_GENRE_TYPES_SQL),
    (jobs.flatten_now_playing, flatten.FLATTEN_NOW_PLAYING_SQL),
    (jobs.explode_genres, flatten.EXPLODE_GENRES_SQL),
    (jobs.flatten_movies, flatten.FLATTEN_MOVIES_SQL),
    (jobs.flatten_companies, flatten.FLATTEN_COMPANIES_SQL),
    (jobs.flatten_cast, flatten.FLATTEN_CAST_SQL),
    (jobs.flatten_crew, flatten.FLATTEN_CREW_SQL),
    (jobs.flatten_reviews, flatten.FLATTEN_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_response_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _landed(spark, rows):
    from marquee.schemas import TABLES

    return spark.createDataFrame(rows, TABLES["landed_responses"].schema)


def test_mistyped_field_is_accepted_kept_and_reported(spark):
    import datetime as dt

    from marquee.sources import responses as r

    t = dt.datetime(2021, 5, 27, 3, 0, 0)
    d = dt.date(2021, 5, 27)
    # made-up responses: a details body with a text budget, a truncated one, an error body
    rows = [
        (1, 1, "details", d, None, 10, 1, 200, t, '{"id": 10, "title": "Ten", "budget": "lots", "release_date": "2021-02-30"}'),
        (2, 1, "details", d, None, 11, 1, 200, t, '{"id": 11, "title": "Elev'),
        (3, 1, "details", d, None, 12, 1, 200, t, '{"status_code": 34, "success": false}'),
    ]
    landed = _landed(spark, rows)
    marked = {x.response_id: (x.accepted, x.reason) for x in r.read_responses(landed).collect()}
    assert marked == {1: (True, None), 2: (False, "malformed"), 3: (False, "missing_field")}
    acc = r.accepted(landed, "details")
    assert [x.response_id for x in acc.collect()] == [1]
    movies, rejects = flatten.flatten_movies(acc)
    row = movies.collect()[0]
    assert (row.movie_id, row.title, row.budget, row.release_date) == (10, "Ten", None, None)
    assert sorted((x.column_name, x.reason) for x in rejects.collect()) == [
        ("body", "field_of_wrong_type"),
        ("release_date", "not_a_date"),
    ]


def test_one_mistyped_value_keeps_the_page(spark):
    """Made-up page: the popularity of one movie is text."""
    from marquee.sources import responses

    body = '{"page": 1, "total_pages": 1, "results": [{"id": 1, "popularity": "n/a"}, {"id": 2, "popularity": 3.5}]}'
    row = (1, 1, "now_playing", "GB", 1, 200, body)
    landed = spark.createDataFrame([row], "response_id long, batch_id long, endpoint string, region string, page int, http_status int, body string")
    landed = landed.selectExpr("*", "date'2021-05-28' run_date", "cast(null as bigint) movie_id", "timestamp'2021-05-28 01:00:00' fetched_at")
    assert responses.read_responses(landed).first().accepted
    results = responses.accepted(landed, "now_playing").first().doc.results
    assert [(r.id, r.popularity) for r in results] == [(1, None), (2, 3.5)]
