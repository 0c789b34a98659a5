import pytest

from marquee import jobs
from marquee.operators import checks, maintain
from tests.oracle import assert_same_rows

CASES = [
    (jobs.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (jobs.check_length, checks.CHECK_LENGTH_SQL),
    (jobs.clean_now_playing, checks.CLEAN_NOW_PLAYING_SQL),
    (jobs.missing_movies, maintain.MISSING_MOVIES_SQL),
    (jobs.append_movies, maintain.APPEND_MOVIES_SQL),
    (jobs.append_companies, maintain.APPEND_COMPANIES_SQL),
    (jobs.append_cast, maintain.APPEND_CAST_SQL),
    (jobs.append_crew, maintain.APPEND_CREW_SQL),
    (jobs.refresh_genres, maintain.REFRESH_GENRES_SQL),
    (jobs.refresh_reviews, maintain.REFRESH_REVIEWS_SQL),
    (jobs.reload_genre_types, maintain.RELOAD_GENRE_TYPES_SQL),
    (jobs.initialize_warehouse, maintain.INITIALIZE_WAREHOUSE_SQL),
    (jobs.replace_daily_snapshot, maintain.REPLACE_DAILY_SNAPSHOT_SQL),
    (jobs.seed_tracked_countries, maintain.SEED_TRACKED_COUNTRIES_SQL),
    (jobs.monthly_movie_count, maintain.MONTHLY_MOVIE_COUNT_SQL),
    (jobs.monthly_close, maintain.MONTHLY_CLOSE_SQL),
    (jobs.plan_requests, maintain.PLAN_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_maintenance_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
