"""Plan properties: date filters reach the scan, analytical jobs stay off Python, and
results do not depend on the number of shuffle partitions."""

import contextlib
import io

import pytest

from marquee import jobs
from marquee.operators import maintain
from marquee.plans.warehouse import copy_warehouse
from marquee.session import new_run_dir
from tests.oracle import normalize

# Read-only analytical jobs; those that write tables are covered by their own tests.
ANALYTICAL = [
    jobs.movies_playing,
    jobs.movies_by_director,
    jobs.genre_counts,
    jobs.top_review_authors,
    jobs.production_countries,
    jobs.movie_popularity,
    jobs.monthly_movie_count,
    jobs.genre_counts_all_days,
    jobs.daily_listing_counts,
    jobs.listing_summary,
    jobs.listing_runs,
    jobs.popularity_change,
    jobs.top_movies_per_day,
    jobs.genre_share_by_month,
    jobs.popularity_trend_by_genre,
    jobs.genre_rating_by_month,
    jobs.genre_budget,
    jobs.listing_reach,
    jobs.new_titles_per_day,
    jobs.release_to_listing_lag,
    jobs.director_movie_counts,
    jobs.co_directed_movies,
    jobs.person_credit_counts,
    jobs.company_movie_counts,
    jobs.review_counts_by_movie,
    jobs.approx_monthly_movie_count,
    jobs.approx_popularity_quantiles,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _lines(plan: str, prefix: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith(prefix)]


def test_date_and_country_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.movies_playing(spark, small_dir, "GB", "2019-06-06"))
    pushed = " ".join(_lines(plan, "PushedFilters"))
    assert "EqualTo(now_playing_date,2019-06-06)" in pushed
    assert "EqualTo(country_code,GB)" in pushed


def test_monthly_close_prunes_date_partitions(spark, small_dir):
    wh = copy_warehouse(spark, small_dir, new_run_dir(spark, "plan-test"), ["now_playing", "tracked_country_list"])
    rows = maintain.monthly_close(wh.read("now_playing"), wh.read("tracked_country_list"), "2019-07-01")
    filters = " ".join(_lines(_plan(rows), "PartitionFilters"))
    assert "now_playing_date" in filters and "2019-06-01" in filters and "2019-06-30" in filters


def test_listing_rows_aggregate_by_hash(spark, small_dir):
    assert "SortAggregate" not in _plan(jobs.clean_now_playing(spark, small_dir))


@pytest.mark.parametrize("job", ANALYTICAL, ids=[j.__name__ for j in ANALYTICAL])
def test_analytical_job_runs_without_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan], job.__name__


@pytest.mark.parametrize(
    "job",
    [jobs.top_review_authors, jobs.listing_runs, jobs.top_movies_per_day, jobs.listing_reach, jobs.genre_budget],
    ids=lambda j: j.__name__,
)
def test_result_does_not_depend_on_shuffle_partitions(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalize(job(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
