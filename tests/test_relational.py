import pytest
from pyspark.sql.types import DateType

from marquee import jobs
from marquee.operators import maintain, relational
from tests.oracle import assert_same_rows

CASES = [
    (jobs.project_fields, relational.PROJECT_FIELDS_SQL),
    (jobs.filter_equals, relational.FILTER_EQUALS_SQL),
    (jobs.filter_nonempty, relational.FILTER_NONEMPTY_SQL),
    (jobs.filter_like, relational.FILTER_LIKE_SQL),
    (jobs.join_dimensions, relational.JOIN_DIMENSIONS_SQL),
    (jobs.join_children, relational.JOIN_CHILDREN_SQL),
    (jobs.join_many_to_many, relational.JOIN_MANY_TO_MANY_SQL),
    (jobs.grouped_count_distinct, relational.GROUPED_COUNT_DISTINCT_SQL),
    (jobs.order_by_aggregate, relational.ORDER_BY_AGGREGATE_SQL),
    (jobs.coerce_types, relational.COERCE_TYPES_SQL),
    (jobs.normalize_nulls, relational.NORMALIZE_NULLS_SQL),
    (jobs.calendar_keys, relational.CALENDAR_KEYS_SQL),
    (jobs.store_monthly_count, maintain.MONTHLY_MOVIE_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_building_block_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_project_fields_fills_absent_field(spark):
    # made-up rows: a record without one of the listed fields
    df = spark.createDataFrame([(1, "a")], "id bigint, title string")
    out = relational.project_fields(df, [("id", "movie_id"), "tagline", "title"])
    assert out.columns == ["movie_id", "tagline", "title"]
    assert out.collect()[0].asDict() == {"movie_id": 1, "tagline": None, "title": "a"}


def test_order_by_aggregate_sorts_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "k string, n bigint")
    assert [r.k for r in relational.order_by_aggregate(df, "n", ["k"]).collect()] == ["c", "a", "b"]


def test_coerce_types_reports_unconvertible_text(spark):
    # made-up text values, one of them not a date
    df = spark.createDataFrame([(1, "2021-03-05"), (2, ""), (3, "soon"), (4, None)], "id bigint, d string")
    typed, rejects = relational.coerce_types(df, {"d": DateType()}, ["id"])
    assert sorted((r.id, r.d is None) for r in typed.collect()) == [(1, False), (2, True), (3, True), (4, True)]
    assert [(r.id, r.value) for r in rejects.collect()] == [(3, "soon")]
