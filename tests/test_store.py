"""The response store takes in every response once, and its arrivals report; on the stored responses and small made-up ones."""

import datetime as dt

import pytest

from marquee import jobs
from marquee.schemas import TABLES
from marquee.session import new_run_dir
from marquee.sources import responses
from marquee.streaming.store import ResponseStore
from tests.oracle import normalize

DAY = dt.date(2021, 6, 1)
DETAILS = '{"id": 5, "title": "A"}'


def _rows(spark, made):
    """Responses to one request per movie: (id, movie, hour fetched, status, body)."""
    start = dt.datetime(2021, 6, 1)
    rows = [(i, 1, "details", DAY, None, movie, None, status, start + dt.timedelta(hours=hour), body) for i, movie, hour, status, body in made]
    return spark.createDataFrame(rows, TABLES["landed_responses"].schema)


def test_only_new_files_are_taken_in(spark):
    landed, store = new_run_dir(spark, "landed"), ResponseStore(spark, new_run_dir(spark, "store"))
    _rows(spark, [(1, 5, 1, 200, DETAILS), (2, 6, 2, 500, "{}")]).write.parquet(landed)
    store.take_in(landed)
    first = {f for f in store.read().inputFiles()}
    store.take_in(landed)
    assert set(store.read().inputFiles()) == first
    _rows(spark, [(3, 6, 30, 200, DETAILS)]).write.mode("append").parquet(landed)
    again = ResponseStore(spark, store.path.rsplit("/", 1)[0])
    again.take_in(landed)
    assert first < set(again.read().inputFiles())
    assert sorted((r.response_id, r.reason) for r in again.read().collect()) == [(1, None), (2, "http_status"), (3, None)]
    raw = spark.read.parquet(landed)
    assert normalize(responses.current(again.read(), "details").collect()) == normalize(responses.current(raw, "details").collect())


def test_many_tasks_parse_a_large_endpoint(spark):
    landed, store = new_run_dir(spark, "landed"), ResponseStore(spark, new_run_dir(spark, "store"))
    _rows(spark, [(k, k, 1, 200, DETAILS) for k in range(500)]).write.parquet(landed)
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        store.take_in(landed)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(store.read().inputFiles()) > 20


def test_a_day_is_read_from_its_own_folders(spark, small_dir):
    stored = jobs._parsed_responses(spark, small_dir)
    day = responses.current(stored.filter("run_date = DATE '2021-05-30'"), "now_playing")
    plan = day._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull" in plan and "from_json" not in plan.lower() and "jsontostructs" not in plan.lower()


def test_changes_by_arrival(spark):
    made = [
        (1, 5, 1, 500, "{}"),
        (2, 5, 2, 200, DETAILS),
        (3, 5, 3, 200, '{"id": 5, "title": "B"}'),
        (4, 5, 25, 200, '{"id": 5, "title": "B"}'),
        (5, 5, 49, 200, DETAILS),
        (6, 5, 50, 200, "{"),
        (7, 6, 26, 404, "{}"),
    ]
    found = responses.arrival_changes(_rows(spark, made)).orderBy("arrival_date").collect()
    assert [tuple(r)[3:] for r in found] == [(3, 1, 0), (2, 0, 0), (2, 0, 1)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_new_requests_add_up_to_current_responses(spark, request, which):
    folder = request.getfixturevalue(which)
    sums = jobs.ingest_arrivals(spark, folder).groupBy("run_date", "endpoint").sum("new_requests").collect()
    current = jobs.current_responses(spark, folder).groupBy("run_date", "endpoint").count().collect()
    assert sorted(map(tuple, (r for r in sums if r[2]))) == sorted(map(tuple, current))


def test_text_after_the_object_is_malformed(spark):
    bodies = [DETAILS, DETAILS + " trailing", DETAILS * 2, DETAILS + "," + DETAILS, f"[{DETAILS}]", DETAILS[:-1], "", "7", " " + DETAILS + "\n", '{"title": "A"}', None]
    judged = responses.read_responses(_rows(spark, [(k, 5, k, 200, b) for k, b in enumerate(bodies)])).orderBy("response_id").collect()
    assert [r.reason for r in judged] == [None, *["malformed"] * 7, None, "missing_field", "malformed"]
