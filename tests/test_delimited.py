"""Delimited files round-trip exactly."""

import pytest

from marquee import jobs
from marquee.schemas import TABLES
from tests.oracle import normalize

ROUND_TRIPS = [
    (jobs.write_delimited, "movie"),
    (jobs.read_delimited, "production_company"),
    (jobs.read_quoted_csv, "reviews"),
]


@pytest.mark.parametrize("job,table", ROUND_TRIPS, ids=[t for _, t in ROUND_TRIPS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_round_trip_equals_table(spark, request, which, job, table):
    folder = request.getfixturevalue(which)
    back = job(spark, folder)
    stored = spark.read.parquet(f"{folder}/{table}.parquet")
    assert back.columns == TABLES[table].column_names
    assert normalize(back.collect()) == normalize(stored.collect())
