"""Recent movie counts stay exact when dates are loaded again, on small made-up listings."""

import datetime as dt

import pytest

from marquee.operators import recent
from marquee.plans.recent_counts import RecentCounts
from marquee.session import new_run_dir
from tests.oracle import normalize

START = dt.date(2020, 2, 27)
TRACKED = [(1, "GB"), (2, "FR")]
# Made-up listings: (country, movie, days after START). Country 3 isn't tracked; one row is repeated.
LISTED = [(1, 10, 0), (1, 10, 0), (1, 10, 6), (1, 10, 7), (1, 11, 1), (1, 10, 30), (1, 12, 31), (1, 10, 400), (1, 13, 900), (2, 10, 5), (3, 10, 2)]


def _tables(spark, listed):
    rows = [(m, c, START + dt.timedelta(days=d)) for c, m, d in listed]
    history = spark.createDataFrame(rows, "movie_id long, country_id long, now_playing_date date")
    return history, spark.createDataFrame(TRACKED, "country_id long, country_code string")


def _expected(listed):
    rows = []
    for country, code in TRACKED:
        days = {(m, d) for c, m, d in listed if c == country}
        for day in range(min((d for _, d in days), default=0), max((d for _, d in days), default=-1) + 1):
            rows.append((code, START + dt.timedelta(days=day), *(len({m for m, d in days if day - w < d <= day}) for w in recent.WINDOWS)))
    return normalize(rows)


@pytest.mark.parametrize(
    ("day", "after"),
    [
        (6, [r for r in LISTED if r[2] != 6]),  # gone from the middle
        (900, [r for r in LISTED if r[2] != 900]),  # the latest date no longer lists anything
        (0, [r for r in LISTED if r[2] != 0]),  # nor the earliest
        (1300, [*LISTED, (1, 10, 1300), (2, 11, 1300)]),  # a new date, over a year after the last
        (3, [*LISTED, (1, 10, 3), (2, 12, 3)]),
    ],
)
def test_a_date_loaded_again_corrects_the_counts(spark, day, after):
    counts = RecentCounts(spark, new_run_dir(spark, "recent"))
    assert not counts.exists()
    counts.build(*_tables(spark, LISTED))
    assert counts.exists() and normalize(counts.read().collect()) == _expected(LISTED)
    counts.correct(*_tables(spark, after), START + dt.timedelta(days=day))
    assert normalize(counts.read().collect()) == _expected(after)


def test_empty_history(spark):
    counts = RecentCounts(spark, new_run_dir(spark, "recent"))
    counts.build(*_tables(spark, []))
    assert counts.read().isEmpty()
    counts.correct(*_tables(spark, LISTED[:1]), START)
    assert normalize(counts.read().collect()) == _expected(LISTED[:1])
