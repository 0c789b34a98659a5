"""The listing stream equals the batch flattening, also when it stops and resumes."""

import pytest

from marquee import jobs
from marquee.operators import flatten
from marquee.session import new_run_dir
from marquee.sources.tables import read_table
from marquee.streaming import listings
from tests.oracle import assert_same_rows, normalize


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_ingest_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.stream_listing_ingest(spark, folder), folder, flatten.FLATTEN_NOW_PLAYING_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_counts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.stream_daily_counts(spark, folder), folder, listings.STREAM_DAILY_COUNTS_SQL)


def test_stream_resumes_without_loss_or_repeats(spark, odd_dir):
    landed = read_table(spark, odd_dir, "landed_responses")
    tracked = read_table(spark, odd_dir, "tracked_country_list")
    landing = new_run_dir(spark, "landing")
    work = new_run_dir(spark, "stream-work")
    days = sorted(r.run_date for r in landed.select("run_date").distinct().collect())
    # responses land in reverse order of fetching, a day per file, across two sessions of the stream
    ordered = list(reversed(days))
    half = len(ordered) // 2
    for d in ordered[:half]:
        landed.filter(landed.run_date == d).coalesce(1).write.mode("append").parquet(landing)
    listings.run_listing_stream(spark, landing, work, tracked, with_counts=True, max_files=1)
    for d in ordered[half:]:
        landed.filter(landed.run_date == d).coalesce(1).write.mode("append").parquet(landing)
    paths = listings.run_listing_stream(spark, landing, work, tracked, with_counts=True, max_files=1)
    got = listings.stream_snapshot(spark, paths, tracked)
    want, _ = jobs.flatten.flatten_now_playing(jobs.responses.current(landed, "now_playing"), tracked)
    assert normalize(got.collect()) == normalize(want.collect())
    counts = listings.stream_counts(spark, paths)
    assert_same_rows(counts, odd_dir, listings.STREAM_DAILY_COUNTS_SQL)
