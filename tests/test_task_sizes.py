"""Tasks get a bounded number of listings, however well those compress."""

import datetime as dt
import re

import pytest

from marquee import jobs
from marquee.operators import common
from marquee.schemas import TABLES


@pytest.fixture(scope="module")
def listings_dir(spark, tmp_path_factory):
    """Forty movies listed in one country for ten days, with details, genres and reviews."""
    folder = tmp_path_factory.mktemp("listings")
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(10)]
    rows = {
        "now_playing": [{"movie_id": m, "country_id": 1, "now_playing_date": d, "popularity": 1.0} for m in range(40) for d in days],
        "movie": [{"movie_id": m, "title": f"Movie {m}"} for m in range(40)],
        "tracked_country_list": [{"country_id": 1, "country_code": "GB"}],
        "genre": [{"movie_id": m, "genre_id": g} for m in range(40) for g in (1, 2)],
        "genre_type": [{"genre_id": g, "genre_name": "Drama"} for g in (1, 2)],
        "reviews": [{"movie_id": m, "review_id": f"r{m}", "author": "someone"} for m in range(40)],
    }
    for name, found in rows.items():
        schema = TABLES[name].schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name, rows", [("genre_counts_all_days", 10), ("top_review_authors", 10), ("listing_summary", 40), ("distinct_rows", 400)])
def test_tasks_grow_in_number_with_the_listings(spark, listings_dir, monkeypatch, name, rows):
    monkeypatch.setattr(common, "TASK_ROWS", 20)
    found = getattr(jobs, name)(spark, listings_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "21" in re.findall(r"RepartitionByExpression \[movie_id#\d+L?\], (\d+)", plan)
    assert found.count() == rows
    if name == "genre_counts_all_days":
        assert {r.movie_count for r in found.collect()} == {40}
