"""The daily load: a stopped run resumed ends as one clean run; a rerun changes nothing; no key repeats."""

from pathlib import Path

import pytest

from marquee.operators import checks
from marquee.plans import daily
from marquee.plans.warehouse import Warehouse, copy_warehouse
from marquee.schemas import WAREHOUSE_TABLES
from marquee.session import new_run_dir
from marquee.sources.tables import read_table
from tests.oracle import normalize


def _state(wh):
    return {n: normalize(wh.read(n).collect()) for n in WAREHOUSE_TABLES}


def _days(landed):
    return sorted(r.run_date for r in landed.select("run_date").distinct().collect())


@pytest.fixture(scope="module")
def clean_run(spark, small_dir):
    landed = read_table(spark, small_dir, "landed_responses")
    wh = copy_warehouse(spark, small_dir, new_run_dir(spark, "clean"), WAREHOUSE_TABLES)
    outcome = daily.load_days(wh, landed, _days(landed))
    return wh, landed, outcome


def test_incomplete_listing_day_is_stopped(clean_run):
    _, _, outcome = clean_run
    assert ("stopped_incomplete_listing" in {s for _, s in outcome})
    assert outcome[0][1] == "loaded"


def test_rerun_changes_nothing(clean_run):
    wh, landed, _ = clean_run
    before = _state(wh)
    daily.load_days(wh, landed, _days(landed))
    assert _state(wh) == before


def test_stop_midway_then_resume_matches_clean_run(spark, small_dir, clean_run, monkeypatch):
    clean_wh, landed, _ = clean_run
    wh = copy_warehouse(spark, small_dir, new_run_dir(spark, "stopped"), WAREHOUSE_TABLES)
    days = _days(landed)
    original = Warehouse.swap_in
    calls = {"n": 0}

    def failing_swap(self, name):
        calls["n"] += 1
        if name == "reviews" and calls["n"] > 3:
            raise RuntimeError("executor lost")  # made-up failure for the test
        return original(self, name)

    monkeypatch.setattr(Warehouse, "swap_in", failing_swap)
    with pytest.raises(RuntimeError):
        daily.load_days(wh, landed, days)
    monkeypatch.setattr(Warehouse, "swap_in", original)
    daily.load_days(wh, landed, days)
    assert _state(wh) == _state(clean_wh)


def test_listing_day_replaced_only(spark, small_dir, clean_run):
    wh, _, _ = clean_run
    stored = read_table(spark, small_dir, "now_playing")
    untouched = stored.filter(stored.now_playing_date < "2021-05-27")
    after = wh.read("now_playing")
    assert normalize(after.filter(after.now_playing_date < "2021-05-27").collect()) == normalize(untouched.collect())


def test_set_up_refuses_a_non_empty_warehouse(spark, small_dir, clean_run):
    wh, landed, _ = clean_run
    with pytest.raises(daily.WarehouseNotEmpty):
        daily.initialize_warehouse(wh, read_table(spark, small_dir, "full_country_list"), landed)


def test_set_up_without_genre_list_fails_and_writes_nothing(spark, small_dir):
    landed = read_table(spark, small_dir, "landed_responses")
    wh = Warehouse(spark, new_run_dir(spark, "no-genres"))
    with pytest.raises(daily.MissingGenreList):
        daily.initialize_warehouse(wh, read_table(spark, small_dir, "full_country_list"), landed.filter("endpoint <> 'genres'"))
    assert not wh.has_data()


def test_first_of_month_stores_previous_month_even_when_listing_stops(clean_run):
    from marquee.operators import maintain

    wh, _, outcome = clean_run
    assert dict((str(d), s) for d, s in outcome)["2021-06-01"] == "stopped_incomplete_listing"
    stored = wh.read("monthly_country_movie_count")
    want = maintain.monthly_close(wh.read("now_playing"), wh.read("tracked_country_list"), "2021-06-01")
    assert normalize(stored.filter("year_month = 202105").collect()) == normalize(want.collect())
    assert stored.count() == want.count() > 0


def test_load_adds_no_repeated_keys(spark, small_dir, clean_run):
    wh, _, _ = clean_run
    # Tables absent from the input start empty, so after the load they must hold no repeated key at all.
    stored = {n: read_table(spark, small_dir, n) for n in WAREHOUSE_TABLES if (Path(small_dir) / f"{n}.parquet").exists()}
    loaded = {n: wh.read(n) for n in WAREHOUSE_TABLES}

    def repeated(tables):
        return {(r.table_name, r.key_value) for r in checks.check_primary_key(tables).collect()}

    assert repeated(loaded) <= repeated(stored)
