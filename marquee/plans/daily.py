"""Warehouse set-up, the daily load and the monthly close.

The daily load for a run date turns that day's landed responses into table
changes, step by step, in an order that keeps every intermediate state
consistent:

0. if asked to be strict, stop if the day's rows break a rule; otherwise these are reported beside the load;
1. on the first of a month, store the previous month's rollup (it reads only
   stored history, so it does not wait for this day's listings);
2. stop if any tracked country's listing is incomplete (history stays as is);
3. replace the run date's partition of the listing history, and correct the
   recent movie counts, if the warehouse keeps them (``RecentCounts``);
4. replace the genre sets of the listed movies (their buckets staged, then swapped in);
5. reload the genre names from the latest genre list;
6. write the ids of the movies to add (details and credits both arrived) —
   once, before any table they depend on changes;
7. append companies, cast and crew of those movies, then the movies last, so a
   run that stops midway leaves them missing and the rerun repairs them;
8. replace the reviews of every completely fetched movie (staged, swapped).

Steps 3 to 8 touch disjoint tables and run as concurrent branches. Last, the load reports
how many rows of each table it added, replaced and kept.

Each step is logged when it finishes. A rerun skips finished steps and redoes
the rest; every step is also idempotent on its own (partition overwrite,
insert-if-absent, staged replace), so rerunning a finished day changes nothing.
A day for which more responses have landed since is loaded again from the start.

Days may be loaded late or again. Such a day replaces its own listing, and its month's
rollup if that is closed, but never puts its genres, genre names or reviews over those of later days.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import as_date
from marquee.operators import checks, flatten, landing_checks, maintain
from marquee.plans.recent_counts import RecentCounts
from marquee.plans.warehouse import BEGIN, LOADED_TABLES, SET_UP, Warehouse, count_rows
from marquee.schemas import TABLES, WAREHOUSE_TABLES
from marquee.sources import responses


#: Entry of the row counts before a load for the rows it will replace in the listing history.
REPLACED_LISTING = "replaced listing"


class IncompleteListing(Exception):
    """A tracked country's listing for the run date did not fully arrive."""


class MissingGenreList(Exception):
    """No accepted genre list has landed, so the warehouse cannot be set up."""


class WarehouseNotEmpty(Exception):
    """Set-up was asked to write into a warehouse that already holds data."""


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


# ------------------------------------------------------------------ set-up


def initialize_warehouse(
    wh: Warehouse,
    full_country_list: DataFrame,
    landed: DataFrame,
    run_date: str | dt.date = "2021-05-27",
    overwrite: bool = False,
) -> DataFrame:
    """Create every table empty with its declared types, seed control tables, load genre names.

    Tracked countries are every known country from ``run_date``; the request
    language is en-US. Genre names come from the latest accepted genre list
    landed on or before ``run_date``. Fails, writing nothing, when the target
    holds data (unless ``overwrite``) or no genre list was accepted. With
    ``overwrite``, days loaded before count as not loaded.
    """
    run_date = _date(run_date)
    if not overwrite and wh.has_data():
        raise WarehouseNotEmpty(wh.root)
    latest = maintain.latest_genre_list(landed, run_date)
    if latest.isEmpty():
        raise MissingGenreList(f"no accepted genre list on or before {run_date}")
    genres, rejected = flatten.genre_list(latest)
    if overwrite:
        wh.log(run_date, SET_UP)
    for name in WAREHOUSE_TABLES:
        wh.create_empty(name)
    wh.write("tracked_country_list", maintain.seed_tracked_countries(full_country_list, run_date))
    wh.write("full_country_list", full_country_list)
    wh.write("current_language", maintain.seed_language(wh.spark, run_date))
    wh.write("genre_type", genres)
    wh.quarantine("genre_type", rejected, run_date)
    return wh.read("genre_type")


# ------------------------------------------------------------------ daily load


def _run_all(branches) -> None:
    """Run independent branches on driver threads; re-raise the first failure after all end."""
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        futures = [pool.submit(b) for b in branches]
    for f in futures:
        f.result()


def _step(wh: Warehouse, run_date: dt.date, name: str, done: set[str], fn) -> None:
    if name in done:
        return
    fn()
    wh.log(run_date, name)
    done.add(name)


def check_batch(wh: Warehouse, landed: DataFrame, run_date: dt.date, strict: bool) -> None:
    """Report which rules the run date's landed rows break; with ``strict``, raise ``ConstraintViolation`` if any."""
    day = landed.filter(F.col("run_date") == as_date(run_date))
    wh.report_broken_rules(landing_checks.check_landed_batch(day, wh.read("tracked_country_list")).drop("run_date"), run_date)
    if strict:
        checks.assert_no_rows(wh.broken_rules().filter(F.col("run_date") == as_date(run_date)), "the landed rows break rules")


def rows_before(wh: Warehouse, run_date: dt.date) -> DataFrame:
    """Rows of each loaded table, and in ``REPLACED_LISTING`` those of the run date's listing."""
    return count_rows({n: wh.read(n) for n in LOADED_TABLES} | {REPLACED_LISTING: wh.read_partition("now_playing", run_date)})


def report_changes(wh: Warehouse, run_date: dt.date, before: DataFrame, loaded: bool) -> None:
    """Report what a load did to each table, from the rows counted ``before`` it and now.

    Rows written again unchanged count as replaced and as added. A load that stopped early changed nothing. Of the listing history
    only the run date is counted again.
    """
    stored = {r.table_name: r.rows for r in before.collect()}
    replaced_listing = stored.pop(REPLACED_LISTING)
    added, after = dict.fromkeys(stored, 0), stored
    if loaded:
        written = count_rows({"now_playing": wh.read_partition("now_playing", run_date), "genre": wh.staged_rows("genre"), "reviews": wh.staged_rows("reviews")})
        others = count_rows({n: wh.read(n) for n in LOADED_TABLES if n != "now_playing"})
        changed = {r.table_name: r.rows for r in written.collect()}
        after = {r.table_name: r.rows for r in others.collect()}
        after["now_playing"] = stored["now_playing"] - replaced_listing + changed["now_playing"]
        # Other tables only grow.
        added = {n: changed.get(n, after[n] - stored[n]) for n in stored}
    rows = [(n, added[n], stored[n] + added[n] - after[n], after[n] - added[n]) for n in stored]
    wh.report_changes(wh.spark.createDataFrame(rows, "table_name string, rows_added long, rows_replaced long, rows_kept long"), run_date)


def daily_load(
    wh: Warehouse, landed: DataFrame, run_date: str | dt.date, redo: bool = False, strict: bool = False, catch_up: bool = True
) -> set[str]:
    """Load one run date into the warehouse; returns the steps finished (this run or before).

    ``landed`` is every landed response; those of run dates after ``run_date`` are
    used only as far as later days are already loaded. Raises ``IncompleteListing``
    before changing any table when a tracked listing is incomplete. ``redo`` loads a
    finished day again. Rules that the day's landed rows break are reported in
    ``wh.broken_rules()``; with ``strict`` they raise ``ConstraintViolation`` before any table changes.
    With ``catch_up``, reviews fetched on earlier run dates count too, as after a day that stopped; otherwise only
    those of ``run_date``. What the load changed is reported in ``wh.changes()``.
    """
    spark = wh.spark
    run_date = _date(run_date)
    arrived = responses.arrivals(landed, run_date)
    if redo or wh.arrived(run_date) != arrived:
        wh.log(run_date, BEGIN, arrived)
    done = wh.done_steps(run_date)
    known = landed.filter(F.col("run_date") <= as_date(run_date))
    later = [d for d in wh.dates_of("listing") if d > run_date]
    next_month = (run_date.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    month_closed = next_month in wh.dates_of("monthly_close")
    known_later = landed.filter(F.col("run_date") <= as_date(max([run_date, *later])))
    tracked = wh.read("tracked_country_list")
    if strict and "listing" not in done:
        check_batch(wh, known, run_date, strict)

    # The close reads only the stored history of the month before, so it does
    # not wait for this day's listings.
    if run_date.day == 1:
        _step(wh, run_date, "monthly_close", done, lambda: store_month(wh, run_date))

    def report_rules() -> None:
        if not strict:
            _step(wh, run_date, "check_batch", done, lambda: check_batch(wh, known, run_date, strict))

    counts_path = wh.work_path(run_date, "rows_before")
    before = spark.read.schema("table_name string, rows long")

    def count_before() -> None:
        _step(wh, run_date, "count_rows", done, lambda: rows_before(wh, run_date).coalesce(1).write.mode("overwrite").parquet(counts_path))

    added_path = wh.work_path(run_date, "added_movie_ids")

    def added_ids() -> None:
        maintain.added_movie_ids(wh.read("movie"), known).write.mode("overwrite").parquet(added_path)

    # The ids of the movies to add go to a work file, not a table, so they are
    # computed while the listings are checked; the step is logged only once the
    # check passes, so a stopped day computes them again when it is rerun.
    if "listing" not in done:
        pending = [] if "added_ids" in done else [added_ids]
        with ThreadPoolExecutor(max_workers=2) as pool:
            early = [pool.submit(fn) for fn in [count_before, *pending]]
            incomplete = not maintain.incomplete_listings(known, tracked, run_date).isEmpty()
        for f in early:
            f.result()
        if incomplete:
            report_rules()
            report_changes(wh, run_date, before.parquet(counts_path), loaded=False)
            raise IncompleteListing(str(run_date))
        if pending:
            wh.log(run_date, "added_ids")
            done.add("added_ids")

    def listing() -> None:
        # Kept and rejected rows come from one parse of the day's pages.
        day = known.filter(F.col("run_date") == as_date(run_date))
        pages = wh.keep_for_load(run_date, "listing_pages", responses.current(day, "now_playing"))
        batch, rejected = flatten.flatten_now_playing(pages, tracked)
        wh.quarantine("now_playing", rejected, run_date)
        wh.overwrite_partition("now_playing", run_date, batch)
        if month_closed:
            store_month(wh, next_month)
        counts = RecentCounts(spark, wh.root)
        if counts.exists():
            counts.correct(wh.read("now_playing"), tracked, run_date)

    def new_movies() -> None:
        _step(wh, run_date, "added_ids", done, added_ids)
        added = spark.read.schema("movie_id bigint").parquet(added_path)
        _step(wh, run_date, "append_movies", done, lambda: append_new_movies(wh, known, added, run_date))

    def fetched_reviews() -> tuple[DataFrame, DataFrame]:
        if catch_up:
            fetches = responses.complete_review_fetches(known_later, loads=[run_date, *later])
            if later and wh.loaded_in_order(responses.arrivals_between(landed, run_date, max(later)), "swap_reviews", later):
                # Their own loads stored these, and nothing has landed since.
                fetches = fetches.filter(~F.col("run_date").isin(*later))
        else:
            fetches = responses.complete_review_fetches(known.filter(F.col("run_date") == as_date(run_date)))
        rows = flatten.review_elements(fetches).filter(F.col("movie_id").isNotNull() & F.col("review_id").isNotNull())
        return rows.distinct(), fetches.select("movie_id")

    def replace(name: str, stage) -> None:
        _step(wh, run_date, f"stage_{name}", done, stage)
        _step(wh, run_date, f"swap_{name}", done, lambda: wh.swap_in(name))

    # Once the listings are known complete, the branches below read and write
    # disjoint tables, so they run as concurrent Spark jobs; each logs its own
    # steps, and a branch that fails leaves the others' work logged for the rerun.
    branches = [
        lambda: _step(wh, run_date, "listing", done, listing),
        lambda: replace("genre", lambda: wh.stage_movies("genre", *maintain.listed_genres(known_later, run_date, later))),
        lambda: replace("genre_type", lambda: wh.stage("genre_type", maintain.reload_genre_types(wh.read("genre_type"), known_later))),
        new_movies,
        lambda: replace("reviews", lambda: wh.stage_movies("reviews", *fetched_reviews())),
        report_rules,
    ]
    _run_all(branches)
    _step(wh, run_date, "report_changes", done, lambda: report_changes(wh, run_date, before.parquet(counts_path), loaded=True))
    return done


def append_new_movies(wh: Warehouse, landed: DataFrame, added: DataFrame, load: dt.date | str, stored: dict[str, DataFrame] | None = None) -> None:
    """Append companies, cast and crew of the ``added`` movies, then the movies themselves.

    Every append keeps stored rows and adds only keys not yet stored, so a
    rerun after a stop anywhere in here adds nothing twice. ``load`` names the load whose rejected rows are kept.
    ``stored`` may hold tables kept elsewhere, whose keys count as stored too.
    """
    # The parsed responses of the added movies feed seven writes; keep them for this step.
    with ThreadPoolExecutor(max_workers=2) as pool:
        kept = [
            pool.submit(wh.keep_for_load, load, "added_details", maintain.details_of(landed, added)),
            pool.submit(wh.keep_for_load, load, "added_credits", maintain.credits_of(landed, added)),
        ]
    details, credits = (f.result() for f in kept)
    _append_parsed(wh, added, details, credits, load, stored or {})


def _append_parsed(
    wh: Warehouse, added: DataFrame, details: DataFrame, credits: DataFrame, load: dt.date | str, stored: dict[str, DataFrame]
) -> None:
    companies, bad_c = flatten.listed_companies(details)
    cast, bad_cast = flatten.flatten_cast(credits)
    crew, bad_crew = flatten.flatten_crew(credits)

    def append(name: str, rows: DataFrame, bad: DataFrame, key: list[str]) -> None:
        wh.quarantine(name, bad, load)
        for known in [wh.read(name), *([stored[name]] if name in stored else [])]:
            # Few stored rows belong to these movies, so only those are moved and compared.
            theirs = known.select(*key).join(added.select("movie_id"), "movie_id", "left_semi")
            rows = rows.join(theirs, key, "left_anti")
        wh.append(name, rows)

    # The three child tables are independent of each other; the movies go last.
    _run_all(
        [
            lambda: append("production_company", companies, bad_c, ["movie_id", "company_id"]),
            lambda: append("movie_cast", cast, bad_cast, ["movie_id", "cast_id"]),
            lambda: append("crew", crew, bad_crew, ["movie_id", "credit_id"]),
        ]
    )
    rows, bad_m = flatten.flatten_movies(details)
    append("movie", rows, bad_m, ["movie_id"])


def store_month(wh: Warehouse, run_date: str | dt.date) -> None:
    """Store the rollup of the month before ``run_date``, replacing only that month."""
    month = maintain.year_month_of(run_date)
    rows = maintain.monthly_close(wh.read("now_playing"), wh.read("tracked_country_list"), run_date)
    wh.overwrite_partition("monthly_country_movie_count", month, rows)


def load_days(wh: Warehouse, landed: DataFrame, run_dates: list[dt.date], **settings) -> list[tuple[dt.date, str]]:
    """Run the daily load for each date in order, with its ``settings``; a stopped day is reported and skipped."""
    outcome = []
    for d in run_dates:
        try:
            daily_load(wh, landed, d, **settings)
            outcome.append((d, "loaded"))
        except IncompleteListing:
            wh.log(d, "stopped_incomplete_listing")
            outcome.append((d, "stopped_incomplete_listing"))
    return outcome


def table_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row counts of every warehouse table (one small aggregation per table)."""
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in TABLES if n != "landed_responses"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
