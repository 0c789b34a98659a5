"""Runnable jobs: each reads a warehouse folder and returns a DataFrame.

A job takes ``(spark, folder)``: the folder holds the warehouse tables and the
landed API responses as ``<name>.parquet``. Jobs that write (loads, files,
quarantines) write under a fresh folder inside the session's shared checkpoint
folder and never into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators import catalogue, checks, diffs, erasure, flatten, history, landing_checks, maintain, people, questions, relational
from marquee.operators.common import spread
from marquee.plans import daily
from marquee.plans.recent_counts import RecentCounts
from marquee.plans.warehouse import Warehouse, copy_warehouse
from marquee.schemas import CHECKED_TABLES, TABLES, WAREHOUSE_TABLES
from marquee.session import new_run_dir, shared_dir, staged
from marquee.sources import delimited, responses
from marquee.sources.quarantine import write_quarantine
from marquee.sources.tables import read_table, table_path
from marquee.streaming import listings
from marquee.streaming.store import ResponseStore


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# ---------------------------------------------------------------- questions


def movies_playing(spark: SparkSession, folder: str, country: str = "GB", date: str = "2019-06-06") -> DataFrame:
    np_, movie, tracked = _t(spark, folder, "now_playing", "movie", "tracked_country_list")
    return questions.movies_playing(np_, movie, tracked, country, date)


def movies_by_director(spark: SparkSession, folder: str, name_pattern: str = "%an") -> DataFrame:
    movie, crew = _t(spark, folder, "movie", "crew")
    return questions.movies_by_director(movie, crew, name_pattern)


def genre_counts(
    spark: SparkSession, folder: str, country: str = "GB", date: str = "2019-06-06", genre_name: str | None = None
) -> DataFrame:
    tabs = _t(spark, folder, "now_playing", "movie", "tracked_country_list", "genre", "genre_type")
    return questions.genre_counts(*tabs, country=country, date=date, genre_name=genre_name)


def top_review_authors(spark: SparkSession, folder: str, country: str | None = None, date: str | None = None) -> DataFrame:
    np_, movie, reviews, tracked = _t(spark, folder, "now_playing", "movie", "reviews", "tracked_country_list")
    return questions.top_review_authors(np_, movie, reviews, tracked, country, date)


def production_countries(spark: SparkSession, folder: str) -> DataFrame:
    movie, pc = _t(spark, folder, "movie", "production_company")
    return questions.production_countries(movie, pc)


def movie_popularity(
    spark: SparkSession,
    folder: str,
    title: str = "%or%",
    date: str = "2021-05-30",
    country: str | None = None,
    like: bool = True,
) -> DataFrame:
    np_, movie, tracked = _t(spark, folder, "now_playing", "movie", "tracked_country_list")
    return questions.movie_popularity(np_, movie, tracked, title, date, country, like)


# ---------------------------------------------------------- landed responses


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response with accepted/reason; rejected ones are written to quarantine."""
    marked = responses.read_responses(read_table(spark, folder, "landed_responses"))
    write_quarantine(spark, marked.filter(~F.col("accepted")), "responses")
    return marked


def current_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.current_responses(read_table(spark, folder, "landed_responses"))


def listing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    landed, tracked = _t(spark, folder, "landed_responses", "tracked_country_list")
    return responses.listing_completeness(landed, tracked)


def flatten_genre_types(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    return flatten.flatten_genre_types(responses.current(landed, "genres"))


def flatten_now_playing(spark: SparkSession, folder: str) -> DataFrame:
    landed, tracked = _t(spark, folder, "landed_responses", "tracked_country_list")
    rows, rejected = flatten.flatten_now_playing(responses.current(landed, "now_playing"), tracked)
    write_quarantine(spark, rejected, "now_playing")
    return rows


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    return flatten.explode_genres(responses.current(landed, "now_playing"))


def flatten_movies(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    rows, rejects = flatten.flatten_movies(flatten.latest_details(responses.accepted(landed, "details")))
    write_quarantine(spark, rejects, "movie")
    return rows


def flatten_companies(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    rows, rejected = flatten.flatten_companies(flatten.latest_details(responses.accepted(landed, "details")))
    write_quarantine(spark, rejected, "production_company")
    return rows


def flatten_cast(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    rows, rejected = flatten.flatten_cast(flatten.latest_credits(responses.accepted(landed, "credits")))
    write_quarantine(spark, rejected, "movie_cast")
    return rows


def flatten_crew(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    rows, rejected = flatten.flatten_crew(flatten.latest_credits(responses.accepted(landed, "credits")))
    write_quarantine(spark, rejected, "crew")
    return rows


def flatten_reviews(spark: SparkSession, folder: str) -> DataFrame:
    landed = read_table(spark, folder, "landed_responses")
    rows, rejected = flatten.flatten_reviews(responses.complete_review_fetches(landed))
    write_quarantine(spark, rejected, "reviews")
    return rows


# ---------------------------------------------------------- constraint checks


def _checked(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in CHECKED_TABLES}


def check_primary_key(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    report = checks.check_primary_key(_checked(spark, folder))
    if strict:
        checks.assert_no_rows(report, "duplicate keys")
    return report


def check_not_null(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    report = checks.check_not_null(_checked(spark, folder))
    if strict:
        checks.assert_no_rows(report, "NULL in required columns")
    return report


def check_length(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Over-long text per table and column; ``strict`` fails instead of reporting."""
    report = checks.check_length(_checked(spark, folder))
    if strict:
        checks.assert_no_rows(report, "text longer than declared")
    return report


def check_landed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that each run date's landed rows break, checked before they would reach the warehouse."""
    return landing_checks.check_landed_batch(_parsed_responses(spark, folder), read_table(spark, folder, "tracked_country_list"))


def clean_now_playing(spark: SparkSession, folder: str) -> DataFrame:
    kept, rejected = checks.clean_now_playing(read_table(spark, folder, "now_playing"))
    write_quarantine(spark, rejected, "now_playing")
    return kept


# ---------------------------------------------------------- table maintenance


def _warehouse_copy(spark: SparkSession, folder: str, label: str, names: list[str]) -> Warehouse:
    return copy_warehouse(spark, folder, new_run_dir(spark, label), names)


def missing_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Listed movies with no details, materialised before anything changes."""
    np_, movie = _t(spark, folder, "now_playing", "movie")
    path = new_run_dir(spark, "missing-movies")
    maintain.missing_movies(np_, movie).write.parquet(path)
    return spark.read.schema("movie_id bigint").parquet(path)


def _append_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table with the rows of new movies. Only new rows are written; the others are read where they are stored."""
    stored = {n: read_table(spark, folder, n) for n in ("movie", "production_company", "movie_cast", "crew")}
    wh = Warehouse(spark, new_run_dir(spark, f"append-{table}"))
    for name in stored:
        wh.create_empty(name)
    landed = read_table(spark, folder, "landed_responses")
    added = staged(maintain.added_movie_ids(stored["movie"], landed), "added-movie-ids")
    daily.append_new_movies(wh, landed, added, "all", stored)
    return stored[table].unionByName(wh.read(table))


def append_movies(spark: SparkSession, folder: str) -> DataFrame:
    return _append_job(spark, folder, "movie")


def append_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _append_job(spark, folder, "production_company")


def append_cast(spark: SparkSession, folder: str) -> DataFrame:
    return _append_job(spark, folder, "movie_cast")


def append_crew(spark: SparkSession, folder: str) -> DataFrame:
    return _append_job(spark, folder, "crew")


def refresh_genres(spark: SparkSession, folder: str, run_date: str = "2021-06-03") -> DataFrame:
    """Genre sets of the run date's listed movies replaced; staged before the swap."""
    wh = _warehouse_copy(spark, folder, "refresh-genres", ["genre"])
    landed = read_table(spark, folder, "landed_responses")
    wh.stage_movies("genre", *maintain.listed_genres(landed, run_date))
    wh.swap_in("genre")
    return wh.read("genre")


def refresh_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of completely fetched movies replaced; staged before the swap."""
    wh = _warehouse_copy(spark, folder, "refresh-reviews", ["reviews"])
    landed = read_table(spark, folder, "landed_responses")
    fetches = responses.complete_review_fetches(landed, newest_only=True)
    fetched = flatten.review_elements(fetches).distinct()
    wh.stage_movies("reviews", fetched, fetches.select("movie_id"))
    wh.swap_in("reviews")
    return wh.read("reviews")


def reload_genre_types(spark: SparkSession, folder: str, run_date: str = "2021-06-03") -> DataFrame:
    """The whole genre name table replaced by the latest genre list landed by ``run_date``."""
    wh = _warehouse_copy(spark, folder, "reload-genre-types", ["genre_type"])
    landed = read_table(spark, folder, "landed_responses")
    wh.stage("genre_type", maintain.reload_genre_types(wh.read("genre_type"), landed, run_date))
    wh.swap_in("genre_type")
    return wh.read("genre_type")


def replace_daily_snapshot(spark: SparkSession, folder: str, run_date: str = "2021-05-30") -> DataFrame:
    """One run date of the listing history replaced by its landed listings, if all arrived.

    Only that date's partition is written; the other dates are read where they are stored.
    """
    stored, landed, tracked = _t(spark, folder, "now_playing", "landed_responses", "tracked_country_list")
    if not maintain.incomplete_listings(landed, tracked, run_date).isEmpty():
        return stored
    wh = Warehouse(spark, new_run_dir(spark, "replace-daily-snapshot"))
    batch, rejected = maintain.listing_batch(landed, tracked, run_date)
    wh.quarantine("now_playing", rejected, run_date)
    wh.overwrite_partition("now_playing", run_date, batch)
    return maintain.replace_daily_snapshot(stored, wh.read("now_playing"), run_date)


def seed_tracked_countries(spark: SparkSession, folder: str, run_date: str = "2019-06-01") -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "seed-tracked"))
    wh.write("tracked_country_list", maintain.seed_tracked_countries(read_table(spark, folder, "full_country_list"), run_date))
    return wh.read("tracked_country_list")


def monthly_movie_count(spark: SparkSession, folder: str) -> DataFrame:
    np_, tracked = _t(spark, folder, "now_playing", "tracked_country_list")
    return maintain.monthly_movie_count(np_, tracked)


def monthly_close(spark: SparkSession, folder: str, run_date: str = "2021-06-01") -> DataFrame:
    """Store the previous month's rollup in the monthly table; returns that month's stored rows."""
    wh = _warehouse_copy(spark, folder, "monthly-close", ["monthly_country_movie_count"])
    month = maintain.year_month_of(run_date)
    rows = maintain.monthly_close(*_t(spark, folder, "now_playing", "tracked_country_list"), run_date)
    wh.overwrite_partition("monthly_country_movie_count", month, rows)
    return wh.read("monthly_country_movie_count").filter(F.col("year_month") == month)


def plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    tabs = _t(spark, folder, "tracked_country_list", "current_language", "now_playing", "movie", "genre_type")
    return maintain.plan_requests(*tabs)


# ---------------------------------------------------------- set-up and daily runs


def initialize_warehouse(spark: SparkSession, folder: str, run_date: str = "2021-05-27") -> DataFrame:
    """A new empty warehouse seeded from the country list and the landed genre list."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    full, landed = _t(spark, folder, "full_country_list", "landed_responses")
    return daily.initialize_warehouse(wh, full, landed, run_date)


def _run_dates(landed: DataFrame) -> list:
    return [r.run_date for r in landed.select("run_date").distinct().orderBy("run_date").collect()]


def _parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """All landed responses, parsed once into a store of their own."""
    store = ResponseStore(spark, new_run_dir(spark, "responses"))
    store.take_in(table_path(folder, "landed_responses"))
    return store.read()


def ingest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses taken into typed tables; and, per day of arrival, which run dates and endpoints they change."""
    return responses.arrival_changes(_parsed_responses(spark, folder))


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed run date loaded in order into a copy of the stored warehouse; row counts after."""
    wh = _warehouse_copy(spark, folder, "daily-load", WAREHOUSE_TABLES)
    landed = _parsed_responses(spark, folder)
    daily.load_days(wh, landed, _run_dates(landed))
    return daily.table_summary(spark, wh)


def rerun_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every run date loaded, then each rerun from its log; the tables end as one clean run leaves them."""
    wh = _warehouse_copy(spark, folder, "rerun-daily-load", WAREHOUSE_TABLES)
    landed = _parsed_responses(spark, folder)
    days = _run_dates(landed)
    daily.load_days(wh, landed, days)
    daily.load_days(wh, landed, days)
    return daily.table_summary(spark, wh)


def daily_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed run date loaded in order; per date and table the rows added, replaced and kept."""
    wh = _warehouse_copy(spark, folder, "load-summary", WAREHOUSE_TABLES)
    landed = _parsed_responses(spark, folder)
    daily.load_days(wh, landed, _run_dates(landed), catch_up=False)
    return wh.changes()


def reload_run_date(spark: SparkSession, folder: str, run_date: str = "2021-05-28") -> DataFrame:
    """Every landed run date loaded, then one of them again; that date's listing and its movies' genres, as then stored.

    Fails if that date's listing is incomplete.
    """
    wh = _warehouse_copy(spark, folder, "reload-run-date", WAREHOUSE_TABLES)
    landed = _parsed_responses(spark, folder)
    daily.load_days(wh, landed, _run_dates(landed))
    daily.daily_load(wh, landed, run_date, redo=True)
    return history.listing_with_genres(wh.read("now_playing"), wh.read("genre"), run_date)


# ---------------------------------------------------------- listing history


def genre_counts_all_days(spark: SparkSession, folder: str) -> DataFrame:
    tabs = _t(spark, folder, "now_playing", "movie", "tracked_country_list", "genre", "genre_type")
    return history.genre_counts_all_days(*tabs)


def daily_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_listing_counts(*_t(spark, folder, "now_playing", "movie", "tracked_country_list"))


def listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_summary(*_t(spark, folder, "now_playing", "tracked_country_list"))


def listing_runs(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_runs(*_t(spark, folder, "now_playing", "tracked_country_list"))


def popularity_change(spark: SparkSession, folder: str) -> DataFrame:
    return history.popularity_change(*_t(spark, folder, "now_playing", "tracked_country_list"))


def top_movies_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return history.top_movies_per_day(*_t(spark, folder, "now_playing", "movie", "tracked_country_list"), k=k)


def genre_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.genre_share_by_month(*_t(spark, folder, "now_playing", "tracked_country_list", "genre", "genre_type"))


def rolling_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies listed in the last 7, 28 and 365 days per tracked country and date, stored and read back."""
    counts = RecentCounts(spark, new_run_dir(spark, "recent-counts"))
    counts.build(*_t(spark, folder, "now_playing", "tracked_country_list"))
    return counts.read()


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_survival(*_t(spark, folder, "now_playing", "tracked_country_list"))


def approx_monthly_movie_count(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_monthly_movie_count(*_t(spark, folder, "now_playing", "tracked_country_list"))


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_popularity_quantiles(*_t(spark, folder, "now_playing", "tracked_country_list"))


# ---------------------------------------------------------- people, companies, reviews


def director_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    return people.director_movie_counts(*_t(spark, folder, "crew", "movie"))


def co_directed_movies(spark: SparkSession, folder: str) -> DataFrame:
    return people.co_directed_movies(*_t(spark, folder, "crew", "movie"))


def person_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return people.person_credit_counts(*_t(spark, folder, "movie_cast", "crew"))


def movies_by_cast_member(spark: SparkSession, folder: str, name_pattern: str = "Ka%") -> DataFrame:
    return people.movies_by_cast_member(*_t(spark, folder, "movie", "movie_cast"), name_pattern=name_pattern)


def movies_missing_credits(spark: SparkSession, folder: str) -> DataFrame:
    return people.movies_missing_credits(*_t(spark, folder, "movie", "movie_cast", "crew"))


def company_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    tabs = _t(spark, folder, "production_company", "movie", "now_playing", "tracked_country_list")
    return people.company_movie_counts(*tabs)


def review_counts_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    return people.review_counts_by_movie(read_table(spark, folder, "reviews"))


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return people.collaboration_components(*_t(spark, folder, "movie_cast", "crew"))


def degrees_of_separation(spark: SparkSession, folder: str, person_id: int | None = None) -> DataFrame:
    return people.degrees_of_separation(*_t(spark, folder, "movie_cast", "crew"), person_id=person_id)


# ---------------------------------------------------------- landing and refresh reports


def landing_report(spark: SparkSession, folder: str) -> DataFrame:
    return diffs.landing_report(read_table(spark, folder, "landed_responses"))


def requests_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    return diffs.requests_to_retry(read_table(spark, folder, "landed_responses"))


def genre_type_changes(spark: SparkSession, folder: str) -> DataFrame:
    return diffs.genre_type_changes(*_t(spark, folder, "genre_type", "landed_responses"))


def review_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    return diffs.review_refresh_diff(*_t(spark, folder, "reviews", "landed_responses"))


def listing_diff(spark: SparkSession, folder: str) -> DataFrame:
    return diffs.listing_diff(*_t(spark, folder, "now_playing", "landed_responses", "tracked_country_list"))


def erase_review_author(spark: SparkSession, folder: str, author: str = "reelwatcher_dorn", target: str | None = None) -> DataFrame:
    """Stored reviews and landed responses written to ``target`` (default: a new folder) without an author's reviews; what was erased.

    ``target`` must not hold these tables yet. Responses parsed into a store before hold the reviews too; take in the rewritten ones anew.
    """
    reviews, landed = _t(spark, folder, "reviews", "landed_responses")
    target = target or new_run_dir(spark, "without-author")
    erasure.without_author(reviews, author).write.parquet(table_path(target, "reviews"))
    erasure.landed_without_author(landed, author).write.parquet(table_path(target, "landed_responses"))
    return erasure.reviews_of(reviews, landed, author)


# ---------------------------------------------------------- delimited files


def write_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Movies written as headerless tilde-separated files, read back with the table's schema."""
    path = new_run_dir(spark, "movie-tilde")
    delimited.write_delimited(read_table(spark, folder, "movie"), path, "~")
    return delimited.read_delimited(spark, path, TABLES["movie"].schema, "~")


def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Companies written pipe-separated with the NULL token 'NULL', loaded back typed."""
    path = new_run_dir(spark, "company-pipe")
    delimited.write_delimited(read_table(spark, folder, "production_company"), path, "|", "NULL")
    return delimited.read_delimited(spark, path, TABLES["production_company"].schema, "|", "NULL")


def read_quoted_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews written as quoted pipe-separated text, loaded back with every character intact."""
    path = new_run_dir(spark, "reviews-quoted")
    delimited.write_delimited(read_table(spark, folder, "reviews"), path, "|")
    return delimited.read_delimited(spark, path, TABLES["reviews"].schema, "|")


# ---------------------------------------------------------- streaming


def stream_listing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed listings read as a stream into current snapshot rows (resumable from its checkpoint)."""
    tracked = read_table(spark, folder, "tracked_country_list")
    paths = listings.run_listing_stream(spark, table_path(folder, "landed_responses"), new_run_dir(spark, "listing-stream"))
    return listings.stream_snapshot(spark, paths, tracked)


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct-movie and page counts per run date and tracked country, updated per micro-batch."""
    tracked = read_table(spark, folder, "tracked_country_list")
    paths = listings.run_listing_stream(
        spark, table_path(folder, "landed_responses"), new_run_dir(spark, "listing-counts"), tracked, with_counts=True
    )
    return listings.stream_counts(spark, paths)


# ---------------------------------------------------------- building blocks on whole tables


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The movie fields of every accepted details response, in field-list order."""
    landed = read_table(spark, folder, "landed_responses")
    docs = responses.accepted(landed, "details").select("response_id", "doc.*")
    fields = ["response_id", ("id", "movie_id")] + relational.DETAIL_FIELDS[1:]
    return relational.project_fields(docs, fields)


def filter_equals(spark: SparkSession, folder: str, country: str = "GB", date: str = "2019-06-06") -> DataFrame:
    """Listing rows of one tracked country code and date."""
    np_, tracked = _t(spark, folder, "now_playing", "tracked_country_list")
    rows = np_.join(tracked.select("country_id", "country_code"), "country_id")
    picked = relational.filter_equals(rows, country_code=country, now_playing_date=F.to_date(F.lit(date)))
    return picked.select(*TABLES["now_playing"].column_names, "country_code")


def filter_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Details responses carrying any wanted field, and reviews responses with reviews."""
    landed = read_table(spark, folder, "landed_responses")
    details = responses.accepted(landed, "details").select("response_id", "endpoint", "movie_id", "doc.*")
    details = relational.filter_nonempty(details, relational.DETAIL_FIELDS)
    reviews = responses.accepted(landed, "reviews").filter(F.col("doc.total_results") > 0)
    return details.select("response_id", "endpoint", "movie_id").unionByName(reviews.select("response_id", "endpoint", "movie_id"))


def filter_like(spark: SparkSession, folder: str, pattern: str = "%or%") -> DataFrame:
    """Movies whose title matches a case-sensitive LIKE pattern."""
    return relational.filter_like(read_table(spark, folder, "movie"), "title", pattern)


def join_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row with its movie title and tracked country code."""
    np_, movie, tracked = _t(spark, folder, "now_playing", "movie", "tracked_country_list")
    joined = relational.join_dimensions(
        spread(np_.select("movie_id", "country_id", "now_playing_date", "popularity"), "movie_id"),
        [(movie.select("movie_id", "title"), "movie_id"), (tracked.select("country_id", "country_code"), "country_id")],
    )
    return joined.select("movie_id", "country_id", "now_playing_date", "popularity", "title", "country_code")


def join_children(spark: SparkSession, folder: str) -> DataFrame:
    """Every crew credit with its movie's title."""
    movie, crew = _t(spark, folder, "movie", "crew")
    joined = relational.join_children(movie.select("movie_id", "title"), crew)
    return joined.select("movie_id", "title", "credit_id", "person_id", "department", "job", "name")


def join_many_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row with the names of its movie's genres."""
    np_, genre, genre_type = _t(spark, folder, "now_playing", "genre", "genre_type")
    joined = relational.join_many_to_many(
        np_.select("movie_id", "country_id", "now_playing_date"), genre, genre_type.select("genre_id", "genre_name"),
        "movie_id", "genre_id",
    )
    return joined.select("movie_id", "country_id", "now_playing_date", "genre_name")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (country code, date, title) over the whole listing history."""
    return relational.distinct_rows(join_dimensions(spark, folder), ["country_code", "now_playing_date", "title"])


def grouped_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct movies per tracked country and date."""
    np_, tracked = _t(spark, folder, "now_playing", "tracked_country_list")
    rows = np_.join(tracked.select("country_id", "country_code"), "country_id")
    return relational.grouped_count_distinct(rows, ["country_code", "now_playing_date"], "movie_id", "movie_count")


def order_by_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Genres ranked by distinct movies listed in tracked countries over the whole history."""
    np_, tracked, genre, genre_type = _t(spark, folder, "now_playing", "tracked_country_list", "genre", "genre_type")
    listed = np_.select("movie_id", "country_id").join(tracked.select("country_id"), "country_id")
    named = relational.join_many_to_many(listed, genre, genre_type.select("genre_id", "genre_name"), "movie_id", "genre_id")
    counts = relational.grouped_count_distinct(named, ["genre_name"], "movie_id", "movie_count")
    return relational.order_by_aggregate(counts, "movie_count", ["genre_name"])


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Details fields read as text and converted; values that fail go to quarantine."""
    landed = read_table(spark, folder, "landed_responses")
    details = landed.filter((F.col("endpoint") == "details") & (F.col("http_status") == 200)).filter(responses.is_accepted("details"))
    text = details.select(
        "response_id", *[F.get_json_object("body", f"$.{c}").alias(c) for c in ("budget", "release_date", "adult", "video")]
    )
    typed, rejects = relational.coerce_types(
        text, {"budget": T.LongType(), "release_date": T.DateType(), "adult": T.BooleanType(), "video": T.BooleanType()}, ["response_id"]
    )
    write_quarantine(spark, rejects, "coerce")
    return typed


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Company elements of every accepted details response with '' made NULL."""
    landed = read_table(spark, folder, "landed_responses")
    elems = responses.accepted(landed, "details").select(F.col("doc.id").alias("movie_id"), F.inline("doc.production_companies"))
    rows = elems.select("movie_id", F.col("id").alias("company_id"), "name", "origin_country")
    return relational.normalize_nulls(rows, ["name", "origin_country"])


def calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Month key, first-of-month flag and previous month key of every landed run date."""
    return relational.calendar_keys(read_table(spark, folder, "landed_responses"), "run_date")


def store_monthly_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every month of the history stored in the monthly table, replacing only those months."""
    wh = _warehouse_copy(spark, folder, "store-monthly", ["monthly_country_movie_count"])
    np_, tracked = _t(spark, folder, "now_playing", "tracked_country_list")
    wh.replace_partitions("monthly_country_movie_count", maintain.monthly_movie_count(np_, tracked))
    return wh.read("monthly_country_movie_count")


def new_titles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return history.new_titles_per_day(*_t(spark, folder, "now_playing", "tracked_country_list"))


def release_to_listing_lag(spark: SparkSession, folder: str) -> DataFrame:
    return history.release_to_listing_lag(*_t(spark, folder, "now_playing", "movie", "tracked_country_list"))


def popularity_trend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return history.popularity_trend_by_genre(*_t(spark, folder, "now_playing", "tracked_country_list", "genre", "genre_type"))


def listing_reach(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_reach(*_t(spark, folder, "now_playing", "tracked_country_list"))


def genre_rating_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.genre_rating_by_month(*_t(spark, folder, "now_playing", "tracked_country_list", "genre", "genre_type"))


def genre_budget(spark: SparkSession, folder: str) -> DataFrame:
    return history.genre_budget(*_t(spark, folder, "movie", "genre", "genre_type"))


# ---------------------------------------------------------- what a film site serves


def movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """One complete record per stored movie, from all warehouse tables."""
    names = ("movie", "genre", "genre_type", "crew", "movie_cast", "production_company", "reviews", "now_playing", "tracked_country_list")
    return catalogue.movie_catalogue(*_t(spark, folder, *names))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies most like each stored movie in people and genres."""
    traits = catalogue.movie_traits(*_t(spark, folder, "movie", "movie_cast", "crew", "genre"))
    return catalogue.similar_movies(staged(traits, "movie-traits"))


def forecast_popularity(spark: SparkSession, folder: str, cutoff: str = "2021-05-24") -> DataFrame:
    """Popularity a week after ``cutoff`` of every movie playing then, per tracked country."""
    return catalogue.forecast_popularity(*_t(spark, folder, "now_playing", "tracked_country_list"), cutoff)


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which movies hold a word in title, tagline or overview, and how much it counts for each."""
    movie = read_table(spark, folder, "movie")
    return catalogue.search_index(staged(catalogue.movie_terms(movie), "movie-terms"), movie)
