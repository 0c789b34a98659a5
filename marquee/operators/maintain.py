"""Table maintenance without row-level updates: anti-join and union.

Parquet has no DELETE or MERGE, so every change is stated as the table it
produces: *replace by scope* (stored rows of the refreshed keys dropped, fetched rows
added) and *replace a partition* (one date of the listing history). Scopes
come from good responses, not from flattened rows, so a good empty response
clears old rows and a failed one leaves them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import as_date, month_before, year_month
from marquee.operators import flatten
from marquee.operators.flatten import (
    COMPANY_ROWS_CTE,
    COMPLETE_REVIEW_FETCHES_CTE,
    CREDIT_ROWS_CTE,
    LATEST_DETAILS_CTE,
    LISTING_ROWS_CTE,
    MOVIE_ROWS_CTE,
)
from marquee.operators.common import tracked_listings
from marquee.sources import responses
from marquee.sources.responses import ACCEPTED_CTE, LISTING_COMPLETENESS_SQL


def replace_by_scope(stored: DataFrame, batch: DataFrame, scope: DataFrame) -> DataFrame:
    """Stored rows outside ``scope`` (a DataFrame of key columns) unchanged, plus ``batch``."""
    keys = scope.columns
    kept = stored.join(scope.distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


# ------------------------------------------------------------ new movies


def added_movie_ids(movie: DataFrame, landed: DataFrame) -> DataFrame:
    """Movies to add: accepted details exist, not yet stored, and accepted credits exist."""
    detailed = responses.accepted(landed, "details").select(F.col("doc.id").alias("movie_id"))
    credited = responses.accepted(landed, "credits").select("movie_id")
    return (
        detailed.distinct()
        .join(movie.select("movie_id"), "movie_id", "left_anti")
        .join(credited, "movie_id", "left_semi")
    )


def details_of(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """The latest accepted details response of each movie in ``ids`` (a ``movie_id`` column)."""
    latest = flatten.latest_details(responses.accepted(landed, "details"))
    ids = ids.select(F.col("movie_id").alias("_id"))
    return latest.join(ids, latest["doc.id"] == ids["_id"], "left_semi")


def credits_of(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """The latest accepted credits response of each movie in ``ids`` (a ``movie_id`` column)."""
    return flatten.latest_credits(responses.accepted(landed, "credits")).join(ids.select("movie_id"), "movie_id", "left_semi")


def added_details(movie: DataFrame, landed: DataFrame) -> DataFrame:
    """The latest accepted details response of each movie being added."""
    return details_of(landed, added_movie_ids(movie, landed))


def added_credits(movie: DataFrame, landed: DataFrame) -> DataFrame:
    """The latest accepted credits response of each movie being added."""
    return credits_of(landed, added_movie_ids(movie, landed))


def missing_movies(now_playing: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct listed movie ids (any date, any country) with no stored movie row."""
    return now_playing.select("movie_id").distinct().join(movie.select("movie_id"), "movie_id", "left_anti")


# ------------------------------------------------------------ genres


def refresh_genres(genre: DataFrame, landed: DataFrame, run_date: str | dt.date, later: Sequence[dt.date] = ()) -> DataFrame:
    """Genre sets of every movie listed on ``run_date`` replaced by what its listing now gives.

    A listed movie whose genre ids are all empty keeps no genre; a movie whose
    listing pages all failed is not listed and keeps its stored genres. So does
    a movie listed on one of the ``later`` run dates, which were loaded before.
    """

    return replace_by_scope(genre, *listed_genres(landed, run_date, later))


def listed_genres(landed: DataFrame, run_date: str | dt.date, later: Sequence[dt.date] = ()) -> tuple[DataFrame, DataFrame]:
    """The genres that ``run_date``'s listing gives, and the movies whose stored genres they replace."""

    def listed(days: DataFrame) -> DataFrame:
        return flatten.listing_elements(days).filter(F.col("id").isNotNull()).select(F.col("id").alias("movie_id"))

    day = responses.current(landed.filter(F.col("run_date") == as_date(run_date)), "now_playing")
    scope, pairs = listed(day), flatten.explode_genres(day).select("movie_id", "genre_id")
    if later:
        newer = listed(responses.current(landed.filter(F.col("run_date").isin(*later)), "now_playing")).distinct()
        scope, pairs = (rows.join(newer, "movie_id", "left_anti") for rows in (scope, pairs))
    return pairs, scope


def latest_genre_list(landed: DataFrame, run_date: str | dt.date | None = None) -> DataFrame:
    """The current genre-list response of the latest run date not after ``run_date``."""
    cur = responses.current(landed, "genres")
    if run_date is not None:
        cur = cur.filter(F.col("run_date") <= as_date(run_date))
    # A global top-1: each task keeps its best row, so this never gathers the input.
    return cur.orderBy(F.desc("run_date"), F.desc("fetched_at"), F.desc("response_id")).limit(1)


def reload_genre_types(genre_type: DataFrame, landed: DataFrame, run_date: str | dt.date | None = None) -> DataFrame:
    """The genre name table replaced by the latest genre list, or unchanged if none arrived."""
    latest = latest_genre_list(landed, run_date)
    rows, _ = flatten.genre_list(latest)
    unchanged = genre_type.filter(~latest.exists())
    return rows.unionByName(unchanged)


# ------------------------------------------------------------ listings


def replace_daily_snapshot(now_playing: DataFrame, batch: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Every stored row of other dates unchanged, plus the batch for ``run_date``.

    Stored rows of ``run_date`` all go, even when the batch is empty.
    """
    kept = now_playing.filter(~F.col("now_playing_date").eqNullSafe(as_date(run_date)))
    return kept.unionByName(batch.select(*now_playing.columns))


def listing_batch(landed: DataFrame, tracked: DataFrame, run_date: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows landed for ``run_date``, and the rows rejected for a conflicting key."""
    day = responses.current(landed.filter(F.col("run_date") == as_date(run_date)), "now_playing")
    return flatten.flatten_now_playing(day, tracked)


def incomplete_listings(landed: DataFrame, tracked: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Tracked countries whose listing for ``run_date`` did not fully arrive."""
    return responses.listing_completeness(landed, tracked, str(run_date)).filter(~F.col("complete"))


# ------------------------------------------------------------ monthly rollup


def monthly_movie_count(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Distinct movies listed per calendar month and tracked country, over the whole history."""
    return (
        tracked_listings(now_playing.select("movie_id", "country_id", "now_playing_date"), tracked)
        .groupBy(year_month("now_playing_date").alias("year_month"), F.col("country_code").alias("country"))
        .agg(F.count_distinct("movie_id").cast("int").alias("number_of_movies"))
    )


def monthly_close(now_playing: DataFrame, tracked: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The rollup of the calendar month before ``run_date`` (the date filter prunes partitions)."""
    first, last = month_before(run_date)
    month = now_playing.filter(F.col("now_playing_date").between(F.lit(first), F.lit(last)))
    return monthly_movie_count(month, tracked)


# ------------------------------------------------------------ seeds and plans


def seed_tracked_countries(full_country_list: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Every known country tracked from ``run_date``; codes copied unchanged."""
    return full_country_list.select("country_id", "country_code", as_date(run_date).alias("initial_date_tracked"))


def seed_language(spark, run_date: str | dt.date, translation_id: str = "en-US") -> DataFrame:
    """The request language row."""
    return spark.createDataFrame([(translation_id,)], "translation_id string").select(
        "translation_id", as_date(run_date).alias("initial_date_tracked")
    )


def plan_requests(
    tracked: DataFrame,
    current_language: DataFrame,
    now_playing: DataFrame,
    movie: DataFrame,
    genre_type: DataFrame,
) -> DataFrame:
    """The API requests a daily run must make, one row each, with the request language.

    A listing per tracked country; details and credits per listed movie with no
    details; reviews per stored or missing movie; the genre list only when no
    genre names are stored. No credentials or URLs appear.
    """
    missing = missing_movies(now_playing, movie)
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    listings = tracked.select(F.lit("now_playing").alias("endpoint"), F.col("country_code").alias("region"), null_l.alias("movie_id"))
    details = missing.select(F.lit("details").alias("endpoint"), null_s.alias("region"), "movie_id")
    credits = missing.select(F.lit("credits").alias("endpoint"), null_s.alias("region"), "movie_id")
    reviews = (
        movie.select("movie_id")
        .unionByName(missing)
        .distinct()
        .select(F.lit("reviews").alias("endpoint"), null_s.alias("region"), "movie_id")
    )
    genres = current_language.limit(1).filter(~genre_type.exists()).select(
        F.lit("genres").alias("endpoint"), null_s.alias("region"), null_l.alias("movie_id")
    )
    language = current_language.select(F.max("translation_id")).scalar()
    return (
        listings.unionByName(details)
        .unionByName(credits)
        .unionByName(reviews)
        .unionByName(genres)
        .distinct()
        .select("endpoint", "region", "movie_id", language.alias("language"))
    )


def year_month_of(run_date: str | dt.date) -> int:
    first, _ = month_before(run_date)
    return first.year * 100 + first.month


# Plain-SQL statements of the same results, with the default parameters.

MISSING_MOVIES_SQL = """
select distinct n.movie_id from now_playing n anti join movie m on m.movie_id = n.movie_id
"""

_ADDED_CTE = """,
added as (
  select distinct d.movie_id
  from (select (body ->> 'id')::bigint as movie_id from accepted_responses where endpoint = 'details') d
  where d.movie_id not in (select movie_id from movie)
    and d.movie_id in (select movie_id from accepted_responses where endpoint = 'credits')
)
"""

APPEND_MOVIES_SQL = LATEST_DETAILS_CTE + MOVIE_ROWS_CTE + _ADDED_CTE + """
select * from movie
union all
select * from movie_rows where movie_id in (select movie_id from added)
"""

APPEND_COMPANIES_SQL = LATEST_DETAILS_CTE + COMPANY_ROWS_CTE + _ADDED_CTE + """
select * from production_company
union all
select distinct c.* from company_rows c
where c.movie_id in (select movie_id from added)
  and not exists (select 1 from production_company p where p.movie_id = c.movie_id and p.company_id = c.company_id)
"""

_ADDED_CREDITS = ACCEPTED_CTE + """,
credits as (
  select * from accepted_responses where endpoint = 'credits'
  qualify row_number() over (partition by movie_id order by fetched_at desc, response_id desc) = 1
)""" + CREDIT_ROWS_CTE + _ADDED_CTE

APPEND_CAST_SQL = _ADDED_CREDITS + """
select * from movie_cast
union all
select c.* from cast_rows c
where c.movie_id in (select movie_id from added)
  and not exists (select 1 from movie_cast p where p.movie_id = c.movie_id and p.cast_id = c.cast_id)
"""

APPEND_CREW_SQL = _ADDED_CREDITS + """
select * from crew
union all
select c.* from crew_rows c
where c.movie_id in (select movie_id from added)
  and not exists (select 1 from crew p where p.movie_id = c.movie_id and p.credit_id = c.credit_id)
"""

REFRESH_GENRES_SQL = ACCEPTED_CTE + """,
day as (select * from current_responses where endpoint = 'now_playing' and run_date = DATE '2021-06-03'),
elements as (select e from day, unnest(json_extract(day.body, '$.results[*]')) as t(e) where (e ->> 'id') is not null),
listed as (select distinct (e ->> 'id')::bigint as movie_id from elements),
pairs as (
  select distinct (e ->> 'id')::bigint as movie_id, json_extract_string(g, '$')::bigint as genre_id
  from elements, unnest(json_extract(e, '$.genre_ids[*]')) as u(g)
  where json_extract_string(g, '$') is not null
)
select movie_id, genre_id from genre where movie_id not in (select movie_id from listed)
union all
select movie_id, genre_id from pairs
"""

REFRESH_REVIEWS_SQL = COMPLETE_REVIEW_FETCHES_CTE + """
select * from reviews where movie_id not in (select movie_id from fetches)
union all
select distinct * from fetched_reviews
"""


def _genre_list_sql(run_date: str) -> str:
    return ACCEPTED_CTE + f""",
latest as (
  select * from current_responses where endpoint = 'genres' and run_date <= DATE '{run_date}'
  order by run_date desc, fetched_at desc, response_id desc limit 1
),
listed as (
  select (g ->> 'id')::bigint as genre_id, g ->> 'name' as genre_name
  from latest, unnest(json_extract(latest.body, '$.genres[*]')) as t(g)
  where (g ->> 'id') is not null
),
single as (select genre_id from (select distinct * from listed) group by all having count(*) = 1),
loaded as (select distinct l.* from listed l join single using (genre_id))
"""


RELOAD_GENRE_TYPES_SQL = _genre_list_sql("2021-06-03") + """
select * from loaded
union all
select * from genre_type where not exists (select 1 from latest)
"""

INITIALIZE_WAREHOUSE_SQL = _genre_list_sql("2021-05-27") + "select * from loaded"

REPLACE_DAILY_SNAPSHOT_SQL = LISTING_ROWS_CTE + """,
batch as (
  select distinct r.* from listing_rows r join single_keys using (movie_id, country_id, now_playing_date)
  where r.now_playing_date = DATE '2021-05-30'
),
verdict as (
  select count(*) filter (where not complete) = 0 as all_complete
  from (""" + LISTING_COMPLETENESS_SQL + """) c
  where c.run_date = DATE '2021-05-30'
)
select * from now_playing
where now_playing_date <> DATE '2021-05-30' or not (select all_complete from verdict)
union all
select * from batch where (select all_complete from verdict)
"""

SEED_TRACKED_COUNTRIES_SQL = """
select country_id, country_code, DATE '2019-06-01' as initial_date_tracked from full_country_list
"""

MONTHLY_MOVIE_COUNT_SQL = """
select (year(n.now_playing_date) * 100 + month(n.now_playing_date))::int as year_month,
       t.country_code as country, count(distinct n.movie_id)::int as number_of_movies
from now_playing n join tracked_country_list t on t.country_id = n.country_id
group by 1, 2
"""

MONTHLY_CLOSE_SQL = """
select (year(n.now_playing_date) * 100 + month(n.now_playing_date))::int as year_month,
       t.country_code as country, count(distinct n.movie_id)::int as number_of_movies
from now_playing n join tracked_country_list t on t.country_id = n.country_id
where n.now_playing_date between DATE '2021-05-01' and DATE '2021-05-31'
group by 1, 2
"""

PLAN_REQUESTS_SQL = """
with missing as (select distinct n.movie_id from now_playing n anti join movie m on m.movie_id = n.movie_id),
requests as (
  select 'now_playing' as endpoint, country_code as region, null::bigint as movie_id from tracked_country_list
  union select 'details', null, movie_id from missing
  union select 'credits', null, movie_id from missing
  union select 'reviews', null, movie_id from (select movie_id from movie union select movie_id from missing)
  union select 'genres', null, null where not exists (select 1 from genre_type)
)
select endpoint, region, movie_id, (select max(translation_id) from current_language) as language
from requests
"""
