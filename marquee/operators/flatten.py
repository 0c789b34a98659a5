"""Flattening parsed API responses into warehouse rows.

Each operator takes current (or latest) accepted responses with the parsed body
in ``doc`` and unnests it with ``explode``/``inline``. Values are taken as
given: JSON null is NULL, strings are not trimmed or re-cased. Where a key must
be unique, identical repeats collapse to one row and differing rows sharing a
key are all rejected (``unique_or_reject``), in one aggregation per key with
map-side combining, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import empty_as_null, parse_iso_date
from marquee.schemas import CORRUPT
from marquee.sources.responses import ACCEPTED_CTE, latest_per


def unique_or_reject(rows: DataFrame, key: list[str], reason: str = "conflicting_key") -> tuple[DataFrame, DataFrame]:
    """Identical rows give one row; a key held by differing rows gives none.

    Returns (kept, rejected): rejected holds every row of a conflicting key with
    a ``reason`` column. NULLs compare equal.
    """
    values = [c for c in rows.columns if c not in key]
    if not values:
        return rows.distinct(), rows.limit(0).withColumn("reason", F.lit(reason))
    # Bounds per column, not of whole rows: numbers and dates then aggregate by hash, without a sort.
    bounds = [f(c).alias(f"_{name}_{c}") for c in values for name, f in (("lo", F.min), ("hi", F.max), ("n", F.count))]
    grouped = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *bounds)
    same = reduce(
        and_, [F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")) & F.col(f"_n_{c}").isin(F.lit(0), F.col("_rows")) for c in values]
    )
    kept = grouped.filter(same).select(*key, *[F.col(f"_lo_{c}").alias(c) for c in values]).select(*rows.columns)
    bad_keys = grouped.filter(~same).select(*[F.col(k).alias(f"_k_{k}") for k in key])
    rejected = rows.join(bad_keys, [rows[k].eqNullSafe(bad_keys[f"_k_{k}"]) for k in key], "left_semi")
    return kept, rejected.withColumn("reason", F.lit(reason))


# --------------------------------------------------------------- genre list


def flatten_genre_types(current_genres: DataFrame) -> DataFrame:
    """One row per genre of each current genre-list response: run_date, genre_id, genre_name.

    Elements with a NULL id give no row; identical elements give one.
    """
    return (
        current_genres.select("run_date", F.inline("doc.genres"))
        .filter(F.col("id").isNotNull())
        .select("run_date", F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
        .distinct()
    )


def genre_list(latest_genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(genre_id, genre_name) rows of one genre list; an id listed with two names is rejected."""
    rows = (
        latest_genres.select(F.inline("doc.genres"))
        .filter(F.col("id").isNotNull())
        .select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
    )
    return unique_or_reject(rows, ["genre_id"])


# ------------------------------------------------------------------ listings


def listing_elements(current_listings: DataFrame) -> DataFrame:
    """Every element of every current listing response, with its envelope."""
    return current_listings.select("run_date", "region", "batch_id", "page", F.inline("doc.results"))


def flatten_now_playing(current_listings: DataFrame, tracked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows (movie, tracked country, run date) with votes and popularity.

    Regions that are not tracked and elements with a NULL id give no row.
    Overlapping pages that repeat a movie identically give one row; differing
    repeats are all rejected. Returns (rows, rejected).
    """
    rows = snapshot_elements(current_listings, tracked).filter(F.col("movie_id").isNotNull())
    return unique_or_reject(rows, ["movie_id", "country_id", "now_playing_date"])


def snapshot_elements(current_listings: DataFrame, tracked: DataFrame) -> DataFrame:
    """Every element of a tracked country's listings with the columns of a snapshot row."""
    codes = tracked.select("country_id", F.col("country_code").alias("region"))
    return (
        listing_elements(current_listings)
        .join(codes, "region")
        .select(
            F.col("id").alias("movie_id"),
            "country_id",
            F.col("run_date").alias("now_playing_date"),
            "vote_count",
            "vote_average",
            "popularity",
        )
    )


def explode_genres(current_listings: DataFrame) -> DataFrame:
    """Distinct (run_date, movie_id, genre_id) pairs from the genre ids of listed movies.

    A movie listed in several countries or pages gets the union of its ids; an
    empty list gives no row.
    """
    return genre_elements(current_listings).filter(F.col("movie_id").isNotNull() & F.col("genre_id").isNotNull()).distinct()


def genre_elements(current_listings: DataFrame) -> DataFrame:
    """Every genre id of every listed movie: run_date, movie_id, genre_id."""
    return listing_elements(current_listings).select("run_date", F.col("id").alias("movie_id"), F.explode("genre_ids").alias("genre_id"))


# ------------------------------------------------------------------- details


def latest_details(accepted_details: DataFrame) -> DataFrame:
    """Per movie (the body id), the accepted details response fetched last."""
    return latest_per(accepted_details.withColumn("_id", F.col("doc.id")), ["_id"]).drop("_id")


MOVIE_FIELDS = ["title", "overview", "adult", "budget", "homepage", "imdb_id", "status", "tagline", "video"]


def flatten_movies(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed movie row per details response, and the values that failed conversion.

    release_date is read as yyyy-MM-dd; '' or unreadable text gives NULL and
    the row is kept. Non-empty text that fails to convert is reported in the
    second DataFrame (movie_id, column_name, value, reason).
    """
    d = F.col("doc")
    date = parse_iso_date(d["release_date"])
    rows = movie_rows(details)
    bad_date = details.filter(d["release_date"].isNotNull() & (d["release_date"] != "") & date.isNull()).select(
        d["id"].alias("movie_id"),
        F.lit("release_date").alias("column_name"),
        d["release_date"].alias("value"),
        F.lit("not_a_date").alias("reason"),
    )
    mistyped = details.filter(d[CORRUPT].isNotNull()).select(
        d["id"].alias("movie_id"),
        F.lit("body").alias("column_name"),
        d[CORRUPT].alias("value"),
        F.lit("field_of_wrong_type").alias("reason"),
    )
    return rows, bad_date.unionByName(mistyped)


def movie_rows(details: DataFrame, *also: str) -> DataFrame:
    """The movie row of every details response, with the columns named in ``also``."""
    d = F.col("doc")
    return details.select(
        *also,
        d["id"].alias("movie_id"),
        *[d[f].alias(f) for f in MOVIE_FIELDS[:7]],
        parse_iso_date(d["release_date"]).alias("release_date"),
        *[d[f].alias(f) for f in MOVIE_FIELDS[7:]],
    )


def company_elements(details: DataFrame, *also: str) -> DataFrame:
    """Every company of every details response, '' as NULL, with the columns named in ``also``."""
    return details.select(*also, F.col("doc.id").alias("movie_id"), F.inline("doc.production_companies")).select(
        *also,
        "movie_id",
        F.col("id").alias("company_id"),
        empty_as_null("name").alias("name"),
        empty_as_null("origin_country").alias("origin_country"),
    )


def listed_companies(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct company element of each details response, and those rejected for a NULL id.

    A company that one movie lists twice with different values gives two rows.
    """
    elems = company_elements(details)
    null_id = F.col("company_id").isNull()
    return elems.filter(~null_id).distinct(), elems.filter(null_id).withColumn("reason", F.lit("null_key"))


def flatten_companies(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per movie and production company of each details response.

    movie_id is the body id; '' in name or origin_country becomes NULL.
    Elements with a NULL id are rejected ('null_key'); identical elements give
    one row; one company listed twice with different values is rejected
    ('conflicting_key'). Returns (rows, rejected).
    """
    elems = company_elements(details)
    null_ids = elems.filter(F.col("company_id").isNull()).withColumn("reason", F.lit("null_key"))
    kept, conflicts = unique_or_reject(elems.filter(F.col("company_id").isNotNull()), ["movie_id", "company_id"])
    return kept, null_ids.unionByName(conflicts)


# ------------------------------------------------------------------- credits


def latest_credits(accepted_credits: DataFrame) -> DataFrame:
    """Per envelope movie_id, the accepted credits response fetched last."""
    return latest_per(accepted_credits, ["movie_id"])


def cast_elements(credits: DataFrame, *also: str) -> DataFrame:
    """Every cast element with the envelope's movie_id, and the columns named in ``also``."""
    return credits.select(*also, "movie_id", F.inline("doc.cast")).select(
        *also,
        "movie_id",
        "cast_id",
        F.col("id").alias("person_id"),
        "credit_id",
        "gender",
        "name",
        F.col("order").alias("cast_order"),
        F.col("character").alias("character_name"),
    )


def flatten_cast(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per cast element. NULL cast_id is rejected."""
    elems = cast_elements(credits)
    bad = F.col("cast_id").isNull()
    return elems.filter(~bad), elems.filter(bad).withColumn("reason", F.lit("null_key"))


def crew_elements(credits: DataFrame, *also: str) -> DataFrame:
    """Every crew element with the envelope's movie_id, and the columns named in ``also``."""
    return credits.select(*also, "movie_id", F.inline("doc.crew")).select(
        *also,
        "movie_id",
        "credit_id",
        F.col("id").alias("person_id"),
        "gender",
        "department",
        "job",
        "name",
    )


def flatten_crew(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per crew element. NULL credit_id is rejected."""
    elems = crew_elements(credits)
    bad = F.col("credit_id").isNull()
    return elems.filter(~bad), elems.filter(bad).withColumn("reason", F.lit("null_key"))


# ------------------------------------------------------------------- reviews


def review_elements(fetches: DataFrame) -> DataFrame:
    """Every review of the responses that say they hold reviews."""
    return all_review_elements(fetches.filter(F.col("doc.total_results") > 0))


def all_review_elements(fetches: DataFrame, *also: str) -> DataFrame:
    """Every review element of the given responses; movie_id from the envelope, and the columns named in ``also``."""
    return (
        fetches.select(*also, "movie_id", F.inline("doc.results"))
        .select(
            *also,
            "movie_id",
            F.col("id").alias("review_id"),
            "author",
            F.col("content").alias("review_text"),
            "url",
        )
    )


def flatten_reviews(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per review of each movie's complete fetch; identical repeats once, conflicts rejected."""
    return unique_or_reject(review_elements(fetches), ["movie_id", "review_id"])


# Plain-SQL statements of the same results (DuckDB JSON functions), built on the
# accepted/current response definitions.

FLATTEN_GENRE_TYPES_SQL = ACCEPTED_CTE + """
select distinct run_date, (g ->> 'id')::bigint as genre_id, g ->> 'name' as genre_name
from current_responses c, unnest(json_extract(c.body, '$.genres[*]')) as t(g)
where c.endpoint = 'genres' and (g ->> 'id') is not null
"""

LISTING_ROWS_CTE = ACCEPTED_CTE + """,
elements as (
  select c.run_date, c.region, e
  from current_responses c, unnest(json_extract(c.body, '$.results[*]')) as t(e)
  where c.endpoint = 'now_playing'
),
listing_rows as (
  select (e ->> 'id')::bigint as movie_id, t.country_id, el.run_date as now_playing_date,
         (e ->> 'vote_count')::double as vote_count, (e ->> 'vote_average')::double as vote_average,
         (e ->> 'popularity')::double as popularity
  from elements el join tracked_country_list t on t.country_code = el.region
  where (e ->> 'id') is not null
),
single_keys as (
  select movie_id, country_id, now_playing_date
  from (select distinct * from listing_rows) group by all having count(*) = 1
)
"""

FLATTEN_NOW_PLAYING_SQL = LISTING_ROWS_CTE + """
select distinct r.* from listing_rows r join single_keys k using (movie_id, country_id, now_playing_date)
"""

EXPLODE_GENRES_SQL = ACCEPTED_CTE + """
select distinct c.run_date, (e ->> 'id')::bigint as movie_id, json_extract_string(g, '$')::bigint as genre_id
from current_responses c,
     unnest(json_extract(c.body, '$.results[*]')) as t(e),
     unnest(json_extract(e, '$.genre_ids[*]')) as u(g)
where c.endpoint = 'now_playing' and (e ->> 'id') is not null and json_extract_string(g, '$') is not null
"""

LATEST_DETAILS_CTE = ACCEPTED_CTE + """,
details as (
  select *, (body ->> 'id')::bigint as body_id from accepted_responses where endpoint = 'details'
  qualify row_number() over (partition by (body ->> 'id')::bigint order by fetched_at desc, response_id desc) = 1
)
"""

MOVIE_ROWS_CTE = """,
movie_rows as (
  select body_id as movie_id, body ->> 'title' as title, body ->> 'overview' as overview,
         (body ->> 'adult')::boolean as adult, (body ->> 'budget')::bigint as budget,
         body ->> 'homepage' as homepage, body ->> 'imdb_id' as imdb_id, body ->> 'status' as status,
         try_strptime(body ->> 'release_date', '%Y-%m-%d')::date as release_date,
         body ->> 'tagline' as tagline, (body ->> 'video')::boolean as video
  from details
)
"""

FLATTEN_MOVIES_SQL = LATEST_DETAILS_CTE + MOVIE_ROWS_CTE + "select * from movie_rows"

COMPANY_ROWS_CTE = """,
company_rows as (
  select d.body_id as movie_id, (e ->> 'id')::bigint as company_id,
         nullif(e ->> 'name', '') as name, nullif(e ->> 'origin_country', '') as origin_country
  from details d, unnest(json_extract(d.body, '$.production_companies[*]')) as t(e)
  where (e ->> 'id') is not null
),
company_keys as (
  select movie_id, company_id from (select distinct * from company_rows) group by all having count(*) = 1
),
companies as (select distinct r.* from company_rows r join company_keys using (movie_id, company_id))
"""

FLATTEN_COMPANIES_SQL = LATEST_DETAILS_CTE + COMPANY_ROWS_CTE + "select * from companies"

LATEST_CREDITS_CTE = ACCEPTED_CTE + """,
credits as (
  select * from accepted_responses where endpoint = 'credits'
  qualify row_number() over (partition by movie_id order by fetched_at desc, response_id desc) = 1
)
"""

CREDIT_ROWS_CTE = """,
cast_rows as (
  select c.movie_id, (e ->> 'cast_id')::bigint as cast_id, (e ->> 'id')::bigint as person_id,
         e ->> 'credit_id' as credit_id, (e ->> 'gender')::int as gender, e ->> 'name' as name,
         (e ->> 'order')::int as cast_order, e ->> 'character' as character_name
  from credits c, unnest(json_extract(c.body, '$.cast[*]')) as t(e)
  where (e ->> 'cast_id') is not null
),
crew_rows as (
  select c.movie_id, e ->> 'credit_id' as credit_id, (e ->> 'id')::bigint as person_id,
         (e ->> 'gender')::int as gender, e ->> 'department' as department, e ->> 'job' as job,
         e ->> 'name' as name
  from credits c, unnest(json_extract(c.body, '$.crew[*]')) as t(e)
  where (e ->> 'credit_id') is not null
)
"""

FLATTEN_CAST_SQL = LATEST_CREDITS_CTE + CREDIT_ROWS_CTE + "select * from cast_rows"

FLATTEN_CREW_SQL = LATEST_CREDITS_CTE + CREDIT_ROWS_CTE + "select * from crew_rows"

COMPLETE_REVIEW_FETCHES_CTE = ACCEPTED_CTE + """,
cur as (select * from current_responses where endpoint = 'reviews'),
expect as (
  select movie_id, run_date, batch_id, max(coalesce(json_extract(body, '$.total_pages')::int, 1)) as tp
  from cur group by all
),
got as (
  select e.movie_id, e.run_date, e.batch_id, e.tp, count(distinct c.page) as n
  from expect e join cur c
    on c.movie_id = e.movie_id and c.run_date = e.run_date and c.batch_id = e.batch_id
   and c.page between 1 and e.tp
  group by all
),
complete_batches as (select movie_id, run_date, batch_id from got where n >= tp),
latest_complete as (
  select b.* from complete_batches b
  join (select movie_id, max(run_date) as run_date from complete_batches group by all) m using (movie_id, run_date)
),
fetches as (select c.* from cur c join latest_complete l using (movie_id, run_date, batch_id)),
fetched_reviews as (
  select f.movie_id, e ->> 'id' as review_id, e ->> 'author' as author, e ->> 'content' as review_text,
         e ->> 'url' as url
  from fetches f, unnest(json_extract(f.body, '$.results[*]')) as t(e)
  where json_extract(f.body, '$.total_results')::bigint > 0
)
"""

FLATTEN_REVIEWS_SQL = COMPLETE_REVIEW_FETCHES_CTE + """,
single_keys as (
  select movie_id, review_id from (select distinct * from fetched_reviews) group by all having count(*) = 1
)
select distinct r.* from fetched_reviews r join single_keys using (movie_id, review_id)
"""
