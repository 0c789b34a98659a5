"""The six questions the warehouse was built to answer.

Each operator takes the warehouse tables as DataFrames and its filter values
as parameters, and returns a DataFrame. Filters are applied to the listing
history before any join, so a date filter prunes partitions (or row groups) in
the scan. Each ``*_SQL`` constant states the same result in plain SQL over
tables of the same names, with the default parameters; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import as_date, matches
from marquee.operators.common import directing_credits, spread, tracked_listings, with_details


def movies_playing(
    now_playing: DataFrame,
    movie: DataFrame,
    tracked: DataFrame,
    country: str = "GB",
    date: str | dt.date = "2019-06-06",
) -> DataFrame:
    """Distinct titles playing in one tracked country on one date.

    Two movies sharing a title give one row; a listed movie with no details is
    not shown.
    """
    day = now_playing.filter(F.col("now_playing_date") == as_date(date)).select(
        "movie_id", "country_id", "now_playing_date"
    )
    listed = tracked_listings(day, tracked, country)
    return (
        listed.join(movie.select("movie_id", "title"), "movie_id")
        .select("country_code", "now_playing_date", "title")
        .distinct()
    )


def movies_by_director(movie: DataFrame, crew: DataFrame, name_pattern: str = "%an") -> DataFrame:
    """Movies directed by people whose name matches a case-sensitive LIKE pattern.

    One row per directing credit: co-directors give a row each and repeated
    stored rows repeat.
    """
    credits = directing_credits(crew).filter(F.col("name").like(name_pattern))
    return credits.join(movie.select("movie_id", "title"), "movie_id").select("title", "department", "job", "name")


def genre_counts(
    now_playing: DataFrame,
    movie: DataFrame,
    tracked: DataFrame,
    genre: DataFrame,
    genre_type: DataFrame,
    country: str = "GB",
    date: str | dt.date = "2019-06-06",
    genre_name: str | None = None,
) -> DataFrame:
    """Distinct movies of each genre playing in one country on one date, ranked.

    A movie counts once in each of its genres; genres with no movie give no
    row; listed movies without details are left out.
    """
    day = now_playing.filter(F.col("now_playing_date") == as_date(date)).select(
        "movie_id", "country_id", "now_playing_date"
    )
    listed = with_details(tracked_listings(day, tracked, country), movie)
    names = genre_type.select("genre_id", "genre_name")
    if genre_name is not None:
        names = names.filter(F.col("genre_name") == F.lit(genre_name))
    return (
        listed.join(genre.select("movie_id", "genre_id"), "movie_id")
        .join(names, "genre_id")
        .groupBy("country_code", "now_playing_date", "genre_name")
        .agg(F.count_distinct("movie_id").alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc("genre_name"))
    )


def top_review_authors(
    now_playing: DataFrame,
    movie: DataFrame,
    reviews: DataFrame,
    tracked: DataFrame,
    country: str | None = None,
    date: str | dt.date | None = None,
) -> DataFrame:
    """Authors ranked by distinct reviews of movies playing per country and date.

    Reviews carry no date, so a review counts on every date and in every
    country its movie is listed. The whole ranking is returned.

    Reviews filed under one movie, which nearly all are, are counted per movie and author before they
    meet the listings, and the counts are added up. Only review ids filed
    under several movies are joined one by one, to count each once.
    """
    listings = now_playing
    if date is not None:
        listings = listings.filter(F.col("now_playing_date") == as_date(date))
    listed = (
        with_details(tracked_listings(spread(listings.select("movie_id", "country_id", "now_playing_date"), "movie_id"), tracked, country), movie)
        .select("movie_id", "country_code", "now_playing_date")
        .distinct()
    )
    group = ["author", "country_code", "now_playing_date"]
    written = reviews.select("movie_id", "review_id", "author").filter(F.col("movie_id").isNotNull())
    filed = written.groupBy("review_id", "author").agg(F.min("movie_id").alias("movie_id"), F.max("movie_id").alias("_last"))
    once = filed.filter(F.col("movie_id") == F.col("_last")).groupBy("movie_id", "author").agg(F.count("review_id").alias("n"))
    several = filed.filter(F.col("movie_id") != F.col("_last")).select(F.col("review_id").alias("_id"), F.col("author").alias("_by"))
    shared = written.join(several, F.col("review_id").eqNullSafe(F.col("_id")) & F.col("author").eqNullSafe(F.col("_by")), "left_semi")
    counted = listed.join(once, "movie_id").select(*group, "n")
    counted_shared = listed.join(shared, "movie_id").groupBy(*group).agg(F.count_distinct("review_id").alias("n"))
    return (
        counted.unionByName(counted_shared)
        .groupBy(*group)
        .agg(F.sum("n").alias("count_country_reviews"))
        .orderBy(
            F.desc("count_country_reviews"),
            F.asc("country_code"),
            F.asc("now_playing_date"),
            F.asc_nulls_last("author"),
        )
    )


def production_countries(movie: DataFrame, production_company: DataFrame) -> DataFrame:
    """Production countries ranked by distinct movies made by companies from there.

    '' and NULL countries are dropped; a co-production counts once per country.
    """
    companies = production_company.filter(
        F.col("origin_country").isNotNull() & (F.col("origin_country") != F.lit(""))
    ).select("movie_id", "origin_country")
    return (
        with_details(companies, movie)
        .groupBy("origin_country")
        .agg(F.count_distinct("movie_id").alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc("origin_country"))
    )


PRODUCTION_COUNTRIES_SQL = """
select p.origin_country, count(distinct p.movie_id) as movie_count
from production_company p
where p.origin_country is not null and p.origin_country <> ''
  and p.movie_id in (select movie_id from movie)
group by 1
"""


def movie_popularity(
    now_playing: DataFrame,
    movie: DataFrame,
    tracked: DataFrame,
    title: str = "%or%",
    date: str | dt.date = "2021-05-30",
    country: str | None = None,
    like: bool = True,
) -> DataFrame:
    """Popularity of movies with a given title (or LIKE pattern) on one date.

    Country is not in the output, so equal values across countries collapse
    and different values give several rows.
    """
    day = now_playing.filter(F.col("now_playing_date") == as_date(date)).select(
        "movie_id", "country_id", "now_playing_date", "popularity"
    )
    titled = movie.select("movie_id", "title").filter(matches("title", title, like))
    return (
        tracked_listings(day, tracked, country)
        .join(titled, "movie_id")
        .select("title", "popularity", "now_playing_date")
        .distinct()
    )
