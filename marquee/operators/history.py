"""Questions over the listing history: daily and monthly counts, runs, peaks, changes, top lists.

Windows are only used where a partition is naturally bounded: one movie in
one country spans at most the days of the history, and the top-k per country
and day is planned with a partial per-task group limit before the shuffle.
Everything else is a combining aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import as_date, year_month
from marquee.operators.checks import clean_now_playing
from marquee.operators.common import spread, tracked_listings, with_details


def _listed(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Distinct (movie_id, country_code, now_playing_date) of tracked countries, dealt out by movie."""
    return (
        tracked_listings(spread(now_playing.select("movie_id", "country_id", "now_playing_date"), "movie_id"), tracked)
        .select("movie_id", "country_code", "now_playing_date")
        .distinct()
    )


def genre_counts_all_days(
    now_playing: DataFrame, movie: DataFrame, tracked: DataFrame, genre: DataFrame, genre_type: DataFrame
) -> DataFrame:
    """Distinct movies with details per tracked country, date and genre, over the whole history.

    Listings and the genre names of a movie are made distinct before they meet, so that counting rows counts movies.
    """
    listed = with_details(_listed(now_playing, tracked), movie)
    named = genre.join(genre_type.select("genre_id", "genre_name"), "genre_id").select("movie_id", "genre_name").distinct()
    return (
        listed.join(named, "movie_id")
        .groupBy("country_code", "now_playing_date", "genre_name")
        .agg(F.count("*").alias("movie_count"))
    )


def daily_listing_counts(now_playing: DataFrame, movie: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per tracked country and date: distinct movies listed, and how many have details."""
    detailed = movie.select("movie_id").distinct().withColumn("_has", F.lit(1))
    return (
        _listed(now_playing, tracked)
        .join(detailed, "movie_id", "left")
        .groupBy("country_code", "now_playing_date")
        .agg(F.count(F.lit(1)).alias("movies"), F.count("_has").alias("movies_with_details"))
        .withColumn("movies_without_details", F.col("movies") - F.col("movies_with_details"))
    )


DAILY_LISTING_COUNTS_SQL = """
select t.country_code, n.now_playing_date, count(distinct n.movie_id) as movies,
       count(distinct case when n.movie_id in (select movie_id from movie) then n.movie_id end) as movies_with_details,
       count(distinct n.movie_id)
         - count(distinct case when n.movie_id in (select movie_id from movie) then n.movie_id end)
         as movies_without_details
from now_playing n join tracked_country_list t on t.country_id = n.country_id
group by 1, 2
"""


def listing_with_genres(now_playing: DataFrame, genre: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The listing rows of one date, each with its movie's stored genre ids, distinct and ascending (none: an empty array)."""
    day = now_playing.filter(F.col("now_playing_date") == as_date(run_date))
    listed = genre.join(day.select("movie_id"), "movie_id", "left_semi")
    genres = listed.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_id")).alias("genre_ids"))
    none = F.array().cast("array<long>")
    return day.join(genres, "movie_id", "left").select(*now_playing.columns, F.coalesce("genre_ids", none).alias("genre_ids"))


def listing_reach(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per date: how many movies were listed in exactly 1, 2, ... tracked countries.

    A movie's reach on a date is the number of distinct tracked countries
    listing it; both steps are combining aggregations, the first bounded by the
    number of tracked countries per (movie, date).
    """
    return (
        _listed(now_playing, tracked)
        .groupBy("movie_id", "now_playing_date")
        .agg(F.count(F.lit(1)).alias("countries"))
        .groupBy("now_playing_date", "countries")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


LISTING_REACH_SQL = """
with reach as (
  select n.movie_id, n.now_playing_date, count(distinct t.country_code) as countries
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
  group by 1, 2
)
select now_playing_date, countries, count(*) as movies from reach group by 1, 2
"""


def listing_summary(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per movie and tracked country: first and last date, days listed, peak popularity and its first date.

    The peak is the maximum of (popularity, -day), which is the largest popularity
    at its earliest date; NULL popularity never wins. One shuffle by movie serves both
    aggregations: first to one row per date, by hash, then to the summary. A movie has at most a row
    per country and calendar day, so no task gets too much.
    """
    listed = spread(now_playing.select("movie_id", "country_id", "now_playing_date", "popularity"), "movie_id")
    rows = (
        tracked_listings(listed, tracked)
        .groupBy("movie_id", "country_code", "now_playing_date")
        .agg(F.max("popularity").alias("popularity"))
    )
    peak = F.max(
        F.when(
            F.col("popularity").isNotNull(),
            F.struct(F.col("popularity").alias("p"), (-F.unix_date("now_playing_date")).alias("d")),
        )
    )
    return (
        rows.groupBy("movie_id", "country_code")
        .agg(
            F.min("now_playing_date").alias("first_date"),
            F.max("now_playing_date").alias("last_date"),
            F.count("now_playing_date").alias("days_listed"),
            peak.alias("_peak"),
        )
        .select(
            "movie_id",
            "country_code",
            "first_date",
            "last_date",
            "days_listed",
            F.col("_peak.p").alias("peak_popularity"),
            F.date_from_unix_date(-F.col("_peak.d")).alias("peak_date"),
        )
    )


LISTING_SUMMARY_SQL = """
with rows as (
  select n.movie_id, t.country_code, n.now_playing_date, n.popularity
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
),
agg as (
  select movie_id, country_code, min(now_playing_date) as first_date, max(now_playing_date) as last_date,
         count(distinct now_playing_date) as days_listed, max(popularity) as peak_popularity
  from rows group by 1, 2
)
select a.*, (select min(r.now_playing_date) from rows r
             where r.movie_id = a.movie_id and r.country_code = a.country_code
               and r.popularity = a.peak_popularity) as peak_date
from agg a
"""


def listing_runs(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Maximal runs of consecutive listing dates per movie and tracked country.

    Gaps and islands: day number minus its rank among the movie's distinct
    dates is constant within a run.
    """
    days = _listed(now_playing, tracked)
    w = Window.partitionBy("movie_id", "country_code").orderBy("now_playing_date")
    island = F.unix_date("now_playing_date") - F.row_number().over(w)
    return (
        days.withColumn("_island", island)
        .groupBy("movie_id", "country_code", "_island")
        .agg(F.min("now_playing_date").alias("run_start"), F.max("now_playing_date").alias("run_end"), F.count(F.lit(1)).cast("int").alias("run_days"))
        .drop("_island")
    )


LISTING_RUNS_SQL = """
with days as (
  select distinct n.movie_id, t.country_code, n.now_playing_date
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
),
islands as (
  select *, now_playing_date - (row_number() over (partition by movie_id, country_code order by now_playing_date))::int as g
  from days
)
select movie_id, country_code, min(now_playing_date) as run_start, max(now_playing_date) as run_end, count(*)::int as run_days
from islands group by movie_id, country_code, g
"""


def popularity_change(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Each cleaned listing row with the movie's popularity on its previous listed date in that country."""
    clean, _ = clean_now_playing(now_playing)
    rows = tracked_listings(clean.select("movie_id", "country_id", "now_playing_date", "popularity"), tracked)
    w = Window.partitionBy("movie_id", "country_code").orderBy("now_playing_date")
    return (
        rows.select(
            "movie_id",
            "country_code",
            "now_playing_date",
            "popularity",
            F.lag("now_playing_date").over(w).alias("previous_date"),
            F.lag("popularity").over(w).alias("previous_popularity"),
        )
        .withColumn("change", F.col("popularity") - F.col("previous_popularity"))
    )


POPULARITY_CHANGE_SQL = """
with clean as (
  select distinct n.* from now_playing n
  join (select movie_id, country_id, now_playing_date
        from (select distinct * from now_playing) group by all having count(*) = 1) k
  using (movie_id, country_id, now_playing_date)
),
rows as (
  select c.movie_id, t.country_code, c.now_playing_date, c.popularity
  from clean c join tracked_country_list t on t.country_id = c.country_id
)
select movie_id, country_code, now_playing_date, popularity,
       lag(now_playing_date) over w as previous_date,
       lag(popularity) over w as previous_popularity,
       popularity - lag(popularity) over w as change
from rows
window w as (partition by movie_id, country_code order by now_playing_date)
"""


def top_movies_per_day(now_playing: DataFrame, movie: DataFrame, tracked: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular movies per tracked country and date, ties by movie id.

    Each (movie, country, date) uses its largest popularity. ``row_number() <= k``
    lets Spark keep only k rows per group in each task before the shuffle, so
    even a country-day holding a large share of the rows ships k rows per task.
    """
    best = (
        tracked_listings(now_playing.filter(F.col("popularity").isNotNull()).select("movie_id", "country_id", "now_playing_date", "popularity"), tracked)
        .groupBy("country_code", "now_playing_date", "movie_id")
        .agg(F.max("popularity").alias("popularity"))
    )
    w = Window.partitionBy("country_code", "now_playing_date").orderBy(F.desc("popularity"), F.asc("movie_id"))
    top = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    titles = movie.groupBy("movie_id").agg(F.min("title").alias("title"))
    return top.join(titles, "movie_id", "left").select(
        "country_code", "now_playing_date", F.col("rank").cast("int"), "movie_id", "title", "popularity"
    )


TOP_MOVIES_PER_DAY_SQL = """
with best as (
  select t.country_code, n.now_playing_date, n.movie_id, max(n.popularity) as popularity
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
  where n.popularity is not null group by 1, 2, 3
),
ranked as (
  select *, row_number() over (partition by country_code, now_playing_date order by popularity desc, movie_id) as rank
  from best
)
select r.country_code, r.now_playing_date, r.rank::int as rank, r.movie_id,
       (select min(m.title) from movie m where m.movie_id = r.movie_id) as title, r.popularity
from ranked r where r.rank <= 10
"""


def genre_share_by_month(now_playing: DataFrame, tracked: DataFrame, genre: DataFrame, genre_type: DataFrame) -> DataFrame:
    """Per month, tracked country and genre: distinct movies listed and their share of all movies listed."""
    monthly = (
        tracked_listings(now_playing.select("movie_id", "country_id", "now_playing_date"), tracked)
        .select(year_month("now_playing_date").alias("year_month"), "country_code", "movie_id")
        .distinct()
    )
    totals = monthly.groupBy("year_month", "country_code").agg(F.count(F.lit(1)).alias("total_movies"))
    pairs = genre.select("movie_id", "genre_id").distinct().join(genre_type.select("genre_id", "genre_name"), "genre_id")
    per_genre = (
        monthly.join(pairs, "movie_id")
        .groupBy("year_month", "country_code", "genre_name")
        .agg(F.count_distinct("movie_id").alias("movie_count"))
    )
    return per_genre.join(totals, ["year_month", "country_code"]).select(
        "year_month",
        "country_code",
        "genre_name",
        "movie_count",
        "total_movies",
        (F.col("movie_count") / F.col("total_movies")).alias("share"),
    )


GENRE_SHARE_BY_MONTH_SQL = """
with monthly as (
  select distinct (year(n.now_playing_date) * 100 + month(n.now_playing_date))::int as year_month,
         t.country_code, n.movie_id
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
),
totals as (select year_month, country_code, count(*) as total_movies from monthly group by 1, 2),
per_genre as (
  select m.year_month, m.country_code, gt.genre_name, count(distinct m.movie_id) as movie_count
  from monthly m join genre g on g.movie_id = m.movie_id join genre_type gt on gt.genre_id = g.genre_id
  group by 1, 2, 3
)
select p.year_month, p.country_code, p.genre_name, p.movie_count, t.total_movies,
       p.movie_count / t.total_movies as share
from per_genre p join totals t using (year_month, country_code)
"""


def approx_monthly_movie_count(now_playing: DataFrame, tracked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct movies per month and tracked country.

    With ``rsd`` = 0.01 the estimate's standard error is 1%, well inside a 5%
    bound; repeats never change a sketch. The sketch is merged map-side, so no
    group's movie ids ever meet in one place.
    """
    return (
        tracked_listings(now_playing.select("movie_id", "country_id", "now_playing_date"), tracked)
        .groupBy(year_month("now_playing_date").alias("year_month"), F.col("country_code").alias("country"))
        .agg(F.approx_count_distinct("movie_id", rsd).cast("double").alias("movie_count_estimate"))
    )


def approx_popularity_quantiles(now_playing: DataFrame, tracked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of popularity per month and tracked country, by a mergeable sketch.

    ``percentile_approx`` with accuracy 10000 keeps the rank error within
    1/10000 of the group's rows.
    """
    rows = tracked_listings(
        now_playing.filter(F.col("popularity").isNotNull()).select("country_id", "now_playing_date", "popularity"),
        tracked,
    )
    q = F.percentile_approx("popularity", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(year_month("now_playing_date").alias("year_month"), "country_code")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("year_month", "country_code", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def _genre_names(genre: DataFrame, genre_type: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_name): a movie counts once per name even if two genre ids share it."""
    return genre.select("movie_id", "genre_id").join(genre_type.select("genre_id", "genre_name"), "genre_id").select("movie_id", "genre_name").distinct()


def popularity_trend_by_genre(
    now_playing: DataFrame, tracked: DataFrame, genre: DataFrame, genre_type: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per month, tracked country and genre: average and median daily popularity, and the change since the month before.

    Each distinct listing (movie, country, date, popularity) with a known
    popularity counts once for every genre of its movie. The average is exact;
    the median is the lower median from a mergeable ``percentile_approx``
    sketch (rank error at most 1/``accuracy`` of the group's rows), so a genre
    holding most of the rows is still combined map-side in bounded memory.
    ``avg_change`` compares with the genre's previous listed month in the same
    country; that window spans only the months of the history.
    """
    listed = (
        tracked_listings(
            now_playing.filter(F.col("popularity").isNotNull()).select("movie_id", "country_id", "now_playing_date", "popularity"),
            tracked,
        )
        .select("movie_id", "country_code", "now_playing_date", "popularity")
        .distinct()
    )
    monthly = (
        listed.join(_genre_names(genre, genre_type), "movie_id")
        .groupBy(year_month("now_playing_date").alias("year_month"), "country_code", "genre_name")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("movie_id").alias("movies"),
            F.avg("popularity").alias("avg_popularity"),
            F.percentile_approx("popularity", 0.5, accuracy).alias("median_popularity"),
        )
    )
    prev = Window.partitionBy("country_code", "genre_name").orderBy("year_month")
    return monthly.select(
        "year_month",
        "country_code",
        "genre_name",
        "listings",
        "movies",
        "avg_popularity",
        "median_popularity",
        (F.col("avg_popularity") - F.lag("avg_popularity").over(prev)).alias("avg_change"),
    )


def genre_rating_by_month(now_playing: DataFrame, tracked: DataFrame, genre: DataFrame, genre_type: DataFrame) -> DataFrame:
    """Per month, tracked country and genre: the vote-weighted average rating of its listings.

    Only listings with a known average and a positive vote count are rated;
    each distinct listing (movie, country, date, votes) counts once per genre
    name of its movie. The weighted rating is sum(average * count) / sum(count),
    so a listing backed by many votes weighs more; both sums combine map-side.
    """
    rated = (
        tracked_listings(
            now_playing.filter(F.col("vote_average").isNotNull() & (F.col("vote_count") > 0)).select(
                "movie_id", "country_id", "now_playing_date", "vote_count", "vote_average"
            ),
            tracked,
        )
        .select("movie_id", "country_code", "now_playing_date", "vote_count", "vote_average")
        .distinct()
    )
    return (
        rated.join(_genre_names(genre, genre_type), "movie_id")
        .groupBy(year_month("now_playing_date").alias("year_month"), "country_code", "genre_name")
        .agg(
            F.count(F.lit(1)).alias("rated_listings"),
            F.count_distinct("movie_id").alias("movies"),
            F.sum("vote_count").alias("votes"),
            (F.sum(F.col("vote_average") * F.col("vote_count")) / F.sum("vote_count")).alias("weighted_rating"),
        )
    )


GENRE_RATING_BY_MONTH_SQL = """
with rated as (
  select distinct n.movie_id, t.country_code, n.now_playing_date, n.vote_count, n.vote_average
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
  where n.vote_average is not null and n.vote_count > 0
),
names as (
  select distinct g.movie_id, gt.genre_name from genre g join genre_type gt on gt.genre_id = g.genre_id
)
select (year(r.now_playing_date) * 100 + month(r.now_playing_date))::int as year_month, r.country_code,
       n.genre_name, count(*) as rated_listings, count(distinct r.movie_id) as movies,
       sum(r.vote_count) as votes, sum(r.vote_average * r.vote_count) / sum(r.vote_count) as weighted_rating
from rated r join names n on n.movie_id = r.movie_id
group by 1, 2, 3
"""


def genre_budget(movie: DataFrame, genre: DataFrame, genre_type: DataFrame) -> DataFrame:
    """Per genre name: movies with a known budget, and their total, average and largest budget.

    A movie's budget is known when it is positive and every stored row of the
    movie agrees on it; movies with conflicting rows are left out rather than
    guessed. The per-movie step is bounded by a movie's rows; the per-genre
    sums combine map-side.
    """
    budgets = (
        movie.filter(F.col("budget") > 0)
        .groupBy("movie_id")
        .agg(F.min("budget").alias("budget"), F.max("budget").alias("_top"))
        .filter(F.col("budget") == F.col("_top"))
        .drop("_top")
    )
    return (
        budgets.join(_genre_names(genre, genre_type), "movie_id")
        .groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.sum("budget").alias("total_budget"),
            (F.sum("budget") / F.count(F.lit(1))).alias("avg_budget"),
            F.max("budget").alias("max_budget"),
        )
    )


GENRE_BUDGET_SQL = """
with budgets as (
  select movie_id, min(budget) as budget from movie where budget > 0
  group by 1 having min(budget) = max(budget)
),
names as (
  select distinct g.movie_id, gt.genre_name from genre g join genre_type gt on gt.genre_id = g.genre_id
)
select n.genre_name, count(*) as movies, sum(b.budget)::bigint as total_budget,
       sum(b.budget)::double / count(*) as avg_budget, max(b.budget) as max_budget
from budgets b join names n on n.movie_id = b.movie_id
group by 1
"""


def new_titles_per_day(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per tracked country and date, the movies listed there for the first time, and all listed.

    A movie's debut in a country is its earliest listing date there; one
    aggregation finds debuts, a second counts them per day.
    """
    listed = _listed(now_playing, tracked)
    debuts = (
        listed.groupBy("movie_id", "country_code")
        .agg(F.min("now_playing_date").alias("now_playing_date"))
        .groupBy("country_code", "now_playing_date")
        .agg(F.count(F.lit(1)).alias("new_movies"))
    )
    totals = listed.groupBy("country_code", "now_playing_date").agg(F.count(F.lit(1)).alias("movies"))
    return totals.join(debuts, ["country_code", "now_playing_date"], "left").select(
        "country_code", "now_playing_date", "movies", F.coalesce(F.col("new_movies"), F.lit(0)).alias("new_movies")
    )


NEW_TITLES_PER_DAY_SQL = """
with listed as (
  select distinct n.movie_id, t.country_code, n.now_playing_date
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
),
debuts as (select movie_id, country_code, min(now_playing_date) as d from listed group by 1, 2)
select l.country_code, l.now_playing_date, count(*) as movies,
       count(*) filter (where l.now_playing_date = b.d) as new_movies
from listed l join debuts b using (movie_id, country_code)
group by 1, 2
"""


def release_to_listing_lag(now_playing: DataFrame, movie: DataFrame, tracked: DataFrame) -> DataFrame:
    """Days from a movie's release date to its first listing in each tracked country.

    Movies with no release date, or whose stored rows disagree on it, are left
    out; the lag is negative when a movie was listed before its release date.
    """
    release = (
        movie.filter(F.col("release_date").isNotNull())
        .groupBy("movie_id")
        .agg(F.min("release_date").alias("release_date"), F.max("release_date").alias("_last"))
        .filter(F.col("release_date") == F.col("_last"))
        .drop("_last")
    )
    first = (
        tracked_listings(now_playing.select("movie_id", "country_id", "now_playing_date"), tracked)
        .groupBy("movie_id", "country_code")
        .agg(F.min("now_playing_date").alias("first_listed"))
    )
    return first.join(release, "movie_id").select(
        "movie_id",
        "country_code",
        "release_date",
        "first_listed",
        F.datediff("first_listed", "release_date").alias("lag_days"),
    )


RELEASE_TO_LISTING_LAG_SQL = """
with release as (
  select movie_id, min(release_date) as release_date from movie where release_date is not null
  group by 1 having min(release_date) = max(release_date)
),
first as (
  select n.movie_id, t.country_code, min(n.now_playing_date) as first_listed
  from now_playing n join tracked_country_list t on t.country_id = n.country_id group by 1, 2
)
select f.movie_id, f.country_code, r.release_date, f.first_listed,
       (f.first_listed - r.release_date)::int as lag_days
from first f join release r using (movie_id)
"""


def listing_survival(now_playing: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per tracked country, the share of movies still playing after each number of days (the Kaplan-Meier estimate).

    A movie's stay runs from its first to its last date. Stays that reach the country's latest date are unfinished: they count as
    playing up to their length, and not as ended. Those that begin on its earliest date are left out, as they may have begun before.
    After one aggregation per movie, everything is as small as the number of different lengths.
    """
    listed = tracked_listings(now_playing.select("movie_id", "country_id", "now_playing_date"), tracked)
    stays = listed.groupBy("country_code", "movie_id").agg(F.min("now_playing_date").alias("first"), F.max("now_playing_date").alias("last"))
    history = listed.groupBy("country_code").agg(F.min("now_playing_date").alias("earliest"), F.max("now_playing_date").alias("latest"))
    lengths = (
        stays.join(history, "country_code")
        .filter(F.col("first") > F.col("earliest"))
        .groupBy("country_code", (F.date_diff("last", "first") + 1).alias("day"))
        .agg(F.count("*").alias("stays"), F.count_if(F.col("last") < F.col("latest")).alias("ended"))
    )
    by_length = Window.partitionBy("country_code").orderBy("day")
    at_risk = F.sum("stays").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    ends = lengths.withColumn("at_risk", at_risk).filter("ended > 0")
    still_playing = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return ends.select("country_code", "day", "at_risk", "ended", still_playing.alias("still_playing"))


LISTING_SURVIVAL_SQL = """
with listed as (
  select t.country_code, n.movie_id, n.now_playing_date as day
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
),
history as (select country_code, min(day) as earliest, max(day) as latest from listed group by 1),
stays as (select country_code, movie_id, min(day) as first, max(day) as last from listed group by 1, 2),
judged as (
  select country_code, (last - first + 1)::int as length, last < latest as finished
  from stays join history using (country_code) where first > earliest
),
ends as (select country_code, length as day, count(*) as ended from judged where finished group by 1, 2),
risk as (
  select e.country_code, e.day, count(*) as at_risk, any_value(e.ended) as ended
  from ends e join judged j on j.country_code = e.country_code and j.length >= e.day group by 1, 2
)
select country_code, day, at_risk, ended,
       product(1 - ended / at_risk) over (partition by country_code order by day) as still_playing
from risk
"""
