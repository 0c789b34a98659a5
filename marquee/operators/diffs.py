"""What a load would change, and how the landing went: reports that compare landed and stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import flatten
from marquee.schemas import ENDPOINTS, REQUEST_KEY
from marquee.sources import responses
from marquee.sources.responses import ACCEPTED_CTE


def landing_report(landed: DataFrame) -> DataFrame:
    """Per run date and endpoint: responses landed, accepted, rejected, late, and repeated requests."""
    marked = responses.read_responses(landed)
    request = F.struct("batch_id", "region", "movie_id", "page")
    return (
        marked.groupBy("run_date", "endpoint")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
            F.count(F.when(F.to_date("fetched_at") > F.col("run_date"), F.lit(1))).alias("late"),
            F.count_distinct(request).alias("requests"),
        )
        .select(
            "run_date",
            "endpoint",
            "responses",
            "accepted",
            (F.col("responses") - F.col("accepted")).alias("rejected"),
            "late",
            "requests",
            (F.col("responses") - F.col("requests")).alias("repeated"),
        )
    )


LANDING_REPORT_SQL = """
with marked as (
  select l.*, r.accepted from landed_responses l
  join (""" + responses.READ_RESPONSES_SQL + """) r using (response_id)
)
select run_date, endpoint, count(*) as responses, count(*) filter (where accepted) as accepted,
       count(*) filter (where not accepted) as rejected,
       count(*) filter (where fetched_at::date > run_date) as late,
       count(distinct (batch_id, region, movie_id, page)) as requests,
       count(*) - count(distinct (batch_id, region, movie_id, page)) as repeated
from marked group by 1, 2
"""


def genre_type_changes(genre_type: DataFrame, landed: DataFrame) -> DataFrame:
    """Genres added, removed or renamed by the latest accepted genre list, against the stored names."""
    latest = (
        responses.accepted(landed, "genres")
        .orderBy(F.desc("run_date"), F.desc("fetched_at"), F.desc("response_id"))
        .limit(1)
    )
    listed = (
        latest.select(F.inline("doc.genres"))
        .filter(F.col("id").isNotNull())
        .select(F.col("id").alias("genre_id"), F.col("name").alias("new_name"))
        .distinct()
    )
    stored = genre_type.select("genre_id", F.col("genre_name").alias("old_name"))
    change = (
        F.when(F.col("_in_stored").isNull(), F.lit("added"))
        .when(F.col("_in_listed").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    both = stored.withColumn("_in_stored", F.lit(1)).join(listed.withColumn("_in_listed", F.lit(1)), "genre_id", "full")
    return both.select("genre_id", change.alias("change"), "old_name", "new_name").filter(F.col("change").isNotNull())


GENRE_TYPE_CHANGES_SQL = ACCEPTED_CTE + """,
latest as (
  select * from accepted_responses where endpoint = 'genres'
  order by run_date desc, fetched_at desc, response_id desc limit 1
),
listed as (
  select distinct (g ->> 'id')::bigint as genre_id, g ->> 'name' as new_name
  from latest, unnest(json_extract(latest.body, '$.genres[*]')) as t(g) where (g ->> 'id') is not null
),
both_sides as (
  select coalesce(s.genre_id, l.genre_id) as genre_id, s.genre_name as old_name, l.new_name,
         s.genre_id is not null as in_stored, l.genre_id is not null as in_listed
  from genre_type s full join listed l on l.genre_id = s.genre_id
)
select genre_id,
       case when not in_stored then 'added' when not in_listed then 'removed' else 'renamed' end as change,
       old_name, new_name
from both_sides
where not in_stored or not in_listed or old_name is distinct from new_name
"""


def review_refresh_diff(reviews: DataFrame, landed: DataFrame) -> DataFrame:
    """Per completely fetched movie, review ids a refresh would add or remove."""
    fetches = responses.complete_review_fetches(landed, newest_only=True)
    refreshed = fetches.select("movie_id").distinct()
    fetched = flatten.review_elements(fetches).select("movie_id", "review_id").distinct().withColumn("_f", F.lit(1))
    stored = (
        reviews.join(refreshed, "movie_id", "left_semi").select("movie_id", "review_id").distinct().withColumn("_s", F.lit(1))
    )
    both = fetched.join(stored, ["movie_id", "review_id"], "full")
    change = F.when(F.col("_s").isNull(), F.lit("added")).when(F.col("_f").isNull(), F.lit("removed"))
    return both.select("movie_id", "review_id", change.alias("change")).filter(F.col("change").isNotNull())


def listing_diff(now_playing: DataFrame, landed: DataFrame, tracked: DataFrame) -> DataFrame:
    """Listing rows landed again for stored dates: added, dropped, or with changed popularity."""
    rows, _ = flatten.flatten_now_playing(responses.current(landed, "now_playing"), tracked)
    new = rows.select("movie_id", "country_id", "now_playing_date", F.col("popularity").alias("new_popularity"))
    landed_days = new.select("now_playing_date").distinct()
    old = (
        now_playing.join(landed_days, "now_playing_date", "left_semi")
        .groupBy("movie_id", "country_id", "now_playing_date")
        .agg(F.max("popularity").alias("old_popularity"))
    )
    stored_days = old.select("now_playing_date").distinct()
    new = new.join(stored_days, "now_playing_date", "left_semi")
    key = ["movie_id", "country_id", "now_playing_date"]
    both = old.withColumn("_s", F.lit(1)).join(new.withColumn("_n", F.lit(1)), key, "full")
    change = (
        F.when(F.col("_s").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("dropped"))
        .when(~F.col("old_popularity").eqNullSafe(F.col("new_popularity")), F.lit("changed"))
    )
    return both.select(*key, change.alias("change"), "old_popularity", "new_popularity").filter(F.col("change").isNotNull())


LISTING_DIFF_SQL = flatten.LISTING_ROWS_CTE + """,
new as (
  select distinct r.movie_id, r.country_id, r.now_playing_date, r.popularity as new_popularity
  from listing_rows r join single_keys using (movie_id, country_id, now_playing_date)
),
old as (
  select movie_id, country_id, now_playing_date, max(popularity) as old_popularity
  from now_playing where now_playing_date in (select now_playing_date from new) group by all
),
new_on_days as (select * from new where now_playing_date in (select now_playing_date from old))
select coalesce(o.movie_id, n.movie_id) as movie_id, coalesce(o.country_id, n.country_id) as country_id,
       coalesce(o.now_playing_date, n.now_playing_date) as now_playing_date,
       case when o.movie_id is null then 'added' when n.movie_id is null then 'dropped' else 'changed' end as change,
       o.old_popularity, n.new_popularity
from old o full join new_on_days n using (movie_id, country_id, now_playing_date)
where o.movie_id is null or n.movie_id is null or o.old_popularity is distinct from n.new_popularity
"""


REVIEW_REFRESH_DIFF_SQL = flatten.COMPLETE_REVIEW_FETCHES_CTE + """,
fetched_ids as (select distinct movie_id, review_id from fetched_reviews),
stored_ids as (
  select distinct movie_id, review_id from reviews where movie_id in (select movie_id from fetches)
)
select coalesce(f.movie_id, s.movie_id) as movie_id, coalesce(f.review_id, s.review_id) as review_id,
       case when s.movie_id is null then 'added' else 'removed' end as change
from fetched_ids f full join stored_ids s on s.movie_id = f.movie_id and s.review_id = f.review_id
where f.movie_id is null or s.movie_id is null
"""


def requests_to_retry(landed: DataFrame) -> DataFrame:
    """The requests to make again, because no usable response arrived or their page never landed.

    Listings and reviews have as many pages as any accepted page of theirs tells. Each expected page is added as a request without
    attempts, so that one aggregation per request finds both kinds of gaps. What can be fetched at any time (all but listings)
    needs no retry once a later run date got it.
    """
    every = landed if responses.is_parsed(landed) else responses.parsed(landed)
    rows = every.filter(F.col("endpoint").isin(*ENDPOINTS)).withColumn("accepted", F.col("reason").isNull())
    of_all_pages = [c for c in REQUEST_KEY if c != "page"]
    paged = rows.filter(F.col("accepted") & F.col("endpoint").isin("now_playing", "reviews"))
    pages = paged.groupBy(*of_all_pages).agg(F.max(F.coalesce("doc_now_playing.total_pages", "doc_reviews.total_pages")).alias("pages"))
    expected = pages.filter("pages >= 1").select(*of_all_pages, F.explode(F.sequence(F.lit(1), F.col("pages").cast("int"))).alias("page"))

    newest = F.struct("fetched_at", "response_id", "http_status")
    attempts = rows.select(*REQUEST_KEY, F.lit(1).alias("attempt"), "accepted", newest.alias("newest"))
    none = expected.select(*REQUEST_KEY, F.lit(0).alias("attempt"), F.lit(False).alias("accepted"), F.lit(None).alias("newest"))
    asked = attempts.unionByName(none).groupBy(*REQUEST_KEY)
    open_ones = asked.agg(F.sum("attempt").alias("attempts"), F.max("accepted").alias("accepted"), F.max("newest")["http_status"].alias("last_status"))

    answered = rows.filter(F.col("accepted") & (F.col("endpoint") != "now_playing"))
    answered = answered.groupBy(F.col("endpoint").alias("of"), F.col("movie_id").alias("id")).agg(F.max("run_date").alias("answered"))
    later = (F.col("endpoint") == F.col("of")) & F.col("movie_id").eqNullSafe(F.col("id")) & (F.col("answered") > F.col("run_date"))
    return open_ones.filter(~F.col("accepted")).join(answered, later, "left_anti").select(*REQUEST_KEY, "attempts", "last_status")


REQUESTS_TO_RETRY_SQL = ACCEPTED_CTE + """,
pages as (
  select batch_id, endpoint, run_date, region, movie_id, max(try_cast(json_extract_string(body, '$.total_pages') as int)) as pages
  from accepted_responses where endpoint in ('now_playing', 'reviews') group by all
),
asked as (
  select batch_id, endpoint, run_date, region, movie_id, page, count(*) as attempts,
         arg_max(http_status, (fetched_at, response_id)) as last_status,
         bool_or(response_id in (select response_id from accepted_responses)) as accepted
  from landed_responses where endpoint in ('genres', 'now_playing', 'details', 'credits', 'reviews') group by all
),
missing as (
  select * from (select batch_id, endpoint, run_date, region, movie_id, unnest(generate_series(1, pages))::int as page from pages) p
  where not exists (
    select 1 from asked a where a.batch_id = p.batch_id and a.endpoint = p.endpoint and a.run_date = p.run_date
      and a.region is not distinct from p.region and a.movie_id is not distinct from p.movie_id and a.page = p.page)
),
gaps as (
  select batch_id, endpoint, run_date, region, movie_id, page, attempts, last_status from asked where not accepted
  union all
  select batch_id, endpoint, run_date, region, movie_id, page, 0, null from missing
)
select * from gaps g
where endpoint = 'now_playing' or not exists (
  select 1 from accepted_responses a
  where a.endpoint = g.endpoint and a.movie_id is not distinct from g.movie_id and a.run_date > g.run_date)
"""
