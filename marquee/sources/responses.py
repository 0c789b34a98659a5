"""Landed API responses: acceptance, the current response per request, completeness.

Responses land as rows of ``landed_responses`` (an envelope plus the raw JSON
body). A response is *accepted* when its HTTP status is 200, its body parses as
a JSON object under the endpoint's explicit schema, and the endpoint's main
field is non-NULL. Several responses may answer one request (retries,
re-landings); the *current* one is the accepted response fetched last, ties
broken by the highest response id.

Everything here is column expressions, one aggregation or a per-request
``row_number() == 1`` (which Spark plans as a partial per-task group limit
before the shuffle, so a request answered many times never piles up in one
task).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import BODY_SCHEMAS, CORRUPT, ENDPOINTS, MAIN_FIELDS, REQUEST_KEY

ENVELOPE = ["response_id", "batch_id", "endpoint", "run_date", "region", "movie_id", "page", "fetched_at"]

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _probe_schema(endpoint: str) -> T.StructType:
    """Only the main fields of an endpoint as raw text, so that a mistyped value inside one doesn't make the response malformed."""
    return T.StructType([T.StructField(f, T.StringType()) for f in MAIN_FIELDS[endpoint]])


def parse_body(endpoint: str, body: str | Column = "body", with_corrupt: bool = False) -> Column:
    """The body parsed with the endpoint's explicit schema."""
    schema = BODY_SCHEMAS[endpoint]
    if with_corrupt:
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    return F.from_json(F.col(body) if isinstance(body, str) else body, schema, _JSON_OPTIONS)


def _checks(endpoint: str) -> tuple[Column, Column]:
    """(malformed, main_field_present) for one endpoint, from the probe parse.

    Read as the only element of an array, a body is refused if anything follows its object.
    """
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_probe_schema(endpoint)), {"mode": "PERMISSIVE"})
    p = F.get(bodies, F.lit(0))
    malformed = p.isNull() | (F.size(bodies) != 1)
    present = F.lit(True)
    for f in MAIN_FIELDS[endpoint]:
        present = present & p[f].isNotNull()
    return malformed, present


def rejection_reason() -> Column:
    """Why a response is rejected, first match wins; NULL when accepted."""
    status = F.col("http_status")
    reason = F.when(status.isNull() | (status != 200), F.lit("http_status")).when(
        ~F.col("endpoint").isin(ENDPOINTS) | F.col("endpoint").isNull(), F.lit("unknown_endpoint")
    )
    malformed_by_endpoint = None
    missing_by_endpoint = None
    for e in ENDPOINTS:
        malformed, present = _checks(e)
        is_e = F.col("endpoint") == F.lit(e)
        malformed_by_endpoint = (
            F.when(is_e, malformed) if malformed_by_endpoint is None else malformed_by_endpoint.when(is_e, malformed)
        )
        missing_by_endpoint = (
            F.when(is_e, ~present) if missing_by_endpoint is None else missing_by_endpoint.when(is_e, ~present)
        )
    return reason.when(malformed_by_endpoint, F.lit("malformed")).when(missing_by_endpoint, F.lit("missing_field"))


def read_responses(landed: DataFrame) -> DataFrame:
    """Every landed response with its envelope, ``accepted`` and a rejection ``reason``."""
    reason = F.col("reason") if is_parsed(landed) else rejection_reason()
    return landed.select(*ENVELOPE, reason.alias("reason")).select(
        *ENVELOPE, F.col("reason").isNull().alias("accepted"), "reason"
    )


def is_accepted(endpoint: str) -> Column:
    """The acceptance test of one endpoint's bodies, as ``read_responses`` applies it."""
    malformed, present = _checks(endpoint)
    return ~malformed & present


def is_parsed(landed: DataFrame) -> bool:
    """Whether these are responses as ``parsed`` gives them, not raw ones."""
    return "body_digest" in landed.columns


def parsed(landed: DataFrame) -> DataFrame:
    """Every response with its envelope, rejection ``reason``, and what it holds in the column of its endpoint (``doc_details``, ...).

    Every function here takes such rows in place of raw ones, and then parses nothing. ``body_digest`` tells whether two bodies are the same text.
    """
    judged = landed.withColumn("reason", rejection_reason())
    docs = [F.when(F.col("reason").isNull() & (F.col("endpoint") == e), parse_body(e, with_corrupt=True)).alias(f"doc_{e}") for e in ENDPOINTS]
    return judged.select(*ENVELOPE, "http_status", "reason", F.sha2("body", 256).alias("body_digest"), *docs)


def accepted(landed: DataFrame, endpoint: str) -> DataFrame:
    """Accepted responses of one endpoint, with the parsed body in ``doc``.

    The endpoint and status filters reach the Parquet scan. Acceptance is the
    same main-field test ``read_responses`` applies; the full parse then keeps
    every field that converts (a mistyped other field is NULL, and
    ``doc._corrupt_record`` holds the body for reporting).
    """
    rows = landed.filter(F.col("endpoint") == F.lit(endpoint)).filter(F.col("http_status") == 200)
    if is_parsed(landed):
        return rows.filter(F.col("reason").isNull()).select(*ENVELOPE, F.col(f"doc_{endpoint}").alias("doc"))
    rows = rows.filter(is_accepted(endpoint))
    return rows.select(*ENVELOPE, parse_body(endpoint, with_corrupt=True).alias("doc"))


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key (NULLs equal): latest ``fetched_at``, then highest ``response_id``."""
    w = Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current(landed: DataFrame, endpoint: str) -> DataFrame:
    """The current accepted response of each request of one endpoint, with ``doc``."""
    return latest_per(accepted(landed, endpoint), REQUEST_KEY)


def current_responses(landed: DataFrame) -> DataFrame:
    """For each request with an accepted response, the one later steps use.

    A request is (batch_id, endpoint, run_date, region, movie_id, page) with NULLs
    equal; late arrival does not matter.
    """
    ok = read_responses(landed).filter(F.col("accepted"))
    return latest_per(ok, REQUEST_KEY).select(*REQUEST_KEY, "response_id", "fetched_at")


def batch_pages(responses: DataFrame, keys: list[str], every: DataFrame | None = None) -> DataFrame:
    """Page completeness per batch: expected pages 1..max(total_pages), and how many arrived.

    ``responses`` are current accepted responses with ``doc.total_pages``. ``every`` may hold all
    accepted ones, so that a retry reporting fewer pages doesn't lower what is expected. Returns
    ``keys`` + batch_id, pages_expected, pages_received, complete. A missing
    total_pages counts as one page.
    """
    tp = F.coalesce(F.col("doc.total_pages"), F.lit(1))
    per_batch = (responses if every is None else every).groupBy(*keys, "batch_id").agg(F.max(tp).alias("pages_expected"))
    # Pages count against the batch's largest total_pages, whichever page reported it.
    received = (
        responses.select(*keys, "batch_id", "page")
        .join(per_batch.select(*keys, "batch_id", "pages_expected"), [*keys, "batch_id"])
        .filter((F.col("page") >= 1) & (F.col("page") <= F.col("pages_expected")))
        .groupBy(*keys, "batch_id")
        .agg(F.count_distinct("page").alias("pages_received"))
    )
    return (
        per_batch.join(received, [*keys, "batch_id"], "left")
        .withColumn("pages_received", F.coalesce(F.col("pages_received"), F.lit(0)).cast("long"))
        .withColumn("complete", F.col("pages_received") >= F.col("pages_expected"))
    )


def listing_completeness(landed: DataFrame, tracked: DataFrame, run_date=None) -> DataFrame:
    """Whether every page of each tracked country's listing arrived, per run date.

    One row per tracked country and each distinct run date in the landed data.
    Per batch, expected pages are 1..the largest total_pages among its accepted
    responses. Complete only if some batch has an accepted response and every
    batch with any response (accepted or not) received all its expected pages.
    With ``run_date`` given, only that date is judged, and a tracked country
    with no response at all is reported incomplete even if nothing landed.
    """
    if run_date is not None:
        landed = landed.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    listings = landed.filter(F.col("endpoint") == "now_playing")
    codes = (tracked.select(F.col("country_code").alias("region")))
    any_resp = listings.join(codes, "region").select("region", "run_date", "batch_id").distinct()
    ok = accepted(listings, "now_playing").join(codes, "region", "left_semi")
    pages = batch_pages(latest_per(ok, REQUEST_KEY), ["region", "run_date"], ok)
    per_batch = any_resp.join(pages, ["region", "run_date", "batch_id"], "left")
    per_day = per_batch.groupBy("region", "run_date").agg(
        F.sum("pages_expected").cast("int").alias("pages_expected"),
        F.sum(F.coalesce(F.col("pages_received"), F.lit(0))).cast("long").alias("pages_received"),
        F.max(F.col("pages_expected").isNotNull()).alias("_any_ok"),
        F.min(F.coalesce(F.col("complete"), F.lit(False))).alias("_all_done"),
    )
    # Every tracked country on every landed run date: tracked codes are each
    # given the calendar days between the first and last run date (scalar
    # subqueries), kept where some response landed on that day.
    if run_date is not None:
        grid = tracked.select(F.col("country_code").alias("region"), F.lit(run_date).cast("date").alias("run_date"))
    else:
        days = landed.select("run_date").distinct()
        first = landed.select(F.min("run_date")).scalar()
        last = landed.select(F.max("run_date")).scalar()
        grid = tracked.select(
            F.col("country_code").alias("region"), F.explode(F.sequence(first, last)).alias("run_date")
        ).join(days, "run_date", "left_semi")
    return (
        grid.join(per_day, ["region", "run_date"], "left")
        .select(
            "run_date",
            F.col("region").alias("country_code"),
            "pages_expected",
            F.coalesce(F.col("pages_received"), F.lit(0)).cast("long").alias("pages_received"),
            (F.coalesce(F.col("_any_ok"), F.lit(False)) & F.coalesce(F.col("_all_done"), F.lit(False))).alias(
                "complete"
            ),
        )
    )


def complete_review_fetches(landed: DataFrame, newest_only: bool = False, loads: Sequence[dt.date] = ()) -> DataFrame:
    """Current reviews responses of each movie's latest completely fetched run date.

    Per movie (envelope id), take the latest run date on which some batch has a
    current response for every page 1..total_pages; return that batch's
    current responses (with ``doc``), or those of every complete batch of that
    date. With ``newest_only`` a movie counts only if that is the latest run date with any
    reviews response, failed ones included, so an old fetch never replaces stored reviews.
    With ``loads``, the dates of daily loads, the newest run date is judged as of each load,
    and the last load for which a movie counts gives its fetch.
    """
    cur = current(landed, "reviews")
    pages = batch_pages(cur, ["movie_id", "run_date"]).filter(F.col("complete"))
    if newest_only or loads:
        asked = landed.filter(F.col("endpoint") == "reviews")
        load = F.array_min(F.filter(F.array(*map(F.lit, loads)), lambda d: d >= F.col("run_date"))) if loads else F.lit(0)
        newest = asked.withColumn("_load", load).filter(F.col("_load").isNotNull())
        newest = newest.groupBy("movie_id", "_load").agg(F.max("run_date").alias("run_date"))
        pages = pages.join(newest, ["movie_id", "run_date"], "left_semi")
    latest = pages.groupBy("movie_id").agg(F.max("run_date").alias("run_date"))
    chosen = pages.join(latest, ["movie_id", "run_date"]).select("movie_id", "run_date", "batch_id")
    return cur.join(chosen, ["movie_id", "run_date", "batch_id"], "left_semi")


def _seen(landed: DataFrame) -> list[Column]:
    """Number and digest of responses, as ``n`` and ``mix``."""
    body = "body_digest" if is_parsed(landed) else F.sha2("body", 256)
    return [F.count("*").alias("n"), F.bit_xor(F.xxhash64("response_id", "fetched_at", "http_status", body)).alias("mix")]


def arrivals(landed: DataFrame, run_date: dt.date) -> str:
    """A digest of the responses landed for one run date; it changes when more arrive."""
    seen = landed.filter(F.col("run_date") == F.lit(run_date)).agg(*_seen(landed)).first()
    return f"{seen.n}:{seen.mix}"


def arrivals_between(landed: DataFrame, after: dt.date, last: dt.date) -> dict[dt.date, str]:
    """The digests that ``arrivals`` gives for each landed run date later than ``after``, up to ``last``."""
    rows = landed.filter((F.col("run_date") > F.lit(after)) & (F.col("run_date") <= F.lit(last)))
    return {r.run_date: f"{r.n}:{r.mix}" for r in rows.groupBy("run_date").agg(*_seen(landed)).collect()}


def arrival_changes(landed: DataFrame) -> DataFrame:
    """What each day's arrivals change: per arrival date, run date and endpoint the responses that landed, and the requests
    that got their first current response (``new_requests``) or one with another body (``changed_requests``).

    A day's last accepted response to a request is the one current at its end. So each request keeps one row per arrival date, and
    is compared with its arrival date before. A run date needs loading again only if a request of it is new or changed.
    """
    rows = (landed if is_parsed(landed) else parsed(landed)).withColumn("arrival_date", F.to_date("fetched_at"))
    groups = ["arrival_date", "run_date", "endpoint"]
    landed_counts = rows.groupBy(*groups).agg(F.count("*").alias("responses"))
    good = rows.filter(F.col("reason").isNull())
    latest = F.max(F.struct("fetched_at", "response_id", "body_digest"))["body_digest"].alias("body_digest")
    by_day = good.groupBy(*REQUEST_KEY, "arrival_date").agg(latest)
    before = F.lag("body_digest").over(Window.partitionBy(*REQUEST_KEY).orderBy("arrival_date"))
    compared = by_day.withColumn("before", before)
    changes = compared.groupBy(*groups).agg(
        F.count_if(F.col("before").isNull()).alias("new_requests"), F.count_if(F.col("before") != F.col("body_digest")).alias("changed_requests")
    )
    joined = landed_counts.join(changes, groups, "left")
    return joined.select(*groups, "responses", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_requests", "changed_requests")))


# Plain-SQL statements of the same results, over a table named landed_responses.
# ACCEPTED_CTE defines accepted_responses and current_responses for the others.
ACCEPTED_CTE = """
with accepted_responses as (
  select * from landed_responses
  where http_status = 200 and json_valid(body) and json_type(body) = 'OBJECT'
    and coalesce(case endpoint
      when 'genres' then json_type(body, '$.genres') = 'ARRAY'
      when 'now_playing' then json_type(body, '$.results') = 'ARRAY'
      when 'details' then json_type(body, '$.id') in ('BIGINT', 'UBIGINT')
      when 'credits' then json_type(body, '$.cast') = 'ARRAY' and json_type(body, '$.crew') = 'ARRAY'
      when 'reviews' then json_type(body, '$.total_results') in ('BIGINT', 'UBIGINT')
      else false end, false)
),
current_responses as (
  select * from accepted_responses
  qualify row_number() over (
    partition by batch_id, endpoint, run_date, region, movie_id, page
    order by fetched_at desc, response_id desc) = 1
)
"""

READ_RESPONSES_SQL = """
select response_id, batch_id, endpoint, run_date, region, movie_id, page, fetched_at,
       reason is null as accepted, reason
from (
  select *, case
    when http_status is null or http_status <> 200 then 'http_status'
    when endpoint is null or endpoint not in ('genres', 'now_playing', 'details', 'credits', 'reviews')
      then 'unknown_endpoint'
    when not coalesce(json_valid(body), false) or json_type(body) <> 'OBJECT' then 'malformed'
    when not coalesce(case endpoint
      when 'genres' then json_type(body, '$.genres') = 'ARRAY'
      when 'now_playing' then json_type(body, '$.results') = 'ARRAY'
      when 'details' then json_type(body, '$.id') in ('BIGINT', 'UBIGINT')
      when 'credits' then json_type(body, '$.cast') = 'ARRAY' and json_type(body, '$.crew') = 'ARRAY'
      when 'reviews' then json_type(body, '$.total_results') in ('BIGINT', 'UBIGINT')
      end, false) then 'missing_field'
    end as reason
  from landed_responses
)
"""

CURRENT_RESPONSES_SQL = ACCEPTED_CTE + """
select batch_id, endpoint, run_date, region, movie_id, page, response_id, fetched_at
from current_responses
"""

LISTING_COMPLETENESS_SQL = ACCEPTED_CTE + """,
listing as (
  select * from landed_responses
  where endpoint = 'now_playing' and region in (select country_code from tracked_country_list)
),
cur as (
  select * from current_responses
  where endpoint = 'now_playing' and region in (select country_code from tracked_country_list)
),
expect as (
  select region, run_date, batch_id, max(coalesce(json_extract(body, '$.total_pages')::int, 1)) as tp
  from cur group by all
),
got as (
  select e.region, e.run_date, e.batch_id, e.tp, count(distinct c.page) as n
  from expect e join cur c
    on c.region = e.region and c.run_date = e.run_date and c.batch_id = e.batch_id
   and c.page between 1 and e.tp
  group by all
),
per_batch as (
  select b.region, b.run_date, b.batch_id, e.tp, coalesce(g.n, 0) as n
  from (select distinct region, run_date, batch_id from listing) b
  left join expect e using (region, run_date, batch_id)
  left join got g using (region, run_date, batch_id)
),
per_day as (
  select region, run_date, sum(tp)::int as pages_expected, sum(n) as pages_received,
         bool_or(tp is not null) as any_ok, bool_and(coalesce(n >= tp, false)) as all_done
  from per_batch group by all
)
select d.run_date, t.country_code, p.pages_expected, coalesce(p.pages_received, 0)::bigint as pages_received,
       coalesce(p.any_ok and p.all_done, false) as complete
from (select distinct run_date from landed_responses) d
cross join tracked_country_list t
left join per_day p on p.region = t.country_code and p.run_date = d.run_date
"""
