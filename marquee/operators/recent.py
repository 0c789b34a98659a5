"""Exact counts of the distinct movies listed over the last days, for every date, and how to correct them after a reload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.common import tracked_listings

#: Days that each count looks back over, the date itself included.
WINDOWS = (7, 28, 365)
COUNTS = [f"movies_{days}" for days in WINDOWS]


def recent_movie_counts(now_playing: DataFrame, tracked: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every tracked country and date from ``first`` to ``last``: movies ``listed`` that day, and distinct movies listed over each window.

    A movie enters a window on the day it is listed after a longer gap, and leaves it when the window has passed its last listing.
    Only these changes are summed, so a movie costs its listing rows once, whatever the window's length. Only rows
    that can count on these dates are read.
    """
    start = first - dt.timedelta(days=max(WINDOWS) - 1)
    date = F.col("now_playing_date")
    near = now_playing.select("movie_id", "country_id", "now_playing_date").filter(date.between(F.lit(start), F.lit(last)))
    days = tracked_listings(near, tracked).select("country_code", "movie_id", "now_playing_date").distinct()
    in_order = Window.partitionBy("country_code", "movie_id").orderBy("now_playing_date")
    gaps = days.select(
        "country_code",
        "now_playing_date",
        F.date_diff(date, F.lag(date).over(in_order)).alias("since"),
        F.date_diff(F.lead(date).over(in_order), date).alias("until"),
    )

    def enters(days: int) -> F.Column:
        return (F.col("since").isNull() | (F.col("since") >= days)).cast("int")

    def leaves(days: int) -> F.Column:
        return -(F.col("until").isNull() | (F.col("until") >= days)).cast("int")

    def change(on: F.Column, listed: int, by: dict[int, F.Column]) -> F.Column:
        moves = [by.get(d, F.lit(0)).alias(name) for d, name in zip(WINDOWS, COUNTS, strict=True)]
        return F.struct(on.alias("now_playing_date"), F.lit(listed).alias("listed"), *moves)

    arrival = change(date, 1, {d: enters(d) for d in WINDOWS})
    departures = [F.when(leaves(d) < 0, change(F.date_add(date, d), 0, {d: leaves(d)})) for d in WINDOWS]
    changes = gaps.select("country_code", F.inline(F.array_compact(F.array(arrival, *departures))))
    daily = changes.groupBy("country_code", "now_playing_date").agg(*(F.sum(c).alias(c) for c in ["listed", *COUNTS]))

    calendar = tracked.select("country_code").distinct().select("country_code", F.explode(F.sequence(F.lit(start), F.lit(last))).alias("now_playing_date"))
    # One row per country and calendar day.
    so_far = Window.partitionBy("country_code").orderBy("now_playing_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS]
    every = calendar.join(daily, ["country_code", "now_playing_date"], "left")
    return every.select("country_code", "now_playing_date", F.coalesce("listed", F.lit(0)).alias("listed"), *totals).filter(date >= F.lit(first))


def within_history(counts: DataFrame) -> DataFrame:
    """The counts of every date from each country's earliest listing to its latest.

    Dates that no count is stored for have no listing within the longest window, so their counts are zero.
    """
    span = counts.filter("listed > 0").groupBy("country_code").agg(F.min("now_playing_date").alias("first"), F.max("now_playing_date").alias("last"))
    dates = span.select("country_code", F.explode(F.sequence("first", "last")).alias("now_playing_date"))
    known = dates.join(counts, ["country_code", "now_playing_date"], "left")
    return known.select("country_code", "now_playing_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS))


ROLLING_MOVIE_COUNTS_SQL = """
with listed as (
  select distinct t.country_code, n.movie_id, n.now_playing_date as day
  from now_playing n join tracked_country_list t on t.country_id = n.country_id
),
dates as (
  select country_code, unnest(generate_series(min(day), max(day), interval 1 day))::date as now_playing_date
  from listed group by 1
)
select d.country_code, d.now_playing_date,
       count(distinct case when l.day > d.now_playing_date - 7 then l.movie_id end) as movies_7,
       count(distinct case when l.day > d.now_playing_date - 28 then l.movie_id end) as movies_28,
       count(distinct l.movie_id) as movies_365
from dates d join listed l on l.country_code = d.country_code and l.day > d.now_playing_date - 365 and l.day <= d.now_playing_date
group by 1, 2
union all
select country_code, now_playing_date, 0, 0, 0 from dates d
where not exists (select 1 from listed l where l.country_code = d.country_code and l.day > d.now_playing_date - 365 and l.day <= d.now_playing_date)
"""
