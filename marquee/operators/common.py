"""Joins and filters shared by the analytical operators.

No join carries a broadcast hint. Spark broadcasts a side only when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks the real size at run time, falling back to a sort-merge
join beyond it. The control tables (country lists, genre names: a few hundred
rows at any data volume) always pass that check; growing tables pass it only
after a selective filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task gets on average where rows are dealt out by their number.
TASK_ROWS = 500_000


def spread(rows: DataFrame, key: str, count: int | None = None) -> DataFrame:
    """The same rows dealt out by ``key``, to as many tasks as their number asks for.

    Adaptive execution sizes tasks by compressed bytes. Listings compress so well that a
    task would get many millions of rows, and build hash tables as large. ``count`` saves counting the rows.
    """
    count = rows.count() if count is None else count
    return rows.repartition(count // TASK_ROWS + 1, key)


def tracked_listings(now_playing: DataFrame, tracked: DataFrame, country: str | None = None) -> DataFrame:
    """Listing rows of tracked countries, with the country code attached.

    Rows of countries no longer tracked drop out (inner join).
    """
    t = tracked.select("country_id", "country_code")
    if country is not None:
        t = t.filter(F.col("country_code") == F.lit(country))
    return now_playing.join(t, "country_id")


def with_details(df: DataFrame, movie: DataFrame) -> DataFrame:
    """Rows whose movie has at least one stored movie row.

    A semi join: repeated movie rows never multiply the input.
    """
    return df.join(movie.select("movie_id"), "movie_id", "left_semi")


def directing_credits(crew: DataFrame) -> DataFrame:
    """Crew rows of department 'Directing' and job 'Director', matched exactly."""
    return crew.filter((F.col("department") == "Directing") & (F.col("job") == "Director"))
