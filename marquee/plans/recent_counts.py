"""The stored table of recent movie counts: built once from the history, then corrected for each date that is loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import year_month
from marquee.operators import recent
from marquee.sources.tables import table_path

SCHEMA = "country_code string, now_playing_date date, listed long, movies_7 long, movies_28 long, movies_365 long, year_month int"


class RecentCounts:
    """Counts under a warehouse's ``root``, stored by month."""

    def __init__(self, spark, root: str):
        self.spark = spark
        self.path = table_path(root, "recent_movie_count")

    def exists(self) -> bool:
        try:
            return bool(self.spark.read.schema(SCHEMA).parquet(self.path).columns)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def build(self, now_playing: DataFrame, tracked: DataFrame) -> None:
        """Count every date of the history anew; also needed after the tracked countries change."""
        ends = now_playing.agg(F.min("now_playing_date").alias("first"), F.max("now_playing_date").alias("last")).first()
        if ends.first is None:
            self.spark.createDataFrame([], SCHEMA).write.mode("overwrite").partitionBy("year_month").parquet(self.path)
        else:
            self._store(now_playing, tracked, ends.first, ends.last)

    def correct(self, now_playing: DataFrame, tracked: DataFrame, date: dt.date) -> None:
        """Count again what a changed listing of ``date`` can change: that date and those whose windows reach back to it.

        This reads two years of the history at most, and rewrites the months of these dates.
        """
        self._store(now_playing, tracked, date, date)

    def _store(self, now_playing: DataFrame, tracked: DataFrame, first: dt.date, last: dt.date) -> None:
        # Whole months up to the last day on which these listings count, so that months can be replaced.
        end = (last + dt.timedelta(days=max(recent.WINDOWS) - 1)).replace(day=1) + dt.timedelta(days=31)
        counts = recent.recent_movie_counts(now_playing, tracked, first.replace(day=1), end.replace(day=1) - dt.timedelta(days=1))
        by_month = counts.withColumn("year_month", year_month("now_playing_date")).repartition("year_month")
        by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(self.path)

    def read(self) -> DataFrame:
        """Every tracked country's counts from its earliest listing to its latest."""
        return recent.within_history(self.spark.read.schema(SCHEMA).parquet(self.path).drop("year_month"))
