"""A store of parsed responses: every landed response is read and parsed once, whenever it arrives.

A stream over the landed files feeds it. Its checkpoint is the index of what has been taken in, so
taking in again, after a day or a stop, reads only files that are new. Each batch has a folder of its own, which a repeated
batch overwrites. Rows are laid out by run date and endpoint, so a load reads the days and endpoints it needs, late responses included.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import TABLES
from marquee.sources import responses
from marquee.streaming.listings import landed_stream


#: Most tasks that share the responses of one run date and endpoint. Nearly all may belong to one, as when every movie's reviews are fetched.
WRITERS = 64


class ResponseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path, self.checkpoint = f"{root}/responses", f"{root}/_checkpoint"

    def take_in(self, source: str) -> None:
        """Parse and keep what has landed under ``source`` since the last call."""

        def keep(batch: DataFrame, number: int) -> None:
            # Several tasks parse each day's endpoint: one would be slow for a large endpoint. Adaptive execution joins small shares, so files stay few.
            rows = responses.parsed(batch.repartition("run_date", "endpoint", F.pmod("response_id", F.lit(WRITERS))))
            rows.write.mode("overwrite").partitionBy("run_date", "endpoint").parquet(f"{self.path}/batch={number}")

        stream = landed_stream(self.spark, source).writeStream.foreachBatch(keep)
        stream.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """All responses taken in, as ``responses.parsed`` gives them."""
        empty = responses.parsed(self.spark.createDataFrame([], TABLES["landed_responses"].schema))
        try:
            return self.spark.read.schema(empty.schema).parquet(self.path).select(*empty.columns)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return empty
            raise
