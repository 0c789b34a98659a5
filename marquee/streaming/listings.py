"""Landed listing responses as a stream: current responses, snapshot rows and running counts.

The landed-responses folder is read with Structured Streaming's file source.
Each micro-batch writes its accepted responses, the last fetched per request and
only their listing elements, to a table partitioned by run date and epoch; an
epoch that is replayed overwrites what it wrote before. Offsets live in the
checkpoint location, so a restarted query continues where it stopped: nothing is
lost and nothing counted twice. Rejected responses are written by a second query
to a file sink (exactly once) as they arrive.

Which response of a request is current is decided when the table is read, over
the epochs of the run dates asked for. So the stream holds no state that grows,
and a response counts however late it lands.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import as_date
from marquee.operators import flatten
from marquee.schemas import REQUEST_KEY, TABLES
from marquee.sources import responses


def landed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Landed responses as a stream of files; each file is read once per checkpoint."""
    reader = spark.readStream.schema(TABLES["landed_responses"].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob lets the source be one landed file or a folder that files land in; this one matches only itself.
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _accepted_listings(landed: DataFrame) -> DataFrame:
    """Accepted listing responses with only what the snapshot and the counts need of them."""
    doc = F.struct(F.col("doc.results").alias("results"), F.col("doc.total_pages").alias("total_pages"))
    return responses.accepted(landed, "now_playing").select(*REQUEST_KEY, "fetched_at", "response_id", doc.alias("doc"))


def _latest_current(spark: SparkSession, updates_dir: str, run_dates: list | None = None) -> DataFrame:
    """Current response per request from all epochs written so far (the best one wins).

    Naming ``run_dates`` reads only their partitions.
    """
    landed = spark.createDataFrame([], TABLES["landed_responses"].schema)
    rows = spark.read.schema(_accepted_listings(landed).schema).parquet(updates_dir)
    if run_dates is not None:
        rows = rows.filter(reduce(or_, [F.col("run_date").eqNullSafe(as_date(d)) for d in run_dates], F.lit(False)))
    return responses.latest_per(rows, REQUEST_KEY)


def _start_quarantine(stream: DataFrame, out: str, checkpoint: str, trigger: dict):
    rejected = responses.read_responses(stream).filter(~F.col("accepted"))
    return (
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start(out)
    )


def run_listing_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    tracked: DataFrame | None = None,
    with_counts: bool = False,
    max_files: int | None = None,
    available_now: bool = True,
) -> dict[str, str]:
    """Run (or resume) the listing stream over ``source``; returns the folders it writes.

    ``work_dir`` holds the checkpoints and outputs; running again with the same
    folder resumes from the saved offsets. With ``with_counts``,
    every micro-batch also recomputes the counts of the (run date, country)
    groups it touched and writes them under ``counts``.
    """
    paths = {
        "updates": f"{work_dir}/current_updates",
        "counts": f"{work_dir}/daily_counts",
        "quarantine": f"{work_dir}/quarantine",
        "checkpoint": f"{work_dir}/_checkpoints/current",
        "quarantine_checkpoint": f"{work_dir}/_checkpoints/quarantine",
    }
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    stream = landed_stream(spark, source, max_files)

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        latest = responses.latest_per(batch, REQUEST_KEY).withColumn("epoch", F.lit(epoch))
        writer = latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run_date", "epoch").parquet(paths["updates"])
        if with_counts and tracked is not None:
            # The run dates one micro-batch touches are a handful of days.
            touched = batch.select("run_date", "region").distinct().persist()
            days = [r.run_date for r in touched.select("run_date").distinct().collect()]
            current = _latest_current(batch.sparkSession, paths["updates"], days).join(touched, ["run_date", "region"], "left_semi")
            counts = daily_counts(current, tracked)
            counts.write.mode("overwrite").parquet(f"{paths['counts']}/epoch={epoch}")
            touched.unpersist()

    q1 = (
        _accepted_listings(stream)
        .writeStream.outputMode("append")
        .option("checkpointLocation", paths["checkpoint"])
        .foreachBatch(write_epoch)
        .trigger(**trigger)
        .start()
    )
    q2 = _start_quarantine(stream, paths["quarantine"], paths["quarantine_checkpoint"], trigger)
    if available_now:
        try:
            q1.awaitTermination()
            q2.awaitTermination()
        finally:
            # After a failure of one, the other doesn't run on unwatched.
            for query in (q1, q2):
                query.stop()
    return paths


def daily_counts(current: DataFrame, tracked: DataFrame) -> DataFrame:
    """Distinct listed movies and current pages per run date and tracked country."""
    codes = (tracked.select(F.col("country_code").alias("region")))
    cur = current.join(codes, "region", "left_semi")
    pages = cur.groupBy("run_date", "region").agg(F.count(F.lit(1)).alias("pages"))
    movies = (
        cur.select("run_date", "region", F.explode("doc.results.id").alias("movie_id"))
        .filter(F.col("movie_id").isNotNull())
        .groupBy("run_date", "region")
        .agg(F.count_distinct("movie_id").alias("movies"))
    )
    return pages.join(movies, ["run_date", "region"], "left").select(
        "run_date",
        F.col("region").alias("country_code"),
        F.coalesce(F.col("movies"), F.lit(0)).alias("movies"),
        "pages",
    )


def stream_snapshot(spark: SparkSession, paths: dict[str, str], tracked: DataFrame) -> DataFrame:
    """Snapshot rows from the stream's current responses; equals the batch flattening."""
    rows, _ = flatten.flatten_now_playing(_latest_current(spark, paths["updates"]), tracked)
    return rows


def stream_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The latest emitted count of each (run date, country)."""
    counts = spark.read.parquet(paths["counts"])
    latest = counts.groupBy("run_date", "country_code").agg(F.max_by(F.struct("movies", "pages"), "epoch").alias("c"))
    return latest.select("run_date", "country_code", F.col("c.movies").alias("movies"), F.col("c.pages").alias("pages"))


# Plain-SQL statement of the final counts over a table named landed_responses.
STREAM_DAILY_COUNTS_SQL = responses.ACCEPTED_CTE + """,
cur as (
  select * from current_responses
  where endpoint = 'now_playing' and region in (select country_code from tracked_country_list)
),
ids as (
  select c.run_date, c.region, (e ->> 'id')::bigint as id
  from cur c, unnest(json_extract(c.body, '$.results[*]')) as t(e)
),
pg as (select run_date, region, count(*) as pages from cur group by all),
mv as (select run_date, region, count(distinct id) as movies from ids where id is not null group by all)
select p.run_date, p.region as country_code, coalesce(m.movies, 0) as movies, p.pages
from pg p left join mv m using (run_date, region)
"""
