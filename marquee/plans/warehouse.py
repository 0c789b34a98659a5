"""A warehouse folder of Parquet tables, and the safe ways to change it.

Layout under ``root``: one ``<name>.parquet`` table per warehouse table (the
listing history partitioned by date, the monthly rollup by month, genres and reviews
in buckets of movies),
``_staging/`` for new versions of tables or of buckets, ``_work/`` for
per-run intermediate results, and ``_run_log.parquet`` recording each finished
step (one folder per run date and step, so steps running at the same time
never write to one path) so a stopped run resumes where it left off.

Spark cannot overwrite a path the same plan reads from, so a whole-table
replacement first writes the new table to staging, logs that, and then copies
it over the table. A run that dies between the two steps finds the staged copy
logged and finishes the copy; it never recomputes from a half-written table.
In a table with buckets, only those that hold a changed movie are read, staged and copied.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.schemas import TABLES, WAREHOUSE_TABLES
from marquee.session import list_in_few_tasks
from marquee.sources.tables import read_table, table_path

RUN_LOG_SCHEMA = "finished_at timestamp_ntz, arrived string, run_date date, step string"
#: Log entries after which earlier ones no longer count: of the whole warehouse, and of one run date.
SET_UP, BEGIN = "set_up", "begin"
#: Tables that a daily load fills with movie data, whose changes it reports.
LOADED_TABLES = ("now_playing", "genre", "movie", "production_company", "movie_cast", "crew", "reviews")


class Warehouse:
    """``buckets`` is the number of buckets of bucketed tables. It belongs to the stored data and never changes for a
    folder; choose it so that one bucket of reviews fits a task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        list_in_few_tasks(spark)

    # ---------------------------------------------------------------- paths

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}.parquet"

    def work_path(self, run_date: dt.date | str, name: str) -> str:
        return f"{self.root}/_work/run_date={run_date}/{name}.parquet"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_run_log.parquet"

    # ---------------------------------------------------------------- reads

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def read_partition(self, name: str, value) -> DataFrame:
        """One partition of a table, without listing the others; no rows if it was never written."""
        spec = TABLES[name]
        own = [c for c in spec.column_names if c != spec.partition_by]
        schema = StructType([f for f in spec.schema if f.name != spec.partition_by])
        try:
            rows = self.spark.read.schema(schema).parquet(f"{self.path(name)}/{spec.partition_by}={value}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], schema)
        kept = F.lit(str(value)).cast(spec.schema[spec.partition_by].dataType).alias(spec.partition_by)
        return rows.select(*own, kept).select(*spec.column_names)

    def tables(self, names=None) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in (names or WAREHOUSE_TABLES)}

    def has_data(self) -> bool:
        """Whether any warehouse table or the run log holds a row."""
        for p in [self.log_path] + [self.path(n) for n in WAREHOUSE_TABLES]:
            try:
                if not self.spark.read.parquet(p).isEmpty():
                    return True
            except AnalysisException:
                continue
        return False

    def keep_for_load(self, load: dt.date | str, name: str, rows: DataFrame) -> DataFrame:
        """Intermediate rows of one load, written and read back; loading it again replaces them."""
        path = self.work_path(load, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    # ---------------------------------------------------------------- writes

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write a whole table (or append to it), partitioned as its spec says."""
        spec = TABLES[name]
        df = df.select(*spec.column_names)
        if spec.bucketed:
            self._in_buckets(df).repartitionByRange("bucket", *spec.key).write.mode(mode).partitionBy("bucket").parquet(self.path(name))
        elif spec.partition_by:
            # Range-partitioning on (partition column, key) puts each task on a
            # few adjacent partitions and splits a large one over several
            # tasks, so files stay few and no task holds a whole hot day.
            df = df.repartitionByRange(spec.partition_by, *[k for k in spec.key if k != spec.partition_by])
            df.write.mode(mode).partitionBy(spec.partition_by).parquet(self.path(name))
        else:
            df.write.mode(mode).parquet(self.path(name))

    def create_empty(self, name: str) -> None:
        spec = TABLES[name]
        self.write(name, self.spark.createDataFrame([], spec.schema))

    def append(self, name: str, rows: DataFrame) -> None:
        self.write(name, rows, mode="append")

    def overwrite_partition(self, name: str, value, rows: DataFrame) -> None:
        """Replace one partition of a partitioned table; an empty batch clears it.

        A static overwrite of that partition's folder only: other partitions are
        not listed, read or touched.
        """
        spec = TABLES[name]
        part = spec.partition_by
        cols = [c for c in spec.column_names if c != part]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.path(name)}/{part}={value}")

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the partitions present in ``rows``; all others stay untouched."""
        spec = TABLES[name]
        (
            rows.select(*spec.column_names)
            .repartition(spec.partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(spec.partition_by)
            .parquet(self.path(name))
        )

    def quarantine(self, name: str, rejected: DataFrame, load: dt.date | str) -> None:
        """Keep the rows of one load that were rejected; loading it again replaces them."""
        rejected.write.mode("overwrite").parquet(f"{self.root}/_quarantine/{name}.parquet/load={load}")

    def report_broken_rules(self, report: DataFrame, load: dt.date) -> None:
        """Keep which rules the rows landed for a run date break; loading it again replaces the report."""
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_broken_rules.parquet/run_date={load}")

    def broken_rules(self) -> DataFrame:
        """The reports of all loads."""
        schema = "table_name string, rule string, column_name string, failed_rows long, run_date date"
        return self.spark.read.schema(schema).parquet(f"{self.root}/_broken_rules.parquet")

    def stage(self, name: str, df: DataFrame) -> None:
        """Write a complete new version of a table to staging."""
        spec = TABLES[name]
        df.select(*spec.column_names).write.mode("overwrite").parquet(self.staging_path(name))

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("movie_id"), F.lit(self.buckets)).cast("int"))

    def _bucket_rows(self, name: str, path: str, *also: str) -> DataFrame:
        """Rows of a bucketed table or its staged version, with their ``bucket`` and the boolean columns ``also``."""
        schema = TABLES[name].schema
        for column in also:
            schema = schema.add(column, "boolean")
        return self.spark.read.schema(schema.add("bucket", "integer")).parquet(path)

    def stage_movies(self, name: str, rows: DataFrame, movies: DataFrame) -> None:
        """Stage ``rows`` in place of all stored rows of ``movies`` (a ``movie_id`` column), which must cover them.

        Only buckets that hold one of these movies are read and staged.
        """
        scope_path = self.staging_path(f"{name}_movies")
        self._in_buckets(movies.distinct()).write.mode("overwrite").parquet(scope_path)
        scope = self.spark.read.schema("movie_id long, bucket int").parquet(scope_path)
        touched = [r.bucket for r in scope.select("bucket").distinct().collect()]
        stored = self._bucket_rows(name, self.path(name)).filter(F.col("bucket").isin(touched))
        kept = stored.join(scope.select("movie_id"), "movie_id", "left_anti").withColumn("added", F.lit(False))
        added = self._in_buckets(rows.select(*TABLES[name].column_names)).withColumn("added", F.lit(True))
        kept.unionByName(added).write.mode("overwrite").parquet(self.staging_path(name))

    def staged_rows(self, name: str) -> DataFrame:
        """What the last staging of a bucketed table added to it."""
        return self._bucket_rows(name, self.staging_path(name), "added").filter("added")

    def _swap_buckets(self, name: str) -> None:
        staged = self._bucket_rows(name, self.staging_path(name), "added").drop("added")
        touched = self.spark.read.schema("movie_id long, bucket int").parquet(self.staging_path(f"{name}_movies")).select("bucket")
        stored = self._bucket_rows(name, self.path(name)).select("bucket").distinct()
        emptied = stored.join(touched, "bucket", "left_semi").join(staged.select("bucket"), "bucket", "left_anti").collect()
        by_bucket = staged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_bucket.partitionBy("bucket").parquet(self.path(name))
        # An overwrite by partition leaves those without new rows as they were.
        for r in emptied:
            self.spark.createDataFrame([], TABLES[name].schema).write.mode("overwrite").parquet(f"{self.path(name)}/bucket={r.bucket}")

    def swap_in(self, name: str) -> None:
        """Copy the staged version over the table, or its staged buckets over those stored."""
        if TABLES[name].bucketed:
            self._swap_buckets(name)
            return
        staged = self.spark.read.schema(TABLES[name].schema).parquet(self.staging_path(name))
        self.write(name, staged)

    # ---------------------------------------------------------------- what loads changed

    def report_changes(self, changes: DataFrame, load: dt.date) -> None:
        """Keep how many rows a load added, replaced and kept; loading it again replaces the report."""
        changes.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_changes.parquet/run_date={load}")

    def changes(self) -> DataFrame:
        """Per run date and table the rows that its last load added, replaced and kept."""
        schema = "table_name string, rows_added long, rows_replaced long, rows_kept long, run_date date"
        kept = self.spark.read.schema(schema).parquet(f"{self.root}/_changes.parquet")
        return kept.select("run_date", "table_name", "rows_added", "rows_replaced", "rows_kept")

    # ---------------------------------------------------------------- run log

    def log(self, run_date: dt.date | str, step: str, arrived: str | None = None) -> None:
        """Record a finished step; writing it again for the same day and step is harmless.

        ``arrived`` tells which responses the day had when its load began.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = [F.lit(now).cast("timestamp_ntz").alias("finished_at"), F.lit(arrived).cast("string").alias("arrived")]
        self.spark.range(1, numPartitions=1).select(*entry).write.mode("overwrite").parquet(f"{self.log_path}/run_date={run_date}/step={step}")

    def _valid_log(self) -> list[Row]:
        """Log entries since the last set-up (a handful of rows per loaded day)."""
        try:
            rows = self.run_log().collect()
        except AnalysisException:
            return []
        since = max((r.finished_at for r in rows if r.step == SET_UP), default=dt.datetime.min)
        return [r for r in rows if r.finished_at > since]

    def done_steps(self, run_date: dt.date | str) -> set[str]:
        """Steps finished for one run date since its load last began."""
        rows = [r for r in self._valid_log() if str(r.run_date) == str(run_date)]
        since = max((r.finished_at for r in rows if r.step == BEGIN), default=dt.datetime.min)
        return {r.step for r in rows if r.finished_at > since}

    def arrived(self, run_date: dt.date | str) -> str | None:
        """What the last load of a run date noted about its responses; None if none began."""
        return next((r.arrived for r in self._valid_log() if r.step == BEGIN and str(r.run_date) == str(run_date)), None)

    def dates_of(self, step: str) -> list[dt.date]:
        """Run dates that ever finished a step since the last set-up, in order."""
        return sorted({r.run_date for r in self._valid_log() if r.step == step})

    def loaded_in_order(self, arrived: dict[dt.date, str], step: str, dates: list[dt.date]) -> bool:
        """Whether the run dates in ``arrived`` were last loaded one after the other, each from the responses it names, and
        ``dates`` of them finished ``step``. Then no later load needs to look at them again."""
        log = self._valid_log()
        begun = {d: max((r for r in log if r.step == BEGIN and r.run_date == d), key=lambda r: r.finished_at, default=None) for d in sorted(arrived)}
        if any(r is None or r.arrived != arrived[d] for d, r in begun.items()):
            return False
        times = [r.finished_at for r in begun.values()]
        finished = {r.run_date for r in log if r.step == step and r.run_date in begun and r.finished_at > begun[r.run_date].finished_at}
        return times == sorted(times) and finished.issuperset(dates)

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path)


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, as the files' footers tell."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def copy_warehouse(spark: SparkSession, source: str, root: str, names=None) -> Warehouse:
    """A new warehouse at ``root`` holding the tables found in ``source``, in the warehouse layout."""
    wh = Warehouse(spark, root)

    def copy(n: str) -> None:
        try:
            df = read_table(spark, source, n)
        except AnalysisException:
            wh.create_empty(n)
            return
        wh.write(n, df)

    # Tables are copied as concurrent Spark jobs, each to its own folder.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(copy, n) for n in names or WAREHOUSE_TABLES]:
            f.result()
    return wh
