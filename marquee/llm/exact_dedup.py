"""Exact deduplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest. New
documents are matched by a sort-merge anti-join that moves only their digests,
never the index, and digests not seen before are appended.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import fresh_name, join_groups, with_row_key
from marquee.session import new_run_dir, staged

#: ASCII blanks; texts that differ in nothing else are equal.
BLANK_CHARS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII blanks; null counts as empty."""
    solid = F.coalesce(text, F.lit(""))
    for blank in BLANK_CHARS:
        solid = F.replace(solid, F.lit(blank), F.lit(""))
    return F.unhex(F.sha2(solid, 256))


class DigestIndex:
    """Digests of all texts kept so far, stored under ``path``.

    Opening an existing path continues its index. ``buckets`` is set when the index is
    made, by default to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.table = f"digest_index_{sha1(path.encode()).hexdigest()[:16]}"
        buckets = self._stored_buckets(path) or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'"
        )
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("ignore").parquet(f"{path}/layout")

    def _stored_buckets(self, path: str) -> int | None:
        try:
            return self.spark.read.parquet(f"{path}/layout").first()[0]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def add(self, rows: DataFrame, batch: str) -> DataFrame:
        """Judge a batch of documents and remember the texts that are new.

        ``rows`` is a stored table with ``row`` (unique), ``doc_id``, ``digest`` and
        ``n_chars``. Of equal texts, the one with most characters stays, then the
        smallest ``doc_id`` (null last), then the smallest ``row``; if an earlier batch holds the
        text, none of this batch does. Returns one row per document: its ``row``,
        ``doc_id`` and ``digest``, ``keep_id`` of the document that stays, ``group_size`` (equal
        texts in this batch) and ``kept``. Adding a batch again under its name, as after
        a failure, gives the same answer and appends nothing twice.
        """
        rank = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
        groups = staged(rows.groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("group_size")), "text-groups")
        known = self.spark.table(self.table)
        new = groups.join(known, "digest", "left_anti")
        new.select("digest", F.col("best.doc_id").alias("keep_id"), F.lit(batch).alias("batch")).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        kept_row = F.when(F.col("batch") == batch, F.col("best.row"))
        answers = self.spark.table(self.table).join(groups, "digest").select("digest", "keep_id", "group_size", kept_row.alias("keep_row"))
        judged = join_groups(rows.select("row", "doc_id", "digest"), staged(answers, "text-keepers"), "digest", "group_size")
        return judged.select("row", "doc_id", "digest", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"))


def digest_rows(docs: DataFrame, row: Column) -> DataFrame:
    """What ``DigestIndex.add`` needs of each document, stored once so that texts are read once."""
    n_chars = F.length(F.coalesce("text", F.lit(""))).cast("long")
    doc_id = F.col("doc_id").cast("long")
    return staged(docs.select(row.alias("row"), doc_id.alias("doc_id"), text_digest(F.col("text")).alias("digest"), n_chars.alias("n_chars")), "text-digests")


def judge_copies(docs: DataFrame, index_path: str | None = None, batch: str = "first") -> DataFrame:
    """One row per document with the document kept of its equal texts, as ``DigestIndex.add`` returns it.

    Without ``index_path`` a new index is made in the shared folder.
    """
    index = DigestIndex(docs.sparkSession, index_path or new_run_dir(docs.sparkSession, "digest-index"))
    return index.add(digest_rows(docs, F.monotonically_increasing_id()), batch)


def drop_copies(docs: DataFrame, index_path: str | None = None, batch: str = "first") -> DataFrame:
    """The documents without further copies of a text, all their columns unchanged.

    An empty table stays empty; null and blank texts are all equal, so one of them stays.
    """
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    index = DigestIndex(docs.sparkSession, index_path or new_run_dir(docs.sparkSession, "digest-index"))
    kept = index.add(digest_rows(keyed, F.col(row)), batch).where("kept").select(F.col("row").alias(row))
    return keyed.join(kept, row, "left_semi").select(*docs.columns)
