"""Runnable jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each applies one operator of this package to its whole table. Tokenizer files are read from the
folder named by the environment variable TOKENIZER_DIR, on the machine that plans the job.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_pairs,
    exact_dedup,
    mixing,
    near_copies,
    phrases,
    quality_model,
    quality_rules,
    secret_scan,
    shingle_join,
    token_records,
    url_filter,
    warc,
)
from marquee.session import new_run_dir

END_ID = 2
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as binary records and read back: where each document starts, its length and checksum."""
    out = new_run_dir(spark, "token-records")
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    token_records.write_token_records(_table(spark, folder, "documents"), out, tokenizer, END_ID)
    records = token_records.read_token_records(spark, out).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    index = spark.read.schema(token_records.INDEX).parquet(f"{out}/index")
    return token_records.token_positions(records, index).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.token_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned from rough labellers."""
    return quality_model.score_quality(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its equal texts stays."""
    judged = exact_dedup.judge_copies(_table(spark, folder, "documents"))
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    _, taken = mixing.mix_sources(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document by limits and outlier detection."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"))
    counts = [f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    grouped = near_copies.group_near_copies(_table(spark, folder, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    scanned = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return scanned.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back through the capture index."""
    pages, out = _table(spark, folder, "pages"), new_run_dir(spark, "warc")
    warc.write_archive(pages, out, date="2020-01-01T00:00:00Z")
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return warc.read_captures(spark, out, keys).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
