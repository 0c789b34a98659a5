"""From raw documents to training tokens: rules, deduplication, mixing and encoding.

Every stage takes the documents that the stage before it kept. All but the last return them with
their columns unchanged; a stage's result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.byte_pairs import encode_documents
from marquee.llm.exact_dedup import drop_copies
from marquee.llm.mixing import mixed_documents
from marquee.llm.near_copies import drop_near_copies
from marquee.llm.quality_rules import drop_rejected
from marquee.llm.queries import tokenizer_file
from marquee.session import staged


def pass_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the limits and not outliers of their language and source."""
    return drop_rejected(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact dedup", keep_distinct_texts),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
