"""Quality classifier without hand-made labels.

Several rough labellers vote on each document, for good, for bad, or not at all. How far each can be trusted
is estimated by expectation-maximisation from how they agree. The posterior probability of being good, given a
document's votes, then trains a linear scorer on hashed byte trigrams, which also judges texts on which few labellers vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import slices
from marquee.llm.quality_rules import with_counts
from marquee.session import staged

#: Buckets of the hashed trigrams.
BUCKETS = 1024
#: Most documents that the scorer is trained on, drawn by a hash of their ids.
TRAINING_DOCS = 4000
LIMIT = 0.5


def labellers() -> dict[str, Column]:
    """Votes by name: 1 for good, -1 for bad, 0 for none. The added constants draw short texts towards good."""
    n = {c: F.col(f"counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_capitals", "n_digits", "n_marks")}
    words, chars = n["n_words"] + 5, n["word_chars"] + 50

    def vote(share: Column, good_below: float, bad_above: float) -> Column:
        return F.when(share > bad_above, -1).when(share < good_below, 1).otherwise(0)

    return {
        "symbols": vote(n["n_symbols"] / words, 0.02, 0.2),
        "marks": vote(n["n_marks"] / chars, 0.05, 0.08),
        "capitals": vote(n["n_capitals"] / chars, 0.08, 0.3),
        "repeats": vote(n["n_repeat_words"] / words, 0.3, 0.5),
        "digits": vote(n["n_digits"] / chars, 0.02, 0.4),
        "word_length": F.when(words < 25, 0).when(n["word_chars"].between(3 * words, 12 * words), 1).otherwise(-1),
        "length": F.when(n["n_words"] > 100, 1).otherwise(0),
    }


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each pattern of votes, and each labeller's accuracy when it votes.

    ``votes`` has a row per distinct pattern, ``counts`` how many documents show it. Labellers are taken as
    independent given the truth, and one that doesn't vote says nothing. Junk often shows a single fault, so at the start one vote for bad outweighs all for good.
    """
    good = 1 / (1 + np.exp(-np.where(votes < 0, -2 * votes.shape[1], votes).sum(axis=1, dtype=float)))
    seen = np.stack([votes == -1, votes == 1], axis=2).astype(float)
    for _ in range(rounds):
        share = np.array([(counts * (1 - good)).sum(), (counts * good).sum()]) + 1
        bad_votes, good_votes = (np.einsum("p,plv->lv", counts * weight, seen) + 0.5 for weight in (1 - good, good))
        evidence = np.log(good_votes / good_votes.sum(axis=1, keepdims=True)) - np.log(bad_votes / bad_votes.sum(axis=1, keepdims=True))
        odds = np.log(share[1] / share[0]) + np.einsum("plv,lv->p", seen, evidence)
        last, good = good, 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(good - last).max(initial=0) < 1e-9:
            break
    right = np.einsum("p,pl->l", counts * good, seen[:, :, 1]) + np.einsum("p,pl->l", counts * (1 - good), seen[:, :, 0])
    return good, right / np.maximum(np.einsum("p,plv->l", counts.astype(float), seen), 1)


def trigram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each byte trigram; blanks are added at both ends."""
    codes = np.frombuffer(b" " + text + b"  ", np.uint8).astype(np.uint32)
    return ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def train_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on trigram shares with probabilities as labels, by gradient descent with momentum."""
    weights, bias = np.zeros(features.shape[1], np.float32), 0.0
    speed, bias_speed = np.zeros_like(weights), 0.0
    good = good.astype(np.float32)
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3)).astype(np.float32)
    step = 4 / max(np.square(features).sum(axis=1).mean() + 1, 1e-9)
    for _ in range(rounds):
        error = balance * (1 / (1 + np.exp(-(features @ weights + bias))) - good) / len(good)
        speed = 0.9 * speed - step * (features.T @ error.astype(np.float32) + decay * weights)
        bias_speed = 0.9 * bias_speed - step * error.sum()
        weights, bias = weights + speed.astype(np.float32), float(bias + bias_speed)
    return weights, bias


#: Trigram shares are small; this brings a document's vector to a length near one.
SCALE = 20.0


def score_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS, limit: float = LIMIT) -> DataFrame:
    """One row per document: ``doc_id``, ``label`` (posterior from its votes), ``score`` by the scorer and ``kept``.

    A document is kept when the mean of both reaches ``limit``. Null texts count as empty. Repeated rows are judged
    alike, and an empty table gives no rows. Votes of all documents are counted; only the scorer is fitted on a
    sample, of ``training_docs`` documents.
    """
    spark, names = docs.sparkSession, list(labellers())
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = with_counts(texts, "counts").select("row", F.xxhash64("doc_id", "text").alias("lot"), "doc_id", "text", F.array(*labellers().values()).alias("votes"))
    stored = staged(counted, "document-votes")
    # At most 3 to the number of labellers patterns exist.
    patterns = sorted(stored.groupBy("votes").count().collect())
    if not patterns:
        return stored.select("doc_id", F.lit(0.0).alias("label"), F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    votes = np.array([p.votes for p in patterns]).reshape(-1, len(names))
    good, _ = posteriors(votes, np.array([p["count"] for p in patterns]))
    known = spark.createDataFrame([(p.votes, float(g)) for p, g in zip(patterns, good, strict=True)], "votes array<int>, label double")
    labelled = stored.join(F.broadcast(known), "votes")

    # Drawn by id and text, and in one order, so that the scorer is the same however the rows are split into files.
    drawn = labelled.select("row", "label", "lot").orderBy("lot", "row").limit(training_docs).drop("lot")
    sample = stored.select("row", "text").join(F.broadcast(drawn), "row").select("label", "text")
    rows = sample.mapInArrow(_trigram_shares, "label double, shares binary").collect()
    rows = sorted(rows, key=lambda r: (r.label, bytes(r.shares)))
    features = np.stack([np.frombuffer(r.shares, np.float32) for r in rows]) * np.float32(SCALE)
    weights, bias = train_scorer(features, np.array([r.label for r in rows]))
    weights = (weights * SCALE).astype(np.float32)

    schema = T.StructType().add("doc_id", "long").add("label", "double").add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            linear = np.array([weights[trigram_buckets(t.as_py() or b"")].mean(dtype=float) for t in batch["text"].cast(pa.binary())]) + bias
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(1 / (1 + np.exp(-linear)))], names=schema.names)

    scored = labelled.select("doc_id", "label", "text").mapInArrow(score, schema)
    return scored.withColumn("kept", (F.col("label") + F.col("score")) / 2 >= limit)


def _trigram_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        made = []
        for text in batch["text"].cast(pa.binary()):
            buckets = trigram_buckets(text.as_py() or b"")
            made.append((np.bincount(buckets, minlength=BUCKETS) / len(buckets)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(made, pa.binary())], names=["label", "shares"])
