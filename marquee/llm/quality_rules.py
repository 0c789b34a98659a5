"""Quality rules: fixed limits first, then robust multivariate outliers per language and source.

What is normal differs by language and source, so each that is large enough has its own estimate of centre and
covariance, and others are judged by that of their language or of all documents. It is the minimum covariance determinant, the mean and covariance of that half of the
documents that lies closest together. Documents with equal statistics count once, so neither copies
of a junk page nor up to half of the distinct documents can distort it. Documents far from the
centre by Mahalanobis distance are rejected.

The estimate concentrates in steps. Each step sums the documents' statistics by group and by
distance from the last estimate, so only sums are shuffled and no group is gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import BLANKS, fresh_name, join_groups, slices, with_row_key
from marquee.session import staged

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
CAPITALS, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = punctuation.encode()
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks")

#: Least standard deviation of each entry of the statistic vector. Most clean documents have no
#: symbols or repeats at all, and this is the spread that still counts as normal.
LEAST_SPREAD = (0.04, 0.04, 0.05, 0.05, 0.12, 0.05)
#: Part of a group's distinct vectors that the estimate rests on. Up to as many others can't distort it.
CORE = 0.5
#: An estimate is done when a step lowers the logarithm of its determinant by less than this.
LEAST_FALL = 0.01
#: Squared distances beyond this quantile of their normal distribution are outliers.
TAIL = 1e-9
#: A language and source with fewer distinct vectors within the limits than this is judged by the estimate over its
#: whole language, and a language with fewer by that over all documents. However large the table, the number is the same.
LEAST_GROUP = 200
#: With fewer documents than this within the limits, all together, nothing is an outlier.
LEAST_ESTIMATE = 50
#: The group of all documents.
EVERYTHING = "{}"


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for a UTF-8 text whose words are separated by ASCII blanks."""
    words = text.split()
    solid = text.translate(None, BLANKS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(solid.decode(errors="replace")),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(solid) - len(solid.translate(None, CAPITALS)),
        len(solid) - len(solid.translate(None, DIGITS)),
        len(solid) - len(solid.translate(None, MARKS)),
    )


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``width`` words that the text holds more than once."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    seen: dict[tuple[bytes, ...], int] = {}
    covered = np.zeros(len(words), bool)
    for at in np.flatnonzero(np.isin(windows, repeated)).tolist():
        first = seen.setdefault(tuple(words[at : at + width]), at)
        if first != at:
            covered[first : first + width] = covered[at : at + width] = True
    return int(covered.sum())


def with_counts(docs: DataFrame, name: str) -> DataFrame:
    """Adds a struct of the counts of ``text``; a null text has no words."""
    kind = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    schema = T.StructType([*docs.schema.fields, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [text_counts(t.as_py() or b"") for t in batch["text"].cast(pa.binary())]
            fields = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*made, strict=True)], names=list(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns, fields], names=schema.names)

    return docs.mapInArrow(run, schema)


def base_failed(counts: str) -> Column:
    words = F.col(f"{counts}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED_PERCENT * words)


def statistic_vector(counts: str) -> list[Column]:
    """Transformed shares. Added constants draw short texts, whose shares vary by chance, towards the ordinary."""
    n = {c: F.col(f"{counts}.{c}").cast("double") for c in COUNTS}
    words, chars = n["n_words"] + 20, n["word_chars"] + 100
    return [
        F.log((n["word_chars"] + 100) / words),
        F.sqrt(n["n_symbols"] / words),
        F.sqrt(n["n_capitals"] / chars),
        F.sqrt(n["n_digits"] / chars),
        F.sqrt(n["n_repeat_words"] / words),
        F.sqrt(n["n_dup_lines"] / words),
    ]


def chi_squared_tail(x: float, df: int) -> float:
    """Probability of more than ``x``; ``df`` is even."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(df // 2))


def chi_squared_quantile(tail: float, df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared_tail(middle, df) > tail else (low, middle)
    return high


def group_names() -> Column:
    """The groups a document belongs to, smallest first: its language and source, its language, all documents."""
    nulls = {"ignoreNullFields": "false"}
    return F.array(F.to_json(F.struct("lang", "source"), nulls), F.to_json(F.struct("lang"), nulls), F.lit(EVERYTHING))


def squared_distance(entries: int) -> Column:
    """From columns x (vector), centre and whiten (lower triangle, row by row)."""
    off = [F.col("x")[k] - F.col("centre")[k] for k in range(entries)]
    total, at = F.lit(0.0), 0
    for row in range(entries):
        part = sum((F.col("whiten")[at + k] * off[k] for k in range(row + 1)), F.lit(0.0))
        total, at = total + part * part, at + row + 1
    return total


def whitened(moments: DataFrame) -> DataFrame:
    """Turns each group's ``covariance`` (lower triangle, row by row) into ``whiten``, which gives distances their scale."""
    schema = T.StructType([T.StructField("whiten", f.dataType) if f.name == "covariance" else f for f in moments.schema.fields])
    lower = np.tril_indices(len(LEAST_SPREAD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for triangle in batch["covariance"].to_pylist():
                covariance = np.diag(np.square(LEAST_SPREAD))
                covariance[lower] += triangle
                found.append(np.linalg.inv(np.linalg.cholesky(covariance))[lower].tolist())
            whiten = pa.array(found, pa.list_(pa.float64()))
            columns = [whiten if name == "covariance" else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return moments.mapInArrow(run, schema)


def log_determinant() -> Column:
    """Of the covariance, from the diagonal of ``whiten``."""
    return -2 * sum((F.log(F.col("whiten")[k * (k + 3) // 2]) for k in range(len(LEAST_SPREAD))), F.lit(0.0))


def first_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and whitening matrix per ``home`` by the median of each entry and the median distance from it."""
    entries = range(len(LEAST_SPREAD))
    medians = F.array(*(F.percentile_approx(F.col("x")[k], 0.5, 1000) for k in entries))
    groups = vectors.groupBy("home").agg(F.count("*").alias("size"), F.sum("documents").alias("documents"), medians.alias("centre"))
    enough = (F.col("size") >= LEAST_GROUP) | ((F.col("home") == EVERYTHING) & (F.col("documents") >= LEAST_ESTIMATE))
    centres = staged(groups.where(enough).drop("documents"), "medians")
    off = [F.percentile_approx(F.abs(F.col("x")[k] - F.col("centre")[k]), 0.5, 1000) for k in entries]
    spreads = join_groups(vectors, centres, "home", "size").groupBy("home").agg(F.first("size").alias("size"), F.first("centre").alias("centre"), F.array(*off).alias("off"))
    covariance = F.array(*(F.pow(1.4826 * F.col("off")[i], 2) if i == j else F.lit(0.0) for i in entries for j in range(i + 1)))
    return staged(whitened(spreads.select("home", "size", "centre", covariance.alias("covariance"))), "estimates")


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and whitening matrix per ``home``, from stored distinct vectors ``x`` and how many ``documents`` have each.

    A step takes the closest half of a group's vectors, and their mean and covariance. Vectors are ordered by
    distance to within a twelfth of it; those that tie at the border count in part. Steps go on for each group
    until its determinant stops falling. That is the least near its start, which may not be the least of all.
    """
    entries = len(LEAST_SPREAD)
    pairs = [(i, j) for i in range(entries) for j in range(i + 1)]
    sums = {f"s{i}": F.col("x")[i] for i in range(entries)} | {f"p{k}": F.col("x")[i] * F.col("x")[j] for k, (i, j) in enumerate(pairs)}
    core = chi_squared_quantile(1 - CORE, entries)
    widen = CORE / (1 - chi_squared_tail(core, entries + 2))
    inner = F.coalesce(F.sum("n").over(Window.partitionBy("home").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mean = [F.col(f"s{i}") / F.col("n") for i in range(entries)]
    covariance = [(F.col(f"p{k}") / F.col("n") - mean[i] * mean[j]) * widen for k, (i, j) in enumerate(pairs)]
    moving = first_estimates(vectors).withColumn("log_det", F.lit(math.inf))
    done = [moving.where("false")]
    while not moving.isEmpty():
        measured = join_groups(vectors, moving, "home", "size").withColumn("ring", F.floor(F.log(squared_distance(entries) + 1e-6) * 6))
        rings = measured.groupBy("home", "size", "log_det", "ring").agg(F.count("*").alias("n"), *(F.sum(x).alias(c) for c, x in sums.items()))
        parts = rings.withColumn("part", F.least(F.lit(1.0), (CORE * F.col("size") - inner) / F.col("n"))).where("part > 0")
        cores = parts.groupBy("home", "size", "log_det").agg(*(F.sum(F.col("part") * F.col(c)).alias(c) for c in ("n", *sums)))
        made = whitened(cores.select("home", "size", F.col("log_det").alias("before"), F.array(*mean).alias("centre"), F.array(*covariance).alias("covariance")))
        stepped = staged(made.withColumn("log_det", log_determinant()), "estimates")
        falls = F.col("before") - F.col("log_det") >= LEAST_FALL
        done.append(stepped.where(~falls).drop("before"))
        moving = stepped.where(falls).drop("before")
    return reduce(DataFrame.unionByName, done).select("home", "centre", "whiten")


def nearest_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """For each language and source (``own``, with its number of ``members``) the estimate of its smallest group that has one."""
    cells = rows.groupBy("groups").agg(F.count("*").alias("members"))
    named = cells.select(F.col("groups")[0].alias("own"), "members", F.posexplode("groups").alias("level", "home"))
    nearest = F.min_by(F.struct("centre", "whiten"), F.when(F.col("whiten").isNotNull(), F.col("level")))
    found = named.join(estimates, "home", "left").groupBy("own", "members").agg(nearest.alias("nearest"))
    return found.select("own", "members", "nearest.centre", "nearest.whiten")


def judged(stored: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``distance`` (squared; null if there are too few documents to tell) and ``kept``.

    ``stored`` is a stored table with ``counts``, ``lang`` and ``source``.
    """
    rows = stored.withColumn("groups", group_names()).withColumn("x", F.array(*statistic_vector("counts"))).withColumn("base_failed", base_failed("counts"))
    vectors = rows.where("not base_failed").select(F.explode("groups").alias("home"), "x").groupBy("home", "x").agg(F.count("*").alias("documents"))
    estimates = robust_estimates(staged(vectors, "statistic-vectors"))
    nearest = staged(nearest_estimates(rows, estimates), "nearest-estimates")
    limit = chi_squared_quantile(TAIL, len(LEAST_SPREAD))
    measured = join_groups(rows.withColumn("own", F.col("groups")[0]), nearest, "own", "members").withColumn("distance", squared_distance(len(LEAST_SPREAD)))
    far = F.coalesce(F.col("distance") > limit, F.lit(False))
    return measured.withColumn("kept", ~F.col("base_failed") & ~far).drop("own", "members", "groups", "x", "centre", "whiten")


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``counts`` (a struct), ``base_failed``, ``distance`` and ``kept``.

    Null texts have no words and fail; a null language or source is one of its own. Repeated rows are judged alike.
    """
    counted = with_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", "text"), "counts")
    return judged(staged(counted.drop("text"), "text-counts")).drop("lang", "source")


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass, all their columns unchanged."""
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    counted = with_counts(keyed.select(F.col(row).alias("row"), "lang", "source", "text"), "counts")
    kept = judged(staged(counted.drop("text"), "text-counts")).where("kept").select(F.col("row").alias(row))
    return keyed.join(kept, row, "left_semi").select(*docs.columns)
