"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled into a stream that may repeat, and the stream
is cut into blocks of equally many words. The schedule has one slot per block.
Van der Corput points are mapped through the sources' cumulative numbers of
slots, so any stretch of the schedule holds the sources nearly in proportion to their
targets, and the n-th slot of a source takes the n-th block of its stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import fresh_name, join_groups, with_row_key
from marquee.session import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
#: Rows that a running sum takes in one task, and slots made from one row.
CHUNK_ROWS = 5_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """One row per source with its size, number of documents and target in words.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times the source's size, and what that
    leaves is shared again by weight. Sorted by how soon a source reaches its
    limit, the sources at their limit come first, so running sums tell where they end.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, weights))
    sources = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weighted = sources.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1)).withColumn(
        "limit", F.col("source_size") * float(most)
    )
    order = (F.col("limit") / F.col("weight"), F.col("source_key"))
    sooner, every = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(sooner), F.lit(0.0))
    sharing = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(sooner), F.lit(0))
    levels = weighted.withColumn("level", left / sharing).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return levels.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))).select(
        "source_key", "source_size", "n_docs", "target"
    )


def running_sum(rows: DataFrame, key: str, chunk: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of the same key.

    A key's rows may be most of the table. They are summed in chunks, whose order is part of the
    rows' order, and the sums of whole chunks are added up apart.
    """
    earlier = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks_before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, chunk).agg(F.sum(value).alias("chunk_sum"))
    bases = sums.select(key, chunk, F.coalesce(F.sum("chunk_sum").over(chunks_before), F.lit(0)).alias("base"))
    within = rows.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    return within.join(bases, [key, chunk]).withColumn(name, F.col(name) + F.col("base")).drop("base")


def source_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: ``slot`` (its time in the schedule), ``source_key`` and ``block``.

    Slot t has the van der Corput point of t, its bits reversed. Each source owns as many of
    the points as it has blocks; points beyond all sources leave their slot out.
    """
    before = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sources.select("source_key", F.ceil(F.round("target") / block_words).alias("blocks"))
    owned = blocks.withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0))).where("blocks > 0")
    total = owned.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    chunks = owned.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(CHUNK_ROWS))).alias("start"))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.least(F.col("blocks"), F.col("start") + CHUNK_ROWS) - 1
    points = chunks.repartition(tasks).select(
        "source_key", F.explode(F.sequence(F.col("first") + F.col("start"), F.col("first") + last)).alias("point")
    )
    reversed_bits = F.reverse(F.lpad(F.bin("point"), bits, "0"))
    slots = points.select("source_key", F.conv(reversed_bits, 2, 10).cast("long").alias("slot"), F.lit(1).alias("one"))
    width = max(1, 2**bits * CHUNK_ROWS // max(total, 1))
    ranked = running_sum(slots.withColumn("chunk", F.expr(f"slot div {width}")), "source_key", "chunk", ["slot"], "one", "block")
    return ranked.select("slot", "source_key", "block")


def mix(rows: DataFrame, sources: DataFrame, seed: int, most: int, block_words: int) -> DataFrame:
    """The mix as parts of documents: ``slot``, ``row``, ``first_word`` and ``n_words`` within the document.

    ``whole`` marks the first part of each copy of a document of which the mix takes at least half.
    """
    chunks = max(1, rows.count() // CHUNK_ROWS)
    shuffled = rows.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn("chunk", F.expr(f"pmod(place, {chunks})"))
    placed = running_sum(shuffled, "source_key", "chunk", ["place", "doc_id", "size", "row"], "size", "start")
    streams = join_groups(staged(placed.where("size > 0"), "source-streams"), sources, "source_key", "n_docs")
    passes = streams.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    begins = passes.withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size"))
    ends = begins.withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))).where("begin < end")
    blocks = F.sequence(F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}"))
    parts = ends.withColumn("block", F.explode(blocks))
    first = F.greatest(F.col("begin"), F.col("block") * block_words)
    last = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    return parts.join(source_schedule(sources, block_words), ["source_key", "block"]).select(
        "slot",
        "row",
        (first - F.col("begin")).alias("first_word"),
        (last - first).alias("n_words"),
        ((first == F.col("begin")) & ((F.col("end") - F.col("begin")) * 2 >= F.col("size"))).alias("whole"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    row: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes of every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. The first result has the parts of documents in the
    order of ``slot`` (see ``mix``). The second has one row per input row: ``row``, ``doc_id``,
    ``size`` in words, ``source_size``, ``target``, ``taken``, the words that the mix takes with
    repeats counted, and ``first_slot``, where the schedule first takes it (null if never). A null source is a source of its own; a null or blank text has no words and is never
    taken. ``row`` names a column that tells rows apart; by default they are numbered. The order of documents depends only on ``seed``, ids and sizes, so reruns agree.
    """
    rows = staged(
        docs.select(
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            F.concat(F.lit("="), F.coalesce("source", F.lit(""))).alias("named"),
            word_count(F.col("text")).alias("size"),
        ).select("row", "doc_id", "source", F.when(F.col("source").isNull(), "null").otherwise(F.col("named")).alias("source_key"), "size"),
        "document-sizes",
    )
    sources = staged(source_targets(rows, weights, share, most), "source-targets")
    parts = staged(mix(rows, sources, seed, most, block_words), "mix-parts")
    taken = parts.groupBy("row").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    sizes = join_groups(rows.drop("source"), sources, "source_key", "n_docs")
    return parts, sizes.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, whole and as often as it takes them, with their columns unchanged, in the schedule's order.

    Each copy stands at the slot that takes its first word, so written to files, every stretch of a file holds the sources
    nearly in proportion to their targets. A document that the end of a source's target cuts is kept if at least half of it is taken.
    """
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    parts, _ = mix_sources(keyed, row=row, **settings)
    slot, tie = fresh_name(keyed, "slot"), fresh_name(keyed, "tie")
    copies = parts.where("whole").select(F.col("row").alias(row), F.col("slot").alias(slot), F.xxhash64("row").alias(tie))
    return keyed.join(copies, row).repartitionByRange(slot, tie).sortWithinPartitions(slot, tie).select(*docs.columns)
