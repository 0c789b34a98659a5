"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly in tiles.

Two fingerprints are linked when at most ``radius`` bits differ. All links are found:
fingerprints are grouped so that linked ones share a group, and each group is compared
whole, tile against tile, by exclusive-or and bit counts. Tiles whose fingerprints can't be within
the radius, because their numbers of set bits are too far apart, are skipped.

Grouping: the 64 bits are cut into more blocks than the radius; linked fingerprints agree
in all blocks but ``radius`` of them. Every choice of the agreeing blocks gives one group
per value of their bits. A group too large for one task is split into pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import fresh_name, join_groups, slices, with_row_key
from marquee.operators.components import connected_components
from marquee.session import staged

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of a tile, and the side of the squares in which numpy compares them.
TILE, SQUARE = 2048, 256
#: Mean size of a group that is still cheap to compare whole.
GROUP = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles, as a signed number; 0 without words.

    Words are what ASCII blanks separate, with A-Z in lower case.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), "<u8", len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the fingerprint of ``text`` as a long; a null text has no words."""
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def agreeing_blocks(radius: int, count: int) -> list[int]:
    """Masks of the bits in which linked fingerprints agree, for one mask at least.

    More blocks give more masks of more bits each. Their number is the smallest that keeps groups small
    if fingerprints were random; it changes the work, never the links.
    """
    for blocks in range(radius + 1, max(2 * radius, 1) + 1):
        edges = [64 * k // blocks for k in range(blocks + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
        if count <= GROUP << min(m.bit_count() for m in masks):
            break
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def work_units(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Columns ``unit`` and ``fp``: linked fingerprints meet in one unit at least, and no unit holds more than about two tiles.

    A crowded group is cut by number of set bits into shells of ``radius`` + 1, and
    shells into tiles by hash. Tiles of one shell or of neighbouring shells are paired; others can't hold a link.
    """
    masks = agreeing_blocks(radius, prints.count())
    chosen = F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks))))
    grouped = staged(prints.select("fp", chosen.alias("group")).select("fp", F.xxhash64("group").alias("group")), "fingerprint-groups")
    crowded = staged(grouped.groupBy("group").count().where(F.col("count") > tile).select("group"), "crowded-groups")
    whole = grouped.join(crowded, "group", "left_anti").select(F.col("group").alias("unit"), "fp")

    shells = grouped.join(crowded, "group").withColumn("shell", F.floor(F.bit_count("fp") / (radius + 1)).cast("int"))
    parts = shells.groupBy("group", "shell").agg(F.ceil(F.count("*") / tile).alias("parts"))
    near = parts.select("group", F.explode(F.array(*(F.col("shell") + k for k in (-1, 0, 1)))).alias("shell"), F.col("shell").alias("other"), "parts")
    others = near.groupBy("group", "shell").agg(F.collect_list(F.struct("other", "parts")).alias("others"))
    tiles = shells.join(others, ["group", "shell"])
    own = F.expr("filter(others, o -> o.other = shell)[0].parts")
    tiles = tiles.withColumn("part", F.pmod(F.xxhash64("fp"), own))
    partner = tiles.select("group", "fp", "shell", "part", F.explode("others").alias("o")).select(
        "group", "fp", F.struct("shell", "part").alias("one"), F.col("o.other").alias("shell"), F.explode(F.expr("sequence(0L, o.parts - 1)")).alias("part")
    )
    two = F.struct("shell", "part")
    paired = partner.select(F.xxhash64("group", F.least("one", two), F.greatest("one", two)).alias("unit"), "fp")
    return whole.unionByName(paired)


def links_within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked among the fingerprints: each to the first of its component."""
    prints = np.unique(prints)
    weights = np.bitwise_count(prints)
    order = np.argsort(weights, kind="stable")
    prints, weights = prints[order], weights[order].astype(np.int64)
    found = []
    for i in range(0, len(prints), SQUARE):
        for j in range(i, len(prints), SQUARE):
            if weights[j] - weights[min(i + SQUARE, len(prints)) - 1] > radius:
                break
            x, y = np.nonzero(np.bitwise_count(prints[i : i + SQUARE, None] ^ prints[None, j : j + SQUARE]) <= radius)
            apart = x + i < y + j
            found.append((x[apart] + i, y[apart] + j))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    roots = np.arange(len(prints))
    while len(a):
        low = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        roots = roots[roots]
        if (roots == before).all():
            break
    joined = np.flatnonzero(roots != np.arange(len(prints)))
    return prints[joined], prints[roots[joined]]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints exactly as all pairs within the radius do."""
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _units(batches):
            if len(group) > 1:
                a, b = links_within(group, radius)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    units = work_units(prints, radius, tile).repartition(tasks, "unit").sortWithinPartitions("unit")
    return units.mapInArrow(run, "a long, b long").distinct()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each unit, from rows sorted by unit."""
    last, rest = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        units, prints = batch["unit"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
        edges = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
        for start, end in zip(edges, edges[1:], strict=False):
            if units[start] != last and rest:
                yield np.concatenate(rest)
                rest = []
            last = units[start]
            rest.append(prints[start:end])
    if rest:
        yield np.concatenate(rest)


def near_copy_groups(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Adds ``component_id`` and ``keep_row`` to stored rows of ``row`` (unique), ``doc_id`` and ``fp``.

    Documents are in one component if a chain of links joins them. ``component_id`` is its smallest ``doc_id``
    (null only if all are), ``keep_row`` the row that has it, the smallest such row of several.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    prints = staged(rows.groupBy("fp").agg(first, F.count("*").alias("copies")), "fingerprints")
    components = staged(connected_components(fingerprint_links(prints.select("fp"), radius)), "fingerprint-components")
    named = prints.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = staged(named, "named-fingerprints")
    firsts = staged(named.groupBy("component").agg(F.min("first").alias("first"), F.count("*").alias("members")), "component-firsts")
    answers = join_groups(named.select("fp", "copies", "component"), firsts, "component", "members")
    answers = answers.select("fp", "copies", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("keep_row"))
    return join_groups(rows, staged(answers, "fingerprint-answers"), "fp", "copies").drop("copies")


def fingerprint_rows(docs: DataFrame, row: Column, shingle_words: int) -> DataFrame:
    """``row``, ``doc_id`` and ``fp`` of each document, stored once."""
    rows = docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return staged(with_fingerprint(rows, "fp", shingle_words).drop("text"), "document-fingerprints")


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document with its fingerprint and component.

    Empty, blank and null texts share fingerprint zero and are linked like any others.
    An empty table gives no rows; repeated rows are near copies of each other.
    """
    return near_copy_groups(fingerprint_rows(docs, F.monotonically_increasing_id(), shingle_words), radius)


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with one of each component left, that of the smallest ``doc_id``, all columns unchanged."""
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    kept = near_copy_groups(fingerprint_rows(keyed, F.col(row), shingle_words), radius).where("row = keep_row")
    return keyed.join(kept.select(F.col("row").alias(row)), row, "left_semi").select(*docs.columns)
