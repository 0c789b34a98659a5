"""Documents that share most of their word shingles, by a blocked sparse matrix product.

Two documents are linked when their sets of distinct shingles have a Jaccard similarity of at least
``percent`` / 100. Think of a matrix with a row per document and a column per shingle:
its product with its own transpose counts the shingles that any two documents share.

The product is made only where a link can be. Sets that similar differ in few shingles for their
size. Cut by hash into one part more than they can differ in, they agree in a whole part, so
documents that share no part are never multiplied. What shared parts join is cut into blocks,
and each block counts overlaps row by row, keeping those that reach the bound that both sizes set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS, fresh_name, join_groups, likely_partners, with_row_key
from marquee.llm.word_hashes import hash_words, mixed, sequence_hashes, text_slices
from marquee.operators.components import connected_components
from marquee.session import staged

SHINGLE_WORDS, PERCENT = 4, 85
#: Shingles of all documents in a block.
BLOCK = 1 << 19
#: Each class of set sizes ends at this many times its beginning.
CLASS_GROWTH = 1.25


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles; fewer than ``width`` words make one shingle, none make none."""
    words = hash_words(texts, BLANKS)
    hashes = sequence_hashes(words, width)
    edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
    sets = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(hashes[start : end - width + 1]))
        else:
            short = words._replace(hashes=words.hashes[start:end])
            sets.append(sequence_hashes(short, end - start) if end > start else hashes[:0])
    return sets


@lru_cache(maxsize=8)
def size_classes(largest: int) -> np.ndarray:
    """Set sizes at which a class begins, up to the first beyond ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * CLASS_GROWTH)))
    return np.array(edges)


def part_hashes(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of parts of a set; linked sets that differ have one in common.

    A set takes part in its own class of sizes, and in the next if linked sets can reach into it. A class has a quarter
    more parts than needed, and as many with the fewest shingles are left out: of the parts in which two
    sets agree, the fullest then stays in both.
    """
    size = len(shingles)
    edges = size_classes(max(size, 1) * 2)
    own = int(np.searchsorted(edges, size, side="right")) - 1
    found = []
    for k in (own, own + 1):
        if k > own and 100 * size < percent * edges[k]:
            break
        # Sets of n and m shingles differ in at most (100 - percent) / (100 + percent) * (n + m) of them.
        apart = 2 * (int(edges[k + 1]) - 1) * (100 - percent) // (100 + percent)
        if not apart:
            continue
        spare = (apart + 1) // 4
        parts = apart + 1 + spare
        bounds = np.searchsorted(shingles, (np.arange(parts + 1, dtype=np.float64) / parts * 2.0**63).astype(np.uint64) * np.uint64(2))
        bounds[0], bounds[-1] = 0, size
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)))
        number = np.arange(parts, dtype=np.uint64) + np.uint64(k << 32)
        hashes = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + mixed(number))
        found.append(hashes[np.lexsort((hashes, np.diff(bounds)))[spare:]])
    return np.concatenate(found) if found else shingles[:0]


def described(docs: DataFrame, row: str, width: int, percent: int) -> DataFrame:
    """Per document its number ``id``, ``row``, ``doc_id``, ``n_shingles``, ``digest`` of the set and ``parts``; stored once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], width)
            sums = [(len(s), int(mixed(s).sum(dtype=np.uint64)), int(mixed(s ^ np.uint64(1)).sum(dtype=np.uint64))) for s in sets]
            digests = [b"".join(n.to_bytes(8, "little") for n in numbers) for numbers in sums]
            parts = [part_hashes(s, percent).view(np.int64) for s in sets]
            columns = [batch["row"], batch["doc_id"], pa.array([n for n, *_ in sums], pa.int64()), pa.array(digests), pa.array(parts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_shingles", "digest", "parts"])

    rows = docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    made = rows.mapInArrow(run, f"row {kind}, doc_id long, n_shingles long, digest binary, parts array<long>")
    return staged(made.withColumn("id", F.monotonically_increasing_id()), "shingle-parts")


def block_links(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among the sets of one block, fewer than sets but enough to connect all that are linked; and whether each set is linked to the first.

    One row of the product at a time gives the overlaps of a set with all others. Rows may be skipped:
    distances (1 - similarity) obey the triangle inequality, so a set linked to an earlier one needs no
    row of its own, as long as all sets within twice the distance of that one get theirs. With ``queries`` only those
    sets get a row, so none is skipped because of a set that has others within twice the distance.
    """
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    _, columns = np.unique(every, return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    chosen = np.zeros(int(columns.max()) + 1, np.int32)
    skipped, needed = np.zeros(len(sets), bool), np.zeros(len(sets), bool)
    groups, found, first = np.arange(len(sets)), [], np.zeros(len(sets), bool)
    for k in range(len(sets)) if queries is None else np.flatnonzero(queries).tolist():
        if skipped[k] and not needed[k]:
            continue
        own = columns[starts[k] : starts[k] + sizes[k]]
        chosen[own] = 1
        shared = np.add.reduceat(chosen[columns], starts)
        chosen[own] = 0
        either = sizes + sizes[k] - shared
        linked = 100 * shared >= percent * either
        within = ~linked & (100 * shared >= (2 * percent - 100) * either)
        needed |= within
        if queries is None or not (within & ~queries).any():
            skipped |= linked
        if k == 0:
            first = linked
        others = np.flatnonzero(linked & (groups != groups[k]))
        joined, places = np.unique(groups[others], return_index=True)
        found += [(k, other) for other in others[places].tolist()]
        groups[np.isin(groups, joined)] = groups[k]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return a, b, first


def _units(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Per unit its key, the ids and flags of its rows and their shingle sets, from rows sorted by unit."""
    key, ids, flags, sets = None, [], [], []
    for batch in text_slices(batches):
        made = shingle_sets(batch["text"], width)
        for unit, number, flag, shingles in zip(batch["unit"].to_pylist(), batch["id"].to_pylist(), batch["flag"].to_pylist(), made, strict=True):
            if unit != key:
                if ids:
                    yield key, np.array(ids), np.array(flags), sets
                key, ids, flags, sets = unit, [], [], []
            ids.append(number)
            flags.append(flag)
            sets.append(shingles)
    if ids:
        yield key, np.array(ids), np.array(flags), sets


def compared(units: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (``a``, ``b``) within each unit; ``b`` is null for an ``a`` that isn't linked to its unit's first row.

    Rows have ``unit``, ``id``, ``flag`` and ``text``. With flag 0 a unit's only such row is its first and all rows are compared; rows of
    flag 2 are compared with all others of theirs instead.
    """
    tasks = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, flags, sets in _units(batches, width):
            queries = flags == 2 if (flags == 2).any() else None
            a, b, first = block_links(sets, percent, queries)
            apart = ids[~first] if queries is None else ids[:0]
            ends = pa.concat_arrays([pa.array(ids[b], pa.int64()), pa.nulls(len(apart), pa.int64())])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((ids[a], apart)), pa.int64()), ends], names=["a", "b"])

    return units.repartition(tasks, "unit").sortWithinPartitions("unit", "flag", "id").mapInArrow(run, "a long, b long")


def set_links(docs: DataFrame, row: str, described_docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between ids of different sets that connect all documents linked by similarity.

    ``described_docs`` has one document of each set.
    """
    sharing = described_docs.select("id", F.explode("parts").alias("part"))
    before = F.lag("id").over(Window.partitionBy("part").orderBy("id"))
    near = connected_components(sharing.select(F.col("id").alias("a"), before.alias("b")).where("b IS NOT NULL").distinct())
    near = staged(near.select(F.col("node").alias("id"), F.col("component").alias("near")), "sets-sharing-parts")
    members = staged(near.join(described_docs.select("id", "row", "n_shingles"), "id"), "sets-to-compare")
    # A group's first document goes to each of its blocks, so that blocks needn't be compared for what is linked to it.
    groups = members.groupBy("near").agg(
        F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("n_sets"), F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks")
    )
    groups = staged(groups, "groups-to-compare")
    placed = join_groups(members, groups, "near", "n_sets").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    firsts = groups.select(F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "near", "first.*")
    unit = F.struct("near", "block", F.lit(0).alias("part")).alias("unit")
    rest = placed.where("id != first.id").select("row", unit, "id", F.lit(1).alias("flag"))
    units = staged(rest.unionByName(firsts.select("row", unit, "id", F.lit(0).alias("flag"))), "places-in-blocks")
    texts = docs.select(F.col(row).alias("row"), "text")
    links = staged(compared(likely_partners(texts, units, "row").join(units, "row").drop("row"), percent, width), "similar-sets")

    # What isn't linked to the first document of a group of several blocks is compared with all blocks.
    several = placed.where("blocks > 1")
    apart = links.where("b IS NULL").select(F.col("a").alias("id")).distinct()
    apart = staged(several.join(apart, "id").select("id", "row", "near", "blocks", "n_shingles"), "sets-apart")
    if apart.isEmpty():
        return links.where("b IS NOT NULL")
    tiles = apart.groupBy("near").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("tiles"))
    asked = apart.join(tiles, "near").withColumn("part", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int") + 1)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.struct("near", "block", "part").alias("unit")
    others = several.select("id", "row", "near", "block").join(tiles, "near").withColumn("part", F.explode(F.sequence(F.lit(1), F.col("tiles"))))
    cells = staged(others.select("row", cell, "id", F.lit(1).alias("flag")).unionByName(asked.select("row", cell, "id", F.lit(2).alias("flag"))), "places-in-tiles")
    further = staged(compared(likely_partners(texts, cells, "row").join(cells, "row").drop("row"), percent, width), "further-similar-sets")
    return links.unionByName(further).where("b IS NOT NULL AND a != b")


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Words are what ASCII blanks separate, A-Z in lower case. A text with fewer than ``width`` words is one
    shingle. A null, empty or blank text has none, and is linked with nothing. Repeated rows are linked with each
    other; ``component_id`` is null only if no linked document has an id. An empty table gives no rows.
    """
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    sets = described(keyed, row, width, percent)
    filled = sets.where("n_shingles > 0")
    one = F.min_by(F.struct("id", "row", "n_shingles", "parts"), "id").alias("one")
    distinct = staged(filled.groupBy("digest").agg(one, F.count("*").alias("copies"), F.min("doc_id").alias("least")), "distinct-sets")
    links = set_links(keyed, row, distinct.select("one.*"), width, percent)
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    named = distinct.select(F.col("one.id").alias("id"), "digest", "copies", "least").join(groups, "id", "left")
    named = staged(named.withColumn("component", F.coalesce("component", "id")), "named-sets")
    least = staged(named.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("members")), "components-of-sets")
    answers = join_groups(named.select("digest", "copies", "component"), least, "component", "members").select("digest", "copies", "component_id")
    linked = join_groups(filled.select("doc_id", "n_shingles", "digest"), staged(answers, "answers-by-set"), "digest", "copies")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", "component_id").unionByName(alone)
