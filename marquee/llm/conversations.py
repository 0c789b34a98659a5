"""The prefix trie of conversations: what many of them have in common from their first turn on.

A node is a distinct sequence of first turns. One SQL ROLLUP over columns that hold a conversation's turns
by position counts all its prefixes at once. As a row has only ``WIDTH`` such columns, longer conversations go on
in further rows, grouped with those that reached the same node before. A turn is known by a number made from its
digest, its role and its place, and a node by the sum of its turns' numbers, so no text is
moved and any row tells its node by itself.

Sums over subtrees need no walk through the trie. Every node belongs to its smallest conversation, and below a node
lies what its conversations own, but for the nodes that its own owner has above it. So a second ROLLUP adds up
what each conversation owns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import join_groups
from marquee.llm.mixing import running_sum
from marquee.session import staged

#: Turns in a row.
WIDTH = 8
#: Rows of one conversation that a running sum takes in one task, and ids that are joined to one text.
CHUNK, ID_CHUNK = 1000, 10_000
NUMBER = "decimal(38, 0)"


def turn_number(place: Column, role: Column, text: Column) -> Column:
    """96 bits of the digest of a turn and its place, as a whole number; a billion of them can be added up."""
    digest = F.sha2(F.concat_ws(":", place, F.length(role), role, text), 256)
    high, low = (F.conv(F.substring(digest, start, 12), 16, 10).cast("decimal(15, 0)") for start in (1, 13))
    return (high * F.lit(2**48).cast("decimal(15, 0)") + low).cast(NUMBER)


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per ``WIDTH`` turns of a conversation: ``conv_id``, ``block``, numbers ``t0``, ``t1``, ... and lengths ``c0``, ``c1``, ... of the turns.

    ``prior`` is the node that the conversation reached before, ``added`` the sum of the row's turns. A conversation without turns has one row.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts, F.lit(1).alias("one"))
    rows = rows.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(2**62))))
    placed = running_sum(rows, "conv_id", "chunk", ["turn", "role", "text"], "one", "place")
    numbered = placed.select("conv_id", "place", turn_number(F.col("place"), F.col("role"), F.col("text")).alias("turn"), F.length("text").alias("chars"))
    at = F.col("place") % WIDTH
    columns = [F.max(F.when(at == k, F.col(value))).alias(f"{name}{k}") for name, value in (("t", "turn"), ("c", "chars")) for k in range(WIDTH)]
    blocks = numbered.groupBy("conv_id", F.floor(F.col("place") / WIDTH).alias("block")).agg(*columns, F.sum("turn").cast(NUMBER).alias("added"))
    blocks = staged(blocks, "turn-blocks")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        silent = ids.join(blocks, "conv_id", "left_anti").withColumns({"block": F.lit(0).cast("long"), "added": F.lit(0).cast(NUMBER)})
        blocks = blocks.unionByName(silent, allowMissingColumns=True)
    prior = running_sum(blocks.withColumn("chunk", F.floor(F.col("block") / CHUNK)), "conv_id", "chunk", ["block"], "added", "prior")
    return staged(prior.withColumn("prior", F.col("prior").cast(NUMBER)).drop("chunk"), "turn-blocks-by-node")


def rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """The aggregates over the conversations of every node, with ``node``, ``last`` (its last turn), ``depth`` and ``conv_id`` (its smallest conversation)."""
    turns = ", ".join(f"t{k}" for k in range(WIDTH))
    grouped = blocks.sparkSession.sql(
        f"""SELECT block, prior, {turns}, {WIDTH} - bit_count(grouping_id()) AS used, min(conv_id) AS conv_id, {aggregates}
            FROM {{blocks}} GROUP BY block, prior, ROLLUP ({turns})""",
        blocks=blocks,
    )
    # A rollup also groups conversations that have ended by the turns they lack, and repeats the node that a block begins with.
    last = F.get(F.array(*(F.col(f"t{k}") for k in range(WIDTH))), F.col("used") - 1)
    nodes = grouped.withColumn("last", last).where("last IS NOT NULL OR (used = 0 AND block = 0)")
    node = sum((F.coalesce(f"t{k}", F.lit(0).cast(NUMBER)) for k in range(WIDTH)), F.col("prior")).cast(NUMBER)
    depth = (F.col("block") * WIDTH + F.col("used")).cast("long")
    return nodes.withColumns({"node": node, "depth": depth}).drop("block", "prior", *(f"t{k}" for k in range(WIDTH)))


def ends_digests(blocks: DataFrame) -> DataFrame:
    """Per ``node`` where conversations end, the SHA-256 of their ids, in ascending order and joined by commas.

    However many end at a node, their ids pass through as texts of at most ``ID_CHUNK`` ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if name == node:
                    digest.update(b",")
                else:
                    if digest:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = name, sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    ends = blocks.groupBy("conv_id").agg(F.sum("added").cast("string").alias("node"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = ends.groupBy("node", F.floor(F.col("conv_id") / ID_CHUNK).alias("chunk")).agg(ids.alias("ids"))
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = joined.repartition(tasks, "node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(run, "node string, ends_sha256 string")
    return found.withColumn("node", F.col("node").cast(NUMBER))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, the textless root included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ids that have no turns. Turns are
    put in order by ``turn``, null first, then by role and text. A null role or text is empty, repeated rows are turns of their own,
    and rows without ``conv_id`` belong to no conversation. Without conversations there are no rows. The columns are

    - ``conv_id``, the smallest conversation that begins with the node's turns, ``depth``, their number, ``parent_conv_id``;
    - ``n_convs``, conversations that begin so; ``n_children``; ``n_leaves``, childless nodes in the subtree, itself included;
    - ``saved_tokens``, what storing every turn of the subtree once saves: for each node the code points of its last text, once for every conversation but one;
    - ``ends_sha256``, a digest of the ids of the conversations that end here.
    """
    blocks = turn_blocks(turns, conversations)
    longest = ", ".join(f"max(c{k}) AS c{k}" for k in range(WIDTH))
    found = rolled_up(blocks, f"count(*) AS n_convs, {longest}")
    chars = F.coalesce(F.get(F.array(*(F.col(f"c{k}") for k in range(WIDTH))), F.col("used") - 1), F.lit(0))
    saved = ((F.col("n_convs") - 1) * chars).alias("saved")
    above = F.when(F.col("depth") > 0, (F.col("node") - F.col("last")).cast(NUMBER)).alias("parent")
    nodes = staged(found.select("node", above, "conv_id", "depth", "n_convs", saved), "trie-nodes")

    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"))
    counted = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    counted = staged(counted, "trie-nodes-with-children")
    parents = staged(counted.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings")), "trie-parents")
    rooted = join_groups(counted.where("parent IS NOT NULL"), parents, "parent", "siblings").drop("siblings")
    rooted = rooted.unionByName(counted.where("parent IS NULL"), allowMissingColumns=True)

    owned = counted.groupBy("conv_id").agg(F.sum(F.expr("int(n_children = 0)")).alias("leaves"), F.sum("saved").alias("owned"))
    sums = rolled_up(blocks.join(owned, "conv_id", "left"), "sum(leaves) AS n_leaves, sum(owned) AS below").select("conv_id", "depth", "n_leaves", "below")
    before = running_sum(rooted.withColumn("chunk", F.floor(F.col("depth") / CHUNK)), "conv_id", "chunk", ["depth"], "saved", "before")
    complete = before.join(sums, ["conv_id", "depth"]).join(ends_digests(blocks), "node", "left")
    return complete.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("below") - F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
