"""Helpers shared by the training-data operators: joins with hot keys, files in shared storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import staged

#: A key is hot when it holds more than one in this many rows, so fewer keys than this can be hot.
HOT_KEYS = 1000
#: ASCII blanks (space, tab to carriage return) as a regular expression class, and as bytes.
BLANK_CLASS = r"[\x20\x09-\x0D]"
BLANKS = b" \t\n\x0b\x0c\r"
#: Bits that a filter of keys has for each key, and the most it has in all.
KEY_BITS, MOST_BITS = 16, 1 << 28


def fresh_name(df: DataFrame, wanted: str) -> str:
    """A column name that no column of ``df`` has, ignoring case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """Adds a key that each row has to itself and keeps however often the rows are read.

    Rows read from files are known by file and place. Others are stored once, with a number.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("number")))
    except AnalysisException:
        number = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("number"))
        return staged(docs.withColumn(name, number), "numbered-rows")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of rows with one row per key, where a few keys may hold most rows.

    ``groups`` has each key once, and in ``size`` how many rows share it. Keys
    holding over a thousandth of all rows, of which fewer than a thousand can exist, are
    broadcast, so their rows stay where they are; the others are joined by shuffling.
    Both inputs are read more than once and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.where(F.col(size) * HOT_KEYS > total)
    spread = rows.join(F.broadcast(hot), key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups, key)
    return spread.unionByName(rest)


def likely_partners(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """All rows whose key is in the stored table ``few``, and a small share of the others, chosen where they are read.

    Wide rows are filtered so before a join with few of them, which then shuffles only these. Each key in ``few``
    sets one bit, chosen by its hash; rows whose bit isn't set are left out.
    """
    bits = min(KEY_BITS * few.count() + 1, MOST_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    bucket, position = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place)
    filled = few.groupBy(bucket).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.substring("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), position.bitwiseAND(7).cast("int")) == 1
    likely = rows.withColumn("_bucket", bucket).join(F.broadcast(filled), "_bucket").where(is_set)
    return likely.drop("_bucket", "_bits")


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what Python makes of a batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder in shared storage and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)
