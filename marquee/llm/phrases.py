"""Collocations: phrases whose words occur together far more often than apart, per language.

Every run of words is known by a fingerprint made with prefix polynomials (see ``word_hashes``), so
counting moves numbers, not text. A phrase can only be frequent if its shorter parts are. So words are
counted first, then pairs of frequent words, then longer runs of frequent pairs, and only frequent phrases
are read back as text, from an occurrence of each. There all other occurrences are compared with the
text, so phrases that happen to share a fingerprint are counted apart.

What was frequent so far is handed to the tasks as a bitmap of fixed size. Phrases that share a bit
by chance cost work, never correctness. A corpus with more than some ten million frequent
phrases deserves a larger ``bits``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.word_hashes import Words, hash_words, mixed, sequence_hashes, text_slices
from marquee.session import staged

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST, LEAST, TOP = 5, 100, 2000
#: The bitmap of frequent fingerprints has two to this power bits, 8 MB.
BITS = 26
#: Leading bits by which fingerprints are counted; shorter numbers make for a smaller shuffle. Phrases that agree in them only
#: pass for frequent too soon.
COUNTED_BITS = 40
#: Bytes of text in which phrases are read back at once.
READ_BYTES = 1 << 18
#: Spark's bitmap functions work on this many bits at a time.
BITMAP_BITS = 32768


def _within(bitmap: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    place = prints >> np.uint64(64 - bits)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_prints(words: Words, seeds: np.ndarray, bitmap: np.ndarray, bits: int, known: int, longest: int) -> list[np.ndarray | None]:
    """For each size from 1 to ``longest`` the fingerprints of the runs of words beginning at each word; 0 where none can be frequent.

    ``seeds`` tells languages apart, one number per text. Sizes up to ``known`` are looked up in the bitmap, longer
    runs count if both runs of one word less do.
    """
    found, kept = [], None
    for size in range(1, longest + 1):
        prints = mixed(sequence_hashes(words, size) ^ seeds[words.text[: max(len(words.text) - size + 1, 0)]])
        keep = words.piece[: len(prints)] == words.piece[size - 1 :][: len(prints)]
        if kept is not None:
            keep &= kept[: len(prints)] & kept[1 : len(prints) + 1]
        if size <= known:
            keep &= _within(bitmap, prints, bits)
        kept = keep
        found.append(np.where(keep, prints, np.uint64(0)))
    return found


def count_prints(rows: DataFrame, sizes: Sequence[int], bitmap: np.ndarray, bits: int) -> DataFrame:
    """Columns ``print`` and ``n``: how often the phrases of each fingerprint, cut to ``COUNTED_BITS``, occur, of the given sizes and possibly frequent."""
    known = rows.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = hash_words(batch["text"], BLANKS, BREAKS)
            seeds = batch["seed"].to_numpy().view(np.uint64)
            found = phrase_prints(words, seeds, known.value, bits, min(sizes) - 1, max(sizes))
            prints, counts = np.unique(np.concatenate([found[size - 1] for size in sizes]) >> np.uint64(64 - COUNTED_BITS), return_counts=True)
            real = prints != 0
            yield pa.RecordBatch.from_arrays([pa.array(prints[real].view(np.int64)), pa.array(counts[real])], names=["print", "n"])

    return rows.select("text", "seed").mapInArrow(run, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))


def add_frequent(bitmap: np.ndarray, counted: DataFrame, least: int, bits: int) -> np.ndarray:
    """The bitmap with the bits of all fingerprints that occur at least ``least`` times. Spark sets the bits; at most the whole bitmap is fetched."""
    place = F.shiftrightunsigned("print", COUNTED_BITS - bits)
    parts = counted.where(F.col("n") >= least).select(F.floor(place / BITMAP_BITS).alias("part"), (place % BITMAP_BITS).alias("bit"))
    parts = parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("set"))
    bitmap = bitmap.copy()
    for part in parts.toLocalIterator():
        start = part["part"] * BITMAP_BITS // 8
        bitmap[start : start + BITMAP_BITS // 8] |= np.frombuffer(part["set"], np.uint8)[: len(bitmap) - start]
    return bitmap


def word_numbers(words: Words) -> np.ndarray:
    """A number per word, the same for equal words only: words of equal hash are compared letter by letter."""
    _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    sizes = words.ends - words.starts
    model = first[number]
    same = sizes == sizes[model]
    compared = np.flatnonzero(same & (model != np.arange(len(model))))
    lengths = sizes[compared]
    begins = np.cumsum(lengths) - lengths
    steps = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    differs = words.data[np.repeat(words.starts[compared], lengths) + steps] != words.data[np.repeat(words.starts[model[compared]], lengths) + steps]
    if len(compared):
        same[compared[np.add.reduceat(differs, begins) > 0]] = False
    odd = np.flatnonzero(~same)
    number = number.astype(np.int64)
    if len(odd):
        texts = {words.data[s:e].tobytes(): None for s, e in zip(words.starts[odd], words.ends[odd], strict=True)}
        places = {text: len(first) + k for k, text in enumerate(texts)}
        number[odd] = [places[words.data[s:e].tobytes()] for s, e in zip(words.starts[odd], words.ends[odd], strict=True)]
    return number


def _occurrences(words: Words, numbers: np.ndarray, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """The place of one occurrence of each phrase, and how often it occurs; places with print 0 don't count."""
    places = np.flatnonzero(prints)
    if not len(places):
        return
    _, first, group, counts = np.unique(prints[places], return_index=True, return_inverse=True, return_counts=True)
    model = places[first]
    same = np.ones(len(places), bool)
    for k in range(size):
        same &= numbers[places + k] == numbers[model[group] + k]
    if not same.all():
        counts = np.bincount(group[same], minlength=len(first))
        yield from ((place, 1) for place in places[~same].tolist())
    yield from zip(model.tolist(), counts.tolist(), strict=True)


def read_phrases(rows: DataFrame, bitmap: np.ndarray, bits: int, longest: int, least: int) -> DataFrame:
    """Columns ``lang``, ``size``, ``phrase``, ``n`` and ``example`` (a document with it) of every frequent phrase, counted by its text.

    The phrase of size 0 is empty and occurs as often as a language has words.
    """
    known = rows.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=READ_BYTES):
            words = hash_words(batch["text"], BLANKS, BREAKS)
            numbers = word_numbers(words)
            seeds = batch["seed"].to_numpy().view(np.uint64)
            found = phrase_prints(words, seeds, known.value, bits, longest, longest)
            per_text = np.bincount(words.text, minlength=batch.num_rows)
            texts, sizes, phrases, counts = [*range(batch.num_rows)], [0] * batch.num_rows, [b""] * batch.num_rows, per_text.tolist()
            data, starts, ends, text = words.data.tobytes(), words.starts.tolist(), words.ends.tolist(), words.text.tolist()
            for size, prints in enumerate(found, 1):
                for place, count in _occurrences(words, numbers, prints, size):
                    texts.append(text[place])
                    sizes.append(size)
                    phrases.append(b" ".join([data[starts[k] : ends[k]] for k in range(place, place + size)]))
                    counts.append(count)
            taken = pa.array(texts, pa.int64())
            columns = [batch["lang"].take(taken), pa.array(sizes, pa.int32()), pa.array(phrases).cast(pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, batch["doc_id"].take(taken)], names=["lang", "size", "phrase", "n", "example"])

    made = rows.mapInArrow(run, "lang string, size int, phrase string, n long, example long")
    counted = made.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"), F.min("example").alias("example"))
    return counted.where((F.col("n") >= least) | (F.col("size") == 0))


def _joined(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start if isinstance(start, Column) else F.lit(start), size), " ")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts ``l`` and ``r`` of their parts at the cut that scores lowest.

    The score is 1000 * a * n / (l * r), rounded down: how much more often than by chance the parts meet. Phrases that
    only ever occur inside one longer phrase are left out. Counts up to 10**15 are multiplied exactly.
    """
    words = F.split("phrase", " ")
    longer = phrases.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), "example", words.alias("words"))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "a", "example", "k", _joined(F.col("words"), 1, F.col("k")).alias("left"), _joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    lefts = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("n"))
    counted = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    big = "decimal(19, 0)"
    score = F.expr(f"(cast(1000 * a as {big}) * cast(n as {big})) div (cast(l as {big}) * cast(r as {big}))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = counted.groupBy("lang", "phrase", "a", "n", "example").agg(lowest)

    inner = longer.withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).where("size > 2")
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
    inner = inner.groupBy("lang", _joined(F.col("words"), F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("within"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    return alone.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "example")


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, bits: int = BITS) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``, ``example``.

    Texts are cut at sentence marks and line breaks into pieces, and those at spaces and tabs into words, A-Z in lower case. A phrase has
    2 to ``longest`` words of one piece and occurs ``a`` >= ``least`` times; ``l`` and ``r`` count its parts, ``n`` all words of the language.
    ``example`` is the least id of a document with it. Ties go to the larger ``a``, then to the phrase in code point order.
    A null language is ``und``; null and empty texts have no words; repeated rows count each; an empty table gives no rows.
    """
    lang = F.coalesce("lang", F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(lang).alias("seed"))
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for sizes in ([1], [2], range(3, longest + 1)):
        if len(sizes):
            bitmap = add_frequent(bitmap, count_prints(rows, sizes, bitmap, bits), least, bits)
    scored = score_phrases(staged(read_phrases(rows, bitmap, bits, longest, least), "frequent-phrases"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "example")
