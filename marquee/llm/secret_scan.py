"""Secrets in texts: known forms by pattern, others by tests of randomness.

Known forms are assignments to names like ``password``, access keys and long hexadecimal numbers.
Any other long token is tested against ordinary text. Three tests for its inferred encoding tell how
evenly it uses its alphabet (chi-squared), how often letters, capitals and digits alternate
(runs), and how little a character says about the next (serial correlation). Over a corpus many
tokens are tested, so what counts as a find is set by false-discovery control, for each class
of token lengths apart, since short tokens give weaker evidence.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import staged

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and which matches count, by the matched text.
KNOWN_FORMS = (
    ("assign", ASSIGNMENT, lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 6),
    ("access", "AKIA[A-Z0-9]+", lambda match: F.length(match) >= 20),
    ("hex", "[0-9a-f]{24,}+", lambda match: F.length(match) >= 24),
)
#: A whole long token. Possessive, so that a run of letters is read once.
TOKEN = "[A-Za-z0-9+/_=-]"
LONG_TOKEN = f"(?<!{TOKEN}){TOKEN}{{16,}}+"
#: What a token has if it is tested, a digit or a capital after a small letter; a plain word isn't tested.
MIXED = "^[^0-9]*+[0-9]|^[^a-z]*+[a-z][^A-Z]*+[A-Z]"
#: Numbers of an array that are added up one after the other; longer arrays are cut into such blocks.
BLOCK = 256

SPANS = "array<struct<start:int,end:int,text:string>>"

#: Encodings by what a token consists of, with their alphabets in order.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="),
)
#: Ordinary text: how often two of its letters are equal, how often neighbours are of different
#: classes, and the correlation of neighbours in words and numbers strung together.
EQUAL_PAIRS, CLASS_CHANGES, NEIGHBOURS = 0.07, 0.15, 0.5
#: Expected share of ordinary tokens among the finds.
FALSE_FINDS = 0.001
#: Lengths at which a further class of tokens begins; the first has those of 16 to 19 characters.
LENGTH_CLASSES = (20, 28, 40, 64)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column) -> Column:
    """For each number of an array the sum of all up to it.

    An array grows by copying, so sums are taken block by block and blocks are joined at the end.
    """

    def sums(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, start, lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.concat(done["all"], F.array(done["sum"] + x)).alias("all")))["all"]

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), sums(F.transform(blocks, lambda part: F.element_at(part, -1))))
        moved = F.zip_with(blocks, before, lambda part, base: F.transform(part, lambda x: x + base))
        return F.flatten(F.filter(moved, lambda part: part.isNotNull()))

    def cut(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(every), F.lit(BLOCK))
        return F.when(F.size(every) > 0, _with(F.transform(starts, lambda k: sums(F.slice(every, k, BLOCK))), joined)).otherwise(every)

    return _with(values, cut)


def located(text: Column, pattern: str) -> Column:
    """All matches from left to right with start and end in code points.

    Splitting by the same pattern gives the text between the matches, whose lengths place them.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def placed(found: Column) -> Column:
        sizes = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda match, gap: F.length(match) + F.length(gap))
        spans = F.zip_with(found, running_sums(sizes), lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("text")))
        return spans.cast(SPANS)

    return F.when(text.rlike(pattern), _with(matches, placed)).otherwise(F.array().cast(SPANS))


def known_spans(text: Column) -> Column:
    """Secrets of known form as structs of ``start``, ``place`` (the kind's), ``end`` and ``kind``."""
    found = []
    for place, (kind, pattern, counts) in enumerate(KNOWN_FORMS):
        matches = F.filter(located(text, pattern), lambda m: counts(m["text"]))
        found.append(F.transform(matches, lambda m: _span(m["start"], place, m["end"], kind)))
    return F.array_sort(F.concat(*found))


def _span(start: Column, place: int, end: Column, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))


def randomness(token: Column) -> Column:
    """How many standard deviations a token lies from ordinary text towards randomness, by three tests together."""
    folded, alphabet = token, F.lit(ENCODINGS[-1][1])
    for pattern, symbols in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), symbols).otherwise(alphabet)
        folded = F.when(token.rlike(pattern), F.lower(token)).otherwise(folded)
    runs = F.regexp_count(F.regexp_replace(token, "[+/_=-]", ""), F.lit("[0-9]+|[A-Z]+|[a-z]+"))
    size = F.length(token).cast("double")
    known = F.struct(folded.alias("text"), alphabet.alias("alphabet"), F.length(alphabet).alias("symbols"), size.alias("size"), runs.alias("runs"))

    def with_codes(coded: Column) -> Column:
        codes = F.transform(F.split(coded["text"], ""), lambda c: F.position(c, coded["alphabet"]).cast("double"))
        return _with(codes, lambda places: _deviation(coded, places))

    return _with(known, with_codes)


def _deviation(token: Column, codes: Column) -> Column:
    """The three tests of a token, whose characters have the given places in its alphabet."""
    size, symbols = token["size"], token["symbols"]
    letters = F.array_distinct(F.split(token["text"], ""))
    counts = F.transform(letters, lambda c: size - F.length(F.replace(token["text"], c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, n: total + n * n)
    # Chi-squared against a uniform alphabet, and its value and spread for ordinary text.
    chi = symbols / size * squares - size
    ordinary = symbols * (1 + (size - 1) * EQUAL_PAIRS) - size
    spread = symbols * F.sqrt(2 * EQUAL_PAIRS * (1 - EQUAL_PAIRS) + 0.004 * size)
    even = (ordinary - chi) / spread

    runs = (token["runs"] - 1 - CLASS_CHANGES * (size - 1)) / F.sqrt(CLASS_CHANGES * (1 - CLASS_CHANGES) * (size - 1))

    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda x, y: x * y)
    moments = F.struct(
        (_total(codes) / size).alias("mean"), (_total(F.transform(codes, lambda x: x * x)) / size).alias("square"), (_total(pairs) / (size - 1)).alias("pair")
    )

    def correlation(m: Column) -> Column:
        variance = m["square"] - m["mean"] * m["mean"]
        return F.when(variance > 0, (m["pair"] - m["mean"] * m["mean"]) / variance).otherwise(1.0)

    apart = (NEIGHBOURS - _with(moments, correlation)) * F.sqrt(size)
    return (even + runs + apart) / 3**0.5


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def evidence(deviations: Column) -> Column:
    """Minus the decimal logarithm of a normal deviate's upper tail, by a close formula; 0 below the mean."""
    return _with(deviations, lambda d: F.when(d > 0, (0.717 * d + 0.416 * d * d) / 2.302585 + 0.30103).otherwise(0.0))


def least_evidence(tokens: DataFrame, false_finds: float = FALSE_FINDS) -> dict[int, float]:
    """For each length class the evidence from which tokens count, by the Benjamini-Hochberg rule.

    Evidence is counted in steps of an eighth, so a class gives a few hundred sums, however many tokens there are.
    """
    steps = tokens.groupBy("length_class", F.least(F.floor(F.col("evidence") * 8), F.lit(800)).alias("step")).count()
    group = Window.partitionBy("length_class")
    ranked = steps.withColumn("rank", F.sum("count").over(group.orderBy(F.desc("step")))).withColumn("tests", F.sum("count").over(group))
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 8) * F.col("tests") <= false_finds * F.col("rank"))
    return {row.length_class: row.step / 8 for row in passed.groupBy("length_class").agg(F.min("step").alias("step")).collect()}


def unknown_tokens(scanned: DataFrame) -> DataFrame:
    """Long tokens that no known secret of their document overlaps: ``row``, ``start``, ``end`` and ``text``."""
    tokens = scanned.where(F.size("long") > 0)
    known = tokens.select("row", F.explode("known").alias("span")).select("row", "span.start", "span.end", F.lit(None).cast("string").alias("text"))
    both = tokens.select("row", F.explode("long").alias("token")).select("row", "token.*").unionByName(known)
    secret, texts = F.col("text").isNull(), Window.partitionBy("row").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(secret, F.col("end"))).over(texts.orderBy("start"))
    # Looking back from the end: a frame that ends with the last row would be read anew for every row.
    following = F.min(F.when(secret, F.col("start"))).over(texts.orderBy(F.desc("start")))
    placed = both.withColumns({"reached": F.coalesce(reached, F.lit(0)), "following": following})
    return placed.where("text IS NOT NULL AND reached <= start AND (following IS NULL OR following >= end)").drop("reached", "following")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``row``, ``doc_id`` and ``spans``, structs of ``start``, ``place``, ``end`` and ``kind`` in order.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; positions are code points, the end exclusive. A random
    token is only reported where no known form is. A null or empty text has no spans; repeated rows are scanned alike.
    """
    text = F.coalesce("text", F.lit(""))
    long_tokens = F.filter(located(text, LONG_TOKEN), lambda token: token["text"].rlike(MIXED))
    scanned = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), known_spans(text).alias("known"), long_tokens.alias("long"))
    stored = staged(scanned, "known-secrets")
    size_class = sum((F.length("text") >= least).cast("int") for least in LENGTH_CLASSES)
    tested = staged(
        unknown_tokens(stored).select("row", "start", "end", size_class.alias("length_class"), evidence(randomness(F.col("text"))).alias("evidence")), "tested-tokens"
    )
    passes = F.lit(False)
    for length_class, least in least_evidence(tested).items():
        passes = passes | ((F.col("length_class") == length_class) & (F.col("evidence") >= least))
    span = _span(F.col("start"), len(KNOWN_FORMS), F.col("end"), "random")
    finds = tested.where(passes).groupBy("row").agg(F.collect_list(span).alias("finds"))
    spans = F.array_sort(F.when(F.col("finds").isNull(), F.col("known")).otherwise(F.concat("known", "finds")))
    return stored.join(finds, "row", "left").select("row", "doc_id", spans.alias("spans"))
