"""URL filter: rules by host and path first, a character n-gram model for what no rule decides.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM_CHARS = (4, 5)
BUCKETS = 1 << 18
#: Score from which a page is blocked. URLs whose words the model doesn't know score under 0.05.
LIMIT = 0.1

#: Hosts and paths of made-up sites, each with what it is an example of.
UNWANTED = (
    "best-casino-bonus.test/slots", "royalcasino.test/jackpot/play", "onlinecasino-win.test/roulette", "poker-casino.test/free-spins",
    "sportsbets.test/odds/free-bet", "bets-today.test/win-money", "live-bet-tips.test/bets", "free-betting.test/bonus",
    "buy-pills-now.test/viagra", "discount-pills.test/cialis", "cheap-meds.test/no-prescription", "pharmacy-cheap.test/order/pills",
    "adult-cams.test/live-sex", "xxx-adult-videos.test/porn", "free-porn.test/xxx", "adult-dating.test/hot-singles",
    "spam-links.test/link-farm", "seo-linkfarm.test/backlinks", "spamdomain.test/buy-backlinks", "free-spam.test/bulk-email",
    "ads-server.test/click/banner", "track-ads.test/pixel", "adserver-tracking.test/popup", "ad-track.test/redirect",
    "warez-crack.test/keygen", "free-cracks.test/serial", "torrent-warez.test/download", "payday-loan-cash.test/apply-now",
)
WANTED = (
    "news.test/politics/article", "dailypaper.test/world/2019/report", "library.test/catalogue/books", "university.test/research/papers",
    "museum.test/exhibitions/history", "weather.test/forecast/week", "recipes.test/soup/winter", "gardening.test/how-to/roses",
    "cityguide.test/walks/river", "science.test/physics/waves", "docs.test/manual/install", "blog.test/posts/travel-notes",
    "wiki.test/page/mountain", "forum.test/thread/bicycle-repair", "radio.test/programmes/morning", "theatre.test/season/plays",
    "school.test/timetable", "hospital.test/visitors", "railway.test/stations/map", "parliament.test/debates/minutes",
    "shop.test/furniture/chairs", "music.test/reviews/concert", "film.test/interviews/director", "health.test/advice/sleep",
    "code.test/tutorials/sorting", "maths.test/lectures/algebra", "birds.test/species/thrush", "archive.test/letters/1912",
    "www.example.test/en/12", "blog.example.test/en/345.html", "m.example.test/de/67/", "example.test/fr/890", "example.test/es/21.html",
    "kitchen.test/bread/sourdough", "energy.test/solar/panels", "history.test/castles/north", "chess.test/openings", "bakery.test/opening-hours",
    "village.test/council/minutes", "language.test/grammar/verbs", "orchestra.test/players", "sailing.test/knots", "trees.test/oak/leaves",
    "geology.test/rocks/granite", "bridge.test/building/1890", "theatre-group.test/rehearsals", "post-office.test/parcels", "notes.test/2018/05/12",
)


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The small table the model is trained from by default: ``url`` and ``blocked``."""
    rows = [(f"https://{u}", 1.0) for u in UNWANTED] + [(f"https://{u}", 0.0) for u in WANTED]
    return spark.createDataFrame(rows, "url string, blocked double")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path. Both are empty for a null URL or one without ``://``."""
    known, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(known, pattern, 1), CAPITALS, SMALL), F.regexp_extract(known, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is a host and the start of a path, like ``example.org/en/``; it fits subdomains too.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def url_ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a first letter."""
    grams = []
    for mark, part in (("h", host), ("p", path)):
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        for n in NGRAM_CHARS:
            starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
            grams.append(F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(padded, at, F.lit(n)))))
    return F.concat(*grams)


def train_url_model(examples: DataFrame) -> PipelineModel:
    """Fit on rows of ``url`` and ``blocked`` (1 or 0, both present)."""
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="ngrams", outputCol="features")
    regression = LogisticRegression(labelCol="blocked", regParam=0.02, probabilityCol="probability")
    known = hashing.transform(examples.select("blocked", url_ngrams(*url_parts(F.col("url"))).alias("ngrams")))
    return PipelineModel([hashing, regression.fit(known)])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], examples: DataFrame | None = None, limit: float = LIMIT) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the model's ``score``.

    The model blocks from a score of ``limit`` on. Null and malformed URLs have nothing to judge and are allowed.
    """
    model = train_url_model(labelled_examples(pages.sparkSession) if examples is None else examples)
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    scored = model.transform(parts.withColumns({"rule": rule, "ruled": ruled, "ngrams": url_ngrams(F.col("host"), F.col("path"))}))
    score = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(vector_to_array("probability")[1])
    verdict = F.coalesce("ruled", F.when(F.col("score") >= limit, "block").otherwise("allow"))
    return scored.withColumn("score", score).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
