"""Checks of a landed batch against the tables it is meant for, before any of it is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text_length
from marquee.operators import flatten
from marquee.schemas import TABLES
from marquee.sources import responses


def staged_rows(landed: DataFrame, tracked: DataFrame) -> dict[str, DataFrame]:
    """What the current responses hold for each table: a row per element with its run date, nothing dropped, merged or rejected."""
    listings, details, credits, reviews = (responses.current(landed, e) for e in ("now_playing", "details", "credits", "reviews"))
    return {
        "now_playing": flatten.snapshot_elements(listings, tracked).withColumn("run_date", F.col("now_playing_date")),
        "genre": flatten.genre_elements(listings),
        "movie": flatten.movie_rows(details, "run_date"),
        "production_company": flatten.company_elements(details, "run_date"),
        "movie_cast": flatten.cast_elements(credits, "run_date"),
        "crew": flatten.crew_elements(credits, "run_date"),
        "reviews": flatten.all_review_elements(reviews, "run_date"),
    }


def table_rules(table: str) -> list[tuple[str, str]]:
    """The rules that a single row can break, as pairs of rule and column."""
    spec = TABLES[table]
    return [("not_null", c) for c in spec.key] + [("length", c) for c in spec.lengths]


def judged_rows(rows: DataFrame, table: str, most: int) -> DataFrame:
    """Each row's run date, table, key, digest, and in ``broken_0`` to ``broken_{most - 1}`` which rules it breaks; never its texts."""
    spec = TABLES[table]
    tests = [F.col(c).isNull() if rule == "not_null" else F.coalesce(text_length(c) > spec.lengths[c], F.lit(False)) for rule, c in table_rules(table)]
    tests += [F.lit(False)] * (most - len(tests))
    digest = F.sha2(F.to_json(F.struct(*spec.column_names), {"ignoreNullFields": "false"}), 256)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key])
    named = [F.lit(table).alias("table_name"), F.when(complete, F.to_json(F.struct(*spec.key))).alias("key"), digest.alias("digest")]
    return rows.select("run_date", *named, *(test.cast("int").alias(f"broken_{k}") for k, test in enumerate(tests)))


def check_landed_batch(landed: DataFrame, tracked: DataFrame) -> DataFrame:
    """Rules broken by what landed, per run date and table: ``run_date``, ``table_name``, ``rule``, ``column_name``, ``failed_rows``.

    ``not_null`` counts rows without a key column, ``length`` rows with a text longer than declared, and ``key`` all different rows that
    share a key. Exact repeats count once. The rows of all tables are judged in one pass.
    """
    staged = staged_rows(landed, tracked)
    rules = {table: table_rules(table) for table in staged}
    most = max(map(len, rules.values()))
    distinct = reduce(DataFrame.unionByName, [judged_rows(rows, table, most) for table, rows in staged.items()]).distinct()
    flags = [f"broken_{k}" for k in range(most)]
    per_key = distinct.groupBy("run_date", "table_name", "key").agg(F.count("*").alias("sharing"), *(F.sum(f).alias(f) for f in flags))
    clashes = F.sum(F.when(F.col("key").isNotNull() & (F.col("sharing") > 1), F.col("sharing")).otherwise(0)).alias("clashes")
    totals = per_key.groupBy("run_date", "table_name").agg(clashes, *(F.sum(f).alias(f) for f in flags))

    def found(rule: str, column: str | None, count: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name"), F.col(count).alias("failed_rows"))

    by_table = [F.when(F.col("table_name") == table, F.array(found("key", None, "clashes"), *(found(*r, f) for r, f in zip(own, flags)))) for table, own in rules.items()]
    return totals.select("run_date", "table_name", F.inline(F.coalesce(*by_table))).filter(F.col("failed_rows") > 0)
