"""Erasing a review author from stored reviews and from the landed responses they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _by(author: str, element: Column) -> Column:
    """Whether a review element names this author, as text and exactly."""
    name = F.try_variant_get(element, "$.author", "variant")
    return F.coalesce((F.schema_of_variant(name) == "STRING") & (F.try_variant_get(element, "$.author", "string") == author), F.lit(False))


def _searched(landed: DataFrame) -> DataFrame:
    """Landed reviews responses with the fields of their body (``fields``; NULL unless it is one JSON object) and its review ``elements``."""
    # Read as the only element of an array, a body is refused if anything follows its object.
    body = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    rows = landed.filter(F.col("endpoint") == "reviews").withColumn("parsed", body)
    alone = F.try_variant_get("parsed", "$[1]", "variant").isNull()
    fields = F.when(alone, F.try_variant_get("parsed", "$[0]", "map<string,variant>"))
    return rows.withColumn("fields", fields).withColumn("elements", F.try_variant_get("parsed", "$[0].results", "array<variant>")).drop("parsed")


def reviews_of(reviews: DataFrame, landed: DataFrame, author: str) -> DataFrame:
    """Where an author's reviews are kept: per movie and review the ``stored_rows`` and the ``landed_elements``."""
    stored = reviews.filter(F.col("author") == author).select("movie_id", "review_id", F.lit(1).alias("stored"), F.lit(0).alias("landed"))
    found = _searched(landed).filter(F.col("fields").isNotNull())
    found = found.select("movie_id", F.explode(F.filter("elements", lambda e: _by(author, e))).alias("element"))
    found = found.select("movie_id", F.try_variant_get("element", "$.id", "string").alias("review_id"), F.lit(0).alias("stored"), F.lit(1).alias("landed"))
    places = stored.unionByName(found).groupBy("movie_id", "review_id")
    return places.agg(F.sum("stored").alias("stored_rows"), F.sum("landed").alias("landed_elements"))


def without_author(reviews: DataFrame, author: str) -> DataFrame:
    """The stored reviews of everyone else, anonymous ones included."""
    return reviews.filter(~F.col("author").eqNullSafe(author))


def landed_without_author(landed: DataFrame, author: str) -> DataFrame:
    """The landed responses without an author's reviews; loading them again doesn't bring these back.

    A body that holds none of them stays as it is, to the letter; in others all but the removed elements is equal as JSON. Reviews
    bodies that aren't a JSON object can't be searched, so their text is emptied.
    """
    rows = _searched(landed)
    others = F.to_variant_object(F.filter("elements", lambda e: ~_by(author, e)))
    rewritten = F.transform_values("fields", lambda name, value: F.when(name == "results", others).otherwise(value))
    holds_some = F.coalesce(F.exists("elements", lambda e: _by(author, e)), F.lit(False))
    body = F.when(F.col("fields").isNull(), "").when(holds_some, F.to_json(F.to_variant_object(rewritten))).otherwise(F.col("body"))
    other_endpoints = landed.filter(~F.col("endpoint").eqNullSafe("reviews"))
    return other_endpoints.unionByName(rows.withColumn("body", body).select(*landed.columns))
