"""Constraint checks: duplicate keys, NULLs in required columns, over-long text.

Parquet tables enforce no key, NOT NULL or length constraint, so each declared
constraint becomes a job returning the offending keys or counts. All checks
are aggregations with map-side combining; NULL and length checks take one pass
per table, the key check two narrow ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import key_text, text_length
from marquee.operators.flatten import unique_or_reject
from marquee.schemas import CHECKED_TABLES, TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, with how many rows and how many distinct rows.

    Rows with a NULL key part are ignored. ``distinct_rows`` = 1 means the key
    only has exact repeats. Two phases keep the shuffle small: counting rows
    per key moves only key columns; whole rows (long review text included) are
    then grouped only for the few keys that repeat. Both are combining
    aggregations, so a hot key is pre-counted in every task.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    rows = df.filter(present)
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
    per_row = (
        rows.join(repeated.select(*key), key, "left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return repeated.join(per_row, key).select(
        F.lit(table_name).alias("table_name"),
        key_text(*key).alias("key_value"),
        F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate key values in every checked table."""
    return _union([duplicate_keys(tables[n], n, list(TABLES[n].key)) for n in CHECKED_TABLES if n in tables])


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns holding a NULL."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    return (
        counts.unpivot([], columns, "column_name", "null_rows")
        .filter(F.col("null_rows") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("long"))
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts in key and required columns of every checked table."""
    return _union([null_counts(tables[n], n, TABLES[n].not_null) for n in CHECKED_TABLES if n in tables])


def overlong_values(df: DataFrame, table_name: str, lengths: dict[str, int]) -> DataFrame:
    """(table_name, column_name, too_long_rows, max_length) for text longer than declared.

    Length counts characters after removing trailing spaces; NULLs are ignored.
    """
    parts = []
    for c, limit in lengths.items():
        n = text_length(c)
        over = n > F.lit(limit)
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.when(over, F.lit(1))).alias("too_long_rows"),
                F.max(F.when(over, n)).alias("max_length"),
            )
        )
    return (
        df.agg(F.array(*parts).alias("_c"))
        .select(F.inline("_c"))
        .filter(F.col("too_long_rows") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("too_long_rows").cast("long"),
            F.col("max_length").cast("int"),
        )
    )


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long text values in every checked table with declared lengths."""
    return _union(
        [overlong_values(tables[n], n, TABLES[n].lengths) for n in CHECKED_TABLES if n in tables and TABLES[n].lengths]
    )


class ConstraintViolation(Exception):
    """A strict load found rows that break a declared constraint."""


def assert_no_rows(report: DataFrame, what: str) -> None:
    """Strict mode: fail when a check reports anything (one small action)."""
    first = report.limit(5).collect()
    if first:
        raise ConstraintViolation(f"{what}: {[r.asDict() for r in first]}")


def clean_now_playing(now_playing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A listing history with a unique (movie, country, date) key, and the rejected rows.

    Exact repeats give one row (NULLs equal); a key held by differing rows
    gives no row and all of them go to the rejects with reason
    'conflicting_key'. Untracked countries and NULL measures are kept.
    """
    return unique_or_reject(now_playing, list(TABLES["now_playing"].key))


def _sql_key_text(key: tuple[str, ...]) -> str:
    return "concat_ws('|', " + ", ".join(f"{k}::varchar" for k in key) + ")"


# Plain-SQL statements of the same results, generated from the table specs.
CHECK_PRIMARY_KEY_SQL = "\nunion all\n".join(
    f"""select '{n}' as table_name, {_sql_key_text(TABLES[n].key)} as key_value,
       sum(_n)::bigint as row_count, count(*)::bigint as distinct_rows
from (select *, count(*) as _n from {n} where {' and '.join(f'{k} is not null' for k in TABLES[n].key)} group by all)
group by {', '.join(TABLES[n].key)} having sum(_n) > 1"""
    for n in CHECKED_TABLES
)

CHECK_NOT_NULL_SQL = "\nunion all\n".join(
    f"select '{n}' as table_name, '{c}' as column_name, count(*)::bigint as null_rows "
    f"from {n} where {c} is null having count(*) > 0"
    for n in CHECKED_TABLES
    for c in TABLES[n].not_null
)

CHECK_LENGTH_SQL = "\nunion all\n".join(
    f"select '{n}' as table_name, '{c}' as column_name, count(*)::bigint as too_long_rows, "
    f"max(length(rtrim({c}, ' ')))::int as max_length "
    f"from {n} where length(rtrim({c}, ' ')) > {limit} having count(*) > 0"
    for n in CHECKED_TABLES
    for c, limit in TABLES[n].lengths.items()
)

CLEAN_NOW_PLAYING_SQL = """
select distinct n.* from now_playing n
join (
  select movie_id, country_id, now_playing_date
  from (select distinct * from now_playing) group by all having count(*) = 1
) k using (movie_id, country_id, now_playing_date)
"""
