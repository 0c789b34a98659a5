"""Generic relational building blocks the questions and loads are made of.

Projection by field list, equality and pattern filters, the three join shapes
(many-to-one onto dimensions, one-to-many onto children, many-to-many through a
bridge), distinct rows, grouped exact distinct counts, ranking by an aggregate,
type coercion with rejects, NULL normalisation and calendar keys. Each takes
DataFrames and column names, so it works on any table; the ``*_SQL``
constants state the results of the jobs built on them, over the warehouse
tables, in plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import empty_as_null, year_month
from marquee.sources.responses import ACCEPTED_CTE


def project_fields(df: DataFrame, fields: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Listed fields in list order, others dropped; ``(source, alias)`` renames.

    A listed field the input lacks comes out as a NULL string column, so a
    missing key never shifts the columns after it.
    """
    present = set(df.columns)
    cols = []
    for f in fields:
        src, alias = (f, f) if isinstance(f, str) else f
        cols.append((F.col(src) if src in present else F.lit(None).cast("string")).alias(alias))
    return df.select(*cols)


def filter_equals(df: DataFrame, **equal: object) -> DataFrame:
    """Rows where every named column equals its value (a conjunction)."""
    cond = F.lit(True)
    for c, v in equal.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.filter(cond)


def filter_nonempty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with at least one of ``columns`` non-NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return df.filter(cond)


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches a case-sensitive SQL LIKE pattern."""
    return df.filter(F.col(column).like(pattern))


def join_dimensions(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner many-to-one joins of a fact onto dimensions, given as ``(dim, key)``.

    Fact rows without a match drop out. The planner broadcasts a dimension
    whose size it has checked to be small, and shuffles otherwise.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key)
    return out


def join_children(parent: DataFrame, child: DataFrame, key: str = "movie_id") -> DataFrame:
    """Inner one-to-many join: one row per child row that has a parent."""
    return parent.join(child, key)


def join_many_to_many(left: DataFrame, bridge: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows to right rows through a bridge of (left_key, right_key) pairs."""
    pairs = bridge.select(left_key, right_key).distinct()
    return left.join(pairs, left_key).join(right, right_key)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct projected rows."""
    return df.select(*columns).distinct()


def grouped_count_distinct(df: DataFrame, keys: Sequence[str], counted: str, alias: str) -> DataFrame:
    """Exact distinct count of ``counted`` per group (never the approximate form)."""
    return df.groupBy(*keys).agg(F.count_distinct(counted).alias(alias))


def order_by_aggregate(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sorted by ``measure`` descending, ties by the remaining keys ascending."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(k) for k in keys])


def coerce(text: Column, to: T.DataType) -> Column:
    """Text to a type; text that does not convert gives NULL instead of failing."""
    if isinstance(to, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text.try_cast(to)


def coerce_types(df: DataFrame, targets: dict[str, T.DataType], key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Text columns converted to their target types, and the values that failed.

    Returns (typed rows, rejects). Empty text becomes NULL and is not a reject;
    non-empty text that converts to NULL is reported as (key..., column_name, value).
    """
    typed = df.select(*key, *[coerce(empty_as_null(c), t).alias(c) for c, t in targets.items()])
    rejects = None
    for c, t in targets.items():
        bad = df.filter(F.col(c).isNotNull() & (F.col(c) != "") & coerce(F.col(c), t).isNull()).select(
            *key, F.lit(c).alias("column_name"), F.col(c).alias("value")
        )
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return typed, rejects


def normalize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """'' becomes NULL in the named text columns; other columns pass unchanged."""
    named = set(columns)
    return df.select(*[empty_as_null(c).alias(c) if c in named else F.col(c) for c in df.columns])


def calendar_keys(df: DataFrame, date_col: str) -> DataFrame:
    """Per distinct date: its month key, whether it is a first of the month, and the previous month's key."""
    d = F.col(date_col)
    return df.select(date_col).distinct().select(
        d.alias("run_date"),
        year_month(d).alias("year_month"),
        (F.dayofmonth(d) == 1).alias("first_of_month"),
        year_month(F.add_months(F.trunc(d, "month"), -1)).alias("previous_year_month"),
    )


# Plain-SQL statements of the jobs built on these operators.

DETAIL_FIELDS = ["id", "title", "overview", "adult", "budget", "homepage", "imdb_id", "status", "release_date", "tagline", "video"]

PROJECT_FIELDS_SQL = ACCEPTED_CTE + """
select response_id, (body ->> 'id')::bigint as movie_id, body ->> 'title' as title, body ->> 'overview' as overview,
       (body ->> 'adult')::boolean as adult, (body ->> 'budget')::bigint as budget, body ->> 'homepage' as homepage,
       body ->> 'imdb_id' as imdb_id, body ->> 'status' as status, body ->> 'release_date' as release_date,
       body ->> 'tagline' as tagline, (body ->> 'video')::boolean as video
from accepted_responses where endpoint = 'details'
"""

FILTER_EQUALS_SQL = """
select n.movie_id, n.country_id, n.now_playing_date, n.vote_count, n.vote_average, n.popularity, t.country_code
from now_playing n join tracked_country_list t on t.country_id = n.country_id
where t.country_code = 'GB' and n.now_playing_date = DATE '2019-06-06'
"""

FILTER_NONEMPTY_SQL = ACCEPTED_CTE + """
select response_id, endpoint, movie_id from accepted_responses
where endpoint = 'details' -- an accepted one has an id, which is a wanted field
   or (endpoint = 'reviews' and json_extract(body, '$.total_results')::bigint > 0)
"""

FILTER_LIKE_SQL = "select * from movie where title like '%or%'"

JOIN_DIMENSIONS_SQL = """
select n.movie_id, n.country_id, n.now_playing_date, n.popularity, m.title, t.country_code
from now_playing n
join movie m on m.movie_id = n.movie_id
join tracked_country_list t on t.country_id = n.country_id
"""

JOIN_CHILDREN_SQL = """
select m.movie_id, m.title, c.credit_id, c.person_id, c.department, c.job, c.name
from movie m join crew c on c.movie_id = m.movie_id
"""

JOIN_MANY_TO_MANY_SQL = """
select n.movie_id, n.country_id, n.now_playing_date, gt.genre_name
from now_playing n
join (select distinct movie_id, genre_id from genre) g on g.movie_id = n.movie_id
join genre_type gt on gt.genre_id = g.genre_id
"""

GROUPED_COUNT_DISTINCT_SQL = """
select t.country_code, n.now_playing_date, count(distinct n.movie_id) as movie_count
from now_playing n join tracked_country_list t on t.country_id = n.country_id
group by 1, 2
"""

ORDER_BY_AGGREGATE_SQL = """
select gt.genre_name, count(distinct n.movie_id) as movie_count
from now_playing n
join tracked_country_list t on t.country_id = n.country_id
join genre g on g.movie_id = n.movie_id
join genre_type gt on gt.genre_id = g.genre_id
group by 1
"""

COERCE_TYPES_SQL = ACCEPTED_CTE + """
select response_id, try_cast(nullif(body ->> 'budget', '') as bigint) as budget,
       try_strptime(nullif(body ->> 'release_date', ''), '%Y-%m-%d')::date as release_date,
       try_cast(nullif(body ->> 'adult', '') as boolean) as adult,
       try_cast(nullif(body ->> 'video', '') as boolean) as video
from accepted_responses where endpoint = 'details'
"""

NORMALIZE_NULLS_SQL = ACCEPTED_CTE + """
select (d.body ->> 'id')::bigint as movie_id, (e ->> 'id')::bigint as company_id,
       nullif(e ->> 'name', '') as name, nullif(e ->> 'origin_country', '') as origin_country
from accepted_responses d, unnest(json_extract(d.body, '$.production_companies[*]')) as t(e)
where d.endpoint = 'details'
"""

CALENDAR_KEYS_SQL = """
select distinct run_date, (year(run_date) * 100 + month(run_date))::int as year_month,
       day(run_date) = 1 as first_of_month,
       (year(date_trunc('month', run_date) - interval 1 month) * 100
        + month(date_trunc('month', run_date) - interval 1 month))::int as previous_year_month
from landed_responses
"""
