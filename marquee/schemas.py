"""Warehouse table specs and API response schemas.

Every table the warehouse keeps is described once here: its columns and Spark
types in table order, its primary key, the columns that must never be NULL and
the declared character limits of its text columns. Loaders, checks and
maintenance jobs all read these specs, so the movie model is one configuration
of generic operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TIMESTAMP = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    #: Stored in buckets of movies, so that changing some movies rewrites only their buckets.
    bucketed: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def not_null(self) -> list[str]:
        """Key columns first, then the other required columns."""
        out = list(self.key)
        out += [c for c in self.required if c not in out]
        return out


TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "full_country_list",
            (("country_id", LONG), ("country_code", STRING), ("english_name", STRING)),
            key=("country_id",),
            required=("country_code",),
            lengths={"country_code": 2, "english_name": 100},
        ),
        TableSpec(
            "tracked_country_list",
            (("country_id", LONG), ("country_code", STRING), ("initial_date_tracked", DATE)),
            key=("country_id",),
            required=("country_code",),
            lengths={"country_code": 2},
        ),
        TableSpec(
            "current_language",
            (("translation_id", STRING), ("initial_date_tracked", DATE)),
            key=("translation_id",),
            lengths={"translation_id": 5},
        ),
        TableSpec(
            "genre_type",
            (("genre_id", LONG), ("genre_name", STRING)),
            key=("genre_id",),
            lengths={"genre_name": 50},
        ),
        TableSpec(
            "now_playing",
            (
                ("movie_id", LONG),
                ("country_id", LONG),
                ("now_playing_date", DATE),
                ("vote_count", DOUBLE),
                ("vote_average", DOUBLE),
                ("popularity", DOUBLE),
            ),
            key=("movie_id", "country_id", "now_playing_date"),
            partition_by="now_playing_date",
        ),
        TableSpec(
            "movie",
            (
                ("movie_id", LONG),
                ("title", STRING),
                ("overview", STRING),
                ("adult", BOOL),
                ("budget", LONG),
                ("homepage", STRING),
                ("imdb_id", STRING),
                ("status", STRING),
                ("release_date", DATE),
                ("tagline", STRING),
                ("video", BOOL),
            ),
            key=("movie_id",),
            lengths={
                "title": 200,
                "overview": 1000,
                "homepage": 200,
                "imdb_id": 50,
                "status": 30,
                "tagline": 300,
            },
        ),
        TableSpec(
            "genre",
            (("movie_id", LONG), ("genre_id", LONG)),
            key=("movie_id", "genre_id"),
            bucketed=True,
        ),
        TableSpec(
            "production_company",
            (("movie_id", LONG), ("company_id", LONG), ("name", STRING), ("origin_country", STRING)),
            key=("movie_id", "company_id"),
            lengths={"name": 100, "origin_country": 2},
        ),
        TableSpec(
            "crew",
            (
                ("movie_id", LONG),
                ("credit_id", STRING),
                ("person_id", LONG),
                ("gender", INT),
                ("department", STRING),
                ("job", STRING),
                ("name", STRING),
            ),
            key=("movie_id", "credit_id"),
            lengths={"credit_id": 25, "department": 50, "job": 50, "name": 50},
        ),
        TableSpec(
            "movie_cast",
            (
                ("movie_id", LONG),
                ("cast_id", LONG),
                ("person_id", LONG),
                ("credit_id", STRING),
                ("gender", INT),
                ("name", STRING),
                ("cast_order", INT),
                ("character_name", STRING),
            ),
            key=("movie_id", "cast_id"),
            lengths={"credit_id": 25, "name": 50, "character_name": 50},
        ),
        TableSpec(
            "reviews",
            (
                ("movie_id", LONG),
                ("review_id", STRING),
                ("author", STRING),
                ("review_text", STRING),
                ("url", STRING),
            ),
            key=("movie_id", "review_id"),
            lengths={"review_id": 25, "author": 50, "url": 75},
            bucketed=True,
        ),
        TableSpec(
            "monthly_country_movie_count",
            (("year_month", INT), ("country", STRING), ("number_of_movies", INT)),
            key=("year_month", "country"),
            lengths={"country": 2},
            partition_by="year_month",
        ),
        TableSpec(
            "landed_responses",
            (
                ("response_id", LONG),
                ("batch_id", LONG),
                ("endpoint", STRING),
                ("run_date", DATE),
                ("region", STRING),
                ("movie_id", LONG),
                ("page", INT),
                ("http_status", INT),
                ("fetched_at", TIMESTAMP),
                ("body", STRING),
            ),
            key=("response_id",),
        ),
    ]
}

# Tables the daily process keeps; landed responses are input, not warehouse state.
WAREHOUSE_TABLES = [n for n in TABLES if n != "landed_responses"]

# Tables whose constraints are checked (the monthly rollup is derived, not loaded).
CHECKED_TABLES = [
    "full_country_list",
    "tracked_country_list",
    "current_language",
    "genre_type",
    "now_playing",
    "movie",
    "genre",
    "production_company",
    "crew",
    "movie_cast",
    "reviews",
]

# A request to the API; several landed responses may answer one request.
REQUEST_KEY = ["batch_id", "endpoint", "run_date", "region", "movie_id", "page"]

ENDPOINTS = ["genres", "now_playing", "details", "credits", "reviews"]

CORRUPT = "_corrupt_record"


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GENRES_BODY = _s(("genres", T.ArrayType(_s(("id", LONG), ("name", STRING)))))

NOW_PLAYING_BODY = _s(
    ("page", INT),
    (
        "results",
        T.ArrayType(
            _s(
                ("id", LONG),
                ("vote_count", DOUBLE),
                ("vote_average", DOUBLE),
                ("popularity", DOUBLE),
                ("genre_ids", T.ArrayType(LONG)),
            )
        ),
    ),
    ("total_pages", INT),
    ("total_results", INT),
)

DETAILS_BODY = _s(
    ("id", LONG),
    ("title", STRING),
    ("overview", STRING),
    ("adult", BOOL),
    ("budget", LONG),
    ("homepage", STRING),
    ("imdb_id", STRING),
    ("status", STRING),
    ("release_date", STRING),
    ("tagline", STRING),
    ("video", BOOL),
    (
        "production_companies",
        T.ArrayType(_s(("id", LONG), ("name", STRING), ("origin_country", STRING))),
    ),
)

CREDITS_BODY = _s(
    ("id", LONG),
    (
        "cast",
        T.ArrayType(
            _s(
                ("cast_id", LONG),
                ("id", LONG),
                ("credit_id", STRING),
                ("gender", INT),
                ("name", STRING),
                ("order", INT),
                ("character", STRING),
            )
        ),
    ),
    (
        "crew",
        T.ArrayType(
            _s(
                ("credit_id", STRING),
                ("id", LONG),
                ("gender", INT),
                ("department", STRING),
                ("job", STRING),
                ("name", STRING),
            )
        ),
    ),
)

REVIEWS_BODY = _s(
    ("id", LONG),
    ("page", INT),
    ("total_pages", INT),
    ("total_results", INT),
    ("results", T.ArrayType(_s(("id", STRING), ("author", STRING), ("content", STRING), ("url", STRING)))),
)

BODY_SCHEMAS: dict[str, T.StructType] = {
    "genres": GENRES_BODY,
    "now_playing": NOW_PLAYING_BODY,
    "details": DETAILS_BODY,
    "credits": CREDITS_BODY,
    "reviews": REVIEWS_BODY,
}

# The field(s) a good response of each endpoint must carry, non-NULL.
MAIN_FIELDS: dict[str, tuple[str, ...]] = {
    "genres": ("genres",),
    "now_playing": ("results",),
    "details": ("id",),
    "credits": ("cast", "crew"),
    "reviews": ("total_results",),
}
