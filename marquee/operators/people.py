"""Questions about people, companies and reviews: directors, credits, collaboration, companies, reviewers.

Counts are distinct counts planned as two combining aggregations, so a person
or company credited on much of the catalogue is spread over its distinct
(person, movie) pairs before it meets in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.common import directing_credits, tracked_listings, with_details
from marquee.session import staged


def director_movie_counts(crew: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct movies with details per director (person id; names are ignored)."""
    credits = with_details(directing_credits(crew).filter(F.col("person_id").isNotNull()), movie)
    return credits.groupBy("person_id").agg(F.count_distinct("movie_id").alias("movie_count"))


DIRECTOR_MOVIE_COUNTS_SQL = """
select person_id, count(distinct movie_id) as movie_count from crew
where department = 'Directing' and job = 'Director' and person_id is not null
  and movie_id in (select movie_id from movie)
group by 1
"""


def co_directed_movies(crew: DataFrame, movie: DataFrame) -> DataFrame:
    """Movies with details and two or more distinct directors, with the directors' names.

    Names are listed as stored, distinct and sorted by code point; a movie's
    directing credits are few, so collecting its names is bounded.
    """
    credits = with_details(directing_credits(crew), movie).select("movie_id", "person_id", "name")
    return (
        credits.groupBy("movie_id")
        .agg(
            F.count_distinct("person_id").alias("director_count"),
            F.array_sort(F.collect_set("name")).alias("directors"),
        )
        .filter(F.col("director_count") >= 2)
    )


CO_DIRECTED_MOVIES_SQL = """
select movie_id, count(distinct person_id) as director_count,
       list_sort(list_distinct(list(name))) as directors
from crew
where department = 'Directing' and job = 'Director' and movie_id in (select movie_id from movie)
group by 1 having count(distinct person_id) >= 2
"""


def person_credit_counts(movie_cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Per person: distinct movies as cast, as crew, and over both (zero where absent)."""
    pairs = (
        movie_cast.select("person_id", "movie_id", F.lit(1).alias("c"), F.lit(0).alias("w"))
        .unionByName(crew.select("person_id", "movie_id", F.lit(0).alias("c"), F.lit(1).alias("w")))
        .filter(F.col("person_id").isNotNull())
        .groupBy("person_id", "movie_id")
        .agg(F.max("c").alias("c"), F.max("w").alias("w"))
    )
    return pairs.groupBy("person_id").agg(
        F.sum("c").cast("long").alias("cast_movies"),
        F.sum("w").cast("long").alias("crew_movies"),
        F.count(F.lit(1)).alias("movies"),
    )


PERSON_CREDIT_COUNTS_SQL = """
with credits as (
  select person_id, movie_id, 1 as c, 0 as w from movie_cast where person_id is not null
  union all
  select person_id, movie_id, 0, 1 from crew where person_id is not null
)
select person_id,
       count(distinct case when c = 1 then movie_id end) as cast_movies,
       count(distinct case when w = 1 then movie_id end) as crew_movies,
       count(distinct movie_id) as movies
from credits group by 1
"""


def movies_by_cast_member(movie: DataFrame, movie_cast: DataFrame, name_pattern: str = "Ka%") -> DataFrame:
    """Movies and roles of cast members whose name matches a case-sensitive LIKE pattern."""
    cast = movie_cast.filter(F.col("name").like(name_pattern)).select("movie_id", "name", "character_name", "cast_order")
    return movie.select("movie_id", "title").join(cast, "movie_id").select("title", "name", "character_name", "cast_order")


MOVIES_BY_CAST_MEMBER_SQL = """
select m.title, c.name, c.character_name, c.cast_order
from movie m join movie_cast c on c.movie_id = m.movie_id
where c.name like 'Ka%'
"""


def movies_missing_credits(movie: DataFrame, movie_cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Stored movies with neither cast nor crew rows."""
    return (
        movie.select("movie_id")
        .distinct()
        .join(movie_cast.select("movie_id"), "movie_id", "left_anti")
        .join(crew.select("movie_id"), "movie_id", "left_anti")
    )


MOVIES_MISSING_CREDITS_SQL = """
select distinct movie_id from movie
where movie_id not in (select movie_id from movie_cast) and movie_id not in (select movie_id from crew)
"""


def company_movie_counts(
    production_company: DataFrame, movie: DataFrame, now_playing: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Per company: distinct movies with details, and distinct tracked countries that listed them."""
    links = with_details(production_company.select("company_id", "movie_id"), movie).distinct()
    listed = (
        tracked_listings(now_playing.select("movie_id", "country_id"), tracked).select("movie_id", "country_code").distinct()
    )
    movies = links.groupBy("company_id").agg(F.count(F.lit(1)).alias("movie_count"))
    countries = (
        links.join(listed, "movie_id")
        .select("company_id", "country_code")
        .distinct()
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("listed_countries"))
    )
    return movies.join(countries, "company_id", "left").select(
        "company_id", "movie_count", F.coalesce(F.col("listed_countries"), F.lit(0)).alias("listed_countries")
    )


COMPANY_MOVIE_COUNTS_SQL = """
with links as (
  select distinct company_id, movie_id from production_company where movie_id in (select movie_id from movie)
),
listed as (
  select distinct n.movie_id, t.country_code from now_playing n join tracked_country_list t on t.country_id = n.country_id
)
select l.company_id, count(distinct l.movie_id) as movie_count, count(distinct s.country_code) as listed_countries
from links l left join listed s on s.movie_id = l.movie_id
group by 1
"""


def review_counts_by_movie(reviews: DataFrame) -> DataFrame:
    """Per movie with reviews: distinct reviews, distinct named authors, and whether any is anonymous."""
    return reviews.groupBy("movie_id").agg(
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("author").alias("authors"),
        F.max(F.col("author").isNull()).alias("has_anonymous"),
    )


REVIEW_COUNTS_BY_MOVIE_SQL = """
select movie_id, count(distinct review_id) as reviews, count(distinct author) as authors,
       bool_or(author is null) as has_anonymous
from reviews group by 1
"""


def collaboration_components(movie_cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Connected components of people linked by a shared movie, named by their smallest person id.

    People are linked to movies, never to each other, so a movie with a large cast
    costs its number of credits rather than its square. Movies are the nodes below zero.
    """
    credits = movie_cast.select("person_id", "movie_id").unionByName(crew.select("person_id", "movie_id")).dropna()
    nodes = connected_components(credits.select(F.col("person_id").alias("a"), (-F.col("movie_id") - 1).alias("b")))
    people = nodes.where("node >= 0")
    sizes = people.groupBy("component").agg(F.min("node").alias("component_id"), F.count(F.lit(1)).alias("size"))
    return people.join(sizes, "component").select(F.col("node").alias("person_id"), "component_id", "size")


def degrees_of_separation(movie_cast: DataFrame, crew: DataFrame, person_id: int | None = None) -> DataFrame:
    """How many shared movies lie between one person and everyone they can be linked to, and through whom the shortest way leads.

    Without ``person_id``, the start is the person credited on the most movies (then the smallest id). The search widens by one movie a round. Each
    movie first picks the smallest id among the people reached last, so a round costs the credits of its movies, never pairs of people.
    Each round is stored; there are as many as the largest distance.
    """
    credits = movie_cast.select("person_id", "movie_id").unionByName(crew.select("person_id", "movie_id")).dropna().distinct()
    credits = staged(credits, "credits")
    if person_id is None:
        busiest = credits.groupBy("person_id").agg(F.count("*").alias("movies")).orderBy(F.desc("movies"), "person_id").select("person_id").limit(1)
    else:
        busiest = credits.filter(F.col("person_id") == person_id).select("person_id").limit(1)
    nobody, distance = F.lit(None).cast("long"), 0
    latest = staged(busiest.select("person_id", F.lit(0).alias("distance"), nobody.alias("via_person_id"), nobody.alias("via_movie_id")), "reached")
    reached = latest
    while not latest.isEmpty():
        distance += 1
        movies = credits.join(latest.select("person_id"), "person_id").groupBy("movie_id").agg(F.min("person_id").alias("via_person_id"))
        linked = credits.join(movies, "movie_id").join(reached.select("person_id"), "person_id", "left_anti")
        way = F.min(F.struct("via_person_id", "movie_id"))
        nearest = linked.groupBy("person_id").agg(way.alias("way"))
        latest = nearest.select("person_id", F.lit(distance).alias("distance"), "way.via_person_id", F.col("way.movie_id").alias("via_movie_id"))
        latest = staged(latest, "reached")
        reached = reached.unionByName(latest)
    return reached
