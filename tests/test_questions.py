import pytest

from marquee import jobs
from marquee.operators import history, questions
from tests.oracle import assert_same_rows

CASES = [
    (jobs.production_countries, questions.PRODUCTION_COUNTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_question_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.fixture(scope="module")
def cinema(spark):
    """A made-up listing: A and a namesake in GB, B in GB and FR, movie 4 without details, XX not tracked."""
    rows = [(1, 10, "2020-01-01", 5.0), (2, 10, "2020-01-01", 5.0), (3, 10, "2020-01-01", 7.0), (3, 20, "2020-01-01", 8.0)]
    rows += [(4, 10, "2020-01-01", 1.0), (3, 30, "2020-01-01", 9.0), (3, 10, "2020-01-02", 6.0)]
    listed = spark.createDataFrame(rows, "movie_id long, country_id long, d string, popularity double")
    listed = listed.selectExpr("movie_id", "country_id", "cast(d as date) as now_playing_date", "popularity")
    movie = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "movie_id long, title string")
    return listed, movie, spark.createDataFrame([(10, "GB"), (20, "FR")], "country_id long, country_code string")


def test_titles_playing_are_listed_once(cinema):
    rows = questions.movies_playing(*cinema, country="GB", date="2020-01-01").collect()
    assert sorted(r.title for r in rows) == ["A", "B"]


def test_popularity_values_of_a_title_are_listed_once(cinema):
    rows = questions.movie_popularity(*cinema, title="%", date="2020-01-01").collect()
    assert sorted((r.title, r.popularity) for r in rows) == [("A", 5.0), ("B", 7.0), ("B", 8.0)]


def test_each_directing_credit_gives_a_row(spark, cinema):
    credits = [(1, "Directing", "Director", "Ann Han"), (1, "Directing", "Director", "Bo Lan"), (3, "Directing", "Writer", "Cy Dan")]
    credits += [(3, "Directing", "Director", "Di Poe"), (9, "Directing", "Director", "Ed Ran")]
    crew = spark.createDataFrame(credits, "movie_id long, department string, job string, name string")
    rows = questions.movies_by_director(cinema[1], crew, "%an").collect()
    assert sorted((r.title, r.name) for r in rows) == [("A", "Ann Han"), ("A", "Bo Lan")]


def test_genres_are_counted_by_movie_and_ranked(spark, cinema):
    listed, movie, tracked = cinema
    genre = spark.createDataFrame([(1, 1), (2, 1), (2, 1), (3, 2), (3, 1), (4, 2), (1, 99)], "movie_id long, genre_id long")
    names = spark.createDataFrame([(1, "Drama"), (2, "War")], "genre_id long, genre_name string")
    rows = questions.genre_counts(listed, movie, tracked, genre, names, country="GB", date="2020-01-01").collect()
    assert [(r.genre_name, r.movie_count) for r in rows] == [("Drama", 3), ("War", 1)]
    every = history.genre_counts_all_days(listed, movie, tracked, genre, names).collect()
    days = {(r.country_code, str(r.now_playing_date), r.genre_name): r.movie_count for r in every}
    first = {("GB", "2020-01-01", "Drama"): 3, ("GB", "2020-01-01", "War"): 1, ("FR", "2020-01-01", "Drama"): 1, ("FR", "2020-01-01", "War"): 1}
    assert days == first | {("GB", "2020-01-02", "Drama"): 1, ("GB", "2020-01-02", "War"): 1}


def test_authors_are_ranked_by_distinct_reviews_of_what_plays(spark, cinema):
    made = [(1, "r1", "Ann"), (1, "r1", "Ann"), (2, "r2", "Ann"), (3, "r3", "Ann"), (3, "r4", "ann"), (4, "r5", "Bo"), (3, "r6", None)]
    reviews = spark.createDataFrame(made, "movie_id long, review_id string, author string")
    rows = questions.top_review_authors(cinema[0], cinema[1], reviews, cinema[2], "GB", "2020-01-01").collect()
    assert [(r.author, r.count_country_reviews) for r in rows if r.author][:2] == [("Ann", 3), ("ann", 1)] and "Bo" not in {r.author for r in rows}
