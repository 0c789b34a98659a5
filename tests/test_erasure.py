"""An erased review author is gone from stored reviews and landed responses, and nothing else is."""

import json

from marquee import jobs
from marquee.operators import erasure
from marquee.session import new_run_dir
from marquee.sources.tables import read_table
from tests.oracle import normalize

AUTHOR = "A. Viewer"
# Made-up bodies of reviews responses.
HOLDS = '{"n": null, "big": 12345678901234567890, "results": [{"author": "A. Viewer", "id": "r1"}, {"author": "a. viewer", "id": "r2", "x": [1.5, null]}, {"author": null}, {"author": "\\u0041. Viewer", "id": "r1"}]}'
OTHER = '{"results":  [{"author": "A. Viewer ", "id": "r1"}, {"author": 7}, 3]}'
BODIES = [HOLDS, OTHER, '{"results": null}', "{}", '{"results": [{"author": "A. Viewer"}]} cut', '["A. Viewer"]', '{"results": [{"author": "A. V', ""]


def _landed(spark):
    rows = [(i, "reviews", 5, body) for i, body in enumerate(BODIES)] + [(90, "details", 5, HOLDS), (91, None, None, "x")]
    return spark.createDataFrame(rows, "response_id long, endpoint string, movie_id long, body string")


def _reviews(spark):
    rows = [(5, "r1", AUTHOR), (5, "r1", AUTHOR), (5, "r1", "B"), (6, None, AUTHOR), (6, "r9", None)]
    return spark.createDataFrame(rows, "movie_id long, review_id string, author string")


def test_report_counts_both_places(spark):
    found = {tuple(r) for r in erasure.reviews_of(_reviews(spark), _landed(spark), AUTHOR).collect()}
    assert found == {(5, "r1", 2, 2), (6, None, 1, 0)}


def test_only_the_authors_reviews_go(spark):
    landed = erasure.landed_without_author(_landed(spark), AUTHOR)
    bodies = {r.response_id: r.body for r in landed.collect()}
    want = json.loads(HOLDS)
    want["results"] = want["results"][1:3]
    assert json.loads(bodies[0]) == want
    assert [bodies[i] for i in (1, 2, 3)] == BODIES[1:4]
    assert [bodies[i] for i in (4, 5, 6, 7)] == [""] * 4
    assert bodies[90] == HOLDS and bodies[91] == "x"
    reviews = erasure.without_author(_reviews(spark), AUTHOR)
    assert normalize(reviews.collect()) == normalize([(5, "r1", "B"), (6, "r9", None)])
    assert erasure.reviews_of(reviews, landed, AUTHOR).isEmpty()


def test_a_second_run_finds_nothing(spark, odd_dir):
    author = read_table(spark, odd_dir, "reviews").filter("author is not null").groupBy("author").count().orderBy("count", ascending=False).first().author
    target = new_run_dir(spark, "erased")
    assert not jobs.erase_review_author(spark, odd_dir, author, target).isEmpty()
    assert jobs.erase_review_author(spark, target, author).isEmpty()
