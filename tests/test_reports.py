import pytest

from marquee import jobs
from marquee.operators import history
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_genre_rating_matches_sql_within_rounding(spark, request, which):
    # The weighted rating is a ratio of floating-point sums whose last digits
    # depend on summation order, so it is compared with a relative tolerance.
    folder = request.getfixturevalue(which)
    cols, want = duck_rows(folder, history.GENRE_RATING_BY_MONTH_SQL)
    df = jobs.genre_rating_by_month(spark, folder)
    assert df.columns == cols
    got = {tuple(r[:3]): r for r in df.collect()}
    assert len(got) == len(want)
    for w in want:
        r = got[tuple(w[:3])]
        assert (r.rated_listings, r.movies) == w[3:5], (r, w)
        for a, b in ((r.votes, w[5]), (r.weighted_rating, w[6])):
            assert abs(a - b) <= 1e-12 * max(1.0, abs(b)), (r, w)
