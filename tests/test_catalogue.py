"""Catalogue, similar movies and forecasts against plain Python over the stored tables."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from marquee import jobs
from marquee.sources.tables import read_table


def _rows(spark, folder, name, *columns):
    return [tuple(r) for r in read_table(spark, folder, name).select(*columns).collect()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_catalogue_records(spark, request, which):
    folder = request.getfixturevalue(which)
    sets = defaultdict(lambda: defaultdict(set))
    titles, dates, order, listed = defaultdict(set), defaultdict(set), {}, defaultdict(set)
    for m, title, date in _rows(spark, folder, "movie", "movie_id", "title", "release_date"):
        titles[m] |= {title} - {None}
        dates[m] |= {date} - {None}
    genre_names = dict(_rows(spark, folder, "genre_type", "genre_id", "genre_name"))
    for m, g in _rows(spark, folder, "genre", "movie_id", "genre_id"):
        sets[m]["genres"].add(genre_names.get(g))
    for m, d, j, name in _rows(spark, folder, "crew", "movie_id", "department", "job", "name"):
        if (d, j) == ("Directing", "Director"):
            sets[m]["directors"].add(name)
    for m, name, place in _rows(spark, folder, "movie_cast", "movie_id", "name", "cast_order"):
        place = math.inf if place is None else place
        order[m, name] = min(order.get((m, name), math.inf), place)
        sets[m]["cast_names"].add(name)
    for m, name in _rows(spark, folder, "production_company", "movie_id", "name"):
        sets[m]["companies"].add(name)
    for m, review in _rows(spark, folder, "reviews", "movie_id", "review_id"):
        sets[m]["reviews"].add(review)
    codes = dict(_rows(spark, folder, "tracked_country_list", "country_id", "country_code"))
    for m, c, day in _rows(spark, folder, "now_playing", "movie_id", "country_id", "now_playing_date"):
        if c in codes:
            sets[m]["countries"].add(codes[c])
            listed[m].add(day)
    found = {r.movie_id: r for r in jobs.movie_catalogue(spark, folder).collect()}
    assert found.keys() == titles.keys()
    for m, r in found.items():
        assert (r.title, r.release_date) == (min(titles[m], default=None), min(dates[m], default=None))
        for kind in ("genres", "directors", "companies", "countries"):
            assert r[kind] == sorted(sets[m][kind] - {None, ""})
        assert r.cast_names == sorted(sets[m]["cast_names"] - {None, ""}, key=lambda n: (order[m, n], n))
        assert (r.review_count, r.first_listed, r.last_listed) == (len(sets[m]["reviews"]), min(listed[m], default=None), max(listed[m], default=None))


def shuffled_bytes(df):
    """Bytes of all rows that a query moved between tasks."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            total += node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
            nodes += [node.children().apply(k) for k in range(node.children().size())]
    return total
