"""Approximate and iterative jobs, checked against exact brute-force answers."""

from collections import defaultdict

import duckdb

from marquee import jobs


def _exact_monthly(folder):
    return dict(
        ((ym, c), n)
        for ym, c, n in duckdb.sql(
            f"""select (year(n.now_playing_date) * 100 + month(n.now_playing_date))::int, t.country_code,
                       count(distinct n.movie_id)
                from '{folder}/now_playing.parquet' n join '{folder}/tracked_country_list.parquet' t
                  on t.country_id = n.country_id group by 1, 2"""
        ).fetchall()
    )


def test_approx_monthly_within_five_percent(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        exact = _exact_monthly(folder)
        got = {(r.year_month, r.country): r.movie_count_estimate for r in jobs.approx_monthly_movie_count(spark, folder).collect()}
        assert got.keys() == exact.keys()
        for k, n in exact.items():
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_quantiles_rank_within_one_percent(spark, odd_dir):
    values = defaultdict(list)
    for ym, c, p in duckdb.sql(
        f"""select (year(n.now_playing_date) * 100 + month(n.now_playing_date))::int, t.country_code, n.popularity
            from '{odd_dir}/now_playing.parquet' n join '{odd_dir}/tracked_country_list.parquet' t
              on t.country_id = n.country_id where n.popularity is not null"""
    ).fetchall():
        values[(ym, c)].append(p)
    got = jobs.approx_popularity_quantiles(spark, odd_dir).collect()
    assert {(r.year_month, r.country_code) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.year_month, r.country_code)])
        n = len(vs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (r, q, n)


def _components_brute(folder):
    edges = duckdb.sql(
        f"""select distinct person_id, movie_id from (
              select person_id, movie_id from '{folder}/movie_cast.parquet'
              union all select person_id, movie_id from '{folder}/crew.parquet')
            where person_id is not null and movie_id is not null"""
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = defaultdict(list)
    for p, m in edges:
        parent.setdefault(p, p)
        by_movie[m].append(p)
    for people in by_movie.values():
        for q in people[1:]:
            a, b = find(people[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    out = {}
    for ps in members.values():
        for p in ps:
            out[p] = (min(ps), len(ps))
    return out


def test_collaboration_components_match_union_find(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        want = _components_brute(folder)
        got = {r.person_id: (r.component_id, r.size) for r in jobs.collaboration_components(spark, folder).collect()}
        assert got == want


def test_popularity_trend_by_genre_matches_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        rows = duckdb.sql(
            f"""with listed as (
                  select distinct n.movie_id, t.country_code, n.now_playing_date, n.popularity
                  from '{folder}/now_playing.parquet' n join '{folder}/tracked_country_list.parquet' t
                    on t.country_id = n.country_id where n.popularity is not null),
                pairs as (
                  select distinct g.movie_id, g.genre_id, gt.genre_name
                  from '{folder}/genre.parquet' g join '{folder}/genre_type.parquet' gt on gt.genre_id = g.genre_id)
                select (year(l.now_playing_date) * 100 + month(l.now_playing_date))::int, l.country_code,
                       p.genre_name, l.movie_id, l.popularity
                from listed l join (select distinct movie_id, genre_name from pairs) p on p.movie_id = l.movie_id"""
        ).fetchall()
        groups = defaultdict(list)
        for ym, c, g, m, pop in rows:
            groups[(ym, c, g)].append((m, pop))
        got = {(r.year_month, r.country_code, r.genre_name): r for r in jobs.popularity_trend_by_genre(spark, folder).collect()}
        assert got.keys() == groups.keys()
        avg = {}
        for k, items in groups.items():
            vs = sorted(p for _, p in items)
            n = len(vs)
            avg[k] = sum(vs) / n
            r = got[k]
            assert r.listings == n and r.movies == len({m for m, _ in items}), (k, r)
            assert abs(r.avg_popularity - avg[k]) <= 1e-9 * max(1.0, abs(avg[k])), (k, r)
            ranks = [i + 1 for i, x in enumerate(vs) if x == r.median_popularity]
            assert ranks and min(abs(q - 0.5 * n) for q in ranks) <= max(0.01 * n, 1), (k, r, n)
        for (ym, c, g), r in got.items():
            earlier = [k for k in groups if k[1] == c and k[2] == g and k[0] < ym]
            if not earlier:
                assert r.avg_change is None, r
            else:
                want = avg[(ym, c, g)] - avg[max(earlier)]
                assert abs(r.avg_change - want) <= 1e-9 * max(1.0, abs(want)), (r, want)


def _distances_brute(folder, start):
    credits = duckdb.sql(
        f"""select distinct person_id, movie_id from (
              select person_id, movie_id from '{folder}/movie_cast.parquet'
              union all select person_id, movie_id from '{folder}/crew.parquet')
            where person_id is not null and movie_id is not null"""
    ).fetchall()
    movies, people = defaultdict(set), defaultdict(set)
    for p, m in credits:
        movies[p].add(m)
        people[m].add(p)
    start = start or min(movies, key=lambda p: (-len(movies[p]), p))
    found, latest = {start: (0, None, None)}, {start}
    while latest:
        ways = defaultdict(list)
        for p in latest:
            for m in movies[p]:
                for q in people[m] - found.keys():
                    ways[q].append((p, m))
        distance = found[next(iter(latest))][0] + 1
        latest = set(ways)
        found |= {q: (distance, *min(w)) for q, w in ways.items()}
    return found


def test_degrees_of_separation_match_a_plain_search(spark, small_dir, odd_dir):
    for folder, start in ((small_dir, None), (odd_dir, None)):
        got = {r.person_id: tuple(r[1:]) for r in jobs.degrees_of_separation(spark, folder, start).collect()}
        assert got == _distances_brute(folder, start)
    assert jobs.degrees_of_separation(spark, small_dir, -5).isEmpty()
