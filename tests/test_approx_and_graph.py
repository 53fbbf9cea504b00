"""Approximate queries within their error bounds; components against a brute-force union-find."""

from __future__ import annotations

import math

from playback.operators.clusters import viewer_taste_clusters
from playback.operators.graph import connected_components
from playback.plans import jobs


def test_approx_viewers_within_five_percent(spark, small_tables):
    exact = {r.genre: r.viewers for r in jobs.genre_viewers(spark, small_tables).collect()}
    approx = {r.genre: r.viewers_estimate for r in jobs.approx_genre_viewers(spark, small_tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[g] - exact[g]) <= 0.05 * exact[g] for g in exact)
    exact_days = {r.play_date: r.viewers for r in jobs.daily_watch_minutes(spark, small_tables).collect()}
    approx_days = {r.play_date: r.viewers_estimate for r in jobs.approx_daily_viewers(spark, small_tables).collect()}
    assert approx_days.keys() == exact_days.keys()
    assert all(abs(approx_days[d] - exact_days[d]) <= 0.05 * exact_days[d] for d in exact_days)


def test_duration_quantiles_within_rank_bounds(spark, small_tables):
    enriched = jobs.enriched_rows(spark, small_tables).where("timestamp LIKE '2026%'")
    values: dict[str, list[int]] = {}
    for r in enriched.select("genres", "durationWatched").collect():
        for g in r.genres.split(","):
            values.setdefault(g, []).append(r.durationWatched)
    for r in jobs.approx_duration_quantiles_by_genre(spark, small_tables).collect():
        ordered = sorted(values[r.genre])
        n = len(ordered)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            low, high = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            positions = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert any(low <= p <= high for p in positions), (r.genre, q)


def test_top_movies_bounds(spark, small_tables):
    exact = {r.movieId: r.plays for r in jobs.movie_watch_minutes(spark, small_tables).collect()}
    n = sum(exact.values())
    got = {r.movieId: r.plays_estimate for r in jobs.approx_top_movies(spark, small_tables).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[m] >= 0.005 * n and abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    # Made-up graph: a long path, a star, a self-loop only node, repeated and reversed edges.
    edges = [(i, i + 1) for i in range(200, 500)] + [(5, k) for k in range(6, 12)] + [(99, 99), (3, 4), (4, 3), (3, 4)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: (r.component_id, r.component_size) for r in connected_components(df, "a", "b").collect()}
    assert got == union_find_components(edges)


def test_co_watch_components_match_union_find(spark, small_tables):
    pairs = [(r.prev_movie_id, r.movie_id) for r in jobs.binge_movie_pairs(spark, small_tables).collect()]
    got = {r.movieId: (r.component_id, r.component_size) for r in jobs.co_watch_movie_components(spark, small_tables).collect()}
    assert got == union_find_components(pairs)


def test_taste_clusters_know_every_genre(spark):
    # Made-up plays: thirty genres, each with a viewer of its own.
    rows = [(u, f"G{u:02d}", 100 - u) for u in range(30)] + [(99, "G01,G29", 10), (99, "G29", 5)]
    enriched = spark.createDataFrame(rows, "userId long, genres string, durationWatched long")
    got = {r.userId: (r.top_genre, round(r.top_genre_share, 3)) for r in viewer_taste_clusters(enriched).collect()}
    assert got == {u: (f"G{u:02d}", 1.0) for u in range(30)} | {99: ("G29", 0.6)}
