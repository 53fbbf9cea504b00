"""Hand-worked sessions, concurrent streams, retention and recommendations."""

from __future__ import annotations

import random
from collections import Counter

from playback.operators import  cube, recommend
from playback.plans import jobs
from playback.schemas import  PLAYS_SCHEMA
from row_sets import normalised

BASE = 1767225600  # 2026-01-01 00:00:00 UTC


def plays(spark, *rows):
    """Made-up plays (start time, user, movie, minutes)."""
    return spark.createDataFrame(list(rows), PLAYS_SCHEMA)


def test_recommendations_are_new_to_the_viewer_and_follow_taste(spark):
    # Made-up viewers: 1-3 watch drama, 4-8 comedy; movie 4 is drama, 14 and 15 comedy.
    drama = [(u, m, "Drama") for u in (1, 2, 3) for m in (1, 2, 3)] + [(2, 4, "Drama"), (3, 4, "Drama")]
    comedy = [(u, m, "Comedy") for u in range(4, 9) for m in (11, 12, 13)] + [(4, 14, "Comedy"), (5, 14, "Comedy"), (6, 14, "Comedy")]
    watched = spark.createDataFrame(drama + comedy, "userId long, movieId long, genres string")
    rows = recommend.recommend_movies(recommend.watched_movies(watched), per_viewer=3, prior=1).collect()
    seen = {(u, m) for u, m, _ in drama + comedy}
    lists = {u: [r.movieId for r in sorted(rows, key=lambda r: r["rank"]) if r.userId == u] for u in range(1, 9)}
    assert all(len(set(movies)) == 3 for movies in lists.values())
    assert not {(r.userId, r.movieId) for r in rows} & seen
    assert lists[1][0] == 4 and lists[7][0] == 14
    few = recommend.recommend_movies(recommend.watched_movies(watched), per_viewer=10).where("userId = 1").count()
    assert few == 8 - 3


def test_recommendations_equal_a_ranking_of_all_movies_for_every_viewer(spark):
    """Made-up viewers, some of whom know nearly all movies."""
    rng = random.Random(5)
    movies = {m: rng.choice(["a", "b", "a,b", "c"]) for m in range(25)}
    seen = {user: set(rng.sample(sorted(movies), rng.choice([1, 2, 3, 5, 22]))) for user in range(60)}
    watched = spark.createDataFrame([(u, m, movies[m]) for u in seen for m in seen[u]], "userId long, movieId long, genres string")

    counts = {u: Counter(g for m in seen[u] for g in movies[m].split(",")) for u in seen}
    favourite = {u: min(counts[u], key=lambda g: (-counts[u][g], g)) for u in seen}
    expected = {}
    for user in seen:
        alike = [u for u in seen if favourite[u] == favourite[user]]
        share = lambda m, users: sum(m in seen[u] for u in users)
        score = {m: (share(m, alike) + 4 * share(m, seen) / len(seen)) / (len(alike) + 4) for m in set().union(*seen.values()) - seen[user]}
        expected |= {(user, i + 1): m for i, m in enumerate(sorted(score, key=lambda m: (-score[m], m))[:5])}
    found = recommend.recommend_movies(watched, per_viewer=5, prior=4).collect()
    assert {(r.userId, r["rank"]): r.movieId for r in found} == expected and len(found) == len(expected)


def test_recommendations_reach_movies_that_few_viewers_outside_a_taste_know(spark):
    """Forty dramas have more viewers than any western, yet a friend of westerns gets the western."""
    dramas = [(user, movie, "Drama") for user in range(100, 120) for movie in range(1, 41)]
    westerns = [(user, movie, "Western") for user in range(1, 6) for movie in (50, 51, 52)[: 2 if user == 1 else 3]]
    watched = recommend.watched_movies(spark.createDataFrame(dramas + westerns, "userId long, movieId long, genres string"))
    first = recommend.recommend_movies(watched, per_viewer=2, prior=1).where("userId = 1 AND rank = 1").first()
    assert first.movieId == 52


def test_cube_minutes_are_exact_and_viewers_close(spark, duck, small_tables):
    got = normalised(jobs.audience_cube(spark, small_tables).collect())
    want = normalised(duck.sql(cube.AUDIENCE_CUBE_SQL).fetchall())
    assert [row[:-1] for row in got] == [row[:-1] for row in want]
    assert all(abs(a[-1] - b[-1]) <= 0.05 * b[-1] for a, b in zip(got, want, strict=True))
