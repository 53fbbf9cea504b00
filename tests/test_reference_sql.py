"""Every job with a reference SQL statement returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from playback.operators import  binge, genres, plays, quality
from playback.plans import jobs

ORDERED = {
    "top_genres": genres.TOP_GENRES_SQL,
    "top10_genres": genres.TOP10_GENRES_SQL,
    "top_binge_watchers": binge.TOP_BINGE_WATCHERS_SQL,
    "top10_binge_watchers": binge.TOP10_BINGE_WATCHERS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rankings_match_in_order(spark, duck, small_tables, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, small_tables).collect()]
    assert got == [tuple(r) for r in duck.sql(ORDERED[name]).fetchall()]
    assert got, "a ranking over the whole input is never empty"
