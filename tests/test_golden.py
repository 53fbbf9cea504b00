"""Hand-checked results on a small log and catalog that cover every parsing and gap rule."""

from __future__ import annotations

import pytest

from playback.operators.binge import longest_binge_streak, play_gaps, top_binge_watchers
from playback.operators.catalog import clean_catalog, rejected_catalog_records
from playback.operators.enrich import enrich_plays
from playback.operators.genres import top_genres
from playback.operators.plays import clean_plays, rejected_log_lines
from playback.plans import jobs
from playback.schemas import CATALOG_LINE_SCHEMA, LOG_LINE_SCHEMA

# Made-up log lines for the test: plays, gaps of exactly 0 and 20 minutes, an overlap,
# an impossible date, wrong labels and every kind of unreadable field.
LOG = [
    "[INFO] 2026-01-05 18:00:00|User:1|Play:Movie_1|Dur:40",
    "[INFO] 2026-01-05 18:50:00|User:1|Play:Movie_2|Dur:30",
    "[INFO] 2026-01-05 19:20:00|User:1|Play:Movie_3|Dur:10",
    "[INFO] 2026-01-05 19:50:00|User:1|Play:Movie_1|Dur:20",
    "[INFO] 2026-01-05 20:29:59|User:1|Play:Movie_2|Dur:60",
    "[INFO] 2026-01-05 21:00:00|User:1|Play:Movie_4|Dur:5",
    "[INFO] 2026-01-05 21:05:01|User:1|Play:Movie_6|Dur:15",
    "[INFO] 2025-12-31 23:00:00|User:2|Play:Movie_1|Dur:55",
    "[INFO] 2026-01-01 00:05:00|User:2|Play:Movie_7|Dur:40.9",
    "[INFO] 2026-01-06 10:00:00|User:3|Play:Movie_1|Dur:30",
    "[INFO] 2026-01-06 10:35:00|User:3|Play:Movie_99|Dur:30",
    "[INFO] 2026-01-06 11:10:00|User:3|Play:Movie_8|Dur:25",
    "[INFO] 2026-02-30 10:00:00|User:4|Play:Movie_2|Dur:7",
    "[INFO] 2026-01-07 09:00:00|Acct:5|Seen:Show_3|Len:-5|x",
    "[INFO] 2026-01-07 09:00:00|User:6|Play:Movie_5|Dur:10",
    "[ERROR] 2026-01-07 09:00:00|User:7|Play:Movie_1|Dur:10",
    "[WARN] buffer underrun",
    "[info] 2026-01-07 09:00:00|User:7|Play:Movie_1|Dur:10",
    "[INFO] 2026-01-07 09:00:00|User:7|Play:Movie_1",
    "[INFO] 2026-01-07 09:00:00|User:abc|Play:Movie_1|Dur:10",
    "[INFO] 2026-01-07 09:00:00|User:7|Play:Movie1|Dur:10",
    "[INFO] 2026-01-07 09:00:00|User:7|Play:Movie_1|Dur:",
]

# Made-up catalog CSV for the test: a quoted comma, a missing genre, a bad id, an empty id,
# a short and a long record, a repeated id and a blank line.
CATALOG = [
    "id,title,genres,subscription_price,release_date,country",
    "1,Alpha,Action|Drama,$9.99,2024-03-01,US",
    '2,"Beta, The",Comedy,$4.50,2025-07-15,ES',
    "3,Gamma,,free,invalid-date,ES",
    '4,Delta,Drama| Noir|Drama,"$1,299.00",,',
    "x5,Bad Id,Action,$1.00,2024-01-01,US",
    ",No Id,Action,$1.00,2024-01-01,US",
    "6,Short,Comedy",
    "7,Long,Action,$2.00,01/02/2024,MX,extra",
    "8,Twin A,Comedy,$3.00,2024-01-01,US",
    "8,Twin B,Comedy,$3.00,2024-01-01,US",
    "",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, "logs/a.txt", v) for i, v in enumerate(LOG)], LOG_LINE_SCHEMA)


@pytest.fixture(scope="module")
def catalog_lines(spark):
    return spark.createDataFrame([(i, "catalog/a.csv", v) for i, v in enumerate(CATALOG)], CATALOG_LINE_SCHEMA)


@pytest.fixture(scope="module")
def enriched(lines, catalog_lines):
    return enrich_plays(clean_plays(lines), clean_catalog(catalog_lines))


def test_clean_plays(lines):
    plays = clean_plays(lines).collect()
    assert len(plays) == 15
    by_user = {(r.userId, r.movieId): r for r in plays}
    assert by_user[(2, 7)].durationWatched == 40  # fraction truncated
    assert by_user[(5, 3)].durationWatched == -5  # labels unchecked, negatives kept
    assert by_user[(4, 2)].timestamp == "2026-02-30 10:00:00"


def test_rejected_lines_partition_the_log(lines):
    reasons = {r.line_id: r.reason for r in rejected_log_lines(lines).collect()}
    assert reasons == {15: "level", 16: "level", 17: "level", 18: "duration", 19: "user", 20: "movie", 21: "duration"}
    assert len(reasons) + clean_plays(lines).count() == len(LOG)


def test_clean_catalog(catalog_lines):
    rows = {(r.id, r.title): r for r in clean_catalog(catalog_lines).collect()}
    assert len(rows) == 9
    assert rows[(2, "Beta, The")].subscription_price == 4.5
    assert rows[(3, "Gamma")].genres == "Unknown" and rows[(3, "Gamma")].year == "ERROR"
    assert rows[(4, "Delta")].genres == "Drama, Noir,Drama" and rows[(4, "Delta")].subscription_price is None
    assert rows[(None, "No Id")].year == "2024"
    assert rows[(7, "Long")].year == "01/02/2024" and rows[(7, "Long")].country == "MX"
    assert rows[(6, "Short")].country is None


def test_strict_catalog_drops_wrong_field_counts(catalog_lines):
    ids = sorted(r.id for r in clean_catalog(catalog_lines, strict=True).collect() if r.id is not None)
    assert ids == [1, 2, 3, 4, 8, 8]


def test_catalog_result_does_not_depend_on_columns_read(catalog_lines):
    catalog = clean_catalog(catalog_lines)
    assert catalog.select("id").count() == catalog.count() == catalog.select("title", "subscription_price").count()


def test_rejected_catalog_records(catalog_lines):
    rows = {r.record_id: (r.reason, r.fields) for r in rejected_catalog_records(catalog_lines).collect()}
    assert rows == {5: ("bad_id", 6), 11: ("empty", 0)}


def test_enrich_and_genres(enriched):
    assert enriched.count() == 14
    assert [tuple(r) for r in top_genres(enriched).collect()] == [
        ("Comedy", 162), ("Action", 130), ("Drama", 100), (" Noir", 5), ("Unknown", 5)
    ]


def test_binge_watchers(enriched):
    assert [tuple(r) for r in top_binge_watchers(enriched).collect()] == [(1, 3), (2, 1)]


def test_gaps_at_the_bounds(enriched):
    gaps = {(r.userId, r.timestamp): r for r in play_gaps(enriched).collect()}
    assert gaps[(1, "2026-01-05 19:20:00")].gap_minutes == 0.0 and not gaps[(1, "2026-01-05 19:20:00")].is_binge
    assert gaps[(1, "2026-01-05 19:50:00")].gap_minutes == 20.0 and not gaps[(1, "2026-01-05 19:50:00")].is_binge
    assert gaps[(1, "2026-01-05 21:05:01")].is_binge  # only the previous row matters
    assert gaps[(3, "2026-01-06 11:10:00")].gap_minutes == 40.0  # the unknown movie is not in between
    assert gaps[(4, "2026-02-30 10:00:00")].start_seconds is None


def test_streaks(enriched):
    rows = {r.userId: (r.streaks, r.longest_streak) for r in longest_binge_streak(enriched).collect()}
    assert rows == {1: (3, 1), 2: (1, 1)}  # lines 2, 5 and 7 are separate runs


@pytest.mark.parametrize("bucket_chars", [4, 10, 13, 16, 19])
def test_gaps_do_not_depend_on_bucket_size(enriched, bucket_chars):
    expected = sorted(tuple(r) for r in play_gaps(enriched).collect())
    assert sorted(tuple(r) for r in play_gaps(enriched, bucket_chars=bucket_chars).collect()) == expected


def test_same_second_plays_and_copies(spark):
    # Made-up plays: three copies of one play and two plays starting in the same second.
    rows = [
        (9, 1, 30, "2026-01-01 10:00:00", "t", "g", "2020", "US"),
        (9, 1, 30, "2026-01-01 10:00:00", "t", "g", "2020", "US"),
        (9, 1, 30, "2026-01-01 10:00:00", "t", "g", "2020", "US"),
        (9, 2, 5, "2026-01-01 10:40:00", "t", "g", "2020", "US"),
        (9, 3, 5, "2026-01-01 10:40:00", "t", "g", "2020", "US"),
    ]
    df = spark.createDataFrame(rows, "userId long, movieId long, durationWatched long, timestamp string, "
                               "title string, genres string, year string, country string")
    gaps = sorted(((r.movieId, r.gap_minutes) for r in play_gaps(df).collect()), key=lambda g: (g[0], g[1] or 0.0))
    assert gaps == [(1, -30.0), (1, -30.0), (1, None), (2, 10.0), (3, -5.0)]


def test_stage_row_counts(spark, lines, catalog_lines, scratch_dir):
    """Movie 8 has two records, so its play is enriched twice; movies 5 and 99 have none."""
    lines.write.parquet(f"{scratch_dir}/server_logs.parquet")
    catalog_lines.write.parquet(f"{scratch_dir}/movie_catalog.parquet")
    counts = {r.stage: r.row_count for r in jobs.stage_row_counts(spark, scratch_dir).collect()}
    assert counts == {"plays": 15, "catalog": 9, "enriched": 14, "genres": 5, "binge_users": 2}
