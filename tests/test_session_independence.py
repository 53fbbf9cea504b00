"""Results do not depend on the session's ANSI mode, time zone or shuffle partition count."""

from __future__ import annotations

import pytest

from playback.plans import jobs
from row_sets import normalised

SETTINGS = [
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.session.timeZone": "America/New_York"},
    {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
]


@pytest.mark.parametrize("settings", SETTINGS)
def test_same_results_under_other_settings(spark, small_tables, settings):
    names = ["clean_plays", "clean_catalog", "play_gaps", "late_plays"]
    expected = {n: normalised(getattr(jobs, n)(spark, small_tables).collect()) for n in names}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for n in names:
            assert normalised(getattr(jobs, n)(spark, small_tables).collect()) == expected[n], n
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
