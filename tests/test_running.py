"""Running totals over groups that are split into buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from playback.operators.running import running_totals


def test_running_totals_cross_buckets(spark):
    rows = spark.range(100).select(F.when(F.col("id") % 2 == 0, F.lit("even")).alias("k"), "id")
    got = running_totals(rows, ["k"], F.floor(F.col("id") / 10), ["id"], {"total": F.col("id")}).collect()
    assert {r.id: r.total for r in got} == {i: sum(range(i % 2, i + 1, 2)) for i in range(100)}
