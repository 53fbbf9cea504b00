"""Running totals that do not put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each of ``values``, its sum up to and including the row, among rows with equal ``keys``.

    Rows are taken in the order of ``bucket``, then of ``order``; both must be such that this is the order wanted. Each task
    sorts one bucket only; what earlier buckets add up to is computed from one row per bucket. ``rows`` are read twice.
    """
    dealt = rows.withColumn("_bucket", bucket)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*[F.col(k) for k in keys] or [F.lit(0)]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        dealt.groupBy(*keys, "_bucket")
        .agg(*[F.sum(v).alias(name) for name, v in values.items()])
        .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_later"), *[F.sum(name).over(before).alias(f"_{name}") for name in values])
        .where(F.col(f"_{next(iter(values))}").isNotNull())  # most groups have a single bucket
    )
    same = F.col("_bucket").eqNullSafe(F.col("_later"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    summed = dealt.select("*", *[F.sum(v).over(upto).alias(f"{name}_here") for name, v in values.items()])
    return summed.join(earlier, same, "left").select(
        *rows.columns, *[(F.col(f"{name}_here") + F.coalesce(f"_{name}", F.lit(0))).cast(summed.schema[f"{name}_here"].dataType).alias(name) for name in values]
    )
