"""Loading log files into the warehouse as they arrive, each exactly once.

A load takes the delivered files that no earlier load committed: the whole backlog in one pass over the
log lines, or the next few files in order of first arrival (earliest ``delivered_at``, then smallest
``delivery_id``). Later arrivals of a loaded file are skipped. The load

1. writes its list of files, under a fresh load id, so that arrivals during the load cannot change it,
2. appends the enriched rows of these files, tagged with the id, to the (year, country) folders,
3. commits by recording the id.

``read_warehouse`` returns only rows of committed loads, so a job stopped at any point leaves nothing
visible, and the next load takes the same files again. Nothing is deleted or rewritten, and no list of
files passes through Spark's driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.operators.catalog import CLEAN_CATALOG_SQL
from playback.operators.enrich import enrich_plays
from playback.operators.plays import CLEAN_PLAYS_SQL, clean_plays
from playback.operators.quality import first_deliveries
from playback.plans.warehouse import (
    COMMITTED_LOADS_DIR,
    LOAD_ID,
    LOADED_FILES_DIR,
    append_partitioned_parquet,
    beside_partitions,
    committed_loads,
)
from playback.plans.workspace import path_exists

_FILES_SCHEMA = f"log_file string, first_delivered_at timestamp_ntz, {LOAD_ID} string"


def _listed_files(spark: SparkSession, warehouse_path: str) -> DataFrame:
    path = beside_partitions(warehouse_path, LOADED_FILES_DIR)
    if not path_exists(spark, path):
        return spark.createDataFrame([], _FILES_SCHEMA)
    return spark.read.schema(_FILES_SCHEMA).parquet(path)


def loaded_files(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Files committed to the warehouse so far, with the load that committed them."""
    return _listed_files(spark, warehouse_path).join(committed_loads(spark, warehouse_path), LOAD_ID, "left_semi")


def pending_files(spark: SparkSession, deliveries: DataFrame, warehouse_path: str) -> DataFrame:
    """Delivered files not yet committed, with their first arrival."""
    done = loaded_files(spark, warehouse_path).select("log_file")
    return first_deliveries(deliveries).join(done, "log_file", "left_anti")


def load_arrived_files(
    spark: SparkSession,
    lines: DataFrame,
    deliveries: DataFrame,
    catalog: DataFrame,
    warehouse_path: str,
    max_files: int | None = None,
) -> int:
    """Load all pending files, or the ``max_files`` that arrived first; returns how many were committed."""
    load_id = uuid.uuid4().hex
    pending = pending_files(spark, deliveries, warehouse_path)
    if max_files is not None:
        pending = pending.orderBy("first_delivered_at", "delivery_id").limit(max_files)
    listed = pending.select("log_file", "first_delivered_at", F.lit(load_id).alias(LOAD_ID))
    listed.write.mode("append").parquet(beside_partitions(warehouse_path, LOADED_FILES_DIR))
    files = _listed_files(spark, warehouse_path).where(F.col(LOAD_ID) == load_id)
    loaded = files.count()
    if loaded:
        plays = clean_plays(lines.join(files.select("log_file"), "log_file", "left_semi"))
        rows = enrich_plays(plays, catalog).withColumn(LOAD_ID, F.lit(load_id))
        append_partitioned_parquet(rows, warehouse_path, extra=(LOAD_ID,))
        commit = spark.createDataFrame([(load_id,)], f"{LOAD_ID} string").coalesce(1)
        commit.write.mode("append").parquet(beside_partitions(warehouse_path, COMMITTED_LOADS_DIR))
    return loaded


# Reference SQL (DuckDB, over the input tables) stating what a complete load returns: the
# enriched rows of every line whose file was delivered, NULL and empty partition values as NULL.
INCREMENTAL_WAREHOUSE_LOAD_SQL = f"""WITH lines AS (
  SELECT * FROM server_logs WHERE log_file IN (SELECT log_file FROM log_deliveries)
), plays AS ({CLEAN_PLAYS_SQL.replace("FROM server_logs", "FROM lines")}), catalog AS ({CLEAN_CATALOG_SQL})
SELECT p.userId, p.movieId, p.durationWatched, p.timestamp, c.title, c.genres,
  NULLIF(c.year, '') AS year, NULLIF(c.country, '') AS country
FROM plays p JOIN catalog c ON p.movieId = c.id"""
