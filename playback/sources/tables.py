"""Readers for the job's inputs.

The inputs are kept as tables of text: log lines with the file they came from,
catalog CSV lines with their file, and the arrival log of log files. Each reader
declares its schema, so nothing is inferred and Parquet scans prune columns and
take pushed-down filters. Plain text and CSV files are read too, for callers
that hold the raw files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.schemas import (
    CATALOG_LINE_SCHEMA,
    DELIVERY_SCHEMA,
    LOG_LINE_SCHEMA,
    RAW_CATALOG_SCHEMA,
)

LOG_TABLE = "server_logs"
CATALOG_TABLE = "movie_catalog"
DELIVERY_TABLE = "log_deliveries"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines as ``line_id, log_file, value`` from a Parquet table."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(path)


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Catalog CSV text lines as ``record_id, catalog_file, value`` from a Parquet table."""
    return spark.read.schema(CATALOG_LINE_SCHEMA).parquet(path)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Arrivals of log files as ``delivery_id, log_file, host, delivered_at``."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files, one row per line, with the file each line came from."""
    return spark.read.text(path).select(F.col("value"), F.input_file_name().alias("log_file"))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalog CSV files with a header: the six fields as text, bound by position.

    Spark's CSV reader pads short records with NULL and drops extra fields; empty
    fields are NULL. Malformed ids are filtered later, by ``clean_catalog_fields``,
    so the rows kept never depend on which columns a query reads.
    """
    return (
        spark.read.schema(RAW_CATALOG_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(path)
    )
