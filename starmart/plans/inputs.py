"""Input tables of a folder of exports, read with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import LANDING_SCHEMA, STAGING_SCHEMA

EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz"
ACCESS_GRANTS_SCHEMA = "principal string, area_en string, granted_at timestamp_ntz"

# First export day of the refresh batch in the split-load scenarios: rows exported
# before it form the initial build, the rest arrive as one refresh.
DEFAULT_BATCH_START = dt.date(2025, 1, 1)


def _table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """Text staging rows: the 22 export columns as text plus export_date and source_file."""
    return _table(spark, folder, "deal_staging", STAGING_SCHEMA)


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the raw export files."""
    return _table(spark, folder, "export_lines", EXPORT_LINES_SCHEMA)


def landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The typed landing table as loaded so far."""
    return _table(spark, folder, "landing_rows", LANDING_SCHEMA)


def access_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Row-security bridge: areas granted to each principal."""
    return _table(spark, folder, "access_grants", ACCESS_GRANTS_SCHEMA)


def split_batch(stg: DataFrame, batch_start=DEFAULT_BATCH_START):
    """``(initial, batch)``: rows exported before ``batch_start``, and the rest."""
    before = F.col("export_date") < F.lit(batch_start)
    return stg.filter(before), stg.filter(~before)
