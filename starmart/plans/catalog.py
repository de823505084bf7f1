"""Publish stored tables in the session's catalog, so that analysts select them by name.

``DW`` holds the star and ``RAW`` the staging table, as external tables over the
warehouse's files. Publishing moves no data; it is repeated after a refresh, so that new
months and files are found. Each name then points at the latest publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quality import union_all
from starmart.plans.star import STAR_TABLES
from starmart.schemas import MONTH_COLUMN, STAGING_SCHEMA
from starmart.sources.warehouse import Warehouse

STAGING_TABLE = "TRANSACTIONS_STAGING"
#: Tables by namespace, with their columns where the warehouse doesn't know them.
PUBLISHED = {"RAW": {STAGING_TABLE: STAGING_SCHEMA}, "DW": dict.fromkeys(STAR_TABLES)}


def _register(wh: Warehouse, name: str, schema: T.StructType, path: str) -> None:
    spark = wh.spark
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind} table that this warehouse didn't publish")
        # Only the name goes; an external table's files stay.
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by_month = MONTH_COLUMN in schema.names
    partitions = f"PARTITIONED BY ({MONTH_COLUMN})" if by_month else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitions} LOCATION '{path}'")
    if by_month:
        spark.catalog.recoverPartitions(name)


def publish_tables(wh: Warehouse) -> None:
    """Create both namespaces if absent and register their seven tables by name.

    The tables must be stored already. A name that an earlier publication registered is
    replaced; one that holds data of its own is left alone and raises ``ValueError``.
    """
    for namespace, tables in PUBLISHED.items():
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        for table, schema in tables.items():
            _register(wh, f"{namespace}.{table}", schema or wh.schema_of(table), wh.path(table, namespace.lower()))


def store_staging(wh: Warehouse, stg: DataFrame) -> int:
    """Keep text staging rows in the warehouse, in place of earlier ones; returns the rows."""
    return wh.replace(STAGING_TABLE, stg, namespace="raw")


def data_dictionary(wh: Warehouse) -> DataFrame:
    """Every column of the published tables: type, rows of its table and NULLs in it.

    The fact's month column only serves to find files, so it isn't listed. Each table is
    read once, by name.
    """
    parts = []
    for namespace, tables in PUBLISHED.items():
        for table in tables:
            rows = wh.spark.table(f"{namespace}.{table}").drop(MONTH_COLUMN)
            counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in rows.columns])
            entry = lambda f: F.struct(
                F.lit(f.name.upper()).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("row_count"),
                F.col(f"nulls_{f.name}").alias("null_count"),
            )
            entries = counts.select(F.inline(F.array(*map(entry, rows.schema.fields))))
            parts.append(entries.select(F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), "*"))
    return union_all(*parts)
