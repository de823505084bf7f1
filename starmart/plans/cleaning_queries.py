"""Named queries over the staging table that show each cleaning rule at work.

Each function takes a session and a folder of input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    classify_parking,
    classify_rooms,
    clean_identifier,
    default_if_blank,
    normalize_label,
    safe_number,
    safe_timestamp,
)
from starmart.operators.cleaning import LINE_ITEM_COLUMNS, MEASURES, filter_blank, project_line_items
from starmart.operators.dimensions import DIM_AREA, DIM_PROPERTY_TYPE, DIM_TRANSACTION_TYPE, DIMENSIONS, build_dimension
from starmart.operators.fact import assign_fact_ids, dedup_by_fingerprint
from starmart.operators.lookups import lookup_key
from starmart.operators.merge import new_rows
from starmart.operators.profiling import fingerprint_groups, stack
from starmart.plans.inputs import split_batch, staging

# Deal and area labels that follow the plain label rule.
PLAIN_LABEL_COLUMNS = ("group_en", "procedure_en", "is_offplan_en", "is_free_hold_en", "usage_en", "area_en", "prop_type_en")
DEFAULTED_COLUMNS = ("prop_sb_type_en", "project_en")


def _rule_per_value(stg: DataFrame, column: str, rule, out: str) -> DataFrame:
    return stg.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(column, rule(column).alias(out), "rows")


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw spelling of the area and deal labels with its normalized form."""
    counts = stack(staging(spark, folder), PLAIN_LABEL_COLUMNS).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("column_name", "raw_value", normalize_label("raw_value").alias("normalized"), "rows")


def default_blank_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Subtype and project spellings with their label; blanks become the default member."""
    counts = stack(staging(spark, folder), DEFAULTED_COLUMNS).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("column_name", "raw_value", default_if_blank("raw_value").alias("label"), "rows")


def classify_rooms_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw rooms value with its room label and row count."""
    return _rule_per_value(staging(spark, folder), "rooms_en", classify_rooms, "ROOM_TYPE")


def classify_parking_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw parking value with the text kept on the fact and its row count."""
    return _rule_per_value(staging(spark, folder), "parking", classify_parking, "PARKING")


def clean_transaction_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw transaction number with its trimmed form and row count."""
    return _rule_per_value(staging(spark, folder), "transaction_number", clean_identifier, "TRANSACTION_NUMBER")


def parse_instance_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw date text with its zone-less timestamp (NULL when malformed)."""
    return _rule_per_value(staging(spark, folder), "instance_date", safe_timestamp, "TRANSACTION_DATE")


def parse_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw measure text with its whole-number value (NULL when malformed)."""
    counts = stack(staging(spark, folder), [src for src, _ in MEASURES]).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("column_name", "raw_value", safe_number("raw_value").alias("value"), "rows")


def dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of the five dimensions with its surrogate key."""
    stg = staging(spark, folder)
    parts = [
        build_dimension(stg, spec).select(
            F.lit(spec.short).alias("dimension"), spec.member_text().alias("member"), F.col(spec.key).alias("key")
        )
        for spec in DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each content fingerprint with the number of staging rows under it."""
    return fingerprint_groups(staging(spark, folder))


def line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every staging row cleaned: typed measures, labels, parking and fingerprint."""
    return project_line_items(staging(spark, folder))


def blank_project_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose project is NULL, empty or only spaces, all columns."""
    return filter_blank(staging(spark, folder), "project_en")


DEDUP_COLUMNS = (
    "TRANSACTION_NUMBER",
    "TRANSACTION_DATE",
    "TRANSACTION_VALUE_AED",
    "AREA_NAME",
    "PROJECT_NAME",
    "ROOM_TYPE",
    "PARKING",
    "SOURCE_ROW_HASH",
)


def dedup_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned line item per content fingerprint."""
    # Copies agree on every cleaned column, so only the wanted ones are compared and held.
    return dedup_by_fingerprint(project_line_items(staging(spark, folder)).select(*DEDUP_COLUMNS))


def lookup_area_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Area lookup outcome per cleaned area label: staging rows and whether a key was found."""
    stg = staging(spark, folder)
    items = project_line_items(stg).select("AREA_NAME")
    keyed = lookup_key(items, build_dimension(stg, DIM_AREA), DIM_AREA)
    return keyed.groupBy("AREA_NAME").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("AREA_ID").isNotNull()).alias("matched")
    )


def lookup_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and unmatched staging rows of the two multi-label lookups."""
    stg = staging(spark, folder)
    parts = []
    for name, spec in (("property_type", DIM_PROPERTY_TYPE), ("transaction_type", DIM_TRANSACTION_TYPE)):
        items = project_line_items(stg).select(*spec.attributes)
        keyed = lookup_key(items, build_dimension(stg, spec), spec)
        parts.append(
            keyed.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(spec.key).isNotNull()).alias("matched_rows"),
                F.count_if(F.col(spec.key).isNull()).alias("unmatched_rows"),
            ).select(F.lit(name).alias("lookup"), "rows", "matched_rows", "unmatched_rows")
        )
    return parts[0].unionByName(parts[1])


NEW_FINGERPRINT_COLUMNS = (
    "TRANSACTION_NUMBER",
    "TRANSACTION_DATE",
    "TRANSACTION_VALUE_AED",
    "AREA_NAME",
    "PROJECT_NAME",
    "SOURCE_ROW_HASH",
)


def new_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Batch line items (exported from 2025) whose fingerprint earlier exports lack."""
    initial, batch = split_batch(staging(spark, folder))
    stored = project_line_items(initial).select("SOURCE_ROW_HASH")
    fresh = new_rows(project_line_items(batch), stored, "SOURCE_ROW_HASH")
    return dedup_by_fingerprint(fresh).select(*NEW_FINGERPRINT_COLUMNS)


def assign_new_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Identities for the batch's new fingerprints, continuing above the stored count."""
    initial, batch = split_batch(staging(spark, folder))
    stored = project_line_items(initial).select("SOURCE_ROW_HASH")
    stored_count = stored.distinct().count()
    fresh = new_rows(project_line_items(batch).select("SOURCE_ROW_HASH"), stored, "SOURCE_ROW_HASH")
    return assign_fact_ids(fresh, start=stored_count).select("SOURCE_ROW_HASH", "FACT_ID")


