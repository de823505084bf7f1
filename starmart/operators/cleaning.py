"""Cleaning: from text staging rows to typed, normalized line items.

Every rule is declared once here (or in the dimension specs it shares with), so the
dimension build, the fact lookups and the merges cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    classify_parking,
    classify_rooms,
    clean_identifier,
    default_if_blank,
    is_blank,
    normalize_label,
    row_fingerprint,
    safe_number,
    safe_timestamp,
)
from starmart.schemas import MONTH_COLUMN

# Text measures and the fact columns they become.
MEASURES = (
    ("trans_value", "TRANSACTION_VALUE_AED"),
    ("procedure_area", "PROCEDURE_AREA_SQM"),
    ("actual_area", "ACTUAL_AREA_SQM"),
    ("total_buyer", "TOTAL_BUYERS"),
    ("total_seller", "TOTAL_SELLERS"),
)

# Normalized labels of a line item: output name and the rule over staging.
LABEL_RULES = {
    "AREA_NAME": lambda: normalize_label("area_en"),
    "PROPERTY_TYPE": lambda: normalize_label("prop_type_en"),
    "PROPERTY_SUBTYPE": lambda: default_if_blank("prop_sb_type_en"),
    "TRANSACTION_GROUP": lambda: normalize_label("group_en"),
    "PROCEDURE_NAME": lambda: normalize_label("procedure_en"),
    "IS_OFFPLAN": lambda: normalize_label("is_offplan_en"),
    "IS_FREEHOLD": lambda: normalize_label("is_free_hold_en"),
    "USAGE_TYPE": lambda: normalize_label("usage_en"),
    "ROOM_TYPE": lambda: classify_rooms("rooms_en"),
    "PROJECT_NAME": lambda: default_if_blank("project_en"),
}

# Fingerprint inputs in order: (staging column, treatment). 'trim' keeps case,
# 'raw' is the exact text, 'label' is trim and upper-case. Rooms and parking use
# the plain label rule here, not their missing-value classes, and subtype and
# project are not defaulted, so NULL and '' stay apart.
FINGERPRINT_INPUTS = (
    ("transaction_number", "trim"),
    ("instance_date", "raw"),
    ("group_en", "label"),
    ("procedure_en", "label"),
    ("is_offplan_en", "label"),
    ("is_free_hold_en", "label"),
    ("usage_en", "label"),
    ("area_en", "label"),
    ("trans_value", "raw"),
    ("procedure_area", "raw"),
    ("actual_area", "raw"),
    ("rooms_en", "label"),
    ("parking", "label"),
    ("total_buyer", "raw"),
    ("total_seller", "raw"),
    ("prop_type_en", "label"),
    ("prop_sb_type_en", "label"),
    ("project_en", "label"),
)

_TREATMENTS = {"trim": clean_identifier, "raw": F.col, "label": normalize_label}

# Columns profiled but not carried to the fact (too sparse).
DROPPED_COLUMNS = ("nearest_metro_en", "nearest_mall_en", "nearest_landmark_en", "master_project_en")

LINE_ITEM_COLUMNS = (
    "TRANSACTION_NUMBER",
    "TRANSACTION_DATE",
    *(m for _, m in MEASURES),
    "PARKING",
    "AREA_NAME",
    "PROPERTY_TYPE",
    "PROPERTY_SUBTYPE",
    "TRANSACTION_GROUP",
    "PROCEDURE_NAME",
    "IS_OFFPLAN",
    "IS_FREEHOLD",
    "USAGE_TYPE",
    "ROOM_TYPE",
    "PROJECT_NAME",
    "SOURCE_ROW_HASH",
)


def fingerprint() -> Column:
    """Content fingerprint of a staging row (32 hex digits)."""
    return row_fingerprint(*[_TREATMENTS[t](c) for c, t in FINGERPRINT_INPUTS])


def label(name: str) -> Column:
    """The cleaning rule of one line-item label, over staging columns."""
    return LABEL_RULES[name]()


def month_key(ts) -> Column:
    """Physical month partition value: yyyymm, or 0 for an unknown date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def project_line_items(stg: DataFrame, measure_scale: int = 0, keep=()) -> DataFrame:
    """Apply every cleaning rule in one projection; staging repeats are kept.

    Unused outputs are pruned by the optimizer, so callers that need only a few
    labels read only the staging columns behind them. ``keep`` names staging
    columns carried through unchanged.
    """
    return stg.select(
        clean_identifier("transaction_number").alias("TRANSACTION_NUMBER"),
        safe_timestamp("instance_date").alias("TRANSACTION_DATE"),
        *[safe_number(src, scale=measure_scale).alias(dst) for src, dst in MEASURES],
        classify_parking("parking").alias("PARKING"),
        *[label(n).alias(n) for n in LINE_ITEM_COLUMNS if n in LABEL_RULES],
        fingerprint().alias("SOURCE_ROW_HASH"),
        *keep,
    )


def with_month(items: DataFrame, date_col: str = "TRANSACTION_DATE") -> DataFrame:
    return items.withColumn(MONTH_COLUMN, month_key(date_col))


def filter_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, empty or only spaces."""
    return df.filter(is_blank(column))
