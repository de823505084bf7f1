"""Named profiling queries over the staging table: the evidence for the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import default_if_blank, normalize_label, safe_timestamp
from starmart.operators import profiling, reports
from starmart.plans.inputs import staging

# Sparse columns dropped from the fact.
SPARSE_COLUMNS = ("nearest_metro_en", "nearest_mall_en", "nearest_landmark_en", "master_project_en")
# Labels without a default member: a NULL here makes an orphan fact row.
NO_DEFAULT_COLUMNS = ("group_en", "procedure_en", "is_offplan_en", "is_free_hold_en", "usage_en", "area_en")
# Label columns reviewed for spelling variants.
VARIANT_COLUMNS = (
    "group_en",
    "procedure_en",
    "is_offplan_en",
    "is_free_hold_en",
    "usage_en",
    "area_en",
    "prop_type_en",
    "prop_sb_type_en",
    "rooms_en",
    "parking",
    "project_en",
)
SAMPLE_COLUMNS = ("transaction_number", "instance_date", "area_en", "trans_value", "project_en", "export_date")


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of staging, repeats included."""
    return profiling.row_count(staging(spark, folder))


def null_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Population and NULL percentage of the sparse location and master-project columns."""
    return profiling.null_rate_profile(staging(spark, folder), SPARSE_COLUMNS)


def blank_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Blank-or-NULL subtype and project cells, which get the default member."""
    return profiling.blank_counts(
        staging(spark, folder), ["prop_sb_type_en", "project_en"], ["blank_subtype", "blank_project"]
    )


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """True NULL counts of the labels that have no default member."""
    return profiling.null_counts(staging(spark, folder), NO_DEFAULT_COLUMNS)


def rooms_missing_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms missing pattern by property type, largest first."""
    return profiling.missing_pattern_crosstab(staging(spark, folder))


def repeated_transaction_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction numbers on more than one staging row."""
    return profiling.repeated_keys_count(staging(spark, folder), "transaction_number")


def surplus_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first per raw transaction number."""
    return profiling.surplus_rows(staging(spark, folder), "transaction_number")


def area_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized areas spelled more than one way."""
    return profiling.case_variants(staging(spark, folder), "area_en", normalize_label("area_en"), "AREA_NAME")


def project_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized projects (default member included) spelled more than one way."""
    return profiling.case_variants(
        staging(spark, folder), "project_en", default_if_blank("project_en"), "PROJECT_NAME"
    )


def null_summary(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and percentage of each staging column with NULLs, plus the total."""
    return profiling.null_summary(staging(spark, folder))


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten staging rows, for a first look."""
    return staging(spark, folder).select(*SAMPLE_COLUMNS).limit(10)


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory profile as named figures."""
    return profiling.staging_profile(staging(spark, folder))


def label_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every label column's normalized values with several raw spellings."""
    return profiling.label_variants(staging(spark, folder), VARIANT_COLUMNS)


def approx_distinct_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct transaction numbers per area and year, with exact row counts."""
    stg = staging(spark, folder).select(
        normalize_label("area_en").alias("AREA_NAME"),
        F.year(safe_timestamp("instance_date")).alias("year"),
        F.trim("transaction_number").alias("_number"),
    )
    return profiling.approx_distinct_by(stg, ["AREA_NAME", "year"], "_number")


def corrected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Same-dated transaction records that arrived with differing content."""
    return reports.corrected_records(staging(spark, folder))


def late_arrivals_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per export day: late rows, unparsed dates and fingerprints new to the warehouse."""
    return reports.late_arrivals(staging(spark, folder))
