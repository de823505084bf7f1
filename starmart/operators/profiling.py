"""Profiling of staging and landing tables: the evidence behind the cleaning rules.

Reports over many columns are computed in one pass: the columns are stacked into
``(column_name, value)`` pairs and aggregated together, so eleven label columns
cost one scan and two shuffles, not eleven of each. Every aggregation combines
map-side first, so a label held by a third of the rows does not skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import NOT_SPECIFIED, is_blank, normalize_label
from starmart.operators.cleaning import fingerprint, label
from starmart.operators.dimensions import DIMENSIONS, staging_members
from starmart.operators.quality import union_all


def stack(df: DataFrame, columns, value_name: str = "raw_value", keep=()) -> DataFrame:
    """One row per (input row, column): ``column_name`` and the column's value as text."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name)) for c in columns])
    )
    return df.select(*keep, cells.alias("_cell")).select(*keep, "_cell.column_name", f"_cell.{value_name}")


def value_counts(df: DataFrame, columns) -> DataFrame:
    """``(column_name, raw_value, rows)`` for every value of every column, NULL included."""
    return stack(df, columns).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_rate_profile(df: DataFrame, columns) -> DataFrame:
    """Per column: total rows, non-NULL rows and the NULL percentage (2 places)."""
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in columns])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_total").alias("total_rows"),
            F.col(c).alias("populated"),
            F.round(100 - F.try_divide(F.col(c), F.col("_total")) * 100, 2).cast("double").alias("null_pct"),
        )
        for c in columns
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def blank_counts(df: DataFrame, columns, names) -> DataFrame:
    """One row: NULL-or-blank cells of each column, named by ``names``."""
    return df.agg(*[F.count_if(is_blank(c)).alias(n) for c, n in zip(columns, names)])


def null_counts(df: DataFrame, columns) -> DataFrame:
    """Per column: true NULL count ('' and spaces are values)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def null_summary(df: DataFrame, columns=None, na_values=()) -> DataFrame:
    """NULL count and percentage per column that has NULLs, plus a TOTAL row.

    Only true NULLs count, and texts that equal one of ``na_values`` exactly. An empty table gives just the TOTAL row with 0.
    """
    columns = list(columns or df.columns)

    def missing(c: str) -> Column:
        absent = F.col(c).isNull()
        return absent | F.col(c).cast("string").isin(*na_values) if na_values else absent

    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(missing(c)).alias(c) for c in columns])
    per_col = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("null_count"),
                        F.round(F.try_divide(F.col(c) * 100, F.col("_total")), 2).cast("double").alias("null_pct"),
                    )
                    for c in columns
                ]
            )
        ).alias("r")
    ).select("r.*")
    total = agg.select(
        F.lit("TOTAL").alias("column_name"),
        sum((F.col(c) for c in columns), F.lit(0)).cast("bigint").alias("null_count"),
        F.lit(None).cast("double").alias("null_pct"),
    )
    return per_col.filter(F.col("null_count") > 0).unionByName(total)


def rooms_pattern(c) -> Column:
    """Missing pattern of a rooms cell, case-sensitive and untrimmed for the token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_blank(c), F.lit("True Blank")).when(c == "NA", F.lit("Literal NA")).otherwise(F.lit("Populated"))


def missing_pattern_crosstab(df: DataFrame, rooms_col: str = "rooms_en", type_col: str = "prop_type_en") -> DataFrame:
    """Rooms missing pattern with total, land and unit counts, largest group first."""
    return (
        df.groupBy(rooms_pattern(rooms_col).alias("rooms_pattern"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col(type_col) == "Land").alias("land_rows"),
            F.count_if(F.col(type_col) == "Unit").alias("unit_rows"),
        )
        .orderBy(F.desc("total"), "rooms_pattern")
    )


def key_group_sizes(df: DataFrame, key: str) -> DataFrame:
    """Rows per raw key value (NULL one group), combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def repeated_keys_count(df: DataFrame, key: str, name: str = "repeated_numbers") -> DataFrame:
    """One row: key values held by more than one row (a value on three rows counts once)."""
    return key_group_sizes(df, key).agg(F.count_if(F.col("rows") > 1).alias(name))


def surplus_rows(df: DataFrame, key: str, name: str = "surplus_rows") -> DataFrame:
    """One row: rows beyond the first per key value (a value on three rows counts two)."""
    return key_group_sizes(df, key).agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias(name))


def case_variants(df: DataFrame, raw_col: str, normalized: Column, name: str) -> DataFrame:
    """Normalized values with more than one distinct non-NULL raw spelling."""
    return (
        df.select(normalized.alias(name), F.col(raw_col).alias("_raw"))
        .groupBy(name)
        .agg(F.count_distinct("_raw").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )


def label_variants(df: DataFrame, columns) -> DataFrame:
    """Per label column, normalized values arriving under several raw spellings.

    Stacks the columns, counts each raw spelling once (map-side combined), then
    groups spellings by their normalized form. The NULL group is excluded.
    """
    spellings = value_counts(df, columns).filter(F.col("raw_value").isNotNull())
    return (
        spellings.withColumn("normalized", normalize_label("raw_value"))
        .groupBy("column_name", "normalized")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows"))
        .filter(F.col("spellings") > 1)
    )


def distinct_members(stg: DataFrame) -> DataFrame:
    """Per dimension, the number of distinct cleaned members (NULL parts count)."""
    parts = [
        staging_members(stg, spec).agg(F.count(F.lit(1)).alias("members")).select(
            F.lit(spec.short).alias("dimension"), "members"
        )
        for spec in DIMENSIONS
    ]
    return union_all(*parts)


def fingerprint_groups(stg: DataFrame) -> DataFrame:
    """``(SOURCE_ROW_HASH, staging_rows)``: staging rows under each fingerprint."""
    return stg.groupBy(fingerprint().alias("SOURCE_ROW_HASH")).agg(F.count(F.lit(1)).alias("staging_rows"))


PROFILE_SCHEMA = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())])


def staging_profile(stg: DataFrame) -> DataFrame:
    """The exploratory profile as ``(metric, value)`` rows.

    Three aggregations: one pass for the cell counts, one for transaction-number
    groups and one for the label spellings; all are combined map-side.
    """
    cells = stg.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("nearest_metro_en").alias("populated_metro"),
        F.count("nearest_mall_en").alias("populated_mall"),
        F.count("nearest_landmark_en").alias("populated_landmark"),
        F.count("master_project_en").alias("populated_master_project"),
        F.count_if(is_blank("prop_sb_type_en")).alias("blank_subtype"),
        F.count_if(is_blank("project_en")).alias("blank_project"),
        F.count_if(is_blank("rooms_en")).alias("rooms_true_blank"),
        F.count_if(F.col("rooms_en") == "NA").alias("rooms_literal_na"),
    )
    numbers = key_group_sizes(stg, "transaction_number").agg(
        F.count_if(F.col("rows") > 1).alias("repeated_numbers"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("surplus_rows"),
    )
    spelled = stack(
        stg.select(
            F.col("area_en").alias("area"),
            F.col("project_en").alias("project"),
        ),
        ["area", "project"],
    ).filter(F.col("raw_value").isNotNull()).distinct()
    variants = (
        spelled.withColumn(
            "normalized",
            F.when(F.col("column_name") == "area", normalize_label("raw_value")).otherwise(
                F.when(is_blank("raw_value"), F.lit(NOT_SPECIFIED)).otherwise(normalize_label("raw_value"))
            ),
        )
        .groupBy("column_name", "normalized")
        .agg(F.count(F.lit(1)).alias("spellings"))
        .agg(
            F.count_if((F.col("column_name") == "area") & (F.col("spellings") > 1)).alias("area_variants"),
            F.count_if((F.col("column_name") == "project") & (F.col("spellings") > 1)).alias("project_variants"),
        )
    )
    return union_all(*[_as_metrics(part) for part in (cells, numbers, variants)])


def _as_metrics(one_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into ``(metric, value)`` rows, one per column."""
    return one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in one_row.columns])
        ).alias("r")
    ).select("r.*")


def approx_distinct_by(df: DataFrame, by, col: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values of ``col`` per group (HyperLogLog++), with exact row counts.

    Each group keeps a fixed-size sketch (about 16 KB at rsd 0.01), so memory does
    not grow with the number of distinct values.
    """
    return df.groupBy(*by).agg(
        F.approx_count_distinct(col, rsd).alias("distinct_numbers"), F.count(F.lit(1)).alias("rows")
    )
