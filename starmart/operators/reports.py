"""Operational reports over staging and the fact: month slices, corrections, late data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean_identifier, safe_timestamp
from starmart.operators.cleaning import fingerprint
from starmart.schemas import FACT_COLUMNS, MONTH_COLUMN


def month_bounds(year: int, month: int):
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def month_slice(fact: DataFrame, year: int, month: int) -> DataFrame:
    """All fact columns for one calendar month; NULL dates fall out.

    Filters on the month partition column (partition pruning) and on a half-open
    timestamp range (pushed to the Parquet scan), never on ``year()``/``month()``.
    """
    start, end = month_bounds(year, month)
    in_month = (
        (F.col(MONTH_COLUMN) == year * 100 + month)
        & (F.col("TRANSACTION_DATE") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("TRANSACTION_DATE") < F.lit(end).cast("timestamp_ntz"))
    )
    return fact.filter(in_month).select(*FACT_COLUMNS)


def multi_line_transactions(fact: DataFrame) -> DataFrame:
    """Transaction numbers on more than one fact row, with line count, value and areas."""
    return (
        fact.filter(F.col("TRANSACTION_NUMBER").isNotNull())
        .groupBy("TRANSACTION_NUMBER")
        .agg(
            F.count(F.lit(1)).alias("line_items"),
            F.sum("TRANSACTION_VALUE_AED").cast("decimal(38,0)").alias("total_value"),
            F.count_distinct("AREA_ID").alias("areas"),
        )
        .filter(F.col("line_items") > 1)
    )


def corrected_records(stg: DataFrame) -> DataFrame:
    """(number, date text) groups arriving with more than one fingerprint.

    ``versions`` counts distinct fingerprints and ``batches`` distinct export days.
    Distinct (group, fingerprint) pairs are formed map-side first.
    """
    keyed = stg.select(
        clean_identifier("transaction_number").alias("transaction_number"),
        F.col("instance_date"),
        fingerprint().alias("_fp"),
        F.col("export_date"),
    )
    return (
        keyed.groupBy("transaction_number", "instance_date")
        .agg(F.count_distinct("_fp").alias("versions"), F.count_distinct("export_date").alias("batches"))
        .filter(F.col("versions") > 1)
    )


def late_arrivals(stg: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per export day: rows, late rows, unparsed dates and fingerprints new to the warehouse.

    A fingerprint is new on the first export day that holds it, so new fingerprints
    per day are counted by each fingerprint's first day: one aggregation on the
    fingerprint, no per-day comparison with all earlier days.
    """
    parsed = stg.select(
        "export_date", safe_timestamp("instance_date").alias("_ts"), fingerprint().alias("_fp")
    )
    cutoff = F.col("export_date").cast("timestamp_ntz") - F.make_dt_interval(F.lit(late_after_days))
    per_day = parsed.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ts").isNotNull() & (F.col("_ts") < cutoff)).alias("late_rows"),
        F.count_if(F.col("_ts").isNull()).alias("unparsed_dates"),
    )
    first_day = parsed.groupBy("_fp").agg(F.min("export_date").alias("export_date"))
    new_per_day = first_day.groupBy("export_date").agg(F.count(F.lit(1)).alias("new_fingerprints"))
    return per_day.join(new_per_day, "export_date", "left").select(
        "export_date",
        "rows",
        "late_rows",
        "unparsed_dates",
        F.coalesce("new_fingerprints", F.lit(0)).cast("bigint").alias("new_fingerprints"),
    )


def approx_quartiles(view: DataFrame, by: str, value: str = "TRANSACTION_VALUE_AED", accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles per group, with the exact count of values.

    A group whose values are all NULL has NULL percentiles and a count of 0.

    Each group keeps a bounded quantile summary (rank error at most 1/accuracy of the
    group size), merged map-side; values are never collected per group.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    vtype = view.schema[value].dataType
    return (
        view.groupBy(by)
        .agg(q.alias("_q"), F.count(value).alias("values_counted"))
        .select(
            by,
            F.col("_q")[0].cast(vtype).alias("q1"),
            F.col("_q")[1].cast(vtype).alias("median"),
            F.col("_q")[2].cast(vtype).alias("q3"),
            "values_counted",
        )
    )
