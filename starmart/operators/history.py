"""Reports over time: restated months, period comparisons, and line items without an area.

All of them first reduce the line items to a few figures per group, combined before the
shuffle; windows then run over these small tables only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import NOT_SPECIFIED, is_blank
from starmart.operators.cleaning import project_line_items
from starmart.operators.measures import SQFT_PER_SQM, eligible_for_price, total_value


def _month(date) -> Column:
    return F.trunc(F.col(date).cast("date"), "month")


def month_restatements(stg: DataFrame) -> DataFrame:
    """How the figures of each transaction month grew with the export months.

    A line item is known from the first export that holds its fingerprint. One row per
    transaction month and export month that brought new line items: these, and line items,
    distinct transactions, value and share of the month's line items known by then.
    """
    columns = ("TRANSACTION_NUMBER", "TRANSACTION_DATE", "TRANSACTION_VALUE_AED", "SOURCE_ROW_HASH")
    items = project_line_items(stg, keep=("export_date",)).where(F.col("TRANSACTION_DATE").isNotNull())
    known = items.groupBy(*columns).agg(F.min("export_date").alias("known")).select(
        _month("TRANSACTION_DATE").alias("transaction_month"), _month("known").alias("known_month"), "TRANSACTION_NUMBER", "TRANSACTION_VALUE_AED"
    )
    # Per transaction, so that each counts once, in the first month that knows it.
    per_number = known.groupBy("transaction_month", "TRANSACTION_NUMBER", "known_month").agg(
        F.count(F.lit(1)).alias("items"), F.sum("TRANSACTION_VALUE_AED").alias("value")
    )
    first = F.min("known_month").over(Window.partitionBy("transaction_month", "TRANSACTION_NUMBER"))
    is_new = F.col("TRANSACTION_NUMBER").isNotNull() & (F.col("known_month") == F.col("first"))
    grown = per_number.withColumn("first", first).groupBy("transaction_month", "known_month").agg(
        F.sum("items").alias("new_line_items"), F.count_if(is_new).alias("new_transactions"), F.sum("value").alias("new_value")
    )
    month = Window.partitionBy("transaction_month")
    so_far = month.orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return grown.select(
        "transaction_month",
        "known_month",
        "new_line_items",
        F.sum("new_line_items").over(so_far).alias("line_items"),
        F.sum("new_transactions").over(so_far).alias("transactions"),
        F.sum("new_value").over(so_far).cast("decimal(38,0)").alias("total_value"),
        (F.sum("new_line_items").over(so_far) / F.sum("new_line_items").over(month)).alias("completeness"),
    )


def period_comparison(view: DataFrame, by: str = "AREA_NAME") -> DataFrame:
    """Per group and month with line items: value, year to date, a year ago, growth, and price over 12 months.

    Periods are calendar ranges, so a month without line items adds nothing and no other
    stands in for it.
    """
    priced = lambda c: F.sum(F.when(eligible_for_price(), F.col(c)))
    monthly = view.where(F.col("TRANSACTION_DATE").isNotNull()).groupBy(by, _month("TRANSACTION_DATE").alias("month")).agg(
        total_value().alias("total_value"), priced("TRANSACTION_VALUE_AED").alias("priced_value"), priced("ACTUAL_AREA_SQM").alias("priced_area")
    )
    number = F.year("month") * 12 + F.month("month")
    months = Window.partitionBy(by).orderBy(number)
    year = Window.partitionBy(by, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    over_12 = lambda c: F.sum(c).over(months.rangeBetween(-11, 0)).cast("double")
    year_ago = F.col("value_year_ago")
    return monthly.select(
        by,
        "month",
        "total_value",
        F.sum("total_value").over(year).cast("decimal(38,0)").alias("value_ytd"),
        F.sum("total_value").over(months.rangeBetween(-12, -12)).cast("decimal(38,0)").alias("value_year_ago"),
        F.try_divide(over_12("priced_value"), over_12("priced_area") * F.lit(SQFT_PER_SQM)).alias("price_per_sqft_12m"),
    ).select(
        by, "month", "total_value", "value_ytd", "value_year_ago",
        F.try_divide(F.col("total_value").cast("double") - year_ago.cast("double"), year_ago.cast("double")).alias("yoy_growth"),
        "price_per_sqft_12m",
    )


def missing_areas(stg: DataFrame) -> DataFrame:
    """Line items without an area: the file that brought them first, and the area their project suggests.

    ``fails_gate`` marks those that the quality gate counts, whose area is NULL rather than
    blank. An area is proposed if all other line items of the project agree on it; the
    default project suggests none.
    """
    items = project_line_items(stg, keep=("export_date", "source_file"))
    missing = items.where(is_blank("AREA_NAME")).groupBy(
        "SOURCE_ROW_HASH", "TRANSACTION_NUMBER", "TRANSACTION_DATE", "PROJECT_NAME", F.col("AREA_NAME").isNull().alias("fails_gate")
    )
    found = missing.agg(F.min(F.struct("export_date", "source_file")).alias("first"))
    areas = (
        items.where(~is_blank("AREA_NAME") & (F.col("PROJECT_NAME") != NOT_SPECIFIED))
        .select("PROJECT_NAME", "AREA_NAME")
        .distinct()
        .groupBy("PROJECT_NAME")
        .agg(F.count(F.lit(1)).alias("areas"), F.min("AREA_NAME").alias("area"))
    )
    return found.join(areas, "PROJECT_NAME", "left").select(
        "TRANSACTION_NUMBER",
        "TRANSACTION_DATE",
        "PROJECT_NAME",
        "fails_gate",
        F.col("first.export_date").alias("first_export"),
        F.col("first.source_file").alias("source_file"),
        F.coalesce("areas", F.lit(0)).cast("long").alias("candidate_areas"),
        F.when(F.col("areas") == 1, F.col("area")).alias("proposed_area"),
    )
