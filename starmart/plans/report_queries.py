"""Named reporting queries over the star view: KPIs, slices, drill-through, row security."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history, measures, price_index, reports
from starmart.operators.dimensions import DIM_PROPERTY_TYPE
from starmart.plans.inputs import access_grants, staging
from starmart.plans.star import build_star, line_item_view, star_frames
from starmart.session import new_run_dir
from starmart.sources.warehouse import Warehouse

# Slicer selections of the headline cards.
SLICE_USAGE = ("RESIDENTIAL",)
SLICE_OFFPLAN = ("OFF-PLAN", "READY")
SLICE_YEARS = (2023, 2024, 2025)
# The aggregate cell behind the drill-through: the busiest area in March 2024.
DRILL_AREA = "HARBOR QUARTER"
DRILL_FROM, DRILL_TO = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


PRICED = ("TRANSACTION_VALUE_AED", "ACTUAL_AREA_SQM")
COUNTED = ("TRANSACTION_NUMBER",)


def _view(spark: SparkSession, folder: str, columns=None, extra=()) -> DataFrame:
    """The star view with only the ``columns`` that a report uses; all by default."""
    return line_item_view(staging(spark, folder), extra=extra, columns=columns)


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact joined to its five dimensions, orphans kept."""
    wh = Warehouse(spark, new_run_dir(spark, "view"))
    build_star(staging(spark, folder), wh)
    return measures.star_view(wh.fact(), wh.dimensions())


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures per area."""
    out = measures.headline_kpis(_view(spark, folder, ("AREA_NAME", *COUNTED, *PRICED)), ["AREA_NAME"])
    return out.select("AREA_NAME", "total_value", "line_items", "transactions", "price_per_sqft")


def total_value_by_member(spark: SparkSession, folder: str) -> DataFrame:
    """Total value and line items per property type and subtype."""
    by = ["PROPERTY_TYPE", "PROPERTY_SUBTYPE"]
    return measures.total_value_by(_view(spark, folder, (*by, "TRANSACTION_VALUE_AED")), by)


def avg_price_per_sqft(spark: SparkSession, folder: str) -> DataFrame:
    """Price per square foot by rooms type over eligible line items."""
    return measures.avg_price_per_sqft_by(_view(spark, folder, ("ROOM_TYPE", *PRICED)), ["ROOM_TYPE"])


def transaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Line items and distinct transactions per transaction group and year."""
    view = _view(spark, folder, ("TRANSACTION_GROUP", "TRANSACTION_DATE", *COUNTED)).withColumn("year", F.year("TRANSACTION_DATE"))
    return measures.transaction_counts_by(view, ["TRANSACTION_GROUP", "year"])


def slice_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline cards for residential off-plan and ready deals, 2023 to 2025."""
    columns = ("USAGE_TYPE", "IS_OFFPLAN", "TRANSACTION_DATE", *COUNTED, *PRICED)
    view = _view(spark, folder, columns).withColumn("year", F.year("TRANSACTION_DATE"))
    filters = {"USAGE_TYPE": SLICE_USAGE, "IS_OFFPLAN": SLICE_OFFPLAN, "year": SLICE_YEARS}
    out = measures.slice_kpis(view, filters, ["IS_OFFPLAN", "year"])
    return out.select("IS_OFFPLAN", "year", "total_value", "price_per_sqft", "line_items", "transactions")


def drill_through(spark: SparkSession, folder: str) -> DataFrame:
    """Line items behind the hot area's March 2024 cell."""
    return measures.drill_through(_view(spark, folder), {"AREA_NAME": DRILL_AREA}, DRILL_FROM, DRILL_TO).drop(
        "TRANSACTION_GROUP", "PROCEDURE_NAME", "IS_OFFPLAN", "IS_FREEHOLD", "USAGE_TYPE"
    )


def row_security(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows each principal may see through the area grants."""
    columns = (*COUNTED, "TRANSACTION_DATE", "TRANSACTION_VALUE_AED", "AREA_NAME", "SOURCE_ROW_HASH")
    rows = _view(spark, folder, columns)
    secured = measures.row_security(rows, access_grants(spark, folder))
    return secured.select(
        "principal", "TRANSACTION_NUMBER", "TRANSACTION_DATE", "TRANSACTION_VALUE_AED", "AREA_NAME", "SOURCE_ROW_HASH"
    )


def secured_area_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-principal totals under row security."""
    return measures.secured_kpis(_view(spark, folder, ("AREA_NAME", *COUNTED, "TRANSACTION_VALUE_AED")), access_grants(spark, folder))


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Proper-case display form of area and project labels."""
    dims, _ = star_frames(staging(spark, folder), with_ids=False)
    return measures.display_labels(dims)


def monthly_area_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly line items, transactions and value per area."""
    return measures.monthly_trend(_view(spark, folder, ("AREA_NAME", *COUNTED, "TRANSACTION_DATE", "TRANSACTION_VALUE_AED")), ["AREA_NAME"])


def top_projects_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten projects with the highest total value, default member excluded."""
    return measures.top_by_value(_view(spark, folder, ("PROJECT_NAME", "TRANSACTION_VALUE_AED")), "PROJECT_NAME", 10)


def multi_line_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with several line items in the fact."""
    _, fact = star_frames(staging(spark, folder), with_ids=False)
    return reports.multi_line_transactions(fact)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate value quartiles per property type."""
    view = _view(spark, folder, (DIM_PROPERTY_TYPE.attributes[0], "TRANSACTION_VALUE_AED"))
    return reports.approx_quartiles(view, DIM_PROPERTY_TYPE.attributes[0])


def kpi_measure_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The full set of dashboard measures per area."""
    return measures.measure_catalog(_view(spark, folder, extra=("TOTAL_BUYERS", "TOTAL_SELLERS")))


def price_bands_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each area's eligible line items in fixed price-per-sqft bands."""
    return measures.price_bands(_view(spark, folder, ("AREA_NAME", *PRICED)), ["AREA_NAME"])


def quarterly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price index per quarter, adjusted for the mix of areas, property types and room counts."""
    columns = ("TRANSACTION_DATE", "AREA_NAME", "PROPERTY_TYPE", "PROPERTY_SUBTYPE", "ROOM_TYPE", *PRICED)
    return price_index.quarterly_price_index(_view(spark, folder, columns))


def month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each transaction month's figures grew as later exports brought late records."""
    return history.month_restatements(staging(spark, folder))


def period_comparison_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Year to date, a year earlier, growth and twelve-month price per area and month."""
    return history.period_comparison(_view(spark, folder, ("AREA_NAME", "TRANSACTION_DATE", *PRICED)))


def missing_area_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Line items without an area, the file to correct and the area their project suggests."""
    return history.missing_areas(staging(spark, folder))
