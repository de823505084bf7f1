"""Named queries of the export loader: parsing, typing, quarantine and load accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.profiling import null_summary
from starmart.plans.inputs import export_lines, landing_rows
from starmart.schemas import EXPORT_COLUMNS, LANDING_SCHEMA
from starmart.session import new_run_dir
from starmart.sources import export_csv, landing
from starmart.sources.warehouse import Warehouse

LATEST_COLUMNS = ("transaction_number", "instance_date", "area_en", "trans_value", "rooms_en", "parking")


def read_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """22-field export lines as text staging records, with their file name."""
    return export_csv.read_export_lines(export_lines(spark, folder))


def load_typed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted export records converted to the landing types."""
    return landing.accepted_landing(landing.judged_lines(export_lines(spark, folder)))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that cannot be loaded, with the reason."""
    return landing.rejected(landing.judged_lines(export_lines(spark, folder))).drop("error")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per file and reason."""
    return landing.quarantine_summary(landing.rejected(landing.judged_lines(export_lines(spark, folder))))


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, records, header width and bytes of each export file."""
    return export_csv.file_summary(export_lines(spark, folder))


def precheck_export(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-load check of each export file; never blocks a load."""
    return export_csv.precheck(export_lines(spark, folder))


def _seeded_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse whose landing table starts as the existing landing rows."""
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.ensure_namespaces()
    landing.write_landing(wh, landing_rows(spark, folder), "existing")
    return wh


def load_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export files into the landing table; counts per file."""
    wh = _seeded_warehouse(spark, folder, "load")
    result = landing.load_lines(export_lines(spark, folder), wh, "export-load")
    return result["report"]


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows before and after loading the export files, beside records parsed."""
    wh = _seeded_warehouse(spark, folder, "reconcile")
    r = landing.load_lines(export_lines(spark, folder), wh, "export-load")
    schema = "rows_before bigint, rows_after bigint, rows_added bigint, records_parsed bigint"
    return spark.createDataFrame(
        [(r["before"], r["after"], r["after"] - r["before"], r["records_parsed"])], schema
    )


def latest_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest landing rows by transaction time (NULL times first)."""
    rows = landing_rows(spark, folder).select(*LATEST_COLUMNS)
    order = [F.desc_nulls_first("instance_date")] + [F.asc_nulls_first(c) for c in LATEST_COLUMNS if c != "instance_date"]
    return rows.orderBy(*order).limit(5)


def landing_null_summary(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and percentage per landing column with NULLs, plus the total."""
    return null_summary(landing_rows(spark, folder), [f.name for f in LANDING_SCHEMA.fields])


def landing_repeat_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Landing contents appended more than once, ignoring the load time."""
    rows = landing_rows(spark, folder)
    return (
        rows.groupBy(*EXPORT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("copies") > 1)
        .select("transaction_number", "instance_date", "trans_value", "copies", "first_loaded", "last_loaded")
    )


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing load day: rows appended, transactions, repeats of earlier loads."""
    return landing.load_history(landing_rows(spark, folder))
