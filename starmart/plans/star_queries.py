"""Named queries that build, refresh, check and recover the stored star.

Queries that write create a fresh warehouse below the session's shared scratch
folder (``spark.checkpoint.dir``) on each call, so reruns never see each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.cleaning import fingerprint
from starmart.operators.dimensions import (
    DIM_AREA,
    DIM_PROJECT,
    DIM_PROPERTY_TYPE,
    DIM_ROOMS,
    DIM_TRANSACTION_TYPE,
    DIMENSIONS,
    build_dimension,
)
from starmart.operators.profiling import distinct_members as count_members
from starmart.operators.quality import (
    check_business_sanity,
    check_dimension_keys,
    check_fingerprints,
    check_orphans,
    dangling_keys,
    duplicate_labels,
    fingerprint_conflicts,
)
from starmart.operators.reports import month_slice as slice_month
from starmart.plans import catalog, star
from starmart.plans.daily_run import run_daily
from starmart.plans.inputs import export_lines, split_batch, staging
from starmart.plans.runs import Run
from starmart.schemas import FACT_COLUMNS, STAGING_SCHEMA
from starmart.session import new_run_dir
from starmart.sources.warehouse import FACT_TABLE, Warehouse

# Month of the monthly report.
REPORT_YEAR, REPORT_MONTH = 2024, 8


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def _built(spark: SparkSession, folder: str, label: str) -> Warehouse:
    wh = _warehouse(spark, label)
    star.build_star(staging(spark, folder), wh)
    return wh


def _refreshed(spark: SparkSession, folder: str, label: str, times: int = 1) -> Warehouse:
    initial, batch = split_batch(staging(spark, folder))
    wh = _warehouse(spark, label)
    star.build_star(initial, wh)
    for _ in range(times):
        star.refresh_star(batch, wh)
    return wh


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of the star from staging; row count per table."""
    wh = _warehouse(spark, "build")
    return star.build_star(staging(spark, folder), wh)


def _dim(spec):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return build_dimension(staging(spark, folder), spec).select(spec.key, *spec.attributes)

    query.__name__ = spec.table.lower()
    query.__doc__ = f"The {spec.short} dimension: one row per normalized member with its key."
    return query


dim_area = _dim(DIM_AREA)
dim_property_type = _dim(DIM_PROPERTY_TYPE)
dim_transaction_type = _dim(DIM_TRANSACTION_TYPE)
dim_rooms = _dim(DIM_ROOMS)
dim_project = _dim(DIM_PROJECT)


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored line-item fact after a full build."""
    return _built(spark, folder, "fact").fact().select(*FACT_COLUMNS)


def month_slice(spark: SparkSession, folder: str) -> DataFrame:
    """All stored fact rows of one month (August 2024), read with partition pruning."""
    return slice_month(_built(spark, folder, "month").fact(), REPORT_YEAR, REPORT_MONTH)


def refresh_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted per table when the 2025+ exports refresh a star built from earlier ones."""
    initial, batch = split_batch(staging(spark, folder))
    wh = _warehouse(spark, "refresh")
    star.build_star(initial, wh)
    return star.refresh_star(batch, wh)


def refresh_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, then gate the refreshed star; the written gate report of the run.

    A failing gate marks the run as failed in the ledger, with the names of the failed
    checks, and leaves the refreshed tables in place.
    """
    initial, batch = split_batch(staging(spark, folder))
    wh = _warehouse(spark, "refresh-validate")
    star.build_star(initial, wh)
    run = Run(wh, "refresh")
    run.do("merge", lambda: star.refresh_counts(batch, wh) and None)
    run.gate()
    run.end()
    return star.read_gate_report(wh).select("check", "observed", "passed")


def validate_star(spark: SparkSession, folder: str) -> DataFrame:
    """Gate report of a star fully built from staging; the ledger names the checks that failed."""
    wh = _built(spark, folder, "validate")
    run = Run(wh, "validation")
    run.gate()
    run.end()
    return star.read_gate_report(wh).select("check", "observed", "passed")


def recover_interrupted_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped after its dimension merges, then rerun in full."""
    initial, batch = split_batch(staging(spark, folder))
    wh = _warehouse(spark, "recover")
    star.build_star(initial, wh)
    for spec in DIMENSIONS:
        star.merge_dimension(batch, wh, spec)
    inserted = star.refresh_counts(batch, wh)
    counts = {r["table_name"]: r["row_count"] for r in star.star_row_counts(wh).collect()}
    rows = [(t, inserted[t], counts[t]) for t in star.STAR_TABLES]
    schema = "table_name string, rows_inserted bigint, row_count bigint"
    return spark.createDataFrame(rows, schema)


def _merge_dim(spec):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        initial, batch = split_batch(staging(spark, folder))
        wh = _warehouse(spark, f"merge-{spec.short}")
        wh.replace(spec.table, build_dimension(initial, spec))
        before = wh.dimension(spec).select(spec.key)
        star.merge_dimension(batch, wh, spec)
        return wh.dimension(spec).join(before, spec.key, "left_anti").select(spec.key, *spec.attributes)

    query.__name__ = f"merge_{spec.table.lower()}"
    query.__doc__ = f"Members of the {spec.short} dimension inserted by the 2025+ batch."
    return query


merge_dim_area = _merge_dim(DIM_AREA)
merge_dim_property_type = _merge_dim(DIM_PROPERTY_TYPE)
merge_dim_transaction_type = _merge_dim(DIM_TRANSACTION_TYPE)
merge_dim_rooms = _merge_dim(DIM_ROOMS)
merge_dim_project = _merge_dim(DIM_PROJECT)


def merge_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows inserted by the 2025+ batch after the dimension merges."""
    initial, batch = split_batch(staging(spark, folder))
    wh = _warehouse(spark, "merge-fact")
    star.build_star(initial, wh)
    for spec in DIMENSIONS:
        star.merge_dimension(batch, wh, spec)
    stored = star.stored_max_fact_id(wh)
    star.merge_fact(batch, wh)
    return wh.fact().filter(F.col("FACT_ID") > stored).select(*FACT_COLUMNS)


def replay_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild by replaying each export day in order as a refresh; inserts per day."""
    return star.replay_batches(staging(spark, folder), _warehouse(spark, "replay"))


def check_dimension_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Gate check: repeated keys summed over the five dimensions of a full build."""
    wh = _built(spark, folder, "check-keys")
    return check_dimension_keys(wh.dimensions())


def check_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gate check: NULL foreign-key cells of a fully built fact, in total and per key."""
    return check_orphans(_built(spark, folder, "check-orphans").fact())


def check_fingerprints_query(spark: SparkSession, folder: str) -> DataFrame:
    """Gate check: fingerprints stored twice after a build and two runs of the refresh."""
    return check_fingerprints(_refreshed(spark, folder, "check-fp", times=2).fact())


def business_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Gate check: fact row count and average value of a full build."""
    return check_business_sanity(_built(spark, folder, "sanity").fact())


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows against distinct fingerprints (the fact's row count); never fails."""
    stg = staging(spark, folder)
    counts = stg.agg(
        F.count(F.lit(1)).alias("staging_rows"), F.count_distinct(fingerprint()).alias("fact_rows")
    )
    return counts.select("staging_rows", "fact_rows", (F.col("staging_rows") - F.col("fact_rows")).alias("gap"))


def duplicate_dimension_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Members held by more than one dimension row after a build and a refresh."""
    return duplicate_labels(_refreshed(spark, folder, "dup-labels").dimensions())


def fingerprint_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging column, fingerprint groups whose raw values differ."""
    stg = staging(spark, folder)
    with_fp = stg.withColumn("SOURCE_ROW_HASH", fingerprint())
    return fingerprint_conflicts(with_fp, [f.name for f in STAGING_SCHEMA.fields])


def dangling_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key, non-NULL fact keys with no dimension row, in a full build."""
    wh = _built(spark, folder, "dangling")
    return dangling_keys(wh.fact(), wh.dimensions())


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Expected size of each dimension: distinct cleaned members in staging."""
    return count_members(staging(spark, folder))


def daily_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """Figures per area after the daily run took all export files, beside those of the star built before."""
    wh = _built(spark, folder, "daily")
    return run_daily(export_lines(spark, folder), wh, "daily")


def publish_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging and the star by name, and list the columns found under these names."""
    wh = _built(spark, folder, "publish")
    catalog.store_staging(wh, staging(spark, folder))
    catalog.publish_tables(wh)
    return catalog.data_dictionary(wh)


def track_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Line items per nearest metro station, which the fact tracks from the 2025+ batch on."""
    initial, batch = split_batch(staging(spark, folder))
    before = _warehouse(spark, "track")
    star.build_star(initial, before)
    stored = star.stored_max_fact_id(before)
    wh = Warehouse(spark, before.root, tracked={"NEAREST_METRO": "nearest_metro_en"})
    star.refresh_counts(batch, wh)
    return wh.fact().groupBy((F.col("FACT_ID") <= stored).alias("stored_before"), "NEAREST_METRO").agg(F.count(F.lit(1)).alias("line_items"))
