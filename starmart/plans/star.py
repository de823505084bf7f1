"""Warehouse jobs: full build, insert-only refresh, validation and recovery.

Writes go in dependency order: the five dimensions first, then the fact, whose
key lookups read the dimensions just written. Every step is idempotent, so a job
that stopped part-way is recovered by running it again: the anti joins insert
only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import normalize_label
from starmart.operators.cleaning import fingerprint, project_line_items, with_month
from starmart.operators.dimensions import DIMENSIONS, build_dimension
from starmart.operators.fact import fact_from_items, number_placed, place_new_items
from starmart.operators.lookups import lookup_all
from starmart.operators.merge import new_rows
from starmart.operators.quality import GATE_REPORT_SCHEMA, enforce_gate, gate_checks
from starmart.plans import month_gate
from starmart.schemas import FACT_COLUMNS, MONTH_COLUMN
from starmart.session import setting
from starmart.sources.warehouse import FACT_TABLE, Warehouse

STAR_TABLES = tuple(spec.table for spec in DIMENSIONS) + (FACT_TABLE,)

COUNT_REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)
INSERT_REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_inserted", T.LongType())]
)


def build_star(stg: DataFrame, wh: Warehouse, measure_scale: int = 0) -> DataFrame:
    """Full rebuild from text staging; returns ``(table_name, row_count)``.

    Creates the namespaces, replaces the five dimensions, then replaces the fact
    (deduplicated by fingerprint, identities 1..n, partitioned by month). Counts
    are observed while writing, so no table is scanned again to report them.
    """
    wh.ensure_namespaces()
    counts = {}
    for spec in DIMENSIONS:
        counts[spec.table] = wh.replace(spec.table, build_dimension(stg, spec))
    items = project_line_items(stg, measure_scale)
    fact = fact_from_items(items, wh.dimensions(), start_id=0, sizes=counts)
    month_gate.forget_months(wh)
    counts[FACT_TABLE] = wh.replace_fact(with_tracked(fact, stg, wh))
    return wh.spark.createDataFrame([(t, counts[t]) for t in STAR_TABLES], COUNT_REPORT_SCHEMA)


def merge_dimension(batch: DataFrame, wh: Warehouse, spec) -> int:
    """Append the batch's members whose key the stored dimension lacks; returns the count.

    The key is a function of the member, so comparing keys compares members, NULL
    parts included. The distinct members are kept for the comparison: the optimizer would
    otherwise move it before the distinct and hash a key for every row of the batch.
    """
    members = build_dimension(batch, spec).persist()
    try:
        return wh.append(spec.table, new_rows(members, wh.dimension(spec), spec.key))
    finally:
        members.unpersist()


def batch_months(batch: DataFrame) -> list[int]:
    """Months of a batch's line items: a list bounded by the calendar, not by the data volume."""
    return [r[0] for r in with_month(project_line_items(batch)).select(MONTH_COLUMN).distinct().collect()]


def new_fact_items(batch: DataFrame, wh: Warehouse, months: list[int], measure_scale: int = 0) -> DataFrame:
    """The batch's line items whose fingerprint the stored fact lacks, once each, with their dimension keys.

    The fingerprint includes the raw date text, so equal fingerprints always share a
    month: the probe reads only the stored ``months``, those of the batch. Keys are looked
    up first, so that only they are moved and sorted instead of the labels.
    """
    keyed = lookup_all(project_line_items(batch, measure_scale), wh.dimensions(), DIMENSIONS)
    items = keyed.select(*[c for c in FACT_COLUMNS if c != "FACT_ID"])
    return place_new_items(items, wh.fact().filter(F.col(MONTH_COLUMN).isin(months)))


def stored_max_fact_id(wh: Warehouse) -> int:
    return wh.fact().agg(F.max("FACT_ID")).first()[0] or 0


def merge_fact(batch: DataFrame, wh: Warehouse, measure_scale: int = 0) -> int:
    """Insert the batch's unseen fingerprints into the fact; returns the count.

    Runs after the dimension merges: lookups read the refreshed dimensions, and new
    identities continue above the stored maximum.
    """
    months = batch_months(batch)
    # Lets the merge test join rows that are partitioned by identity bucket as they are.
    with setting(batch.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        new = new_fact_items(batch, wh, months, measure_scale).persist()
        try:
            fact_new = with_month(number_placed(new, start=stored_max_fact_id(wh)))
            month_gate.mark_changed(wh, months)
            return wh.append_fact(with_tracked(fact_new, batch, wh))
        finally:
            new.unpersist()


def with_tracked(fact: DataFrame, stg: DataFrame, wh: Warehouse) -> DataFrame:
    """Add the warehouse's tracked columns to new fact rows.

    They are not part of the fingerprint, so staging rows with one fingerprint may differ
    in them; the smallest label is taken, NULL if there is none.
    """
    if not wh.tracked:
        return fact
    labels = stg.select(fingerprint().alias("SOURCE_ROW_HASH"), *[normalize_label(source).alias(c) for c, source in wh.tracked.items()])
    smallest = labels.groupBy("SOURCE_ROW_HASH").agg(*[F.min(c).alias(c) for c in wh.tracked])
    return fact.join(smallest, "SOURCE_ROW_HASH", "left")


def refresh_counts(batch: DataFrame, wh: Warehouse, measure_scale: int = 0) -> dict:
    """Merge the five dimensions, then the fact; returns inserts per table."""
    wh.ensure_namespaces()
    inserted = {}
    for spec in DIMENSIONS:
        inserted[spec.table] = merge_dimension(batch, wh, spec)
    inserted[FACT_TABLE] = merge_fact(batch, wh, measure_scale)
    return inserted


def refresh_star(batch: DataFrame, wh: Warehouse, measure_scale: int = 0) -> DataFrame:
    """Insert-only refresh from a batch; returns ``(table_name, rows_inserted)``."""
    inserted = refresh_counts(batch, wh, measure_scale)
    return wh.spark.createDataFrame([(t, inserted[t]) for t in STAR_TABLES], INSERT_REPORT_SCHEMA)


def star_row_counts(wh: Warehouse) -> DataFrame:
    """``(table_name, row_count)`` of the stored star."""
    rows = [(spec.table, wh.dimension(spec).count()) for spec in DIMENSIONS]
    rows.append((FACT_TABLE, wh.fact().count()))
    return wh.spark.createDataFrame(rows, COUNT_REPORT_SCHEMA)


def validate_star(wh: Warehouse) -> DataFrame:
    """The gate report ``(check, observed, passed)`` of the stored star."""
    rows = gate_checks(wh.dimensions(), wh.fact())
    return wh.spark.createDataFrame(rows, GATE_REPORT_SCHEMA)


def validate_or_raise(wh: Warehouse) -> str:
    """Run the gate; raise ``GateFailure`` naming failed checks, else summarize."""
    return enforce_gate(gate_checks(wh.dimensions(), wh.fact()))


def refresh_and_validate(batch: DataFrame, wh: Warehouse, measure_scale: int = 0) -> DataFrame:
    """Refresh, then validate the refreshed star; the gate runs only after a completed refresh.

    The gate report is written to ``GATE_REPORTS`` (one set of rows per run)
    before the verdict, and a failed gate raises ``GateFailure`` without undoing the
    refresh. Returns the report when the gate passes.
    """
    refresh_counts(batch, wh, measure_scale)
    rows = record_gate(wh)
    enforce_gate(rows)
    return wh.spark.createDataFrame(rows, GATE_REPORT_SCHEMA)


def record_gate(wh: Warehouse, run_id: str | None = None) -> list:
    """Run the gate on the stored star and keep its report under ``run_id``.

    Only months that changed since the last recorded gate are read.
    Returns the ``(check, observed, passed)`` rows without judging them, so the
    caller decides whether a failure stops its job. A fresh id is drawn when none
    is given; a run or micro-batch that is repeated replaces its own report.
    """
    rows = month_gate.checks(wh)
    report = wh.spark.createDataFrame(rows, GATE_REPORT_SCHEMA)
    if run_id is None:
        run_id = wh.spark.range(1).select(F.expr("uuid()")).first()[0]
    report = report.withColumn("run_id", F.lit(run_id)).withColumn("checked_at", F.localtimestamp())
    wh.replace_partitions("GATE_REPORTS", report, "run_id", namespace="dw")
    return rows


def read_gate_report(wh: Warehouse) -> DataFrame:
    """All gate reports written so far."""
    schema = T.StructType(
        list(GATE_REPORT_SCHEMA.fields)
        + [T.StructField("run_id", T.StringType()), T.StructField("checked_at", T.TimestampNTZType())]
    )
    return wh.read("GATE_REPORTS", schema, namespace="dw")


def star_frames(stg: DataFrame, with_ids: bool = True, measure_scale: int = 0):
    """The star as DataFrames, without storing it: ``(dims, fact)``.

    For reports that only read the star. ``fact`` has the 15 fact columns (FACT_ID
    NULL when ``with_ids`` is false) and the month column.
    """
    from starmart.operators.fact import dedup_by_fingerprint

    dims = {spec.table: build_dimension(stg, spec) for spec in DIMENSIONS}
    items = project_line_items(stg, measure_scale)
    if with_ids:
        return dims, fact_from_items(items, dims)
    keyed = lookup_all(dedup_by_fingerprint(items), dims, DIMENSIONS)
    keyed = keyed.withColumn("FACT_ID", F.lit(None).cast("bigint"))
    return dims, with_month(keyed.select(*FACT_COLUMNS))


REPLAY_COUNT_NAMES = ("area", "property_type", "transaction_type", "rooms", "project")


def replay_batches(stg: DataFrame, wh: Warehouse, batch_col: str = "export_date", measure_scale: int = 0) -> DataFrame:
    """Replay every export batch in order as successive refreshes, computed as one set operation.

    Replaying batches one by one inserts each member and each fingerprint on the
    first batch that holds it, and numbers each batch's new fact rows above the
    previous maximum in fingerprint order. So the replay's outcome is computed
    directly: first batch per member and per fingerprint (one aggregation each),
    identities in (first batch, fingerprint) order, and the star written once. The
    result equals the sequential replay exactly, identities included, at the cost of
    one job instead of one refresh per batch. Returns one row per batch: inserts per
    table and the fact rows after the batch.
    """
    from starmart.operators.cleaning import label
    from starmart.operators.fact import assign_fact_ids

    wh.ensure_namespaces()
    spark = wh.spark
    firsts = []
    for spec in DIMENSIONS:
        members = (
            stg.select(*[label(a).alias(a) for a in spec.attributes], F.col(batch_col))
            .groupBy(*spec.attributes)
            .agg(F.min(batch_col).alias("_first"))
        )
        wh.replace(spec.table, members.select(spec.key_expr().alias(spec.key), *spec.attributes))
        firsts.append(members.groupBy("_first").agg(F.count(F.lit(1)).alias(f"{spec.short}_inserted")))
    items = project_line_items(stg, measure_scale, keep=(batch_col,))
    # Every cleaned column is a function of the fingerprint, so grouping by all of
    # them groups by fingerprint, as a hash aggregation combined map-side.
    cleaned = [c for c in items.columns if c != batch_col]
    first_seen = items.groupBy(*cleaned).agg(F.min(batch_col).alias("_first"))
    numbered = assign_fact_ids(first_seen, start=0, bucket_digits=2, dedup=False, leading=("_first",))
    keyed = lookup_all(numbered, wh.dimensions(), DIMENSIONS)
    month_gate.forget_months(wh)
    wh.replace_fact(with_tracked(with_month(keyed.select(*FACT_COLUMNS)), stg, wh))
    # Counting needs the fingerprints only, as bytes; whole line items are moved once, for the fact.
    prints = stg.select(F.unhex(fingerprint()).alias("print"), F.col(batch_col)).groupBy("print").agg(F.min(batch_col).alias("_first"))
    fact_firsts = prints.groupBy("_first").agg(F.count(F.lit(1)).alias("fact_inserted"))
    out = stg.select(F.col(batch_col).alias("_first")).distinct()
    for part in firsts + [fact_firsts]:
        out = out.join(part, "_first", "left")
    counts = [f"{n}_inserted" for n in REPLAY_COUNT_NAMES] + ["fact_inserted"]
    out = out.select(F.col("_first").alias(batch_col), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    running = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("fact_rows", F.sum("fact_inserted").over(running).cast("bigint"))


def line_item_view(stg: DataFrame, extra=(), measure_scale: int = 0, columns=None) -> DataFrame:
    """The star view of a build from ``stg``, computed without storing the star.

    Within one build every member of the line items is in its dimension, so a lookup
    fails only where one of the member's labels is NULL: such a row is an orphan and all
    labels of that dimension are NULL. The view therefore needs no dimension at all.
    It reads staging once, and ``columns`` (all by default) limits what the dedup
    moves to the fingerprint and the columns a report uses.
    """
    from starmart.operators.measures import VIEW_FACT_COLUMNS, VIEW_LABEL_ORDER

    columns = list(columns or (*VIEW_FACT_COLUMNS, *VIEW_LABEL_ORDER))
    member = {a: spec.attributes for spec in DIMENSIONS for a in spec.attributes}

    def found(name: str) -> Column:
        whole = F.lit(True)
        for a in member.get(name, ()):
            whole = whole & F.col(a).isNotNull()
        return F.when(whole, F.col(name)).alias(name) if name in member else F.col(name)

    wanted = list(dict.fromkeys([*columns, *extra]))
    items = project_line_items(stg, measure_scale).select("SOURCE_ROW_HASH", *[found(c) for c in wanted if c != "SOURCE_ROW_HASH"])
    return items.distinct().select(*wanted)
