"""Reporting measures over the star: the view the dashboard reads, KPIs and row security.

The star view attaches labels with left joins on the keys, so orphan fact rows
stay (with NULL labels). Dimensions are broadcast only after their size is checked.
Aggregations combine map-side; distinct transaction counts shuffle on
``(group, transaction number)``, which spreads even the hottest area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import NOT_SPECIFIED, display_label, exact_mean, normalize_label
from starmart.operators.dimensions import DIM_AREA, DIM_PROJECT, DIMENSIONS
from starmart.operators.lookups import MAX_BROADCAST_ROWS, bounded_broadcast

# Square feet per square metre.
SQFT_PER_SQM = 10.7639104

VIEW_FACT_COLUMNS = ("TRANSACTION_NUMBER", "TRANSACTION_DATE", "TRANSACTION_VALUE_AED", "ACTUAL_AREA_SQM", "PARKING")
VIEW_LABELS = tuple(a for spec in DIMENSIONS for a in spec.attributes)
# Order of the labels in the view.
VIEW_LABEL_ORDER = (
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
)


def star_view(fact: DataFrame, dims: dict, extra=(), sizes: dict | None = None) -> DataFrame:
    """The fact with every dimension label attached; a NULL key gives NULL labels.

    Dimensions with a known row count within the broadcast bound are hinted to
    broadcast; the others are left to the planner's size-checked choice.
    """
    sizes = sizes or {}
    out = fact.select(*VIEW_FACT_COLUMNS, *[spec.key for spec in DIMENSIONS], *extra)
    for spec in DIMENSIONS:
        side = dims[spec.table].select(spec.key, *spec.attributes)
        known = sizes.get(spec.table)
        if known is not None and known <= MAX_BROADCAST_ROWS:
            side = F.broadcast(side)
        out = out.join(side, spec.key, "left")
    return out.select(*VIEW_FACT_COLUMNS, *VIEW_LABEL_ORDER, *extra)


def eligible_for_price() -> Column:
    return (F.col("TRANSACTION_VALUE_AED") > 0) & (F.col("ACTUAL_AREA_SQM") > 0)


def price_per_sqft() -> Column:
    """Sum of eligible values over (sum of eligible areas in sqm x sqft per sqm).

    Eligible rows have a positive value and a positive actual area; NULL when none.
    """
    ok = eligible_for_price()
    value = F.sum(F.when(ok, F.col("TRANSACTION_VALUE_AED"))).cast("double")
    area = F.sum(F.when(ok, F.col("ACTUAL_AREA_SQM"))).cast("double")
    return F.try_divide(value, area * F.lit(SQFT_PER_SQM))


def total_value() -> Column:
    return F.sum("TRANSACTION_VALUE_AED").cast("decimal(38,0)")


def line_items() -> Column:
    return F.count(F.lit(1))


def transactions() -> Column:
    return F.count_distinct("TRANSACTION_NUMBER")


def headline_kpis(view: DataFrame, by) -> DataFrame:
    """Total value, price per square foot, line items and distinct transactions per group."""
    return view.groupBy(*by).agg(
        total_value().alias("total_value"),
        line_items().alias("line_items"),
        transactions().alias("transactions"),
        price_per_sqft().alias("price_per_sqft"),
    )


def total_value_by(view: DataFrame, by) -> DataFrame:
    return view.groupBy(*by).agg(total_value().alias("total_value"), line_items().alias("line_items"))


def avg_price_per_sqft_by(view: DataFrame, by) -> DataFrame:
    return view.groupBy(*by).agg(
        price_per_sqft().alias("price_per_sqft"), F.count_if(eligible_for_price()).alias("eligible_rows")
    )


def transaction_counts_by(view: DataFrame, by) -> DataFrame:
    return view.groupBy(*by).agg(line_items().alias("line_items"), transactions().alias("transactions"))


def slice_kpis(view: DataFrame, filters: dict, by) -> DataFrame:
    """KPI cards under slicer selections: ``filters`` maps a column (or expression) to allowed values."""
    cond = F.lit(True)
    for column, values in filters.items():
        c = F.col(column) if isinstance(column, str) else column
        cond = cond & c.isin(*values)
    return view.filter(cond).groupBy(*by).agg(
        total_value().alias("total_value"),
        price_per_sqft().alias("price_per_sqft"),
        line_items().alias("line_items"),
        transactions().alias("transactions"),
    )


def drill_through(view: DataFrame, member: dict, date_from=None, date_to=None) -> DataFrame:
    """The line items behind one cell: null-safe equality on labels, half-open date range."""
    cond = F.lit(True)
    for column, value in member.items():
        cond = cond & F.col(column).eqNullSafe(F.lit(value))
    if date_from is not None:
        cond = cond & (F.col("TRANSACTION_DATE") >= F.lit(date_from).cast("timestamp_ntz"))
    if date_to is not None:
        cond = cond & (F.col("TRANSACTION_DATE") < F.lit(date_to).cast("timestamp_ntz"))
    return view.filter(cond)


def normalized_grants(grants: DataFrame, area_col: str = "area_en") -> DataFrame:
    """Distinct ``(principal, AREA_NAME)`` grants; a NULL area grants nothing."""
    return (
        grants.select("principal", normalize_label(area_col).alias("AREA_NAME"))
        .filter(F.col("AREA_NAME").isNotNull())
        .distinct()
    )


def row_security(rows: DataFrame, grants: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows each principal may see: those whose AREA_NAME the bridge grants them.

    Grants are made distinct first, so a repeated grant never repeats a row. Rows
    with a NULL area match no grant. This filters data for reporting; it is not an
    access-control mechanism.
    """
    g = bounded_broadcast(normalized_grants(grants), max_broadcast_rows)
    return rows.join(g, "AREA_NAME", "inner")


def secured_kpis(rows: DataFrame, grants: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per principal: visible areas, line items, transactions and total value.

    The fact is first reduced to ``(area, transaction number)`` partials, so the
    join with the grants multiplies partial sums, not line items. Principals who see
    nothing get 0, 0, 0 and NULL.
    """
    partial = rows.groupBy("AREA_NAME", "TRANSACTION_NUMBER").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("TRANSACTION_VALUE_AED").alias("_value")
    )
    g = normalized_grants(grants)
    visible = partial.join(bounded_broadcast(g, max_broadcast_rows), "AREA_NAME", "inner")
    per_principal = visible.groupBy("principal").agg(
        F.count_distinct("AREA_NAME").alias("areas"),
        F.sum("_lines").alias("line_items"),
        F.count_distinct("TRANSACTION_NUMBER").alias("transactions"),
        F.sum("_value").cast("decimal(38,0)").alias("total_value"),
    )
    principals = grants.select("principal").distinct()
    return principals.join(per_principal, "principal", "left").select(
        "principal",
        F.coalesce("areas", F.lit(0)).cast("bigint").alias("areas"),
        F.coalesce("line_items", F.lit(0)).cast("bigint").alias("line_items"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "total_value",
    )


def display_labels(dims: dict, specs=(DIM_AREA, DIM_PROJECT)) -> DataFrame:
    """Proper-case display form of dimension labels; stored labels are unchanged."""
    parts = []
    for spec in specs:
        (attr,) = spec.attributes
        parts.append(
            dims[spec.table].select(
                F.lit(spec.short).alias("dimension"),
                F.col(attr).alias("label"),
                display_label(attr).alias("display"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def monthly_trend(view: DataFrame, by=("AREA_NAME",)) -> DataFrame:
    """Per group and calendar month (dated rows only): line items, transactions, value."""
    month = F.trunc(F.col("TRANSACTION_DATE").cast("date"), "month").alias("month")
    return (
        view.filter(F.col("TRANSACTION_DATE").isNotNull())
        .groupBy(*by, month)
        .agg(line_items().alias("line_items"), transactions().alias("transactions"), total_value().alias("total_value"))
    )


def top_by_value(view: DataFrame, label: str = "PROJECT_NAME", n: int = 10, exclude=(NOT_SPECIFIED,)) -> DataFrame:
    """The ``n`` members with the largest total value, ties by label; ranks 1..n.

    Aggregates per member, then takes the top ``n`` with a per-partition top-k and a
    final merge; only ``n`` rows ever reach the last step.
    """
    per_member = (
        view.filter(F.col(label).isNotNull() & ~F.col(label).isin(*exclude))
        .groupBy(label)
        .agg(total_value().alias("total_value"), line_items().alias("line_items"))
        .filter(F.col("total_value").isNotNull())
    )
    top = per_member.orderBy(F.desc("total_value"), F.asc(label)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_value"), F.asc(label))).cast("int")
    return top.select(rank.alias("rank"), label, "total_value", "line_items")


def measure_catalog(view: DataFrame, by=("AREA_NAME",)) -> DataFrame:
    """The semantic model's measures per group, beyond value, price and counts.

    Average value per line item and per transaction, lines per transaction, shares of
    off-plan and freehold lines, average buyers and sellers per line, average actual
    area, and the first and last transaction dates.
    """
    lines = F.count(F.lit(1))
    tx = F.count_distinct("TRANSACTION_NUMBER")
    return view.groupBy(*by).agg(
        total_value().alias("total_value"),
        price_per_sqft().alias("price_per_sqft"),
        lines.alias("line_items"),
        tx.alias("transactions"),
        exact_mean("TRANSACTION_VALUE_AED").alias("avg_value_per_line"),
        F.try_divide(F.sum("TRANSACTION_VALUE_AED").cast("double"), tx).alias("avg_value_per_transaction"),
        F.try_divide(lines, tx).cast("double").alias("lines_per_transaction"),
        F.try_divide(F.count_if(F.col("IS_OFFPLAN") == "OFF-PLAN"), lines).cast("double").alias("offplan_share"),
        F.try_divide(F.count_if(F.col("IS_FREEHOLD") == "FREE HOLD"), lines).cast("double").alias("freehold_share"),
        exact_mean("TOTAL_BUYERS").alias("avg_buyers"),
        exact_mean("TOTAL_SELLERS").alias("avg_sellers"),
        exact_mean("ACTUAL_AREA_SQM").alias("avg_actual_area_sqm"),
        F.min("TRANSACTION_DATE").alias("first_transaction"),
        F.max("TRANSACTION_DATE").alias("last_transaction"),
    )


# Lower edges, in AED per square foot, of the dashboard's price bands; the last
# band is open-ended.
PRICE_BAND_EDGES = (500.0, 1000.0, 1500.0, 2000.0, 3000.0)


def line_price_per_sqft() -> Column:
    """Price per square foot of one eligible line item (NULL when not eligible)."""
    value = F.col("TRANSACTION_VALUE_AED").cast("double")
    area = F.col("ACTUAL_AREA_SQM").cast("double")
    return F.when(eligible_for_price(), value / (area * F.lit(SQFT_PER_SQM)))


def price_bands(view: DataFrame, by=("AREA_NAME",), edges=PRICE_BAND_EDGES) -> DataFrame:
    """Eligible line items per group in fixed price-per-sqft bands, with each band's share.

    A line item falls in the band ``[band_from, band_to)`` holding its own price per
    square foot; the first band starts at 0 and the last has no upper edge
    (``band_to`` NULL). ``share`` is the band's line items over the group's eligible
    line items. Only bands that hold line items appear. The shares are taken over
    the aggregated table (groups x bands rows), so a group holding most of the data
    costs no more than any other.
    """
    edges = sorted(float(e) for e in edges)
    if not edges or edges[0] <= 0:
        raise ValueError("price band edges must be positive")
    price = line_price_per_sqft()
    band = sum((F.when(price >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    lows = F.array(F.lit(0.0), *[F.lit(e) for e in edges])
    highs = F.array(*[F.lit(e) for e in edges], F.lit(None).cast("double"))
    per_band = (
        view.filter(eligible_for_price())
        .groupBy(*by, band.alias("_band"))
        .agg(line_items().alias("line_items"))
    )
    group_total = F.sum("line_items").over(Window.partitionBy(*by))
    return per_band.select(
        *by,
        F.element_at(lows, F.col("_band") + 1).alias("band_from"),
        F.element_at(highs, F.col("_band") + 1).alias("band_to"),
        "line_items",
        (F.col("line_items") / group_total).alias("share"),
    )
