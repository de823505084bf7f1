"""The quality gate from figures kept per month, so that only changed months are read.

Equal fingerprints always share a month, because they include the transaction's date. So
each month can be checked by itself, and the whole star's figures are sums over months.
A merge marks the months it is about to touch; the next gate reads these and no others. A
rebuild forgets all months, and the gate after it reads them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import FOREIGN_KEYS, check_dimension_keys, gate_report
from starmart.schemas import MONTH_COLUMN
from starmart.sources.warehouse import Warehouse

TABLE = "GATE_MONTHS"
FIGURES = ("fact_rows", "null_keys", "repeats", "valued", "total_value")
#: Figures of a month; all NULL if it changed since.
SCHEMA = f"fact_rows long, null_keys long, repeats long, valued long, total_value decimal(38,0), {MONTH_COLUMN} int"
#: Stands for no month: there once all months of the fact have been read.
COMPLETE = -1


def month_figures(fact: DataFrame) -> DataFrame:
    """Rows, NULL keys, repeated fingerprints and values of each month."""
    nulls = sum((F.col(k).isNull().cast("int") for k in FOREIGN_KEYS), F.lit(0))
    per_fingerprint = fact.groupBy(MONTH_COLUMN, "SOURCE_ROW_HASH").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nulls).alias("nulls"),
        F.count("TRANSACTION_VALUE_AED").alias("valued"),
        F.sum("TRANSACTION_VALUE_AED").alias("total"),
    )
    return per_fingerprint.groupBy(MONTH_COLUMN).agg(
        F.sum("n").alias("fact_rows"),
        F.sum("nulls").alias("null_keys"),
        F.count_if(F.col("n") > 1).alias("repeats"),
        F.sum("valued").alias("valued"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,0)").alias("total_value"),
    )


def mark_changed(wh: Warehouse, months: list[int]) -> None:
    """Note that the fact is about to change in ``months``. Nothing to do before the first gate."""
    if months and wh.exists(TABLE):
        rows = wh.spark.createDataFrame([(None,) * len(FIGURES) + (m,) for m in months], SCHEMA)
        wh.replace_partitions(TABLE, rows, MONTH_COLUMN)


def forget_months(wh: Warehouse) -> None:
    """Note that the whole fact is about to be replaced."""
    if wh.exists(TABLE):
        wh.replace_partitions(TABLE, wh.spark.createDataFrame([(None,) * len(FIGURES) + (COMPLETE,)], SCHEMA), MONTH_COLUMN)


def changed_months(wh: Warehouse) -> list[int] | None:
    """Months whose figures are out of date; None if that may be any."""
    kept = {r[MONTH_COLUMN]: r["fact_rows"] for r in wh.read(TABLE, SCHEMA).select(MONTH_COLUMN, "fact_rows").collect()}
    return None if kept.get(COMPLETE) is None else sorted(m for m, rows in kept.items() if rows is None)


def checks(wh: Warehouse) -> list:
    """The gate's ``(check, observed, passed)`` rows, equal to those over the whole star."""
    months = changed_months(wh)
    if months is None:
        fresh = month_figures(wh.fact())
        complete = wh.spark.createDataFrame([(0, 0, 0, 0, None, COMPLETE)], SCHEMA).fillna({"total_value": 0})
        wh.replace(TABLE, fresh.select(*FIGURES, MONTH_COLUMN).unionByName(complete), MONTH_COLUMN)
    elif months:
        fresh = month_figures(wh.fact().where(F.col(MONTH_COLUMN).isin(months)))
        # A marked month may have no rows after all.
        marked = wh.spark.createDataFrame([(m,) for m in months], f"{MONTH_COLUMN} int")
        wh.replace_partitions(TABLE, marked.join(fresh, MONTH_COLUMN, "left").fillna(0).select(*FIGURES, MONTH_COLUMN), MONTH_COLUMN)
    sums = wh.read(TABLE, SCHEMA).agg(*[F.sum(c).alias(c) for c in FIGURES]).first()
    average = float(sums["total_value"]) / sums["valued"] if sums["valued"] else None
    repeated_keys = check_dimension_keys(wh.dimensions()).first()["repeated_keys"]
    return gate_report(repeated_keys, sums["null_keys"], sums["repeats"], sums["fact_rows"], average)
