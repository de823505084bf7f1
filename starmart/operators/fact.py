"""The line-item fact: one row per content fingerprint, with five foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.cleaning import LINE_ITEM_COLUMNS, with_month
from starmart.operators.dimensions import DIMENSIONS
from starmart.operators.lookups import MAX_BROADCAST_ROWS, lookup_all
from starmart.operators.merge import new_rows
from starmart.schemas import FACT_COLUMNS, MONTH_COLUMN

# Leading hex digits of the fingerprint that form an identity bucket. The bucket
# table has at most 16**digits rows, which bounds the broadcast of its offsets.
ID_BUCKET_DIGITS = 4
_BUCKET = "_id_bucket"


def _determined_by_fingerprint(df: DataFrame) -> bool:
    return set(df.columns) <= set(LINE_ITEM_COLUMNS) | {MONTH_COLUMN, _BUCKET}


def dedup_by_fingerprint(items: DataFrame, hash_col: str = "SOURCE_ROW_HASH") -> DataFrame:
    """Keep one line item per fingerprint.

    Every cleaned line-item column is a function of the fingerprint inputs, so all
    rows of a group are identical and keeping any one equals keeping the smallest
    transaction number. Such rows are deduplicated with ``distinct``: a hash
    aggregation that drops copies map-side before the shuffle. Other columns fall
    back to keeping one row per fingerprint. The shuffle key includes the uniformly
    distributed fingerprint, so a hot area or a default project cannot skew it.
    """
    if _determined_by_fingerprint(items):
        return items.distinct()
    return items.dropDuplicates([hash_col])


def assign_fact_ids(
    rows: DataFrame,
    start: int = 0,
    hash_col: str = "SOURCE_ROW_HASH",
    id_col: str = "FACT_ID",
    bucket_digits: int = ID_BUCKET_DIGITS,
    dedup: bool = True,
    leading=(),
) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in (``leading``, fingerprint) order, without one big partition.

    Rows are partitioned into buckets (the ``leading`` columns and a fingerprint
    prefix), numbered within their bucket, and shifted by the running total of the
    buckets before theirs. Only the small table of bucket totals is numbered in one
    place. With ``dedup`` the rows are first made unique per fingerprint on the same
    partitioning, so dedup and numbering share one shuffle. The numbering is
    deterministic, so a recomputed task gives the same ids.
    """
    buckets = [*leading, _BUCKET]
    bucketed = rows.withColumn(_BUCKET, F.substring(hash_col, 1, bucket_digits)).repartition(*buckets)
    if dedup:
        if _determined_by_fingerprint(bucketed):
            bucketed = bucketed.distinct()
        else:
            bucketed = bucketed.dropDuplicates([*buckets, hash_col])
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy(*buckets).orderBy(hash_col)))
    return _ids_from_places(numbered, start, id_col, leading)


def _ids_from_places(numbered: DataFrame, start: int, id_col: str, leading=()) -> DataFrame:
    """Shift each row's place in its bucket by the rows of the buckets before."""
    buckets = [*leading, _BUCKET]
    totals = numbered.groupBy(*buckets).agg(F.max("_rn").alias("_n"))
    before = Window.orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*buckets, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Without leading columns the table has at most 16**digits rows; with them its size
    # depends on the data, so the planner decides from measured sizes.
    side = offsets if leading else F.broadcast(offsets)
    return (
        numbered.join(side, buckets)
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop(_BUCKET, "_rn", "_offset")
    )


def place_new_items(items: DataFrame, stored: DataFrame, hash_col: str = "SOURCE_ROW_HASH") -> DataFrame:
    """One row per fingerprint that ``stored`` lacks, with its place among those of its identity bucket.

    Both sides are partitioned by bucket, so the merge test, the dedup and the numbering
    share one shuffle and one sort of the items. ``number_placed`` turns places into
    identities; it reads the result twice, so callers persist it.
    """
    bucket = F.substring(hash_col, 1, ID_BUCKET_DIGITS)
    known = stored.select(hash_col).withColumn(_BUCKET, bucket).repartition(_BUCKET)
    new = new_rows(items.withColumn(_BUCKET, bucket).repartition(_BUCKET), known, [_BUCKET, hash_col])
    order = Window.partitionBy(_BUCKET).orderBy(hash_col)
    # Copies share a rank, which is the row number of the first of them.
    placed = new.withColumns(
        {"_rn": F.dense_rank().over(order), "_first": F.row_number().over(order) == F.rank().over(order)}
    )
    return placed.filter("_first").drop("_first")


def number_placed(placed: DataFrame, start: int = 0, id_col: str = "FACT_ID") -> DataFrame:
    """Number the rows of ``place_new_items`` ``start + 1 .. start + n`` in fingerprint order."""
    return _ids_from_places(placed, start, id_col)


def fact_from_items(
    items: DataFrame,
    dims: dict,
    start_id: int = 0,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    dedup: bool = True,
    sizes: dict | None = None,
) -> DataFrame:
    """Dedup cleaned line items, number them and look up the five keys.

    ``sizes`` optionally maps dimension table names to known row counts. Returns
    the 15 fact columns plus the month partition column.
    """
    numbered = assign_fact_ids(items, start=start_id, dedup=dedup)
    keyed = lookup_all(numbered, dims, DIMENSIONS, max_broadcast_rows, sizes)
    return with_month(keyed.select(*FACT_COLUMNS)).select(*FACT_COLUMNS, MONTH_COLUMN)
