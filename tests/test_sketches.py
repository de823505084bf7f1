"""Approximate profiles held to their error bounds against exact brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions import normalize_label, safe_timestamp
from starmart.plans import profile_queries as pq
from starmart.plans import report_queries as rq
from starmart.plans.inputs import staging


def test_approx_distinct_numbers_within_bounds(spark, sf_medium):
    got = {(r["AREA_NAME"], r["year"]): (r["distinct_numbers"], r["rows"]) for r in pq.approx_distinct_numbers(spark, sf_medium).collect()}
    stg = staging(spark, sf_medium)
    exact = (
        stg.groupBy(normalize_label("area_en").alias("a"), F.year(safe_timestamp("instance_date")).alias("y"))
        .agg(F.count_distinct(F.trim("transaction_number")).alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        approx, rows = got[(r["a"], r["y"])]
        assert rows == r["n"]
        allowed = max(0.05 * r["d"], 2) if r["d"] < 1000 else 0.05 * r["d"]
        assert abs(approx - r["d"]) <= allowed


def test_approx_quartiles_have_ranks_within_one_percent(spark, sf_medium):
    view = rq._view(spark, sf_medium).filter(F.col("TRANSACTION_VALUE_AED").isNotNull())
    got = rq.approx_value_quantiles(spark, sf_medium).collect()
    for r in got:
        values = sorted(
            x[0] for x in view.filter(F.col("PROPERTY_TYPE").eqNullSafe(r["PROPERTY_TYPE"])).select("TRANSACTION_VALUE_AED").collect()
        )
        n = len(values)
        assert r["values_counted"] == n
        for q, est in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert est in values
            lo = values.index(est)
            hi = n - 1 - values[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
