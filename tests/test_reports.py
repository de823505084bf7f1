"""Price bands and the landing load history, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from starmart.operators.measures import SQFT_PER_SQM, price_bands
from starmart.schemas import LANDING_SCHEMA

VIEW_SCHEMA = T.StructType(
    [
        T.StructField("AREA_NAME", T.StringType()),
        T.StructField("TRANSACTION_VALUE_AED", T.DecimalType(38, 0)),
        T.StructField("ACTUAL_AREA_SQM", T.DecimalType(38, 0)),
    ]
)


def priced(area, price_per_sqft, sqm=100):
    """A line item of ``sqm`` square metres sold at about ``price_per_sqft``."""
    value = round(price_per_sqft * sqm * SQFT_PER_SQM)
    return (area, Decimal(value), Decimal(sqm))


def test_price_bands_place_each_line_and_share_per_area(spark):
    rows = [
        priced("NORTH BAY", 100),
        priced("NORTH BAY", 400),
        priced("NORTH BAY", 1200),
        priced("NORTH BAY", 9000),
        ("NORTH BAY", Decimal(0), Decimal(100)),  # no value: not eligible
        ("NORTH BAY", Decimal(500000), None),  # no area: not eligible
        priced(None, 2500),  # orphan line item, its own group
        priced("HARBOR QUARTER", 700),
    ]
    got = {
        (r["AREA_NAME"], r["band_from"]): (r["band_to"], r["line_items"], r["share"])
        for r in price_bands(spark.createDataFrame(rows, VIEW_SCHEMA)).collect()
    }
    assert got == {
        ("NORTH BAY", 0.0): (500.0, 2, 0.5),
        ("NORTH BAY", 1000.0): (1500.0, 1, 0.25),
        ("NORTH BAY", 3000.0): (None, 1, 0.25),
        (None, 2000.0): (3000.0, 1, 1.0),
        ("HARBOR QUARTER", 500.0): (1000.0, 1, 1.0),
    }


def landing(number, day, hour=6, area="North Bay", project=None, value="1000000.00"):
    row = {f.name: None for f in LANDING_SCHEMA.fields}
    row.update(
        transaction_number=number,
        instance_date=dt.datetime(2024, 1, 1, 10),
        area_en=area,
        project_en=project,
        trans_value=Decimal(value),
        loaded_at=dt.datetime(2024, 1, day, hour, 0, 0),
    )
    return tuple(row[f.name] for f in LANDING_SCHEMA.fields)


def test_measure_catalog_matches_plain_python(spark, sf_small):
    from starmart.plans.inputs import staging
    from starmart.plans.report_queries import kpi_measure_catalog
    from starmart.plans.star import line_item_view

    view = line_item_view(staging(spark, sf_small), extra=("TOTAL_BUYERS", "TOTAL_SELLERS")).collect()
    groups = {}
    for r in view:
        groups.setdefault(r["AREA_NAME"], []).append(r)

    def mean(values):
        values = [float(v) for v in values if v is not None]
        return sum(values) / len(values) if values else None

    want = {}
    for area, rows in groups.items():
        values = [r["TRANSACTION_VALUE_AED"] for r in rows]
        numbers = {r["TRANSACTION_NUMBER"] for r in rows if r["TRANSACTION_NUMBER"] is not None}
        ok = [r for r in rows if (r["TRANSACTION_VALUE_AED"] or 0) > 0 and (r["ACTUAL_AREA_SQM"] or 0) > 0]
        dates = [r["TRANSACTION_DATE"] for r in rows if r["TRANSACTION_DATE"] is not None]
        known = [v for v in values if v is not None]
        want[area] = {
            "total_value": sum(known) if known else None,
            "price_per_sqft": (
                float(sum(r["TRANSACTION_VALUE_AED"] for r in ok))
                / (float(sum(r["ACTUAL_AREA_SQM"] for r in ok)) * SQFT_PER_SQM)
                if ok
                else None
            ),
            "line_items": len(rows),
            "transactions": len(numbers),
            "avg_value_per_line": mean(values),
            "avg_value_per_transaction": float(sum(known)) / len(numbers) if numbers and known else None,
            "lines_per_transaction": len(rows) / len(numbers) if numbers else None,
            "offplan_share": sum(r["IS_OFFPLAN"] == "OFF-PLAN" for r in rows) / len(rows),
            "freehold_share": sum(r["IS_FREEHOLD"] == "FREE HOLD" for r in rows) / len(rows),
            "avg_buyers": mean(r["TOTAL_BUYERS"] for r in rows),
            "avg_sellers": mean(r["TOTAL_SELLERS"] for r in rows),
            "avg_actual_area_sqm": mean(r["ACTUAL_AREA_SQM"] for r in rows),
            "first_transaction": min(dates) if dates else None,
            "last_transaction": max(dates) if dates else None,
        }

    got = {r["AREA_NAME"]: r.asDict() for r in kpi_measure_catalog(spark, sf_small).collect()}
    assert set(got) == set(want)
    for area, expected in want.items():
        for name, value in expected.items():
            actual = got[area][name]
            if isinstance(value, float) and actual is not None:
                assert abs(float(actual) - value) <= 1e-9 * max(1.0, abs(value)), (area, name, actual, value)
            else:
                assert actual == value, (area, name, actual, value)


def test_null_summary_counts_given_tokens_as_missing(spark):
    from starmart.operators.profiling import null_summary

    rows = spark.createDataFrame([("NA", 1), (None, 2), ("na", None), ("x", 4)], "rooms string, n int")
    plain = {r["column_name"]: r["null_count"] for r in null_summary(rows).collect()}
    tokens = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in null_summary(rows, na_values=("NA",)).collect()}
    assert plain == {"rooms": 1, "n": 1, "TOTAL": 2}
    assert tokens == {"rooms": (2, 50.0), "n": (1, 25.0), "TOTAL": (3, None)}
