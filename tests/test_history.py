"""Tracked columns and reports over time on hand-made rows."""

from __future__ import annotations

import datetime as dt

from starmart.operators.history import missing_areas, month_restatements, period_comparison
from starmart.plans import star
from starmart.sources.warehouse import Warehouse
from tests.conftest import staging_df, staging_row


def test_tracking_a_column_keeps_stored_rows_and_fills_new_ones(spark, workdir):
    old = [staging_row(transaction_number=f"TX{i}", nearest_metro_en="Old Gate") for i in range(3)]
    batch = [
        old[0],  # resent
        staging_row(transaction_number="TX7", nearest_metro_en=" river "),
        staging_row(transaction_number="TX7", nearest_metro_en="Canal"),  # same fingerprint, smaller label
        staging_row(transaction_number="TX7", nearest_metro_en=None),
        staging_row(transaction_number="TX8", instance_date="2019-01-01 00:00:00"),
    ]
    before = Warehouse(spark, workdir)
    star.build_star(staging_df(spark, old), before)
    stored = {r.FACT_ID: r.TRANSACTION_NUMBER for r in before.fact().collect()}
    wh = Warehouse(spark, workdir, tracked={"NEAREST_METRO": "nearest_metro_en"})
    star.refresh_star(staging_df(spark, batch), wh)
    rows = {r.FACT_ID: r for r in wh.fact().collect()}
    assert {i: rows[i].TRANSACTION_NUMBER for i in stored} == stored
    assert {r.TRANSACTION_NUMBER: r.NEAREST_METRO for r in rows.values()} == {"TX0": None, "TX1": None, "TX2": None, "TX7": "CANAL", "TX8": None}
    star.refresh_star(staging_df(spark, batch), wh)
    assert {r.FACT_ID: r for r in wh.fact().collect()} == rows
    # A warehouse opened without the column reads the same fact.
    assert sorted(before.fact().collect()) == sorted(wh.fact().drop("NEAREST_METRO").collect())


def test_months_without_line_items_stand_for_nothing(spark):
    rows = [("A", "2021-01-05", 100, 10), ("A", "2021-03-05", 50, 10), ("A", "2022-02-01", 7, 1), ("A", "2022-03-09", 75, 5), ("A", "2022-03-10", None, 5), (None, "2022-03-10", 0, 5)]
    view = spark.createDataFrame(rows, "AREA_NAME string, d string, TRANSACTION_VALUE_AED long, ACTUAL_AREA_SQM long")
    view = view.selectExpr("AREA_NAME", "cast(d as timestamp_ntz) TRANSACTION_DATE", "cast(TRANSACTION_VALUE_AED as decimal(38,0)) TRANSACTION_VALUE_AED", "cast(ACTUAL_AREA_SQM as decimal(38,0)) ACTUAL_AREA_SQM")
    got = {(r.AREA_NAME, str(r.month)[:7]): r for r in period_comparison(view).collect()}
    assert {k: (r.total_value, r.value_ytd, r.value_year_ago, r.yoy_growth) for k, r in got.items()} == {
        ("A", "2021-01"): (100, 100, None, None),
        ("A", "2021-03"): (50, 150, None, None),
        ("A", "2022-02"): (7, 7, None, None),
        ("A", "2022-03"): (75, 82, 50, 0.5),
        (None, "2022-03"): (0, 0, None, None),
    }
    # March 2021 is a year and a day before, so April 2021 to March 2022 holds two priced items.
    assert round(got["A", "2022-03"].price_per_sqft_12m * 10.7639104, 6) == round(82 / 6, 6)
    assert round(got["A", "2022-02"].price_per_sqft_12m * 10.7639104, 6) == round(57 / 11, 6)
    assert got[None, "2022-03"].price_per_sqft_12m is None


def test_restatements_grow_to_completeness_and_ignore_resent_rows(spark):
    day = lambda month: dt.date(2024, month, 20)
    rows = [
        staging_row(transaction_number="TX1", export_date=day(5)),
        staging_row(transaction_number="TX1", export_date=day(6)),  # resent
        staging_row(transaction_number="TX1", trans_value="7", export_date=day(7)),  # further line item
        staging_row(transaction_number="TX2", trans_value=None, export_date=day(7)),
        staging_row(transaction_number="TX3", instance_date="unknown", export_date=day(7)),
    ]
    got = [tuple(r)[1:] for r in month_restatements(staging_df(spark, rows)).orderBy("known_month").collect()]
    assert got == [(dt.date(2024, 5, 1), 1, 1, 1, 1000000, 1 / 3), (dt.date(2024, 7, 1), 2, 3, 2, 1000007, 1.0)]


def test_areas_are_proposed_only_where_the_project_settles_them(spark):
    rows = [
        staging_row(transaction_number="TX1", area_en=None, export_date=dt.date(2024, 6, 1), source_file="b.csv"),
        staging_row(transaction_number="TX1", area_en=None, export_date=dt.date(2024, 6, 1), source_file="a.csv"),
        staging_row(transaction_number="TX2", area_en=" ", project_en="Two Towers"),
        staging_row(transaction_number="TX3", area_en="", project_en=None),
        staging_row(transaction_number="TX4"),
        staging_row(transaction_number="TX5", area_en=" harbor QUARTER "),
        staging_row(transaction_number="TX6", area_en="East", project_en="two towers"),
        staging_row(transaction_number="TX7", area_en="West", project_en="Two Towers "),
        staging_row(transaction_number="TX8", area_en="West", project_en=""),
    ]
    got = {r.TRANSACTION_NUMBER: r for r in missing_areas(staging_df(spark, rows)).collect()}
    assert {k: (r.fails_gate, r.candidate_areas, r.proposed_area) for k, r in got.items()} == {
        "TX1": (True, 1, "HARBOR QUARTER"), "TX2": (False, 2, None), "TX3": (False, 0, None)
    }
    assert (got["TX1"].first_export, got["TX1"].source_file) == (dt.date(2024, 6, 1), "a.csv")
