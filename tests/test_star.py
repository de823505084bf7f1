"""Build, refresh, recovery and the quality gate on small hand-made staging tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.plans import star
from starmart.sources.warehouse import Warehouse
from tests.conftest import staging_df, staging_row

DAY1, DAY2, DAY3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)


def sample_rows():
    """Made-up staging rows covering repeats, re-cased copies, corrections and orphans."""
    return [
        staging_row(transaction_number="TX1", export_date=DAY1),
        staging_row(transaction_number="TX1", export_date=DAY1),  # exact copy
        staging_row(transaction_number=" TX1 ", area_en="harbor quarter ", export_date=DAY2),  # re-cased resend
        staging_row(transaction_number="TX1", trans_value="1000000.00", export_date=DAY2),  # corrected record
        staging_row(transaction_number="TX2", area_en="North Bay", project_en=None, rooms_en="na", export_date=DAY2),
        staging_row(transaction_number="TX3", area_en=None, prop_sb_type_en="", export_date=DAY3),  # orphan area
        staging_row(transaction_number="TX4", area_en="", instance_date="2024-08-15 09:00:00", export_date=DAY3),
        staging_row(transaction_number="TX5", instance_date="bad", project_en="  ", export_date=DAY3),
    ]


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_build_counts_members_and_fingerprints(spark, workdir):
    wh = Warehouse(spark, workdir)
    report = counts(star.build_star(staging_df(spark, sample_rows()), wh))
    assert report == {
        "DIM_AREA": 4,  # HARBOR QUARTER, NORTH BAY, NULL, ''
        "DIM_PROPERTY_TYPE": 2,  # (UNIT, FLAT), (UNIT, NOT SPECIFIED)
        "DIM_TRANSACTION_TYPE": 1,
        "DIM_ROOMS": 2,
        "DIM_PROJECT": 2,
        "FACT_TRANSACTIONS": 6,
    }
    fact = wh.fact()
    ids = sorted(r[0] for r in fact.select("FACT_ID").collect())
    assert ids == list(range(1, 7))
    orphan = fact.filter(F.col("TRANSACTION_NUMBER") == "TX3").first()
    assert orphan["AREA_ID"] is None and orphan["PROPERTY_TYPE_ID"] is not None
    blank_area = fact.filter(F.col("TRANSACTION_NUMBER") == "TX4").first()
    assert blank_area["AREA_ID"] is not None


def test_refresh_is_idempotent_and_order_free(spark, workdir):
    rows = sample_rows()
    by_day = {d: [r for r in rows if r[22] == d] for d in (DAY1, DAY2, DAY3)}
    full = Warehouse(spark, f"{workdir}/full")
    star.build_star(staging_df(spark, rows), full)

    forward = Warehouse(spark, f"{workdir}/forward")
    star.build_star(staging_df(spark, by_day[DAY1]), forward)
    for d in (DAY2, DAY3):
        star.refresh_star(staging_df(spark, by_day[d]), forward)
    again = counts(star.refresh_star(staging_df(spark, by_day[DAY3] + by_day[DAY2]), forward))
    assert set(again.values()) == {0}

    backward = Warehouse(spark, f"{workdir}/backward")
    star.build_star(staging_df(spark, by_day[DAY3]), backward)
    for d in (DAY2, DAY1):
        star.refresh_star(staging_df(spark, by_day[d]), backward)

    def content(wh):
        cols = [c for c in wh.fact().columns if c != "FACT_ID"]
        return sorted(map(tuple, wh.fact().select(*cols).collect()), key=str)

    assert content(forward) == content(full) == content(backward)
    for wh in (forward, backward):
        ids = [r[0] for r in wh.fact().select("FACT_ID").collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))
        assert counts(star.star_row_counts(wh)) == counts(star.star_row_counts(full))


def test_rerun_after_interrupted_refresh_completes_it(spark, workdir):
    rows = sample_rows()
    wh = Warehouse(spark, workdir)
    star.build_star(staging_df(spark, rows[:2]), wh)
    batch = staging_df(spark, rows[2:])
    for spec in star.DIMENSIONS:
        star.merge_dimension(batch, wh, spec)
    inserted = star.refresh_counts(batch, wh)
    assert all(inserted[s.table] == 0 for s in star.DIMENSIONS)
    assert inserted["FACT_TRANSACTIONS"] == 5
    assert wh.fact().groupBy("SOURCE_ROW_HASH").count().filter("count > 1").count() == 0


def test_replay_matches_sequential_refreshes(spark, workdir):
    rows = sample_rows()
    replayed = Warehouse(spark, f"{workdir}/replay")
    report = star.replay_batches(staging_df(spark, rows), replayed).orderBy("export_date").collect()
    seq = Warehouse(spark, f"{workdir}/seq")
    for d in (DAY1, DAY2, DAY3):
        inserted = star.refresh_counts(staging_df(spark, [r for r in rows if r[22] == d]), seq)
        row = [r for r in report if r["export_date"] == d][0]
        assert row["fact_inserted"] == inserted["FACT_TRANSACTIONS"]
        assert row["area_inserted"] == inserted["DIM_AREA"]
    assert report[-1]["fact_rows"] == 6
    a = sorted(map(tuple, replayed.fact().select("FACT_ID", "SOURCE_ROW_HASH").collect()))
    b = sorted(map(tuple, seq.fact().select("FACT_ID", "SOURCE_ROW_HASH").collect()))
    assert a == b


def test_view_of_staging_equals_view_of_the_stored_star(spark, workdir):
    from starmart.operators.measures import star_view

    # An orphan property type: one label is NULL, so both must be.
    stg = staging_df(spark, [*sample_rows(), staging_row(transaction_number="TX6", prop_type_en=None)])
    wh = Warehouse(spark, workdir)
    star.build_star(stg, wh)
    stored = star_view(wh.fact(), wh.dimensions())
    computed = star.line_item_view(stg)
    assert computed.columns == stored.columns
    assert sorted(map(str, computed.collect())) == sorted(map(str, stored.collect()))
    assert computed.filter("TRANSACTION_NUMBER = 'TX6'").first()["PROPERTY_SUBTYPE"] is None


def test_star_view_reads_the_fact_and_all_dimensions(spark, sf_small):
    from starmart.operators.dimensions import DIMENSIONS
    from starmart.plans.report_queries import star_view
    from starmart.sources.warehouse import FACT_TABLE

    files = [f.lower() for f in star_view(spark, sf_small).inputFiles()]
    for table in [FACT_TABLE, *(spec.table for spec in DIMENSIONS)]:
        assert any(table.lower() in f for f in files), table


def gate(wh):
    return {r["check"]: (r["observed"], r["passed"]) for r in star.validate_star(wh).collect()}


def test_month_slice_prunes_partitions(spark, workdir, capsys):
    from starmart.operators.reports import month_slice

    wh = Warehouse(spark, workdir)
    star.build_star(staging_df(spark, sample_rows()), wh)
    sliced = month_slice(wh.fact(), 2024, 8)
    assert [r["TRANSACTION_NUMBER"] for r in sliced.collect()] == ["TX4"]
    capsys.readouterr()
    sliced.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(TRANSACTION_MONTH" in plan
    assert "PushedFilters" in plan and "TRANSACTION_DATE" in plan
