"""The daily run, its ledger, and tables published by name, on hand-made exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.measures import headline_kpis
from starmart.plans import catalog, star
from starmart.plans.star_queries import daily_export_run
from starmart.schemas import EXPORT_COLUMNS, EXPORT_HEADER
from starmart.sources.warehouse import Warehouse
from tests.conftest import staging_df, staging_row

# Made-up deals: stored ones, then arriving ones with a resent deal, a new area and a value that doesn't convert.
STORED = [staging_row(transaction_number="TX1"), staging_row(transaction_number="TX2", area_en="North Bay", trans_value="5")]
ARRIVED = [
    staging_row(transaction_number="TX1"),
    staging_row(transaction_number="TX3", trans_value="250"),
    staging_row(transaction_number="TX4", area_en="Old Town", trans_value="1,000"),
]
STEPS = ["note the star", "pre-check", "load", "merge", "gate", "publish", "end"]


def lines_of(spark, rows, name="a.csv"):
    quoted = lambda r: ",".join("" if v is None else f'"{v}"' for v in r[: len(EXPORT_COLUMNS)])
    lines = [EXPORT_HEADER, *map(quoted, rows), "too,short"]
    arrived = dt.datetime(2024, 6, 1)
    return spark.createDataFrame([(name, i, line, arrived) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string, arrived_at timestamp_ntz")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def fact_of(wh):
    return rows_of(wh.fact().drop("FACT_ID"))


@pytest.fixture
def built(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    star.build_star(staging_df(spark, STORED), wh)
    return wh


def test_published_tables_are_selected_by_name(spark, built):
    catalog.store_staging(built, staging_df(spark, STORED))
    catalog.publish_tables(built)
    assert spark.sql("SELECT ROOM_TYPE FROM DW.DIM_ROOMS").collect() == [("1 B/R",)]
    for table in star.STAR_TABLES:
        assert spark.table(f"dw.{table}").count() == built.read(table).count()
    assert spark.table("RAW.TRANSACTIONS_STAGING").count() == 2
    first = rows_of(catalog.data_dictionary(built))
    catalog.publish_tables(built)
    assert rows_of(catalog.data_dictionary(built)) == first
    # A refresh's new months are found after publishing again.
    star.refresh_counts(staging_df(spark, [staging_row(transaction_number="TX9", instance_date="2019-01-01 00:00:00")]), built)
    catalog.publish_tables(built)
    assert spark.table("DW.FACT_TRANSACTIONS").count() == 3


def test_publishing_spares_tables_with_data_of_their_own(spark, built):
    catalog.store_staging(built, staging_df(spark, STORED))
    catalog.publish_tables(built)
    spark.sql("DROP TABLE DW.DIM_ROOMS")
    spark.range(1).select(F.col("id").alias("ROOM_ID")).write.saveAsTable("DW.DIM_ROOMS")
    try:
        with pytest.raises(ValueError):
            catalog.publish_tables(built)
        assert spark.table("DW.DIM_ROOMS").count() == 1
    finally:
        spark.sql("DROP TABLE DW.DIM_ROOMS")
