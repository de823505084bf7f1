"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starmart.schemas import STAGING_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


STAGING_FIELDS = STAGING_SCHEMA.fieldNames()


def staging_row(**values):
    """A staging row with plausible defaults; keyword arguments override columns."""
    import datetime as dt

    row = {
        "transaction_number": "TX2024000001",
        "instance_date": "2024-05-01 10:00:00",
        "group_en": "Sales",
        "procedure_en": "Sale Transfer",
        "is_offplan_en": "Ready",
        "is_free_hold_en": "Free Hold",
        "usage_en": "Residential",
        "area_en": "Harbor Quarter",
        "prop_type_en": "Unit",
        "prop_sb_type_en": "Flat",
        "trans_value": "1000000",
        "procedure_area": "100.00",
        "actual_area": "100.00",
        "rooms_en": "1 B/R",
        "parking": "P-1",
        "nearest_metro_en": None,
        "nearest_mall_en": None,
        "nearest_landmark_en": None,
        "total_buyer": "1",
        "total_seller": "1",
        "master_project_en": None,
        "project_en": "Elara Residences",
        "export_date": dt.date(2024, 5, 2),
        "source_file": "deals_20240502_000.csv",
    }
    row.update(values)
    return tuple(row[f] for f in STAGING_FIELDS)


def staging_df(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)
