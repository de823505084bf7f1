"""Column names and schemas of the export, landing and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 export columns, in file order (lower-case names as used in staging).
EXPORT_COLUMNS = (
    "transaction_number",
    "instance_date",
    "group_en",
    "procedure_en",
    "is_offplan_en",
    "is_free_hold_en",
    "usage_en",
    "area_en",
    "prop_type_en",
    "prop_sb_type_en",
    "trans_value",
    "procedure_area",
    "actual_area",
    "rooms_en",
    "parking",
    "nearest_metro_en",
    "nearest_mall_en",
    "nearest_landmark_en",
    "total_buyer",
    "total_seller",
    "master_project_en",
    "project_en",
)

# Header line of an export file: the same names, upper-cased, comma-separated.
EXPORT_HEADER = ",".join(c.upper() for c in EXPORT_COLUMNS)

# Columns the staging table adds to the export columns.
STAGING_FILE_COLUMNS = ("export_date", "source_file")

EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])

STAGING_SCHEMA = T.StructType(
    list(EXPORT_TEXT_SCHEMA.fields)
    + [T.StructField("export_date", T.DateType()), T.StructField("source_file", T.StringType())]
)

# Typed landing columns that are not text, with their types.
LANDING_TYPED = {
    "instance_date": T.TimestampNTZType(),
    "trans_value": T.DecimalType(18, 2),
    "procedure_area": T.DecimalType(18, 2),
    "actual_area": T.DecimalType(18, 2),
    "total_buyer": T.DecimalType(38, 0),
    "total_seller": T.DecimalType(38, 0),
}

# Longest transaction number the landing table accepts.
MAX_TRANSACTION_NUMBER_LENGTH = 100

LANDING_SCHEMA = T.StructType(
    [T.StructField(c, LANDING_TYPED.get(c, T.StringType())) for c in EXPORT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

MEASURE = T.DecimalType(38, 0)

# Stored fact columns, in order; TRANSACTION_MONTH is the physical partition column.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("FACT_ID", T.LongType()),
        T.StructField("TRANSACTION_NUMBER", T.StringType()),
        T.StructField("TRANSACTION_DATE", T.TimestampNTZType()),
        T.StructField("TRANSACTION_VALUE_AED", MEASURE),
        T.StructField("PROCEDURE_AREA_SQM", MEASURE),
        T.StructField("ACTUAL_AREA_SQM", MEASURE),
        T.StructField("TOTAL_BUYERS", MEASURE),
        T.StructField("TOTAL_SELLERS", MEASURE),
        T.StructField("PARKING", T.StringType()),
        T.StructField("AREA_ID", T.LongType()),
        T.StructField("PROPERTY_TYPE_ID", T.LongType()),
        T.StructField("TRANSACTION_TYPE_ID", T.LongType()),
        T.StructField("ROOM_ID", T.LongType()),
        T.StructField("PROJECT_ID", T.LongType()),
        T.StructField("SOURCE_ROW_HASH", T.StringType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
MONTH_COLUMN = "TRANSACTION_MONTH"
FACT_STORED_SCHEMA = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField(MONTH_COLUMN, T.IntegerType())])
