"""Load a folder of CSV exports whose quoted fields may hold line breaks, each file once.

Files are read by record instead of by line, so a record may run over several lines. That
makes a file one task's work, however large; compressed files can't be split anyway.
The fields stay text, exactly as exported.

A file's records are stored under an identity made of its path, size and time, and only
then is the file moved out of the folder. A load that stopped between the two finds the
file again and replaces its records by the same ones, so none are lost or doubled; a later
delivery under an old name has another time and is added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import EXPORT_COLUMNS, EXPORT_TEXT_SCHEMA
from starmart.session import setting
from starmart.sources.export_csv import CSV_OPTIONS, file_name_of
from starmart.sources.warehouse import Warehouse

TABLE = "EXPORT_RECORDS"
FILE_ID = "file_id"
#: Text of a record that hasn't as many fields as an export has columns.
REJECTED = "rejected_text"

STORED_SCHEMA = T.StructType(
    [*EXPORT_TEXT_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in (REJECTED, "file_name", FILE_ID))]
)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files in ``folder``, with their file's name and identity.

    Columns are taken by position, below a header line. An empty field is NULL and ``""``
    is empty text. A record of the wrong width has its text in ``rejected_text``.
    """
    schema = T.StructType([*EXPORT_TEXT_SCHEMA.fields, T.StructField(REJECTED, T.StringType())])
    options = {**CSV_OPTIONS, "header": "true", "multiLine": "true", "lineSep": "\n", "columnNameOfCorruptRecord": REJECTED}
    file = [F.col(f"_metadata.{part}").cast("string") for part in ("file_path", "file_size", "file_modification_time")]
    return spark.read.schema(schema).options(**options).csv(folder).select(
        *EXPORT_COLUMNS,
        REJECTED,
        file_name_of(F.col("_metadata.file_name")).alias("file_name"),
        F.sha1(F.concat_ws("|", *file)).alias(FILE_ID),
    )


def clear_files(spark: SparkSession, files: list[str], loaded_folder: str) -> None:
    """Move files into a new folder below ``loaded_folder``, so that no later load sees them."""
    fs = spark._jvm.org.apache.hadoop.fs
    configuration = spark._jsc.hadoopConfiguration()
    target = fs.Path(f"{loaded_folder.rstrip('/')}/{uuid.uuid4().hex[:12]}")
    system = target.getFileSystem(configuration)
    system.mkdirs(target)
    for file in files:
        source = fs.Path(spark._jvm.java.net.URI(file))
        if not system.rename(source, fs.Path(target, source.getName())):
            raise OSError(f"could not move {file} to {target}")


def load_folder(spark: SparkSession, folder: str, wh: Warehouse, loaded_folder: str) -> int:
    """Store the records of every file in ``folder`` and clear the folder; returns the records stored.

    ``loaded_folder`` keeps the loaded files; it lies on the same file system, outside ``folder``.
    Files that arrive during the load wait for the next one.
    """
    records = read_records(spark, folder)
    files = records.inputFiles()
    if not files:
        return 0
    # A task reads file after file, so it can write without sorting them all by file first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "32"):
        stored = wh.replace_partitions(TABLE, records, FILE_ID, namespace="raw")
    clear_files(spark, files, loaded_folder)
    return stored


def loaded_records(wh: Warehouse) -> DataFrame:
    """Text records of all loads, repeated ones included, with their file's name."""
    return wh.read(TABLE, STORED_SCHEMA, namespace="raw").where(F.col(REJECTED).isNull()).select(*EXPORT_COLUMNS, "file_name")


def rejected_records(wh: Warehouse) -> DataFrame:
    """Text of the records of the wrong width, by file."""
    return wh.read(TABLE, STORED_SCHEMA, namespace="raw").where(F.col(REJECTED).isNotNull()).select("file_name", REJECTED)
