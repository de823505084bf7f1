"""Warehouse storage: Parquet tables under one root, in two namespaces.

``raw`` holds the landing table, the quarantine and load logs; ``dw`` holds the five
dimensions, the fact, gate reports and refresh logs. Tables are addressed by path
and always read with an explicit schema, so an absent table reads as empty and an
empty partitioned table needs no inference. The fact is partitioned by month so a
month report and the merge's fingerprint probe read only the months they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.dimensions import DIMENSIONS, DimensionSpec
from starmart.schemas import FACT_STORED_SCHEMA, LANDING_SCHEMA, MONTH_COLUMN

FACT_TABLE = "FACT_TRANSACTIONS"
NAMESPACES = ("raw", "dw")

# Column under which a load's rows are kept apart in the landing table, so that a
# replayed load replaces its own rows instead of appending them twice.
LOAD_ID = "load_id"


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(spec.key, T.LongType())] + [T.StructField(a, T.StringType()) for a in spec.attributes]
    )


TABLE_SCHEMAS = {spec.table: dimension_schema(spec) for spec in DIMENSIONS}
TABLE_SCHEMAS[FACT_TABLE] = FACT_STORED_SCHEMA
TABLE_SCHEMAS["LANDING"] = T.StructType(list(LANDING_SCHEMA.fields) + [T.StructField(LOAD_ID, T.StringType())])

TABLE_NAMESPACE = {name: "dw" for name in TABLE_SCHEMAS}
TABLE_NAMESPACE["LANDING"] = "raw"
TABLE_NAMESPACE["QUARANTINE"] = "raw"
TABLE_NAMESPACE["LOAD_STAGING"] = "raw"
TABLE_NAMESPACE["LOAD_LOG"] = "raw"


@dataclass
class Warehouse:
    """Tables of one warehouse below ``root`` (any Hadoop-compatible path).

    ``tracked`` names further label columns of the fact, each with the staging column it
    comes from. Builds and refreshes fill them from then on; rows stored before are not
    rewritten and hold NULL there.
    """

    spark: SparkSession
    root: str
    tracked: Mapping[str, str] = field(default_factory=dict)

    def schema_of(self, table: str) -> T.StructType:
        """The columns of a stored table. The fact's tracked ones come after its own."""
        schema = TABLE_SCHEMAS[table]
        if table != FACT_TABLE:
            return schema
        return T.StructType([*schema.fields[:-1], *(T.StructField(c, T.StringType()) for c in self.tracked), schema.fields[-1]])

    def path(self, table: str, namespace: str | None = None) -> str:
        ns = namespace or TABLE_NAMESPACE.get(table, "dw")
        return f"{self.root.rstrip('/')}/{ns}/{table.lower()}"

    # -- namespaces -------------------------------------------------------------
    def database(self, namespace: str) -> str:
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        return f"starmart_{tag}_{namespace}"

    def ensure_namespaces(self) -> DataFrame:
        """Create the namespaces if absent and list them.

        Each namespace is a database whose location is its folder, so creating it
        also creates the folder that holds its tables.
        """
        for ns in NAMESPACES:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(ns)} "
                f"LOCATION '{self.root.rstrip('/')}/{ns}'"
            )
        names = [self.database(ns) for ns in NAMESPACES]
        return self.spark.sql("SHOW DATABASES").filter(F.col("namespace").isin(names))

    # -- reads ------------------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None, namespace: str | None = None) -> DataFrame:
        """The table's rows, or an empty DataFrame when the table was never written."""
        schema = schema or self.schema_of(table)
        if not self.exists(table, namespace):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, namespace))

    def exists(self, table: str, namespace: str | None = None) -> bool:
        """Whether the table was ever written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(table, namespace))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        return self.read(spec.table)

    def dimensions(self) -> dict:
        return {spec.table: self.dimension(spec) for spec in DIMENSIONS}

    def fact(self) -> DataFrame:
        return self.read(FACT_TABLE)

    # -- writes -----------------------------------------------------------------
    def replace(self, table: str, df: DataFrame, partition_by=None, namespace: str | None = None) -> int:
        """Create or replace a table from ``df``; returns the rows written."""
        return self._write(table, df, "overwrite", partition_by, namespace)

    def append(self, table: str, df: DataFrame, partition_by=None, namespace: str | None = None) -> int:
        """Append ``df`` (creating the table if absent); returns the rows written."""
        return self._write(table, df, "append", partition_by, namespace)

    def _write(self, table, df, mode, partition_by, namespace) -> int:
        obs = Observation(f"write_{table}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
        writer.parquet(self.path(table, namespace))
        return int(obs.get["rows"])

    def replace_partitions(self, table: str, df: DataFrame, partition_by, namespace: str | None = None) -> int:
        """Replace only the partitions present in ``df`` (creating the table if absent)."""
        obs = Observation(f"write_{table}")
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*cols)
            .parquet(self.path(table, namespace))
        )
        return int(obs.get["rows"])

    def _fact_output(self, df: DataFrame) -> DataFrame:
        """Fact rows grouped by month for writing.

        The rebalance lets adaptive execution size the write tasks: small months are
        packed together and a large month is split, so each month gets a few files
        of reasonable size instead of one file per month per upstream task.
        """
        return df.select(*self.schema_of(FACT_TABLE).names).hint("rebalance", MONTH_COLUMN)

    def replace_fact(self, df: DataFrame) -> int:
        return self.replace(FACT_TABLE, self._fact_output(df), MONTH_COLUMN)

    def append_fact(self, df: DataFrame) -> int:
        return self.append(FACT_TABLE, self._fact_output(df), MONTH_COLUMN)
