"""Dimension declarations and the one builder they share.

A dimension is declared once: its table name, key column and attribute rules.
The same declaration drives the build, the fact lookup, the insert-only merge and
the quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import surrogate_key
from starmart.operators.cleaning import label


@dataclass(frozen=True)
class DimensionSpec:
    table: str  # stored table name
    short: str  # short name used in reports
    key: str  # surrogate key column, also the fact's foreign key
    attributes: tuple  # label columns, in key order

    def members(self, items: DataFrame) -> DataFrame:
        """Distinct attribute tuples of cleaned line items, NULLs included."""
        return items.select(*self.attributes).distinct()

    def key_expr(self) -> Column:
        return surrogate_key(*self.attributes)

    def member_text(self) -> Column:
        """Attributes joined by '|', NULL written as '∅', for reports."""
        return F.concat_ws("|", *[F.coalesce(F.col(a), F.lit(NULL_MARK)) for a in self.attributes])


# How a NULL attribute is written in member text.
NULL_MARK = "∅"

DIM_AREA = DimensionSpec("DIM_AREA", "area", "AREA_ID", ("AREA_NAME",))
DIM_PROPERTY_TYPE = DimensionSpec(
    "DIM_PROPERTY_TYPE", "property_type", "PROPERTY_TYPE_ID", ("PROPERTY_TYPE", "PROPERTY_SUBTYPE")
)
DIM_TRANSACTION_TYPE = DimensionSpec(
    "DIM_TRANSACTION_TYPE",
    "transaction_type",
    "TRANSACTION_TYPE_ID",
    ("TRANSACTION_GROUP", "PROCEDURE_NAME", "IS_OFFPLAN", "IS_FREEHOLD", "USAGE_TYPE"),
)
DIM_ROOMS = DimensionSpec("DIM_ROOMS", "rooms", "ROOM_ID", ("ROOM_TYPE",))
DIM_PROJECT = DimensionSpec("DIM_PROJECT", "project", "PROJECT_ID", ("PROJECT_NAME",))

DIMENSIONS = (DIM_AREA, DIM_PROPERTY_TYPE, DIM_TRANSACTION_TYPE, DIM_ROOMS, DIM_PROJECT)
DIMENSION_BY_SHORT = {d.short: d for d in DIMENSIONS}


def staging_members(stg: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct cleaned members straight from staging; reads only the needed columns."""
    return stg.select(*[label(a).alias(a) for a in spec.attributes]).distinct()


def with_key(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add the surrogate key to distinct members (hash after distinct, never before)."""
    return members.select(spec.key_expr().alias(spec.key), *spec.attributes)


def build_dimension(stg: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per distinct normalized member, with its deterministic key.

    ``distinct`` runs as a partial aggregation before the shuffle, so each task
    sends only its own distinct labels, however skewed a label is.
    """
    return with_key(staging_members(stg, spec), spec)
