"""Key lookups of line items against dimensions.

Lookups are left equi-joins on the cleaned labels with plain equality, so a NULL
label finds no member and leaves a NULL key (an orphan the quality gate reports),
while '' matches the '' member.

A dimension is broadcast only behind a size check. When its row count is already
known (observed while writing it) and within the bound, the join is hinted to
broadcast. Otherwise the planner decides from the table's file statistics
(``spark.sql.autoBroadcastJoinThreshold``) and adaptive execution re-plans from
the measured size at run time; a dimension too big to broadcast is joined by
shuffle, with adaptive skew splitting on the fact side for hot labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimensions import DimensionSpec

# Largest dimension, in rows, that is broadcast to every task. Labels are at most a
# few hundred bytes, so this keeps a broadcast well under a hundred megabytes.
MAX_BROADCAST_ROWS = 250_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``small`` only when its row count is proven to be at most ``max_rows``.

    ``known_rows`` is a count already observed (for example while writing the
    table); otherwise the count is taken with a ``limit``, so an unexpectedly large
    side is never scanned in full just to decide.
    """
    n = known_rows if known_rows is not None else small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_key(
    items: DataFrame,
    dim: DataFrame,
    spec: DimensionSpec,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Add ``spec.key`` to each line item; unmatched rows keep a NULL key.

    Row count is preserved because dimension members are unique per attribute tuple
    (see the duplicate-label check).
    """
    side = dim.select(spec.key, *spec.attributes)
    if known_rows is not None and known_rows <= max_broadcast_rows:
        side = F.broadcast(side)
    return items.join(side, list(spec.attributes), "left")


def lookup_all(
    items: DataFrame, dims: dict, specs, max_broadcast_rows: int = MAX_BROADCAST_ROWS, sizes: dict | None = None
) -> DataFrame:
    """Look up every dimension in ``specs``; ``dims`` maps table name to DataFrame.

    ``sizes`` optionally maps table name to a known row count.
    """
    sizes = sizes or {}
    out = items
    for spec in specs:
        out = lookup_key(out, dims[spec.table], spec, max_broadcast_rows, sizes.get(spec.table))
    return out
