"""Insert-only merge: rows of a batch whose key the target does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def new_rows(source: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Left anti join on ``keys``: the source rows absent from ``target``.

    Only the key columns of the target are read. Running the same source again
    after its rows were appended yields nothing, which makes refreshes idempotent.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return source.join(target.select(*keys), keys, "left_anti")
