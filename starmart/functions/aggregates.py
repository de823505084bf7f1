"""Aggregate expressions with exact intermediate arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions._util import col_of


def exact_mean(c) -> Column:
    """Mean of the non-NULL values as a double; NULL when there are none.

    Spark's ``avg`` over a decimal keeps only four more decimal places than the
    input (``avg`` of ``decimal(38,0)`` is ``decimal(38,4)``), so the mean of whole
    numbers such as buyer counts would be cut to four places. Here the sum is taken
    exactly in the input type and divided as a double.
    """
    c = col_of(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
