"""Label rules: how raw export text becomes a dimension label.

Every rule is a built-in column expression, so it stays inside whole-stage code
generation and can be pushed below joins and aggregations by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions._util import col_of

# Default member for labels that must never be missing (subtype, project).
NOT_SPECIFIED = "NOT SPECIFIED"
# Label of a value that does not apply to the row (a blank rooms or parking cell).
NOT_APPLICABLE = "NOT APPLICABLE"
# Label of a value the registry did not capture (the literal NA tokens).
NOT_CAPTURED = "DATA NOT CAPTURED"

# Tokens that mean "not captured", compared after trimming and upper-casing.
ROOMS_NOT_CAPTURED = ("NA",)
PARKING_NOT_CAPTURED = ("NA", "N/A")


def normalize_label(c) -> Column:
    """Trim outer spaces and upper-case; NULL stays NULL and '' stays ''.

    Only the space character is trimmed: tabs and other white space are kept, so a
    label with a tab is a different member and shows up in the variant reports.
    """
    return F.upper(F.trim(col_of(c)))


def is_blank(c) -> Column:
    """True when the value is NULL, empty or only spaces (never NULL itself)."""
    return F.trim(F.coalesce(col_of(c), F.lit(""))) == ""


def default_if_blank(c, label: str = NOT_SPECIFIED) -> Column:
    """The default member for a NULL or blank value, else the normalized label."""
    return F.when(is_blank(c), F.lit(label)).otherwise(normalize_label(c))


def classify_missing(c, not_captured_tokens) -> Column:
    """Keep two kinds of missing apart.

    NULL or blank gives ``NOT APPLICABLE``; a value whose normalized form is one of
    ``not_captured_tokens`` gives ``DATA NOT CAPTURED``; anything else is normalized.
    """
    label = normalize_label(c)
    return (
        F.when(is_blank(c), F.lit(NOT_APPLICABLE))
        .when(label.isin(*not_captured_tokens), F.lit(NOT_CAPTURED))
        .otherwise(label)
    )


def classify_rooms(c) -> Column:
    """Room label: only ``NA`` (any case or outer spacing) means not captured."""
    return classify_missing(c, ROOMS_NOT_CAPTURED)


def classify_parking(c) -> Column:
    """Parking text kept on the fact: ``NA`` and ``N/A`` both mean not captured."""
    return classify_missing(c, PARKING_NOT_CAPTURED)


def clean_identifier(c) -> Column:
    """Transaction number without outer spaces, case kept."""
    return F.trim(col_of(c))


def display_label(c) -> Column:
    """Proper case for report output: first letter of each space-separated word upper."""
    return F.initcap(col_of(c))
