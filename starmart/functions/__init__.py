"""Column expressions used throughout the warehouse (all JVM built-ins)."""

from starmart.functions.aggregates import exact_mean
from starmart.functions.hashing import content_digest, encode_part, row_fingerprint, surrogate_key
from starmart.functions.labels import (
    NOT_APPLICABLE,
    NOT_CAPTURED,
    NOT_SPECIFIED,
    classify_missing,
    classify_parking,
    classify_rooms,
    clean_identifier,
    default_if_blank,
    display_label,
    is_blank,
    normalize_label,
)
from starmart.functions.parsing import is_plain_number, is_timestamp_text, safe_number, safe_timestamp

__all__ = [
    "NOT_APPLICABLE",
    "NOT_CAPTURED",
    "NOT_SPECIFIED",
    "classify_missing",
    "classify_parking",
    "classify_rooms",
    "clean_identifier",
    "content_digest",
    "default_if_blank",
    "display_label",
    "encode_part",
    "exact_mean",
    "is_blank",
    "is_plain_number",
    "is_timestamp_text",
    "normalize_label",
    "row_fingerprint",
    "safe_number",
    "safe_timestamp",
    "surrogate_key",
]
