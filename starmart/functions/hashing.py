"""Deterministic content hashes for dimension keys and row fingerprints.

Each input is encoded as ``<length>:<value>``, or ``-`` for NULL, and the
encodings are concatenated and hashed with MD5. The length prefix makes the
encoding unambiguous, so NULL differs from '', and ('A', NULL) differs from
(NULL, 'A'), which a NULL-skipping hash would confuse. The result depends on the
values only, never on load order, partitioning or the run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions._util import col_of

# Number of leading hex digits of the digest kept in a 64-bit key (60 bits, so the
# key is always a positive bigint).
KEY_HEX_DIGITS = 15


def encode_part(c) -> Column:
    c = col_of(c)
    return F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))


def content_digest(*cols) -> Column:
    """32 hexadecimal digits of MD5 over the encoded values."""
    return F.md5(F.concat(*[encode_part(c) for c in cols]))


def row_fingerprint(*cols) -> Column:
    """Fingerprint of a row: the whole digest of its inputs, as text."""
    return content_digest(*cols)


def surrogate_key(*cols) -> Column:
    """64-bit dimension key: the first 15 hex digits of the digest as a bigint."""
    return F.conv(F.substring(content_digest(*cols), 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")
