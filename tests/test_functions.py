"""Label rules, safe parsers and hashes on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from starmart.functions import (
    classify_parking,
    classify_rooms,
    clean_identifier,
    default_if_blank,
    display_label,
    is_blank,
    normalize_label,
    row_fingerprint,
    safe_number,
    safe_timestamp,
    surrogate_key,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def apply(spark, values, rule):
    return [r[0] for r in one_col(spark, values).select(rule(F.col("v"))).collect()]


def test_normalize_label_trims_spaces_only_and_keeps_null_and_empty(spark):
    got = apply(spark, ["  harbor Quarter ", None, "", "\tTab", "a "], normalize_label)
    assert got == ["HARBOR QUARTER", None, "", "\tTAB", "A "]


def test_is_blank(spark):
    got = apply(spark, [None, "", "   ", "\t", "x"], is_blank)
    assert got == [True, True, True, False, False]


def test_default_if_blank(spark):
    got = apply(spark, [None, "", "  ", " villa ", "NA"], default_if_blank)
    assert got == ["NOT SPECIFIED", "NOT SPECIFIED", "NOT SPECIFIED", "VILLA", "NA"]


def test_rooms_and_parking_keep_two_kinds_of_missing_apart(spark):
    values = [None, "", "  ", "NA", "na", " Na ", "N/A", "n/a", "2 b/r"]
    assert apply(spark, values, classify_rooms) == [
        "NOT APPLICABLE",
        "NOT APPLICABLE",
        "NOT APPLICABLE",
        "DATA NOT CAPTURED",
        "DATA NOT CAPTURED",
        "DATA NOT CAPTURED",
        "N/A",
        "N/A",
        "2 B/R",
    ]
    assert apply(spark, values, classify_parking)[6:8] == ["DATA NOT CAPTURED", "DATA NOT CAPTURED"]


def test_clean_identifier_keeps_case(spark):
    assert apply(spark, ["  tx2020 ", None], clean_identifier) == ["tx2020", None]


def test_safe_timestamp_accepts_only_the_exact_shape(spark):
    values = [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
        " 2024-01-01 10:00:00",
        "2021/11/09 08:37",
        "14-10-2023",
        "not recorded",
        "",
        None,
        "2024-01-01 10:60:00",
    ]
    got = apply(spark, values, safe_timestamp)
    assert got[0] == dt.datetime(2024, 3, 10, 2, 30)
    assert got[1] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[2:] == [None] * 10


def test_safe_number_rounds_half_away_from_zero_and_rejects_commas(spark):
    values = ["12.5", "80.49", "-3.5", "0", "866000.00", "1,250,000", "n/a", "", None, "1e3", " 7", "2.0"]
    got = apply(spark, values, safe_number)
    d = decimal.Decimal
    assert got == [d(13), d(80), d(-4), d(0), d(866000), None, None, None, None, None, None, d(2)]


def test_surrogate_key_vectors(spark):
    got = apply(spark, ["NORTH BAY", "", None], surrogate_key)
    assert got == [532172066937920862, 694055643354293133, 231607639459718452]


def test_keys_tell_null_from_empty_and_positions_apart(spark):
    df = spark.createDataFrame([("A", None), (None, "A"), ("", None), (None, None), ("A|", ""), ("A", "|")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == len(keys)
    assert all(k > 0 for k in keys)


def test_fingerprint_is_32_hex_digits(spark):
    df = spark.createDataFrame([("x", None)], "a string, b string")
    (fp,) = df.select(row_fingerprint("a", "b")).first()
    assert len(fp) == 32 and int(fp, 16) >= 0


def test_display_label_proper_cases_words(spark):
    got = apply(spark, ["HARBOR QUARTER", "PHASE 2", "", None], display_label)
    assert got == ["Harbor Quarter", "Phase 2", "", None]
