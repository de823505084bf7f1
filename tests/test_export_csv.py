"""Parsing export lines and files: quoting, empty values, widths, conversions, rejects."""

from __future__ import annotations

import csv
import gzip
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.schemas import EXPORT_COLUMNS

BOM = "﻿"


def record(**overrides):
    values = {c: f"v_{c}" for c in EXPORT_COLUMNS}
    values.update(
        transaction_number="TX1",
        instance_date="2024-01-02 03:04:05",
        trans_value="1000",
        procedure_area="10.50",
        actual_area="10.50",
        total_buyer="1",
        total_seller="2",
    )
    values.update(overrides)
    return values


def to_line(values, quote_all=()):
    out = []
    for c in EXPORT_COLUMNS:
        v = values[c]
        if v is None:
            out.append("")
        elif v == "" or "," in v or '"' in v or c in quote_all:
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def lines_df(spark, lines, file_name="f.csv"):
    rows = [(file_name, i + 1, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")


@pytest.mark.parametrize("subfolder", ["sf0.001", "odd"])
def test_file_summary_matches_python_csv(spark, data_root, subfolder):
    from starmart.plans.load_queries import export_file_summary

    table = pq.read_table(f"{data_root}/{subfolder}/export_lines.parquet").to_pylist()
    want = {}
    for r in table:
        text = r["line"].removeprefix(BOM)
        width = len(next(csv.reader([text])))
        s = want.setdefault(r["file_name"], {"lines": 0, "records": 0, "header_fields": None, "text_bytes": 0})
        s["lines"] += 1
        s["text_bytes"] += len(r["line"].encode("utf-8"))
        if r["line_no"] == 1:
            s["header_fields"] = width
        elif r["line"] != "" and width == 22:
            s["records"] += 1
    got = {
        r["file_name"]: {k: r[k] for k in ("lines", "records", "header_fields", "text_bytes")}
        for r in export_file_summary(spark, f"{data_root}/{subfolder}").collect()
    }
    assert got == want


def split_fields(text):
    """Fields of one CSV line: an unquoted empty field is None, a quoted one ''."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i, buf = i + 1, []
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            while i < n and text[i] != ",":
                buf.append(text[i])
                i += 1
            out.append("".join(buf))
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            out.append(text[i:j] or None)
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(None)
            return out


@pytest.mark.parametrize("subfolder", ["sf0.001", "odd"])
def test_precheck_matches_python(spark, data_root, subfolder):
    from starmart.plans.load_queries import precheck_export

    want = {}
    for r in pq.read_table(f"{data_root}/{subfolder}/export_lines.parquet").to_pylist():
        fields = split_fields(r["line"].removeprefix(BOM))
        s = want.setdefault(r["file_name"], {"data_rows": 0, "column_count": None, "null_cells": 0, "numbers": set()})
        if r["line_no"] == 1:
            s["column_count"] = len(fields)
        elif r["line"] != "" and len(fields) == 22:
            s["data_rows"] += 1
            s["null_cells"] += sum(f is None for f in fields)
            s["numbers"].add(fields[0])
    want = {
        name: (s["data_rows"], s["column_count"], s["null_cells"], s["data_rows"] - len(s["numbers"]))
        for name, s in want.items()
    }
    got = {
        r["file_name"]: (r["data_rows"], r["column_count"], r["null_cells"], r["surplus_numbers"])
        for r in precheck_export(spark, f"{data_root}/{subfolder}").collect()
    }
    assert got == want


def test_load_reconciliation_accounts_for_every_record(spark, data_root):
    from starmart.plans.load_queries import load_reconciliation, load_typed_landing, rejected_lines

    folder = f"{data_root}/odd"
    records_parsed = sum(
        1
        for r in pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
        if r["line_no"] != 1 and r["line"] != "" and len(split_fields(r["line"].removeprefix(BOM))) == 22
    )
    got = load_reconciliation(spark, folder).first()
    assert got["rows_before"] == pq.read_metadata(f"{folder}/landing_rows.parquet").num_rows
    assert got["records_parsed"] == records_parsed
    assert got["rows_added"] == got["rows_after"] - got["rows_before"] == load_typed_landing(spark, folder).count()
    bad_values = rejected_lines(spark, folder).filter(F.col("reason") == "bad_value").count()
    assert bad_values > 0
    assert got["rows_added"] + bad_values == records_parsed


def test_final_line_break_is_no_value(spark):
    from pyspark.sql import functions as F

    from starmart.functions.parsing import safe_number, safe_timestamp

    row = spark.range(1).select(safe_number(F.lit("100\n")).alias("n"), safe_timestamp(F.lit("2024-01-02 03:04:05\n")).alias("t")).first()
    assert (row["n"], row["t"]) == (None, None)
