"""Loading folders of exports with line breaks inside fields."""

from __future__ import annotations

import gzip
import os

import pytest

from starmart.schemas import EXPORT_COLUMNS, EXPORT_HEADER
from starmart.sources import export_folder
from starmart.sources.export_folder import load_folder, loaded_records, rejected_records
from starmart.sources.warehouse import Warehouse

N = len(EXPORT_COLUMNS)


def record(*values):
    return tuple([*values, *[None] * (N - len(values))])


# Made-up records: line breaks, quotes, outer spaces, '' beside NULL, a repeat, only NULLs.
ROWS = [
    record("TX1", "a\nb\n\nc", ' "quoted", ', ""),
    record("TX1", "a\nb\n\nc", ' "quoted", ', ""),
    record(),
    record("", "\r\n", "back\\slash", '"', "\n"),
    record("é", "x\ry", ",", '""'),
]


def export_file(path, rows):
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    text = "\n".join([EXPORT_HEADER, *(",".join(map(quote, r)) for r in rows)]) + "\n"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        file.write(text)


def contents(wh):
    return sorted((tuple(r) for r in loaded_records(wh).drop("file_name").collect()), key=str)


def test_fields_come_back_as_written_and_files_are_cleared(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    export_file(f"{workdir}/in/a b%1.csv.gz", ROWS[:3])
    export_file(f"{workdir}/in/c.csv.gz", ROWS[3:])
    export_file(f"{workdir}/in/empty.csv.gz", [])
    assert load_folder(spark, f"{workdir}/in", wh, f"{workdir}/done") == len(ROWS)
    assert contents(wh) == sorted(ROWS, key=str)
    assert {r.file_name for r in loaded_records(wh).select("file_name").collect()} == {"a b%1.csv.gz", "c.csv.gz"}
    assert not [f for f in os.listdir(f"{workdir}/in") if f.endswith(".gz")]
    assert load_folder(spark, f"{workdir}/in", wh, f"{workdir}/done") == 0
    # A new delivery under an old name is another file.
    export_file(f"{workdir}/in/c.csv.gz", ROWS[:1])
    load_folder(spark, f"{workdir}/in", wh, f"{workdir}/done")
    assert contents(wh) == sorted([*ROWS, ROWS[0]], key=str)
    assert sum(f.endswith(".gz") for _, _, files in os.walk(f"{workdir}/done") for f in files) == 4


def test_load_that_stopped_before_clearing_is_repeated_without_doubling(spark, workdir, monkeypatch):
    wh = Warehouse(spark, f"{workdir}/wh")
    export_file(f"{workdir}/in/a.csv.gz", ROWS)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(export_folder, "clear_files", stop)
        load_folder(spark, f"{workdir}/in", wh, f"{workdir}/done")
    assert os.path.exists(f"{workdir}/in/a.csv.gz")
    assert contents(wh) == sorted(ROWS, key=str)
    load_folder(spark, f"{workdir}/in", wh, f"{workdir}/done")
    assert contents(wh) == sorted(ROWS, key=str)
    assert not os.path.exists(f"{workdir}/in/a.csv.gz")


def test_records_of_the_wrong_width_are_kept_apart(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/wh")
    export_file(f"{workdir}/in/a.csv.gz", [ROWS[0], ("too", "short"), record("TX2") + ("one more",)])
    load_folder(spark, f"{workdir}/in", wh, f"{workdir}/done")
    assert contents(wh) == [ROWS[0]]
    assert rejected_records(wh).count() == 2
