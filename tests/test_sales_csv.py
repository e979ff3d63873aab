"""The pipe-delimited sales file: exact round trip and malformed fields."""

from __future__ import annotations

import os
import tempfile

from tessera.plans import sales as S
from tessera.sources.sales_csv import SALES_COLUMNS, read_sales_csv, write_sales_csv

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def test_round_trip_keeps_every_value(spark):
    src = spark.read.parquet(f"{data_dir('odd')}/game_sales.parquet")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/sales"
    write_sales_csv(src, path)
    back = S.game_sales_csv_load(spark, path)
    assert back.columns == SALES_COLUMNS
    assert_same_rows(spark_rows(back), spark_rows(src.select(*SALES_COLUMNS)))


def test_malformed_fields_become_null_and_rows_stay(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-", dir="/tmp")
    # Made-up lines: a bad number, a bad date, spaces kept, a quoted field holding the separator.
    lines = ["|".join(SALES_COLUMNS),
             "Game A|PS2|Action|Acme |Dev|1.5|x|0.25||2001-02-03",
             'Game B: Ünïcode|DS|Puzzle|"Bolt|Co"|Dev||2.0|||not-a-date',
             "Game A|PS2|Action|Acme |Dev|1.5|x|0.25||2001-02-03"]
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = sorted(read_sales_csv(spark, folder).collect(), key=lambda r: r.title)
    assert len(rows) == 3
    assert rows[0].publisher == "Acme " and rows[0].na_sales == 1.5 and rows[0].jp_sales is None
    assert rows[0].other_sales is None and str(rows[0].release_date) == "2001-02-03"
    b = rows[2]
    assert b.title == "Game B: Ünïcode" and b.publisher == "Bolt|Co" and b.release_date is None
    assert b.jp_sales == 2.0 and b.na_sales is None
