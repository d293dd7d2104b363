"""Value vectors of the calendar and number-word expressions, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from versync.functions import jalali, words


def test_jalali_text_to_gregorian(spark):
    rows = [("1402/05/10",), ("1375/03/15",), ("1401/01/01",), ("1380/01/01",), ("1403-12-30",),
            ("1402/12/30",), ("1402/05",), ("",), (None,), (" ۱۴۰۲/۰۵/۱۰ ",), ("1338/07/18 00:00:00",), ("1990-05-01",)]
    df = spark.createDataFrame(rows, "t STRING").select("t", jalali.parse_jalali_text("t").alias("d"))
    got = {r.t: r.d for r in df.collect()}
    assert got["1402/05/10"] == dt.date(2023, 8, 1)
    assert got["1375/03/15"] == dt.date(1996, 6, 4)
    assert got["1401/01/01"] == dt.date(2022, 3, 21)
    assert got["1380/01/01"] == dt.date(2001, 3, 21)
    assert got["1403-12-30"] == dt.date(2025, 3, 20)
    assert got["1402/12/30"] is None
    assert got["1402/05"] is None
    assert got[""] is None and got[None] is None
    assert got[" ۱۴۰۲/۰۵/۱۰ "] == dt.date(2023, 8, 1)
    assert got["1338/07/18 00:00:00"] is None
    assert got["1990-05-01"].year == 2611


def test_jalali_stamp_and_round_trip(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 20, 0, 0),), (dt.datetime(2024, 3, 19, 23, 59, 30),), (None,)], "ts TIMESTAMP_NTZ"
    )
    got = [r.s for r in df.select(jalali.jalali_stamp("ts").alias("s")).collect()]
    assert got == ["01_01_1403 00:00", "12_29_1402 23:59", None]
    assert jalali.jalali_literal_stamp(dt.datetime(2027, 1, 1)) == "10_11_1405 00:00"
    days = spark.range(0, 365 * 200).select(F.date_add(F.lit(dt.date(1900, 1, 1)), F.col("id").cast("int")).alias("d"))
    y, m, d = jalali.jalali_parts("d")
    back = days.select("d", jalali.to_gregorian(y, m, d).alias("b"))
    assert back.filter(F.col("b").isNull() | (F.col("b") != F.col("d"))).count() == 0


def test_amount_words(spark):
    rows = [(0,), (1000,), (-21,), (12345,), (None,), (10**15,), (-(10**15),), (999_999_999_999_999,), (110,), (1_000_001,)]
    df = spark.createDataFrame(rows, "a BIGINT").select("a", words.amount_words("a").alias("w"))
    got = {r.a: r.w for r in df.collect()}
    assert got[0] == "صفر"
    assert got[1000] == "یک هزار"
    assert got[-21] == "منفی بیست و یک"
    assert got[12345] == "دوازده هزار و سیصد و چهل و پنج"
    assert got[None] == ""
    assert got[10**15] is None and got[-(10**15)] is None
    assert got[999_999_999_999_999].startswith("نهصد و نود و نه تریلیون")
    assert got[110] == "صد و ده"
    assert got[1_000_001] == "یک میلیون و یک"
