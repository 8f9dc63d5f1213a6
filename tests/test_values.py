import datetime as dt

import pytest
from pyspark.sql import functions as F

from featline.functions.timeutil import minus_months
from featline.functions.values import canonical_entity, numeric_value, strict_timestamp


def test_numeric_text(spark):
    cases = {
        "12.5": 12.5,
        " 42.10": 42.10,
        "1e3": 1000.0,
        "-3": -3.0,
        "+4.": 4.0,
        ".5": 0.5,
        "1250": 1250.0,
        "NA": None,
        "1,250.00": None,
        "12.50 EUR": None,
        "x": None,
        "": None,
        "∞": None,
        "0x1F": None,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "1.5d": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", numeric_value("v").alias("x")).collect()}
    for k, want in cases.items():
        assert got[k] == pytest.approx(want) if want is not None else got[k] is None, k
    assert got[None] is None


def test_strict_timestamp(spark):
    rows = ["2023-02-28 10:00:00", "2023-02-30 10:00:00", "2023/01/05 10:00:00", "2023-01-05T10:00:00", "", "2024-02-29 16:00:00", "2023-02-29 16:00:00", "2023-1-5 10:00:00"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r["x"] for r in df.select(strict_timestamp("t").alias("x")).collect()]
    assert got == [dt.datetime(2023, 2, 28, 10), None, None, None, None, dt.datetime(2024, 2, 29, 16), None, None]


def test_month_arithmetic_clamps_and_ignores_zone(spark):
    rows = [("2024-03-31 16:00:00", 1, "2024-02-29 16:00:00"), ("2023-05-31 00:00:00", 3, "2023-02-28 00:00:00"),
            ("2019-02-28 00:00:00", 1, "2019-01-28 00:00:00"), ("1998-03-31 00:00:00", 1, "1998-02-28 00:00:00")]
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(a, n) for a, n, _ in rows], "a string, n int").select(
            minus_months(F.to_timestamp_ntz("a"), F.col("n")).cast("string").alias("s")
        )
        assert [r["s"] for r in df.collect()] == [w for _, _, w in rows]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_canonical_entity(spark):
    rows = [" 20000123", "020000123", "20000123 ", "000", "0", "abc", ""]
    df = spark.createDataFrame([(r,) for r in rows], "e string")
    got = [r["c"] for r in df.select(canonical_entity("e").alias("c")).collect()]
    assert got == ["20000123", "20000123", "20000123", "0", "0", "abc", ""]


def test_bucket_starts_ignore_session_zone(spark):
    from featline.functions.timeutil import day_start, month_start

    # Wall-clock times inside daylight-saving gaps of some zones.
    rows = ["2024-03-10 02:30:00", "2024-03-31 02:30:00", "2023-10-01 00:15:00"]
    for zone in ("UTC", "America/New_York", "Europe/Berlin", "America/Santiago"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(r,) for r in rows], "a string").select(F.to_timestamp_ntz("a").alias("t"))
        got = [(r["m"], r["d"]) for r in df.select(month_start("t").cast("string").alias("m"), day_start("t").cast("string").alias("d")).collect()]
        assert got == [
            ("2024-03-01 00:00:00", "2024-03-10 00:00:00"),
            ("2024-03-01 00:00:00", "2024-03-31 00:00:00"),
            ("2023-10-01 00:00:00", "2023-10-01 00:00:00"),
        ], zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")
