import datetime as dt

from pyspark.sql import functions as F

from lakekit.functions import digits_only, integer_text_to_long, now_literal, strict_iso_date, trim_spaces, utc_date


def test_integer_text(spark):
    vals = [" 12 ", "+7", "-3", "C12", "12.0", "", None, "\t5", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.v for r in df.select(integer_text_to_long("t").alias("v")).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, None]


def test_strict_dates_digits_and_spaces(spark):
    df = spark.createDataFrame([("1990-01-05", " a\t ", "(555) 01-2"), ("1990-1-5", "", "n/a"), ("1990-13-45", None, None)],
                               "d string, s string, p string")
    rows = df.select(strict_iso_date("d").alias("d"), trim_spaces("s").alias("s"), digits_only("p").alias("p")).collect()
    assert [str(r.d) if r.d else None for r in rows] == ["1990-01-05", None, None]
    assert [r.s for r in rows] == ["a\t", "", None]
    assert [r.p for r in rows] == ["555012", "", None]


def test_utc_date_ignores_session_time_zone(spark):
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        instant = dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc)  # still Dec 31 in Los Angeles
        row = spark.range(1).select(utc_date(F.lit(instant)).alias("d"), now_literal("2025-01-01 00:00:00").alias("n")).first()
        assert str(row.d) == "2024-01-01"
        assert spark.range(1).select(utc_date(now_literal("2025-01-01 00:00:00")).alias("d")).first().d == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
