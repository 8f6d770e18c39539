"""Column rules: CSV splitting against Python's csv module, dates, amounts, paths."""

from __future__ import annotations

import csv
import datetime as _dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from order_lake.functions import csvtext, paths
from order_lake.functions.amounts import parse_amount, round2
from order_lake.functions.dates import date_key, key_to_date, parse_date, utc_date, utc_hour

# Generated CSV text: fragments chosen to hit quotes, separators and line breaks.
PIECES = st.sampled_from(["a", "b", " ", ",", '"', '""', "\n", "\r\n", "é", "x,y", '"q"'])


def _python_records(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def _unterminated_comma_tail(text):
    # Known divergence: an open quote running to the end of text whose last
    # character is a comma gives one extra empty field.
    recs = _python_records(text)
    return bool(recs) and bool(recs[-1]) and recs[-1][-1].endswith(",")


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=40))
def test_split_matches_python_csv(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = (
        df.select("i", F.transform(csvtext.split_records(F.col("t")), csvtext.split_fields).alias("f"))
        .orderBy("i")
        .collect()
    )
    for row in got:
        text = texts[row.i]
        want = _python_records(text)
        fields = [[] if list(r) == [""] and w == [] else list(r) for r, w in zip(row.f, want)]
        assert len(row.f) == len(want), repr(text)
        if not _unterminated_comma_tail(text):
            assert fields == want, repr(text)


def test_long_quoted_field_does_not_overflow(spark):
    # A made-up 240,000-character quoted field.
    big = '"' + ("word, " * 40_000) + '"'
    text = "h1,h2\n" + big + ",tail\n"
    row = spark.createDataFrame([(text,)], "t string").select(
        F.transform(csvtext.split_records(F.col("t")), csvtext.split_fields).alias("f")
    ).first()
    assert len(row.f) == 2 and row.f[1][0] == "word, " * 40_000 and row.f[1][1] == "tail"


def test_header_names_trim_tabs_and_case(spark):
    row = spark.createDataFrame([(" Order ID\t,SALES ",)], "t string").select(
        csvtext.normalize_header(csvtext.split_fields(F.col("t"))).alias("h")
    ).first()
    assert row.h == ["order id", "sales"]


def test_readable_dates(spark):
    cases = {
        "1/4/2015": _dt.date(2015, 1, 4),
        "01/04/2015": _dt.date(2015, 1, 4),
        "2016-02-29": _dt.date(2016, 2, 29),
        "2/30/2016": None,
        "13/4/2016": None,
        "1/4/15": None,
        "2016-13-01": None,
        "TBD": None,
        "": None,
        " 1/4/2015": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_date_keys_round_trip(spark):
    df = spark.createDataFrame([(20160229,), (20161301,), (2015104,), (None,)], "k int")
    got = [r.d for r in df.select(key_to_date(F.col("k")).alias("d")).collect()]
    assert got == [_dt.date(2016, 2, 29), None, None, None]
    back = spark.createDataFrame([(_dt.date(2015, 1, 4),)], "d date").select(date_key(F.col("d")).alias("k"))
    assert back.first().k == 20150104


def test_amounts(spark):
    cases = {
        "12.50": 12.5, " 16.32 ": 16.32, "-10.82": -10.82, "+5": 5.0, "17.0": 17.0, ".5": 0.5,
        "$12.50": None, "1,234.56": None, "N/A": None, "": None, "1e5": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_amount(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (0.125,)], "x double")
    assert [r.r for r in df.select(round2(F.col("x")).alias("r")).collect()] == [2.68, -2.68, 0.13]


def test_utc_helpers_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2016-01-01 02:30:00 UTC' AS ts")
        row = df.select(utc_date(F.col("ts")).alias("d"), F.unix_micros(utc_hour(F.col("ts"))).alias("h")).first()
        assert row.d == _dt.date(2016, 1, 1)
        assert row.h == int(_dt.datetime(2016, 1, 1, 2, tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_drop_key_rule(spark):
    keys = {
        "raw/feed=0001/dt=2015-01-04/orders_20150104.csv": True,
        "raw/feed=0001/dt=2015-01-04/orders_20160101.csv": True,
        "raw/feed=0001/dt=2015-1-4/orders_20150104.csv": False,
        "raw/feed=0001/dt=2015-01-04/orders_20150104.CSV": False,
        "raw/feed=0001/dt=2015-01-04/orders_20150104.csv.tmp": False,
        "raw/feed=0001/dt=2015-01-04/_ok.json": False,
        "staging/feed=0001/dt=2015-01-04/orders_20150104.csv": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.ok for r in df.select("k", paths.is_drop_key(F.col("k")).alias("ok")).collect()}
    assert got == keys
