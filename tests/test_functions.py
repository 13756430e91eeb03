import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.functions import (
    amount_failed,
    display_name,
    match_name,
    normalize_shipment_type,
    normalize_status,
    null_if_missing,
    parse_amount,
    parse_feed_date,
    row_hash,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_names(spark):
    raw = ["ACME  LLC", "abc CO", "o'neil smith-jones", None, "  3m\tco  ", "straße"]
    assert one_col(spark, raw, display_name) == [
        "Acme LLC", "Abc CO", "O'Neil Smith-Jones", None, "3M Co", "Straße"]
    assert one_col(spark, raw, match_name) == [
        "ACME LLC", "ABC CO", "O'NEIL SMITH-JONES", None, "3M CO", "STRASSE"]


def test_status(spark):
    raw = ["Yes", "active-trial", "inactivated", "0", "activated", None, " ACT ", "pending", "N"]
    assert one_col(spark, raw, normalize_status) == [
        "ACTIVE", "ACTIVE", "INACTIVE", "INACTIVE", "UNKNOWN", "UNKNOWN", "ACTIVE", "UNKNOWN", "INACTIVE"]


def test_shipment_types(spark):
    raw = ["gnd", "Two Day", "overnight", "cargo", "2_DAY", None, " next day ", "TWO  DAY", "Drone"]
    assert one_col(spark, raw, normalize_shipment_type) == [
        "GROUND", "2DAY", "EXPRESS", "FREIGHT", "UNKNOWN", "UNKNOWN", "EXPRESS", "UNKNOWN", "UNKNOWN"]


@pytest.mark.parametrize("text,expected", [
    ("03/04/2018", dt.date(2018, 3, 4)),
    ("25/04/2018", dt.date(2018, 4, 25)),
    ("2018-03-04T23:30:00-05:00", dt.date(2018, 3, 5)),
    ("2018-03-04T01:30:00+05:00", dt.date(2018, 3, 3)),
    ("2018-03-04T23:30:00Z", dt.date(2018, 3, 4)),
    ("2018-02-30", None),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("0000-00-00", None),
    ("TBD", None),
    ("Jan 25, 2020", dt.date(2020, 1, 25)),
    ("jAN 5, 2020", dt.date(2020, 1, 5)),
    ("06-Jul-2012", dt.date(2012, 7, 6)),
    ("2013/08/11", dt.date(2013, 8, 11)),
    ("2019/5/1 10:00:00", dt.date(2019, 5, 1)),
    ("2019-05-01 23:59:59", dt.date(2019, 5, 1)),
    ("2019-05-01 24:00:00", None),
    (" 2022-8-7 ", dt.date(2022, 8, 7)),
    ("7/8/2022", dt.date(2022, 7, 8)),
    ("13/13/2022", None),
    ("20245-01-01", None),
    ("2024-01-01T10:00:00.5Z", None),
])
def test_dates(spark, text, expected):
    assert one_col(spark, [text], parse_feed_date) == [expected]


@pytest.mark.parametrize("text,amount,failed", [
    ("$1,234.50", "1234.50", False),
    ("1e20", "0.00", True),
    ("(100.00)", "100.00", False),
    ("-7.5", "-7.50", False),
    ("USD 2.675", "2.68", False),
    ("1e3", "1000.00", False),
    ("1.20e+03", "1200.00", False),
    ("1.2.3", "0.00", True),
    (None, "0.00", False),
    ("1.234,56", "1.23", False),
    ("12.00-", "0.00", True),
    (" 42 ", "42.00", False),
    ("-0.005", "-0.01", False),
])
def test_amounts(spark, text, amount, failed):
    assert one_col(spark, [text], parse_amount) == [Decimal(amount)]
    assert one_col(spark, [text], amount_failed) == [failed]


def test_missing_tokens_are_exact(spark):
    raw = ["", "NA", " NA", "na", "#N/A", "<NA>", "-nan", "None", "none", "x"]
    assert one_col(spark, raw, null_if_missing) == [
        None, None, " NA", "na", None, None, None, None, "none", "x"]


def test_row_hash_matches_python_rendering(spark):
    df = spark.createDataFrame([("C00001", None, dt.date(2020, 1, 2), Decimal("5.10"))],
                               "client_id string, client_name string, created_at date, amount decimal(18,2)")
    got = df.select(row_hash({c: F.col(c) for c in df.columns})).first()[0]
    text = "amount=5.10|client_id=C00001|client_name=None|created_at=2020-01-02"
    assert got == hashlib.sha256(text.encode("utf-8")).hexdigest()
