"""Parsing and formatting rules, one value at a time."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gradelake.functions import numeric as N
from gradelake.functions import text as TX


def one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


# Header lines, ids and names below are made up for the test.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("NRP / Nama :\u00a05026231156 /\u00a0Budi", ("5026231156", "Budi")),
        ("NRP/Nama: 5026231156/Budi SKS Tempuh 9", ("5026231156", "Budi")),
        ("NRP / Nama : 5026231156 / Budi", ("5026231156", "Budi")),
        ("NRP / Nama 5026231156 /\nNext line", ("5026231156", "Next line")),
        ("NRP / Nama 5026231156 / SKS Tempuh 9", ("5026231156", "")),
        ("NRP / Nama 50262311567 / Budi", (None, None)),
        ("nrp / nama 5026231156 / Budi", (None, None)),
        ("first NRP / Nama 5026231156 / One\nNRP / Nama 5026231157 / Two", ("5026231156", "One")),
        ("NRP / Nama 5026231156 / Name SKS Tempuhan", ("5026231156", "Name SKS Tempuhan")),
    ],
)
def test_header(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    m = TX.header_match(F.col("t"))
    r = df.select(TX.header_student_id(m).alias("i"), TX.header_student_name(m).alias("n")).first()
    assert (r.i, r.n) == expected


def test_entry_year(spark):
    assert one(spark, TX.entry_year_of, "5026231156") == 2023
    assert one(spark, TX.entry_year_of, "5026990001") == 2099


@pytest.mark.parametrize(
    "code,kept",
    [("IF1234", True), ("IF123456", True), ("if1234", False), ("IF123", False), ("IF1234567", False), ("ABC1234", False)],
)
def test_course_code(spark, code, kept):
    assert one(spark, TX.is_course_code, code) is kept


@pytest.mark.parametrize(
    "history,label",
    [
        ("2023/Gs", "Gasal 2023/2024"),
        ("2023/Gn/A", "Genap 2023/2024"),
        ("12023/Gs", "Gasal 2023/2024"),
        ("2022/Gn 2023/Gn", "Genap 2022/2023"),
        ("2023/GS", None),
        ("", None),
    ],
)
def test_term(spark, history, label):
    assert one(spark, TX.parse_term, history) == label


@pytest.mark.parametrize(
    "cell,credits",
    [("03", 3), ("3", 3), ("3.0", None), ("", None), ("²", None), ("99999999999", None), ("-1", None)],
)
def test_credits(spark, cell, credits):
    assert one(spark, TX.parse_credits, cell) == credits


@pytest.mark.parametrize(
    "cell,clean",
    [(None, ""), ("  a\nb  ", "a b"), (" x ", "x"), ("a  b", "a  b"), ("\tz\r", "z")],
)
def test_clean_cell(spark, cell, clean):
    assert one(spark, TX.clean_cell, cell) == clean


@pytest.mark.parametrize("letter,ok", [("A", True), ("ab", True), ("B+", False), ("", False), ("É", True), ("A1", False)])
def test_letters(spark, letter, ok):
    assert one(spark, TX.is_letter_grade, letter) is ok


@pytest.mark.parametrize("value,text", [("3.125", "3.12"), ("3.375", "3.38"), ("2.675", "2.67"), ("1234.5", "1234.50")])
def test_two_decimals(spark, value, text):
    assert one(spark, N.two_decimals, Decimal(value), "decimal(12,6)") == text


def test_percent(spark):
    assert one(spark, N.percent_text, Decimal("0.0125"), "decimal(10,4)") == "1.25%"


@pytest.mark.parametrize(
    "a,b,places,expected",
    [(38, 11, 6, "3.454545"), (31, 9, 6, "3.444444"), (1, 8, 2, "0.13"), (5, 0, 4, None), (1, 3, 4, "0.3333"), (2, 3, 4, "0.6667")],
)
def test_ratio_half_up(spark, a, b, places, expected):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    r = df.select(N.ratio_half_up(F.col("a"), F.col("b"), places, 12).alias("r")).first().r
    assert (None if r is None else str(r)) == expected


def test_gpa_of_exact(spark):
    df = spark.createDataFrame([(Decimal("38.00"), 11)], "w decimal(15,2), c long")
    assert str(df.select(N.gpa_of(F.col("w"), F.col("c")).alias("g")).first().g) == "3.454545"
