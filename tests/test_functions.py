"""Cell-level behaviour of the text, parsing and statistics expressions.

All cell values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentlake.functions.parsing import (
    amenity_items,
    parse_count,
    parse_iso_date,
    parse_price,
    parse_written_date,
    parse_written_price,
    price_tier,
    starts_with_digit,
)
from rentlake.functions.text import (
    NULL_TOKENS,
    PYTHON_WHITESPACE,
    null_if_token,
    strip_markup,
    strip_whitespace,
    title_case_words,
)
from rentlake.operators.bronze import clean_cell


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.x for r in df.select("i", expr(F.col("v")).alias("x")).orderBy("i").collect()]


def test_python_whitespace_set_matches_str_strip():
    expected = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(PYTHON_WHITESPACE) == expected


def test_null_tokens_exact_match(spark):
    values = list(NULL_TOKENS) + [" N/A ", "n/A", "x"]
    got = one_col(spark, values, null_if_token)
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" N/A ", "n/A", "x"]


def test_strip_markup_cases(spark):
    values = ["<p>a</p><p>b</p>", "a &amp; b", "1 < 2 and 3 > 2", "a < b", "<br>", None, "<b\nx>y"]
    assert one_col(spark, values, strip_markup) == ["ab", "a &amp; b", "1  2", "a < b", "", None, "y"]


def test_strip_whitespace_unicode(spark):
    values = ["\t a \n", "\xa0b　", "​c​", "   "]
    assert one_col(spark, values, strip_whitespace) == ["a", "b", "​c​", ""]


def test_clean_cell_order(spark):
    values = [" N/A ", "N/A", "  ", "<b>Glen</b> ", "-"]
    assert one_col(spark, values, clean_cell) == ["N/A", None, "", "Glen", None]


def test_title_case(spark):
    values = ["o'connor", "BRIGHTON-LE-SANDS", "3rd ave", "mcKINNON", "o'hara-vale", "", "élan ÉTÉ"]
    assert one_col(spark, values, title_case_words) == [
        "O'Connor",
        "Brighton-Le-Sands",
        "3rd Ave",
        "Mckinnon",
        "O'Hara-Vale",
        "",
        "Élan Été",
    ]


def test_parse_price_and_tier(spark):
    values = ["399.99", "400", "699.99", "700", "1199.99", "1200", "0", " 550 ", "$550", "1,200", "-5", ".5", "5.", "1e3", None, "550\n"]
    rents = one_col(spark, values, parse_price)
    assert rents[:8] == [Decimal(x) for x in ("399.9900", "400.0000", "699.9900", "700.0000", "1199.9900", "1200.0000", "0.0000", "550.0000")]
    assert rents[8:] == [None] * 8
    tiers = one_col(spark, values, lambda c: price_tier(parse_price(c)))
    assert tiers[:7] == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium", "Luxury", "Budget"]
    assert set(tiers[8:]) == {"Unknown"}


def test_parse_count(spark):
    values = ["3+", "2-3", "1.5", "0", "Studio", "3 beds", "", None, "99999999999", " 4 "]
    assert one_col(spark, values, parse_count) == [3, 23, 15, 0, None, 3, None, None, None, 4]
    assert one_col(spark, values, starts_with_digit) == [True, True, True, True, False, True, False, False, True, True]


def test_parse_iso_date(spark):
    values = ["2026-01-15", "2026-01-15T23:30:00+10:00", "15/01/2026", "2026-1-5", "2026-02-30", None, "Listed today"]
    assert one_col(spark, values, parse_iso_date) == [
        dt.date(2026, 1, 15),
        dt.date(2026, 1, 15),
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_written_price(spark):
    values = ["$1,250 per week", " 550 PW", "2383 / month", "$2,600.00pm", "550 - 600", "1,25", "Contact agent", "", None, "99999999999999999999"]
    expected = [Decimal("1250"), Decimal("550"), Decimal("549.9231"), Decimal("600"), *[None] * 6]
    assert one_col(spark, values, parse_written_price) == expected


def test_parse_written_date(spark):
    values = ["3/2/2026", "31 / 12 / 2025", "2026-2-3", "30/02/2026", "2026-13-1", "3/2/26", "today", None]
    expected = [dt.date(2026, 2, 3), dt.date(2025, 12, 31), dt.date(2026, 2, 3), *[None] * 5]
    assert one_col(spark, values, parse_written_date) == expected


def test_amenity_items(spark):
    values = ["Pool, Gym", "pool,gym,,POOL", '["Pool", "Gym"]', None, ""]
    got = one_col(spark, values, amenity_items)
    assert got[:3] == [["pool", "gym"]] * 3
    assert got[3] is None and got[4] == []


@pytest.mark.parametrize(
    "values,expected",
    [((Decimal("100.07"), Decimal("100.08")), Decimal("100.08")), ((Decimal("1"), Decimal("2"), Decimal("4")), Decimal("2.00"))],
)
def test_median_rounds_half_up(spark, values, expected):
    from rentlake.functions.stats import interpolated_percentile, round_half_up

    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,4)")
    got = df.agg(round_half_up(interpolated_percentile(F.col("x"), 0.5), 2).alias("m")).first().m
    assert got == expected


def test_strict_parsing_fails_on_unrepresentable_values(spark):
    df = spark.createDataFrame([("99999999999",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_count(F.col("v"), strict=True)).collect()
    dates = spark.createDataFrame([("2026-02-30",)], "v string")
    with pytest.raises(Exception):
        dates.select(parse_iso_date(F.col("v"), strict=True)).collect()
