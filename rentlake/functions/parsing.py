"""Guarded parsing of the feed's messy text into typed values.

Each parser accepts only one clean shape and gives NULL for everything else,
so a bad cell never aborts a job.  Values that pass the shape test but still
cannot be represented (an 11-digit room count, 2026-02-30) also become NULL
through ``try_cast``, unless ``strict=True`` asks for the cast to fail the
job instead, as a relational database would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.text import PYTHON_WHITESPACE

RENT_TYPE = "decimal(18,4)"

# Digits with an optional fractional part and nothing else.
PRICE_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Price tier bounds on weekly rent (lower bound inclusive), in tier order.
TIER_BOUNDS: tuple[tuple[str, int], ...] = (
    ("Budget", 400),
    ("Mid-Range", 700),
    ("Premium", 1200),
)
TIER_TOP = "Luxury"
TIER_UNKNOWN = "Unknown"
PRICE_TIERS: tuple[str, ...] = ("Budget", "Mid-Range", "Premium", "Luxury", "Unknown")


def _cast(c: Column, to: str, strict: bool) -> Column:
    return c.cast(to) if strict else c.try_cast(to)


def parse_price(text: Column, strict: bool = False) -> Column:
    """Space-trimmed text of digits with optional '.digits' as decimal(18,4).

    '$550', '1,200', '-5', '.5', '5.' and '1e3' give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(PRICE_PATTERN), _cast(t, RENT_TYPE, strict))


def price_tier(rent: Column) -> Column:
    """Tier of a parsed weekly rent; NULL rent is 'Unknown', zero is 'Budget'."""
    expr = F.when(rent.isNull(), F.lit(TIER_UNKNOWN))
    for name, upper in TIER_BOUNDS:
        expr = expr.when(rent < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit(TIER_TOP))


def starts_with_digit(text: Column) -> Column:
    """True when the space-trimmed text starts with a digit; never NULL."""
    return F.coalesce(F.trim(text).rlike(r"\A[0-9]"), F.lit(False))


def parse_count(text: Column, strict: bool = False) -> Column:
    """Room count: when the trimmed text starts with a digit, all of its digits
    joined and read as an integer ('3+' -> 3, '2-3' -> 23, '1.5' -> 15);
    otherwise NULL ('Studio', '', NULL)."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[0-9]"), _cast(F.regexp_replace(t, "[^0-9]", ""), "int", strict))


def parse_iso_date(text: Column, strict: bool = False) -> Column:
    """The first ten characters as a date when the trimmed text starts
    YYYY-MM-DD; any time part is dropped; other formats give NULL."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_DATE_PREFIX), _cast(F.substring(t, 1, 10), "date", strict))


# Optional white space between the parts of a price or date.
_GAP = f"[{PYTHON_WHITESPACE}]*"
_SPACE = f"[{PYTHON_WHITESPACE}]+"
# '$1,250.50 per week': amount, then an optional weekly or monthly period.
WRITTEN_PRICE = (
    rf"(?i)\A{_GAP}\$?{_GAP}((?:[0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+)(?:\.[0-9]+)?){_GAP}"
    rf"(?:(pw|per{_SPACE}week|/{_GAP}week)|(pm|per{_SPACE}month|/{_GAP}month))?{_GAP}\z"
)
DAY_FIRST_DATE = rf"\A{_GAP}([0-9]{{1,2}}){_GAP}/{_GAP}([0-9]{{1,2}}){_GAP}/{_GAP}([0-9]{{4}}){_GAP}\z"
YEAR_FIRST_DATE = rf"\A{_GAP}([0-9]{{4}}){_GAP}-{_GAP}([0-9]{{1,2}}){_GAP}-{_GAP}([0-9]{{1,2}}){_GAP}\z"


def parse_written_price(text: Column) -> Column:
    """Weekly rent of a price as people write it ('$550 pw', '$2,383 / month').

    A monthly amount counts as amount x 12 / 52.  Ranges and words give NULL.
    """
    amount = F.regexp_replace(F.regexp_extract(text, WRITTEN_PRICE, 1), ",", "").try_cast("decimal(28,10)")
    monthly = F.regexp_extract(text, WRITTEN_PRICE, 3) != F.lit("")
    weekly = F.when(monthly, F.round(amount * F.lit(12) / F.lit(52), 4)).otherwise(F.round(amount, 4))
    return F.when(text.rlike(WRITTEN_PRICE), weekly.try_cast(RENT_TYPE))


def parse_written_date(text: Column) -> Column:
    """A date written D/M/YYYY or YYYY-M-D; impossible dates and other text give NULL."""

    def dated(pattern: str, year: int, month: int, day: int) -> Column:
        parts = [F.regexp_extract(text, pattern, k) for k in (year, month, day)]
        return F.when(text.rlike(pattern), F.concat_ws("-", *parts).try_cast("date"))

    return F.coalesce(dated(DAY_FIRST_DATE, 3, 2, 1), dated(YEAR_FIRST_DATE, 1, 2, 3))


def amenity_items(text: Column) -> Column:
    """Distinct amenity items of a free-text list.

    Brackets and double quotes are removed, the text is split on commas, each
    item is space-trimmed and lower-cased, and empty items are dropped, so
    'Pool, Gym', 'pool,gym' and '["Pool", "Gym"]' give the same items.
    """
    bare = F.regexp_replace(text, r'[\[\]"]', "")
    items = F.transform(F.split(bare, ",", -1), lambda x: F.lower(F.trim(x)))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))
