"""Column expressions: text clean-up, guarded parsing and exact statistics."""

from rentlake.functions.text import (
    NULL_TOKENS,
    PYTHON_WHITESPACE,
    null_if_token,
    strip_markup,
    strip_whitespace,
    title_case_words,
)
from rentlake.functions.parsing import (
    amenity_items,
    parse_count,
    parse_iso_date,
    parse_price,
    price_tier,
    starts_with_digit,
)
from rentlake.functions.stats import (
    exact_mean,
    exact_pct,
    interpolated_percentile,
    round_half_up,
)

__all__ = [
    "NULL_TOKENS",
    "PYTHON_WHITESPACE",
    "null_if_token",
    "strip_markup",
    "strip_whitespace",
    "title_case_words",
    "amenity_items",
    "parse_count",
    "parse_iso_date",
    "parse_price",
    "price_tier",
    "starts_with_digit",
    "exact_mean",
    "exact_pct",
    "interpolated_percentile",
    "round_half_up",
]
