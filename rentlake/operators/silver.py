"""Silver: one typed, cleaned listing row per Bronze row with a locality.

A pure filter and projection over Bronze: no shuffle, one stage.  The price
is parsed once and the tier and validity flag derive from the parsed value.
Rows with a bad price stay, flagged; rows are never de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.parsing import (
    parse_count,
    parse_iso_date,
    parse_price,
    parse_written_date,
    parse_written_price,
    price_tier,
    starts_with_digit,
)
from rentlake.functions.text import title_case_words
from rentlake.operators.sequences import nearest_values

SILVER_COLUMNS = (
    "_pipeline_run_id",
    "_ingested_at",
    "_source_file",
    "_dq_warnings",
    "weekly_rent",
    "price_tier",
    "property_type",
    "locality",
    "state",
    "postcode",
    "agency_name",
    "amenities",
    "description",
    "source_url",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
    "listed_date",
    "has_valid_price",
    "has_valid_locality",
    "has_valid_bedrooms",
)


def has_locality(locality: Column) -> Column:
    """Non-NULL and not blank after trimming spaces."""
    return locality.isNotNull() & (F.trim(locality) != F.lit(""))


def normalize_property_type(c: Column) -> Column:
    return F.lower(F.trim(c))


def normalize_state(c: Column) -> Column:
    return F.upper(F.trim(c))


def normalize_locality(c: Column) -> Column:
    return title_case_words(F.trim(c))


def silver_rows(bronze: DataFrame, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Silver rows of Bronze rows; ``keep`` carries extra columns after them.

    With ``strict=True`` a value that has a valid shape but cannot be
    represented (an 11-digit room count, 2026-02-30) fails the job instead of
    becoming NULL."""
    rent = parse_price(F.col("price_display_raw"), strict)
    typed = bronze.where(has_locality(F.col("locality"))).select(
        "_pipeline_run_id",
        "_ingested_at",
        "_source_file",
        "_dq_warnings",
        rent.alias("weekly_rent"),
        normalize_property_type(F.col("property_type")).alias("property_type"),
        normalize_locality(F.col("locality")).alias("locality"),
        normalize_state(F.col("state")).alias("state"),
        F.trim("postcode").alias("postcode"),
        F.trim("agency_name").alias("agency_name"),
        F.trim("amenities_raw").alias("amenities"),
        F.trim("description_raw").alias("description"),
        F.trim("source_url").alias("source_url"),
        parse_count(F.col("bedrooms_raw"), strict).alias("bedrooms"),
        parse_count(F.col("bathrooms_raw"), strict).alias("bathrooms"),
        parse_count(F.col("parking_raw"), strict).alias("parking_spaces"),
        parse_iso_date(F.col("listed_date_raw"), strict).alias("listed_date"),
        has_locality(F.col("locality")).alias("has_valid_locality"),
        starts_with_digit(F.col("bedrooms_raw")).alias("has_valid_bedrooms"),
        *[F.col(k) for k in keep],
    )
    return typed.select(
        "_pipeline_run_id",
        "_ingested_at",
        "_source_file",
        "_dq_warnings",
        "weekly_rent",
        price_tier(F.col("weekly_rent")).alias("price_tier"),
        "property_type",
        "locality",
        "state",
        "postcode",
        "agency_name",
        "amenities",
        "description",
        "source_url",
        "bedrooms",
        "bathrooms",
        "parking_spaces",
        "listed_date",
        F.coalesce(F.col("weekly_rent") > F.lit(0), F.lit(False)).alias("has_valid_price"),
        "has_valid_locality",
        "has_valid_bedrooms",
        *keep,
    )


def recovered_values(bronze: DataFrame) -> DataFrame:
    """Rent and listing date of every Silver row, read from other notations
    where Silver has none; values that Silver has stay as they are."""
    price, listed = F.col("price_display_raw"), F.col("listed_date_raw")
    return bronze.where(has_locality(F.col("locality"))).select(
        "_source_file",
        "price_display_raw",
        F.coalesce(parse_price(price), parse_written_price(price)).alias("weekly_rent"),
        "listed_date_raw",
        F.coalesce(parse_iso_date(listed), parse_written_date(listed)).alias("listed_date"),
    )


def dropped_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that Silver drops, with the reason: a NULL locality
    ('null_locality') or one that is blank after trimming ('blank_locality')."""
    loc = F.col("locality")
    return bronze.where(~has_locality(loc) | loc.isNull()).select(
        "_source_file",
        "price_display_raw",
        "locality",
        F.when(loc.isNull(), F.lit("null_locality")).otherwise(F.lit("blank_locality")).alias("reason"),
    )


FILLED_COLUMNS = ("locality", "state", "property_type", "bedrooms", "weekly_rent")


def filled_listings(bronze: DataFrame) -> DataFrame:
    """Every Bronze row with its gaps filled from other sightings of the same advert.

    ``bronze`` also has ``listingId`` and the columns of a sighting's order.  A
    gap (NULL, blank text or a rent of 0) takes the nearest earlier value, else
    the nearest later one, each column on its own.  ``filled`` names the
    columns that received a value.
    """
    rent = parse_price(F.col("price_display_raw"))
    texts = {
        "locality": normalize_locality(F.col("locality")),
        "state": normalize_state(F.col("state")),
        "property_type": normalize_property_type(F.col("property_type")),
    }
    values = [F.when(F.trim(text) != "", text).alias(name) for name, text in texts.items()]
    values += [parse_count(F.col("bedrooms_raw")).alias("bedrooms"), F.when(rent != 0, rent).alias("weekly_rent")]
    order = ["snapshot_date", "delivered_at", "drop_id", "line_no"]
    delivered = bronze.select("listingId", *order, *values)
    delivered = delivered.withColumn("_delivered", F.array(*(F.col(c).isNotNull() for c in FILLED_COLUMNS)))
    full = nearest_values(delivered, "listingId", order, list(FILLED_COLUMNS))
    filled = [F.when(~F.col("_delivered")[k] & F.col(c).isNotNull(), F.lit(c)) for k, c in enumerate(FILLED_COLUMNS)]
    return full.select("drop_id", "line_no", "listingId", *FILLED_COLUMNS, F.concat_ws(",", *filled).alias("filled"))
