"""Profiles and parse audits of the raw feed and of Bronze.

All of them are aggregations.  The exact profile reshapes cells into one row
per column first, so that one grouped aggregate covers every column instead of
one distinct-count pass each; such rows carry digests and lengths, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.parsing import parse_count, parse_price, starts_with_digit
from rentlake.functions.text import NULL_TOKENS, null_if_token, strip_markup, strip_whitespace, title_case_words
from rentlake.operators.silver import has_locality, normalize_property_type, normalize_state
from rentlake.spec import DatasetSpec

# Each distinct-value sketch has 2**14 registers: a standard error of 0.8%,
# which keeps estimates within 5% of the exact count with a wide margin.
SKETCH_LOG_REGISTERS = 14

AU_STATE_CODES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT")


def cell_digests(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per cell of ``columns``: ``column_name``, the text's ``length``
    and 16-byte ``digest``, both NULL for a NULL cell."""

    def cell(name: str):
        text = F.col(f"`{name}`")
        return F.struct(F.lit(name).alias("column_name"), F.length(text).alias("length"), F.unhex(F.md5(text)).alias("digest"))

    return df.select(F.inline(F.array(*[cell(c) for c in columns])))


def column_mapping(column_map: DataFrame, lines: DataFrame) -> DataFrame:
    """For each dataset's mapped column: is the header present in the feed
    (exact, case-sensitive), and how many non-NULL cells it has."""
    present = set(lines.columns)
    mapped = column_map.select("dataset", "position", "csv_name", "target_name").distinct()
    names = [r.csv_name for r in mapped.select("csv_name").distinct().collect() if r.csv_name in present]
    counts = lines.agg(*[F.count(F.col(f"`{n}`")).alias(f"c{i}") for i, n in enumerate(names)]) if names else None
    if counts is not None:
        per_name = counts.select(
            F.inline(F.array(*[F.struct(F.lit(n).alias("csv_name"), F.col(f"c{i}").alias("non_null_cells")) for i, n in enumerate(names)]))
        )
    else:
        per_name = column_map.sparkSession.createDataFrame([], "csv_name string, non_null_cells bigint")
    joined = mapped.join(per_name, "csv_name", "left")
    return joined.select(
        "dataset",
        F.col("position").cast("int").alias("position"),
        "csv_name",
        "target_name",
        F.col("csv_name").isin(*present).alias("present") if present else F.lit(False).alias("present"),
        F.coalesce(F.col("non_null_cells"), F.lit(0)).cast("bigint").alias("non_null_cells"),
    )


def null_token_census(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per mapped column present in the feed: cells that are NULL (token NULL)
    or exactly equal to a null token (token = the text), with counts."""
    present = [m.csv_name for m in spec.columns if m.csv_name in set(lines.columns)]
    hits = F.array(
        *[
            F.when(
                F.col(f"`{c}`").isNull() | F.col(f"`{c}`").isin(*NULL_TOKENS),
                F.struct(F.lit(c).alias("csv_name"), F.col(f"`{c}`").alias("token")),
            )
            for c in present
        ]
    )
    found = lines.select(F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h")).select("h.*")
    return found.groupBy("csv_name", "token").agg(F.count(F.lit(1)).alias("cells"))


def warnings_by_file(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Warning counts per delivered file name."""
    w = F.col("_dq_warnings")
    null_loc = "WARN:not_null_locality:null_locality"
    empty_price = "WARN:price_not_empty:empty_price_display_raw"
    agg = bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(w.contains(null_loc), F.lit(False))).alias("null_locality"),
        F.count_if(F.coalesce(w.contains(empty_price), F.lit(False))).alias("empty_price"),
        F.count_if(F.coalesce(w != F.lit(""), F.lit(False))).alias("warned_rows"),
    )
    return agg.withColumn("warned_pct", (F.col("warned_rows") * F.lit(100.0) / F.col("rows")).cast("double"))


def column_profile(bronze: DataFrame) -> DataFrame:
    """Nulls, blanks, exact distinct values and length range of every string
    column, in one pass that shuffles digests instead of texts."""
    string_cols = [f.name for f in bronze.schema.fields if f.dataType.simpleString() == "string"]
    return cell_digests(bronze, string_cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("length").isNull()).alias("nulls"),
        F.count_if(F.col("length") == 0).alias("blanks"),
        F.count_distinct("digest").alias("distinct_values"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def column_profile_approx(lines: DataFrame) -> DataFrame:
    """Rows, NULL cells and sketch-estimated distinct values of every raw
    column: one plain aggregate with a sketch per column, turned into rows."""
    figures = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(lines.columns):
        text = F.col(f"`{name}`").cast("string")
        figures += [F.count(text).alias(f"filled{i}"), F.hll_sketch_agg(text, SKETCH_LOG_REGISTERS).alias(f"sketch{i}")]
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col(f"filled{i}")).alias("nulls"),
            F.hll_sketch_estimate(f"sketch{i}").alias("est_distinct"),
        )
        for i, name in enumerate(lines.columns)
    ]
    return lines.agg(*figures).select(F.inline(F.array(*rows)))


def room_count_audit(bronze: DataFrame, column: str = "bedrooms_raw") -> DataFrame:
    """Every distinct raw room-count text with its parsed value and frequency."""
    c = F.col(column)
    return bronze.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("rows")).select(
        column,
        parse_count(F.col(column)).alias("parsed"),
        starts_with_digit(F.col(column)).alias("valid"),
        "rows",
    )


def property_type_normalisation(bronze: DataFrame) -> DataFrame:
    """Each raw property-type spelling with its Silver value and count."""
    rows = bronze.where(has_locality(F.col("locality")))
    return rows.groupBy("property_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "property_type", normalize_property_type(F.col("property_type")).alias("normalised"), "rows"
    )


def locality_spelling_variants(bronze: DataFrame) -> DataFrame:
    """How many Bronze spellings fold into each title-cased Silver locality.

    Pre-aggregated per spelling first, so a hot suburb costs one row per
    distinct spelling in the second aggregation."""
    rows = bronze.where(has_locality(F.col("locality")))
    per_variant = rows.groupBy("locality").agg(F.count(F.lit(1)).alias("n")).select(
        title_case_words(F.trim("locality")).alias("folded"), F.col("locality").alias("variant"), "n"
    )
    # Most frequent spelling, ties to the lowest text: the least (-n, text).
    top = F.min(F.struct(F.negative(F.col("n")).alias("neg_n"), F.col("variant").alias("variant")))
    return per_variant.groupBy("folded").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
        top["variant"].alias("top_variant"),
    ).withColumnRenamed("folded", "locality")


def price_shape(text):
    """Shape of a price text: space-trimmed, each run of digits as one '9'."""
    return F.regexp_replace(F.trim(text), "[0-9]+", "9")


def unparseable_price_patterns(bronze: DataFrame) -> DataFrame:
    """Shapes of the advertised prices that do not parse, with counts and the
    lowest example."""
    bad = bronze.where(parse_price(F.col("price_display_raw")).isNull())
    return bad.groupBy(price_shape(F.col("price_display_raw")).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("price_display_raw").alias("example")
    )


def state_code_anomalies(silver: DataFrame) -> DataFrame:
    """Silver state values outside the eight state and territory codes."""
    s = F.col("state")
    return silver.where(s.isNull() | ~s.isin(*AU_STATE_CODES)).groupBy("state").agg(F.count(F.lit(1)).alias("rows"))


def strip_html_descriptions(lines: DataFrame) -> DataFrame:
    """Every line's description with markup removed as Bronze does, and the
    number of characters removed."""
    raw = F.col("description")
    clean = strip_whitespace(strip_markup(null_if_token(raw)))
    return lines.select(
        "drop_id",
        "line_no",
        clean.alias("description_clean"),
        (F.length(raw) - F.length(clean)).cast("int").alias("chars_removed"),
    )


def clean_state(raw, tokens_as_null: bool = True):
    """A raw state cell as a comparable code: whitespace-stripped and
    upper-cased; NULL when NULL or blank, and (by default) when the stripped
    text is a null token."""
    s = strip_whitespace(raw)
    missing = s.isNull() | (s == F.lit(""))
    if tokens_as_null:
        missing = missing | s.isin(*NULL_TOKENS)
    return F.when(missing, F.lit(None).cast("string")).otherwise(normalize_state(s))


__all__ = [
    "cell_digests",
    "clean_state",
    "column_mapping",
    "column_profile",
    "column_profile_approx",
    "locality_spelling_variants",
    "null_token_census",
    "price_shape",
    "property_type_normalisation",
    "room_count_audit",
    "state_code_anomalies",
    "strip_html_descriptions",
    "unparseable_price_patterns",
    "warnings_by_file",
]
