"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one self-contained statement over the feed tables, visible
as views under their own names (``rental_listings``, ``listing_drops``,
``ingest_runs``, ``dataset_columns``, ``quality_rules``, ``data_tests``).
They are written from the definitions of the results, independently of the
Spark code, and the test suite compares every job with its statement.

Exact means and shares are computed in integer arithmetic and rounded half
away from zero; medians are interpolated on decimals of scale 6, which holds
every interpolated value of four-place rents exactly.
"""

from __future__ import annotations

from rentlake.functions.text import NULL_TOKENS, PYTHON_WHITESPACE

RUN_ID = "run-0001"
LOAD_TIME = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
SECOND_RUN_ID = "run-0002"
SECOND_LOAD_TIME = "TIMESTAMPTZ '2026-03-02 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"

WS = "(" + " || ".join(f"chr({ord(c)})" for c in PYTHON_WHITESPACE) + ")"
TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"

# Feed header -> Bronze column, in configured order.
MAPPED = (
    ("price_display", "price_display_raw"),
    ("propertyType", "property_type"),
    ("locality", "locality"),
    ("state", "state"),
    ("postcode", "postcode"),
    ("bedrooms", "bedrooms_raw"),
    ("bathrooms", "bathrooms_raw"),
    ("parking", "parking_raw"),
    ("amenities", "amenities_raw"),
    ("description", "description_raw"),
    ("listedDate", "listed_date_raw"),
    ("agencyName", "agency_name"),
    ("url", "source_url"),
)
BRONZE_COLS = ", ".join(t for _, t in MAPPED) + ", _ingested_at, _source_file, _pipeline_run_id, _dq_warnings"


def clean(expr: str) -> str:
    return f"CASE WHEN {expr} IN {TOKENS} THEN NULL ELSE trim(regexp_replace({expr}, '<[^>]*>', '', 'g'), {WS}) END"


def bronze_select(run_id: str = RUN_ID, load_time: str = LOAD_TIME, extra: str = "") -> str:
    cols = ",\n    ".join(f"{clean('l.' + c)} AS {t}" for c, t in MAPPED)
    return f"""SELECT {cols},
    {load_time} AS _ingested_at, d.file_name AS _source_file, '{run_id}' AS _pipeline_run_id{extra}
  FROM rental_listings l LEFT JOIN listing_drops d ON l.drop_id = d.drop_id"""


def warned(inner: str) -> str:
    return f"""SELECT *, concat_ws('|',
      CASE WHEN locality IS NULL THEN 'WARN:not_null_locality:null_locality' END,
      CASE WHEN price_display_raw IS NULL OR trim(price_display_raw, {WS}) = '' THEN 'WARN:price_not_empty:empty_price_display_raw' END
    ) AS _dq_warnings FROM ({inner})"""


def title_case(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
        "lambda x: upper(x[1:1]) || lower(x[2:])), '')"
    )


def count_parse(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '^[0-9]') THEN TRY_CAST(regexp_replace({t}, '[^0-9]', '', 'g') AS INTEGER) END"


def price_parse(expr: str, trim_chars: str = "' '") -> str:
    t = f"trim({expr}, {trim_chars})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END"


def silver_select(source: str = "bronze", extra: str = "") -> str:
    return f"""SELECT _pipeline_run_id, _ingested_at, _source_file, _dq_warnings, rent AS weekly_rent,
    CASE WHEN rent IS NULL THEN 'Unknown' WHEN rent < 400 THEN 'Budget' WHEN rent < 700 THEN 'Mid-Range'
         WHEN rent < 1200 THEN 'Premium' ELSE 'Luxury' END AS price_tier,
    lower(trim(property_type, ' ')) AS property_type,
    {title_case("trim(locality, ' ')")} AS locality,
    upper(trim(state, ' ')) AS state,
    trim(postcode, ' ') AS postcode, trim(agency_name, ' ') AS agency_name, trim(amenities_raw, ' ') AS amenities,
    trim(description_raw, ' ') AS description, trim(source_url, ' ') AS source_url,
    {count_parse('bedrooms_raw')} AS bedrooms, {count_parse('bathrooms_raw')} AS bathrooms,
    {count_parse('parking_raw')} AS parking_spaces,
    CASE WHEN regexp_matches(trim(listed_date_raw, ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(substr(trim(listed_date_raw, ' '), 1, 10) AS DATE) END AS listed_date,
    coalesce(rent > 0, false) AS has_valid_price,
    coalesce(trim(locality, ' ') <> '', false) AS has_valid_locality,
    coalesce(regexp_matches(trim(bedrooms_raw, ' '), '^[0-9]'), false) AS has_valid_bedrooms{extra}
  FROM (SELECT *, {price_parse('price_display_raw')} AS rent FROM {source}
        WHERE locality IS NOT NULL AND trim(locality, ' ') <> '')"""


WITH_BRONZE = f"WITH bronze AS ({warned(bronze_select())})\n"
WITH_SILVER = f"WITH bronze AS ({warned(bronze_select())}),\nsilver AS ({silver_select()})\n"
WITH_SILVER_DATED = (
    f"WITH bronze AS ({warned(bronze_select(extra=', d.snapshot_date AS snapshot_date'))}),\n"
    f"silver AS ({silver_select(extra=', snapshot_date')})\n"
)


def mean(col: str, places: int, scale: int = 4) -> str:
    """Exact mean rounded half away from zero (non-negative values)."""
    if scale == 0:
        s, unit = f"CAST(sum({col}) AS HUGEINT) * {10 ** places}", 1
    else:
        s, unit = f"CAST(sum({col}) * {10 ** scale} AS HUGEINT)", 10 ** (scale - places)
    n = f"count({col})"
    return (
        f"CAST(CAST((2 * {s} + {unit} * {n}) // (2 * {unit} * {n}) AS DOUBLE) / {10 ** places} "
        f"AS DECIMAL(24,{places}))"
    )


def mean_times(col: str, factor: int) -> str:
    """Exact mean x factor rounded half away from zero to 2 places."""
    s = f"CAST(sum({col}) * 10000 AS HUGEINT) * {factor}"
    n = f"count({col})"
    return f"CAST(CAST((2 * {s} + 100 * {n}) // (200 * {n}) AS DOUBLE) / 100 AS DECIMAL(24,2))"


def pct(part: str, whole: str) -> str:
    """part x 100 / whole rounded half away from zero to 1 place."""
    return f"CAST(CAST((2000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 10 AS DECIMAL(24,1))"


def median(col: str, p: float = 0.5) -> str:
    return f"CAST(round(quantile_cont(CAST({col} AS DECIMAL(24,6)), {p}), 2) AS DECIMAL(24,2))"


VALID = "has_valid_price"

BRONZE_INGEST = WITH_BRONZE + f"SELECT {BRONZE_COLS} FROM bronze"

SILVER_LISTINGS = WITH_SILVER + "SELECT * FROM silver"

STATE_RENT_RANKING = WITH_SILVER + f"""
SELECT state, avg_weekly_rent, total_listings,
       rank() OVER (ORDER BY avg_weekly_rent DESC) AS national_rent_rank
FROM (SELECT state, {mean('weekly_rent', 2)} AS avg_weekly_rent, count(*) AS total_listings
      FROM silver WHERE {VALID} AND has_valid_locality AND state IS NOT NULL AND trim(state, ' ') <> ''
      GROUP BY state)
ORDER BY national_rent_rank, state"""

GOLD_STATE_SUMMARY = WITH_SILVER + f"""
SELECT state, total_listings, unique_localities, property_types_available, avg_weekly_rent, median_weekly_rent,
       min_weekly_rent, max_weekly_rent, avg_annual_rent, pct_affordable_under_500, pct_luxury_over_1200,
       avg_bedrooms, avg_bathrooms, dominant_property_type, sample_locality, last_ingested_at,
       rank() OVER (ORDER BY avg_weekly_rent DESC) AS national_rent_rank,
       {pct('total_listings', 'sum(total_listings) OVER ()')} AS pct_of_national_market
FROM (SELECT state, count(*) AS total_listings, count(DISTINCT locality) AS unique_localities,
             count(DISTINCT property_type) AS property_types_available,
             {mean('weekly_rent', 2)} AS avg_weekly_rent, {median('weekly_rent')} AS median_weekly_rent,
             min(weekly_rent) AS min_weekly_rent, max(weekly_rent) AS max_weekly_rent,
             {mean_times('weekly_rent', 52)} AS avg_annual_rent,
             {pct("count(*) FILTER (WHERE weekly_rent < 500)", "count(*)")} AS pct_affordable_under_500,
             {pct("count(*) FILTER (WHERE weekly_rent > 1200)", "count(*)")} AS pct_luxury_over_1200,
             {mean('bedrooms', 1, 0)} AS avg_bedrooms, {mean('bathrooms', 1, 0)} AS avg_bathrooms,
             mode(property_type ORDER BY property_type) AS dominant_property_type,
             max(locality) AS sample_locality, max(_ingested_at) AS last_ingested_at
      FROM silver WHERE {VALID} AND has_valid_locality AND state IS NOT NULL AND trim(state, ' ') <> ''
      GROUP BY state)"""

GOLD_SUBURB_SUMMARY = WITH_SILVER + f"""
SELECT *, rank() OVER (PARTITION BY state ORDER BY avg_weekly_rent DESC) AS rent_rank_in_state
FROM (SELECT locality, locality AS suburb, state, count(*) AS total_listings,
             {mean('weekly_rent', 2)} AS avg_weekly_rent, {median('weekly_rent')} AS median_weekly_rent,
             min(weekly_rent) AS min_weekly_rent, max(weekly_rent) AS max_weekly_rent,
             CAST(round(CAST(stddev_samp(weekly_rent) AS DECIMAL(34,12)), 2) AS DECIMAL(24,2)) AS stddev_weekly_rent,
             {mean_times('weekly_rent', 52)} AS avg_annual_rent,
             count(DISTINCT property_type) AS property_type_count,
             mode(property_type ORDER BY property_type) AS dominant_property_type,
             {mean('bedrooms', 1, 0)} AS avg_bedrooms, {mean('bathrooms', 1, 0)} AS avg_bathrooms,
             {pct("count(*) FILTER (WHERE price_tier = 'Budget')", "count(*)")} AS pct_budget,
             {pct("count(*) FILTER (WHERE price_tier = 'Mid-Range')", "count(*)")} AS pct_mid_range,
             {pct("count(*) FILTER (WHERE price_tier = 'Premium')", "count(*)")} AS pct_premium,
             {pct("count(*) FILTER (WHERE price_tier = 'Luxury')", "count(*)")} AS pct_luxury,
             CASE WHEN count(*) >= 50 THEN 'High Demand' || CASE WHEN sum(weekly_rent) >= 600 * count(*) THEN ' - Premium' ELSE ' - Affordable' END
                  WHEN count(*) >= 20 THEN 'Moderate Demand' || CASE WHEN sum(weekly_rent) >= 600 * count(*) THEN ' - Premium' ELSE ' - Affordable' END
                  WHEN count(*) >= 5 THEN 'Low Demand' ELSE 'Sparse Market' END AS market_signal,
             max(_ingested_at) AS last_ingested_at
      FROM silver WHERE {VALID} AND has_valid_locality
      GROUP BY locality, state)"""

GOLD_PROPERTY_TYPE = WITH_SILVER + f"""
SELECT property_type, state, total_listings, avg_weekly_rent, median_weekly_rent, min_weekly_rent, max_weekly_rent,
       avg_annual_rent, avg_bedrooms, avg_bathrooms, avg_parking, avg_rent_per_bedroom,
       {pct('total_listings', 'sum(total_listings) OVER (PARTITION BY state)')} AS pct_of_state_market,
       last_ingested_at, rank() OVER (PARTITION BY state ORDER BY avg_weekly_rent DESC) AS rent_rank_in_state
FROM (SELECT property_type, state, count(*) AS total_listings,
             {mean('weekly_rent', 2)} AS avg_weekly_rent, {median('weekly_rent')} AS median_weekly_rent,
             min(weekly_rent) AS min_weekly_rent, max(weekly_rent) AS max_weekly_rent,
             {mean_times('weekly_rent', 52)} AS avg_annual_rent,
             {mean('bedrooms', 1, 0)} AS avg_bedrooms, {mean('bathrooms', 1, 0)} AS avg_bathrooms,
             {mean('parking_spaces', 1, 0)} AS avg_parking,
             CAST(round(CAST(avg(CASE WHEN bedrooms > 0 THEN CAST(weekly_rent AS DECIMAL(38,10)) / bedrooms END) AS DECIMAL(30,8)), 2) AS DECIMAL(24,2)) AS avg_rent_per_bedroom,
             max(_ingested_at) AS last_ingested_at
      FROM silver WHERE {VALID} AND property_type IS NOT NULL
      GROUP BY property_type, state)"""

RENT_BY_BEDROOMS = WITH_SILVER + f"""
SELECT state, bedrooms, count(*) AS total_listings, {mean('weekly_rent', 2)} AS avg_weekly_rent,
       {median('weekly_rent')} AS median_weekly_rent, {median('weekly_rent', 0.9)} AS p90_weekly_rent
FROM silver WHERE {VALID} GROUP BY state, bedrooms"""

POSTCODE_RENT_SUMMARY = WITH_SILVER + f"""
SELECT postcode, count(*) AS total_listings, {mean('weekly_rent', 2)} AS avg_weekly_rent,
       {median('weekly_rent')} AS median_weekly_rent, count(DISTINCT locality) AS localities
FROM silver WHERE {VALID} GROUP BY postcode"""

RENT_PERCENTILES_BY_TYPE = WITH_SILVER + f"""
SELECT property_type, count(*) AS n, {median('weekly_rent', 0.1)} AS p10, {median('weekly_rent', 0.25)} AS p25,
       {median('weekly_rent', 0.5)} AS p50, {median('weekly_rent', 0.75)} AS p75, {median('weekly_rent', 0.9)} AS p90
FROM silver WHERE {VALID} AND property_type IS NOT NULL GROUP BY property_type"""

TIER_MIX_BY_STATE = WITH_SILVER + f"""
SELECT state, price_tier, rows, {pct('rows', 'sum(rows) OVER (PARTITION BY state)')} AS pct_of_state
FROM (SELECT state, price_tier, count(*) AS rows FROM silver GROUP BY state, price_tier)"""

AGENCY_MARKET_SHARE = WITH_SILVER + f"""
SELECT state, agency_key, listings, CAST(listings * 100.0 / sum(listings) OVER (PARTITION BY state) AS DOUBLE) AS share_pct,
       avg_weekly_rent, rank() OVER (PARTITION BY state ORDER BY listings DESC) AS rank_in_state
FROM (SELECT state, lower(trim(agency_name, ' ')) AS agency_key, count(*) AS listings, {mean('weekly_rent', 2)} AS avg_weekly_rent
      FROM silver WHERE {VALID} AND state IS NOT NULL AND agency_name IS NOT NULL AND trim(agency_name, ' ') <> ''
      GROUP BY state, lower(trim(agency_name, ' ')))"""

SUBURB_TYPE_RENT_MATRIX = WITH_SILVER + """
SELECT locality, state, property_type, rows,
       CAST(CAST((2 * s + 100 * rows) // (200 * rows) AS DOUBLE) / 100 AS DECIMAL(24,2)) AS avg_weekly_rent,
       CAST(CAST((2 * ss + 100 * sn) // (200 * sn) AS DOUBLE) / 100 AS DECIMAL(24,2)) AS suburb_avg,
       CAST((CAST(s AS DOUBLE) / rows) / (CAST(ss AS DOUBLE) / sn) AS DOUBLE) AS ratio_to_suburb
FROM (SELECT *, sum(s) OVER (PARTITION BY locality, state) AS ss, sum(rows) OVER (PARTITION BY locality, state) AS sn
      FROM (SELECT locality, state, property_type, count(*) AS rows, CAST(sum(weekly_rent) * 10000 AS HUGEINT) AS s
            FROM silver WHERE has_valid_price AND has_valid_locality GROUP BY locality, state, property_type))"""

HOT_SUBURB_DRILLDOWN = WITH_SILVER + f"""
, hot AS (SELECT locality, state FROM silver WHERE {VALID} AND state IS NOT NULL
          GROUP BY locality, state ORDER BY count(*) DESC, locality, state LIMIT 1)
SELECT s.locality, s.state, property_type, bedrooms, count(*) AS rows, {median('weekly_rent')} AS median_weekly_rent
FROM silver s JOIN hot h ON s.locality = h.locality AND s.state = h.state
WHERE {VALID} GROUP BY s.locality, s.state, property_type, bedrooms"""

AMENITY_ITEMS = """list_distinct(list_filter(list_transform(string_split(regexp_replace(amenities, '[\\[\\]"]', '', 'g'), ','),
                      lambda x: lower(trim(x, ' '))), lambda x: x <> ''))"""

AMENITY_FREQUENCY = WITH_SILVER + f"""
, listed AS (SELECT state, {AMENITY_ITEMS} AS items FROM silver WHERE amenities IS NOT NULL)
SELECT state, amenity, count(*) AS rows,
       CAST(count(*) * 100.0 / max(n) AS DOUBLE) AS pct_of_state
FROM (SELECT l.state, unnest(items) AS amenity, t.n
      FROM listed l JOIN (SELECT state, count(*) AS n FROM listed GROUP BY state) t ON l.state IS NOT DISTINCT FROM t.state)
GROUP BY state, amenity"""

AMENITY_RENT_UPLIFT = WITH_SILVER + f"""
, listed AS (SELECT weekly_rent, {AMENITY_ITEMS} AS items FROM silver WHERE {VALID} AND amenities IS NOT NULL),
tot AS (SELECT count(*) AS n, sum(weekly_rent) AS s FROM listed),
per AS (SELECT amenity, count(*) AS with_rows, sum(weekly_rent) AS with_sum
        FROM (SELECT weekly_rent, unnest(items) AS amenity FROM listed) GROUP BY amenity)
SELECT amenity, with_rows, n - with_rows AS without_rows,
       CAST(with_sum AS DOUBLE) / with_rows AS avg_with,
       CASE WHEN n - with_rows > 0 THEN CAST(s - with_sum AS DOUBLE) / (n - with_rows) END AS avg_without,
       (CAST(with_sum AS DOUBLE) / with_rows) / (CASE WHEN n - with_rows > 0 THEN CAST(s - with_sum AS DOUBLE) / (n - with_rows) END) * 100 - 100 AS uplift_pct
FROM per, tot"""

STATE_CODE_ANOMALIES = WITH_SILVER + """
SELECT state, count(*) AS rows FROM silver
WHERE state IS NULL OR state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT') GROUP BY state"""

ROOM_COUNT_PARSE_AUDIT = WITH_BRONZE + f"""
SELECT bedrooms_raw, {count_parse('bedrooms_raw')} AS parsed,
       coalesce(regexp_matches(trim(bedrooms_raw, ' '), '^[0-9]'), false) AS valid, count(*) AS rows
FROM bronze GROUP BY bedrooms_raw"""

PROPERTY_TYPE_NORMALISATION = WITH_BRONZE + """
SELECT property_type, lower(trim(property_type, ' ')) AS normalised, count(*) AS rows
FROM bronze WHERE locality IS NOT NULL AND trim(locality, ' ') <> '' GROUP BY property_type"""

UNPARSEABLE_PRICE_PATTERNS = WITH_BRONZE + f"""
SELECT regexp_replace(trim(price_display_raw, ' '), '[0-9]+', '9', 'g') AS shape, count(*) AS rows,
       min(price_display_raw) AS example
FROM bronze WHERE {price_parse('price_display_raw')} IS NULL GROUP BY 1"""

LOCALITY_SPELLING_VARIANTS = WITH_BRONZE + f"""
SELECT {title_case("trim(locality, ' ')")} AS locality, count(*) AS variants, sum(n) AS rows,
       arg_min(locality, (-n, locality)) AS top_variant
FROM (SELECT locality, count(*) AS n FROM bronze WHERE locality IS NOT NULL AND trim(locality, ' ') <> '' GROUP BY locality)
GROUP BY 1"""

NULL_TOKEN_CENSUS = f"""
SELECT csv_name, token, count(*) AS cells FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS csv_name, {c} AS token FROM rental_listings WHERE {c} IS NULL OR {c} IN {TOKENS}" for c, _ in MAPPED)}
) GROUP BY csv_name, token"""

DQ_WARNINGS_BY_FILE = WITH_BRONZE + """
SELECT _source_file, count(*) AS rows,
       count(*) FILTER (WHERE contains(_dq_warnings, 'WARN:not_null_locality:null_locality')) AS null_locality,
       count(*) FILTER (WHERE contains(_dq_warnings, 'WARN:price_not_empty:empty_price_display_raw')) AS empty_price,
       count(*) FILTER (WHERE _dq_warnings <> '') AS warned_rows,
       CAST(count(*) FILTER (WHERE _dq_warnings <> '') * 100.0 / count(*) AS DOUBLE) AS warned_pct
FROM bronze GROUP BY _source_file"""

COLUMN_PROFILE = WITH_BRONZE + f"""
, prof AS (SELECT {", ".join(t for _, t in MAPPED)}, _source_file, _pipeline_run_id, _dq_warnings FROM bronze)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS blanks, count(DISTINCT value) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM prof UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(t for _, t in MAPPED)}, _source_file, _pipeline_run_id, _dq_warnings))
GROUP BY column_name"""

SILVER_DROPPED_ROWS = WITH_BRONZE + """
SELECT _source_file, price_display_raw, locality,
       CASE WHEN locality IS NULL THEN 'null_locality' ELSE 'blank_locality' END AS reason
FROM bronze WHERE locality IS NULL OR trim(locality, ' ') = ''"""

STRIP_HTML_DESCRIPTIONS = f"""
SELECT drop_id, line_no, {clean('description')} AS description_clean,
       CAST(length(description) - length({clean('description')}) AS INTEGER) AS chars_removed
FROM rental_listings"""

SOURCE_FRESHNESS = f"""
SELECT loaded_at, CAST(epoch_us({AS_OF}) - epoch_us(loaded_at) AS DOUBLE) / 3600000000.0 AS age_hours,
       CASE WHEN loaded_at IS NULL THEN 'error'
            WHEN (epoch_us({AS_OF}) - epoch_us(loaded_at)) / 3600000000.0 > 48 THEN 'error'
            WHEN (epoch_us({AS_OF}) - epoch_us(loaded_at)) / 3600000000.0 > 25 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(finished_at) AS loaded_at FROM ingest_runs WHERE status = 'success')"""

DROP_MANIFEST_RECONCILE = """
SELECT d.drop_id, d.file_name, coalesce(a.n, 0) AS actual_rows, d.declared_rows,
       CASE WHEN d.declared_rows IS NULL THEN 'unknown' WHEN d.declared_rows = coalesce(a.n, 0) THEN 'ok' ELSE 'mismatch' END AS count_status,
       coalesce(r.loaded, false) AS loaded, coalesce(r.attempts, 0) AS attempts
FROM listing_drops d
LEFT JOIN (SELECT drop_id, count(*) AS n FROM rental_listings GROUP BY drop_id) a ON d.drop_id = a.drop_id
LEFT JOIN (SELECT drop_id, count(*) AS attempts, bool_or(status = 'success') AS loaded FROM ingest_runs GROUP BY drop_id) r
  ON d.drop_id = r.drop_id"""

LATE_DELIVERY_REPORT = """
SELECT d.drop_id, d.file_name,
       CAST(epoch_us(d.delivered_at) - epoch_us(CAST(d.snapshot_date AS TIMESTAMP)) AS DOUBLE) / 3600000000.0 AS delay_hours,
       CAST(epoch_us(d.delivered_at) - epoch_us(CAST(d.snapshot_date AS TIMESTAMP)) AS DOUBLE) / 3600000000.0 > 48 AS late,
       EXISTS (SELECT 1 FROM listing_drops o WHERE o.snapshot_date > d.snapshot_date AND o.delivered_at < d.delivered_at) AS out_of_order,
       EXISTS (SELECT 1 FROM listing_drops o WHERE o.file_name = d.file_name AND o.drop_id <> d.drop_id
               AND (o.delivered_at < d.delivered_at OR (o.delivered_at = d.delivered_at AND o.drop_id < d.drop_id))) AS redelivery
FROM listing_drops d"""

RUN_HISTORY_DAILY = """
SELECT CAST(to_timestamp(epoch_us(started_at) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'success') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS stopped,
       CAST(quantile_disc((epoch_us(finished_at) - epoch_us(started_at)) // 1000000, 0.5) AS BIGINT) AS median_seconds,
       CAST(coalesce(sum(rows_written) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_written
FROM ingest_runs GROUP BY 1"""

EXACT_DUPLICATE_LINES = """
SELECT drop_id, line_no, listingId, count(*) AS copies FROM rental_listings
GROUP BY ALL HAVING count(*) > 1"""

LISTING_DATE_COVERAGE = f"""
SELECT l.drop_id, count(*) AS rows, count(dt) AS parsed_rows, min(dt) AS min_listed_date, max(dt) AS max_listed_date,
       count(*) FILTER (WHERE dt > d.snapshot_date) AS after_snapshot_rows,
       CAST(quantile_disc(d.snapshot_date - dt, 0.5) AS INTEGER) AS median_age_days
FROM (SELECT drop_id, CASE WHEN regexp_matches(trim(listedDate, {WS}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                          THEN TRY_CAST(substr(trim(listedDate, {WS}), 1, 10) AS DATE) END AS dt
      FROM rental_listings) l JOIN listing_drops d ON l.drop_id = d.drop_id
GROUP BY l.drop_id"""

FILE_COMPLETENESS = f"""WITH bronze AS ({warned(bronze_select(extra=', l.drop_id AS drop_id'))})
SELECT drop_id, count(*) AS rows, count(*) FILTER (WHERE ok) AS complete_rows,
       CAST(count(*) FILTER (WHERE ok) * 100.0 / count(*) AS DOUBLE) AS complete_pct
FROM (SELECT drop_id, coalesce({price_parse('price_display_raw')} IS NOT NULL AND property_type IS NOT NULL
             AND trim(locality, ' ') <> '' AND trim(state, ' ') <> '' AND regexp_matches(trim(bedrooms_raw, ' '), '^[0-9]'), false) AS ok
      FROM bronze) GROUP BY drop_id"""

# Text columns of the delivered feed.
FEED_COLUMNS = (
    "listingId", "price_display", "propertyType", "locality", "state", "postcode", "bedrooms", "bathrooms",
    "parking", "amenities", "description", "listedDate", "agencyName", "url", "latitude", "longitude",
)

CONFIG_COLUMN_MAPPING = f"""
WITH present AS (
  SELECT csv_name, count(v) AS n
  FROM rental_listings UNPIVOT INCLUDE NULLS (v FOR csv_name IN ({", ".join(FEED_COLUMNS)}))
  GROUP BY csv_name)
SELECT c.dataset, CAST(c.position AS INTEGER) AS position, c.csv_name, c.target_name, p.csv_name IS NOT NULL AS present,
       coalesce(p.n, 0) AS non_null_cells
FROM (SELECT DISTINCT dataset, position, csv_name, target_name FROM dataset_columns) c
LEFT JOIN present p ON c.csv_name = p.csv_name"""

SIGHTINGS = """sightings AS (
  SELECT l.*, d.snapshot_date, d.delivered_at
  FROM (SELECT DISTINCT ON (drop_id, line_no) * FROM rental_listings) l JOIN listing_drops d ON l.drop_id = d.drop_id)
"""

ADVERT_CURRENT_UPSERT = "WITH " + SIGHTINGS + f"""
SELECT listingId, last.drop_id AS drop_id, last.line_no AS line_no, last.price_display AS price_display,
       {price_parse('last.price_display', WS)} AS weekly_rent, first_seen, last_seen, sightings
FROM (SELECT listingId, arg_max({{'drop_id': drop_id, 'line_no': line_no, 'price_display': price_display}},
                                (snapshot_date, delivered_at, drop_id, line_no)) AS last,
             min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS sightings
      FROM sightings GROUP BY listingId)"""

ADVERT_PRICE_HISTORY = "WITH " + SIGHTINGS + f"""
, marked AS (
  SELECT listingId, snapshot_date, delivered_at, drop_id, line_no, trim(price_display, {WS}) AS price_text,
         CASE WHEN row_number() OVER w = 1 THEN 1
              WHEN trim(price_display, {WS}) IS NOT DISTINCT FROM lag(trim(price_display, {WS})) OVER w THEN 0 ELSE 1 END AS starts
  FROM sightings WINDOW w AS (PARTITION BY listingId ORDER BY snapshot_date, delivered_at, drop_id, line_no))
SELECT listingId, price_text, snapshot_date AS valid_from,
       lead(snapshot_date) OVER v AS valid_to, lead(1) OVER v IS NULL AS is_current
FROM marked WHERE starts = 1
WINDOW v AS (PARTITION BY listingId ORDER BY snapshot_date, delivered_at, drop_id, line_no)"""

ADVERT_PRICE_CHANGES = "WITH " + SIGHTINGS + f"""
, priced AS (SELECT listingId, snapshot_date, delivered_at, drop_id, line_no, {price_parse('price_display', WS)} AS price
             FROM sightings WHERE {price_parse('price_display', WS)} IS NOT NULL)
SELECT * FROM (
  SELECT listingId, lag(snapshot_date) OVER w AS from_date, snapshot_date AS to_date,
         lag(price) OVER w AS from_price, price AS to_price
  FROM priced WINDOW w AS (PARTITION BY listingId ORDER BY snapshot_date, delivered_at, drop_id, line_no))
WHERE from_price IS NOT NULL AND from_price <> to_price"""


def clean_state_sql(expr: str, tokens: bool = True) -> str:
    s = f"trim({expr}, {WS})"
    token_test = f" OR {s} IN {TOKENS}" if tokens else ""
    return f"CASE WHEN {s} IS NULL OR {s} = ''{token_test} THEN NULL ELSE upper({s}) END"


WEEKLY_NEW_ADVERTS_BY_STATE = "WITH " + SIGHTINGS + f"""
SELECT {clean_state_sql('first.state')} AS state, CAST(date_trunc('week', first.snapshot_date) AS DATE) AS week_start,
       count(*) AS new_adverts
FROM (SELECT listingId, arg_min({{'state': state, 'snapshot_date': snapshot_date}},
                                (snapshot_date, delivered_at, drop_id, line_no)) AS first
      FROM sightings GROUP BY listingId)
GROUP BY 1, 2"""

DAYS_ON_MARKET_BY_STATE = "WITH " + SIGHTINGS + f"""
, adverts AS (SELECT listingId, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
                     arg_max({{'state': state}}, (snapshot_date, delivered_at, drop_id, line_no)).state AS last_state
              FROM sightings GROUP BY listingId)
SELECT {clean_state_sql('last_state', tokens=False)} AS state, count(*) AS adverts,
       CAST(quantile_disc(last_seen - first_seen, 0.5) AS INTEGER) AS median_days,
       CAST(max(last_seen - first_seen) AS INTEGER) AS max_days
FROM adverts WHERE last_seen + 7 <= (SELECT max(snapshot_date) FROM listing_drops)
GROUP BY 1"""

MONTHLY_SUBURB_RENTS = WITH_SILVER_DATED + f"""
, m AS (SELECT locality, state, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, count(*) AS rows,
               {mean('weekly_rent', 2)} AS avg_weekly_rent, {median('weekly_rent')} AS median_weekly_rent
        FROM silver WHERE {VALID} AND has_valid_locality GROUP BY 1, 2, 3)
SELECT a.*, CAST((a.avg_weekly_rent / p.avg_weekly_rent - 1) * 100 AS DOUBLE) AS change_pct
FROM m a LEFT JOIN m p ON a.locality = p.locality AND a.state IS NOT DISTINCT FROM p.state
  AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

ROLLING_MEDIAN_RENT_28D = WITH_SILVER_DATED + f"""
, v AS (SELECT state, snapshot_date, weekly_rent FROM silver WHERE {VALID} AND state IS NOT NULL)
SELECT e.state, e.snapshot_date, count(*) AS window_rows, {median('v.weekly_rent')} AS median_weekly_rent
FROM (SELECT DISTINCT state, snapshot_date FROM v) e
JOIN v ON v.state = e.state AND v.snapshot_date BETWEEN e.snapshot_date - 27 AND e.snapshot_date
GROUP BY e.state, e.snapshot_date"""

FAT_FINGER_PRICES = WITH_SILVER + f"""
, g AS (SELECT locality, state, count(*) AS n, quantile_cont(CAST(weekly_rent AS DECIMAL(24,6)), 0.25) AS q1,
               quantile_cont(CAST(weekly_rent AS DECIMAL(24,6)), 0.75) AS q3
        FROM silver WHERE {VALID} GROUP BY locality, state HAVING count(*) >= 8)
SELECT s._source_file, s.locality, s.state, s.weekly_rent, CAST(g.q3 AS DOUBLE) AS group_q3
FROM silver s JOIN g ON s.locality = g.locality AND s.state IS NOT DISTINCT FROM g.state
WHERE s.{VALID} AND s.weekly_rent > g.q3 + 3 * (g.q3 - g.q1)"""

REDELIVERED_FILES = """
WITH per_drop AS (
  SELECT d.drop_id, d.file_name, d.delivered_at,
         list_sort(list(struct_pack(line_no := l.line_no, listingId := l.listingId, price_display := l.price_display, propertyType := l.propertyType, locality := l.locality, state := l.state, postcode := l.postcode, bedrooms := l.bedrooms, bathrooms := l.bathrooms, parking := l.parking, amenities := l.amenities, description := l.description, listedDate := l.listedDate, agencyName := l.agencyName, url := l.url, latitude := l.latitude, longitude := l.longitude)) FILTER (WHERE l.drop_id IS NOT NULL)) AS content
  FROM listing_drops d LEFT JOIN rental_listings l ON l.drop_id = d.drop_id
  GROUP BY d.drop_id, d.file_name, d.delivered_at)
SELECT file_name, count(*) AS deliveries, arg_min(drop_id, (delivered_at, drop_id)) AS first_drop_id,
       count(DISTINCT content) = 1 AS identical
FROM per_drop GROUP BY file_name HAVING count(*) >= 2"""

INGEST_GATE_SUMMARY = WITH_BRONZE + """
SELECT total_rows, warned_rows, null_locality_rows, CAST(null_locality_rows AS DOUBLE) / total_rows AS locality_null_rate,
       total_rows >= 100 AS row_count_ok, CAST(null_locality_rows AS DOUBLE) / total_rows > 0.2 AS null_rate_warning,
       total_rows > 0 AND frame_nulls = 0 AS frame_ok
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE _dq_warnings <> '') AS warned_rows,
             count(*) FILTER (WHERE locality IS NULL) AS null_locality_rows,
             count(*) FILTER (WHERE _ingested_at IS NULL OR _pipeline_run_id IS NULL) AS frame_nulls FROM bronze)"""

BRONZE_APPEND_LOAD = (
    f"WITH b1 AS ({warned(bronze_select())}), b2 AS ({warned(bronze_select(SECOND_RUN_ID, SECOND_LOAD_TIME))})\n"
    f"SELECT {BRONZE_COLS} FROM b1 UNION ALL SELECT {BRONZE_COLS} FROM b2"
)

BRONZE_UPSERT_REJECTED = BRONZE_INGEST

BRONZE_RESUME_AFTER_STOP = WITH_BRONZE.replace(
    "FROM rental_listings l LEFT JOIN listing_drops d ON l.drop_id = d.drop_id",
    "FROM rental_listings l LEFT JOIN listing_drops d ON l.drop_id = d.drop_id "
    "WHERE d.drop_id IS NOT NULL AND l.drop_id NOT IN (SELECT drop_id FROM ingest_runs WHERE status = 'success')",
) + f"SELECT {BRONZE_COLS} FROM bronze"

LOAD_RECONCILE = WITH_BRONZE + """
SELECT CAST(seq AS INTEGER) AS load_seq, strategy, n AS rows_written, n * target AS target_rows, target = 1 AS matches,
       n * target > 0 AS non_empty
FROM (SELECT count(*) AS n FROM bronze),
     (VALUES (1, 'truncate_and_insert', 1), (2, 'truncate_and_insert', 1), (3, 'append', 2)) t(seq, strategy, target)"""

MEDALLION_REFRESH = WITH_SILVER + """
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold_suburb_summary', count(*) FROM (SELECT DISTINCT locality, state FROM silver WHERE has_valid_price AND has_valid_locality)
UNION ALL SELECT 'gold_property_type', count(*) FROM (SELECT DISTINCT property_type, state FROM silver WHERE has_valid_price AND property_type IS NOT NULL)
UNION ALL SELECT 'gold_state_summary', count(*) FROM (SELECT DISTINCT state FROM silver WHERE has_valid_price AND has_valid_locality AND state IS NOT NULL AND trim(state, ' ') <> '')"""

GOLD_INCREMENTAL_REFRESH = (
    "SELECT locality, state, total_listings, avg_weekly_rent, median_weekly_rent, market_signal, rent_rank_in_state FROM ("
    + GOLD_SUBURB_SUMMARY
    + ")"
)

ADVERT_CLUSTERS = """
WITH RECURSIVE links AS (
  SELECT DISTINCT id, key FROM (
    SELECT listingId AS id, 'u:' || split_part(url, '?', 1) AS key FROM rental_listings WHERE url IS NOT NULL
    UNION ALL
    SELECT listingId, 'd:' || description FROM rental_listings WHERE length(description) >= 200)),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM links a JOIN links b ON a.key = b.key),
reach(a, b) AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a),
nodes AS (SELECT DISTINCT listingId AS id FROM rental_listings)
SELECT n.id AS listingId, coalesce(min(r.b), n.id) AS cluster_id, greatest(count(DISTINCT r.b), 1) AS cluster_size
FROM nodes n LEFT JOIN reach r ON r.a = n.id GROUP BY n.id"""

AGENCY_DATA_QUALITY = WITH_BRONZE + f"""
SELECT lower(trim(agency_name, ' ')) AS agency_key, count(*) AS rows,
       count(*) FILTER (WHERE {price_parse('price_display_raw')} IS NULL) AS bad_price_rows,
       count(*) FILTER (WHERE NOT coalesce(trim(locality, ' ') <> '', false)) AS no_locality_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(bedrooms_raw, ' '), '^[0-9]'), false)) AS bad_bedroom_rows,
       count(*) FILTER (WHERE trim(listed_date_raw, ' ') <> ''
                        AND NOT regexp_matches(trim(listed_date_raw, ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS bad_date_rows,
       count(*) FILTER (WHERE coalesce({price_parse('price_display_raw')} IS NOT NULL AND property_type IS NOT NULL
                        AND trim(locality, ' ') <> '' AND trim(state, ' ') <> ''
                        AND regexp_matches(trim(bedrooms_raw, ' '), '^[0-9]'), false)) AS complete_rows,
       CAST(count(*) FILTER (WHERE coalesce({price_parse('price_display_raw')} IS NOT NULL AND property_type IS NOT NULL
                        AND trim(locality, ' ') <> '' AND trim(state, ' ') <> ''
                        AND regexp_matches(trim(bedrooms_raw, ' '), '^[0-9]'), false)) * 100.0 / count(*) AS DOUBLE) AS complete_pct
FROM bronze WHERE agency_name IS NOT NULL AND trim(agency_name, ' ') <> ''
GROUP BY 1"""

LISTING_AGE_BY_STATE = WITH_SILVER_DATED + """
SELECT state, count(*) AS dated_rows, CAST(quantile_disc(snapshot_date - listed_date, 0.5) AS INTEGER) AS median_age_days,
       CAST(max(snapshot_date - listed_date) AS INTEGER) AS max_age_days,
       count(*) FILTER (WHERE snapshot_date - listed_date < 0) AS future_dated_rows
FROM silver WHERE listed_date IS NOT NULL GROUP BY state"""

BRONZE_TEXT_COLUMNS = ", ".join(t for _, t in MAPPED)

QUALITY_RULE_FLAGS = WITH_BRONZE + f"""
, per_column AS (
  SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE value IS NULL OR trim(value, {WS}) = '') AS empties
  FROM (SELECT {BRONZE_TEXT_COLUMNS} FROM bronze)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ({BRONZE_TEXT_COLUMNS}))
  GROUP BY column_name),
rules AS (SELECT DISTINCT rule, column_name, check_type, threshold FROM quality_rules WHERE dataset = 'rental_listings')
SELECT r.rule, r.check_type,
       CASE WHEN r.check_type IN ('not_null', 'not_empty_string') AND c.column_name IS NOT NULL THEN 'checked'
            WHEN r.check_type = 'min_row_count' THEN 'checked' ELSE 'skipped' END AS status,
       CASE WHEN r.check_type = 'not_null' THEN c.nulls WHEN r.check_type = 'not_empty_string' THEN c.empties END AS flagged_rows,
       CASE WHEN r.check_type IN ('not_null', 'not_empty_string') AND c.column_name IS NOT NULL THEN true
            WHEN r.check_type = 'min_row_count' THEN (SELECT count(*) FROM bronze) >= coalesce(r.threshold, 100) END AS passed
FROM rules r LEFT JOIN per_column c ON r.column_name = c.column_name"""


def _model_cells(model: str, body: str, columns: list[str]) -> str:
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    names = ", ".join(columns)
    return (
        f"SELECT '{model}' AS model, column_name, value FROM (SELECT {cols} FROM ({body})) "
        f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({names}))"
    )


SILVER_TESTED = ["_pipeline_run_id", "_ingested_at", "price_tier", "property_type", "locality", "has_valid_price", "has_valid_locality"]
SUBURB_TESTED = ["locality", "state", "total_listings", "avg_weekly_rent", "market_signal", "rent_rank_in_state"]
PROPERTY_TESTED = ["property_type", "state"]
STATE_TESTED = ["state", "total_listings", "national_rent_rank", "pct_of_national_market"]

DATA_TEST_REPORT = WITH_SILVER + f"""
, cells AS (
  {_model_cells('stg_rentals', 'SELECT * FROM silver', SILVER_TESTED)}
  UNION ALL {_model_cells('gold_suburb_summary', GOLD_SUBURB_SUMMARY[len(WITH_SILVER):], SUBURB_TESTED)}
  UNION ALL {_model_cells('gold_property_type', GOLD_PROPERTY_TYPE[len(WITH_SILVER):], PROPERTY_TESTED)}
  UNION ALL {_model_cells('gold_state_summary', GOLD_STATE_SUMMARY[len(WITH_SILVER):], STATE_TESTED)}),
nulls AS (SELECT model, column_name, count(*) FILTER (WHERE value IS NULL) AS n FROM cells GROUP BY 1, 2),
dupes AS (SELECT model, column_name, count(*) AS n FROM (
            SELECT model, column_name, value FROM cells WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
          GROUP BY 1, 2),
tests AS (SELECT * FROM data_tests),
failures AS (
  SELECT t.test_name,
         CASE t.test_type
           WHEN 'not_null' THEN (SELECT n FROM nulls x WHERE x.model = t.model AND x.column_name = t.column_name)
           WHEN 'unique' THEN coalesce((SELECT n FROM dupes x WHERE x.model = t.model AND x.column_name = t.column_name), 0)
           WHEN 'accepted_values' THEN (SELECT count(DISTINCT value) FROM cells x
                                        WHERE x.model = t.model AND x.column_name = t.column_name AND x.value IS NOT NULL
                                          AND NOT list_contains(t.accepted_values, x.value))
         END AS failures
  FROM tests t)
SELECT t.test_name, t.model, t.column_name, t.test_type, CAST(f.failures AS BIGINT) AS failures,
       CASE WHEN f.failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM tests t JOIN failures f ON t.test_name = f.test_name"""

BRONZE_SNAPSHOT_PARTITIONS = f"""
WITH newest AS (SELECT max(snapshot_date) AS day FROM listing_drops),
b1 AS ({warned(bronze_select(extra=', d.snapshot_date AS snapshot_date'))}),
b2 AS ({warned(bronze_select(SECOND_RUN_ID, SECOND_LOAD_TIME, extra=', d.snapshot_date AS snapshot_date'))})
SELECT {BRONZE_COLS}, snapshot_date FROM b1 WHERE snapshot_date <> (SELECT day FROM newest)
UNION ALL
SELECT {BRONZE_COLS}, snapshot_date FROM b2 WHERE snapshot_date = (SELECT day FROM newest)"""

TRIMMED_MEAN_RENT_BY_STATE = WITH_SILVER.replace("WITH bronze AS", "WITH RECURSIVE bronze AS", 1) + """
, v AS (SELECT state, CAST(weekly_rent AS DOUBLE) AS r FROM silver WHERE has_valid_price),
steps AS (
  SELECT state, -1e300 AS lo, 1e300 AS hi, 0 AS iterations, false AS done FROM v GROUP BY state
  UNION ALL
  SELECT s.state,
         CASE WHEN g.n < 3 OR x.dropped = 0 THEN s.lo ELSE greatest(s.lo, g.m - 3 * g.sd) END,
         CASE WHEN g.n < 3 OR x.dropped = 0 THEN s.hi ELSE least(s.hi, g.m + 3 * g.sd) END,
         s.iterations + CASE WHEN g.n < 3 OR x.dropped = 0 THEN 0 ELSE 1 END,
         g.n < 3 OR x.dropped = 0
  FROM steps s,
  LATERAL (SELECT count(*) AS n, avg(r) AS m, stddev_samp(r) AS sd
           FROM v WHERE v.state IS NOT DISTINCT FROM s.state AND v.r BETWEEN s.lo AND s.hi) g,
  LATERAL (SELECT count(*) AS dropped FROM v
           WHERE v.state IS NOT DISTINCT FROM s.state AND v.r BETWEEN s.lo AND s.hi AND abs(v.r - g.m) > 3 * g.sd) x
  WHERE NOT s.done)
SELECT f.state, count(*) AS kept_rows, CAST(f.iterations AS INTEGER) AS iterations, avg(v.r) AS trimmed_mean
FROM (SELECT * FROM steps WHERE done) f JOIN v ON v.state IS NOT DISTINCT FROM f.state AND v.r BETWEEN f.lo AND f.hi
GROUP BY f.state, f.iterations"""

CROSS_POSTED_ADVERTS = ADVERT_CLUSTERS.replace(
    "SELECT n.id AS listingId, coalesce(min(r.b), n.id) AS cluster_id, greatest(count(DISTINCT r.b), 1) AS cluster_size\n"
    "FROM nodes n LEFT JOIN reach r ON r.a = n.id GROUP BY n.id",
    """, clusters AS (
  SELECT n.id AS listingId, coalesce(min(r.b), n.id) AS cluster_id, greatest(count(DISTINCT r.b), 1) AS cluster_size
  FROM nodes n LEFT JOIN reach r ON r.a = n.id GROUP BY n.id)
SELECT c.cluster_id, max(c.cluster_size) AS cluster_size,
       count(DISTINCT CASE WHEN lower(trim(l.agencyName, ' ')) <> '' THEN lower(trim(l.agencyName, ' ')) END) AS agencies,
       min(d.snapshot_date) AS first_seen, max(d.snapshot_date) AS last_seen
FROM rental_listings l JOIN listing_drops d ON l.drop_id = d.drop_id
JOIN clusters c ON c.listingId = l.listingId
WHERE c.cluster_size >= 2
GROUP BY c.cluster_id""",
)

LEGACY_COLUMNS = ", ".join(f"NULL AS {t}" if t in ("property_type", "listed_date_raw") else t for _, t in MAPPED)

BRONZE_INGEST_ALL_DATASETS = WITH_BRONZE + f"""
SELECT 'rental_listings' AS dataset, {BRONZE_COLS} FROM bronze
UNION ALL
SELECT 'rental_listings_legacy', {LEGACY_COLUMNS}, _ingested_at, _source_file, _pipeline_run_id,
       concat_ws('|', CASE WHEN locality IS NULL THEN 'WARN:not_null_locality:null_locality' END,
                 CASE WHEN state IS NULL OR trim(state, {WS}) = '' THEN 'WARN:state_not_empty:empty_state' END)
FROM bronze"""

SUBURBS = GOLD_SUBURB_SUMMARY.removeprefix(WITH_SILVER)

GOLD_CHANGE_REPORT = WITH_SILVER_DATED + f""", newest AS (
  SELECT max(snapshot_date) AS day FROM listing_drops WHERE drop_id IN (SELECT drop_id FROM rental_listings)),
new AS ({SUBURBS}),
old AS ({SUBURBS.replace("FROM silver WHERE", "FROM silver WHERE snapshot_date < (SELECT day FROM newest) AND")})
SELECT new.locality, new.state, CASE WHEN old.locality IS NULL THEN 'new' ELSE 'changed' END AS change,
       new.total_listings - coalesce(old.total_listings, 0) AS listings_added,
       old.avg_weekly_rent AS avg_weekly_rent_before, new.avg_weekly_rent AS avg_weekly_rent_after,
       old.market_signal AS market_signal_before, new.market_signal AS market_signal_after,
       old.rent_rank_in_state AS rent_rank_before, new.rent_rank_in_state AS rent_rank_after
FROM new LEFT JOIN old ON new.locality = old.locality AND new.state IS NOT DISTINCT FROM old.state
WHERE (old.total_listings, old.avg_weekly_rent, old.market_signal, old.rent_rank_in_state)
  IS DISTINCT FROM (new.total_listings, new.avg_weekly_rent, new.market_signal, new.rent_rank_in_state)"""

# Prices and dates with all white space around their parts removed or made one space.
PRICE_TEXT = "lower(trim(regexp_replace(price_display_raw, '\\s+', ' ', 'g')))"
PRICE_AMOUNT = "\\$? ?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\\.[0-9]+)? ?"
PRICE_NUMBER = f"TRY_CAST(regexp_replace({PRICE_TEXT}, '[^0-9.]', '', 'g') AS DECIMAL(18,4))"
DATE_TEXT = "regexp_replace(listed_date_raw, '\\s*([/-])\\s*', '\\1', 'g')"

SILVER_RECOVERED_VALUES = WITH_BRONZE + f"""
SELECT _source_file, price_display_raw,
       coalesce({price_parse('price_display_raw')},
         CASE WHEN regexp_full_match({PRICE_TEXT}, '{PRICE_AMOUNT}(pw|per week|/ ?week)?') THEN {PRICE_NUMBER}
              WHEN regexp_full_match({PRICE_TEXT}, '{PRICE_AMOUNT}(pm|per month|/ ?month)')
              THEN CAST(CAST((24 * CAST({PRICE_NUMBER} * 10000 AS HUGEINT) + 52) // 104 AS DOUBLE) / 10000 AS DECIMAL(18,4)) END) AS weekly_rent,
       listed_date_raw,
       coalesce(CASE WHEN regexp_matches(trim(listed_date_raw, ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(substr(trim(listed_date_raw, ' '), 1, 10) AS DATE) END,
         CASE WHEN regexp_full_match({DATE_TEXT}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime({DATE_TEXT}, '%d/%m/%Y') AS DATE)
              WHEN regexp_full_match({DATE_TEXT}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN CAST(try_strptime({DATE_TEXT}, '%Y-%m-%d') AS DATE) END) AS listed_date
FROM bronze WHERE locality IS NOT NULL AND trim(locality, ' ') <> ''"""

SIGHTING_COLUMNS = ", listingId, snapshot_date, delivered_at, drop_id, line_no"
WITH_SILVER_SEEN = (
    f"WITH bronze AS ({warned(bronze_select(extra=', l.listingId, d.snapshot_date, d.delivered_at, l.drop_id, l.line_no'))}),\n"
    f"silver AS ({silver_select(extra=SIGHTING_COLUMNS)})\n"
)
LATEST_FIRST = "ORDER BY snapshot_date DESC NULLS LAST, delivered_at DESC NULLS LAST, drop_id DESC, line_no DESC"

MATCHED_RENT_INDEX = WITH_SILVER_SEEN + f""", monthly AS (
  SELECT listingId, state, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, weekly_rent
  FROM silver WHERE {VALID} AND trim(state, ' ') <> '' AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listingId, date_trunc('month', snapshot_date) {LATEST_FIRST}) = 1),
links AS (
  SELECT now.state, now.month, count(past.weekly_rent) AS matched_adverts,
         exp(avg(ln(CAST(now.weekly_rent AS DOUBLE) / CAST(past.weekly_rent AS DOUBLE)))) AS link
  FROM monthly now LEFT JOIN monthly past ON now.listingId = past.listingId AND past.month = now.month - INTERVAL 1 MONTH
  GROUP BY now.state, now.month)
SELECT a.state, a.month, a.matched_adverts, a.link, 100 * coalesce(product(b.link), 1) AS rent_index
FROM links a LEFT JOIN links b ON a.state = b.state AND b.month <= a.month
  AND b.month > (SELECT min(month) FROM links c WHERE c.state = a.state)
GROUP BY a.state, a.month, a.matched_adverts, a.link"""

SUBURB_PROPERTY_SUMMARY = WITH_SILVER_SEEN + f""", clusters AS ({ADVERT_CLUSTERS}),
lines AS (SELECT s.*, c.cluster_id FROM silver s JOIN clusters c ON s.listingId = c.listingId WHERE {VALID}),
properties AS (
  SELECT locality, state, weekly_rent, count(*) OVER (PARTITION BY cluster_id) AS rows FROM lines
  QUALIFY row_number() OVER (PARTITION BY cluster_id {LATEST_FIRST}) = 1)
SELECT locality, state, count(*) AS properties, sum(rows) AS listing_rows, {mean('weekly_rent', 2)} AS avg_weekly_rent,
       {median('weekly_rent')} AS median_weekly_rent
FROM properties GROUP BY locality, state"""

NEARBY_COMPARABLES = "WITH " + SIGHTINGS.rstrip() + f""",
latest AS (
  SELECT DISTINCT ON (listingId) listingId, {price_parse('price_display', WS)} AS weekly_rent,
         lower(trim({clean('propertyType')}, ' ')) AS property_type, {count_parse(clean('bedrooms'))} AS bedrooms,
         CASE WHEN regexp_full_match(trim(latitude, {WS}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(latitude, {WS}) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(longitude, {WS}), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(longitude, {WS}) AS DOUBLE) END AS lon
  FROM sightings ORDER BY listingId, snapshot_date DESC, delivered_at DESC, drop_id DESC, line_no DESC),
adverts AS (SELECT * FROM latest WHERE weekly_rent > 0 AND trim(property_type, ' ') <> '' AND bedrooms IS NOT NULL
            AND abs(lat) <= 90 AND abs(lon) <= 180),
pairs AS (
  SELECT a.listingId, b.listingId AS other, b.weekly_rent AS rent,
         CAST(round(2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS BIGINT) AS metres
  FROM adverts a JOIN adverts b ON a.property_type = b.property_type AND a.bedrooms = b.bedrooms AND a.listingId <> b.listingId),
nearest AS (SELECT * FROM pairs WHERE metres <= 5000
            QUALIFY row_number() OVER (PARTITION BY listingId ORDER BY metres, other) <= 5),
compared AS (SELECT listingId, count(*) AS n, max(metres) AS farthest_m, median(CAST(rent AS DOUBLE)) AS median_rent FROM nearest GROUP BY listingId)
SELECT listingId, weekly_rent, CAST(coalesce(n, 0) AS INTEGER) AS comparables, farthest_m, median_rent,
       (CAST(weekly_rent AS DOUBLE) / median_rent - 1) * 100 AS gap_pct
FROM adverts LEFT JOIN compared USING (listingId)"""

RENT_VS_PRIOR_MARKET = WITH_SILVER_SEEN + """, valid AS (SELECT * FROM silver WHERE has_valid_price),
market AS (SELECT locality, state, snapshot_date, median(CAST(weekly_rent AS DOUBLE)) AS m FROM valid GROUP BY ALL),
prior AS (SELECT locality, state, snapshot_date,
                 lag(snapshot_date) OVER w AS prior_date, lag(m) OVER w AS prior_median
          FROM market WINDOW w AS (PARTITION BY locality, state ORDER BY snapshot_date))
SELECT v.drop_id, v.line_no, v.snapshot_date, v.locality, v.state, v.weekly_rent, prior_date, prior_median,
       (CAST(v.weekly_rent AS DOUBLE) / prior_median - 1) * 100 AS gap_pct
FROM valid v JOIN prior p ON v.locality = p.locality AND v.state IS NOT DISTINCT FROM p.state AND v.snapshot_date = p.snapshot_date"""

CONTENT_COLUMNS = ("listingId", "price_display", "propertyType", "locality", "state", "postcode", "bedrooms", "bathrooms", "parking",
                   "amenities", "description", "listedDate", "agencyName", "url", "latitude", "longitude")
SIDE_VALUES = ", ".join(f"list_sort(list(DISTINCT [{c}])) AS v_{c}" for c in CONTENT_COLUMNS)

REDELIVERY_CHANGES = f"""WITH pairs AS (
  SELECT drop_id, file_name, lag(drop_id) OVER (PARTITION BY file_name ORDER BY delivered_at, drop_id) AS previous_drop_id FROM listing_drops),
adverts AS (SELECT drop_id, listingId, count(*) AS n, list_sort(list([{", ".join(CONTENT_COLUMNS)}])) AS lines, {SIDE_VALUES}
            FROM rental_listings GROUP BY drop_id, listingId),
b AS (SELECT p.drop_id AS later, a.* FROM pairs p JOIN adverts a ON a.drop_id = p.previous_drop_id),
a AS (SELECT a.* FROM pairs p JOIN adverts a ON a.drop_id = p.drop_id WHERE previous_drop_id IS NOT NULL),
joined AS (SELECT coalesce(a.drop_id, b.later) AS drop_id, coalesce(a.listingId, b.listingId) AS listingId,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(b.n, 0) AS lines_before, coalesce(a.n, 0) AS lines_after,
       concat_ws(',', {", ".join(f"CASE WHEN a.v_{c} IS DISTINCT FROM b.v_{c} THEN '{c}' END" for c in CONTENT_COLUMNS)}) AS columns
  FROM a FULL JOIN b ON a.drop_id = b.later AND a.listingId = b.listingId
  WHERE a.lines IS DISTINCT FROM b.lines)
SELECT j.drop_id, listingId, file_name, previous_drop_id, change, lines_before, lines_after,
       CASE WHEN change = 'changed' THEN columns END AS changed_columns
FROM joined j JOIN pairs USING (drop_id)"""

UNMAPPED_CELLS = " UNION ALL ".join(
    f"SELECT snapshot_date, '{c}' AS column_name, CASE WHEN {c} NOT IN {TOKENS} THEN nullif(trim({c}, {WS}), '') END AS t FROM days"
    for c in ("listingId", "latitude", "longitude")
)
BRONZE_UNMAPPED_COLUMNS = f"""WITH days AS (SELECT l.*, snapshot_date FROM rental_listings l JOIN listing_drops USING (drop_id)),
cells AS ({UNMAPPED_CELLS})
SELECT snapshot_date, column_name, count(*) AS lines, count(t) AS filled,
       CASE WHEN count(t) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(t, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(t, '-?[0-9]+(\\.[0-9]+)?')) THEN 'decimal'
            WHEN bool_and(regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(t AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'text' END AS value_type
FROM cells GROUP BY ALL"""


def whole_number(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN TRY_CAST({column} AS INTEGER) END"


TYPED_COLUMNS = {
    "price_display_raw": ("weekly_rent", price_parse("price_display_raw")),
    "bedrooms_raw": ("bedrooms", whole_number("bedrooms_raw")),
    "bathrooms_raw": ("bathrooms", whole_number("bathrooms_raw")),
    "parking_raw": ("parking_spaces", whole_number("parking_raw")),
    "listed_date_raw": (
        "listed_date",
        "CASE WHEN regexp_matches(trim(listed_date_raw, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN TRY_CAST(substr(trim(listed_date_raw, ' '), 1, 10) AS DATE) END",
    ),
}
TYPE_REASONS = ", ".join(
    "CASE WHEN locality IS NULL THEN 'null:locality' END" if t == "locality"
    else f"CASE WHEN {t} IS NOT NULL AND {TYPED_COLUMNS[t][0]} IS NULL THEN 'type:{t}' END"
    for _, t in MAPPED if t == "locality" or t in TYPED_COLUMNS
)
BRONZE_TYPED_QUARANTINE = f"""WITH bronze AS ({bronze_select(extra=', l.drop_id, l.line_no')}),
typed AS (SELECT *, {", ".join(f"{sql} AS {name}" for name, sql in TYPED_COLUMNS.values())} FROM bronze),
judged AS (SELECT *, concat_ws('|', {TYPE_REASONS}) AS reasons FROM typed)
SELECT drop_id, line_no, reasons = '' AS accepted, reasons, weekly_rent, listed_date, bedrooms, bathrooms, parking_spaces FROM judged"""

SUBURB_AFFORDABILITY_SCORE = WITH_SILVER_DATED + """, valid AS (
  SELECT locality, state, CAST(weekly_rent AS DOUBLE) AS r, snapshot_date < DATE '2026-04-01' AS early
  FROM silver WHERE has_valid_price AND trim(state, ' ') <> ''),
suburbs AS (SELECT locality, state, count(*) AS n, median(r) AS m, count(*) FILTER (early) AS n0, median(r) FILTER (early) AS m0 FROM valid GROUP BY ALL),
states AS (SELECT state, median(r) AS s, median(r) FILTER (early) AS s0 FROM valid GROUP BY state)
SELECT locality, state, n AS listings, s + n / (n + 2.0::DOUBLE) * (m - s) AS expected_rent,
       s / (s + n / (n + 2.0::DOUBLE) * (m - s)) * 100 AS affordability_score,
       CASE WHEN n0 > 0 THEN s0 + n0 / (n0 + 2.0::DOUBLE) * (m0 - s0) END AS backtest_rent
FROM suburbs JOIN states USING (state)"""

FILLED_VALUES = {
    "locality": f"nullif({title_case("trim(locality, ' ')")}, '')",
    "state": "nullif(upper(trim(state, ' ')), '')",
    "property_type": "nullif(lower(trim(property_type, ' ')), '')",
    "bedrooms": count_parse("bedrooms_raw"),
    "weekly_rent": f"nullif({price_parse('price_display_raw')}, 0)",
}
NEAREST = ", ".join(
    f"coalesce({c}, last_value({c} IGNORE NULLS) OVER (PARTITION BY listingId ORDER BY snapshot_date, delivered_at, drop_id, line_no "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER (PARTITION BY listingId "
    f"ORDER BY snapshot_date, delivered_at, drop_id, line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS f_{c}"
    for c in FILLED_VALUES
)
SILVER_FILLED_LISTINGS = f"""WITH bronze AS ({bronze_select(extra=', l.listingId, d.snapshot_date, d.delivered_at, l.drop_id, l.line_no')}),
delivered AS (SELECT listingId, snapshot_date, delivered_at, drop_id, line_no, {", ".join(f"{sql} AS {c}" for c, sql in FILLED_VALUES.items())} FROM bronze),
full_rows AS (SELECT *, {NEAREST} FROM delivered)
SELECT drop_id, line_no, listingId, {", ".join(f"f_{c} AS {c}" for c in FILLED_VALUES)},
       concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL AND f_{c} IS NOT NULL THEN '{c}' END" for c in FILLED_VALUES)}) AS filled
FROM full_rows"""

RENT_MAP_TILES = NEARBY_COMPARABLES[: NEARBY_COMPARABLES.index("adverts AS (")] + """placed AS (
  SELECT weekly_rent, lat, lon, unnest(range(4, 15)) AS zoom FROM latest WHERE weekly_rent > 0 AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT CAST(zoom AS INTEGER) AS zoom,
       CAST(least(greatest(floor((lon + 180) / 360 * pow(2, zoom)), 0), pow(2, zoom) - 1) AS BIGINT) AS x,
       CAST(least(greatest(floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, zoom)), 0), pow(2, zoom) - 1) AS BIGINT) AS y,
       count(*) AS adverts, median(CAST(weekly_rent AS DOUBLE)) AS median_weekly_rent
FROM placed GROUP BY ALL"""

GOLD_STATE_HISTORY = WITH_SILVER_SEEN + f""",
runs AS (SELECT DISTINCT CAST(CAST(delivered_at + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR AS run_at
         FROM listing_drops),
published AS (SELECT run_at, state, count(*) AS total_listings, count(DISTINCT locality) AS unique_localities,
                     {mean('weekly_rent', 2)} AS avg_weekly_rent, {median('weekly_rent')} AS median_weekly_rent
              FROM runs JOIN silver ON delivered_at <= run_at WHERE {VALID} AND trim(state, ' ') <> '' GROUP BY run_at, state)
SELECT run_at, state, total_listings, unique_localities, avg_weekly_rent, median_weekly_rent,
       rank() OVER (PARTITION BY run_at ORDER BY avg_weekly_rent DESC) AS national_rent_rank,
       {pct('total_listings', 'sum(total_listings) OVER (PARTITION BY run_at)')} AS pct_of_national_market
FROM published"""

REFERENCE_SQL: dict[str, str] = {
    "bronze_ingest_all_datasets": BRONZE_INGEST_ALL_DATASETS,
    "matched_rent_index": MATCHED_RENT_INDEX,
    "suburb_property_summary": SUBURB_PROPERTY_SUMMARY,
    "cross_posted_adverts": CROSS_POSTED_ADVERTS,
    "bronze_snapshot_partitions": BRONZE_SNAPSHOT_PARTITIONS,
    "trimmed_mean_rent_by_state": TRIMMED_MEAN_RENT_BY_STATE,
    "quality_rule_flags": QUALITY_RULE_FLAGS,
    "data_test_report": DATA_TEST_REPORT,
    "agency_data_quality": AGENCY_DATA_QUALITY,
    "listing_age_by_state": LISTING_AGE_BY_STATE,
    "advert_clusters": ADVERT_CLUSTERS,
    "rent_by_bedrooms": RENT_BY_BEDROOMS,
    "postcode_rent_summary": POSTCODE_RENT_SUMMARY,
    "rent_percentiles_by_type": RENT_PERCENTILES_BY_TYPE,
    "tier_mix_by_state": TIER_MIX_BY_STATE,
    "agency_market_share": AGENCY_MARKET_SHARE,
    "suburb_type_rent_matrix": SUBURB_TYPE_RENT_MATRIX,
    "hot_suburb_drilldown": HOT_SUBURB_DRILLDOWN,
    "amenity_frequency": AMENITY_FREQUENCY,
    "amenity_rent_uplift": AMENITY_RENT_UPLIFT,
    "state_code_anomalies": STATE_CODE_ANOMALIES,
    "room_count_parse_audit": ROOM_COUNT_PARSE_AUDIT,
    "property_type_normalisation": PROPERTY_TYPE_NORMALISATION,
    "unparseable_price_patterns": UNPARSEABLE_PRICE_PATTERNS,
    "locality_spelling_variants": LOCALITY_SPELLING_VARIANTS,
    "null_token_census": NULL_TOKEN_CENSUS,
    "dq_warnings_by_file": DQ_WARNINGS_BY_FILE,
    "column_profile": COLUMN_PROFILE,
    "silver_dropped_rows": SILVER_DROPPED_ROWS,
    "strip_html_descriptions": STRIP_HTML_DESCRIPTIONS,
    "source_freshness": SOURCE_FRESHNESS,
    "drop_manifest_reconcile": DROP_MANIFEST_RECONCILE,
    "late_delivery_report": LATE_DELIVERY_REPORT,
    "run_history_daily": RUN_HISTORY_DAILY,
    "exact_duplicate_lines": EXACT_DUPLICATE_LINES,
    "listing_date_coverage": LISTING_DATE_COVERAGE,
    "file_completeness": FILE_COMPLETENESS,
    "config_column_mapping": CONFIG_COLUMN_MAPPING,
    "bronze_unmapped_columns": BRONZE_UNMAPPED_COLUMNS,
    "bronze_typed_quarantine": BRONZE_TYPED_QUARANTINE,
    "suburb_affordability_score": SUBURB_AFFORDABILITY_SCORE,
    "rent_map_tiles": RENT_MAP_TILES,
    "nearby_comparables": NEARBY_COMPARABLES,
    "rent_vs_prior_market": RENT_VS_PRIOR_MARKET,
    "redelivery_changes": REDELIVERY_CHANGES,
    "advert_current_upsert": ADVERT_CURRENT_UPSERT,
    "advert_price_history": ADVERT_PRICE_HISTORY,
    "advert_price_changes": ADVERT_PRICE_CHANGES,
    "weekly_new_adverts_by_state": WEEKLY_NEW_ADVERTS_BY_STATE,
    "days_on_market_by_state": DAYS_ON_MARKET_BY_STATE,
    "monthly_suburb_rents": MONTHLY_SUBURB_RENTS,
    "rolling_median_rent_28d": ROLLING_MEDIAN_RENT_28D,
    "fat_finger_prices": FAT_FINGER_PRICES,
    "redelivered_files": REDELIVERED_FILES,
    "ingest_gate_summary": INGEST_GATE_SUMMARY,
    "bronze_append_load": BRONZE_APPEND_LOAD,
    "bronze_upsert_rejected": BRONZE_UPSERT_REJECTED,
    "bronze_resume_after_stop": BRONZE_RESUME_AFTER_STOP,
    "load_reconcile": LOAD_RECONCILE,
    "medallion_refresh": MEDALLION_REFRESH,
    "gold_incremental_refresh": GOLD_INCREMENTAL_REFRESH,
}
