"""Gold summaries on a small hand-worked Silver input."""

from __future__ import annotations

from decimal import Decimal

from rentlake.operators import gold

SILVER_SCHEMA = (
    "locality string, state string, property_type string, weekly_rent decimal(18,4), bedrooms int, "
    "bathrooms int, parking_spaces int, price_tier string, has_valid_price boolean, has_valid_locality boolean, "
    "_ingested_at timestamp"
)


def silver_case(spark):
    """Silver-shaped listings made up for these tests, with hand-worked results."""
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    rows = [
        ("Alpha", "NSW", "house", "400", 2),
        ("Alpha", "NSW", "unit", "1200", 0),
        ("Beta", "NSW", "house", "800", 3),
        ("Gamma", "NSW", "unit", "100.07", 1),
        ("Gamma", "NSW", "unit", "100.08", None),
        ("Delta", None, "house", "500", 1),
        ("Alpha", "VIC", None, "499", 2),
        ("Alpha", "VIC", "house", "0", 2),
    ]
    out = []
    for loc, st, pt, rent, beds in rows:
        r = Decimal(rent)
        tier = "Budget" if r < 400 else "Mid-Range" if r < 700 else "Premium" if r < 1200 else "Luxury"
        out.append((loc, st, pt, r, beds, 1, 1, tier, r > 0, True, t))
    return spark.createDataFrame(out, SILVER_SCHEMA)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_suburb_summary(spark):
    rows = by_key(gold.suburb_summary(silver_case(spark)).collect(), "locality", "state")
    assert set(rows) == {("Alpha", "NSW"), ("Beta", "NSW"), ("Gamma", "NSW"), ("Delta", None), ("Alpha", "VIC")}
    a = rows[("Alpha", "NSW")]
    assert (a.total_listings, a.avg_weekly_rent, a.median_weekly_rent) == (2, Decimal("800.00"), Decimal("800.00"))
    assert a.stddev_weekly_rent == Decimal("565.69") and a.avg_annual_rent == Decimal("41600.00")
    assert a.dominant_property_type == "house" and a.rent_rank_in_state == 1
    assert rows[("Beta", "NSW")].stddev_weekly_rent is None and rows[("Beta", "NSW")].rent_rank_in_state == 1
    g = rows[("Gamma", "NSW")]
    assert (g.avg_weekly_rent, g.median_weekly_rent, g.stddev_weekly_rent) == (Decimal("100.08"), Decimal("100.08"), Decimal("0.01"))
    assert g.avg_annual_rent == Decimal("5203.90") and g.rent_rank_in_state == 3
    assert rows[("Delta", None)].rent_rank_in_state == 1
    v = rows[("Alpha", "VIC")]
    assert v.dominant_property_type is None and v.avg_weekly_rent == Decimal("499.00")
    assert v.market_signal == "Sparse Market" and v.pct_budget == Decimal("0.0") and v.pct_mid_range == Decimal("100.0")


def test_property_type_summary(spark):
    rows = by_key(gold.property_type_summary(silver_case(spark)).collect(), "property_type", "state")
    assert set(rows) == {("house", "NSW"), ("unit", "NSW"), ("house", None)}
    h, u, n = rows[("house", "NSW")], rows[("unit", "NSW")], rows[("house", None)]
    assert (h.total_listings, h.avg_weekly_rent, h.avg_rent_per_bedroom, h.pct_of_state_market, h.rent_rank_in_state) == (
        2, Decimal("600.00"), Decimal("233.33"), Decimal("40.0"), 1)
    assert (u.total_listings, u.avg_weekly_rent, u.avg_rent_per_bedroom, u.pct_of_state_market, u.rent_rank_in_state) == (
        3, Decimal("466.72"), Decimal("100.07"), Decimal("60.0"), 2)
    assert (n.avg_weekly_rent, n.avg_rent_per_bedroom, n.pct_of_state_market, n.rent_rank_in_state) == (
        Decimal("500.00"), Decimal("500.00"), Decimal("100.0"), 1)


def test_state_summary_and_ranking(spark):
    silver = silver_case(spark)
    rows = by_key(gold.state_summary(silver).collect(), "state")
    assert set(rows) == {("NSW",), ("VIC",)}
    nsw, vic = rows[("NSW",)], rows[("VIC",)]
    assert (nsw.total_listings, nsw.avg_weekly_rent, nsw.median_weekly_rent) == (5, Decimal("520.03"), Decimal("400.00"))
    assert (nsw.pct_affordable_under_500, nsw.pct_luxury_over_1200) == (Decimal("60.0"), Decimal("0.0"))
    assert (nsw.dominant_property_type, nsw.sample_locality, nsw.national_rent_rank, nsw.pct_of_national_market) == (
        "unit", "Gamma", 1, Decimal("83.3"))
    assert (vic.avg_weekly_rent, vic.dominant_property_type, vic.national_rent_rank, vic.pct_of_national_market) == (
        Decimal("499.00"), None, 2, Decimal("16.7"))
    ranking = gold.state_rent_ranking(silver).collect()
    assert [(r.state, r.avg_weekly_rent, r.total_listings, r.national_rent_rank) for r in ranking] == [
        ("NSW", Decimal("520.03"), 5, 1),
        ("VIC", Decimal("499.00"), 1, 2),
    ]


def test_market_signal_bands(spark):
    from pyspark.sql import functions as F

    cases = [(50, "600"), (50, "599.996"), (49, "600"), (20, "599"), (19, "700"), (5, "700"), (4, "700")]
    df = spark.createDataFrame([(n, Decimal(m)) for n, m in cases], "n long, m decimal(18,4)")
    got = [r.s for r in df.select(gold.market_signal(F.col("n"), F.col("m")).alias("s")).collect()]
    assert got == [
        "High Demand - Premium",
        "High Demand - Affordable",
        "Moderate Demand - Premium",
        "Moderate Demand - Affordable",
        "Low Demand",
        "Low Demand",
        "Sparse Market",
    ]


def test_ordered_report_puts_null_state_last(spark):
    ordered = gold.ordered_report(gold.property_type_summary(silver_case(spark)), "property_type").collect()
    assert [(r.property_type, r.state) for r in ordered] == [("house", "NSW"), ("unit", "NSW"), ("house", None)]
    states = gold.ordered_report(gold.state_summary(silver_case(spark)), "state").collect()
    assert [r.state for r in states] == ["NSW", "VIC"]
