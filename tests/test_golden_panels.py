"""Worked cases of the country and industry panels, computed by hand from the formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profitlens.operators.balance import balanced_members
from profitlens.plans import country_rates as cr
from profitlens.plans import decomposition
from profitlens.plans import industry_rates as ir
from profitlens.plans.country_panel import country_panel
from profitlens.plans.industry_panel import industry_panel
from profitlens.sources import lookups
from tests import builders as b

# (code, year, LabShare, delta, K, XGDP), with the parity and exchange rate of each row.
COUNTRY_ROWS = [
    ("A", 2000, 0.6, 0.05, 200.0, 100.0, 1.0, 1.0),
    ("A", 2001, 0.6, 0.05, 240.0, 120.0, 1.0, 1.0),
    ("A", 2002, 0.6, 0.05, 250.0, 150.0, 1.0, 1.0),
    ("B", 2000, 0.5, 0.1, 1000.0, 400.0, 2.0, 4.0),
    ("B", 2001, 0.5, 0.1, 1000.0, 500.0, 2.0, 4.0),
    ("B", 2002, 0.5, 0.1, 1200.0, 600.0, 2.0, 4.0),
    ("C", 2001, 0.7, 0.05, 100.0, 50.0, 0.5, 0.0),
    ("C", 2002, 0.7, 0.05, 100.0, 60.0, 0.5, 1.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    raw = b.accounts(spark, [r[:6] for r in COUNTRY_ROWS])
    ppp = lookups.parities(b.rates(spark, [(r[0], r[1], r[6]) for r in COUNTRY_ROWS]))
    xr = lookups.exchange_rates(b.rates(spark, [(r[0], r[1], r[7]) for r in COUNTRY_ROWS], "EXCH"))
    classes = lookups.income_classes(b.classes(spark, [("A", "G1"), ("B", "G1"), ("C", "G2")]))
    return country_panel(raw, classes, ppp, xr).cache()


def by_year(df, cols=("rop", "ps", "ocr")):
    return {r["year"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_net_measures(panel):
    rows = {(r["countrycode"], r["year"]): r for r in panel.collect()}
    a = rows[("A", 2002)]
    assert (a["profit"], a["output"], a["rop"]) == pytest.approx((47.5, 137.5, 19.0))
    assert a["ps"] == pytest.approx(0.316667, abs=1e-6)
    assert rows[("C", 2001)]["xr"] is None


@pytest.mark.parametrize("query, factor, expected, n", [
    (cr.global_rate_all, "ppp", {2000: (11.428571, 0.333333, 0.342857),
                                 2001: (13.936170, 0.329146, 0.423404),
                                 2002: (15.571429, 0.335385, 0.464286)}, 3),
    (cr.global_rate_balanced, "ppp", {2000: (11.428571, 0.333333, 0.342857),
                                      2001: (15.0, 0.360390, 0.416216),
                                      2002: (16.176471, 0.364238, 0.444118)}, 2),
    (cr.global_rate_all, "xr", {2000: (12.222222, 0.333333, 0.366667),
                                2001: (15.0, 0.353365, 0.424490),
                                2002: (16.230769, 0.337600, 0.480769)}, 3),
])
def test_world_series(panel, query, factor, expected, n):
    out = query(panel, factor, 2000)
    got = by_year(out)
    assert set(got) == set(expected)
    for year, values in expected.items():
        assert got[year] == pytest.approx(values, abs=1e-6)
    assert {r["n_countries"] for r in out.collect()} == {n}


def test_growth_of_world_series(panel):
    out = decomposition.growth_of(cr.global_rate_all(panel, "ppp", 2000), [])
    got = {r["measure"]: r["value"] for r in out.collect()}
    assert got["gr_ROP"] == pytest.approx(15.466062, abs=1e-6)
    assert got["gr_PS"] == pytest.approx(0.306749, abs=1e-6)
    assert got["gr_OCR"] == pytest.approx(15.159313, abs=1e-6)


def test_group_series_equal_world_series_of_the_group(panel):
    grouped = cr.group_rate_balanced(panel, "ppp", 2000).where(F.col("wb_income_group") == "G1")
    alone = cr.global_rate_balanced(panel.where(F.col("wb_income_group") == "G1"), "ppp", 2000)
    g = by_year(grouped, ("rop", "ps", "ocr", "n_countries"))
    a = by_year(alone, ("rop", "ps", "ocr", "n_countries"))
    assert set(g) == set(a)
    for year in a:
        assert g[year] == pytest.approx(a[year])


def test_balanced_keeps_most_covered_even_if_none_is_complete(spark):
    rows = [("A", 2000), ("A", 2001), ("B", 2001), ("B", 2002), ("C", 2002)]
    df = spark.createDataFrame(rows, "countrycode string, year int")
    assert sorted(r["countrycode"] for r in balanced_members(df, []).collect()) == ["A", "B"]


def test_scaling_one_year_of_rates_leaves_its_ratios(spark, panel):
    scaled = panel.withColumn("ppp", F.when(F.col("year") == 2001, F.col("ppp") * 7.5)
                              .otherwise(F.col("ppp")))
    a = by_year(cr.global_rate_all(panel, "ppp", 2000))
    c = by_year(cr.global_rate_all(scaled, "ppp", 2000))
    assert c[2001] == pytest.approx(a[2001])


def test_rop_is_product_of_share_and_ratio(panel):
    for r in cr.group_rate_all(panel, "ppp", 2000).collect():
        assert r["rop"] == pytest.approx(100 * r["ps"] * r["ocr"])


# (country, industry, VA, CAP, K, LAB, parity); every other variable is 1.
INDUSTRY_ROWS = [
    ("A", "i1", 100, 40, 200, 60, 1.0),
    ("A", "i2", 50, 10, 0, 40, 1.0),
    ("B", "i1", 400, 100, 1000, 300, 2.0),
    ("B", "i2", 200, 80, 400, None, 2.0),
    ("C", "i1", 0, -5, 50, 5, 0.5),
    ("C", "i2", 30, 12, 60, 18, 0.5),
]


def industry_fixture(spark, k_of_a_i1=200):
    cells = []
    for c, i, va, cap, k, lab, _ in INDUSTRY_ROWS:
        k = k_of_a_i1 if (c, i) == ("A", "i1") else k
        for v, value in (("VA", va), ("CAP", cap), ("K", k), ("LAB", lab), ("GO", 1), ("II", 1),
                         ("EMP", 1), ("H_EMPE", 1)):
            cells.append((c, i, v, None if value is None else float(value)))
    raw = b.industry_accounts(spark, cells)
    names = b.names(spark, [("A", "Alpha"), ("B", "Beta"), ("C", "Gamma")])
    parity = {c: p for c, _, _, _, _, _, p in INDUSTRY_ROWS}
    ppp = lookups.parities(b.rates(spark, [(c, 2000, p) for c, p in parity.items()]))
    xr = lookups.exchange_rates(b.rates(spark, [(c, 2000, 1.0) for c in parity], "EXCH"))
    return industry_panel(raw, names, ppp, xr)


def only(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_world_from_industries(spark):
    r = only(ir.global_rate_from_industries(industry_fixture(spark), "ppp", 2000))
    assert (r["rop"], r["ps"], r["ocr"]) == pytest.approx((13.75, 0.301961, 0.455357), abs=1e-6)


def test_one_missing_amount_blanks_the_sums(spark):
    r = only(ir.global_rate_from_industries(industry_fixture(spark, None), "ppp", 2000))
    assert r["rop"] is None and r["ocr"] is None
    assert r["ps"] == pytest.approx(0.301961, abs=1e-6)


def test_country_from_industries_counts_zero_capital(spark):
    out = ir.country_rate_from_industries(industry_fixture(spark), 2000, country="Alpha")
    r = only(out)
    assert (r["rop"], r["ps"], r["ocr"]) == pytest.approx((25.0, 0.333333, 0.75), abs=1e-6)


@pytest.mark.parametrize("industry, expected, n", [
    ("Industry i1", (12.857143, 0.3, 0.428571), 2),
    ("Industry i2", (20.0, 0.4, 0.5), 1),
])
def test_industry_world_series_uses_complete_rows(spark, industry, expected, n):
    r = only(ir.industry_global_rate(industry_fixture(spark), "ppp", 2000, industry=industry))
    assert (r["rop"], r["ps"], r["ocr"]) == pytest.approx(expected, abs=1e-6)
    assert r["n_countries"] == n


def test_industry_country_series_stored_ratios(spark):
    out = ir.industry_country_series(industry_fixture(spark), 2000, industry="Industry i1",
                                     country="Beta")
    r = only(out)
    assert (r["rop"], r["ps"], r["ocr"]) == pytest.approx((10.0, 0.25, 0.4))


def test_industry_panel_renames_and_excludes(spark):
    cells = [(c, "i1", v, 1.0) for c in ("GBR", "TWN", "USA") for v in ("VA", "K", "CAP")]
    raw = b.industry_accounts(spark, cells)
    names = b.names(spark, [("GBR", "Great Britain"), ("TWN", "Taiwan"), ("USA", "United States")])
    ppp = lookups.parities(b.rates(spark, [(c, 2000, 1.0) for c in ("GBR", "TWN", "USA")]))
    xr = lookups.exchange_rates(b.rates(spark, [(c, 2000, 1.0) for c in ("GBR", "TWN", "USA")],
                                        "EXCH"))
    got = {(r["countrycode"], r["country"]) for r in industry_panel(raw, names, ppp, xr).collect()}
    assert got == {("GBR", "United Kingdom"), ("USA", "United States")}
