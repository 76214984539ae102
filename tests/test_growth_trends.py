"""Growth rates and trend curves on small series built by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.operators.growth import growth_decomposition, level_decomposition
from profitlens.operators.trends import loess_grid, loess_trend, polynomial_trend

YEARS = list(range(2000, 2010))
VALUES = [10, 12, 11, 14, 13, 15, 18, 16, 17, 20]


def series_df(spark, values, years=None, key=None):
    years = years or list(range(2000, 2000 + len(values)))
    rows = [(key, y, None if v is None else float(v)) for y, v in zip(years, values)]
    return spark.createDataFrame(rows, "k string, year int, rop double")


def growth_of(spark, values, years=None):
    df = series_df(spark, values, years).withColumns({"ocr": F.col("rop"), "ps": F.col("rop")})
    out = growth_decomposition(df, [])
    return {r["measure"]: r["value"] for r in out.collect()}["gr_ROP"]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([100, 110, 121], 9.531018),
        ([10, -5, 12, 15], 12.887014),
        ([100, 110], 10.0),
        ([-10, -5], 50.0),
        ([10], None),
        ([0, 5], None),
        ([10, 0, 12], None),
    ],
)
def test_average_growth_cases(spark, values, expected):
    got = growth_of(spark, values)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-6)


def test_growth_uses_positions_not_years(spark):
    assert growth_of(spark, [100, 110, 121], [1990, 2000, 2001]) == pytest.approx(9.531018, abs=1e-6)


def test_growth_decomposition_adds_up(spark):
    rows = [(y, 0.3 + 0.01 * i + 0.002 * i * i, 0.4 - 0.003 * i) for i, y in enumerate(YEARS)]
    df = spark.createDataFrame(rows, "year int, ocr double, ps double")
    df = df.withColumn("rop", 100 * F.col("ocr") * F.col("ps"))
    out = {r["measure"]: r for r in growth_decomposition(df, []).collect()}
    assert out["gr_ROP"]["value"] == pytest.approx(
        out["gr_PS"]["value"] + out["gr_OCR"]["value"], abs=1e-9)
    assert (out["gr_ROP"]["first_year"], out["gr_ROP"]["last_year"]) == (2000, 2009)


def test_keyed_growth_equals_one_at_a_time(spark):
    a = series_df(spark, [100, 110, 121], key="a")
    b = series_df(spark, [10, -5, 12, 15], key="b")
    df = a.unionByName(b).withColumns({"ocr": F.col("rop"), "ps": F.col("rop")})
    got = {(r["k"], r["measure"]): r["value"] for r in growth_decomposition(df, ["k"]).collect()}
    assert got[("a", "gr_ROP")] == pytest.approx(9.531018, abs=1e-6)
    assert got[("b", "gr_ROP")] == pytest.approx(12.887014, abs=1e-6)


def test_level_decomposition_keeps_nulls(spark):
    df = spark.createDataFrame([(2000, 0.5, None)], "year int, ocr double, ps double")
    rows = sorted(level_decomposition(df, []).collect(), key=lambda r: r["measure"])
    assert [(r["measure"], r["value"]) for r in rows] == [("OCR", 0.5), ("PS", None)]


def fitted_at(df):
    return {r["year"]: r["fitted"] for r in df.collect()}


@pytest.mark.parametrize(
    "degree, expected",
    [
        (1, {2000: 10.127273, 2004: 14.103030, 2009: 19.072727}),
        (2, {2000: 10.263636, 2004: 14.012121, 2009: 19.209091}),
        (3, {2000: 10.131469, 2004: 14.049883, 2009: 19.341259}),
    ],
)
def test_polynomial_trend_examples(spark, degree, expected):
    got = fitted_at(polynomial_trend(series_df(spark, VALUES), [], degree=degree))
    for year, value in expected.items():
        assert got[year] == pytest.approx(value, abs=1e-6)


@pytest.mark.parametrize("degree", [1, 2, 3])
def test_polynomial_reproduces_own_degree_on_long_series(spark, degree):
    years = list(range(1950, 2020))
    coef = [3.0, -0.2, 0.01, -0.0004][: degree + 1]
    values = [sum(c * (y - 1980) ** k for k, c in enumerate(coef)) for y in years]
    got = fitted_at(polynomial_trend(series_df(spark, values, years), [], degree=degree))
    for y, v in zip(years, values):
        assert got[y] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_polynomial_needs_enough_years_and_skips_nulls(spark):
    df = series_df(spark, [1.0, None, 3.0])
    assert set(fitted_at(polynomial_trend(df, [], degree=2)).values()) == {None}
    got = fitted_at(polynomial_trend(df, [], degree=1))
    assert got[2001] == pytest.approx(2.0)


def test_loess_examples(spark):
    got = fitted_at(loess_trend(series_df(spark, VALUES), []))
    assert got[2000] == pytest.approx(10.217658, abs=1e-6)
    assert got[2004] == pytest.approx(13.696096, abs=1e-6)
    assert got[2009] == pytest.approx(19.433657, abs=1e-6)


def numpy_loess(xs, ys, x0, span=0.75):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    d = np.abs(xs - x0)
    q = int(math.floor(span * len(xs)))
    h = np.sort(d)[q - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    u = (xs - x0) / h
    design = np.vstack([np.ones_like(u), u, u * u]).T
    coef = np.linalg.solve(design.T @ (w[:, None] * design), design.T @ (w * ys))
    return coef[0]


def test_loess_matches_numpy_and_reproduces_quadratic(spark):
    years = list(range(1960, 2000))
    rng = np.random.default_rng(7)
    values = list(rng.normal(10, 2, len(years)))
    got = fitted_at(loess_trend(series_df(spark, values, years), []))
    for y in (1960, 1977, 1999):
        assert got[y] == pytest.approx(numpy_loess(years, values, y), abs=1e-9)
    quad = [0.5 * (y - 1980) ** 2 - 3 * (y - 1980) + 7 for y in years]
    got = fitted_at(loess_trend(series_df(spark, quad, years), []))
    for y, v in zip(years, quad):
        assert got[y] == pytest.approx(v, rel=1e-9, abs=1e-7)


def test_loess_grid_positions_and_values(spark):
    df = series_df(spark, VALUES)
    rows = sorted(loess_grid(df, []).collect(), key=lambda r: r["i"])
    assert len(rows) == 80
    assert rows[0]["position"] == 2000.0 and rows[-1]["position"] == 2009.0
    assert rows[0]["fitted"] == pytest.approx(10.217658, abs=1e-6)
    mid = rows[40]
    assert mid["fitted"] == pytest.approx(numpy_loess(YEARS, VALUES, mid["position"]), abs=1e-9)


def test_loess_grid_empty_series_gives_no_rows(spark):
    df = series_df(spark, [None, None])
    assert loess_grid(df, []).count() == 0
