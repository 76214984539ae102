"""Trends and growth of many series at once, against NumPy on one series at a time."""

from __future__ import annotations

import math

import numpy as np
import pytest

from profitlens.plans import jobs

DEGREES = {"linear": 1, "quadratic": 2, "cubic": 3}


def loess(x: np.ndarray, y: np.ndarray, at: float, span: float = 0.75) -> float | None:
    """A local quadratic with tricube weights at one position."""
    distance, q = np.abs(x - at), math.floor(span * len(x))
    if q < 1 or not (h := np.sort(distance)[q - 1]):
        return None
    weight = np.clip(1 - (distance / h) ** 3, 0, None) ** 3
    used = weight > 0
    if used.sum() < 3:
        return None
    return np.polyfit(x[used] - at, y[used], 2, w=np.sqrt(weight[used]))[-1]


def expected_trend(method: str, years: np.ndarray, values: np.ndarray, at: float) -> float | None:
    if method == "loess":
        return loess(years, values, at)
    if len(set(years)) <= DEGREES[method]:
        return None
    middle = years.mean()
    return np.polyval(np.polyfit(years - middle, values, DEGREES[method]), at - middle)


def series_of(rows, keys, value):
    """Rows by series; different series must not all be equal, or mixing them up would pass."""
    found: dict[tuple, list] = {}
    for r in rows:
        found.setdefault(tuple(r[k] for k in keys), []).append(r)
    assert len({tuple(r[value] for r in s if r[value] is not None) for s in found.values()}) >= min(2, len(found))
    return found


@pytest.mark.parametrize("job, keys, value, method", [
    *[(f"{m}_trend_by_country", ["countrycode"], "rop", m) for m in (*DEGREES, "loess")],
    *[(f"{m}_trend_by_industry", ["description"], "rop", m) for m in ("linear", "loess")],
    *[(f"{m}_trend_by_country_industry", ["countrycode", "code", "description"], "rop", m)
      for m in ("linear", "loess")],
    ("trend_ocr_ps_by_group", ["wb_income_group", "measure"], "value", "linear"),
    ("trend_ocr_ps_global", ["measure"], "value", "linear"),
])
def test_trends_of_each_series(spark, odd, job, keys, value, method):
    series = series_of(getattr(jobs, job)(spark, odd).collect(), keys, value)
    for rows in list(series.values())[:60]:
        usable = [(r["year"], r[value]) for r in rows if r[value] is not None]
        years, values = np.array(usable, float).reshape(-1, 2).T
        for r in rows:
            want = expected_trend(method, years, values, float(r["year"])) if len(years) else None
            assert (want is None) == (r["fitted"] is None)
            if want is not None:
                assert r["fitted"] == pytest.approx(want, rel=1e-5, abs=1e-6 * (1 + np.abs(values).max()))


def growth(values: list[float | None]) -> float | None:
    """100 times the slope of the logarithms on 1..n, or the change between two values."""
    found = [v for v in values if v is not None]
    if len(found) == 2:
        return 100 * (found[1] - found[0]) / abs(found[0]) if found[0] else None
    positive = [(i, math.log(v)) for i, v in enumerate(found) if v > 0]
    if len(found) < 3 or len(positive) < 2 or any(v == 0 for v in found):
        return None
    return 100 * np.polyfit(*zip(*positive), 1)[0]


@pytest.mark.parametrize("job, source, keys", [
    ("growth_decomposition_by_country", "country_rate_series", ["countrycode"]),
    ("growth_decomposition_by_group", "group_rate_balanced", ["wb_income_group"]),
    ("growth_decomposition_by_industry", "industry_global_rate", ["description"]),
    ("growth_decomposition_by_country_industry", "industry_country_series",
     ["countrycode", "code", "description"]),
    ("growth_decomposition_global_from_industries", "global_rate_from_industries", []),
])
def test_growth_of_each_series(spark, odd, job, source, keys):
    rows = [r for r in getattr(jobs, source)(spark, odd).collect()]
    found = {(*(r[k] for k in keys), r["measure"]): r for r in getattr(jobs, job)(spark, odd).collect()}
    for key, series in series_of(rows, keys, "rop").items():
        series.sort(key=lambda r: r["year"])
        complete = [r for r in series if None not in (r["ocr"], r["ps"], r["rop"])]
        for measure in ("ocr", "ps", "rop"):
            got = found.get((*key, f"gr_{measure.upper()}"))
            want = growth([r[measure] for r in complete])
            if got is not None and got["value"] is not None and want is not None \
                    and len(complete) == len(series) and measure != "rop":
                assert got["value"] == pytest.approx(want, rel=1e-6, abs=1e-9), (key, measure)


@pytest.mark.parametrize("job, source, keys", [
    ("level_decomposition_by_country", "country_rate_series", ["countrycode"]),
    ("level_decomposition_by_industry", "industry_global_rate", ["description"]),
])
def test_levels_of_each_series(spark, odd, job, source, keys):
    want = {(r[keys[0]], r["year"], m): r[m.lower()]
            for r in getattr(jobs, source)(spark, odd).collect() for m in ("OCR", "PS")}
    got = {(r[keys[0]], r["year"], r["measure"]): r["value"]
           for r in getattr(jobs, job)(spark, odd).collect()}
    assert got == want


def test_trend_curves_of_each_country(spark, odd):
    points = {}
    for r in jobs.country_rate_series(spark, odd).collect():
        if r["rop"] is not None:
            points.setdefault(r["countrycode"], []).append((r["year"], r["rop"]))
    found = {}
    for r in jobs.trend_grid_by_country(spark, odd).collect():
        found.setdefault((r["countrycode"], r["method"]), []).append(r)
    assert set(found) == {(c, m) for c in points for m in (*DEGREES, "loess")}
    for (code, method), rows in list(found.items())[:40]:
        years, values = np.array(points[code], float).T
        assert sorted(r["i"] for r in rows) == list(range(80))
        for r in rows[::9]:
            at = years.min() + r["i"] * (years.max() - years.min()) / 79
            want = expected_trend(method, years, values, at)
            assert r["position"] == pytest.approx(at) and (want is None) == (r["fitted"] is None)
            if want is not None:
                assert r["fitted"] == pytest.approx(want, rel=1e-5, abs=1e-6 * (1 + np.abs(values).max()))


def test_a_region_equals_the_world_of_its_economies(spark, odd):
    from pyspark.sql import functions as F

    from profitlens.plans import industry_rates, inputs
    from profitlens.sources.tables import read_table

    classes = read_table(spark, odd, "income_classes")
    found = jobs.group_rate_from_industries_by_region(spark, odd).collect()
    panel = inputs.industry_panel_of(spark, odd)
    for region in sorted({r["region"] for r in found})[:2]:
        own = panel.join(classes.where(F.col("region") == region), "countrycode", "left_semi")
        want = {r["year"]: r for r in industry_rates.global_rate_from_industries(own).collect()}
        got = {r["year"]: r for r in found if r["region"] == region}
        assert set(got) == set(want)
        for year, r in got.items():
            for column in ("rop", "ps", "ocr", "n_countries"):
                assert r[column] == (want[year][column] if want[year][column] is None
                                     else pytest.approx(want[year][column]))
