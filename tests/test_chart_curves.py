"""Curves on a grid: all methods from one pass, and loess blended between a few fits."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from profitlens.operators.trends import loess_blend, loess_grid, trend_grid
from profitlens.plans import jobs
from tests.test_plans import plan_text

EXAMPLE = [10, 12, 11, 14, 13, 15, 18, 16, 17, 20]


def local_quadratic(xs, ys, x0, span=0.75):
    """Value and slope at ``x0`` of the quadratic fitted to the points near it."""
    distances = np.abs(xs - x0)
    q = math.floor(span * len(xs))
    h = np.sort(distances)[q - 1] if q else 0
    if h == 0 or (distances < h).sum() < 3:
        return None
    w = np.where(distances < h, (1 - (distances / h) ** 3) ** 3, 0)
    c = np.polynomial.polynomial.polyfit((xs - x0) / h, ys, 2, w=np.sqrt(w))
    return c[0], c[1] / h


def blended(xs, ys, points=80):
    """The blended curve with cells cut one by one."""
    most, edges = max(1, 3 * len(xs) // 20), []

    def cut(cell):
        if len(cell) > most:
            middle = (len(cell) - 1) // 2
            cut(cell[: middle + 1])
            edges.append(cell[middle])
            cut(cell[middle + 1:])

    cut(xs)
    margin = 0.005 * (xs[-1] - xs[0])
    edges = [xs[0] - margin, *edges, xs[-1] + margin]
    fits = [local_quadratic(xs, ys, e) for e in edges]
    curve = []
    for p in np.linspace(xs[0], xs[-1], points):
        k = min(np.searchsorted(edges, p, "left"), len(edges) - 1)
        if k == 0 or fits[k] is None or fits[k - 1] is None:
            curve.append(None)
            continue
        (a, da), (b, db), width = fits[k - 1], fits[k], edges[k] - edges[k - 1]
        # The cubic with the given values and slopes at 0 and 1.
        c = np.linalg.solve([[1, 0, 0, 0], [0, 1, 0, 0], [1, 1, 1, 1], [0, 1, 2, 3]], [a, da * width, b, db * width])
        curve.append(float(np.polynomial.polynomial.polyval((p - edges[k - 1]) / width, c)))
    return curve


@pytest.fixture(scope="module")
def series():
    """Series of many lengths, with gaps; ``s0`` is the known example and ``q`` a quadratic."""
    rng = random.Random(8)
    found = {"s0": dict(zip(range(2000, 2010), map(float, EXAMPLE))),
             "q": {y: 3 + 0.2 * (y - 1990) - 0.01 * (y - 1990) ** 2 for y in range(1960, 2020)}}
    for n in (1, 2, 3, 4, 5, 6, 13, 14, 19, 26, 33, 60):
        years = sorted(rng.sample(range(1950, 2020), n))
        found[f"n{n}"] = {y: rng.uniform(5, 30) for y in years}
    return found


def frame(spark, series):
    rows = [(k, y, v) for k, points in series.items() for y, v in points.items()]
    return spark.createDataFrame([*rows, ("n13", 1900, None), ("none", 2000, None)], "s string, year int, rop double")


def test_blended_curves_equal_cells_cut_one_by_one(spark, series):
    rows = loess_blend(frame(spark, series), ["s"]).collect()
    found = {(r["s"], r["i"]): r["fitted"] for r in rows}
    assert len(rows) == 80 * len(series)
    assert found["s0", 40] == pytest.approx(14.601893, abs=1e-6)
    for name, points in series.items():
        want = blended(np.array(list(points), float), np.array(list(points.values())))
        for i, value in enumerate(want):
            assert found[name, i] == (None if value is None else pytest.approx(value, rel=1e-7)), (name, i)
    for r in rows:
        if r["s"] == "q":
            x = r["position"] - 1990
            assert r["fitted"] == pytest.approx(3 + 0.2 * x - 0.01 * x * x, rel=1e-8)


def test_all_methods_from_one_pass(spark, series):
    df = frame(spark, series)
    rows = trend_grid(df, ["s"]).collect()
    found = {(r["s"], r["method"], r["i"]): (r["position"], r["fitted"]) for r in rows}
    assert len(rows) == 4 * 80 * len(series)
    assert [found["s0", m, 40][1] for m in ("linear", "quadratic", "cubic", "loess")] == [
        pytest.approx(v, abs=1e-6) for v in (14.656617, 14.562904, 14.558528, 14.730544)]
    for name, points in series.items():
        xs, ys = np.array(list(points), float), np.array(list(points.values()))
        for degree, method in enumerate(("linear", "quadratic", "cubic"), 1):
            fit = np.polynomial.Polynomial.fit(xs, ys, degree) if len(xs) > degree else None
            for i in (0, 33, 79):
                position, value = found[name, method, i]
                assert value == (None if fit is None else pytest.approx(fit(position), rel=1e-7))
    loess = {(r["s"], r["i"]): r["fitted"] for r in loess_grid(df, ["s"]).collect()}
    assert loess == {(s, i): v for (s, m, i), (_, v) in found.items() if m == "loess"}


def test_curves_read_the_accounts_once(spark, sf001):
    text = plan_text(jobs.trend_grid_by_country(spark, sf001))
    assert sum("XGDPnatcur" in line for line in text.splitlines() if line.startswith("ReadSchema")) == 1


def test_curves_of_the_world_and_groups_are_those_of_their_series(spark, odd):
    found = {}
    for r in jobs.trend_grid_world_and_groups(spark, odd).where("method = 'loess'").collect():
        found[r["level"], r["wb_income_group"], r["measure"], r["i"]] = r["fitted"]
    for r in jobs.loess_trend_grid_global(spark, odd).collect():
        got = found["global", "", "ROP", r["i"]]
        assert got == r["fitted"] or got == pytest.approx(r["fitted"], rel=1e-9)
    assert {k[:3:2] for k in found} == {(level, m) for level in ("global", "group") for m in ("ROP", "OCR", "PS")}
    curves = jobs.loess_chart_curves(spark, odd)
    assert curves.columns == ["level", "member", "i", "position", "fitted"]
    assert {r["level"] for r in curves.select("level").distinct().collect()} == {"global", "group", "country"}
