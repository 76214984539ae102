"""Trend curves of yearly series: least-squares polynomials and loess.

Each operator returns the input rows with a ``fitted`` column, computed per series (the rows
sharing ``keys``). Sums run as window aggregates over the series and the small normal
equations are solved in column arithmetic, so the whole fit stays in Spark's generated code.
Series are bounded by the year span, so a series' window partition stays small however many
series there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.linalg import normal_equations, solve

LOESS_SPAN = 0.75
GRID_POINTS = 80
# Largest share of a local fit's points in one cell of a blended curve.
LOESS_CELL = 0.2


def polynomial_trend(series: DataFrame, keys: list[str], value: str = "rop", degree: int = 1,
                     period: str = "year", out: str = "fitted") -> DataFrame:
    """Least-squares polynomial of ``degree`` in ``period`` fitted per series to ``value``.

    Rows with a NULL value do not enter the fit but still get a fitted value. The regressor is
    centred and scaled to [-1, 1] before the power sums are taken, so long series of calendar
    years stay well conditioned; the fitted values do not depend on that basis. ``fitted`` is
    NULL throughout a series with ``degree`` or fewer distinct usable years.
    """
    w = Window.partitionBy(*keys)
    y = F.col(value).cast("double")
    usable = y.isNotNull()
    x = F.col(period).cast("double")
    staged = series.withColumns(
        {
            "_lo": F.min(F.when(usable, x)).over(w),
            "_hi": F.max(F.when(usable, x)).over(w),
            "_distinct": F.size(F.collect_set(F.when(usable, x)).over(w)),
        }
    )
    half = F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / 2).otherwise(1.0)
    staged = staged.withColumn("_u", (x - (F.col("_lo") + F.col("_hi")) / 2) / half)
    u = F.col("_u")
    staged = staged.withColumns(
        {
            **{f"_s{k}": F.sum(F.when(usable, F.pow(u, k))).over(w) for k in range(2 * degree + 1)},
            **{f"_t{k}": F.sum(F.when(usable, F.pow(u, k) * y)).over(w) for k in range(degree + 1)},
        }
    )
    a, b = normal_equations(
        [F.col(f"_s{k}") for k in range(2 * degree + 1)],
        [F.col(f"_t{k}") for k in range(degree + 1)],
        degree,
    )
    staged = staged.withColumns({f"_c{k}": c for k, c in enumerate(solve(a, b))})
    fitted = sum((F.col(f"_c{k}") * F.pow(u, k) for k in range(degree + 1)), F.lit(0.0))
    result = staged.withColumn(out, F.when(F.col("_distinct") > degree, fitted))
    return result.select(*series.columns, out)


def _with_moments(df: DataFrame, points: str, degree: int) -> DataFrame:
    """Add the sums ``_s0..`` of ``w u^k`` and ``_t0..`` of ``w u^k y`` over the array ``points`` of
    ``struct(u, y, w)``: the normal equations of a polynomial of ``degree``."""
    def total(term) -> Column:
        return F.aggregate(F.col(points), F.lit(0.0), lambda acc, e: acc + term(e))

    return df.withColumns({
        **{f"_s{k}": total(lambda e, k=k: e["w"] * F.pow(e["u"], k)) for k in range(2 * degree + 1)},
        **{f"_t{k}": total(lambda e, k=k: e["w"] * F.pow(e["u"], k) * e["y"]) for k in range(degree + 1)}})


def _coefficients(degree: int) -> list[Column]:
    """The polynomial's coefficients from the columns of :func:`_with_moments`."""
    a, b = normal_equations([F.col(f"_s{k}") for k in range(2 * degree + 1)],
                            [F.col(f"_t{k}") for k in range(degree + 1)], degree)
    return solve(a, b)


def _loess_at(df: DataFrame, points: str, x0: str, span: float, out: str,
              slope: str | None = None) -> DataFrame:
    """Add ``out``: the loess value at ``x0`` from the array ``points`` of ``struct(x, y)``.

    ``h`` is the q-th smallest distance from ``x0`` (q = floor(span*n), ``x0``'s own point
    counting at distance 0); points nearer than ``h`` get tricube weights ``(1 - (d/h)^3)^3``;
    a weighted quadratic in ``(x - x0)/h`` is fitted and its value at ``x0`` returned, and its
    slope there as ``slope`` if named. NULL with fewer than three positively weighted points or
    ``h = 0``.
    """
    pts = F.col(points)
    origin = F.col(x0).cast("double")
    q = F.floor(F.lit(span) * F.size(pts)).cast("int")
    distances = F.array_sort(F.transform(pts, lambda p: F.abs(p["x"] - origin)))
    staged = df.withColumn("_h", F.when(q >= 1, F.element_at(distances, F.greatest(q, F.lit(1)))))
    h = F.col("_h")

    def weighted(p: Column) -> Column:
        d = F.abs(p["x"] - origin)
        weight = F.when(d < h, F.pow(1 - F.pow(d / h, 3), 3)).otherwise(F.lit(0.0))
        return F.struct(F.try_divide(p["x"] - origin, h).alias("u"), p["y"].alias("y"), weight.alias("w"))

    staged = _with_moments(staged.withColumn("_wts", F.transform(pts, weighted)), "_wts", 2)
    fits = (F.size(F.filter("_wts", lambda e: e["w"] > 0)) >= 3) & (h > 0)
    value, steepness, _ = _coefficients(2)
    found = {out: F.when(fits, value)} | ({slope: F.when(fits, F.try_divide(steepness, h))} if slope else {})
    return staged.withColumns(found).drop("_h", "_wts", *[f"_s{k}" for k in range(5)], *[f"_t{k}" for k in range(3)])


def _usable_point(value: str, period: str) -> Column:
    y = F.col(value).cast("double")
    return F.when(y.isNotNull(), F.struct(F.col(period).cast("double").alias("x"), y.alias("y")))


def loess_trend(series: DataFrame, keys: list[str], value: str = "rop", span: float = LOESS_SPAN,
                period: str = "year", out: str = "fitted") -> DataFrame:
    """Loess (local quadratic, tricube weights) fitted directly at each row's year.

    The usable points of a series (non-NULL ``value``) are gathered once per series by a window
    and every row fits its own local quadratic from them with array functions.
    """
    w = Window.partitionBy(*keys)
    staged = series.withColumn("_pts", F.collect_list(_usable_point(value, period)).over(w))
    return _loess_at(staged, "_pts", period, span, out).drop("_pts")


def _series_points(series: DataFrame, keys: list[str], value: str, period: str) -> DataFrame:
    """Per series with a usable point: its points ``_pts`` by period, and the ``_first`` and ``_last``."""
    return series.groupBy(*keys).agg(
        F.array_sort(F.collect_list(_usable_point(value, period))).alias("_pts")
    ).where(F.size("_pts") > 0).withColumns({
        "_first": F.col("_pts")[0]["x"], "_last": F.element_at("_pts", -1)["x"]})


def _on_grid(per_series: DataFrame, points: int) -> DataFrame:
    """``per_series`` once per ``position``, ``i = 0..points-1``, evenly from the first to the last period."""
    step = (F.col("_last") - F.col("_first")) / F.lit(max(points - 1, 1))
    grid = per_series.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return grid.withColumn("position", F.col("_first") + F.col("i") * step)


def loess_grid(series: DataFrame, keys: list[str], value: str = "rop", span: float = LOESS_SPAN,
               points: int = GRID_POINTS, period: str = "year") -> DataFrame:
    """Per series, the loess curve at ``points`` evenly spaced positions across its usable years.

    Returns ``keys, i, position, fitted`` with ``i = 0..points-1``; no rows for a series without
    a usable point.
    """
    grid = _on_grid(_series_points(series, keys, value, period), points)
    return _loess_at(grid, "_pts", "position", span, "fitted").select(*keys, "i", "position", "fitted")


def trend_grid(series: DataFrame, keys: list[str], value: str = "rop", span: float = LOESS_SPAN,
               points: int = GRID_POINTS, period: str = "year") -> DataFrame:
    """Per series, the curves of all trend methods at the positions of :func:`loess_grid`.

    Returns ``keys, method, i, position, fitted``. Each series' points are gathered once and all
    curves are fitted from them. A polynomial is NULL with too few usable years for its degree.
    """
    middle, half = (F.col("_first") + F.col("_last")) / 2, (F.col("_last") - F.col("_first")) / 2
    half = F.when(half > 0, half).otherwise(1.0)
    degrees = {"linear": 1, "quadratic": 2, "cubic": 3}
    scaled = _series_points(series, keys, value, period).withColumns({"_middle": middle, "_half": half}).withColumn(
        "_scaled", F.transform("_pts", lambda p: F.struct(
            ((p["x"] - F.col("_middle")) / F.col("_half")).alias("u"), p["y"].alias("y"), F.lit(1.0).alias("w"))))
    fitted = _with_moments(scaled, "_scaled", max(degrees.values())).withColumns({
        f"_{name}": F.when(F.size(F.array_distinct(F.transform("_pts", lambda p: p["x"]))) > degree,
                           F.array(*_coefficients(degree)))
        for name, degree in degrees.items()}).select(
            *keys, "_pts", "_first", "_last", "_middle", "_half", *[f"_{name}" for name in degrees])
    grid = _loess_at(_on_grid(fitted, points), "_pts", "position", span, "_loess")
    u = (F.col("position") - F.col("_middle")) / F.col("_half")
    curves = {name: sum((F.col(f"_{name}")[k] * F.pow(u, k) for k in range(degree + 1)), F.lit(0.0))
              for name, degree in degrees.items()} | {"loess": F.col("_loess")}
    return grid.select(*keys, "i", "position", F.inline(F.array(*[
        F.struct(F.lit(name).alias("method"), curve.alias("fitted")) for name, curve in curves.items()]))
    ).select(*keys, "method", "i", "position", "fitted")


def loess_blend(series: DataFrame, keys: list[str], value: str = "rop", span: float = LOESS_SPAN,
                points: int = GRID_POINTS, period: str = "year", cell: float = LOESS_CELL) -> DataFrame:
    """The curve of :func:`loess_grid` as plotting software draws it, from a few local fits.

    The usable years, and 0.5% more at both ends, are halved at their median until no cell holds more
    than ``span * cell`` of the points. Local quadratics are fitted at the edges of the cells only. In
    between, the cubic is taken that has their values and slopes. NULL where an edge has no fit.
    """
    n = F.size("_pts")
    most = F.greatest(F.floor(F.lit(span * cell) * n + 1e-9), F.lit(1))
    staged = _series_points(series, keys, value, period).withColumns({
        "_most": most, "_cells": F.array(F.struct(F.lit(0).alias("low"), n.alias("high")))})

    def halved(c: Column) -> Column:
        """A cell of the points from ``low`` to before ``high``, cut behind its lower median if too large."""
        cut = c["low"] + F.floor((c["high"] - c["low"] + 1) / 2).cast("int")
        return F.when(c["high"] - c["low"] > F.col("_most"), F.array(
            F.struct(c["low"].alias("low"), cut.alias("high")), F.struct(cut.alias("low"), c["high"].alias("high")))
        ).otherwise(F.array(c))

    # A cell of n points is small enough after so many cuts, whatever n is.
    for _ in range(math.ceil(math.log2(1 / (span * cell))) + 2):
        staged = staged.withColumn("_cells", F.flatten(F.transform("_cells", halved)))
    margin = (F.col("_last") - F.col("_first")) * 0.005
    inner = F.transform(F.filter("_cells", lambda c: c["high"] < n), lambda c: F.col("_pts")[c["high"] - 1]["x"])
    edges = F.concat(F.array(F.col("_first") - margin), inner, F.array(F.col("_last") + margin))
    fits = _loess_at(staged.select(*keys, "_pts", "_first", "_last", F.explode(edges).alias("_edge")),
                     "_pts", "_edge", span, "_value", "_slope")
    per_series = fits.groupBy(*keys, "_first", "_last").agg(F.collect_list(F.struct(
        F.col("_edge").alias("x"), F.col("_value").alias("y"), F.col("_slope").alias("slope"))).alias("_edges"))
    grid = _on_grid(per_series, points).withColumns({
        "_left": F.array_max(F.filter("_edges", lambda e: e["x"] < F.col("position"))),
        "_right": F.array_min(F.filter("_edges", lambda e: e["x"] >= F.col("position")))})
    left, right = F.col("_left"), F.col("_right")
    width = right["x"] - left["x"]
    t = F.try_divide(F.col("position") - left["x"], width)
    fitted = ((1 + 2 * t) * (1 - t) * (1 - t) * left["y"] + t * (1 - t) * (1 - t) * width * left["slope"]
              + t * t * (3 - 2 * t) * right["y"] + t * t * (t - 1) * width * right["slope"])
    return grid.select(*keys, "i", "position", fitted.alias("fitted"))
