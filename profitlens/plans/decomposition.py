"""Growth decompositions, level decompositions and trends of rate-of-profit series.

These are the numbers behind the dashboard's second chart and trend lines, returned as tables
for any number of series at once: ``keys`` names the columns that identify a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitlens.operators.growth import LEVEL_MEASURES, growth_decomposition, level_decomposition
from profitlens.operators.trends import (
    GRID_POINTS,
    LOESS_SPAN,
    loess_blend,
    loess_grid,
    loess_trend,
    polynomial_trend,
    trend_grid,
)

# Trend methods and the polynomial degree each one fits; loess has its own fitter.
POLYNOMIAL_DEGREES = {"linear": 1, "quadratic": 2, "cubic": 3}
TREND_METHODS = ("none", *POLYNOMIAL_DEGREES, "loess")


def check_method(method: str | None) -> str:
    name = "none" if method is None else str(method).lower()
    if name not in TREND_METHODS:
        raise ValueError(f"unknown trend method {method!r}; use one of {TREND_METHODS}")
    return name


def trend(series: DataFrame, keys: list[str], method: str | None = "linear",
          value: str = "rop", span: float = LOESS_SPAN) -> DataFrame:
    """Rows of ``series`` with ``fitted``, the chosen trend of ``value`` per series.

    ``method`` is ``none``, ``linear``, ``quadratic``, ``cubic`` or ``loess``; ``none`` returns
    the rows unchanged.
    """
    name = check_method(method)
    if name == "none":
        return series
    if name == "loess":
        return loess_trend(series, keys, value, span)
    return polynomial_trend(series, keys, value, POLYNOMIAL_DEGREES[name])


def trend_of_rop(series: DataFrame, keys: list[str], method: str) -> DataFrame:
    """``keys, year, rop, fitted`` for the rate of profit of each series."""
    return trend(series.select(*keys, "year", "rop"), keys, method).select(
        *keys, "year", "rop", "fitted"
    )


def trend_of_levels(series: DataFrame, keys: list[str], method: str = "linear") -> DataFrame:
    """Trends of the output-capital ratio and the profit share, fitted separately.

    Returns ``keys, year, measure, value, fitted`` with measure ``OCR`` or ``PS``.
    """
    long = level_decomposition(series, keys)
    fitted = trend(long, [*keys, "measure"], method, value="value")
    return fitted.select(*keys, "year", "measure", "value", "fitted")


def growth_of(series: DataFrame, keys: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """``keys, measure, value, first_year, last_year`` for gr_OCR, gr_PS and gr_ROP."""
    return growth_decomposition(series, keys, carry=carry)


def levels_of(series: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, year, measure, value`` for OCR and PS."""
    return level_decomposition(series, keys)


def loess_curve(series: DataFrame, keys: list[str], points: int = 80,
                span: float = LOESS_SPAN) -> DataFrame:
    """``keys, i, position, fitted``: the loess curve of ``rop`` at evenly spaced positions."""
    return loess_grid(series, keys, "rop", span, points)


def trend_curves(series: DataFrame, keys: list[str], value: str = "rop",
                 points: int = GRID_POINTS, span: float = LOESS_SPAN) -> DataFrame:
    """``keys, method, i, position, fitted``: every trend method's curve per series, as charts draw it.

    The ``points`` positions are evenly spaced from the first to the last year with a value.
    """
    return trend_grid(series, keys, value, span, points)


def measure_curves(series: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, measure, method, i, position, fitted``: the curves of ROP, OCR and PS, each fitted alone."""
    long = level_decomposition(series, keys, {"ROP": "rop"} | LEVEL_MEASURES)
    return trend_curves(long, [*keys, "measure"], "value")


def blended_curves(series: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, i, position, fitted``: the loess curve of ``rop``, blended between a few local fits."""
    return loess_blend(series, keys)
