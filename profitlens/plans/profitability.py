"""The public entry point: one call that picks a series the way the dashboard's controls do."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitlens.operators.growth import order_series
from profitlens.operators.measures import check_factor
from profitlens.plans import country_rates as cr
from profitlens.plans import industry_rates as ir

SOURCES = {"country": "country", "epwt": "country", "industry": "industry", "wiod": "industry"}
METHODS = {"balanced": "balanced", "limitcountries": "balanced", "all": "all"}
COUNTRY_LEVELS = ("global", "group", "country")
INDUSTRY_LEVELS = ("global", "country", "industry", "industry_country")


def _choice(value: str, options: dict[str, str], what: str) -> str:
    key = str(value).lower()
    if key not in options:
        raise ValueError(f"unknown {what} {value!r}; use one of {sorted(set(options.values()))}")
    return options[key]


def profitability(*args, **kwargs) -> DataFrame:
    """The rate-of-profit series chosen by :func:`select_series`, in key and year order."""
    series = select_series(*args, **kwargs)
    keys = [c for c in ("wb_income_group", "description", "countrycode", "country", "code")
            if c in series.columns]
    return order_series(series, keys)


def select_series(country_panel: DataFrame | None = None,
                  industry_panel: DataFrame | None = None, source: str = "country",
                  level: str = "global", method: str = "balanced", factor: str = "ppp",
                  start: int | None = None, end: int | None = None, group: str | None = None,
                  country: str | None = None, industry: str | None = None) -> DataFrame:
    """The rate-of-profit series for one choice of source, level and method.

    Defaults are the dashboard's: the country panel, the world, balanced countries, parities,
    from 1960 (2000 for industry-level series), and no end year, so results never depend on the
    clock. ``group``, ``country`` and ``industry`` select one value; ``None`` keeps every value
    as a key column. Unknown factors, methods, sources or levels, and income groups on the
    industry panel, raise ``ValueError`` instead of falling back to another series. Only the
    chosen plan is built.
    """
    factor = check_factor(factor)
    source = _choice(source, SOURCES, "source")
    method = _choice(method, METHODS, "method")
    level = str(level).lower()
    if source == "country":
        if level not in COUNTRY_LEVELS:
            raise ValueError(f"unknown level {level!r} for the country panel")
        if country_panel is None:
            raise ValueError("the country panel is required for this series")
        begin = cr.DEFAULT_START if start is None else start
        if level == "global":
            pick = cr.global_rate_balanced if method == "balanced" else cr.global_rate_all
            return pick(country_panel, factor, begin, end)
        if level == "group":
            pick = cr.group_rate_balanced if method == "balanced" else cr.group_rate_all
            return pick(country_panel, factor, begin, end, group)
        return cr.country_rate_series(country_panel, begin, end, country)
    if level == "group":
        raise ValueError("income groups are not available for the industry panel")
    if level not in INDUSTRY_LEVELS:
        raise ValueError(f"unknown level {level!r} for the industry panel")
    if industry_panel is None:
        raise ValueError("the industry panel is required for this series")
    if level == "global":
        begin = cr.DEFAULT_START if start is None else start
        return ir.global_rate_from_industries(industry_panel, factor, begin, end)
    if level == "country":
        begin = cr.DEFAULT_START if start is None else start
        return ir.country_rate_from_industries(industry_panel, begin, end, country)
    begin = ir.INDUSTRY_START if start is None else start
    if level == "industry":
        return ir.industry_global_rate(industry_panel, factor, begin, end, industry)
    return ir.industry_country_series(industry_panel, begin, end, industry, country)
