"""Every series of the dashboard in one table, so that a chart reads its rows instead of computing them.

The panels are built and stored once, and all views are computed from the stored ones. Those that don't
tell industries apart read the industry panel's sums per economy, which are stored as well. The table is
partitioned by view: reading one touches only its own files.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.plans import country_rates as cr
from profitlens.plans import industry_rates as ir
from profitlens.plans import plain_sql as sql
from profitlens.sources.tables import write_and_read_back

SERIES_COLUMNS = ["view", "factor", "member", "code", "description", "year", "rop", "ps", "ocr",
                  "n_countries"]
SERIES_SCHEMA = ("view string, factor string, member string, code string, description string, "
                 "year int, rop double, ps double, ocr double, n_countries bigint")
#: Names of the conversion factors in the table, and the panel columns they stand for.
FACTORS = {"PPP": "ppp", "XR": "xr"}


@dataclass(frozen=True)
class View:
    """A series: the panel it comes from, its function, and the columns that tell its members apart."""

    panel: str
    series: Callable[..., DataFrame]
    converts: bool
    member: str | None = None
    code: str | None = None
    description: str | None = None


VIEWS = {
    "global_rate_all": View("country", cr.global_rate_all, True),
    "global_rate_balanced": View("country", cr.global_rate_balanced, True),
    "global_rate_from_industries": View("economy", ir.global_rate_from_industries, True),
    "group_rate_all": View("country", cr.group_rate_all, True, cr.GROUP),
    "group_rate_balanced": View("country", cr.group_rate_balanced, True, cr.GROUP),
    "country_rate_series": View("country", cr.country_rate_series, False, "countrycode"),
    "country_rate_from_industries": View("economy", ir.country_rate_from_industries, False, "country"),
    "industry_global_rate": View("industry", ir.industry_global_rate, True, description="description"),
    "industry_country_series": View("industry", ir.industry_country_series, False, "countrycode", "code",
                                    "description"),
}


def all_series(panels: dict[str, DataFrame], start: int | datetime.date | None,
               end: int | datetime.date | None) -> DataFrame:
    """The rows of every view from ``start`` to ``end``, in the columns ``SERIES_COLUMNS``.

    ``panels`` holds the ``country`` and the ``industry`` panel, and the latter's sums per ``economy``.
    Bounds are years or dates, of which the year counts. Views that convert amounts come once per factor;
    the others have none. Texts that a view doesn't have are empty.
    """
    parts = []
    for name, view in VIEWS.items():
        for factor, column in FACTORS.items() if view.converts else [("", None)]:
            bounds = {"start": start, "end": end} | ({"factor": column} if column else {})
            rows = view.series(panels[view.panel], **bounds)
            texts = {"view": F.lit(name), "factor": F.lit(factor)} | {
                out: F.col(source) if source else F.lit("")
                for out, source in (("member", view.member), ("code", view.code), ("description", view.description))}
            count = F.col("n_countries") if "n_countries" in rows.columns else F.lit(None).cast("bigint")
            parts.append(rows.select(*[c.alias(out) for out, c in texts.items()], "year", "rop", "ps", "ocr",
                                     count.alias("n_countries")))
    return reduce(DataFrame.union, parts)


def store_series(spark: SparkSession, country_panel: DataFrame, industry_panel: DataFrame, path: str,
                 start: int | datetime.date | None = None, end: int | datetime.date | None = None) -> DataFrame:
    """Store both panels and all series under ``path``, a new folder, and return the series."""
    panels = {name: write_and_read_back(spark, panel, f"{path}/{name}_panel")
              for name, panel in (("country", country_panel), ("industry", industry_panel))}
    panels["economy"] = write_and_read_back(spark, ir.economy_panel(panels["industry"]), f"{path}/economy_panel")
    return write_and_read_back(spark, all_series(panels, start, end), f"{path}/series", ["view"])


def read_series(spark: SparkSession, path: str, view: str) -> DataFrame:
    """The rows of one view of the series stored under ``path``."""
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; use one of {sorted(VIEWS)}")
    stored = spark.read.schema(SERIES_SCHEMA).parquet(f"{path}/series")
    return stored.where(F.col("view") == view).select(*SERIES_COLUMNS)


def _view_sql(name: str, view: View, factor: str) -> str:
    """The rows of a view in plain SQL (DuckDB), from the statement of its series."""
    statement = getattr(sql, f"{name.upper()}_SQL")
    if factor == "XR":
        statement = statement.replace("NULLIF(ppp, 0)", "NULLIF(xr, 0)").replace(
            "WHERE ppp IS NOT NULL AND year", "WHERE xr IS NOT NULL AND year")
    texts = [f"{source or repr('')} AS {out}" for out, source in (
        ("member", view.member), ("code", view.code), ("description", view.description))]
    count = "n_countries" if view.converts else "NULL::BIGINT AS n_countries"
    return (f"SELECT '{name}' AS view, '{factor}' AS factor, {', '.join(texts)}, year, rop, ps, ocr, {count}\n"
            f"FROM ({statement}) s")


# All series of all years from 1960 on.
DASHBOARD_SERIES_SQL = "\nUNION ALL\n".join(
    _view_sql(name, view, factor) for name, view in VIEWS.items() for factor in (FACTORS if view.converts else [""]))
