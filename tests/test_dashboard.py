"""The table of all dashboard series."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from profitlens.plans import dashboard, inputs, jobs
from profitlens.plans import country_rates as cr
from profitlens.plans import industry_rates as ir
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_plans import plan_text


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_all_series_match_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    result = jobs.dashboard_series(spark, folder)
    columns, want = duckdb_rows(folder, dashboard.DASHBOARD_SERIES_SQL)
    assert result.columns == columns == dashboard.SERIES_COLUMNS
    assert_same_rows([tuple(r) for r in result.collect()], want)


def test_series_without_industries_follow_from_the_sums_per_economy(spark):
    """Also with missing amounts, missing and zero rates, rows given twice and two codes of one name."""
    schema = ("countrycode string, country string, year int, ppp double, xr double, capital double, "
              "output double, profit double")
    panel = spark.createDataFrame([
        ("AAA", "A", 2001, 2.0, 3.0, 100.0, 50.0, 10.0), ("AAA", "A", 2001, 2.0, 3.0, 40.0, 20.0, -5.0),
        ("AAA", "A", 2001, 2.0, 3.0, 40.0, 20.0, -5.0), ("AAA", "A", 2002, 2.5, 3.0, 90.0, None, 10.0),
        ("AAA", "A", 2002, 2.5, 3.0, 10.0, 5.0, 1.0), ("BBB", "B", 2001, None, 4.0, 80.0, 30.0, 20.0),
        ("BBB", "B", 2002, 0.0, 4.0, 80.0, 30.0, 20.0), ("BBB", "B", 2003, 1.5, 4.0, 0.0, 0.0, 0.0),
        ("BB2", "B", 2003, 1.0, 5.0, 60.0, 30.0, 12.0), ("CCC", None, 2003, 1.0, 5.0, 60.0, 30.0, 12.0),
    ], schema)
    sums = ir.economy_panel(panel)
    assert sums.count() == 7
    for series in (ir.country_rate_from_industries, ir.global_rate_from_industries,
                   lambda p: ir.global_rate_from_industries(p, "xr"),
                   lambda p: ir.global_rate_from_industries(p, "xr", 2002, 2002)):
        want, got = ([tuple(r) for r in series(p).collect()] for p in (panel, sums))
        assert want
        assert_same_rows(got, want)


def test_only_series_by_industry_read_the_industry_panel(spark, odd, tmp_path):
    path = str(tmp_path / "dashboard")
    dashboard.store_series(spark, inputs.country_panel_of(spark, odd), inputs.industry_panel_of(spark, odd), path)
    panels = {name: spark.read.parquet(f"{path}/{name}_panel") for name in ("country", "industry", "economy")}
    scans = [line for line in plan_text(dashboard.all_series(panels, None, None)).splitlines() if "Location" in line]
    # The sums and the number of countries of each industry, under two factors, and the series of all.
    assert sum("/industry_panel" in line for line in scans) == 5


def test_one_view_reads_only_its_files_and_equals_its_own_query(spark, odd, tmp_path):
    path = str(tmp_path / "dashboard")
    country, industry = inputs.country_panel_of(spark, odd), inputs.industry_panel_of(spark, odd)
    start, end = datetime.date(1995, 12, 31), datetime.date(2008, 1, 1)
    every = dashboard.store_series(spark, country, industry, path, start, end)
    assert {r["view"] for r in every.select("view").distinct().collect()} == set(dashboard.VIEWS)

    groups = dashboard.read_series(spark, path, "group_rate_balanced")
    files = {r[0] for r in groups.select(F.input_file_name()).distinct().collect()}
    assert files and all("/view=group_rate_balanced/" in f for f in files)
    assert "PartitionFilters: [isnotnull(view" in plan_text(groups)
    for factor, column in dashboard.FACTORS.items():
        want = cr.group_rate_balanced(country, column, 1995, 2008).select("wb_income_group", *cr.SERIES_COLUMNS)
        got = groups.where(F.col("factor") == factor).select("member", *cr.SERIES_COLUMNS)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])

    columns = ["countrycode", "code", "description", "year", "rop", "ps", "ocr"]
    want = ir.industry_country_series(industry, 1995, 2008).select(*columns)
    got = dashboard.read_series(spark, path, "industry_country_series").select("member", *columns[1:])
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    with pytest.raises(ValueError):
        dashboard.read_series(spark, path, "unknown")
