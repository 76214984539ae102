"""Physical plans of the batch jobs: no Python in the hot path, no joins without keys, and
filters and column selections reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from profitlens.plans import jobs

PLAN_JOBS = [
    "global_rate_all", "global_rate_balanced", "group_rate_balanced", "country_rate_series",
    "global_rate_from_industries", "country_rate_from_industries", "industry_global_rate",
    "industry_country_series", "growth_decomposition_by_country", "cubic_trend_by_country",
    "loess_trend_by_industry", "loess_trend_grid_global", "trend_ocr_ps_by_group", "industry_list",
    "panel_coverage", "panel_source_comparison", "conversion_factor_comparison",
    "balanced_panel_members_by_group", "rate_coverage_gaps",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")
UNKEYED_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in PYTHON_NODES + UNKEYED_JOINS:
        assert node not in text, node


def test_year_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.global_rate_balanced(spark, sf001))
    assert "GreaterThanOrEqual(year,1960)" in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    country_scans = [s for s in scans if "XGDPnatcur" in s]
    assert country_scans and all("pop" not in s for s in country_scans)


def test_lists_read_no_yearly_amounts(spark, sf001):
    for name in ("industry_list", "panel_coverage", "country_availability_in_industries"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "y2000" not in text and "y2014" not in text, name
    assert "Not(EqualTo(country,TWN))" in text or "Not(In(country, [TWN]))" in text


def test_amount_series_compute_no_other_variable(spark, sf001):
    text = plan_text(jobs.global_rate_from_industries(spark, sf001))
    assert "_VA_2000" in text and "_EMP_2000" not in text and "_GO_2000" not in text


def test_industry_accounts_are_shuffled_once_before_the_years_are_exploded(spark, sf001):
    text = plan_text(jobs.industry_country_series(spark, sf001))
    by_code = re.findall(r"Arguments: hashpartitioning\((.*\bcode#.*)\), ENSURE", text)
    assert len(by_code) == 1 and "variable" not in by_code[0]


def test_rejected_rows_read_the_accounts_once(spark, sf001):
    from profitlens.plans import inputs, quality

    text = plan_text(quality.country_rows_rejected(inputs.country_accounts(spark, sf001)))
    assert text.count("ReadSchema") == 1
