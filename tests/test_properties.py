"""Laws of the series operators on generated inputs."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from profitlens.operators.balance import balanced_members
from profitlens.operators.growth import growth_decomposition
from profitlens.operators.measures import ratios_of_sums
from profitlens.operators.trends import polynomial_trend

amount = st.floats(min_value=1.0, max_value=1e6, allow_nan=False)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.sampled_from(["A", "B", "C", "D"]),
              st.integers(min_value=1990, max_value=1996), amount, amount, amount),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2]),
)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "g string, countrycode string, year int, capital double, output double, profit double"


def as_dict(df, keys, values):
    return {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in df.collect()}


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=6))
def test_keyed_ratios_equal_one_group_at_a_time(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    keyed = as_dict(ratios_of_sums(df, ["g"]), ["g", "year"], ["rop", "ps", "ocr"])
    for g in {r[0] for r in rows}:
        alone = as_dict(ratios_of_sums(df.where(F.col("g") == g), []), ["year"],
                        ["rop", "ps", "ocr"])
        for (year,), values in alone.items():
            assert keyed[(g, year)] == pytest.approx(values)
            rop, ps, ocr = values
            assert rop == pytest.approx(100 * ps * ocr)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=6))
def test_keyed_balance_equals_one_group_at_a_time(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    keyed = as_dict(balanced_members(df, ["g"]), ["g", "countrycode"], ["n_rows"])
    expected = {}
    for g in {r[0] for r in rows}:
        counts = {}
        for r in rows:
            if r[0] == g:
                counts[r[1]] = counts.get(r[1], 0) + 1
        best = max(counts.values())
        expected.update({(g, c): (n,) for c, n in counts.items() if n == best})
    assert keyed == expected


@SETTINGS
@given(rows=rows_strategy)
def test_growth_of_product_is_sum_of_growths(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"ocr": F.col("output") / F.col("capital"), "ps": F.col("profit") / F.col("output")}
    ).withColumn("rop", 100 * F.col("ocr") * F.col("ps"))
    out = growth_decomposition(df, ["g", "countrycode"])
    got = {}
    for r in out.collect():
        got.setdefault((r["g"], r["countrycode"]), {})[r["measure"]] = r["value"]
    sizes = {}
    for r in rows:
        sizes[(r[0], r[1])] = sizes.get((r[0], r[1]), 0) + 1
    for key, m in got.items():
        if sizes[key] >= 3:
            assert m["gr_ROP"] == pytest.approx(m["gr_PS"] + m["gr_OCR"], abs=1e-6)


@SETTINGS
@given(coef=st.lists(st.floats(min_value=-5, max_value=5), min_size=3, max_size=3),
       years=st.sets(st.integers(min_value=1950, max_value=2019), min_size=4, max_size=30))
def test_quadratic_trend_reproduces_quadratics(spark, coef, years):
    rows = [(y, coef[0] + coef[1] * (y - 1980) + coef[2] * (y - 1980) ** 2 / 10) for y in years]
    df = spark.createDataFrame(rows, "year int, rop double")
    for r in polynomial_trend(df, [], degree=2).collect():
        assert r["fitted"] == pytest.approx(r["rop"], rel=1e-7, abs=1e-6)
