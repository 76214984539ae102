"""Changes by country, dispersion within groups and names compared, on rows made by the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.operators import dispersion as spread
from profitlens.operators.dispersion import dispersion
from profitlens.plans import jobs
from profitlens.plans.names import name_conflicts
from profitlens.plans.rate_change import rate_change


def test_parts_add_up_to_the_change_of_the_world_rate(spark, sf001):
    series = {r["year"]: r["rop"] for r in jobs.global_rate_balanced(spark, sf001).collect()}
    parts = jobs.global_rate_change_by_country(spark, sf001).groupBy("year").agg(
        F.sum(F.col("within") + F.col("between")).alias("change")).collect()
    assert {r["year"] for r in parts} == {y for y in series if y - 1 in series}
    for r in parts:
        now, before = series[r["year"]], series[r["year"] - 1]
        if now is None or before is None:
            assert r["change"] is None
        else:
            assert math.isclose(r["change"], now - before, rel_tol=1e-9, abs_tol=1e-9)


def test_entries_exits_and_years_that_cannot_be_compared(spark):
    rows = [("A", 2000, 100.0, 10.0), ("A", 2001, 100.0, 20.0), ("B", 2001, 300.0, 30.0), ("Z", 2000, 0.0, 5.0),
            ("Z", 2001, 0.0, 5.0), ("A", 2002, None, 1.0), ("B", 2002, 1.0, 1.0), ("A", 2004, 1.0, 1.0)]
    found = {(r["countrycode"], r["year"]): (r["within"], r["between"])
             for r in rate_change(spark.createDataFrame(
                 rows, "countrycode string, year int, capital double, profit double")).collect()}
    # World rates: 15 in 2000, 13.75 in 2001, unknown in 2002; 2003 is missing.
    mean = (15 + 13.75) / 2
    assert found == {
        ("A", 2001): (pytest.approx((1 + 0.25) / 2 * 10), pytest.approx((15 - mean) * -0.75)),
        ("B", 2001): (0.0, pytest.approx(7.5 - mean * 0.75)),
        ("Z", 2001): (0.0, pytest.approx(1.25 - 5.0)),
        ("A", 2002): (None, None), ("B", 2002): (None, None), ("Z", 2002): (None, None)}
    world = {2000: 15.0, 2001: 13.75}
    assert sum(sum(v) for (_, y), v in found.items() if y == 2001) == pytest.approx(world[2001] - world[2000])


@pytest.mark.parametrize("scale", [1.0, 1e12, 1e-9])
def test_dispersion_equals_numpy_at_any_scale(spark, scale):
    rng = np.random.default_rng(4)
    groups = {"one": [7.1], "two": [1.0, 4.0], "ties": [3.0] * 5000 + [4.0] * 10, "even": [1.0, 2.0, 2.0, 9.0],
              "far": list(1e9 + rng.normal(0, 1e-2, 401)), "large": list(rng.normal(5, 3, 30_000)),
              "halves": [1.0] * 500 + [2.0] * 500}
    rows = [(g, float(v), float(w) * scale) for g, values in groups.items()
            for v, w in zip(values, rng.uniform(1, 1e6, len(values)))]
    found = {r["g"]: r for r in dispersion(spark.createDataFrame(rows, "g string, v double, w double").repartition(7),
                                           ["g"], "v", "w").collect()}
    for g, values in groups.items():
        x, w = (np.array([r[k] for r in rows if r[0] == g]) for k in (1, 2))
        mean = np.average(x, weights=w)
        sd = math.sqrt(np.average((x - mean) ** 2, weights=w))
        r = found[g]
        assert (r["n"], r["median"]) == (len(values), np.median(x))
        assert math.isclose(r["mean"], mean, rel_tol=1e-12) and math.isclose(r["sd"], sd, rel_tol=1e-4, abs_tol=1e-12)


def test_median_gathers_few_values_of_a_large_group(spark, monkeypatch):
    values = list(range(20_001))
    random.Random(2).shuffle(values)
    rows = spark.createDataFrame([("a", float(v), 1.0) for v in values], "g string, v double, w double")
    for accuracy in (100, 10_000):
        monkeypatch.setattr(spread, "ACCURACY", accuracy)
        assert dispersion(rows, ["g"], "v", "w").first()["median"] == 10_000.0


def test_names_that_differ_in_spelling_or_wording(spark):
    one = [("A", "Côte d'Ivoire"), ("B", "Korea"), ("C", " South  Sudan　"), ("D", "Turkey"), ("D", "Türkiye"),
           ("E", "ÅLAND"), ("F", "São Tomé"), ("G", "only here"), ("H", "Same"), ("I", "a b"), ("B", "Korea")]
    other = [("A", "Cote d'Ivoire"), ("B", "Korea, Rep."), ("C", "south sudan"), ("D", "Turkiye"), ("D", "TURKEY "),
             ("E", "åland"), ("F", "SÃO\tTOMÉ"), ("H", "Same"), ("H", "Other"), ("I", "ab"), ("J", "only there")]
    schema = "countrycode string, country string"
    found = {tuple(r) for r in name_conflicts(spark.createDataFrame(one, schema), spark.createDataFrame(other, schema)).collect()}
    assert found == {
        ("A", "Côte d'Ivoire", "Cote d'Ivoire", "wording"), ("B", "Korea", "Korea, Rep.", "wording"),
        ("C", " South  Sudan　", "south sudan", "spelling"), ("D", "Turkey", "Turkiye", "wording"),
        ("D", "Turkey", "TURKEY ", "spelling"), ("D", "Türkiye", "Turkiye", "wording"),
        ("D", "Türkiye", "TURKEY ", "wording"), ("E", "ÅLAND", "åland", "spelling"),
        ("F", "São Tomé", "SÃO\tTOMÉ", "spelling"), ("I", "a b", "ab", "wording")}
