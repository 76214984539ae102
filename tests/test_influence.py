"""The world series without one country, and the balance of every range of years."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profitlens.operators.others import sums_of_others
from profitlens.plans.country_rates import global_rate_all, global_rate_balanced
from profitlens.plans.influence import global_rate_without_country
from profitlens.plans.year_ranges import balanced_range_choices
from tests.compare import assert_same_rows

SCHEMA = "countrycode string, year int, capital double, output double, profit double, ppp double"


def panel(spark, rows):
    """rows: (code, year, capital, profit[, parity])."""
    return spark.createDataFrame([(c, y, k, k, p, *(rest or [1.0])) for c, y, k, p, *rest in rows], SCHEMA)


CASES = {
    "several best": [("A", 2000, 1e15, 3e14), ("A", 2001, 1e15, 1e14), ("B", 2000, 3.0, 0.7), ("B", 2001, 4.0, 0.9),
                     ("C", 2000, 5.0, -1.1), ("C", 2002, 5.0, 2.0), ("D", 2001, 9.0, 9.0)],
    "one best": [("A", 2000, 5.0, 1.0), ("A", 2001, 5.0, 2.0), ("B", 2001, 7.0, 2.0), ("C", 2003, 8.0, 1.0)],
    "unknown amounts": [("A", 2000, 5.0, 1.0, 0.0), ("B", 2000, 5.0, 1.0), ("C", 2000, 6.0, 1.0)],
    "no other": [("A", 2000, 5.0, 1.0)],
    "empty": [],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_each_left_out_country_equals_a_run_on_the_others(spark, name):
    accounts = panel(spark, CASES[name])
    got = [tuple(r) for r in global_rate_without_country(accounts).collect()]
    world = {r["year"]: r["rop"] for r in global_rate_balanced(accounts).collect()}
    counts = {}
    for code, *_ in CASES[name]:
        counts[code] = counts.get(code, 0) + 1
    want = []
    for code in [c for c, n in counts.items() if n == max(counts.values())]:
        rest = global_rate_balanced(accounts.where(F.col("countrycode") != code)).collect()
        want += [(code, r["year"], world.get(r["year"]), r["rop"], r["n_countries"]) for r in rest]
    assert_same_rows(got, want)


def test_sums_of_others_within_and_across_parts(spark):
    values = spark.range(1000).select((F.col("id") % 2).alias("g"), "id", (F.col("id") * 1.5).alias("v"))
    total = {g: sum(i * 1.5 for i in range(1000) if i % 2 == g) for g in (0, 1)}
    for r in sums_of_others(values, ["g"], "id", ["v"]).collect():
        assert r["others_v"] == total[r["g"]] - r["v"]


def test_ranges_agree_with_the_series_of_the_same_years(spark):
    accounts = panel(spark, CASES["several best"] + [("E", 2005, 1.0, 1.0), ("E", 1950, 1.0, 1.0)])
    found = {(r["first_year"], r["last_year"]): r for r in balanced_range_choices(accounts, start=1999).collect()}
    assert (1999, 1999) not in found and (2003, 2004) not in found
    assert max(last for _, last in found) == 2005 and min(first for first, _ in found) == 1999
    for first, last in [(1999, 2000), (2000, 2001), (2000, 2005), (2002, 2003), (2005, 2005)]:
        r = found[first, last]
        assert r["n_countries"] == global_rate_balanced(accounts, start=first, end=last).first()["n_countries"]
        assert r["n_countries_all"] == global_rate_all(accounts, start=first, end=last).first()["n_countries"]
    assert [found[k]["complete"] for k in [(2000, 2001), (2000, 2002), (2005, 2005)]] == [True, False, True]
    assert not balanced_range_choices(panel(spark, [])).collect()
