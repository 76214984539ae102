"""Lookup checks, quarantine reports, catalogue operators and the public entry point."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from profitlens.operators.catalog import availability, numbered_values
from profitlens.plans import inputs, jobs
from profitlens.plans.profitability import profitability
from profitlens.sources import lookups
from profitlens.sources.tables import read_table
from profitlens.streaming.accounts import merge_load
from tests import builders as b
from tests.compare import assert_same_rows


def test_exchange_rates_drop_zero_and_missing_and_collapse_repeats(spark):
    raw = b.rates(spark, [("A", 2000, 2.0), ("A", 2000, 2.0), ("A", 2001, 0.0),
                          ("A", 2002, None), ("AGG_EURO", 2000, 1.5)], "EXCH")
    got = sorted(tuple(r) for r in lookups.exchange_rates(raw).collect())
    assert got == [("A", 2000, 2.0), ("AGG_EURO", 2000, 1.5)]


def test_parities_keep_zero_and_missing(spark):
    raw = b.rates(spark, [("A", 2000, 0.0), ("A", 2001, None), ("A", 2001, None)])
    got = sorted(tuple(r) for r in lookups.parities(raw).collect())
    assert got == [("A", 2000, 0.0), ("A", 2001, None)]


@pytest.mark.parametrize("values", [[1.0, 2.0], [1.0, None]])
def test_two_different_rates_for_one_key_fail(spark, values):
    raw = b.rates(spark, [("A", 2000, v) for v in values])
    with pytest.raises(Exception, match="two different parities"):
        lookups.parities(raw).collect()


def test_repeated_income_class_fails(spark):
    raw = b.classes(spark, [("A", "G1"), ("A", "G1")])
    with pytest.raises(Exception, match="income class given twice"):
        lookups.income_classes(raw).collect()


def test_conflicting_industry_rows_fail(spark):
    raw = b.industry_accounts(spark, [("A", "i1", "VA", 1.0), ("A", "i1", "VA", 2.0)])
    names = b.names(spark, [("A", "Alpha")])
    ppp = lookups.parities(b.rates(spark, [("A", 2000, 1.0)]))
    xr = lookups.exchange_rates(b.rates(spark, [("A", 2000, 1.0)], "EXCH"))
    from profitlens.plans.industry_panel import industry_panel

    with pytest.raises(Exception, match="two different industry-account rows"):
        industry_panel(raw, names, ppp, xr).collect()


def test_rejected_and_used_rows_add_up(spark, odd):
    raw = inputs.country_accounts(spark, odd)
    rejected = jobs.country_rows_rejected(spark, odd)
    assert rejected.count() + inputs.country_panel_of(spark, odd).count() == raw.count()


def brute_force_rejected_cells(folder):
    acc = pd.read_parquet(os.path.join(folder, "industry_accounts.parquet")).drop_duplicates()
    names = set(pd.read_parquet(os.path.join(folder, "industry_names.parquet"))["Acronym"])
    ppp = pd.read_parquet(os.path.join(folder, "ppp_rates.parquet"))
    fx = pd.read_parquet(os.path.join(folder, "fx_rates.parquet"))
    has_ppp = set(zip(ppp["LOCATION"], ppp["TIME"]))
    fx = fx[fx["Value"].notna() & (fx["Value"] != 0)]
    has_xr = set(zip(fx["LOCATION"], fx["TIME"]))
    out = []
    for r in acc.itertuples(index=False):
        for year in range(2000, 2015):
            if r.country not in names:
                reason = "no_name"
            elif r.country == "TWN":
                reason = "excluded"
            elif (r.country, year) not in has_ppp:
                reason = "no_parity"
            elif (r.country, year) not in has_xr:
                reason = "no_exchange_rate"
            else:
                continue
            out.append((r.country, r.code, r.variable, year, reason))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rejected_cells_match_brute_force(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = [tuple(r) for r in jobs.industry_cells_rejected(spark, folder).collect()]
    assert_same_rows(got, brute_force_rejected_cells(folder))


def test_numbered_values_across_many_partitions(spark):
    words = ["b", "a", "Z", "é", "a", None, "aa", "  a", "B"] * 3
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = [(r["position"], r["w"]) for r in numbered_values(df, "w").orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted({w for w in words if w is not None}, key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(expected, start=1))


def test_availability_uses_panel_names(spark, sf001):
    out = {r["country"]: r["available"]
           for r in jobs.country_availability_in_industries(spark, sf001).collect()}
    assert out == {"United States": True, "United Kingdom": True, "Taiwan": False}


def test_availability_of_unknown_name(spark):
    panel = spark.createDataFrame([("X",)], "country string")
    got = availability(spark, ["X", "Y"], panel).collect()
    assert sorted(tuple(r) for r in got) == [("X", True), ("Y", False)]


def test_entry_point_defaults_equal_balanced_world_series(spark, sf001):
    panel = inputs.country_panel_of(spark, sf001)
    a = [tuple(r) for r in profitability(country_panel=panel).collect()]
    b_ = [tuple(r) for r in jobs.global_rate_balanced(spark, sf001).collect()]
    assert_same_rows(a, b_)


@pytest.mark.parametrize("kwargs", [
    {"factor": "EUR"},
    {"source": "industry", "level": "group"},
    {"source": "other"},
    {"method": "some"},
    {"level": "planet"},
])
def test_entry_point_rejects_unknown_choices(spark, kwargs):
    panel = spark.createDataFrame([], "countrycode string, year int")
    with pytest.raises(ValueError):
        profitability(country_panel=panel, industry_panel=panel, **kwargs)


def test_merge_load_is_idempotent_and_keeps_latest(spark):
    early = b.LOADED
    late = early.replace(year=2023)
    current = b.accounts(spark, [("A", 2000, 0.5, 0.1, 10.0, 5.0, early),
                                 ("A", 2001, 0.5, 0.1, 10.0, 5.0, early)])
    load = b.accounts(spark, [("A", 2000, 0.6, 0.1, 20.0, 5.0, late)])
    once = merge_load(current, load)
    twice = merge_load(once, load)
    assert_same_rows([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])
    got = {r["year"]: r["Knatcur"] for r in once.collect()}
    assert got == {2000: 20.0, 2001: 10.0}


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from profitlens.sources.csv import export_csv

    # Names made up for the test: commas, quotes, accents, edge spaces and an empty string.
    rows = [("a, b", 1, 1.5), ('say "hi"', 2, None), ("  Café  ", 3, 0.1 + 0.2), ("", 4, -0.0)]
    df = spark.createDataFrame(rows, "name string, year int, value double")
    back = export_csv(spark, df, str(tmp_path / "out"), ["year"])
    assert_same_rows([tuple(r) for r in back.collect()], rows, rel=0, abs_=0)
    one = spark.read.option("header", "true").csv(str(tmp_path / "out" / "year=3"))
    assert one.count() == 1


@pytest.mark.parametrize("name, source, columns", [
    ("export_global_series_csv", "global_rate_balanced", ["year", "rop", "ps", "ocr"]),
    ("export_group_series_csv", "group_rate_balanced",
     ["wb_income_group", "year", "rop", "ps", "ocr"]),
    ("export_country_series_csv", "country_rate_series", None),
    ("export_industry_global_csv", "industry_global_rate",
     ["description", "year", "rop", "ps", "ocr"]),
    ("export_industry_country_csv", "industry_country_series", None),
])
def test_exports_read_back_equal_their_series(spark, odd, name, source, columns):
    got = getattr(jobs, name)(spark, odd)
    want = getattr(jobs, source)(spark, odd)
    if columns:
        want = want.select(*columns)
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()],
                     rel=0, abs_=0)


def test_panel_source_comparison_leaves_out_shared_names(spark, odd):
    out = jobs.panel_source_comparison(spark, odd)
    series = jobs.country_rate_series(spark, odd)
    shared = (series.groupBy("country").agg(F.count_distinct("countrycode").alias("n"))
              .where("n > 1").select("country"))
    assert out.join(shared, "country").count() == 0
    assert out.select("country", "year").distinct().count() == out.count()


def test_stream_free_upsert_equals_latest(spark, odd):
    raw = read_table(spark, odd, "country_accounts")
    half = raw.where(F.col("loaded_at") < F.lit("2022-06-01").cast("timestamp"))
    rest = raw.where(F.col("loaded_at") >= F.lit("2022-06-01").cast("timestamp"))
    merged = merge_load(merge_load(half, rest), rest)
    from profitlens.plans.country_panel import current_accounts

    assert_same_rows([tuple(r) for r in merged.collect()],
                     [tuple(r) for r in current_accounts(raw).collect()])


def test_conflicting_rows_of_an_excluded_economy_fail(spark):
    from profitlens.plans.industry_panel import industry_panel

    rows = b.industry_accounts(spark, [("TWN", "A01", "VA", 1.0), ("TWN", "A01", "VA", 2.0),
                                       ("AAA", "A01", "VA", 2.0)])
    ppp = lookups.parities(b.rates(spark, [("AAA", 2000, 1.0)]))
    xr = lookups.exchange_rates(b.rates(spark, [("AAA", 2000, 1.0)], "EXCH"))
    panel = industry_panel(rows, b.names(spark, [("AAA", "A"), ("TWN", "T")]), ppp, xr)
    with pytest.raises(Exception, match="two different industry-account rows"):
        panel.collect()
    same = industry_panel(rows.dropDuplicates(["country"]), b.names(spark, [("AAA", "A"), ("TWN", "T")]),
                          ppp, xr)
    assert [r["countrycode"] for r in same.collect()] == ["AAA"]


def test_industry_members_equal_the_panel(spark, odd):
    from profitlens.plans.industry_panel import industry_members

    want = inputs.industry_panel_of(spark, odd).select("country", "description").distinct().collect()
    got = industry_members(*inputs.industry_inputs(spark, odd)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_dates_as_range_bounds(spark):
    import datetime

    from profitlens.operators.measures import year_range

    years = spark.range(1990, 2000).withColumnRenamed("id", "year")
    found = year_range(years, datetime.date(1992, 5, 1), datetime.datetime(1994, 1, 1)).collect()
    assert [r["year"] for r in found] == [1992, 1993, 1994]


def test_copies_and_odd_rows_of_an_industry_keep_their_place_in_the_panel(spark):
    """Copies count once, also if zeros differ in sign, and each description has rows of its own."""
    from profitlens.plans.industry_panel import industry_panel

    cells = [("AAA", "i1", "VA", 0.0), ("AAA", "i1", "VA", -0.0), ("AAA", "i1", "CAP", float("nan")),
             ("AAA", "i1", "CAP", None), *[("AAA", "i1", "K", 5.0)] * 50, ("AAA", "i2", "OTHER", 1.0)]
    other = b.industry_accounts(spark, [("AAA", "i1", "GO", 7.0)]).withColumn("description", F.lit(None).cast("string"))
    ppp = lookups.parities(b.rates(spark, [("AAA", 2000, 1.0)]))
    xr = lookups.exchange_rates(b.rates(spark, [("AAA", 2000, 1.0)], "EXCH"))
    panel = industry_panel(b.industry_accounts(spark, cells).union(other), b.names(spark, [("AAA", "A")]), ppp, xr)
    rows = [tuple(r) for r in panel.select("code", "description", "output", "profit", "capital", "go").collect()]
    assert_same_rows(rows, [("i1", "Industry i1", 0.0, None, 5.0, None), ("i1", None, None, None, None, 7.0),
                            ("i2", "Industry i2", None, None, None, None)])
