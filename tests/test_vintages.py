"""Series as they stood after each month of loads."""

from __future__ import annotations

import datetime
import os

import pytest

from profitlens.operators.revisions import monthly_revisions
from profitlens.plans import inputs, jobs
from profitlens.plans.country_rates import global_rate_balanced
from profitlens.plans.vintages import GLOBAL_RATE_VINTAGES_SQL, global_rate_vintages
from profitlens.sources import lookups
from tests import builders as b
from tests.compare import assert_same_rows, duckdb_rows

UTC = datetime.timezone.utc


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_vintages_match_sql_and_the_last_is_the_current_series(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    result = jobs.global_rate_vintages(spark, folder)
    columns, want = duckdb_rows(folder, GLOBAL_RATE_VINTAGES_SQL)
    got = rows_of(result)
    assert result.columns == columns
    assert_same_rows(got, want)
    last = max(r[0] for r in got)
    assert_same_rows([r[1:] for r in got if r[0] == last], rows_of(jobs.global_rate_balanced(spark, folder)))


def test_later_loads_change_no_earlier_vintage(spark, odd):
    accounts, *lookup = inputs.country_inputs(spark, odd)
    every = rows_of(global_rate_vintages(accounts, *lookup))
    months = sorted({r[0] for r in every})
    for month in (months[0], months[len(months) // 2]):
        until = (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
        early = accounts.where(accounts["loaded_at"] < datetime.datetime(until.year, until.month, 1, tzinfo=UTC))
        assert_same_rows(rows_of(global_rate_vintages(early, *lookup)), [r for r in every if r[0] <= month])
        current = global_rate_balanced(inputs.country_panel(early, *lookup))
        assert_same_rows(rows_of(current), [r[1:] for r in every if r[0] == month])


def test_revisions_withdraw_and_restore_a_year(spark):
    def at(month, day=1):
        return datetime.datetime(2022, month, day)

    accounts = b.accounts(spark, [
        ("A", 2000, 0.5, 0.0, 100.0, 40.0, at(1)), ("A", 2001, 0.5, 0.0, 100.0, 60.0, at(1)),
        ("B", 2000, 0.5, 0.0, 300.0, 60.0, at(1)), ("B", 2001, 0.5, 0.0, 300.0, 90.0, at(1)),
        ("B", 2001, None, 0.0, 300.0, 90.0, at(3)),   # incomplete: B drops out of the balance
        ("C", 1940, 0.5, 0.0, 1.0, 1.0, at(4)),       # a month in which nothing changes
        ("B", 2001, 0.5, 0.0, 300.0, 30.0, at(5, 2)), ("B", 2001, 0.5, 0.0, 300.0, 90.0, at(5, 9)),
    ])
    ppp = lookups.parities(b.rates(spark, [(c, y, 1.0) for c in "AB" for y in (2000, 2001)]))
    xr = lookups.exchange_rates(b.rates(spark, [], "EXCH"))
    classes = lookups.income_classes(b.classes(spark, []))
    got = {(r["vintage"].month, r["year"]): (r["rop"], r["n_countries"])
           for r in global_rate_vintages(accounts, classes, ppp, xr).collect()}
    both, alone = {2000: (12.5, 2), 2001: (18.75, 2)}, {2000: (20.0, 1), 2001: (30.0, 1)}
    assert got == {(m, y): v for m, series in ((1, both), (3, alone), (4, alone), (5, both))
                   for y, v in series.items()}
    revisions = monthly_revisions(accounts, ["countrycode", "year"]).where("countrycode = 'B' and year = 2001")
    assert sorted((r["valid_from"].month, r["valid_until"] and r["valid_until"].month, r["XGDPnatcur"])
                  for r in revisions.collect()) == [(1, 3, 90.0), (3, 5, 90.0), (5, None, 90.0)]


def test_months_are_utc_in_any_time_zone(spark):
    accounts = b.accounts(spark, [("A", 2000, 0.5, 0.1, 100.0, 50.0, datetime.datetime(2022, 3, 1, 0, 30))]
                          ).checkpoint()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = monthly_revisions(accounts, ["countrycode", "year"]).first()["valid_from"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == datetime.date(2022, 3, 1)
