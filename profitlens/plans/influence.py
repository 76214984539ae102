"""Which countries drive the world rate of profit: the balanced series without each of them in turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import ratio
from profitlens.operators.balance import observation_counts
from profitlens.operators.others import sums_of_others
from profitlens.plans.country_rates import DEFAULT_START, converted_rows
from profitlens.plans.plain_sql import CONVERTED_CTE

# The same series in plain SQL (DuckDB): the balance and the sums are worked out anew for every country.
GLOBAL_RATE_WITHOUT_COUNTRY_SQL = "WITH " + CONVERTED_CTE + """,
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1),
kept AS (SELECT countrycode FROM counts WHERE n = (SELECT max(n) FROM counts)),
world AS (
  SELECT year, CASE WHEN count(capital) = count(*) AND count(profit) = count(*)
    THEN 100 * sum(profit) / NULLIF(sum(capital), 0) END AS rop
  FROM conv WHERE countrycode IN (SELECT countrycode FROM kept) GROUP BY year),
best AS (
  SELECT k.countrycode AS absent, max(c.n) AS n
  FROM kept k JOIN counts c ON c.countrycode <> k.countrycode GROUP BY 1),
members AS (
  SELECT b.absent, c.countrycode, count(*) OVER (PARTITION BY b.absent) AS n_countries
  FROM best b JOIN counts c ON c.n = b.n AND c.countrycode <> b.absent),
without AS (
  SELECT m.absent, c.year, CASE WHEN count(c.capital) = count(*) AND count(c.profit) = count(*)
    THEN 100 * sum(c.profit) / NULLIF(sum(c.capital), 0) END AS rop, any_value(m.n_countries) AS n_countries
  FROM members m JOIN conv c ON c.countrycode = m.countrycode GROUP BY 1, 2)
SELECT x.absent AS countrycode, x.year, w.rop, x.rop AS rop_without, x.n_countries
FROM without x LEFT JOIN world w ON w.year = x.year"""


def _balance(counts: DataFrame) -> DataFrame:
    """One row on the countries in ``counts``: ``most`` rows of any, and how many countries are ``best``.

    ``least`` is the fewest rows that a country needs to be among the best ones or, if a single one is
    best, the next best. Whichever of the best is left out, the others of these are what the balance
    keeps then; there are ``others`` of them. ``first`` and ``last`` are the years of all rows.
    """
    # One entry per number of rows, the largest first.
    sizes = counts.groupBy("n_rows").agg(
        F.count(F.lit(1)).alias("codes"), F.min("first_year").alias("first"), F.max("last_year").alias("last"))
    sizes = sizes.agg(F.sort_array(F.collect_list(F.struct("n_rows", "codes")), asc=False).alias("s"),
                      F.min("first").alias("first"), F.max("last").alias("last"))
    return sizes.selectExpr(
        "first", "last", "get(s, 0).n_rows as most", "get(s, 0).codes as best",
        "if(get(s, 0).codes > 1, get(s, 0).n_rows, coalesce(get(s, 1).n_rows, get(s, 0).n_rows)) as least",
        "if(get(s, 0).codes > 1, get(s, 0).codes - 1, get(s, 1).codes) as others")


def global_rate_without_country(panel: DataFrame, factor: str = "ppp", start: int | None = DEFAULT_START,
                                end: int | None = None) -> DataFrame:
    """``countrycode, year, rop, rop_without, n_countries`` for every country the balanced series keeps.

    ``rop_without`` is the balanced world rate as if the country had no accounts, over ``n_countries``
    others; ``rop`` is the rate with it, NULL in years that only the new series has. If a country
    alone is best covered, the next best take its place. A country without any other has no rows.

    One pass serves all countries: each year's sums over the others come from running sums.
    """
    rows = converted_rows(panel, factor, start, end)
    balance = _balance(observation_counts(rows, [])).select(F.struct("*")).scalar()
    series = rows.groupBy("countrycode").agg(F.count(F.lit(1)).alias("n_rows"), F.map_from_entries(
        F.collect_list(F.struct("year", F.struct("capital", "profit")))).alias("own"))
    # Years in which a country has no row still belong to the series without it.
    grid = series.withColumn("balance", balance).where("n_rows >= balance.least").select(
        "countrycode", "n_rows", "balance", "own", F.explode(F.expr("sequence(balance.first, balance.last)")).alias("year"))
    amounts = grid.withColumn("at", F.expr("own[year]")).selectExpr(
        "countrycode", "year", "n_rows", "balance", "at.capital", "at.profit", "int(at is not null) as present",
        "int(at is not null and (at.capital is null or at.profit is null)) as unknown")
    found = sums_of_others(amounts, ["year"], "countrycode", ["capital", "profit", "present", "unknown"])

    # The series with the country: its own sums alone if no other country is as well covered.
    shared = F.col("balance.best") > 1

    def total(column: str) -> Column:
        return F.coalesce(column, F.lit(0)) + F.when(shared, F.col(f"others_{column}")).otherwise(0)

    return found.where("n_rows = balance.most and others_present > 0").select(
        "countrycode", "year",
        F.when(total("unknown") == 0, 100 * ratio(total("profit"), total("capital"))).alias("rop"),
        F.when(F.col("others_unknown") == 0, 100 * ratio("others_profit", "others_capital")).alias("rop_without"),
        F.col("balance.others").alias("n_countries"))
