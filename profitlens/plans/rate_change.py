"""Which countries moved the world rate of profit from one year to the next.

The world rate is the mean of the countries' rates weighted by their capital. Its change splits into
what each country's own rate did (``within``) and what its share of the world's capital did
(``between``), both at the mean of the two years. Countries that enter or leave count as a change of
share. The parts of a year add up to the change of the world rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import ratio, strict_sum
from profitlens.operators.balance import balanced_members, keep_members
from profitlens.plans.country_rates import DEFAULT_START, converted_rows
from profitlens.plans.plain_sql import CONVERTED_CTE

# The same parts in plain SQL (DuckDB): both years of every country side by side.
GLOBAL_RATE_CHANGE_BY_COUNTRY_SQL = "WITH " + CONVERTED_CTE + """,
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1),
kept AS (SELECT * FROM conv WHERE countrycode IN
         (SELECT countrycode FROM counts WHERE n = (SELECT max(n) FROM counts))),
world AS (
  SELECT year, sum(capital) AS k, CASE WHEN count(capital) = count(*) AND count(profit) = count(*)
    THEN 100 * sum(profit) / NULLIF(sum(capital), 0) END AS r
  FROM kept GROUP BY year),
parts AS (
  SELECT c.countrycode, c.year, c.capital / NULLIF(w.k, 0) AS s, 100 * c.profit / NULLIF(w.k, 0) AS p,
    100 * c.profit / NULLIF(c.capital, 0) AS r
  FROM kept c JOIN world w ON w.year = c.year),
both_years AS (
  SELECT d.countrycode, b.year, a.r AS r0, b.r AS r1 FROM world a JOIN world b ON b.year = a.year + 1
  JOIN (SELECT DISTINCT countrycode FROM kept) d ON true)
SELECT t.countrycode, t.year,
  CASE WHEN t.r0 + t.r1 IS NULL THEN NULL WHEN x.r + y.r IS NULL THEN 0
       ELSE (x.s + y.s) / 2 * (y.r - x.r) END AS within,
  CASE WHEN t.r0 + t.r1 IS NULL THEN NULL
       WHEN x.r + y.r IS NULL THEN coalesce(y.p, 0) - coalesce(x.p, 0)
         - (t.r0 + t.r1) / 2 * (coalesce(y.s, 0) - coalesce(x.s, 0))
       ELSE ((x.r + y.r) / 2 - (t.r0 + t.r1) / 2) * (y.s - x.s) END AS between
FROM both_years t
LEFT JOIN parts x ON x.countrycode = t.countrycode AND x.year = t.year - 1
LEFT JOIN parts y ON y.countrycode = t.countrycode AND y.year = t.year
WHERE x.countrycode IS NOT NULL OR y.countrycode IS NOT NULL"""


def rate_change(rows: DataFrame, entity: str = "countrycode") -> DataFrame:
    """``entity, year, within, between`` for every year of ``rows`` that follows another one.

    ``rows`` holds ``capital`` and ``profit`` per entity and year. An entity without a row in one of
    the years, or without capital, has no rate of its own to compare: its whole part is ``between``. A
    year whose total rate is unknown, or that follows such a year, has NULL parts.

    Each row is sent to its own year and to the next one, where it is the year before; so both years
    of an entity meet in one aggregate instead of a join of the panel with itself.
    """
    totals = rows.groupBy("year").agg(strict_sum("capital").alias("k"), strict_sum("profit").alias("p"))
    totals = totals.select("year", "k", (100 * ratio("p", "k")).alias("rate"))
    before = totals.select((F.col("year") + 1).alias("year"), F.col("k").alias("k0"), F.col("rate").alias("rate0"))
    years = totals.join(before, "year")

    sides = rows.select(entity, F.inline(F.array(*[
        F.struct((F.col("year") + later).alias("year"),
                 *[F.when(F.lit(later == side), F.col(c)).alias(f"{c}{side}") for side in (0, 1)
                   for c in ("capital", "profit")])
        for later in (0, 1)])))
    # Side 0 is the row of the year itself, side 1 that of the year before.
    pairs = sides.groupBy(entity, "year").agg(*[F.max(c).alias(c) for c in sides.columns[2:]]).join(years, "year")

    def change(now: Column, then: Column) -> Column:
        return F.coalesce(now, F.lit(0.0)) - F.coalesce(then, F.lit(0.0))

    share, share0 = ratio("capital0", "k"), ratio("capital1", "k0")
    own, own0 = 100 * ratio("profit0", "capital0"), 100 * ratio("profit1", "capital1")
    total = (F.col("rate") + F.col("rate0")) / 2
    comparable = (own + own0).isNotNull()
    entering = change(100 * ratio("profit0", "k"), 100 * ratio("profit1", "k0")) - total * change(share, share0)
    within = F.when(comparable, (share + share0) / 2 * (own - own0)).otherwise(0.0)
    between = F.when(comparable, ((own + own0) / 2 - total) * (share - share0)).otherwise(entering)
    return pairs.select(entity, "year", F.when(total.isNotNull(), within).alias("within"),
                        F.when(total.isNotNull(), between).alias("between"))


def global_rate_change_by_country(panel: DataFrame, factor: str = "ppp", start: int | None = DEFAULT_START,
                                  end: int | None = None) -> DataFrame:
    """The parts of each yearly change of the balanced world series, by country."""
    rows = converted_rows(panel, factor, start, end)
    return rate_change(keep_members(rows, balanced_members(rows, []), ["countrycode"]))
