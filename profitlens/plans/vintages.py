"""The world series as it stood after each month of loads.

A vintage is a month in which national accounts were loaded; it shows what the panel built from all
loads up to its end would have said. Comparing vintages tells late accounts and revisions apart from
real changes.

The accounts are not filtered once per vintage. Each revision is dated instead: it counts from its
own month until the next one of its (countrycode, year). A country's number of rows changes only
where its revisions begin or end, so the balance of all vintages comes from these changes. Amounts
are then added up per vintage from the revisions that count in it, within the tasks that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.operators.measures import ratios_of_sums
from profitlens.operators.revisions import (
    VALID_FROM,
    VALID_UNTIL,
    counts_in,
    monthly_revisions,
    utc_month,
)
from profitlens.plans.country_panel import (
    KEYS,
    PANEL_INPUT,
    attach_lookups,
    panel_measures,
    qualifies,
    raw_country_accounts,
)
from profitlens.plans.country_rates import DEFAULT_START, converted_rows
from profitlens.plans.plain_sql import LOOKUPS_SQL

# The same series in plain SQL (DuckDB): the panel rules applied to each vintage's loads on their own.
GLOBAL_RATE_VINTAGES_SQL = "WITH " + LOOKUPS_SQL + """,
vintages AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS vintage FROM country_accounts),
latest AS (
  SELECT v.vintage, a.* FROM vintages v
  JOIN country_accounts a ON a.loaded_at < v.vintage + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY v.vintage, a.countrycode, a.year
                             ORDER BY a.loaded_at DESC) = 1),
conv AS (
  SELECT l.vintage, l.countrycode, l.year, l.Knatcur / NULLIF(p.ppp, 0) AS k,
    (l.XGDPnatcur - l.delta * l.Knatcur) / NULLIF(p.ppp, 0) AS y,
    ((1 - l.LabShare) * l.XGDPnatcur - l.delta * l.Knatcur) / NULLIF(p.ppp, 0) AS p
  FROM latest l JOIN ppp p ON p.countrycode = l.countrycode AND p.year = l.year
  WHERE p.ppp IS NOT NULL AND l.year >= 1960 AND l.country IS NOT NULL AND l.delta IS NOT NULL
    AND l.LabShare IS NOT NULL AND l.rhonatcur IS NOT NULL AND l.Knatcur IS NOT NULL
    AND l.XGDPnatcur IS NOT NULL),
members AS (
  SELECT vintage, countrycode FROM conv GROUP BY 1, 2
  QUALIFY count(*) = max(count(*)) OVER (PARTITION BY vintage)),
sums AS (
  SELECT vintage, year, CASE WHEN count(k) = count(*) THEN sum(k) END AS k,
    CASE WHEN count(y) = count(*) THEN sum(y) END AS y,
    CASE WHEN count(p) = count(*) THEN sum(p) END AS p
  FROM conv SEMI JOIN members USING (vintage, countrycode) GROUP BY 1, 2)
SELECT vintage, year, 100 * p / NULLIF(k, 0) AS rop, p / NULLIF(y, 0) AS ps, y / NULLIF(k, 0) AS ocr,
  (SELECT count(*) FROM members m WHERE m.vintage = s.vintage)::BIGINT AS n_countries
FROM sums s"""

SERIES_COLUMNS = ["vintage", "year", "rop", "ps", "ocr", "n_countries"]


def dated_panel(accounts: DataFrame, classes: DataFrame, parities: DataFrame,
                rates: DataFrame) -> DataFrame:
    """The country panel of all vintages: its rows with the months in which they count.

    A revision that doesn't qualify for the panel has no row, but ends the one before it.
    """
    revisions = monthly_revisions(raw_country_accounts(accounts).select(*PANEL_INPUT), KEYS)
    rows = panel_measures(revisions.where(qualifies()), (VALID_FROM, VALID_UNTIL))
    return attach_lookups(rows, classes, parities, rates)


def balanced_vintages(rows: DataFrame, vintages: DataFrame) -> DataFrame:
    """``countrycode, vintages``: for every country, the vintages whose balanced series keeps it.

    ``vintages`` has one row per ``vintage``. Rows per country are summed from their changes: one
    more where a row begins to count, one less where it ends.
    """
    changes = rows.select("countrycode", F.inline(F.array(
        F.struct(F.col(VALID_FROM).alias("month"), F.lit(1).alias("change")),
        F.struct(F.col(VALID_UNTIL).alias("month"), F.lit(-1).alias("change"))))
    ).where(F.col("month").isNotNull()).groupBy("countrycode", "month").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("countrycode").orderBy("month")
    counts = changes.select(
        "countrycode", F.col("month").alias(VALID_FROM), F.lead("month").over(by_month).alias(VALID_UNTIL),
        F.sum("change").over(by_month).alias("n_rows"))
    months = vintages.agg(F.sort_array(F.collect_set("vintage"))).scalar()
    counted = counts.where(F.col("n_rows") > 0).withColumn("months", months).select(
        "countrycode", "n_rows", F.explode(F.filter("months", counts_in)).alias("vintage"))
    most = counted.groupBy("vintage").agg(F.max("n_rows").alias("n_rows"))
    return counted.join(most, ["vintage", "n_rows"]).groupBy("countrycode").agg(
        F.collect_list("vintage").alias("vintages"))


def global_rate_vintages(accounts: DataFrame, classes: DataFrame, parities: DataFrame, rates: DataFrame,
                         factor: str = "ppp", start: int | None = DEFAULT_START,
                         end: int | None = None) -> DataFrame:
    """``vintage, year, rop, ps, ocr, n_countries``: the balanced world series of every vintage.

    ``vintage`` is the first day of its month in UTC. A vintage in which nothing changed has all its
    rows, too. The lookups are taken as they are now.
    """
    vintages = accounts.select(utc_month(F.col("loaded_at").cast("timestamp")).alias("vintage")).where(
        F.col("vintage").isNotNull()).distinct()
    rows = converted_rows(dated_panel(accounts, classes, parities, rates), factor, start, end)
    members = balanced_vintages(rows, vintages)
    kept = rows.join(members, "countrycode").select(
        "year", "capital", "output", "profit", F.explode(F.filter("vintages", counts_in)).alias("vintage"))
    n_countries = members.select(F.explode("vintages").alias("vintage")).groupBy("vintage").agg(
        F.count("*").alias("n_countries"))
    return ratios_of_sums(kept, ["vintage"]).join(n_countries, "vintage").select(*SERIES_COLUMNS)
