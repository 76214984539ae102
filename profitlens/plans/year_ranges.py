"""What the balanced world series would cover for every range of years that a user can choose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.plans.country_rates import DEFAULT_START, converted_rows
from profitlens.plans.plain_sql import CONVERTED_CTE

# The same choices in plain SQL (DuckDB): the rows of every range are counted anew.
BALANCED_RANGE_CHOICES_SQL = "WITH " + CONVERTED_CTE + """,
years AS (SELECT CAST(unnest(range(1960, (SELECT max(year) FROM conv) + 1)) AS INTEGER) AS year),
counts AS (
  SELECT a.year AS first_year, b.year AS last_year, c.countrycode, count(*) AS n
  FROM years a JOIN years b ON b.year >= a.year JOIN conv c ON c.year BETWEEN a.year AND b.year
  GROUP BY 1, 2, 3),
best AS (SELECT *, max(n) OVER (PARTITION BY first_year, last_year) AS most FROM counts)
SELECT first_year, last_year, count(*) FILTER (n = most) AS n_countries, count(*) AS n_countries_all,
  max(n) AS years_covered, max(n) = last_year - first_year + 1 AS complete
FROM best GROUP BY 1, 2"""


def balanced_range_choices(panel: DataFrame, factor: str = "ppp", start: int = DEFAULT_START) -> DataFrame:
    """Per range of years from ``start`` to the latest: how many countries the balanced series keeps.

    ``n_countries`` of the ``n_countries_all`` countries with a row in the range have the most rows,
    ``years_covered``; ``complete`` tells whether that is every year of the range. Ranges without any row
    are left out.

    Countries observed in the same years are counted once and together, and their ranges are added up
    before the shuffle, so its size depends on the number of ranges, not of countries.
    """
    rows = converted_rows(panel, factor, start)
    latest = rows.select(F.max("year")).scalar()
    patterns = rows.groupBy("countrycode").agg(F.sort_array(F.collect_list("year")).alias("years"))
    patterns = patterns.groupBy("years").agg(F.count(F.lit(1)).alias("codes"))
    # seen[i]: rows before the year start + i.
    patterns = patterns.withColumn("bounds", F.sequence(F.lit(start), latest + 1)).withColumn(
        "seen", F.transform("bounds", lambda y: F.size(F.filter("years", lambda x: x < y))))
    ranges = patterns.select("codes", "seen", F.posexplode("seen").alias("first", "before")).select(
        "codes", "first", "before", F.posexplode("seen").alias("stop", "until")).where("until > before and stop > first")
    sizes = ranges.groupBy("first", "stop", (F.col("until") - F.col("before")).cast("long").alias("n")).agg(
        F.sum("codes").alias("codes"))
    return sizes.groupBy("first", "stop").agg(
        F.max_by("codes", "n").alias("n_countries"), F.sum("codes").alias("n_countries_all"),
        F.max("n").alias("years_covered"),
    ).select(
        (F.col("first") + start).alias("first_year"), (F.col("stop") + start - 1).alias("last_year"),
        "n_countries", "n_countries_all", "years_covered",
        (F.col("years_covered") == F.col("stop") - F.col("first")).alias("complete"))
