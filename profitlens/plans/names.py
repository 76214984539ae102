"""Economies that the two panels call by different names.

Coverage and comparisons match economies by name, so they miss those listed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.plans.plain_sql import COUNTRY_PANEL_CTE, INDUSTRY_PANEL_CTE, LOOKUPS_SQL

# The same pairs in plain SQL (DuckDB), for names whose only unusual spaces are no-break spaces.
PANEL_NAME_CONFLICTS_SQL = "WITH " + COUNTRY_PANEL_CTE + ",\n" + INDUSTRY_PANEL_CTE.replace(LOOKUPS_SQL + ",", "") + """,
pairs AS (
  SELECT c.countrycode, c.country AS name_country_panel, i.country AS name_industry_panel
  FROM (SELECT DISTINCT countrycode, country FROM country_panel) c
  JOIN (SELECT DISTINCT countrycode, country FROM industry_panel) i ON i.countrycode = c.countrycode)
SELECT *, CASE WHEN lower(trim(regexp_replace(name_country_panel, '[\\s\\x{00A0}]+', ' ', 'g')))
                  = lower(trim(regexp_replace(name_industry_panel, '[\\s\\x{00A0}]+', ' ', 'g')))
               THEN 'spelling' ELSE 'wording' END AS difference
FROM pairs
WHERE countrycode NOT IN (SELECT countrycode FROM pairs WHERE name_country_panel = name_industry_panel)"""


def plain_name(name: Column | str) -> Column:
    """A name without what doesn't distinguish it: case, and white space of any kind but single spaces.

    Capital letters are made small after small ones were made capital, so that letters with two small
    forms agree. Accents stay.
    """
    spaced = F.regexp_replace(name, r"\p{IsWhite_Space}+", " ")
    return F.lower(F.upper(F.trim(spaced)))


def name_conflicts(one: DataFrame, other: DataFrame, key: str = "countrycode", name: str = "country",
                   suffixes: tuple[str, str] = ("country_panel", "industry_panel")) -> DataFrame:
    """Pairs of names of each ``key`` that has no name in common in both tables.

    ``difference`` is ``spelling`` if the names agree but for case and white space, else ``wording``.
    Keys found in one table only have no pairs.
    """
    left, right = (table.select(key, F.col(name).alias(f"name_{suffix}")).distinct()
                   for table, suffix in zip((one, other), suffixes))
    a, b = (F.col(f"name_{suffix}") for suffix in suffixes)
    pairs = left.join(right, key)
    agreed = pairs.where(a == b).select(key).distinct()
    return pairs.join(agreed, key, "left_anti").select(
        key, a, b, F.when(plain_name(a) == plain_name(b), "spelling").otherwise("wording").alias("difference"))
