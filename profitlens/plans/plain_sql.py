"""Plain SQL (DuckDB dialect) stating what the panel and series jobs return.

Each constant is a complete query over the raw tables registered as views under their own
names (``country_accounts``, ``industry_accounts``, ``industry_names``, ``fx_rates``,
``ppp_rates``, ``income_classes``). The tests run them and compare with the Spark jobs. They
are written for clarity, not speed: windows, ``IN`` lists and scalar subqueries.
"""

from __future__ import annotations

_YEARS = range(2000, 2015)
_CELL = "CASE y.year " + " ".join(f"WHEN {y} THEN a.y{y}" for y in _YEARS) + " END"
# Variables of the industry accounts and the panel columns they become.
_VARIABLES = {"VA": "output", "CAP": "profit", "K": "capital", "LAB": "lab", "GO": "go",
              "II": "ii", "EMP": "emp", "H_EMPE": "h_empe"}
_PIVOT = ",\n    ".join(
    f"max(CASE WHEN c.variable = '{v}' THEN c.value END) AS {name}" for v, name in _VARIABLES.items()
)


def _strict(c: str) -> str:
    return f"CASE WHEN count({c}) = count(*) THEN sum({c}) END"


LOOKUPS_SQL = """
xr AS (
  SELECT LOCATION AS countrycode, TIME AS year, max(Value) AS xr
  FROM fx_rates
  WHERE LOCATION IS NOT NULL AND TIME IS NOT NULL AND Value IS NOT NULL AND Value <> 0
  GROUP BY 1, 2),
ppp AS (
  SELECT LOCATION AS countrycode, TIME AS year, max(Value) AS ppp
  FROM ppp_rates WHERE LOCATION IS NOT NULL AND TIME IS NOT NULL
  GROUP BY 1, 2),
classes AS (SELECT countrycode, wb_income_group FROM income_classes)"""

COUNTRY_PANEL_CTE = LOOKUPS_SQL + """,
latest AS (
  SELECT * FROM country_accounts
  QUALIFY row_number() OVER (PARTITION BY countrycode, year ORDER BY loaded_at DESC) = 1),
country_panel AS (
  SELECT l.countrycode, l.country, l.year, l.delta, l.LabShare AS lab_share,
    l.Knatcur AS capital,
    l.XGDPnatcur - l.delta * l.Knatcur AS output,
    (1 - l.LabShare) * l.XGDPnatcur - l.delta * l.Knatcur AS profit,
    l.rhonatcur AS ocr,
    (1 - l.LabShare) - l.delta * l.Knatcur / NULLIF(l.XGDPnatcur, 0) AS ps,
    100 * ((1 - l.LabShare) * l.XGDPnatcur - l.delta * l.Knatcur) / NULLIF(l.Knatcur, 0) AS rop,
    c.wb_income_group, p.ppp, x.xr
  FROM latest l
  LEFT JOIN classes c ON c.countrycode = l.countrycode
  LEFT JOIN ppp p ON p.countrycode = l.countrycode AND p.year = l.year
  LEFT JOIN xr x ON x.countrycode = l.countrycode AND x.year = l.year
  WHERE l.year >= 1950 AND l.country IS NOT NULL AND l.delta IS NOT NULL
    AND l.LabShare IS NOT NULL AND l.rhonatcur IS NOT NULL AND l.Knatcur IS NOT NULL
    AND l.XGDPnatcur IS NOT NULL)"""

# Country-panel rows with a parity, amounts divided by it, from 1960.
CONVERTED_CTE = COUNTRY_PANEL_CTE + """,
conv AS (
  SELECT countrycode, year, wb_income_group,
    capital / NULLIF(ppp, 0) AS capital, output / NULLIF(ppp, 0) AS output,
    profit / NULLIF(ppp, 0) AS profit
  FROM country_panel WHERE ppp IS NOT NULL AND year >= 1960)"""


def _ratios(source: str, keys: str = "") -> str:
    group = f"{keys}, year" if keys else "year"
    return f"""
  SELECT {group},
    100 * p / NULLIF(k, 0) AS rop, p / NULLIF(y, 0) AS ps, y / NULLIF(k, 0) AS ocr
  FROM (SELECT {group}, {_strict('capital')} AS k, {_strict('output')} AS y,
          {_strict('profit')} AS p
        FROM {source} GROUP BY {group}) s"""


LOAD_EXCHANGE_RATES_SQL = "WITH " + LOOKUPS_SQL + "\nSELECT countrycode, year, xr FROM xr"
LOAD_PARITIES_SQL = "WITH " + LOOKUPS_SQL + "\nSELECT countrycode, year, ppp FROM ppp"
LOAD_INCOME_CLASSES_SQL = "SELECT countrycode, wb_income_group FROM income_classes"

COUNTRY_PANEL_SQL = "WITH " + COUNTRY_PANEL_CTE + "\nSELECT * FROM country_panel"

GLOBAL_RATE_ALL_SQL = "WITH " + CONVERTED_CTE + f""",
r AS ({_ratios('conv')})
SELECT year, rop, ps, ocr,
  (SELECT count(DISTINCT countrycode) FROM conv)::BIGINT AS n_countries
FROM r"""

GLOBAL_RATE_BALANCED_SQL = "WITH " + CONVERTED_CTE + f""",
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1),
members AS (SELECT countrycode FROM counts WHERE n = (SELECT max(n) FROM counts)),
kept AS (SELECT * FROM conv WHERE countrycode IN (SELECT countrycode FROM members)),
r AS ({_ratios('kept')})
SELECT year, rop, ps, ocr, (SELECT count(*) FROM members)::BIGINT AS n_countries FROM r"""

BALANCED_PANEL_MEMBERS_SQL = "WITH " + CONVERTED_CTE + """,
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1)
SELECT countrycode, n::BIGINT AS n_rows FROM counts WHERE n = (SELECT max(n) FROM counts)"""

GROUP_RATE_ALL_SQL = "WITH " + CONVERTED_CTE + f""",
g AS (SELECT * FROM conv WHERE wb_income_group IS NOT NULL),
r AS ({_ratios('g', 'wb_income_group')}),
n AS (SELECT wb_income_group, count(DISTINCT countrycode) AS n FROM g GROUP BY 1)
SELECT r.wb_income_group, year, rop, ps, ocr, n.n::BIGINT AS n_countries
FROM r JOIN n ON n.wb_income_group = r.wb_income_group"""

_GROUP_MEMBERS = """,
g AS (SELECT * FROM conv WHERE wb_income_group IS NOT NULL),
counts AS (SELECT wb_income_group, countrycode, count(*) AS n FROM g GROUP BY 1, 2),
members AS (
  SELECT wb_income_group, countrycode, n FROM counts
  QUALIFY n = max(n) OVER (PARTITION BY wb_income_group))"""

BALANCED_PANEL_MEMBERS_BY_GROUP_SQL = "WITH " + CONVERTED_CTE + _GROUP_MEMBERS + """
SELECT wb_income_group, countrycode, n::BIGINT AS n_rows FROM members"""

GROUP_RATE_BALANCED_SQL = "WITH " + CONVERTED_CTE + _GROUP_MEMBERS + f""",
kept AS (SELECT g.* FROM g JOIN members m
         ON m.wb_income_group = g.wb_income_group AND m.countrycode = g.countrycode),
r AS ({_ratios('kept', 'wb_income_group')}),
n AS (SELECT wb_income_group, count(*) AS n FROM members GROUP BY 1)
SELECT r.wb_income_group, year, rop, ps, ocr, n.n::BIGINT AS n_countries
FROM r JOIN n ON n.wb_income_group = r.wb_income_group"""

OBSERVATION_COUNTS_BY_COUNTRY_SQL = "WITH " + CONVERTED_CTE + """
SELECT countrycode, count(*)::BIGINT AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM conv GROUP BY 1"""

RATE_COVERAGE_GAPS_SQL = "WITH " + COUNTRY_PANEL_CTE + """
SELECT countrycode, count(*)::BIGINT AS n_years,
  count(*) FILTER (WHERE ppp IS NULL)::BIGINT AS no_ppp,
  count(*) FILTER (WHERE ppp = 0)::BIGINT AS zero_ppp,
  count(*) FILTER (WHERE xr IS NULL)::BIGINT AS no_xr
FROM country_panel GROUP BY 1"""

COUNTRY_RATE_SERIES_SQL = "WITH " + COUNTRY_PANEL_CTE + """
SELECT countrycode, country, year, ocr, ps, rop FROM country_panel WHERE year >= 1960"""

COUNTRY_LIST_SQL = "WITH " + COUNTRY_PANEL_CTE + """
SELECT (row_number() OVER (ORDER BY country COLLATE "binary"))::INTEGER AS position, country
FROM (SELECT DISTINCT country FROM country_panel) d"""

INCOME_GROUP_LIST_SQL = "WITH " + COUNTRY_PANEL_CTE + """
SELECT (row_number() OVER (ORDER BY wb_income_group COLLATE "binary"))::INTEGER AS position,
  wb_income_group
FROM (SELECT DISTINCT wb_income_group FROM country_panel WHERE wb_income_group IS NOT NULL) d"""

LINEAR_TREND_GLOBAL_SQL = "WITH " + CONVERTED_CTE + f""",
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1),
kept AS (SELECT * FROM conv WHERE countrycode IN
         (SELECT countrycode FROM counts WHERE n = (SELECT max(n) FROM counts))),
r AS ({_ratios('kept')}),
fit AS (SELECT regr_slope(rop, year) AS b, regr_intercept(rop, year) AS a,
          count(DISTINCT year) FILTER (WHERE rop IS NOT NULL) AS n FROM r)
SELECT year, rop, CASE WHEN fit.n >= 2 THEN fit.a + fit.b * year END AS fitted FROM r, fit"""

LEVEL_DECOMPOSITION_GLOBAL_SQL = "WITH " + CONVERTED_CTE + f""",
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1),
kept AS (SELECT * FROM conv WHERE countrycode IN
         (SELECT countrycode FROM counts WHERE n = (SELECT max(n) FROM counts))),
r AS ({_ratios('kept')})
SELECT year, 'OCR' AS measure, ocr AS value FROM r
UNION ALL SELECT year, 'PS' AS measure, ps AS value FROM r"""

GROWTH_DECOMPOSITION_GLOBAL_SQL = "WITH " + CONVERTED_CTE + f""",
counts AS (SELECT countrycode, count(*) AS n FROM conv GROUP BY 1),
kept AS (SELECT * FROM conv WHERE countrycode IN
         (SELECT countrycode FROM counts WHERE n = (SELECT max(n) FROM counts))),
r AS ({_ratios('kept')}),
pos AS (SELECT *, row_number() OVER (ORDER BY year) AS i FROM r),
long AS (
  SELECT 'gr_OCR' AS measure, i, year, ocr AS x FROM pos
  UNION ALL SELECT 'gr_PS', i, year, ps FROM pos
  UNION ALL SELECT 'gr_ROP', i, year, rop FROM pos),
g AS (
  SELECT measure, count(*) AS n, min(year) AS first_year, max(year) AS last_year,
    bool_or(x = 0) AS has_zero, count(*) FILTER (WHERE x > 0) AS usable,
    regr_slope(CASE WHEN x > 0 THEN ln(x) END, i) AS slope,
    max(CASE WHEN i = 1 THEN x END) AS x1, max(CASE WHEN i = 2 THEN x END) AS x2
  FROM long GROUP BY measure)
SELECT measure,
  CASE WHEN n >= 3 THEN
         CASE WHEN coalesce(has_zero, false) OR usable < 2 THEN NULL ELSE 100 * slope END
       WHEN n = 2 THEN 100 * (x2 - x1) / NULLIF(abs(x1), 0) END AS value,
  first_year, last_year
FROM g"""

CONVERSION_FACTOR_COMPARISON_SQL = "WITH " + COUNTRY_PANEL_CTE + f""",
cp AS (SELECT countrycode, year, capital / NULLIF(ppp, 0) AS capital,
         output / NULLIF(ppp, 0) AS output, profit / NULLIF(ppp, 0) AS profit
       FROM country_panel WHERE ppp IS NOT NULL AND year >= 1960),
cx AS (SELECT countrycode, year, capital / NULLIF(xr, 0) AS capital,
         output / NULLIF(xr, 0) AS output, profit / NULLIF(xr, 0) AS profit
       FROM country_panel WHERE xr IS NOT NULL AND year >= 1960),
rp AS ({_ratios('cp')}),
rx AS ({_ratios('cx')})
SELECT coalesce(rp.year, rx.year) AS year,
  rp.rop AS rop_ppp, rp.ps AS ps_ppp, rp.ocr AS ocr_ppp,
  CASE WHEN rp.year IS NOT NULL THEN (SELECT count(DISTINCT countrycode) FROM cp) END::BIGINT
    AS n_countries_ppp,
  rx.rop AS rop_xr, rx.ps AS ps_xr, rx.ocr AS ocr_xr,
  CASE WHEN rx.year IS NOT NULL THEN (SELECT count(DISTINCT countrycode) FROM cx) END::BIGINT
    AS n_countries_xr
FROM rp FULL OUTER JOIN rx ON rp.year = rx.year"""

COUNTRY_ROWS_REJECTED_SQL = """
WITH r AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY countrycode, year) AS latest,
    row_number() OVER (PARTITION BY countrycode, year, loaded_at) AS copy
  FROM country_accounts)
SELECT countrycode, country, year, delta, LabShare, rhonatcur, Knatcur, XGDPnatcur, pop, loaded_at,
  CASE WHEN loaded_at < latest THEN 'superseded'
       WHEN copy > 1 THEN 'repeat'
       WHEN year < 1950 THEN 'before_1950'
       ELSE 'incomplete' END AS reason
FROM r
WHERE loaded_at < latest OR copy > 1 OR year < 1950 OR country IS NULL OR delta IS NULL
  OR LabShare IS NULL OR rhonatcur IS NULL OR Knatcur IS NULL OR XGDPnatcur IS NULL"""

INDUSTRY_PANEL_CTE = LOOKUPS_SQL + f""",
acc AS (SELECT DISTINCT * FROM industry_accounts WHERE country <> 'TWN'),
names AS (
  SELECT Acronym AS countrycode,
    CASE WHEN Acronym = 'GBR' THEN 'United Kingdom' ELSE Name END AS country
  FROM industry_names),
years AS (SELECT range::INTEGER AS year FROM range(2000, 2015)),
cells AS (
  SELECT a.country AS countrycode, a.code, a.description, a.variable, y.year, {_CELL} AS value
  FROM acc a CROSS JOIN years y),
pivoted AS (
  SELECT c.countrycode, n.country, c.code, c.description, c.year,
    {_PIVOT}
  FROM cells c JOIN names n ON n.countrycode = c.countrycode
  GROUP BY c.countrycode, n.country, c.code, c.description, c.year),
industry_panel AS (
  SELECT v.countrycode, v.country, v.code, v.description, v.year, p.ppp, x.xr,
    v.capital, v.output, v.profit, v.lab, v.go, v.ii, v.emp, v.h_empe,
    v.output / NULLIF(v.capital, 0) AS ocr, v.profit / NULLIF(v.output, 0) AS ps,
    100 * (v.profit / NULLIF(v.output, 0)) * (v.output / NULLIF(v.capital, 0)) AS rop
  FROM pivoted v
  JOIN ppp p ON p.countrycode = v.countrycode AND p.year = v.year
  JOIN xr x ON x.countrycode = v.countrycode AND x.year = v.year),
complete AS (
  SELECT * FROM industry_panel
  WHERE ppp IS NOT NULL AND xr IS NOT NULL AND capital IS NOT NULL AND output IS NOT NULL
    AND profit IS NOT NULL AND lab IS NOT NULL AND go IS NOT NULL AND ii IS NOT NULL
    AND emp IS NOT NULL AND h_empe IS NOT NULL AND ocr IS NOT NULL AND ps IS NOT NULL
    AND rop IS NOT NULL AND capital <> 0)"""

INDUSTRY_PANEL_SQL = "WITH " + INDUSTRY_PANEL_CTE + "\nSELECT * FROM industry_panel"

GLOBAL_RATE_FROM_INDUSTRIES_SQL = "WITH " + INDUSTRY_PANEL_CTE + f""",
conv AS (
  SELECT countrycode, year, capital / NULLIF(ppp, 0) AS capital,
    output / NULLIF(ppp, 0) AS output, profit / NULLIF(ppp, 0) AS profit
  FROM industry_panel WHERE ppp IS NOT NULL AND year >= 1960),
r AS ({_ratios('conv')})
SELECT year, rop, ps, ocr, (SELECT count(DISTINCT countrycode) FROM conv)::BIGINT AS n_countries
FROM r"""

COUNTRY_RATE_FROM_INDUSTRIES_SQL = "WITH " + INDUSTRY_PANEL_CTE + f""",
s AS (
  SELECT country, year, {_strict('capital')} AS capital, {_strict('profit')} AS profit,
    {_strict('output')} AS output
  FROM industry_panel WHERE year >= 1960 GROUP BY country, year)
SELECT country, year, capital, profit, output, output / NULLIF(capital, 0) AS ocr,
  profit / NULLIF(output, 0) AS ps,
  100 * (output / NULLIF(capital, 0)) * (profit / NULLIF(output, 0)) AS rop
FROM s"""

INDUSTRY_GLOBAL_RATE_SQL = "WITH " + INDUSTRY_PANEL_CTE + f""",
conv AS (
  SELECT countrycode, description, year, capital / NULLIF(ppp, 0) AS capital,
    output / NULLIF(ppp, 0) AS output, profit / NULLIF(ppp, 0) AS profit
  FROM complete WHERE year >= 2000),
r AS ({_ratios('conv', 'description')}),
n AS (SELECT description, count(DISTINCT countrycode) AS n FROM conv GROUP BY 1)
SELECT r.description, year, rop, ps, ocr, n.n::BIGINT AS n_countries
FROM r JOIN n ON n.description = r.description"""

INDUSTRY_COUNTRY_SERIES_SQL = "WITH " + INDUSTRY_PANEL_CTE + """
SELECT countrycode, country, code, description, year, ocr, ps, rop
FROM complete WHERE year >= 2000"""

INDUSTRY_LIST_SQL = "WITH " + INDUSTRY_PANEL_CTE + """
SELECT (row_number() OVER (ORDER BY description COLLATE "binary"))::INTEGER AS position,
  description
FROM (SELECT DISTINCT description FROM industry_panel WHERE description IS NOT NULL) d"""

PANEL_COVERAGE_SQL = "WITH " + COUNTRY_PANEL_CTE + ",\n" + INDUSTRY_PANEL_CTE.replace(
    LOOKUPS_SQL + ",", "") + """
SELECT d.country, true AS in_country_panel,
  d.country IN (SELECT country FROM industry_panel) AS in_industry_panel
FROM (SELECT DISTINCT country FROM country_panel) d"""
