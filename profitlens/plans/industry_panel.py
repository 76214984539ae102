"""The country-by-industry-by-year panel built from socio-economic accounts.

The accounts arrive wide: one row per (economy, industry, variable) with one column per year.
The panel wants one row per (economy, industry, year) with one column per variable. Instead of
melting every cell into its own row and pivoting back (two reshapes and a shuffle of 15x the
rows), the variables are pivoted by one grouped aggregate on the wide rows and the years are
then exploded locally, row by row. For a panel of all variables, the wide rows are shuffled once, by
economy and industry: the check for contradicting rows and the pivot both find the rows that they group
in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import clean_double
from profitlens.operators.measures import gross_ratios
from profitlens.sources.lookups import single_value_per_key

# Variables of the accounts and the panel columns they become.
VARIABLES = {
    "VA": "output",
    "CAP": "profit",
    "K": "capital",
    "LAB": "lab",
    "GO": "go",
    "II": "ii",
    "EMP": "emp",
    "H_EMPE": "h_empe",
}
# The variables behind the rate of profit and its parts.
AMOUNT_VARIABLES = {v: VARIABLES[v] for v in ("VA", "CAP", "K")}
YEARS = tuple(range(2000, 2015))
# Economies renamed to match the country panel, and economies left out (no parities).
RENAMES = {"GBR": "United Kingdom"}
EXCLUDED = ("TWN",)
ACCOUNT_KEYS = ["country", "code", "variable"]
PANEL_KEYS = ["countrycode", "code", "description", "year"]
PANEL_COLUMNS = ["countrycode", "country", "code", "description", "year", "ppp", "xr",
                 "capital", "output", "profit", "lab", "go", "ii", "emp", "h_empe",
                 "ocr", "ps", "rop"]


def year_column(year: int) -> str:
    return f"y{year}"


def raw_industry_accounts(raw: DataFrame, years=YEARS) -> DataFrame:
    """The key, description and year columns by name, with doubles cleaned of NaN."""
    return raw.select(
        *[F.col(c).cast("string") for c in ["country", "code", "variable", "description"]],
        *[clean_double(year_column(y)).alias(year_column(y)) for y in years],
    )


def gathered_accounts(raw: DataFrame, years=YEARS) -> DataFrame:
    """The rows of each economy's industry in one partition, most exact copies merged.

    Collecting them as a set, unlike a plain repartition, merges copies before the shuffle, so a row that
    is delivered many times doesn't fill a task. An industry has one row per variable, a short set.
    """
    rows = raw_industry_accounts(raw, years)
    keys = ["country", "code"]
    others = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.collect_set(others).alias("_rows")).select(*keys, F.inline("_rows"))


def distinct_accounts(raw: DataFrame, years=YEARS, excluded=()) -> DataFrame:
    """One row per (country, code, variable); exact repeats collapse, differing rows fail.

    The smallest and largest full row of each key are computed in one partial aggregate;
    a key is valid when they are equal. Economies in ``excluded`` are checked like all others and
    then dropped; the condition reads the checked row, so Spark can't move it ahead of the check.
    """
    values = ["description", *[year_column(y) for y in years]]
    rows = raw_industry_accounts(raw, years)
    grouped = rows.groupBy(*ACCOUNT_KEYS).agg(
        F.min(F.struct(*values)).alias("_lo"), F.max(F.struct(*values)).alias("_hi")
    )
    message = F.concat(
        F.lit("two different industry-account rows for "),
        F.to_json(F.struct(*[F.col(k) for k in ACCOUNT_KEYS])),
    )
    checked = grouped.select(
        *ACCOUNT_KEYS,
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_hi"))
        .otherwise(F.raise_error(message))
        .alias("_row"),
    )
    if excluded:
        checked = checked.where(F.when(F.col("_row").isNotNull(),
                                       ~F.col("country").isin(list(excluded))))
    return checked.select(*ACCOUNT_KEYS, *[F.col(f"_row.{c}").alias(c) for c in values])


def economy_names(names: DataFrame, renames: dict[str, str] = RENAMES) -> DataFrame:
    """``countrycode, country`` from the notes sheet, with the panel's renames applied."""
    renamed = F.col("Name")
    for code, name in renames.items():
        renamed = F.when(F.col("Acronym") == F.lit(code), F.lit(name)).otherwise(renamed)
    prepared = names.select(F.col("Acronym").alias("countrycode"), renamed.alias("country"))
    return single_value_per_key(prepared, ["countrycode"], "country", "economy names")


def named_accounts(raw: DataFrame, names: DataFrame, years=YEARS, excluded=EXCLUDED,
                   renames: dict[str, str] = RENAMES) -> DataFrame:
    """Distinct account rows of named, not excluded economies, keyed by ``countrycode``."""
    rows = distinct_accounts(raw, years, excluded).withColumnRenamed("country", "countrycode")
    return rows.join(economy_names(names, renames), "countrycode", "inner")


def pivot_years(named: DataFrame, years=YEARS, variables: dict[str, str] = VARIABLES) -> DataFrame:
    """One row per (economy, industry, year) with one column per variable, NULL where absent.

    Industries that report none of ``variables`` keep their rows, with NULL in every column.
    """
    ids = ["countrycode", "country", "code", "description"]
    cells = {
        (var, y): F.max(F.when(F.col("variable") == F.lit(var), F.col(year_column(y))))
        for var in variables
        for y in years
    }
    wide = named.groupBy(*ids).agg(
        *[cell.alias(f"_{var}_{y}") for (var, y), cell in cells.items()]
    )
    per_year = F.array(
        *[
            F.struct(
                F.lit(y).alias("year"),
                *[F.col(f"_{var}_{y}").alias(column) for var, column in variables.items()],
            )
            for y in years
        ]
    )
    return wide.select(*ids, F.inline(per_year))


def _panel_pairs(accounts: DataFrame, names: DataFrame, parities: DataFrame, rates: DataFrame,
                 columns: dict[str, str], years, excluded) -> DataFrame:
    """Distinct account ``columns`` (by new name) of the panel's economies, with ``country``.

    An economy is in the panel if it is named, not excluded, and has both rates in one of ``years``.
    No yearly amount is read.
    """
    pairs = accounts.select(*[F.col(c).cast("string").alias(name) for name, c in columns.items()]).distinct()
    if excluded:
        pairs = pairs.where(~F.col("countrycode").isin(list(excluded)))
    within = F.col("year").between(min(years), max(years))
    rated = parities.where(within).select("countrycode", "year").join(
        rates.where(within).select("countrycode", "year"), ["countrycode", "year"]
    ).select("countrycode").distinct()
    return pairs.join(rated, "countrycode", "left_semi").join(economy_names(names), "countrycode")


def industry_members(accounts: DataFrame, names: DataFrame, parities: DataFrame,
                     rates: DataFrame, years=YEARS, excluded=EXCLUDED) -> DataFrame:
    """The distinct ``country, description`` pairs of the panel, without building it."""
    columns = {"countrycode": "country", "description": "description"}
    return _panel_pairs(accounts, names, parities, rates, columns, years, excluded).select(
        "country", "description").distinct()


def industry_economies(accounts: DataFrame, names: DataFrame, parities: DataFrame,
                       rates: DataFrame, years=YEARS, excluded=EXCLUDED) -> DataFrame:
    """The distinct ``countrycode, country`` pairs of the panel, without building it."""
    return _panel_pairs(accounts, names, parities, rates, {"countrycode": "country"}, years,
                        excluded).select("countrycode", "country")


def industry_panel(accounts: DataFrame, names: DataFrame, parities: DataFrame,
                   rates: DataFrame, years=YEARS,
                   variables: dict[str, str] = VARIABLES) -> DataFrame:
    """The industry panel: one row per (countrycode, code, description, year).

    A (countrycode, year) needs a parity row (even zero or missing) and an exchange-rate row.
    ``output`` is value added, ``profit`` capital compensation, ``capital`` the capital stock;
    the ratios are gross: no depreciation is netted. ``variables`` names what a caller needs,
    output, profit and capital at least; columns of other variables are left out.
    """
    # With fewer variables, little is left to shuffle for the pivot. Those panels are summed up over
    # industries, and the last digits of such sums depend on the order of the rows: it stays as it is.
    if set(variables) == set(VARIABLES):
        accounts = gathered_accounts(accounts, years)
    rows = pivot_years(named_accounts(accounts, names, years), years, variables)
    with_rates = rows.join(parities, ["countrycode", "year"], "inner").join(
        rates, ["countrycode", "year"], "inner"
    )
    missing = set(VARIABLES.values()) - set(variables.values())
    return gross_ratios(with_rates).select(*[c for c in PANEL_COLUMNS if c not in missing])
