"""Building the lookup tables from delivered CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from profitlens.config import new_output_dir
from profitlens.sources import lookups
from profitlens.sources.csv import read_csv_by_name
from profitlens.sources.tables import write_and_read_back

RATE_TYPES = {"LOCATION": "string", "TIME": "int", "Value": "double"}
CLASS_TYPES = {"countrycode": "string", "country": "string", "wb_income_group": "string",
               "region": "string"}


def read_folders(spark: SparkSession, folders: list[str], types: dict[str, str]) -> DataFrame:
    """All files of ``folders``; each folder may have its own column order."""
    return reduce(DataFrame.union, [read_csv_by_name(spark, f, types, multi_line=True) for f in folders])


def lookups_from_csv(spark: SparkSession, exchange: list[str], parity: list[str],
                     classes: list[str]) -> DataFrame:
    """Write the three lookup tables from folders of CSV files and return them side by side.

    One row per ``countrycode, year`` of either rate: ``xr`` and ``ppp``, null where a lookup has
    no such row, and the economy's ``wb_income_group``. The lookups' own checks apply: a key with
    two different values fails.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        return write_and_read_back(spark, table, new_output_dir(spark, name))

    xr = stored(lookups.exchange_rates(read_folders(spark, exchange, RATE_TYPES)), "exchange_rates")
    ppp = stored(lookups.parities(read_folders(spark, parity, RATE_TYPES)), "parities")
    groups = stored(lookups.income_classes(read_folders(spark, classes, CLASS_TYPES)), "income_classes")
    return (xr.join(ppp, ["countrycode", "year"], "full").join(groups, "countrycode", "left")
            .select("countrycode", "year", "xr", "ppp", "wb_income_group"))
