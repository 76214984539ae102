"""Loading the raw tables of a data folder and preparing the shared inputs of every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens.plans.country_panel import country_panel
from profitlens.plans.industry_panel import VARIABLES, industry_panel
from profitlens.sources import lookups
from profitlens.sources.tables import (
    COUNTRY_ACCOUNTS,
    FX_RATES,
    INCOME_CLASSES,
    INDUSTRY_ACCOUNTS,
    INDUSTRY_NAMES,
    PPP_RATES,
    read_table,
)


def exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.exchange_rates(read_table(spark, folder, FX_RATES))


def parities(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.parities(read_table(spark, folder, PPP_RATES))


def income_classes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.income_classes(read_table(spark, folder, INCOME_CLASSES))


def country_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_ACCOUNTS)


def country_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    """What the country panel is built from: accounts, income classes, parities, exchange rates."""
    return (
        country_accounts(spark, folder),
        income_classes(spark, folder),
        parities(spark, folder),
        exchange_rates(spark, folder),
    )


def country_panel_of(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel of the tables in ``folder``, as a lazy plan."""
    return country_panel(*country_inputs(spark, folder))


def industry_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, ...]:
    """What the industry panel is built from: accounts, economy names, parities, exchange rates."""
    return (
        read_table(spark, folder, INDUSTRY_ACCOUNTS),
        read_table(spark, folder, INDUSTRY_NAMES),
        parities(spark, folder),
        exchange_rates(spark, folder),
    )


def industry_panel_of(spark: SparkSession, folder: str,
                      variables: dict[str, str] = VARIABLES) -> DataFrame:
    """The industry panel of the tables in ``folder``, as a lazy plan."""
    return industry_panel(*industry_inputs(spark, folder), variables=variables)
