"""Both panels from the files as they are delivered: account workbooks and lookup files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.plans.country_panel import country_panel
from profitlens.plans.industry_panel import industry_panel
from profitlens.sources import lookups, workbooks
from profitlens.sources.lookup_files import CLASS_TYPES, RATE_TYPES, read_folders
from profitlens.sources.tables import write_and_read_back

SHARED_COLUMNS = ["panel", "countrycode", "country", "code", "description", "year", "capital", "output",
                  "profit", "ocr", "ps", "rop", "ppp", "xr"]


@dataclass(frozen=True)
class SourceFiles:
    """Where the deliveries lie. Each table may be spread over many files."""

    country_accounts: workbooks.Workbooks
    industry_accounts: workbooks.Workbooks
    industry_names: workbooks.Workbooks
    exchange_rates: list[str]
    parities: list[str]
    income_classes: list[str]


def store_panels(spark: SparkSession, files: SourceFiles, path: str) -> tuple[DataFrame, DataFrame]:
    """Build both panels from ``files`` and store them below ``path``, a new folder.

    The lookups are stored first: both panels use them, and the files are then read once.
    """
    def rates(folders: list[str], prepare, name: str) -> DataFrame:
        return write_and_read_back(spark, prepare(read_folders(spark, folders, RATE_TYPES)), f"{path}/{name}")

    parities = rates(files.parities, lookups.parities, "parities")
    exchange = rates(files.exchange_rates, lookups.exchange_rates, "exchange_rates")
    classes = lookups.income_classes(read_folders(spark, files.income_classes, CLASS_TYPES))
    country = country_panel(workbooks.country_accounts_from_workbooks(spark, files.country_accounts),
                            classes, parities, exchange)
    industry = industry_panel(workbooks.industry_accounts_from_workbooks(spark, files.industry_accounts),
                              workbooks.industry_names_from_workbooks(spark, files.industry_names),
                              parities, exchange)
    return (write_and_read_back(spark, country, f"{path}/country_panel"),
            write_and_read_back(spark, industry, f"{path}/industry_panel"))


def side_by_side(country: DataFrame, industry: DataFrame) -> DataFrame:
    """All rows of both panels in the columns they share; country rows name no industry."""
    rows = country.withColumns({"panel": F.lit("country"), "code": F.lit(""), "description": F.lit("")})
    return rows.select(*SHARED_COLUMNS).union(
        industry.withColumn("panel", F.lit("industry")).select(*SHARED_COLUMNS))
