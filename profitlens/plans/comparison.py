"""Comparing the two panels: coverage of names and rates side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def panel_source_comparison(country_series: DataFrame, industry_series: DataFrame) -> DataFrame:
    """Per country name and year: the country panel's stored ratios beside the industry sums.

    ``country_series`` has ``countrycode, country, year, ocr, ps, rop`` (stored ratios);
    ``industry_series`` has ``country, year, ocr, ps, rop`` (sums over industries). Only pairs
    found in both are kept, and names that belong to more than one code are left out, since
    they cannot be matched to one economy.
    """
    ambiguous = (
        country_series.groupBy("country")
        .agg(F.count_distinct("countrycode").alias("_codes"))
        .where(F.col("_codes") > 1)
        .select("country")
    )
    left = country_series.join(ambiguous, "country", "left_anti").select(
        "country", "year",
        F.col("ocr").alias("ocr_country"), F.col("ps").alias("ps_country"),
        F.col("rop").alias("rop_country"),
    )
    right = industry_series.select(
        "country", "year",
        F.col("ocr").alias("ocr_industry"), F.col("ps").alias("ps_industry"),
        F.col("rop").alias("rop_industry"),
    )
    return left.join(right, ["country", "year"], "inner")
