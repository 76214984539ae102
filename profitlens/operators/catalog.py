"""Catalogue operators: the selectable values of a panel and which panel holds which name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_values(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Distinct non-NULL values of ``column`` numbered 1..k in ascending binary order.

    Spark compares strings by their UTF-8 bytes, which is Unicode code-point order, not locale
    order. The numbering is distributed: the values are range-partitioned and sorted, each
    range partition numbers its own values, and a table with one row per partition supplies
    each partition's offset. No task sees more than its own range.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = values.repartitionByRange(F.col(column)).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(column))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_local")).cast("int").alias(position), column
    )


def coverage(primary: DataFrame, other: DataFrame, column: str = "country",
             in_primary: str = "in_country_panel", in_other: str = "in_industry_panel") -> DataFrame:
    """For each distinct ``column`` value of ``primary``: whether ``other`` holds it as well.

    Values only in ``other`` are not listed. Names are compared exactly.
    """
    names = primary.select(column).where(F.col(column).isNotNull()).distinct()
    found = other.select(column).where(F.col(column).isNotNull()).distinct().withColumn(
        "_found", F.lit(True)
    )
    return names.join(found, column, "left").select(
        column, F.lit(True).alias(in_primary), F.col("_found").isNotNull().alias(in_other)
    )


def availability(spark: SparkSession, requested: list[str], panel: DataFrame,
                 column: str = "country", out: str = "available") -> DataFrame:
    """One row per requested name: whether it occurs exactly as a ``column`` value of ``panel``."""
    asked = spark.createDataFrame([(name,) for name in requested], f"{column} string")
    found = panel.select(column).distinct().withColumn("_found", F.lit(True))
    return asked.join(found, column, "left").select(
        column, F.col("_found").isNotNull().alias(out)
    )
