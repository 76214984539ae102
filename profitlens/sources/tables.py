"""Reading the raw input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder. Columns are always
selected by name afterwards, so the scan reads only what a job uses and files carrying extra
columns still work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTRY_ACCOUNTS = "country_accounts"
INDUSTRY_ACCOUNTS = "industry_accounts"
INDUSTRY_NAMES = "industry_names"
FX_RATES = "fx_rates"
PPP_RATES = "ppp_rates"
INCOME_CLASSES = "income_classes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``; the folder must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str,
                        partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, with the columns of ``df``.

    Writing cuts the lineage: later queries read the stored rows instead of recomputing them,
    and a lost executor no longer forces a rebuild from the raw inputs.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
