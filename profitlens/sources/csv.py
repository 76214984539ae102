"""Comma-separated files: reading raw inputs by column name and writing result downloads.

Downloads are folders of part files with a header line, ``NA`` for missing numbers, nothing for
missing text and RFC 4180 quoting (a quote inside a value is doubled). Text survives a round trip
exactly: commas, quotes, accents, edge spaces, the empty string and the word ``NA``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from profitlens.sources.files import open_location

MISSING = "NA"
GROUP = "group_digest"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A value that no file holds: an empty field is then missing, and a quoted empty one is empty text.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def _typed(name: str, kind: str) -> Column:
    """The text column ``name`` as ``kind``; in other columns than text, ``NA`` is missing."""
    if kind == "string":
        return F.col(name)
    return F.when(F.col(name) != MISSING, F.col(name)).try_cast(kind).alias(name)


def read_csv_by_name(spark: SparkSession, path: str | list[str], types: dict[str, str],
                     multi_line: bool = False) -> DataFrame:
    """Columns ``types`` (name to Spark type) of headed CSV files, picked by name in each file.

    Every column is read as text and cast afterwards: an explicit CSV schema binds by position,
    so a wider file would silently fill the wrong columns. Values that do not parse become NULL;
    a UTF-8 byte-order mark is removed by the reader. The files of one call share a column order.
    ``multi_line`` allows line breaks within values, at the price of one task per file.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).csv(path)
    return raw.select(*[_typed(name, kind) for name, kind in types.items()])


def group_digest(value: Column | str) -> Column:
    """The name of the sub-folder that holds the rows of one group: short whatever the value."""
    return F.sha2(F.coalesce(value, F.lit("")), 256)


def _write_group_files(rows: DataFrame, path: str) -> bool:
    """One file for each value of ``GROUP``, in a sub-folder as Spark's writer names it.

    The tasks open the files themselves: with small groups, nearly all time goes into opening files, and
    Spark's writer needs many times as long for each. A repeated task writes the same files again, and
    ``_SUCCESS`` marks a complete folder. False if only Spark can write to the location of ``path``.
    """
    spark = rows.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    where = files.makeQualified(hadoop.Path(path)).toString()
    try:
        open_location(where)
    except (pa.ArrowInvalid, OSError):
        return False
    if files.exists(hadoop.Path(path)):
        raise AnalysisException(f"path {where} already exists")
    files.mkdirs(hadoop.Path(path))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_location(where)
        for batch in batches:
            for group, text in zip(batch[GROUP], batch["text"]):
                system.create_dir(f"{root}/{GROUP}={group}")
                with system.open_output_stream(f"{root}/{GROUP}={group}/part-00000.csv") as file:
                    file.write(text.encode())
            yield batch[[GROUP]]

    names = [c for c in rows.columns if c != GROUP]
    header = F.to_csv(F.struct(*[F.lit(c).alias(c) for c in names]), CSV_OPTIONS)
    lines = rows.select(GROUP, F.to_csv(F.struct(*names), CSV_OPTIONS).alias("line"))
    texts = lines.groupBy(GROUP).agg(F.collect_list("line").alias("lines")).select(
        GROUP, F.concat_ws("\n", header, "lines", F.lit("")).alias("text"))
    texts.mapInPandas(write, f"{GROUP} string").write.format("noop").mode("overwrite").save()
    files.create(hadoop.Path(f"{path}/_SUCCESS")).close()
    return True


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              group_by: str | None = None) -> None:
    """Write ``df`` as a CSV folder at ``path`` (which must not exist yet).

    With ``partition_by``, each value gets its own sub-folder, so one group's rows can be read
    without reading the others. ``group_by`` does the same for a text column whose values may be
    too long for a folder's name: the folder is named by a digest and the text stays in the file.
    The rows are first hash-partitioned by those columns, so each sub-folder gets one file rather
    than one per writing task; the downloads are yearly series, so a group holds at most one row
    per year and no task receives an outsized share.
    """
    parts = list(partition_by or [])
    rows = df.select(*[
        F.col(f.name) if isinstance(f.dataType, StringType) or f.name in parts
        else F.coalesce(F.col(f.name).cast("string"), F.lit(MISSING)).alias(f.name)
        for f in df.schema.fields])
    if group_by:
        rows, parts = rows.withColumn(GROUP, group_digest(F.col(group_by))), [*parts, GROUP]
    if parts:
        # With a given number of partitions, small series aren't merged into one writing task: the
        # time goes into opening files, one per group.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(tasks, *[F.col(c) for c in parts])
    if parts == [GROUP] and _write_group_files(rows, path):
        return
    writer = rows.write.mode("errorifexists").options(**CSV_OPTIONS)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             partition_by: list[str] | None = None, group_by: str | None = None) -> DataFrame:
    """A CSV folder written by :func:`write_csv`, with the column types of ``schema``."""
    parts = list(partition_by or [])
    texts = StructType([
        *[StructField(f.name, f.dataType if f.name in parts else StringType())
          for f in [*[f for f in schema.fields if f.name not in parts],
                    *[schema[c] for c in parts]]],
        *([StructField(GROUP, StringType())] if group_by else [])])
    rows = spark.read.options(**READ_OPTIONS).option("multiLine", "true").schema(texts).csv(path)
    return rows.select(*[F.col(f.name) if f.name in parts else _typed(f.name, f.dataType.simpleString())
                         for f in schema.fields])


def export_csv(spark: SparkSession, df: DataFrame, path: str,
               partition_by: list[str] | None = None, group_by: str | None = None) -> DataFrame:
    """Write ``df`` as CSV and return the written folder read back with ``df``'s schema."""
    write_csv(df, path, partition_by, group_by)
    return read_csv(spark, path, df.schema, partition_by, group_by)
