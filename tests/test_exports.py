"""CSV files: awkward text, long group values, files wider than needed, byte-order marks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profitlens.sources.csv import GROUP, export_csv, group_digest, read_csv_by_name

# Made up for the test: the word NA, missing and empty text, and a description far longer than a
# folder's name may be, with accents, slashes and quotes.
LONG = 'Fabrication d\'équipements électriques / "électroniques", été %: ' * 6
ROWS = [("NA", 1, 1.5), (None, 2, None), ("", 3, -0.0), (LONG, 4, 0.1 + 0.2), ("  x,\ny ", 5, 1e-300)]


def test_text_survives_exactly(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "name string, year int, value double")
    back = export_csv(spark, df, str(tmp_path / "plain")).collect()
    assert sorted(map(tuple, back), key=lambda r: r[1]) == ROWS
    assert "NA" in "".join(f.read_text() for f in (tmp_path / "plain").glob("*.csv"))


def test_one_group_with_a_long_name_is_readable_alone(spark, tmp_path):
    df = spark.createDataFrame(ROWS[3:], "name string, year int, value double")
    path = str(tmp_path / "grouped")
    assert sorted(map(tuple, export_csv(spark, df, path, group_by="name").collect()),
                  key=lambda r: r[1]) == ROWS[3:]
    digest = spark.range(1).select(group_digest(F.lit(LONG))).first()[0]
    alone = spark.read.options(header=True, escape='"').csv(f"{path}/{GROUP}={digest}")
    assert [r["name"] for r in alone.collect()] == [LONG]


def test_every_group_gets_one_file_without_a_spark_writer_for_each(spark, tmp_path):
    df = spark.createDataFrame(ROWS + [("NA", 6, None)], "name string, year int, value double")
    path = tmp_path / "groups"
    back = export_csv(spark, df, str(path), group_by="name").collect()
    assert sorted(map(tuple, back), key=lambda r: r[1]) == ROWS + [("NA", 6, None)]
    # Missing and empty text share a folder. Names with the attempt that wrote them would leave two files
    # of a group if its task was repeated.
    files = [f.name for f in path.glob("*/*") if not f.name.startswith(".")]
    assert files == ["part-00000.csv"] * 4 and (path / "_SUCCESS").exists()
    with pytest.raises(Exception, match="already exists"):
        export_csv(spark, df, str(path), group_by="name")
    assert export_csv(spark, df.limit(0), str(tmp_path / "none"), group_by="name").count() == 0


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿other,Value,LOCATION\nx,1.5,AAA\ny,NA,NA\nz,text,\n", "utf-8")
    found = read_csv_by_name(spark, str(tmp_path / "a.csv"), {"LOCATION": "string", "Value": "double"})
    assert [tuple(r) for r in found.collect()] == [("AAA", 1.5), ("NA", None), (None, None)]
    first = read_csv_by_name(spark, str(tmp_path / "a.csv"), {"other": "string"})
    assert [r.other for r in first.collect()] == ["x", "y", "z"]


@pytest.mark.parametrize("multi_line, count", [(True, 1), (False, 2)])
def test_line_breaks_in_values_are_optional(spark, tmp_path, multi_line, count):
    (tmp_path / "b.csv").write_text('a\n"one\ntwo"\n', "utf-8")
    assert read_csv_by_name(spark, str(tmp_path / "b.csv"), {"a": "string"}, multi_line).count() == count
