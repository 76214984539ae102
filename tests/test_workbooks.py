"""Workbooks as a data source, on small files written by the tests."""

from __future__ import annotations

import cProfile
import datetime
import io
import pstats
import tracemalloc
import zipfile

import pytest
from pyspark.sql import types as T

from profitlens.sources import workbooks
from profitlens.sources.workbooks import read_workbooks, sheet_batches

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATION = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
BOOK = f"""<workbook {MAIN} xmlns:r="{RELATION}"><sheets><sheet name="Notes" sheetId="1" r:id="rId1"/>
<sheet name="Data &amp; more" sheetId="2" r:id="rId2"/></sheets></workbook>"""
LINKS = """<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId2" Target="worksheets/sheet2.xml"/><Relationship Id="rId1" Target="/xl/worksheets/sheet1.xml"/>
</Relationships>"""
TYPES = {"code": "string", "2000": "double", "n": "int", "when": "timestamp", "absent": "string"}


def write(file, data: str, shared: list[str] = ()) -> None:
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", BOOK)
        z.writestr("xl/_rels/workbook.xml.rels", LINKS)
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{data}</sheetData></worksheet>")
        if shared:
            items = "".join(f"<si>{s}</si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{items}</sst>")


@pytest.fixture
def folder(tmp_path):
    """Two workbooks made up for the test, with different columns, gaps and odd cells."""
    (tmp_path / "more").mkdir()
    write(tmp_path / "a.xlsx", """
        <row r="1"><c r="A1" t="inlineStr"><is><t>Some title</t></is></c></row>
        <row r="4"><c r="A4" t="s"><v>0</v></c><c r="B4"><v>2000</v></c><c r="C4" t="s"><v>1</v></c>
            <c r="D4" t="inlineStr"><is><t>when</t></is></c></row>
        <row r="5"><c r="A5" t="s"><v>2</v></c><c r="B5"><v>0.30000000000000004</v></c><c r="C5"><v>7.0</v></c>
            <c r="D5"><v>44621.5</v></c></row>
        <row r="6"></row>
        <row r="9"><c r="B9" t="inlineStr"><is><t>NA</t></is></c><c r="C9" t="e"><v>#REF!</v></c>
            <c r="D9" t="inlineStr"><is><t>2022-03-01T01:02:03.000004+01:00</t></is></c></row>""",
          ["<t>code</t>", "<t>n</t>", "<r><t xml:space='preserve'> rich </t></r><r><t>te_x000D_xt</t></r>"])
    write(tmp_path / "more" / "b.xlsx", """
        <row/><row/><row/>
        <row><c><v>2000.0</v></c><c t="inlineStr"><is><t>extra</t></is></c><c t="inlineStr"><is><t>code</t></is></c></row>
        <row><c><v>1E-3</v></c><c><v>5</v></c><c><v>12</v></c></row>""")
    (tmp_path / "~$a.xlsx").write_bytes(b"a lock file")
    return tmp_path


def test_columns_are_found_by_name_in_every_workbook(spark, folder):
    utc = datetime.timezone.utc
    first = [(" rich te\rxt", 0.1 + 0.2, 7, datetime.datetime(2022, 3, 1, 12, tzinfo=utc), None),
             (None, None, None, datetime.datetime(2022, 3, 1, 0, 2, 3, 4, tzinfo=utc), None)]
    second = [("12", 0.001, None, None, None)]

    def rows(paths, **options):
        df = read_workbooks(spark, paths, "Data & more", TYPES, skip_rows=1, **options)
        return sorted(((r[0], r[1], r[2], r[3] and r[3].replace(tzinfo=None), r[4]) for r in df.collect()), key=str)

    def plain(expected):
        return sorted(((r[0], r[1], r[2], r[3] and r[3].replace(tzinfo=None), r[4]) for r in expected), key=str)

    assert rows(str(folder)) == rows(f"file://{folder}") == plain(first + second)
    assert rows(f"{folder}/a*.xlsx") == rows([f"{folder}/a.xlsx"]) == plain(first)
    assert rows([f"{folder}/more", f"{folder}/a.xlsx"]) == plain(first + second)
    assert rows(f"{folder}/more", first_columns=1) == plain([(None, 0.001, None, None, None)])
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "[ab].xlsx").load(str(folder))
    assert rows(contents) == plain(first + second)


def test_the_source_works_as_a_plain_format(spark, folder):
    read_workbooks(spark, str(folder), "Notes", TYPES)  # makes the format known to the session
    reader = spark.read.format("workbook").schema("code string")
    assert reader.option("sheet", "Data & more").option("skipRows", 3).load(str(folder)).count() == 3
    assert reader.option("sheet", "Notes").load(str(folder)).count() == 0
    assert reader.option("sheet", "nowhere").load(str(folder)).count() == 0
    for wrong in (reader, reader.schema("code binary").option("sheet", "Notes")):
        with pytest.raises(Exception, match="sheet|type"):
            wrong.load(str(folder)).count()
    with pytest.raises(Exception, match="no workbooks"):
        read_workbooks(spark, f"{folder}/z*.xlsx", "Notes", TYPES).count()


@pytest.mark.parametrize("block", [1, 7, 100, 1 << 20])
def test_rows_may_begin_and_end_in_any_block(monkeypatch, block):
    file = io.BytesIO()
    write(file, """<row r="2"><c r="AB2" t="s"><v>1</v></c><c><v>2</v></c></row><row r="3"/>
        <row r="7"><c r="A7" t="inlineStr"><is><t>x &amp; y</t></is></c><c r="B7" t="s"><v>0</v></c></row>""",
          ["<t>first</t>", "<r><t>sec</t></r><r><t>ond</t></r>"])
    monkeypatch.setattr(workbooks, "BLOCK_BYTES", block)
    rows = list(workbooks.Workbook(file).rows("Data & more"))
    assert rows == [(2, {27: "second", 28: "2"}), (7, {0: "x & y", 1: "first"})]


def test_a_sheet_of_a_million_rows_needs_little_memory():
    file, rows = io.BytesIO(), 1_000_000
    body = "".join(f"<row><c><v>{i}</v></c></row>" for i in range(rows))
    write(file, "<row><c><v>2000</v></c></row>" + body)
    del body
    tracemalloc.start()
    found = total = 0
    for batch in sheet_batches(file, T.StructType.fromDDL("`2000` double"), "Data & more"):
        found, total = found + batch.num_rows, total + batch.column(0)[-1].as_py()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == rows and total > 0
    assert peak < 20_000_000


# Cells made up for the test, in the forms that spreadsheet programs write.
PLAIN = """<row r="2" spans="1:3"><c r="A2" s="12" t="s"><v>1</v></c><c r="B2" s="3"/><c r="C2"><v>1.5</v></c></row>\
<row r="3"/><row r="4"></row><row r="5"><c r="A5" t="str"/><c r="B5" t="str"></c></row>\
<row r="8"><c r="Z8" t="inlineStr"><is><t xml:space="preserve"> x &amp; _x000D_y </t></is></c>\
<c r="AA8" t="str"><f>A1&amp;"_x0041_"</f><v>_x0041_&#10;&lt;</v></c><c r="ABC8" t="e"><v>#N/A</v></c>\
<c r="ABD8" t="b"><f t="shared" si="0"/><v>1</v></c></row>"""
PLAIN_ROWS = [(2, {0: "second", 2: "1.5"}), (8, {25: " x & \ry ", 26: "_x0041_\n<", 731: "1"})]


@pytest.mark.parametrize("block", [1, 10, 1 << 16])
@pytest.mark.parametrize("more, found", [
    ("", []), ("<row><c><v>7</v></c></row>", [(9, {0: "7"})]),
    ('<!-- </row> <c r="A1"> --><row r="9"><c r="B9" t="inlineStr"><is><r><t>a></t></r><r><t>b</t></r></is></c></row>',
     [(9, {1: "a>b"})])])
def test_plain_rows_and_others_are_read_alike(monkeypatch, block, more, found):
    monkeypatch.setattr(workbooks, "BLOCK_BYTES", block)
    for start in ("", "<!-- not plain -->"):
        file = io.BytesIO()
        write(file, start + PLAIN + more, ["<t>first</t>", "<t>second</t>"])
        assert list(workbooks.Workbook(file).rows("Data & more")) == PLAIN_ROWS + found


def test_a_plain_sheet_takes_no_python_call_for_each_cell():
    file, rows, years = io.BytesIO(), 2000, range(2000, 2015)
    letters = "ABCDEFGHIJKLMNO"
    head = "".join(f'<c r="{c}1"><v>{y}</v></c>' for c, y in zip(letters, years))
    write(file, f'<row r="1">{head}</row>' + "".join(
        f'<row r="{r}">' + "".join(f'<c r="{c}{r}"><v>{r}.25</v></c>' for c in letters) + "</row>"
        for r in range(2, rows + 2)))
    schema = T.StructType([T.StructField(str(y), T.DoubleType()) for y in years])
    profile = cProfile.Profile()
    batches = profile.runcall(lambda: list(sheet_batches(file, schema, "Data & more")))
    assert sum(batch.num_rows for batch in batches) == rows
    assert batches[-1].column(14)[-1].as_py() == rows + 1.25
    assert pstats.Stats(profile).total_calls < rows * len(years) / 3
