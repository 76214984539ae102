"""Spreadsheet workbooks (``.xlsx``) as a Spark data source.

``spark.read.format("workbook")`` reads one sheet of any number of workbooks; each workbook is a task.
A sheet is unpacked and parsed while its rows are handed on, so a task holds a few thousand of them,
besides the texts that the workbook keeps apart from its sheets. Sheets written the way spreadsheet
programs do it are taken apart by Arrow, many cells at a time; an XML parser reads all others. Columns are found by their header in
each workbook: their order, and columns nobody asked for, don't matter.

Tasks open workbooks through Arrow's file systems (local and shared folders, HDFS, S3 and others). For a
store that only Spark can read, load the files with ``spark.read.format("binaryFile")`` and pass that
table to the functions below instead of a path.
"""

from __future__ import annotations

import datetime
import fnmatch
import json
import posixpath
import re
import zipfile
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from io import BytesIO
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from profitlens.sources.files import open_location

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL, _VALUE, _PIECE = f"{_MAIN}c", f"{_MAIN}v", f"{_MAIN}t"
# How workbooks write characters that XML can't hold.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_WILDCARD = re.compile(r"[*?\[]")
#: Day zero of the dates that workbooks store as numbers.
DAY_ZERO = datetime.datetime(1899, 12, 30, tzinfo=datetime.timezone.utc)
BATCH_ROWS = 5000
BLOCK_BYTES = 1 << 16
# So many blocks of plainly written rows are taken apart at once.
PLAIN_BLOCKS = 16

# How spreadsheet programs write a sheet up to its first row, the start of a row (after rows without cells),
# and a cell after "<c ". None of them matches comments, other encodings, or elements that aren't named.
_SHEET_START = re.compile(
    rb'(?:\xef\xbb\xbf)?(?:<\?xml version="1.0"(?: encoding="(?:UTF|utf)-8")?(?: standalone="yes")?\?>\s*)?'
    rb'<worksheet [^<>]*\bxmlns="' + re.escape(_MAIN[1:-1].encode()) + rb'"[^<>]*>[^!]*?<sheetData>')
_ROW_START = r'^(?:<row [^<>]*/>)*<row r="(?P<number>[0-9]+)"[^<>]*>$'
_PLAIN_CELL = (
    r'^r="[A-Z]{1,3}[0-9]+"(?: s="[0-9]+")?(?:(?: t="(?:[bdens]|str)")?(?:/>|></c>|'
    r'>(?:<f[^<>]*/>|<f[^<>]*>[^<>]*</f>)?<v>[^<>]*</v></c>)|'
    r' t="inlineStr"><is><t(?: xml:space="preserve")?>[^<>]*</t></is></c>)$')
# Where workbooks come from: paths, or a table with their ``content``.
Workbooks = str | list[str] | DataFrame


@cache
def _column_index(letters: str) -> int:
    """The place of a column such as ``AB``, from 0."""
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _text(node: ElementTree.Element) -> str:
    text = "".join(t.text or "" for t in node.iter(_PIECE))
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


@lru_cache(1000)
def _unescaped(text: str, inline: bool) -> str:
    """A cell's text as an XML parser gives it; only texts within cells hide characters that XML can't hold."""
    node = ElementTree.fromstring(f'<t xmlns="{_MAIN[1:-1]}">{text}</t>')
    return _text(node) if inline else node.text or ""


def _blocks(file: BinaryIO, at_once: int = 1) -> Iterator[bytes]:
    return iter(lambda: file.read(at_once * BLOCK_BYTES), b"")


def _elements(blocks: Iterator[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of an XML file, which lie at its top or one level below.

    The file is parsed block by block into a tree, from which finished elements are taken and removed.
    That is much faster than being told of every element, and the tree stays as small as a block.
    """
    tree = ElementTree.TreeBuilder()
    top = tree.start("top", {})
    parser = ElementTree.XMLParser(target=tree)
    for block in chain(blocks, [b""]):
        more = bool(block)
        if more:
            parser.feed(block)
        else:
            parser.close()
        for root in top:
            for parent in (root, *root):
                # The last element may go on in the next block.
                done = len(parent) - more
                if parent.tag != tag and done > 0 and parent[0].tag == tag:
                    yield from [node for node in parent[:done] if node.tag == tag]
                    del parent[:done]


class SharedTexts:
    """The texts that a workbook's cells refer to by number, packed without an object for each."""

    def __init__(self, nodes: Iterator[ElementTree.Element]):
        self.data, self.ends = bytearray(), array("q", [0])
        for node in nodes:
            self.data += _text(node).encode("utf-8", "surrogatepass")
            self.ends.append(len(self.data))

    def __getitem__(self, number: int) -> str:
        return self.data[self.ends[number]: self.ends[number + 1]].decode("utf-8", "surrogatepass")


class Cells(NamedTuple):
    """The filled cells of some consecutive rows."""

    #: The number of each row, from 1.
    numbers: np.ndarray
    #: For each cell: which of these rows it lies in, its place in the row, from 0, and its text.
    rows: np.ndarray
    places: np.ndarray
    texts: pa.StringArray

    def where(self, chosen: np.ndarray) -> Cells:
        return Cells(self.numbers, self.rows[chosen], self.places[chosen], self.texts.filter(pa.array(chosen)))


def _plain_cells(rows: bytes, shared: SharedTexts | None) -> Cells | None:
    """The cells of whole rows, the last without its end tag; None if any isn't written the usual way."""
    pieces = pc.split_pattern(pc.split_pattern(pa.array([rows], pa.string()), "</row>").flatten(), "<c ")
    firsts = pieces.offsets.to_numpy()[:-1]
    found = pieces.flatten()
    heads = pc.extract_regex(found.take(pa.array(firsts)), _ROW_START)
    is_cell = np.ones(len(found), bool)
    is_cell[firsts] = False
    cells = found.filter(pa.array(is_cell))
    if heads.null_count or not pc.all(pc.match_substring_regex(cells, _PLAIN_CELL), min_count=0).as_py():
        return None
    numbers = heads.field("number").cast(pa.int64()).to_numpy()
    of = pc.list_parent_indices(pieces).to_numpy()[is_cell]
    if not len(cells):
        return Cells(numbers, of, of, cells)

    # All cells have one of the forms above, so that their parts lie at known distances from tags.
    data = np.frombuffer(cells.buffers()[2], np.uint8)
    ends = np.frombuffer(cells.buffers()[1], np.int32)[: len(cells) + 1]
    begins, ends = ends[:-1], ends[1:]
    letters = [data[begins + i].astype(int) - ord("A") + 1 for i in (3, 4, 5)]
    places = letters[0]
    for letter in letters[1:]:
        places = np.where(letter > 0, places * 26 + letter, places)
    tag_ends = np.flatnonzero(data == ord(">"))
    kinds = data[tag_ends[np.searchsorted(tag_ends, begins)] - 2]
    closed = data[ends - 2] == ord("c")
    inline = closed & (data[ends - 6] == ord("s"))
    filled = np.flatnonzero((inline | closed & (data[ends - 6] == ord("v"))) & (kinds != ord("e")))
    inline, kinds = inline[filled], kinds[filled]
    text_ends = ends[filled] - np.where(inline, len("</t></is></c>"), len("</v></c>"))
    text_begins = tag_ends[np.searchsorted(tag_ends, text_ends) - 1] + 1
    # Every other text of this array is what lies between two cells' texts.
    cuts = np.stack([text_begins, text_ends], 1).astype(np.int32).ravel()
    texts = pa.StringArray.from_buffers(max(len(cuts) - 1, 0), pa.py_buffer(cuts), cells.buffers()[2]).take(
        pa.array(np.arange(0, len(cuts), 2)))

    # Texts that stand elsewhere or aren't written as they are.
    other = by_number = kinds == ord("s")
    if b"&" in rows or b"\r" in rows or b"_x" in rows:
        other = other | pc.match_substring_regex(texts, "[&\r]|_x").to_numpy(zero_copy_only=False)
    if other.any():
        meant = [shared[int(text)] if number else _unescaped(text, within) for text, number, within in zip(
            texts.filter(pa.array(other)).to_pylist(), by_number[other].tolist(), inline[other].tolist())]
        texts = pc.replace_with_mask(texts, pa.array(other), pa.array(meant, pa.string()))
    return Cells(numbers, of[filled], places[filled] - 1, texts)


class Workbook:
    """An open workbook whose sheets are read some rows at a time."""

    def __init__(self, file: BinaryIO):
        self.archive = zipfile.ZipFile(file)

    def _sheet_file(self, sheet: str) -> str | None:
        book = ElementTree.fromstring(self.archive.read("xl/workbook.xml"))
        links = ElementTree.fromstring(self.archive.read("xl/_rels/workbook.xml.rels"))
        targets = {link.get("Id"): link.get("Target") for link in links.iter(f"{_PKG}Relationship")}
        for node in book.iter(f"{_MAIN}sheet"):
            if node.get("name") == sheet:
                return posixpath.normpath(posixpath.join("/xl", targets[node.get(f"{_REL}id")])).lstrip("/")
        return None

    def cells(self, sheet: str) -> Iterator[Cells]:
        """All filled cells of ``sheet``, some rows at a time. A workbook without such a sheet has none."""
        target = self._sheet_file(sheet)
        if target is None:
            return
        shared = None
        if "xl/sharedStrings.xml" in self.archive.namelist():
            with self.archive.open("xl/sharedStrings.xml") as file:
                shared = SharedTexts(_elements(_blocks(file), f"{_MAIN}si"))
        with self.archive.open(target) as file:
            blocks, number = _blocks(file, PLAIN_BLOCKS), 0
            rest = next(blocks, b"")
            start = _SHEET_START.match(rest)
            head = start.group() if start else b""
            rest = block = rest[len(head):]
            while head and block:
                rows, end, after = rest.rpartition(b"</row>")
                if end:
                    cells = _plain_cells(rows, shared)
                    if cells is None:
                        break
                    yield cells
                    rest, number = after, int(cells.numbers[-1])
                block = next(blocks, b"")
                rest += block
            # The sheet's start and what is left of it are a whole sheet again.
            left = chain(_blocks(BytesIO(head + rest)), _blocks(file))
            yield from self._parsed_cells(left, number, shared)

    def _parsed_cells(self, blocks: Iterator[bytes], number: int, shared: SharedTexts | None) -> Iterator[Cells]:
        """The cells of a sheet written in any way, whose first row follows row ``number``."""
        rows = _elements(blocks, f"{_MAIN}row")
        while chunk := list(islice(rows, BATCH_ROWS)):
            numbers, found = [], []
            for i, row in enumerate(chunk):
                number = int(row.get("r", number + 1))
                numbers.append(number)
                place = -1
                for cell in row.findall(_CELL):
                    reference, kind = cell.get("r"), cell.get("t")
                    place = _column_index(reference.rstrip("0123456789")) if reference else place + 1
                    if kind == "inlineStr":
                        found.append((i, place, _text(cell)))
                    elif kind != "e" and (value := cell.findtext(_VALUE)) is not None:
                        found.append((i, place, shared[int(value)] if kind == "s" else value))
            of, places, texts = zip(*found) if found else ((), (), ())
            yield Cells(np.array(numbers), np.array(of, int), np.array(places, int), pa.array(texts, pa.string()))

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Number and filled cells by place of every row of ``sheet`` that has any."""
        for numbers, rows, places, texts in self.cells(sheet):
            found: dict[int, dict[int, str]] = {}
            for row, place, text in zip(rows.tolist(), places.tolist(), texts.to_pylist()):
                found.setdefault(row, {})[place] = text
            yield from ((int(numbers[row]), cells) for row, cells in found.items())


def _number(text: str) -> float | None:
    try:
        return float(text) if "_" not in text else None
    except ValueError:
        return None


def _whole_number(text: str) -> int | None:
    """Workbooks store every number as a decimal."""
    value = _number(text)
    return int(value) if value is not None and abs(value) < 2**31 else None


def _moment(text: str) -> datetime.datetime | None:
    """A date written as text, in UTC unless it says otherwise, or stored as a number of days."""
    days = _number(text)
    try:
        if days is not None:
            return DAY_ZERO + datetime.timedelta(days=days)
        found = datetime.datetime.fromisoformat(text.strip())
    except (ValueError, OverflowError):
        return None
    return found if found.tzinfo else found.replace(tzinfo=datetime.timezone.utc)


#: What each column type takes from a cell's text; None if it holds no such value.
PARSERS: dict[T.DataType, tuple[pa.DataType, Callable]] = {
    T.StringType(): (pa.string(), str), T.DoubleType(): (pa.float64(), _number),
    T.IntegerType(): (pa.int32(), _whole_number), T.TimestampType(): (pa.timestamp("us", "UTC"), _moment)}


def _typed(texts: pa.StringArray, kind: pa.DataType, parse: Callable) -> pa.Array:
    """A column's cells as values: all at once if they are plain numbers or texts, else one by one."""
    if kind == pa.string():
        return texts
    if kind == pa.float64():
        try:
            return texts.cast(kind)
        except pa.ArrowInvalid:
            pass
    return pa.array([None if text is None else parse(text) for text in texts.to_pylist()], kind)


def sheet_batches(file: BinaryIO, schema: T.StructType, sheet: str, skip_rows: int = 0,
                  first_columns: int | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of ``sheet`` below its header, with the columns of ``schema`` found by name.

    ``skip_rows`` rows are passed over; the next one that isn't empty is the header. Of every row only the
    ``first_columns`` cells are read. Empty rows are left out. A column that the header doesn't name, an
    empty cell and one without a value of the column's type are null.
    """
    columns = None
    for cells in Workbook(file).cells(sheet):
        cells = cells.where(cells.numbers[cells.rows] > skip_rows)
        if columns is None and len(cells.rows):
            header = cells.rows == cells.rows[0]
            names = cells.where(header)
            places: dict[str, int] = {}
            for place, name in zip(names.places.tolist(), names.texts.to_pylist()):
                if first_columns is None or place < first_columns:
                    # A year in a header is a number, and may be stored as 2000.0.
                    places.setdefault(re.sub(r"\.0+$", "", name.strip()), place)
            columns = [(places.get(f.name), *PARSERS[f.dataType]) for f in schema]
            cells = cells.where(~header)
        if not len(cells.rows):
            continue
        filled, rows = np.unique(cells.rows, return_inverse=True)
        values = []
        for place, kind, parse in columns:
            here = np.flatnonzero(cells.places == place) if place is not None else []
            index = np.full(len(filled), -1)
            index[rows[here]] = here
            values.append(_typed(cells.texts.take(pa.array(index, mask=index < 0)), kind, parse))
        yield pa.RecordBatch.from_arrays(values, schema.names)


@dataclass
class WorkbookFile(InputPartition):
    """One workbook, read by one task: its path in the file system of the location ``below``."""

    below: str
    path: str


class WorkbookReader(DataSourceReader):
    """Lists workbooks and reads one sheet of each."""

    def __init__(self, schema: T.StructType, options: dict[str, str]):
        unknown = [f.name for f in schema if f.dataType not in PARSERS]
        if unknown:
            raise ValueError(f"workbook columns can't have the type of {unknown}")
        if not options.get("sheet"):
            raise ValueError("the option 'sheet' must name a sheet")
        self.schema, self.sheet = schema, options["sheet"]
        self.paths = json.loads(options["paths"]) if "paths" in options else [options["path"]]
        self.skip_rows = int(options.get("skipRows", 0))
        self.first_columns = int(options["firstColumns"]) if options.get("firstColumns") else None

    def partitions(self) -> list[WorkbookFile]:
        """A workbook, all workbooks below a folder, or those that match a pattern, for each path."""
        found = []
        for path in self.paths:
            wildcard = _WILDCARD.search(path)
            below = path[: wildcard.start()].rpartition("/")[0] if wildcard else path
            system, root = open_location(below)
            if system.get_file_info(root).type == fs.FileType.File:
                found.append(WorkbookFile(below, root))
                continue
            files = [f.path for f in system.get_file_info(fs.FileSelector(root, recursive=True))
                     if f.is_file and f.base_name.endswith(".xlsx") and not f.base_name.startswith("~$")]
            pattern = root + path[len(below):] if wildcard else "*"
            found += [WorkbookFile(below, f) for f in sorted(files) if fnmatch.fnmatchcase(f, pattern)]
        if not found:
            raise FileNotFoundError(f"no workbooks in {self.paths}")
        return found

    def read(self, partition: WorkbookFile) -> Iterator[pa.RecordBatch]:
        system, _ = open_location(partition.below)
        with system.open_input_file(partition.path) as file:
            yield from sheet_batches(file, self.schema, self.sheet, self.skip_rows, self.first_columns)


class WorkbookSource(DataSource):
    """The format ``workbook``. Options: ``sheet``, ``skipRows`` and ``firstColumns``."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def reader(self, schema: T.StructType) -> WorkbookReader:
        return WorkbookReader(schema, self.options)


def read_workbooks(spark: SparkSession, workbooks: Workbooks, sheet: str, types: dict[str, str],
                   skip_rows: int = 0, first_columns: int | None = None) -> DataFrame:
    """The columns ``types`` (header name to Spark type) of one sheet of all ``workbooks``."""
    schema = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in types.items()))
    if isinstance(workbooks, DataFrame):
        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch.column(0):
                    yield from sheet_batches(BytesIO(content.as_py()), schema, sheet, skip_rows, first_columns)

        return workbooks.select("content").mapInArrow(parse, schema)
    spark.dataSource.register(WorkbookSource)
    paths = [workbooks] if isinstance(workbooks, str) else list(workbooks)
    reader = spark.read.format("workbook").schema(schema).option("paths", json.dumps(paths))
    reader = reader.option("sheet", sheet).option("skipRows", skip_rows)
    return (reader.option("firstColumns", first_columns) if first_columns else reader).load()


# Sheets of the national-accounts and socio-economic-accounts workbooks.
COUNTRY_SHEET = "EPWT7.0"
INDUSTRY_SHEET = "DATA"
NAMES_SHEET = "Notes"
NAMES_SKIP_ROWS = 6
COUNTRY_TYPES = {
    "countrycode": "string", "country": "string", "year": "int", "delta": "double",
    "LabShare": "double", "rhonatcur": "double", "Knatcur": "double", "XGDPnatcur": "double",
    "pop": "double", "loaded_at": "timestamp",
}


def country_accounts_from_workbooks(spark: SparkSession, workbooks: Workbooks,
                                    sheet: str = COUNTRY_SHEET) -> DataFrame:
    """The raw national-accounts table from the named sheet of many workbooks."""
    return read_workbooks(spark, workbooks, sheet, COUNTRY_TYPES)


def industry_accounts_from_workbooks(spark: SparkSession, workbooks: Workbooks,
                                     sheet: str = INDUSTRY_SHEET,
                                     years=tuple(range(2000, 2015))) -> DataFrame:
    """The raw socio-economic accounts, wide by year; year headers become ``y2000`` ...."""
    texts = ["country", "variable", "description", "code"]
    types = dict.fromkeys(texts, "string") | {str(y): "double" for y in years}
    rows = read_workbooks(spark, workbooks, sheet, types)
    return rows.select(*texts, *[F.col(str(y)).alias(f"y{y}") for y in years])


def industry_names_from_workbooks(spark: SparkSession, workbooks: Workbooks,
                                  sheet: str = NAMES_SHEET,
                                  skip_rows: int = NAMES_SKIP_ROWS) -> DataFrame:
    """``Acronym, Name`` from the notes sheet: leading rows skipped, first two columns kept."""
    rows = read_workbooks(spark, workbooks, sheet, {"Acronym": "string", "Name": "string"}, skip_rows, 2)
    return rows.where(F.col("Acronym").isNotNull())
