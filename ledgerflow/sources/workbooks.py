"""Spreadsheet workbooks (.xlsx) as a Spark data source.

``spark.read.format("workbook")`` reads one sheet of every workbook under a path,
one task a file. A sheet is parsed as it is unzipped, so a task holds one batch of
rows and the workbook's table of shared strings, never the sheet. Only cell values are
read: strings as text, numbers, dates and booleans as they are stored.
"""

from __future__ import annotations

import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

BATCH = 4096
_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_STRICT_ID = "{http://purl.oclc.org/ooxml/officeDocument/relationships}id"


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'J2'."""
    n = 0
    for letter in re.match("[A-Z]+", ref)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def column_letters(index: int) -> str:
    """The letters of a zero-based column: 'A' for 0, 'AA' for 26."""
    letters = ""
    index += 1
    while index:
        index, rest = divmod(index - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def _kind(element: ET.Element) -> str:
    """An element's name without its namespace, of which there are two."""
    return element.tag.rpartition("}")[2]


def _text(element: ET.Element) -> str:
    """The text of a string item: its own or that of its runs, not the reading aids beside them."""
    runs = [element, *(e for e in element if _kind(e) == "r")]
    text = "".join(t.text or "" for run in runs for t in run if _kind(t) == "t")
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)  # how control characters are stored


def _finished(file, parent: str, child: str) -> Iterator[ET.Element]:
    """The children of one element as each is complete; they are forgotten afterwards."""
    inside = None
    for event, element in ET.iterparse(file, ("start", "end")):
        if event == "start" and _kind(element) == parent:
            inside = element
        elif event == "end" and _kind(element) == child:
            yield element
            inside.clear()


def _related(book: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Kind and place of the parts that a part of the workbook refers to, by their id there."""
    folder, name = posixpath.split(part)
    links = ET.fromstring(book.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    return {r.get("Id"): (r.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
            for r in links}


def sheet_rows(file, sheet: str | None = None) -> Iterator[dict[int, str]]:
    """Cell values by column of each row of a sheet: the named one or else the first in the workbook's own order."""
    with zipfile.ZipFile(file) as book:
        main = next(part for kind, part in _related(book, "").values() if kind == "officeDocument")
        parts = _related(book, main)
        sheets = {s.get("name"): parts[s.get(_ID) or s.get(_STRICT_ID)] for s in ET.fromstring(book.read(main)).iter() if _kind(s) == "sheet"}
        places = {name: part for name, (kind, part) in sheets.items() if kind == "worksheet"}
        if sheet is not None and sheet not in places:
            raise ValueError(f"no sheet {sheet!r}; there are {sorted(places)}")
        shared = pa.array([], pa.string())
        for kind, part in parts.values():
            if kind == "sharedStrings":
                with book.open(part) as strings:
                    shared = pa.array(map(_text, _finished(strings, "sst", "si")), pa.string())
        with book.open(places[sheet] if sheet is not None else next(iter(places.values()))) as rows:
            for row in _finished(rows, "sheetData", "row"):
                cells, column = {}, -1
                for cell in row:
                    column = column_index(cell.get("r")) if cell.get("r") else column + 1
                    for value in cell:
                        if _kind(value) == "is":
                            cells[column] = _text(value)
                        elif _kind(value) == "v":
                            cells[column] = shared[int(value.text)].as_py() if cell.get("t") == "s" else value.text or ""
                yield cells


class WorkbookFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


class WorkbookReader(DataSourceReader):
    def __init__(self, source: WorkbookSource, names: list[str]):
        self.source, self.names = source, names

    def partitions(self) -> list[WorkbookFile]:
        return [WorkbookFile(path) for path in self.source.files()] or [WorkbookFile("")]

    def read(self, partition: WorkbookFile) -> Iterator[pa.RecordBatch]:
        if not partition.value:
            return
        columns = self.source.positions or range(len(self.names))
        batch: list[list[str | None]] = []
        for place, cells in enumerate(self.source.rows(partition.value)):
            if place or not self.source.header:
                batch.append([cells.get(c) for c in columns])
            if len(batch) == BATCH:
                yield self._table(batch)
                batch = []
        if batch:
            yield self._table(batch)

    def _table(self, batch: list[list[str | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*batch)], self.names)


class WorkbookSource(DataSource):
    """Rows of a sheet as strings; an empty cell is NULL.

    Options: ``sheet``, its name (default: the first sheet); ``positions``, zero-based
    columns to read, separated by commas (default: all, from the first one on); ``header``,
    whether the first row holds names (default: true). Without a schema the
    columns are called as in the first workbook's header.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    @property
    def header(self) -> bool:
        return self.options.get("header", "true").lower() == "true"

    @property
    def positions(self) -> list[int]:
        return [int(p) for p in self.options.get("positions", "").split(",") if p.strip()]

    def files(self) -> list[str]:
        """The workbooks at or below the path, in order; hidden files and an editor's lock files are none."""
        system, path = fs.FileSystem.from_uri(self.options["path"]) if ":" in self.options["path"] else (fs.LocalFileSystem(), self.options["path"])
        found = system.get_file_info(path)
        inside = system.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(path)
        return sorted(f.path for f in inside if f.is_file and f.extension == "xlsx" and f.base_name[0] not in "._~")

    def rows(self, path: str) -> Iterator[dict[int, str]]:
        system = fs.FileSystem.from_uri(self.options["path"])[0] if ":" in self.options["path"] else fs.LocalFileSystem()
        with system.open_input_file(path) as file:
            yield from sheet_rows(file, self.options.get("sheet"))

    def schema(self) -> StructType:
        files = self.files()
        if not files or not self.header:
            raise ValueError("give a schema: there is no workbook with a header to take names from")
        first = next(self.rows(files[0]), {})
        columns = self.positions or range(max(first, default=-1) + 1)
        return StructType([StructField(first.get(c) or f"column_{column_letters(c)}", StringType()) for c in columns])

    def reader(self, schema: StructType) -> WorkbookReader:
        return WorkbookReader(self, schema.names)


def read_workbooks(spark: SparkSession, path: str, positions: list[int], names: list[str], header: bool = True,
                   sheet: str | None = None) -> DataFrame:
    """Columns at zero-based ``positions`` of one sheet of every workbook under ``path``, as strings called ``names``."""
    spark.dataSource.register(WorkbookSource)
    reader = spark.read.format("workbook").schema(", ".join(f"`{n}` string" for n in names)) \
        .option("positions", ",".join(map(str, positions))).option("header", header)
    return (reader if sheet is None else reader.option("sheet", sheet)).load(path)
