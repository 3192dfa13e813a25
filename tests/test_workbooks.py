"""Workbooks written by hand for the tests, with what real ones hold: reordered sheets, shared and rich text, gaps."""

import io
import tracemalloc
import zipfile

import pytest

from ledgerflow.sources.workbooks import WorkbookSource, column_index, column_letters, read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def links(*parts):
    rows = "".join(f'<Relationship Id="r{i}" Type="{LINKS}/{kind}" Target="{target}"/>' for i, (kind, target) in enumerate(parts))
    return f'<Relationships xmlns="{PACKAGE}">{rows}</Relationships>'


def workbook(file, first_rows, second_rows=""):
    """The first sheet in the workbook's order lies in sheet2.xml; a chart stands before both."""
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("_rels/.rels", links(("officeDocument", "xl/workbook.xml")))
        z.writestr("xl/_rels/workbook.xml.rels", links(("worksheet", "worksheets/sheet1.xml"), ("worksheet", "/xl/worksheets/sheet2.xml"),
                                                       ("sharedStrings", "sharedStrings.xml"), ("chartsheet", "chartsheets/sheet1.xml")))
        sheets = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for n, i in (("Chart", 3), ("Data", 1), ("Notes", 0)))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>title</t></si><si><r><t>ri</t></r><r><t>ch</t></r>'
                                           '<rPh sb="0" eb="1"><t>aid</t></rPh></si><si><t>a_x000A_b</t></si></sst>')
        for name, rows in (("sheet1", second_rows), ("sheet2", first_rows)):
            with z.open(f"xl/worksheets/{name}.xml", "w") as part:
                part.write(f'<worksheet xmlns="{MAIN}"><sheetData>'.encode())
                for row in [rows] if isinstance(rows, str) else rows:
                    part.write(row.encode())
                part.write(b"</sheetData></worksheet>")


ROWS = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>year</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>2010</v></c></row>'
        '<row r="3"><c t="s"><v>2</v></c><c><v>5</v></c><c t="str"><f>1+1</f><v>two</v></c></row><row r="4"><c r="B4" s="1"/></row>')


def test_first_sheet_and_named_sheet(spark, scratch):
    workbook(f"{scratch}/a.xlsx", ROWS, '<row r="1"><c r="A1"><v>1</v></c></row>')
    workbook(f"{scratch}/b.xlsx", ROWS)
    open(f"{scratch}/~$a.xlsx", "w").close()
    rows = sorted(map(tuple, read_workbooks(spark, scratch, [2, 0], ["year", "title"]).collect()), key=str)
    assert rows == sorted([("2010", "rich"), ("two", "a\nb"), (None, None)] * 2, key=str)
    notes = read_workbooks(spark, f"file://{scratch}/a.xlsx", [0], ["n"], header=False, sheet="Notes")
    assert [r["n"] for r in notes.collect()] == ["1"]


def test_names_come_from_the_header(spark, scratch):
    workbook(f"{scratch}/a.xlsx", ROWS)
    spark.dataSource.register(WorkbookSource)
    found = spark.read.format("workbook").load(scratch)
    assert found.columns == ["title", "column_B", "year"] and found.count() == 3


def test_memory_does_not_grow_with_the_sheet():
    peaks = []
    for count in (2_000, 40_000):
        file = io.BytesIO()
        workbook(file, (f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>text of row {i}</t></is></c></row>' for i in range(1, count + 1)))
        tracemalloc.start()
        assert sum(1 for _ in sheet_rows(file)) == count
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_missing_sheets_and_folders(spark, scratch):
    assert read_workbooks(spark, scratch, [0], ["a"]).count() == 0
    workbook(f"{scratch}/a.xlsx", ROWS)
    with pytest.raises(Exception, match="no sheet 'Sums'"):
        read_workbooks(spark, scratch, [0], ["a"], sheet="Sums").count()
    with pytest.raises(Exception, match="nowhere"):
        read_workbooks(spark, f"{scratch}/nowhere", [0], ["a"]).count()


@pytest.mark.parametrize("index,letters", [(0, "A"), (25, "Z"), (26, "AA"), (701, "ZZ"), (702, "AAA")])
def test_column_letters(index, letters):
    assert column_letters(index) == letters and column_index(f"{letters}12") == index
