"""Reading spreadsheet files, on small hand-written ones."""

import io
import zipfile

from flowcheck.sources.workbook_files import read_workbooks, sound_cells, workbook_cells_of

OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str, strings: str = "") -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns:r="{OFFICE}"><sheets><sheet name="Täble" r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="/xl/sheets/one.xml"/></Relationships>')
        book.writestr("xl/sheets/one.xml", f"<worksheet><sheetData>{sheet}</sheetData></worksheet>")
        book.writestr("xl/sharedStrings.xml", f"<sst>{strings}</sst>")
    return file.getvalue()


def test_cells_of_each_kind():
    sheet = (
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="AB2"><v>46261.5</v></c><c r="AC2"/></row>'
        '<row><c t="inlineStr"><is><t xml:space="preserve"> two\nlines_x000D_</t></is></c><c t="str"><f>A2</f><v>é</v></c></row>'
    )
    strings = "<si><t>unused</t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>aid</t></rPh></si>"
    assert list(workbook_cells_of(workbook(sheet, strings))) == [
        ("Täble", 2, 1, "rich text", None), ("Täble", 2, 28, "46261.5", None),
        ("Täble", 3, 1, " two\nlines\r", None), ("Täble", 3, 2, "é", None),
    ]


def test_a_bad_file_is_reported_and_stops_no_other(spark):
    good, cut = workbook('<row r="1"><c r="A1"><v>1</v></c></row>'), workbook('<row r="1"><c r="A1"><v>1</v></c></row><row')
    files = spark.createDataFrame([("good", good), ("text", b"no archive"), ("cut", cut), ("empty", None)], "path string, content binary")
    read = read_workbooks(files)
    assert {r.path for r in read.where("error IS NOT NULL").collect()} == {"text", "cut", "empty"}
    assert [tuple(r) for r in sound_cells(read).collect()] == [("good", "Täble", 1, 1, "1")]
    missing = read_workbooks(files.where("path = 'good'"), sheets=("Other",)).collect()
    assert [(r.sheet, r.value, r.error) for r in missing] == [("Other", None, "the workbook has no such sheet")]
