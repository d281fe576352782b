"""Workbooks with shared texts, gaps and headers of their own, made up for these tests."""

import io
import zipfile

from tabulon.sources import files

SHEET = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(rows: list[str], shared: list[str]) -> bytes:
    """A workbook whose first sheet is not the first file in it; ``rows`` hold the cells' XML."""
    parts = {
        "xl/workbook.xml": f'<workbook {SHEET} {REL}><sheets><sheet name="b" sheetId="2" r:id="two"/><sheet name="a" sheetId="1" r:id="one"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="one" Target="worksheets/sheet1.xml"/><Relationship Id="two" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {SHEET}>" + "".join(f"<si><r><t>{t[:2]}</t></r><r><t>{t[2:]}</t></r></si>" for t in shared) + "</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {SHEET}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {SHEET}><cols/><sheetData>" + "".join(f"<row>{r}</row>" for r in rows) + "</sheetData></worksheet>",
    }
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return held.getvalue()


def test_cells_of_the_first_sheet():
    book = workbook(['<c r="A1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>in</t></is></c>', "", '<c r="AB3"><v>4.5</v></c>', '<c t="b"><v>1</v></c><c><v>2</v></c>'], ["zero", "shared"])
    assert list(files.xlsx_first_sheet_rows(book)) == [["shared", None, "in"], [], [None] * 27 + ["4.5"], ["true", "2"]]


def test_workbooks_keep_their_own_headers(spark, tmp_path):
    names = lambda *n: "".join(f'<c t="s"><v>{i}</v></c>' for i in n)
    numbers = lambda *n: "".join(f"<c><v>{i}</v></c>" for i in n)
    (tmp_path / "1.xlsx").write_bytes(workbook([names(0, 1), numbers(1, 2), ""], ["aa", "bb", "cc"]))
    (tmp_path / "2.xlsx").write_bytes(workbook(["", names(1, 0, 2), numbers(3, 4, 5)], ["aa", "bb", "cc"]))
    found = files.read_upload(spark, str(tmp_path), "xlsx")
    assert found.columns == ["aa", "bb", "cc"]
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 2, None), (4, 3, 5), (None, None, None)]
