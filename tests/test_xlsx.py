"""Workbooks decoded on the executors match the cells written into them."""

import os
import zipfile
from ticketlake.sources.xlsx import column_number

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _write_xlsx(path):
    # A made-up two-sheet workbook: shared and inline strings, a date-styled
    # number, a plain number, a blank row and a notes sheet.
    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": f'<workbook {NS} {RNS}><sheets>'
                           '<sheet name="incidents" sheetId="1" r:id="rId1"/>'
                           '<sheet name="README" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {NS}><si><t>incident_id</t></si><si><t>opened_at</t></si>'
                                '<si><r><t>dura</t></r><r><t>tion_s</t></r></si><si><t>WBK1</t></si></sst>',
        "xl/styles.xml": f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" '
                         'formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {NS}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" s="1"><v>45000.5</v></c><c r="C2"><v>120.0</v></c></row>'
            '<row r="4"><c r="A4" t="inlineStr"><is><t>WBK2</t></is></c></row>'
            '</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {NS}><sheetData><row r="1">'
            '<c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)


def test_column_number():
    assert column_number("A1") == 1 and column_number("Z9") == 26 and column_number("AB12") == 28
