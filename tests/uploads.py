"""Synthetic file uploads for tests, many of them deliberately malformed."""

import io
import zipfile

from tests.shop import NOON

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def text_cell(address: str, text: str) -> str:
    """Return the XML for an inline string cell."""
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def build_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX file whose first tab contains `rows_xml` but is stored as sheet2.xml."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def build_sheet(content: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    sheets_xml = '<sheet name="Data" r:id="r1"/><sheet name="Old" r:id="r0"/>'
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/sheet1.xml": build_sheet(f"<row>{text_cell('A1', 'old')}</row>"),
        "xl/sheet2.xml": build_sheet(rows_xml),
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


SCORE_WORKBOOK = build_workbook(
    f"""
    <row r="1"><c r="A1" t="s"><v>0</v></c>{text_cell("B1", "F")}{text_cell("D1", "M")}</row>
    <row r="2"><c r="A2"><f>2+2</f><v>4</v></c>{text_cell("B2", " 3 ")}<c r="D2"><v>4.0</v></c></row>
    <row r="4"><c><v>2</v></c><c t="s"><v>1</v></c><c t="b"><v>1</v></c><c r="E4" t="str"><v>beyond</v></c></row>
    <row r="9"><c r="A9"/>{text_cell("B9", "")}</row>
    """,
    "<si><t>R</t></si><si><r><t>crè</t></r><r><t>me_x000D_</t></r><rPh><t>guide</t></rPh></si>",
)

_SALES = b"items,Date,productId,Member_number\n 2 ,2024-02-29,7.0,9000000000\n1.5, 2024-01-01,,guest\n"
_FILES = [
    (
        "scores",
        "a.csv",
        '\ufeffM,Segment,R,F,R\r\n4,"gold, ""old""\nnote",3,3,1\r\n\r\n1,,2,1e0\r\nNaN\r\n'.encode(),
    ),
    ("scores", "b.xlsx", SCORE_WORKBOOK),
    ("scores", "header only.csv", b"R,F,M"),
    ("scores", "padded.csv", b"r, F,M\n1,2,3\n"),
    ("scores", "null.csv", None),
    ("scores", "empty.csv", b"\n\n"),
    ("scores", "latin.csv", b"R,F,M\n1,2,\xe9\n"),
    ("scores", "open quote.csv", b'R,F,M\n1,2,"3\n4,4,4\n'),
    ("scores", "overlong.csv", b"R,F,M\n1,2,3\n1,2,3,\n"),
    ("scores", "cut off.xlsx", SCORE_WORKBOOK[:200]),
    ("scores", "misnamed.CSV", b"R,F,M\n1,2,3\n"),
    (
        "scores",
        "no header.xlsx",
        build_workbook('<row r="2"><c r="AB2"><v>1E3</v></c></row>'),
    ),
    (
        "raw_values",
        "c.csv",
        b'Note,Recency,Frequency,Monetary\n"two\r\nlines",45,10,3000\n" x ",300,1,-5\n,n/a,9,1\n',
    ),
    ("purchases", "d.csv", _SALES),
    (
        "products",
        "e.csv",
        'price,Category,productId,productName\n2.665,Café ,1,"9"" tray, big"\nfree,,x\n'.encode(),
    ),
]
FILES = [
    (file_id, slot, name, NOON, data)
    for file_id, (slot, name, data) in enumerate(_FILES, start=1)
]
