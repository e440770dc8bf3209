"""Test helpers to build XLSX workbooks and parse them independently of the library's reader."""

import html
import io
import re
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The XML of a cell after its position, such as `t="b"><v>1</v>`."""


ERROR = RawCell('t="e"><v>#N/A</v>')


def build_workbook(rows, sheet_data=None, options="", leave_out=None):
    """Return XLSX bytes whose first sheet contains `sheet_data` if given, otherwise `rows`.

    A second sheet holds dummy data to catch readers that select the wrong sheet.
    """
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            shared_strings.append(
                f"<si><t>{escape(value, {chr(13): '&#13;'})}</t></si>"
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        return f"><v>{value}</v>"

    def render_row(row_number, values):
        non_null_cells = (
            (chr(65 + n), value) for n, value in enumerate(values) if value is not None
        )
        cells = "".join(
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells}</row>'

    def render_sheet(data):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    first_sheet_data = sheet_data or "".join(
        render_row(n, values) for n, values in enumerate(rows, 1)
    )
    parts = {
        "xl/worksheets/sheet1.xml": render_sheet(
            render_row(1, ["Order ID", "ID"]) + render_row(2, [666, 666])
        ),
        "xl/worksheets/sheet2.xml": render_sheet(first_sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{options}<sheets>
            <sheet name="First" sheetId="2" r:id="b"/><sheet name="Decoy" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{PACKAGE_RELS_NS}">
            <Relationship Id="a" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            if name != leave_out:
                archive.writestr(name, text)
    return buffer.getvalue()


def read_cells_with_regex(content):
    """Return the first sheet's non-empty cells, keyed by row number and column letter.

    Numbers are returned as floats and error cells as None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.S)))

    def parse_value(attributes, body):
        if 't="e"' in attributes:
            return None
        if 't="inlineStr"' in attributes:
            return extract_text(body)
        raw_value = re.search("<v>(.*)</v>", body)[1]
        return (
            extract_text(shared_strings[int(raw_value)])
            if 't="s"' in attributes
            else float(raw_value)
        )

    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    rows = {}
    for cell in re.finditer(
        r'<c r="([A-Z]+)(\d+)"([^/>]*)>(.*?)</c>', parts[f"xl/{target}"], re.S
    ):
        if (value := parse_value(cell[3], cell[4])) != "":
            rows.setdefault(int(cell[2]), {})[cell[1]] = value
    return rows
