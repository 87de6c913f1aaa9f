"""Helpers to build small XLSX test files and parse them independently of the library under test."""

import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

Grid = Sequence[Sequence[object]]

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

COLUMN_LETTERS = [
    first + last for first in ("", *ascii_uppercase) for last in ascii_uppercase
]

AREA_HEADER = ["ARTICULO", "DESCRIPCIÓN", "CLIENTE", "NOMBRE", "TOTAL SUP."]
STATEMENT_HEADER = ["CLIENTE", "NOMBRE", "MALBEC", "NETO"]


def make_xlsx_package(
    sheet_data: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    buffer = io.BytesIO()
    sheet_ids = dict(zip(sheet_data, range(len(sheet_data), 0, -1)))
    tabs_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{tabs_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
    }
    for name, rows_xml in sheet_data.items():
        sheet_xml = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = sheet_xml
    if shared_strings:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{MAIN_NAMESPACE}">{shared_strings}</sst>'
        )
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def make_workbook(sheets: Mapping[str, Grid]) -> bytes:
    """Build a workbook from lists of rows, writing text as inline strings and omitting None cells."""

    def render_cell(value: object, address: str) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(values: Sequence[object], row_no: int) -> str:
        cells = "".join(
            render_cell(value, f"{COLUMN_LETTERS[col_no]}{row_no}")
            for col_no, value in enumerate(values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    return make_xlsx_package(
        {
            name: "".join(render_row(r, n) for n, r in enumerate(grid, 1))
            for name, grid in sheets.items()
        }
    )


def grid_to_cells(file_path: str, sheets: Mapping[str, Grid]) -> list[tuple]:
    """Flatten each sheet's grid into cell table rows, one per cell."""
    return [
        (
            file_path,
            name,
            sheet_index,
            row_no,
            col_no,
            None if value is None else str(value),
        )
        for sheet_index, (name, grid) in enumerate(sheets.items())
        for row_no, row in enumerate(grid)
        for col_no, value in enumerate(row)
    ]


def make_production_sheets(articles: Grid, statement: Grid) -> dict[str, Grid]:
    """Build the two sheets of a well-formed production workbook."""
    return {
        "ESTADO_DE_RESULTADO": [
            ["Resultado del mes"],
            [],
            STATEMENT_HEADER,
            *statement,
        ],
        "SUP_PINTADA": [AREA_HEADER, *articles],
    }


def extract_cells_with_regex(file_path: str, content: bytes) -> list[tuple]:
    """Extract the cells of a sample workbook from its XML using regular expressions."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = re.findall(
        r'<sheet name="([^"]+)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    cells = []
    for sheet_index, (name, rel_id) in enumerate(sheets):
        for letters, row, cell_type, body in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
        ):
            value = (
                extract_text(body)
                if cell_type == "inlineStr"
                else html.unescape("".join(re.findall(r"<v>(.*?)</v>", body)))
            )
            if value := shared_strings[int(value)] if cell_type == "s" else value:
                cells.append(
                    (
                        file_path,
                        html.unescape(name),
                        sheet_index,
                        int(row) - 1,
                        COLUMN_LETTERS.index(letters),
                        value,
                    )
                )
    return cells
