"""Read cell values from an XLSX workbook (ECMA-376: zipped XML). Styles and formulas are not needed and are ignored."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

SheetCells = Iterator[tuple[int, int, str]]

_STREAMING_THRESHOLD_BYTES = 2**20


def read_sheets(content: bytes) -> Iterator[tuple[str, SheetCells]]:
    """Yield each sheet's name and a lazy iterator over its ``(row, column, text)`` cells, in tab order."""
    package = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _find_part_by_type(
        _read_relationships(package, ""), "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(package, workbook_part)
    strings_part = _find_part_by_type(
        relationships, "sharedStrings", "xl/sharedStrings.xml"
    )
    shared_strings = []
    if strings_part in package.namelist():
        shared_strings = [
            _extract_text(item, namespace)
            for item, namespace in _iter_elements(package, strings_part, "si")
        ]
    for sheet in ElementTree.fromstring(package.read(workbook_part)).find("{*}sheets"):
        rel_id = next(
            value for attribute, value in sheet.items() if attribute.endswith("}id")
        )
        yield sheet.attrib["name"], _iter_cells(
            package, relationships[rel_id][1], shared_strings
        )


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping from ID to (type, target path)."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in package.namelist():
        return {}
    return {
        rel.get("Id"): (
            rel.get("Type", ""),
            posixpath.normpath(posixpath.join("/", folder, rel.get("Target")))[1:],
        )
        for rel in ElementTree.fromstring(package.read(rels_path))
    }


def _find_part_by_type(
    relationships: dict[str, tuple[str, str]], part_type: str, default_path: str
) -> str:
    return next(
        (
            path
            for rel_type, path in relationships.values()
            if rel_type.endswith(f"/{part_type}")
        ),
        default_path,
    )


def _iter_elements(
    package: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield a part's ``name`` elements in its root namespace, clearing each after use. Large parts are streamed."""
    if package.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        root = ElementTree.fromstring(package.read(part))
        elements = root.iter()
    else:
        _, root = next(ElementTree.iterparse(package.open(part), ["start"]))
        elements = (element for _, element in ElementTree.iterparse(package.open(part)))
    namespace = root.tag[: root.tag.find("}") + 1]
    tag = namespace + name
    for element in elements:
        if element.tag == tag:
            yield element, namespace
            element.clear()


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Return a string item's text, concatenating rich-text runs and skipping phonetic hints."""
    runs = item.findall(f"{namespace}r")
    return "".join(element.findtext(f"{namespace}t", "") for element in (item, *runs))


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return number - 1


def _iter_cells(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> SheetCells:
    row_no = -1
    for row, namespace in _iter_elements(package, part, "row"):
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            col_no = _parse_column_index(address) if address else col_no + 1
            inline_string = cell.find(f"{namespace}is")
            value = (
                cell.findtext(f"{namespace}v")
                if inline_string is None
                else _extract_text(inline_string, namespace)
            )
            if value and cell.get("t") == "s":
                value = shared_strings[int(value)]
            if value:
                yield row_no, col_no, value
