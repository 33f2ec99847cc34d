"""An independent XLSX writer and reader, so that the library is not only tested against itself."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.dom.minidom import Element, parseString
from xml.sax.saxutils import escape

import numpy as np

BLANK_TEXTS = ("", "#N/A", "N/A", "n/a", "NA", "NaN", "nan", "None", "NULL", "null")

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles: 0 is general, 1 and 2 are dates, and 3 is a number with a quoted unit.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; gms&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs>"
)


def build_workbook(
    tabs: Mapping[str, str], shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build a workbook from each tab's row XML. Worksheet parts are numbered in reverse order."""

    def build_rels_xml(targets: Mapping[str, tuple[str, str]]) -> str:
        elements = [
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for rel_id, (kind, target) in targets.items()
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    part_numbers = dict(zip(tabs, range(len(tabs), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{escape(name)}" r:id="t{n}"/>'
        for name, n in part_numbers.items()
    )
    rels = {
        f"t{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in part_numbers.values()
    }
    rels |= {kind: (kind, f"{kind}.xml") for kind in ("sharedStrings", "styles")}
    parts = {
        "_rels/.rels": build_rels_xml({"main": ("officeDocument", "xl/workbook.xml")}),
        "xl/_rels/workbook.xml.rels": build_rels_xml(rels),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings}'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{_STYLES}</styleSheet>",
    }
    for name, rows in tabs.items():
        sheet = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/sheet{part_numbers[name]}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_text_workbook(rows: Sequence[Sequence[str | None]]) -> bytes:
    """Build a single-tab workbook whose cells are inline strings."""

    def build_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return build_workbook(
        {
            "Order": "".join(
                f"<row>{''.join(map(build_cell, row))}</row>" for row in rows
            )
        }
    )


def read_tabs(content: bytes) -> dict[str, list[list[str | None]]]:
    """Read each tab's rows as text, omitting trailing blank cells and rows."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[Element]:
        exists = f"xl/{part}" in archive.namelist()
        return (
            parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    shared_strings = [
        _extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    date_format_ids = {"14", "15", "22"} | {
        custom_format.getAttribute("numFmtId")
        for custom_format in find_elements("styles.xml", "numFmt")
        if "yy" in custom_format.getAttribute("formatCode").lower()
    }
    is_date_style = [
        style.getAttribute("numFmtId") in date_format_ids
        for style in find_elements("styles.xml", "xf")
        if style.parentNode.tagName == "cellXfs"
    ]
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    tabs = {}
    for tab in find_elements("workbook.xml", "sheet"):
        rows = tabs[tab.getAttribute("name")] = []
        for cell in find_elements(targets[tab.getAttribute("r:id")], "c"):
            text = _cell_text(cell, shared_strings, is_date_style)
            if text not in BLANK_TEXTS:
                letters, digits = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                column = sum(
                    26**i * (ord(c) - 64) for i, c in enumerate(reversed(letters))
                )
                rows += [[] for _ in range(int(digits) - len(rows))]
                rows[-1] += [None] * (column - 1 - len(rows[-1])) + [text]
    return tabs


def _cell_text(
    cell: Element, shared_strings: list[str], is_date_style: list[bool]
) -> str:
    cell_type = cell.getAttribute("t") or "n"
    style = cell.getAttribute("s")
    value = _extract_text(cell, "v")
    if cell_type == "inlineStr":
        return _extract_text(cell, "t")
    if cell_type == "e" or not value:
        return ""
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return str(value == "1")
    if cell_type == "n" and style and is_date_style[int(style)]:
        timestamp = datetime(1899, 12, 30) + timedelta(days=float(value), seconds=0.5)
        return f"{timestamp:%Y-%m-%d %H:%M:%S}"
    return (
        np.format_float_positional(float(value), trim="-")
        if cell_type == "n"
        else value
    )


def _extract_text(element: Element, tag: str) -> str:
    parts = [
        node
        for node in element.getElementsByTagName(tag)
        if node.parentNode.tagName != "rPh"
    ]
    return "".join(text.data for part in parts for text in part.childNodes)
