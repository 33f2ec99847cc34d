"""XLSX writer: Spark renders rows as XML, and a task streams them into the zip archive."""

import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

SHEET_START = (
    f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
)
SHEET_END = b"</sheetData></worksheet>"

_TEXT_CELL = ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_NUMBER_CELL = ('"><v>', "</v></c>")
_WHOLE_NUMBER = r"^(?:0|[1-9][0-9]{0,14})\z"

# Characters XML cannot represent literally, and underscores that would be parsed as the start of an
# escape sequence. The markup contains none of these, so whole row blocks can be escaped at once.
_NEEDS_ESCAPE = re.compile(
    rb"[\x00-\x08\x0b-\x1f]|\xef\xbf[\xbe\xbf]|_(?=x[0-9A-Fa-f]{4})"
)
_SAFE_BYTES = b"\t\n" + bytes(range(0x20, 0x100)).translate(None, b"\xef")

# A tab with more rows may exceed the 2 GB limit of a standard zip entry.
_MAX_ROWS_WITHOUT_ZIP64 = 20_000


class Tab(NamedTuple):
    """A worksheet. `blocks` holds the UTF-8 `build_row_xml` output of its data rows, in order."""

    name: str
    row_count: int
    blocks: Iterable[bytes]


def build_row_xml(
    row_no: Column, cells: Sequence[Column], numeric_indexes: Sequence[int] = ()
) -> Column:
    """Build the XML for a sheet row. Null cells are omitted, and text is never stored as a formula.

    Cells at the zero-based `numeric_indexes` are stored as numbers if they contain a whole number.
    """
    row_no_str = row_no.cast("string")

    def build_cell_xml(index: int, cell: Column) -> Column:
        def wrap_content(content: Column, markup: tuple[str, str]) -> Column:
            prefix = F.lit(f'<c r="{column_letters(index + 1)}')
            return F.concat(
                prefix, row_no_str, F.lit(markup[0]), content, F.lit(markup[1])
            )

        text = escaped = cell.cast("string")
        for character in "&<>":
            escaped = F.replace(escaped, F.lit(character), F.lit(escape(character)))
        text_xml = wrap_content(escaped, _TEXT_CELL)
        if index not in numeric_indexes:
            return text_xml
        return F.when(
            text.rlike(_WHOLE_NUMBER), wrap_content(text, _NUMBER_CELL)
        ).otherwise(text_xml)

    parts = [build_cell_xml(index, cell) for index, cell in enumerate(cells)]
    return F.concat_ws(
        "", F.lit('<row r="'), row_no_str, F.lit('">'), *parts, F.lit("</row>")
    )


def write_workbook(
    stream: BinaryIO, header: Sequence[str], tabs: Iterable[Tab]
) -> list[int]:
    """Write each tab with a header row, one block in memory at a time. Return the row counts."""
    header_cells = "".join(
        f'<c r="{column_letters(column_no)}1{escape(text).join(_TEXT_CELL)}'
        for column_no, text in enumerate(header, 1)
    )
    sheet_prefix = SHEET_START + f'<row r="1">{header_cells}</row>'.encode()
    tab_names, row_counts = [], []
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for tab_no, tab in enumerate(tabs, 1):
            use_zip64 = tab.row_count > _MAX_ROWS_WITHOUT_ZIP64
            with archive.open(
                f"xl/worksheets/sheet{tab_no}.xml", "w", force_zip64=use_zip64
            ) as sheet:
                sheet.write(sheet_prefix)
                for block in tab.blocks:
                    sheet.write(_escape_block(block))
                sheet.write(SHEET_END)
            tab_names.append(tab.name)
            row_counts.append(tab.row_count)
        for name, xml in _build_package_parts(tab_names).items():
            with archive.open(name, "w") as part:
                part.write(_escape_block((_XML_DECLARATION + xml).encode()))
    return row_counts


def _build_package_parts(tab_names: Sequence[str]) -> dict[str, str]:
    """Build the workbook, content type and relationship XML parts, keyed by archive path."""
    tabs_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(tab_names, 1)
    )
    sheet_parts = {
        f"worksheets/sheet{n}.xml": "worksheet" for n in range(1, len(tab_names) + 1)
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE}.{part_type}+xml"/>'
        for part, part_type in {"workbook.xml": "sheet.main", **sheet_parts}.items()
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        '<Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>',
        "_rels/.rels": _relations({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{tabs_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relations(sheet_parts),
    }


def _relations(types_by_target: Mapping[str, str]) -> str:
    rels = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (target, rel_type) in enumerate(types_by_target.items(), 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{rels}</Relationships>'


def column_letters(column_no: int) -> str:
    if column_no == 0:
        return ""
    quotient, remainder = divmod(column_no - 1, len(ascii_uppercase))
    return column_letters(quotient) + ascii_uppercase[remainder]


def _escape_block(xml: bytes) -> bytes:
    if not xml.translate(None, _SAFE_BYTES) and b"_x" not in xml:
        return xml
    return _NEEDS_ESCAPE.sub(_escape_character, xml)


def _escape_character(match: re.Match) -> bytes:
    return b"&#13;" if match[0] == b"\r" else b"_x%04X_" % ord(match[0].decode())
