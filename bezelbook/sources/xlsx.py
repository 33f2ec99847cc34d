"""Read the cells of a single XLSX file as text. Runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Set
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from string import ascii_uppercase
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

from bezelbook.sinks.xlsx import SHEET_END, SHEET_START, column_letters

# Cell values treated as null.
BLANK_TEXTS = frozenset(
    ["", "#N/A", "N/A", "n/a", "NA", "NaN", "nan", "None", "NULL", "null"]
)

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_CHUNK_BYTES = 16 * 1024
_BUILT_IN_DATE_FORMATS = {str(number) for number in (*range(14, 23), 45, 46, 47)}
_SINGLE_LETTER_COLUMNS = {
    letter: number for number, letter in enumerate(ascii_uppercase, 1)
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class Workbook:
    """Reader for an XLSX file. Any method may raise if the file is corrupt."""

    def __init__(self, content: bytes, blank_texts: Set[str] = BLANK_TEXTS):
        self._blank_texts = blank_texts
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._relations("").values())["officeDocument"]
        self._root = fromstring(self._archive.read(main_part))
        self._ns = self._root.tag.removesuffix("workbook")
        self._value_tag, self._text_tag = f"{self._ns}v", f"{self._ns}t"
        self._inline_tag, self._run_tag = f"{self._ns}is", f"{self._ns}r"
        self._parts = self._relations(main_part)
        parts_by_type = dict(self._parts.values())
        self._strings = self._shared_strings(parts_by_type.get("sharedStrings"))
        self._date_styles = self._find_date_styles(parts_by_type.get("styles"))
        properties = self._root.find(f"{self._ns}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self) -> Iterator[tuple[int, str, int, list[str | None]]]:
        """Yield (tab position, tab name, row number, cells) up to each tab's last non-empty row."""
        for position, tab in enumerate(self._root.iter(f"{self._ns}sheet"), 1):
            rel_id = next(value for name, value in tab.items() if name.endswith("}id"))
            prev_row_no = 0
            for row_no, cells in self._filled_rows(self._parts[rel_id][1]):
                for blank_row_no in range(prev_row_no + 1, row_no):
                    yield position, tab.attrib["name"], blank_row_no, []
                yield position, tab.attrib["name"], row_no, cells
                prev_row_no = row_no

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of `part` to its type and the target's archive path."""
        folder, name = posixpath.split(part)
        rels = fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in rels
        }

    def _children(self, part: str, path: str = ".") -> Iterator[Element]:
        """Yield the children of the element at `path`, parsing incrementally to limit memory."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        parent = []
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.iterfind(f"*/{path}"):
                    # The last child may continue in the next chunk.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from parent

    def _shared_strings(self, part: str | None) -> list[str]:
        return (
            [self._joined_runs(item) for item in self._children(part)] if part else []
        )

    def _find_date_styles(self, part: str | None) -> set[str]:
        if part is None:
            return set()
        styles = fromstring(self._archive.read(part))
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for num_format in styles.iterfind(f"{self._ns}numFmts/{self._ns}numFmt"):
            code = _FORMAT_LITERALS.sub("", num_format.get("formatCode", ""))
            is_date[num_format.get("numFmtId")] = any(
                letter in "dmyhs" for letter in code.lower()
            )
        formats = styles.iterfind(f"{self._ns}cellXfs/{self._ns}xf")
        return {
            str(i)
            for i, style in enumerate(formats)
            if is_date.get(style.get("numFmtId"))
        }

    def _filled_rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no = 0
        for row in self._children(part, f"{self._ns}sheetData"):
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            if not prev_row_no < row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} is out of place")
            values, column = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                column = (
                    _SINGLE_LETTER_COLUMNS.get(letters)
                    or _column_number(letters)
                    or column + 1
                )
                text = self._cell_text(cell)
                if text not in self._blank_texts:
                    values[column] = text
            if values:
                yield row_no, list(map(values.get, range(1, max(values) + 1)))

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline_tag)
            return "" if item is None else self._joined_runs(item)
        value = cell.findtext(self._value_tag)
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return self._date_text(float(value)) if is_date else _format_number(value)
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
            return (timestamp + timedelta(seconds=0.5)).isoformat(" ", "seconds")
        return _unescape(value)

    def _joined_runs(self, item: Element) -> str:
        """Return the text of a plain or rich text string item, excluding phonetic hints."""
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return _unescape(text)

    def _date_text(self, days: float) -> str:
        if self._epoch.year == 1899 and 1 <= days < 60:
            days += 1  # Excel incorrectly treats 1900 as a leap year.
        try:
            return (self._epoch + timedelta(seconds=round(days * 86_400))).isoformat(
                " "
            )
        except OverflowError:
            return ""


class GeneratedWorkbook(Workbook):
    """Fast reader for `write_workbook` output. Only the empty string is treated as null.

    The markup is known, so one regex match extracts a row's cells without building an XML tree. At
    the first unexpected markup, it falls back to the general parser, which raises on corruption.
    """

    def __init__(self, content: bytes):
        super().__init__(content, blank_texts={""})

    def _filled_rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no = 0
        try:
            for row_no, cells in self._known_rows(part):
                yield row_no, cells
        except _UnexpectedMarkupError:
            yield from (row for row in super()._filled_rows(part) if row[0] > row_no)

    def _known_rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no, pattern = 0, None
        for block in self._row_blocks(part):
            pattern = pattern or _compile_row_pattern(
                block.count("</c>", 0, block.index("</row>"))
            )
            has_escapes = "&" in block or "_x" in block
            for row_no_str, *texts in pattern.findall(block):
                prev_row_no, row_no = row_no, int(row_no_str or 0)
                if not prev_row_no < row_no <= MAX_ROWS:
                    raise _UnexpectedMarkupError
                cells = [
                    text or None
                    for text in (map(_decode_xml_text, texts) if has_escapes else texts)
                ]
                while cells and cells[-1] is None:
                    cells.pop()
                if cells:
                    yield row_no, cells

    def _row_blocks(self, part: str) -> Iterator[str]:
        """Yield a tab's row XML in blocks of complete rows."""
        buffer = b""
        with self._archive.open(part) as stream:
            if stream.read(len(SHEET_START)) != SHEET_START:
                raise _UnexpectedMarkupError
            while chunk := stream.read(max(_CHUNK_BYTES, len(buffer))):
                rows, end_tag, buffer = (buffer + chunk).rpartition(b"</row>")
                if end_tag:
                    yield (rows + end_tag).decode()
        if buffer != SHEET_END:
            raise _UnexpectedMarkupError


class _UnexpectedMarkupError(Exception):
    """Raised when a tab's XML does not match the markup produced by `write_workbook`."""


@cache
def _compile_row_pattern(width: int) -> re.Pattern:
    """Compile a regex capturing row number and cell values. Other input matches with no number."""
    prefix = '(?: t="inlineStr"><is><t xml:space="preserve">|><v>(?=(?:0|[1-9][0-9]{0,14})<))'
    cells_pattern = "".join(
        f'(?:<c r="{column_letters(column)}[0-9]+"{prefix}([^<]*)</(?:t></is|v)></c>|)'
        for column in range(1, width + 1)
    )
    return re.compile(f'<row r="([0-9]+)">{cells_pattern}</row>|.+', re.DOTALL)


def _decode_xml_text(markup: str) -> str:
    return _unescape(fromstring(f"<t>{markup}</t>").text if "&" in markup else markup)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * len(_SINGLE_LETTER_COLUMNS) + _SINGLE_LETTER_COLUMNS[letter]
    if number > MAX_COLUMNS:
        raise ValueError(f"column {letters} is out of place")
    return number


def _format_number(value: str) -> str:
    """Format a double as its shortest round-trip decimal, with no exponent or trailing '.0'."""
    shortest = repr(float(value) or 0.0)
    return (
        format(Decimal(shortest), "f") if "e" in shortest else shortest
    ).removesuffix(".0")


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
