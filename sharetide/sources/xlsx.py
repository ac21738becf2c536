"""Read selected columns from one sheet of an xlsx file (ECMA-376) as raw strings.

Date and number parsing and validation are done in Spark, in `sharetide.sources.workbooks`.
"""

from __future__ import annotations

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that the zip and XML readers raise for truncated, encrypted or otherwise corrupt files.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_ROW_NUMBER_LIMIT = 2**31


class Cell(NamedTuple):
    """A non-blank cell. ``text`` is None for error cells."""

    text: str | None
    is_number: bool = False


class Sheet(NamedTuple):
    """A parsed sheet. ``rows`` pairs each row number with that row's cells, keyed by header."""

    absent_headers: list[str]
    counts_from_1904: bool
    rows: list[tuple[int, dict[str, Cell]]]


def read_sheet(content: bytes, sheet_name: str, headers: Sequence[str]) -> Sheet | None:
    """Read the sheet named exactly ``sheet_name``, or return None if it does not exist.

    Row 1 is the header row; for duplicate headers, the leftmost column is used. Rows that are blank under all of
    ``headers`` are skipped. Formula cells return their cached values. Raises one of `CORRUPT_FILE_ERRORS` if the file
    is unreadable.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        entry = next(
            (
                sheet
                for sheet in workbook.iterfind("{*}sheets/{*}sheet")
                if sheet.get("name") == sheet_name
            ),
            None,
        )
        if entry is None:
            return None
        relationship_id = {
            _strip_namespace(attribute): value for attribute, value in entry.items()
        }["id"]
        string_items = (
            _iter_elements(archive, parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else []
        )
        shared_strings = [_join_text_runs(item) for item in string_items]
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.iterfind("{*}workbookPr")
        )

        columns: dict[str, int] = {}
        rows, row_number = [], 0
        for row in _iter_elements(archive, parts[relationship_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            if row_number > _ROW_NUMBER_LIMIT:
                raise ValueError(f"Impossible row number {row_number}")
            cells = _parse_cells(row, shared_strings)
            if row_number == 1:
                columns = {
                    cells[col].text: col
                    for col in sorted(cells, reverse=True)
                    if cells[col].text in headers
                }
            elif selected_cells := {
                header: cells[col] for header, col in columns.items() if col in cells
            }:
                rows.append((row_number, selected_cells))
    return Sheet(sorted(set(headers) - set(columns)), uses_1904_epoch, rows)


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target path of each relationship of ``part``, keyed by both relationship id and type."""
    folder, file_name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{file_name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return parts


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream a part's ``tag`` elements, clearing each after use to avoid holding the whole XML document in memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _join_text_runs(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic guides."""
    namespace = item.tag.rpartition("}")[0]
    text = item.findtext(namespace + "}t", "")
    for run in item.findall(namespace + "}r"):
        text += run.findtext(namespace + "}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _parse_cells(row: Element, shared_strings: list[str]) -> dict[int, Cell]:
    """Return the non-blank cells of a row, keyed by column number."""
    namespace = row.tag.removesuffix("row")
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    cells, column = {}, 0
    for cell in row.findall(namespace + "c"):
        column = _column_number(cell.get("r", "").rstrip(string.digits)) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(value_tag)
        if cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "inlineStr" and (inline := cell.find(inline_tag)) is not None:
            value = _join_text_runs(inline)
        elif cell_type == "d" and value:
            value = value.partition("T")[0]
        if value:
            cells[column] = Cell(None if cell_type == "e" else value, cell_type == "n")
    return cells
