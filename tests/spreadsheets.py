"""A minimal xlsx writer for building test workbooks with arbitrary cell types and sheets."""

from __future__ import annotations

import io
import string
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from xml.sax.saxutils import escape, quoteattr

from sharetide.sources.export import HEADERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """A cell given as the XML that follows its address, like ``t="e"><v>#N/A</v>``."""


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    rels = [
        f'<Relationship Id="r{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    ]
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(rels)}</Relationships>'


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    *,
    inline: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build an xlsx file with the given rows in each sheet. None values produce no cell."""
    shared_strings: dict[str, int] = {}

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return f"><v>{(value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))).days}</v>"
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        return (
            f't="inlineStr"><is>{text}</is>'
            if inline
            else f't="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v>'
        )

    def render_row(row_number: int, values: Sequence) -> str:
        column_values = zip(string.ascii_uppercase, values, strict=False)
        cells = [
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in column_values
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    # Number the worksheet parts in reverse so that readers must resolve sheets through the workbook relationships.
    targets = [
        ("worksheet", f"worksheets/sheet{len(sheets) - i}.xml")
        for i in range(len(sheets))
    ]
    parts = {}
    for (_, target), rows in zip(targets, sheets.values(), strict=True):
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    if shared_strings:
        targets.append(("sharedStrings", "/xl/sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{s}</si>" for s in shared_strings)}</sst>'
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    properties_xml = f'<workbookPr date1904="{int(from_1904)}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _relationships_xml(targets)
    parts["_rels/.rels"] = _relationships_xml([("officeDocument", "xl/workbook.xml")])

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_export_row(actor: str | None, quarter: str, subscribers: object) -> list:
    return [
        actor,
        "Atlantis",
        "Subscribers",
        date(int(quarter[:4]), 3 * int(quarter[5]), 30),
        subscribers,
    ]


def make_market_workbook(
    series: Mapping[str, Sequence], quarters: Sequence[str], *extra_rows: Sequence
) -> bytes:
    """Build a synthetic market export from each actor's quarterly subscriber counts. None values produce no row."""
    rows = [
        make_export_row(actor, quarter, subscribers)
        for actor, counts in series.items()
        for quarter, subscribers in zip(quarters, counts, strict=False)
        if subscribers is not None
    ]
    return make_workbook({"Data": [HEADERS, *reversed(rows), *extra_rows]})
