"""Tests for workbook parsing and export loading. Generated inputs deliberately include corrupt files and cells."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from sharetide import (
    DataQualityError,
    current_run,
    load_panel,
    load_workbook_panels,
    read_workbook_folder,
)
from sharetide.plans.ingest import scan_workbooks
from sharetide.sources.export import COLUMNS, HEADERS, tidy_panel, validate_export
from sharetide.sources.tables import read_export, read_table
from sharetide.sources.workbooks import extract_sheets, sheet_rows, validate_workbooks
from sharetide.sources.xlsx import CORRUPT_FILE_ERRORS, read_sheet
from tests.compare import assert_same_rows
from tests.panels import QUARTERS, SIX_ACTORS, make_df
from tests.spreadsheets import (
    RawCell,
    make_export_row,
    make_market_workbook,
    make_workbook,
)

ERROR = RawCell('t="e"><v>#N/A</v>')
VALID_WORKBOOK = make_market_workbook(SIX_ACTORS, QUARTERS)


def deliveries(spark, *contents: bytes):
    rows = [
        (i, f"file {i}.xlsx", datetime(2023, 1, 1), content)
        for i, content in enumerate(contents)
    ]
    return make_df(spark, rows, "workbooks")


def scan_sheet_rows(spark, *contents: bytes):
    return sheet_rows(extract_sheets(deliveries(spark, *contents))).orderBy(
        "workbook_id", "sheet_row"
    )


def modify_sheet(content: bytes, transform) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                (
                    transform(source.read(name))
                    if "worksheets" in name
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(
            *[
                st.text(
                    st.characters(exclude_categories=["C"]) | st.sampled_from("\t\n<&"),
                    min_size=1,
                )
            ]
            * 3,
            st.dates(min_value=date(1904, 1, 1)),
            st.floats(allow_nan=False, allow_infinity=False),
        ),
        min_size=5,
    ),
    inline=st.booleans(),
    from_1904=st.booleans(),
)
def test_workbook_round_trip_preserves_rows(spark, rows, inline, from_1904):
    content = make_workbook(
        {"Notes": [["first"]], "Data": [HEADERS, *rows]},
        inline=inline,
        from_1904=from_1904,
    )
    assert scan_sheet_rows(spark, content).collect() == [
        (0, row_number, *row) for row_number, row in enumerate(rows, 2)
    ]


def test_matches_columns_by_exact_name_and_skips_blank_rows(spark):
    rows = [
        [
            "Note",
            "Kpi_value",
            "country_label",
            "Actor_label",
            "Kpi_value",
            "Fact_date ",
        ],
        ["x", 5, "Mu", "A", 6, date(2021, 3, 31)],
        ["only a note", RawCell('s="1">')],
        [],
        [None, ERROR],
    ]
    assert scan_sheet_rows(spark, make_workbook({"Data": rows})).collect() == [
        (0, 2, "A", None, None, None, 5.0),
        (0, 5, *[None] * 5),
    ]


def test_parses_cell_types(spark):
    rich_text = RawCell(
        't="inlineStr"><is><r><rPr><b/></rPr><t>Big</t></r><r><t> TV</t></r><rPh><t>hint</t></rPh></is>'
    )
    cases = [
        (rich_text, "Big TV", None),
        (RawCell("><f>2+3</f><v>5</v>"), "5", 5.0),
        (RawCell('t="str"><f>A1</f><v>12</v>'), "12", None),
        (RawCell('t="b"><v>1</v>'), "1", None),
        (RawCell("><v>1.5E3</v>"), "1.5E3", 1500.0),
        ("one_x000D_two_x005F_x000D_", "one\rtwo_x000D_", None),
        (ERROR, None, None),
    ]
    content = make_workbook(
        {
            "Data": [
                ["Actor_label", "Kpi_value"],
                *[[cell, cell] for cell, _, _ in cases],
            ]
        }
    )
    assert scan_sheet_rows(spark, content).select(
        "actor_label", "kpi_value"
    ).collect() == [case[1:] for case in cases]


def test_parses_date_formats(spark):
    cases = {
        44286.99: date(2021, 3, 31),
        1: date(1900, 1, 1),
        59: date(1900, 2, 28),
        61: date(1900, 3, 1),
    }
    cases |= {
        "2020-02-29": date(2020, 2, 29),
        RawCell('t="d"><v>2021-06-30T23:00:00</v>'): date(2021, 6, 30),
    }
    cases |= dict.fromkeys(
        [
            60,
            0,
            -4,
            3e6,
            1e300,
            "44286",
            "2022-02-30",
            "2021-3-1",
            "2021-03-01 ",
            "2021-03-01\n",
        ]
    )
    content = make_workbook({"Data": [["Fact_date"], *[[cell] for cell in cases]]})
    assert [row.fact_date for row in scan_sheet_rows(spark, content).collect()] == list(
        cases.values()
    )


def test_parses_rows_and_cells_without_references(spark):
    without_refs = modify_sheet(
        VALID_WORKBOOK, lambda xml: re.sub(rb' r="\w+"', b"", xml)
    )
    assert (
        scan_sheet_rows(spark, without_refs).collect()
        == scan_sheet_rows(spark, VALID_WORKBOOK).collect()
    )


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, len(VALID_WORKBOOK) - 1), st.binary(max_size=6))
def test_corrupt_workbook_raises_only_expected_errors(offset, random_bytes):
    try:
        sheet = read_sheet(
            VALID_WORKBOOK[:offset] + random_bytes + VALID_WORKBOOK[offset + 3 :],
            "Data",
            HEADERS,
        )
    except CORRUPT_FILE_ERRORS:
        return
    assert sheet == read_sheet(VALID_WORKBOOK, "Data", HEADERS)


def test_workbook_validation_reports_first_matching_status(spark):
    row = make_export_row("A", "2021Q1", 1)
    cases = [
        (b"", "unreadable", None, None, None, None),
        (b"Actor_label;Kpi_value", "unreadable", None, None, None, None),
        (VALID_WORKBOOK[:-40], "unreadable", None, None, None, None),
        (
            modify_sheet(VALID_WORKBOOK, lambda xml: xml[:-200]),
            "unreadable",
            None,
            None,
            None,
            None,
        ),
        (
            make_workbook({"data": [HEADERS, row]}),
            "no_data_sheet",
            None,
            None,
            None,
            None,
        ),
        (
            make_workbook({"Data": [HEADERS[1:3]]}),
            "missing_columns",
            "Actor_label,Fact_date,Kpi_value",
            None,
            None,
            None,
        ),
        (
            make_workbook({"Data": [[], HEADERS]}),
            "missing_columns",
            ",".join(sorted(HEADERS)),
            None,
            None,
            None,
        ),
        (
            make_market_workbook({None: ["n/a"], "B": [2.0**63, 4]}, QUARTERS),
            "missing_values",
            None,
            3,
            2,
            1,
        ),
        (
            make_market_workbook({None: [3], "B": [4]}, QUARTERS),
            "missing_keys",
            None,
            2,
            0,
            1,
        ),
        (make_workbook({"Data": [HEADERS]}), "ok", None, 0, 0, 0),
        (
            make_workbook(
                {"Data": [HEADERS, row, row, ["B", None, None, "2021-01-05", -2]]}
            ),
            "ok",
            None,
            3,
            0,
            0,
        ),
    ]
    validation_df = validate_workbooks(
        extract_sheets(deliveries(spark, *[case[0] for case in cases]))
    )
    assert_same_rows(
        validation_df,
        [
            (i, f"file {i}.xlsx", datetime(2023, 1, 1), *case[1:])
            for i, case in enumerate(cases)
        ],
    )


def test_loads_valid_workbooks_in_order_and_rejects_workbook_with_invalid_row(
    spark, six_actors, tmp_path
):
    invalid_workbook = make_market_workbook(
        SIX_ACTORS, QUARTERS, make_export_row("Giant A", "2023Q1", None)
    )
    workbooks_df = deliveries(
        spark,
        invalid_workbook,
        VALID_WORKBOOK,
        make_market_workbook({"A": [2.7, -2.7]}, QUARTERS),
    )
    panel = load_workbook_panels(workbooks_df, tmp_path)
    assert panel.collect() == [
        *six_actors.collect(),
        (2, "A", "2021Q1", 2),
        (2, "A", "2021Q2", -2),
    ]
    rejected_df = current_run(spark, tmp_path).read("refused")
    assert_same_rows(
        rejected_df.select("file_name", "status", "missing_values"),
        [("file 0.xlsx", "missing_values", 1)],
    )
    with pytest.raises(DataQualityError, match="Kpi_value.*file 0.xlsx"):
        load_workbook_panels(workbooks_df, tmp_path, strict=True)


def test_reads_folder_and_reports_unreadable_files(spark, tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    files = {
        "a+b 100% é.xlsx": VALID_WORKBOOK,
        "LOUD.XLSX": VALID_WORKBOOK,
        "em+pty é.xlsx": b"",
        "cut.xlsx": VALID_WORKBOOK[:99],
        "x.txt": b"x",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    assert (
        scan_workbooks(read_workbook_folder(spark, folder), tmp_path / "out").count()
        == 102
    )
    unreadable_df = (
        current_run(spark, tmp_path / "out")
        .read("unread_workbooks")
        .select("file_name", "status")
    )
    assert_same_rows(
        unreadable_df, [("em+pty é.xlsx", "unreadable"), ("cut.xlsx", "unreadable")]
    )
    assert read_workbook_folder(spark, folder / "LOUD.XLSX").count() == 1


def test_loaded_row_counts_match_workbook_validation(spark, medium_dir, tmp_path):
    workbooks_df = read_table(spark, medium_dir, "workbooks")
    validation_df = validate_workbooks(extract_sheets(workbooks_df))
    assert validation_df.count() == workbooks_df.count()
    row_counts_df = (
        load_workbook_panels(workbooks_df, tmp_path)
        .dropna()
        .groupBy("workbook_id")
        .count()
    )
    assert_same_rows(
        row_counts_df,
        validation_df.filter("status = 'ok' AND n_rows > 0").select(
            "workbook_id", "n_rows"
        ),
    )


def test_every_export_row_is_loaded_or_quarantined_with_reasons(
    spark, awkward_dir, tmp_path
):
    export = read_export(spark, awkward_dir)
    panel_rows = load_panel(export, tmp_path).collect()
    quarantine_df = current_run(spark, tmp_path).read("quarantine")
    assert len(panel_rows) + quarantine_df.count() == export.count()
    assert [row[:4] for row in panel_rows] == sorted(row[:4] for row in panel_rows)
    reason_counts_df = (
        quarantine_df.filter("actor_label = 'Odd'").groupBy("reasons").count()
    )
    assert_same_rows(reason_counts_df, [(["missing_value"], 2), (["out_of_range"], 5)])
    assert quarantine_df.filter("size(reasons) = 5").count() == 1


def test_strict_load_raises_with_invalid_row_count_and_preserves_previous_run(
    spark, awkward_dir, tmp_path
):
    export = read_export(spark, awkward_dir).filter("actor_label = 'Odd'")
    load_panel(export, tmp_path)
    load_panel(export.filter("kpi_value = -2.7"), tmp_path, strict=True)
    with pytest.raises(DataQualityError, match="2 without a kpi_value"):
        load_panel(export, tmp_path, strict=True)
    assert current_run(spark, tmp_path).read("panel").collect() == [
        ("Lemuria", "Paid", "Odd", "2021Q1", -2)
    ]


def test_missing_export_columns_are_reported_in_order(spark, awkward_dir):
    with pytest.raises(
        DataQualityError, match="columns: actor_label, fact_date, kpi_value$"
    ):
        validate_export(
            read_export(spark, awkward_dir).drop(
                "kpi_value", "fact_date", "actor_label"
            )
        )


def test_casts_string_export_columns(spark):
    rows = [
        ("A", "Mu", "Paid", "2021-12-31 23:59:59", "7.9"),
        ("B", "Mu", "Paid", "soon", "1"),
    ]
    export = make_df(
        spark, rows, ", ".join(f"{name.capitalize()} string" for name in COLUMNS)
    )
    assert tidy_panel(export).collect() == [("Mu", "Paid", "A", "2021Q4", 7)]
