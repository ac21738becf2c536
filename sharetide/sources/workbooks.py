"""Read and validate delivered xlsx workbooks and convert them to panels. Each workbook is the export of one market.

A deliveries table has ``workbook_id``, ``file_name``, ``received_at`` and the file bytes in ``content``. Compressed
sheets are not splittable, so the unit of parallelism is the file, which the format limits to about a million rows.
`extract_sheets` is the only step that runs in Python. Jobs that derive several results from it checkpoint its output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sharetide.conventions import WORKBOOK_MARKET_KEYS
from sharetide.operators.groups import join_lookup
from sharetide.runtime import spread
from sharetide.sources.export import COLUMNS, HEADERS, panel_columns, is_valid_kpi_value
from sharetide.sources.xlsx import CORRUPT_FILE_ERRORS, Cell, read_sheet

DATA_SHEET = "Data"

_ROWS_PER_BATCH = 10_000
_RAW_ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us"),
        "file_fault": pa.string(),
        "missing_columns": pa.string(),
        "sheet_row": pa.int64(),
        **dict.fromkeys(COLUMNS, pa.string()),
        **dict.fromkeys(
            ("date_is_number", "value_is_number", "counts_from_1904"), pa.bool_()
        ),
    }
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_PATTERN = "*.[xX][lL][sS][xX]"


def _as_deliveries(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("workbook_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of xlsx files, or a single file, as deliveries. The ID is a hash of path and modification time.

    Spark holds the file listing in memory, so store an archive of many millions of files as a deliveries table instead.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _FILE_PATTERN)
        .load(str(folder))
    )
    # Reuse Spark's existing file listing without transferring it out of the JVM.
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return with_unscanned_files(
        _as_deliveries(files_df), DataFrame(paths_jdf, spark).toDF("path")
    )


def with_unscanned_files(scanned_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Add an empty delivery for each URI in ``paths_df`` missing from the scan, since Spark skips zero-byte files."""
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    empty_file_columns = {
        "path": path,
        "modificationTime": F.lit(None).cast("timestamp"),
        "content": F.lit(b""),
    }
    skipped_df = _as_deliveries(paths_df.withColumns(empty_file_columns)).join(
        scanned_df, "file_name", "anti"
    )
    return scanned_df.unionByName(skipped_df)


def stream_workbook_folder(
    spark: SparkSession, folder: str, *, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the xlsx files arriving in ``folder`` as deliveries. See also `with_unscanned_files`."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.options(
        pathGlobFilter=_FILE_PATTERN, maxFilesPerTrigger=files_per_batch
    ).load(str(folder))
    return _as_deliveries(files_df)


def _iter_raw_rows(delivery: dict[str, Any]) -> Iterator[dict[str, Any]]:
    """Yield one file metadata row, followed by the file's data rows."""
    try:
        sheet = read_sheet(delivery.pop("content") or b"", DATA_SHEET, HEADERS)
    except CORRUPT_FILE_ERRORS:
        yield {**delivery, "file_fault": "unreadable"}
        return
    if sheet is None:
        yield {**delivery, "file_fault": "no_data_sheet"}
        return
    if sheet.absent_headers:
        delivery |= {
            "file_fault": "missing_columns",
            "missing_columns": ",".join(sheet.absent_headers),
        }
    yield delivery

    blank_cell = Cell(None)
    for row_number, cells in sheet.rows:
        actor, country, kpi, date, value = (
            cells.get(header, blank_cell) for header in HEADERS
        )
        yield {
            "workbook_id": delivery["workbook_id"],
            "sheet_row": row_number,
            "actor_label": actor.text,
            "country_label": country.text,
            "kpi_label_corporate": kpi.text,
            "fact_date": date.text,
            "kpi_value": value.text,
            "date_is_number": date.is_number,
            "value_is_number": value.is_number,
            "counts_from_1904": sheet.counts_from_1904,
        }


def _extract_raw_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for delivery in batch.to_pylist()
        for row in _iter_raw_rows(delivery)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _RAW_ROW_SCHEMA)


def _parse_date_cell() -> Column:
    """Parse ``fact_date`` from an Excel serial number (up to the end of 9999) or a YYYY-MM-DD string."""

    def serial_to_date(epoch: str) -> Column:
        return F.date_add(F.lit(epoch).cast("date"), serial.cast("int"))

    serial = F.floor(F.nanvl(F.col("fact_date").try_cast("double"), F.lit(None)))
    date_1904 = F.when(serial.between(0, 2_957_003), serial_to_date("1904-01-01"))
    # Excel's 1900 date system wrongly treats 1900 as a leap year: serial 60 is the nonexistent 29 February.
    date_1900 = F.when(serial.between(1, 59), serial_to_date("1899-12-31")).when(
        serial.between(61, 2_958_465), serial_to_date("1899-12-30")
    )
    from_text = F.when(
        F.col("fact_date").rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"),
        F.col("fact_date").try_cast("date"),
    )
    from_serial = F.when(F.col("counts_from_1904"), date_1904).otherwise(date_1900)
    return F.when(F.col("date_is_number"), from_serial).otherwise(from_text)


def extract_sheets(deliveries_df: DataFrame) -> DataFrame:
    """Extract typed rows from each ``Data`` sheet, plus one row per file (null ``sheet_row``) for file-level errors."""
    files_df = deliveries_df.select(
        "workbook_id",
        "file_name",
        F.col("received_at").cast("timestamp_ntz"),
        "content",
    )
    raw_df = spread(files_df).mapInArrow(
        _extract_raw_batches,
        from_arrow_schema(_RAW_ROW_SCHEMA, prefer_timestamp_ntz=True),
    )
    value = F.when(F.col("value_is_number"), F.col("kpi_value").try_cast("double"))
    typed_df = raw_df.withColumns({"fact_date": _parse_date_cell(), "kpi_value": value})
    return typed_df.drop("date_is_number", "value_is_number", "counts_from_1904")


def sheet_rows(sheets_df: DataFrame) -> DataFrame:
    """Select the raw export rows from `extract_sheets`. Blank, error or mistyped cells and missing columns are null."""
    return sheets_df.where(F.isnotnull("sheet_row")).select(
        "workbook_id", "sheet_row", *COLUMNS
    )


def unread_workbooks(sheets_df: DataFrame) -> DataFrame:
    """Return the files from which no sheet could be read, with ``status`` ``unreadable`` or ``no_data_sheet``."""
    failed_df = sheets_df.where(F.col("file_fault").isin("unreadable", "no_data_sheet"))
    return failed_df.select(
        "workbook_id", "file_name", "received_at", F.col("file_fault").alias("status")
    )


def validate_workbooks(sheets_df: DataFrame) -> DataFrame:
    """Return one validation result per workbook.

    ``status`` is the first match among ``unreadable``, ``no_data_sheet``, ``missing_columns``, ``missing_values``
    (a row has no valid KPI value), ``missing_keys`` (a row has no actor or date) and ``ok``. Row counts are null unless
    the file has all required columns.
    """
    is_data_row = F.isnotnull("sheet_row")
    count_conditions = {
        "n_rows": is_data_row,
        "missing_values": is_data_row & ~is_valid_kpi_value(),
        "missing_keys": is_data_row & (F.isnull("actor_label") | F.isnull("fact_date")),
    }
    summary_df = sheets_df.groupBy("workbook_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("file_name", "received_at", "file_fault", "missing_columns")
        ],
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    row_errors = [
        F.when(F.col(name) > 0, name) for name in ("missing_values", "missing_keys")
    ]
    return summary_df.select(
        "workbook_id",
        "file_name",
        "received_at",
        F.coalesce("file_fault", *row_errors, F.lit("ok")).alias("status"),
        "missing_columns",
        *[
            F.when(F.isnull("file_fault"), F.col(name)).alias(name)
            for name in count_conditions
        ],
    )


def rejected_workbooks(validation_df: DataFrame) -> DataFrame:
    """Return the validation results whose ``status`` is not ``ok``."""
    return validation_df.where(F.col("status") != "ok")


def workbook_panels(sheets_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return panel rows for all workbooks not in ``rejected_df``. A single invalid row rejects the whole workbook."""
    accepted_df = join_lookup(
        sheet_rows(sheets_df),
        rejected_df.select(*WORKBOOK_MARKET_KEYS),
        WORKBOOK_MARKET_KEYS,
        "anti",
    )
    return accepted_df.select(*WORKBOOK_MARKET_KEYS, *panel_columns())
