"""Ingest exports and workbooks into panel tables, quarantining invalid input. A rerun replaces the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import EXPORT_MARKET_KEYS, WORKBOOK_MARKET_KEYS, Keys
from sharetide.operators.quality import require_empty
from sharetide.runtime import checkpoint
from sharetide.sources import workbooks
from sharetide.sources.export import invalid_rows, require_valid, tidy_panel
from sharetide.sources.store import publishing


def _sort_by_panel_key(panel: DataFrame, by: Keys) -> DataFrame:
    """Sort globally by market, actor and quarter.

    Range partitioning splits large markets. The source partition ID is a tiebreaker, so duplicate keys can split too.
    """
    with_partition_id = panel.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*by, "actor", "quarter", "_origin").drop("_origin")


def load_panel(export: DataFrame, out_dir: str, *, strict: bool = False) -> DataFrame:
    """Write a bulk export's valid rows to ``panel`` and its invalid rows, with rejection reasons, to ``quarantine``.

    With ``strict``, any invalid row fails the job before it writes. Returns the stored panel.
    """
    if strict:
        require_valid(export)
    with publishing(export.sparkSession, out_dir) as run:
        tables = {
            "panel": _sort_by_panel_key(tidy_panel(export), EXPORT_MARKET_KEYS),
            "quarantine": invalid_rows(export),
        }
        return run.write_all(tables)["panel"]


def scan_workbooks(deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Return the raw rows of all readable workbooks, and record unreadable ones in the ``unread_workbooks`` table."""
    sheets = checkpoint(workbooks.extract_sheets(deliveries))
    with publishing(deliveries.sparkSession, out_dir) as run:
        run.write("unread_workbooks", workbooks.unread_workbooks(sheets))
    return workbooks.sheet_rows(sheets)


def load_workbook_panels(
    deliveries: DataFrame, out_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write the rows of valid workbooks to ``panel`` and record rejected workbooks, with their errors, in ``refused``.

    With ``strict``, any rejected workbook fails the job before it writes. Returns the stored panel.
    """
    sheets = checkpoint(workbooks.extract_sheets(deliveries))
    rejected = workbooks.rejected_workbooks(workbooks.validate_workbooks(sheets))
    if strict:
        require_empty(
            rejected.drop("received_at"),
            "Workbooks are unreadable or lack columns, keys or a Kpi_value",
        )
    with publishing(deliveries.sparkSession, out_dir) as run:
        panel = workbooks.workbook_panels(sheets, run.write("refused", rejected))
        return run.write("panel", _sort_by_panel_key(panel, WORKBOOK_MARKET_KEYS))
