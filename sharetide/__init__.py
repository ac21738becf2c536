"""Market-panel analytics on Spark: growth, concentration, attribution and segmentation for any number of markets.

The most commonly used functions are re-exported here. The rest are in `sharetide.operators` (analyses),
`sharetide.sources` (I/O), `sharetide.plans` (batch jobs) and `sharetide.streaming`.
"""

import sys

from pyspark import cloudpickle

from sharetide.conventions import Anchors, DataQualityError
from sharetide.operators.features import actor_features
from sharetide.operators.ledgers import net_adds, share_shift
from sharetide.operators.quality import qc_report
from sharetide.operators.structure import concentration
from sharetide.operators.trend import market_summary, momentum
from sharetide.plans.cleaning import clean_panel
from sharetide.plans.documents import export_document, fetch_documents
from sharetide.plans.ingest import load_panel, load_workbook_panels
from sharetide.plans.report import (
    Analysis,
    analyze_panel,
    analyze_workbooks,
    build_report,
)
from sharetide.session import build_session
from sharetide.sources.store import current_run
from sharetide.sources.workbooks import read_workbook_folder

__version__ = "0.1.0"

__all__ = [
    "Analysis",
    "Anchors",
    "DataQualityError",
    "actor_features",
    "analyze_panel",
    "analyze_workbooks",
    "build_report",
    "build_session",
    "clean_panel",
    "concentration",
    "current_run",
    "export_document",
    "fetch_documents",
    "load_panel",
    "load_workbook_panels",
    "market_summary",
    "momentum",
    "net_adds",
    "qc_report",
    "read_workbook_folder",
    "share_shift",
]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
