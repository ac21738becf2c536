"""Run a job from the command line or under spark-submit."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sharetide import __version__
from sharetide.conventions import (
    DEFAULT_ANCHORS,
    DEFAULT_TOP_N,
    Anchors,
    DataQualityError,
)
from sharetide.operators.kmeans import SEARCH, Search
from sharetide.plans import cleaning, documents, ingest, maintenance, report
from sharetide.session import build_session
from sharetide.sources.store import current_run, list_superseded_folders
from sharetide.sources.tables import read_panel, read_table, stream_table
from sharetide.sources.workbooks import read_workbook_folder
from sharetide.streaming import ingest as arrivals
from sharetide.streaming import revisions

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_ARGUMENTS = {
    "xlsx": {"help": "a folder of xlsx files, or one file"},
    "export": {"help": "the bulk export"},
    "data_dir": {"help": "the folder of the input tables"},
    "out_dir": {"help": "the job's output folder"},
    "panel": {"help": "a Parquet panel of one market: actor, quarter and subscribers"},
    "json_file": {"help": "the new file to write"},
    "market": {
        "nargs": "*",
        "metavar": "COLUMN=VALUE",
        "help": "the market, if there are several",
    },
    "--quarantine-dir": {
        "required": True,
        "help": "output folder for the rows that are set aside",
    },
    "--work-dir": {
        "required": True,
        "help": "output folder for the panel and everything else with raw figures",
    },
    "--publish-dir": {
        "required": True,
        "help": "output folder for result tables, chart data and documents",
    },
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc", "csv", "json"],
        "help": "format of the export",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid row instead of quarantining it",
    },
    "--anchors": {
        "nargs": 3,
        "default": DEFAULT_ANCHORS.quarters,
        "metavar": ("BASE", "START", "END"),
        "help": "quarters",
    },
    "--quarters": {
        "nargs": 2,
        "required": True,
        "metavar": ("START", "END"),
        "help": "the compared quarters",
    },
    "--top": {"type": int, "default": DEFAULT_TOP_N, "help": "length of the top lists"},
    "--max-segments": {
        "type": int,
        "default": SEARCH.k_max,
        "help": "the largest k that is tried",
    },
    "--seed": {
        "type": int,
        "default": SEARCH.seed,
        "help": "seed of the k-means starts",
    },
    "--every": {
        "help": "keep running at this interval, like '5 minutes'; by default stop when the input is used up"
    },
}


def _build_analysis_config(args: Namespace) -> report.Analysis:
    return report.Analysis(
        Anchors(*args.anchors),
        args.top,
        Search(k_max=args.max_segments, seed=args.seed),
    )


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.load(args.export, format=args.format, header=True, escape='"')


def analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyse each xlsx workbook as one market."""
    deliveries = read_workbook_folder(spark, args.xlsx)
    return report.analyze_workbooks(
        deliveries,
        args.work_dir,
        args.publish_dir,
        analysis=_build_analysis_config(args),
    )


def build_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyse every market of a bulk export."""
    return report.build_report(
        _read_export(spark, args),
        args.work_dir,
        args.publish_dir,
        analysis=_build_analysis_config(args),
    )


def analyze_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Analyse the panel of a single market."""
    return report.analyze_panel(
        spark.read.parquet(args.panel),
        args.publish_dir,
        analysis=_build_analysis_config(args),
    )


def clean_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Standardize actor names, deduplicate rows and quarantine suspect values in the stored panel."""
    return cleaning.clean_panel(
        read_panel(spark, args.data_dir), args.out_dir, args.quarantine_dir
    )


def document(spark: SparkSession, args: Namespace) -> None:
    """Write one market's stored metrics document to a JSON file."""
    documents.export_document(
        spark,
        args.out_dir,
        dict(pair.split("=", 1) for pair in args.market),
        args.json_file,
    )


def load_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a bulk export as a panel."""
    return ingest.load_panel(
        _read_export(spark, args), args.out_dir, strict=args.strict
    )


def load_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store all valid workbooks as a panel."""
    return ingest.load_workbook_panels(
        read_workbook_folder(spark, args.xlsx), args.out_dir, strict=args.strict
    )


def merge_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the latest valid delivery of each workbook."""
    return maintenance.merge_workbook_deliveries(
        read_workbook_folder(spark, args.xlsx), args.out_dir
    )


def upsert_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the pending updates into the panel."""
    updates = read_table(spark, args.data_dir, "panel_updates")
    return maintenance.upsert_panel(
        read_panel(spark, args.data_dir), updates, args.out_dir
    )


def refresh_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the stored metrics of the markets that have updates."""
    updates = read_table(spark, args.data_dir, "panel_updates")
    return maintenance.refresh_market_metrics(
        read_panel(spark, args.data_dir), updates, args.out_dir
    )


def stream_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load workbooks as they arrive in a folder."""
    return arrivals.ingest_workbook_folder(
        spark, args.xlsx, args.out_dir, every=args.every
    ).result()


def stream_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain market totals and growth from a stream of export rows."""
    export = stream_table(spark, args.data_dir, "export_rows")
    return arrivals.keep_market_summary(export, args.out_dir, every=args.every).result()


def stream_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain data quality counts from a stream of panel rows."""
    panel = stream_table(spark, args.data_dir, "subscriber_panel")
    return arrivals.keep_quality_counts(panel, args.out_dir, every=args.every).result()


def stream_figures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the latest version of each panel record from a stream of updates."""
    updates = stream_table(spark, args.data_dir, "panel_updates")
    return revisions.keep_latest_figures(
        updates, args.out_dir, every=args.every
    ).result()


def stream_concentration(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain concentration metrics from a stream of updates."""
    panel = read_panel(spark, args.data_dir)
    updates = stream_table(spark, args.data_dir, "panel_updates")
    return revisions.maintain_concentration(
        panel, updates, args.out_dir, every=args.every
    ).result()


def stream_gainers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain each market's top gainers from a stream of updates."""
    panel = read_panel(spark, args.data_dir)
    updates = stream_table(spark, args.data_dir, "panel_updates")
    start, end = args.quarters
    job = revisions.maintain_top_gainers(
        panel,
        updates,
        args.out_dir,
        start=start,
        end=end,
        top=args.top,
        every=args.every,
    )
    return job.result()


def current(spark: SparkSession, args: Namespace) -> None:
    """Print the folder of the last completed run under an output folder."""
    print(current_run(spark, args.out_dir).folder)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders under an output folder or table that are no longer read, failed attempts included."""
    for folder in list_superseded_folders(spark, args.out_dir):
        print(folder)


_REPORT_ARGS = (
    "--work-dir",
    "--publish-dir",
    "--anchors",
    "--top",
    "--max-segments",
    "--seed",
)
_STREAM_ARGS = ("data_dir", "out_dir", "--every")
_COMMANDS: dict[Command, Sequence[str]] = {
    analyze: ("xlsx", *_REPORT_ARGS),
    build_report: ("export", "--format", *_REPORT_ARGS),
    analyze_panel: ("panel", *_REPORT_ARGS[1:]),
    clean_panel: ("data_dir", "out_dir", "--quarantine-dir"),
    document: ("out_dir", "json_file", "market"),
    load_panel: ("export", "out_dir", "--format", "--strict"),
    load_workbooks: ("xlsx", "out_dir", "--strict"),
    merge_deliveries: ("xlsx", "out_dir"),
    upsert_panel: ("data_dir", "out_dir"),
    refresh_metrics: ("data_dir", "out_dir"),
    stream_workbooks: ("xlsx", "out_dir", "--every"),
    stream_summary: _STREAM_ARGS,
    stream_quality: _STREAM_ARGS,
    stream_figures: _STREAM_ARGS,
    stream_concentration: _STREAM_ARGS,
    stream_gainers: (*_STREAM_ARGS, "--quarters", "--top"),
    current: ("out_dir",),
    superseded: ("out_dir",),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sharetide", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. Return 1 if the input fails validation."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except DataQualityError as exc:
        print(f"sharetide: {exc}", file=sys.stderr)
        return 1
    if result is not None:
        result.show()
    return 0
