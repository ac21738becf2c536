"""Small subscriber panels for tests. The main panel follows FIXTURES.md. All actors and counts are synthetic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sharetide.conventions import FEATURE_COLUMNS
from sharetide.sources.tables import SCHEMAS

QUARTERS = [f"{year}Q{quarter}" for year in (2021, 2022) for quarter in (1, 2, 3, 4)]

# Subscriber counts from 2021Q1 to 2022Q4 for three well-separated pairs of actors, plus a seventh that launches late.
SIX_ACTORS = {
    "Challenger A": [
        5_000_000,
        6_000_000,
        7_500_000,
        9_000_000,
        11_000_000,
        13_500_000,
        16_000_000,
        19_000_000,
    ],
    "Challenger B": [
        3_000_000,
        3_600_000,
        4_400_000,
        5_400_000,
        6_600_000,
        8_000_000,
        9_700_000,
        11_500_000,
    ],
    "Giant A": [
        60_000_000,
        61_000_000,
        62_000_000,
        63_000_000,
        62_500_000,
        62_000_000,
        61_500_000,
        61_000_000,
    ],
    "Giant B": [
        40_000_000,
        41_000_000,
        42_000_000,
        43_000_000,
        43_500_000,
        44_000_000,
        44_500_000,
        45_000_000,
    ],
    "Niche A": [200_000, 201_000, 202_000, 203_000, 203_500, 204_000, 204_500, 205_000],
    "Niche B": [150_000, 149_000, 148_000, 147_000, 146_000, 145_000, 144_000, 143_000],
    "Partial": [None, None, None, None, None, 10_000, 20_000, 40_000],
}


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_panel(
    spark: SparkSession,
    series: Mapping[str, Sequence[int | None]],
    quarters: Sequence[str] = QUARTERS,
    market: int = 1,
) -> DataFrame:
    """Build a single-market panel from each actor's quarterly subscriber counts. None values produce no row."""
    rows = [
        (market, actor, quarter, subscribers)
        for actor, counts in series.items()
        for quarter, subscribers in zip(quarters, counts, strict=False)
        if subscribers is not None
    ]
    return make_df(spark, rows, "subscriber_panel")


def make_features_df(
    spark: SparkSession,
    points: np.ndarray,
    market: int = 1,
    **extra_columns: np.ndarray,
) -> DataFrame:
    """Build a single-market feature DataFrame, with actors numbered in the order of ``points``."""
    key_columns = {
        "market_id": np.full(len(points), market),
        "actor": [f"actor {i:06d}" for i in range(len(points))],
    }
    features = dict(
        zip(FEATURE_COLUMNS, np.asarray(points, dtype=float).T, strict=True)
    )
    return spark.createDataFrame(pa.table({**key_columns, **features, **extra_columns}))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
