"""Column names and defaults shared by all jobs.

A *panel* has the columns ``actor``, ``quarter`` (e.g. ``2021Q3``) and ``subscribers``, plus market key columns if it
covers multiple markets. Operators take the market keys as ``by`` and process each market independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

Keys = Sequence[str]

MARKET_KEYS = ("market_id",)
EXPORT_MARKET_KEYS = ("country_label", "kpi_label_corporate")
WORKBOOK_MARKET_KEYS = ("workbook_id",)
# Constant placeholder key for panels that have no market key columns.
SINGLE_MARKET_KEY = "_only_market"


@dataclass(frozen=True)
class Anchors:
    """The three reference quarters that define the analysis periods.

    Ledgers compare ``start`` with ``end``. Growth features compare that period with the one from ``base`` to ``start``.
    """

    base: str = "2021Q1"
    start: str = "2021Q4"
    end: str = "2022Q4"

    def __post_init__(self) -> None:
        if not self.base < self.start < self.end:
            raise ValueError(
                f"Anchor quarters must be in time order, got {', '.join(self.quarters)}"
            )

    @property
    def quarters(self) -> tuple[str, str, str]:
        return self.base, self.start, self.end

    @property
    def growth_columns(self) -> tuple[str, str]:
        """Growth column names, suffixed with each period's end year, or end quarter if both end in the same year."""
        suffix_len = 4 if self.start[:4] != self.end[:4] else 6
        return (
            f"growth_{self.start[:suffix_len].lower()}",
            f"growth_{self.end[:suffix_len].lower()}",
        )

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return "log_size", *self.growth_columns, "deceleration"


DEFAULT_ANCHORS = Anchors()
FEATURE_COLUMNS = DEFAULT_ANCHORS.feature_columns

DEFAULT_TOP_N = 12
RESIDUAL_NAME = "Others"


class DataQualityError(ValueError):
    """Raised when input data fails validation."""
