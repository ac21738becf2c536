"""Helpers for building small test corpora. All texts, names and addresses in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.panels import make_df

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names of the operators' intermediate and output columns, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row node key n count score kept toxic matches copy pos digest tokens host size content region text_hash "
    "licenses found pii benchmark_matches draw first odd.name".split()
)


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def ascii_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-2, "One"),
    (-1, "İstanbul ǅ straße x 😀😀 \x00 日本語のテキスト"),
    (None, random_text(901, 30)),
    (None, None),
    (900, random_text(900, 40)),
    (900, random_text(900, 40)),
    (900, random_text(902, 40)),
    (2**62, random_text(903, 400_000)),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that test for column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})
    )


def with_doc_ids(texts: Sequence[str | None]) -> list[tuple]:
    return list(enumerate(texts))
