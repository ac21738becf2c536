"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), in built-in functions only.

Texts are cut into blocks of fixed size, and sorting gives equal blocks the same integer name: the place of their first
occurrence. Adjacent names are then paired and named in the same way until a text has a single name. Names come from
comparing content, so they cannot collide. A text leaves early once one of its names occurs nowhere else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.llm.columns import text_or_empty
from sharetide.llm.staging import (
    StagedTable,
    common_values,
    stage,
    with_key_aggregates,
    with_sorted_key_aggregates,
)


def exact_duplicates(
    docs: DataFrame,
    *,
    ignore_white_space: bool = True,
    block_bytes: int = 1_024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: ``doc_id``, the ``keep_id`` of its group of equal texts, ``group_size``, ``kept`` and ``text_sha256``.

    Whole texts are compared, by default after deleting ASCII white space; the digest is of that form and plays no
    part in the comparison. The row with the most code points in its original text stays, then the smallest id, with
    null last. Of repeated rows exactly one is ``kept``. A null text equals the empty one, an empty table gives no
    rows, and other columns are ignored.
    """
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    blocks = stage(
        _split_into_blocks(texts, ignore_white_space, block_bytes), "dedup-blocks"
    )
    members = stage(
        blocks.rows.filter("pos = 0")
        .select("row", "doc.*")
        .join(_assign_content_ids(blocks), "row"),
        "dedup-names",
    )
    blocks.discard()

    preference = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    grouped = with_key_aggregates(
        members.rows,
        "identity",
        {"best": F.min(preference), "group_size": F.count("*")},
    )
    return grouped.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def _split_into_blocks(
    texts: DataFrame, ignore_white_space: bool, block_bytes: int
) -> DataFrame:
    """One row per block, the empty text having one. ``row + pos`` is unique, and block 0 describes its document."""
    content = F.col("text")
    if ignore_white_space:
        content = F.regexp_replace(F.replace(content, F.lit(" ")), r"[\x09-\x0D]", "")
    described = texts.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        content.cast("binary").alias("content"),
    )
    doc = F.struct("doc_id", "n_chars", F.unhex(F.sha2("content", 256)).alias("sha256"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(block_bytes)
    )
    return (
        described.select("content", doc.alias("doc"))
        .select("*", F.posexplode(starts).alias("pos", "start"))
        .select(
            (F.monotonically_increasing_id() - F.col("pos")).alias("row"),
            "pos",
            F.substring("content", F.col("start"), F.lit(block_bytes)).alias("part"),
            F.when(F.col("pos") == 0, F.col("doc")).alias("doc"),
        )
        .withColumn("route", F.xxhash64("part"))
    )


def _assign_content_ids(blocks: StagedTable) -> DataFrame:
    """Per ``row`` an ``identity``, the level and name at which it left, that only equal texts share."""
    naming = {"name": F.min(F.col("row") + F.col("pos")), "occurrences": F.count("*")}
    common = common_values(blocks.rows.select("route"), blocks.n_rows)
    levels = [
        _stage_block_id_lists(
            with_sorted_key_aggregates(blocks.rows.drop("doc"), "part", naming, common)
        )
    ]
    while levels[-1].totals["n_open"]:
        pairs = levels[-1].rows.select(
            "row", F.posexplode(_adjacent_pairs(F.col("names"))).alias("pos", "part")
        )
        levels.append(_stage_block_id_lists(with_key_aggregates(pairs, "part", naming)))

    def settled(number: int, level: StagedTable) -> DataFrame:
        identity = F.struct(F.lit(number).alias("level"), "final")
        return level.rows.filter(F.col("final").isNotNull()).select(
            "row", identity.alias("identity")
        )

    return reduce(
        DataFrame.unionByName,
        [settled(number, level) for number, level in enumerate(levels)],
    )


def _stage_block_id_lists(named: DataFrame) -> StagedTable:
    """Per text either its ``final`` name or, while that is open, its ``names`` in order."""
    lists = named.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("pos", "name")))
        .getField("name")
        .alias("names"),
        F.min(F.when(F.col("occurrences") == 1, F.col("name"))).alias("unique"),
    )
    final = F.when(F.size("names") == 1, F.col("names")[0]).otherwise(F.col("unique"))
    rows = lists.select(
        "row",
        final.alias("final"),
        F.when(final.isNull(), F.col("names")).alias("names"),
    )
    return stage(rows, "dedup-level", n_open=F.count("names"))


def _adjacent_pairs(names: Column) -> Column:
    """The first and second name, the third and fourth and so on. An odd last name is paired with -1."""
    return F.transform(
        F.sequence(F.lit(0), F.array_size(names) - 1, F.lit(2)),
        lambda i: F.struct(
            F.get(names, i).alias("left"),
            F.coalesce(F.get(names, i + 1), F.lit(-1)).alias("right"),
        ),
    )
