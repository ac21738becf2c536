"""Semi-join and anti-join against large key sets without shuffling the whole table.

A key set too large to broadcast is encoded in a Bloom filter of bounded size. Only possible matches are joined to the
key set, so false positives affect shuffle volume but never the result. Key comparisons are null-safe.
The input is scanned several times, so it should be read directly from storage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import Keys
from sharetide.operators.groups import (
    MaterializedLookup,
    join_lookup,
    join_lookup_salted,
    materialize_lookup,
)
from sharetide.runtime import broadcast_rows

# Four keys per 64-bit word, with three bits per key, give a false positive rate of about 1%.
_WORDS_PER_BLOCK = 32
_KEYS_PER_BLOCK = 4 * _WORDS_PER_BLOCK


def without_keys(rows: DataFrame, listed: MaterializedLookup, keys: Keys) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``listed`` (anti-join)."""
    listed = listed._replace(rows=listed.rows.select(*keys))
    if listed.n_rows is not None:
        return join_lookup(rows, listed, keys, "anti")
    flagged = _with_bloom_filter_flag(rows, listed.rows, keys)
    false_positives = join_lookup_salted(
        flagged.filter("_maybe_listed").drop("_maybe_listed"), listed, keys, "anti"
    )
    return (
        flagged.filter("NOT _maybe_listed")
        .drop("_maybe_listed")
        .unionByName(false_positives)
    )


def only_keys(rows: DataFrame, listed: MaterializedLookup, keys: Keys) -> DataFrame:
    """Return the rows whose ``keys`` are in ``listed`` (semi-join). Intended for data with many rows per key."""
    if listed.n_rows is not None:
        return join_lookup(rows, listed, keys, "semi")
    candidates = (
        _with_bloom_filter_flag(rows, listed.rows, keys)
        .filter("_maybe_listed")
        .drop("_maybe_listed")
    )
    false_positive_keys = materialize_lookup(
        join_lookup(candidates.select(*keys).distinct(), listed, keys, "anti")
    )
    return without_keys(candidates, false_positive_keys, keys)


def _with_bloom_filter_flag(
    rows: DataFrame, listed: DataFrame, keys: Keys
) -> DataFrame:
    """Add ``_maybe_listed``, which is true for all rows whose keys are in ``listed`` and for a few false positives."""
    n_blocks = max(
        1,
        min(
            math.ceil(listed.count() / _KEYS_PER_BLOCK),
            broadcast_rows(rows.sparkSession),
        ),
    )
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    ).alias("_hash")
    block_index = F.shiftrightunsigned("_hash", 32) % n_blocks
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(_WORDS_PER_BLOCK)).cast("int")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )

    def aggregate_word(index: int) -> Column:
        return F.bit_or(F.when(F.col("_word") == index, F.col("_bits")).otherwise(0))

    hashes = (
        listed.select(key_hash).withColumn("_line", block_index).repartition("_line")
    )
    entries = hashes.withColumns({"_word": word_index, "_bits": bitmask})
    blocks = materialize_lookup(
        entries.groupBy("_line").agg(
            F.array(*map(aggregate_word, range(_WORDS_PER_BLOCK))).alias("_words")
        )
    )
    probed = rows.select("*", key_hash).join(
        F.broadcast(blocks.rows), block_index == F.col("_line"), "left"
    )
    might_contain = (
        F.coalesce(F.get("_words", word_index), F.lit(0)).bitwiseAND(bitmask) == bitmask
    )
    return probed.select(*rows.columns, might_contain.alias("_maybe_listed"))
