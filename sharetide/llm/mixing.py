"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target volume divided by its input volume. Each document's copy count is drawn from
a Poisson distribution with that mean, using inverse transform sampling on a hash of the document. Draws are
deterministic and independent of other documents, so a retried task produces exactly the same copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.llm.columns import (
    prefix_scan,
    sort_by_hash,
    let,
    restore_columns,
    text_or_empty,
    with_working_columns,
)
from sharetide.llm.staging import stage
from sharetide.operators.groups import join_lookup
from sharetide.runtime import task_count

# A weight per source, or a function from a source's volume to its weight. Weights need not sum to one.
Weights = Mapping[str | None, float] | Callable[[Column], Column]

_TAIL_STDDEVS = 10
_COPIES_PER_ROW = 1_000


def temperature_weights(exponent: float) -> Weights:
    """Weight each source by ``volume ** exponent``: 1 keeps the original proportions and 0 makes them uniform."""
    return lambda volume: F.pow(volume, F.lit(exponent))


def repetition_rates(
    docs: DataFrame,
    weights: Weights,
    *,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return ``volume``, ``share`` and repetition ``rate`` per ``source`` for a mix ``epochs`` times the corpus size.

    A document's volume is its UTF-8 byte length plus one. Null is treated as its own source. Sources without a weight
    get a zero share, and weights are normalized over the sources that have documents.
    """
    explicit_weights = weights.values() if isinstance(weights, Mapping) else ()
    if not all(
        math.isfinite(value) and value >= 0 for value in (epochs, *explicit_weights)
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    volume = F.sum(F.octet_length(text_or_empty(text_col)).cast("long") + 1)
    sources = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        volume.alias("volume")
    )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sources = join_lookup(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    else:
        sources = sources.withColumn("weight", weights(F.col("volume")).cast("double"))
    staged = stage(
        sources, "mix-sources", volume=F.sum("volume"), weight=F.sum("weight")
    )
    if staged.n_rows and not staged.totals["weight"]:
        raise ValueError("No source of these documents has a positive weight")
    share = F.col("weight") / (staged.totals["weight"] or 1.0)
    rate = share * (epochs * (staged.totals["volume"] or 0)) / F.col("volume")
    return staged.rows.select(
        "source", "volume", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Resample ``docs`` to the target weights and shuffle globally. Each row appears zero or more times.

    ``annotate`` adds or replaces the columns ``copy`` (zero-based) and ``shuffle_key`` (the sort key). See
    `repetition_rates` for each source's expected volume. Sampling depends on ``seed``, id, source and full text, any
    of which may be null, so duplicate rows get the same copy count. Empty input returns no rows.
    """
    rates = repetition_rates(
        docs, weights, epochs=epochs, source_col=source_col, text_col=text_col
    )
    cdfs = stage(
        _poisson_cdfs(rates.filter(F.col("rate") > 0)),
        "mix-distributions",
        rate=F.max("rate"),
    )
    source = F.col(source_col).cast("string")
    doc_hash = F.xxhash64(F.lit(seed), id_col, source, text_or_empty(text_col))
    rows = with_working_columns(docs, source=source, draw=doc_hash)

    uniform = F.shiftrightunsigned("draw", 11) / F.lit(2.0**53)
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    sampled = (
        join_lookup(rows, cdfs.lookup, ["source"])
        .withColumn("n", n_copies)
        .filter("n > 0")
    )
    copy_batches = sampled.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(_COPIES_PER_ROW)))
    )
    if (cdfs.totals["rate"] or 0) > _COPIES_PER_ROW:
        # Repartition to avoid skew: one task would otherwise generate every copy of a small, heavily weighted source.
        copy_batches = copy_batches.repartition(
            task_count(docs.sparkSession), "draw", "first"
        )
    last_copy = F.least(F.col("first") + _COPIES_PER_ROW, F.col("n")) - 1
    copies = copy_batches.withColumn("copy", F.explode(F.sequence("first", last_copy)))
    shuffled = sort_by_hash(copies.withColumn("key", F.xxhash64("draw", "copy")), "key")
    annotation_cols = (
        {"copy": F.col("copy"), "shuffle_key": F.col("key")} if annotate else {}
    )
    return restore_columns(shuffled, docs, **annotation_cols)


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Tabulate the Poisson CDF for each rate, starting at the count ``fewest``.

    The truncated tail probability is below double precision. Probabilities are computed from the ratio of consecutive
    terms, rate / count, because exp(-rate) underflows for large rates.
    """
    rate = F.col("rate")
    half_width = _TAIL_STDDEVS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count + 1, F.ceil(rate + half_width)),
        lambda count: F.log(rate / count),
    )
    masses = F.transform(
        prefix_scan(F.array_prepend(log_ratios, F.lit(0.0))),
        lambda log_mass: F.exp(log_mass),
    )
    cdf = let(
        prefix_scan(masses),
        lambda sums: F.transform(
            sums, lambda partial_sum: partial_sum / F.element_at(sums, -1)
        ),
    )
    return rates.select(
        "source", "rate", min_count.alias("fewest"), cdf.alias("cumulative")
    )
