"""Exact Jaccard self-join of word-shingle sets using a metric-space join, and near-duplicate removal built on it.

Unrelated texts are all at distance 1 from each other, so a small number of pivots cannot separate them. The corpus is
therefore first partitioned into candidate regions such that no similar pair spans two regions. `metric_join` then finds
every similar pair by recursive Voronoi partitioning with triangle-inequality pruning. Shingles are compared as 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetide.llm.columns import (
    passthrough_columns,
    restore_columns,
    text_or_empty,
    with_working_columns,
)
from sharetide.llm.components import connected_components
from sharetide.llm.metric_join import join_regions, mass, task_cost_budget
from sharetide.llm.staging import (
    StagedTable,
    common_values,
    stage,
    with_key_aggregates,
    with_sorted_key_aggregates,
)
from sharetide.llm.words import (
    tokenize_whitespace,
    chunk_bounds,
    distinct,
    shingle_hashes,
    configure_arrow_batch_size,
)
from sharetide.operators.groups import join_lookup

# Extra prefix length as a fraction of set size. More slack lets regions share more boilerplate without being merged.
_PREFIX_SLACK = Fraction(1, 10)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    """
    for chunk_slice in chunk_bounds(texts):
        words = tokenize_whitespace(texts[chunk_slice])
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        shingles = shingle_hashes(hashes, shingle_words).view(np.int64)
        for start, stop in zip(bounds, bounds[1:]):
            if stop - start >= shingle_words:
                yield distinct(shingles[start : stop - shingle_words + 1])
            else:
                yield shingle_hashes(hashes[start:stop], max(stop - start, 1)).view(
                    np.int64
                )


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold`` and return one row per input row.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected component),
    ``n_links`` (the number of directly similar rows), ``kept`` (true for one row per component) and ``text_hash``.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. A text that is null or has no words has
    an empty set and no links. Duplicate rows are treated as copies. Rows with a null id are included but rank last when
    choosing the row to keep. Empty input returns no rows, and other columns are ignored.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    profiled = texts.select(
        "doc_id", "text_hash", _set_profile(shingle_words, min_similarity).alias("set")
    )
    with_row_ids = profiled.select(
        "doc_id", "text_hash", "set.*", F.monotonically_increasing_id().alias("row")
    )
    profiles = stage(with_row_ids, "join-profiles", n_tokens=F.sum(F.size("tokens")))
    n_docs = profiles.n_rows
    doc_nodes = stage(
        _with_node_ids(profiles.rows.drop("tokens", "needed")),
        "join-members",
        work=n_docs,
    ).rows
    duplicates = stage(
        doc_nodes.filter("row != node").select("row"), "join-repeats", work=n_docs
    )
    prefixes = join_lookup(
        profiles.rows, duplicates.lookup, ["row"], "anti"
    ).withColumnRenamed("row", "node")
    regions = _find_candidate_regions(prefixes, profiles.totals["n_tokens"] or 0)
    profiles.discard()

    candidates = (
        doc_nodes.filter("row = node")
        .select("doc_id", "text_hash", "node", "copies")
        .join(regions, "node")
    )
    candidates = stage(candidates, "join-islands", work=n_docs)
    candidate_texts = join_lookup(
        texts, candidates.lookup, ["doc_id", "text_hash"]
    ).dropDuplicates(["node"])
    shingled = candidate_texts.select(
        "region", "node", "copies", _shingles(shingle_words).alias("shingles")
    )
    sets = stage(shingled, "join-sets", mass=F.sum(mass()))
    links = stage(
        join_regions(
            _refine_large_regions(sets, min_similarity),
            min_similarity,
            sets.totals["mass"] or 0,
        ),
        "join-links",
    )
    sets.discard()
    return _build_document_results(doc_nodes, n_docs, links)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, preserving all columns.

    Ties on id and text are broken by the remaining columns, and identical rows are deduplicated. Texts without
    words match nothing and are always kept.
    """
    joined = jaccard_join(
        docs,
        threshold=threshold,
        shingle_words=shingle_words,
        id_col=id_col,
        text_col=text_col,
    )
    join_keys = ["doc_id", "text_hash"]
    keep_flags = joined.groupBy(join_keys).agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicates = stage(
        keep_flags.filter("NOT all_stay").drop("all_stay"),
        "near-duplicates",
        n_tied=F.count_if("one_stays"),
    )
    rows = with_working_columns(
        docs, doc_id=F.col(id_col), text_hash=F.xxhash64(text_or_empty(text_col))
    )
    flagged = join_lookup(rows, duplicates.lookup, join_keys, "left")
    deduplicated = flagged.filter("one_stays IS NULL").select(passthrough_columns(docs))
    if duplicates.totals["n_tied"]:
        row = F.struct(passthrough_columns(docs))
        representatives = (
            flagged.filter("one_stays")
            .groupBy(join_keys)
            .agg(F.min_by(row, row.cast("string")).alias("row"))
        )
        deduplicated = deduplicated.union(representatives.select("row.*"))
    return restore_columns(deduplicated, docs)


def _set_profile(shingle_words: int, min_similarity: Fraction) -> Column:
    """Compute each shingle set's size, digest, prefix (``tokens``) and minimum prefix overlap (``needed``).

    Similar sets share at least ``min_overlap`` shingles, so the k smallest shared shingles are among the first
    ``size - min_overlap + k`` of either set.
    """

    def prefix_extension(size: int) -> int:
        return min(
            1 + math.floor(_PREFIX_SLACK * size), math.ceil(min_similarity * size)
        )

    @F.arrow_udf("n_shingles long, digest binary, needed int, tokens array<long>")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        sizes = []
        digests = []
        min_prefix_overlaps = []
        prefixes = []
        for shingles in shingle_sets(texts, shingle_words):
            size = len(shingles)
            min_overlap = math.ceil(min_similarity * len(shingles))
            sizes.append(size)
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            min_prefix_overlaps.append(prefix_extension(min_overlap))
            prefixes.append(
                shingles[: size - min_overlap + prefix_extension(size)].copy()
            )
        columns = [
            pa.array(sizes),
            pa.array(digests),
            pa.array(min_prefix_overlaps, pa.int32()),
            _to_list_array(prefixes),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "needed", "tokens"]
        )

    return compute_profiles("text")


def _shingles(shingle_words: int) -> Column:
    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_list_array(list(shingle_sets(texts, shingle_words)))

    return compute_shingles("text")


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(sets, pa.list_(pa.int64()))


def _with_node_ids(profiles: DataFrame) -> DataFrame:
    """Assign one ``node`` id to all rows with the same non-empty shingle set and count them in ``copies``."""
    aggregates = {"node": F.min("row"), "copies": F.count("*")}
    empty_sets = profiles.filter("n_shingles = 0").withColumns(
        {"node": F.col("row"), "copies": F.lit(1)}
    )
    return (
        with_key_aggregates(profiles.filter("n_shingles > 0"), "digest", aggregates)
        .unionByName(empty_sets)
        .drop("digest")
    )


def _find_candidate_regions(sets: DataFrame, n_tokens: int) -> DataFrame:
    """Assign a ``region`` to each ``node`` that may have a match, given that matches share ``needed`` ``tokens``.

    Both sets of a similar pair contain at least ``needed`` tokens that are no rarer than their rarest shared token.
    Each set can therefore skip its most frequent tokens, which is where boilerplate ends up, and is connected to the
    smallest node containing each remaining token.
    """
    postings = sets.select("node", "needed", F.explode("tokens").alias("token"))
    frequent_tokens = common_values(postings.select("token"), n_tokens)
    with_frequencies = with_sorted_key_aggregates(
        postings,
        "token",
        {"holders": F.count("*"), "first": F.min("node")},
        frequent_tokens,
    )
    candidate_edges = (
        with_frequencies.filter("holders > 1")
        .groupBy("node", "needed", "holders", "first")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "first")
    )
    edges = (
        candidate_edges.withColumn("as_common", running_count)
        .filter("as_common >= needed")
        .select("node", "first")
    )
    return connected_components(edges).select(
        "node", F.col("root").cast("string").alias("region")
    )


def _refine_large_regions(staged: StagedTable, min_similarity: Fraction) -> DataFrame:
    """Split regions over the task budget using full shingle sets, which skips far more boilerplate than prefixes do."""
    sets = staged.rows
    sizes = sets.groupBy("region").agg(
        F.sum(mass()).alias("mass"), F.sum(F.size("shingles")).alias("n_tokens")
    )
    over_budget = sizes.filter(F.col("mass") > task_cost_budget(sets.sparkSession))
    large_regions = stage(
        over_budget, "join-large", work=staged.n_rows, n_tokens=F.sum("n_tokens")
    )
    if large_regions.n_rows == 0:
        return sets
    within_budget, oversized = (
        join_lookup(sets, large_regions.lookup, ["region"], how)
        for how in ("anti", "semi")
    )
    min_overlap = F.ceil(
        F.size("shingles").cast("long")
        * min_similarity.numerator
        / min_similarity.denominator
    )
    subregions = _find_candidate_regions(
        oversized.withColumns({"tokens": F.col("shingles"), "needed": min_overlap}),
        large_regions.totals["n_tokens"],
    )
    return within_budget.unionByName(
        stage(oversized.drop("region").join(subregions, "node"), "join-refined").rows
    )


def _build_document_results(
    doc_nodes: DataFrame, n_docs: int, links: StagedTable
) -> DataFrame:
    link_counts = links.rows.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        links.rows.select("node", "root"), links.n_rows
    ).join(link_counts, "node")
    rows = join_lookup(doc_nodes, components, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row")
    rows = stage(rows, "join-components", work=n_docs).rows
    return with_key_aggregates(rows, "root", {"best": F.min(sort_key)}).select(
        "doc_id",
        "n_shingles",
        F.col("best.doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_hash",
    )
