"""Benchmark decontamination using sliding-window SimHash, multi-index Hamming search and exact verification.

Each text is split into word shingles, weighted by word length because short words tend to be the most common. A
sliding window is applied for each distinct benchmark item length. A window and an item of the same length form a
candidate pair if their 64-bit SimHash fingerprints are within the Hamming radius, and match if their weighted Jaccard
similarity meets the threshold. Windows with too few benchmark shingles to meet the threshold are pruned before
fingerprinting, which does not affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.llm.columns import restore_columns, text_or_empty, with_working_columns
from sharetide.llm.staging import stage
from sharetide.llm.words import (
    chunk_bounds,
    distinct,
    expand_ranges,
    tokenize_unicode,
    shingle_hashes,
    configure_arrow_batch_size,
    to_utf8_buffer,
)
from sharetide.operators.groups import join_lookup

_NUM_BLOCKS = 8
_MAX_WORD_WEIGHT = 12
_FILTER_BITS = 24
_WINDOW_BATCH_SIZE = 200_000
_CANDIDATE_BATCH_SIZE = 500_000
_INDEX_ENTRIES_PER_SHARD = 8_000_000
_MATCHES_SCHEMA = (
    "array<struct<item_id long, first_word long, n_words long, similarity double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Contamination matching settings. Verbatim items are always detected; edited items must be within ``radius``.

    With the defaults, recall is over 99% for items with one word in fifteen changed and about 90% with one in eight.
    A larger radius improves recall at the cost of verifying more candidates; it never introduces false positives.
    """

    shingle_words: int = 2
    radius: int = 19
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= 64
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"Unusable settings: {self}")


class Shingles(NamedTuple):
    """Weighted shingles for a batch of texts, in flat arrays. Text ``i`` spans ``starts[i]`` to ``stops[i]``."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        words = tokenize_unicode(texts)
        word_weights = np.minimum(
            np.diff(to_utf8_buffer(words.vocabulary)[1]), _MAX_WORD_WEIGHT
        )
        cum_weights = _prefix_sums(word_weights[words.codes])
        starts = words.bounds[:-1]
        stops = np.maximum(words.bounds[1:] - width + 1, starts)
        return cls(
            shingle_hashes(words.hashes(), width),
            cum_weights[width:] - cum_weights[:-width],
            starts,
            stops,
        )

    def simhash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash fingerprint from prefix sums of its shingles' weighted bit votes."""
        min_start = starts.min()
        span = stops.max() - starts.min() + 1
        coverage = np.cumsum(
            np.bincount(starts - min_start, minlength=span)
            - np.bincount(stops - min_start, minlength=span)
        )
        covered = min_start + np.flatnonzero(coverage)
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        votes = np.zeros((len(covered) + 1, 64), np.int32)
        np.cumsum(
            (2 * bits - 1) * self.weights[covered, None].astype(np.int32),
            axis=0,
            out=votes[1:],
        )
        start_idx = np.searchsorted(covered, starts)
        return np.packbits(votes[start_idx + stops - starts] > votes[start_idx]).view(
            np.uint64
        )


class ShingleWeights(NamedTuple):
    """Total weight per (item, shingle) pair. Each key encodes an item index and a ``vocabulary`` index."""

    vocabulary: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, items: Shingles) -> ShingleWeights:
        item_idx, shingle_idx = expand_ranges(items.starts, items.stops)
        vocabulary, codes = np.unique(items.hashes[shingle_idx], return_inverse=True)
        keys, key_idx = np.unique(
            item_idx * len(vocabulary) + codes, return_inverse=True
        )
        return cls(
            vocabulary,
            keys,
            np.bincount(key_idx, items.weights[shingle_idx]),
            np.bincount(item_idx, items.weights[shingle_idx]),
        )

    def similarities(
        self,
        docs: Shingles,
        starts: np.ndarray,
        stops: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of each (window, item) pair, treating shingles as multisets."""
        pair_idx, shingle_idx = expand_ranges(starts, stops)
        weights = docs.weights[shingle_idx]
        codes, in_benchmark = _lookup_sorted(self.vocabulary, docs.hashes[shingle_idx])
        key_idx, in_item = _lookup_sorted(
            self.keys, item_idx[pair_idx] * len(self.vocabulary) + codes
        )
        is_shared = in_benchmark & in_item
        group_keys, group_idx = np.unique(
            pair_idx[is_shared] * len(self.keys) + key_idx[is_shared],
            return_inverse=True,
        )
        min_weights = np.minimum(
            np.bincount(group_idx, weights[is_shared]),
            self.weights[group_keys % len(self.keys)],
        )
        intersection = np.bincount(
            group_keys // len(self.keys), min_weights, len(item_idx)
        )
        return intersection / (
            np.bincount(pair_idx, weights, len(item_idx))
            + self.totals[item_idx]
            - intersection
        )


class HammingIndex(NamedTuple):
    """Multi-index hash table for Hamming radius search within a length class (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within the radius differ by at most ``(radius - b) // 8`` bits in some byte-sized block ``b``.
    Each fingerprint is indexed under every block value within that distance, so a query needs only eight lookups.
    """

    fingerprints: np.ndarray
    radius: int
    offsets: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, length_classes: np.ndarray, radius: int
    ) -> HammingIndex:
        blocks, flip_masks = _block_flip_masks(radius)
        keys = (
            _block_keys(fingerprints, length_classes)[:, blocks] ^ flip_masks
        ).ravel()
        offsets = _prefix_sums(
            np.bincount(keys, minlength=(length_classes.max() + 1) * _NUM_BLOCKS * 256)
        )
        return cls(
            fingerprints,
            radius,
            offsets,
            (np.argsort(keys) // len(flip_masks)).astype(np.int32),
        )

    def search(
        self, fingerprints: np.ndarray, length_classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item indices of all fingerprint pairs within the Hamming radius."""
        keys = _block_keys(fingerprints, length_classes).ravel()
        starts = self.offsets[keys]
        stops = self.offsets[keys + 1]
        pair_keys = []
        for batch in _batch_ranges(stops - starts):
            lookup_idx, entry_idx = expand_ranges(starts[batch], stops[batch])
            query_idx = batch[lookup_idx] // _NUM_BLOCKS
            item_idx = self.entries[entry_idx]
            in_radius = (
                np.bitwise_count(fingerprints[query_idx] ^ self.fingerprints[item_idx])
                <= self.radius
            )
            pair_keys.append(
                query_idx[in_radius] * len(self.fingerprints) + item_idx[in_radius]
            )
        return np.divmod(distinct(np.concatenate(pair_keys)), len(self.fingerprints))


def _block_keys(fingerprints: np.ndarray, length_classes: np.ndarray) -> np.ndarray:
    return (
        length_classes[:, None] * _NUM_BLOCKS + np.arange(_NUM_BLOCKS)
    ) * 256 + fingerprints.view(np.uint8).reshape(-1, _NUM_BLOCKS)


def _block_flip_masks(radius: int) -> tuple[np.ndarray, ...]:
    """Return the block index and XOR mask for each of a fingerprint's index entries."""
    return np.nonzero(
        np.bitwise_count(np.arange(256))
        <= (radius - np.arange(_NUM_BLOCKS)[:, None]) // _NUM_BLOCKS
    )


def _batch_ranges(sizes: np.ndarray) -> list[np.ndarray]:
    """Split range indices into consecutive batches whose total size is small enough to expand at once."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // _CANDIDATE_BATCH_SIZE)) + 1,
    )


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array, returning an index for each value and a mask of the values found."""
    indices = np.searchsorted(sorted_keys, values) % len(sorted_keys)
    return indices, sorted_keys[indices] == values


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


class _BenchmarkScanner:
    """Indexes one benchmark shard and scans batches of texts for its items."""

    def __init__(self, benchmark: pa.Table, config: MatchConfig) -> None:
        items = Shingles.of(benchmark["text"].combine_chunks(), config.shingle_words)
        valid_idx = np.flatnonzero(items.stops > items.starts)
        self.matching = config
        self.item_ids = benchmark["item_id"].take(valid_idx).to_pylist()
        if not self.item_ids:
            return
        items = items._replace(
            starts=items.starts[valid_idx], stops=items.stops[valid_idx]
        )
        self.bags = ShingleWeights.of(items)
        self.lengths, length_classes = np.unique(
            items.stops - items.starts, return_inverse=True
        )
        batches = np.array_split(
            np.arange(len(valid_idx)),
            min(1 + len(items.hashes) // _WINDOW_BATCH_SIZE, len(valid_idx)),
        )
        fingerprints = np.concatenate(
            [
                items.simhash(items.starts[batch], items.stops[batch])
                for batch in batches
            ]
        )
        self.index = HammingIndex.of(fingerprints, length_classes, config.radius)
        self.may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self.may_occur[
            _filter_slots(items.hashes[expand_ranges(items.starts, items.stops)[1]])
        ] = True
        cum_weights = _prefix_sums(items.weights)
        self.lightest = np.full(len(self.lengths), np.inf)
        np.minimum.at(
            self.lightest,
            length_classes,
            cum_weights[items.stops] - cum_weights[items.starts],
        )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the most similar matching window per text and item, breaking ties by earliest position."""
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        if not self.item_ids:
            return [[] for _ in best_matches]
        docs = Shingles.of(texts, self.matching.shingle_words)
        width = self.matching.shingle_words
        for doc_idx, starts, stops, length_classes in self._possible_windows(docs):
            window_idx, item_idx = self.index.search(
                docs.simhash(starts, stops), length_classes
            )
            for doc, start, stop, item, similarity in self._verified(
                docs,
                doc_idx[window_idx],
                starts[window_idx],
                stops[window_idx],
                item_idx,
            ):
                if (
                    item not in best_matches[doc]
                    or similarity > best_matches[doc][item][-1]
                ):
                    best_matches[doc][item] = (
                        self.item_ids[item],
                        start - int(docs.starts[doc]),
                        stop - start + width - 1,
                        similarity,
                    )
        return [list(by_item.values()) for by_item in best_matches]

    def _verified(
        self,
        docs: Shingles,
        doc_idx: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        item_idx: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield ``(doc, start, stop, item, similarity)`` for candidates that meet the threshold, in input order."""
        for batch in _batch_ranges(stops - starts):
            similarity = self.bags.similarities(
                docs, starts[batch], stops[batch], item_idx[batch]
            )
            columns = (
                doc_idx[batch],
                starts[batch],
                stops[batch],
                item_idx[batch],
                similarity,
            )
            yield from zip(
                *(
                    column[similarity >= self.matching.threshold].tolist()
                    for column in columns
                )
            )

    def _possible_windows(self, docs: Shingles) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (doc index, start, stop, length class) for windows with enough benchmark overlap to match."""
        threshold = self.matching.threshold * (1 - 1e-6)
        cum_weights = _prefix_sums(docs.weights)
        cum_overlap = _prefix_sums(
            docs.weights * self.may_occur[_filter_slots(docs.hashes)]
        )
        # A window of any length can only match if the margin at its end is at least the margin at its start.
        margin = cum_overlap - threshold * cum_weights
        suffix_max = np.maximum.accumulate(margin[::-1])[::-1]
        doc_idx, shingle_idx = expand_ranges(docs.starts, docs.stops)
        candidates = np.flatnonzero(
            suffix_max[np.minimum(shingle_idx + self.lengths[0], docs.stops[doc_idx])]
            >= margin[shingle_idx]
        )

        batch_size = max(1, _WINDOW_BATCH_SIZE // len(self.lengths))
        for batch in (
            candidates[i : i + batch_size]
            for i in range(0, len(candidates), batch_size)
        ):
            batch_doc_idx = doc_idx[batch]
            starts = shingle_idx[batch, None]
            stops = np.minimum(starts + self.lengths, docs.stops[batch_doc_idx, None])
            # A text shorter than the item is treated as a single window.
            is_complete = (stops - starts == self.lengths) | (
                starts == docs.starts[batch_doc_idx, None]
            )
            overlap = cum_overlap[stops] - cum_overlap[starts]
            weight = cum_weights[stops] - cum_weights[starts]
            can_match = (overlap >= threshold * weight) & (
                overlap * (1 + threshold) >= threshold * (weight + self.lightest)
            )
            rows, length_classes = np.nonzero(is_complete & can_match)
            if len(rows):
                yield batch_doc_idx[rows], starts[rows, 0], stops[
                    rows, length_classes
                ], length_classes


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    portion_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``benchmark_matches`` with each matched item's ``item_id``, best word span and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is broadcast in shards of about ``portion_bytes``, or
    smaller if many short items would make the index too large. The first shard needs no shuffle; each additional shard
    costs another scan of ``docs``. Texts are searched in full, ignoring case and punctuation. Texts and items that are
    null or shorter than one shingle never match. Matching depends only on the text, so ids and duplicate rows have no
    effect. Benchmark items are deduplicated. Either DataFrame may be empty.
    """
    df = with_working_columns(docs, text=text_or_empty(text_col))
    return restore_columns(
        _scan_benchmark_shards(df, benchmark, config, portion_bytes),
        docs,
        benchmark_matches=F.col("matches"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    portion_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark matches, unchanged. See `with_benchmark_matches`."""
    df = with_working_columns(docs, text=text_or_empty(text_col))
    return restore_columns(
        _scan_benchmark_shards(df, benchmark, config, portion_bytes).filter(
            F.size("matches") == 0
        ),
        docs,
    )


def _scan_benchmark_shards(
    df: DataFrame, benchmark: DataFrame, config: MatchConfig, shard_bytes: int
) -> DataFrame:
    configure_arrow_batch_size(df.sparkSession)
    first_expr, *remaining_exprs = (
        _match_benchmark_shard(df, shard, config)
        for shard in _iter_benchmark_shards(benchmark, config, shard_bytes)
    )
    if not remaining_exprs:
        return df.withColumn("matches", F.sort_array(first_expr))
    df = df.withColumn("digest", F.sha2("text", 256))
    shard_matches = [
        df.select("digest", F.explode(expr).alias("match")).distinct()
        for expr in remaining_exprs
    ]
    matches_df = df.sparkSession.read.parquet(
        *[stage(shard_df, "benchmark-matches").folder for shard_df in shard_matches]
    )
    matches_by_digest = stage(
        matches_df.groupBy("digest").agg(F.collect_list("match").alias("further")),
        "benchmark-matches",
    )
    joined_df = join_lookup(df, matches_by_digest.lookup, ["digest"], "left")
    return joined_df.withColumn(
        "matches", F.sort_array(F.concat(first_expr, F.coalesce("further", F.array())))
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, config: MatchConfig, shard_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    ).distinct()
    staged = stage(
        items_df, "benchmark-items", n_bytes=F.sum(F.octet_length("text") + 8)
    )
    n_bytes = staged.totals["n_bytes"] or 0
    n_entries = staged.n_rows * len(_block_flip_masks(config.radius)[0])
    n_shards = math.ceil(
        max(1, n_bytes / shard_bytes, n_entries / _INDEX_ENTRIES_PER_SHARD)
    )
    for shard_id in range(n_shards):
        yield staged.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).toArrow()


def _match_benchmark_shard(
    df: DataFrame, shard: pa.Table, config: MatchConfig
) -> Column:
    broadcast_shard = df.sparkSession.sparkContext.broadcast(shard)

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = None
        for texts in batches:
            scanner = scanner or _BenchmarkScanner(broadcast_shard.value, config)
            batch_matches = [
                matches
                for chunk in chunk_bounds(texts)
                for matches in scanner.matches(texts[chunk])
            ]
            yield pa.array(batch_matches, pa.list_(_MATCH_ARROW_TYPE))

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice, once for a filter and again for the projection.
    return search.asNondeterministic()("text")
