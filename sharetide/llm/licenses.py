"""License detection using an exact set-containment join of text blocks and templates (Xiao, Wang, Lin and Yu, 2008).

Tokens are word bigrams. Texts are split into blocks with 50% overlap, at least twice as long as the longest template,
so every notice falls entirely within a block regardless of line breaks. A block matches a template if it contains
enough of the template's tokens. Tokens are ordered by ascending corpus frequency, and the prefix, length and
positional filters prune only pairs that cannot match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sharetide.llm.columns import restore_columns, text_or_empty, with_working_columns
from sharetide.llm.license_notices import PHRASES, TEMPLATES
from sharetide.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    chunk_bounds,
    distinct,
    configure_arrow_batch_size,
)

Notices = Sequence[tuple[str, str]]

_MIN_STRIDE = 32
_MAX_NOTICE_CHARS = 16 << 20
_FINDINGS_SCHEMA = (
    "n_words long, phrases array<struct<word long, label string>>, "
    "blocks array<struct<first_word long, label string, template int, containment double, superseded boolean>>"
)


class _Match(NamedTuple):
    first_word: int
    template: int
    containment: float
    common: frozenset[int]


class _Catalogue:
    """Integer-encoded notices. Word ids index into ``vocabulary``, and token ids index into the bigram ``pairs``."""

    def __init__(self, templates: Notices, phrases: Notices) -> None:
        words = tokenize_alphanumeric(
            pa.array([text for _, text in (*templates, *phrases)], pa.string())
        )
        encoded_notices = np.split(words.codes.astype(np.int64), words.bounds[1:])[:-1]
        self.vocabulary = words.vocabulary
        self.phrases = encoded_notices[len(templates) :]
        bigrams = [
            distinct(self._pair(codes[:-1], codes[1:]))
            for codes in encoded_notices[: len(templates)]
        ]
        if not bigrams or not all(map(len, [*bigrams, *self.phrases])):
            raise ValueError(
                "There must be templates, each of two words or more, and a phrase needs a word"
            )
        self.pairs = distinct(np.concatenate(bigrams))
        self.templates = [
            np.searchsorted(self.pairs, template_bigrams)
            for template_bigrams in bigrams
        ]
        self.stride = max(_MIN_STRIDE, *map(len, encoded_notices[: len(templates)]))

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self.vocabulary) + second

    def recode(self, texts: pa.Array) -> TokenizedTexts:
        """Encode ``texts`` with the catalogue's vocabulary, using -1 for out-of-vocabulary words."""
        words = tokenize_alphanumeric(texts)
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return TokenizedTexts(self.vocabulary, word_ids[words.codes], words.bounds)

    def block_tokens(
        self, words: TokenizedTexts, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's distinct template tokens as sorted parallel arrays of block offsets and token ranks."""
        positions = _valid_ngram_starts(
            words, np.flatnonzero((words.codes[:-1] >= 0) & (words.codes[1:] >= 0)), 2
        )
        bigrams = self._pair(words.codes[positions], words.codes[positions + 1])
        tokens = np.searchsorted(self.pairs, bigrams) % len(self.pairs)
        positions, tokens = (
            column[self.pairs[tokens] == bigrams] for column in (positions, tokens)
        )
        text_starts = words.bounds[_text_indices(words, positions)]
        last_block_starts = positions - (positions - text_starts) % self.stride
        blocks = np.concatenate(
            [
                last_block_starts,
                np.maximum(last_block_starts - self.stride, text_starts),
            ]
        )
        return np.divmod(
            distinct(blocks * len(ranks) + np.tile(ranks[tokens], 2)), len(ranks)
        )

    def phrase_places(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        for phrase in self.phrases:
            positions = _valid_ngram_starts(
                words, np.flatnonzero(words.codes == phrase[0]), len(phrase)
            )
            yield positions[
                (
                    words.codes[positions[:, None] + np.arange(len(phrase))] == phrase
                ).all(axis=1)
            ]


def _text_indices(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, side="right") - 1


def _valid_ngram_starts(
    words: TokenizedTexts, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the start ``positions`` where an n-gram of ``length`` words does not cross a text boundary."""
    return positions[
        positions + length <= words.bounds[_text_indices(words, positions) + 1]
    ]


class _PrefixIndex:
    """Inverted index of each template's rarest tokens. A block must contain one to reach the ``needed`` overlap."""

    def __init__(
        self, catalogue: _Catalogue, frequencies: Mapping[int, int], threshold: float
    ) -> None:
        counts = [frequencies.get(token, 0) for token in range(len(catalogue.pairs))]
        self.ranks = np.argsort(np.argsort(counts, kind="stable"))
        self.templates = [
            frozenset(self.ranks[tokens].tolist()) for tokens in catalogue.templates
        ]
        self.needed = [
            max(1, math.ceil(threshold * len(tokens) - 1e-9))
            for tokens in self.templates
        ]
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, tokens in enumerate(self.templates):
            for position, rank in enumerate(
                sorted(tokens)[: len(tokens) - self.needed[template] + 1]
            ):
                self.postings[rank].append((template, len(tokens) - position))

    def join(self, blocks: np.ndarray, ranks: np.ndarray) -> Iterator[_Match]:
        probe_blocks = distinct(blocks[np.isin(ranks, list(self.postings))])
        starts = np.searchsorted(blocks, probe_blocks)
        stops = np.searchsorted(blocks, probe_blocks, side="right")
        for block, start, stop in zip(
            probe_blocks.tolist(), starts.tolist(), stops.tolist(), strict=True
        ):
            tokens = ranks[start:stop].tolist()
            for template in self._candidates(tokens):
                shared_tokens = self.templates[template].intersection(tokens)
                if len(shared_tokens) >= self.needed[template]:
                    yield _Match(
                        block,
                        template,
                        len(shared_tokens) / len(self.templates[template]),
                        shared_tokens,
                    )

    def _candidates(self, tokens: list[int]) -> list[int]:
        overlaps: dict[int, float] = {}
        for position, rank in enumerate(tokens):
            for template, remaining in self.postings.get(rank, ()):
                if len(tokens) < self.needed[template]:
                    continue
                current_overlap = overlaps.get(template, 0)
                can_match = (
                    current_overlap + min(len(tokens) - position, remaining)
                    >= self.needed[template]
                )
                overlaps[template] = current_overlap + 1 if can_match else -math.inf
        return sorted(template for template, overlap in overlaps.items() if overlap > 0)


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    *,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan documents for license notices and add or replace the ``licenses`` struct column.

    ``templates`` and ``phrases`` are (label, text) pairs. The struct has these fields:

    - ``n_words``: the number of words in the text.
    - ``phrases``: every exact phrase match, with its zero-based word offset.
    - ``blocks``: every block containing at least ``threshold`` of a template's tokens. A match is ``superseded`` if a
      higher-scoring match in the same text covers most of its tokens, e.g. "version 3" superseding "version 2".
    - ``labels``: the sorted, distinct labels of phrase matches and non-superseded block matches.
    - ``score``: the highest containment, 1 if a phrase matches, or 0 if nothing matches.

    Texts are scanned in full, ignoring ASCII case and punctuation. Null or empty texts have no matches. Each result
    depends only on the row's text, so ids and duplicate rows have no effect. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if sum(len(text) for _, text in (*templates, *phrases)) > _MAX_NOTICE_CHARS:
        raise ValueError(
            "These notices are too many to send to every task; scan for them in several calls"
        )
    configure_arrow_batch_size(docs.sparkSession)
    catalogue = _Catalogue(templates, phrases)
    rows = with_working_columns(docs, text=text_or_empty(text_col))
    index = _PrefixIndex(
        catalogue, _token_frequencies(rows.select("text"), catalogue), threshold
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_chunk(texts: pa.Array) -> Iterator[tuple]:
        words = catalogue.recode(texts)
        offsets = words.bounds.tolist()
        phrase_matches = defaultdict(list)
        template_matches = defaultdict(list)
        for (label, _), positions in zip(
            phrases, catalogue.phrase_places(words), strict=True
        ):
            for text_index, position in zip(
                _text_indices(words, positions).tolist(),
                positions.tolist(),
                strict=True,
            ):
                phrase_matches[text_index].append(
                    (position - offsets[text_index], label)
                )
        for match in index.join(*catalogue.block_tokens(words, index.ranks)):
            template_matches[int(_text_indices(words, match.first_word))].append(match)
        for text_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            blocks = [
                (
                    match.first_word - start,
                    templates[match.template][0],
                    match.template,
                    match.containment,
                    superseded,
                )
                for match, superseded in _flag_superseded(
                    template_matches.get(text_index, [])
                )
            ]
            yield end - start, sorted(phrase_matches.get(text_index, [])), blocks

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for chunk_slice in chunk_bounds(texts)
                for result in scan_chunk(texts[chunk_slice])
            ],
            arrow_type,
        )

    findings = F.col("found")
    retained_blocks = F.filter(findings["blocks"], lambda block: ~block["superseded"])
    labels = F.sort_array(
        F.array_union(findings["phrases"]["label"], retained_blocks["label"])
    )
    score = F.when(F.size(findings["phrases"]) > 0, 1.0).otherwise(
        F.array_max(findings["blocks"]["containment"])
    )
    summary = findings.withField("labels", labels).withField(
        "score", F.coalesce(score, F.lit(0.0))
    )
    return restore_columns(
        rows.withColumn("found", scan("text")), docs, licenses=summary
    )


def _token_frequencies(texts: DataFrame, catalogue: _Catalogue) -> dict[int, int]:
    """Count the blocks in the corpus that contain each template token."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.arange(len(catalogue.pairs))
        counts = np.zeros_like(tokens)
        for chunk in (
            batch["text"][chunk_slice]
            for batch in batches
            for chunk_slice in chunk_bounds(batch["text"])
        ):
            counts += np.bincount(
                catalogue.block_tokens(catalogue.recode(chunk), tokens)[1],
                minlength=len(tokens),
            )
        yield pa.record_batch({"token": tokens[counts > 0], "n": counts[counts > 0]})

    return dict(
        texts.mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .sum("n")
        .collect()
    )


def _flag_superseded(matches: list[_Match]) -> Iterator[tuple[_Match, bool]]:
    best_by_template = {
        match.template: match
        for match in sorted(matches, key=lambda match: match.containment)
    }
    for match in matches:
        better_matches = (
            other
            for other in best_by_template.values()
            if other.containment > match.containment
        )
        yield match, any(
            2 * len(match.common & other.common) > len(match.common)
            for other in better_matches
        )
