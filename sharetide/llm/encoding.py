"""Text encoding with a ``tokenizers`` vocabulary, caching token ids to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sharetide.llm.words import hash_strings, to_utf8_buffer

_CACHE_SLOTS = 1 << 23
_CACHE_BYTES = 48 << 20
_LONGEST_CACHED_WORD = 48
_PER_CALL = 64
_STOPS = ".,;:!?"
_PRINTABLE = bytes(range(0x21, 0x7F))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_BLANK = b"\x80\x81\x9a\xa0\xc2"


class _BytePool:
    """Append-only pool of byte strings backed by fixed-size buffers. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._data = np.empty(_CACHE_BYTES // 2, np.uint8)
        self._offsets = np.zeros(_CACHE_SLOTS // 4, np.int32)
        self.size = 1

    def has_room(self, values: pa.Array) -> bool:
        n_bytes = self._offsets[self.size] + values.nbytes
        return self.size + len(values) < len(self._offsets) and n_bytes <= len(
            self._data
        )

    def append(self, values: pa.Array) -> None:
        (data, offsets), used_bytes = to_utf8_buffer(values), self._offsets[self.size]
        self._data[used_bytes : used_bytes + len(data)] = np.frombuffer(data, np.uint8)
        self._offsets[self.size : self.size + len(offsets)] = used_bytes + offsets
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(indices)


class WordCache:
    """Direct-mapped cache from words to token ids, stored in flat buffers of under 100 MB. Cleared when full."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self._slots, self._words, self._ids = (
            np.zeros(_CACHE_SLOTS, np.int32),
            _BytePool(),
            _BytePool(),
        )

    def look_up(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        slots = (hash_strings(words) % _CACHE_SLOTS).view(np.int64)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        new_ids = encode_fn(new_words)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

        is_cacheable = pc.less_equal(pc.binary_length(new_words), _LONGEST_CACHED_WORD)
        new_words = new_words.filter(is_cacheable)
        new_ids = new_ids.filter(is_cacheable)
        if self._words.has_room(new_words) and self._ids.has_room(new_ids):
            self._slots[pa.array(slots).filter(is_miss).filter(is_cacheable)] = (
                self._words.size + np.arange(len(new_words))
            )
            self._words.append(new_words)
            self._ids.append(new_ids)
        else:
            self._clear()
        return ids


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer always starts a new token at a space that follows a non-whitespace character, and at a
    punctuation mark that follows a letter. Texts are split at these boundaries and each segment's token ids are cached.
    For any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = _splits_on_word_boundaries(json.loads(definition))
        self._cache = WordCache()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, returning a flat array of token ids and the offsets that delimit each text."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[2:-1] = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        packed_ids = self._cache.look_up(segments.dictionary, self._packed_ids)
        id_bytes, id_offsets = to_utf8_buffer(packed_ids.take(segments.indices))
        return (
            np.frombuffer(id_bytes, np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        batches = batched(
            (
                segment.decode(errors="replace")
                for segment in segments.to_numpy(zero_copy_only=False)
            ),
            _PER_CALL,
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            for texts in batches
        )
        return pa.array(
            [
                array("I", encoding.ids).tobytes()
                for batch in encoded_batches
                for encoding in batch
            ],
            pa.binary(),
        )


def _word_start_mask(data: bytes) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking the bytes that are guaranteed to start a token."""

    def byte_in(byte_values: bytes | range, lag: int) -> np.ndarray:
        mask = np.frombuffer(
            data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )
        return mask[2 - lag : max(len(data) - lag, 0)]

    after_non_space = byte_in(_PRINTABLE, 1) | (
        byte_in(range(0x80, 0x100), 1) & ~byte_in(_MAY_BE_BLANK, 2)
    )
    return (byte_in(b" ", 0) & after_non_space) | (
        byte_in(_STOPS.encode(), 0) & byte_in(string.ascii_letters.encode(), 1)
    )


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f" {_STOPS}")
            for token in config.get("added_tokens", [])
        )
    )
