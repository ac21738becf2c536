"""Vectorised tokenization and shingling of text batches with Arrow and NumPy."""

from __future__ import annotations

import ctypes
import gc
import string
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import SparkSession

_CHUNK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode()
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or b in _LETTERS_AND_DIGITS else 32 for b in range(256)
).lower()

_memory_released_tasks: set[int] = set()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch. Text ``i`` has the tokens ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a batch size.

    The default is up to 64 MB per batch, and both the executor and its Python worker keep several off-heap copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_CHUNK_BYTES * 15 // 16))


def _release_unused_memory() -> None:
    """Release unused memory once per task. Python workers are reused, and their allocators would retain peak memory."""
    task = TaskContext.get()
    if task is None or task.taskAttemptId() in _memory_released_tasks:
        return
    _memory_released_tasks.add(task.taskAttemptId())
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def chunk_bounds(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about 2 MB, to limit the size of intermediate arrays."""
    _release_unused_memory()
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(split_indices, split_indices[1:])
        if stop > start
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = to_utf8_buffer(texts)
    return _split_words(data.lower(), offsets)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII letters only."""
    data, offsets = to_utf8_buffer(texts)
    return _split_words(data.translate(_PUNCTUATION_TO_SPACE), offsets)


def tokenize_unicode(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased runs of Unicode letters, marks and digits. Invalid UTF-8 bytes act as delimiters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return tokenize_alphanumeric(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def _split_words(data: bytes, offsets: np.ndarray) -> TokenizedTexts:
    texts = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = tokens.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``width`` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + n_shingles]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )
