"""Helpers for splitting Arrow batches into one block per group and converting blocks between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROWS_PER_BATCH = 10_000


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``keys`` into one table per key."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = [
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        return (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, batch.num_rows])
        )

    chunks = (chunk for batch in batches for chunk in split_by_key(batch))
    for _, group_chunks in groupby(
        chunks, lambda chunk: [chunk[key][0] for key in keys]
    ):
        yield pa.Table.from_batches(group_chunks)


def coalesce_batches(
    blocks: Iterable[pa.Table], target_rows: int = _ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Coalesce small tables with the same schema into batches of roughly ``target_rows`` rows."""
    buffer, n_rows = [], 0
    for block in blocks:
        buffer.append(block)
        n_rows += block.num_rows
        if n_rows >= target_rows or len(buffer) >= _ROWS_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, n_rows = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def to_matrix(block: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given ``columns`` of a block to a float64 matrix of shape ``(n_rows, n_columns)``."""
    return np.column_stack(
        [np.asarray(block[name], dtype=np.float64) for name in columns]
    )


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow list array with one flattened list per element along the first axis."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values[0].size, values.ravel()
    )


def flatten_list_array(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array, preserving element order."""
    return np.asarray(pc.list_flatten(lists))


def with_columns(
    block: pa.Table, columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Return the block with ``columns`` added. Each column must match the block's row count."""
    return pa.table(
        {**dict(zip(block.column_names, block.columns, strict=True)), **columns}
    )


def with_group_keys(
    block: pa.Table, keys: Sequence[str], columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.Table:
    """Build a table from ``columns``, repeating the block's group ``keys`` on every row."""
    n_rows = len(next(iter(columns.values())))
    return with_columns(
        block.select(list(keys)).take(np.zeros(n_rows, dtype=np.int64)), columns
    )
