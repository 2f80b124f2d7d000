"""Utilities for processing numeric list columns as matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_ROWS = 128


def matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix with one row per list, zero-padded to ``width``."""
    rows = np.zeros((len(lists), width), kind)
    rows[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return rows


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", rows, rows)


def blocks(n_rows: int, size: int = BLOCK_ROWS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in blocks(len(batch), size))
