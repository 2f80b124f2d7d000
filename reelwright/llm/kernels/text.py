"""Utilities for processing text columns as flat byte buffers, including word splitting and hashing."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of this size, so a task's memory usage depends only on its longest text.
CHUNK_BYTES = 2 << 20
DIGEST_BYTES = 16
SPACE_BYTE = ord(" ")


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes. A text that exceeds the limit gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch[column], limit)
    )


def map_chunks(
    function: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array
) -> pa.Array:
    """Apply a row-wise ``function`` to one chunk of rows at a time."""
    return pa.concat_arrays(
        [
            function(texts[rows], *(other[rows] for other in others))
            for rows in iter_chunk_slices(texts)
        ]
    )


def iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    buffer = data.tobytes()
    return (buffer[start:end] for start, end in zip(starts.data, ends.data))


def hash64(values: Iterable[bytes], seed: int = 0) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64)


def hash128(values: Iterable[bytes]) -> pa.Array:
    """Return 128-bit hashes, which are shuffled in place of the full values."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), np.uint8)
    return to_binary_array(digests, np.arange(0, len(digests) + 1, DIGEST_BYTES)).cast(
        pa.binary()
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear mixing function to 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in ``mask``, splitting runs at ``offsets``."""
    is_boundary = np.ones(len(mask) + 1, bool)
    np.not_equal(mask[1:], mask[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    return (
        np.flatnonzero(mask & is_boundary[:-1]),
        np.flatnonzero(mask & is_boundary[1:]) + 1,
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE_BYTE) | ((data >= ord("\t")) & (data <= ord("\r")))


class Words:
    """Texts split into words on ASCII whitespace. Text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten(texts)
        self._in_word = ~is_whitespace(self.data)
        self.starts, self.ends = find_marked_runs(self._in_word, self.offsets)
        self.first = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A buffer of all words, each followed by a single space, and the word offsets into it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        buffer = np.full(offsets[-1], SPACE_BYTE, np.uint8)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        buffer[in_word] = self.data[self._in_word]
        return buffer, offsets

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield each range of words joined by single spaces."""
        buffer, offsets = self.spaced
        return iter_byte_slices(buffer, offsets[starts], offsets[ends] - 1)
