"""Text segmentation and per-shard suffix array construction (Itoh and Tanaka 1999)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from reelwright.llm.kernels.spans import (
    MergedSpans,
    remove_byte_ranges,
    segment_by_anchor,
)
from reelwright.llm.kernels.text import (
    to_struct_array,
    chunk_batches,
    hash128,
    flatten,
    lengths_to_offsets,
    mark_run_starts,
    scramble,
    iter_byte_slices,
    with_columns,
)

# Positions processed per batch, sized to keep the arrays in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14
_COMPARE_BATCH_SIZE = 1 << 11


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The halves combined in the last step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_minimizers(
    data: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum n-gram hash of each ``length``-byte window, and the indices of windows that start with it."""
    minimizers = np.empty(max(len(data) - length + 1, 0), np.uint64)
    starts_with_minimizer = np.empty(len(minimizers), bool)
    for start in range(0, len(minimizers), _HASH_BATCH_SIZE):
        chunk = slice(start, start + _HASH_BATCH_SIZE)
        values = data[start : chunk.stop + length - 1].astype(np.uint64)
        hashes = _reduce_sliding_windows(
            values, gram, lambda left, right: scramble(left) + right
        )
        minimizers[chunk] = minima = _reduce_sliding_windows(
            hashes, length - gram + 1, np.minimum
        )
        starts_with_minimizer[chunk] = minima == hashes[: len(minima)]
    return minimizers, np.flatnonzero(starts_with_minimizer)


def anchored_segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into one row per run of ``length``-byte windows that share an anchor (minimizer).

    A run can only contain an internal repeat if it continues past its anchor, which ``recurs`` flags.
    """
    for batch in chunk_batches(batches):
        data, offsets = flatten(batch["text"])
        anchors, anchor_positions = _find_minimizers(data, length, gram)
        rows, starts, counts = segment_by_anchor(anchors, offsets, length)
        yield with_columns(
            batch.drop_columns(["text"]).take(rows),
            first=(starts - offsets[rows]).astype(np.int32),
            count=counts.astype(np.int32),
            anchor=anchors[starts].view(np.int64),
            recurs=np.searchsorted(anchor_positions, starts)
            < np.searchsorted(anchor_positions, starts + counts - 1),
            content=hash128(
                iter_byte_slices(data, starts, starts + counts + length - 1)
            ),
        )


def _suffix_prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-padded view of the first ``depth`` bytes of every suffix."""
    return sliding_window_view(np.pad(data, (0, depth - 1)), depth)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison; they fill the end
    of their first byte's bucket. The rest are placed by induced sorting: a single left-to-right scan
    adds each to the front part of its bucket on reaching its successor.
    """
    run_starts = np.flatnonzero(mark_run_starts(data))
    is_s_type = np.repeat(
        np.append(data[run_starts[:-1]] < data[run_starts[1:]], False),
        np.diff(run_starts, append=len(data)),
    )
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    suffix_array = np.empty(len(data), np.int64)

    def append_to_buckets(suffixes: np.ndarray, slots: np.ndarray) -> None:
        """Append ``suffixes`` to their buckets in the given order, advancing the buckets' free ``slots`` in place."""
        suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
        counts = np.bincount(data[suffixes], minlength=256)
        suffix_array[
            np.repeat(slots - lengths_to_offsets(counts)[:-1], counts)
            + np.arange(len(suffixes))
        ] = suffixes
        slots += counts

    s_suffixes = np.flatnonzero(is_s_type)
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth),
        len(s_suffixes),
        [None, pa.py_buffer(_suffix_prefix_view(data, depth)[s_suffixes])],
    )
    append_to_buckets(
        s_suffixes[pc.sort_indices(sort_keys).to_numpy()],
        bucket_offsets[1:] - np.bincount(data[s_suffixes], minlength=256),
    )

    free_slots = bucket_offsets[:-1].copy()
    append_to_buckets(np.array([len(data) - 1]), free_slots)
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < bucket_offsets[byte + 1]:
            scan_end = (
                free_slots[byte]
                if scan_start < free_slots[byte]
                else bucket_offsets[byte + 1]
            )
            predecessors = suffix_array[scan_start:scan_end] - 1
            append_to_buckets(
                predecessors[(predecessors >= 0) & ~is_s_type[predecessors]], free_slots
            )
            scan_start = scan_end
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one in sorted order, capped at ``depth``."""
    prefixes = _suffix_prefix_view(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARE_BATCH_SIZE):
        rows = prefixes[suffix_array[start - 1 : start + _COMPARE_BATCH_SIZE]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARE_BATCH_SIZE] = mismatches.argmax(axis=1)
    return np.minimum(
        lcp, len(data) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    )


def find_repeats_in_shard(segments: pa.Table, length: int) -> pa.Table:
    """Return ``(content, start, end)``: the span of each segment covered by repeated ``length``-byte substrings.

    Equal substrings are adjacent in the suffix array, and each counts once for each of its segment's ``copies``. A
    segment has at most ``length`` such substrings, so they all overlap and a single span is enough.
    """
    data, offsets = flatten(segments["text"].combine_chunks())
    segment_indices = np.repeat(np.arange(len(segments)), np.diff(offsets))
    fits_in_segment = np.arange(len(data)) + length <= offsets[1:][segment_indices]
    occurrences = fits_in_segment * segments["copies"].to_numpy()[segment_indices]

    suffix_array = build_suffix_array(data, length)
    substring_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(substring_ids, occurrences[suffix_array])[substring_ids] > 1
    )

    starts = np.flatnonzero(is_repeated & fits_in_segment)
    boundaries = np.flatnonzero(
        np.append(mark_run_starts(segment_indices[starts]), True)
    )
    first = starts[boundaries[:-1]]
    last = starts[boundaries[1:] - 1]
    content = segments["content"].take(segment_indices[first])
    segment_starts = offsets[segment_indices[first]]
    return pa.table(
        {
            "content": content,
            "start": first - segment_starts,
            "end": last + length - segment_starts,
        }
    )


def without_bytes(texts: pa.Array, byte_spans: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    spans = MergedSpans(byte_spans, offsets)
    return to_struct_array(
        kept=remove_byte_ranges(data, offsets, spans.starts, spans.ends).cast(
            pa.binary()
        ),
        n_bytes=np.diff(offsets),
        n_removed=spans.covered(),
        spans=spans.per_text(),
    )
