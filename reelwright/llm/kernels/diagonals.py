"""Detection of periodic runs (tandem repeats) by seed-and-extend along the diagonals of a text's self-alignment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.spans import MergedSpans, remove_byte_ranges
from reelwright.llm.kernels.text import (
    Words,
    to_binary_array,
    to_list_array,
    to_struct_array,
    chunk_batches,
    scramble,
)


class RunThresholds(NamedTuple):
    """A run must span at least ``min_words`` words and at least ``min_repeats`` periods."""

    min_words: int
    min_repeats: int

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    @property
    def seed_words(self) -> int:
        """The seed length: the minimum number of words over which any run matches itself shifted by one period."""
        return min(
            self.least_length(period) - period
            for period in range(1, self.min_words + 1)
        )


def seeds(
    word_ids: np.ndarray, first: np.ndarray, shape: RunThresholds
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield ``(text_id, position, lags)``, where the lags are the distances at which an n-gram recurs in its text.

    Positions and lags are in ascending order. A longer period produces more consecutive seeds, and only one is needed.
    Each position's lookahead is therefore proportional to the largest power of two that divides it (counting from 1),
    so even a text of one repeated word yields only O(n log n) pairs.
    """
    ngram_size = shape.seed_words
    n_grams = max(len(word_ids) - shape.seed_words + 1, 0)
    text_ids = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes = scramble(text_ids[:n_grams].astype(np.uint64))
    for offset in range(ngram_size):
        hashes = scramble(
            hashes + word_ids[offset : offset + n_grams].astype(np.uint64)
        )
    # Pack the position into the hash's low bits so that a single sort lists each n-gram's positions in order.
    position_mask = np.uint64((1 << len(word_ids).bit_length()) - 1)
    index = np.sort(hashes & ~position_mask | np.arange(n_grams, dtype=np.uint64))

    entries = np.flatnonzero(index[1:] ^ index[:-1] <= position_mask)
    entries = entries[np.argsort(index[entries] & position_mask)]
    positions = (index[entries] & position_mask).astype(np.int64)
    stride = (positions + 1) & -(positions + 1)
    max_lags = np.minimum(
        (2 * stride + ngram_size - 2) // (shape.min_repeats - 1),
        first[text_ids[positions] + 1] - ngram_size - positions,
    )
    stops = np.searchsorted(
        index, index[entries] + np.maximum(max_lags, 0).astype(np.uint64), "right"
    )
    for entry, position, stop in np.column_stack([entries, positions, stops])[
        stops > entries + 1
    ].tolist():
        yield int(text_ids[position]), position, (
            index[entry + 1 : stop] - index[entry]
        ).tolist()


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    length, limit = 0, min(len(left), len(right))
    while length < limit:
        stop = min(2 * length + 64, limit)
        mismatches = left[length:stop] != right[length:stop]
        if mismatches.any():
            return length + int(mismatches.argmax())
        length = stop
    return limit


def find_runs(
    word_ids: np.ndarray, first: np.ndarray, shape: RunThresholds
) -> np.ndarray:
    """Return runs as sorted ``(text_id, start, period, length)`` rows. Text ``t`` starts at word ``first[t]``.

    ``covered_until`` tracks how far each lag's diagonal has been scanned, so seeds before that point are not extended
    again. A run also covers the multiples of its period, so every run is reported with its smallest period.
    """
    runs = []
    covered_until = {}
    seed_words = shape.seed_words
    for text_id, position, lags in seeds(word_ids, first, shape):
        for lag in lags:
            if position < covered_until.get(lag, 0):
                continue
            text_start, text_end = first[text_id : text_id + 2].tolist()
            match_length = _agreement(
                word_ids[position:text_end], word_ids[position + lag : text_end]
            )
            # Skip false seeds caused by hash collisions.
            if match_length < seed_words:
                continue
            covered_until[lag], end = (
                position + match_length,
                position + match_length + lag,
            )
            start = position - _agreement(
                word_ids[text_start:position][::-1],
                word_ids[text_start : position + lag][::-1],
            )
            if end - start >= shape.least_length(lag):
                runs.append((text_id, start - text_start, lag, end - start))
                covered_until |= {
                    multiple: end - multiple
                    for multiple in range(2 * lag, end - position, lag)
                }
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def collapse_runs(
    batches: Iterator[pa.RecordBatch], shape: RunThresholds
) -> Iterator[pa.RecordBatch]:
    """Yield each document's runs, and its words with every run collapsed to its first period."""
    for batch in chunk_batches(batches):
        words = Words(batch["text"])
        word_bytes, offsets = words.spaced
        word_ids = pc.dictionary_encode(
            to_binary_array(word_bytes, offsets)
        ).indices.to_numpy()
        text_ids, start, period, length = find_runs(word_ids, words.first, shape).T
        run_offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
        repeats = MergedSpans(
            to_list_array(
                run_offsets, to_struct_array(start=start + period, end=start + length)
            ),
            words.first,
        )
        collapsed = remove_byte_ranges(
            word_bytes,
            offsets[words.first],
            offsets[repeats.starts],
            offsets[repeats.ends],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "runs": to_list_array(
                    run_offsets,
                    to_struct_array(start=start, length=length, period=period),
                ),
                "n_words": np.diff(words.first),
                "n_dropped": repeats.covered(),
                "collapsed": pc.ascii_rtrim(
                    collapsed.cast(pa.binary()).view(pa.string()), " "
                ),
            }
        )
