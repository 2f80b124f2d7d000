"""Recompression of word sequences (Jeż 2015), using hashes as symbol ids so they are consistent across tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.spans import (
    MergedSpans,
    remove_byte_ranges,
    segment_by_anchor,
)
from reelwright.llm.kernels.text import (
    Words,
    to_binary_array,
    to_struct_array,
    chunk_batches,
    hash64,
    expand_ranges,
    mark_run_starts,
    scramble,
    with_columns,
)

_OUT_OF_BOUNDS = 1 << 30
_INDEX_BITS = 32


class Symbols(NamedTuple):
    """One level of the parse. Symbol ``i`` has id ``names[i]`` and covers words ``offsets[i]`` to ``offsets[i + 1]``.

    It depends only on the words from ``context_start[i]`` to ``context_end[i]``, so the
    same symbol is produced wherever those words occur.
    """

    names: np.ndarray
    offsets: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray


def build_word_symbols(words: Words) -> Symbols:
    encoded = pc.dictionary_encode(to_binary_array(*words.spaced))
    offsets = np.arange(len(encoded) + 1, dtype=np.int32)
    word_hashes = hash64(encoded.dictionary.to_numpy(zero_copy_only=False))
    return Symbols(
        word_hashes[encoded.indices.to_numpy()], offsets, offsets[:-1], offsets[1:]
    )


class RecompressionRound(NamedTuple):
    """The mapping from one parse level to the next, which is stored in ``result``.

    Run ``r`` covers symbols ``runs[r]`` to ``runs[r + 1]``, and starts a new symbol if ``survives[r]`` is true.
    """

    runs: np.ndarray
    is_left: np.ndarray
    survives: np.ndarray
    result: Symbols


def _assign_run_ids(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign new ids to runs longer than one symbol, modifying ``ids`` in place."""
    long_runs = np.flatnonzero(lengths > 1)
    ids[long_runs] = scramble(
        scramble(ids[long_runs]) + lengths[long_runs].astype(np.uint64)
    )
    return ids


def recompress(symbols: Symbols, level: int) -> RecompressionRound:
    """Run one recompression round: collapse runs of a repeated symbol, then merge adjacent left-right pairs.

    Symbols are partitioned into left and right by a hash of level and id. A run inherits the side of its symbol.
    """
    runs = np.flatnonzero(np.append(mark_run_starts(symbols.names), True))
    ids = symbols.names[runs[:-1]]
    is_left = scramble(scramble(ids + np.uint64(level))).view(np.int64) < 0
    ids = _assign_run_ids(ids, np.diff(runs))

    pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    ids[pairs] = scramble(scramble(ids[pairs]) + ids[pairs + 1])
    starts_symbol = np.ones(len(runs), bool)
    starts_symbol[pairs + 1] = False
    start_runs = np.flatnonzero(starts_symbol)
    bounds = runs[start_runs]
    # A new symbol's context covers its children and the two adjacent symbols that were not merged into it.
    result = Symbols(
        ids[start_runs[:-1]],
        symbols.offsets[bounds],
        np.append(np.int32(-_OUT_OF_BOUNDS), symbols.context_start)[bounds[:-1]],
        np.append(symbols.context_end, np.int32(_OUT_OF_BOUNDS - 1))[bounds[1:]],
    )
    return RecompressionRound(runs, is_left, starts_symbol, result)


def parse_ranges(
    symbols: Symbols, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decompose each word range into a short symbol sequence, yielded as successive ``(range indices, ids)`` pairs.

    A range's parse depends on the surrounding words only at its boundaries. Each level therefore emits the first
    and last run, then any run that could pair with an outside neighbour, and passes the interior to the next level.
    Equal ranges yield the same symbols regardless of position. Different ranges never do, since the symbols expand
    to the range itself. Id 0 is a placeholder for a run that is not emitted.
    """
    range_idx, level = np.arange(len(starts)), 0
    while len(range_idx):
        level += 1
        runs, is_left, starts_symbol, result = recompress(symbols, level)
        symbol_to_run = np.repeat(
            np.arange(len(is_left), dtype=np.int32), np.diff(runs)
        )
        first = symbol_to_run[starts]
        last = symbol_to_run[ends - 1]
        yield range_idx, _assign_run_ids(
            symbols.names[starts], np.minimum(runs[first + 1], ends) - starts
        )
        yield range_idx, _assign_run_ids(symbols.names[ends - 1], ends - runs[last]) * (
            first < last
        )

        has_interior = first + 1 < last
        range_idx = range_idx[has_interior]
        first = first[has_interior] + 1
        last = last[has_interior] - 1
        for run, can_pair_outward in ((first, ~is_left[first]), (last, is_left[last])):
            yield range_idx, _assign_run_ids(
                symbols.names[runs[run]], runs[run + 1] - runs[run]
            ) * can_pair_outward
        first = first + ~is_left[first]
        last = last - is_left[last]
        run_to_parent = np.cumsum(starts_symbol, dtype=np.int32) - 1
        is_active = first <= last
        symbols = result
        range_idx = range_idx[is_active]
        starts = run_to_parent[first[is_active]]
        ends = run_to_parent[last[is_active]] + 1


def hash_ranges(symbols: Symbols, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a 128-bit fingerprint of each word range, computed from the symbols of its parse."""
    high, low = np.zeros((2, len(starts)), np.uint64)
    for range_idx, ids in parse_ranges(symbols, starts, ends):
        high[range_idx] = mixed = scramble(
            scramble(high[range_idx] + np.uint64(1)) + ids
        )
        low[range_idx] = scramble(low[range_idx] ^ ids) + mixed
    return to_binary_array(
        np.column_stack([high, low]).reshape(-1), 16 * np.arange(len(starts) + 1)
    ).cast(pa.binary())


def find_window_anchors(symbols: Symbols, window: int) -> np.ndarray:
    """Return the anchor of the window at each word: the id of the best symbol whose context lies entirely inside it.

    Equal windows have the same candidates, and therefore the same anchor. Candidates are ranked by length, capped at
    a sixth of the window, then by how many windows can share them. Windows with no long enough candidate get 0.
    """
    n_words = len(symbols.names)
    min_length = max(1, window // 10)
    length_cap = max(1, window // 6)
    candidates, level = [], 0
    while True:
        lengths = np.diff(symbols.offsets)
        n_windows = window + 1 - (symbols.context_end - symbols.context_start)
        eligible = np.flatnonzero((n_windows > 0) & (lengths >= min_length))
        priority = (
            np.minimum(lengths[eligible], length_cap).astype(np.int64) * (window + 1)
            + n_windows[eligible]
        )
        candidates.append(
            (
                symbols.names[eligible],
                priority,
                symbols.context_start[eligible],
                n_windows[eligible],
            )
        )
        if not (n_windows > 0).any():
            break
        level += 1
        symbols = recompress(symbols, level).result
    ids, priority, last_window, n_windows = map(np.concatenate, zip(*candidates))
    ranks = priority << _INDEX_BITS | np.arange(1, len(ids) + 1)
    best = _range_maxima(
        n_words, last_window, np.minimum(n_windows, last_window + 1), ranks
    )
    return np.append(np.uint64(0), ids)[best & ((1 << _INDEX_BITS) - 1)]


def _range_maxima(
    size: int, last_positions: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges that cover it, or 0 if none does.

    Uses a reverse sparse table: each range is covered by two power-of-two spans, which are then repeatedly halved
    down to single positions.
    """
    maxima = np.zeros(size, np.int64)
    powers = np.frexp(lengths)[1] - 1
    for power in range(powers.max(initial=0), -1, -1):
        range_idx = np.flatnonzero(powers == power)
        width = 1 << power
        np.maximum.at(
            maxima,
            last_positions[range_idx] + 1 - lengths[range_idx],
            values[range_idx],
        )
        np.maximum.at(maxima, last_positions[range_idx] + 1 - width, values[range_idx])
        if half := width // 2:
            maxima[half:] = np.maximum(maxima[half:], maxima[:-half])
    return maxima


def anchored_stretches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into one row per segment of consecutive windows that share an anchor."""
    for batch in chunk_batches(batches):
        words = Words(batch["text"])
        symbols = build_word_symbols(words)
        anchors = find_window_anchors(symbols, window)
        row, first, count = segment_by_anchor(anchors, words.first, window)
        yield with_columns(
            batch.drop_columns(["text"]).take(row),
            first=(first - words.first[row]).astype(np.int32),
            count=count.astype(np.int32),
            anchor=anchors[first].view(np.int64),
            content=hash_ranges(symbols, first, first + count + window - 1),
        )


def named_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Explode the segments (``stretches``) of each ``text`` into one row per window, with its content fingerprint."""
    for batch in chunk_batches(batches):
        words = Words(batch["text"])
        segments = batch["stretches"].flatten()
        counts = segments.field("count").to_numpy()
        row = np.repeat(
            np.repeat(np.arange(len(batch)), batch["stretches"].value_lengths()), counts
        )
        first = expand_ranges(segments.field("first").to_numpy(), counts)
        starts = words.first[row] + first
        parent_rows = batch.drop_columns(["text", "stretches"]).take(row)
        content = hash_ranges(build_word_symbols(words), starts, starts + window)
        yield with_columns(parent_rows, first=first.astype(np.int32), content=content)


def without_words(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, along with their trailing whitespace."""
    words = Words(texts)
    spans = MergedSpans(word_spans, words.first)
    ends = np.minimum(
        np.append(words.starts, len(words.data))[spans.ends],
        words.offsets[spans.text + 1],
    )
    remaining_text = remove_byte_ranges(
        words.data, words.offsets, words.starts[spans.starts], ends
    )
    return to_struct_array(
        text=remaining_text.cast(pa.binary()).view(pa.string()),
        n_words=np.diff(words.first),
        n_removed=spans.covered(),
        spans=spans.per_text(),
    )
