"""Kernels for segmenting sliding windows over texts, and for merging and removing spans."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.text import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    expand_ranges,
    mark_run_starts,
)


def segment_by_anchor(
    anchors: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's windows into runs sharing an anchor and return ``(text index, first window, count)`` per run.

    ``anchors`` has one value per window start in the concatenated texts. A run has at most ``window`` windows.
    """
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [np.flatnonzero(mark_run_starts(anchors)), offsets, start_limits]
        ),
        kind="stable",
    )
    boundaries = boundaries[mark_run_starts(boundaries)]
    starts, ends = boundaries[:-1], boundaries[1:]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    n_segments = np.where(
        starts < start_limits[text_indices], -((starts - ends) // window), 0
    )
    segment_starts = np.repeat(starts, n_segments) + window * expand_ranges(
        np.zeros_like(n_segments), n_segments
    )
    return (
        np.repeat(text_indices, n_segments),
        segment_starts,
        np.minimum(np.repeat(ends, n_segments) - segment_starts, window),
    )


class MergedSpans:
    """The union of each text's ``(start, end)`` spans, for concatenated texts delimited by ``offsets``.

    ``starts`` and ``ends`` are relative to the first text. Text ``i`` has spans ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, span_lists: pa.Array, offsets: np.ndarray):
        text_indices = np.repeat(
            np.arange(len(span_lists)),
            pc.list_value_length(span_lists).fill_null(0).to_numpy(),
        )
        # Leave a one-unit gap between texts so that spans never merge across them.
        starts, ends = (
            field.to_numpy() + offsets[text_indices] + text_indices
            for field in span_lists.flatten().flatten()
        )
        starts, ends = np.sort(starts), np.sort(ends)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > ends[:-1]
        self.text = text_indices[is_boundary[:-1]]
        self.starts, self.ends = (
            starts[is_boundary[:-1]] - self.text,
            ends[is_boundary[1:]] - self.text,
        )
        self.first = np.searchsorted(self.text, np.arange(len(offsets)))
        self._origins = offsets[self.text]

    def covered(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.ends - self.starts)[self.first])

    def per_text(self) -> pa.Array:
        return to_list_array(
            self.first,
            to_struct_array(
                start=self.starts - self._origins, end=self.ends - self._origins
            ),
        )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts. Ranges must be sorted, non-empty and each contained in a single text."""
    lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
