"""Simple-8b encoding (Anh and Moffat 2010): each 64-bit word has a 4-bit selector and 60 bits of equal-width ids."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwright.llm.kernels.text import (
    to_binary_array,
    chunk_batches,
    lengths_to_offsets,
)

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
# An all-ones word is a placeholder for the next entry in the escape list, which stores ids too large for the payload.
ESCAPE = (1 << PAYLOAD_BITS) - 1
IDS_PER_BLOCK = 1024
WORD_DTYPE = np.dtype("<u8")
_PADDING_WIDTH = 255


class Frame(NamedTuple):
    """Encoded ids in blocks of ``IDS_PER_BLOCK``. Block ``b`` starts at ``word_offsets[b]`` and ``escape_offsets[b]``."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> Frame:
    """Encode arbitrary 64-bit integers, greedily packing each word without crossing a block boundary."""
    values = ids.astype(np.int64).view(np.uint64)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    values[escape_indices] = ESCAPE
    block_offsets = np.append(np.arange(0, len(values), IDS_PER_BLOCK), len(values))
    best_selectors = _find_densest_selectors(values)

    # Vectorized across blocks: each iteration advances every block by one word.
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[best_selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = np.empty(len(starts), WORD_DTYPE)
    for selector, word_indices, shifts in _group_by_selector(selectors):
        packed = np.full(len(word_indices), selector << PAYLOAD_BITS, np.uint64)
        word_starts = starts[word_indices]
        for slot, shift in enumerate(shifts):
            packed |= values[slot:][word_starts] << shift
        words[word_indices] = packed
    escapes = ids[escape_indices].astype(np.int64)
    return Frame(
        words,
        np.searchsorted(starts, block_offsets),
        escapes,
        np.searchsorted(escape_indices, block_offsets),
    )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most ids without crossing a block boundary."""
    # Find the lowest selector wide enough for each id, then extend that to progressively longer runs of ids.
    min_selectors = np.full(
        -(-len(values) // IDS_PER_BLOCK) * IDS_PER_BLOCK, _PADDING_WIDTH, np.uint8
    )
    min_selectors[: len(values)] = 0
    max_value = int(values.max(initial=0))
    downcast = values.astype(np.min_scalar_type(max_value))
    for width in SELECTOR_BIT_WIDTHS[
        SELECTOR_BIT_WIDTHS < max_value.bit_length()
    ].tolist():
        min_selectors[: len(values)] += downcast >= 1 << width
    min_selectors = min_selectors.reshape(-1, IDS_PER_BLOCK)
    best_selectors = np.full(min_selectors.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in range(len(SELECTOR_COUNTS) - 2, -1, -1):
        n_extra = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        min_selectors = np.maximum(
            min_selectors[:, :-n_extra], min_selectors[:, n_extra:]
        )
        best_selectors[:, : min_selectors.shape[1]] -= min_selectors <= selector
    return best_selectors.ravel()


def _group_by_selector(
    selectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """Yield each distinct selector with the indices of its words and the bit offsets of its slots."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        shifts = (
            (
                np.arange(SELECTOR_COUNTS[selector]) * SELECTOR_BIT_WIDTHS[selector]
            ).tolist()
            if SELECTOR_BIT_WIDTHS[selector]
            else []
        )
        yield selector, np.flatnonzero(selectors == selector), shifts


def decode(frame: Frame, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode a range of blocks (all by default). Words with the same selector are unpacked together."""
    words = frame.words[frame.word_offsets[first_block] : frame.word_offsets[end_block]]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    ids = np.zeros(starts[-1], np.int64)
    for selector, word_indices, shifts in _group_by_selector(selectors):
        packed = words[word_indices].view(np.int64)
        word_starts = starts[word_indices]
        mask = (1 << int(SELECTOR_BIT_WIDTHS[selector])) - 1
        for slot, shift in enumerate(shifts):
            ids[slot:][word_starts] = packed >> shift & mask
    ids[ids == ESCAPE] = frame.escapes[
        frame.escape_offsets[first_block] : frame.escape_offsets[end_block]
    ]
    return ids


def write_frames(
    batches: Iterator[pa.RecordBatch],
    tokenize: Callable[[pa.Array], pa.Array],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and encode a shard as frames of whole documents. ``position`` is a frame's token offset in the shard."""
    position = 0
    for batch in chunk_batches(batches):
        token_lists = tokenize(batch["text"])
        ids = np.insert(
            token_lists.values.to_numpy().astype(np.int64),
            token_lists.offsets.to_numpy()[1:],
            end_id,
        )
        frame = encode(ids)
        row = {
            "position": position,
            "n_ids": len(ids),
            "lengths": token_lists.value_lengths().to_numpy().astype(np.int64) + 1,
            **frame._replace(words=frame.words.tobytes())._asdict(),
        }
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        yield pa.record_batch(
            {"doc_ids": doc_ids} | {name: [value] for name, value in row.items()}
        )
        position += len(ids)


def read_frames(
    batches: Iterator[pa.RecordBatch], first: int, end: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that start in the token range ``[first, end)``, decoding only the blocks they occupy."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        doc_offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        frame_start = row["position"].as_py()
        first_doc, end_doc = np.searchsorted(
            frame_start + doc_offsets[:-1], [first, end]
        )
        if first_doc >= end_doc:
            continue
        doc_offsets = doc_offsets[first_doc : end_doc + 1]
        list_fields = (row[name].values.to_numpy() for name in Frame._fields[1:])
        frame = Frame(np.frombuffer(row["words"].as_buffer(), WORD_DTYPE), *list_fields)
        first_block = doc_offsets[0] // IDS_PER_BLOCK
        ids = decode(frame, first_block, -(-doc_offsets[-1] // IDS_PER_BLOCK))
        cast_ids = ids.astype(id_type)
        if (cast_ids != ids).any():
            raise ValueError(f"the stored ids do not all fit in {id_type}")
        ids_per_doc = to_binary_array(
            cast_ids.view(np.uint8),
            (doc_offsets - first_block * IDS_PER_BLOCK) * cast_ids.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].values[first_doc:end_doc],
                "start": frame_start + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": ids_per_doc.cast(pa.binary()),
            }
        )
