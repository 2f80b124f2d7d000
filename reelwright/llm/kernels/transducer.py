"""Byte-level BPE as a streaming transducer with bounded lookahead (Berglund and van der Merwe 2023)."""

import codecs
import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.pieces import (
    SPLIT_CONTEXT_BYTES,
    encode_pieces,
    find_piece_offsets,
)
from reelwright.llm.kernels.text import (
    CHUNK_BYTES,
    to_list_array,
    chunk_batches,
    flatten,
    lengths_to_offsets,
    mark_run_starts,
)

NO_MERGE = np.iinfo(np.int32).max
# Longer pieces are encoded individually with a heap, since the vectorized path would need too many iterations.
LONG_PIECE_BYTES = 96


class MergeList(NamedTuple):
    """A BPE vocabulary. The merge of rank ``r`` replaces the id pair packed in ``pairs[r]`` with ``products[r]``."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    products: np.ndarray
    special_ids: dict[bytes, int]
    lookahead: int

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = NO_MERGE
        return ranks

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as a list of token ids."""
        is_special = pc.index_in(
            pieces, pa.array(list(self.special_ids), pieces.type)
        ).is_valid()
        needs_fallback = is_special.to_numpy(zero_copy_only=False) | (
            pc.binary_length(pieces).to_numpy() > LONG_PIECE_BYTES
        )
        fallback_ids = [
            self._encode_one(piece)
            for piece in pieces.filter(needs_fallback).to_pylist()
        ]
        id_lists = [
            self._encode_side_by_side(pieces.filter(~needs_fallback)),
            pa.array(fallback_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(needs_fallback, kind="stable"), kind="stable")
        )

    def _encode_side_by_side(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces at once. Each step applies each piece's leftmost lowest-rank merge and drops finished ones."""
        data, offsets = flatten(pieces)
        ids = self.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        lengths = np.diff(offsets)
        ranks = self.ranks(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = NO_MERGE
        result = ids.copy()
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            best_merges = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), starts
            )
            is_active = best_merges >> 32 != NO_MERGE
            merge_indices = best_merges[is_active] & 0xFFFFFFFF
            active_starts = starts[is_active]
            active_lengths = lengths[is_active]
            result[positions[merge_indices]] = ids[merge_indices] = self.products[
                ranks[merge_indices]
            ]
            result[positions[merge_indices + 1]], ranks[merge_indices] = -1, NO_MERGE
            with_next = merge_indices[
                merge_indices + 2 < active_starts + active_lengths
            ]
            with_prev = merge_indices[merge_indices > active_starts]
            ranks[with_next] = self.ranks(ids[with_next], ids[with_next + 2])
            ranks[with_prev - 1] = self.ranks(ids[with_prev - 1], ids[with_prev])
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[merge_indices + 1] = False
            remaining = np.flatnonzero(keep_mask)
            ids = ids[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            lengths = active_lengths - 1
        return to_list_array(
            lengths_to_offsets(result >= 0)[offsets], result[result >= 0]
        )

    def _encode_one(self, piece: bytes) -> list[int]:
        if piece in self.special_ids:
            return [self.special_ids[piece]]
        ids = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        prev_index = list(range(-1, len(piece)))
        next_index = list(range(1, len(piece) + 2))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                ids[left] is not None
                and ids[right] is not None
                and (ids[left] << 32 | ids[right]) in self.pairs
            ):
                heapq.heappush(
                    heap,
                    (
                        self.pairs.get_loc(ids[left] << 32 | ids[right]),
                        left,
                        ids[left],
                        ids[right],
                    ),
                )

        for position in range(len(piece)):
            push_candidate(position, position + 1)
        while heap:
            rank, left, *pair = heapq.heappop(heap)
            right = next_index[left]
            if [ids[left], ids[right]] == pair:
                ids[left], ids[right] = int(self.products[rank]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return [token for token in ids if token is not None]


class StreamEncoder:
    """Encode a byte stream as token ids, emitting each id as soon as no further input can change it.

    Between calls, only the not yet stable bytes and a short context are buffered, regardless of stream length.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._sizes = pc.binary_length(merges.token_bytes).to_numpy()
        self._reach = SPLIT_CONTEXT_BYTES + max(map(len, merges.special_ids), default=0)
        self._text_ends = np.empty(0, np.int64)
        self._emitted = 0
        self.held = np.empty(0, np.uint8)

    def feed(
        self, data: bytes | np.ndarray, text_ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume a chunk of bytes, in which texts end at the offsets ``text_ends``.

        Returns the newly stable ids and, for each text end, the number of those ids that precede it.
        """
        new_ends = np.asarray(text_ends, np.int64) + len(self.held)
        data = np.concatenate([self.held, np.frombuffer(data, np.uint8)])
        all_ends = np.concatenate([self._text_ends, new_ends])
        offsets = find_piece_offsets(data, all_ends, self._merges.special_ids)
        offsets = np.append(self._emitted, offsets[offsets > self._emitted])
        ids = encode_pieces(data, offsets, self._merges.encode).values.to_numpy()

        token_offsets = self._emitted + lengths_to_offsets(self._sizes[ids])
        stable_end = max(
            len(data) - self._reach - self._merges.lookahead,
            all_ends.max(initial=0),
            self._emitted,
        )
        n_stable = np.searchsorted(token_offsets, stable_end, "right") - 1
        n_dropped = max(token_offsets[n_stable] - self._reach, 0)
        self.held, self._emitted = (
            data[n_dropped:].copy(),
            token_offsets[n_stable] - n_dropped,
        )
        self._text_ends = (
            all_ends[mark_run_starts(all_ends) & (all_ends >= n_dropped)] - n_dropped
        )
        return ids[:n_stable], np.searchsorted(token_offsets, new_ends)


class StreamDecoder:
    """Decode a stream of token ids to text, buffering at most three bytes of an incomplete UTF-8 character.

    Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self, merges: MergeList):
        self._token_bytes = merges.token_bytes
        self.unfinished = b""

    def feed(self, ids: pa.Array, text_ends: Sequence[int] = ()) -> list[str]:
        """Consume a chunk of ids, in which texts end at the offsets ``text_ends``. Null and unknown ids are skipped.

        Returns the newly decoded text up to each text end, followed by the complete characters after the last one.
        """
        in_vocab = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._token_bytes))
        )
        data, offsets = flatten(self._token_bytes.take(pc.if_else(in_vocab, ids, None)))
        *completed, remainder = np.split(data, offsets[np.asarray(text_ends, np.int64)])
        return [
            *(self._step(chunk, final=True) for chunk in completed),
            self._step(remainder, final=False),
        ]

    def _step(self, data: np.ndarray, final: bool) -> str:
        pending = self.unfinished + data.tobytes()
        text, n_consumed = codecs.utf_8_decode(pending, "replace", final)
        self.unfinished = pending[n_consumed:]
        return text


def _split_into_feeds(
    offsets: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Split concatenated texts into chunks of ``size`` elements, yielding each slice and the text ends within it."""
    ends, first_text = offsets[1:], 0
    for start in range(0, max(offsets[-1], 1), size):
        end_text = np.searchsorted(ends, start + size, "right")
        yield slice(start, start + size), ends[first_text:end_text] - start
        first_text = end_text


def encode_texts(
    texts: pa.Array, merges: MergeList, feed_size: int = CHUNK_BYTES
) -> pa.Array:
    encoder, (data, offsets) = StreamEncoder(merges), flatten(texts)
    id_chunks, offset_chunks, n_ids = [], [[0]], 0
    for chunk, text_ends in _split_into_feeds(offsets, feed_size):
        ids, end_offsets = encoder.feed(data[chunk], text_ends)
        id_chunks.append(ids)
        offset_chunks.append(n_ids + end_offsets)
        n_ids += len(ids)
    return to_list_array(np.concatenate(offset_chunks), np.concatenate(id_chunks))


def decode_texts(
    id_lists: pa.Array, merges: MergeList, feed_size: int = CHUNK_BYTES
) -> pa.Array:
    decoder = StreamDecoder(merges)
    ids = id_lists.flatten()
    fragments = [[]]
    for chunk, text_ends in _split_into_feeds(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), feed_size
    ):
        continuation, *new_texts = decoder.feed(ids[chunk], text_ends)
        fragments[-1].append(continuation)
        fragments.extend([text] for text in new_texts)
    return pa.array(list(map("".join, fragments[:-1])), pa.string())


def encode_batches(
    batches: Iterator[pa.RecordBatch], merges: MergeList, decode: bool
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        ids = encode_texts(batch["text"], merges)
        encoded = batch.drop_columns(["text"]).append_column("ids", ids)
        yield (
            encoded.append_column("decoded", decode_texts(ids, merges))
            if decode
            else encoded
        )
