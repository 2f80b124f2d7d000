"""SentencePiece encoding and decoding, with each piece mapped to its byte span in the source text."""

import re
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from reelwright.llm.kernels.alignment import (
    Aligned,
    NormalizationRules,
    is_utf8,
    normalize,
)
from reelwright.llm.kernels.text import (
    SPACE_BYTE,
    to_binary_array,
    to_list_array,
    chunk_batches,
    flatten,
    find_marked_runs,
    lengths_to_offsets,
)

# Piece type enum values used in SentencePiece model files.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel(NamedTuple):
    """A SentencePiece model. ``merger`` tokenizes normalized text; ``spellings`` and ``kinds`` are indexed by id."""

    merger: SentencePieceProcessor
    spellings: pa.Array
    kinds: np.ndarray
    rules: NormalizationRules


def _apply_bpe_merges(
    texts: Aligned, processor: SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and each text's offset into them. No piece crosses the start of a run of
    spaces, so the texts are split there and each distinct word is encoded only once.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[find_marked_runs(texts.data == SPACE_BYTE, texts.offsets)[0]] = (
        is_boundary[texts.offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    words = pc.dictionary_encode(to_binary_array(texts.data, boundaries))
    distinct = (
        words.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    )
    encoded = processor.encode(distinct, num_threads=1) if distinct else []
    ids_by_word = to_list_array(
        lengths_to_offsets(list(map(len, encoded))),
        np.fromiter(chain.from_iterable(encoded), np.int32),
    )
    ids = ids_by_word.take(words.indices)
    return (
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
    )


def encode_texts(sources: pa.Array, model: PieceModel) -> dict[str, pa.Array]:
    """Encode texts as ``ids`` wrapped in BOS and EOS, with source byte offsets in ``begins`` and ``ends``."""
    texts = normalize(sources, model.rules)
    source_offsets = flatten(sources)[1]
    ids, id_offsets = _apply_bpe_merges(texts, model.merger)
    counts = np.diff(id_offsets)
    source_lengths = np.diff(source_offsets)
    # Pieces are contiguous, so their cumulative lengths give their offsets in the normalized text.
    piece_offsets = lengths_to_offsets(
        pc.binary_length(model.spellings).to_numpy()[ids]
    )[:-1]
    begins = texts.origins[piece_offsets] - np.repeat(
        source_offsets[:-1].astype(np.int32), counts
    )
    ends = np.roll(begins, -1)
    ends[id_offsets[1:][counts > 0] - 1] = (texts.ends - source_offsets[:-1])[
        counts > 0
    ]

    list_offsets = lengths_to_offsets(counts + 2)
    is_content = np.ones(list_offsets[-1], bool)
    is_content[list_offsets[:-1]] = is_content[list_offsets[1:] - 1] = False

    def add_bos_eos(
        bos_value: int, values: np.ndarray, eos_value: int | np.ndarray
    ) -> pa.Array:
        result = np.empty(len(is_content), np.int32)
        result[list_offsets[:-1]], result[is_content], result[list_offsets[1:] - 1] = (
            bos_value,
            values,
            eos_value,
        )
        return to_list_array(list_offsets, result)

    id_lists = add_bos_eos(model.merger.bos_id(), ids, model.merger.eos_id())
    return {
        "ids": id_lists,
        "begins": add_bos_eos(0, begins, source_lengths),
        "ends": add_bos_eos(0, ends, source_lengths),
    }


def decode_ids(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of ids to text, skipping null and out-of-range ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_idx = np.flatnonzero((ids >= 0) & (ids < len(model.kinds)))
    ids = ids[valid_idx]
    id_offsets = np.searchsorted(
        valid_idx, lengths_to_offsets(id_lists.value_lengths().fill_null(0))
    )
    data, piece_offsets = flatten(model.spellings.take(ids))
    texts = to_binary_array(data, piece_offsets[id_offsets])
    piece_types = model.kinds[ids]
    sizes = np.diff(piece_offsets)

    def count_prefix_spaces(start: int, stop: int) -> int:
        """Count the leading spaces that only mark the start of the text (the dummy prefix)."""
        count = 0
        for piece in (piece for piece in range(start, stop) if sizes[piece]):
            has_leading_space = (
                piece_types[piece] == NORMAL
                and data[piece_offsets[piece]] == SPACE_BYTE
            )
            count += bool(
                has_leading_space
                and (model.rules.adds_blank or model.rules.trims_blanks)
            )
            if not (
                has_leading_space and model.rules.trims_blanks and sizes[piece] == 1
            ):
                break
        return count

    def decode_lossy(start: int, stop: int) -> str:
        """Decode each run of consecutive byte pieces separately, replacing every invalid byte with U+FFFD."""
        groups = (
            list(group)
            for _, group in groupby(
                range(start, stop), lambda piece: piece_types[piece] == BYTE
            )
        )
        parts = (
            data[piece_offsets[group[0]] : piece_offsets[group[-1] + 1]].tobytes()
            for group in groups
        )
        return _ESCAPED_BYTE.sub(
            "�", "".join(part.decode(errors="surrogateescape") for part in parts)
        )

    spans = list(zip(id_offsets[:-1].tolist(), id_offsets[1:].tolist()))
    is_well_formed = (
        is_utf8(texts)
        and not (
            np.append(data, np.uint8(0))[piece_offsets[:-1][sizes == 0]] & 0xC0 == 0x80
        ).any()
    )
    decoded = (
        texts.view(pa.large_string()).to_pylist()
        if is_well_formed
        else [decode_lossy(*span) for span in spans]
    )
    return pa.array(
        [text[count_prefix_spaces(*span) :] for text, span in zip(decoded, spans)],
        pa.string(),
    )


def _pack_as_binary(lists: pa.Array) -> pa.Array:
    return to_binary_array(
        lists.values.to_numpy().astype("<u4"), 4 * lists.offsets.to_numpy()
    ).cast(pa.binary())


def encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel, packed: bool, decode: bool
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        encoded = encode_texts(batch["text"], model)
        columns = {
            name: _pack_as_binary(values) if packed else values
            for name, values in encoded.items()
        }
        decoded = {"decoded": decode_ids(encoded["ids"], model)} if decode else {}
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns | decoded)
