"""Vectorized pre-tokenization for byte-level BPE, which splits text into pieces using rules on adjacent characters.

The rules are equivalent to ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.models import Model
from tokenizers.pre_tokenizers import Split

from reelwright.llm.kernels.text import (
    SPACE_BYTE,
    to_binary_array,
    to_list_array,
    flatten,
    lengths_to_offsets,
)

OTHER, SPACE, LETTER, NUMBER = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Except for special tokens, a piece boundary depends on at most this many bytes on either side.
SPLIT_CONTEXT_BYTES = 16
# Limits on the per-worker token id cache (entry count and piece size), which keep it to about 80 MB.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 64

# A byte-level vocabulary maps printable bytes to themselves and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_LEVEL_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizers regex engine, since Unicode versions disagree on what a letter is."""
    char_classes = np.zeros(1 << 21, np.uint8)
    distinct_codes = np.flatnonzero(np.bincount(code_points)).tolist()
    characters = "".join(
        chr(code)
        for code in distinct_codes
        if code < 0xD800 or 0xE000 <= code < 0x110000
    )
    for char_class, negated_pattern in (
        (SPACE, r"\S+"),
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
    ):
        for class_chars, _ in Split(Regex(negated_pattern), "removed").pre_tokenize_str(
            characters
        ):
            char_classes[list(map(ord, class_chars))] = char_class
    return char_classes[code_points]


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    padded = np.pad(data, (0, 3))
    lead_idx = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    codes = data[lead_idx] & (0x7F >> sizes)
    for step in (1, 2, 3):
        codes = np.where(
            step < sizes, codes << 6 | padded[lead_idx + step] & 0x3F, codes
        )
    ascii_classes, multibyte_classes = np.split(
        _classify_code_points(np.concatenate([np.arange(128), codes])), [128]
    )
    char_classes = np.frombuffer(
        bytearray(padded).translate(ascii_classes.tobytes().ljust(256, bytes([OTHER]))),
        np.uint8,
    )
    for step in range(4):
        char_classes[lead_idx[step < sizes] + step] = multibyte_classes[step < sizes]
    return char_classes[: len(data)]


def find_piece_offsets(
    data: np.ndarray, text_ends: np.ndarray, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the byte offsets of piece boundaries. Pieces never span texts, and each special token is one piece."""
    padded = np.pad(data, (0, 3))
    char_classes = classify_characters(padded)
    is_hard_boundary = np.zeros(len(padded), bool)
    is_hard_boundary[text_ends] = is_hard_boundary[0] = is_hard_boundary[len(data)] = (
        True
    )
    candidate_spans = (
        match.span()
        for token in special_tokens
        for match in re.finditer(re.escape(token), padded.data)
    )
    special_spans = [
        (start, end)
        for start, end in candidate_spans
        if not is_hard_boundary[start + 1 : end].any()
    ]
    for start, end in special_spans:
        is_hard_boundary[start] = is_hard_boundary[end] = True

    # Start a piece wherever the character class changes, except that a space attaches to the following piece.
    is_start = is_hard_boundary.copy()
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        padded[:-1] != SPACE_BYTE
    )
    # Split off the last character of a whitespace run that is followed by non-whitespace.
    last_space = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:]
        & ~is_start[:-1]
    )
    for _ in range(2):
        last_space -= padded[last_space] & 0xC0 == 0x80
    is_start[last_space] = True

    apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
    for contraction in CONTRACTIONS:
        matched = apostrophes
        for step in range(1, len(contraction)):
            matched = matched[
                (padded[matched + step] == contraction[step])
                & ~is_hard_boundary[matched + step]
            ]
        is_start[matched + 1], is_start[matched + len(contraction)] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start[: len(data) + 1])


def encode_pieces(
    data: np.ndarray, offsets: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the token ids of each piece. Pieces are deduplicated before they are passed to ``encode``."""
    pieces = pc.dictionary_encode(to_binary_array(data, offsets))
    return encode(pieces.dictionary).take(pieces.indices)


def encode_with_tokenizers(
    texts: pa.Array,
    model: Model,
    special_ids: dict[bytes, int],
    known: dict[bytes, bytes],
) -> pa.Array:
    """Encode each text with a tokenizers ``model``, calling it only for pieces missing from the ``known`` cache."""

    def tokenize_piece(piece: bytes) -> bytes:
        if piece in special_ids:
            return array("i", [special_ids[piece]]).tobytes()
        tokens = model.tokenize(piece.decode("latin-1").translate(BYTE_LEVEL_ALPHABET))
        ids = array("i", [token.id for token in tokens]).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            known[piece] = ids
        return ids

    def encode(distinct_pieces: pa.Array) -> pa.Array:
        packed = [
            known.get(piece) or tokenize_piece(piece)
            for piece in distinct_pieces.to_numpy(zero_copy_only=False)
        ]
        return to_list_array(
            lengths_to_offsets(list(map(len, packed))) // 4,
            np.frombuffer(b"".join(packed), np.int32),
        )

    # Frequent pieces tend to be cached first, so evict the newest entries.
    while len(known) > MAX_CACHED_PIECES:
        known.popitem()
    data, text_offsets = flatten(texts)
    offsets = find_piece_offsets(data, text_offsets, special_ids)
    ids = encode_pieces(data, offsets, encode)
    return to_list_array(
        ids.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)], ids.values
    )
