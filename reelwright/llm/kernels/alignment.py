"""Text normalisation with a precompiled character map, tracking the source offset of every output byte."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.text import (
    SPACE_BYTE,
    to_binary_array,
    flatten,
    find_marked_runs,
    lengths_to_offsets,
    expand_ranges,
)

# The marker that represents a space in tokens, and the replacement character for invalid UTF-8 bytes.
WORD_MARK = "▁".encode()
REPLACEMENT = "�".encode()


class NormalizationRules(NamedTuple):
    """A model's normalisation rules. Leaves of the double-array ``trie`` index the null-terminated ``replacements``."""

    trie: np.ndarray
    replacements: bytes
    adds_blank: bool
    trims_blanks: bool


class Aligned(NamedTuple):
    """Texts stored in ``data`` and delimited by ``offsets``, with their alignment to the source texts.

    Byte ``i`` comes from the character or rule match starting at ``origins[i]``, and text ``t`` ends at ``ends[t]``.
    Both are source offsets, relative to the start of the first source text.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray

    def without(self, places: np.ndarray) -> "Aligned":
        """Drop the bytes at the indices in ``places``, which must be sorted in ascending order."""
        if not len(places):
            return self
        offsets = self.offsets - np.searchsorted(places, self.offsets)
        return Aligned(
            np.delete(self.data, places),
            offsets,
            np.delete(self.origins, places),
            self.ends,
        )


def is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True


def _find_invalid_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    texts = to_binary_array(data, offsets)
    if is_utf8(texts):
        return np.empty(0, np.int64)
    sanitized = b"".join(
        text.decode(errors="surrogateescape").encode(errors="replace")
        for text in texts.to_pylist()
    )
    return np.flatnonzero(np.frombuffer(sanitized, np.uint8) != data)


def match_longest_prefixes(
    data: np.ndarray, offsets: np.ndarray, trie: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest rule match starting at each byte (0 if none) and its replacement's offset.

    All start positions traverse the trie in lockstep, one byte per step. A trie unit stores its label in the low byte,
    an end-of-rule flag in bit 8, and the offset to its children in bits 10 and up, times 256 if bit 9 is set.
    """
    lengths, replacement_offsets = np.zeros((2, len(data)), np.int32)
    starts = np.flatnonzero(data & 0xC0 != 0x80) if len(trie) else np.empty(0, np.int64)
    text_ends, nodes, depth = (
        offsets[np.searchsorted(offsets, starts, "right")],
        np.zeros(len(starts), np.uint32),
        0,
    )

    def get_child_base(nodes: np.ndarray) -> np.ndarray:
        return nodes ^ (trie[nodes] >> 10 << (trie[nodes] >> 6 & 8))

    while len(starts):
        labels, depth = data[starts + depth], depth + 1
        nodes = get_child_base(nodes) ^ labels
        has_edge = trie[nodes] & 0x800000FF == labels
        is_terminal = has_edge & (trie[nodes] & 0x100 > 0)
        lengths[starts[is_terminal]], replacement_offsets[starts[is_terminal]] = (
            depth,
            trie[get_child_base(nodes[is_terminal])] & 0x7FFFFFFF,
        )
        is_active = has_edge & (starts + depth < text_ends)
        starts, text_ends, nodes = (
            starts[is_active],
            text_ends[is_active],
            nodes[is_active],
        )
    return lengths, replacement_offsets


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the ``starts`` of the non-overlapping matches chosen by a greedy left-to-right scan."""
    is_selected = np.ones(len(starts), bool)
    last_selected = 0
    for match in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1:
        last_selected = match - 1 if is_selected[match - 1] else last_selected
        is_selected[match] = starts[match] >= ends[last_selected]
    return starts[is_selected]


def _apply_rules(
    data: np.ndarray, offsets: np.ndarray, rules: NormalizationRules
) -> tuple[Aligned, np.ndarray]:
    """Return the texts with each longest match replaced, and a mask of source bytes that map to a single space."""
    replacements = np.frombuffer(rules.replacements + REPLACEMENT + b"\0", np.uint8)
    (lengths, replacement_offsets), invalid_indices = match_longest_prefixes(
        data, offsets, rules.trie
    ), _find_invalid_utf8_bytes(data, offsets)
    lengths[invalid_indices], replacement_offsets[invalid_indices] = 1, len(
        rules.replacements
    )
    origins = np.where(data & 0xC0 != 0x80, np.arange(len(data), dtype=np.int32), 0)
    origins[invalid_indices] = invalid_indices
    origins = np.maximum.accumulate(origins)
    starts = np.flatnonzero(lengths)
    is_space = data == SPACE_BYTE
    if not len(starts):
        return Aligned(data, offsets, origins, offsets[1:]), is_space

    starts = _select_leftmost_matches(starts, starts + lengths[starts])
    terminators = np.flatnonzero(replacements == 0)
    lengths = lengths[starts]
    replacement_offsets = replacement_offsets[starts]
    matched = expand_ranges(starts, lengths)
    replacement_lengths = (
        terminators[np.searchsorted(terminators, replacement_offsets)]
        - replacement_offsets
    )
    is_space[matched] = np.repeat(
        (replacement_lengths == 1) & (replacements[replacement_offsets] == SPACE_BYTE),
        lengths,
    )
    output_lengths = np.ones(len(data), np.int64)
    output_lengths[matched] = 0
    output_lengths[starts] = replacement_lengths
    output_offsets = lengths_to_offsets(output_lengths)
    output = np.repeat(data, output_lengths)
    output[expand_ranges(output_offsets[starts], replacement_lengths)] = replacements[
        expand_ranges(replacement_offsets, replacement_lengths)
    ]
    return (
        Aligned(
            output,
            output_offsets[offsets],
            np.repeat(origins, output_lengths),
            offsets[1:],
        ),
        is_space,
    )


def _collapse_spaces(texts: Aligned) -> Aligned:
    """Drop leading spaces, and reduce every other run of spaces to those produced by its first source character."""
    starts, ends = find_marked_runs(texts.data == SPACE_BYTE, texts.offsets)
    first_origins = np.where(np.isin(starts, texts.offsets), -1, texts.origins[starts])
    space_indices = expand_ranges(starts, ends - starts)
    return texts.without(
        space_indices[
            texts.origins[space_indices] != np.repeat(first_origins, ends - starts)
        ]
    )


def _replace_word_markers(texts: Aligned) -> Aligned:
    data = texts.data.copy()
    marker_starts = np.flatnonzero(texts.data == WORD_MARK[0])
    marker_starts = marker_starts[
        (data[marker_starts + 1] == WORD_MARK[1])
        & (data[marker_starts + 2] == WORD_MARK[2])
    ]
    data[marker_starts] = SPACE_BYTE
    return texts._replace(data=data).without(
        expand_ranges(marker_starts + 1, np.full(len(marker_starts), 2))
    )


def _strip_trailing_spaces(texts: Aligned) -> Aligned:
    trimmed = pc.ascii_rtrim(
        to_binary_array(texts.data, texts.offsets).view(pa.large_string()), " "
    )
    trimmed_ends = texts.offsets[:-1] + pc.binary_length(trimmed).to_numpy()
    ends = np.where(
        trimmed_ends < texts.offsets[1:],
        np.append(texts.origins, 0)[trimmed_ends],
        texts.ends,
    )
    return texts._replace(ends=ends).without(
        expand_ranges(trimmed_ends, texts.offsets[1:] - trimmed_ends)
    )


def normalize(sources: pa.Array, rules: NormalizationRules) -> Aligned:
    """Normalise texts as a model with these rules does before tokenizing, but with spaces in place of word markers."""
    data, offsets = flatten(sources)
    (texts, is_space), content_starts = _apply_rules(data, offsets, rules), offsets[:-1]
    if rules.trims_blanks:
        non_space_indices = np.append(np.flatnonzero(~is_space), len(data))
        texts = _collapse_spaces(texts)
        content_starts = non_space_indices[
            np.searchsorted(non_space_indices, content_starts)
        ]
    if rules.adds_blank:
        has_content = content_starts < offsets[1:]
        places = texts.offsets[:-1][has_content]
        origins = np.insert(texts.origins, places, content_starts[has_content])
        texts = Aligned(
            np.insert(texts.data, places, SPACE_BYTE),
            texts.offsets + lengths_to_offsets(has_content),
            origins,
            texts.ends,
        )
    texts = _replace_word_markers(texts)
    return _strip_trailing_spaces(texts) if rules.trims_blanks else texts
