"""SimHash fingerprints and Hamming-distance search within one page of a Gray-order index (Tang et al. 2015)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.links import merge_components
from reelwright.llm.kernels.text import Words, hash64, expand_ranges

FAN_OUT = 4
PROBE_BATCH_SIZE = 512
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's SimHash: the bits that are set in more than half of its shingle hashes."""
    words = Words(pc.ascii_lower(texts))
    n_words = np.diff(words.first)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_index, starts = np.repeat(np.arange(len(texts)), n_shingles), expand_ranges(
        words.first[:-1], n_shingles
    )
    hashes = hash64(
        words.phrases(
            starts, np.minimum(starts + shingle_words, words.first[1:][text_index])
        ),
        seed,
    )
    # Deriving the bit counts from byte histograms takes 8 passes instead of 64.
    hash_bytes, text_index = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T,
        text_index * 256,
    )
    histograms = (
        np.bincount(text_index + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def build_levels(leaves: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a tree over sorted fingerprints as top-down ``(masks, patterns)`` levels, one row per set of siblings.

    A node's mask selects the bits on which all fingerprints in its subtree agree, excluding those already covered
    by an ancestor. Each bit of a fingerprint is therefore stored once on its root-to-leaf path. Incomplete rows are
    padded by repeating their last node.
    """
    masks, patterns, levels = np.full(len(leaves), ~np.uint64(0)), leaves, []
    while True:
        pad_width = (0, -len(masks) % FAN_OUT)
        masks, patterns = (
            np.pad(values, pad_width, "edge").reshape(-1, FAN_OUT)
            for values in (masks, patterns)
        )
        if len(masks) == 1:
            return [(masks, patterns), *reversed(levels)]
        shared_bits = np.bitwise_and.reduce(
            masks & ~(patterns ^ patterns[:, :1]), axis=1
        )
        levels.append((masks & ~shared_bits[:, None], patterns))
        masks, patterns = shared_bits, patterns[:, 0]


def search(
    levels: list[tuple[np.ndarray, np.ndarray]],
    n_leaves: int,
    probes: np.ndarray,
    key_mask: int,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(probe, leaf)`` index pairs within ``max_distance`` bits that match on the bits of ``key_mask``.

    The Hamming distance accumulates during the descent, and a subtree is pruned once it exceeds ``max_distance``.
    """
    probe_ids = np.arange(len(probes))
    node_ids = np.zeros(len(probes), np.int64)
    distances = np.zeros(len(probes), np.uint8)
    for (masks, patterns), n_nodes in zip(
        levels, [*(len(masks) for masks, _ in levels[1:]), n_leaves]
    ):
        diff_bits = (probes[probe_ids, None] ^ patterns[node_ids]) & masks[node_ids]
        child_distances = distances[:, None] + np.bitwise_count(diff_bits)
        children = node_ids[:, None] * FAN_OUT + np.arange(FAN_OUT)
        is_candidate = (
            (child_distances <= max_distance)
            & (diff_bits & key_mask == 0)
            & (children < n_nodes)
        )
        candidates = np.flatnonzero(is_candidate)
        probe_ids = probe_ids[candidates // FAN_OUT]
        node_ids = children.ravel()[candidates]
        distances = child_distances.ravel()[candidates]
    return probe_ids, node_ids


def link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each page pair, yield a spanning forest of ``(source, target)`` edges over its near-duplicate fingerprints."""
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        leaves, probes = (
            pair[side].values.to_numpy().view(np.uint64)
            for side in ("leaves", "probes")
        )
        key_mask = pair["key_mask"].as_py() % (1 << 64)
        levels = build_levels(leaves)
        vertices, vertex_ids = np.unique(
            np.concatenate([leaves, probes]).view(np.int64), return_inverse=True
        )
        roots = np.arange(len(vertices))
        for start in range(0, len(probes), PROBE_BATCH_SIZE):
            probe_ids, leaf_ids = search(
                levels,
                len(leaves),
                probes[start : start + PROBE_BATCH_SIZE],
                key_mask,
                max_distance,
            )
            roots = merge_components(
                roots, vertex_ids[len(leaves) + start + probe_ids], vertex_ids[leaf_ids]
            )
        is_non_root = vertices != vertices[roots]
        yield pa.record_batch(
            {"source": vertices[is_non_root], "target": vertices[roots][is_non_root]}
        )
