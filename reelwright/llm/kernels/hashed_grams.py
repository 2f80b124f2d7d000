"""Feature hashing of word n-grams without materializing the n-gram strings."""

import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.text import (
    to_binary_array,
    chunk_batches,
    flatten,
    find_marked_runs,
    lengths_to_offsets,
)

# Maps word bytes to lowercase and separators (all non-alphanumeric ASCII bytes) to 0.
_WORD_BYTE_TABLE = np.frombuffer(
    bytes(n * (n > 127 or chr(n).isalnum()) for n in range(256)).lower(), np.uint8
)


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build lookup tables for combining CRC-32 checksums, indexed by suffix length, byte position and byte value.

    Each entry is the contribution of that byte of a text's CRC-32 to its CRC-32 after the suffix is appended.
    """
    tables = np.zeros((len(lengths), 4, 1), np.uint32)
    zero_suffixes = map(bytes, lengths.tolist())
    bit_contributions = [
        [zlib.crc32(suffix, 1 << bit) ^ zlib.crc32(suffix) for bit in range(32)]
        for suffix in zero_suffixes
    ]
    for contribution in (
        np.array(bit_contributions, np.uint32).reshape(-1, 4, 8).transpose(2, 0, 1)
    ):
        tables = np.concatenate([tables, tables ^ contribution[:, :, None]], axis=2)
    return tables


class NGrams:
    """Texts tokenized into words for n-gram hashing. Text ``t`` spans words ``first[t]`` to ``first[t + 1]``."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        data = _WORD_BYTE_TABLE[data]
        starts, ends = find_marked_runs(data > 0, offsets)
        self.first = np.searchsorted(starts, offsets)
        self._words = pc.dictionary_encode(
            to_binary_array(data[data > 0], lengths_to_offsets(ends - starts))
        )

    def buckets(self, max_words: int, n_buckets: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``max_words``, yield the bucket of the n-gram ending at each word (``n_buckets`` if none).

        CRC-32 is linear, so an n-gram's checksum is derived from those of its (n-1)-word prefix and its last word.
        """
        word_ids = self._words.indices.to_numpy()
        vocabulary = self._words.dictionary.to_numpy(zero_copy_only=False)
        checksums, space_prefixed_checksums = (
            np.fromiter(
                map(zlib.crc32, vocabulary, repeat(zlib.crc32(prefix))), np.uint32
            )[word_ids]
            for prefix in (b"", b" ")
        )
        lengths, length_ids = np.unique(
            pc.binary_length(self._words.dictionary).to_numpy() + 1, return_inverse=True
        )
        tables = _build_crc_shift_tables(lengths).ravel()
        table_offsets = (1024 * length_ids)[word_ids]
        for ngram_size in range(1, max_words + 1):
            if ngram_size > 1:
                prefix_checksums = np.roll(checksums, 1)
                checksums = space_prefixed_checksums.copy()
                for byte in range(4):
                    checksums ^= tables[256 * byte :][
                        table_offsets + (prefix_checksums >> 8 * byte & 255)
                    ]
            buckets = checksums % np.uint32(n_buckets)
            incomplete_indices = np.add.outer(self.first, np.arange(ngram_size - 1))
            buckets[incomplete_indices[incomplete_indices < len(buckets)]] = n_buckets
            yield buckets


def count_buckets(
    batches: Iterator[pa.RecordBatch], max_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each hash bucket across a whole partition, yielding ``(bucket, features)`` rows."""
    counts = np.zeros(n_buckets + 1, np.int64)
    for batch in chunk_batches(batches):
        for buckets in NGrams(batch["text"]).buckets(max_words, n_buckets):
            counts += np.bincount(buckets, minlength=len(counts))
    nonempty_buckets = np.flatnonzero(counts[:-1])
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
    )


def weigh(
    batches: Iterator[pa.RecordBatch], max_words: int, gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count, feature count and weight, which is the sum of its features' ``gains``."""
    gain_by_bucket = np.append(gains, 0)
    for batch in chunk_batches(batches):
        ngrams = NGrams(batch["text"])
        n_words, word_gains = np.diff(ngrams.first), sum(
            gain_by_bucket[buckets] for buckets in ngrams.buckets(max_words, len(gains))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_features": sum(
                    np.maximum(n_words - offset, 0) for offset in range(max_words)
                ),
                "weight": np.diff(lengths_to_offsets(word_gains)[ngrams.first]),
            }
        )
