"""BPE encoding and decoding with streaming transducers.

Each task feeds its texts to the encoder in fixed-size byte chunks. The merge list bounds how far back later input
can change a token, so all earlier tokens are emitted and dropped from the buffer. No shuffle is needed.
"""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels.pieces import BYTE_LEVEL_ALPHABET
from reelwright.llm.kernels.transducer import MergeList, decode_texts, encode_batches
from reelwright.llm.steps import select_texts
from reelwright.llm.vocabulary import read_tokenizer_definition, special_ids


def compute_required_lookahead(merges: list[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    New input first changes the last token. The preceding token can then gain or lose a merge with the changed
    part, but only a merge of a later rank, and the change propagates left in the same way. Iterating over the
    merges in reverse gives, for each token, the maximum number of bytes such a chain can extend to its left.
    """
    max_extent = Counter()
    for left, right in reversed(merges):
        left_extent = max(max_extent[left], max_extent[left + right])
        max_extent[left] = left_extent
        max_extent[right] = max(max_extent[right], len(left) + left_extent)
    return max(max_extent.values(), default=0)


def load_merges(path: str | None = None) -> MergeList:
    """Load the merge list from a tokenizer file. Each merge must come after the merges that produce its two parts."""
    definition = read_tokenizer_definition(path)
    vocab = definition["model"]["vocab"]
    special_tokens = special_ids(definition)
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in definition["model"]["merges"]
    ]
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    is_out_of_order = any(
        rank_by_token.get(part, -1) >= rank
        for rank, parts in enumerate(merges)
        for part in parts
    )
    if is_out_of_order or len(set(merges)) < len(merges):
        raise ValueError(
            "the lookahead is bounded only if merges are distinct and follow those of their parts"
        )

    byte_table = str.maketrans(BYTE_LEVEL_ALPHABET, "".join(map(chr, range(256))))
    bytes_by_id = {
        token_id: token.translate(byte_table).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    bytes_by_id |= {token_id: token for token, token_id in special_tokens.items()}
    return MergeList(
        token_bytes=pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [vocab[character] for character in BYTE_LEVEL_ALPHABET], np.int32
        ),
        pairs=pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        ),
        products=np.array([vocab[left + right] for left, right in merges], np.int32),
        special_ids=special_tokens,
        lookahead=compute_required_lookahead(merges),
    )


def encode_documents(
    docs: DataFrame, merges: MergeList, decode: bool = False
) -> DataFrame:
    """Encode every row as ``(doc_id, ids)``, matching the tokenizers library when it adds no special tokens.

    If ``decode`` is set, the same pass also decodes the token ids into a ``decoded`` text column.

    Null or empty texts produce no tokens, and texts are never truncated. A special token that appears in the text
    is encoded as its id. ``doc_id`` is passed through, so it may be null or duplicated. Empty input yields empty
    output.
    """
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(tuple(merges))

    def encode(batches):
        return encode_batches(batches, MergeList(*broadcast_merges.value), decode)

    return select_texts(docs).mapInArrow(
        encode, "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    )


def decode_documents(encoded: DataFrame, merges: MergeList) -> DataFrame:
    """Decode every ``(doc_id, ids)`` row into ``(doc_id, text)``, including special tokens.

    A null array decodes to an empty string, and null or unknown token ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """
    broadcast_merges = encoded.sparkSession.sparkContext.broadcast(tuple(merges))

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return decode_texts(token_ids, MergeList(*broadcast_merges.value))

    return encoded.select("doc_id", decode("ids").alias("text"))
