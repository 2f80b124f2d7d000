"""SentencePiece tokenization that tracks each token's byte offsets in the original text.

Normalization repeatedly replaces the longest prefix found in the model's precompiled character map and records the
source offset of each output byte. Tokens are mapped back through this alignment, so labels on the raw text, such as
flagged sentences, can be transferred to tokens. No shuffle is required.
"""

import os
import re
from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelwright.llm.kernels.alignment import WORD_MARK, NormalizationRules
from reelwright.llm.kernels.piece_spans import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    decode_ids,
    encode_batches,
)
from reelwright.llm.steps import select_texts

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Protobuf field numbers in the model file, one line each for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE = 1
_TRAINING = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _KIND = 1, 3
_ALGORITHM = 3
_MARKS_WORD_ENDS = 24
_UNKNOWN_SPELLING = 44
_CHARACTER_MAP = 2
_ADDS_BLANK = 3
_TRIMS_BLANKS = 4
_MARKS_WORDS = 5
_BPE_MODEL_TYPE = 2
# Protobuf keeps the last value of a duplicated field, so appending this to a model disables its normalizer.
_IDENTITY_NORMALIZER_SPEC = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADDS_BLANK << 3,
        0,
        _TRIMS_BLANKS << 3,
        0,
    ]
)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )


def load_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, defaulting to ``DEFAULT_MODEL_FILE`` in ``TOKENIZER_DIR``.

    The file is read on the driver, so executors need no copy. The model may use any character map, but must be
    BPE with byte fallback. Models with unsupported features raise ``ValueError``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a model file, or set TOKENIZER_DIR to the folder of "
            + DEFAULT_MODEL_FILE
        )
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    fields = list(_fields(model_bytes))
    pieces = [dict(_fields(value)) for field, value in fields if field == _PIECE]
    trainer_spec, normalizer_spec, denormalizer_spec = (
        dict(_fields(b"".join(value for field, value in fields if field == spec_field)))
        for spec_field in (_TRAINING, _NORMALIZER, _DENORMALIZER)
    )

    def decode_piece(raw_piece: bytes, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes([int(raw_piece[1:-1], 16)])
        special_surfaces = {
            CONTROL: b"",
            UNKNOWN: trainer_spec.get(_UNKNOWN_SPELLING, " ⁇ ".encode()),
        }
        return special_surfaces.get(piece_type, raw_piece.replace(WORD_MARK, b" "))

    piece_types = [piece.get(_KIND, NORMAL) for piece in pieces]
    surfaces = [
        decode_piece(piece[_SPELLING], piece_type)
        for piece, piece_type in zip(pieces, piece_types)
    ]
    normal_surfaces = [
        text for text, piece_type in zip(surfaces, piece_types) if piece_type == NORMAL
    ]
    processor = SentencePieceProcessor(
        model_proto=model_bytes + _IDENTITY_NORMALIZER_SPEC
    )
    unsupported = {
        "an algorithm other than BPE with byte fallback": trainer_spec.get(_ALGORITHM)
        != _BPE_MODEL_TYPE
        or BYTE not in piece_types,
        "user-defined or unused pieces": set(piece_types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "no mark before words": trainer_spec.get(_MARKS_WORD_ENDS)
        or not normalizer_spec.get(_MARKS_WORDS, 1),
        "no piece for a blank": b" " not in normal_surfaces,
        "pieces of several words": any(
            re.search(b"[^ ] ", text) for text in normal_surfaces
        ),
        "rules for decoding": denormalizer_spec.get(_CHARACTER_MAP),
        "no begin or end id": min(processor.bos_id(), processor.eos_id()) < 0,
    }
    if problems := [feature for feature, present in unsupported.items() if present]:
        raise ValueError("cannot use a model with " + ", ".join(problems))
    return PieceModel(
        processor,
        pa.array(surfaces, pa.large_binary()),
        np.array(piece_types, np.int8),
        _parse_normalization_rules(normalizer_spec),
    )


def _parse_normalization_rules(normalizer_spec: dict) -> NormalizationRules:
    """Parse the precompiled character map, laid out as the trie size, the trie, and then the replacement strings."""
    charsmap = normalizer_spec.get(_CHARACTER_MAP, b"")
    trie_end = 4 + int.from_bytes(charsmap[:4], "little")
    options = (
        bool(normalizer_spec.get(option, 1)) for option in (_ADDS_BLANK, _TRIMS_BLANKS)
    )
    return NormalizationRules(
        np.frombuffer(charsmap[4:trie_end], "<u4"), charsmap[trie_end:], *options
    )


def _broadcast_model(
    spark: SparkSession, model: PieceModel
) -> Callable[[], PieceModel]:
    """Broadcast a model as plain values, so executors do not need this package, and return a getter for it."""
    broadcast = spark.sparkContext.broadcast((model[:-1], tuple(model.rules)))
    return lambda: PieceModel(
        *broadcast.value[0], NormalizationRules(*broadcast.value[1])
    )


def encode_documents(
    docs: DataFrame, model: PieceModel, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids, begins, ends)``, with the sentencepiece library's ids between BOS and EOS.

    Token ``i`` covers the text's UTF-8 bytes in ``[begins[i], ends[i])``. If a character or normalization rule yields
    several tokens, the last gets the span and the others get empty spans, as do BOS and EOS. If ``packed`` is set,
    the three arrays are returned as binary columns of little-endian 32-bit integers. If ``decode`` is set, the same
    pass also detokenizes the ids into a ``decoded`` column.

    Null or empty text yields only BOS and EOS, and long texts are never truncated. Invalid UTF-8 bytes are treated
    as U+FFFD. ``doc_id`` is passed through, so it may be null or duplicated, and other columns are not read. Empty
    input produces empty output.
    """
    get_model = _broadcast_model(docs.sparkSession, model)
    array_type = "binary" if packed else "array<int>"

    def encode(batches):
        return encode_batches(batches, get_model(), packed, decode)

    schema = (
        f"doc_id bigint, ids {array_type}, begins {array_type}, ends {array_type}"
        + (", decoded string" if decode else "")
    )
    return select_texts(docs).mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Detokenize each ``(doc_id, ids)`` row into ``(doc_id, text)``, matching the sentencepiece library's output.

    A null array yields an empty string. Null and out-of-vocabulary ids are skipped.
    """
    get_model = _broadcast_model(encoded_df.sparkSession, model)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decode_ids(id_lists, get_model())

    return encoded_df.select("doc_id", decode("ids").alias("text"))
