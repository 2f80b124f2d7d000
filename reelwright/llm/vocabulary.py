"""Byte-level BPE vocabularies in the tokenizers library's JSON format."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelwright.llm.kernels.pieces import BYTE_LEVEL_ALPHABET, encode_with_tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_tokenizer_definition(path: str | None = None) -> dict:
    """Load and validate the tokenizer file at ``path`` (default: ``DEFAULT_TOKENIZER_FILE`` in ``TOKENIZER_DIR``).

    The file is read on the driver, so executors do not need a copy. It is rejected if its token ids depend on anything
    beyond the standard pre-tokenization rules, its merges and its special tokens. Truncation and padding are ignored.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder of "
            + DEFAULT_TOKENIZER_FILE
        )
    definition = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
    )
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported_features = {
        "a model other than BPE over all bytes": model["type"] != "BPE"
        or set(BYTE_LEVEL_ALPHABET) - set(model["vocab"]),
        "a normalizer": definition["normalizer"],
        "other split rules": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "dropout or skipped merges": model.get("dropout") or model.get("ignore_merges"),
        "word markers": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "special tokens that depend on their neighbours": any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        "special tokens that can overlap": any(
            _can_overlap(left, right)
            for left in special_tokens
            for right in special_tokens
        ),
    }
    if violations := [
        feature for feature, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError("cannot use a tokenizer with " + ", ".join(violations))
    return definition


def _can_overlap(left: str, right: str) -> bool:
    return (left != right and right in left) or any(
        right.startswith(left[offset:]) for offset in range(1, len(left))
    )


def special_ids(definition: dict) -> dict[bytes, int]:
    return {
        token["content"].encode(): token["id"] for token in definition["added_tokens"]
    }


def build_library_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side tokenizer that matches the tokenizers library's ``encode``, adding no special tokens.

    The library runs BPE merges once per distinct pre-token on each worker, which is several times faster than
    encoding whole texts and produces the same ids.
    """
    definition = read_tokenizer_definition(path)
    model = Tokenizer.from_str(json.dumps(definition)).model
    broadcast_state = spark.sparkContext.broadcast(
        {"model": model, "special_ids": special_ids(definition), "known": {}}
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        return encode_with_tokenizers(texts, **broadcast_state.value)

    return tokenize
