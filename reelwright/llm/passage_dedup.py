"""Passage-level deduplication: use recompression to remove passages that appear in an earlier document.

1. Successive recompression rounds merge each text's words into longer symbols. A symbol's id is a hash of its
   children, so ids are consistent across the corpus and all rounds run in one pass without a shuffle.
2. Each window is anchored at a high-level symbol determined only by the window's words. Windows whose anchor appears
   in no other document cannot be duplicates and are pruned.
3. Candidates are verified by comparing their parses: the high-level symbols in the interior and the lower-level ones
   at both boundaries, which match if and only if the words match. Segments of consecutive windows are checked first,
   which resolves the interior of copied passages. The remaining windows are then checked individually.

Occurrences are compared with a per-key minimum, never pairwise, so this scales even if a passage is in every document.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels.recompression import (
    anchored_stretches,
    named_windows,
    without_words,
)
from reelwright.llm.kernels.text import map_chunks
from reelwright.llm.steps import (
    ROW_KEY,
    select_keyed_rows,
    select_keyed_texts,
    restore_columns,
    staged,
    join_as_list,
    filter_shared_anchors,
)
from reelwright.operators.relational import skew_join

_SEGMENT_SCHEMA = (
    "doc_id bigint, version bigint, first int, count int, anchor bigint, content binary"
)
_WINDOW_SCHEMA = "doc_id bigint, version bigint, first int, content binary"
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every passage of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row with
    ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, the removed ``spans`` as word positions, and all
    other columns in the ``others`` struct. Each word is removed together with its trailing whitespace; the rest of
    the text is unchanged.

    Null text stays null and has zero words. Texts are never truncated. Rows with the same id are not deduplicated
    against each other, and rows with a null id are neither modified nor matched against. Empty input returns an empty
    result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_chunks(without_words, texts, spans)

    spans = staged(_find_repeated_spans(select_keyed_texts(docs), window))
    docs_with_spans = join_as_list(
        select_keyed_rows(docs), spans, ROW_KEY, "spans", "left"
    )
    # Mark the UDF nondeterministic so that a downstream filter on the counts does not make Spark evaluate it twice.
    result = docs_with_spans.withColumn(
        "cut", remove_spans.asNondeterministic()("text", "spans")
    )
    text = F.when(F.isnotnull("text"), F.col("cut.text")).alias("text")
    return result.select(
        "doc_id", text, "cut.n_words", "cut.n_removed", "cut.spans", "others"
    )


def deduplicate_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping the input columns and dropping documents with all words removed."""
    deduplicated = remove_repeated_passages(docs, window)
    return restore_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), docs.columns
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``ROW_KEY``, ``start`` and ``end`` of the word spans found in an earlier document. Spans may overlap."""
    texts = texts.filter(F.isnotnull("doc_id"))
    segments = texts.mapInArrow(
        partial(anchored_stretches, window=window), _SEGMENT_SCHEMA
    )
    candidates = filter_shared_anchors(segments, F.min("doc_id") < F.max("doc_id"))
    flagged_segments = staged(_mark_repeats(candidates.drop("anchor")))

    unresolved = join_as_list(
        texts,
        flagged_segments.filter("NOT is_repeat").drop("is_repeat"),
        ROW_KEY,
        "stretches",
    )
    flagged_windows = _mark_repeats(
        staged(
            unresolved.mapInArrow(partial(named_windows, window=window), _WINDOW_SCHEMA)
        )
    )

    repeats = flagged_segments.unionByName(
        flagged_windows.withColumn("count", F.lit(1))
    ).filter("is_repeat")
    end = F.col("first") + F.col("count") + (window - 1)
    return repeats.select(*ROW_KEY, F.col("first").alias("start"), end.alias("end"))


def _mark_repeats(places: DataFrame) -> DataFrame:
    """Replace ``content`` with ``is_repeat``, which is true if a document with a smaller id has the same content."""
    doc_id_ranges = places.groupBy("content").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    joined = skew_join(
        places,
        doc_id_ranges.filter("earliest < latest").drop("latest"),
        ["content"],
        "left",
    )
    is_repeat = F.coalesce(F.col("earliest") < F.col("doc_id"), F.lit(False))
    return joined.withColumn("is_repeat", is_repeat).drop("content", "earliest")
