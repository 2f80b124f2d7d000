"""Exact substring deduplication: find long repeated byte strings with suffix arrays and remove them.

A suffix array over the whole corpus would not fit in one task, so suffixes are sharded such that any two with the
same first ``length`` bytes land in the same shard. The shard key is the suffix's anchor (minimizer): the minimum hash
of the shorter n-grams in those bytes. Adjacent suffixes usually share an anchor and are shuffled together as one
text segment. Three optimizations reduce the work without affecting the result:

* Segments whose anchor occurs nowhere else are skipped, since they cannot match anything.
* Identical segments are deduplicated by a 128-bit digest and added to the array once, with their count.
* Segments of a hot anchor that exceeds one shard are repartitioned by longer n-grams, and finally by all
  ``length`` bytes.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelwright.llm.kernels.suffixes import (
    anchored_segments,
    find_repeats_in_shard,
    without_bytes,
)
from reelwright.llm.kernels.text import map_chunks
from reelwright.llm.steps import (
    ROW_KEY,
    select_keyed_rows,
    select_keyed_texts,
    staged,
    join_as_list,
    filter_shared_anchors,
)
from reelwright.operators.relational import skew_join
from reelwright.schemas import BOOLEAN, INT, LONG, record

_SEGMENT_SCHEMA = record(
    first=INT, count=INT, anchor=LONG, recurs=BOOLEAN, content=BinaryType()
)
_REMOVAL_SCHEMA = "kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shard_bytes: int = 128 << 10
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first; they may overlap but never cross documents. For every row,
    returns ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the other
    columns in the ``others`` struct. A span may split a multi-byte character, so ``kept`` is binary. ``shard_bytes``
    is the approximate amount of text per suffix array and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. Ids do not affect the result, so they may be null
    or duplicated; a duplicate row counts as another occurrence of its text. Empty input yields empty output.
    """
    if length < 1:
        raise ValueError("a repeat needs at least one byte")

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_chunks(without_bytes, texts, spans)

    texts = select_keyed_texts(docs).withColumns(
        {"text": F.col("text").cast("binary"), "copies": F.lit(1).cast(LONG)}
    )
    gram_sizes = sorted({math.ceil(length / 3), length - length // 12, length})
    spans = _RepeatSearch(length, shard_bytes).repeated_spans(
        texts, ROW_KEY, gram_sizes
    )
    with_spans = join_as_list(select_keyed_rows(docs), spans, ROW_KEY, "spans", "left")
    return with_spans.withColumn("cut", remove_spans("text", "spans")).select(
        "doc_id", "cut.*", "others"
    )


@dataclass(frozen=True)
class _RepeatSearch:
    length: int
    shard_bytes: int

    def repeated_spans(
        self, texts: DataFrame, keys: list[str], gram_sizes: list[int]
    ) -> DataFrame:
        """Return ``keys``, ``start`` and ``end`` of each repeated span, counting each text ``copies`` times."""
        gram_size, *larger_gram_sizes = gram_sizes
        schema = record(texts.drop("text").schema, _SEGMENT_SCHEMA)
        segments = texts.mapInArrow(
            partial(anchored_segments, length=self.length, gram=gram_size), schema
        )
        candidates = filter_shared_anchors(
            segments, (F.sum("copies") > 1) | F.bool_or("recurs")
        )
        distinct = staged(self._distinct(candidates, keys))

        total_bytes = F.sum("size").alias("total")
        n_shards = math.ceil(
            (distinct.agg(total_bytes).first().total or 1) / self.shard_bytes
        )
        hot_anchors = (
            distinct.groupBy("anchor")
            .agg(total_bytes)
            .filter(F.col("total") > self.shard_bytes)
        )
        hot_anchors = staged(
            hot_anchors.select("anchor", F.lit(True).alias("is_crowded"))
        )
        distinct = staged(
            _with_segment_text(
                skew_join(distinct, hot_anchors, ["anchor"], "left"), texts, keys
            )
        )
        if larger_gram_sizes and not hot_anchors.isEmpty():
            skewed = distinct.filter("is_crowded")
            unskewed = distinct.filter("is_crowded IS NULL")
            skewed_spans = self.repeated_spans(
                skewed.selectExpr("content whole", "copies", "text"),
                ["whole"],
                larger_gram_sizes,
            )
            merged_spans = (
                skewed_spans.groupBy("whole")
                .agg(F.min("start"), F.max("end"))
                .toDF("content", "start", "end")
            )
            repeats = self._sort(unskewed, n_shards).unionByName(staged(merged_spans))
        else:
            repeats = self._sort(distinct, n_shards)

        occurrences = skew_join(
            candidates.select(*keys, "first", "content"), repeats, ["content"]
        )
        return occurrences.select(
            *keys,
            *(
                (F.col("first") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            )
        )

    def _distinct(self, segments: DataFrame, keys: list[str]) -> DataFrame:
        """Deduplicate segments, returning each with its ``size`` in bytes, total ``copies``, and one location."""
        size = (F.col("count") + (self.length - 1)).alias("size")
        distinct = segments.groupBy("anchor", "content", size).agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*keys, "first")).alias("place"),
        )
        return distinct.select("anchor", "content", "copies", "size", "place.*")

    def _sort(self, segments: DataFrame, n_shards: int) -> DataFrame:
        length = self.length

        def find_repeats(shard: pa.Table) -> pa.Table:
            return find_repeats_in_shard(shard, length)

        shard_id = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")
        shards = segments.select(shard_id, "content", "copies", "text").groupBy("shard")
        return staged(
            shards.applyInArrow(
                find_repeats, "content binary, start bigint, end bigint"
            )
        )


def _with_segment_text(
    segments: DataFrame, texts: DataFrame, keys: list[str]
) -> DataFrame:
    """Replace each segment's location with the ``text`` at that location."""
    joined = join_as_list(texts.drop("copies"), segments, keys, "wanted")
    with_text = F.transform(
        "wanted",
        lambda seg: seg.withField(
            "text", F.col("text").substr(seg.first + 1, seg.size)
        ),
    )
    return joined.select(F.inline(with_text)).drop("first")
