"""Pack documents into variable-length training sequences, minimizing padding and avoiding unnecessary splits.

Planning shuffles only token counts. Pieces are hash-partitioned into shards of a fixed target size, and each shard is
packed with variable-capacity best-fit. Each shard is a representative sample of the length distribution, so the result
is almost as efficient as packing globally.
"""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels.best_fit import PIECE_KEY, pack_shard
from reelwright.llm.kernels.text import map_chunks
from reelwright.llm.steps import ROW_KEY, select_keyed_texts, staged
from reelwright.llm.vocabulary import build_library_tokenizer
from reelwright.operators.relational import first_per_group, skew_join

SEQUENCE_CAPACITIES = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (*PIECE_KEY, "n_tokens", "sequence_id", "capacity", "sequence_offset")
)


def compute_sequence_costs(
    capacities: Iterable[int] = SEQUENCE_CAPACITIES,
    overhead: float = 128,
    attention_length: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of one sequence of each capacity.

    The cost is the sequence length plus a fixed ``overhead`` and a quadratic attention term, which doubles the
    per-token cost at ``attention_length``.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_length
        for capacity in capacities
    }


def token_counts(
    docs: DataFrame, tokenizer_file: str | None = None, end_tokens: int = 1
) -> DataFrame:
    """Return ``ROW_KEY`` and ``n_tokens`` per row: the full text's token count (0 if null) plus ``end_tokens``."""
    tokenize = build_library_tokenizer(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("int")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: tokenize(chunk).value_lengths(), texts)

    return select_keyed_texts(docs).select(
        *ROW_KEY, (count_tokens("text").cast("bigint") + end_tokens).alias("n_tokens")
    )


def _row_key_columns(df: DataFrame) -> list[Column]:
    """Return the ``ROW_KEY`` columns, defaulting missing ones to 0. ``version`` is optional if each id has one text."""
    return [
        (F.col(name) if name in df.columns else F.lit(0)).cast("bigint").alias(name)
        for name in ROW_KEY
    ]


def plan_packing(
    lengths: DataFrame,
    costs: dict[int, float] | None = None,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Assign each row of ``ROW_KEY`` and ``n_tokens`` to sequences. ``costs`` maps each allowed capacity to its cost.

    Returns one row per piece: ``n_tokens`` tokens starting at ``doc_offset`` in document ``ROW_KEY`` are placed at
    ``sequence_offset`` in ``sequence_id``, a sequence of size ``capacity``. A document is split only if it exceeds the
    maximum capacity, into pieces of that size plus a remainder. Length ties are broken by key, so the plan is
    deterministic.

    Ids may be null or duplicated; identical rows are distinguished by a zero-based ``copy`` index. Null or
    non-positive lengths produce no pieces. Empty input returns an empty result.
    """
    costs = compute_sequence_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    totals = lengths.select(
        *_row_key_columns(lengths), F.col("n_tokens").cast("bigint").alias("total")
    )
    copy_counts = staged(
        totals.groupBy(*totals.columns).agg(F.count("*").alias("copies"))
    ).filter("total > 0")
    # Generate copy indices in shard-sized batches to keep arrays bounded for heavily duplicated rows.
    pieces = (
        copy_counts.withColumn(
            "first", F.expr(f"explode(sequence(0L, copies - 1, {shard_pieces}))")
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(first, least(first + {shard_pieces}, copies) - 1))"
            ),
        )
        .withColumn(
            "doc_offset", F.expr(f"explode(sequence(0L, total - 1, {max(costs)}))")
        )
        .selectExpr(*PIECE_KEY, f"least(total - doc_offset, {max(costs)}) AS n_tokens")
    )

    def plan_shard(shard: pa.Table) -> pa.Table:
        return pack_shard(shard, costs)

    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*PIECE_KEY), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(plan_shard, _PLACEMENT_SCHEMA)


def assemble_sequences(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Build sequences by applying a packing ``plan`` to ``encoded``, which has ``ROW_KEY`` and ``ids``.

    Returns ``(sequence_id, capacity, ids, doc_ids, piece_starts)``, with ``ids`` padded to the capacity. The last
    two columns give each piece's document id and start offset, for building attention masks.

    The join is null-safe, and rows with the same key must be identical. The job fails if ``encoded`` is missing tokens
    that the plan references, e.g. when ``ids`` is null. An empty plan returns an empty result.
    """

    def build_join_key(df: DataFrame) -> Column:
        """Build a key with the same type on both sides, since a cast in the join would not preserve partitioning."""
        return (
            F.struct(*_row_key_columns(df))
            .cast("struct<doc_id: bigint, version: bigint>")
            .alias("key")
        )

    deduplicated = first_per_group(
        encoded.select(build_join_key(encoded), "ids"),
        ["key"],
        [F.array_size("ids").desc()],
    )
    piece_ids = F.expr("slice(ids, int(doc_offset + 1), int(n_tokens))")
    piece_ids = F.when(
        F.array_size(piece_ids) == F.col("n_tokens"), piece_ids
    ).otherwise(F.raise_error("a planned piece has no tokens"))
    # The join for first copies reuses the token ids' partitioning. Only the ids of duplicated rows are shuffled again.
    keyed_plan = staged(plan).select("*", build_join_key(plan))
    duplicated_docs = deduplicated.join(
        keyed_plan.filter("copy = 1"), "key", "left_semi"
    )
    extra_copies = skew_join(
        keyed_plan.filter("copy > 0"), duplicated_docs, ["key"], "left"
    )
    placements = (
        keyed_plan.filter("copy = 0")
        .join(deduplicated, "key", "left")
        .unionByName(extra_copies)
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", piece_ids.alias("ids")))
    ).alias("pieces")
    sequences = placements.groupBy("sequence_id", "capacity").agg(
        pieces, F.sum("n_tokens").alias("used")
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("used")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.sequence_offset").alias("piece_starts"),
    )


def build_training_sequences(
    docs: DataFrame, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences padded with ``end_id``.

    Texts are tokenized twice, once for ``plan_packing`` and once for ``assemble_sequences``. That is cheaper than
    persisting the token ids until the plan is ready.
    """
    tokenize = build_library_tokenizer(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return map_chunks(tokenize, texts).cast(pa.list_(pa.int32()))

    encoded = select_keyed_texts(docs).select(
        *ROW_KEY, F.concat(encode_texts("text"), F.array(F.lit(end_id))).alias("ids")
    )
    return assemble_sequences(
        plan_packing(token_counts(docs, tokenizer_file)), encoded, end_id
    )
