"""Token files: a corpus stored as one stream of token ids, ordered by ``doc_id`` and encoded with Simple-8b.

A token file directory contains two tables::

    frames/   one file of frames per shard, where a shard is a range of documents
    shards/   each shard's start offset in the stream and its token count; written last

A frame contains whole documents: their ids and lengths, the little-endian 64-bit ``words``, the ``escapes``, and
each token block's offset into both. Frames are stored as rows of uncompressed Parquet, which is used only as a
container that commits safely on any file system when tasks fail or run twice.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.llm.kernels.simple8b import read_frames, write_frames
from reelwright.llm.vocabulary import build_library_tokenizer

FRAME_SCHEMA = (
    "doc_ids array<bigint>, position bigint, n_ids bigint, lengths array<bigint>, "
    "words binary, word_offsets array<bigint>, escapes array<bigint>, escape_offsets array<bigint>"
)
SHARD_SCHEMA = "shard int, shard_start bigint, shard_ids bigint"
_MAX_STREAM_POSITION = 2**63 - 1

# Frames are megabytes each, so Parquet must run its size check after every row to keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, path: str, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write the token stream to the new directory ``path``.

    A null or empty text produces only ``end_id``, and texts are never truncated. Every row is written: null ids sort
    first, and rows with the same id are ordered by a hash of the text. Empty input yields an empty stream.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    encode_frames = partial(
        write_frames,
        tokenize=build_library_tokenizer(spark, tokenizer_file),
        end_id=end_id,
    )
    frames = texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
        encode_frames, FRAME_SCHEMA
    )
    frames.withColumn("shard", F.spark_partition_id()).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/frames")

    # A single-partition window is safe here: there is only one row per write task.
    shard_sizes = (
        _read_frames(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("shard_ids"))
    )
    shard_start = F.sum("shard_ids").over(
        Window.partitionBy(F.lit(0)).orderBy("shard")
    ) - F.col("shard_ids")
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), "shard_ids"
    ).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession,
    path: str,
    first: int = 0,
    end: int = _MAX_STREAM_POSITION,
    id_type: str = "<u4",
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for the documents whose start offset is in ``[first, end)``.

    ``start`` is the token count of all preceding documents. ``ids`` holds the document's token ids, including the end
    token, as raw bytes of the NumPy dtype ``id_type``. Only the blocks containing these documents are decoded.
    """
    # Broadcast the shard index, which has one small row per write task.
    shards = F.broadcast(spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards"))
    frames = (
        _read_frames(spark, path)
        .join(shards, "shard")
        .withColumn("position", F.expr("shard_start + position"))
    )
    frames_in_range = frames.filter(
        (F.col("position") < end) & (F.expr("position + n_ids") > first)
    )
    decode_frames = partial(read_frames, first=first, end=end, id_type=id_type)
    return frames_in_range.mapInArrow(
        decode_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{FRAME_SCHEMA}, shard int").parquet(f"{path}/frames")
