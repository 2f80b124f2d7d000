"""Queries that run each corpus operator with its standard settings on a directory of tables.

The inputs are Parquet tables: ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (text). When an operator's output is as large
as the corpus, its query returns counts and checksums instead, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm import (
    aligned_pieces,
    embedding_dedup,
    packing,
    passage_dedup,
    periodic_runs,
    pivot_search,
    resampling,
    simhash,
    streaming_bpe,
    suffix_dedup,
    token_files,
    toxicity,
    url_reputation,
)
from reelwright.llm.url_reputation import ALLOW, BLOCK, UrlRule
from reelwright.storage.scratch import create_scratch_folder

END_ID = 2
# End-of-text token id in the default vocabulary.
END_OF_TEXT = 50256
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are excluded from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").filter(~is_held_out())


def token_file_checksums(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, length and checksum."""
    path = output_dir or f"{create_scratch_folder(spark)}/tokens"
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), path, END_ID
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity and flagged sentences, using a model trained without the held-out labels."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score_documents(
        docs, toxicity.train(docs, training_labels(spark, tables_dir))
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), *scored.columns[1:])


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return per-document counts and checksums."""
    deduplicated = passage_dedup.remove_repeated_passages(
        read_table(spark, tables_dir, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and near-duplicate group at a cosine similarity threshold of 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, tables_dir, "embeddings"), threshold=0.95
    )


def sequence_packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the plan for packing the documents into training sequences of 512 to 8,192 tokens."""
    return packing.plan_packing(
        packing.token_counts(read_table(spark, tables_dir, "documents"))
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the padded training sequences for ``sequence_packing_plan``, with their document start offsets."""
    return packing.build_training_sequences(
        read_table(spark, tables_dir, "documents"), END_OF_TEXT
    )


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, after quantizing in steps of 1/64."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize("embedding", steps=64).alias("vector")
    )
    return pivot_search.search(
        pivot_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's BPE token count, and checksums of its token ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    return streaming_bpe.encode_documents(
        docs, streaming_bpe.load_merges(), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation from labeled pages."""
    pages, docs, labels = (
        read_table(spark, tables_dir, table)
        for table in ("pages", "documents", "labels")
    )
    return url_reputation.classify_urls(
        pages, url_reputation.label_pages(pages, docs, labels), URL_RULES
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles, and its near-duplicate group within Hamming distance 4."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and return per-document counts and checksums."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        read_table(spark, tables_dir, "documents"), length=200
    )
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, and checksums of its ids, decoded text and source spans."""
    docs = read_table(spark, tables_dir, "documents")
    return aligned_pieces.encode_documents(
        docs, aligned_pieces.load_model(), packed=True, decode=True
    ).select(
        "doc_id",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.crc32(F.concat("begins", "ends")).alias("spans_crc32"),
    )


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 5% sample."""
    docs, target = (
        read_table(spark, tables_dir, table) for table in ("documents", "benchmark")
    )
    return resampling.resample(docs, target, share=0.05, min_words=20, seed=42)


def periodic_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each document's consecutively repeated passages and the text left after collapsing them."""
    return periodic_runs.summarize_runs(
        periodic_runs.find_periodic_runs(read_table(spark, tables_dir, "documents"))
    )
