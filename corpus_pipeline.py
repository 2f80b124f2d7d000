"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last preserve the input columns, whatever their names, and return an empty
DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.llm import packing, passage_dedup, simhash, toxicity
from reelwright.llm.queries import read_table, training_labels
from reelwright.llm.steps import materialize_if_missing


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table in ``sf_dir``.

    Each row is classified independently on its full text. Rows with null or empty text are kept.
    """
    return toxicity.drop_toxic_documents(
        docs, toxicity.train(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates, with null ids ordered last.

    Identical rows count as duplicates. All null and empty texts form one group.
    """
    return simhash.without_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id, and update ``n_chars``.

    Documents left with no words are dropped. Rows with null or empty text, or a null id, are unchanged.
    """
    deduplicated_df = passage_dedup.deduplicate_passages(docs, window=50)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens plus an EOS token into training sequences, returning one row per chunk.

    Null or empty text yields only the EOS token. Documents over the maximum sequence length are split into chunks.
    Every row is packed, even if its id is null or duplicated. Chunks of equal length are placed in id order.
    """
    return packing.plan_packing(packing.token_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    If ``output_dir`` is given, stage outputs are checkpointed there and an interrupted run resumes after the last
    completed stage. The directory must not be reused for different input tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_if_missing(
            spark,
            output_dir and f"{output_dir}/{name}",
            partial(stage, spark, docs, sf_dir),
        )
    return docs
