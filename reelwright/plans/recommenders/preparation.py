"""Feature engineering queries that turn catalog rows and requests into feature vectors."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import training
from reelwright.jobs.loading import read_loaded_titles
from reelwright.operators import features
from reelwright.operators.relational import union_all
from reelwright.schemas import SHOW_TYPES
from reelwright.sources.inputs import Inputs
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse


def _read_documents(inputs: Inputs, *columns: str) -> DataFrame:
    return features.build_documents(inputs.read("titles")).select(
        "id", "show_type", *columns
    )


def export_training_dataset(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the catalog as a timestamped view, export it to CSV with arrays as strings, and read the export back."""
    warehouse = Warehouse(spark, warehouse_dir)
    return training.export_training_dataset(
        warehouse, read_loaded_titles(warehouse, Inputs(spark, tables_dir))
    )


def flatten_list_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten each request's genre, cast and director lists to plain text, both without and with their keys."""
    return features.flatten_request_lists(
        Inputs(spark, tables_dir).read("rec_requests")
    )


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feature text and count features of each scoring request."""
    requests = features.with_request_features(
        Inputs(spark, tables_dir).read("rec_requests")
    )
    return requests.select(
        "request_id", "has_text", "feature_text", *features.COUNT_FEATURES
    )


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the complete movie and series records with the feature text used for training."""
    return _read_documents(
        Inputs(spark, tables_dir),
        "title",
        "feature_text",
        "genre_ids",
        *features.COUNT_FEATURES
    )


def split_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically split the complete titles into 70% training and 30% holdout."""
    return features.split(
        _read_documents(Inputs(spark, tables_dir)), training.SERVING_HOLDOUT
    )


def _fit_vocabularies(inputs: Inputs) -> Iterator[tuple[Column, DataFrame, DataFrame]]:
    """Yield a ``show_type`` literal column, the documents and the fitted vocabulary for each show type."""
    all_documents = materialize(_read_documents(inputs, "feature_text"))
    document_counts = all_documents.agg(
        *(F.count_if(F.col("show_type") == show_type) for show_type in SHOW_TYPES)
    ).first()
    for show_type, n_documents in zip(SHOW_TYPES, document_counts):
        documents = all_documents.filter(F.col("show_type") == show_type)
        vocabulary = features.fit_vocabulary(
            documents, inputs.read("stop_words"), n_documents
        )
        yield F.lit(show_type).alias("show_type"), documents, vocabulary


def fit_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the movie and series vocabularies and return them with inverse document frequencies."""
    vocabularies = _fit_vocabularies(Inputs(spark, tables_dir))
    return union_all(
        vocabulary.select(show_type_col, "*")
        for show_type_col, _, vocabulary in vocabularies
    )


def apply_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights of every complete title, one row per term."""
    return union_all(
        features.compute_term_weights(documents, materialize(vocabulary)).select(
            "id", show_type_col, "term", "term_count", "weight"
        )
        for show_type_col, documents, vocabulary in _fit_vocabularies(
            Inputs(spark, tables_dir)
        )
    )


def standardize_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each series' episode and season counts as z-scores, along with the norm of its feature vector."""
    inputs = Inputs(spark, tables_dir)
    series = _read_documents(inputs, "feature_text", *features.COUNT_FEATURES).filter(
        F.col("show_type") == "series"
    )
    return features.standardized_counts(materialize(series), inputs.read("stop_words"))
