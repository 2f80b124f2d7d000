"""Incremental streaming flows. Each processes only the files not yet checkpointed, and can be rerun as new files arrive."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import embedding, loading, scoring
from reelwright.kernels.embedding import Embedder, hashed_words
from reelwright.operators import vector_store
from reelwright.sources import datasets
from reelwright.sources.datasets import Dataset
from reelwright.sources.inputs import Inputs
from reelwright.storage.warehouse import Warehouse
from reelwright.streaming import loads, recommendations, totals


def _read_appended_rows(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None, dataset: Dataset
) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loading.set_up(warehouse, dataset, inputs)
    loads.load_downloads(warehouse, dataset, inputs)
    return warehouse.stage(dataset).read_written().select(*dataset.schema.names)


def stream_load_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each catalog job as it arrives, and return the appended titles."""
    return _read_appended_rows(spark, tables_dir, warehouse_dir, datasets.TITLES)


def stream_load_country_charts(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each country chart download as it arrives, and return the rows for the appended weeks."""
    return _read_appended_rows(
        spark, tables_dir, warehouse_dir, datasets.CHART_COUNTRIES
    )


def stream_embed_titles(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    embedder: Embedder = hashed_words,
) -> DataFrame:
    """Chunk, embed and record titles as they are added to the catalog, and return the written chunks."""
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    embedding.set_up(warehouse, inputs)
    loads.embed_titles(warehouse, inputs.stream("titles"), embedder)
    return vector_store.unpacked(warehouse.vector_store.read_written())


def stream_view_rate(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each title's hours, views and hours per view as chart rows arrive."""
    return totals.track_view_rates(
        Warehouse(spark, warehouse_dir),
        Inputs(spark, tables_dir).stream("chart_global"),
    )


def stream_video_stats(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each video's latest counts and view growth, which the insert-only load does not update."""
    return totals.track_video_stats(
        Warehouse(spark, warehouse_dir),
        Inputs(spark, tables_dir).stream("api_responses"),
    )


def stream_recommendations(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score requests as they arrive using the saved movie and series models, and return all recommendations."""
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    models = scoring.load_or_fit_current_models(warehouse, inputs)
    return recommendations.answer_requests(
        warehouse, inputs.stream("rec_requests"), models
    )
