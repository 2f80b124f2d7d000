"""Streaming ingestion of downloads and embedding of titles."""

from pyspark.sql import DataFrame

from reelwright.functions.job_ids import is_valid_job
from reelwright.jobs import embedding, loading
from reelwright.kernels.embedding import Embedder, hashed_words
from reelwright.operators.incremental import unseen_keys
from reelwright.schemas import LONG, record
from reelwright.sources.datasets import Dataset
from reelwright.sources.inputs import Inputs
from reelwright.storage.landing import job_folder_name
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse
from reelwright.streaming.runner import run_available_now, run_until_caught_up


def load_downloads(warehouse: Warehouse, dataset: Dataset, inputs: Inputs) -> None:
    """Land and load every valid job as its downloads arrive. Jobs must start arriving in chronological order.

    One stream writes incoming downloads to an inbox partitioned by job. A second counts each job's downloads in
    Spark's state store to identify the jobs changed by a micro-batch. Only those jobs' files are extracted: the
    files in the batch and, if it contains late pages, the earlier files of the same job. The downloads table is
    never rescanned.
    """
    spark = warehouse.spark
    inbox_path = warehouse.path(f"inbox/{dataset.name}")
    downloads_df = (
        dataset.own_rows(inputs.stream(dataset.downloads))
        .filter(is_valid_job())
        .withColumn("job", job_folder_name())
    )

    def load_batch(changed_jobs_df: DataFrame, _batch_id: int) -> None:
        warehouse.landing(dataset).land(
            spark.read.schema(downloads_df.schema).parquet(inbox_path),
            materialize(changed_jobs_df),
        )
        loading.backfill(warehouse, dataset)

    loading.set_up(warehouse, dataset)
    run_until_caught_up(
        warehouse,
        f"file_{dataset.name}",
        downloads_df.writeStream.format("parquet").partitionBy("job"),
        inbox_path,
    )
    job_sizes_df = dataset.job_sizes(
        spark.readStream.schema(downloads_df.schema).parquet(inbox_path)
    )
    run_available_now(
        warehouse, f"count_and_load_{dataset.name}", job_sizes_df, load_batch, "update"
    )


def embed_titles(
    warehouse: Warehouse, titles_df: DataFrame, embedder: Embedder = hashed_words
) -> None:
    """Embed titles from a stream that arrives in load order, using only the first row for each id.

    The ledger alone cannot deduplicate them, because a later row may have the same id with a different show type.
    Processed ids are therefore also recorded after each micro-batch completes.
    """
    seen_ids_table = warehouse.table("retrieval/streamed_ids", record(id=LONG))

    def embed_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_titles_df = unseen_keys(batch_df, seen_ids_table.read(), "id")
        embedding.embed_new_titles(warehouse, new_titles_df, embedder)
        seen_ids_table.append(new_titles_df.select("id").distinct())

    run_available_now(
        warehouse,
        "embed_titles",
        titles_df.select("row_no", "id", "show_type", "title", "overview"),
        embed_batch,
    )
