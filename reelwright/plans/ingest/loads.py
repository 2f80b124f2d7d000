"""Queries that load landed snapshots into staging tables, which are initialized from the input tables of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright import schemas
from reelwright.jobs import loading
from reelwright.operators import incremental
from reelwright.sources import datasets
from reelwright.sources.datasets import Dataset
from reelwright.sources.inputs import Inputs
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse


def _load_and_read_stage(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None, dataset: Dataset
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    loading.refresh_dataset(warehouse, Inputs(spark, tables_dir), dataset)
    columns = [
        name
        for name in schemas.INPUT_TABLES[dataset.name].names
        if name in dataset.schema.names
    ]
    return (
        warehouse.stage(dataset)
        .read()
        .select(*columns, F.isnotnull("job_id").alias("is_new"))
    )


def _extract_latest_batch(inputs: Inputs, feed: Dataset) -> DataFrame:
    return materialize(
        datasets.filter_accepted(
            feed.extract(feed.newest_download(inputs.read(feed.downloads)))
        )
    )


def daily_load(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    drop_stage: bool = False,
) -> DataFrame:
    """Run the daily pipeline from raw downloads to all five staging tables and return the row counts."""
    return loading.daily_load(
        Warehouse(spark, warehouse_dir), Inputs(spark, tables_dir), drop_stage
    ).drop("null_keys")


def load_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new ids from the latest snapshot and return the catalog. Existing titles are never updated."""
    return _load_and_read_stage(spark, tables_dir, warehouse_dir, datasets.TITLES)


def load_chart_global(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new weeks from the latest download and return the global chart."""
    return _load_and_read_stage(spark, tables_dir, warehouse_dir, datasets.CHART_GLOBAL)


def load_chart_countries(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new weeks from the latest download and return the country charts."""
    return _load_and_read_stage(
        spark, tables_dir, warehouse_dir, datasets.CHART_COUNTRIES
    )


def load_most_popular(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the latest download, unless its week already has a snapshot, and return the all-time list."""
    return _load_and_read_stage(spark, tables_dir, warehouse_dir, datasets.MOST_POPULAR)


def load_videos(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all snapshots in order, keeping the first record of each video, and return the video table."""
    warehouse = Warehouse(spark, warehouse_dir)
    loading.load_all_snapshots(warehouse, Inputs(spark, tables_dir), datasets.VIDEOS)
    return warehouse.stage(datasets.VIDEOS).read()


def late_country_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return late-arriving rows in the latest country download that are dropped because their week is already loaded."""
    inputs = Inputs(spark, tables_dir)
    batch = _extract_latest_batch(inputs, datasets.CHART_COUNTRIES)
    return incremental.find_late_country_rows(batch, inputs.read("chart_countries"))


def merge_global_revisions(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest download, replacing loaded values with their revisions, and return the global chart."""
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loading.set_up(warehouse, datasets.CHART_GLOBAL, inputs)
    merged = loading.merge_chart_revisions(
        warehouse, _extract_latest_batch(inputs, datasets.CHART_GLOBAL)
    )
    return merged.select(*schemas.CHART_GLOBAL.names, "action")


def merge_catalog_updates(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the current catalog, with the latest record of each title across all landed snapshots."""
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loading.set_up(warehouse, datasets.TITLES, inputs)
    loading.extract(warehouse, inputs, [datasets.TITLES])
    return loading.merge_catalog_updates(warehouse)
