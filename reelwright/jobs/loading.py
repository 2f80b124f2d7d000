"""Ingestion of raw downloads into the stage tables.

Every step is idempotent and commits its output atomically, so an interrupted job can be
completed by rerunning it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwright.operators import incremental
from reelwright.operators.relational import (
    conform_to_schema,
    isin_large_list,
    union_all,
)
from reelwright.schemas import CATALOG_RECORD, INPUT_TABLES, TEXT, record
from reelwright.session import run_concurrently, map_concurrently
from reelwright.sources import datasets
from reelwright.sources.datasets import Dataset
from reelwright.sources.inputs import Inputs
from reelwright.storage import files
from reelwright.storage.contents import Contents, Counts
from reelwright.storage.landing import Snapshot
from reelwright.storage.warehouse import LOAD_AUDIT_SCHEMA, Warehouse

# Batches up to this size filter the existing keys with an IN list. Larger batches use a min/max range filter.
MAX_FILTER_KEYS = 1000
# Batches with more new periods than this are shuffled by period, so that each task does not write a file per period.
_PERIODS_PER_TASK = 8


def set_up(
    warehouse: Warehouse,
    dataset: Dataset,
    inputs: Inputs | None = None,
    drop_stage: bool = False,
) -> None:
    """Create the dataset's missing tables. A new stage table is seeded from the input table of the same name."""
    seed_path = inputs and inputs.path_if_present(dataset.name)
    warehouse.raw(dataset).create()
    warehouse.load_audit(dataset).create(replace=drop_stage)
    warehouse.stage(dataset).create(
        None if drop_stage else seed_path, replace=drop_stage
    )


class CurrentTables(Inputs):
    """Reads input tables from the warehouse, falling back to the original input for those it does not maintain yet."""

    def __init__(self, spark: SparkSession, input_dir: str, warehouse_dir: str | None):
        super().__init__(spark, input_dir)
        self.maintained = {}
        if warehouse_dir:
            warehouse = Warehouse(spark, warehouse_dir)
            self.maintained = {
                dataset.name: warehouse.stage(dataset)
                for dataset in datasets.ALL_DATASETS
            } | {
                "model_runs": warehouse.model_runs,
                "run_metrics": warehouse.run_metrics,
                "embedded_ledger": warehouse.ledger,
                "chunk_vectors": warehouse.vector_store,
            }

    def read(self, table: str) -> DataFrame:
        """Read a table with its input schema's columns. Stored vectors also keep their ``model`` column."""
        if table not in self.maintained or not self.maintained[table].exists():
            return super().read(table)
        df = self.maintained[table].read()
        return df if table == "chunk_vectors" else df.select(*INPUT_TABLES[table].names)

    def version(self, table: str) -> str:
        """Return a version string that changes whenever the table does."""
        if table in self.maintained and self.maintained[table].exists():
            return self.maintained[table].version()
        return files.path_fingerprint(self.spark, self.path(table))


def read_loaded_titles(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Read the catalog for downstream jobs: the stage table if it exists, otherwise the input table."""
    return CurrentTables(warehouse.spark, inputs.folder, warehouse.root).read("titles")


def extract(
    warehouse: Warehouse,
    inputs: Inputs,
    wanted: Sequence[Dataset] = datasets.ALL_DATASETS,
) -> None:
    """Land new jobs for the ``wanted`` datasets. They run concurrently, so one failure does not stop the others."""

    def land_dataset(dataset: Dataset) -> None:
        warehouse.landing(dataset).land(inputs.read(dataset.downloads))

    map_concurrently(warehouse.spark, land_dataset, wanted)


def load_snapshot(warehouse: Warehouse, dataset: Dataset, snapshot: Snapshot) -> None:
    """Overwrite the raw table with a snapshot, append its new records to the stage table, and audit the row counts.

    A job is reloaded if late-arriving downloads have added records to it.
    """
    raw_table = warehouse.raw(dataset)
    audit_table = warehouse.load_audit(dataset)
    contents = Contents(warehouse, dataset)
    token = f"{snapshot.job_id} with {snapshot.rows_written} rows"
    if audit_table.has_written(token):
        return
    observation = Observation()
    key = F.col(dataset.load_key)
    metrics = [
        F.count_if(F.isnull(key)).alias("null_keys"),
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
    ]
    if dataset.periodic or snapshot.rows_written <= MAX_FILTER_KEYS:
        metrics.append(F.collect_set(key).alias("keys"))
    snapshot_df = (
        warehouse.landing(dataset).read(snapshot).observe(observation, *metrics)
    )
    _, prior_counts = run_concurrently(
        warehouse.spark, lambda: raw_table.replace(snapshot_df), contents.counts
    )
    if observation.get["null_keys"]:
        warehouse.set_aside(
            f"{dataset.name}_without_key", raw_table.read().filter(F.isnull(key)), token
        )
    if contents.stage.has_written(token):
        new_rows = contents.stage.count_written(token)
        stage_rows = prior_counts.total
    else:
        stage_rows = _append_new_records(
            contents, prior_counts, raw_table.read(), observation.get, token
        ).total
        new_rows = stage_rows - prior_counts.total
    counts = {
        "raw_rows": snapshot.rows_written,
        "null_keys": observation.get["null_keys"],
        "new_rows": new_rows,
    }
    audit_table.append(
        _build_audit_row(
            warehouse, dataset, snapshot.job_id, **counts, stage_rows=stage_rows
        ),
        token,
    )


def _append_new_records(
    contents: Contents,
    prior_counts: Counts,
    batch_df: DataFrame,
    key_stats: dict,
    token: str,
) -> Counts:
    """Write the batch's new periods or keys to the stage table.

    Existing periods are never scanned, and existing keys are pruned by the batch's key list or range.
    """
    dataset = contents.dataset
    stage = contents.stage
    key = contents.dataset.load_key
    if dataset.periodic:
        new_periods = sorted(set(key_stats["keys"]) - set(prior_counts.rows))
        new_df = batch_df.filter(F.col(key).isin(new_periods))
        new_df = (
            new_df.hint("rebalance", key)
            if len(new_periods) > _PERIODS_PER_TASK
            else new_df
        )
        return contents.record(
            prior_counts,
            new_periods,
            new_df,
            partial(stage.replace_partitions, new_periods, token=token),
        )
    key_filter = (
        isin_large_list(key, key_stats["keys"])
        if "keys" in key_stats
        else F.col(key).between(key_stats["least"], key_stats["greatest"])
    )
    new_df = incremental.unseen_keys(batch_df, contents.keys().filter(key_filter), key)
    if dataset.arrival_order:
        # Sorting by a unique key makes the ids increase in that order and stay deterministic across task retries.
        row_no = prior_counts.next_row_no + F.monotonically_increasing_id()
        new_df = new_df.orderBy(*dataset.arrival_order).withColumn("row_no", row_no)
    return contents.record(prior_counts, [], new_df, partial(stage.append, token=token))


def _build_audit_row(
    warehouse: Warehouse, dataset: Dataset, job_id: str | None, **counts: int
) -> DataFrame:
    columns = {
        name: F.lit(value)
        for name, value in (
            {"dataset": dataset.name, "job_id": job_id} | counts
        ).items()
    }
    return conform_to_schema(
        warehouse.spark.range(1, numPartitions=1).withColumns(columns),
        LOAD_AUDIT_SCHEMA,
    )


def load_latest_snapshot(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Load the dataset's latest snapshot, if there is one, and return the audit counts for that load."""
    snapshot = warehouse.landing(dataset).newest()
    if not snapshot:
        stage_rows = Contents(warehouse, dataset).counts().total
        return _build_audit_row(
            warehouse,
            dataset,
            None,
            raw_rows=0,
            null_keys=0,
            new_rows=0,
            stage_rows=stage_rows,
        )
    load_snapshot(warehouse, dataset, snapshot)
    audit_df = warehouse.load_audit(dataset).read()
    return audit_df.filter(
        (F.col("job_id") == snapshot.job_id)
        & (F.col("raw_rows") == snapshot.rows_written)
    )


def backfill(warehouse: Warehouse, dataset: Dataset) -> None:
    """Load all of the dataset's pending snapshots from the landing zone, oldest first."""
    audit_table = warehouse.load_audit(dataset)
    landing = warehouse.landing(dataset)
    while pending_snapshots := landing.snapshots(
        audit_table.read().withColumnRenamed("raw_rows", "rows_written")
    ):
        for snapshot in pending_snapshots:
            load_snapshot(warehouse, dataset, snapshot)


def load_all_snapshots(warehouse: Warehouse, inputs: Inputs, dataset: Dataset) -> None:
    """Set up one dataset, land its new jobs and load them in order."""
    set_up(warehouse, dataset, inputs)
    extract(warehouse, inputs, [dataset])
    backfill(warehouse, dataset)


def daily_load(
    warehouse: Warehouse, inputs: Inputs, drop_stage: bool = False
) -> DataFrame:
    """Set up, extract and load all five datasets, and return one row of audit counts per dataset."""

    def load_dataset(dataset: Dataset) -> DataFrame:
        set_up(warehouse, dataset, inputs, drop_stage)
        run_concurrently(
            warehouse.spark,
            partial(extract, warehouse, inputs, [dataset]),
            Contents(warehouse, dataset).take,
        )
        return load_latest_snapshot(warehouse, dataset)

    return union_all(
        map_concurrently(warehouse.spark, load_dataset, datasets.ALL_DATASETS)
    )


def refresh_dataset(
    warehouse: Warehouse, inputs: Inputs, dataset: Dataset
) -> DataFrame:
    """Run the daily load for one dataset, extracting only its latest job, and return the audit counts."""
    set_up(warehouse, dataset, inputs)
    warehouse.landing(dataset).land(
        dataset.newest_download(inputs.read(dataset.downloads))
    )
    return load_latest_snapshot(warehouse, dataset)


def merge_chart_revisions(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Upsert ``batch_df`` into the global chart's stage table, and return the table with each row's ``action``.

    Only the week partitions present in the batch are rewritten.
    """
    stage = warehouse.stage(datasets.CHART_GLOBAL, action=TEXT)
    has_null_key = F.greatest(*map(F.isnull, incremental.GLOBAL_CHART_KEY))
    warehouse.set_aside("chart_global_without_slot", batch_df.filter(has_null_key))
    # Safe to collect: the number of distinct calendar weeks is small.
    weeks = [
        week
        for (week,) in batch_df.filter(~has_null_key)
        .select("week")
        .distinct()
        .collect()
    ]
    is_revised_week = F.col("week").isin(weeks)
    contents = Contents(warehouse, datasets.CHART_GLOBAL)
    merged_df = incremental.merge_chart_revisions(
        batch_df, stage.read().filter(is_revised_week).drop("action")
    )
    write_partitions = partial(stage.replace_partitions, weeks)
    contents.record(
        contents.counts(), weeks, merged_df.hint("rebalance", "week"), write_partitions
    )
    return stage.read().withColumn(
        "action", F.when(is_revised_week, F.col("action")).otherwise("kept")
    )


def merge_catalog_updates(warehouse: Warehouse) -> DataFrame:
    """Rebuild the current catalog from the stage table and all landed snapshots, and return it."""
    table = warehouse.table(
        "stage/titles_current", record(CATALOG_RECORD, action=TEXT, job_id=TEXT)
    )
    updates_df = warehouse.landing(datasets.TITLES).records()
    warehouse.set_aside("catalog_updates_without_id", updates_df.filter(F.isnull("id")))
    table.replace(
        incremental.merge_catalog_records(
            updates_df, warehouse.stage(datasets.TITLES).read()
        )
    )
    return table.read()
