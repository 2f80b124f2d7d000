"""Storage layout for all data that the jobs maintain under one root directory."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reelwright import schemas
from reelwright.schemas import LONG, TEXT, record
from reelwright.sources.datasets import Dataset
from reelwright.storage import files, scratch
from reelwright.storage.formats import PARQUET, FileFormat, keyed_parquet
from reelwright.storage.landing import LandingZone
from reelwright.storage.tables import KeyedTable, PartitionedTable, Table

log = logging.getLogger(__name__)

LOAD_AUDIT_SCHEMA = record(
    dataset=TEXT,
    job_id=TEXT,
    raw_rows=LONG,
    null_keys=LONG,
    new_rows=LONG,
    stage_rows=LONG,
)


class Warehouse:
    """Tables, snapshots, models and stream checkpoints under ``root``, which defaults to a temporary directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            files.to_absolute_path(spark, root)
            if root
            else scratch.create_scratch_folder(spark)
        )
        self.model_runs = self.table("registry/model_runs", schemas.MODEL_RUNS)
        self.run_metrics = self.table("registry/run_metrics", schemas.RUN_METRICS)
        self.run_parameters = self.table(
            "registry/run_parameters", schemas.RUN_PARAMETERS
        )
        self.ledger = self.table("retrieval/embedded_ledger", schemas.EMBEDDED_LEDGER)
        self.vector_store = self.keyed_table(
            "retrieval/chunk_vectors", schemas.STORED_VECTORS, ["chunk_id"]
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, file_format: FileFormat = PARQUET
    ) -> Table:
        return Table(self.spark, self.path(name), schema, file_format)

    def partitioned_table(
        self, name: str, schema: StructType, partition_column: str
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), schema, partition_column)

    def keyed_table(
        self, name: str, schema: StructType, key_columns: list[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key_columns)

    def landing(self, dataset: Dataset) -> LandingZone:
        return LandingZone(self.spark, self.path("landing"), dataset)

    def raw(self, dataset: Dataset) -> Table:
        """Return the raw table, which holds the dataset's most recently loaded snapshot."""
        return self.table(f"raw/{dataset.name}", dataset.schema)

    def stage(self, dataset: Dataset, **extra_columns: DataType) -> Table:
        """Return the staging table, which holds the dataset's history for reports and models.

        Periodic datasets are partitioned by period. Others are optimized for key lookups.
        """
        name = f"stage/{dataset.name}"
        schema = record(dataset.stage_schema, **extra_columns)
        if dataset.periodic:
            return self.partitioned_table(name, schema, dataset.load_key)
        return self.table(name, schema, keyed_parquet(dataset.load_key))

    def load_audit(self, dataset: Dataset) -> Table:
        """Return the audit table, which holds one row of counts per completed load of the dataset."""
        return self.table(f"audit/{dataset.name}", LOAD_AUDIT_SCHEMA)

    def model_location(self, show_type: str, name: str) -> str:
        """Return the model path for a show type and a model name or job id."""
        return self.path(f"models/{schemas.CONTENT_TYPES[show_type]}/{name}")

    def set_aside(
        self, name: str, invalid_df: DataFrame, token: str | None = None
    ) -> int:
        """Write invalid rows to a quarantine table, then log and return the number written.

        With an idempotency ``token``, append the rows not already in the table, at most once per token.
        Without one, overwrite the table.
        """
        table = self.table(f"quarantine/{name}", invalid_df.schema)
        observation = Observation()
        row_count = F.count("*").alias("rows")
        if token is None:
            table.replace(invalid_df.observe(observation, row_count))
        elif table.has_written(token):
            return 0
        else:
            table.append(
                invalid_df.exceptAll(table.read()).observe(observation, row_count),
                token,
            )
        log.info(
            "%d rows were set aside in %s", observation.get["rows"], table.versions.root
        )
        return observation.get["rows"]
