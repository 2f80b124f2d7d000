"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.schemas import INPUT_TABLES
from reelwright.session import apply_runtime_defaults
from reelwright.storage import files


class Inputs:
    """Reader for a folder of Parquet tables, each a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_runtime_defaults(spark)
        self.folder = files.to_absolute_path(spark, folder)
        if not files.exists(spark, self.folder):
            raise FileNotFoundError(
                f"there is no folder of input tables at {self.folder}"
            )

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def path_if_present(self, table: str) -> str | None:
        """Return the table's path, or None if it is unknown or missing. New deployments may lack historical tables."""
        is_present = table in INPUT_TABLES and files.exists(
            self.spark, self.path(table)
        )
        return self.path(table) if is_present else None

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUT_TABLES[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory, so use a glob to also match a single file.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")
