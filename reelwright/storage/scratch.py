"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwright.storage import files

SCRATCH_DIR_ENV_VAR = "REELWRIGHT_SCRATCH_DIR"
# Compression codec for long-lived tables, where file size matters more than write speed.
COMPACT_CODEC = "zstd"

_enclosing_scope: ContextVar[str | None] = ContextVar("enclosing_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then uses ``REELWRIGHT_SCRATCH_DIR``, or else Spark's warehouse.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (
        folder
        or os.environ.get(SCRATCH_DIR_ENV_VAR)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the enclosing ``scope`` exits, or otherwise on application exit."""
    path = f"{_enclosing_scope.get() or get_scratch_root(spark) + '/reelwright'}/scratch-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and tables created inside the ``with`` block when it exits."""
    folder = create_scratch_folder(spark)
    reset_token = _enclosing_scope.set(folder)
    try:
        yield
    finally:
        _enclosing_scope.reset(reset_token)
        files.remove_temporary_folder(spark, folder)


def materialize(
    df: DataFrame,
    path: str | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet, to a temporary folder unless ``path`` is given, and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for planning downstream joins.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
