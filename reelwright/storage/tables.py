"""File-backed tables with fixed schemas. Each write atomically commits one numbered version folder."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.operators.relational import (
    conform_to_schema,
    estimate_size_bytes,
    isin_large_list,
    union_all,
)
from reelwright.schemas import BOOLEAN, INT, record
from reelwright.storage import files
from reelwright.storage.formats import PARQUET, FileFormat
from reelwright.storage.scratch import materialize
from reelwright.storage.versions import DELTA, FULL, VersionStore

_SCHEMA_FILE = "_SCHEMA"
_SOURCE_FILE = "_SOURCE"


class Table:
    """A table supporting append and overwrite. A ``token`` is an idempotency key that lets a retried step skip a write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return bool(self.versions.live())

    def create(self, source_path: str | None = None, replace: bool = False) -> None:
        """Create the table if it does not exist, or recreate it if ``replace`` is set.

        If ``source_path`` is given, that Parquet table provides the initial rows. It is read in place and never modified.
        """
        if replace or not self.exists():
            folder = self.versions.next_folder(FULL)
            if source_path:
                files.write_text(self.spark, f"{folder}/{_SOURCE_FILE}", source_path)
            files.write_text(self.spark, f"{folder}/{_SCHEMA_FILE}", self.schema.json())
            self.versions.publish(folder)

    def source(self) -> str | None:
        pointer_files = (
            f"{folder}/{_SOURCE_FILE}" for folder in self.versions.live()[:1]
        )
        return next(
            (
                files.read_text(self.spark, path)
                for path in pointer_files
                if files.exists(self.spark, path)
            ),
            None,
        )

    def version(self) -> str:
        """Return a version string that changes whenever the table or its source is written to."""
        source_path = self.source()
        return f"{self.versions.live()[-1:]} {source_path and files.path_fingerprint(self.spark, source_path)}"

    def read(self) -> DataFrame:
        return self.read_marked().drop("is_new")

    def read_marked(self) -> DataFrame:
        """Read the table with an ``is_new`` flag: false for source rows, true for rows written to this table."""
        source_path = self.source()
        written_df = self._written()
        return (
            self._read_source(source_path)
            .withColumn("is_new", F.lit(False))
            .unionByName(written_df)
            if source_path
            else written_df
        )

    def read_written(self) -> DataFrame:
        return self.read_marked().filter("is_new").drop("is_new")

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append ``rows``, unless a write with the same ``token`` has already been committed."""
        if token is None or not self.has_written(token):
            self._write(rows, self.versions.next_folder(DELTA, token))

    def replace(self, rows: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, self.versions.next_folder(FULL, token))

    def has_written(self, token: str) -> bool:
        return bool(self.versions.live(token))

    def count_written(self, token: str) -> int:
        return self.file_format.load(
            self.spark, self.schema, self.versions.live(token)
        ).count()

    def _write(self, rows: DataFrame, folder: str) -> None:
        self._writer(conform_to_schema(rows, self.schema)).mode("append").save(folder)
        self.versions.publish(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self.file_format.writer(rows)

    def _read_source(self, source_path: str) -> DataFrame:
        return PARQUET.reader(self.spark, self.schema).load(source_path)

    def _written(self) -> DataFrame:
        folders = self.versions.live()
        first_is_metadata_only = bool(folders) and files.exists(
            self.spark, f"{folders[0]}/{_SCHEMA_FILE}"
        )
        return self.file_format.load(
            self.spark, self.schema, folders[first_is_metadata_only:]
        ).withColumn("is_new", F.lit(True))


class PartitionedTable(Table):
    """A table partitioned by a date or numeric column. Writing to a partition overwrites its previous contents."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        super().__init__(spark, path, schema)
        self.column = partition_column

    def replace_partitions(
        self, partition_values: Iterable, rows: DataFrame, token: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        folder = self.versions.next_folder(DELTA, token)
        for value in partition_values:
            files.create_folder(self.spark, f"{folder}/{self.column}={value}")
        self._write(rows, folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return super()._writer(rows).partitionBy(self.column)

    def _read_source(self, source_path: str) -> DataFrame:
        return self._unwritten(super()._read_source(source_path))

    def _unwritten(self, rows: DataFrame) -> DataFrame:
        is_overwritten = isin_large_list(
            f"string({self.column})", self.versions.partitions(self.column)
        )
        return rows.filter(~F.coalesce(is_overwritten, F.lit(False)))

    def _written(self) -> DataFrame:
        folders = list(self.versions.partitions(self.column).values())
        rows = PARQUET.load(
            self.spark, self.schema, folders, partitioned_under=self.versions.root
        )
        return (
            rows
            if "is_new" in self.schema.names
            else rows.withColumn("is_new", F.lit(True))
        )


class KeyedTable(PartitionedTable):
    """A table with one row per key, hash-partitioned into shards. An upsert rewrites only the affected shards.

    The shard count ``n`` is a power of two and shard IDs run from ``n`` to ``2n - 1``, so any ID determines the count.
    """

    # Bounds on the shard count, and the per-shard byte and row limits used to choose a count within those bounds.
    MIN_SHARDS, MAX_SHARDS, SHARD_BYTES, SHARD_ROWS = 8, 1 << 18, 512 << 20, 1 << 20

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: list[str]
    ):
        super().__init__(
            spark, path, record(schema, is_new=BOOLEAN, shard=INT), "shard"
        )
        self.keys = keys

    def read_marked(self) -> DataFrame:
        return super().read_marked().drop("shard")

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deleted``. Each key must appear only once across both.

        The operation is idempotent. If the table has outgrown its shards, it is resharded in the same write.
        """
        rows = conform_to_schema(rows.withColumn("is_new", F.lit(True)), self.schema)
        if not (self.source() or self._shards()):
            self.replace(
                rows.withColumn("shard", self._shard(self.MIN_SHARDS)).hint(
                    "rebalance", "shard"
                )
            )
            return
        existing_df = super().read_marked()
        observation = Observation()
        key_struct = F.struct(*self.keys)
        keys_df = union_all(
            conform_to_schema(df, self.schema).select(*self.keys)
            for df in (rows, deleted)
            if df is not None
        )
        metrics = F.count("*").alias("keys"), F.collect_set(
            self._shard(self.MAX_SHARDS)
        ).alias("hashes")
        changed_keys_df = materialize(
            keys_df.observe(observation, *metrics).select(key_struct.alias("changed"))
        )
        required_shards = max(
            estimate_size_bytes(existing_df) / self.SHARD_BYTES,
            observation.get["keys"] / self.SHARD_ROWS,
            self.MIN_SHARDS,
        )
        old_num_shards = self._shards()
        num_shards = max(
            old_num_shards,
            1 << math.ceil(math.log2(min(required_shards, self.MAX_SHARDS))),
        )
        affected_shards = (
            range(num_shards, 2 * num_shards)
            if 0 < old_num_shards < num_shards
            else sorted(
                {
                    num_shards + key_hash % num_shards
                    for key_hash in observation.get["hashes"]
                }
            )
        )

        existing_df = (
            existing_df
            if old_num_shards
            else existing_df.withColumn("shard", self._shard(num_shards))
        )
        existing_df = (
            existing_df
            if len(affected_shards) == num_shards
            else existing_df.filter(isin_large_list("shard", affected_shards))
        )
        # Compare the keys as a struct to make the join null-safe.
        unchanged_df = existing_df.join(
            changed_keys_df, key_struct == F.col("changed"), "left_anti"
        )
        merged_df = unchanged_df.unionByName(rows).withColumn(
            "shard", self._shard(num_shards)
        )
        if len(affected_shards) == num_shards:
            self.replace(merged_df.repartitionById(num_shards, "shard"))
        elif affected_shards:
            self.replace_partitions(
                affected_shards, merged_df.repartition(len(affected_shards), "shard")
            )

    def _shards(self) -> int:
        return next(
            (
                1 << int(shard).bit_length() - 1
                for shard in self.versions.partitions(self.column)
            ),
            0,
        )

    def _shard(self, num_shards: int) -> Column:
        return (num_shards + F.pmod(F.xxhash64(*self.keys), F.lit(num_shards))).cast(
            INT
        )

    def _unwritten(self, rows: DataFrame) -> DataFrame:
        return super()._unwritten(
            rows.withColumn("shard", self._shard(self._shards() or 1))
        )
