"""The landing zone, which stores one immutable JSON Lines snapshot per dataset and job.

Each extract writes a numbered version folder, which becomes visible to readers only once committed::

    <dataset>/<number>-delta/rows/outcome=accepted/job=<job id>/   the snapshot
    <dataset>/<number>-delta/rows/outcome=rejected/job=<job id>/   rejected records and their reasons
    <dataset>/<number>-delta/manifest/                             one row per job

A job that receives more downloads after landing is re-extracted, and its new snapshot supersedes the old one.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.job_ids import is_valid_job, job_order
from reelwright.operators.relational import (
    first_per_group,
    lookup_join,
    skew_join,
    union_all,
)
from reelwright.schemas import DATE, LONG, TEXT, record
from reelwright.sources.datasets import Dataset
from reelwright.storage import files
from reelwright.storage.formats import JSON_LINES
from reelwright.storage.versions import DELTA, VersionStore

MANIFEST_SCHEMA = record(
    record(job_id=TEXT, dataset=TEXT, rows_written=LONG, rows_rejected=LONG),
    record(first_period=DATE, last_period=DATE, location=TEXT, downloads=LONG),
)

# Maximum number of new jobs to list in an IN filter, which is pushed down so the scan skips other jobs' downloads.
_MAX_NAMED_JOBS = 100


class Snapshot(NamedTuple):
    job_id: str
    location: str
    rows_written: int


def job_folder_name() -> Column:
    """Return the job ID if it is path-safe, otherwise its SHA-256 hash."""
    return F.when(
        F.col("job_id").rlike(r"\A[a-z0-9-]{1,100}\z"), F.col("job_id")
    ).otherwise(F.sha2("job_id", 256))


def _parse_extract_number(path_column: str) -> Column:
    return F.regexp_extract(path_column, rf".*/(\d+)-{DELTA}/rows/", 1).alias("extract")


class LandingZone:
    """Reads and writes the landed snapshots of one dataset."""

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset):
        self.spark = spark
        self.dataset = dataset
        self.versions = VersionStore(spark, f"{root}/{dataset.name}")

    def land(self, downloads: DataFrame, job_sizes: DataFrame | None = None) -> None:
        """Extract and land the jobs in ``downloads`` that are new or have additional downloads.

        Pass precomputed ``job_sizes`` for the candidate jobs to detect changes without counting the downloads. If
        ``downloads`` is partitioned by a ``job`` column holding ``job_folder_name``, other jobs' partitions are pruned.
        """
        if self.versions.live() or job_sizes is not None:
            landed_df = self.manifest().select(
                "job_id", F.col("downloads").alias("landed")
            )
            job_sizes = (
                self.dataset.job_sizes(downloads) if job_sizes is None else job_sizes
            ).join(landed_df, "job_id", "left")
            job_column = "job" if "job" in downloads.columns else "job_id"
            new_jobs_df = (
                job_sizes.filter("downloads > coalesce(landed, 0)")
                .withColumn("job", job_folder_name())
                .select(job_column)
            )
            job_keys = [job for (job,) in new_jobs_df.take(_MAX_NAMED_JOBS + 1)]
            if not job_keys:
                return
            if len(job_keys) <= _MAX_NAMED_JOBS:
                downloads = downloads.filter(F.col(job_column).isin(job_keys))
            else:
                downloads = lookup_join(new_jobs_df, downloads, [job_column])
        folder = self.versions.next_folder(DELTA)
        outcome = F.when(F.isnull("reject_reason"), "accepted").otherwise("rejected")
        records_df = self.dataset.extract(downloads).withColumns(
            {"outcome": outcome, "job": job_folder_name()}
        )
        JSON_LINES.writer(records_df).partitionBy("outcome", "job").save(
            f"{folder}/rows"
        )
        manifest_df = self._describe(
            f"{folder}/rows", self.dataset.job_sizes(downloads)
        )
        JSON_LINES.writer(manifest_df).save(f"{folder}/manifest")
        self.versions.publish(folder)

    def _describe(self, rows_folder: str, job_sizes: DataFrame) -> DataFrame:
        """Build the manifest from the written files, including jobs that produced no rows."""
        load_key = self.dataset.load_key
        read_schema = record(
            job_id=TEXT,
            outcome=TEXT,
            job=TEXT,
            **{load_key: self.dataset.schema[load_key].dataType},
        )
        written_df = JSON_LINES.reader(self.spark, read_schema).load(rows_folder)
        is_accepted = F.col("outcome") == "accepted"
        period = (
            F.when(is_accepted, F.col(load_key))
            if self.dataset.periodic
            else F.lit(None).cast(DATE)
        )
        by_job = union_all([written_df, job_sizes]).groupBy(
            "job_id", F.lit(self.dataset.name).alias("dataset")
        )
        return by_job.agg(
            F.count_if(is_accepted).alias("rows_written"),
            F.count_if(~is_accepted).alias("rows_rejected"),
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
            F.concat(
                F.lit(f"{rows_folder}/outcome=accepted/job="), job_folder_name()
            ).alias("location"),
            F.max("downloads").alias("downloads"),
        )

    def manifest(self) -> DataFrame:
        """Return the manifest entry for each job's latest snapshot."""
        if len(self.versions.live()) <= 1:
            return self._all_manifests()
        return first_per_group(self._all_manifests(), ["job_id"], [F.desc("downloads")])

    def records(self) -> DataFrame:
        """Return the accepted records from each job's latest snapshot."""
        return self._read_everywhere("rows/outcome=accepted", self.dataset.schema)

    def rejects(self) -> DataFrame:
        """Return the rejected records: error pages, invalid lines or listings without details."""
        schema = record(self.dataset.schema, reject_reason=TEXT, rejected_text=TEXT)
        return self._read_everywhere("rows/outcome=rejected", schema)

    def newest(self) -> Snapshot | None:
        """Return the snapshot of the latest job with a valid ID, or None if there is none."""
        entry = (
            self.manifest().filter(is_valid_job()).orderBy(job_order().desc()).first()
        )
        return (
            Snapshot(entry.job_id, entry.location, entry.rows_written)
            if entry
            else None
        )

    def snapshots(self, loaded_df: DataFrame) -> list[Snapshot]:
        """Return up to ``_MAX_NAMED_JOBS`` pending snapshots of valid jobs, oldest first.

        A snapshot is pending if its ``(job_id, rows_written)`` is not in ``loaded_df``.
        """
        pending_df = (
            self.manifest()
            .filter(is_valid_job())
            .join(loaded_df, ["job_id", "rows_written"], "left_anti")
        )
        return [
            Snapshot(*row)
            for row in pending_df.orderBy(job_order())
            .select(*Snapshot._fields)
            .take(_MAX_NAMED_JOBS)
        ]

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self._read([snapshot.location], self.dataset.schema)

    def _all_manifests(self) -> DataFrame:
        return self._read(
            [f"{folder}/manifest" for folder in self.versions.live()], MANIFEST_SCHEMA
        )

    def _read_everywhere(self, subpath: str, schema: StructType) -> DataFrame:
        """Read ``subpath`` from every extract, excluding rows from superseded snapshots."""
        folders = [f"{folder}/{subpath}" for folder in self.versions.live()]
        df = self._read(folders, schema)
        if len(folders) <= 1 or not any(
            files.exists(self.spark, folder) for folder in folders
        ):
            return df
        latest_extracts_df = self.manifest().select(
            "job_id", _parse_extract_number("location")
        )
        versioned_df = df.select("*", _parse_extract_number("_metadata.file_path"))
        return skew_join(
            versioned_df, latest_extracts_df, ["job_id", "extract"], "left_semi"
        ).select(*schema.names)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        return JSON_LINES.load(self.spark, schema, existing_folders)
