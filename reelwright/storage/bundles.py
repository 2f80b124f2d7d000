"""Bundles of tables and settings that are built once and persisted together, such as an index."""

import json
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwright.storage import files, scratch
from reelwright.storage.formats import PARQUET
from reelwright.storage.versions import FULL, VersionStore

# Callback that takes a table name, a DataFrame and an optional partition column, writes the table and reads it back.
SaveFn = Callable[..., DataFrame]

_CONTENTS_FILE = "contents.json"
_build_locks: dict[str, Lock] = {}


def load_bundle(spark: SparkSession, location: str) -> dict | None:
    """Load the tables and settings at ``location``, keyed by name. Return None if no bundle has been committed."""
    for folder in VersionStore(spark, location).live():
        contents = json.loads(files.read_text(spark, f"{folder}/{_CONTENTS_FILE}"))
        return contents["settings"] | {
            name: PARQUET.reader(spark, StructType.fromJson(schema)).load(
                f"{folder}/{name}"
            )
            for name, schema in contents["tables"].items()
        }
    return None


def load_or_build_bundle(
    spark: SparkSession, location: str | None, build_fn: Callable[[SaveFn], dict | None]
) -> dict:
    """Load the bundle at ``location``, building it if missing. ``build_fn`` saves the tables and returns the settings.

    Without a location, the bundle is temporary. Threads that request the same location share a single build.
    """
    location = location or scratch.create_scratch_folder(spark)
    versions = VersionStore(spark, location)
    with _build_locks.setdefault(location, Lock()):
        if not versions.live():
            _write(versions, build_fn)
    return load_bundle(spark, location)


def _write(versions: VersionStore, build_fn: Callable[[SaveFn], dict | None]) -> None:
    folder, schemas = versions.next_folder(FULL), {}

    def save_table(
        name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        schemas[name] = df.schema.jsonValue()
        return scratch.materialize(
            df, f"{folder}/{name}", partition_by, scratch.COMPACT_CODEC
        )

    contents = {"settings": build_fn(save_table) or {}, "tables": schemas}
    files.write_text(versions.spark, f"{folder}/{_CONTENTS_FILE}", json.dumps(contents))
    versions.publish(folder)
