"""File formats and the reader and writer options each needs for a lossless round trip."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: dict[str, str] = field(default_factory=dict)
    sorted_by: str | None = None

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.options).schema(schema)

    def load(
        self,
        spark: SparkSession,
        schema: StructType,
        folders: list[str],
        partitioned_under: str | None = None,
    ) -> DataFrame:
        """Read all files under ``folders``. Return an empty DataFrame if the list is empty.

        If ``partitioned_under`` is set, the folders are partitions of one table, at any depth below that base path.
        """
        if not folders:
            return (
                spark.range(0)
                .select(F.inline(F.lit(None).cast(ArrayType(schema))))
                .limit(0)
            )
        if not partitioned_under:
            return self.reader(spark, schema).load(folders, recursiveFileLookup=True)
        df = self.reader(spark, schema).load(
            folders, basePath=partitioned_under, ignoreInvalidPartitionPaths=True
        )
        return df.select(*schema.names)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        return df.write.format(self.name).options(**self.options)


PARQUET = FileFormat("parquet")


def keyed_parquet(key: str) -> FileFormat:
    """Return a Parquet format where filters on ``key`` skip row groups by Bloom filter and pages by min/max statistics."""
    # At this false positive rate, looking up 1,000 absent keys reads about 1% of row groups.
    # Adaptive sizing picks the smallest Bloom filter that fits each row group's keys.
    column_options = {"enabled": "true", "fpp": "0.00001", "candidates.number": "12"}
    options = {f"{name}#{key}": value for name, value in column_options.items()}
    options |= {"adaptive.enabled": "true", "max.bytes": str(4 << 20)}
    return FileFormat(
        "parquet",
        {f"parquet.bloom.filter.{name}": value for name, value in options.items()},
        key,
    )


JSON_LINES = FileFormat("json", _MICROSECOND_TIMESTAMP_OPTIONS | {"mode": "FAILFAST"})

# Multiline CSV files are not splittable, so cap the records per file to keep each small enough for one task.
CSV = FileFormat(
    "csv",
    _MICROSECOND_TIMESTAMP_OPTIONS
    | {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "200000",
        "mode": "FAILFAST",
    },
)
