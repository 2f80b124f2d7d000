"""Definitions of the five datasets that are crawled, landed and loaded, with helpers to find their crawl jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright import schemas
from reelwright.functions.job_ids import job_order
from reelwright.schemas import INT, LONG, TEXT, record
from reelwright.sources.catalog import catalog_records
from reelwright.sources.chart_feeds import feed_records
from reelwright.sources.videos import video_records


@dataclass(frozen=True)
class Dataset:
    """Configuration for ingesting one dataset from raw downloads into its stage table.

    Attributes:
        name: name of the landing folder and of the raw and stage tables.
        downloads: input table containing the raw downloads.
        job_marker: ``(column, value)`` pair identifying the download rows that show a job crawled this dataset.
        extract: function that parses downloads into records; records with a ``reject_reason`` are quarantined.
        schema: schema of a landed record, including the lineage columns that link it to its download.
        load_key: incremental load key; a record is loaded only if its key is not already in the stage table.
        arrival_order: if set, the sort columns used to assign stage rows a ``row_no`` that continues across loads.
        other_parts: additional values of the marker column whose rows are also needed for extraction.
    """

    name: str
    downloads: str
    job_marker: tuple[str, str]
    extract: Callable[[DataFrame], DataFrame]
    schema: StructType
    load_key: str
    arrival_order: tuple[str, ...] = ()
    other_parts: tuple[str, ...] = ()

    @property
    def periodic(self) -> bool:
        """Whether the load key is a date, so that all rows for a date are loaded together."""
        return self.schema[self.load_key].dataType == schemas.DATE

    @property
    def stage_schema(self) -> StructType:
        return (
            record(record(row_no=LONG), self.schema)
            if self.arrival_order
            else self.schema
        )

    def job_ids(self, downloads: DataFrame) -> DataFrame:
        """Return the distinct IDs of the jobs that crawled this dataset, including invalid IDs."""
        column, value = self.job_marker
        return downloads.filter(F.col(column) == value).select("job_id").distinct()

    def own_rows(self, downloads: DataFrame) -> DataFrame:
        """Filter ``downloads`` to the rows this dataset is extracted from."""
        column, value = self.job_marker
        return downloads.filter(F.col(column).isin(value, *self.other_parts))

    def job_sizes(self, downloads: DataFrame) -> DataFrame:
        """Count this dataset's downloads so far for each job in ``job_ids``. Supports streaming input."""
        column, value = self.job_marker
        by_job = self.own_rows(downloads).groupBy("job_id")
        counts_df = by_job.agg(
            F.count("*").alias("downloads"),
            F.bool_or(F.col(column) == value).alias("crawled"),
        )
        return counts_df.filter("crawled").drop("crawled")

    def newest_download(self, downloads: DataFrame) -> DataFrame:
        """Return the rows of the latest valid job, or no rows if there is none. The filter is pushed down to the scan."""
        latest_job_id = (
            self.job_ids(downloads).agg(F.max_by("job_id", job_order())).first()[0]
        )
        return downloads.filter(F.col("job_id") == F.lit(latest_job_id))


def _make_feed_dataset(
    name: str, feed_schema: StructType, period_column: str
) -> Dataset:
    schema = record(record(line_id=LONG, job_id=TEXT), feed_schema)
    return Dataset(
        name,
        "chart_feed_lines",
        ("dataset", name),
        partial(feed_records, feed=name),
        schema,
        period_column,
    )


TITLES = Dataset(
    name="titles",
    downloads="api_responses",
    job_marker=("endpoint", "catalog"),
    extract=catalog_records,
    schema=record(
        record(job_id=TEXT, response_id=LONG, show_pos=INT), schemas.CATALOG_RECORD
    ),
    load_key="id",
    arrival_order=("response_id", "show_pos"),
)
VIDEOS = Dataset(
    name="videos",
    downloads="api_responses",
    job_marker=("endpoint", "video_search"),
    extract=video_records,
    schema=record(record(job_id=TEXT), schemas.VIDEOS),
    load_key="video_id",
    other_parts=("video_details", "video_category", "video_comments"),
)
CHART_GLOBAL = _make_feed_dataset("chart_global", schemas.CHART_GLOBAL, "week")
CHART_COUNTRIES = _make_feed_dataset("chart_countries", schemas.CHART_COUNTRIES, "week")
MOST_POPULAR = _make_feed_dataset(
    "most_popular", schemas.MOST_POPULAR, "extraction_date"
)

CHART_FEEDS = (CHART_GLOBAL, CHART_COUNTRIES, MOST_POPULAR)
ALL_DATASETS = (TITLES, VIDEOS, *CHART_FEEDS)


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the extracted records that passed validation."""
    return records.filter(F.isnull("reject_reason")).drop(
        "reject_reason", "rejected_text"
    )


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the extracted records that failed validation."""
    return records.filter(F.isnotnull("reject_reason"))
