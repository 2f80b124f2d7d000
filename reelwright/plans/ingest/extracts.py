"""Queries that read, validate and land the raw downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import loading
from reelwright.operators import crawls
from reelwright.operators.relational import union_all
from reelwright.sources import catalog, datasets, videos
from reelwright.sources.datasets import Dataset
from reelwright.sources.inputs import Inputs
from reelwright.storage.warehouse import Warehouse


def _read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).read("api_responses")


def _land_and_read(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None, dataset: Dataset
) -> DataFrame:
    landing = Warehouse(spark, warehouse_dir).landing(dataset)
    landing.land(Inputs(spark, tables_dir).read(dataset.downloads))
    return landing.records()


def _read_valid_feed_rows(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None, feed: Dataset
) -> DataFrame:
    records = feed.extract(Inputs(spark, tables_dir).read(feed.downloads))
    rejected_lines = datasets.filter_rejected(records).select(
        "line_id", "job_id", "reject_reason", "rejected_text"
    )
    Warehouse(spark, warehouse_dir).set_aside(f"{feed.name}_lines", rejected_lines)
    return datasets.filter_accepted(records)


def extract_catalog(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land one snapshot of title records per catalog job and return the landed records."""
    return _land_and_read(spark, tables_dir, warehouse_dir, datasets.TITLES)


def extract_videos(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land one snapshot of trailer records per video job and return the landed records."""
    return _land_and_read(spark, tables_dir, warehouse_dir, datasets.VIDEOS)


def extract_chart_feeds(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land the three chart feeds and return their combined manifests."""
    warehouse = Warehouse(spark, warehouse_dir)
    loading.extract(warehouse, Inputs(spark, tables_dir), datasets.CHART_FEEDS)
    manifests = union_all(
        warehouse.landing(feed).manifest() for feed in datasets.CHART_FEEDS
    )
    return manifests.withColumnRenamed("rows_rejected", "bad_lines").drop("downloads")


def read_global_feed(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the global chart feed into typed rows and quarantine invalid lines."""
    return _read_valid_feed_rows(
        spark, tables_dir, warehouse_dir, datasets.CHART_GLOBAL
    )


def read_country_feed(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the country chart feed into typed rows and quarantine invalid lines."""
    return _read_valid_feed_rows(
        spark, tables_dir, warehouse_dir, datasets.CHART_COUNTRIES
    )


def read_popular_feed(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the all-time list feed, dating rows to the Tuesday of their job's week, and quarantine invalid lines."""
    return _read_valid_feed_rows(
        spark, tables_dir, warehouse_dir, datasets.MOST_POPULAR
    )


def catalog_of_crawl_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the crawled title records whose release year matches the year requested by the crawl."""
    records = datasets.filter_accepted(
        catalog.catalog_records(_read_responses(spark, tables_dir))
    )
    return catalog.filter_by_release_year(records, F.col("crawl_year"))


def video_search_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every video listing from the channel's search result pages."""
    return videos.parse_search_listings(_read_responses(spark, tables_dir))


def flatten_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the counts, text fields, publication time and duration code of each video in each job."""
    return videos.latest_video_details(_read_responses(spark, tables_dir))


def clean_video_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the show name from each video title and strip the promotional footer from the description."""
    cleaned_videos = videos.with_clean_text(flatten_videos(spark, tables_dir))
    return cleaned_videos.select(*videos.VIDEO_KEY, "extracted_title", "description")


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each video's duration code into a formatted time string and hours, minutes and seconds."""
    parsed_videos = videos.with_duration(flatten_videos(spark, tables_dir))
    return parsed_videos.select(
        *videos.VIDEO_KEY, "duration", "overall_time", "hours", "minutes", "seconds"
    )


def attach_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each video's category name, defaulting to ``Unknown``."""
    responses = _read_responses(spark, tables_dir)
    categorized_videos = videos.with_category(
        videos.latest_video_details(responses), responses
    )
    return categorized_videos.select(*videos.VIDEO_KEY, "category_id", "category")


def collect_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect up to five top-level comments per video, in source order."""
    responses = _read_responses(spark, tables_dir)
    return videos.with_comments(
        videos.latest_video_details(responses), responses
    ).select(*videos.VIDEO_KEY, "comments")


def latest_landed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each dataset's latest job, which is the one the daily load reads."""
    inputs = Inputs(spark, tables_dir)
    return union_all(
        crawls.summarize_jobs(
            dataset.job_ids(inputs.read(dataset.downloads)), dataset.name
        )
        for dataset in datasets.ALL_DATASETS
    )


def crawl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count successful, failed and unparseable API calls per job and endpoint."""
    return crawls.count_api_calls(_read_responses(spark, tables_dir))


def follow_crawl_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each catalog page's position in its pagination chain and whether the chain ends, continues or breaks there."""
    return crawls.trace_page_chains(_read_responses(spark, tables_dir))
