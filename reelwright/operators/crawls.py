"""Completeness checks that keep a partial crawl from being treated as successful."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.job_ids import is_valid_job, job_order
from reelwright.operators.graphs import shortest_hops_by_doubling
from reelwright.operators.relational import skew_join
from reelwright.sources.catalog import parse_catalog_pages
from reelwright.sources.responses import has_path, extract_path, with_document
from reelwright.storage.scratch import materialize


def summarize_jobs(job_ids: DataFrame, dataset: str) -> DataFrame:
    """Summarize distinct ``job_ids`` in one row: the latest valid job id and the counts of valid and ignored jobs."""
    return job_ids.agg(
        F.lit(dataset).alias("dataset"),
        F.max_by("job_id", job_order()).alias("job_id"),
        F.count_if(is_valid_job()).alias("valid_jobs"),
        F.count_if(~is_valid_job()).alias("ignored_jobs"),
    )


def count_api_calls(responses: DataFrame) -> DataFrame:
    """Count total, unparseable, failed and empty API calls, and the records returned, per job and endpoint."""
    is_error = has_path("document", "$.message") | has_path("document", "$.error")
    records = F.when(
        F.col("endpoint") == "catalog", extract_path("$.shows", "array<variant>")
    ).otherwise(extract_path("$.items", "array<variant>"))
    record_count = F.when(
        F.isnotnull("document") & ~F.col("failed"),
        F.coalesce(F.array_size(records), F.lit(0)),
    )
    calls = (
        with_document(responses)
        .withColumn("failed", is_error)
        .withColumn("n_records", record_count)
    )
    return calls.groupBy("job_id", "endpoint").agg(
        F.count("*").alias("calls"),
        F.count_if(F.isnull("document")).alias("unreadable"),
        F.count_if("failed").alias("errors"),
        F.count_if(F.col("n_records") == 0).alias("empty_calls"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("records"),
    )


def trace_page_chains(responses: DataFrame) -> DataFrame:
    """Number each catalog page by its distance from a first page, and classify its pagination outcome.

    A job's cursors are modeled as graph nodes and each valid page as an edge, so retries that share a
    cursor are never joined to each other.
    """

    def cursor_node(cursor):
        return F.struct("job_id", cursor.alias("cursor"))

    next_cursor = F.when(
        F.isnull("reject_reason"), extract_path("$.nextCursor", "string")
    )
    pages = materialize(
        parse_catalog_pages(responses).select(
            "response_id",
            "job_id",
            "reject_reason",
            cursor_node(F.coalesce("page_cursor", F.lit(""))).alias("source"),
            F.when(next_cursor != "", cursor_node(next_cursor)).alias("target"),
        )
    )
    fetched_cursors = pages.select(
        F.col("source").alias("target"), F.lit(True).alias("fetched")
    ).distinct()
    linked_pages = skew_join(pages, fetched_cursors, ["target"], "left")
    first_pages = (
        pages.filter(F.col("source.cursor") == "")
        .select(F.col("source").alias("node"))
        .distinct()
    )
    hops = shortest_hops_by_doubling(
        linked_pages.filter("fetched").select("source", "target"), first_pages
    )
    outcome = (
        F.when(F.isnotnull("reject_reason"), "error")
        .when(F.isnull("target"), "last")
        .when(F.col("fetched"), "continued")
        .otherwise("broken")
    )
    return skew_join(
        linked_pages, hops.withColumnRenamed("node", "source"), ["source"], "left"
    ).select(
        "response_id",
        "job_id",
        (F.col("hops") + 1).cast("int").alias("page_no"),
        outcome.alias("outcome"),
    )
