"""Read downloaded files into the ``chart_feed_lines`` and ``api_responses`` schemas for ``LandingZone.land``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.relational import conform_to_schema, with_row_number
from reelwright.schemas import API_RESPONSES, CHART_FEED_LINES


def read_feed_files(
    spark: SparkSession, path: str, feed: str, job_id: str
) -> DataFrame:
    """Read the data lines of one job's TSV files, numbered in file order. Each file must have a header."""
    # Use the CSV reader to skip each file's header. An unused separator and disabled quoting keep lines intact.
    lines_df = spark.read.csv(
        path, "line_text string", header=True, sep="\x1f", quote=""
    )
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered_df = with_row_number(
        lines_df.withColumn("position", sort_key), [], ["position"], "line_id"
    )
    metadata_columns = {
        "line_no": F.col("line_id"),
        "job_id": F.lit(job_id),
        "dataset": F.lit(feed),
    }
    return conform_to_schema(
        numbered_df.withColumns(metadata_columns), CHART_FEED_LINES
    )


def read_response_files(spark: SparkSession, folder: str, job_id: str) -> DataFrame:
    """Read one job's responses from ``<endpoint>/<request key>/<call>.json`` files, numbered in path order."""
    raw_df = spark.read.text(f"{folder}/*/*/*.json", wholetext=True)
    path_parts = F.split("_metadata.file_path", "/")
    responses_df = raw_df.select(
        F.lit(job_id).alias("job_id"),
        F.element_at(path_parts, -3).alias("endpoint"),
        F.element_at(path_parts, -2).alias("request_key"),
        F.convert_timezone(
            None, F.lit("UTC"), "_metadata.file_modification_time"
        ).alias("fetched_at"),
        F.col("value").alias("body"),
        "_metadata.file_path",
    )
    return conform_to_schema(
        with_row_number(responses_df, [], ["file_path"], "response_id"), API_RESPONSES
    )
