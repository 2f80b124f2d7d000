"""Build trailer records from the search, details, category and comment responses of a video crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import parsing, text
from reelwright.operators.relational import first_per_group, skew_join
from reelwright.schemas import VIDEOS
from reelwright.sources.responses import (
    parse_endpoint_responses,
    is_variant_type,
    extract_path,
    scalar_text,
)

# Element schema of `items` for each endpoint. Text fields are read as variants so that their type can be checked.
ITEM_SCHEMAS = {
    "video_search": "struct<id: struct<videoId: variant>>",
    "video_details": """struct<
        statistics: struct<viewCount: string, likeCount: string, favoriteCount: string, commentCount: string>,
        snippet: struct<
            title: variant, description: variant, publishedAt: string, categoryId: variant,
            thumbnails: struct<default: struct<url: variant>>>,
        contentDetails: struct<duration: variant>>""",
    "video_category": "struct<snippet: struct<title: variant>>",
    "video_comments": "struct<snippet: struct<topLevelComment: struct<snippet: struct<textDisplay: variant>>>>",
}

VIDEO_KEY = ["job_id", "video_id"]
UNKNOWN_CATEGORY = "Unknown"


def _non_empty_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the endpoint's responses that contain at least one item."""
    items = parsing.prevent_filter_pushdown(
        extract_path("$.items", f"array<{ITEM_SCHEMAS[endpoint]}>")
    )
    parsed_df = parse_endpoint_responses(responses, endpoint).select(
        "job_id", "response_id", "request_key", "fetched_at", items.alias("items")
    )
    return parsed_df.filter(F.array_size("items") > 0)


def _keep_latest_attempt(df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_group(df, keys, [F.desc("response_id")]).drop("response_id")


def parse_search_listings(responses: DataFrame) -> DataFrame:
    """Return one row per video listing on each search page. Playlists and channels are skipped."""
    video_ids = F.transform(
        "items.id.videoId",
        lambda value: F.when(
            is_variant_type(value, "STRING"), value.try_cast("string")
        ),
    )
    exploded_ids = F.posexplode(video_ids).alias("item_pos", "video_id")
    return (
        _non_empty_responses(responses, "video_search")
        .select("job_id", "response_id", exploded_ids)
        .filter(F.col("video_id") != "")
    )


def _item_text(path: str, alias: str) -> Column:
    return scalar_text(F.col(f"item.{path}")).alias(alias)


def parse_detail_responses(responses: DataFrame) -> DataFrame:
    """Parse every valid details response, including retries, into typed columns. Supports streaming input."""
    valid_df = _non_empty_responses(
        responses.filter(F.isnotnull("request_key")), "video_details"
    )
    return valid_df.withColumn("item", F.get("items", 0)).select(
        "job_id",
        F.col("request_key").alias("video_id"),
        "response_id",
        "fetched_at",
        parsing.whole_number("item.statistics.viewCount").alias("views"),
        parsing.whole_number("item.statistics.likeCount").alias("likes"),
        parsing.whole_number("item.statistics.favoriteCount").alias("favorites"),
        parsing.whole_number("item.statistics.commentCount").alias("comments_count"),
        _item_text("snippet.title", "title"),
        _item_text("snippet.description", "description"),
        _item_text("snippet.categoryId", "category_id"),
        _item_text("snippet.thumbnails.default.url", "thumbnail_url"),
        _item_text("contentDetails.duration", "duration"),
        parsing.utc_time("item.snippet.publishedAt").alias("published_at"),
    )


def latest_video_details(responses: DataFrame) -> DataFrame:
    """Return the latest valid details for each job and video."""
    return _keep_latest_attempt(
        parse_detail_responses(responses).drop("fetched_at"), VIDEO_KEY
    )


def with_clean_text(details: DataFrame) -> DataFrame:
    """Add ``extracted_title`` and strip the footer from ``description``."""
    return details.withColumns(
        {
            "extracted_title": text.show_name("title"),
            "description": text.cut_footer("description"),
        }
    )


def with_duration(details: DataFrame) -> DataFrame:
    """Add ``overall_time``, ``hours``, ``minutes`` and ``seconds``."""
    return details.withColumns(parsing.parse_duration("duration"))


def with_category(details: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``category`` by looking up the video's category ID in the responses of the same job."""
    join_keys = ["job_id", "category_id"]
    categories_df = _non_empty_responses(responses, "video_category").select(
        "job_id",
        F.col("request_key").alias("category_id"),
        "response_id",
        scalar_text(F.get("items.snippet.title", 0)).alias("category"),
    )
    joined_df = skew_join(
        details, _keep_latest_attempt(categories_df, join_keys), join_keys, "left"
    )
    return joined_df.fillna({"category": UNKNOWN_CATEGORY})


def with_comments(
    details: DataFrame, responses: DataFrame, max_threads: int = 5
) -> DataFrame:
    """Add ``comments``, the text of the first ``max_threads`` threads. It is empty unless ``comments_count`` is positive."""
    first_comments = F.slice(
        "items.snippet.topLevelComment.snippet.textDisplay", 1, max_threads
    )
    comment_texts = F.array_compact(F.transform(first_comments, scalar_text))
    threads_df = _non_empty_responses(responses, "video_comments").select(
        "job_id",
        F.col("request_key").alias("video_id"),
        "response_id",
        comment_texts.alias("comments"),
    )
    comments = F.coalesce(
        F.when(F.col("comments_count") > 0, F.col("comments")), F.array()
    )
    return details.join(
        _keep_latest_attempt(threads_df, VIDEO_KEY), VIDEO_KEY, "left"
    ).withColumn("comments", comments)


def video_records(responses: DataFrame) -> DataFrame:
    """Build one enriched record per search listing, setting ``reject_reason`` if the job has no details for the video."""
    details = with_category(
        with_comments(latest_video_details(responses), responses), responses
    )
    details = with_duration(with_clean_text(details)).withColumn("found", F.lit(True))
    return skew_join(
        parse_search_listings(responses), details, VIDEO_KEY, "left"
    ).select(
        "job_id",
        *VIDEOS.names,
        F.when(F.isnull("found"), "no usable details").alias("reject_reason"),
    )
