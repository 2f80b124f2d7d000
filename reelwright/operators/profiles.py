"""Build one profile per catalog title from the chart rows and trailers linked to any of its spellings.

Each source is aggregated to one row per title before joining, so join fan-out cannot inflate the metrics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.catalog import deduplicate_by_id
from reelwright.operators.incremental import deduplicate_in_load_order
from reelwright.operators.relational import skew_join, union_all

_COUNT_COLUMNS = ["n_spellings", "global_weeks", "countries", "n_videos"]


def get_trailer_views(videos: DataFrame) -> DataFrame:
    """Return ``(show_title, views)`` for each distinct video with a non-empty extracted title."""
    titled_videos = deduplicate_in_load_order(videos, "video_id").filter(
        F.col("extracted_title") != ""
    )
    return titled_videos.select(F.col("extracted_title").alias("show_title"), "views")


def count_title_mentions(sources: dict[str, DataFrame]) -> DataFrame:
    """Count rows per source and non-null title, returning ``(source, show_title, n_rows)``."""
    mentions = union_all(
        df.select(F.lit(name).alias("source"), "show_title")
        for name, df in sources.items()
    )
    return (
        mentions.dropna()
        .groupBy("source", "show_title")
        .agg(F.count("*").alias("n_rows"))
    )


def build_title_profiles(
    titles: DataFrame,
    links: DataFrame,
    chart_global: DataFrame,
    chart_countries: DataFrame,
    most_popular: DataFrame,
    videos: DataFrame,
) -> DataFrame:
    """Aggregate spellings, global hours and weeks, countries, latest all-time rank and trailer metrics per title id.

    Titles with no linked rows get 0 for counts and null for the other metrics.
    """
    title_ids = links.select("show_title", F.col("title_id").alias("id")).dropna()

    def aggregate_by_title(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            skew_join(df, title_ids, ["show_title"])
            .groupBy("id")
            .agg(*map(F.expr, agg_exprs))
        )

    weekly_hours = chart_global.groupBy("show_title", "week").agg(
        F.sum("weekly_hours_viewed").alias("hours")
    )
    countries = chart_countries.select("show_title", "country_name").distinct()
    latest_popular = most_popular.filter(
        F.col("extraction_date") == most_popular.agg(F.max("extraction_date")).scalar()
    )
    trailer_stats = videos.groupBy("show_title").agg(
        F.count("*").alias("videos"), F.sum("views").alias("views")
    )
    profiles = deduplicate_by_id(titles).select("id", "show_type", "title")
    for metrics_df in (
        title_ids.groupBy("id").agg(F.count("*").alias("n_spellings")),
        aggregate_by_title(
            weekly_hours,
            "sum(hours) AS total_hours",
            "count(DISTINCT week) AS global_weeks",
        ),
        aggregate_by_title(countries, "count(DISTINCT country_name) AS countries"),
        aggregate_by_title(latest_popular, "min(list_rank) AS all_time_rank"),
        aggregate_by_title(
            trailer_stats, "sum(videos) AS n_videos", "sum(views) AS trailer_views"
        ),
    ):
        profiles = profiles.join(metrics_df, "id", "left")
    return profiles.fillna(0, _COUNT_COLUMNS)
