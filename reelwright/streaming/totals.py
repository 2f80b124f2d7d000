"""Streaming aggregates, maintained in Spark's state store and upserted into keyed tables.

There is no watermark because late data is always accepted; the state is one small row per title or video.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators import charts
from reelwright.sources.videos import parse_detail_responses
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse
from reelwright.streaming.runner import run_available_now


def _upsert_aggregates(
    warehouse: Warehouse, name: str, aggregates_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Upsert the groups changed by each micro-batch and return the full table."""
    table = warehouse.keyed_table(f"totals/{name}", aggregates_df.schema, key_columns)
    run_available_now(
        warehouse,
        name,
        aggregates_df,
        lambda updates_df, _batch_id: table.upsert(materialize(updates_df)),
        "update",
    )
    return table.read()


def track_view_rates(warehouse: Warehouse, chart_global: DataFrame) -> DataFrame:
    """Update and return each title's hours, views and hours per view from a stream of chart rows."""
    totals_df = _upsert_aggregates(
        warehouse,
        "viewing_totals",
        charts.aggregate_viewing_totals(chart_global),
        ["category", "show_title"],
    )
    return charts.compute_view_rates(totals_df)


def track_video_stats(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Update and return each video's latest counts and views gained since its first reading, from a response stream."""
    reading = F.struct("fetched_at", "response_id", "views", "likes", "comments_count")
    first_last_df = (
        parse_detail_responses(responses)
        .groupBy("video_id")
        .agg(
            F.count("*").alias("readings"),
            F.min(reading).alias("first"),
            F.max(reading).alias("last"),
        )
    )
    views_gained = F.try_subtract("last.views", "first.views").alias("views_gained")
    stats_df = first_last_df.select(
        "video_id", "readings", "last.*", views_gained
    ).drop("response_id")
    return _upsert_aggregates(warehouse, "video_stats", stats_df, ["video_id"])
