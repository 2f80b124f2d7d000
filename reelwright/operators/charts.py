"""Reports built from the weekly charts.

Each report covers all categories or countries; filter the input to select one. The charts are joined on the
exact title, a heavily duplicated key for popular series, so both sides are aggregated before any join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.catalog import deduplicate_by_key, title_label
from reelwright.operators.incremental import deduplicate_in_load_order
from reelwright.operators.relational import (
    broadcast_if_small,
    with_row_number,
    skew_join,
    top_n_per_group,
)
from reelwright.schemas import CHART_GLOBAL
from reelwright.storage.scratch import materialize

LEADERBOARD_CATEGORIES = (
    "TV (English)",
    "TV (Non-English)",
    "Films (English)",
    "Films (Non-English)",
)
UNKNOWN_GENRE = "unknown"
WEEKS_CHARTED_COLUMN = "cumulative_weeks_in_top_10"
COUNTRY_TITLE_KEY = ["country_name", "show_title"]


def _order_by_hours_desc() -> list:
    return [F.desc_nulls_last("total_hours"), "show_title"]


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply equality filters that can be pushed down to the scan. Filters set to ``None`` are skipped."""
    for column, value in filters.items():
        df = df if value is None else df.filter(F.col(column) == value)
    return df


def filter_by_titles(chart: DataFrame, selected_titles: DataFrame) -> DataFrame:
    """Filter a stored ``chart`` to ``selected_titles``, so that reports do not process any other titles."""
    titles = broadcast_if_small(
        materialize(selected_titles.select("show_title").distinct())
    )
    return skew_join(chart, titles, ["show_title"], "left_semi")


def aggregate_viewing_totals(chart_global: DataFrame) -> DataFrame:
    """Compute total hours, total views and the latest week per category and title. Supports streaming input."""
    views = F.nanvl("weekly_views", F.lit(None))
    return (
        chart_global.filter(F.isnotnull("category"))
        .groupBy("category", "show_title")
        .agg(
            F.sum("weekly_hours_viewed").alias("total_hours"),
            F.sum(views).alias("total_views"),
            F.max("week").alias("latest_week"),
        )
    )


def compute_view_rates(totals: DataFrame) -> DataFrame:
    """Compute hours per view for the ``aggregate_viewing_totals`` rows with a positive view count."""
    view_rate = F.try_divide("total_hours", "total_views").alias("view_rate")
    return totals.filter(F.col("total_views") > 0).select(
        "category", "show_title", "total_hours", "total_views", view_rate, "latest_week"
    )


def top_view_rates(chart_global: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` titles in each category by hours per view."""
    order_by = [
        F.desc_nulls_last(F.round("view_rate", 9)),
        F.asc_nulls_last("show_title"),
    ]
    top_titles = top_n_per_group(
        compute_view_rates(aggregate_viewing_totals(chart_global)),
        ["category"],
        order_by,
        n,
    )
    return top_titles.select(
        "category", "place", "show_title", "total_hours", "total_views", "view_rate"
    )


def latest_chart_rows(chart_global: DataFrame) -> DataFrame:
    """Return each title's latest chart week and the highest cumulative week count among its seasons that week."""
    latest = F.max(F.struct("week", WEEKS_CHARTED_COLUMN)).alias("latest")
    rows_with_title = chart_global.filter(F.isnotnull("show_title"))
    return (
        rows_with_title.groupBy("show_title")
        .agg(latest)
        .select("show_title", "latest.*")
    )


def get_popular_title_history(
    chart_global: DataFrame, most_popular: DataFrame
) -> DataFrame:
    """Return the chart rows for the titles on each category's all-time list."""
    popular_titles = (
        most_popular.select(F.col("category").alias("list_category"), "show_title")
        .dropna()
        .distinct()
    )
    return skew_join(chart_global, popular_titles, ["show_title"]).select(
        "list_category", *CHART_GLOBAL.names
    )


def build_leaderboard(
    most_popular: DataFrame, chart_global: DataFrame, snapshot: date | None = None
) -> DataFrame:
    """Return the all-time lists with each title's weeks on the chart, optionally filtered to one ``snapshot``."""
    popular_titles = most_popular.filter(
        F.col("category").isin(*LEADERBOARD_CATEGORIES)
    )
    if snapshot:
        popular_titles = popular_titles.filter(F.col("extraction_date") == snapshot)
    return skew_join(
        popular_titles, latest_chart_rows(chart_global), ["show_title"], "left"
    ).select(
        "extraction_date",
        "category",
        "list_rank",
        "show_title",
        F.when(F.col("category").startswith("TV"), F.col("season_title")).alias(
            "season_title"
        ),
        F.coalesce(WEEKS_CHARTED_COLUMN, F.lit(1)).alias(WEEKS_CHARTED_COLUMN),
    )


def country_title_hours(
    chart_countries: DataFrame, chart_global: DataFrame
) -> DataFrame:
    """Multiply each title's global hours by its row count on each country's chart."""
    by_country_title = chart_countries.dropna(subset=COUNTRY_TITLE_KEY).groupBy(
        *COUNTRY_TITLE_KEY
    )
    global_totals = chart_global.groupBy("show_title").agg(
        F.sum("weekly_hours_viewed").alias("hours"), F.max("week").alias("latest_week")
    )
    return skew_join(
        by_country_title.agg(F.count("*").alias("country_rows")),
        global_totals,
        ["show_title"],
    ).select(
        *COUNTRY_TITLE_KEY,
        "country_rows",
        (F.col("country_rows") * F.col("hours")).alias("total_hours"),
        "latest_week",
    )


def top_country_titles(
    chart_countries: DataFrame, chart_global: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` rows of ``country_title_hours`` per country, by total hours."""
    return top_n_per_group(
        country_title_hours(chart_countries, chart_global),
        ["country_name"],
        _order_by_hours_desc(),
        n,
    )


def weekly_trends(country_titles: DataFrame, chart_global: DataFrame) -> DataFrame:
    """Break rows of ``country_title_hours`` down into weekly hours.

    Joining the two charts on title alone would duplicate each data point; ``copies`` holds that count instead.
    """
    point_counts = chart_global.groupBy(
        "show_title", "week", "weekly_hours_viewed"
    ).count()
    return skew_join(country_titles, point_counts, ["show_title"]).select(
        *COUNTRY_TITLE_KEY,
        "week",
        "weekly_hours_viewed",
        (F.col("count") * F.col("country_rows")).alias("copies"),
    )


def build_drill_down(
    top_titles: DataFrame, chart_global: DataFrame, titles: DataFrame
) -> DataFrame:
    """Enrich materialized ``top_country_titles`` rows with weekly hours and, where available, the catalog title card.

    A trend is the same in every country, so it is aggregated once per title, with one point per distinct (week, hours).
    """
    points = F.sort_array(
        F.collect_set(
            F.struct("week", F.isnull("weekly_hours_viewed"), "weekly_hours_viewed")
        )
    )
    trends = (
        filter_by_titles(chart_global, top_titles)
        .groupBy("show_title")
        .agg(points.alias("points"))
    )
    records = deduplicate_by_key(
        filter_by_titles(titles.withColumn("show_title", F.col("title")), top_titles),
        "show_title",
    )
    cards = records.withColumns({"title_id": F.col("id"), "label": title_label()})
    return skew_join(
        skew_join(top_titles, trends, ["show_title"]), cards, ["show_title"], "left"
    ).selectExpr(
        *("country_name", "place", "show_title", "total_hours"),
        *("points.week AS trend_weeks", "points.weekly_hours_viewed AS trend_hours"),
        *("title_id", "label", "genres", "rating", "overview", "runtime", "item_type"),
    )


def same_week_trends(chart_countries: DataFrame, chart_global: DataFrame) -> DataFrame:
    """Return each title's global hours, summed across seasons, for every week it was on a country's chart."""
    country_weeks = (
        chart_countries.select(*COUNTRY_TITLE_KEY, "week").dropna().distinct()
    )
    weekly_hours = chart_global.groupBy("show_title", "week").agg(
        F.sum("weekly_hours_viewed").alias("weekly_hours_viewed")
    )
    return skew_join(country_weeks, weekly_hours, ["show_title", "week"]).select(
        *COUNTRY_TITLE_KEY, "week", "weekly_hours_viewed"
    )


def same_week_ranking(chart_countries: DataFrame, chart_global: DataFrame) -> DataFrame:
    """Rank all titles within each country by their total ``same_week_trends`` hours."""
    totals = (
        same_week_trends(chart_countries, chart_global)
        .groupBy(*COUNTRY_TITLE_KEY)
        .agg(
            F.sum("weekly_hours_viewed").alias("total_hours"),
            F.count("*").alias("n_weeks"),
            F.max("week").alias("latest_week"),
        )
    )
    return with_row_number(totals, ["country_name"], _order_by_hours_desc()).withColumn(
        "place", F.col("place").cast("int")
    )


def list_countries(chart_countries: DataFrame) -> DataFrame:
    """Return the distinct countries, numbered in alphabetical order."""
    return with_row_number(
        chart_countries.select("country_name").distinct(),
        [],
        [F.asc_nulls_last("country_name")],
    )


def estimate_title_reach(chart_countries: DataFrame) -> DataFrame:
    """Estimate the number of distinct countries and country-weeks per title in a single pass.

    The theta sketch retains the 4,096 lowest hashes: it is exact up to that cardinality, has about 1.6% error
    above it, and is unaffected by row order or duplicates.
    """

    def approx_distinct_count(*columns: str):
        return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*columns), 12))

    return (
        chart_countries.dropna(subset=COUNTRY_TITLE_KEY)
        .groupBy("show_title")
        .agg(
            F.count("*").alias("chart_rows"),
            approx_distinct_count("country_name").alias("countries"),
            approx_distinct_count("country_name", "week").alias("country_weeks"),
        )
    )


def genre_weekly_hours(chart_global: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregate hours by week and genre. A title's hours count in full toward each of its genres."""
    hours_sum = F.sum(F.coalesce("weekly_hours_viewed", F.lit(0)))
    genre_ids = F.array_distinct(F.array_compact("genres.id")).alias("genre_ids")
    title_genres = deduplicate_by_key(titles, "title").select(
        F.col("title").alias("show_title"), genre_ids
    )
    weekly_title_hours = chart_global.groupBy("week", "show_title").agg(
        hours_sum.alias("hours")
    )
    genre_ids_or_unknown = F.when(
        F.array_size("genre_ids") > 0, F.col("genre_ids")
    ).otherwise(F.array(F.lit(UNKNOWN_GENRE)))
    genre_totals = (
        skew_join(weekly_title_hours, title_genres, ["show_title"], "left")
        .withColumn("genre_id", F.explode(genre_ids_or_unknown))
        .groupBy("week", "genre_id")
        .agg(
            F.sum("hours").alias("total_hours"), F.count("show_title").alias("n_titles")
        )
    )
    weekly_totals = chart_global.groupBy("week").agg(hours_sum.alias("week_hours"))
    hours_share = F.try_divide("total_hours", "week_hours")
    return (
        genre_totals.join(weekly_totals, "week")
        .withColumn("hours_share", hours_share)
        .drop("week_hours")
    )


def trailer_engagement(
    videos: DataFrame, titles: DataFrame, chart_global: DataFrame
) -> DataFrame:
    """Aggregate engagement per title over deduplicated trailer videos, and join the catalog id and chart hours."""
    videos_with_title = deduplicate_in_load_order(videos, "video_id").filter(
        F.col("extracted_title") != ""
    )
    trailer_totals = videos_with_title.groupBy("extracted_title").agg(
        F.count("*").alias("n_videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comments_count").alias("total_comments"),
    )
    title_ids = titles.groupBy(F.col("title").alias("extracted_title")).agg(
        F.min("id").alias("title_id")
    )
    chart_totals = chart_global.groupBy(
        F.col("show_title").alias("extracted_title")
    ).agg(
        F.sum("weekly_hours_viewed").alias("chart_hours"),
        F.count_distinct("week").alias("chart_weeks"),
    )
    joined = trailer_totals.join(title_ids, "extracted_title", "left").join(
        chart_totals, "extracted_title", "left"
    )
    return joined.fillna({"chart_weeks": 0})
