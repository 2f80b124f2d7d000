"""Jobs that refresh the dashboard tables and title profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators import catalog, charts, matching, profiles
from reelwright.operators.relational import conform_to_schema, skew_join, union_all
from reelwright.schemas import DATE, DOUBLE, INT, LONG, TEXT, record
from reelwright.session import run_concurrently, map_concurrently
from reelwright.sources import datasets
from reelwright.sources.inputs import Inputs
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse

PANELS_SCHEMA = record(
    record(
        panel=TEXT,
        scope=TEXT,
        place=INT,
        show_title=TEXT,
        season_title=TEXT,
        title_id=LONG,
    ),
    record(extraction_date=DATE, cumulative_weeks_in_top_10=LONG),
    record(total_hours=LONG, total_views=DOUBLE, view_rate=DOUBLE, latest_week=DATE),
)


def publish(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the named report table with ``df`` and return it as read back from storage."""
    table = warehouse.table(f"reports/{name}", df.schema)
    table.replace(df)
    return table.read()


def refresh_dashboard(warehouse: Warehouse, tables: Inputs) -> DataFrame:
    """Overwrite the dashboard reports, and return the union of the three ranked reports with catalog title ids."""
    titles_df, global_chart_df, country_chart_df = map(
        tables.read, ("titles", "chart_global", "chart_countries")
    )

    def publish_panel(name: str, df: DataFrame) -> DataFrame:
        return publish(warehouse, name, df).withColumn("panel", F.lit(name))

    def publish_country_panels() -> DataFrame:
        top_titles_df = publish_panel(
            "top_country_titles",
            charts.top_country_titles(country_chart_df, global_chart_df),
        )
        publish_panel(
            "country_weekly_trend", charts.weekly_trends(top_titles_df, global_chart_df)
        )
        return top_titles_df

    *ranked_reports, _, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_panel(
            "top_ten_board",
            charts.build_leaderboard(tables.read("most_popular"), global_chart_df),
        ),
        lambda: publish_panel("top_view_rate", charts.top_view_rates(global_chart_df)),
        publish_country_panels,
        lambda: publish_panel(
            "distinct_countries", charts.list_countries(country_chart_df)
        ),
        lambda: publish_panel(
            "title_details",
            catalog.get_title_cards(
                titles_df, country_chart_df.selectExpr("show_title AS title")
            ),
        ),
    )
    column_mapping = {
        "category": "scope",
        "country_name": "scope",
        "list_rank": "place",
    }
    panels_df = union_all(
        report.withColumnsRenamed(column_mapping) for report in ranked_reports
    )
    title_ids_df = titles_df.groupBy(F.col("title").alias("show_title")).agg(
        F.min("id").alias("title_id")
    )
    return conform_to_schema(
        skew_join(panels_df, title_ids_df, ["show_title"], "left"), PANELS_SCHEMA
    )


def refresh_title_profiles(warehouse: Warehouse, tables: Inputs) -> DataFrame:
    """Overwrite the ``title_links`` and ``title_profiles`` reports, and return the profiles.

    The three charts and the loaded trailers share one link table. Unmatched title names are quarantined per source.
    """
    titles_df = tables.read("titles")
    sources = {feed.name: tables.read(feed.name) for feed in datasets.CHART_FEEDS}
    sources["videos"] = profiles.get_trailer_views(
        warehouse.stage(datasets.VIDEOS).read()
    )
    mentions_df = materialize(profiles.count_title_mentions(sources))
    links_df = publish(
        warehouse,
        "title_links",
        matching.link_titles(matching.distinct_chart_titles(mentions_df), titles_df),
    )
    unmatched_df = mentions_df.join(
        links_df.filter(F.isnull("title_id")), "show_title", "left_semi"
    )

    def quarantine_unmatched(source: str) -> int:
        return warehouse.set_aside(
            f"{source}_unlinked_names",
            unmatched_df.filter(F.col("source") == source).drop("source"),
        )

    map_concurrently(warehouse.spark, quarantine_unmatched, sources)
    return publish(
        warehouse,
        "title_profiles",
        profiles.build_title_profiles(titles_df, links_df, **sources),
    )
