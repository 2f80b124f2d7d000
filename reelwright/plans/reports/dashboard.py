"""Chart dashboard reports, computed for all categories and countries by default.

A ``category``, ``country`` or ``title`` filter is pushed down, so only matching rows are computed. Their values are the
same as in the unfiltered report.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import loading, reporting
from reelwright.jobs.loading import CurrentTables
from reelwright.operators import charts
from reelwright.sources import datasets
from reelwright.sources.inputs import Inputs
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse


def _read_filtered_charts(
    tables: Inputs, country: str | None, title: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the country and global charts, filtered to the rows needed for ``country`` and ``title``."""
    chart_countries = charts.filter_by_values(
        tables.read("chart_countries"), country_name=country, show_title=title
    )
    chart_global = charts.filter_by_values(
        tables.read("chart_global"), show_title=title
    )
    return chart_countries, (
        chart_global
        if country is None
        else charts.filter_by_titles(chart_global, chart_countries)
    )


def top_ten_board(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Build the leaderboard: each category's all-time list, with each title's number of weeks on the chart."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    popular = charts.filter_by_values(inputs.read("most_popular"), category=category)
    chart_global = inputs.read("chart_global")
    return charts.build_leaderboard(
        popular,
        (
            chart_global
            if category is None
            else charts.filter_by_titles(chart_global, popular)
        ),
    )


def latest_chart_row(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Return each title's latest week on the global chart and its cumulative weeks as of that week."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return charts.latest_chart_rows(
        charts.filter_by_values(inputs.read("chart_global"), show_title=title)
    )


def chart_history_of_popular(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the global chart rows for the titles on each category's all-time list."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    popular = charts.filter_by_values(inputs.read("most_popular"), category=category)
    return charts.get_popular_title_history(inputs.read("chart_global"), popular)


def view_rate(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Compute total hours, total views and hours per view for every charted title."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    totals = charts.aggregate_viewing_totals(
        charts.filter_by_values(inputs.read("chart_global"), category=category)
    )
    return charts.compute_view_rates(totals).drop("latest_week")


def top_view_rate(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the top five titles in each category by hours per view."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return charts.top_view_rates(
        charts.filter_by_values(inputs.read("chart_global"), category=category)
    )


def distinct_countries(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distinct countries that have a chart, numbered in sort order for the country picker."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return charts.list_countries(inputs.read("chart_countries"))


def country_title_hours(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    country: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Compute global hours per country and title, weighted by how often the title charted in that country."""
    return charts.country_title_hours(
        *_read_filtered_charts(
            CurrentTables(spark, tables_dir, warehouse_dir), country, title
        )
    )


def top_country_titles(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return each country's top five titles by weighted global hours."""
    top_titles = charts.top_country_titles(
        *_read_filtered_charts(CurrentTables(spark, tables_dir, warehouse_dir), country)
    )
    return top_titles.select(
        "country_name", "place", "show_title", "total_hours", "latest_week"
    )


def country_weekly_trend(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    country: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Return the weekly global hours for each country's top five titles."""
    chart_countries, chart_global = _read_filtered_charts(
        CurrentTables(spark, tables_dir, warehouse_dir), country
    )
    top_titles = charts.filter_by_values(
        charts.top_country_titles(chart_countries, chart_global), show_title=title
    )
    return charts.weekly_trends(
        top_titles, charts.filter_by_values(chart_global, show_title=title)
    )


def dashboard_drill_down(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    country: str | None = None,
    title: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return each country's top five titles with their weekly hours and catalog cards.

    If ``category`` is given, also publish its leaderboard and top view rates as the warehouse reports
    ``selected_top_ten_board`` and ``selected_top_view_rate``, and register temp views with the same names.
    """
    tables = CurrentTables(spark, tables_dir, warehouse_dir)
    for report_fn in (top_ten_board, top_view_rate) if category is not None else ():
        name = f"selected_{report_fn.__name__}"
        report_df = report_fn(spark, tables_dir, warehouse_dir, category)
        reporting.publish(
            Warehouse(spark, warehouse_dir), name, report_df
        ).createOrReplaceTempView(name)
    top_titles = charts.filter_by_values(
        charts.top_country_titles(*_read_filtered_charts(tables, country)),
        show_title=title,
    )
    return charts.build_drill_down(
        materialize(top_titles), tables.read("chart_global"), tables.read("titles")
    )


def country_trend_same_week(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    country: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Return each title's global hours for only the weeks it appeared on each country's chart."""
    return charts.same_week_trends(
        *_read_filtered_charts(
            CurrentTables(spark, tables_dir, warehouse_dir), country, title
        )
    )


def country_hours_same_week(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Rank each country's titles by global hours, counting only the weeks they charted in that country."""
    return charts.same_week_ranking(
        *_read_filtered_charts(CurrentTables(spark, tables_dir, warehouse_dir), country)
    )


def approx_title_reach(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct countries and country-weeks in which each title has charted."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return charts.estimate_title_reach(inputs.read("chart_countries"))


def genre_weekly_hours(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate global hours by genre and week, with each genre's share of the weekly total."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return charts.genre_weekly_hours(inputs.read("chart_global"), inputs.read("titles"))


def trailer_engagement(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each title's trailer views, likes and comments, joined with its catalog id and chart hours."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    videos = datasets.filter_accepted(
        datasets.VIDEOS.extract(inputs.read("api_responses"))
    )
    return charts.trailer_engagement(
        videos, inputs.read("titles"), inputs.read("chart_global")
    )


def dashboard_after_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily load, refresh the dashboard tables from the loaded data, and return the dashboard's three rankings."""
    warehouse = Warehouse(spark, warehouse_dir)
    loading.daily_load(warehouse, Inputs(spark, tables_dir))
    return reporting.refresh_dashboard(
        warehouse, CurrentTables(spark, tables_dir, warehouse.root)
    )


def build_title_profiles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the trailers, match them and the charts to the catalog across spelling variants, and publish title profiles."""
    warehouse = Warehouse(spark, warehouse_dir)
    loading.load_all_snapshots(warehouse, Inputs(spark, tables_dir), datasets.VIDEOS)
    return reporting.refresh_title_profiles(
        warehouse, CurrentTables(spark, tables_dir, warehouse.root)
    )
