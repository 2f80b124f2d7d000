"""Catalog title lookups for pickers, cards, requests and charts."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs.loading import CurrentTables
from reelwright.operators import catalog, charts, matching


def _read_titles_and_requests(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None
) -> list[DataFrame]:
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return [inputs.read("titles"), inputs.read("rec_requests")]


def list_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the entries for the movie and series pickers, including duplicates."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return catalog.filter_by_show_type(inputs.read("titles"))


def distinct_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distinct catalog titles, including null if present."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return catalog.distinct_titles(inputs.read("titles"))


def last_row_per_title(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the last record and the row count for each distinct title."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return catalog.last_row_per_title(inputs.read("titles"))


def title_details(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Return the catalog card and display label for each title on the country charts, optionally filtered by ``title``."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    chart_titles = inputs.read("chart_countries").withColumnRenamed(
        "show_title", "title"
    )
    return catalog.get_title_cards(
        *(
            charts.filter_by_values(df, title=title)
            for df in (inputs.read("titles"), chart_titles)
        )
    )


def search_title_prefix(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each distinct search text and content type, return the titles of that type that start with the text."""
    return catalog.find_prefix_matches(
        *_read_titles_and_requests(spark, tables_dir, warehouse_dir)
    )


def enrich_shown_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each request's shown titles with cast, overview and formatted genres."""
    return catalog.enrich_shown_titles(
        *_read_titles_and_requests(spark, tables_dir, warehouse_dir)
    )


def resolve_title_type(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Determine whether each request's title is in the catalog, and whether it is a movie or a series."""
    return catalog.resolve_title_type(
        *_read_titles_and_requests(spark, tables_dir, warehouse_dir)
    )


def match_chart_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each chart title to a catalog id, ignoring differences in case, whitespace and punctuation."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    chart_titles = matching.distinct_chart_titles(
        *map(inputs.read, ("chart_global", "chart_countries", "most_popular"))
    )
    return matching.match_titles(chart_titles, inputs.read("titles"))


def fuzzy_match_chart_titles(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each unmatched chart title, return the closest catalog title within an edit distance of two."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    titles = inputs.read("titles")
    return matching.fuzzy_match_titles(
        match_chart_titles(spark, tables_dir, warehouse_dir), titles
    )
