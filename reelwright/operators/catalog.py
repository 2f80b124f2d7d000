"""Catalog lookups. The catalog's staging table may contain duplicate ids and titles."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import lists
from reelwright.functions.job_ids import timestamp_ntz_literal, utc_now
from reelwright.functions.parsing import finite
from reelwright.operators.relational import (
    broadcast_if_small,
    first_per_group,
    is_broadcastable,
    skew_join,
)
from reelwright.schemas import CONTENT_TYPES, SHOW_TYPES, TITLES
from reelwright.storage.scratch import materialize


def content_type(show_type: str = "show_type") -> Column:
    """Map a catalog row to ``movie`` or ``show``, or to null if it is neither a movie nor a series."""
    return F.coalesce(
        *(
            F.when(F.col(show_type) == key, value)
            for key, value in CONTENT_TYPES.items()
        )
    )


def deduplicate_by_id(titles: DataFrame) -> DataFrame:
    """Keep the earliest loaded row for each id."""
    return first_per_group(titles, ["id"], ["row_no"])


def deduplicate_stored_by_id(titles: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id`` to a stored table. If it is large with few duplicate ids, shuffle only their rows."""
    if is_broadcastable(titles):
        return deduplicate_by_id(titles)
    duplicate_ids = materialize(
        titles.groupBy(F.col("id").alias("repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not is_broadcastable(duplicate_ids):
        return deduplicate_by_id(titles)
    join_condition = F.col("id").eqNullSafe(F.col("repeated"))
    unique_rows, duplicate_rows = (
        titles.join(F.broadcast(duplicate_ids), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate_by_id(duplicate_rows))


def deduplicate_by_key(titles: DataFrame, key: str) -> DataFrame:
    """Keep the row with the lowest id for each non-null ``key``, breaking ties by load order."""
    return first_per_group(titles.filter(F.isnotnull(key)), [key], ["id", "row_no"])


def filter_by_show_type(titles: DataFrame, show_type: str | None = None) -> DataFrame:
    """Return the title picker rows for one show type, or for both by default. Duplicates are retained."""
    filtered = titles.filter(
        F.col("show_type").isin([show_type] if show_type else list(SHOW_TYPES))
    )
    return filtered.select(
        content_type().alias("content_type"), "row_no", "id", "title"
    )


def distinct_titles(titles: DataFrame) -> DataFrame:
    return titles.select("title").distinct()


def last_row_per_title(titles: DataFrame) -> DataFrame:
    """Return each title's record with the highest id and row number, along with the title's row count."""
    record = F.struct(
        "id", "row_no", "show_type", "overview", "genres", "cast_members", "directors"
    )
    last_records = (
        titles.filter(F.isnotnull("title"))
        .groupBy("title")
        .agg(F.max(record).alias("last"), F.count("*").alias("n_rows"))
    )
    return last_records.select("title", "last.*", "n_rows").drop("row_no")


def title_label() -> Column:
    """Format a title as ``Name (2021)``, omitting the release year if it is null or not finite."""
    year = F.col("release_year")
    year_suffix = F.format_string(" (%.0f)", year - year % 1)
    return F.concat("title", F.when(finite(year), year_suffix).otherwise(""))


def get_title_cards(titles: DataFrame, requested_titles: DataFrame) -> DataFrame:
    """Return the title card for each distinct ``title`` in ``requested_titles`` that exists in the catalog."""
    cards = deduplicate_by_key(titles, "title").join(
        requested_titles.select("title").distinct(), "title"
    )
    label = title_label().alias("label")
    return cards.select(
        "title",
        "id",
        label,
        "release_year",
        "genres",
        "rating",
        "overview",
        "runtime",
        "item_type",
    )


def normalized_search_prefix() -> Column:
    return F.lower(F.coalesce("search_text", F.lit("")))


def find_prefix_matches(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the catalog rows whose title starts with a request's ``search_text``, ignoring case.

    Each title is truncated to every requested prefix length, which turns the prefix match into an equi-join.
    """
    prefix = normalized_search_prefix().alias("prefix")
    searches = requests.filter(
        F.col("content_type").isin(*CONTENT_TYPES.values())
    ).select("content_type", prefix)
    prefix_lengths = searches.select(F.length("prefix").alias("length")).distinct()
    normalized_titles = filter_by_show_type(titles).withColumn(
        "lowered", F.lower("title")
    )
    candidates = normalized_titles.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.length("lowered")))
    )
    # Safe to broadcast: the number of distinct lengths is bounded by the length of the longest search.
    prefixes = candidates.join(F.broadcast(prefix_lengths), "length").withColumn(
        "prefix", F.left("lowered", "length")
    )
    return skew_join(
        prefixes, searches.distinct(), ["content_type", "prefix"], "left_semi"
    ).select("content_type", "prefix", "row_no", "id", "title")


def display_columns() -> list[Column]:
    """Return the title, cast, overview and genre name columns, formatted for display."""
    cast = lists.format_display_list("cast_members")
    genres = lists.format_display_list("genres.name", "")
    return [
        F.col("title"),
        cast.alias("cast_members"),
        F.col("overview"),
        genres.alias("genres"),
    ]


def enrich_shown_titles(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the cast, overview and genre names of every catalog row matching a request's ``shown_titles``."""
    shown_titles = requests.select(
        "request_id", F.explode(F.array_distinct("shown_titles")).alias("title")
    )
    title_details = titles.select("row_no", *display_columns())
    return skew_join(shown_titles, broadcast_if_small(title_details), ["title"]).select(
        "request_id", *title_details.columns
    )


def resolve_title_type(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request's title, ignoring case. ``status`` is ``ok`` or the failure reason."""
    join_key_column = {"lowered": F.lower("title")}
    unique_titles = deduplicate_by_key(
        titles.withColumns(join_key_column), "lowered"
    ).filter(F.col("lowered") != "")
    title_lookup = unique_titles.select(
        "lowered", F.col("id").alias("title_id"), "show_type"
    )
    status = (
        F.when(F.coalesce("title", F.lit("")) == "", "missing_title")
        .when(F.isnull("title_id"), "not_found")
        .when(F.col("show_type").isin(*SHOW_TYPES), "ok")
        .otherwise("invalid_type")
    )
    return skew_join(
        requests.select("request_id", "title").withColumns(join_key_column),
        title_lookup,
        ["lowered"],
        "left",
    ).select("request_id", status.alias("status"), "title_id", "show_type")


def build_training_view(titles: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the catalog with a ``created_at`` timestamp of ``as_of``, which defaults to the current UTC time."""
    return titles.select(
        *TITLES.names, timestamp_ntz_literal(as_of or utc_now()).alias("created_at")
    )


def serialize_list_columns(titles: DataFrame) -> DataFrame:
    """Serialize the catalog's array columns as bracketed strings, for formats that do not support arrays."""
    people_columns = {
        name: lists.format_list(name)
        for name in ("directors", "cast_members", "creators")
    }
    return titles.withColumns(
        people_columns | {"genres": lists.format_genre_list("genres")}
    )
