"""Parse title records from the pages of a catalog crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import parsing
from reelwright.schemas import CATALOG_RECORD, DOUBLE, LONG, TEXT, TEXTS
from reelwright.sources.responses import (
    parse_endpoint_responses,
    has_path,
    is_variant_type,
    is_nested,
    extract_path,
    scalar_text,
)

# Maps each catalog column to its JSON key in the source.
SOURCE_KEYS = {
    "id": "id",
    "item_type": "itemType",
    "show_type": "showType",
    "imdb_id": "imdbId",
    "tmdb_id": "tmdbId",
    "title": "title",
    "overview": "overview",
    "release_year": "releaseYear",
    "original_title": "originalTitle",
    "genres": "genres",
    "directors": "directors",
    "cast_members": "cast",
    "rating": "rating",
    "runtime": "runtime",
    "first_air_year": "firstAirYear",
    "last_air_year": "lastAirYear",
    "creators": "creators",
    "season_count": "seasonCount",
    "episode_count": "episodeCount",
}


def _parse_text_list(values: Column) -> Column:
    """Parse an array of strings, returning null if any element is an object or an array."""
    return F.when(~F.exists(values, is_nested), F.transform(values, scalar_text))


def _parse_genres(values: Column) -> Column:
    """Parse an array of genres, returning null if any element is neither null nor an object with scalar fields."""

    def extract_fields(genre: Column) -> dict[str, Column]:
        return {
            name: F.try_variant_get(genre, f"$.{name}", "variant")
            for name in ("id", "name")
        }

    def is_malformed(genre: Column) -> Column:
        return ~is_variant_type(genre, "OBJECT", "VOID") | F.greatest(
            *map(is_nested, extract_fields(genre).values())
        )

    def parse_genre(genre: Column) -> Column:
        string_fields = (
            scalar_text(value).alias(name)
            for name, value in extract_fields(genre).items()
        )
        return F.when(is_variant_type(genre, "OBJECT"), F.struct(*string_fields))

    return F.when(~F.exists(values, is_malformed), F.transform(values, parse_genre))


# Maps each column type to the type it is read as from JSON and its validating parser. Numbers may arrive as strings.
_PARSERS = {
    LONG: ("string", parsing.whole_number),
    DOUBLE: ("string", parsing.number),
    TEXT: ("variant", scalar_text),
    TEXTS: ("array<variant>", _parse_text_list),
    CATALOG_RECORD["genres"].dataType: ("array<variant>", _parse_genres),
}


def _shows_schema() -> str:
    fields = (
        f"`{key}`: {_PARSERS[CATALOG_RECORD[name].dataType][0]}"
        for name, key in SOURCE_KEYS.items()
    )
    return f"array<struct<{', '.join(fields)}>>"


def _parse_catalog_column(name: str) -> Column:
    _, parser = _PARSERS[CATALOG_RECORD[name].dataType]
    return parser(
        F.col("request_key" if name == "crawl_year" else f"show.{SOURCE_KEYS[name]}")
    ).alias(name)


def parse_catalog_pages(responses: DataFrame) -> DataFrame:
    """Parse catalog responses into a ``document`` column, and set ``reject_reason`` on error pages."""
    reject_reason = F.when(F.isnull("document"), "unreadable body").when(
        has_path("document", "$.message"), "source error"
    )
    return parse_endpoint_responses(responses, "catalog").withColumn(
        "reject_reason", reject_reason
    )


def catalog_records(responses: DataFrame) -> DataFrame:
    """Return one row per show on each valid page, and one row per error page with its ``reject_reason`` and body."""
    is_rejected = F.isnotnull("reject_reason")
    shows = parse_catalog_pages(responses).select(
        "job_id",
        "response_id",
        "request_key",
        "reject_reason",
        F.when(is_rejected, F.col("body")).alias("rejected_text"),
        F.posexplode_outer(
            F.when(~is_rejected, extract_path("$.shows", _shows_schema()))
        ).alias("show_pos", "show"),
    )
    columns = map(_parse_catalog_column, CATALOG_RECORD.names)
    return shows.filter(is_rejected | F.isnotnull("show_pos")).select(
        "job_id", "response_id", "show_pos", *columns, "reject_reason", "rejected_text"
    )


def filter_by_release_year(records: DataFrame, year: Column | int) -> DataFrame:
    """Keep records released in the crawl ``year``, falling back to ``first_air_year`` when ``release_year`` is null."""
    return records.filter(F.coalesce("release_year", "first_air_year") == year)
