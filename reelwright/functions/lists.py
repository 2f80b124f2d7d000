"""Conversions between arrays and their string representations in exports, requests and displays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import strip

NULL_TEXT = "NULL"


def format_list(values: Column | str) -> Column:
    """Format an array of strings as ``[a, b]``."""
    return F.concat(F.lit("["), F.array_join(values, ", ", NULL_TEXT), F.lit("]"))


def format_genre_list(genres: Column | str) -> Column:
    """A list of genres as ``[{'id': drama, 'name': Drama}]``."""

    def format_genre(genre: Column) -> Column:
        genre_id, name = (
            F.coalesce(genre[field], F.lit(NULL_TEXT)) for field in ("id", "name")
        )
        return F.when(
            genre.isNotNull(),
            F.concat(F.lit("{'id': "), genre_id, F.lit(", 'name': "), name, F.lit("}")),
        )

    return format_list(F.transform(genres, format_genre))


def strip_brackets(text: Column | str) -> Column:
    return F.btrim(text, F.lit("[]"))


def extract_genre_fields(text: Column | str, field: str) -> Column:
    """Extract the ``id`` or ``name`` values from a string produced by ``format_genre_list``."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"'{field}': (.*?)(?:, 'name': |\}})"), 1),
        NULL_TEXT,
    )


def flatten_list_text(text: Column | str, keep_keys: bool = False) -> Column:
    """Flatten a serialized list into unquoted, space-separated items. Null input returns an empty string.

    Unless ``keep_keys`` is set, an item such as ``'name': Drama`` is reduced to its value.
    """

    def clean_item(item: Column) -> Column:
        return F.btrim(
            strip(item if keep_keys else F.substring_index(item, ":", -1)), F.lit("'\"")
        )

    return F.concat_ws(" ", F.transform(F.split(strip_brackets(text), ","), clean_item))


def format_display_list(values: Column | str, default: str | None = None) -> Column:
    """Join the non-null ``values`` with commas, or return ``default`` for a null array."""
    return F.coalesce(F.array_join(values, ", "), F.lit(default))
