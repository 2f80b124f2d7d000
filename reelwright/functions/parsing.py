"""Strict parsers for numbers, dates and durations. Malformed input returns null instead of raising an error.

Spark's built-in casts are too lenient for validation: they trim whitespace and accept ``2024``, ``yes`` or ``1d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?\d+(?=(?:\.0+)?\z)"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?\z"
_DURATION_PATTERN = (
    r"\AP(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
)


def _extract_match(text: Column | str, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(pattern))


def finite(number: Column | str) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def whole_number(text: Column | str, kind: str = "bigint") -> Column:
    """Parse a base-10 integer that fits in the data type ``kind``."""
    return _extract_match(text, _INTEGER_PATTERN).try_cast(kind)


def plain_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number with no exponent."""
    value = _extract_match(text, rf"\A{_DECIMAL_PATTERN}\z").try_cast("double")
    return F.when(finite(value), value)


def number(text: Column | str) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces."""
    value = _extract_match(
        text, rf"\A *{_DECIMAL_PATTERN}(?:[eE][+-]?\d+)? *\z"
    ).try_cast("double")
    return F.when(finite(value), value)


def boolean(text: Column | str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _extract_match(text, r"(?i)\A(?:true|false)\z").try_cast("boolean")


def day(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _extract_match(text, rf"\A{_DATE_PATTERN}\z").try_cast("date")


def utc_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp into a ``timestamp_ntz`` in UTC, independent of the session time zone."""
    local_time, offset = (
        F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.convert_timezone(
        F.coalesce(offset, F.lit("Z")),
        F.lit("UTC"),
        local_time.try_cast("timestamp_ntz"),
    )


def parse_duration(duration: Column | str) -> dict[str, Column]:
    """Parse an ISO 8601 duration such as ``P1DT2H3M4S`` into an ``HH:MM:SS`` string, hours, minutes and seconds.

    Days are converted to 24 hours each, but other units are not normalized: ``PT90M`` becomes ``00:90:00``.
    """
    is_valid = F.regexp_like(duration, F.lit(_DURATION_PATTERN))
    days, hours, minutes, seconds = (
        F.concat(F.lit("0"), F.regexp_extract(duration, _DURATION_PATTERN, group)).cast(
            "bigint"
        )
        for group in (1, 2, 3, 4)
    )
    parts = {"hours": days * 24 + hours, "minutes": minutes, "seconds": seconds}
    parts = {"overall_time": F.format_string("%02d:%02d:%02d", *parts.values())} | parts
    return {name: F.when(is_valid, part) for name, part in parts.items()}


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` in an optimization barrier so that downstream filters use the computed column.

    Otherwise, predicate pushdown inlines the expression behind each column that a filter references,
    which would parse the same text again for every reference.
    """
    return F.explode(F.array(value))
