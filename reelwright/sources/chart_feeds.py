"""Parse the lines of the three tab-separated chart feeds into typed rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright import schemas
from reelwright.functions import parsing
from reelwright.functions.job_ids import snapshot_tuesday
from reelwright.operators.relational import repartition_if_small

# Line schema for each feed.
FEED_SCHEMAS = {
    "chart_global": schemas.CHART_GLOBAL,
    "chart_countries": schemas.CHART_COUNTRIES,
    "most_popular": schemas.POPULAR_FEED,
}

# Strings the feeds use to represent null.
NULL_MARKERS = ("", "N/A")

_PARSERS = {
    schemas.DATE: parsing.day,
    schemas.INT: partial(parsing.whole_number, kind="int"),
    schemas.LONG: parsing.whole_number,
    schemas.DOUBLE: parsing.plain_decimal,
    schemas.BOOLEAN: parsing.boolean,
}


def _field_value(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(is_quoted, unquoted).otherwise(field)
    return F.when(~value.isin(*NULL_MARKERS), value)


def feed_records(lines: DataFrame, feed: str) -> DataFrame:
    """Parse each data line of ``feed`` into a row. Invalid lines get a ``reject_reason`` and retain their raw text.

    The all-time feed has no date column, so its ``extraction_date`` is set to the Tuesday of the job's week.
    """
    schema = FEED_SCHEMAS[feed]
    data_df = lines.filter(
        (F.col("dataset") == feed)
        & (F.col("line_no") != 0)
        & (F.col("line_text") != "")
    )
    fields = F.transform(F.split("line_text", "\t"), _field_value)
    split_df = repartition_if_small(data_df).withColumn(
        "fields", parsing.prevent_filter_pushdown(fields)
    )

    columns = {}
    reason = F.when(F.size("fields") != len(schema), "wrong field count")
    for index, field in enumerate(schema):
        columns[field.name] = raw_value = F.get("fields", index)
        if field.dataType in _PARSERS:
            columns[field.name] = _PARSERS[field.dataType](raw_value)
            reason = reason.when(
                F.isnotnull(raw_value) & F.isnull(field.name), f"bad {field.name}"
            )
    if "week" in schema.names:
        reason = reason.when(F.isnull("week"), "missing week")
    else:
        columns["extraction_date"] = snapshot_tuesday()
        reason = reason.when(F.isnull("extraction_date"), "job id names no day")

    validated_df = split_df.withColumns(columns).withColumn(
        "reject_reason", parsing.prevent_filter_pushdown(reason)
    )
    rejected_text = F.when(F.isnotnull("reject_reason"), F.col("line_text")).alias(
        "rejected_text"
    )
    return validated_df.select(
        "line_id", "job_id", *columns, "reject_reason", rejected_text
    )
