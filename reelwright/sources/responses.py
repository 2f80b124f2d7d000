"""Helpers for parsing the JSON bodies of raw API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.parsing import prevent_filter_pushdown
from reelwright.operators.relational import repartition_if_small
from reelwright.session import ALLOW_DUPLICATE_KEYS_CONF, apply_runtime_defaults


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``, the body parsed as a variant. It is null unless the body is exactly one complete JSON object."""
    if (
        apply_runtime_defaults(responses.sparkSession)
        .conf.get(ALLOW_DUPLICATE_KEYS_CONF)
        .lower()
        != "true"
    ):
        raise ValueError(
            f"leave {ALLOW_DUPLICATE_KEYS_CONF} unset or true, or responses that repeat a key would be lost"
        )
    # The parser ignores anything after the first value. Wrapping the body in an array forces it to parse to the end.
    parsed_array = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    trimmed_body = F.btrim("body", F.lit(" \t\r\n"))
    values = F.when(
        trimmed_body.startswith("{") & trimmed_body.endswith("}"), parsed_array
    )
    single_value = F.when(
        ~has_path("values", "$[1]"), F.try_variant_get("values", "$[0]", "variant")
    )
    parsed_df = repartition_if_small(responses).withColumn(
        "values", prevent_filter_pushdown(values)
    )
    return parsed_df.withColumn("document", single_value).drop("values")


def parse_endpoint_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Filter the responses to one endpoint and add the parsed ``document`` column."""
    return with_document(responses.filter(F.col("endpoint") == endpoint))


def has_path(document: Column | str, path: str) -> Column:
    """Check whether ``path`` exists in a variant, even if its value is a JSON null."""
    return F.try_variant_get(document, path, "variant").isNotNull()


def extract_path(path: str, schema: str) -> Column:
    """Extract ``path`` from ``document`` and cast it to ``schema``. Only fields that fail the cast become null."""
    return F.try_variant_get("document", path, schema)


def is_variant_type(value: Column | str, *type_names: str) -> Column:
    """Check whether a variant's type is in ``type_names``, e.g. ``OBJECT``, ``ARRAY``, ``STRING`` or ``VOID`` (JSON null)."""
    return F.coalesce(
        F.schema_of_variant(value).rlike(f"^({'|'.join(type_names)})"), F.lit(False)
    )


def is_nested(value: Column | str) -> Column:
    return is_variant_type(value, "OBJECT", "ARRAY")


def scalar_text(value: Column) -> Column:
    """Cast a scalar variant to a string. Objects and arrays become null."""
    return F.when(~is_nested(value), value.try_cast("string"))
