"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.operators.relational import skew_join, repartition_if_small
from reelwright.storage.bundles import SaveFn, load_or_build_bundle
from reelwright.storage.scratch import materialize, scope

# Rows are keyed by id and a hash of the text, so different texts stay distinct even with null or duplicate ids.
ROW_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Enable deleting shuffle files as soon as each write finishes, unless the option is already set on the session.

    By default Spark keeps them until the next garbage collection, so a job's peak disk usage would be the sum of all
    its steps rather than that of the largest step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared scratch directory and immediately delete the upstream shuffle files."""
    _enable_shuffle_cleanup(rows.sparkSession)
    return materialize(rows)


def materialize_if_missing(
    spark: SparkSession, location: str | None, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the data at ``location``, computing and writing it first unless a previous run completed the write.

    Without a location the result is temporary, as with ``staged``. Intermediate data staged by ``compute`` is deleted
    as soon as the result is written.
    """

    def build(save: SaveFn) -> None:
        with scope(spark):
            save("rows", compute())

    _enable_shuffle_cleanup(spark)
    return load_or_build_bundle(spark, location, build)["rows"]


def materialize_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with ``staged`` and return them with a dict of the computed aggregates."""
    rows = staged(rows)
    return (
        rows,
        rows.agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
        .first()
        .asDict(),
    )


def hash_sample(
    rows: DataFrame, key: str, row_count: int, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``row_count`` rows, ordered by a hash of ``key`` that is added as ``draw``."""
    hashed = rows.withColumn("draw", F.xxhash64(key))
    return (
        hashed.filter(F.pmod("draw", F.lit(max(row_count, 1))) < sample_size)
        .orderBy("draw")
        .limit(sample_size)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, repartitioning if the table is too small for its file splits to use all cores."""
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def _version_column() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``."""
    return select_texts(docs).select("doc_id", _version_column(), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, packing all columns but ``text`` into ``others`` to avoid name collisions."""
    others = F.struct("*").dropFields("text").alias("others")
    return docs.select(
        F.col("doc_id").cast("bigint"),
        _version_column(),
        F.col("text").cast("string"),
        others,
    )


def restore_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the original ``columns`` from ``text`` and the ``others`` struct."""
    return rows.select(
        *(
            F.col("text") if name == "text" else F.col("others")[name].alias(name)
            for name in columns
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal."""
    renames = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def join_as_list(
    texts: DataFrame,
    rows: DataFrame,
    keys: list[str],
    output_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each text to the distinct ``rows`` that match its ``keys``, collected into an array of structs.

    The rows represent positions in that text, so the array is never longer than the text itself.
    """
    entry = F.struct(*(column for column in rows.columns if column not in keys))
    return null_safe_join(
        texts,
        rows.groupBy(*keys).agg(F.collect_set(entry).alias(output_col)),
        keys,
        how,
    )


def filter_shared_anchors(segments: DataFrame, is_shared: Column) -> DataFrame:
    """Keep the segments whose anchor satisfies the aggregate predicate ``is_shared``."""
    segments = staged(segments)
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("anchor")
    )
    return staged(skew_join(segments, shared_anchors, ["anchor"], "left_semi"))


def deduplicate_vectors_by_id(rows: DataFrame, key: str, vector: Column) -> DataFrame:
    """Return one ``(id, vector)`` row per non-null id, keeping the smallest non-null vector for duplicate ids."""
    vectors = rows.select(
        F.col(key).cast("bigint").alias("id"), vector.alias("vector")
    ).filter(F.isnotnull("id"))
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))
