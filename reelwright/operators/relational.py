"""Relational operators that are robust to data skew."""

import math
import re
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.session import get_task_slots
from reelwright.storage.scratch import materialize

Columns = list[str | Column]

_BYTES_PER_COSTLY_TASK = 128 << 10
_BYTES_PER_SPLIT = 64 << 20
# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_MAP_SIDE_TOP_N_LIMIT = 1000
_SALT_BUCKETS = 1024

_size_estimate_cache: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: dict[str, str] | None = None
) -> DataFrame:
    """Apply ``renames``, then select and cast columns by name to match ``schema``. Missing columns become null."""
    df = df.withColumnsRenamed(renames) if renames else df
    source_types = dict(df.dtypes)
    casts = {
        field.name: (
            F.col(field.name) if field.name in source_types else F.lit(None)
        ).cast(field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType.simpleString()
    }
    return (df.withColumns(casts) if casts else df).select(*schema.names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def isin_large_list(column: str, values: Iterable[int | str]) -> Column:
    """Build a SQL ``IN`` predicate for a large list, which ``isin`` would send to the JVM one value at a time.

    Strings are hex-encoded so that their contents are never parsed as SQL.
    """
    literals = (
        f"{value:d}" if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
        for value in values
    )
    in_list = ", ".join(literals)
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def _parse_bytes(size: str) -> float:
    """Parse a Spark size such as ``1.5 MiB``, ``3.40E+38 B``, ``10m`` or ``-1``. Return infinity if unparseable."""
    match = re.match(r"(-?[\d.]+(?:E\+\d+)?) ?([KMGTPE]?)", size.strip().upper())
    return (
        int(Decimal(match[1]) * 1024 ** " KMGTPE".index(match[2]))
        if match
        else math.inf
    )


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate, or infinity if there is none. Does not trigger a Spark job."""
    if df not in _size_estimate_cache:
        ((plan,),) = df.sparkSession.sql("EXPLAIN COST TABLE {rows}", rows=df).collect()
        _size_estimate_cache[df] = _parse_bytes(
            plan.partition("Statistics(sizeInBytes=")[2]
        )
    return _size_estimate_cache[df]


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized ``table`` is within the session's broadcast join threshold."""
    return estimate_size_bytes(table) <= _parse_bytes(
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized ``table`` is small enough, and a sort-merge join otherwise.

    Use this when the other side is exploded: Spark estimates it to be no larger than its source and might broadcast it.
    """
    return F.broadcast(table) if is_broadcastable(table) else table.hint("merge")


def broadcast_for_pruning(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` so that a join reads only matching partitions of the other side. The caller must check its size.

    Dynamic partition pruning requires a filter on the broadcast side, so an always-true predicate is added.
    """
    return F.broadcast(df.filter(F.pmod(F.hash(df.columns[0]), F.lit(2)) < 2))


def _task_count_if_small(df: DataFrame) -> int | None:
    """Return the task count for expensive work on ``df``, or None if it is tiny or already saturates the cluster."""
    size_bytes = estimate_size_bytes(df)
    task_slots = get_task_slots(df.sparkSession)
    if _BYTES_PER_COSTLY_TASK <= size_bytes < task_slots * _BYTES_PER_SPLIT:
        return min(task_slots, size_bytes // _BYTES_PER_COSTLY_TASK + 1)
    return None


def repartition_for_compute(
    df: DataFrame, key: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` before work that is expensive relative to the size of ``df``, or ``source_df`` if given.

    Adaptive query execution (AQE) would otherwise coalesce a small input into one or two tasks.
    """
    n_tasks = _task_count_if_small(df if source_df is None else source_df)
    return df.repartition(n_tasks, key) if n_tasks else df.repartition(key)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Rebalance a scan before expensive parsing if it is too small to give every core a file split.

    Large inputs, inputs with enough files and streaming DataFrames are returned unchanged.
    """
    n_tasks = None if df.isStreaming else _task_count_if_small(df)
    return df.hint("rebalance") if n_tasks and len(df.inputFiles()) < n_tasks else df


def skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``left`` and ``right`` so that AQE can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining to an aggregate on the same key, or grouping by it
    afterwards, silently disables the optimization. Wrapping the keys in ``greatest(key, NULL)`` preserves
    their values but hides their partitioning from the optimizer. A small side can still be broadcast.
    """
    opaque_keys = {key: F.greatest(key, F.lit(None)) for key in keys}
    return left.join(right.withColumns(opaque_keys), keys, how).withColumns(opaque_keys)


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_table``, avoiding a full shuffle of a large table when ``df`` is small.

    In that case the table is first filtered with a broadcast semi-join on ``keys``. If one of the keys is its
    partition column, only matching partitions are read.
    """
    if is_broadcastable(lookup_table):
        return skew_join(df, F.broadcast(lookup_table), keys, how)
    df = materialize(df)
    if is_broadcastable(df):
        lookup_table = lookup_table.join(
            broadcast_for_pruning(df.select(*keys)), keys, "left_semi"
        )
    return skew_join(df, lookup_table, keys, how)


def top_n_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    A skewed group is never shuffled to one task in full. For ``n`` up to ``_MAP_SIDE_TOP_N_LIMIT``, Spark applies the
    limit map-side. For larger ``n``, each group is first salted into ``_SALT_BUCKETS`` buckets and limited per bucket.
    """

    def take_top_n(df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *salt).orderBy(*order_by)
        return df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= n
        )

    if n > _MAP_SIDE_TOP_N_LIMIT:
        df = take_top_n(df, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS)))
    return take_top_n(df)


def first_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group (one by default), without a rank column."""
    return top_n_per_group(df, keys, order_by, n, "_place").drop("_place")


_SLICE_KEY = ["_group", "_slice"]


def _range_partition_and_sort(
    df: DataFrame, keys: list[str], order_by: Columns
) -> DataFrame:
    """Range-partition and sort ``df`` so that a large group spans many partitions.

    A slice is the part of a group in one partition, and ``_row`` increases consecutively within it.
    Range boundaries are sampled, so the result is materialized to give all consumers the same partitioning.
    """
    # The struct makes the join null-safe, and its literal field allows `keys` to be empty.
    group_key = F.struct(F.lit(0), *keys)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(
        df.orderBy(*keys, *order_by).withColumns({"_group": group_key} | position_cols)
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_slices_window() -> WindowSpec:
    return _preceding_rows_window(Window.partitionBy("_group").orderBy("_slice"))


def with_row_number(
    df: DataFrame, keys: list[str], order_by: Columns, rank_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each group. To avoid skew, the group-wide window sees only per-slice counts."""
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    slice_stats = sorted_df.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("rows"), F.min("_row").alias("first_row")
    )
    offset = (
        F.coalesce(F.sum("rows").over(_preceding_slices_window()), F.lit(0))
        + 1
        - F.col("first_row")
    )
    joined = sorted_df.join(
        slice_stats.select(*_SLICE_KEY, offset.alias("_shift")), _SLICE_KEY, "left"
    )
    return joined.select(*df.columns, (F.col("_row") + F.col("_shift")).alias(rank_col))


def with_previous_value(
    df: DataFrame, keys: list[str], order_by: Columns, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous non-null ``value_col`` in each group as ``output_col``, computed per slice to avoid skew."""
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    last_values = sorted_df.groupBy(*_SLICE_KEY).agg(
        F.max_by(value_col, F.when(F.isnotnull(value_col), F.col("_row"))).alias(
            "closing"
        )
    )
    carried_values = last_values.select(
        *_SLICE_KEY,
        F.last("closing", ignorenulls=True)
        .over(_preceding_slices_window())
        .alias("_carried"),
    )
    previous_in_slice = F.last(value_col, ignorenulls=True).over(
        _preceding_rows_window(Window.partitionBy(*_SLICE_KEY).orderBy("_row"))
    )
    return sorted_df.join(carried_values, _SLICE_KEY, "left").select(
        *df.columns, F.coalesce(previous_in_slice, "_carried").alias(output_col)
    )
