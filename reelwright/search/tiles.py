"""Co-partition queries and items into tiles of bounded size, and merge each query's top hits.

Each task scores one tile and emits only the top few items per query, so the full set of scored pairs is never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.kernels import pieces
from reelwright.kernels.pieces import Kernel, ChunkProcessor
from reelwright.operators.relational import skew_join, top_n_per_group, union_all
from reelwright.schemas import DOUBLE, record
from reelwright.session import get_task_slots
from reelwright.storage.scratch import materialize

# Minimum number of query-item pairs that justifies an additional task.
PAIRS_PER_TASK = 4_000_000
_CELL_TILE_KEY = ("cell", "batch", "shard")


@dataclass(frozen=True)
class ScanInput:
    """The query or item side of a scan: its ``rows``, their ``count``, and the maximum rows ``per_tile``.

    Set ``in_parcels`` to shuffle the rows as compressed batches, which helps when they compress well together.
    """

    rows: DataFrame
    count: int
    per_tile: int
    in_parcels: bool = False


def scan(
    queries: ScanInput,
    items: ScanInput,
    kernel: Kernel,
    schema: StructType | None = None,
    k: int | None = None,
) -> DataFrame:
    """Score every query batch against every item shard. If ``k`` is set, each task keeps the top ``k`` per query.

    The batch and shard counts depend on the cluster size, so the shuffle is linear in both inputs.
    """
    n_batches, n_shards = _choose_grid_shape(queries, items)
    task_id = (F.col("batch") * n_shards + F.col("shard")).cast("int")
    query_df = _assign_buckets(
        queries.rows, "query_id", "batch", n_batches, queries.in_parcels
    )
    item_df = _assign_buckets(
        items.rows, "item_id", "shard", n_shards, items.in_parcels
    )
    query_df, item_df = query_df.withColumn(
        "shard", _explode_buckets(F.lit(n_shards))
    ), item_df.withColumn("batch", _explode_buckets(F.lit(n_batches)))
    query_df, item_df = (
        df.withColumn("task", task_id).drop("batch", "shard")
        for df in (query_df, item_df)
    )
    processor = partial(pieces.hits, kernel=kernel, k=k)
    tile_shape = (queries.per_tile, items.per_tile)
    return cogroup_tiles(
        query_df,
        item_df,
        n_batches * n_shards,
        tile_shape,
        processor,
        schema or _hits_schema(queries.rows, items.rows),
    )


def _assign_buckets(
    rows: DataFrame, key: str, name: str, n_buckets: int, in_parcels: bool
) -> DataFrame:
    """Add the hash bucket of ``key`` as column ``name``. If ``in_parcels``, pack each bucket into compressed batches."""
    bucketed = rows.withColumn(name, hash_bucket(F.lit(n_buckets), key))
    return (
        bucketed.mapInArrow(
            partial(pieces.packed, by=name), f"{name} int, parcel binary"
        )
        if in_parcels
        else bucketed
    )


def shuffle_packed(rows: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Hash-partition ``rows`` by ``key`` into ``n_partitions``, shuffling them as compressed batches."""
    packed_df = _assign_buckets(rows, key, "task", n_partitions, in_parcels=True)
    return (
        packed_df.repartitionById(n_partitions, "task")
        .drop("task")
        .mapInArrow(pieces.unpacked, rows.schema)
    )


def scan_probed_shards(
    queries: ScanInput,
    probes: DataFrame,
    members: ScanInput,
    kernel: Kernel,
    k: int,
    schema: StructType | None = None,
) -> DataFrame:
    """Like ``scan``, but score each query only against the ``members`` of the cells listed for it in ``probes``.

    A shard contains many cells. Each query is sent once per probed shard, with the list of cells to probe there.
    """
    n_batches, n_shards = _choose_grid_shape(queries, members)
    task_id = (F.col("batch") * n_shards + F.col("shard")).cast("int")
    shard = hash_bucket(F.lit(n_shards), "cell")
    probes_by_query = probes.groupBy("query_id").agg(
        F.collect_set(F.struct(shard.alias("shard"), "cell")).alias("stops")
    )
    query_df = queries.rows.join(probes_by_query, "query_id").withColumn(
        "shard", F.explode(F.array_distinct("stops.shard"))
    )
    cells = F.filter("stops", lambda probe: probe["shard"] == F.col("shard"))["cell"]
    query_df = query_df.withColumns(
        {"cells": cells, "batch": hash_bucket(F.lit(n_batches), "query_id")}
    )
    item_df = members.rows.withColumn("shard", shard).withColumn(
        "batch", _explode_buckets(F.lit(n_batches))
    )
    query_df, item_df = (
        df.withColumn("task", task_id).drop("batch", "shard", "stops")
        for df in (query_df, item_df)
    )
    processor = partial(pieces.hits, kernel=kernel, k=k)
    tile_shape = (queries.per_tile, members.per_tile)
    return cogroup_tiles(
        query_df,
        item_df,
        n_batches * n_shards,
        tile_shape,
        processor,
        schema or _hits_schema(query_df, item_df),
        "cell",
    )


def cogroup_tiles(
    queries: DataFrame,
    items: DataFrame,
    n_tasks: int,
    tile_shape: tuple[int, int],
    work: ChunkProcessor,
    schema: StructType,
    item_sort_key: str | None = None,
) -> DataFrame:
    """Co-partition both sides by ``task`` and apply ``work`` to chunks of ``tile_shape`` (query rows, item rows)."""
    sides = (
        df.select("task", F.struct(*df.drop("task").columns).alias(side))
        for side, df in (("query", queries), ("item", items))
    )
    partitioned = union_all(sides).repartitionById(n_tasks, "task").drop("task")
    partitioned = (
        partitioned.sortWithinPartitions(f"item.{item_sort_key}")
        if item_sort_key
        else partitioned
    )
    return partitioned.mapInArrow(
        partial(
            pieces.meet, work=work, query_rows=tile_shape[0], item_rows=tile_shape[1]
        ),
        schema,
    )


def _choose_grid_shape(queries: ScanInput, items: ScanInput) -> tuple[int, int]:
    """Choose (batches, shards), each at least 2, to use the cores the workload justifies with minimal replication."""
    n_tasks = max(
        4,
        min(
            get_task_slots(queries.rows.sparkSession),
            queries.count * items.count // PAIRS_PER_TASK,
        ),
    )
    grids = [(n_tasks // n_shards, n_shards) for n_shards in range(2, n_tasks // 2 + 1)]
    high_utilization_grids = [
        grid for grid in grids if math.prod(grid) >= 0.9 * max(map(math.prod, grids))
    ]
    return min(
        high_utilization_grids,
        key=lambda grid: grid[0] * items.count + grid[1] * queries.count,
    )


def _hits_schema(queries: DataFrame, items: DataFrame) -> StructType:
    return record(
        query_id=queries.schema["query_id"].dataType,
        item_id=items.schema["item_id"].dataType,
        score=DOUBLE,
    )


def scan_probed_cells(
    queries: DataFrame,
    probes: DataFrame,
    members: DataFrame,
    rows_per_tile: int,
    kernel: Kernel,
    schema: StructType | None = None,
) -> DataFrame:
    """Score each query only against the ``members`` of the cells listed for it in ``probes``.

    A cell with more than ``rows_per_tile`` queries or members is salted into several tiles. ``members`` must include
    every item column that ``kernel`` needs, since they are shuffled directly to their tiles.
    """
    n_buckets = F.ceil(F.count("*") / rows_per_tile).cast("int")
    batch_counts = probes.groupBy("cell").agg(n_buckets.alias("batches"))
    grid = materialize(
        batch_counts.join(
            members.groupBy("cell").agg(n_buckets.alias("shards")), "cell"
        )
    )
    query_df, item_df = cut(
        skew_join(probes, grid, ["cell"]),
        skew_join(members, grid, ["cell"]),
        F.col("batches"),
        F.col("shards"),
    )
    query_df = query_df.select("query_id", *_CELL_TILE_KEY).join(queries, "query_id")
    return score(query_df, item_df.drop("batches", "shards"), kernel, schema)


def hash_bucket(n_buckets: Column, key: str) -> Column:
    """Hash ``key`` to a batch or shard number in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(key), n_buckets).cast("int")


def _explode_buckets(n_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_buckets - 1))


def cut(
    queries: DataFrame, items: DataFrame, batches: Column, shards: Column
) -> tuple[DataFrame, DataFrame]:
    """Hash queries into batches and items into shards, replicating each row across the other side's buckets."""
    return (
        queries.withColumn("batch", hash_bucket(batches, "query_id")).withColumn(
            "shard", _explode_buckets(shards)
        ),
        items.withColumn("shard", hash_bucket(shards, "item_id")).withColumn(
            "batch", _explode_buckets(batches)
        ),
    )


def score(
    queries: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: StructType | None = None,
    tile: Sequence[str] = _CELL_TILE_KEY,
) -> DataFrame:
    """Cogroup queries and items by the ``tile`` columns and apply ``kernel`` to each group, with items sorted by id."""

    def score_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        return kernel(query_table, item_table.sort_by("item_id"))

    default_schema = _hits_schema(queries, items)
    # Fresh attribute ids avoid ambiguous column references when both sides come from the same table.
    queries = queries.toDF(*queries.columns)
    items = items.toDF(*items.columns)
    return (
        queries.groupBy(*tile)
        .cogroup(items.groupBy(*tile))
        .applyInArrow(score_tile, schema or default_schema)
    )


def best(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits, breaking ties by lowest item id. ``hits`` must already be distinct."""
    ranked = top_n_per_group(
        hits, ["query_id"], [F.desc("score"), "item_id"], k, "item_rank"
    )
    return ranked.select("query_id", "item_rank", "item_id", "score")


def top_k_distinct_hits(hits: DataFrame, k: int) -> DataFrame:
    """Like ``best``, but first deduplicate hits across tiles, keeping the highest score. Still uses only one shuffle.

    A query has at most ``k`` hits from each tile that it was sent to.
    """
    return best(
        hits.repartition("query_id")
        .groupBy("query_id", "item_id")
        .agg(F.max("score").alias("score")),
        k,
    )


def with_score_thresholds(
    queries: DataFrame, ranked_hits: DataFrame, k: int
) -> DataFrame:
    """Add ``floor``, the score needed to enter each query's top ``k``, or ``-inf`` if it has fewer than ``k`` hits."""
    thresholds = ranked_hits.filter(F.col("item_rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    return queries.join(thresholds, "query_id", "left").fillna({"floor": -math.inf})
