"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. A random rotation
spreads that distance evenly over the dimensions, which are then split into blocks. At least one block contributes
no more than its proportional share, so each block is range-joined with that share as the bound: a k-d tree
partitions it into cells, and a vector is compared only with the cells in range. The tree is refined further inside
each task, so cells can be large and each vector is replicated to only a few of them.

The first pass shuffles quantized codes of one byte per dimension. The second pass sends full vectors only to the
tasks where their code had a candidate match, and verifies those candidates exactly. Both passes emit at most one row
per vector and task, never one row per pair.

A large cluster of near-duplicates would skew the same cells in every block. Vectors within half the threshold angle
of the cluster's centre form a clique, so their links to each other are counted directly and the join finds the rest.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.parsing import finite
from reelwright.llm.kernels.subspaces import (
    GRID_SCALE,
    PARTS_PER_CELL,
    QUANTIZATION_STEPS,
    Crowds,
    Subspaces,
    route,
    prefilter_tile,
    verify_tile,
)
from reelwright.llm.steps import (
    hash_sample,
    deduplicate_vectors_by_id,
    staged,
    materialize_with_aggregates,
)
from reelwright.operators.graphs import connected_components
from reelwright.operators.relational import broadcast_if_small, skew_join
from reelwright.search.tiles import hash_bucket

# Minimum and maximum number of vectors sampled per cell.
_SAMPLES_PER_CELL = 8, 2048
# Default cell size, in bytes of quantized codes.
_CELL_BYTES = 4 << 20
_CELL_ASSIGNMENT_SCHEMA = "id bigint, cell bigint, is_home boolean"
_TILE_KEY = ["cell", "batch", "shard"]


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.95,
    block_size: int = 8,
    cell_rows: int | None = None,
    sample_rows: int = 32_768,
    seed: int = 42,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of vectors it links to), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (true for the vector with that id). The other arguments only affect
    partitioning: ``block_size`` is the dimensions per block, ``cell_rows`` the vectors per cell, and ``sample_rows``
    the maximum number of vectors sampled to detect cliques and choose cell boundaries.

    A vector that is null, empty or all zeros, or contains a null or non-finite value, has no links. Shorter vectors
    are zero-padded. Identical vectors always link and are searched only once. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the smallest valid vector. Empty input yields empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    is_valid = F.forall("embedding", finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    vectors = staged(
        deduplicate_vectors_by_id(rows, "vec_id", F.when(is_valid, F.col("embedding")))
    )
    distinct_vectors = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    distinct_vectors, stats = materialize_with_aggregates(
        distinct_vectors, count=F.count("*"), width=F.max(F.size("vector"))
    )

    spaces = build_random_subspaces(stats["width"] or 1, threshold, block_size, seed)
    cliques = Crowds(np.empty((0, len(spaces.rotation))), math.acos(threshold))
    cell_rows = cell_rows or math.ceil(_CELL_BYTES / len(spaces.rotation))
    n_cells = min(
        math.ceil(stats["count"] / cell_rows), sample_rows // _SAMPLES_PER_CELL[0]
    )
    if n_cells:
        sample_size = min(sample_rows, n_cells * _SAMPLES_PER_CELL[1])
        sample = hash_sample(
            distinct_vectors, "id", stats["count"], sample_size
        ).toArrow()["vector"]
        cliques = cliques.found_in(sample)
        clique_ids, _ = cliques.place(sample)
        spaces = spaces.with_trees(
            sample.filter(clique_ids == 0), depth=math.ceil(math.log2(n_cells))
        )
    router = partial(route, spaces=spaces, crowds=cliques)
    assignments = staged(distinct_vectors.mapInArrow(router, _CELL_ASSIGNMENT_SCHEMA))
    # Recomputing the routing is cheaper than materializing a code per assignment or joining the codes back in.
    encoded = distinct_vectors.mapInArrow(
        partial(router, with_codes=True), f"{_CELL_ASSIGNMENT_SCHEMA}, code binary"
    )
    tile_links = _find_links_per_tile(
        _assign_to_tiles(encoded, _plan_tile_grid(assignments, 2 * cell_rows)),
        distinct_vectors,
        spaces,
        threshold,
    )
    all_links = staged(
        tile_links.unionByName(_link_clique_members(distinct_vectors, assignments))
    )

    link_counts = all_links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(
        all_links.filter("id != root").selectExpr("id AS source", "root AS target")
    )
    annotated = distinct_vectors.join(link_counts, "id", "left").join(
        components.toDF("id", "parent"), "id", "left"
    )
    linked = annotated.selectExpr(
        "vector",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(parent, id) AS component_id",
    ).filter("n_links > 0")
    return (
        skew_join(vectors, linked, ["vector"], "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def build_random_subspaces(
    width: int, threshold: float, block_size: int, seed: int
) -> Subspaces:
    """Build single-cell blocks with a distance bound that any pair reaching ``threshold`` meets in at least one."""
    n_blocks = math.ceil(width / block_size)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_blocks * block_size,) * 2)
    )

    def max_squared_distance(n_dims: int) -> int:
        # Rounding can increase a distance: grid rounding by at most this much, quantization by one step per dimension.
        grid_error = math.sqrt(len(rotation)) * (4 + math.sqrt(n_dims)) / GRID_SCALE
        radius = math.sqrt((2 - 2 * threshold) * n_dims / len(rotation))
        return math.ceil(
            (
                QUANTIZATION_STEPS * math.sqrt(len(rotation)) * (radius + grid_error)
                + math.sqrt(n_dims)
            )
            ** 2
        )

    splits = np.zeros((n_blocks, 1), np.int64)
    return Subspaces(
        np.rint(GRID_SCALE * rotation),
        block_size,
        max_squared_distance(block_size),
        max_squared_distance(len(rotation)),
        splits,
    )


def _is_clique_member() -> Column:
    return F.col("is_home") & (F.col("cell") % PARTS_PER_CELL > 0)


def _link_clique_members(
    distinct_vectors: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return ``(id, links, root)`` counting each clique member's links to the rest of its clique."""
    members = (
        assignments.filter(_is_clique_member())
        .groupBy("id")
        .agg(F.min(F.col("cell") % PARTS_PER_CELL).alias("crowd"))
    )
    members = members.join(distinct_vectors.select("id", "copies"), "id")
    # Safe to broadcast: fewer than PARTS_PER_CELL rows.
    totals = F.broadcast(
        members.groupBy("crowd").agg(
            F.sum("copies").alias("total"), F.min("id").alias("root")
        )
    )
    return members.join(totals, "crowd").selectExpr(
        "id", "total - copies AS links", "root"
    )


def _plan_tile_grid(assignments: DataFrame, rows_per_tile: int) -> DataFrame:
    """Return the member ``shards`` and probe ``batches`` needed to bound tile size, for each cell that has work."""
    counts = assignments.groupBy("cell").agg(
        F.count_if("is_home").alias("members"), F.count("*").alias("all")
    )
    cells = counts.selectExpr(
        "*",
        f"int(ceil(members / {rows_per_tile})) AS shards",
        f"cell % {PARTS_PER_CELL} > 0 AS is_crowd",
    )
    probe_count_expr = "if(shards > 1 AND NOT is_crowd, all, all - members)"
    batches_expr = f"int(greatest(ceil({probe_count_expr} / {rows_per_tile}), int(NOT is_crowd))) AS batches"
    return staged(
        cells.selectExpr("cell", "shards", batches_expr).filter(
            "shards > 0 AND batches > 0"
        )
    )


def _assign_to_tiles(assignments: DataFrame, grid: DataFrame) -> DataFrame:
    """Explode to one row per vector and tile: members go to every batch of their shard, probes to every shard.

    Members of a shard are compared with each other in place, so in its home cell a vector probes only earlier shards.
    """
    bucket_columns = {
        "own_batch": hash_bucket(F.col("batches"), "id"),
        "own_shard": hash_bucket(F.col("shards"), "id"),
    }
    bucketed = skew_join(assignments, broadcast_if_small(grid), ["cell"]).withColumns(
        bucket_columns
    )
    n_member_tiles = F.when(F.col("is_home"), F.col("batches")).otherwise(0)
    n_probe_tiles = (
        F.when(_is_clique_member(), 0)
        .when(F.col("is_home"), F.col("own_shard"))
        .otherwise(F.col("shards"))
    )
    return bucketed.withColumn(
        "turn", F.explode(F.sequence(-n_member_tiles, n_probe_tiles - 1))
    ).selectExpr(
        *("id", "code", "cell", "turn < 0 AS is_member"),
        "if(turn < 0, -turn - 1, own_batch) AS batch",
        "if(turn < 0, own_shard, turn) AS shard",
    )


def _find_links_per_tile(
    tiled: DataFrame, distinct_vectors: DataFrame, spaces: Subspaces, threshold: float
) -> DataFrame:
    """Return ``(id, links, root)`` per tile, joining in full vectors only for codes that pass the prefilter."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return prefilter_tile(tile, spaces)

    def verify(tile: pa.Table) -> pa.Table:
        return verify_tile(tile, spaces, threshold)

    candidates = staged(
        tiled.groupBy(*_TILE_KEY).applyInArrow(prefilter, tiled.drop("code").schema)
    )
    return (
        candidates.join(distinct_vectors, "id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify, "id bigint, links bigint, root bigint")
    )
