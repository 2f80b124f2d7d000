"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and each pivot's vectors are split by
distance into annuli. A query ranks the annuli by their score upper bound, derived from the triangle inequality, and
probes them in that order in rounds of increasing size. After each round, annuli that cannot reach the query's current
k-th best score are pruned. The search stops when no query has annuli left to probe.

Small annuli give tight bounds, but replicating a query for each one would inflate the shuffle. Adjacent annuli are
therefore grouped into a bucket (the ``shelf`` column), which one task searches. A query is sent to a bucket once per
round, with a bitmask of the annuli to probe (the ``due`` column). Vectors are partitioned by pivot and sorted by
distance, so each round reads only the partitions it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.parsing import finite
from reelwright.llm.kernels.pivots import (
    NO_SCORE,
    OVERFLOW,
    add_keys,
    choose_pivots,
    due_shelves,
    search_shelf,
    bucket_annuli,
)
from reelwright.llm.kernels.vectors import matrix
from reelwright.llm.steps import (
    hash_sample,
    deduplicate_vectors_by_id,
    staged,
    materialize_with_aggregates,
)
from reelwright.operators.relational import isin_large_list, top_n_per_group
from reelwright.schemas import DOUBLE, LONG, record
from reelwright.search import tiles
from reelwright.session import get_task_slots
from reelwright.storage.bundles import SaveFn, load_or_build_bundle

ANNULI_PER_PIVOT = 4
# Factor by which the probe depth into a query's ranked annuli grows each round.
ROUND_GROWTH_FACTOR = 12
# Below this limit, norms and score bounds cannot overflow a double. Any 32-bit float is far smaller.
MAX_VALUE = 1e70
_INTEGER_TYPE_BITS = {"tinyint": 7, "smallint": 15, "int": 31}
# Default number of vector elements on each side of a tile.
_VALUES_PER_TILE = 2 << 20
_HITS_SCHEMA = record(query_id=LONG, item_id=LONG, score=LONG)


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index for top-k searches with k up to ``max_k``.

    ``members`` holds ``(item_id, vector, place, cell)``, partitioned by ``pivot``. ``place`` ranks identical vectors by
    id, and only those that could appear in a top-``max_k`` result are stored. ``annuli`` holds the bounds and ``size``
    of each ``cell``.
    """

    members: DataFrame
    pivots: np.ndarray
    annuli: dict[str, np.ndarray]
    max_k: int


def quantize(embedding: Column | str, steps: int = 64) -> Column:
    """Quantize each element to ``floor(steps * x)`` as a double. Non-finite elements become null."""

    def safe_floor(value: Column) -> Column:
        return F.when(F.abs(value) < 2**52, F.floor(value)).otherwise(value)

    return F.transform(
        embedding, lambda x: F.when(finite(x), safe_floor(x.cast("double") * steps))
    )


def _prepare_vectors(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Return valid ``(id, vector)`` rows and their stats, downcast to the narrowest type to reduce shuffle size."""
    is_valid = F.forall(F.col("vector").cast("array<double>"), finite)
    vectors = deduplicate_vectors_by_id(
        rows, "vec_id", F.when(is_valid, F.col("vector"))
    ).dropna()
    max_abs_value = F.expr(
        "max(greatest(double(array_max(vector)), -double(array_min(vector))))"
    )
    vectors, stats = materialize_with_aggregates(
        vectors,
        count=F.count("*"),
        width=F.max(F.size("vector")),
        largest=max_abs_value,
    )
    if (stats["largest"] or 0) >= MAX_VALUE:
        raise OverflowError(f"vectors must have values below {MAX_VALUE}")
    for dtype, bits in _INTEGER_TYPE_BITS.items():
        if (stats["largest"] or 0) < 2**bits:
            return (
                vectors.withColumn("vector", F.col("vector").cast(f"array<{dtype}>")),
                stats,
            )
    return vectors, stats


def build_index(
    rows: DataFrame,
    annulus_rows: int = 1024,
    max_pivots: int = 2048,
    sample_rows: int = 32_768,
    location: str | None = None,
    max_k: int = 999,
) -> PivotIndex:
    """Index ``(vec_id, vector)`` rows for searches with k up to ``max_k``. The other arguments never affect results.

    Pivots and radii are fitted on at most ``sample_rows`` vectors, targeting ``annulus_rows`` vectors per annulus.
    ``max_pivots`` caps the pivot count, which bounds the data sent to each task; oversized annuli are searched in
    shards. If ``location`` is set, the index is built once and loaded from there on later calls, so the location must
    be specific to this dataset.

    Elements must be integer-valued, but may have any numeric type. Vectors that are null or contain a null or
    non-finite element are excluded, as are rows with a null id. Rows are deduplicated by id, keeping the smallest
    valid vector.
    """
    build_fn = partial(_save_index, rows, annulus_rows, max_pivots, sample_rows, max_k)
    bundle = load_or_build_bundle(rows.sparkSession, location, build_fn)
    annuli = bundle["annuli"].toArrow().sort_by("cell")
    annulus_stats = {name: annuli[name].to_numpy() for name in annuli.column_names}
    return PivotIndex(
        bundle["members"], np.array(bundle["pivots"]), annulus_stats, bundle["max_k"]
    )


def _save_index(
    rows: DataFrame,
    annulus_rows: int,
    max_pivots: int,
    sample_rows: int,
    max_k: int,
    save: SaveFn,
) -> dict:
    items, stats = _prepare_vectors(rows)
    sample = hash_sample(items, "id", stats["count"], sample_rows).toArrow()
    n_pivots = min(
        math.ceil(stats["count"] / annulus_rows / ANNULI_PER_PIVOT), max_pivots
    )
    pivots, radii = choose_pivots(
        matrix(sample["vector"], stats["width"] or 1), n_pivots, ANNULI_PER_PIVOT
    )

    # Only the first k identical vectors can appear in a result. Keep one extra in case the query is among them.
    items = top_n_per_group(
        items.withColumnRenamed("id", "item_id"), ["vector"], ["item_id"], max_k + 1
    )
    schema = record(items.schema, pivot=LONG, distance=DOUBLE, cell=LONG, square=DOUBLE)
    keyed = items.mapInArrow(partial(add_keys, pivots=pivots, radii=radii), schema)
    members = save(
        "members",
        keyed.hint("rebalance", "pivot").sortWithinPartitions("pivot", "distance"),
        "pivot",
    )
    agg_exprs = (
        "min(distance) AS inner",
        "max(distance) AS outer",
        "max(square) AS square",
        "count(*) AS size",
    )
    save("annuli", members.groupBy("cell", "pivot").agg(*map(F.expr, agg_exprs)))
    return {"pivots": pivots.tolist(), "max_k": max_k}


def _iter_search_rounds(n_annuli: int) -> Iterator[slice]:
    """Yield the slice of a query's ranked annuli to probe in each round. Always yields at least one round."""
    rank_range = slice(0, 1)
    while rank_range.start < max(n_annuli, 1):
        yield rank_range
        rank_range = slice(rank_range.stop, rank_range.stop * ROUND_GROWTH_FACTOR)


def search(
    index: PivotIndex, queries: DataFrame, k: int, tile_rows: int | None = None
) -> DataFrame:
    """Return the top ``k`` inner products for each ``(vec_id, vector)`` query as ``(query_id, rank, vec_id, score)``.

    A query never matches its own id, and returns fewer than ``k`` rows only if there are fewer candidates. Ties go to
    the smaller id. Shorter vectors are zero-padded. Queries are filtered and deduplicated as in ``build_index``. Empty
    queries or an empty index return an empty result. Each task scores at most about ``tile_rows`` rows from each side.
    Vectors of any length are supported; the job fails only if a returned score would overflow 64 bits.
    """
    if not 1 <= k <= index.max_k:
        raise ValueError(f"k must be from 1 to the index's max_k of {index.max_k}")
    query_vectors, stats = _prepare_vectors(queries)
    query_vectors = query_vectors.toDF("query_id", "vector")
    dim = max(stats["width"] or 1, index.pivots.shape[1])
    pivots = np.pad(index.pivots, [(0, 0), (0, dim - index.pivots.shape[1])])
    candidates = index.members.filter(F.col("place") <= k + 1)
    spark = queries.sparkSession
    tile_rows = tile_rows or math.ceil(_VALUES_PER_TILE / dim)
    bucket_rows = min(tile_rows, index.annuli["size"].sum() // get_task_slots(spark))
    annuli = index.annuli | bucket_annuli(index.annuli["size"], bucket_rows)

    top_k = None
    bounded_queries = query_vectors.withColumn("floor", F.lit(NO_SCORE))
    for rank_range in _iter_search_rounds(len(annuli["cell"])):
        route_queries = partial(
            due_shelves, pivots=pivots, annuli=annuli, places=rank_range
        )
        probes = staged(
            bounded_queries.mapInArrow(
                route_queries, "query_id bigint, shelf bigint, due bigint"
            )
        )
        buckets, probed_annuli = _plan_tile_grid(annuli, probes, tile_rows)
        # Upper bounds only decrease and score thresholds only increase, so all rounds after an empty one are empty too.
        if top_k is not None and not len(buckets):
            break
        probed_pivots = np.unique(
            annuli["pivot"][np.isin(annuli["cell"], probed_annuli["cell"])]
        ).tolist()
        members = candidates.filter(isin_large_list("pivot", probed_pivots)).select(
            "item_id", "vector", "cell"
        )
        # Safe to broadcast: both tables have at most one row per annulus.
        buckets, probed_annuli = (
            F.broadcast(spark.createDataFrame(table))
            for table in (buckets, probed_annuli)
        )
        sides = probes.join(bounded_queries, "query_id").join(
            buckets, "shelf"
        ), members.join(probed_annuli, "cell").drop("cell")
        tiled = (
            side.drop("batches", "shards")
            for side in tiles.cut(*sides, F.col("batches"), F.col("shards"))
        )
        hits = tiles.score(
            *tiled,
            partial(search_shelf, width=dim, k=k),
            _HITS_SCHEMA,
            ["shelf", "batch", "shard"],
        )
        top_k = staged(
            tiles.best(
                hits if top_k is None else hits.unionByName(top_k.drop("item_rank")), k
            )
        )
        thresholds = top_k.filter(F.col("item_rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        bounded_queries = query_vectors.join(thresholds, "query_id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
    score = F.when(F.abs("score") < OVERFLOW, F.col("score")).otherwise(
        F.raise_error("a score leaves 64 bits")
    )
    return top_k.withColumn("score", score).toDF("query_id", "rank", "vec_id", "score")


def _plan_tile_grid(
    annuli: dict[str, np.ndarray], probes: DataFrame, tile_rows: int
) -> tuple[pa.Table, pa.Table]:
    """Return the buckets and annuli to probe, with each bucket's number of query ``batches`` and member ``shards``."""
    bucket_stats = probes.groupBy("shelf").agg(F.count("*"), F.bit_or("due")).toArrow()
    query_counts, probe_masks = np.zeros((2, len(annuli["cell"])), np.int64)
    buckets = bucket_stats[0].to_numpy()
    query_counts[buckets], probe_masks[buckets] = (
        bucket_stats[1].to_numpy(),
        bucket_stats[2].to_numpy(),
    )
    is_probed = probe_masks[annuli["shelf"]] >> annuli["slot"] & 1 == 1
    probed_annuli = {
        name: annuli[name][is_probed] for name in ("cell", "shelf", "slot")
    }
    row_counts = {
        "batches": query_counts,
        "shards": np.bincount(probed_annuli["shelf"], annuli["size"][is_probed]),
    }

    def count_splits(bucket_ids: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: np.ceil(counts[bucket_ids] / tile_rows).astype(np.int32)
            for name, counts in row_counts.items()
        }

    return pa.table({"shelf": buckets} | count_splits(buckets)), pa.table(
        probed_annuli | count_splits(probed_annuli["shelf"])
    )
