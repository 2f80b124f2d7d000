"""Pivot-based top-k search that prunes annuli using upper bounds on their scores (iDistance, Jagadish et al. 2005)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwright.llm.kernels.text import with_columns
from reelwright.llm.kernels.vectors import blocks, split_batches, matrix, squared_norms

# Sentinels: NO_SCORE marks a missing score, and +/-OVERFLOW marks a score that does not fit in 64 bits.
NO_SCORE, OVERFLOW = -(2**63), 2**63 - 1
# Bounds are padded by this fraction of the underlying norm products, which far exceeds any rounding error.
DISTANCE_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 5
# Maximum number of annuli per bucket (``shelf``), so that their bitmask fits in a positive 64-bit integer.
SLOTS_PER_BUCKET = 63


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued rows, clamped to +/-``OVERFLOW``.

    Uses float64 when it is exact, otherwise int64, and falls back to Python integers for pairs that could overflow.
    """
    norms = [np.sqrt(squared_norms(side.astype(float))) for side in (left, right)]
    if norms[0].max(initial=0) * norms[1].max(initial=0) < 2**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    scores = (
        np.clip(left, -(2**62), 2**62).astype(np.int64)
        @ np.clip(right, -(2**62), 2**62).astype(np.int64).T
    )
    for row, column in zip(*np.nonzero(np.outer(*norms) >= 2**62)):
        score = sum(
            int(a) * int(b) for a, b in zip(left[row].tolist(), right[column].tolist())
        )
        scores[row, column] = min(max(score, -OVERFLOW), OVERFLOW)
    return scores


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            squared_norms(vectors)[:, None]
            + squared_norms(pivots)
            - 2 * vectors @ pivots.T,
            0,
        )
    )


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pivot = np.empty(len(vectors), np.int64)
    distance = np.empty(len(vectors))
    for block in blocks(len(vectors)):
        block_distances = pairwise_distances(vectors[block], pivots)
        pivot[block], distance[block] = block_distances.argmin(
            axis=1
        ), block_distances.min(axis=1)
    return pivot, distance


def choose_pivots(
    sample: np.ndarray, n_pivots: int, n_annuli: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return k-means centroids of a shuffled ``sample`` and radii that split each cluster into equal-count annuli."""
    sample = sample.astype(float)
    pivots = sample[:n_pivots].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        pivot, _ = find_nearest_pivots(sample, pivots)
        totals = np.zeros(pivots.shape)
        counts = np.bincount(pivot, minlength=len(pivots))
        np.add.at(totals, pivot, sample)
        pivots[counts > 0] = totals[counts > 0] / counts[counts > 0, None]
    pivot, distance = find_nearest_pivots(sample, pivots)
    radii = np.zeros((len(pivots), n_annuli - 1))
    for pivot_id in np.unique(pivot):
        radii[pivot_id] = np.quantile(
            distance[pivot == pivot_id], np.arange(1, n_annuli) / n_annuli
        )
    return pivots, radii


def add_keys(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radii: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest ``pivot``, ``distance`` to it, annulus id (``cell``) and squared norm (``square``)."""
    for batch in batches:
        vectors = matrix(batch["vector"], pivots.shape[1])
        pivot, distance = find_nearest_pivots(vectors, pivots)
        cell = pivot * (radii.shape[1] + 1) + (distance[:, None] > radii[pivot]).sum(
            axis=1
        )
        yield with_columns(
            batch,
            pivot=pivot,
            distance=distance,
            cell=cell,
            square=squared_norms(vectors),
        )


def due_annuli(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    annuli: dict[str, np.ndarray],
    places: slice,
) -> Iterator[pa.RecordBatch]:
    """Rank the annuli for each query by score upper bound, and yield those in the rank slice ``places``
    whose bound reaches the query's minimum score (``floor``).

    By the triangle inequality, the distance from a query to an item is at least the difference of their distances
    to the pivot, and ``score = (|query|^2 + |item|^2 - distance^2) / 2``. An item's score also cannot exceed the
    pivot's score by more than its distance to the pivot times the query norm, which is the tighter bound when the
    query norm is much larger or smaller than the item norms.
    """
    annulus_scale = annuli["square"] + squared_norms(pivots)[annuli["pivot"]]
    for batch in split_batches(batches):
        vectors = matrix(batch["vector"], pivots.shape[1])
        sq_norms = squared_norms(vectors)[:, None]
        pivot_distances = pairwise_distances(vectors, pivots)[:, annuli["pivot"]]
        gaps = np.maximum(
            np.maximum(
                pivot_distances - annuli["outer"], annuli["inner"] - pivot_distances
            ),
            0,
        )
        gap_bound = (
            sq_norms + annuli["square"] - gaps**2
        ) / 2 + DISTANCE_TOLERANCE * (sq_norms + annulus_scale)
        pivot_bound = (vectors @ pivots.T)[:, annuli["pivot"]] + np.sqrt(
            sq_norms
        ) * annuli["outer"]
        norm_bound = np.sqrt(sq_norms * annuli["square"])
        bounds = np.minimum(
            gap_bound,
            np.minimum(pivot_bound, norm_bound)
            + DISTANCE_TOLERANCE * np.sqrt(sq_norms * annulus_scale),
        )
        order = np.lexsort((pivot_distances, -bounds))[:, places]
        min_scores = batch["floor"].to_numpy()[:, None]
        query_idx, rank = np.nonzero(
            (np.take_along_axis(bounds, order, 1) >= min_scores)
            | (min_scores == NO_SCORE)
        )
        yield pa.record_batch(
            {
                "query_id": batch["query_id"].take(query_idx),
                "cell": annuli["cell"][order[query_idx, rank]],
            }
        )


def bucket_annuli(sizes: np.ndarray, shelf_rows: int) -> dict[str, np.ndarray]:
    """Assign each annulus a bucket (``shelf``) and ``slot``. Only single-annulus buckets can exceed ``shelf_rows``."""
    assignments = np.empty((2, len(sizes)), np.int64)
    bucket = 0
    slot = 0
    bucket_size = 0
    for annulus, size in enumerate(sizes.tolist()):
        if slot == SLOTS_PER_BUCKET or (slot and bucket_size + size > shelf_rows):
            bucket, slot, bucket_size = bucket + 1, 0, 0
        assignments[:, annulus] = bucket, slot
        slot, bucket_size = slot + 1, bucket_size + size
    return {"shelf": assignments[0], "slot": assignments[1]}


def due_shelves(
    batches: Iterator[pa.RecordBatch],
    pivots: np.ndarray,
    annuli: dict[str, np.ndarray],
    places: slice,
) -> Iterator[pa.RecordBatch]:
    """Group ``due_annuli`` by query and bucket (``shelf``), with ``due`` as a bitmask of the slots to search."""
    for probes in due_annuli(batches, pivots, annuli, places):
        annulus = np.searchsorted(annuli["cell"], probes["cell"].to_numpy())
        columns = {
            "query_id": probes["query_id"],
            "shelf": annuli["shelf"][annulus],
            "due": 1 << annuli["slot"][annulus],
        }
        grouped = (
            pa.table(columns)
            .group_by(["query_id", "shelf"], use_threads=False)
            .aggregate([("due", "sum")])
        )
        yield from grouped.rename_columns({"due_sum": "due"}).select(
            list(columns)
        ).to_batches()


def _select_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` (query, item, score) columns of ``hits`` per query, breaking ties by lowest item id."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


def search_shelf(queries: pa.Table, members: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` ``members`` in its ``due`` slots that reach its ``floor``, excluding self-matches."""
    sides = queries["vector"], members["vector"]
    query_vectors, item_vectors = (
        matrix(
            side, width, float if pa.types.is_floating(side.type.value_type) else int
        )
        for side in sides
    )
    query_ids = queries["query_id"].to_numpy()
    slot_masks = queries["due"].to_numpy()
    item_ids = members["item_id"].to_numpy()
    slots = members["slot"].to_numpy()
    annuli = [
        (slot, item_ids[slots == slot], item_vectors[slots == slot])
        for slot in np.unique(slots)
    ]
    min_scores = np.maximum(queries["floor"].to_numpy(), NO_SCORE + 1)
    results = [np.empty((3, 0), np.int64)]
    for block in blocks(len(queries)):
        hits = results[:1]
        for slot, ids, vectors in annuli:
            rows = block.start + np.flatnonzero(slot_masks[block] >> slot & 1)
            scores = inner_products(query_vectors[rows], vectors)
            scores[query_ids[rows, None] == ids] = NO_SCORE
            exceeds_k = np.count_nonzero(scores >= min_scores[rows, None], axis=1) > k
            if exceeds_k.any():
                min_scores[rows[exceeds_k]] = np.partition(
                    scores[exceeds_k], -k, axis=1
                )[:, -k]
            row, column = np.nonzero(scores >= min_scores[rows, None])
            hits.append(
                _select_top_k(
                    np.stack([query_ids[rows[row]], ids[column], scores[row, column]]),
                    k,
                )
            )
        results.append(_select_top_k(np.hstack(hits), k))
    return pa.table(dict(zip(("query_id", "item_id", "score"), np.hstack(results))))
