"""Top-k search over one tile of sparse vectors, using the additive scores defined in ``search.metrics``.

Similar items are grouped into small blocks, called strips, as in the block-max indexes of Ding and Suel (2011).
A query first computes an upper bound for each strip from its maximum base score, all its postings for rare terms, and
only its maximum weight for each common term. Only strips whose bound reaches the query's score threshold are then
scored item by item. If texts overlap so much that too few strips are pruned, the strip size is reduced.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.kernels.sparse import expand_factors_to_weights

# A term is common if it occurs in more than COMMON_SHARE of a tile's items, capped at MAX_COMMON terms.
COMMON_SHARE, MAX_COMMON = 1 / 200, 256
# Maximum number of items that share one upper bound.
STRIP = 8
# Maximum queries per block, and approximate limit on the matches held in memory at once.
BLOCK, MOST_MATCHES = 64, 1 << 20
# Raise thresholds by scoring the highest-bound strips while candidates outnumber them by more than this factor.
CROWD = 4

_FLOAT32_EPSILON = 2.0**-23

ArrayTriple = tuple[np.ndarray, np.ndarray, np.ndarray]


def best_of_tile(
    queries: pa.Table,
    items: pa.Table,
    k: int,
    power: int | None,
    decimals: int,
    steered: bool,
) -> pa.Table:
    """Return ``(query_id, item_id, members, score)`` for each query's top ``k`` items that reach its ``floor``.

    Scores are quantized to units of ``10**-decimals``, and ties are broken in favor of the earlier item.
    """
    queries = expand_factors_to_weights(queries)
    items = expand_factors_to_weights(items)
    metric = _Metric(power, decimals, steered)
    tile = _ItemTile(items, metric, STRIP)
    # Sort so that queries with the same dense vector reuse the cached base scores.
    queries = (
        queries.take(np.lexsort(_to_dense_matrix(queries).T))
        if len(tile.axes)
        else queries
    )
    term_query_idx, weights = _flatten_weights(queries)
    dense_vectors = _to_dense_matrix(queries)
    offsets = metric.offsets(queries)
    thresholds = queries["floor"].to_numpy()
    term_ids = pc.index_in(_flatten_terms(queries), tile.terms).fill_null(-1).to_numpy()
    steering_coeffs = pc.list_flatten(queries["steers"]).to_numpy() if steered else None
    known_terms = _Terms(term_query_idx, term_ids, weights, steering_coeffs).part(
        term_ids >= 0
    )

    results, start, excess_cells = [], 0, 0
    while start < len(queries):
        block = tile.next_block(known_terms, start, len(queries))
        query_block = _QueryBlock(
            tile, known_terms.of(block), dense_vectors[block], offsets[block]
        )
        query_idx, rows, scores = query_block.best(k, thresholds[block])
        results.append((query_idx + start, rows, scores))
        start = block.stop
        excess_cells = max(excess_cells + query_block.excess(k), 0)
        # Scoring one strip costs about as much as reindexing eight postings.
        if 8 * excess_cells > len(tile.weights) and tile.strip > 2:
            tile = _ItemTile(items, metric, tile.strip // 2)
            excess_cells = 0
    query_idx, rows, scores = map(np.concatenate, zip(*results))
    top_items = items.select(["item_id", "members"]).take(rows)
    return top_items.add_column(
        0, "query_id", queries["query_id"].take(query_idx)
    ).append_column("score", [scores])


@dataclass(frozen=True)
class _Metric:
    power: int | None
    decimals: int
    steered: bool

    def mass(self, values: np.ndarray) -> np.ndarray:
        return abs(values) if self.power == 1 else values * values

    def gain(self, query_weights: np.ndarray, item_weights: np.ndarray) -> np.ndarray:
        return (
            np.minimum(query_weights, item_weights)
            if self.power == 1
            else query_weights * item_weights
        )

    def sizes(self, vectors: pa.Table) -> np.ndarray:
        row_idx, weights = _flatten_weights(vectors)
        return np.bincount(row_idx, self.mass(weights), len(vectors))

    def offsets(self, vectors: pa.Table) -> np.ndarray:
        """Return the contribution of each vector's norm to the base score of every pair it appears in."""
        return self.sizes(vectors) / -2 if self.power else np.zeros(len(vectors))

    def base(self, query_dense: np.ndarray, item_dense: np.ndarray) -> np.ndarray:
        """Return the dense features' contribution to the base score. Both inputs are indexed by dimension first."""
        return sum(
            self.mass(x - y) / -2 if self.power else x * y
            for x, y in zip(query_dense, item_dense)
        )

    def ticks(self, totals: np.ndarray) -> np.ndarray:
        scores = (
            -(np.maximum(-2 * totals, 0) ** (1 / self.power)) if self.power else totals
        )
        return np.rint(scores * 10.0**self.decimals)

    def total_below(self, thresholds: np.ndarray) -> np.ndarray:
        scores = (thresholds - 1) / 10.0**self.decimals
        return -(np.maximum(-scores, 0) ** self.power) / 2 if self.power else scores


class _Terms(NamedTuple):
    """Flattened query terms, sorted by query index (``owners``). ``numbers`` holds their term ids in the tile."""

    owners: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    steers: np.ndarray | None

    def part(self, selector: slice | np.ndarray) -> "_Terms":
        return _Terms(
            *(values if values is None else values[selector] for values in self)
        )

    def of(self, block: slice) -> "_Terms":
        block_terms = self.part(
            slice(*self.owners.searchsorted([block.start, block.stop]))
        )
        return block_terms._replace(owners=block_terms.owners - block.start)

    def starts(self, n_queries: int) -> np.ndarray:
        return self.owners.searchsorted(np.arange(n_queries + 1))


class _ItemTile:
    """Inverted index over items, grouped into strips with similar base scores and common terms.

    ``rows`` holds each item's row in the input table, or -1 for padding. ``terms`` is sorted by descending frequency.
    Posting positions (``places``) and ``weights`` are stored in runs that begin at ``starts``: one per common term and
    strip, then one per rare term. For upper bounds, each common term has a row of per-strip maximum weights in
    ``peaks``, and each rare term has its strip ids and weights in ``packed``.
    """

    def __init__(self, items: pa.Table, metric: _Metric, strip_size: int):
        (item_idx, weights), dense_vectors, offsets = (
            _flatten_weights(items),
            _to_dense_matrix(items),
            metric.offsets(items),
        )
        encoded = _flatten_terms(items).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), minlength=len(encoded.dictionary)
        )
        frequency_order = np.argsort(-counts, kind="stable")
        term_ids = (
            frequency_order.argsort().astype(np.int32).take(encoded.indices.to_numpy())
        )
        self.metric, self.strip = metric, strip_size
        self.terms = encoded.dictionary.take(frequency_order)
        self.counts = counts[frequency_order]
        n_common = min(
            MAX_COMMON * strip_size // STRIP,
            int(np.count_nonzero(counts > COMMON_SHARE * len(items))),
        )

        common_idx = np.flatnonzero(term_ids < n_common)
        term_signatures = np.bincount(
            item_idx[common_idx], np.ldexp(1.0, -term_ids[common_idx]), len(items)
        )
        rows = np.lexsort([term_signatures, np.rint(64 * offsets), *dense_vectors.T])
        self.rows = np.pad(
            rows, (0, -len(rows) % strip_size), constant_values=-1
        ).reshape(-1, strip_size)
        self.axes, self.offsets = (
            dense_vectors.T.take(self.rows, axis=1),
            np.append(offsets, -np.inf)[self.rows],
        )
        self.stretch = (
            1 / np.sqrt(np.maximum(metric.sizes(items)[rows], 1e-300)) - 1
            if metric.steered
            else None
        )
        self._point, self._best_bases = None, None

        positions = rows.argsort().astype(np.int32).take(item_idx)
        self.peaks = np.zeros((n_common, len(self.rows)), "f4")
        run_ids = term_ids + self.peaks.size
        run_ids[common_idx] = (
            term_ids[common_idx] * len(self.rows) + positions[common_idx] // strip_size
        )
        order = _stable_argsort(run_ids)
        self.places = positions.take(order)
        self.weights = weights.take(order)
        self.starts = _counts_to_offsets(
            np.bincount(run_ids, minlength=self.peaks.size + len(counts))
        )
        weight_bounds = _to_float32(
            self.weights * (1 + self.stretch.clip(0)[self.places])
            if metric.steered
            else self.weights
        )
        np.maximum.at(
            self.peaks.reshape(-1),
            run_ids.take(order[: len(common_idx)]),
            weight_bounds[: len(common_idx)],
        )
        strip_ids = (self.places // strip_size).astype(
            np.min_scalar_type(len(self.rows))
        )
        self.strip_type = strip_ids.dtype
        self.packed = [
            _pack_runs(values, self.starts[self.peaks.size :])
            for values in (strip_ids, weight_bounds)
        ]

    def next_block(self, query_terms: _Terms, start: int, n_queries: int) -> slice:
        """Return the next slice of queries to search together, beginning at ``start``."""
        terms = query_terms.of(slice(start, start + BLOCK))
        match_counts = self.counts[terms.numbers] * (terms.numbers >= len(self.peaks))
        first_slice = next(
            _slice_by_match_count(
                np.bincount(terms.owners, match_counts, min(BLOCK, n_queries - start))
            )
        )
        return slice(start, start + first_slice.stop)

    def best_bases(self, dense_vector: list[float]) -> np.ndarray:
        """Return each strip's maximum base score, rounded up, for a query with this dense vector."""
        if dense_vector != self._point:
            max_bases = np.asfortranarray(
                self.offsets + self.metric.base(dense_vector, self.axes)
            ).max(axis=1)
            self._point, self._best_bases = dense_vector, _to_float32(
                max_bases + 4 * _FLOAT32_EPSILON * abs(max_bases)
            )
        return self._best_bases

    def gains(
        self, query_terms: _Terms, term_idx: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of each query term in ``term_idx`` paired with its entry in ``postings``."""
        gains = self.metric.gain(
            query_terms.weights.take(term_idx), self.weights.take(postings)
        )
        if self.metric.steered:
            gains *= 1 + query_terms.steers.take(term_idx) * self.stretch.take(
                self.places.take(postings)
            )
        return gains


class _QueryBlock:
    """A block of queries with the score upper ``bounds`` of their cells, where a cell is a (query, strip) pair.

    For each query, ``matched`` holds the strip id of every posting of its rare terms, and ``scored`` counts the
    cells scored exactly.
    """

    def __init__(
        self,
        tile: _ItemTile,
        terms: _Terms,
        dense_vectors: np.ndarray,
        offsets: np.ndarray,
    ):
        common = terms.part(terms.numbers < len(tile.peaks))
        rare = terms.part(terms.numbers >= len(tile.peaks))
        self.tile = tile
        self.common = common
        self.rare = rare
        self.points = dense_vectors
        self.offsets = offsets
        self.bounds = np.empty((len(dense_vectors), len(tile.rows)), np.float32)
        self.matched = []
        self.scored = np.zeros(len(dense_vectors), int)
        metric = tile.metric
        counts = tile.counts.take(rare.numbers)
        packed_strips, packed_weights = (
            runs.take(rare.numbers).tolist() for runs in tile.packed
        )
        common_weights = _to_float32(common.weights)
        rare_weights = _to_float32(rare.weights)
        spans = (
            starmap(slice, pairwise(terms.starts(len(dense_vectors)).tolist()))
            for terms in (common, rare)
        )
        for bounds, dense_vector, common_span, rare_span in zip(
            self.bounds, dense_vectors.tolist(), *spans
        ):
            max_weights = tile.peaks.take(common.numbers[common_span], axis=0)
            if metric.power == 1:
                np.minimum(
                    common_weights[common_span, None], max_weights, out=max_weights
                ).sum(axis=0, out=bounds)
            else:
                common_weights[common_span].dot(max_weights, out=bounds)
            self.matched.append(
                np.frombuffer(b"".join(packed_strips[rare_span]), tile.strip_type)
            )
            query_weights = rare_weights[rare_span].repeat(counts[rare_span])
            np.add.at(
                bounds,
                self.matched[-1],
                metric.gain(
                    query_weights,
                    np.frombuffer(b"".join(packed_weights[rare_span]), np.float32),
                ),
            )
            # Bounds are summed in float32, so inflate them by more than the worst-case rounding error.
            bounds *= 1 + _FLOAT32_EPSILON * (
                len(max_weights) + rare_span.stop - rare_span.start + 8
            )
            if dense_vector or metric.power:
                bounds += tile.best_bases(dense_vector)

    def best(self, k: int, thresholds: np.ndarray) -> ArrayTriple:
        """Return query indices, item rows and quantized scores of each query's top ``k`` hits that reach its threshold."""
        tile = self.tile
        metric = self.tile.metric
        n_probes = 3 * k
        min_totals = np.maximum(metric.total_below(thresholds) - self.offsets, -1e300)
        while np.count_nonzero(
            is_candidate := self.bounds >= _to_float32(min_totals)[:, None]
        ) > CROWD * n_probes * len(thresholds):
            min_totals = np.maximum(
                metric.total_below(self._sure_floors(k, n_probes)) - self.offsets,
                min_totals,
            )
            n_probes *= CROWD
        top_k = np.empty(0, int), np.empty(0, int), np.empty(0)
        for query_idx, strip_ids, totals in self.totals(is_candidate):
            cell_idx, strip_positions = np.divmod(
                np.flatnonzero(totals >= min_totals[query_idx, None]), tile.strip
            )
            scores = metric.ticks(
                totals[cell_idx, strip_positions] + self.offsets[query_idx[cell_idx]]
            )
            hits = (
                query_idx[cell_idx],
                tile.rows[strip_ids[cell_idx], strip_positions],
                scores,
            )
            top_k = _select_rank_range(*map(np.concatenate, zip(top_k, hits)), 0, k)
        return top_k

    def excess(self, k: int) -> float:
        """Estimate the cells scored beyond the cost of smaller strips, using the median as those cannot prune ties."""
        return len(self.scored) * (
            np.median(self.scored) - 3 * k * CROWD - len(self.tile.rows) / 100
        )

    def _sure_floors(self, k: int, n_probes: int) -> np.ndarray:
        """Return a lower bound on each query's k-th best quantized score, from about ``n_probes`` highest-bound strips."""
        thresholds = np.full(len(self.bounds), -np.inf)
        group_size = min(len(self.tile.rows) // (CROWD * n_probes), 16)
        group_maxima = (
            self.bounds[:, : len(self.tile.rows) // group_size * group_size]
            .reshape(len(thresholds), group_size, -1)
            .max(axis=1)
        )
        for query_idx, strip_ids, totals in self.totals(
            self.bounds >= np.partition(group_maxima, -n_probes)[:, -n_probes, None]
        ):
            query_idx, _, kth_totals = _select_rank_range(
                query_idx, strip_ids, np.asfortranarray(totals).max(axis=1), k - 1, k
            )
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx],
                self.tile.metric.ticks(kth_totals + self.offsets[query_idx]),
            )
        return thresholds

    def totals(self, cell_mask: np.ndarray) -> Iterator[ArrayTriple]:
        """Score the selected cells in chunks, yielding query indices, strip ids and item totals without query offsets."""
        tile, cells = self.tile, np.flatnonzero(cell_mask)
        rare_slots, rare_gains = self._rare_gains(cell_mask, cells)
        self.scored += np.bincount(cells // len(tile.rows), minlength=len(cell_mask))
        term_starts = self.common.starts(len(cell_mask))
        term_counts = term_starts[1:] - term_starts[:-1]
        for chunk in _slice_by_match_count(
            (term_counts[cells // len(tile.rows)] + 1) * tile.strip
        ):
            query_idx, strip_ids = np.divmod(cells[chunk], len(tile.rows))
            totals = tile.offsets.take(strip_ids, axis=0)
            totals += tile.metric.base(
                self.points[query_idx].T[..., None], tile.axes.take(strip_ids, axis=1)
            )
            in_chunk = (rare_slots >= chunk.start * tile.strip) & (
                rare_slots < chunk.stop * tile.strip
            )
            np.add.at(
                totals.reshape(-1),
                rare_slots[in_chunk] - chunk.start * tile.strip,
                rare_gains[in_chunk],
            )

            cell_idx, term_idx = _expand_ranges(
                term_starts[query_idx], term_counts[query_idx]
            )
            run_ids = (
                self.common.numbers[term_idx] * len(tile.rows) + strip_ids[cell_idx]
            )
            run_starts = tile.starts.take(run_ids)
            pair_idx, postings = _expand_ranges(
                run_starts, tile.starts.take(run_ids + 1) - run_starts
            )
            common_slots = (
                cell_idx.take(pair_idx) * tile.strip
                + tile.places.take(postings) % tile.strip
            )
            np.add.at(
                totals.reshape(-1),
                common_slots,
                tile.gains(self.common, term_idx.take(pair_idx), postings),
            )
            yield query_idx, strip_ids, totals

    def _rare_gains(
        self, cell_mask: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat item index and score contribution of each rare-term match in the selected ``cells``."""
        tile, rare = self.tile, self.rare
        match_idx = np.flatnonzero(
            np.concatenate(
                [
                    query_mask.take(strip_ids)
                    for query_mask, strip_ids in zip(cell_mask, self.matched)
                ]
            )
        )
        match_offsets = _counts_to_offsets(tile.counts.take(rare.numbers))
        term_idx = match_offsets.searchsorted(match_idx, "right") - 1
        postings = (
            tile.starts.take(rare.numbers + tile.peaks.size) - match_offsets[:-1]
        ).take(term_idx) + match_idx
        strip_ids, strip_positions = np.divmod(tile.places.take(postings), tile.strip)
        cell_idx = cells.searchsorted(
            rare.owners.take(term_idx) * len(tile.rows) + strip_ids
        )
        return cell_idx * tile.strip + strip_positions, tile.gains(
            rare, term_idx, postings
        )


def _flatten_weights(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and weight of every term."""
    return (
        pc.list_parent_indices(vectors["weights"]).to_numpy(),
        pc.list_flatten(vectors["weights"]).to_numpy(),
    )


def _flatten_terms(vectors: pa.Table) -> pa.Array:
    """Return all terms in order. A vector's terms may be a list or a space-separated string."""
    terms = vectors["terms"].combine_chunks()
    if not pa.types.is_nested(terms.type):
        terms = pc.split_pattern(
            terms.filter(pc.list_value_length(vectors["weights"]).to_numpy() > 0), " "
        )
    return terms.flatten()


def _to_dense_matrix(vectors: pa.Table) -> np.ndarray:
    dense = pc.list_flatten(vectors["dense"]).to_numpy()
    return dense.reshape(len(vectors), len(dense) // len(vectors))


def _to_float32(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return values.astype(np.float32)


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(counts, include_initial=True)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integers below 2^31, using a faster plain sort of packed key-index pairs."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Pack each run of ``values`` into a byte string, which is faster to concatenate than an array."""
    buffers = [None, pa.py_buffer(starts * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers).to_numpy(
        zero_copy_only=False
    )


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)``, returning each element's range index and value."""
    range_idx = np.arange(len(counts)).repeat(counts)
    return range_idx, (starts + counts - counts.cumsum()).take(range_idx) + np.arange(
        len(range_idx)
    )


def _slice_by_match_count(match_counts: np.ndarray) -> Iterator[slice]:
    """Yield row slices with at most ``MOST_MATCHES`` matches each. A row above that limit gets its own slice."""
    start = 0
    offsets = _counts_to_offsets(match_counts)
    while start < len(match_counts):
        end = max(
            offsets.searchsorted(offsets[start] + MOST_MATCHES, "right") - 1, start + 1
        )
        yield slice(start, end)
        start = end


def _select_rank_range(
    query: np.ndarray, rows: np.ndarray, scores: np.ndarray, first: int, end: int
) -> ArrayTriple:
    """Select each query's hits with a zero-based rank in ``[first, end)``, breaking ties by the lower row index."""
    order = np.lexsort((rows, -scores, query))
    counts = np.bincount(query)
    order = order[
        _expand_ranges(
            counts.cumsum() - counts + first, counts.clip(first, end) - first
        )[1]
    ]
    return query[order], rows[order], scores[order]
