"""Intra-list similarity of sparse vectors, each with space-separated ``terms``, ``weights`` and ``dense`` values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def expand_factors_to_weights(vectors: pa.Table) -> pa.Table:
    """Replace the ``factors`` column, if present, with ``weights``. See ``search.factored`` for the encoding."""
    if "factors" not in vectors.column_names:
        return vectors
    raw_weights, norms, scales = vectors["factors"].combine_chunks().flatten()
    counts = pc.list_value_length(raw_weights).to_numpy()
    weights = (
        raw_weights.flatten().to_numpy()
        / norms.to_numpy().repeat(counts)
        * scales.to_numpy().repeat(counts)
    )
    weight_lists = pa.ListArray.from_arrays(
        np.cumulative_sum(counts, dtype=np.int32, include_initial=True), weights
    )
    return vectors.drop_columns(["factors"]).append_column("weights", weight_lists)


def sum_preceding_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each vector with the sum of its inner products with the preceding vectors in its ranked list.

    Rows must be grouped by list and sorted by ``item_rank``. The last list of each batch may be incomplete, so it is
    buffered until the next batch.
    """
    buffer = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffer, batch])
        last_list_start = len(rows) - rows["item_rank"][-1].as_py()
        yield from _with_preceding_inner_products(rows[:last_list_start])
        buffer = rows[last_list_start:].to_batches()
    if buffer:
        yield from _with_preceding_inner_products(pa.Table.from_batches(buffer))


def _with_preceding_inner_products(ranked_items: pa.Table) -> list[pa.RecordBatch]:
    ranked_items, list_ids = expand_factors_to_weights(ranked_items), np.cumsum(
        ranked_items["item_rank"].to_numpy() == 1
    )
    term_strings, weight_lists = (
        ranked_items[name].combine_chunks() for name in ("terms", "weights")
    )
    terms = (
        pc.split_pattern(term_strings.filter(pc.not_equal(term_strings, "")), " ")
        .flatten()
        .dictionary_encode()
    )
    row_idx = pc.list_parent_indices(weight_lists).to_numpy()
    weights = weight_lists.flatten().to_numpy()
    keys = list_ids[row_idx] * len(terms.dictionary) + terms.indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    products = np.bincount(
        row_idx[order],
        _multiply_by_prefix_sum(keys[order], weights[order]),
        len(ranked_items),
    ).astype(float)
    dense = pc.list_flatten(ranked_items["dense"]).to_numpy()
    for coordinate in dense.reshape(
        len(ranked_items), len(dense) // max(len(ranked_items), 1)
    ).T:
        products += _multiply_by_prefix_sum(list_ids, coordinate)
    return (
        ranked_items.drop_columns(["terms", "weights", "dense"])
        .append_column("to_earlier", [products])
        .to_batches()
    )


def _multiply_by_prefix_sum(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Multiply each value by its exclusive prefix sum within its run of equal ``keys``."""
    prefix_sums = np.zeros(len(values))
    active_idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    lag = 1
    while len(active_idx):
        prefix_sums[active_idx] += values[active_idx - lag]
        lag += 1
        active_idx = active_idx[
            (active_idx >= lag) & (keys[active_idx - lag] == keys[active_idx])
        ]
    return values * prefix_sums
