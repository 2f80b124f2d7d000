"""Best-fit decreasing bin packing with variable bin sizes, for one shard of chunks (Friesen and Langston 1986)."""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa

PIECE_KEY = ("doc_id", "version", "copy", "doc_offset")
_SHARD_BITS = 32


def pack_best_fit(
    lengths: list[int], costs: dict[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return the bin and offset of each chunk, and each bin's final size. ``lengths`` must be in descending order.

    Each chunk goes into the open bin, of any size, where it fits most tightly. If it fits in none, a new bin is
    opened with the size that has the lowest cost per token, counting at most the tokens still to be packed.
    Finally, every bin is resized to the cheapest size that holds its contents.
    """
    remaining_tokens, bin_loads, bin_ids, offsets = sum(lengths), [], [], []
    free_spaces, bins_by_free_space = [], {}
    for length in lengths:
        index = bisect_left(free_spaces, length)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
        else:
            _, free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            if free_space - length not in bins_by_free_space:
                insort(free_spaces, free_space - length)
            bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    bin_sizes = [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in bin_loads
    ]
    return bin_ids, offsets, bin_sizes


def pack_shard(chunks: pa.Table, costs: dict[int, float]) -> pa.Table:
    chunks = chunks.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in PIECE_KEY)]
    )
    bin_ids, offsets, bin_sizes = map(
        np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    placement_columns = {
        "sequence_id": chunks["shard"].to_numpy() << _SHARD_BITS | bin_ids,
        "capacity": bin_sizes[bin_ids],
        "sequence_offset": offsets,
    }
    return pa.table(
        {name: chunks[name] for name in (*PIECE_KEY, "n_tokens")} | placement_columns
    )
