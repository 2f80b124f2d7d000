"""The per-partition step of one round of distributed selection (Saukas and Song 1998)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BELOW, EQUAL, ABOVE = -1, 0, 1


def _lower_median(major: np.ndarray, minor: np.ndarray) -> dict[str, int]:
    """Return the lower median of the ``(major, minor)`` keys in linear time."""
    rank = (len(major) - 1) // 2
    median_major = np.partition(major, rank)[rank]
    rank -= np.count_nonzero(major < median_major)
    return {
        "major": median_major,
        "minor": np.partition(minor[major == median_major], rank)[rank],
    }


def sides(
    batches: Iterator[pa.RecordBatch], pivot: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    """Yield the ``size`` and median key of each ``side`` of the pivot. With no pivot, all keys count as above."""
    key_batches = [
        (batch["major"].to_numpy(), batch["minor"].to_numpy()) for batch in batches
    ]
    if not key_batches:
        return
    major, minor = map(np.concatenate, zip(*key_batches))
    key_sides = np.full(len(major), ABOVE, np.int8)
    if pivot:
        key_sides[(major < pivot[0]) | ((major == pivot[0]) & (minor < pivot[1]))] = (
            BELOW
        )
        key_sides[(major == pivot[0]) & (minor == pivot[1])] = EQUAL
    for side in (BELOW, EQUAL, ABOVE):
        if size := np.count_nonzero(mask := key_sides == side):
            yield pa.RecordBatch.from_pylist(
                [{"side": side, "size": size} | _lower_median(major[mask], minor[mask])]
            )
