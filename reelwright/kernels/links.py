"""Map-side combiner that merges graph edges for the connected-components job."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

BATCHES_PER_MERGE = 100


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find array ``roots``, which maps each node index to the smallest in its component."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite ``(node, parent)`` edges so each node points to the smallest node in its local component."""
    while batch_group := list(islice(batches, BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        parents = nodes[
            merge_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )
