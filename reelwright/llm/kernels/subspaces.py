"""Range joins on low-dimensional blocks of rotated unit vectors, with exact verification of candidate pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwright.kernels.links import merge_components
from reelwright.llm.kernels.text import to_binary_array, flatten
from reelwright.llm.kernels.vectors import blocks, split_batches, matrix, squared_norms

# Quantization steps in a coordinate of average magnitude. A vector's code has one byte per rotated coordinate. Squared
# distances between codes are integers, so all tasks agree on which block finds a pair first.
QUANTIZATION_STEPS = 40
# Vectors and the rotation matrix are first rounded to multiples of 1 / GRID_SCALE. Their dot products are then exact
# in float64 regardless of summation order, so every task computes the same code for a vector.
GRID_SCALE = 1 << 20
# Each cell has one part per crowd (a dense cluster of near-duplicates), plus part 0 for unclustered vectors.
PARTS_PER_CELL = 64
# Sample size for crowd detection, and the minimum number of sampled vectors in a crowd.
_CROWD_SAMPLE, _LEAST_CROWD = 2048, 8
# Safety margin for angle comparisons, well above floating-point rounding error.
_ANGLE_TOLERANCE = 1e-6
# Maximum leaf size of the k-d tree within a tile, and the number of query vectors compared with a leaf per batch.
LEAF_ROWS, _VISITORS_AT_ONCE = 256, 1024


class Subspaces(NamedTuple):
    """Parameters for rotating vectors, splitting them into blocks of ``block_size`` axes and assigning them to cells.

    ``splits`` holds one k-d tree per block: the root is node 1, node ``n`` has children ``2n`` and ``2n + 1``, and
    levels cycle through the axes. The codes of linked vectors are within squared distance ``whole_budget`` overall,
    and within ``budget`` in at least one block. ``rotation`` is in units of 1 / ``GRID_SCALE``.
    """

    rotation: np.ndarray
    block_size: int
    budget: int
    whole_budget: int
    splits: np.ndarray

    @property
    def depth(self) -> int:
        return self.splits.shape[1].bit_length() - 1

    def rotate(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Rotate and quantize each vector independently, returning codes indexed by vector, block and axis.

        Coordinates outside the byte range are clipped, which can only reduce the distance between two codes.
        """
        rows = np.rint(GRID_SCALE * _rescale_vectors(vectors, len(self.rotation)))
        rotated = (
            rows
            @ self.rotation
            / np.sqrt(squared_norms(rows.astype(np.int64)))[:, None]
        )
        quantized = np.rint(
            QUANTIZATION_STEPS * np.sqrt(len(self.rotation)) / GRID_SCALE * rotated
        )
        return (
            quantized.clip(-127, 127)
            .astype(np.int8)
            .reshape(len(rows), len(self.splits), self.block_size)
        )

    def with_trees(self, sample: pa.Array, depth: int) -> "Subspaces":
        """Return a copy with fitted k-d trees, splitting each node at the median of its ``sample`` vectors."""
        coordinates = self.rotate(sample)
        splits = np.zeros((len(self.splits), 1 << depth), np.int64)
        for block, tree in enumerate(splits):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                values = coordinates[:, block, level % self.block_size]
                order = np.lexsort((values, node))
                nodes, starts, counts = np.unique(
                    node[order], return_index=True, return_counts=True
                )
                tree[nodes] = values[order[starts + counts // 2]]
                node = 2 * node + (values >= tree[node])
        return self._replace(splits=splits)

    def home_cells(self, points: np.ndarray, block: int) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for level in range(self.depth):
            node = 2 * node + (
                points[:, level % self.block_size] >= self.splits[block, node]
            )
        return node + ((block - 1) << self.depth)

    def cells_in_range(
        self, points: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(point index, cell)`` for every cell whose bounding box is within ``budget`` of a point."""
        point_indices = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        gaps = np.zeros(points.shape, np.int64)
        for level in range(self.depth):
            axis = level % self.block_size
            split_delta = points[point_indices, axis] - self.splits[block, node]
            point_indices = np.tile(point_indices, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            gaps = np.tile(gaps, (2, 1))
            gaps[:, axis] = np.maximum(
                gaps[:, axis], np.concatenate([split_delta + 1, -split_delta])
            )
            in_range = squared_norms(gaps) <= self.budget
            point_indices = point_indices[in_range]
            node = node[in_range]
            gaps = gaps[in_range]
        return point_indices, node + ((block - 1) << self.depth)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarities are unchanged."""
    rows = matrix(vectors, width)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = _rescale_vectors(vectors, width)
    return rows / np.sqrt(squared_norms(rows))[:, None]


class Crowds(NamedTuple):
    """Dense clusters of near-duplicates. Vectors within ``link_angle / 2`` of the same centre are all linked."""

    centres: np.ndarray
    link_angle: float

    def found_in(self, sample: pa.Array | pa.ChunkedArray) -> "Crowds":
        """Return a copy centred on the means of the largest groups of linked vectors in a shuffled ``sample``."""
        unit_vectors = _l2_normalize(sample[:_CROWD_SAMPLE], self.centres.shape[1])
        adjacency = unit_vectors @ unit_vectors.T >= np.cos(self.link_angle)
        centres = self.centres[:0]
        while (
            len(centres) < PARTS_PER_CELL - 1
            and (degrees := adjacency.sum(axis=1)).max(initial=0) >= _LEAST_CROWD
        ):
            cluster = np.flatnonzero(adjacency[degrees.argmax()])
            adjacency[cluster] = adjacency[:, cluster] = False
            if norm := np.linalg.norm(total := unit_vectors[cluster].sum(axis=0)):
                centres = np.vstack([centres, total / norm])
        return self._replace(centres=centres)

    def place(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home part within a cell, and a mask of the parts in which it could have links."""
        angles = np.arccos(
            np.clip(
                _l2_normalize(vectors, self.centres.shape[1]) @ self.centres.T, -1, 1
            )
        )
        is_member = angles <= self.link_angle / 2 - _ANGLE_TOLERANCE
        in_range = angles <= 1.5 * self.link_angle + _ANGLE_TOLERANCE
        return np.insert(is_member, 0, False, axis=1).argmax(axis=1), np.insert(
            in_range, 0, True, axis=1
        )


def route(
    batches: Iterator[pa.RecordBatch],
    spaces: Subspaces,
    crowds: Crowds,
    with_codes: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, cell, is_home)`` for each vector's home cell part in every block and the later parts in range.

    A crowd member skips that crowd's parts in other cells. ``with_codes`` adds the vector's ``code`` column.
    """
    for batch in split_batches(batches, 1024):
        coordinates, (home_parts, parts_in_range) = spaces.rotate(
            batch["vector"]
        ), crowds.place(batch["vector"])
        codes = to_binary_array(
            coordinates.ravel().view(np.uint8),
            np.arange(len(batch) + 1) * len(spaces.rotation),
        )
        for block in range(len(spaces.splits)):
            rows, cells = spaces.cells_in_range(coordinates[:, block], block)
            pair_indices, parts = np.nonzero(parts_in_range[rows])
            rows = rows[pair_indices]
            cells = cells[pair_indices] * PARTS_PER_CELL + parts
            home_cells = (
                spaces.home_cells(coordinates[:, block], block) * PARTS_PER_CELL
                + home_parts
            )[rows]
            is_routed = np.where(
                (parts > 0) & (parts == home_parts[rows]),
                cells == home_cells,
                cells >= home_cells,
            )
            assignments = {
                "id": batch["id"].take(rows[is_routed]),
                "cell": cells[is_routed],
                "is_home": (cells == home_cells)[is_routed],
            }
            yield pa.record_batch(
                assignments
                | ({"code": codes.take(rows[is_routed])} if with_codes else {})
            )


def find_leaves_in_range(
    points: np.ndarray, members: np.ndarray, queries: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse a k-d tree over the ``members`` of ``points``, yielding each leaf's in-range ``queries`` and members.

    A query that is also a member skips all leaves after its own, so members of different leaves are compared only once.
    Nodes are split in half by rank, so duplicate points cannot produce oversized leaves.
    """
    coordinates = points.T.astype(np.int32, order="C")
    is_visited = np.zeros(len(points), bool)
    stack = [(members, queries, np.zeros((len(coordinates), len(queries)), np.int32))]
    while stack:
        members, queries, squared_gaps = stack.pop()
        if len(members) <= LEAF_ROWS:
            yield queries[~is_visited[queries]], members
            is_visited[members] = True
        elif len(queries):
            axis = coordinates[:, members].var(axis=1).argmax()
            query_values = coordinates[axis, queries]
            axis_budget = (
                budget - squared_gaps.sum(axis=0, dtype=np.int32) + squared_gaps[axis]
            )
            axis_budget[is_visited[queries]] = -1
            for child in np.array_split(
                members[np.argsort(coordinates[axis, members], kind="stable")], 2
            ):
                squared_gap = (
                    query_values - query_values.clip(*coordinates[axis, child[[0, -1]]])
                ) ** 2
                in_range = np.flatnonzero(squared_gap <= axis_budget)
                child_gaps = squared_gaps.take(in_range, axis=1)
                child_gaps[axis] = squared_gap[in_range]
                stack.append((child, queries[in_range], child_gaps))


def _is_within_distance(left: np.ndarray, right: np.ndarray, budget: int) -> np.ndarray:
    """Return a pairwise mask of the codes whose squared distance is at most ``budget``."""
    # For codes of up to 256 bytes, every sum below is an integer that float32 represents exactly.
    dtype = np.float32 if left[0].size <= 256 else np.float64
    left, right = (side.reshape(len(side), -1).astype(dtype) for side in (left, right))
    # Append two columns so that a single matrix product gives the squared distances.
    augmented_left = np.column_stack(
        [-2 * left, squared_norms(left), np.ones(len(left), dtype)]
    )
    return (
        augmented_left
        @ np.vstack([right.T, np.ones(len(right), dtype), squared_norms(right)])
        <= budget
    )


class _Pairs(NamedTuple):
    """A boolean matrix ``found`` of candidate pairs, whose ``rows`` and ``columns`` index a tile's vectors."""

    rows: np.ndarray
    columns: np.ndarray
    found: np.ndarray

    def trimmed(self) -> "_Pairs":
        used_rows = self.found.any(axis=1)
        mask = self.found[used_rows]
        used_columns = mask.any(axis=0)
        return _Pairs(
            self.rows[used_rows], self.columns[used_columns], mask[:, used_columns]
        )


def _find_candidate_pairs(
    tile: pa.Table, codes: np.ndarray, spaces: Subspaces
) -> Iterator[_Pairs]:
    """Yield the pairs that first match in this tile's block and also pass the distance filter on the full ``codes``.

    Members are compared with each other in the tile of their cell's first batch, unless they are in the same crowd.
    """
    cell, part = divmod(tile["cell"][0].as_py(), PARTS_PER_CELL)
    block = cell >> spaces.depth
    is_member = tile["is_member"].to_numpy()
    is_query = ~is_member | (part == 0 and tile["batch"][0].as_py() == 0)
    points = codes[:, block].copy()
    for queries, leaf in find_leaves_in_range(
        points, np.flatnonzero(is_member), np.flatnonzero(is_query), spaces.budget
    ):
        for chunk in blocks(len(queries) if len(leaf) else 0, _VISITORS_AT_ONCE):
            rows = queries[chunk]
            rows, columns, mask = _Pairs(
                rows,
                leaf,
                _is_within_distance(points[rows], points[leaf], spaces.budget),
            ).trimmed()
            if len(rows):
                mask &= _is_within_distance(
                    codes[rows], codes[columns], spaces.whole_budget
                )
                rows, columns, mask = _Pairs(rows, columns, mask).trimmed()
            if len(rows):
                mask &= ~np.isin(rows, leaf)[:, None] | (rows[:, None] < columns)
                for earlier_block in range(block):
                    mask &= ~_is_within_distance(
                        codes[rows, earlier_block],
                        codes[columns, earlier_block],
                        spaces.budget,
                    )
            if mask.any():
                yield _Pairs(rows, columns, mask).trimmed()


def prefilter_tile(tile: pa.Table, spaces: Subspaces) -> pa.Table:
    """Filter a tile to the rows that appear in a candidate pair and drop the ``code`` column."""
    data, _ = flatten(tile["code"].combine_chunks())
    codes = data.view(np.int8).reshape(len(tile), -1, spaces.block_size)
    is_candidate = np.zeros(len(tile), bool)
    for rows, columns, _ in _find_candidate_pairs(tile, codes, spaces):
        is_candidate[rows] = is_candidate[columns] = True
    return tile.drop_columns("code").filter(is_candidate)


def verify_tile(tile: pa.Table, spaces: Subspaces, threshold: float) -> pa.Table:
    """Return ``(id, links, root)``: each vector's verified link count in this tile and its component's lowest id."""
    vectors = tile["vector"].combine_chunks()
    copies = tile["copies"].to_numpy().astype(float)
    codes = np.concatenate(
        [
            spaces.rotate(vectors[chunk])
            for chunk in blocks(len(tile), _VISITORS_AT_ONCE)
        ]
    )
    ids, id_indices = np.unique(tile["id"], return_inverse=True)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids))
    for rows, columns, mask in _find_candidate_pairs(tile, codes, spaces):
        left, right = (
            _rescale_vectors(vectors.take(side), len(spaces.rotation))
            for side in (rows, columns)
        )
        mask &= (
            left
            @ right.T
            / np.outer(np.sqrt(squared_norms(left)), np.sqrt(squared_norms(right)))
            >= threshold
        )
        link_counts[id_indices[rows]] += mask @ copies[columns]
        link_counts[id_indices[columns]] += copies[rows] @ mask
        edge_rows, edge_columns = np.nonzero(
            mask & (roots[id_indices[rows], None] != roots[id_indices[columns]])
        )
        roots = merge_components(
            roots, id_indices[rows[edge_rows]], id_indices[columns[edge_columns]]
        )
    return pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "root": ids[roots]}
    ).filter(link_counts > 0)
