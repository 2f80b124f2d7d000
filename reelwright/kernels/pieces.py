"""Block nested-loop join of a task's queries and items, keeping memory use independent of the input size."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 64 << 20
# Larger batches do not improve the compression ratio.
QUERY_BATCH_ROWS = 1 << 13

Kernel = Callable[[pa.Table, pa.Table], pa.Table]
# Takes one query chunk and an iterator over all item chunks.
ChunkProcessor = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.Table]]


def meet(
    batches: Iterator[pa.RecordBatch],
    work: ChunkProcessor,
    query_rows: int,
    item_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each query chunk and all item chunks, spilling both sides to temporary files first.

    Each input row holds a ``query`` or an ``item``, either as a single record or as a compressed ``parcel`` of records.
    """
    with tempfile.TemporaryFile() as query_file, tempfile.TemporaryFile() as item_file:
        writers = {}
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for batch in batches:
            for side, file in (("query", query_file), ("item", item_file)):
                side_batch = pa.RecordBatch.from_struct_array(batch[side].drop_null())
                for rows in filter(
                    len,
                    (
                        unpacked([side_batch])
                        if side_batch.column_names == ["parcel"]
                        else [side_batch]
                    ),
                ):
                    if side not in writers:
                        writers[side] = pa.ipc.new_stream(
                            file, rows.schema, options=options
                        )
                    writers[side].write_batch(rows)
        for writer in writers.values():
            writer.close()
        for query_chunk in (
            _read_chunks(query_file, query_rows) if len(writers) == 2 else ()
        ):
            for result in work(query_chunk, _read_chunks(item_file, item_rows)):
                yield from result.to_batches(max_chunksize=1 << 16)


def packed(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.RecordBatch]:
    """Batch rows by the numeric key ``by`` and serialize their other columns into a compressed ``parcel`` column."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6), use_threads=False)
    for chunk in _coalesce_batches(batches, 64 * QUERY_BATCH_ROWS):
        keys = chunk[by].to_numpy()
        payload = chunk.drop_columns([by])
        order = np.argsort(keys, kind="stable")
        for group_idx in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            for start in range(0, len(group_idx), QUERY_BATCH_ROWS):
                with pa.ipc.new_stream(
                    sink := pa.BufferOutputStream(), payload.schema, options=options
                ) as writer:
                    writer.write_table(
                        payload.take(group_idx[start : start + QUERY_BATCH_ROWS])
                    )
                yield pa.record_batch(
                    {by: keys[group_idx[:1]], "parcel": [sink.getvalue().to_pybytes()]}
                )


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each ``parcel`` value into record batches."""
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(
                payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _read_chunks(file: IO[bytes], max_rows: int) -> Iterator[pa.Table]:
    file.seek(0)
    yield from _coalesce_batches(pa.ipc.open_stream(file), max_rows)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            head = batch[: max_rows - n_rows]
            batch = batch[max_rows - n_rows :]
            buffer.append(head)
            n_rows = n_rows + len(head)
            n_bytes = n_bytes + head.nbytes
            if n_rows == max_rows or n_bytes >= CHUNK_BYTES:
                chunk = pa.Table.from_batches(buffer).combine_chunks()
                buffer = []
                n_rows = 0
                n_bytes = 0
                yield chunk
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def hits(
    queries: pa.Table, pieces: Iterator[pa.Table], kernel: Kernel, k: int | None
) -> Iterator[pa.Table]:
    """Run ``kernel`` on the queries and every item chunk. Queries with a ``cells`` list probe only those cells.

    If ``k`` is set, hits that cannot reach a query's top ``k`` are pruned, and the kernel receives the current score
    threshold in the ``floor`` column.
    """
    query_ids = queries["query_id"]
    thresholds = np.full(len(queries), -np.inf)
    indexed_queries = queries.drop_columns(["query_id"]).append_column(
        "query_id", [np.arange(len(queries))]
    )

    def restore_query_ids(results: pa.Table) -> pa.Table:
        return results.set_column(
            results.column_names.index("query_id"),
            "query_id",
            query_ids.take(results["query_id"]),
        )

    candidates, n_unranked = [], 0
    for query_chunk, item_chunk in (
        _pair_queries_by_cell
        if "cells" in queries.column_names
        else _pair_queries_by_chunk
    )(indexed_queries, pieces):
        if k is None:
            yield restore_query_ids(kernel(query_chunk, item_chunk))
            continue
        chunk_thresholds = thresholds[query_chunk["query_id"].to_numpy()]
        if "floor" in query_chunk.column_names:
            query_chunk, chunk_thresholds = query_chunk.drop_columns(
                ["floor"]
            ), np.maximum(chunk_thresholds, query_chunk["floor"].to_numpy())
        candidates.append(
            kernel(query_chunk.append_column("floor", [chunk_thresholds]), item_chunk)
        )
        n_unranked += len(candidates[-1])
        if 2 * n_unranked >= k * len(queries):
            candidates = [_prune_to_top_k(pa.concat_tables(candidates), thresholds, k)]
            n_unranked = 0
    if candidates:
        yield restore_query_ids(
            _prune_to_top_k(pa.concat_tables(candidates), thresholds, k)
        )


def _pair_queries_by_chunk(
    queries: pa.Table, pieces: Iterator[pa.Table]
) -> Iterator[tuple[pa.Table, pa.Table]]:
    return ((queries, chunk.sort_by("item_id")) for chunk in pieces)


def _pair_queries_by_cell(
    queries: pa.Table, pieces: Iterator[pa.Table]
) -> Iterator[tuple[pa.Table, pa.Table]]:
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_idx = pc.list_parent_indices(queries["cells"]).to_numpy()[order]
    queries = queries.drop_columns(["cells"])
    for chunk in pieces:
        chunk = chunk.sort_by([("cell", "ascending"), ("item_id", "ascending")])
        for cell, start, size in zip(
            *np.unique(chunk["cell"].to_numpy(), return_index=True, return_counts=True)
        ):
            if len(
                rows := query_idx[
                    probed_cells.searchsorted(cell) : probed_cells.searchsorted(
                        cell, "right"
                    )
                ]
            ):
                yield queries.take(rows), chunk.slice(start, size)


def _prune_to_top_k(candidates: pa.Table, thresholds: np.ndarray, k: int) -> pa.Table:
    """Raise ``thresholds`` in place to each query's k-th best ``score`` and drop the candidates that fall below them.

    Candidates are compared by their upper bound ``most`` if that column exists, and otherwise by ``score``.
    """
    key_columns = ["query_id", "item_id"]
    scored = candidates.select([*key_columns, "score"]).drop_null()
    deduplicated = scored.group_by(key_columns, use_threads=False).aggregate(
        [("score", "max")]
    )
    query_idx = deduplicated["query_id"].to_numpy()
    scores = deduplicated["score_max"].to_numpy()
    counts = np.bincount(query_idx, minlength=len(thresholds))
    has_k_hits = counts >= k
    thresholds[has_k_hits] = scores[np.lexsort((-scores, query_idx))][
        (counts.cumsum() - counts)[has_k_hits] + k - 1
    ]
    upper_bounds = candidates[
        "most" if "most" in candidates.column_names else "score"
    ].to_numpy()
    return candidates.filter(
        upper_bounds >= thresholds[candidates["query_id"].to_numpy()]
    )
