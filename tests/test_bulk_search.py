"""Tests that bulk sparse search returns exact top-k results and shuffles vectors rather than term matches."""

import random
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwright.kernels import pieces, postings
from reelwright.search import sparse, tiles
from reelwright.search.metrics import (
    EUCLIDEAN,
    INNER_PRODUCT,
    MANHATTAN,
    STEERED_PRODUCT,
)
from reelwright.search.term_index import IndexLayout, TermIndex
from tests import brute_force
from tests.support import assert_same_rows, shuffled
from tests.test_sparse_search import VECTOR_SCHEMA, make_queries_and_items


def make_tied_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate vectors with 60 term weights and `dimensions` dense values, with many ties, duplicates and empty term lists."""
    rng = random.Random(dimensions)
    matrix = np.zeros((count, 60 + dimensions))
    for vector in matrix:
        terms = sorted({int(60 * rng.random() ** 3) for _ in range(rng.randint(0, 6))})
        vector[terms] = rng.choices([0.125, 0.25, 0.5], k=len(terms))
        vector[60:] = rng.choices([-0.5, 0.0, 0.125, 0.25], k=dimensions)
    return matrix


def matrix_to_arrow_table(matrix: np.ndarray, **columns) -> pa.Table:
    term_ids = [np.flatnonzero(vector[:60]) for vector in matrix]
    vector_columns = {
        "weights": [vector[row_terms] for vector, row_terms in zip(matrix, term_ids)],
        "dense": list(matrix[:, 60:]),
    }
    vector_columns["steers"] = [row_terms % 3 / 2 for row_terms in term_ids]
    list_arrays = {
        name: pa.array(values, pa.list_(pa.float64()))
        for name, values in vector_columns.items()
    }
    return pa.table(
        columns
        | list_arrays
        | {"terms": [row_terms.astype(str).tolist() for row_terms in term_ids]}
    )


@pytest.mark.parametrize(
    "metric", [INNER_PRODUCT, STEERED_PRODUCT, MANHATTAN, EUCLIDEAN], ids=str
)
@pytest.mark.parametrize(
    "dimensions, k, item_rows", [(0, 3, 299), (2, 3, 70), (2, 40, 25), (0, 400, 100)]
)
def test_pieces_of_any_size_equal_dense_arithmetic(
    metric, dimensions, k, item_rows, monkeypatch
):
    monkeypatch.setattr(postings, "STRIP", 16)
    matrix = make_tied_vectors(300, dimensions)
    ids = range(300)
    tables = {
        "query": matrix_to_arrow_table(matrix, query_id=ids),
        "item": matrix_to_arrow_table(matrix, item_id=ids, members=[[n] for n in ids]),
    }
    rows = pa.table(
        {side: table.to_struct_array() for side, table in tables.items()}
    ).take(list(reversed(ids)))
    search_fn = partial(
        pieces.hits, kernel=partial(postings.best_of_tile, k=k, **asdict(metric)), k=k
    )
    actual = pa.Table.from_batches(
        pieces.meet(rows.to_batches(64), search_fn, 170, item_rows)
    )
    actual = actual.sort_by([("score", "descending"), ("item_id", "ascending")])
    query_ids, item_ids, quantized_scores = (
        actual[name].to_numpy() for name in ("query_id", "item_id", "score")
    )

    for query_id, vector in enumerate(matrix):
        scores = (
            -np.linalg.norm(matrix - vector, ord=metric.power, axis=1)
            if metric.power
            else matrix @ vector
        )
        if metric.steered:
            scores += (brute_force.l2_normalize(matrix[:, :60]) - matrix[:, :60]) @ (
                vector[:60] * (np.arange(60) % 3 / 2)
            )
        expected = np.rint(scores * 10.0**metric.decimals)
        top_k_ids = np.argsort(-expected, kind="stable")[:k]
        assert item_ids[query_ids == query_id][:k].tolist() == top_k_ids.tolist()
        assert (
            quantized_scores[query_ids == query_id][:k].tolist()
            == expected[top_k_ids].tolist()
        )


def test_bulk_search_shuffles_few_rows_per_vector(spark):
    matrix = make_tied_vectors(3000, 2)
    matrix[100:110] = matrix[7]
    queries, items = make_queries_and_items(spark, matrix, 2)
    with shuffled(spark) as shuffle_metrics:
        actual = sparse.nearest(
            queries,
            partial(
                TermIndex.of, items, INNER_PRODUCT, layout=IndexLayout(saved_depth=2)
            ),
            3,
        )
        actual = list(map(tuple, actual.collect()))
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, kind="stable")[:, :3].tolist()
    expected = {
        query_id: [(item_id, float(scores[query_id, item_id])) for item_id in item_ids]
        for query_id, item_ids in enumerate(top_k_ids)
    }
    assert_same_rows(actual, brute_force.flatten_rankings(expected))
    assert shuffle_metrics["rows"] <= 15 * len(matrix)


def test_multi_cell_index_shuffles_each_vector_once(spark):
    matrix = np.random.default_rng(2).random((300, 200))
    matrix[100:110] = matrix[7]
    items = make_queries_and_items(spark, matrix)[1].withColumn(
        "item_id", F.nullif("item_id", F.lit(50))
    )

    def build_index(cell_bytes: int) -> tuple[TermIndex, int]:
        with shuffled(spark) as shuffle_metrics:
            index = TermIndex.of(
                items,
                INNER_PRODUCT,
                layout=IndexLayout(cell_bytes=cell_bytes, saved_depth=4),
            )
        return index, shuffle_metrics["bytes"]

    (single_cell, single_cell_bytes), (multi_cell, multi_cell_bytes) = build_index(
        32 << 20
    ), build_index(100_000)
    assert (
        single_cell.vector_cells
        == 1
        < multi_cell.vector_cells
        == len(multi_cell.vectors.inputFiles())
    )
    assert (multi_cell.count, multi_cell.most_copies) == (290, 4)
    assert (
        multi_cell.vectors.drop("cell").sort("item_id").collect()
        == single_cell.vectors.drop("cell").sort("item_id").collect()
    )
    assert multi_cell_bytes < 1.3 * single_cell_bytes


def make_zipf_vectors(count: int) -> tuple[pa.Table, pa.Table]:
    """Generate unit-norm queries and items, each with up to 30 Zipf-distributed terms from a vocabulary of 20,000."""
    sampled_terms = (20_000 ** np.random.default_rng(0).random((count, 30))).astype(int)
    term_ids = [np.unique(row_terms) for row_terms in sampled_terms]
    weights = [
        np.log1p(row_terms) / np.linalg.norm(np.log1p(row_terms))
        for row_terms in term_ids
    ]
    vector_columns = {
        "terms": [row_terms.astype(str).tolist() for row_terms in term_ids],
        "weights": weights,
    }
    vector_columns["dense"] = pa.array([[]] * count, pa.list_(pa.float64()))
    queries = pa.table(
        {"query_id": range(count), "floor": [-np.inf] * count} | vector_columns
    )
    return queries, pa.table(
        {"item_id": range(count), "members": [[n] for n in range(count)]}
        | vector_columns
    )


def test_search_prunes_most_items_and_postings(monkeypatch):
    (queries, items), scored_counts, postings_per_block, original_totals = (
        make_zipf_vectors(20_000),
        [],
        {},
        postings._QueryBlock.totals,
    )

    def spy_totals(block, selection_mask):
        scored_counts.append(selection_mask.sum() * block.tile.strip)
        postings_per_block[block] = sum(map(len, block.matched))
        return original_totals(block, selection_mask)

    monkeypatch.setattr(postings._QueryBlock, "totals", spy_totals)
    actual = postings.best_of_tile(queries[:1000], items, 5, **asdict(INNER_PRODUCT))
    terms, weights = (items[name].combine_chunks() for name in ("terms", "weights"))
    term_ids = terms.values.cast("int64").to_numpy()
    row_indices = terms.value_parent_indices().to_numpy()
    estimated_matches = 0
    for query_id, actual_ids in zip(
        range(0, 1000, 10), actual["item_id"].to_numpy().reshape(1000, 5)[::10]
    ):
        query_weights = np.bincount(
            term_ids[row_indices == query_id], weights[query_id].as_py(), 20_000
        )[term_ids]
        quantized_scores = np.rint(
            np.bincount(row_indices, query_weights * weights.values.to_numpy()) * 1e9
        )
        assert (
            actual_ids.tolist()
            == np.argsort(-quantized_scores, kind="stable")[:5].tolist()
        )
        estimated_matches += 10 * np.count_nonzero(query_weights)
    assert sum(scored_counts) < 0.1 * 1000 * len(items)
    assert sum(postings_per_block.values()) < 0.02 * estimated_matches


@pytest.mark.parametrize(
    "metric", [INNER_PRODUCT, STEERED_PRODUCT, MANHATTAN, EUCLIDEAN], ids=str
)
@pytest.mark.parametrize(
    "dimensions, n_common, most_matches",
    [(0, 0, 900), (0, 6, 90_000), (2, 6, 900), (2, 0, 9000)],
)
def test_search_is_exact_with_rare_terms_raised_thresholds_and_small_batches(
    metric, dimensions, n_common, most_matches, monkeypatch
):
    for name, value in {
        "MAX_COMMON": n_common,
        "MOST_MATCHES": most_matches,
        "CROWD": 2,
    }.items():
        monkeypatch.setattr(postings, name, value)
    test_pieces_of_any_size_equal_dense_arithmetic(
        metric, dimensions, 3, 299, monkeypatch
    )


@pytest.mark.parametrize("n_common", [0, 256])
def test_ranking_resolves_score_differences_below_float32_precision(
    n_common, monkeypatch
):
    monkeypatch.setattr(postings, "MAX_COMMON", n_common)
    rng, ids = np.random.default_rng(1), range(600)
    matrix = rng.uniform(0.05, 0.2, 62) + rng.uniform(0, 2e-8, (600, 62))
    queries = matrix_to_arrow_table(
        matrix * ([1] * 60 + [-50, 1]), query_id=ids, floor=[-np.inf] * 600
    )
    items = matrix_to_arrow_table(matrix, item_id=ids, members=[[n] for n in ids])
    actual = postings.best_of_tile(queries, items, 3, **asdict(INNER_PRODUCT))
    quantized_scores = np.rint(matrix * ([1] * 60 + [-50, 1]) @ matrix.T * 1e9)
    assert (
        actual["item_id"].to_pylist()
        == np.argsort(-quantized_scores, kind="stable")[:, :3].ravel().tolist()
    )


def test_tile_without_terms_is_ranked_by_dense_values():
    matrix = np.hstack([np.eye(4, 60), [[1.0], [0.25], [0.5], [0.25]]])
    ids = range(4)
    matrix[1:, :60] = 0
    queries = matrix_to_arrow_table(matrix, query_id=ids, floor=[-np.inf] * 4)
    items = matrix_to_arrow_table(matrix, item_id=ids, members=ids)
    actual = postings.best_of_tile(queries[:2], items[1:], 2, **asdict(INNER_PRODUCT))
    assert actual["item_id"].to_pylist() == [2, 1, 2, 1]


def test_terms_are_serialized_to_string_for_tile_scan_without_collisions(
    spark, monkeypatch
):
    term_lists = [
        ["a b"],
        ["a", "b"],
        ["a%20b"],
        [" "],
        [],
        ["%", "é"],
        ["a b", "%"],
        [" ", "a%20b", "b"],
    ]
    rows = [
        (n, row, [0.5] * len(row), [1] * len(row), [])
        for n, row in enumerate(term_lists)
    ]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1)
    terms_dtypes = []
    original_scan = tiles.scan

    def spy_scan(queries, items, *args):
        terms_dtypes.extend(
            dict(side.rows.dtypes)["terms"] for side in (queries, items)
        )
        return original_scan(queries, items, *args)

    monkeypatch.setattr(tiles, "scan", spy_scan)
    for threshold_name in ("BULK_QUERIES", "BULK_PAIRS"):
        monkeypatch.setattr(sparse, threshold_name, 0)
    index_factory = partial(
        TermIndex.of, vectors.withColumnRenamed("id", "item_id"), INNER_PRODUCT
    )
    actual = sparse.nearest(
        vectors.selectExpr("*", "id AS query_id", "id AS skip_id"), index_factory, 3
    )
    scores = np.array(
        [
            [len({*row} & {*other_row}) / 4 for other_row in term_lists]
            for row in term_lists
        ]
    )
    expected = {
        query_id: brute_force.rank_top_k(range(len(term_lists)), row, 3, {query_id})
        for query_id, row in enumerate(scores)
    }
    assert_same_rows(actual, brute_force.flatten_rankings(expected))
    assert terms_dtypes == ["string", "string"]
