"""Tests that the sparse nearest-neighbour join is correct across index layouts and prunes most candidates."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.jobs.training import fit_catalog_model
from reelwright.operators.models import METRICS
from reelwright.schemas import SHOW_TYPES
from reelwright.search import sparse
from reelwright.search.metrics import INNER_PRODUCT
from reelwright.search.term_index import IndexLayout, TermIndex
from reelwright.session import map_concurrently
from reelwright.sources.inputs import Inputs
from reelwright.storage.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, get_scan_metrics, collect_sorted_tuples

# With these limits, nearly every term is frequent enough to have tail postings, and every list exceeds saved_depth.
SMALL_LAYOUT = IndexLayout(head_rows=4, saved_depth=8)
VECTOR_SCHEMA = "id long, terms array<string>, weights array<double>, frequencies array<long>, dense array<double>"


@pytest.fixture(scope="module", params=SHOW_TYPES)
def model(request, spark, catalog_dir):
    return fit_catalog_model(Inputs(spark, catalog_dir), request.param)


@pytest.mark.parametrize("options", [{"metric": "chebyshev"}, {"n_neighbors": 1}])
def test_rejects_invalid_options(model, options):
    with pytest.raises(ValueError):
        model.neighbours(**options)


def make_queries_and_items(spark, matrix: np.ndarray, dense_dims: int = 0):
    """Build query and item DataFrames from the matrix rows, treating the last ``dense_dims`` columns as dense."""
    weights, dense = np.hsplit(matrix, [matrix.shape[1] - dense_dims])
    doc_freq = np.count_nonzero(weights, axis=0)
    row_terms = enumerate(map(np.flatnonzero, weights))
    rows = [
        (
            i,
            *(
                arr.tolist()
                for arr in (
                    terms.astype(str),
                    weights[i, terms],
                    doc_freq[terms],
                    dense[i],
                )
            ),
        )
        for i, terms in row_terms
    ]
    vectors = materialize(spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1))
    return vectors.selectExpr(
        "*", "id AS query_id", "id AS skip_id"
    ), vectors.withColumnRenamed("id", "item_id")


@pytest.mark.parametrize("dimensions", [0, 2])
def test_matches_brute_force_with_ties_and_duplicates(spark, dimensions):
    rng = random.Random(dimensions)
    matrix = np.zeros((400, 40 + dimensions))
    for vector in matrix:
        terms = sorted({int(40 * rng.random() ** 3) for _ in range(rng.randint(0, 5))})
        vector[terms] = rng.choices([0.125, 0.25, 0.5], k=len(terms))
        vector[40:] = rng.choices([-0.5, 0.0, 0.125, 0.25], k=dimensions)
    queries, items = make_queries_and_items(spark, matrix, dimensions)

    def assert_matches_brute_force(metric):
        expected = {}
        for query_id, vector in enumerate(matrix):
            scores = (
                -np.linalg.norm(matrix - vector, ord=metric.power, axis=1)
                if metric.power
                else matrix @ vector
            )
            expected[query_id] = brute_force.rank_top_k(
                range(len(matrix)), scores.round(metric.decimals), 3, {query_id}
            )
        build_index = partial(
            TermIndex.of, items, metric, layout=IndexLayout(head_rows=6)
        )
        assert_same_rows(
            sparse.nearest(queries, build_index, 3),
            brute_force.flatten_rankings(expected),
        )

    map_concurrently(spark, assert_matches_brute_force, METRICS.values())


def share_of_postings_met(search: sparse.SparseSearch) -> float:
    """Return the fraction of query-item posting pairs on frequent terms that the search visits."""
    frequent_postings = search.index.postings.filter("is_bounded AND term != ''")
    all_pairs = search.asked.select(F.explode("terms").alias("term")).join(
        frequent_postings, "term"
    )
    return (
        search.visits().join(frequent_postings, ["term", "block"]).count()
        / all_pairs.count()
    )


def test_bounds_prune_most_postings_of_frequent_terms(spark, data_root, monkeypatch):
    movie_model = fit_catalog_model(Inputs(spark, f"{data_root}/sf0.01"), "movie")
    monkeypatch.setattr(sparse.SparseSearch, "lists", share_of_postings_met)
    queries = movie_model.vectors.selectExpr("*", "id AS query_id", "id AS skip_id")
    assert (
        sparse.nearest(
            queries, partial(movie_model.index, layout=IndexLayout(head_rows=16)), 9
        )
        < 0.4
    )


def test_tied_near_duplicates_avoid_all_pairs_comparison(spark, monkeypatch):
    queries, items = make_queries_and_items(
        spark, np.hstack([np.full((1500, 15), 0.25), np.eye(1500) / 4])
    )
    index = TermIndex.of(items, INNER_PRODUCT, layout=IndexLayout(head_rows=16))
    expected = {
        query_id: [(item_id, 15 / 16) for item_id in range(4) if item_id != query_id][
            :3
        ]
        for query_id in range(1500)
    }
    assert_same_rows(
        sparse.nearest(queries, lambda: index, 3),
        brute_force.flatten_rankings(expected),
    )
    monkeypatch.setattr(sparse.SparseSearch, "lists", share_of_postings_met)
    assert sparse.nearest(queries, lambda: index, 3) < 0.002


def test_small_query_batch_prunes_index_partitions(spark):
    queries, items = make_queries_and_items(
        spark, brute_force.l2_normalize(np.eye(4000) + np.eye(4000, k=1))
    )
    index = TermIndex.of(items, INNER_PRODUCT, layout=IndexLayout(cell_bytes=2500))
    neighbours_df = sparse.nearest(queries.filter("id = 7"), lambda: index, 3)
    assert collect_sorted_tuples(neighbours_df) == [
        (7, 1, 6, 0.5),
        (7, 2, 8, 0.5),
        (7, 3, 0, 0.0),
    ]
    (scan_metrics,) = get_scan_metrics(neighbours_df, "postings")
    assert scan_metrics["numPartitions"] <= 3 < index.head_cells / 5
