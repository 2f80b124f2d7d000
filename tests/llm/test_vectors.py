"""Tests for embedding deduplication and top-k search against brute-force references."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm import embedding_dedup, pivot_search, queries
from reelwright.llm.kernels.pivots import (
    SLOTS_PER_BUCKET,
    add_keys,
    choose_pivots,
    due_annuli,
    due_shelves,
    bucket_annuli,
)
from reelwright.llm.kernels.subspaces import (
    LEAF_ROWS,
    PARTS_PER_CELL,
    Crowds,
    find_leaves_in_range,
    route,
    prefilter_tile,
)
from tests.llm.corpora import connected_components
from tests.support import (
    LARGE_INPUT_CONF,
    read_rows,
    get_scan_metrics,
    settings,
    collect_sorted_tuples,
)


def table(spark, rows, column, kind):
    """Build a DataFrame of IDs and vectors, with extra columns that collide with the operators' internal names."""
    schema = f"vec_id bigint, {column} array<{kind}>, id int, cell int, copies int, score int"
    return spark.createDataFrame(
        [(*row, 0, 0, 0, 0) for row in rows], schema
    ).repartition(3)


def reference_similarity_clusters(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = connected_components(
        len(unit_vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(components)
    ]


def top_k_by_dot_product(vectors, query_ids, k):
    scores = (vectors @ vectors.T).tolist()
    rankings = {
        query: sorted(
            (-score, i) for i, score in enumerate(scores[query]) if i != query
        )
        for query in query_ids
    }
    return [
        (query, rank, i, -score)
        for query in query_ids
        for rank, (score, i) in enumerate(rankings[query][:k], 1)
    ]


@pytest.mark.parametrize(
    "width, threshold, layout",
    [
        (64, 0.95, {"cell_rows": 40}),
        (5, 0.9, {"block_size": 2, "cell_rows": 30, "sample_rows": 64}),
    ],
)
def test_counts_each_similar_pair_exactly_once(spark, width, threshold, layout):
    rng = np.random.default_rng(width)
    centers = rng.normal(size=(40, width))[np.maximum(rng.integers(-20, 40, 600), 0)]
    noise = rng.normal(size=centers.shape) * rng.uniform(0.05, 0.35, (600, 1))
    vectors = (centers + noise) * rng.uniform(0.1, 9, (600, 1))
    vectors = np.vstack([vectors, vectors[:30], vectors[[7] * 50]]).astype(np.float32)
    vectors_df = table(spark, enumerate(vectors.tolist()), "embedding", "float")
    with settings(spark, LARGE_INPUT_CONF):
        actual = collect_sorted_tuples(
            embedding_dedup.find_near_duplicate_vectors(vectors_df, threshold, **layout)
        )
    assert actual == reference_similarity_clusters(vectors.astype(float), threshold)


@pytest.mark.parametrize("threshold", [-0.5, 0.95, 0.9999])
def test_adjacent_dense_clusters_have_no_missing_or_duplicate_pairs(spark, threshold):
    rng = np.random.default_rng(0)
    angles = np.concatenate(
        [
            rng.normal(rng.choice([0, 0.3, 0.7, 3], 400), 0.03),
            rng.uniform(-0.5, 1.5, 100),
        ]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])[
        [*range(500), *range(40)]
    ]
    vectors_df = table(spark, enumerate(vectors.tolist()), "embedding", "double")
    result_df = embedding_dedup.find_near_duplicate_vectors(
        vectors_df, threshold, block_size=1, cell_rows=40
    )
    assert collect_sorted_tuples(result_df) == reference_similarity_clusters(
        vectors, threshold
    )


def test_routing_avoids_self_join_within_dense_cluster():
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.normal(size=64) + rng.normal(0, 0.05, (500, 64)),
            rng.normal(size=(1000, 64)),
        ]
    )
    batch = pa.record_batch({"id": np.arange(len(vectors)), "vector": list(vectors)})
    subspaces = embedding_dedup.build_random_subspaces(
        64, 0.95, block_size=8, seed=1
    ).with_trees(batch["vector"], depth=4)
    dense_clusters = Crowds(np.empty((0, 64)), np.arccos(0.95)).found_in(
        batch["vector"]
    )
    assignments = pa.Table.from_batches(
        route([batch], subspaces, dense_clusters)
    ).to_pandas()
    cluster_assignments = assignments[assignments.cell % PARTS_PER_CELL > 0]
    assert cluster_assignments.is_home.all() and set(cluster_assignments.id) == set(
        range(500)
    )


@pytest.mark.parametrize("width", [8, 64, 768])
def test_pair_at_threshold_stays_within_budget_with_equal_block_distances(width):
    rng = np.random.default_rng(width)
    subspaces = embedding_dedup.build_random_subspaces(
        width, 0.95, block_size=8, seed=1
    )
    midpoint, offset = rng.normal(size=(2, 300, width // 8, 8))
    offset -= (
        midpoint
        * (midpoint * offset).sum(axis=2, keepdims=True)
        / (midpoint**2).sum(axis=2, keepdims=True)
    )
    offset *= np.sqrt(0.025 / (width // 8)) / np.linalg.norm(
        offset, axis=2, keepdims=True
    )
    midpoint *= np.sqrt(0.975) / np.linalg.norm(midpoint, axis=(1, 2), keepdims=True)
    basis, _ = np.linalg.qr(subspaces.rotation)
    left, right = (
        pa.array(list((midpoint + delta).reshape(-1, width) @ basis.T))
        for delta in (offset, -offset)
    )
    diffs = subspaces.rotate(left).astype(int) - subspaces.rotate(right)
    assert (diffs**2).sum(axis=2).max() <= subspaces.budget
    assert (diffs**2).sum(axis=(1, 2)).max() <= subspaces.whole_budget
    assert np.array_equal(
        np.vstack([subspaces.rotate(left[i : i + 1]) for i in range(20)]),
        subspaces.rotate(left)[:20],
    )


@pytest.mark.parametrize(
    "layout", [{}, {"cell_rows": 700}, {"cell_rows": 400, "sample_rows": 16}]
)
def test_quantization_and_tile_tree_pruning_preserve_pairs_near_threshold(
    spark, layout
):
    rng = np.random.default_rng(3)
    rotation = embedding_dedup.build_random_subspaces(
        32, 0.95, block_size=8, seed=42
    ).rotation
    # Vectors aligned with the rotated axes have coordinates far outside the int8 range.
    base_vectors = np.vstack(
        [
            rng.normal(size=(1200, 32)),
            rotation.T / np.linalg.norm(rotation[0]) * np.sqrt(32),
        ]
    )
    vectors = np.vstack(
        [base_vectors + rng.normal(0, 0.23, base_vectors.shape) for _ in range(3)]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), "embedding", "double")
    assert collect_sorted_tuples(
        embedding_dedup.find_near_duplicate_vectors(vectors_df, **layout)
    ) == reference_similarity_clusters(vectors, 0.95)


def test_tile_tree_compares_close_pairs_once_and_prunes_most_others():
    rng = np.random.default_rng(0)
    points = np.vstack([np.zeros((600, 3)), rng.integers(-127, 128, (4400, 3))]).astype(
        np.int8
    )
    members = np.arange(4000)
    pair_counts = np.zeros((5000, 5000), np.int8)
    for probes, leaf in find_leaves_in_range(
        points, members, np.arange(5000), budget=200
    ):
        assert len(leaf) <= LEAF_ROWS
        pair_counts[np.ix_(probes, leaf)] += ~np.isin(probes, leaf)[:, None] | (
            probes[:, None] < leaf
        )
    pair_counts = np.triu(pair_counts + pair_counts.T, 1)[members]
    squared_norms = (points.astype(float) ** 2).sum(axis=1)
    is_close = np.triu(
        squared_norms[members, None] + squared_norms - 2.0 * points[members] @ points.T
        <= 200,
        1,
    )
    assert (
        pair_counts.max() == 1
        and pair_counts[is_close].all()
        and pair_counts.mean() < 0.1
    )


def test_prefilter_emits_only_vectors_with_close_codes_in_a_single_block():
    rng = np.random.default_rng(0)
    subspaces = embedding_dedup.build_random_subspaces(64, 0.95, block_size=8, seed=1)
    vectors = rng.normal(size=(3000, 64))
    vectors[:50] = vectors[50:100] + rng.normal(0, 0.1, (50, 64))
    batch = pa.record_batch({"id": np.arange(len(vectors)), "vector": list(vectors)})
    assignments = pa.Table.from_batches(
        route([batch], subspaces, Crowds(np.empty((0, 64)), 0.3), with_codes=True)
    ).to_pandas()
    tiles = (
        pa.Table.from_pandas(tile.assign(batch=0, is_member=True))
        for _, tile in assignments.groupby("cell")
    )
    assert sorted(
        vec_id
        for tile in tiles
        for vec_id in prefilter_tile(tile, subspaces)["id"].to_pylist()
    ) == list(range(100))


def test_embedding_dedup_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    similar_rows = [
        (10, [1.0, 0.0]),
        (10, None),
        (10, [1.0, 0.0]),
        (11, [1e300]),
        (12, [1e-300, 0.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors), *similar_rows, (13, [-1.0]), (None, [1.0, 0.0])],
        "embedding",
        "double",
    )
    assert collect_sorted_tuples(
        embedding_dedup.find_near_duplicate_vectors(vectors_df)
    ) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 0, 13, True),
    ]


def test_embedding_queries_match_reference(spark, corpus_dir):
    rows = sorted(read_rows(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert collect_sorted_tuples(
        queries.embedding_duplicate_groups(spark, corpus_dir)
    ) == reference_similarity_clusters(vectors, 0.95)
    expected = top_k_by_dot_product(
        np.floor(64 * vectors).astype(int), range(0, len(rows), 20), 20
    )
    result_df = queries.top_inner_products(spark, corpus_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("tile_rows", [16, None])
def test_search_is_exact_with_ties_and_duplicates_and_prunes_distant_annuli(
    spark, tile_rows
):
    rng = np.random.default_rng(0)
    vectors = 60 * np.eye(12, dtype=int)[rng.integers(0, 12, 700)] + rng.integers(
        -2, 3, (700, 12)
    )
    vectors = np.vstack([np.zeros((1, 12), int), vectors, vectors[[5] * 300]])
    vectors_df = table(spark, enumerate(vectors.tolist()), "vector", "int")
    with settings(spark, LARGE_INPUT_CONF):
        index = pivot_search.build_index(vectors_df, annulus_rows=8, sample_rows=500)
        top_k_df = pivot_search.search(
            index, vectors_df.where("vec_id % 6 = 0"), k=5, tile_rows=tile_rows
        )
        assert collect_sorted_tuples(top_k_df) == top_k_by_dot_product(
            vectors, range(0, len(vectors), 6), 5
        )

    thresholds_df = top_k_df.where("rank = 5").selectExpr("query_id", "score AS floor")
    queries_df = thresholds_df.join(
        vectors_df.selectExpr("vec_id AS query_id", "vector"), "query_id"
    )
    find_candidates = partial(
        due_annuli, pivots=index.pivots, annuli=index.annuli, places=slice(None)
    )
    n_candidates = queries_df.mapInArrow(
        find_candidates, "query_id bigint, cell bigint"
    ).count()
    assert n_candidates < 0.3 * thresholds_df.count() * len(index.annuli["cell"])


@pytest.mark.parametrize("scale", [1, 10**6])
def test_annulus_is_candidate_if_any_member_meets_threshold_regardless_of_norm(scale):
    rng = np.random.default_rng(0)
    vectors = scale * (
        rng.integers(-99, 100, (30, 6))[rng.integers(0, 30, 3000)]
        + rng.integers(-5, 6, (3000, 6))
    )
    pivots, radii = choose_pivots(vectors, n_pivots=60, n_annuli=4)
    (keyed_batch,) = add_keys(
        [pa.record_batch({"vector": list(vectors)})], pivots, radii
    )
    aggregations = {
        "inner": ("distance", "min"),
        "outer": ("distance", "max"),
        "square": ("square", "max"),
    }
    annuli = (
        keyed_batch.to_pandas()
        .groupby(["cell", "pivot"], as_index=False)
        .agg(**aggregations)
    )
    annuli = {name: column.to_numpy() for name, column in annuli.items()}

    query_vectors = rng.integers(-3, 4, (200, 6)) * rng.choice([1, 30, 3000], (200, 1))
    scores = query_vectors @ vectors.T
    thresholds = np.sort(scores)[:, -10]
    batch = pa.record_batch(
        {
            "query_id": np.arange(len(query_vectors)),
            "vector": list(query_vectors),
            "floor": thresholds,
        }
    )
    candidates = pa.Table.from_batches(due_annuli([batch], pivots, annuli, slice(None)))
    query_ids, item_ids = np.nonzero(scores >= thresholds[:, None])
    assert set(zip(query_ids, keyed_batch["cell"].to_numpy()[item_ids])) <= set(
        zip(*candidates.to_pydict().values())
    )
    assert len(candidates) < 0.15 * len(query_vectors) * len(annuli["cell"])

    annuli |= bucket_annuli(np.ones(len(annuli["cell"]), int), shelf_rows=1000)
    candidate_buckets = pa.Table.from_batches(
        due_shelves([batch], pivots, annuli, slice(None))
    ).to_pandas()
    assert (
        annuli["slot"].max() == SLOTS_PER_BUCKET - 1
        and not candidate_buckets.duplicated(["query_id", "shelf"]).any()
    )
    decoded_candidates = {
        (query_id, cell)
        for query_id, bucket, slot_mask in candidate_buckets.itertuples(index=False)
        for cell in annuli["cell"][
            (annuli["shelf"] == bucket) & (slot_mask >> annuli["slot"] & 1 == 1)
        ]
    }
    assert decoded_candidates == set(zip(*candidates.to_pydict().values()))


def test_annuli_share_bucket_up_to_row_limit():
    assignments = bucket_annuli(np.array([50, 3, 4, 3, 1, 50, 2]), shelf_rows=10)
    assert (assignments["shelf"].tolist(), assignments["slot"].tolist()) == (
        [0, 1, 1, 1, 2, 3, 4],
        [0, 0, 1, 2, 0, 0, 0],
    )


def test_persisted_index_is_searchable_without_source_rows(spark, tmp_path):
    vectors = np.random.default_rng(1).integers(-9, 10, (40, 4))
    vectors_df = table(spark, enumerate(vectors.tolist()), "vector", "int")
    pivot_search.build_index(vectors_df, location=f"{tmp_path}/index")
    index = pivot_search.build_index(vectors_df.limit(0), location=f"{tmp_path}/index")
    assert collect_sorted_tuples(
        pivot_search.search(index, vectors_df, k=3)
    ) == top_k_by_dot_product(vectors, range(40), 3)


def test_search_round_scans_only_probed_pivot_partitions(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = 60 * np.eye(12, dtype=int)[np.arange(1200) % 12] + rng.integers(
        -2, 3, (1200, 12)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), "vector", "int")
    index = pivot_search.build_index(vectors_df, annulus_rows=8)
    scanned_dfs = []
    original_score = pivot_search.tiles.score
    monkeypatch.setattr(
        pivot_search.tiles,
        "score",
        lambda *args: scanned_dfs.append(args[1]) or original_score(*args),
    )
    assert collect_sorted_tuples(
        pivot_search.search(index, vectors_df.where("vec_id = 0"), k=2)
    ) == top_k_by_dot_product(vectors, [0], 2)
    assert scanned_dfs
    for members_df in scanned_dfs:
        members_df.collect()
        (metrics,) = get_scan_metrics(members_df, "members")
        assert (
            metrics["numPartitions"] < len(index.pivots) / 3
            and metrics["numOutputRows"] < len(vectors) / 3
        )


def test_search_includes_large_norm_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.5]),
        (2, [5e7, 0.0]),
        (20, [0.0, 5e7]),
        (3, [0.0, 0.0, 3e38]),
    ]
    table(spark, rows, "embedding", "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_tuples(queries.top_inner_products(spark, str(tmp_path))) == [
        *[(0, 1, 2, 204_800_000_000), (0, 2, 1, 2048), (0, 3, 3, 0), (0, 4, 20, 0)],
        *[(20, 1, 1, 102_400_000_000), (20, 2, 0, 0), (20, 3, 2, 0), (20, 4, 3, 0)],
    ]


def test_search_handles_edge_cases(spark):
    large = 2**31 + 1
    edge_cases = [
        None,
        [1, None],
        [-(2**62), -(2**62)],
        [large, 1],
        [large],
        [],
        [-1, 0, 5],
        [2**31, 7 - large * 2**31],
    ]
    vectors_df = table(
        spark,
        [*enumerate(edge_cases), (6, [3, 3, 3]), (None, [9, 9])],
        "vector",
        "bigint",
    )
    index = pivot_search.build_index(vectors_df)
    assert collect_sorted_tuples(
        pivot_search.search(index, vectors_df.where("vec_id IN (0, 1, 3)"), k=4)
    ) == [
        (3, 1, 4, large**2),
        (3, 2, 7, 7),
        (3, 3, 5, 0),
        (3, 4, 6, -large),
    ]
    for query_id, k in [(3, 5), (2, 1)]:
        with pytest.raises(Exception, match="leaves 64 bits"):
            pivot_search.search(
                index, vectors_df.where(f"vec_id = {query_id}"), k
            ).collect()
    floats_df = spark.createDataFrame(
        [([-0.001, 0.5, float("nan"), float("-inf"), None],)], "embedding array<float>"
    )
    assert floats_df.select(pivot_search.quantize("embedding")).first()[0] == [
        -1,
        32,
        None,
        None,
        None,
    ]
