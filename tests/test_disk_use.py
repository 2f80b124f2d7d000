"""Tests that fitting, search and serving keep write and shuffle volume low while returning exact results."""

import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwright.jobs.training import fit_catalog_model
from reelwright.operators import features
from reelwright.operators.models import load_model_version
from reelwright.search.metrics import INNER_PRODUCT
from reelwright.search.term_index import IndexLayout, TermIndex
from reelwright.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    settings,
    shuffled,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_bulk_fitting import fit_model, make_title_row
from tests.test_sparse_search import make_queries_and_items

N_TITLES = 2100


@pytest.fixture(scope="module")
def catalog(tmp_path_factory) -> str:
    """Write a synthetic movie catalog with Zipf-distributed terms, large enough to trigger a bulk search."""
    rng = random.Random(0)
    texts = (
        " ".join(f"w{int(5000 ** rng.random())}" for _ in range(60))
        for _ in range(N_TITLES)
    )
    titles = [make_title_row(n, "movie", text) for n, text in enumerate(texts)]
    return write_tables(tmp_path_factory.mktemp("worded"), titles=titles)


@pytest.fixture(scope="module")
def model(spark, catalog):
    return fit_catalog_model(Inputs(spark, catalog), "movie")


@pytest.fixture(scope="module")
def weight_bytes(model) -> int:
    """Return the size in bytes of the model's weights as uncompressed doubles."""
    return 8 * model.vectors.selectExpr("sum(size(weights))").first()[0]


def get_parquet_size_bytes(directory: str) -> int:
    return sum(
        file.stat().st_size
        for file in Path(directory.removeprefix("file:")).rglob("*.parquet")
    )


def test_saved_vectors_are_smaller_than_raw_weights(model, weight_bytes):
    assert 0 < get_parquet_size_bytes(f"{model.path}/vectors") < 0.8 * weight_bytes


def test_model_saved_with_unfactored_weights_loads_same_vectors(spark, model, tmp_path):
    shutil.copytree(
        model.path.removeprefix("file:"),
        tmp_path / "model",
        ignore=shutil.ignore_patterns("vectors"),
    )
    unfactored_df = model.vectors.drop("factors")
    unfactored_df.write.parquet(f"{tmp_path}/model/vectors")
    assert collect_sorted_tuples(
        load_model_version(spark, f"{tmp_path}/model").vectors, *unfactored_df.columns
    ) == collect_sorted_tuples(unfactored_df)


def make_incompressible_titles(count: int) -> list[dict]:
    """Generate synthetic movies, each with a single unique, poorly compressible token as its overview."""
    rng = random.Random(1)
    return [make_title_row(n, "movie", rng.randbytes(1000).hex()) for n in range(count)]


def test_indexed_vectors_are_lossless_and_smaller_than_raw_weights(model, weight_bytes):
    indexed_df = model.index().vectors
    assert collect_sorted_tuples(
        indexed_df, "item_id", "weights"
    ) == collect_sorted_tuples(model.vectors, "id", "weights")
    assert (
        0
        < get_parquet_size_bytes(indexed_df.inputFiles()[0].partition("/cell=")[0])
        < 0.8 * weight_bytes
    )


def test_factored_vectors_build_same_postings_with_smaller_shuffle(spark, model):
    def measure_postings(index: TermIndex) -> tuple[int, int]:
        with shuffled(spark) as io_metrics:
            (checksum,) = index._in_blocks().selectExpr("bit_xor(xxhash64(*))").first()
        return checksum, io_metrics["bytes"]

    unfactored_checksum, unfactored_bytes = measure_postings(
        TermIndex.of(model.index().items.drop("factors"), INNER_PRODUCT)
    )
    factored_checksum, factored_bytes = measure_postings(model.index())
    assert factored_checksum == unfactored_checksum
    assert factored_bytes < 0.9 * unfactored_bytes


def test_seed_selection_does_not_shuffle_text(spark, tmp_path):
    duplicate_titles = [
        make_title_row(200, "movie", "later", title="TITLE 3"),
        make_title_row(201, "movie", "no id", title="Title 4", id=None),
    ]
    model, _ = fit_model(
        spark, tmp_path, make_incompressible_titles(100) + duplicate_titles, "movie"
    )
    with shuffled(spark) as io_metrics:
        seeds = model.seeds()
    assert_same_rows(
        seeds.select("lowered", "seed_id"),
        [(f"title {n}", None if n == 4 else n) for n in range(100)],
    )
    assert io_metrics["bytes"] < 0.1 * 100 * 2000


def test_written_queries_are_smaller_than_raw_weights(
    spark, catalog, model, weight_bytes
):
    model.index()
    with shuffled(spark) as io_metrics:
        neighbours_df = model.neighbours(model.vectorize(model.items))
    assert_same_rows(
        neighbours_df.drop("distance"),
        brute_force.flatten_rankings(
            brute_force.fit_recommender(catalog, "movie").lists()
        ),
    )
    assert 0 < io_metrics["file_bytes"] < 0.8 * weight_bytes


def test_full_catalog_search_writes_only_neighbour_rows(spark, model):
    model.index("euclidean")
    with shuffled(spark) as io_metrics:
        neighbours_df = model.neighbours(metric="euclidean")
    assert collect_sorted_tuples(neighbours_df) == collect_sorted_tuples(
        model.neighbours(model.vectors.drop("factors"), metric="euclidean")
    )
    assert io_metrics["file_rows"] == 9 * N_TITLES


def test_vectors_are_shuffled_to_tiles_in_compressed_batches(
    spark, model, weight_bytes
):
    expected = collect_sorted_tuples(model.neighbours().filter("item_rank = 1"))
    with shuffled(spark) as io_metrics:
        assert collect_sorted_tuples(model.neighbours(n_neighbors=2)) == expected
    # In a 2x2 grid, each vector is sent to four tiles, two of which return a hit for it.
    assert io_metrics["rows"] < 3 * N_TITLES
    assert io_metrics["bytes"] < 0.7 * 4 * weight_bytes


def read_column_chunk_metadata(directory: str) -> list[pq.ColumnChunkMetaData]:
    file_metadata = map(
        pq.read_metadata, Path(directory.removeprefix("file:")).rglob("*.parquet")
    )
    row_groups = (
        metadata.row_group(n)
        for metadata in file_metadata
        for n in range(metadata.num_row_groups)
    )
    return [
        row_group.column(n)
        for row_group in row_groups
        for n in range(row_group.num_columns)
    ]


def test_model_tables_use_zstd_compression(model):
    for table in ("items", "vocabulary", "vectors"):
        assert {
            column.compression
            for column in read_column_chunk_metadata(f"{model.path}/{table}")
        } == {"ZSTD"}


def test_indexes_and_saved_neighbours_use_zstd_compression(model):
    model.neighbours()
    for artifact in ("index", "neighbours"):
        assert {
            column.compression
            for column in read_column_chunk_metadata(f"{model.path}/{artifact}")
        } == {"ZSTD"}


def test_overview_is_stored_once(spark, tmp_path):
    titles = [
        row | {"directors": ["Zoë 🎬"]} for row in make_incompressible_titles(100)
    ] + [make_title_row(100, "movie", "")]
    model, _ = fit_model(spark, tmp_path, titles, "movie")
    assert collect_sorted_tuples(model.items.drop("held_out")) == collect_sorted_tuples(
        features.build_documents(make_input_df(spark, "titles", titles))
    )
    assert (
        sum(
            column.total_uncompressed_size
            for column in read_column_chunk_metadata(f"{model.path}/items")
        )
        < 1.5 * 100 * 2000
    )


def test_cosine_neighbours_are_saved_without_distance_column(model):
    for neighbours_df in (model.neighbours(), model.saved_neighbours()):
        assert neighbours_df.filter("distance = 1 - similarity").count() == 9 * N_TITLES
    saved_columns = {
        column.path_in_schema
        for column in read_column_chunk_metadata(f"{model.path}/neighbours/cosine-10")
    }
    assert saved_columns == {"query_id", "item_rank", "item_id", "similarity"}


def test_build_documents_shuffles_only_rows_with_duplicate_ids(spark, tmp_path):
    exact_duplicates = [make_title_row(200, "movie", "twice")] * 2
    duplicate_id_rows = [
        make_title_row(201, "movie", "later", id=3),
        make_title_row(-1, "series", "first", id=4),
    ]
    null_id_rows = [
        make_title_row(202, "movie", "first", id=None),
        make_title_row(203, "movie", "later", id=None),
    ]
    rows = (
        make_incompressible_titles(100)
        + exact_duplicates
        + duplicate_id_rows
        + null_id_rows
    )
    titles = Inputs(spark, write_tables(tmp_path, titles=rows)).read("titles")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}), shuffled(
        spark
    ) as io_metrics:
        documents = collect_sorted_tuples(
            features.build_documents(titles, show_type="movie")
        )
    assert documents == collect_sorted_tuples(
        features.build_documents(titles).filter("show_type = 'movie'")
    )
    assert len(documents) == 101
    assert io_metrics["bytes"] < 0.2 * 100 * 2000


def test_index_shuffles_vectors_once_unless_duplicates_can_be_broadcast(spark):
    matrix = np.random.default_rng(2).random((300, 200))
    matrix[100:110], matrix[51] = matrix[7], matrix[50]
    items = make_queries_and_items(spark, matrix)[1].withColumn(
        "item_id", F.nullif("item_id", F.lit(50))
    )

    def build_index_rows(cell_bytes: int, broadcast_bytes: int) -> tuple[list, int]:
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
        ), shuffled(spark) as io_metrics:
            index = TermIndex.of(
                items,
                INNER_PRODUCT,
                layout=IndexLayout(cell_bytes=cell_bytes, saved_depth=4),
            )
        return index.vectors.drop("cell").sort("item_id").collect(), io_metrics["bytes"]

    single_cell, single_cell_bytes = build_index_rows(32 << 20, -1)
    (unshuffled, unshuffled_bytes), (repartitioned, repartitioned_bytes) = (
        build_index_rows(100_000, 20_000),
        build_index_rows(100_000, -1),
    )
    assert unshuffled == repartitioned == single_cell
    assert unshuffled_bytes < 0.1 * single_cell_bytes
    assert repartitioned_bytes < 1.3 * single_cell_bytes
