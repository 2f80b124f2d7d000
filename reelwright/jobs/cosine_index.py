"""Incremental maintenance of the persisted cosine index over the vector store.

The index consists of a centroids table and a members table partitioned by cell. A centroid is added before its members
are written and dropped only once its cell is empty, so the next run can complete an interrupted one. That final step
also records each cell's ``size`` and ``rim`` (boundary), so a search only reads members of the cells it probes.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelwright.operators.relational import isin_large_list, union_all
from reelwright.schemas import DOUBLE, INT, LONG, TEXT, record
from reelwright.search.cells import (
    Cells,
    assign_to,
    cells_of,
    split_overgrown,
    usable_vectors,
    with_codes,
    with_extents,
)
from reelwright.storage.scratch import materialize
from reelwright.storage.tables import PartitionedTable, Table
from reelwright.storage.warehouse import Warehouse

CENTROIDS_SCHEMA = record(cell=INT, vector=BinaryType(), size=LONG, rim=DOUBLE)
MEMBERS_SCHEMA = record(
    id=TEXT,
    digest=LONG,
    code=BinaryType(),
    vector=BinaryType(),
    similarity=DOUBLE,
    cell=INT,
)


def build_or_update_index(
    warehouse: Warehouse, store_df: DataFrame, version: str | None = None
) -> Cells:
    """Build or update the cosine index of ``store_df`` and return it as read back from storage.

    Centroids are trained from scratch only if the index is missing. Otherwise new and changed vectors are assigned to
    the nearest existing cell, deleted vectors are removed, and oversized cells are split. If the index is already in
    sync with this ``version`` of the store, the store is not read.
    """
    centroids = warehouse.table("retrieval/cosine_index/centres", CENTROIDS_SCHEMA)
    members = warehouse.partitioned_table(
        "retrieval/cosine_index/members", MEMBERS_SCHEMA, "cell"
    )
    if version is None or not centroids.has_written(version):
        _sync_changed_cells(store_df, centroids, members)
        while _split_oversized_cells(centroids, members):
            continue
        centroids.replace(with_extents(centroids.read(), members.read()), version)
    centroids_df = centroids.read()
    n_cells, n_members = centroids_df.agg(F.count("*"), F.sum("size")).first()
    return Cells(members.read(), centroids_df, n_cells, n_members or 0)


def _sync_changed_cells(
    store_df: DataFrame, centroids: Table, members: PartitionedTable
) -> None:
    """Rewrite only the cell partitions that gain or lose a vector."""
    current_df = store_df.select(
        F.col("chunk_id").alias("id"),
        "embedding",
        F.xxhash64("embedding").alias("digest"),
    )
    indexed_df = members.read()
    joined_df = current_df.drop("embedding").join(
        indexed_df.selectExpr("id", "cell", "digest AS indexed"), "id", "full"
    )
    changed_df = materialize(joined_df.filter("NOT digest <=> indexed"))
    vectors_df = materialize(
        usable_vectors(
            current_df.join(changed_df, "id", "left_semi"), "id", "embedding"
        )
    )
    added_dfs = []
    if not vectors_df.isEmpty():
        if centroids.read().isEmpty():
            centroids.replace(cells_of(vectors_df).centres)
        added_dfs = [
            materialize(
                with_codes(assign_to(centroids.read(), vectors_df)).join(
                    changed_df.select("id", "digest"), "id"
                )
            )
        ]
    if affected_cells := _collect_cell_ids(union_all([changed_df, *added_dfs])):
        unchanged_df = indexed_df.filter(isin_large_list("cell", affected_cells)).join(
            changed_df, "id", "left_anti"
        )
        members.replace_partitions(
            affected_cells,
            union_all([unchanged_df, *added_dfs]).hint("rebalance", "cell"),
        )


def _split_oversized_cells(centroids: Table, members: PartitionedTable) -> bool:
    """Reassign members of oversized cells to new, smaller cells, and return whether the cell count increased."""
    indexed_df = members.read()
    next_cell_id = centroids.read().agg(F.max("cell") + 1).first()[0]
    oversized_cells, new_centroids_df = split_overgrown(indexed_df, next_cell_id)
    if not oversized_cells:
        return False
    centroids.append(new_centroids_df)
    reassigned_df = assign_to(
        new_centroids_df, indexed_df.filter(isin_large_list("cell", oversized_cells))
    ).hint("rebalance", "cell")
    observation = Observation()
    members.replace_partitions(
        oversized_cells,
        reassigned_df.observe(observation, F.collect_set("cell").alias("cells")),
    )
    return len(observation.get["cells"]) > len(oversized_cells)


def _collect_cell_ids(df: DataFrame) -> list[int]:
    """Collect the distinct cell ids to the driver. This is safe because n vectors have only about sqrt(n) cells."""
    return df.agg(F.collect_set("cell")).first()[0]
