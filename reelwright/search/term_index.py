"""A persisted inverted index: narrow (term, item, weight) rows, stored in Parquet partitions called cells.

A rare term's postings form a single block. A common term's postings are split into blocks of items with similar score
bounds, and each block into a head (its highest-weight items) and a tail. Per-block statistics give an upper bound on
its items' scores. The bound follows the prefix filters of Bayardo et al. (2007) and Anastasiu and Karypis (2014): if a
term is the rarest that a pair shares, only that term and more common ones can contribute to the score. Their combined
mass is the posting's ``reach``.

Items that share no term with a query are also ranked, so every vector also contains the empty term, with weight 0. Its
postings cover only the few items per dense point that could make the top k on base score alone. Identical vectors are
deduplicated and indexed under their lowest id.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelwright.operators.relational import (
    estimate_size_bytes,
    is_broadcastable,
    skew_join,
    repartition_for_compute,
    top_n_per_group,
    union_all,
)
from reelwright.search.factored import with_weights, without_weights
from reelwright.search.metrics import Metric
from reelwright.storage.bundles import SaveFn, load_or_build_bundle
from reelwright.storage.scratch import materialize, create_scratch_folder

VECTOR_COLUMNS = ["terms", "weights", "frequencies", "dense"]
PREFIX_COLUMNS = ["before", "peak", "mask", "clashes"]
_EXPLODED_COLUMN_NAMES = {
    "terms": "term",
    "weights": "weight",
    "frequencies": "df",
    "steers": "steer",
}
_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Number of buckets for a common term's items: bands by reach, and zones along each dense axis.
BANDS, ZONES = 8, 4
# The empty term uses a finer grid: it has few postings, and only their zone can bound their scores.
NON_OVERLAP_ZONES = 16
# Minimum and maximum number of cells for block heads. Tails use up to BANDS times as many.
MIN_CELLS, MAX_CELLS = 8, 8192
# Up to this many cells, it is acceptable for every task with vectors to write a file to each cell.
SMALL_CELL_COUNT = 64
# Approximate maximum number of postings of one term that a single task sorts.
SHARD_ROWS = 1 << 20
# Approximate ratio of a vector's expanded size to its size in factored form.
_FACTORED_GROWTH = 3


@dataclass(frozen=True)
class IndexLayout:
    """Sizing parameters for the index layout. They never affect the results of an exact search.

    Attributes:
        head_rows: document frequency above which a term is common, and the number of postings in a block's head.
        cell_bytes: target bytes of vectors per cell.
        saved_depth: number of duplicates per vector, and of items per dense point, to precompute. Deeper searches
            fetch the rest with a scan.
    """

    head_rows: int = 128
    cell_bytes: int = 32 << 20
    saved_depth: int = 64


def explode_terms(vectors: DataFrame) -> DataFrame:
    """Explode to one row per vector and ``term``, with its ``weight``, ``df`` and, if ``steers`` exists, ``steer``."""
    array_columns, other_columns = (
        [
            name
            for name in vectors.columns
            if (name in _EXPLODED_COLUMN_NAMES) == is_exploded
        ]
        for is_exploded in (True, False)
    )
    inline_expr = f"inline(arrays_zip({', '.join(array_columns)})) AS ({', '.join(map(_EXPLODED_COLUMN_NAMES.get, array_columns))})"
    return vectors.selectExpr(*other_columns, inline_expr)


def drop_rare_terms(vectors: DataFrame, head_rows: int) -> DataFrame:
    """Remove terms with a document frequency of at most ``head_rows`` from ``vectors``."""
    vectors, filter_template = (
        vectors.drop("factors"),
        "filter({0}, (value, n) -> frequencies[n] > {1}) AS {0}",
    )
    return vectors.selectExpr(
        *(
            (
                filter_template.format(name, head_rows)
                if name in _EXPLODED_COLUMN_NAMES
                else name
            )
            for name in vectors.columns
        )
    )


def with_prefix_stats(
    terms: DataFrame, partition_by: str, metric: Metric, head_rows: int
) -> DataFrame:
    """Add ``PREFIX_COLUMNS`` to the output of ``explode_terms``, summarizing the preceding common terms in each vector.

    ``before`` is their total mass and ``peak`` their maximum weight. Each term is hashed to one bit of ``mask``, and
    ``clashes`` counts the hash collisions.
    """
    prefix_window = f"OVER (PARTITION BY {partition_by} ORDER BY df DESC, term ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def aggregate_prefix(agg_function: str, expr: str) -> str:
        return f"coalesce({agg_function}(if(df > {head_rows}, {expr}, NULL)) {prefix_window}, 0)"

    return terms.selectExpr(
        "*",
        f"{aggregate_prefix('sum', metric.mass('weight'))} AS before",
        f"{aggregate_prefix('max', 'weight')} AS peak",
        f"{aggregate_prefix('bit_or', 'shiftleft(1L, hash(term))')} AS mask",
        f"{aggregate_prefix('count', 'term')} AS clashes",
    ).withColumn("clashes", F.expr("clashes - bit_count(mask)"))


def _hash_to_cell(key: str, n_cells: int) -> Column:
    return F.expr(f"int(pmod(xxhash64({key}), {n_cells}))")


def _with_digest(items: DataFrame) -> DataFrame:
    """Add a 128-bit hash that identifies the vector, as two 64-bit columns."""
    return items.selectExpr(
        "*",
        *(
            f"xxhash64('{name}', terms, weights, dense) AS {name}"
            for name in _DIGEST_COLUMNS
        ),
    )


def _deduplicate_vectors(items: DataFrame, depth: int) -> DataFrame:
    """Keep one row per digest, collecting its lowest ``depth`` item ids in ``members``."""
    members = f"collect_list(item_id) OVER (PARTITION BY {', '.join(_DIGEST_COLUMNS)}) AS members"
    return (
        top_n_per_group(items, _DIGEST_COLUMNS, ["item_id"], depth)
        .selectExpr("*", members)
        .filter("place = 1")
    )


def _deduplicate_vectors_by_cell(
    items: DataFrame, depth: int, n_cells: int
) -> DataFrame:
    """Deduplicate vectors for a multi-cell index. Only digests are compared, so a vector is shuffled at most once.

    With few cells and few duplicate groups, vectors are not shuffled at all. Otherwise each cell gets one task.
    """

    def partition_by_cell(df: DataFrame) -> DataFrame:
        # Wrapping the join key in a struct makes the join null-safe.
        join_keys = {
            "cell": _hash_to_cell("item_id", n_cells),
            "key": F.struct("item_id", *_DIGEST_COLUMNS),
        }
        return df.withColumns(join_keys).repartitionById(n_cells, "cell")

    unique_digests = _deduplicate_vectors(
        items.select("item_id", *_DIGEST_COLUMNS), depth
    )
    if n_cells <= SMALL_CELL_COUNT:
        # A null id sorts first but is not collected in members, so count it separately.
        duplicates = unique_digests.filter(
            f"size(members) + int(item_id IS NULL) >= {min(depth, 2)}"
        )
        duplicate_groups = materialize(
            duplicates.selectExpr(*_DIGEST_COLUMNS, "item_id AS first_id", "members")
        )
        if is_broadcastable(duplicate_groups):
            deduplicated = items.join(
                F.broadcast(duplicate_groups), _DIGEST_COLUMNS, "left"
            ).filter("members IS NULL OR item_id <=> first_id")
            return deduplicated.withColumn(
                "members", F.coalesce("members", F.array_compact(F.array("item_id")))
            )
    return partition_by_cell(items).join(
        partition_by_cell(unique_digests)
        .select("cell", "key", "members")
        .hint("merge"),
        ["cell", "key"],
    )


def _to_storage_format(vectors: DataFrame, metric: Metric, n_cells: int) -> DataFrame:
    derived_columns = F.sort_array("members").alias("members"), F.expr(
        metric.size()
    ).alias("size")
    vector_columns = (
        name for name in (*VECTOR_COLUMNS, "factors") if name in vectors.columns
    )
    cell = _hash_to_cell("item_id", n_cells).alias("cell")
    return without_weights(
        with_weights(vectors).select(
            "item_id", *_DIGEST_COLUMNS, *vector_columns, *derived_columns, cell
        )
    )


@dataclass(frozen=True)
class TermIndex:
    """An inverted index over ``items``, with its statistics. ``vectors`` and ``postings`` are partitioned by ``cell``.

    A posting's ``place`` is its rank by weight within its ``block``, and its ``depth`` is the minimum search depth
    that needs it. Bulk search reads only the ``count`` distinct ``vectors``, so ``with_postings`` adds the rest lazily.
    """

    items: DataFrame
    metric: Metric
    layout: IndexLayout
    location: str
    count: int
    item_bytes: int
    vector_cells: int
    dimensions: int
    most_copies: int
    vectors: DataFrame
    postings: DataFrame | None = None
    blocks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        items: DataFrame,
        metric: Metric,
        location: str | None = None,
        layout: IndexLayout = IndexLayout(),
    ) -> Self:
        """Load the index from ``location``, or build it from ``item_id`` and ``VECTOR_COLUMNS`` if none exists.

        ``location`` must be specific to these ``items`` and this ``metric``.
        """
        layout_dir = f"heads-{layout.head_rows}-cells-{layout.cell_bytes}-depth-{layout.saved_depth}"
        location = (
            f"{location or create_scratch_folder(items.sparkSession)}/{layout_dir}"
        )
        bundle = load_or_build_bundle(
            items.sparkSession,
            location,
            lambda save: cls.build(items, metric, layout, save),
        )
        if "count" not in bundle:
            bundle["count"] = bundle["vectors"].count()
        bundle["vectors"] = with_weights(bundle["vectors"])
        return cls(items, metric, layout, location, **bundle)

    @classmethod
    def build(
        cls, items: DataFrame, metric: Metric, layout: IndexLayout, save: SaveFn
    ) -> dict:
        """Save the deduplicated vectors and return the index statistics."""
        expansion_ratio = _FACTORED_GROWTH if "factors" in items.columns else 1
        item_bytes = min(
            expansion_ratio * estimate_size_bytes(items), MAX_CELLS * layout.cell_bytes
        )
        observation = Observation()
        n_cells = max(1, math.ceil(item_bytes / layout.cell_bytes))
        hashed_items = _with_digest(items)
        depth = layout.saved_depth
        deduplicated = (
            _deduplicate_vectors_by_cell(hashed_items, depth, n_cells)
            if n_cells > 1
            else _deduplicate_vectors(hashed_items, depth)
        )
        stat_exprs = (
            "count(*) AS count",
            "max(size(dense)) AS dimensions",
            "max(size(members)) AS most_copies",
        )
        save(
            "vectors",
            _to_storage_format(deduplicated, metric, n_cells).observe(
                observation, *map(F.expr, stat_exprs)
            ),
            "cell",
        )
        return {"item_bytes": item_bytes, "vector_cells": n_cells} | {
            name: value or 0 for name, value in observation.get.items()
        }

    def with_postings(self) -> Self:
        """Return this index with its ``postings`` and ``blocks``, building and saving them on first use."""

        def build_postings(save: SaveFn) -> None:
            postings = union_all(
                [self._in_blocks(), self._strangers(self.layout.saved_depth)]
            )
            save(
                "blocks",
                self._summaries(save("postings", self._placed(postings), "cell")),
            )

        if self.postings is not None:
            return self
        return replace(
            self,
            **load_or_build_bundle(
                self.items.sparkSession, f"{self.location}/inverted", build_postings
            ),
        )

    def to_depth(self, depth: int) -> Self:
        """Extend the index to ``depth`` results, adding empty-term postings and duplicates beyond the saved depth."""
        if depth <= self.layout.saved_depth:
            return self
        empty_term_postings = materialize(self._placed(self._strangers(depth)))
        postings = self.postings.filter("term != ''").unionByName(empty_term_postings)
        blocks = self.blocks.filter("term != ''").unionByName(
            self._summaries(empty_term_postings)
        )
        return replace(
            self, vectors=self.vectors_to_depth(depth), postings=postings, blocks=blocks
        )

    def vectors_to_depth(self, depth: int) -> DataFrame:
        """Return the distinct vectors, with enough ``members`` for ``depth`` results per query."""
        if (
            depth <= self.layout.saved_depth
            or self.most_copies < self.layout.saved_depth
        ):
            return self.vectors
        is_truncated = F.size("members") == self.most_copies
        duplicates = skew_join(
            _with_digest(self.items),
            self.vectors.filter(is_truncated).select(*_DIGEST_COLUMNS),
            _DIGEST_COLUMNS,
            "left_semi",
        )
        extended = materialize(
            _to_storage_format(
                _deduplicate_vectors(duplicates, depth), self.metric, self.vector_cells
            )
        )
        return self.vectors.filter(~is_truncated).unionByName(with_weights(extended))

    @property
    def head_cells(self) -> int:
        return max(self.vector_cells, MIN_CELLS)

    def head_cell(self) -> Column:
        """Return the cell that stores all block heads of a ``term``."""
        return _hash_to_cell("term", self.head_cells)

    def vector_cell(self) -> Column:
        return _hash_to_cell("item_id", self.vector_cells)

    def _zone(self, n_bins: int) -> str:
        """Return SQL for the dense point's grid zone id, first mapping it into the unit ball if the metric needs it."""
        coords = [f"dense[{axis}]" for axis in range(self.dimensions)]
        radius = (
            f"sqrt({' + '.join(['1D', *(f'{coord} * {coord}' for coord in coords)])})"
            if self.metric.power
            else "1D"
        )
        bin_exprs = (
            f"least(floor(({coord} / {radius} + 1) * {n_bins} / 2), {n_bins - 1})"
            for coord in coords
        )
        return " + ".join(
            [
                "0L",
                *(
                    f"{bin_expr} * {n_bins**axis}"
                    for axis, bin_expr in enumerate(bin_exprs)
                ),
            ]
        )

    def _in_blocks(self) -> DataFrame:
        vectors = with_weights(repartition_for_compute(self.vectors, "item_id")).select(
            "item_id", "size", *VECTOR_COLUMNS
        )
        reach = self.metric.reach()
        raw_band = (
            f"size - 2 * {reach} + 1"
            if self.metric.power == 1
            else f"{BANDS} * (1 - sqrt({reach}))"
        )
        band = F.expr(f"int(least(greatest({raw_band}, 0D), {BANDS - 1}))")
        block = F.expr(
            f"if(df > {self.layout.head_rows}, ({self._zone(ZONES)}) * {BANDS} + band, 0)"
        )
        terms = with_prefix_stats(
            explode_terms(vectors), "item_id", self.metric, self.layout.head_rows
        )
        return terms.withColumn("band", band).withColumns(
            {"block": block, "depth": F.lit(1)}
        )

    def _strangers(self, depth: int) -> DataFrame:
        """Build the empty-term postings needed for searches of up to ``depth`` results.

        The base score depends only on an item's dense point and size. So an item ranks below items with the same point
        and size and a lower id. For a distance metric, it also ranks below items at the same point whose size is
        smaller by more than the rounding tolerance.
        """
        points = self.vectors.selectExpr(
            "item_id", "size", "dense", "rint(size * 1e12) AS level"
        )
        candidates = top_n_per_group(
            points, ["dense", "level"], ["item_id"], depth, "depth"
        )
        if self.metric.power == 1:
            size_rank = f"dense_rank() OVER (PARTITION BY dense ORDER BY floor(size * 1e{self.metric.decimals} / 2))"
            candidates = candidates.withColumn("sizes", F.expr(size_rank)).filter(
                f"sizes <= {depth + 1}"
            )
            candidates = candidates.withColumn(
                "depth", F.expr("greatest(depth, sizes - 1)")
            )
        empty_term_columns = (
            "'' AS term",
            "0D AS weight",
            "0L AS df",
            *(f"0 AS {name}" for name in ("band", *PREFIX_COLUMNS)),
        )
        return candidates.selectExpr(
            "item_id",
            "size",
            "dense",
            *empty_term_columns,
            f"{self._zone(NON_OVERLAP_ZONES)} AS block",
            "depth",
        )

    def _placed(self, postings: DataFrame) -> DataFrame:
        """Rank the postings in each block, split it into head and tail, and assign each a cell.

        Each task writes to only a few cells. A hot term is salted into shards, whose ranks are then interleaved.
        """
        n_cells = self.head_cells
        head_rows = self.layout.head_rows
        n_shards = F.expr(f"least(df DIV {SHARD_ROWS} + 1, {n_cells})")
        sharded = postings.withColumns({"home": self.head_cell(), "shards": n_shards})
        sharded = sharded.withColumn(
            "shard", F.expr("pmod(xxhash64(item_id, term), shards)")
        )
        partitioned = sharded.withColumn(
            "task", F.expr(f"int((home + shard) % {n_cells})")
        ).repartitionById(n_cells, "task")
        rank = "row_number() OVER (PARTITION BY task, term, block ORDER BY weight DESC, rint(size * 1e12), item_id)"
        ranked = partitioned.withColumn(
            "place", F.expr(f"({rank} - 1) * shards + shard + 1")
        )
        return ranked.withColumn(
            "is_tail", F.expr(f"least(df, place) > {head_rows}")
        ).selectExpr(
            *(
                "term",
                "item_id",
                "weight",
                *PREFIX_COLUMNS,
                "size",
                "dense",
                "place",
                "depth",
                "is_tail",
            ),
            f"term = '' OR df > {head_rows} AS is_bounded",
            "2 * block + int(is_tail) AS block",
            f"home + if(is_tail, {n_cells} * (band + 1), 0) AS cell",
        )

    def _summaries(self, postings: DataFrame) -> DataFrame:
        """Compute the min/max statistics that bound item scores, for each block of a common term or the empty term."""

        def aggregate_per_axis(agg_function: str) -> Column:
            return F.array(
                *(
                    F.expr(f"{agg_function}(dense[{axis}])")
                    for axis in range(self.dimensions)
                )
            ).cast("array<double>")

        bounds = map(
            F.expr,
            (
                f"max({self.metric.reach()}) AS reach",
                "min(size) AS size",
                "min(item_id) AS item_id",
            ),
        )
        blocks = postings.filter("is_bounded").groupBy(
            "term", "block", "cell", "is_tail"
        )
        return blocks.agg(
            *bounds,
            aggregate_per_axis("min").alias("low"),
            aggregate_per_axis("max").alias("high"),
        )
