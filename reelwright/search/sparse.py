"""Nearest-neighbour join for sparse vectors, implemented as joins on narrow postings aggregated per query-item pair.

A vector is a list of distinct ``terms`` with positive ``weights``, plus a short list of ``dense`` values of any sign.
Its ``frequencies`` are the document frequencies of its terms. They only affect the index layout and may be approximate,
but a term must have the same frequency in every vector.

1. Join each query to the first few postings in each block of its terms. The partial sums are lower bounds, so they give
   a score threshold (``floor``) that the query's last result is guaranteed to reach.
2. Join it to all postings of its rare terms, and to the common-term postings whose upper bound reaches the threshold.
3. Bound the contribution of the skipped postings, using their mass and the overlap of the two bitmasks of hashed terms
   (Sandes et al. 2020). Common terms are compared only for the pairs that can still make the top k.

Approximate search skips the block tails, so its cost per query does not grow with the index. Everything runs in the
JVM, and a vector is shuffled as one narrow row per term.

These joins sort one row per match, which only suits a few queries or a small index. Bulk search instead scores queries
against the indexed vectors in tiles. Matches are aggregated in memory, and each task emits only the top items per
query. Bulk search is always exact, even when approximate results are allowed.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelwright.kernels.postings import best_of_tile
from reelwright.operators.relational import (
    broadcast_if_small,
    estimate_size_bytes,
    is_broadcastable,
    lookup_join,
    broadcast_for_pruning,
    skew_join,
    top_n_per_group,
)
from reelwright.schemas import DOUBLE, record
from reelwright.search import tiles
from reelwright.search.factored import with_weights, without_weights
from reelwright.search.term_index import (
    PREFIX_COLUMNS,
    VECTOR_COLUMNS,
    TermIndex,
    drop_rare_terms,
    explode_terms,
    with_prefix_stats,
)
from reelwright.session import run_concurrently, get_task_slots
from reelwright.storage.scratch import materialize

# Use bulk search when both the query count and the number of query-item pairs exceed these thresholds.
BULK_QUERIES, BULK_PAIRS = 64, 4_000_000
# Maximum number of vectors on each side of a bulk search tile.
TILE_ROWS = 1 << 17
# Minimum and maximum size of a query batch in bytes. One task aggregates the pairs of each batch.
_BATCH_BYTES = 64 << 10, 1 << 20
_MAX_BATCHES = 1 << 18
# A query set is small below this fraction of the items' size. Larger sets probe nearly every cell and share postings.
_SMALL_FRACTION = 1 / 16
# Tolerance that exceeds any floating-point error caused by summation order.
_EPSILON_SQL = "1e-12"
_QUERY_KEY = ["batch", "query"]
_RANKING_WINDOW_SQL = "PARTITION BY batch, query ORDER BY ticks DESC, item_id"
# A delimited string is far cheaper to transfer than an array. Spaces within terms are escaped to keep terms distinct.
_TERMS_AS_TEXT_SQL = "array_join(transform(terms, term -> replace(replace(term, '%', '%25'), ' ', '%20')), ' ') AS terms"


def nearest(
    queries: DataFrame,
    index: Callable[[], TermIndex],
    k: int,
    exact: bool = True,
    n_stored: int = 0,
) -> DataFrame:
    """Return ``(query_id, item_rank, item_id, score)`` for each query's top ``k`` items, breaking ties by lowest id.

    Items that share no term with a query are also ranked. The item matching a query's ``skip_id`` is excluded. For a
    steered metric, queries also need ``steers``, one per term. ``index`` loads or builds the index while the queries
    are materialized. If they are the ``n_stored`` rows of a stored table, bulk search reads that table directly instead.
    """
    observation = Observation()
    vector_columns = (
        name
        for name in (*VECTOR_COLUMNS, "factors", "steers")
        if name in queries.columns
    )
    # A numeric surrogate key is far narrower than an arbitrary id when keying pairs.
    surrogate_key = "monotonically_increasing_id() AS query"
    keyed_queries = without_weights(
        queries.selectExpr(surrogate_key, "query_id", "skip_id", *vector_columns)
    )
    # Fetch one extra vector, since one of the top vectors may belong only to the skipped item.
    depth = k + 1
    if n_stored > BULK_QUERIES and _is_bulk_search(n_stored, loaded_index := index()):
        return _search_tiled(keyed_queries, n_stored, loaded_index, depth)
    observed_queries = keyed_queries.observe(observation, F.count("*").alias("queries"))
    query_df, loaded_index = run_concurrently(
        queries.sparkSession, lambda: materialize(observed_queries), index
    )
    if not (observation.get["queries"] and loaded_index.most_copies):
        null_item_id = (
            F.lit(None)
            .cast(loaded_index.vectors.schema["item_id"].dataType)
            .alias("item_id")
        )
        return query_df.select(
            "query_id",
            F.lit(0).alias("item_rank"),
            null_item_id,
            F.lit(0.0).alias("score"),
        ).limit(0)
    if _is_bulk_search(observation.get["queries"], loaded_index):
        return _search_tiled(query_df, observation.get["queries"], loaded_index, depth)
    return SparseSearch(
        _with_empty_term(query_df),
        loaded_index.with_postings().to_depth(depth),
        depth,
        exact,
    ).lists()


def _is_bulk_search(n_queries: int, index: TermIndex) -> bool:
    return n_queries > BULK_QUERIES and n_queries * index.count > BULK_PAIRS


def _with_empty_term(queries: DataFrame) -> DataFrame:
    weighted = with_weights(queries).drop("factors")
    empty_term = {"terms": "''", "weights": "0D", "frequencies": "0L", "steers": "0D"}
    array_columns = {
        name: F.expr(f"concat(array({empty_term[name]}), {name})")
        for name in weighted.columns
        if name in empty_term
    }
    return weighted.withColumns(array_columns)


def _serialize_for_tiles(vectors: DataFrame, *extra_columns: Column | str) -> DataFrame:
    weight_column = "factors" if "factors" in vectors.columns else "weights"
    return vectors.select(
        *extra_columns, F.expr(_TERMS_AS_TEXT_SQL), weight_column, "dense"
    )


def _search_tiled(
    queries: DataFrame, n_queries: int, index: TermIndex, depth: int
) -> DataFrame:
    """Run a bulk search and rank the items of each query's top ``depth`` distinct vectors."""
    metric = index.metric
    query_key = F.struct("query", "query_id", "skip_id").alias("query_id")
    query_df = _serialize_for_tiles(
        queries, query_key, *(["steers"] if metric.steered else [])
    )
    item_df = _serialize_for_tiles(
        index.vectors_to_depth(depth),
        "item_id",
        F.slice("members", 1, depth).alias("members"),
    )
    field_types = {
        field.name: field.dataType
        for field in (query_df.schema[0], *item_df.schema[:2])
    }
    scan_inputs = (
        tiles.ScanInput(*side, TILE_ROWS, in_parcels=True)
        for side in ((query_df, n_queries), (item_df, index.count))
    )
    hits = tiles.scan(
        *scan_inputs,
        partial(best_of_tile, k=depth, **asdict(metric)),
        record(**field_types, score=DOUBLE),
        depth,
    )
    members = hits.selectExpr(
        "query_id.*", "explode(members) AS item_id", "score"
    ).filter("NOT item_id <=> skip_id")
    ranked = top_n_per_group(
        members, ["query"], [F.desc("score"), "item_id"], depth - 1, "item_rank"
    )
    return ranked.selectExpr(
        "query_id", "item_rank", "item_id", f"{metric.score('score')} AS score"
    )


class SparseSearch:
    """Join-based search for the top ``depth`` distinct vectors of each of the materialized ``queries``."""

    def __init__(self, queries: DataFrame, index: TermIndex, depth: int, exact: bool):
        self.index = index
        self.metric = index.metric
        self.depth = depth
        self.exact = exact
        self.base = index.metric.base(index.dimensions)
        query_bytes = min(estimate_size_bytes(queries), _MAX_BATCHES * _BATCH_BYTES[1])
        max_batches, min_batches = (query_bytes // limit + 1 for limit in _BATCH_BYTES)
        self.n_batches = max(
            min(max_batches, get_task_slots(queries.sparkSession)), min_batches
        )
        self.are_few = (
            is_broadcastable(queries)
            and query_bytes < _SMALL_FRACTION * index.item_bytes
        )
        derived_columns = (
            f"{index.metric.size()} AS asked_size",
            f"pmod(hash(query), {self.n_batches}) AS batch",
        )
        self.asked = queries.selectExpr("*", *derived_columns).withColumnRenamed(
            "dense", "asked_dense"
        )

    def _in_batches(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.n_batches, "batch")

    def _fetch(
        self, rows: DataFrame, table: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Join ``rows``, which are partitioned by batch, to a stored ``table``, preserving that partitioning.

        The join output is never shuffled: each row of a large table is sent once to every batch that needs it.
        """
        if is_broadcastable(table):
            return rows.join(F.broadcast(table), join_keys)
        rows = materialize(rows)
        lookup_rows = lookup_join(
            rows.select("batch", *join_keys).distinct(), table, join_keys
        )
        return self._in_batches(rows).join(
            self._in_batches(lookup_rows).hint("merge"), ["batch", *join_keys]
        )

    def _sums(
        self,
        probes: DataFrame,
        postings: DataFrame,
        join_keys: list[str],
        predicate: str,
        **min_exprs: str,
    ) -> DataFrame:
        """Join ``probes`` to ``postings`` and aggregate the matches that satisfy ``predicate`` per query-item pair.

        Each pair gets its total gain (``gained``), the part from rare terms (``rare``), and the minimum of each of
        ``min_exprs``. The probes of a small query set are broadcast, so dynamic partition pruning reads only their cells.
        """
        should_broadcast = self.are_few and is_broadcastable(probes)
        matches = (
            postings.join(broadcast_for_pruning(probes), join_keys)
            if should_broadcast
            else self._fetch(probes, postings, join_keys)
        )
        value_exprs = (
            f"{expr} AS {name}"
            for name, expr in ({"gain": self.metric.gain()} | min_exprs).items()
        )
        term_gains = matches.filter(predicate).selectExpr(
            *_QUERY_KEY, "item_id", "is_bounded", *value_exprs
        )
        sum_exprs = "sum(gain) AS gained", "sum(if(is_bounded, 0D, gain)) AS rare"
        aggregates = map(
            F.expr, (*sum_exprs, *(f"min({name}) AS {name}" for name in min_exprs))
        )
        pairs = (
            (self._in_batches(term_gains) if should_broadcast else term_gains)
            .groupBy(*_QUERY_KEY, "item_id")
            .agg(*aggregates)
        )
        return pairs.withColumn(
            "ticks", F.expr(self.metric.ticks(f"base + gained - {_EPSILON_SQL}"))
        )

    def _reaches_floor(self, upper_bound: str) -> str:
        return f"(floor IS NULL OR {self.metric.ticks(f'{upper_bound} + {_EPSILON_SQL}')} - int(item_id > floor_id) >= floor)"

    def floors(self) -> DataFrame:
        """Return the score threshold (in ticks) and tie-breaking item id for each query that matches enough items."""
        terms = explode_terms(
            self.asked if self.are_few else self._in_batches(self.asked)
        )
        cell = self.index.head_cell().alias("cell")
        probes = terms.select(
            *_QUERY_KEY,
            cell,
            "term",
            F.expr("weight AS asked_weight"),
            *self._query_values,
        )
        top_postings = self.index.postings.filter(
            f"place <= {self.depth} AND NOT is_tail"
        )
        pairs = self._sums(
            probes, top_postings, ["cell", "term"], "true", base=self.base
        )
        rank = f"row_number() OVER ({_RANKING_WINDOW_SQL}) AS rank"
        return pairs.selectExpr(
            *_QUERY_KEY, "ticks AS floor", "item_id AS floor_id", rank
        ).filter(f"rank = {self.depth}")

    def visits(self) -> DataFrame:
        """Return one row per query and posting block that it must probe."""
        index, metric = self.index, self.metric
        with_thresholds = self._in_batches(self.asked).join(
            self.floors().hint("merge"), _QUERY_KEY, "left"
        )
        renames = {name: f"asked_{name}" for name in ("weight", *PREFIX_COLUMNS)}
        terms = with_prefix_stats(
            explode_terms(with_thresholds),
            "batch, query",
            metric,
            index.layout.head_rows,
        )
        blocks = index.blocks if self.exact else index.blocks.filter("NOT is_tail")
        candidate_blocks = skew_join(
            terms.withColumnsRenamed(renames),
            broadcast_if_small(blocks),
            ["term"],
            "left",
        )
        upper_bound = f"{metric.base(index.dimensions, 'low', 'high')} + {metric.most_gain(metric.reach('asked_'), 'reach')}"
        probes = candidate_blocks.filter(
            f"block IS NULL OR {self._reaches_floor(upper_bound)}"
        ).select(
            *(
                *_QUERY_KEY,
                "term",
                "floor",
                "floor_id",
                *renames.values(),
                *self._query_values,
            ),
            F.coalesce("cell", index.head_cell()).alias("cell"),
            F.expr("coalesce(block, 0) AS block"),
        )
        return materialize(probes) if self.are_few else probes

    def contenders(self) -> DataFrame:
        """Return the candidate pairs that can still make the top k.

        A posting's upper bound increases from a vector's most common term to its rarest. So a pair's skipped shared
        terms all precede its matched terms, and together they score below the threshold. The partial sums are nearly
        complete at this point, so they are used to tighten the threshold again.
        """
        metric, base = self.metric, self.base
        postings = self.index.postings.filter(
            f"depth <= {self.depth}" + ("" if self.exact else " AND NOT is_tail")
        )
        prefix_filter = self._reaches_floor(
            f"{base} + {metric.most_gain(metric.reach('asked_'), metric.reach())}"
        )
        max_overlap = "(bit_count(asked_mask & mask) + least(asked_clashes, clashes))"
        mass_bound = metric.most_gain("asked_before", "before")
        per_term_bound = metric.gain("asked_peak", "peak", "1D")
        threshold_bound = f"greatest({metric.total('floor + 1')} - ({base}), 0D)"
        skipped_bound = f"if(floor IS NULL, 0D, least({mass_bound}, {max_overlap} * {per_term_bound}, {threshold_bound}))"
        min_exprs = {
            "base": base,
            "skipped": skipped_bound,
            "floor": "floor",
            "floor_id": "floor_id",
        }
        predicate = f"NOT is_bounded OR {prefix_filter}"
        pairs = self._sums(
            self.visits(), postings, ["cell", "term", "block"], predicate, **min_exprs
        )

        is_candidate = self._reaches_floor("base + gained + skipped")
        full_window = f"OVER ({_RANKING_WINDOW_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        candidates = pairs.filter(is_candidate).selectExpr(
            *(*_QUERY_KEY, "item_id", "base", "gained", "rare", "skipped"),
            f"nth_value(ticks, {self.depth}) {full_window} AS floor",
            f"nth_value(item_id, {self.depth}) {full_window} AS floor_id",
        )
        return candidates.filter(is_candidate).select(
            *_QUERY_KEY, "item_id", "rare", self.index.vector_cell().alias("cell")
        )

    def lists(self) -> DataFrame:
        """Rescore the candidates with all their common terms, expand each vector to its items, and return the top k."""

        def lookup_by_term(
            values_column: str, terms_column: str = "asked_terms"
        ) -> str:
            return f"element_at({values_column}, int(array_position({terms_column}, term)))"

        queries, vectors = (
            drop_rare_terms(side, self.index.layout.head_rows)
            for side in (self.asked, self.index.vectors)
        )
        candidates = self._fetch(self.contenders(), vectors, ["cell", "item_id"])
        queries = self._in_batches(queries).withColumnsRenamed(
            {"terms": "asked_terms", "weights": "asked_weights"}
        )
        term_gain = self.metric.gain(
            lookup_by_term("asked_weights"),
            lookup_by_term("weights", "terms"),
            lookup_by_term("steers"),
        )
        total_gain = f"aggregate(array_intersect(asked_terms, terms), rare, (total, term) -> total + {term_gain})"
        scored = candidates.join(queries.hint("merge"), _QUERY_KEY).selectExpr(
            *_QUERY_KEY,
            "query_id",
            "skip_id",
            "members",
            f"{self.metric.ticks(f'{self.base} + {total_gain}')} AS ticks",
        )
        members = scored.selectExpr(
            "*", f"explode(slice(members, 1, {self.depth})) AS item_id"
        )
        rank = f"row_number() OVER ({_RANKING_WINDOW_SQL}) AS item_rank"
        score = f"{self.metric.score('ticks')} AS score"
        ranked = members.filter("NOT item_id <=> skip_id").selectExpr(
            "query_id", rank, "item_id", score
        )
        return ranked.filter(f"item_rank < {self.depth}")

    @property
    def _query_values(self) -> list[str]:
        return [
            "asked_dense",
            "asked_size",
            *(["steer"] if self.metric.steered else []),
        ]
