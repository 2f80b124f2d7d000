"""Near-duplicate detection with SimHash, using a similarity join over a Gray-ordered hierarchical index.

Fingerprints are deduplicated first. Any two within the Hamming distance threshold match on some of their bit
blocks, so each fingerprint is replicated once per combination of key blocks, then sorted by key and Gray rank.
Contiguous ranges of that order form the index pages. The pages of each key are the leaves of a tree whose nodes
store the bits common to all fingerprints below them. Spark traverses the tree level by level and prunes a node pair,
with all its pages, once those bits alone exceed the threshold. Each task continues the same hierarchy within the
page and emits a spanning forest of the matches it finds rather than every matching pair.
"""

from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels.hamming import fingerprints, link_pages
from reelwright.llm.kernels.text import map_chunks
from reelwright.llm.steps import (
    ROW_KEY,
    null_safe_join,
    select_keyed_rows,
    select_keyed_texts,
    restore_columns,
    staged,
    materialize_with_aggregates,
)
from reelwright.operators.graphs import connected_components
from reelwright.operators.relational import (
    broadcast_if_small,
    first_per_group,
    with_row_number,
    skew_join,
)

FINGERPRINT_BITS = 64
_MAX_KEY_BLOCKS = 3
_FAN_OUT = 8
_TREE_KEY = ["key_mask", "key"]


def fingerprint(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles, duplicates included.

    A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle. A text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return map_chunks(
            partial(fingerprints, shingle_words=shingle_words, seed=seed), texts
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 2048,
) -> DataFrame:
    """Group documents whose fingerprints are connected by Hamming distances of at most ``max_distance``.

    Returns ``(doc_id, fingerprint, component_id, kept)`` for every row. ``component_id`` is the smallest id in the
    connected component, and ``kept`` flags the document with that id. ``page_size`` limits how much of the index a
    task processes and does not affect the result.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any other. Rows that
    share an id are each grouped by their own text, and duplicate rows get the same result. Rows with a null id are
    also matched; a group containing only such rows has a null ``component_id``. Empty input yields empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance, page_size).drop(
        "version"
    )


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row with the smallest id per group from ``find_near_duplicate_groups``, with all its columns.

    Texts are shuffled at most once, to join with the retained keys. Only rows with a duplicate id and text are
    shuffled again.
    """
    kept_keys = _assign_duplicate_groups(
        docs, shingle_words, max_distance, page_size
    ).filter("kept")
    kept_keys = staged(kept_keys.groupBy(*ROW_KEY).count())

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return null_safe_join(
            select_keyed_rows(docs), keys.select(*ROW_KEY), ROW_KEY, "left_semi"
        )

    rows = filter_by_keys(kept_keys.filter("count = 1"))
    duplicate_keys = kept_keys.filter("count > 1")
    if not duplicate_keys.isEmpty():
        rows = rows.unionByName(
            first_per_group(filter_by_keys(staged(duplicate_keys)), ROW_KEY, ROW_KEY)
        )
    return restore_columns(rows, docs.columns)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    rows = staged(
        select_keyed_texts(docs).select(
            *ROW_KEY, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    roots = link_fingerprints(rows, max_distance, page_size)
    with_root = skew_join(rows, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    with_leader = skew_join(
        with_root,
        with_root.groupBy("root").agg(F.min(sort_key).alias("leader")),
        ["root"],
    )
    is_kept = (sort_key == F.col("leader")).alias("kept")
    return with_leader.select(
        *ROW_KEY, "fingerprint", F.col("leader.doc_id").alias("component_id"), is_kept
    )


def link_fingerprints(
    rows: DataFrame, max_distance: int = 4, page_size: int = 2048
) -> DataFrame:
    """Return ``(fingerprint, root)``, where ``root`` is the minimum of the connected component. Roots are omitted."""
    if not 0 <= max_distance <= FINGERPRINT_BITS - _MAX_KEY_BLOCKS:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS - _MAX_KEY_BLOCKS} bits"
        )
    distinct = staged(rows.select("fingerprint").distinct())
    pages = staged(
        build_index_pages(
            distinct,
            build_key_masks(distinct.count(), max_distance, page_size),
            page_size,
        )
    )
    leaves = pages.select("page", "key_mask", F.col("members").alias("leaves"))
    probes = pages.select(
        F.col("page").alias("probing_page"), F.col("members").alias("probes")
    )
    same_page = leaves.select("key_mask", "leaves", F.col("leaves").alias("probes"))
    cross_page = (
        staged(find_candidate_page_pairs(pages, max_distance))
        .join(leaves, "page")
        .join(probes, "probing_page")
    )
    pairs = same_page.unionByName(cross_page.select(*same_page.columns)).hint(
        "rebalance"
    )
    edges = pairs.mapInArrow(
        partial(link_pages, max_distance=max_distance), "source bigint, target bigint"
    )
    return connected_components(edges).toDF("fingerprint", "root")


def build_key_masks(
    n_fingerprints: int, max_distance: int, page_size: int
) -> list[int]:
    """Build signed bit masks such that fingerprints within ``max_distance`` match under at least one mask.

    Larger inputs use longer keys, and therefore more masks, so that the average key's fingerprints fit in one page.
    """
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + key_blocks
        if n_fingerprints <= page_size << FINGERPRINT_BITS * key_blocks // n_blocks:
            break
    blocks = [
        (1 << FINGERPRINT_BITS * (block + 1) // n_blocks)
        - (1 << FINGERPRINT_BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
        for mask in map(sum, combinations(blocks, key_blocks))
    ]


def _with_gray_rank(df: DataFrame) -> DataFrame:
    """Add each fingerprint's rank in the reflected Gray code, offset so that it sorts as a signed integer."""
    df = df.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return df.withColumn(
        "rank", F.col("rank").bitwiseXOR(F.lit(-1 << (FINGERPRINT_BITS - 1)))
    )


def build_index_pages(
    distinct_fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    """Build pages of sorted ``members`` with their min/max keys (``outer_keys``), AND (``in_all``), OR (``in_any``)."""
    keyed = _with_gray_rank(distinct_fingerprints).withColumn(
        "key_mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    ordered = keyed.withColumn("key", F.expr("fingerprint & key_mask")).orderBy(
        "key_mask", "key", "rank"
    )
    numbered = ordered.withColumn("place", F.monotonically_increasing_id())
    return numbered.groupBy(
        "key_mask", F.expr(f"place div {page_size}").alias("run")
    ).agg(
        F.min("place").alias("page"),
        F.array_distinct(F.array(F.min("key"), F.max("key"))).alias("outer_keys"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
        F.sort_array(F.collect_list(F.struct("place", "fingerprint")))[
            "fingerprint"
        ].alias("members"),
    )


def find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(page, probing_page)`` for distinct pages that share a key, pruned by a Hamming distance lower bound.

    Every join key identifies a single tree node, so the traversal of a hot key is distributed across many tasks.
    """
    boundary_keys = pages.select(
        "key_mask", F.explode("outer_keys").alias("key"), "page", "in_all", "in_any"
    )
    numbered = with_row_number(boundary_keys, _TREE_KEY, ["page"], "node").withColumn(
        "node", F.col("node") - 1
    )
    leaves, stats = materialize_with_aggregates(numbered, last=F.max("node"))
    levels = [leaves]
    while _FAN_OUT ** len(levels) <= (stats["last"] or 0):
        siblings = levels[-1].groupBy(
            *_TREE_KEY, F.expr(f"node div {_FAN_OUT}").alias("node")
        )
        levels.append(
            siblings.agg(
                F.bit_and("in_all").alias("in_all"), F.bit_or("in_any").alias("in_any")
            )
        )

    # Seed the traversal with a (root, root) pair for each key that spans multiple pages.
    pairs = leaves.filter("node = 1").selectExpr(
        *_TREE_KEY, "0L AS left_node", "0L AS right_node"
    )
    min_distance = F.expr(
        "bit_count((left_in_all & ~right_in_any) | (right_in_all & ~left_in_any))"
    )
    for level in reversed(levels):
        pairs = _expand_to_children(
            pairs.select(*_TREE_KEY, "left_node", "right_node"), level, "left"
        )
        pairs = _expand_to_children(pairs, level, "right").filter(
            F.expr("left_node <= right_node") & (min_distance <= max_distance)
        )
    return pairs.filter("left_node < right_node").selectExpr(
        "left_page AS page", "right_page AS probing_page"
    )


def _expand_to_children(pairs: DataFrame, level: DataFrame, side: str) -> DataFrame:
    """Replace the node on the given ``side`` of each pair with its children from ``level``."""
    node_col = f"{side}_node"
    children = level.withColumnsRenamed(
        {name: f"{side}_{name}" for name in level.columns if name not in _TREE_KEY}
    )
    first_child = F.col(node_col) * _FAN_OUT
    expanded = pairs.withColumn(
        node_col, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
    )
    return expanded.join(broadcast_if_small(children), [*_TREE_KEY, node_col])
