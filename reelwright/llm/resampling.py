"""Sample documents that resemble a target corpus, using importance resampling (Xie et al. 2023).

Hashed word n-grams are counted in both corpora. The log-ratios of their relative frequencies form a small lookup
array, which a second pass uses to sum each document's log importance weight. Adding Gumbel noise and taking the top
scores then samples without replacement, in proportion to the importance weights.

The full corpus is never sorted. The cutoff score is found with a distributed selection algorithm: the size-weighted
median of the partition medians has at least a quarter of the remaining keys on each side, so each round is guaranteed
to discard at least that many. Only the selected rows are sorted.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelwright.llm.kernels.hashed_grams import count_buckets, weigh
from reelwright.llm.kernels.medians import ABOVE, BELOW, EQUAL, sides
from reelwright.llm.steps import staged, materialize_with_aggregates, select_texts
from reelwright.operators.relational import (
    with_row_number,
    repartition_if_small,
    union_all,
)

# Weights and scores are natural logs stored as fixed-point integers at this scale, so sums are order-independent.
QUANTIZATION_STEPS = 1000
# Selection rematerializes the remaining keys once they shrink to this fraction of the materialized keys.
_REWRITE_FRACTION = 1 / 8

SortKey = tuple[int, int]


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float | Fraction = 0.05,
    min_words: int = 20,
    seed: int = 42,
    max_words: int = 3,
    n_buckets: int = 10_000,
) -> DataFrame:
    """Sample a fraction ``share`` (rounded down) of the documents with at least ``min_words`` to resemble ``target``.

    Returns ``(doc_id, n_features, weight, score, rank, n_words)`` for every row. ``rank`` numbers the sampled rows from
    1, by descending score and then ascending id, and is null for the rest. Words are sequences of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased. Features are word n-grams of length 1 to ``max_words``.

    Null or empty text has no features and a weight of 0. Texts are never truncated. Rows with a null id are counted
    and weighted, but have no score and are never sampled. Duplicate rows are each eligible and get consecutive ranks.
    An empty target favors rare features. Other columns are ignored. Empty input returns an empty result.
    """
    if not 0 <= share <= 1 or min(max_words, n_buckets) < 1:
        raise ValueError(
            "the share must be from 0 to 1, and a feature needs at least one word and one bucket"
        )
    log_ratios = compute_bucket_log_ratios(
        *(
            count_bucket_features(corpus, max_words, n_buckets)
            for corpus in (docs, target)
        )
    )
    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    weighted = select_texts(docs).mapInArrow(
        partial(weigh, max_words=max_words, gains=log_ratios), schema
    )
    scored = staged(weighted.withColumn("score", F.col("weight") + gumbel_noise(seed)))

    is_eligible = F.isnotnull("score") & (F.col("n_words") >= min_words)
    keyed = scored.withColumns({"major": -F.col("score"), "minor": F.col("doc_id")})
    keys = keyed.filter(is_eligible).select("major", "minor").hint("rebalance")
    keys, stats = materialize_with_aggregates(keys, count=F.count("*"))
    sample_size = math.floor(Fraction(str(share)) * stats["count"])
    is_selected = (
        is_eligible & ~_is_above_key(select_kth_key(keys, sample_size))
        if sample_size
        else F.lit(False)
    )

    # The last sort column is only a tiebreaker that lets the sort split heavily duplicated rows across partitions.
    selected = keyed.filter(is_selected).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    ranked = with_row_number(selected, [], ["major", "minor", "n_words", "copy"])
    rank = F.when(F.col("place") <= sample_size, F.col("place")).alias("rank")
    return union_all([ranked, keyed.filter(~is_selected)]).select(
        "doc_id", "n_features", "weight", "score", rank, "n_words"
    )


def count_bucket_features(
    docs: DataFrame, max_words: int, n_buckets: int
) -> np.ndarray:
    """Count the features in each hash bucket. Each task emits one row per bucket, regardless of its input size."""
    texts = repartition_if_small(docs.select(F.col("text").cast("string")))
    count_partition = partial(count_buckets, max_words=max_words, n_buckets=n_buckets)
    bucket_totals = (
        texts.mapInArrow(count_partition, "bucket bigint, features bigint")
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


def compute_bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's quantized log-ratio of target to source relative frequency, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1) * source_total / ((source + 1) * target_total)
    return np.array(
        [math.floor(QUANTIZATION_STEPS * math.log(ratio)) for ratio in ratios], np.int64
    )


def gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and ``doc_id``, so task retries and reruns are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-QUANTIZATION_STEPS * F.log(-F.log(uniform)))


def select_kth_key(
    keys: DataFrame, place: int, rewrite_above: int = 1 << 20
) -> SortKey:
    """Return the key at 1-based ascending rank ``place`` in a materialized table of ``(major, minor)``.

    Each round is one shuffle-free scan in which every partition returns at most three rows. The scan both counts the
    keys on each side of the pivot and computes the medians for the next pivot. While the table has more than
    ``rewrite_above`` keys, it is periodically rewritten with only the remaining keys, so each key is read only a few
    times across all rounds.
    """
    pivot = None
    bounds = {BELOW: F.lit(True), ABOVE: F.lit(True)}
    n_materialized = 0
    n_remaining = 0
    while True:
        remaining = keys.filter(bounds[BELOW] & bounds[ABOVE])
        if (
            n_materialized > rewrite_above
            and n_remaining <= _REWRITE_FRACTION * n_materialized
        ):
            keys = remaining = staged(remaining.hint("rebalance"))
            n_materialized = n_remaining
        schema = "side bigint, size bigint, major bigint, minor bigint"
        parts = remaining.mapInArrow(partial(sides, pivot=pivot), schema).collect()
        n_below, n_equal, n_above = (
            sum(part.size for part in parts if part.side == side)
            for side in (BELOW, EQUAL, ABOVE)
        )
        if not 1 <= place <= n_below + n_equal + n_above:
            raise IndexError("there is no key at that place")
        if n_below < place <= n_below + n_equal:
            return pivot
        side, place = (
            (BELOW, place) if place <= n_below else (ABOVE, place - n_below - n_equal)
        )
        n_materialized = n_materialized or n_above
        n_remaining = n_below if side == BELOW else n_above
        if pivot:
            bounds[side] = (
                _is_below_key(pivot) if side == BELOW else _is_above_key(pivot)
            )
        pivot = weighted_median([part for part in parts if part.side == side])


def weighted_median(parts: list[Row]) -> SortKey:
    """Return the smallest partition median at which the cumulative partition size reaches half of all keys."""
    parts = sorted(parts, key=lambda part: (part.major, part.minor))
    cumulative_sizes = list(accumulate(part.size for part in parts))
    median = parts[bisect_left(cumulative_sizes, cumulative_sizes[-1] / 2)]
    return median.major, median.minor


def _is_below_key(key: SortKey) -> Column:
    return (F.col("major") < key[0]) | (
        (F.col("major") == key[0]) & (F.col("minor") < key[1])
    )


def _is_above_key(key: SortKey) -> Column:
    return (F.col("major") > key[0]) | (
        (F.col("major") == key[0]) & (F.col("minor") > key[1])
    )
