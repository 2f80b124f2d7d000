"""Tests for importance resampling, using a reference that materializes every n-gram and sorts all documents."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reelwright.llm import queries, resampling
from reelwright.llm.kernels.hashed_grams import NGrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    edge_case_text_strategy,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    read_rows,
    settings,
    collect_sorted_tuples,
)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets_of(
    text: str | None, max_words: int = 3, n_buckets: int = 10_000
) -> list[int]:
    words = tokenize_words(text)
    ngrams = (
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]


def run_resampling(
    rows: list[tuple], target_texts: list[str], percent: int = 5
) -> list[tuple]:
    features = [buckets_of(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (features, map(buckets_of, target_texts))
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    result = []
    for (doc_id, text), buckets in zip(rows, features):
        id_hash = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(log_ratios.get, buckets))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        result.append(
            [
                doc_id,
                len(buckets),
                weight,
                None if doc_id is None else score,
                None,
                len(tokenize_words(text)),
            ]
        )
    candidates = sorted(
        (row for row in result if row[0] is not None and row[5] >= 20),
        key=lambda row: (-row[3], row[0]),
    )
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return list(map(tuple, result))


@hypothesis_settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | edge_case_text_strategy, max_size=5), st.integers(1, 5))
def test_combined_checksums_match_crc32_of_materialized_ngrams(texts, max_words):
    actual = [
        bucket
        for buckets in NGrams(pa.array(texts, pa.string())).buckets(max_words, 10**9)
        for bucket in buckets
    ]
    expected = [
        bucket for text in texts for bucket in buckets_of(text, max_words, 10**9)
    ]
    assert sorted(bucket for bucket in actual if bucket < 10**9) == sorted(expected)


def test_benchmark_like_sample_matches_reference(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    result_df = queries.benchmark_like_sample(spark, corpus_dir)
    assert result_df.dtypes[:5] == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(
        result_df,
        run_resampling(
            rows, [row["text"] for row in read_rows(corpus_dir, "benchmark")]
        ),
    )


def test_resample_handles_edge_case_rows_and_cutoff_within_duplicates(spark):
    rng = random.Random(0)
    target_text = generate_text(rng, 25, 10)
    long_text = f"{generate_text(rng, 200_000)} {'X' * 1_500_000} end"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, target_text)] * 40,
        (None, target_text),
        (51, long_text),
        (52, generate_text(rng, 19, 10)),
    ]
    rows += [(100 + n % 50, generate_text(rng, 20 + n)) for n in range(59)]
    target_texts = [target_text, None, ""]
    with settings(spark, LARGE_INPUT_CONF):
        result_df = resampling.resample(
            make_documents_df(spark, rows),
            make_documents_df(spark, list(enumerate(target_texts))),
            share=0.29,
        )
        assert_same_rows(result_df, run_resampling(rows, target_texts, percent=29))
    assert collect_sorted_tuples(result_df.filter("rank > 0"), "doc_id", "rank") == [
        (50, rank) for rank in range(1, 30)
    ]


@pytest.mark.parametrize("percent", [0, 100])
def test_samples_none_or_all_with_empty_target(spark, percent):
    rows = [(n, generate_text(random.Random(n), 30)) for n in range(5)]
    result_df = resampling.resample(
        make_documents_df(spark, rows),
        make_documents_df(spark, []),
        share=percent / 100,
    )
    assert_same_rows(result_df, run_resampling(rows, [], percent))


def test_select_kth_key_prunes_a_quarter_per_round_with_skewed_partitions(
    spark, monkeypatch
):
    keys = [(n * n // 40_000, -n) for n in range(2000)]
    dfs = [
        spark.range(start, stop, numPartitions=1)
        for start, stop in [(0, 3), (3, 9), (9, 20), (20, 2000)]
    ]
    keys_df = (
        dfs[0]
        .union(dfs[1])
        .union(dfs[2])
        .union(dfs[3])
        .selectExpr("id * id DIV 40000 major", "-id minor")
    )
    remaining_counts = []
    original_median = resampling.weighted_median
    monkeypatch.setattr(
        resampling,
        "weighted_median",
        lambda partitions: remaining_counts.append(sum(p.size for p in partitions))
        or original_median(partitions),
    )
    for k in (1, 150, 2000):
        remaining_counts.clear()
        assert resampling.select_kth_key(keys_df, k) == sorted(keys)[k - 1]
        assert all(
            current <= 0.75 * previous
            for previous, current in zip(remaining_counts, remaining_counts[1:])
        )
    with pytest.raises(IndexError):
        resampling.select_kth_key(keys_df, 2001)


def test_select_kth_key_bounds_total_rows_scanned(spark, monkeypatch):
    keys_df = resampling.staged(
        spark.range(6000, numPartitions=4).selectExpr(
            "id * 7919 % 50 AS major", "id AS minor"
        )
    )
    table_sizes = [6000]
    scan_sizes = [6000]
    original_staged = resampling.staged
    original_median = resampling.weighted_median

    def stage_and_count(df):
        df = original_staged(df)
        table_sizes.append(df.count())
        scan_sizes.append(table_sizes[-1])
        return df

    monkeypatch.setattr(resampling, "staged", stage_and_count)
    monkeypatch.setattr(
        resampling,
        "weighted_median",
        lambda partitions: scan_sizes.append(table_sizes[-1])
        or original_median(partitions),
    )
    assert (
        resampling.select_kth_key(keys_df, 301, rewrite_above=200)
        == sorted(map(tuple, keys_df.collect()))[300]
    )
    assert len(table_sizes) == 3 and len(scan_sizes) > 10 and sum(scan_sizes) < 7 * 6000
