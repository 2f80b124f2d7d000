"""Tests for passage, byte-level and near-duplicate deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import pytest

from reelwright.llm import passage_dedup, queries, simhash, suffix_dedup
from reelwright.storage.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    WORD_PATTERN,
    make_corpus_with_duplicates,
    make_documents_df,
    generate_text,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    read_rows,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def corpus(corpus_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")
    )


def test_passage_dedup_matches_reference_on_corpus(spark, corpus, corpus_dir):
    expected = []
    for (doc_id, text), kept_words in zip(
        corpus, corpora.remove_duplicate_windows(corpus, 50)
    ):
        n_words = len(WORD_PATTERN.findall(text))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(kept_words),
                sha256(" ".join(kept_words).encode()).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_passage_removal(spark, corpus_dir))
        == expected
    )


@pytest.mark.parametrize("window", [1, 7, 50])
def test_passage_dedup_handles_edge_cases(spark, window):
    rows = make_corpus_with_duplicates(window, window)
    with settings(spark, LARGE_INPUT_CONF):
        actual = passage_dedup.remove_repeated_passages(
            make_documents_df(spark, rows), window
        ).collect()
    expected = Counter(
        (doc_id, *kept_words)
        for (doc_id, _), kept_words in zip(
            rows, corpora.remove_duplicate_windows(rows, window)
        )
    )
    assert (
        Counter((row.doc_id, *WORD_PATTERN.findall(row.text or "")) for row in actual)
        == expected
    )
    for row in actual:
        assert row.n_removed == sum(end - start for start, end in row.spans)
        assert row.n_removed or (row.doc_id, row.text) in rows
        assert list(row.others) == [row.doc_id, *CONFLICTING_COLUMNS]


def test_byte_dedup_matches_reference_on_corpus(spark, corpus, corpus_dir):
    texts = [text.encode() for _, text in corpus]
    expected = []
    for (doc_id, _), text, spans in zip(
        corpus, texts, corpora.find_duplicate_byte_spans(texts, 200)
    ):
        kept_bytes = remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_byte_removal(spark, corpus_dir))
        == expected
    )


def remove_spans(text, spans):
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


@pytest.mark.parametrize("length, shard_bytes", [(1, 1000), (30, 100_000), (200, 1500)])
def test_byte_dedup_handles_edge_cases_across_shard_sizes(spark, length, shard_bytes):
    rows = [
        *make_corpus_with_duplicates(length, max(length // 6, 1)),
        (800, "é" * 900),
        (801, "z" * length),
        (802, "y" * 201),
    ]
    texts = [(text or "").encode() for _, text in rows]
    with settings(spark, LARGE_INPUT_CONF):
        actual = suffix_dedup.remove_repeated_bytes(
            make_documents_df(spark, rows), length, shard_bytes
        ).collect()
    expected = zip(rows, texts, corpora.find_duplicate_byte_spans(texts, length))
    assert Counter(
        (row.doc_id, bytes(row.kept), *map(tuple, row.spans)) for row in actual
    ) == Counter(
        (doc_id, remove_spans(text, spans), *spans)
        for (doc_id, _), text, spans in expected
    )


def test_detects_duplicates_at_end_of_long_document(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 450_000)
    passage = generate_text(rng, 50)
    docs_df = make_documents_df(
        spark,
        [
            (1, passage),
            (2, f"{long_text}\n{passage}"),
            (3, passage.rpartition(" ")[0][:199]),
        ],
    )
    assert collect_sorted_tuples(
        passage_dedup.remove_repeated_passages(docs_df), "doc_id", "n_removed"
    ) == [(1, 0), (2, 50), (3, 0)]
    removed_counts = collect_sorted_tuples(
        suffix_dedup.remove_repeated_bytes(docs_df), "doc_id", "n_removed"
    )
    assert removed_counts == [(1, len(passage)), (2, len(passage)), (3, 0)]


def test_simhash_groups_match_reference_on_corpus(spark, corpus, corpus_dir):
    fingerprints = [corpora.simhash_of(text) for _, text in corpus]
    components = corpora.connected_components(
        len(corpus), corpora.find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (corpus[i][0], f"{fingerprints[i]:016x}", corpus[root][0], i == root)
        for i, root in enumerate(components)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize("max_distance, page_size", [(0, 16), (4, 16), (12, 32)])
def test_links_fingerprint_clusters_and_chains_across_pages(
    spark, max_distance, page_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], max_distance + (rng.random() < 0.1)))
    cluster = [
        flip_random_bits(center, rng.randrange(max_distance + 3)) for _ in range(500)
    ]
    fingerprints = sorted(
        {
            value - (value >> 63 << 64)
            for value in [0, 2**64 - 1, 2**63, *chain, *cluster]
        }
    )
    components = corpora.connected_components(
        len(fingerprints), corpora.find_near_duplicate_pairs(fingerprints, max_distance)
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints * 2], "fingerprint bigint"
    )
    actual = collect_sorted_tuples(
        simhash.link_fingerprints(fingerprints_df, max_distance, page_size)
    )
    assert actual == [
        (fingerprints[i], fingerprints[root])
        for i, root in enumerate(components)
        if i != root
    ]


def test_tree_prunes_distant_page_pairs_for_skewed_key(spark):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(40) for _ in range(2000)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    with settings(spark, LARGE_INPUT_CONF):
        pages_df = materialize(
            simhash.build_index_pages(fingerprints_df, masks=[0xFFF << 48], page_size=8)
        )
        actual = collect_sorted_tuples(
            simhash.find_candidate_page_pairs(pages_df, max_distance=1)
        )

    def get_common_bits(members):
        return {
            (bit, members[0] >> bit & 1)
            for bit in range(64)
            if len({value >> bit & 1 for value in members}) == 1
        }

    common_bits = {
        page: get_common_bits(members)
        for page, members in collect_sorted_tuples(pages_df, "page", "members")
    }
    pairs = list(combinations(common_bits, 2))
    assert actual == [
        (a, b)
        for a, b in pairs
        if sum((bit, 1 - value) in common_bits[b] for bit, value in common_bits[a]) <= 1
    ]
    assert len(common_bits) >= 250 and 0 < len(actual) < 0.2 * len(pairs)


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 400_000)
    short_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    expected_rows = [(1, None), (4, long_text), (4, short_text), (None, null_id_text)]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, f"{long_text.upper()} end"),
        (4, short_text),
        (None, short_text),
        (None, null_id_text),
    ]
    with settings(spark, LARGE_INPUT_CONF):
        deduped_df = simhash.without_near_duplicates(
            make_documents_df(spark, expected_rows + duplicate_rows)
        )
        assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert_same_rows(
            deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows]
        )


def test_near_duplicate_removal_shuffles_texts_once(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 30) for _ in range(3)]
    docs_df = materialize(make_documents_df(spark, list(enumerate(texts * 2))))
    with settings(spark, LARGE_INPUT_CONF):
        deduped_df = simhash.without_near_duplicates(docs_df)
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
            enumerate(texts)
        )
    # One shuffle for the texts and one for the keys of the retained rows.
    assert plan.count("Exchange") == 2
