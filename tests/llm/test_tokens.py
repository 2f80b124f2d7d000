"""Tests for token files, streaming BPE and sequence packing."""

import json
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import takewhile

import numpy as np
import pytest

from reelwright.llm import packing, queries, streaming_bpe, token_files
from reelwright.llm.vocabulary import read_tokenizer_definition
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    read_rows,
    settings,
    collect_sorted_tuples,
)

LONG_TEXT = generate_text(random.Random(0), 450_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, LONG_TEXT),
    (None, "no id"),
    (3, "one"),
    (3, "same id"),
    (40, "x" * 3000),
]


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def corpus(library, corpus_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")
    )
    return [(doc_id, text, encode_token_ids(library, text)) for doc_id, text in rows]


@pytest.fixture(scope="module")
def odd_ids(library):
    return [
        (doc_id, tuple(encode_token_ids(library, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]


def test_token_files_store_corpus_in_order(spark, corpus, corpus_dir):
    expected, start = [], 0
    for doc_id, _, ids in corpus:
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert (
        collect_sorted_tuples(queries.token_file_checksums(spark, corpus_dir))
        == expected
    )


def test_token_files_preserve_edge_cases_and_support_range_reads(
    spark, odd_ids, tmp_path
):
    with settings(spark, LARGE_INPUT_CONF):
        token_files.write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS), f"{tmp_path}/tokens", end_id=-100
        )
    stored_rows = (
        token_files.read_token_files(spark, f"{tmp_path}/tokens", id_type="<i8")
        .orderBy("start")
        .collect()
    )
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<i8").tolist()))
        for row in stored_rows
    )
    assert actual == Counter((doc_id, (*ids, -100)) for doc_id, ids in odd_ids)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]

    range_df = token_files.read_token_files(
        spark, f"{tmp_path}/tokens", stored_rows[3].start, stored_rows[9].start, "<i8"
    )
    assert range_df.orderBy("start").collect() == stored_rows[3:9]
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(
            make_documents_df(spark, []), f"{tmp_path}/tokens", end_id=2
        )


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus, corpus_dir):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in corpus
    ]
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, corpus_dir)) == expected


def test_bpe_encodes_and_decodes_edge_cases(spark, odd_ids):
    merges = streaming_bpe.load_merges()
    encoded_df = streaming_bpe.encode_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), merges
    )
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect()
    ) == Counter(odd_ids)
    assert_same_rows(
        streaming_bpe.decode_documents(encoded_df, merges),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    malformed_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 127])], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted_tuples(
        streaming_bpe.decode_documents(malformed_df, merges)
    ) == [(1, ""), (2, "a�")]


def test_rejects_unsupported_tokenizer_definitions(tmp_path):
    definition = read_tokenizer_definition()
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(definition | {"normalizer": {"type": "NFC"}}))
    with pytest.raises(ValueError, match="a normalizer"):
        read_tokenizer_definition(path)
    definition["model"]["merges"].reverse()
    path.write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="lookahead"):
        streaming_bpe.load_merges(path)


def assert_valid_packing(plan, lengths, capacities, key=lambda piece: piece.doc_id):
    """Validate a packing plan and return its fill ratio.

    Every token must be placed exactly once, pieces must be contiguous, and each sequence must use the
    smallest capacity that fits.
    """
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in plan:
        by_document[key(piece)].append((piece.doc_offset, piece.n_tokens))
        by_sequence[piece.sequence_id, piece.capacity].append(
            (piece.sequence_offset, piece.n_tokens)
        )
    max_capacity = max(capacities)
    assert {doc_id: sorted(pieces) for doc_id, pieces in by_document.items()} == {
        doc_id: [
            (start, min(max_capacity, n_tokens - start))
            for start in range(0, n_tokens, max_capacity)
        ]
        for doc_id, n_tokens in lengths.items()
    }
    assert len({sequence_id for sequence_id, _ in by_sequence}) == len(by_sequence)
    for (_, capacity), pieces in by_sequence.items():
        starts, sizes = zip(*sorted(pieces))
        assert list(starts) == [0, *np.cumsum(sizes[:-1])]
        assert capacity == min(size for size in capacities if size >= sum(sizes))
    return sum(lengths.values()) / sum(capacity for _, capacity in by_sequence)


def test_packs_corpus_with_low_padding(spark, corpus, corpus_dir):
    plan = queries.sequence_packing_plan(spark, corpus_dir).collect()
    assert (
        assert_valid_packing(
            plan,
            {doc_id: len(ids) + 1 for doc_id, _, ids in corpus},
            packing.SEQUENCE_CAPACITIES,
        )
        > 0.99
    )
    assert len({piece.capacity for piece in plan}) >= 3


def test_sharded_packing_is_deterministic_for_edge_case_lengths(spark):
    rng = random.Random(3)
    lengths = {
        (doc_id, 0, 0): rng.choice([1, 7, 7, 16, 64, 65, rng.randrange(1, 300)])
        for doc_id in range(400)
    }
    lengths |= {(0, 1, 0): 1, (None, 0, 0): 5} | {
        (1, 0, copy): lengths[1, 0, 0] for copy in range(200)
    }
    rows = [
        *((*key[:2], n_tokens) for key, n_tokens in lengths.items()),
        (900, 0, None),
        (901, 0, 0),
        (902, 0, -4),
    ]
    counts_df = spark.createDataFrame(
        [(*row, 0) for row in rows], "doc_id int, version int, n_tokens int, shard int"
    )
    costs = packing.compute_sequence_costs(
        [16, 32, 64], overhead=2, attention_length=512
    )
    plans = [
        Counter(
            packing.plan_packing(
                counts_df.repartition(n), costs, shard_pieces=100
            ).collect()
        )
        for n in (1, 5)
    ]
    assert plans[0] == plans[1]
    assert (
        assert_valid_packing(
            plans[0].elements(), lengths, costs, key=lambda piece: piece[:3]
        )
        > 0.95
    )


def naive_best_fit(
    lengths: list[int], costs: dict[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack with best-fit decreasing and return each sequence's capacity and piece lengths.

    Ties on remaining space go to the most recently updated sequence.
    """
    sequences, pending = [], sorted(lengths)
    while pending:
        candidates = [seq for seq in sequences if seq[0] - sum(seq[1]) >= pending[-1]]
        unit_costs = {
            size: cost / min(size, sum(pending))
            for size, cost in sorted(costs.items())
            if size >= pending[-1]
        }
        best_fit = min(
            candidates,
            key=lambda seq: seq[0] - sum(seq[1]),
            default=(min(unit_costs, key=unit_costs.get), []),
        )
        best_fit[1].append(pending.pop())
        sequences = [best_fit, *(seq for seq in sequences if seq is not best_fit)]
    return [
        (min((size for size in costs if size >= sum(pieces)), key=costs.get), pieces)
        for _, pieces in sequences
    ]


@pytest.mark.parametrize("attention_length", [40, 5000])
def test_packing_plan_matches_naive_best_fit(spark, attention_length):
    rng = random.Random(attention_length)
    costs = packing.compute_sequence_costs([20, 50, 90, 128], 9, attention_length)
    lengths = [1 + int(rng.expovariate(1 / 45)) for _ in range(300)]
    actual = defaultdict(list)
    plan_df = packing.plan_packing(
        spark.createDataFrame(list(enumerate(lengths)), "doc_id int, n_tokens int"),
        costs,
    )
    for piece in plan_df.orderBy("sequence_offset").collect():
        actual[piece.sequence_id, piece.capacity].append(piece.n_tokens)
    piece_lengths = [
        min(128, n_tokens - start)
        for n_tokens in lengths
        for start in range(0, n_tokens, 128)
    ]
    assert sorted(
        (capacity, pieces) for (_, capacity), pieces in actual.items()
    ) == sorted(naive_best_fit(piece_lengths, costs))


def test_assembles_sequences_from_plan(spark):
    encoded_df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5, 6]), (2, [7]), (3, None)], "doc_id bigint, ids array<int>"
    )
    plan_df = packing.plan_packing(
        encoded_df.selectExpr("doc_id", "size(ids) AS n_tokens"), {4: 4}
    )
    assert collect_sorted_tuples(
        packing.assemble_sequences(plan_df, encoded_df, pad_id=0)
    ) == [
        (0, 4, [1, 2, 3, 4], [1], [0]),
        (1, 4, [5, 6, 7, 0], [1, 2], [0, 2]),
    ]
    with pytest.raises(Exception, match="has no tokens"):
        packing.assemble_sequences(
            plan_df, encoded_df.filter("doc_id = 1"), pad_id=0
        ).collect()


def test_training_sequences_include_all_edge_case_rows(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "nor this"),
        (3, "one"),
        (3, "same id"),
    ]
    rows.append((70, LONG_TEXT[:30_000]))
    sequences = packing.build_training_sequences(
        make_documents_df(spark, rows), end_id=-1
    ).collect()
    assert all(len(sequence.ids) == sequence.capacity for sequence in sequences)
    actual = Counter(
        (doc_id, tuple(takewhile((-1).__ne__, sequence.ids[start:])))
        for sequence in sequences
        for doc_id, start in zip(sequence.doc_ids, sequence.piece_starts)
    )
    encoded = [
        (doc_id, tuple(encode_token_ids(library, text))) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, ids[start:][:8192])
        for doc_id, ids in encoded
        for start in range(0, len(ids) + 1, 8192)
    )


def test_token_counts_handle_edge_cases(spark, odd_ids):
    counts_df = packing.token_counts(make_documents_df(spark, EDGE_CASE_ROWS)).drop(
        "version"
    )
    assert_same_rows(counts_df, [(doc_id, len(ids) + 1) for doc_id, ids in odd_ids])
