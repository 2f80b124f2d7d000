"""Tests comparing the executor-side kernels with reference implementations."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from reelwright.llm.kernels import hamming, recompression, simple8b, suffixes
from reelwright.llm.kernels.best_fit import pack_best_fit
from reelwright.llm.kernels.pieces import encode_with_tokenizers
from reelwright.llm.kernels.text import Words
from reelwright.llm.kernels.transducer import (
    StreamDecoder,
    StreamEncoder,
    decode_texts,
    encode_texts,
)
from reelwright.llm.streaming_bpe import load_merges, compute_required_lookahead
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_near_duplicate_pairs,
    generate_text,
    simhash_of,
    edge_case_text_strategy,
)

thorough_settings = settings(max_examples=150, deadline=None)


@pytest.fixture(scope="module")
def merges():
    return load_merges()


id_runs_strategy = strategies.lists(
    strategies.tuples(
        strategies.integers(0, 64),
        strategies.integers(1, 700),
        strategies.integers(0, 99),
    ),
    max_size=8,
)


@thorough_settings
@given(id_runs_strategy)
def test_simple8b_round_trips_whole_frame_and_each_block(runs):
    chunks = [
        np.random.default_rng(seed).integers(0, 2**bits, count, np.uint64)
        for bits, count, seed in runs
    ]
    ids = np.concatenate([np.empty(0, np.uint64), *chunks]).view(np.int64)
    frame = simple8b.encode(ids)
    assert simple8b.decode(frame).tolist() == ids.tolist()
    for block in range(len(frame.word_offsets) - 1):
        assert (
            simple8b.decode(frame, block, block + 1).tolist()
            == ids[block * 1024 :][:1024].tolist()
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    count = int(simple8b.SELECTOR_COUNTS[selector])
    width = int(simple8b.SELECTOR_BIT_WIDTHS[selector])
    frame = simple8b.encode(np.full(count, 2**width - 1))
    assert frame.words.tolist() == [selector << 60 | 2 ** (count * width) - 1]


def test_ids_over_60_bits_are_escaped_and_adjacent_ids_stay_packed():
    frame = simple8b.encode(np.array([1] * 60 + [-100] + [1] * 60 + [2**62]))
    assert (len(frame.words), frame.escapes.tolist()) == (4, [-100, 2**62])


@thorough_settings
@given(
    strategies.lists(edge_case_text_strategy, min_size=1, max_size=4),
    strategies.integers(20, 200),
)
def test_both_encoders_match_reference_tokenizer_for_any_chunk_size(
    library, merges, texts, chunk_size
):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encode_texts(pa.array(texts), merges, chunk_size)
    assert ids.to_pylist() == expected
    assert (
        encode_with_tokenizers(
            pa.array(texts), library.model, merges.special_ids, {}
        ).to_pylist()
        == expected
    )
    assert decode_texts(ids, merges, chunk_size // 20).to_pylist() == texts


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ab", "=-", " ", " \n", "etaoinshr", "ÃÂ", "01", "a's l<|endoftext|>"],
)
def test_stream_encoder_buffer_stays_bounded_on_long_pretoken(
    library, merges, alphabet
):
    text = "".join(random.Random(1).choices(alphabet, k=2500))
    encoder = StreamEncoder(merges)
    data = text.encode()
    ids = []
    for start in range(0, len(data), 61):
        ids += encoder.feed(data[start : start + 61])[0].tolist()
        assert len(encoder.held) <= merges.lookahead + 200
    assert ids + encoder.feed(b"", [0])[0].tolist() == library.encode(text).ids


def apply_bpe_merges(text, merges):
    tokens = list(text)
    for left, right in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
            pos += 1
    return tokens


def test_merge_chain_determines_lookahead():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert apply_bpe_merges("abcd", chain)[0] != apply_bpe_merges("abcde", chain)[0]
    assert (
        compute_required_lookahead(chain),
        compute_required_lookahead(chain[::-1]),
    ) == (4, 1)


@thorough_settings
@given(strategies.randoms(use_true_random=True))
def test_tokens_before_lookahead_window_are_stable(rng):
    tokens, merges = list("abc"), []
    while len(merges) < 10:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    text = "".join(rng.choices(tokens, k=20))
    final_tokens = apply_bpe_merges(text, merges)
    lookahead = compute_required_lookahead(merges)
    for prefix_len in range(len(text)):
        prefix_tokens = apply_bpe_merges(text[:prefix_len], merges)
        n_stable = int(
            (
                np.cumsum([len(token) for token in prefix_tokens])
                <= prefix_len - lookahead
            ).sum()
        )
        assert prefix_tokens[:n_stable] == final_tokens[:n_stable]


@thorough_settings
@given(
    strategies.lists(
        strategies.integers(90, 260) | strategies.integers(0, 50_300), max_size=20
    )
)
def test_incremental_decoding_replaces_invalid_utf8_like_reference_tokenizer(
    library, merges, ids
):
    decoder, text = StreamDecoder(merges), ""
    for token_id in ids:
        text += decoder.feed(pa.array([token_id]))[0]
        assert len(decoder.unfinished) <= 3
    assert text + decoder.feed(pa.array([], pa.int32()), [0])[0] == library.decode(
        ids, skip_special_tokens=False
    )


@thorough_settings
@given(
    strategies.lists(strategies.sampled_from(b"\x00aab\xff"), min_size=1).map(bytes),
    strategies.integers(1, 40),
)
def test_two_stage_sort_builds_valid_suffix_and_lcp_arrays(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffixes.build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert suffixes.build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("vocabulary", [2, 6, 5000])
def test_window_anchors_are_independent_of_context(vocabulary):
    rng = random.Random(vocabulary)
    passage = generate_text(rng, 300, vocabulary)
    distinct_anchors = set()
    for prefix_len in range(40):
        text = f"{generate_text(rng, prefix_len, vocabulary)} {passage} {generate_text(rng, rng.randrange(30), vocabulary)}"
        anchors = recompression.find_window_anchors(
            recompression.build_word_symbols(Words(pa.array([text]))), 50
        )
        distinct_anchors.add(tuple(anchors[prefix_len : prefix_len + 251]))
    (anchors,) = distinct_anchors
    assert anchors.count(0) < 25 and len(set(anchors)) < 50


def test_fingerprints_match_reference_simhash():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a B c d",
        "a b c d e",
        "É é",
        generate_text(random.Random(0), 900, 5),
    ]
    actual = hamming.fingerprints(pa.array(texts), 4, 42).to_pylist()
    assert [value % 2**64 for value in actual] == list(map(simhash_of, texts))


@pytest.mark.parametrize("count", [1, 4, 5, 300])
def test_index_finds_exactly_the_pairs_within_hamming_distance(count):
    rng = random.Random(count)
    centres = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(count)
    )
    fingerprints = sorted(rng.choice(centres) ^ mask for mask in flip_masks)
    leaves = np.array(fingerprints, np.uint64)
    probe_indices, leaf_indices = hamming.search(
        hamming.build_levels(leaves), count, leaves, 0, 4
    )
    assert {(i, j) for i, j in zip(probe_indices, leaf_indices) if i > j} == set(
        find_near_duplicate_pairs(fingerprints, 4)
    )


def test_best_fit_opens_cheapest_size_fills_tightest_bin_and_downsizes():
    costs = {4: 6, 10: 10, 20: 30}
    assert pack_best_fit([17, 8, 3, 2], costs) == (
        [0, 1, 0, 1],
        [0, 0, 17, 8],
        [20, 10],
    )
    assert pack_best_fit([7, 7, 4], costs)[2] == [10, 10, 4]
    assert pack_best_fit([4, 4, 4], {4: 6, 7: 7}) == ([0, 1, 2], [0, 0, 0], [4, 4, 4])


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 40])
def test_range_hashes_are_equal_iff_words_are_equal(vocabulary):
    rng = random.Random(vocabulary)
    passage = generate_text(rng, 70, vocabulary)
    texts = [
        f"{generate_text(rng, n, vocabulary)} {passage} {generate_text(rng, n, vocabulary)}"
        for n in (0, 1, 9)
    ] + ["a b " * 30]
    words = " ".join(texts).split()
    starts, ends = np.triu_indices(len(words) + 1, 1)
    hashes = recompression.hash_ranges(
        recompression.build_word_symbols(Words(pa.array(texts))), starts, ends
    ).to_pylist()
    phrases = [" ".join(words[start:end]) for start, end in zip(starts, ends)]
    assert len(set(hashes)) == len(set(phrases)) == len(set(zip(hashes, phrases)))
