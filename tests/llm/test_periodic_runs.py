"""Tests for periodic run detection, using a brute-force reference that compares each text with itself at every lag."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwright.llm import periodic_runs
from reelwright.llm.kernels import diagonals
from reelwright.llm.kernels.diagonals import RunThresholds, find_runs, seeds
from reelwright.llm.kernels.text import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    periodic_runs_of,
    generate_text,
    summarize_periodic_runs,
)
from tests.support import assert_same_rows, collect_sorted_tuples

repetitive_sequence_strategy = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda children: st.builds(
        lambda left, repeats, right: (left * repeats + right)[:300],
        children,
        st.integers(1, 7),
        children,
    ),
    max_leaves=8,
)


def find_runs_by_text(
    texts: list[list[int]], shape: RunThresholds
) -> list[list[tuple]]:
    runs = find_runs(
        np.array(sum(texts, []), np.int32),
        lengths_to_offsets(list(map(len, texts))),
        shape,
    ).tolist()
    return [
        [
            (start, length, period)
            for text_index, start, period, length in runs
            if text_index == n
        ]
        for n in range(len(texts))
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(repetitive_sequence_strategy, max_size=4),
    st.sampled_from([(6, 4), (6, 4), (1, 2), (9, 3), (20, 2)]),
)
def test_finds_each_run_once_with_its_smallest_period(texts, shape):
    assert find_runs_by_text(texts, RunThresholds(*shape)) == [
        periodic_runs_of(text, *shape) for text in texts
    ]


def test_finds_minimum_length_run_of_each_period_at_any_offset():
    for period in range(1, 24):
        length = max(6, 4 * period)
        run = [pos % period for pos in range(length)]
        for offset in range(70):
            assert find_runs_by_text(
                [[*range(-offset, 0), *run], run[1:]], RunThresholds(6, 4)
            ) == [[(offset, length, period)], []]


def test_hash_collisions_do_not_affect_results(monkeypatch):
    rng = random.Random(0)
    texts = [[rng.choice([0, 0, 1]) for _ in range(200)] for _ in range(20)]
    monkeypatch.setattr(diagonals, "scramble", np.zeros_like)
    assert find_runs_by_text(texts, RunThresholds(6, 4)) == list(
        map(periodic_runs_of, texts)
    )


def test_single_repeated_word_is_extended_once_without_quadratic_seed_pairs(
    monkeypatch,
):
    n_words = 50_000
    calls = []
    original_agreement = diagonals._agreement
    monkeypatch.setattr(
        diagonals,
        "_agreement",
        lambda *args: calls.append(1) or original_agreement(*args),
    )
    assert (
        find_runs_by_text([[7] * n_words], RunThresholds(6, 4)) == [[(0, n_words, 1)]]
        and len(calls) == 2
    )
    n_pairs = sum(
        len(lags)
        for *_, lags in seeds(
            np.full(n_words, 7), np.array([0, n_words]), RunThresholds(6, 4)
        )
    )
    assert n_pairs < n_words * math.log2(n_words)


def test_nested_runs_are_listed_and_collapsed(spark):
    docs = make_documents_df(
        spark, [(1, "So:\n" + "ha ha ha ha ha\tha no " * 4 + "ha end")]
    )
    inner_runs = [(start, 6, 1) for start in (1, 8, 15, 22)]
    assert collect_sorted_tuples(periodic_runs.find_periodic_runs(docs)) == [
        (1, [inner_runs[0], (1, 29, 7), *inner_runs[1:]], 31, 27, "So: ha no end")
    ]
    with pytest.raises(ValueError, match="two repeats"):
        periodic_runs.find_periodic_runs(docs, min_repeats=1)


def test_summarize_runs_handles_edge_case_rows_and_ties(spark):
    rng = random.Random(1)
    tied_text = "a b " * 4 + "x " + "é " * 8
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, tied_text),
        (3, tied_text),
        (3, tied_text),
        (20, "A a " * 3),
        (21, generate_text(rng, 3000, 2)),
    ]
    expected = [
        (doc_id, *summarize_periodic_runs(WORD_PATTERN.findall(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        periodic_runs.summarize_runs(
            periodic_runs.find_periodic_runs(make_documents_df(spark, rows))
        ),
        expected,
    )


def test_finds_long_period_at_end_of_long_text(spark):
    prefix, cycle = (" ".join(f"{letter}{n}" for n in range(90_000)) for letter in "ab")
    (row,) = periodic_runs.find_periodic_runs(
        make_documents_df(spark, [(1, " ".join([prefix, *[cycle] * 4]))])
    ).collect()
    assert (row.runs, row.collapsed == f"{prefix} {cycle}") == (
        [(90_000, 360_000, 90_000)],
        True,
    )
