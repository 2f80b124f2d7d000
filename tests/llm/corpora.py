"""Small synthetic corpora and reference implementations of the operators."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import xxhash
from hypothesis import strategies

WORD_PATTERN = re.compile(r"[^ \t-\r]+")

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "version",
    "others",
    "spans",
    "content",
    "fingerprint",
    "score",
    "n_words",
    "n_tokens",
    "kept",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Tabs\tand  double   spaces \n",
    "no break spaces\u0085 x",
    "it's they'll 'd ''s I'M\n'tis",
    "漢字かな交じり文 😀👩‍👩‍👧 \U000323b0\U00010d40",
    "a<|endoftext|>b  <|endoftext|><|endoftext|> <|endoftext",
    "nul\x00byte \x1c\x1f",
]

# Generates text from fragments that are special cases in byte-level BPE pre-tokenization.
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [
            *"ab1.'  \n\ts",
            "'ll",
            "'re",
            "é",
            "漢",
            "😀",
            " ",
            "　",
            "the",
            "ing",
            "<|endoftext|>",
            "<|",
            "=" * 9,
        ]
    )
    | strategies.characters(codec="utf-8"),
    max_size=60,
).map("".join)


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding the ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).repartition(num_partitions)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_corpus_with_duplicates(seed: int, passage_words: int) -> list[tuple]:
    """Build rows with overlapping passages, including repeated words, cycles, exact duplicates, and null and duplicate ids."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, 3 * passage_words, vocab_size).split()
        for vocab_size in (2, 30, 5000)
    ]
    passages += [["again"] * 3 * passage_words, ["tic", "tac", "toe"] * passage_words]

    def generate_document() -> str:
        parts = []
        for passage in rng.choices(passages, k=rng.randrange(4)):
            start = rng.randrange(passage_words)
            length = passage_words + rng.choice([-1, 0, 0, 1, passage_words])
            parts.append(generate_text(rng, rng.randrange(passage_words)))
            parts.append(rng.choice([" ", " ", "\n\t"]).join(passage[start:][:length]))
        return " ".join(parts)

    rows = [(doc_id, generate_document()) for doc_id in rng.sample(range(-20, 500), 80)]
    shared_text = generate_text(rng, 2 * passage_words)
    rows += [
        (600, shared_text),
        (600, shared_text),
        (600, generate_document()),
        (601, f"{shared_text} {shared_text}"),
        (None, shared_text),
        (None, generate_document()),
    ]
    return rows + list(enumerate(EDGE_CASE_TEXTS, 700))


def remove_duplicate_windows(rows: list[tuple], window: int) -> list[list[str]]:
    """Return each row's words after removing every ``window``-word n-gram that also occurs in a lower-id document."""
    words_by_doc = [WORD_PATTERN.findall(text or "") for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(rows, ngrams_by_doc):
        for ngram in ngrams if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    deduplicated_docs = []
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated_docs.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return deduplicated_docs


def find_duplicate_byte_spans(
    texts: list[bytes], length: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans_by_doc = []
    for text in texts:
        spans = []
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + length,
                    )
                )
        spans_by_doc.append(spans)
    return spans_by_doc


def simhash_of(text: str | None, shingle_words: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[n : n + shingle_words]), 42):064b}"
        for n in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the lowest node id in its connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def find_near_duplicate_pairs(fingerprints: list[int], max_distance: int):
    unsigned = [value % 2**64 for value in fingerprints]
    return (
        (i, j)
        for i, a in enumerate(unsigned)
        for j in range(i)
        if (a ^ unsigned[j]).bit_count() <= max_distance
    )


def periodic_runs_of(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each periodic run, found by comparing the sequence with itself at every lag."""
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, stop in boundaries.reshape(-1, 2)[
            np.diff(boundaries)[::2] >= (min_repeats - 1) * period
        ].tolist():
            run = words[start : stop + period]
            if len(run) >= min_words and not any(
                run[lag:] == run[:-lag] for lag in range(1, period)
            ):
                runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_periodic_runs(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    removed_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in removed_indices]


def summarize_periodic_runs(words: list[str]) -> tuple:
    runs = periodic_runs_of(words)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    collapsed_words = collapse_periodic_runs(words, runs)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        collapsed_words
    )
    digests = (sha256(text.encode()).hexdigest() for text in texts)
    return (
        len(runs),
        *longest_run_stats,
        *digests,
        len(words),
        len(words) - len(collapsed_words),
    )
