"""Sentence splitting, stem extraction, and a noisy-OR toxicity model over stem features."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwright.llm.kernels.pieces import LETTER, classify_characters
from reelwright.llm.kernels.text import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    chunk_batches,
    flatten,
    is_whitespace,
    find_marked_runs,
    lengths_to_offsets,
    mark_run_starts,
    iter_byte_slices,
)

# A word's stems are its proper prefixes of these lengths, plus the whole word with WORD_END appended.
STEM_LENGTHS = range(3, 10)
WORD_END = "$"
# Training materializes every stem of every word, which takes about 100x the memory of the text.
_TRAINING_CHUNK_BYTES = 512 << 10

# Stem selection rounds gains and hazards to multiples of this unit, so sums do not depend on evaluation order.
_FIXED_POINT_UNIT = 2.0**-30


def _probability_to_hazard(probability: float | np.ndarray) -> np.ndarray:
    return np.rint(-np.log1p(-probability) / _FIXED_POINT_UNIT) * _FIXED_POINT_UNIT


# Stem selection parameters: the baseline probability that a document is toxic, the candidate probabilities that
# one sentence containing the stem makes it toxic, and the minimum log-likelihood gain needed to select a stem.
_LEAK_PROBABILITY = 0.01
_TRIAL_PROBABILITIES = np.array([0.025, 0.07, 0.2])
MIN_GAIN = round(6.0 / _FIXED_POINT_UNIT)

_TRIAL_HAZARDS = _probability_to_hazard(_TRIAL_PROBABILITIES)
GAIN_COLUMNS = [f"gain_{trial}" for trial in range(len(_TRIAL_PROBABILITIES))]

_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 400, 0.1, 1e-3

# A stem stays decisive if clean labels outnumber toxic ones by at most this many, since that may be label noise.
_NOISY_LABEL_COUNT = 1


class NoisyOrModel(NamedTuple):
    """Model parameters. A sentence's toxicity logit is the sum of ``bias``, the ``weights`` of its ``stems``, and
    ``length_weight`` times the log of the document's sentence count.

    The length penalty keeps harmless sentences from adding up to a toxic score. It is skipped for sentences that
    contain a ``decisive`` stem, so their score is independent of document length.
    """

    stems: list[str]
    weights: list[float]
    bias: float
    length_weight: float
    decisive: list[bool]


class Sentences:
    """Texts split into sentences at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace.

    Sentences without words are dropped. ``first[t]`` is the index of the first sentence of text ``t``, and
    ``first_word[s]`` is the index of the first word of sentence ``s``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = data, offsets = flatten(texts)
        in_word = classify_characters(data) >= LETTER
        word_starts, word_ends = find_marked_runs(in_word, offsets)
        encoded = pc.dictionary_encode(
            to_binary_array(data[in_word], lengths_to_offsets(word_ends - word_starts))
        )
        self.words = encoded.indices.to_numpy()
        self._vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))

        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_terminator[offsets[offsets > 0] - 1] = False
        is_boundary = np.append(False, data == ord("\n"))
        is_boundary[2:] |= is_terminator[:-1] & is_whitespace(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        first_word = np.searchsorted(word_starts, boundaries)
        non_empty = np.flatnonzero(np.diff(first_word))
        self.starts = boundaries[non_empty]
        self.ends = boundaries[non_empty + 1]
        self.first_word = np.append(first_word[non_empty], len(self.words))
        self.first = np.searchsorted(self.starts, offsets)

    def stems(self) -> pa.Array:
        """Return the stems of all distinct words, grouped by stem type, with null where a word is too short."""
        words = self._vocabulary
        lengths = pc.utf8_length(self._vocabulary)
        prefixes = [
            pc.if_else(
                pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
            )
            for n in STEM_LENGTHS
        ]
        return pa.concat_arrays(
            [*prefixes, pc.binary_join_element_wise(words, WORD_END, "")]
        )

    def stem_numbers(self, known_stems: pa.Array) -> np.ndarray:
        """Return one row per distinct word with the indices of its stems in ``known_stems``, or -1 if absent."""
        return (
            pc.index_in(self.stems(), known_stems)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)
            .T
        )

    def text_of_sentences(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sentence_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts)), np.diff(self.first_word))


def stem_gains(
    batches: Iterator[pa.RecordBatch], causes: dict[str, float]
) -> Iterator[pa.RecordBatch]:
    """Aggregate toxic and clean document counts and ``GAIN_COLUMNS`` per chunk and stem, given ``causes``."""
    for batch in chunk_batches(batches, limit=_TRAINING_CHUNK_BYTES):
        sentences = Sentences(batch["text"])
        stems = pc.unique(sentences.stems()).drop_null()
        stem_ids = sentences.stem_numbers(stems)[sentences.words]
        word_idx, stem_type = np.nonzero(stem_ids >= 0)
        doc_idx = sentences.text_of_sentences()[sentences.sentence_of_words()]
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        index = _InvertedIndex(
            len(toxic), doc_idx[word_idx], stem_ids[word_idx, stem_type], stems
        )
        posting_toxic, posting_starts = toxic[index.document], index.bounds[:-1]
        gains = _compute_gains(
            posting_toxic, index.hazards(causes)[index.document], index.uses
        )
        metrics = {
            "toxic": posting_toxic,
            "clean": ~posting_toxic,
            "uses": index.uses,
        } | dict(zip(GAIN_COLUMNS, gains))
        sums = {
            name: np.add.reduceat(values, posting_starts, dtype=np.int64)
            for name, values in metrics.items()
        }
        yield pa.record_batch({"stem": stems} | sums)


def bags(
    batches: Iterator[pa.RecordBatch], stems: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's label, sentence count, and the sentence and stem index of every match of ``stems``."""
    for batch in chunk_batches(batches, limit=_TRAINING_CHUNK_BYTES):
        sentences = Sentences(batch["text"])
        stem_ids = sentences.stem_numbers(pa.array(stems, pa.string()))[sentences.words]
        word_idx, stem_type = np.nonzero(stem_ids >= 0)
        sentence_idx = sentences.sentence_of_words()[word_idx]
        doc_offsets = np.searchsorted(sentence_idx, sentences.first)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "toxic": batch["toxic"],
                "n_sentences": np.diff(sentences.first),
                "sentence": to_list_array(doc_offsets, sentence_idx.astype(np.int32)),
                "stem": to_list_array(doc_offsets, stem_ids[word_idx, stem_type]),
            }
        )


def select_stems(
    documents: pa.Table,
    stems: list[str],
    causes: dict[str, float],
    best_excluded: tuple[int, str] | None,
) -> dict[str, float]:
    """Greedily extend ``causes`` with the stems that most increase the likelihood, and their hazard per occurrence.

    Documents that are already explained contribute no gain, so words that only co-occur with an insult are not
    selected. A stem can be selected repeatedly and wins ties against shorter stems, so its prefixes are selected
    only on independent evidence.

    ``documents`` is the output of ``bags`` for ``stems``, which must include ``causes``. ``best_excluded`` is the
    gain and name of the best stem not in ``stems``. Selection stops early once that stem could rank first.
    """
    toxic, doc_idx, _, stem = _unpack_bags(documents)
    index = _InvertedIndex(len(toxic), doc_idx, stem, pa.array(stems, pa.string()))
    hazards = index.hazards(causes)
    causes = dict(causes)
    heap = [((-np.inf,), stem_id) for stem_id in range(len(stems))]
    has_selected = False
    while heap:
        _, stem_id = heapq.heappop(heap)
        postings, counts = index.of(stem_id)
        gains = _compute_gains(toxic[postings], hazards[postings], counts).sum(1)
        if gains.max() < MIN_GAIN:
            continue
        sort_key = _stem_sort_key(int(gains.max()), stems[stem_id])
        # Lazy greedy: gains only decrease, so a stem that still ranks first after recomputing its gain is the best.
        if not heap or sort_key < heap[0][0]:
            if (
                has_selected
                and best_excluded
                and _stem_sort_key(*best_excluded) < sort_key
            ):
                break
            hazard = _TRIAL_HAZARDS[gains.argmax()]
            has_selected = True
            hazards[postings] += hazard * counts
            causes[stems[stem_id]] = causes.get(stems[stem_id], 0.0) + hazard
        heapq.heappush(heap, (sort_key, stem_id))
    return causes


def fit(documents: pa.Table, stems: list[str]) -> NoisyOrModel:
    """Jointly fit the weights of the selected ``stems`` on the output of ``bags``.

    The first pass applies the length penalty to every stem. That suits stems shared with ordinary words, which the
    labels identify: documents that contain the stem but score as clean are also labelled clean. All other stems are
    marked decisive for the second pass.
    """
    toxic, doc_idx, sentence_idx, stem = _unpack_bags(documents)
    is_new_sentence = mark_run_starts(doc_idx) | mark_run_starts(sentence_idx)
    instances = (
        toxic,
        documents["n_sentences"].to_numpy(),
        doc_idx[is_new_sentence],
        np.cumsum(is_new_sentence) - 1,
        stem,
    )
    _, hazards = _fit_max_likelihood(*instances, np.zeros(len(stems), bool))
    votes = np.where(toxic, -1, 1) * (hazards < _probability_to_hazard(0.5))
    index = _InvertedIndex(len(toxic), doc_idx, stem, pa.array(stems, pa.string()))
    decisive = (
        np.add.reduceat(votes[index.document], index.bounds[:-1]) <= _NOISY_LABEL_COUNT
    )
    (*weights, bias, length_weight), _ = _fit_max_likelihood(*instances, decisive)
    return NoisyOrModel(stems, weights, bias, length_weight, decisive.tolist())


def _unpack_bags(
    documents: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the output of ``bags`` into labels and the document, sentence and stem index of each occurrence."""
    doc_idx = np.repeat(
        np.arange(len(documents)), pc.list_value_length(documents["stem"]).to_numpy()
    )
    sentence_idx, stem = (
        pc.list_flatten(documents[name]).to_numpy() for name in ("sentence", "stem")
    )
    return documents["toxic"].to_numpy(), doc_idx, sentence_idx, stem


class _InvertedIndex:
    """Maps stems to documents and occurrence counts (``uses``). Postings for stem ``s`` start at ``bounds[s]``."""

    def __init__(
        self, n_documents: int, doc_idx: np.ndarray, stem: np.ndarray, stems: pa.Array
    ):
        pairs, self.uses = np.unique(
            stem.astype(np.int64) * n_documents + doc_idx, return_counts=True
        )
        self.bounds = np.searchsorted(pairs, np.arange(len(stems) + 1) * n_documents)
        self.document = pairs % max(n_documents, 1)
        self._n_documents = n_documents
        self._stems = stems

    def of(self, stem_id: int) -> tuple[np.ndarray, np.ndarray]:
        posting_range = slice(self.bounds[stem_id], self.bounds[stem_id + 1])
        return self.document[posting_range], self.uses[posting_range]

    def hazards(self, causes: dict[str, float]) -> np.ndarray:
        """Return each document's hazard: the leak hazard plus that of every occurrence of a stem in ``causes``."""
        hazards = np.full(self._n_documents, _probability_to_hazard(_LEAK_PROBABILITY))
        stem_ids = pc.index_in(
            pa.array(list(causes), pa.string()), self._stems
        ).to_pylist()
        for stem_id, hazard in zip(stem_ids, causes.values()):
            if stem_id is not None:
                postings, counts = self.of(stem_id)
                hazards[postings] += hazard * counts
        return hazards


def _stem_sort_key(gain: int, stem: str) -> tuple[int, int, str]:
    return -gain, -len(stem), stem


def _compute_gains(
    toxic: np.ndarray, hazards: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each document's fixed-point log-likelihood gain from a stem's ``counts``, one row per trial hazard."""
    trials = hazards + _TRIAL_HAZARDS[:, None] * counts
    return np.rint(
        (_log_likelihoods(trials, toxic) - _log_likelihoods(hazards, toxic))
        / _FIXED_POINT_UNIT
    ).astype(np.int64)


def _log_likelihoods(hazards: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Return each label's log-likelihood, where P(clean) is ``exp(-hazard)`` and hazards are summed over sentences."""
    return np.where(toxic, np.log(-np.expm1(-hazards)), -hazards)


def _fit_max_likelihood(
    toxic: np.ndarray,
    n_sentences: np.ndarray,
    doc_idx: np.ndarray,
    sentence_idx: np.ndarray,
    stem: np.ndarray,
    decisive: np.ndarray,
) -> tuple[list[float], np.ndarray]:
    """Fit the stem weights, bias and length weight with Adam, and return them with the document hazards.

    ``doc_idx`` has one entry per sentence that contains a stem; ``sentence_idx`` and ``stem`` have one per
    occurrence. A document's remaining sentences all score the same, so they form a single weighted instance.
    """
    n_stems = len(decisive)
    instance_counts = np.concatenate(
        [
            np.ones(len(doc_idx)),
            n_sentences - np.bincount(doc_idx, minlength=len(toxic)),
        ]
    )
    doc_idx = np.concatenate([doc_idx, np.arange(len(toxic))])
    log_length = np.log(np.maximum(n_sentences, 1))[doc_idx]
    log_length[sentence_idx[decisive[stem]]] = 0
    params = np.array(
        [*[-np.log(_LEAK_PROBABILITY)] * n_stems, np.log(_LEAK_PROBABILITY), -1.0]
    )
    first_moment = second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(sentence_idx, params[stem], len(doc_idx))
            + params[-2]
            + params[-1] * log_length
        )
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.clip(
            np.bincount(doc_idx, instance_counts * hazards, len(toxic)), 1e-12, 500
        )
        logit_grad = (
            np.where(toxic, 1 / np.expm1(doc_hazards), -1)[doc_idx]
            * instance_counts
            * -np.expm1(-hazards)
        )
        stem_grad = (
            np.bincount(stem, logit_grad[sentence_idx], n_stems)
            - _WEIGHT_DECAY * params[:-2]
        )
        gradient = np.append(
            stem_grad, [logit_grad.sum(), (logit_grad * log_length).sum()]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params += (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        # The length penalty may at most cancel out the sentence count; any more would let padding mask an insult.
        params[-1] = np.clip(params[-1], -1, 0)
    return params.tolist(), doc_hazards


def judge(texts: pa.Array, model: NoisyOrModel, threshold: float) -> pa.Array:
    """Score each text and list the sentences that reach ``threshold`` individually, or else the fewest that do jointly."""
    sentences = Sentences(texts)
    doc_idx = sentences.text_of_sentences()
    n_sentences = np.diff(sentences.first)
    stem_ids = sentences.stem_numbers(pa.array(model.stems, pa.string()))
    word_weights = np.append(model.weights, 0.0)[stem_ids].sum(axis=1)
    logits = np.add.reduceat(word_weights[sentences.words], sentences.first_word[:-1])
    decisive_words = np.array([*model.decisive, False])[stem_ids].any(axis=1)
    decisive = np.logical_or.reduceat(
        decisive_words[sentences.words], sentences.first_word[:-1]
    )
    log_length = np.where(decisive, 0, np.log(n_sentences[doc_idx]))
    hazards = np.logaddexp(0, logits + model.bias + model.length_weight * log_length)
    scores = -np.expm1(-hazards)
    doc_scores = 0.0 - np.expm1(-np.bincount(doc_idx, hazards, len(texts)))

    is_offending = scores >= threshold
    for flagged in np.flatnonzero(
        (doc_scores >= threshold)
        & (np.bincount(doc_idx, is_offending, len(texts)) == 0)
    ):
        first, stop = sentences.first[flagged : flagged + 2]
        ranked = first + np.argsort(-hazards[first:stop], kind="stable")
        is_offending[
            ranked[
                : np.searchsorted(-np.expm1(-np.cumsum(hazards[ranked])), threshold) + 1
            ]
        ] = True
    offending = np.flatnonzero(is_offending)
    starts = sentences.starts[offending]
    doc_starts = sentences.offsets[doc_idx[offending]]
    continuation_bytes = np.flatnonzero(sentences.data & 0xC0 == 0x80)
    excerpts = [
        sentence.decode().rstrip()
        for sentence in iter_byte_slices(
            sentences.data, starts, sentences.ends[offending]
        )
    ]
    matches = to_struct_array(
        start=starts
        - doc_starts
        - (
            np.searchsorted(continuation_bytes, starts)
            - np.searchsorted(continuation_bytes, doc_starts)
        ),
        sentence=pa.array(excerpts, pa.string()),
        score=scores[offending],
    )
    return to_struct_array(
        score=doc_scores,
        n_sentences=n_sentences,
        offending=to_list_array(np.searchsorted(offending, sentences.first), matches),
    )
