"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Labels exist only at the document level. A logistic model scores each sentence from its word stems, and the scores
are combined with noisy-OR, ``1 - prod(1 - score)``. Fitting this to the labels trains the sentence model, which can
then identify the offending sentences. Words must be delimited by spaces or punctuation.

An insult gets its full weight regardless of text length. If the labels show that a stem is harmless when rare in a
text, such as a prefix shared with ordinary words, it is instead weighted by the fraction of sentences containing it.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels import noisy_or
from reelwright.llm.kernels.noisy_or import NoisyOrModel, judge
from reelwright.llm.kernels.text import map_chunks
from reelwright.llm.steps import hash_sample, staged, select_texts
from reelwright.operators.relational import isin_large_list, repartition_for_compute

TOXICITY_THRESHOLD = 0.3

# Candidates beyond this limit are deferred to a later pass.
_STEMS_PER_PASS = 32_768

_SUM_COLUMNS = ["toxic", "clean", "uses", *noisy_or.GAIN_COLUMNS]
_STEM_SUMS_SCHEMA = ", ".join(
    ["stem string", *(f"{name} bigint" for name in _SUM_COLUMNS)]
)
_BAG_SCHEMA = "draw bigint, toxic boolean, n_sentences bigint, sentence array<int>, stem array<int>"
_SCORE_SCHEMA = "score double, n_sentences bigint, offending array<struct<start: bigint, sentence: string, score: double>>"


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    uses_per_pass: int = 5_000_000,
    max_bytes: int = 128 << 20,
) -> NoisyOrModel:
    """Train a model on ``labels`` of ``(doc_id, toxic)``, where ``toxic`` is 0 or 1. Training is deterministic.

    Samples at most ``max_documents`` labelled ids by hash, then takes, in hash order, each whole text that fits in the
    remaining ``max_bytes`` budget of UTF-8. This bounds the data collected to the driver regardless of text length.
    Every sampled stem that is associated with toxic labels is a candidate feature. ``uses_per_pass`` limits how many
    occurrences of candidate stems are collected at once; a lower value takes more passes but yields the same model.

    Null ids and labels are ignored. Duplicate ids or texts count once and are toxic if any of their labels is; an
    id with several texts uses the maximum one. Without toxic examples the model scores every text near 0.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("bigint"), (F.col("toxic") == 1).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_ids = F.broadcast(
        hash_sample(doc_labels, "doc_id", doc_labels.count(), max_documents)
    )
    labelled = (
        select_texts(docs)
        .join(sampled_ids, "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
    )
    grouped_by_text = labelled.groupBy(F.make_valid_utf8("text").alias("text"))
    sample = staged(
        grouped_by_text.agg(F.min("draw").alias("draw"), F.max("toxic").alias("toxic"))
    )
    sample, sample_labels = _limit_sample_bytes(sample, max_bytes)

    sample = repartition_for_compute(sample, "draw")
    stems = _run_stem_selection(
        sample, (sum(sample_labels) + 1) / (len(sample_labels) + 2), uses_per_pass
    )
    return noisy_or.fit(_collect_bags(sample, stems), stems)


def _limit_sample_bytes(
    sample: DataFrame, byte_budget: int
) -> tuple[DataFrame, list[bool]]:
    """Return the texts in ``sample`` that fit in ``byte_budget`` when taken in hash order, and their labels."""
    labels, excluded_hashes = [], []
    for id_hash, toxic, size in sorted(
        sample.selectExpr("draw", "toxic", "coalesce(octet_length(text), 0)").collect()
    ):
        if size <= byte_budget:
            byte_budget -= size
            labels.append(toxic)
        else:
            excluded_hashes.append(id_hash)
    return sample.filter(~isin_large_list("draw", excluded_hashes)), labels


def _run_stem_selection(
    sample: DataFrame, base_rate: float, uses_per_pass: int
) -> list[str]:
    """Select the stems that explain the toxic labels, using greedy forward selection over all candidates.

    Each pass ranks the candidates by marginal gain in Spark, then selects from the top batch for as long as its stems
    beat the best candidate outside the batch. Selection stops when no remaining candidate reaches the minimum gain.
    """
    causes = {}
    while True:
        top_stems, runner_up = _take_top_candidates(
            _rank_candidate_stems(sample, base_rate, causes), uses_per_pass
        )
        if top_stems:
            stems = sorted({*top_stems, *causes})
            causes = noisy_or.select_stems(
                _collect_bags(sample, stems), stems, causes, runner_up
            )
        if runner_up is None:
            return sorted(causes)


def _rank_candidate_stems(
    sample: DataFrame, base_rate: float, causes: dict[str, float]
) -> DataFrame:
    """Return stems with a toxic rate above ``base_rate`` and enough gain over ``causes``, highest gain first."""
    sums = sample.mapInArrow(
        partial(noisy_or.stem_gains, causes=causes), _STEM_SUMS_SCHEMA
    ).groupBy("stem")
    sums = sums.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    toxic_rate = (F.col("toxic") + base_rate) / (F.col("toxic") + F.col("clean") + 1)
    candidates = sums.filter(toxic_rate > base_rate).select(
        F.greatest(*noisy_or.GAIN_COLUMNS).alias("gain"), "stem", "uses"
    )
    return candidates.filter(F.col("gain") >= noisy_or.MIN_GAIN).orderBy(
        F.desc("gain"), F.length("stem").desc(), "stem"
    )


def _take_top_candidates(
    candidates: DataFrame, occurrence_budget: int
) -> tuple[list[str], tuple[int, str] | None]:
    """Return the top stems that fit the budget (at least one) and the next candidate's ``(gain, stem)``, if any."""
    top_stems = []
    for gain, stem, n_occurrences in candidates.take(_STEMS_PER_PASS + 1):
        occurrence_budget -= n_occurrences
        if (top_stems and occurrence_budget < 0) or len(top_stems) == _STEMS_PER_PASS:
            return top_stems, (gain, stem)
        top_stems.append(stem)
    return top_stems, None


def _collect_bags(sample: DataFrame, stems: list[str]) -> pa.Table:
    return (
        sample.mapInArrow(partial(noisy_or.bags, stems=stems), _BAG_SCHEMA)
        .toArrow()
        .sort_by("draw")
    )


def score_toxicity(
    text: Column | str, model: NoisyOrModel, threshold: float = TOXICITY_THRESHOLD
) -> Column:
    """Return a struct column with the text's ``score``, ``n_sentences``, and ``offending`` sentences.

    Offending sentences are those that score at least ``threshold``. If the text reaches the threshold but no single
    sentence does, they are the smallest set that reaches it together, with ties going to the earlier sentence. Each
    entry includes its score and starting character offset.
    """

    @F.arrow_udf(_SCORE_SCHEMA)
    def noisy_or_score(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(judge, model=model, threshold=threshold), texts)

    return noisy_or_score(F.make_valid_utf8(text))


def score_documents(
    docs: DataFrame, model: NoisyOrModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted, n_sentences, offending)`` for every row.

    ``predicted`` is 1 if the score is at least ``threshold``. The score depends only on the full, untruncated text,
    so ids may be null or duplicated. A text that is null or has no words scores 0. Empty input yields empty output.
    """
    scored = select_texts(docs).select(
        "doc_id", score_toxicity("text", model, threshold).alias("verdict")
    )
    predicted = (F.col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "verdict.score", predicted, "verdict.n_sentences", "verdict.offending"
    )


def drop_toxic_documents(
    docs: DataFrame, model: NoisyOrModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_documents`` predicts to be toxic, keeping all columns. Requires no shuffle."""
    return docs.filter(
        score_toxicity(F.col("text").cast("string"), model, threshold)["score"]
        < threshold
    )
