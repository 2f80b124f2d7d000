"""Detect and collapse consecutively repeated passages, such as those from looping generators or broken templates.

Uses seed-and-extend. A run with period ``q`` matches itself at a lag of ``q`` words for at least n words, where n
follows from the minimum run length. Each text's n-grams are indexed, two occurrences of the same n-gram form a seed,
and the seed is extended in both directions along its diagonal. A table of the range covered at each lag avoids
re-extending other seeds of the same run. Runs never span documents, so no shuffle is needed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.kernels.diagonals import RunThresholds, collapse_runs
from reelwright.llm.steps import select_texts

_RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, runs {_RUNS_TYPE}, n_words bigint, n_dropped bigint, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find the periodic runs in each row and return ``(doc_id, runs, n_words, n_dropped, collapsed)``.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. A run is a maximal periodic
    span whose length is at least ``min_words`` and at least ``min_repeats`` times its smallest ``period``. ``runs``
    lists all runs, ordered by ``start`` and then ``period``; they may overlap or be nested. ``collapsed`` is the
    space-joined words left after dropping everything past the first period of each run.

    Null or empty text has zero words and collapses to an empty string. There is no limit on text or period length.
    Ids are only passed through, so they may be null or duplicated. Other columns are ignored. Empty input returns an
    empty result.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("a run needs at least one word and two repeats")
    return select_texts(docs).mapInArrow(
        partial(collapse_runs, shape=RunThresholds(min_words, min_repeats)),
        _RESULT_SCHEMA,
    )


def longest_run(runs: Column | str = "runs") -> Column:
    """Return the run with the most words (the first on ties), or null if there are no runs."""
    lengths = F.transform(runs, lambda run: run["length"])
    return F.get(
        runs, (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row of ``find_periodic_runs``: run count, longest run, and checksums of the runs and the text.

    ``exponent_milli`` is the longest run's length divided by its period, in thousandths.
    """
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", longest_run()).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )
