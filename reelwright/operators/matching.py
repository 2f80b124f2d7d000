"""Match chart titles to catalog ids by title text, since the two datasets share no join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import match_key
from reelwright.operators.catalog import deduplicate_by_key
from reelwright.operators.relational import (
    broadcast_if_small,
    first_per_group,
    skew_join,
    repartition_for_compute,
    union_all,
)
from reelwright.storage.scratch import materialize

_WINDOW_LENGTH = 20


def distinct_chart_titles(*charts: DataFrame) -> DataFrame:
    """Return the distinct non-null titles across all ``charts``."""
    return union_all(chart.select("show_title") for chart in charts).dropna().distinct()


def match_titles(chart_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Match each ``show_title`` exactly, falling back to a match that ignores case, spacing and punctuation."""

    def aggregate_candidates(join_key: str, match_kind: str) -> DataFrame:
        match_struct = F.struct(
            F.lit(match_kind).alias("match_kind"),
            F.min("id").alias("title_id"),
            F.count_distinct("id").alias("n_candidates"),
        )
        return keyed_titles.groupBy(join_key).agg(match_struct.alias(match_kind))

    keyed_titles = titles.select(
        "id", F.col("title").alias("show_title"), match_key("title").alias("match_key")
    )
    exact_matches = chart_titles.join(
        aggregate_candidates("show_title", "exact"), "show_title", "left"
    )
    standardized_candidates = aggregate_candidates("match_key", "standardized").filter(
        F.col("match_key") != ""
    )
    joined = skew_join(
        exact_matches.withColumn("match_key", match_key("show_title")),
        standardized_candidates,
        ["match_key"],
        "left",
    )
    best_matches = joined.withColumn(
        "best", F.coalesce("exact", "standardized")
    ).select("show_title", "match_key", "best.*")
    return best_matches.fillna({"match_kind": "none", "n_candidates": 0})


def fuzzy_match_titles(
    matches: DataFrame, titles: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the closest catalog title within ``max_edits`` of each title that ``match_titles`` left unmatched."""
    unmatched = materialize(
        matches.filter(F.col("match_kind") == "none").select(
            "show_title", F.col("match_key").alias("key")
        )
    )
    keyed_titles = titles.withColumn("key", match_key("title")).filter(
        F.col("key") != ""
    )
    catalog = materialize(
        deduplicate_by_key(keyed_titles, "key").select("key", "id", "row_no", "title")
    )
    pairs = edit_distance_join(
        unmatched.select("key").filter(F.col("key") != "").distinct(),
        catalog.select("key"),
        max_edits,
    )
    enriched_pairs = skew_join(
        pairs, catalog.withColumnRenamed("key", "candidate"), ["candidate"]
    )
    best_matches = first_per_group(enriched_pairs, ["key"], ["edits", "id", "row_no"])
    return skew_join(unmatched, best_matches, ["key"], "left").select(
        "show_title",
        F.col("id").alias("title_id"),
        F.col("title").alias("catalog_title"),
        "edits",
    )


def link_titles(show_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Link distinct ``show_titles`` to the catalog and return ``(show_title, title_id, match_kind)``.

    ``match_kind`` is ``exact``, ``standardized``, ``fuzzy`` or ``none``.
    """
    matches = materialize(match_titles(show_titles, titles))
    match_kind = F.when(F.isnull("title_id"), "none").otherwise("fuzzy")
    link_dfs = [
        matches.filter("match_kind != 'none'"),
        fuzzy_match_titles(matches, titles).withColumn("match_kind", match_kind),
    ]
    return union_all(link_dfs).select("show_title", "title_id", "match_kind")


def edit_distance_join(
    probes: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return all ``(key, candidate, edits)`` within ``max_edits``, given two tables of distinct ``key`` values.

    Uses symmetric-delete blocking: if two strings are within ``max_edits``, any two windows at the
    same position can be made equal by deleting up to ``max_edits`` characters from each. Joining on
    these deletion variants misses no match and pairs only similar strings. Each probe uses its least
    frequent window, so a long common prefix or suffix does not create a hot key. Candidate pairs are
    then verified by computing the Levenshtein distance on the full strings.
    """
    candidate_windows = _split_into_windows(candidates, max_edits)
    probe_windows = _split_into_windows(probes, 0)
    window_counts = (
        union_all([candidate_windows, probe_windows])
        .groupBy("position", "text")
        .count()
    )
    probe_window_counts = skew_join(
        probe_windows, window_counts, ["position", "text"], "left"
    )
    rarest_windows = first_per_group(
        probe_window_counts, ["key"], ["count", "position"]
    )
    # Size estimates miss the fan-out from deletion variants, so materialize the probe side to get its actual size.
    probe_hashes = broadcast_if_small(
        materialize(
            _deletion_hashes(
                repartition_for_compute(rarest_windows, "key", probes), max_edits
            )
        )
    )
    pairs = (
        _deletion_hashes(repartition_for_compute(candidate_windows, "key"), max_edits)
        .withColumnRenamed("key", "candidate")
        .join(probe_hashes, "signature")
    )
    distances = pairs.select(
        "key", "candidate", F.levenshtein("key", "candidate", max_edits).alias("edits")
    )
    return distances.filter(F.col("edits") >= 0).distinct()


def _split_into_windows(keys_df: DataFrame, extra_length: int) -> DataFrame:
    """Split each key into consecutive windows, as if it were ``extra_length`` characters longer.

    Position -1 is the suffix window.
    """
    length = F.length("key") + extra_length
    first_position = F.when(length > _WINDOW_LENGTH, -1).otherwise(0)
    last_position = F.greatest((length / _WINDOW_LENGTH).cast("int") - 1, F.lit(0))
    position = F.col("position")
    text = F.substring(
        "key",
        F.when(position < 0, -_WINDOW_LENGTH).otherwise(position * _WINDOW_LENGTH + 1),
        _WINDOW_LENGTH,
    )
    return keys_df.withColumn(
        "position", F.explode(F.sequence(first_position, last_position))
    ).withColumn("text", text)


def _deletion_hashes(windows: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant with up to ``max_edits`` characters deleted. A ``cut`` index past the end is a no-op."""
    variants = windows.withColumn("cut", F.lit(1))
    end = F.length("text") + 1
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", F.explode(F.sequence(F.least("cut", end), end))
        )
        variants = variants.withColumn("text", F.overlay("text", F.lit(""), "cut", 1))
    return variants.select("key", F.xxhash64("position", "text").alias("signature"))
