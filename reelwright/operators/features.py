"""Feature engineering for the recommenders: converts catalog rows and requests into feature vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions import lists, parsing, text
from reelwright.operators.catalog import deduplicate_by_id, deduplicate_stored_by_id
from reelwright.operators.relational import (
    broadcast_if_small,
    skew_join,
    repartition_for_compute,
)
from reelwright.search.factored import build_factors, with_weights

COUNT_FEATURES = ("episode_count", "season_count")
LIST_FEATURES = ("genres", "cast_members", "directors")
TEXT_FEATURES = (*LIST_FEATURES, "overview")
MISSING_LIST_PLACEHOLDER = "N/A"
SPLIT_SEED = 42

# Maps each count feature that a model standardizes to its (mean, standard deviation).
Scaling = dict[str, tuple[float, float]]


def build_documents(
    titles: DataFrame, excluded_feature: str | None = None, show_type: str | None = None
) -> DataFrame:
    """Return the movies and series that have all required fields, with feature text and display-formatted lists.

    ``excluded_feature`` omits one of the ``TEXT_FEATURES`` from the text. ``show_type`` filters to titles of that type.
    """
    genre_words = F.flatten(
        F.transform("genres", lambda genre: F.array(genre["id"], genre["name"]))
    )
    text_columns = (
        genre_words if name == "genres" else name
        for name in TEXT_FEATURES
        if name != excluded_feature
    )
    return _build_documents(
        titles,
        show_type,
        feature_text=F.concat_ws(" ", *text_columns),
        genre_ids=F.col("genres.id"),
        genres=lists.format_display_list("genres.name"),
        cast_members=lists.format_display_list("cast_members"),
        directors=lists.format_display_list("directors"),
    )


def build_documents_from_export(
    exported_titles: DataFrame, show_type: str | None = None
) -> DataFrame:
    """Equivalent of ``build_documents`` for the CSV export, where list columns are serialized as strings."""
    return _build_documents(
        exported_titles,
        show_type,
        feature_text=_flattened_feature_text(),
        genre_ids=lists.extract_genre_fields("genres", "id"),
        genres=lists.format_display_list(lists.extract_genre_fields("genres", "name")),
        cast_members=lists.strip_brackets("cast_members"),
        directors=lists.strip_brackets("directors"),
    )


def _build_documents(
    titles: DataFrame,
    show_type: str | None,
    feature_text: Column,
    genre_ids: Column,
    **display_columns: Column,
) -> DataFrame:
    if show_type:
        # A row of another type may be its id's first record, so it must be shuffled too. Null out its text columns.
        matches_type = F.col("show_type") == show_type
        titles = titles.withColumns(
            {
                name: F.when(matches_type, F.col(name))
                for name in ("title", *TEXT_FEATURES)
            }
        )
    is_series = F.col("show_type") == "series"
    has_counts = parsing.finite("episode_count") & parsing.finite("season_count")
    is_eligible = (F.col("show_type") == "movie") | (is_series & has_counts)
    records = (
        deduplicate_stored_by_id(titles) if show_type else deduplicate_by_id(titles)
    )
    complete_records = records.filter(
        is_eligible & F.isnotnull("title") & F.isnotnull("overview")
    )
    return complete_records.select(
        "id",
        "show_type",
        "title",
        feature_text.alias("feature_text"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.coalesce(genre_ids, F.array())))
        ).alias("genre_ids"),
        *(F.when(is_series, F.col(name)).alias(name) for name in COUNT_FEATURES),
        "overview",
        *(
            F.coalesce(column, F.lit(MISSING_LIST_PLACEHOLDER)).alias(name)
            for name, column in display_columns.items()
        ),
    )


def _flattened_feature_text() -> Column:
    return F.concat_ws(
        " ",
        *map(lists.flatten_list_text, LIST_FEATURES),
        F.coalesce("overview", F.lit("")),
    )


def with_request_features(requests: DataFrame) -> DataFrame:
    """Add ``has_text`` and ``feature_text`` to scoring requests, and parse their count features as numbers."""
    has_text = F.coalesce(*LIST_FEATURES, "overview").isNotNull()
    parsed_counts = {name: parsing.number(name) for name in COUNT_FEATURES}
    return requests.withColumns(
        {
            "has_text": has_text,
            "feature_text": _flattened_feature_text(),
            **parsed_counts,
        }
    )


def flatten_request_lists(requests: DataFrame) -> DataFrame:
    """Unpivot to one row per request and list field, flattened without keys (``value_text``) and with (``item_text``)."""
    return requests.unpivot("request_id", list(LIST_FEATURES), "field", "text").select(
        "request_id",
        "field",
        lists.flatten_list_text("text").alias("value_text"),
        lists.flatten_list_text("text", keep_keys=True).alias("item_text"),
    )


def deterministic_random(seed: int | str = SPLIT_SEED) -> Column:
    """Hash ``seed`` and ``id`` to a value in [0, 1), so split assignments stay stable as the catalog grows."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def split(df: DataFrame, holdout_fraction: float, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a random ``draw`` and a ``split`` label: ``test`` for about ``holdout_fraction`` of titles, else ``train``."""
    with_draw = df.withColumn("draw", deterministic_random(seed))
    return with_draw.withColumn(
        "split", F.when(F.col("draw") < holdout_fraction, "test").otherwise("train")
    )


def compute_document_frequencies(
    training_documents: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return ``(term, df)``: the number of documents containing each term, excluding stop words."""
    document_terms = training_documents.select(
        F.explode(F.array_distinct(text.terms("feature_text"))).alias("term")
    )
    frequencies = document_terms.groupBy("term").agg(F.count("*").alias("df"))
    return frequencies.join(
        stop_words.select(F.col("word").alias("term")), "term", "left_anti"
    )


def with_idf(frequencies: DataFrame, n_documents: int) -> DataFrame:
    """Add the smoothed inverse document frequency."""
    return frequencies.withColumn(
        "idf", F.log((1 + n_documents) / (1 + F.col("df"))) + 1
    )


def fit_vocabulary(
    training_documents: DataFrame, stop_words: DataFrame, n_documents: int
) -> DataFrame:
    """Return ``(term, df, idf)`` for every term in a corpus of ``n_documents`` documents, excluding stop words."""
    return with_idf(
        compute_document_frequencies(training_documents, stop_words), n_documents
    )


def _with_tfidf_entries(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``feature_text`` with sorted TF-IDF ``entries`` for in-vocabulary terms and their L2 norm, ``length``.

    The remaining columns form the grouping key, so they must be few and uniquely identify each row. Input already
    partitioned by one of them is not shuffled if the vocabulary is broadcast.
    """
    group_keys = documents.drop("feature_text").columns
    run_ends_sql = "array_compact(transform(sorted, (term, n) -> if(term = get(sorted, n + 1), NULL, n + 1)))"
    term_counts_sql = "transform(ends, (last, n) -> (sorted[last - 1] AS term, last - coalesce(get(ends, n - 1), 0) AS uses))"
    sorted_terms = documents.withColumn(
        "sorted", F.sort_array(text.terms("feature_text"))
    ).withColumn("ends", F.expr(run_ends_sql))
    term_counts = sorted_terms.selectExpr(
        *group_keys, f"inline_outer({term_counts_sql})"
    )
    joined = skew_join(term_counts, broadcast_if_small(vocabulary), ["term"], "left")
    entries = F.expr(
        "sort_array(collect_list(if(df IS NULL, NULL, (term, df, uses, uses * idf AS raw)))) AS entries"
    )
    # Sum in term order so that identical texts get bitwise-identical weights.
    l2_norm = F.expr(
        "sqrt(aggregate(entries.raw, 0D, (total, raw) -> total + raw * raw))"
    )
    return (
        joined.groupBy(*group_keys)
        .agg(entries)
        .withColumn("length", parsing.prevent_filter_pushdown(l2_norm))
    )


def compute_term_weights(
    documents: DataFrame, vocabulary: DataFrame, key: str = "id"
) -> DataFrame:
    """Return ``df``, ``term_count`` and the L2-normalized TF-IDF ``weight`` per document and in-vocabulary term."""
    terms = _with_tfidf_entries(
        repartition_for_compute(documents.select(key, "feature_text"), key), vocabulary
    ).select("*", F.inline("entries"))
    return terms.selectExpr(
        key, "term", "df", "bigint(uses) AS term_count", "raw / length AS weight"
    )


def scaling_stats(values: Column) -> Column:
    """Aggregate to ``[mean, population standard deviation]``, using a scale of 1 for a constant column."""
    stats = F.array(F.avg(values), F.stddev_pop(values))
    zero_variance_stats = F.array(F.coalesce(F.min(values), F.lit(0.0)), F.lit(1.0))
    return F.when(F.min(values) < F.max(values), stats).otherwise(zero_variance_stats)


def z_scores(scaling: Scaling) -> Column:
    """Return the standardized count features as an array. Missing counts are imputed with the mean."""
    scores = (
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
        for name, (mean, stddev) in scaling.items()
    )
    return F.array(*scores).cast("array<double>")


def build_feature_vectors(
    documents: DataFrame,
    vocabulary: DataFrame,
    scaling: Scaling,
    key: str = "id",
    passthrough_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Build one vector per row: ``terms``, TF-IDF ``weights``, document ``frequencies`` and ``dense`` scaled counts.

    The output also includes the weights in factored form, as ``factors``.
    """
    features = documents.select(
        key, *passthrough_columns, z_scores(scaling).alias("dense"), "feature_text"
    )
    factored = _with_tfidf_entries(features, vocabulary).withColumn(
        "factors", build_factors(F.col("entries.raw"), F.col("length"))
    )
    vector_columns = (
        "entries.term AS terms",
        "weights",
        "entries.df AS frequencies",
        "dense",
        "factors",
    )
    return with_weights(factored).selectExpr(key, *passthrough_columns, *vector_columns)


def vector_norm(has_terms: Column) -> Column:
    """Compute the L2 norm of a feature vector, whose text component has norm 1, or 0 if it has no terms."""
    return F.sqrt(
        F.aggregate("dense", has_terms.cast("double"), lambda acc, x: acc + x * x)
    )


def standardized_counts(series: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each series' episode and season count z-scores and the L2 norm of its feature vector."""
    tokens = series.select("id", F.explode(text.terms("feature_text")).alias("word"))
    ids_with_terms = (
        skew_join(tokens, stop_words, ["word"], "left_anti")
        .select("id", F.lit(True).alias("worded"))
        .distinct()
    )
    scaling = (
        series.agg(*(scaling_stats(F.col(name)).alias(name) for name in COUNT_FEATURES))
        .first()
        .asDict()
    )
    standardized = series.select("id", z_scores(scaling).alias("dense")).join(
        ids_with_terms, "id", "left"
    )
    return standardized.select(
        "id",
        F.get("dense", 0).alias("episode_z"),
        F.get("dense", 1).alias("season_z"),
        vector_norm(F.isnotnull("worded")).alias("vector_norm"),
    )
