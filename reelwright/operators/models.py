"""Fit, save and load recommender models. Each is a folder of Parquet tables and settings, published atomically."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwright.operators import features
from reelwright.operators.relational import skew_join, repartition_for_compute
from reelwright.schemas import BOOLEAN, CONTENT_TYPES, DOUBLE, LONG, TEXT, TEXTS, record
from reelwright.search import sparse
from reelwright.search.factored import (
    FACTORS,
    build_factors,
    with_weights,
    without_weights,
)
from reelwright.search.metrics import EUCLIDEAN, INNER_PRODUCT, MANHATTAN, scale_vectors
from reelwright.search.term_index import IndexLayout, TermIndex
from reelwright.session import run_concurrently
from reelwright.storage import files, scratch
from reelwright.storage.bundles import SaveFn, load_bundle, load_or_build_bundle
from reelwright.storage.formats import PARQUET
from reelwright.storage.versions import FULL, VersionStore

# Includes the title itself, so each neighbour list has N_NEIGHBORS - 1 entries.
N_NEIGHBORS = 10

METRICS = {"cosine": INNER_PRODUCT, "euclidean": EUCLIDEAN, "manhattan": MANHATTAN}

SETTINGS_FILE = "settings.json"

MODEL_TABLE_SCHEMAS = {
    "items": record(
        id=LONG,
        show_type=TEXT,
        title=TEXT,
        feature_text=TEXT,
        genre_ids=TEXTS,
        episode_count=DOUBLE,
        season_count=DOUBLE,
        overview=TEXT,
        genres=TEXT,
        cast_members=TEXT,
        directors=TEXT,
        held_out=BOOLEAN,
        ends_in_overview=BOOLEAN,
    ),
    "vocabulary": record(term=TEXT, df=LONG, idf=DOUBLE),
    "vectors": record(
        id=LONG,
        terms=TEXTS,
        weights=ArrayType(DOUBLE),
        frequencies=ArrayType(LONG),
        dense=ArrayType(DOUBLE),
        factors=FACTORS,
    ),
}


@dataclass(frozen=True)
class RecommenderModel:
    """A fitted recommender for one show type.

    ``items`` holds all complete titles, including the holdout set. ``vocabulary``, ``scaling``,
    ``vectors`` and ``n_items`` are computed from the training set only. Search indexes and neighbour
    lists are also stored under ``path``.
    """

    path: str
    show_type: str
    holdout: float
    n_items: int
    scaling: features.Scaling
    items: DataFrame
    vocabulary: DataFrame
    vectors: DataFrame

    @property
    def content_type(self) -> str:
        return CONTENT_TYPES[self.show_type]

    def vectorize(
        self, documents: DataFrame, key: str = "id", keep_cols: tuple[str, ...] = ()
    ) -> DataFrame:
        """Build feature vectors from ``feature_text`` and, for series, the episode and season counts."""
        return features.build_feature_vectors(
            documents, self.vocabulary, self.scaling, key, keep_cols
        )

    def search(
        self,
        queries: DataFrame,
        n_neighbors: int = N_NEIGHBORS,
        metric: str = "cosine",
        exact: bool = True,
        layout: IndexLayout = IndexLayout(),
        n_stored: int = 0,
    ) -> DataFrame:
        """Return the ``n_neighbors - 1`` nearest training titles for each query vector.

        ``queries`` must have ``query_id`` and ``skip_id`` columns. The result has a ``distance`` column,
        plus ``similarity`` for the cosine metric. ``n_stored`` is passed through to ``sparse.nearest``.
        """
        validate_settings(n_neighbors, metric)
        queries = normalize_vectors(queries) if metric == "cosine" else queries
        results = sparse.nearest(
            queries,
            partial(self.index, metric, layout),
            n_neighbors - 1,
            exact,
            n_stored,
        )
        if metric == "cosine":
            return _with_cosine_distance(
                results.withColumnRenamed("score", "similarity")
            )
        return results.withColumn("distance", F.abs("score")).drop("score")

    def neighbours(
        self,
        title_vectors: DataFrame | None = None,
        n_neighbors: int = N_NEIGHBORS,
        metric: str = "cosine",
        **options,
    ) -> DataFrame:
        """Run ``search`` for ``title_vectors`` (all training titles by default), excluding self-matches.

        Exact results for the full training set are computed once and cached with the model.
        """
        vectors = self.vectors if title_vectors is None else title_vectors
        queries = vectors.withColumns({"query_id": F.col("id"), "skip_id": F.col("id")})
        search = partial(
            self.search,
            queries,
            n_neighbors,
            metric,
            n_stored=self.n_items if title_vectors is None else 0,
        )
        if title_vectors is not None or options:
            return search(**options)

        def build(save: SaveFn) -> None:
            save("lists", search().drop("distance") if metric == "cosine" else search())

        neighbour_lists = load_or_build_bundle(
            vectors.sparkSession, self._lists_location(n_neighbors, metric), build
        )["lists"]
        return (
            _with_cosine_distance(neighbour_lists)
            if metric == "cosine"
            else neighbour_lists
        )

    def saved_neighbours(self, n_neighbors: int = N_NEIGHBORS) -> DataFrame | None:
        """Return the cached cosine ``neighbours`` of all training titles, or None if not yet computed."""
        bundle = load_bundle(
            self.vectors.sparkSession, self._lists_location(n_neighbors, "cosine")
        )
        return _with_cosine_distance(bundle["lists"]) if bundle else None

    def index(
        self, metric: str = "cosine", layout: IndexLayout = IndexLayout()
    ) -> TermIndex:
        """Return the index for ``metric``. It is built and saved on first use, then reused for any ``n_neighbors``."""
        items = self.vectors.withColumnRenamed("id", "item_id")
        items = normalize_vectors(items) if metric == "cosine" else items
        return TermIndex.of(
            items, METRICS[metric], f"{self.path}/index/{metric}", layout
        )

    def while_indexing(self, query_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run ``query_fn`` while building the cosine index, if missing, so the build overlaps query preparation."""
        return run_concurrently(self.items.sparkSession, query_fn, self.index)[0]

    def seeds(self) -> DataFrame:
        """Return the lowest ``seed_id`` and its features (``seed``) for each lowercased title (``lowered``)."""

        def build(save: SaveFn) -> None:
            seed = F.struct("feature_text", "held_out", *self.scaling).alias("seed")
            candidates = self.items.select(
                F.lower("title").alias("lowered"), F.col("id").alias("seed_id"), seed
            )
            # Find duplicate titles without shuffling the feature text; the result is broadcast if small.
            # The struct stops min() from skipping a null id.
            min_ids = candidates.groupBy("lowered").agg(
                F.min(F.struct("seed_id")).alias("lowest"), F.count("*").alias("ids")
            )
            joined = skew_join(
                candidates,
                scratch.materialize(min_ids.filter("ids > 1")),
                ["lowered"],
                "left",
            )
            save(
                "seeds",
                joined.filter("lowest IS NULL OR lowest.seed_id <=> seed_id").select(
                    *candidates.columns
                ),
            )

        return load_or_build_bundle(
            self.items.sparkSession, f"{self.path}/seeds", build
        )["seeds"]

    def _lists_location(self, n_neighbors: int, metric: str) -> str:
        return f"{self.path}/neighbours/{metric}-{n_neighbors}"


def _with_cosine_distance(neighbour_lists: DataFrame) -> DataFrame:
    return neighbour_lists.withColumn("distance", 1 - F.col("similarity"))


def validate_settings(n_neighbors: int, metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    if n_neighbors < 2:
        raise ValueError(
            "n_neighbors counts the title itself, so it must be at least 2"
        )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize feature vectors so that inner product equals cosine similarity. Zero vectors stay zero."""
    norm = features.vector_norm(F.size("terms") > 0)
    return scale_vectors(
        vectors, F.coalesce(F.try_divide(F.lit(1.0), norm), F.lit(0.0))
    )


def _strip_overview_suffix(items: DataFrame) -> DataFrame:
    """Strip a trailing overview from ``feature_text`` to avoid storing it twice, and set ``ends_in_overview``."""
    prefix = F.left("feature_text", F.length("feature_text") - F.length("overview"))
    ends_in_overview = F.concat(prefix, "overview") == F.col("feature_text")
    stripped_text = F.when(ends_in_overview, prefix).otherwise(F.col("feature_text"))
    return items.withColumns(
        {"feature_text": stripped_text, "ends_in_overview": ends_in_overview}
    )


def _restore_overview_suffix(stored_items: DataFrame) -> DataFrame:
    full_text = F.expr(
        "if(ends_in_overview, concat(feature_text, overview), feature_text)"
    )
    return stored_items.withColumn("feature_text", full_text).drop("ends_in_overview")


def fit_model(
    documents: DataFrame,
    stop_words: DataFrame,
    show_type: str,
    location: str | None = None,
    holdout: float = 0.0,
    indexed: bool = False,
    with_counts: bool = True,
) -> RecommenderModel:
    """Fit a model on the ``documents`` of one show type, excluding a ``holdout`` fraction, then save and reload it.

    The new version replaces the model at ``location`` only once it is fully written, including the
    serving index if ``indexed`` is set. Without a location, it is kept for the lifetime of the application.
    Series also use episode and season counts as features, unless ``with_counts`` is False.
    """
    spark = documents.sparkSession
    versions = VersionStore(spark, location or scratch.create_scratch_folder(spark))
    path = versions.next_folder(FULL)
    split_documents = documents.filter(F.col("show_type") == show_type).withColumn(
        "held_out", features.deterministic_random() < holdout
    )
    observation = Observation()
    is_training = ~F.col("held_out")
    count_cols = (
        features.COUNT_FEATURES if show_type == "series" and with_counts else ()
    )
    scaling_exprs = (
        features.scaling_stats(F.when(is_training, F.col(name))).alias(name)
        for name in count_cols
    )
    observed_df = split_documents.observe(
        observation, F.count_if(is_training).alias("n_items"), *scaling_exprs
    )
    items = _restore_overview_suffix(
        scratch.materialize(
            _strip_overview_suffix(observed_df),
            f"{path}/items",
            compression=scratch.COMPACT_CODEC,
        )
    )
    frequencies = scratch.materialize(
        features.compute_document_frequencies(items.filter(is_training), stop_words)
    )
    n_items = observation.get["n_items"]
    scaling = {name: observation.get[name] for name in count_cols}
    training_items = repartition_for_compute(items.filter(is_training), "id")
    vocabulary = features.with_idf(frequencies, n_items)
    vectors = without_weights(
        features.build_feature_vectors(training_items, vocabulary, scaling)
    )
    run_concurrently(
        spark,
        lambda: scratch.materialize(
            vocabulary, f"{path}/vocabulary", compression=scratch.COMPACT_CODEC
        ),
        lambda: scratch.materialize(
            vectors, f"{path}/vectors", compression=scratch.COMPACT_CODEC
        ),
    )
    settings = {
        "show_type": show_type,
        "holdout": holdout,
        "n_items": n_items,
        "scaling": scaling,
    }
    files.write_text(spark, f"{path}/{SETTINGS_FILE}", json.dumps(settings))
    model = load_model_version(spark, path)
    if indexed and n_items:
        model.index().with_postings()
    versions.publish(path)
    return model


def model_exists(spark: SparkSession, location: str) -> bool:
    return bool(VersionStore(spark, location).live())


def load_latest_model(spark: SparkSession, location: str) -> RecommenderModel:
    """Load the latest model version published at ``location``."""
    version_paths = VersionStore(spark, location).live()
    if not version_paths:
        raise FileNotFoundError(f"no model has been saved at {location}")
    return load_model_version(spark, version_paths[-1])


def load_model_version(spark: SparkSession, path: str) -> RecommenderModel:
    """Load the model version stored at ``path``."""
    tables = {
        name: PARQUET.reader(spark, schema).load(f"{path}/{name}")
        for name, schema in MODEL_TABLE_SCHEMAS.items()
    }
    tables["items"] = _restore_overview_suffix(tables["items"])
    # Also support models saved with plain weights instead of factors.
    factors = F.coalesce("factors", build_factors(F.col("weights"), F.lit(1.0)))
    tables["vectors"] = with_weights(tables["vectors"].withColumn("factors", factors))
    return RecommenderModel(
        path, **json.loads(files.read_text(spark, f"{path}/{SETTINGS_FILE}")), **tables
    )
