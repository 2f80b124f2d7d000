"""Training runs: model fitting, evaluation, registration and run history."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.jobs import scoring, training
from reelwright.jobs.loading import CurrentTables, read_loaded_titles
from reelwright.operators import evaluation, features, registry
from reelwright.operators.models import METRICS, N_NEIGHBORS, RecommenderModel
from reelwright.operators.relational import union_all
from reelwright.schemas import SHOW_TYPES
from reelwright.session import map_concurrently
from reelwright.sources.inputs import Inputs
from reelwright.storage.warehouse import Warehouse

NEIGHBOUR_COUNTS = (5, 10, 20)
SCHEDULED_FOR = datetime(2024, 10, 16, 7)


def _train_single_model(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None, run: training.Run
) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    titles = read_loaded_titles(warehouse, inputs)
    training.set_up_registry(warehouse, inputs)
    (result,) = training.train_and_register(
        warehouse, titles, inputs.read("stop_words"), [run]
    )
    return spark.range(1, numPartitions=1).select(
        F.lit(run.job_id).alias("job_id"),
        F.lit(result.model.path).alias("model_path"),
        F.lit(result.model.n_items).cast("bigint").alias("n_items"),
        *(F.lit(value).alias(name) for name, value in result.metrics.items()),
    )


def _fit_serving_model(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None, show_type: str
) -> RecommenderModel:
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    training_data = training.export_training_dataset(
        warehouse, read_loaded_titles(warehouse, inputs)
    )
    return training.fit_serving_model(
        warehouse, training_data, inputs.read("stop_words"), show_type
    )


def _label_metrics(
    metrics: DataFrame, model: RecommenderModel, **counts: int
) -> DataFrame:
    """Prepend the model's show type and ``counts`` as columns to ``metrics``. Return no rows if the type has no titles."""
    count_cols = (
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    has_titles = bool(model.n_items or any(counts.values()))
    return metrics.filter(F.lit(has_titles)).select(
        F.lit(model.show_type).alias("show_type"), *count_cols, "*"
    )


def train_movie_model(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    n_neighbors: int = N_NEIGHBORS,
    metric: str = "cosine",
) -> DataFrame:
    """Train, save, evaluate and register the movie recommender on all complete movie records."""
    return _train_single_model(
        spark,
        tables_dir,
        warehouse_dir,
        training.Run("movie", n_neighbors=n_neighbors, metric=metric),
    )


def train_series_model(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    n_neighbors: int = N_NEIGHBORS,
    metric: str = "cosine",
) -> DataFrame:
    """Train, save, evaluate and register the series recommender, holding out half of the series."""
    return _train_single_model(
        spark,
        tables_dir,
        warehouse_dir,
        training.Run("series", n_neighbors=n_neighbors, metric=metric),
    )


def train_and_register_models(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    scheduled_for: datetime = SCHEDULED_FOR,
) -> DataFrame:
    """Train both recommenders, append the runs to the existing registry, and return its metrics.

    Job ids are derived from ``scheduled_for``, so repeating a scheduled run does not create duplicate registry entries.
    """
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    runs = [
        training.Run(
            show_type, f"{scheduled_for:%Y%m%d%H%M}-{suffix}", created_at=scheduled_for
        )
        for show_type, suffix in (("movie", "0a"), ("series", "0b"))
    ]
    training.set_up_registry(warehouse, inputs)
    training.train_and_register(
        warehouse,
        read_loaded_titles(warehouse, inputs),
        inputs.read("stop_words"),
        runs,
    )
    return warehouse.run_metrics.read_marked()


def predict_after_training(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    scheduled_for: datetime = SCHEDULED_FOR,
) -> DataFrame:
    """Train and register both recommenders, then score each request with the latest model for its content type."""
    warehouse = Warehouse(spark, warehouse_dir)
    train_and_register_models(spark, tables_dir, warehouse.root, scheduled_for)
    return scoring.predict(warehouse, Inputs(spark, tables_dir))


def fit_movie_model_from_csv(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save the serving model for movies from the CSV export, and return its saved vocabulary."""
    return _fit_serving_model(spark, tables_dir, warehouse_dir, "movie").vocabulary


def fit_series_model_from_csv(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save the serving model for series from the CSV export, and return its saved vectors exploded by feature."""
    feature_names = F.concat(
        "terms", F.array(*(F.lit(f"#{feature}") for feature in features.COUNT_FEATURES))
    )
    feature_weights = F.inline(
        F.arrays_zip(feature_names, F.concat("weights", "dense"))
    ).alias("feature", "weight")
    return _fit_serving_model(
        spark, tables_dir, warehouse_dir, "series"
    ).vectors.select("id", feature_weights)


def refresh_current_models(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refit both serving models on the current catalog, and return their item and term counts.

    Each model is saved with its index and precomputed neighbours, so a title-only request is served by a lookup.
    """
    inputs = Inputs(spark, tables_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def refit_model(show_type: str) -> DataFrame:
        model = scoring.refit_current_model(warehouse, inputs, show_type, indexed=True)
        model.neighbours()
        return _label_metrics(
            model.vocabulary.agg(F.count("*").alias("n_terms")),
            model,
            n_items=model.n_items,
        )

    return union_all(map_concurrently(spark, refit_model, SHOW_TYPES))


def retrain_after_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly load and retraining, and report how each movie's recommendations changed."""
    return training.retrain_after_load(
        Warehouse(spark, warehouse_dir), Inputs(spark, tables_dir)
    )


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate both recommenders on the 30% of titles held out from training."""

    def evaluate_model(model: RecommenderModel) -> DataFrame:
        metrics = evaluation.holdout_metrics(model).drop("n_neighbors")
        return _label_metrics(
            metrics,
            model,
            n_train=model.n_items,
            n_test=model.items.filter("held_out").count(),
        )

    return training.fit_and_apply_models(
        Inputs(spark, tables_dir), evaluate_model, training.SERVING_HOLDOUT
    )


def gain_over_static_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each recommender's precision gain over a baseline that always recommends the all-time top titles."""
    inputs = Inputs(spark, tables_dir)

    def evaluate_model(model: RecommenderModel) -> DataFrame:
        gain = evaluation.gain_over_static_list(model, inputs.read("most_popular"))
        return _label_metrics(gain, model, n_items=model.n_items)

    return training.fit_and_apply_models(inputs, evaluate_model)


def tune_neighbour_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate both recommenders for each distance metric at 5, 10 and 20 neighbours, using one search per metric."""

    def evaluate_model(model: RecommenderModel) -> DataFrame:
        def evaluate_with_metric(metric: str) -> DataFrame:
            neighbours = model.neighbours(
                n_neighbors=max(NEIGHBOUR_COUNTS), metric=metric
            )
            return evaluation.model_metrics(neighbours, model, NEIGHBOUR_COUNTS).select(
                F.lit(metric).alias("metric"), "*"
            )

        return _label_metrics(
            union_all(map_concurrently(spark, evaluate_with_metric, METRICS)), model
        )

    return training.fit_and_apply_models(Inputs(spark, tables_dir), evaluate_model)


def measure_feature_reliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ablate each feature in turn, and return both recommenders' metrics and overlap with their original recommendations."""
    inputs = Inputs(spark, tables_dir)
    run_ablation = partial(
        training.feature_reliance, inputs.read("titles"), inputs.read("stop_words")
    )
    return union_all(map_concurrently(spark, run_ablation, SHOW_TYPES))


def approx_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate both recommenders' precision and list similarity to within 0.02."""

    def evaluate_model(model: RecommenderModel) -> DataFrame:
        return _label_metrics(
            evaluation.estimated_metrics(model).drop("n_neighbors"),
            model,
            n_items=model.n_items,
        )

    return training.fit_and_apply_models(Inputs(spark, tables_dir), evaluate_model)


def latest_model(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the run to serve for each content type, which is the most recently evaluated one."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return registry.get_latest_models(
        inputs.read("model_runs"), inputs.read("run_metrics")
    )


def model_run_history(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every past run with its parameters, metrics and change in precision from the previous run."""
    inputs = CurrentTables(spark, tables_dir, warehouse_dir)
    return registry.build_run_history(
        inputs.read("model_runs"), inputs.read("run_metrics")
    )
