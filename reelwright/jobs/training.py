"""Jobs that publish the training data and train, save and register the recommender models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright import schemas
from reelwright.functions.job_ids import new_job_id, timestamp_ntz_literal, utc_now
from reelwright.jobs import loading
from reelwright.operators import catalog, discovery, evaluation, features
from reelwright.operators.models import (
    N_NEIGHBORS,
    SETTINGS_FILE,
    RecommenderModel,
    validate_settings,
    fit_model,
)
from reelwright.operators.registry import METRIC_NAMES
from reelwright.operators.relational import union_all
from reelwright.session import run_concurrently, map_concurrently
from reelwright.sources import datasets
from reelwright.sources.inputs import Inputs
from reelwright.storage.formats import CSV
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse

MODEL_NAME = "KNearestNeighbors"
TRAINING_VIEW = "training_titles"
SERVING_MODEL_NAME = "serving"

# Fraction of titles held out of training, for the serving models and for registered runs of each show type.
SERVING_HOLDOUT = 0.3
RUN_HOLDOUT = {"movie": 0.0, "series": 0.5}


@dataclass(frozen=True)
class Run:
    """Configuration for one training run. ``holdout`` defaults to the show type's ``RUN_HOLDOUT``.

    If ``match_genre_words`` is set, precision uses the lenient matching of ``evaluation.genre_word_labels``.
    """

    show_type: str
    job_id: str = field(default_factory=new_job_id)
    n_neighbors: int = N_NEIGHBORS
    metric: str = "cosine"
    holdout: float | None = None
    match_genre_words: bool = False
    created_at: datetime = field(default_factory=utc_now)

    def __post_init__(self):
        validate_settings(self.n_neighbors, self.metric)


@dataclass(frozen=True)
class TrainingResult:
    run: Run
    model: RecommenderModel
    metrics: dict[str, float]


def publish_training_view(
    titles: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Create or replace the session's training view, and return it."""
    view_df = catalog.build_training_view(titles, as_of)
    view_df.createOrReplaceTempView(TRAINING_VIEW)
    return view_df


def export_training_dataset(
    warehouse: Warehouse, titles: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Publish the training view, overwrite the CSV export with it, and read the export back."""
    serialized_df = catalog.serialize_list_columns(publish_training_view(titles, as_of))
    export_table = warehouse.table("exports/training_titles", serialized_df.schema, CSV)
    export_table.replace(serialized_df)
    return export_table.read()


def fit_catalog_model(
    inputs: Inputs, show_type: str, location: str | None = None, holdout: float = 0.0
) -> RecommenderModel:
    """Fit the model for one show type on the input catalog."""
    documents = features.build_documents(inputs.read("titles"), show_type=show_type)
    return fit_model(documents, inputs.read("stop_words"), show_type, location, holdout)


def fit_and_apply_models(
    inputs: Inputs,
    apply_fn: Callable[[RecommenderModel], DataFrame],
    holdout: float = 0.0,
) -> DataFrame:
    """Fit the movie and series models concurrently, call ``apply_fn`` on each, and union the results."""

    def fit_and_apply(show_type: str) -> DataFrame:
        return apply_fn(fit_catalog_model(inputs, show_type, holdout=holdout))

    return union_all(map_concurrently(inputs.spark, fit_and_apply, schemas.SHOW_TYPES))


def feature_reliance(
    titles: DataFrame, stop_words: DataFrame, show_type: str
) -> DataFrame:
    """Run a feature ablation, returning one row of metrics for the full model and one per excluded feature.

    Every model is fitted from scratch on all titles of the show type and evaluated against their true genres.
    """
    spark = titles.sparkSession
    count_features = ["counts"] if show_type == "series" else []
    ablations = ["none", *features.TEXT_FEATURES, *count_features]

    def fit_without(excluded_feature: str) -> RecommenderModel:
        documents = features.build_documents(titles, excluded_feature, show_type)
        return fit_model(
            documents, stop_words, show_type, with_counts=excluded_feature != "counts"
        )

    full_model = fit_without("none")

    def evaluate_ablation(excluded_feature: str) -> DataFrame:
        model = (
            full_model if excluded_feature == "none" else fit_without(excluded_feature)
        )
        neighbors_df = model.neighbours()
        return evaluation.model_metrics(neighbors_df, model).select(
            F.lit(show_type).alias("show_type"),
            F.lit(excluded_feature).alias("left_out"),
            F.lit(model.n_items).cast("bigint").alias("n_items"),
            F.lit(model.vocabulary.count()).cast("bigint").alias("n_terms"),
            *METRIC_NAMES,
            F.lit(evaluation.kept_share(full_model.neighbours(), neighbors_df)).alias(
                "kept_share"
            ),
        )

    return (
        union_all(map_concurrently(spark, evaluate_ablation, ablations))
        if full_model.n_items
        else evaluate_ablation("none").limit(0)
    )


def fit_serving_model(
    warehouse: Warehouse, export_df: DataFrame, stop_words: DataFrame, show_type: str
) -> RecommenderModel:
    """Fit and index a model on the CSV export, superseding the one at the show type's fixed serving location."""
    location = warehouse.model_location(show_type, SERVING_MODEL_NAME)
    documents = features.build_documents_from_export(export_df, show_type)
    return fit_model(
        documents, stop_words, show_type, location, SERVING_HOLDOUT, indexed=True
    )


def set_up_registry(warehouse: Warehouse, inputs: Inputs | None = None) -> None:
    """Create any missing registry tables, seeding runs and metrics from same-named ``inputs`` tables if present."""
    warehouse.model_runs.create(inputs and inputs.path_if_present("model_runs"))
    warehouse.run_metrics.create(inputs and inputs.path_if_present("run_metrics"))
    warehouse.run_parameters.create()


def train(
    warehouse: Warehouse, titles: DataFrame, stop_words: DataFrame, run: Run
) -> TrainingResult:
    """Fit a model, save it under the run's job id, and evaluate its recommendations for the training titles."""
    location = warehouse.model_location(run.show_type, run.job_id)
    holdout = RUN_HOLDOUT[run.show_type] if run.holdout is None else run.holdout
    documents = features.build_documents(titles, show_type=run.show_type)
    model = fit_model(documents, stop_words, run.show_type, location, holdout)
    labels = evaluation.genre_word_labels(titles) if run.match_genre_words else None
    neighbors_df = model.neighbours(n_neighbors=run.n_neighbors, metric=run.metric)
    metrics_row = evaluation.model_metrics(
        neighbors_df, model, [run.n_neighbors], labels
    ).first()
    return TrainingResult(
        run, model, {name: metrics_row[name] for name in METRIC_NAMES}
    )


def is_registered(warehouse: Warehouse, job_id: str) -> bool:
    return not warehouse.model_runs.read().filter(F.col("job_id") == job_id).isEmpty()


def register(warehouse: Warehouse, result: TrainingResult) -> None:
    """Register a run idempotently. The run row is written last, so every listed run has metrics and parameters."""
    run, model = result.run, result.model
    if is_registered(warehouse, run.job_id):
        return
    metrics = _build_name_value_pairs(
        "metric", {METRIC_NAMES[name]: value for name, value in result.metrics.items()}
    )
    parameters = _build_name_value_pairs(
        "parameter", {"k": str(run.n_neighbors), "metric": run.metric}
    )
    run_df = warehouse.spark.range(1, numPartitions=1).withColumns(
        {
            "job_id": F.lit(run.job_id),
            "content_type": F.lit(model.content_type),
            "model_name": F.lit(MODEL_NAME),
            "artifact_root": F.lit(warehouse.model_location(run.show_type, run.job_id)),
            "model_path": F.lit(model.path),
            "vectorizer_path": F.lit(f"{model.path}/vocabulary"),
            "scaler_path": F.lit(
                f"{model.path}/{SETTINGS_FILE}" if model.scaling else None
            ),
            "run_parameters": parameters,
            "created_at": timestamp_ntz_literal(run.created_at),
        }
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.run_metrics.append(
            run_df.select("*", F.inline(metrics)), run.job_id
        ),
        lambda: warehouse.run_parameters.append(
            run_df.select("*", F.inline(parameters)), run.job_id
        ),
    )
    warehouse.model_runs.append(run_df, run.job_id)


def _build_name_value_pairs(kind: str, values: dict) -> Column:
    def build_pair(name: str, value) -> Column:
        return F.struct(
            F.lit(name).alias(f"{kind}_name"), F.lit(value).alias(f"{kind}_value")
        )

    return F.array(*(build_pair(name, value) for name, value in values.items()))


def train_and_register(
    warehouse: Warehouse, titles: DataFrame, stop_words: DataFrame, runs: Sequence[Run]
) -> list[TrainingResult]:
    """Train the unregistered ``runs`` concurrently, then register them in the given order."""
    set_up_registry(warehouse)
    pending_runs = [run for run in runs if not is_registered(warehouse, run.job_id)]
    results = map_concurrently(
        warehouse.spark,
        lambda run: train(warehouse, titles, stop_words, run),
        pending_runs,
    )
    for result in results:
        register(warehouse, result)
    return results


def retrain_after_load(
    warehouse: Warehouse, inputs: Inputs, show_type: str = "movie"
) -> DataFrame:
    """Load the latest catalog snapshot, retrain on the result, and compare the old and new recommendations.

    The old catalog is the stage table minus that snapshot's rows, so a rerun or restart produces the same report.
    Both models are retained, each under its own job id.
    """
    job_id = loading.refresh_dataset(warehouse, inputs, datasets.TITLES).first().job_id
    staged_df = warehouse.stage(datasets.TITLES).read()
    previous_df = staged_df.filter(~F.coalesce(F.col("job_id") == job_id, F.lit(False)))

    def fit_and_recommend(titles: DataFrame) -> tuple[RecommenderModel, DataFrame]:
        location = warehouse.model_location(show_type, new_job_id())
        documents = features.build_documents(titles, show_type=show_type)
        model = fit_model(documents, inputs.read("stop_words"), show_type, location)
        return model, model.neighbours()

    (_, old_neighbors_df), (model, new_neighbors_df) = map_concurrently(
        warehouse.spark,
        fit_and_recommend,
        [previous_df, publish_training_view(staged_df)],
    )
    added_ids_df = model.items.select("id").join(
        previous_df.select("id").distinct(), "id", "left_anti"
    )
    return discovery.list_changes(
        model.items, old_neighbors_df, new_neighbors_df, materialize(added_ids_df)
    )
