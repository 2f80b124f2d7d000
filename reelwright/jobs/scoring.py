"""Jobs that score requests with saved models, build feedback prompts and generate their completions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwright.jobs import training
from reelwright.jobs.loading import read_loaded_titles
from reelwright.operators import catalog, features, feedback, page, registry, serving
from reelwright.operators.models import (
    RecommenderModel,
    fit_model,
    model_exists,
    load_latest_model,
    load_model_version,
)
from reelwright.operators.relational import conform_to_schema, skew_join, union_all
from reelwright.schemas import (
    CONTENT_TYPES,
    DOUBLE,
    INT,
    LONG,
    SHOW_TYPES,
    TEXT,
    record,
)
from reelwright.session import map_concurrently
from reelwright.sources.inputs import Inputs
from reelwright.storage.scratch import materialize
from reelwright.storage.warehouse import Warehouse

CURRENT_MODEL_NAME = "current"
_RESOLVED_SCHEMA = record(
    request_id=LONG, status=TEXT, title_id=LONG, show_type=TEXT, model_job_id=TEXT
)
ROUTED_SCHEMA = record(
    _RESOLVED_SCHEMA, model_path=TEXT, map_at_k=DOUBLE, item_ids=ArrayType(LONG)
)
PREDICTED_SCHEMA = record(
    _RESOLVED_SCHEMA, map_at_k=DOUBLE, map_change=DOUBLE, item_ids=ArrayType(LONG)
)
SERVED_SCHEMA = record(
    record(request_id=LONG, content_type=TEXT, seed_id=LONG),
    record(item_rank=INT, item_id=LONG, similarity=DOUBLE, title=TEXT, overview=TEXT),
)
PROMPTS_SCHEMA = record(
    request_id=LONG,
    seed_id=LONG,
    candidate_ids=ArrayType(LONG),
    prompt=TEXT,
    ranked_answer=TEXT,
)
COMPLETIONS_SCHEMA = record(prompt_id=TEXT, completion=TEXT)


def refit_current_model(
    warehouse: Warehouse, inputs: Inputs, show_type: str, indexed: bool = False
) -> RecommenderModel:
    """Fit a model on the full, latest catalog and save it as the current model for subsequent requests."""
    documents_df = features.build_documents(
        read_loaded_titles(warehouse, inputs), show_type=show_type
    )
    location = warehouse.model_location(show_type, CURRENT_MODEL_NAME)
    return fit_model(
        documents_df, inputs.read("stop_words"), show_type, location, indexed=indexed
    )


def load_or_fit_model(
    warehouse: Warehouse, inputs: Inputs, show_type: str, name: str = CURRENT_MODEL_NAME
) -> RecommenderModel:
    """Load the current model, fitting it first if it does not exist.

    Any other ``name`` (``serving`` or a run's job id) must refer to a model that has already been saved.
    """
    location = warehouse.model_location(show_type, name)
    if name != CURRENT_MODEL_NAME or model_exists(warehouse.spark, location):
        return load_latest_model(warehouse.spark, location)
    return refit_current_model(warehouse, inputs, show_type)


def load_or_fit_current_models(
    warehouse: Warehouse, inputs: Inputs
) -> list[RecommenderModel]:
    return map_concurrently(
        warehouse.spark,
        lambda show_type: load_or_fit_model(warehouse, inputs, show_type),
        SHOW_TYPES,
    )


def recommend(
    warehouse: Warehouse, requests_df: DataFrame, model: RecommenderModel
) -> DataFrame:
    """Return recommendations with title metadata for requests of the model's content type.

    Requests with no usable input are quarantined.
    """

    def score_requests() -> DataFrame:
        prepared_df = serving.prepare(requests_df, model)
        invalid_df = prepared_df.filter(F.isnull("query_id")).select(
            "request_id", "title"
        )
        warehouse.set_aside(f"{model.content_type}_requests_without_input", invalid_df)
        return serving.recommendations(prepared_df, model)

    return model.while_indexing(score_requests)


def serve_page(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return recommendations with title metadata for each page visit. Requests without a seed title are quarantined."""
    titles_df = read_loaded_titles(warehouse, inputs)
    visits_df = materialize(
        page.with_chosen_title(inputs.read("rec_requests"), titles_df)
    )

    def score_visits(show_type: str) -> DataFrame:
        model = load_or_fit_model(warehouse, inputs, show_type)
        prepared_df = page.prepare(visits_df, model)
        missing_seed_df = prepared_df.filter(F.isnull("seed_id")).select(
            "request_id", "title"
        )
        warehouse.set_aside(
            f"{model.content_type}_visits_without_seed", missing_seed_df
        )
        return page.offers(visits_df, prepared_df, model)

    return page.described(
        materialize(
            union_all(map_concurrently(warehouse.spark, score_visits, SHOW_TYPES))
        ),
        titles_df,
    )


def publish_and_serve(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Export the catalog, fit and save both serving models on the export, then reload them and score all requests."""
    training_data = training.export_training_dataset(
        warehouse, read_loaded_titles(warehouse, inputs)
    )

    def fit_and_score(show_type: str) -> DataFrame:
        training.fit_serving_model(
            warehouse, training_data, inputs.read("stop_words"), show_type
        )
        model = load_or_fit_model(
            warehouse, inputs, show_type, training.SERVING_MODEL_NAME
        )
        recommendations_df = recommend(warehouse, inputs.read("rec_requests"), model)
        return recommendations_df.withColumn("content_type", F.lit(model.content_type))

    return conform_to_schema(
        union_all(map_concurrently(warehouse.spark, fit_and_score, SHOW_TYPES)),
        SERVED_SCHEMA,
    )


def _score_with_latest_run(
    warehouse: Warehouse, inputs: Inputs, stand_in: bool
) -> DataFrame:
    """Validate each request's title and score it with the latest registered run for that title's content type.

    If ``stand_in`` is set, fall back to the current model when the run's artifacts are not in this warehouse.
    """
    training.set_up_registry(warehouse, inputs)
    latest_runs_df = registry.get_latest_models(
        warehouse.model_runs.read(), warehouse.run_metrics.read()
    )
    supported_runs_df = latest_runs_df.filter(
        F.col("content_type").isin(*CONTENT_TYPES.values())
    )
    runs_by_type = {run.content_type: run for run in supported_runs_df.collect()}
    resolved_df = materialize(
        catalog.resolve_title_type(
            read_loaded_titles(warehouse, inputs), inputs.read("rec_requests")
        )
    )
    is_valid = F.col("status") == "ok"

    def score_show_type(show_type: str) -> DataFrame:
        requests_df = resolved_df.filter(is_valid & (F.col("show_type") == show_type))
        if run := runs_by_type.get(CONTENT_TYPES[show_type]):
            run_metadata = {
                "model_job_id": run.job_id,
                "model_path": run.model_path,
                "map_at_k": run.metric_value,
            }
            requests_df = requests_df.withColumns(
                {name: F.lit(value) for name, value in run_metadata.items()}
            )
            if (run.model_path or "").startswith(
                warehouse.model_location(show_type, run.job_id)
            ):
                return serving.lists_by_title(
                    requests_df, load_model_version(warehouse.spark, run.model_path)
                )
            if stand_in:
                return serving.lists_by_title(
                    requests_df, load_or_fit_model(warehouse, inputs, show_type)
                )
        return requests_df.withColumn("status", F.lit("no_model"))

    return conform_to_schema(
        union_all(
            [
                resolved_df.filter(~is_valid),
                *map_concurrently(warehouse.spark, score_show_type, SHOW_TYPES),
            ]
        ),
        ROUTED_SCHEMA,
    )


def route_requests(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return each request's status and, if it was scored, its recommendations and run metadata.

    Falls back to the current model when a run's artifacts are missing.
    """
    is_scored = F.col("status") == "ok"
    run_columns = {
        name: F.when(is_scored, F.col(name))
        for name in ("model_job_id", "model_path", "map_at_k")
    }
    return _score_with_latest_run(warehouse, inputs, stand_in=True).withColumns(
        run_columns
    )


def predict(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return each request's status and recommendations, with the latest run for its type and that run's MAP@k change.

    Recommendations come only from that run's model; there is no fallback to the current model.
    """
    scored_df = _score_with_latest_run(warehouse, inputs, stand_in=False)
    history_df = registry.build_run_history(
        warehouse.model_runs.read(), warehouse.run_metrics.read()
    )
    map_changes_df = history_df.select(
        F.col("job_id").alias("model_job_id"), "map_change"
    )
    return conform_to_schema(
        skew_join(scored_df, map_changes_df, ["model_job_id"], "left"), PREDICTED_SCHEMA
    )


def write_prompts(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Overwrite the prompts table for batch inference, and return it."""

    def build_prompts(show_type: str) -> DataFrame:
        model = load_or_fit_model(warehouse, inputs, show_type)
        requests_df = inputs.read("rec_requests")
        return model.while_indexing(
            lambda: feedback.prompts(feedback.prepare(requests_df, model), model)
        )

    table = warehouse.table("feedback/prompts", PROMPTS_SCHEMA)
    table.replace(
        union_all(map_concurrently(warehouse.spark, build_prompts, SHOW_TYPES))
    )
    return table.read()


def generate_completions(
    warehouse: Warehouse,
    prompts_df: DataFrame,
    language_model: feedback.LanguageModel | None,
) -> DataFrame:
    """Return an answer for every prompt. Completions are cached, so reruns only call the model for uncached prompts."""
    completions_table = warehouse.table("feedback/completions", COMPLETIONS_SCHEMA)
    if language_model:
        completions_table.append(
            feedback.complete(prompts_df, completions_table.read(), language_model)
        )
    return feedback.answers(prompts_df, completions_table.read())
