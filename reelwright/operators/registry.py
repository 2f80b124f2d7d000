"""Queries over the registry of training runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.relational import first_per_group, with_previous_value

# The name under which each evaluation metric is logged.
METRIC_NAMES = {
    "map_at_k": "MAP@K",
    "coverage": "Coverage",
    "intra_list_similarity": "Intra-list Similarity",
}

RUN_KEY = ["job_id", "content_type"]


def _latest_metric(metric: str) -> Column:
    """Aggregate to the latest ``(created_at, metric_value)`` of ``metric``. Null timestamps are treated as oldest."""
    return F.max(
        F.when(
            F.col("metric_name") == METRIC_NAMES[metric],
            F.struct("created_at", "metric_value"),
        )
    )


def get_latest_models(model_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return the run with the most recently logged MAP@K per content type, even if an older run scored higher."""
    map_metrics = run_metrics.filter(F.col("metric_name") == METRIC_NAMES["map_at_k"])
    latest_map_metrics = map_metrics.groupBy(*RUN_KEY).agg(
        _latest_metric("map_at_k").alias("logged")
    )
    candidates = model_runs.select(*RUN_KEY, "model_path").join(
        latest_map_metrics, RUN_KEY
    )
    order_by = [F.desc_nulls_last("logged.created_at"), F.desc("job_id")]
    return first_per_group(candidates, ["content_type"], order_by).select(
        "content_type",
        "job_id",
        "model_path",
        "logged.metric_value",
        "logged.created_at",
    )


def build_run_history(model_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return every run with its parameters, metrics and change in MAP@K since the previous scored run."""

    def get_parameter(name: str) -> Column:
        matching_entries = F.filter(
            "run_parameters", lambda entry: entry["parameter_name"] == name
        )
        return F.get(matching_entries, 0)["parameter_value"].alias(name)

    metric_exprs = (
        _latest_metric(name)["metric_value"].alias(name) for name in METRIC_NAMES
    )
    metrics = run_metrics.groupBy(*RUN_KEY).agg(*metric_exprs)
    runs = model_runs.select(
        *RUN_KEY, "created_at", get_parameter("k"), get_parameter("metric")
    ).join(metrics, RUN_KEY, "left")
    history = with_previous_value(
        runs,
        ["content_type"],
        ["created_at", "job_id"],
        "map_at_k",
        "previous_map_at_k",
    )
    return history.withColumn(
        "map_change", F.col("map_at_k") - F.col("previous_map_at_k")
    )
