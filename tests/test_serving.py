"""Integration tests for jobs that exchange results through a shared warehouse."""

from datetime import datetime

import pytest

from reelwright.jobs import scoring, training
from reelwright.plans.ingest import loads
from reelwright.plans.recommenders import runs
from reelwright.plans.reports import dashboard
from reelwright.schemas import INPUT_TABLES
from reelwright.sources.inputs import Inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_rows,
    run_named_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_current_models_change_only_when_refreshed(spark, tiny_tables_dir, warehouse):
    inputs = Inputs(spark, tiny_tables_dir)
    initial_model = scoring.load_or_fit_model(warehouse, inputs, "movie")
    loads.load_titles(spark, tiny_tables_dir, warehouse.root)
    assert (
        scoring.load_or_fit_model(warehouse, inputs, "movie").path == initial_model.path
    )
    runs.refresh_current_models(spark, tiny_tables_dir, warehouse.root)
    assert (
        scoring.load_or_fit_model(warehouse, inputs, "movie").n_items
        > initial_model.n_items
    )


def test_each_training_run_uses_its_own_parameters(spark, tiny_tables_dir, warehouse):
    tables = [
        Inputs(spark, tiny_tables_dir).read(name) for name in ("titles", "stop_words")
    ]
    run_configs = [
        training.Run(
            "movie",
            n_neighbors=4,
            metric="manhattan",
            holdout=0.2,
            match_genre_words=match_words,
        )
        for match_words in (False, True)
    ]
    strict, lenient = training.train_and_register(warehouse, *tables, run_configs)
    model = brute_force.fit_recommender(tiny_tables_dir, "movie", 0.2)
    assert tuple(strict.metrics.values()) == pytest.approx(
        model.metrics(model.lists(3, "manhattan"))
    )
    assert lenient.metrics["map_at_k"] > strict.metrics["map_at_k"]
    logged_params = collect_sorted_tuples(
        warehouse.run_parameters.read(), "parameter_name", "parameter_value"
    )
    assert set(logged_params) == {("k", "4"), ("metric", "manhattan")}


def test_language_model_is_called_only_for_uncached_prompts(
    spark, tiny_tables_dir, warehouse
):
    prompts_df = scoring.write_prompts(warehouse, Inputs(spark, tiny_tables_dir))
    rows = prompts_df.collect()
    failed_prompt = rows[0].prompt

    # Both models are stubs; the first returns no completion for one prompt.
    first_df = scoring.generate_completions(
        warehouse,
        prompts_df,
        lambda batch: [
            None if prompt == failed_prompt else "first" for prompt in batch
        ],
    )
    assert collect_sorted_tuples(
        first_df, "request_id", "answer", "answered_by"
    ) == sorted(
        (
            row.request_id,
            *(
                (row.ranked_answer, "ranking")
                if row.prompt == failed_prompt
                else ("first", "language_model")
            ),
        )
        for row in rows
    )
    second_df = scoring.generate_completions(
        warehouse, prompts_df, lambda batch: ["second"] * len(batch)
    )
    assert collect_sorted_tuples(second_df, "request_id", "answer") == sorted(
        (row.request_id, "second" if row.prompt == failed_prompt else "first")
        for row in rows
    )


def test_export_overwrites_view_and_files(spark, warehouse):
    for day, titles in [(1, ["old", "older"]), (2, ["new"])]:
        created_at = datetime(2024, 10, day, 6, 0, 0, 123456)
        catalog_df = make_input_df(
            spark, "titles", [{"title": title} for title in titles]
        )
        for df in (
            training.export_training_dataset(warehouse, catalog_df, created_at),
            spark.table("training_titles"),
        ):
            assert collect_sorted_tuples(df, "title", "created_at") == [
                (title, created_at) for title in titles
            ]


@pytest.fixture(scope="module")
def loaded_tables(tiny_tables_dir, tmp_path_factory):
    """Build the expected state of the sample tables after a daily load, using the reference SQL."""
    tables = {table: read_rows(tiny_tables_dir, table) for table in INPUT_TABLES}
    for chart in ("chart_global", "chart_countries", "most_popular"):
        tables[chart] = run_named_sql(tiny_tables_dir, f"load_{chart}")
    (job_id,) = [
        row["job_id"]
        for row in run_named_sql(tiny_tables_dir, "latest_landed_job")
        if row["dataset"] == "titles"
    ]
    excluded_ids = {None, *(row["id"] for row in tables["titles"])}
    tables["titles"] += [
        row | {"row_no": (row["response_id"] + 1) * 10**6 + row["show_pos"]}
        for row in run_named_sql(tiny_tables_dir, "extract_catalog")
        if row["job_id"] == job_id and row["id"] not in excluded_ids
    ]
    return write_tables(tmp_path_factory.mktemp("loaded"), **tables)


def test_dashboard_reflects_loaded_data(
    spark, tiny_tables_dir, loaded_tables, warehouse
):
    panels_df = dashboard.dashboard_after_load(spark, tiny_tables_dir, warehouse.root)
    titles = sorted(read_rows(loaded_tables, "titles"), key=lambda row: -row["id"])
    id_by_title = {
        row["title"]: row["id"] for row in titles if row["title"] is not None
    }
    expected = []
    for panel in ("top_ten_board", "top_view_rate", "top_country_titles"):
        for row in run_named_sql(loaded_tables, panel):
            row |= {
                "panel": panel,
                "scope": row.get("category", row.get("country_name")),
            }
            row |= {
                "place": row.get("place", row.get("list_rank")),
                "title_id": id_by_title.get(row["show_title"]),
            }
            expected.append(tuple(map(row.get, panels_df.columns)))
    assert_same_rows(panels_df, expected)
    latest_df = dashboard.latest_chart_row(spark, tiny_tables_dir, warehouse.root)
    assert_same_rows(latest_df, run_named_sql(loaded_tables, "latest_chart_row"))
