"""Tests for invariants shared by all named queries."""

import inspect
import re

import pytest

from reelwright import cli
from reelwright.plans.listing import named_queries
from tests.support import (
    assert_same_rows,
    computed_ahead,
    get_physical_plan,
    run_named_sql,
    write_tables,
)

QUERIES = named_queries()

# These queries report on a fixed set of datasets or runs, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "latest_landed_job": 5,
    "daily_load": 5,
    "train_movie_model": 1,
    "train_series_model": 1,
    "train_and_register_models": 6,
}


@pytest.fixture(scope="module")
def run_on_empty_tables(spark, tmp_path_factory):
    """Yield a function that returns a query's rows, failing if its result or any write plans a slow operator."""
    tables_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def validate_plan(df):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            get_physical_plan(df),
        )
        return df

    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(lambda df: get_writer(validate_plan(df)))
        )
        with computed_ahead(
            lambda name: validate_plan(QUERIES[name](spark, tables_dir)).collect(),
            QUERIES,
        ) as run_query:
            yield run_query


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables_with_only_equi_joins_and_vectorized_udfs(
    run_on_empty_tables, name
):
    assert len(run_on_empty_tables(name)) == FIXED_ROW_COUNTS.get(name, 0)
    assert inspect.getdoc(QUERIES[name])


def test_reports_prune_unused_columns(spark, tiny_tables_dir):
    plan = get_physical_plan(QUERIES["top_country_titles"](spark, tiny_tables_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == [
        "country_name:string,show_title:string",
        "week:date,show_title:string,weekly_hours_viewed:bigint",
    ]
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_cli_writes_query_result(spark, tiny_tables_dir, tmp_path):
    cli.main(
        [
            "load_most_popular",
            tiny_tables_dir,
            "--warehouse-dir",
            f"{tmp_path}/kept",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_named_sql(tiny_tables_dir, "load_most_popular"),
    )
    assert (tmp_path / "kept/stage/most_popular").is_dir()
