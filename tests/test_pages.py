"""Tests for the queries behind the dashboard and the recommendation page."""

import re

import pytest

from reelwright.plans.listing import named_queries
from reelwright.plans.reports import dashboard
from reelwright.schemas import CONTENT_TYPES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_named_sql,
    collect_sorted_tuples,
    write_tables,
)

COUNTRY = {"country": "country_name"}
TITLE = {"title": "show_title"}
CATEGORY = {"category": "category"}
# Maps each report's arguments to the result columns they filter on.
SELECTIONS = {
    "top_ten_board": CATEGORY,
    "view_rate": CATEGORY,
    "top_view_rate": CATEGORY,
    "chart_history_of_popular": {"category": "list_category"},
    "latest_chart_row": TITLE,
    "title_details": {"title": "title"},
    "top_country_titles": COUNTRY,
    "country_hours_same_week": COUNTRY,
    "country_title_hours": COUNTRY | TITLE,
    "country_weekly_trend": COUNTRY | TITLE,
    "country_trend_same_week": COUNTRY | TITLE,
    "dashboard_drill_down": COUNTRY | TITLE,
}


@pytest.mark.parametrize("name", SELECTIONS)
def test_filters_return_only_matching_rows_unchanged(spark, tiny_tables_dir, name):
    rows = run_named_sql(tiny_tables_dir, name)
    filter_columns = SELECTIONS[name].values()
    sample_row = max(
        (row for row in rows if all(map(row.get, filter_columns))),
        key=lambda row: (row.get("place"), str(row)),
    )
    filters = {
        argument: sample_row[column] for argument, column in SELECTIONS[name].items()
    }
    expected = [
        row
        for row in rows
        if all(row[column] == sample_row[column] for column in filter_columns)
    ]
    assert_same_rows(named_queries()[name](spark, tiny_tables_dir, **filters), expected)


def test_country_filter_is_pushed_down_to_scan(spark, tiny_tables_dir):
    plan = get_physical_plan(
        dashboard.top_country_titles(spark, tiny_tables_dir, country="Nowhere")
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(country_name,Nowhere\)", plan)


def test_drill_down_publishes_category_reports_and_is_empty_for_unknown_country(
    spark, tiny_tables_dir, warehouse
):
    category = "TV (English)"
    assert dashboard.dashboard_drill_down(
        spark, tiny_tables_dir, warehouse.root, "Nowhere", None, category
    ).isEmpty()
    for name in ("top_ten_board", "top_view_rate"):
        expected = [
            row
            for row in run_named_sql(tiny_tables_dir, name)
            if row["category"] == category
        ]
        assert_same_rows(spark.table(f"selected_{name}"), expected)
        assert_same_rows(
            spark.read.parquet(warehouse.path(f"reports/selected_{name}/*")), expected
        )


def test_profiles_aggregate_title_variants_and_quarantine_unmatched_titles(
    spark, warehouse, tmp_path
):
    match_kind_by_title = {
        "Night Tide": "exact",
        "night-tide!": "standardized",
        "Nihgt Tide": "fuzzy",
        "Other": "none",
    }
    input_dir = write_tables(
        tmp_path,
        titles=[{"row_no": n, "id": n, "title": "Night Tide"} for n in (1, 2)],
        chart_global=[
            {"show_title": title, "weekly_hours_viewed": 10}
            for title in [*match_kind_by_title, None] * 2
        ],
        chart_countries=[
            {"show_title": "Nihgt Tide", "country_name": country}
            for country in ("A", "A", "B", None)
        ],
    )
    assert collect_sorted_tuples(
        dashboard.build_title_profiles(spark, input_dir, warehouse.root).drop(
            "show_type", "title"
        )
    ) == [
        (1, 3, 60, 0, 2, None, 0, None),
        (2, 0, None, 0, 0, None, 0, None),
    ]
    links = spark.read.parquet(warehouse.path("reports/title_links/*"))
    assert (
        dict(collect_sorted_tuples(links, "show_title", "match_kind"))
        == match_kind_by_title
    )
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("quarantine/*_unlinked_names/*"))
    ) == [("Other", 2)]
