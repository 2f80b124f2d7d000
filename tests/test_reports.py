"""Tests for reports on small tables with ties, duplicates and missing values."""

import math
from datetime import date, datetime

from reelwright.operators import catalog, charts, matching, registry
from reelwright.plans.reports import dashboard
from tests.support import (
    assert_same_rows,
    make_input_df,
    run_named_sql,
    collect_sorted_tuples,
)

WEEK_1 = date(2024, 9, 22)
WEEK_2 = date(2024, 9, 29)


def table(spark, name, columns, *rows):
    return make_input_df(spark, name, [dict(zip(columns.split(), row)) for row in rows])


def test_view_rate_includes_hours_from_weeks_with_missing_views(spark):
    rows = [
        ("A", 100, 10),
        ("A", 30, None),
        ("A", 20, math.nan),
        ("B", 9, 0),
        ("C", 9, None),
        ("D", None, 1),
        (None, 15, 1),
    ]
    chart_df = table(
        spark,
        "chart_global",
        "show_title weekly_hours_viewed weekly_views category",
        *((*row, "TV") for row in rows),
    )
    assert collect_sorted_tuples(charts.top_view_rates(chart_df).drop("category")) == [
        (1, "A", 150, 10, 15),
        (2, None, 15, 1, 15),
        (3, "D", None, 1, None),
    ]


def test_leaderboard_uses_latest_cumulative_weeks_not_maximum(spark):
    chart_rows = [
        ("A", WEEK_1, 8),
        ("A", WEEK_2, 1),
        ("A", WEEK_2, 2),
        ("A", WEEK_2, None),
        ("C", WEEK_1, 5),
        ("C", WEEK_2, None),
    ]
    chart_df = table(
        spark, "chart_global", "show_title week cumulative_weeks_in_top_10", *chart_rows
    )
    popular_rows = [
        (title, "TV (English)", day) for title in "ABC" for day in (WEEK_1, WEEK_2)
    ]
    popular_df = table(
        spark, "most_popular", "show_title category extraction_date", *popular_rows
    )
    leaderboard_df = charts.build_leaderboard(popular_df, chart_df, snapshot=WEEK_2)
    assert collect_sorted_tuples(
        leaderboard_df, "show_title", "cumulative_weeks_in_top_10"
    ) == [("A", 2), ("B", 1), ("C", 1)]


def test_country_hours_by_title_and_by_week(spark):
    chart_df = table(
        spark,
        "chart_global",
        "show_title week weekly_hours_viewed",
        ("A", WEEK_1, 10),
        ("A", WEEK_2, 20),
    )
    country_df = table(
        spark,
        "chart_countries",
        "country_name show_title week",
        *[("Land", "A", WEEK_1)] * 3,
    )
    weighted_hours_df = charts.country_title_hours(country_df, chart_df)
    assert collect_sorted_tuples(weighted_hours_df) == [("Land", "A", 3, 90, WEEK_2)]
    assert collect_sorted_tuples(
        charts.weekly_trends(weighted_hours_df, chart_df),
        "weekly_hours_viewed",
        "copies",
    ) == [(10, 3), (20, 3)]
    assert collect_sorted_tuples(charts.same_week_ranking(country_df, chart_df)) == [
        ("Land", "A", 10, 1, WEEK_1, 1)
    ]


def test_approx_reach_is_exact_at_low_cardinality(spark, tables_dir):
    assert_same_rows(
        dashboard.approx_title_reach(spark, tables_dir),
        run_named_sql(tables_dir, "exact_title_reach"),
    )


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    chart_df = spark.range(0, 120_000, numPartitions=1).selectExpr(
        "string(id % 4) AS show_title",
        "string(id DIV 20) AS country_name",
        "date_add('2024-01-07', int(id % 5)) AS week",
    )
    estimates = collect_sorted_tuples(
        charts.estimate_title_reach(chart_df).drop("chart_rows")
    )
    assert all(
        abs(countries / 6000 - 1) < 0.05 and abs(weeks / 30_000 - 1) < 0.05
        for _, countries, weeks in estimates
    )
    assert (
        collect_sorted_tuples(
            charts.estimate_title_reach(chart_df.union(chart_df).repartition(7)).drop(
                "chart_rows"
            )
        )
        == estimates
    )


def test_title_labels_show_integer_years(spark):
    titles_df = table(
        spark,
        "titles",
        "title release_year",
        ("A", 2021.9),
        ("B", None),
        ("C", math.nan),
        ("D", -math.inf),
    )
    assert collect_sorted_tuples(titles_df.select(catalog.title_label())) == [
        ("A (2021)",),
        ("B",),
        ("C",),
        ("D",),
    ]


def test_prefixes_are_matched_literally(spark):
    titles_df = table(
        spark,
        "titles",
        "title show_type",
        *((title, "movie") for title in ["100% 🎬 Fun", "1000", "Été", None]),
    )
    requests = [(text, "movie") for text in ["100% 🎬", "_", "ÉT", "et", None]] + [
        ("1", "series")
    ]
    matches_df = catalog.find_prefix_matches(
        titles_df, table(spark, "rec_requests", "search_text content_type", *requests)
    )
    empty_prefix_matches = [("", title) for title in ["100% 🎬 Fun", "1000", "Été"]]
    assert collect_sorted_tuples(matches_df, "prefix", "title") == [
        *empty_prefix_matches,
        ("100% 🎬", "100% 🎬 Fun"),
        ("ét", "Été"),
    ]


def test_title_matching_prefers_strictest_match_kind(spark):
    titles_df = table(
        spark,
        "titles",
        "id row_no title",
        (1, 1, "NIGHT-SHIFT"),
        (2, 2, "Night Shift"),
        (3, 3, "?"),
        (4, 4, "Ab"),
    )
    popular_df = table(
        spark,
        "most_popular",
        "show_title",
        *zip(["Night Shift", "night shift!", "Nigth Shift", "?", "!"]),
    )
    matches_df = matching.match_titles(
        matching.distinct_chart_titles(popular_df), titles_df
    )
    assert collect_sorted_tuples(matches_df.drop("match_key")) == [
        ("!", "none", None, 0),
        ("?", "exact", 3, 1),
        ("Night Shift", "exact", 2, 1),
        ("Nigth Shift", "none", None, 0),
        ("night shift!", "standardized", 1, 2),
    ]
    assert collect_sorted_tuples(
        matching.fuzzy_match_titles(matches_df, titles_df)
    ) == [
        ("!", None, None, None),
        ("Nigth Shift", 1, "NIGHT-SHIFT", 2),
    ]


def test_latest_model_is_selected_even_with_lower_score(spark):
    runs_df = table(
        spark,
        "model_runs",
        "job_id content_type",
        ("old", "movie"),
        ("new", "movie"),
        ("unscored", "movie"),
    )
    metric_rows = [
        ("old", 0.9, datetime(2024, 1, 1)),
        ("new", 0.5, datetime(2024, 1, 2)),
        ("lost", 1, datetime(2024, 1, 3)),
    ]
    columns = "job_id metric_value created_at content_type metric_name"
    metrics_df = table(
        spark,
        "run_metrics",
        columns,
        *((*row, "movie", "MAP@K") for row in metric_rows),
    )
    assert collect_sorted_tuples(
        registry.get_latest_models(runs_df, metrics_df), "job_id", "metric_value"
    ) == [("new", 0.5)]
