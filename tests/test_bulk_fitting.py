"""Tests that model fitting shuffles the catalog once and only shuffles text for the requested show type."""

import random

from reelwright.jobs.training import fit_catalog_model
from reelwright.sources.inputs import Inputs
from tests.support import assert_same_rows, shuffled, write_tables


def make_title_row(
    row_no: int, show_type: str | None, overview: str, **overrides
) -> dict:
    """Build a synthetic catalog row."""
    row = {
        "row_no": row_no,
        "id": row_no,
        "show_type": show_type,
        "title": f"Title {row_no}",
        "overview": overview,
    }
    return row | {"episode_count": 8.0, "season_count": 1.0} | overrides


def fit_model(spark, data_dir, titles: list[dict], show_type: str):
    inputs = Inputs(spark, write_tables(data_dir, titles=titles))
    with shuffled(spark) as shuffle_metrics:
        model = fit_catalog_model(inputs, show_type)
    return model, shuffle_metrics


def test_fit_deduplicates_catalog_once(spark, tmp_path):
    titles = [make_title_row(i, "movie", "space war") for i in range(500)]
    model, shuffle_metrics = fit_model(spark, tmp_path, titles, "movie")
    assert_same_rows(
        model.vocabulary.select("term", "df"), [("space", 500), ("war", 500)]
    )
    assert shuffle_metrics["rows"] < 2.5 * len(titles)


def test_fit_deduplicates_across_show_types_without_shuffling_unused_text(
    spark, tmp_path
):
    rng = random.Random(3)
    movies = [
        make_title_row(i, "movie", rng.randbytes(1000).hex()) for i in range(10, 210)
    ]
    first_as_series = [make_title_row(1, "series", "river ghost", id=10)]
    later_as_series = [
        make_title_row(300, "series", "night", id=11),
        make_title_row(2, None, "love"),
        make_title_row(301, "series", "city", id=2),
    ]
    model, shuffle_metrics = fit_model(
        spark, tmp_path, movies + first_as_series + later_as_series, "series"
    )
    assert_same_rows(
        model.items.select("id", "title", "overview"), [(10, "Title 1", "river ghost")]
    )
    assert shuffle_metrics["bytes"] < 0.1 * sum(
        len(movie["overview"]) for movie in movies
    )
