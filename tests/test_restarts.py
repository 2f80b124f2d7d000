"""Tests that interrupted, repeated and incremental runs produce the same tables as a single clean run."""

import json
import random
import re
from datetime import datetime
from itertools import groupby

import pytest

from reelwright.jobs import loading, training
from reelwright.operators import incremental, registry
from reelwright.operators.models import load_latest_model
from reelwright.plans.ingest import extracts, loads
from reelwright.plans.recommenders import runs
from reelwright.plans.streams import flows
from reelwright.session import ALLOW_DUPLICATE_KEYS_CONF
from reelwright.sources import datasets
from reelwright.sources.inputs import Inputs
from reelwright.storage.tables import Table
from reelwright.streaming import totals
from tests.support import (
    append_table_file,
    assert_same_rows,
    read_rows,
    collect_dicts,
    get_scan_metrics,
    settings,
    run_named_sql,
    stopped_while_writing,
    collect_sorted_tuples,
    write_tables,
)


def test_daily_load_is_restartable_and_idempotent(spark, tiny_tables_dir, warehouse):
    expected = run_named_sql(tiny_tables_dir, "daily_load")
    for table in ("stage/chart_", "contents/chart_countries", "audit/chart_"):
        with stopped_while_writing(table):
            loads.daily_load(spark, tiny_tables_dir, warehouse.root)
    for _ in range(2):
        assert_same_rows(
            loads.daily_load(spark, tiny_tables_dir, warehouse.root), expected
        )
    counts = {
        d.name: (warehouse.raw(d).read().count(), warehouse.stage(d).read().count())
        for d in datasets.ALL_DATASETS
    }
    assert counts == {
        row["dataset"]: (row["raw_rows"], row["stage_rows"]) for row in expected
    }

    titles = collect_dicts(
        warehouse.stage(datasets.TITLES).read_marked().orderBy("row_no")
    )
    assert len({row["row_no"] for row in titles}) == len(titles)
    arrival_keys = [
        (row["is_new"], row["response_id"] or 0, row["show_pos"] or 0) for row in titles
    ]
    assert arrival_keys == sorted(arrival_keys)

    reload_counts_df = loads.daily_load(
        spark, tiny_tables_dir, warehouse.root, drop_stage=True
    )
    assert all(row.stage_rows == row.new_rows > 0 for row in reload_counts_df.collect())


def test_loads_only_latest_job_and_preserves_existing_titles(
    spark, warehouse, tmp_path
):
    pages = {
        "202410010500-ff": '{"shows": [{"id": 9}]}',
        "202410020500-aa": '{"shows": [{"id": 2, "title": "changed"}, {"id": 3}, {"id": 3, "title": "again"}, {}]}',
        "zz-by-hand": '{"shows": [{"id": 8}]}',
    }
    input_dir = write_tables(
        tmp_path,
        titles=[{"row_no": n, "id": n, "title": "old"} for n in (1, 2)],
        api_responses=[
            {"response_id": n, "job_id": job_id, "endpoint": "catalog", "body": body}
            for n, (job_id, body) in enumerate(pages.items())
        ],
    )
    expected = [
        (1, "old", False),
        (2, "old", False),
        (3, None, True),
        (3, "again", True),
    ]
    assert (
        collect_sorted_tuples(
            loads.load_titles(spark, input_dir, warehouse.root), "id", "title", "is_new"
        )
        == expected
    )
    assert collect_sorted_tuples(warehouse.load_audit(datasets.TITLES).read()) == [
        ("titles", "202410020500-aa", 4, 1, 2, 4)
    ]
    assert spark.read.parquet(warehouse.path("quarantine/*/*")).count() == 1

    append_table_file(
        input_dir,
        "api_responses",
        [{"response_id": 7, "job_id": "202410030500-aa", "endpoint": "catalog"}],
    )
    assert (
        collect_sorted_tuples(
            loads.load_titles(spark, input_dir, warehouse.root), "id", "title", "is_new"
        )
        == expected
    )
    assert warehouse.raw(datasets.TITLES).read().isEmpty()


@pytest.mark.parametrize("load", [loads.load_titles, flows.stream_load_titles])
def test_late_arriving_page_for_landed_job_is_ingested(
    spark, warehouse, tmp_path, load
):
    input_dir = write_tables(tmp_path)
    for page_number in (1, 2):
        page = {
            "response_id": page_number,
            "job_id": "202410010500-aa",
            "endpoint": "catalog",
        }
        append_table_file(
            input_dir,
            "api_responses",
            [page | {"body": f'{{"shows": [{{"id": {page_number}}}, {{}}]}}'}],
        )
        loaded_df = load(spark, input_dir, warehouse.root)
    assert collect_sorted_tuples(loaded_df, "id") == [(1,), (2,)]
    assert collect_sorted_tuples(
        extracts.extract_catalog(spark, input_dir, warehouse.root), "id"
    ) == [(None,), (None,), (1,), (2,)]
    audit_df = warehouse.load_audit(datasets.TITLES).read()
    assert collect_sorted_tuples(audit_df, "raw_rows", "new_rows", "stage_rows") == [
        (2, 1, 1),
        (4, 1, 2),
    ]
    assert spark.read.parquet(warehouse.path("quarantine/*/*")).count() == 2


def make_catalog_response(response_id: int, job_id: str, title_ids) -> dict:
    body = json.dumps({"shows": [{"id": title_id} for title_id in title_ids]})
    return {
        "response_id": response_id,
        "job_id": job_id,
        "endpoint": "catalog",
        "body": body,
    }


def test_small_batch_scans_only_a_fraction_of_existing_ids(
    spark, warehouse, tmp_path, monkeypatch
):
    # Every file spans the full ID range, so it can only be skipped via its Bloom filter.
    for file_index in range(8):
        append_table_file(
            tmp_path,
            "titles",
            [{"row_no": n, "id": 2 * n} for n in range(file_index, 24_000, 8)],
        )
    append_table_file(
        tmp_path,
        "api_responses",
        [make_catalog_response(1, "202410010500-aa", range(1, 48_000, 40))],
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        loading.refresh_dataset(warehouse, Inputs(spark, tmp_path), datasets.TITLES)

    existing_key_dfs = []
    original_unseen_keys = incremental.unseen_keys
    monkeypatch.setattr(
        incremental,
        "unseen_keys",
        lambda *args: existing_key_dfs.append(args[1]) or original_unseen_keys(*args),
    )
    existing_ids = [*range(0, 48_000, 3200)]
    new_ids = [*range(3, 48_000, 4000)]
    append_table_file(
        tmp_path,
        "api_responses",
        [make_catalog_response(2, "202410020500-aa", existing_ids + new_ids)],
    )
    with pytest.MonkeyPatch.context() as patch:
        original_read = Table.read
        patch.setattr(
            Table,
            "read",
            lambda table: (
                None if "/stage/" in table.versions.root else original_read(table)
            ),
        )
        counts = loading.refresh_dataset(
            warehouse, Inputs(spark, tmp_path), datasets.TITLES
        ).first()
    assert (counts.new_rows, counts.stage_rows) == (
        len(new_ids),
        24_000 + 1200 + len(new_ids),
    )
    assert sorted(row.id for row in existing_key_dfs[0].collect()) == existing_ids
    assert (
        sum(scan["numOutputRows"] for scan in get_scan_metrics(existing_key_dfs[0], ""))
        <= 3000
    )
    assert [
        row.id
        for row in warehouse.stage(datasets.TITLES)
        .read()
        .orderBy("row_no")
        .tail(len(new_ids))
    ] == new_ids


def test_new_batch_skips_files_of_unchanged_jobs(spark, warehouse, tmp_path):
    first_job, second_job, third_job = (f"2024100{day}0500-aa" for day in (1, 2, 3))
    input_dir = write_tables(
        tmp_path / "in",
        api_responses=[
            make_catalog_response(1, first_job, [1]),
            make_catalog_response(2, second_job, [2]),
        ],
    )
    flows.stream_load_titles(spark, input_dir, warehouse.root)
    files_to_corrupt = [
        *tmp_path.glob("in/api_responses.parquet/*"),
        *tmp_path.glob(f"warehouse/**/job={first_job}/part-*"),
    ]
    assert len(files_to_corrupt) == 3
    for file in files_to_corrupt:
        # Corrupted on purpose, so that reading it would fail the test.
        file.write_bytes(b"?" * file.stat().st_size)
    append_table_file(
        input_dir,
        "api_responses",
        [
            make_catalog_response(3, second_job, [3]),
            make_catalog_response(4, third_job, [1, 3, 4]),
        ],
    )
    loaded_df = flows.stream_load_titles(spark, input_dir, warehouse.root)
    assert collect_sorted_tuples(loaded_df, "id", "job_id") == [
        (1, first_job),
        (2, second_job),
        (3, second_job),
        (4, third_job),
    ]


def test_new_session_never_silently_drops_page_with_duplicate_json_keys(
    spark, tmp_path
):
    page = make_catalog_response(1, "202410010500-aa", []) | {
        "body": '{"shows": [{"id": 1, "id": 2}]}'
    }
    input_dir = write_tables(tmp_path, api_responses=[page])
    new_session = spark.newSession()
    assert collect_sorted_tuples(
        extracts.extract_catalog(new_session, input_dir), "id"
    ) == [(2,)]
    new_session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(ValueError, match=ALLOW_DUPLICATE_KEYS_CONF):
        extracts.extract_catalog(new_session, input_dir)


def test_video_backfill_resumes_after_interruption(spark, tiny_tables_dir, warehouse):
    with stopped_while_writing("stage/videos", after_writes=1):
        loads.load_videos(spark, tiny_tables_dir, warehouse.root)
    assert_same_rows(
        loads.load_videos(spark, tiny_tables_dir, warehouse.root),
        run_named_sql(tiny_tables_dir, "load_videos"),
    )


@pytest.mark.parametrize(
    "merge", [loads.merge_global_revisions, loads.merge_catalog_updates]
)
def test_merge_is_idempotent(spark, tiny_tables_dir, warehouse, merge):
    expected = collect_sorted_tuples(
        merge(spark, tiny_tables_dir, warehouse.root).drop("action")
    )
    with stopped_while_writing("stage/"):
        merge(spark, tiny_tables_dir, warehouse.root)
    assert_same_rows(
        merge(spark, tiny_tables_dir, warehouse.root).drop("action"), expected
    )


def test_each_training_run_is_logged_once(spark, tiny_tables_dir, warehouse):
    scheduled_at = datetime(2025, 1, 2, 7)
    with stopped_while_writing("model_runs", after_writes=1):
        runs.train_and_register_models(
            spark, tiny_tables_dir, warehouse.root, scheduled_at
        )
    for _ in range(2):
        metrics_df = runs.train_and_register_models(
            spark, tiny_tables_dir, warehouse.root, scheduled_at
        )
        assert metrics_df.filter("is_new").count() == 6
    job_ids = ["202501020700-0a", "202501020700-0b"]
    assert collect_sorted_tuples(
        warehouse.run_parameters.read().drop("content_type")
    ) == [
        (job_id, *parameter, scheduled_at)
        for job_id in job_ids
        for parameter in [("k", "10"), ("metric", "cosine")]
    ]
    latest_models_df = registry.get_latest_models(
        warehouse.model_runs.read(), warehouse.run_metrics.read()
    )
    assert sorted(row.job_id for row in latest_models_df.collect()) == job_ids
    logged_runs = warehouse.model_runs.read_written().orderBy("job_id").collect()
    assert [
        load_latest_model(spark, row.artifact_root).path for row in logged_runs
    ] == [row.model_path for row in logged_runs]
    assert [(row.job_id, row.scaler_path is None) for row in logged_runs] == list(
        zip(job_ids, [True, False])
    )


def test_new_serving_model_supersedes_previous_version(
    spark, tiny_tables_dir, warehouse, tmp_path
):
    runs.fit_movie_model_from_csv(spark, tiny_tables_dir, warehouse.root)
    titles = [
        {"row_no": n, "id": n, "show_type": "movie", "title": "T", "overview": "only"}
        for n in range(20)
    ]
    runs.fit_movie_model_from_csv(
        spark, write_tables(tmp_path, titles=titles), warehouse.root
    )
    model = load_latest_model(
        spark, warehouse.model_location("movie", training.SERVING_MODEL_NAME)
    )
    assert collect_sorted_tuples(model.vocabulary, "term", "df") == [
        ("only", model.n_items)
    ]
    assert model.vectors.count() == model.n_items < model.items.count() == 20


@pytest.mark.parametrize(
    "flow, dataset",
    [
        (flows.stream_load_titles, datasets.TITLES),
        (flows.stream_load_country_charts, datasets.CHART_COUNTRIES),
    ],
)
def test_streaming_jobs_incrementally_matches_reference_sql(
    spark, tiny_tables_dir, warehouse, tmp_path, flow, dataset
):
    input_dir = write_tables(
        tmp_path, **{dataset.name: read_rows(tiny_tables_dir, dataset.name)}
    )
    job_order = {
        row["job_id"]: row["age_order"]
        for row in run_named_sql(tiny_tables_dir, "dataset_jobs")
        if row["dataset"] == dataset.name
    }
    downloads = [
        row
        for row in read_rows(tiny_tables_dir, dataset.downloads)
        if row["job_id"] in job_order
    ]
    downloads.sort(key=lambda row: job_order[row["job_id"]] or [])
    for job_index, (_, job_rows) in enumerate(
        groupby(downloads, key=lambda row: job_order[row["job_id"]])
    ):
        append_table_file(input_dir, dataset.downloads, list(job_rows))
        if job_index == 2:
            with stopped_while_writing("audit/"):
                flow(spark, input_dir, warehouse.root)
        appended_df = flow(spark, input_dir, warehouse.root)
    assert_same_rows(appended_df, run_named_sql(tiny_tables_dir, flow.__name__))
    audit_rows = warehouse.load_audit(dataset).read().collect()
    assert sorted(row.job_id for row in audit_rows) == sorted(
        job_id for job_id in job_order if job_order[job_id]
    )
    assert sum(row.new_rows for row in audit_rows) == appended_df.count()


@pytest.mark.parametrize(
    "track, table, statement",
    [
        (totals.track_view_rates, "chart_global", "stream_view_rate"),
        (totals.track_video_stats, "api_responses", "stream_video_stats"),
    ],
)
def test_streaming_totals_handle_out_of_order_batches_and_restart(
    spark, tiny_tables_dir, warehouse, tmp_path, track, table, statement
):
    rows = read_rows(tiny_tables_dir, table)
    random.Random(5).shuffle(rows)
    for file_index in range(3):
        append_table_file(tmp_path, table, rows[file_index::3])
    stream = Inputs(spark, tmp_path).stream(table, files_per_batch=1)
    with stopped_while_writing("totals/", after_writes=1):
        track(warehouse, stream)
    assert_same_rows(
        track(warehouse, stream), run_named_sql(tiny_tables_dir, statement)
    )


def test_only_first_row_per_id_is_embedded(spark, warehouse, tmp_path):
    def make_title(row_no, title_id, show_type):
        return {
            "row_no": row_no,
            "id": title_id,
            "show_type": show_type,
            "overview": f"row {row_no}",
        }

    input_dir = write_tables(
        tmp_path, titles=[make_title(0, 1, "special"), make_title(1, 2, "movie")]
    )
    flows.stream_embed_titles(spark, input_dir, warehouse.root)
    append_table_file(
        input_dir,
        "titles",
        [
            make_title(2, 1, "movie"),
            make_title(3, 2, "series"),
            make_title(5, 3, "movie"),
            make_title(4, 3, "series"),
        ],
    )
    with stopped_while_writing("streamed_ids"):
        flows.stream_embed_titles(spark, input_dir, warehouse.root)
    chunks_df = flows.stream_embed_titles(spark, input_dir, warehouse.root)
    assert collect_sorted_tuples(chunks_df, "chunk_id", "chunk_text") == [
        ("2_0", "row 1"),
        ("3_0", "row 4"),
    ]
    assert collect_sorted_tuples(warehouse.ledger.read(), "id", "content_type") == [
        ("2", "movie"),
        ("3", "show"),
    ]


def test_streamed_requests_are_processed_exactly_once(
    spark, tiny_tables_dir, warehouse, tmp_path
):
    requests = read_rows(tiny_tables_dir, "rec_requests")
    catalog = {
        table: read_rows(tiny_tables_dir, table) for table in ("titles", "stop_words")
    }
    input_dir = write_tables(tmp_path, rec_requests=requests[::2], **catalog)
    with stopped_while_writing("answers"):
        flows.stream_recommendations(spark, input_dir, warehouse.root)
    append_table_file(input_dir, "rec_requests", requests[1::2])
    single_run_rows = collect_sorted_tuples(
        flows.stream_recommendations(spark, tiny_tables_dir)
    )
    assert (
        collect_sorted_tuples(
            flows.stream_recommendations(spark, input_dir, warehouse.root)
        )
        == single_run_rows
    )
