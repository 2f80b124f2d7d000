"""Tests for the corpus pipeline and for invariants shared by all corpus queries."""

import inspect
import random
import re
from functools import partial

import pytest

import corpus_pipeline
from reelwright.llm import queries
from reelwright.llm.steps import staged
from reelwright.storage import files
from reelwright.storage.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support import computed_ahead, collect_sorted_tuples

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if "tables_dir" in inspect.signature(query).parameters
    and name not in ("read_table", "training_labels")
} | {"pipeline": corpus_pipeline.run}

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


@pytest.fixture(scope="module")
def run_on_empty_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("no-corpus")
    for table, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tables_dir}/{table}.parquet")
    with computed_ahead(
        lambda name: QUERIES[name](spark, str(tables_dir)), QUERIES
    ) as run:
        yield run


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(run_on_empty_tables, name):
    result_df = run_on_empty_tables(name)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert result_df.collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_documents_df(spark, [(doc_id, "text") for doc_id in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    started_stages = []

    def run_with_filters(**conditions):
        def filter_stage(name, spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(filter_stage, name)) for name in conditions],
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/kept")

    with pytest.raises(Exception, match="stopped by the test"):
        run_with_filters(
            first="doc_id > 0",
            second="doc_id < 3 OR isnull(raise_error('stopped by the test'))",
        )
    for _ in range(2):
        result_df = run_with_filters(first="doc_id > 0", second="doc_id < 3")
        assert collect_sorted_tuples(result_df) == [
            (1, "text", *CONFLICTING_COLUMNS),
            (2, "text", *CONFLICTING_COLUMNS),
        ]
        assert started_stages == ["first", "second", "second"]


def test_intermediate_files_are_deleted_after_stage(spark, tmp_path, monkeypatch):
    make_documents_df(spark, [(1, "text")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    staged_dfs = []

    def stage(spark, docs, sf_dir):
        staged_dfs.append(staged(docs))
        return staged_dfs[0]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", stage)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert not any(files.exists(spark, path) for path in staged_dfs[0].inputFiles())


def test_each_stage_processes_previous_stage_output(spark, library, tmp_path):
    rng = random.Random(0)
    clean = {
        doc_id: f"{generate_text(rng, 40)}.\n\n{generate_text(rng, 40)}."
        for doc_id in range(100)
    }
    # The insult is synthetic.
    toxic = {
        doc_id: f"{generate_text(rng, 40)}. You grobnak." for doc_id in range(100, 120)
    }
    long_text = generate_text(rng, 30_000)
    passage = generate_text(rng, 60)
    toxic[-1] = f"{passage} grobnak"
    originals = {200: long_text, 201: f"{passage}\n{generate_text(rng, 99)}"} | dict(
        enumerate(EDGE_CASE_TEXTS, 300)
    )
    blank_ids = {301, 302}
    duplicates = {
        210: clean[0],
        211: f"{long_text} more",
        212: f"Intro:\n{passage}  {clean[1][:100]}",
    }
    duplicates[213] = long_text[:600].rpartition(" ")[0]
    rows = [
        *(clean | toxic | originals | duplicates).items(),
        (5, clean[5]),
        (None, "no id"),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(115)]
    spark.createDataFrame(labels, TABLE_SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    remaining_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic), {210, 211, *blank_ids}, {213}]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        output_rows = docs.collect()
        assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_chars"]
        assert {row.doc_id for row in output_rows} == remaining_ids
    expected_texts = {
        doc_id: text for doc_id, text in rows if doc_id in remaining_ids
    } | {212: f"Intro:\n{clean[1][:100]}"}
    assert len(output_rows) == len(expected_texts)
    assert set(map(tuple, output_rows)) == {
        (n, text, *CONFLICTING_COLUMNS, text and len(text))
        for n, text in expected_texts.items()
    }

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert dict(result_df.groupBy("doc_id").sum("n_tokens").collect()) == {
        doc_id: len(library.encode(text or "").ids) + 1
        for doc_id, text in expected_texts.items()
    }
