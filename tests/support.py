"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelwright.plans.statements import load_statement
from reelwright.schemas import INPUT_TABLES
from reelwright.storage.tables import Table


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))


def make_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_TABLES[table])


def append_table_file(data_dir, table: str, rows: list[dict]) -> None:
    """Append a Parquet part file to an input table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet",
    )


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_named_sql(data_dir, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        result = connection.execute(load_statement(name))
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return (0, 0) if value is None else (1, value)


def _approx_equal(actual, expected) -> bool:
    if isinstance(expected, dict) and isinstance(actual, dict):
        return list(actual) == list(expected) and _approx_equal(
            list(actual.values()), list(expected.values())
        )
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        return actual == pytest.approx(expected, rel=1e-9, abs=2e-9, nan_ok=True)
    return actual == expected


def assert_same_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order, within a float tolerance. Dict rows must have the same column order."""
    if isinstance(actual, DataFrame):
        actual = (
            collect_dicts(actual)
            if expected and isinstance(expected[0], dict)
            else collect_sorted_tuples(actual)
        )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _approx_equal(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"


@contextmanager
def computed_ahead(function: Callable, arguments: Iterable):
    """Yield a wrapper for ``function`` that precomputes its results for ``arguments`` in background threads.

    A single query over small tables leaves most cores idle, so several run concurrently.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {argument: pool.submit(function, argument) for argument in arguments}
        yield lambda argument: (
            function(argument)
            if futures[argument].cancel()
            else futures[argument].result()
        )
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, values: dict[str, object]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def work_done(spark):
    """Yield a dict that is populated on exit with the number of Spark ``jobs`` run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    metrics["jobs"] = len(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def shuffled(spark):
    """Yield a dict that is populated on exit with write metrics for the jobs run in the block.

    ``rows`` and ``bytes`` measure shuffle writes; ``file_rows`` and ``file_bytes`` measure file output.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["file_rows"] = sum(stage.outputRecords() for stage in stages)
    metrics["file_bytes"] = sum(stage.outputBytes() for stage in stages)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(df: DataFrame, path_fragment: str) -> list[dict[str, int]]:
    """Return metrics for each Parquet scan whose path contains ``path_fragment``. Collect ``df`` first."""
    scan_metrics = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        elif (
            name.startswith("Scan parquet")
            and path_fragment in node.relation().location().rootPaths().toString()
        ):
            metrics, metric_names = node.metrics(), ("numOutputRows", "numPartitions")
            scan_metrics.append(
                {
                    metric: metrics.apply(metric).value()
                    for metric in metric_names
                    if metrics.contains(metric)
                }
            )
    return scan_metrics


# Make small inputs behave like large ones: many partitions, small Arrow batches and no automatic broadcast joins.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@contextmanager
def stopped_while_writing(table: str, after_writes: int = 0):
    """Inject a write failure for ``table`` after ``after_writes`` successful writes and expect the block to raise.

    The failed write leaves data files but no ``_SUCCESS`` marker.
    """
    original_write, completed_paths = Table._write, []

    def failing_write(self, df, path):
        if table in path:
            if len(completed_paths) >= after_writes:
                writer = df.write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
                )
                writer.mode("append").parquet(path)
                raise RuntimeError("stopped by the test")
            completed_paths.append(path)
        original_write(self, df, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
