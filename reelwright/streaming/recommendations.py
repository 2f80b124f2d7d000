"""Serve recommendations for a stream of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from reelwright.operators import serving
from reelwright.operators.models import RecommenderModel
from reelwright.schemas import LONG, TEXT, record
from reelwright.storage.warehouse import Warehouse
from reelwright.streaming.runner import run_available_now

ANSWERS_SCHEMA = record(request_id=LONG, status=TEXT, item_ids=ArrayType(LONG))


def answer_requests(
    warehouse: Warehouse, requests_df: DataFrame, models: Sequence[RecommenderModel]
) -> DataFrame:
    """Append one answer per request in the stream and return the full answers table."""
    answers_table = warehouse.table("serving/answers", ANSWERS_SCHEMA)

    def answer_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers_table.append(
            serving.answers(batch_df, models), token=f"batch {batch_id}"
        )

    run_available_now(
        warehouse,
        "answer_requests",
        requests_df.drop("feedback_vector", "feedback", "shown_titles"),
        answer_batch,
    )
    return answers_table.read()
