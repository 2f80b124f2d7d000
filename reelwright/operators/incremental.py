"""Incremental loading: compare a batch with a staging table to find rows to append, upsert or flag as late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.job_ids import is_valid_job, job_order
from reelwright.operators.catalog import deduplicate_by_id
from reelwright.operators.relational import first_per_group, skew_join
from reelwright.schemas import CATALOG_RECORD, CHART_COUNTRIES, CHART_GLOBAL

GLOBAL_CHART_KEY = ["week", "category", "weekly_rank"]
COUNTRY_CHART_KEY = ["country_name", *GLOBAL_CHART_KEY]


def _distinct_dates(rows: DataFrame, period: str) -> DataFrame:
    """Return the distinct dates in the ``period`` column, broadcast because there are at most 366 per year."""
    return F.broadcast(rows.select(period).distinct())


def unseen_keys(batch: DataFrame, stage: DataFrame, key: str) -> DataFrame:
    """Return the batch rows, including duplicates, whose ``key`` is non-null and not in ``stage``.

    ``stage`` is first filtered to the batch's keys, so a small batch never causes it to be shuffled.
    """
    rows_with_key = batch.filter(F.isnotnull(key))
    existing_keys = skew_join(
        stage.select(key), rows_with_key.select(key).distinct(), [key], "left_semi"
    )
    return skew_join(rows_with_key, existing_keys.distinct(), [key], "left_anti")


def find_late_country_rows(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Find late rows of loaded weeks that are not in ``stage``: ``changed`` if their key exists, else ``missing``."""
    # Struct equality treats null fields as equal, which makes these joins null-safe.
    join_keys = {
        "slot": F.struct(*COUNTRY_CHART_KEY),
        "content": F.struct(*CHART_COUNTRIES.names),
    }
    loaded_rows = stage.join(
        _distinct_dates(batch, "week"), "week", "left_semi"
    ).withColumns(join_keys)
    late_rows = batch.join(
        _distinct_dates(stage, "week"), "week", "left_semi"
    ).withColumns(join_keys)
    unmatched_rows = skew_join(
        late_rows, loaded_rows.select("content").distinct(), ["content"], "left_anti"
    )
    existing_keys = loaded_rows.select(
        "slot", F.lit("changed").alias("reason")
    ).distinct()
    with_reason = skew_join(unmatched_rows, existing_keys, ["slot"], "left").fillna(
        {"reason": "missing"}
    )
    return with_reason.select("line_id", *CHART_COUNTRIES.names, "reason")


def merge_chart_revisions(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Upsert the last ``batch`` line for each chart key into ``stage``, recording the ``action`` taken.

    Each row's ``job_id`` remains that of the load that appended its week, or null if the week was never loaded.
    """
    content = F.struct(*CHART_GLOBAL.names)
    revisions = first_per_group(
        batch.dropna(subset=GLOBAL_CHART_KEY), GLOBAL_CHART_KEY, [F.desc("line_id")]
    )
    matched_rows = skew_join(
        stage,
        revisions.select(*GLOBAL_CHART_KEY, content.alias("revision")),
        GLOBAL_CHART_KEY,
    )
    actions = matched_rows.groupBy(*GLOBAL_CHART_KEY).agg(
        F.when(F.bool_and(content == F.col("revision")), "unchanged")
        .otherwise("updated")
        .alias("action")
    )
    retained_rows = skew_join(
        stage, revisions.select(*GLOBAL_CHART_KEY), GLOBAL_CHART_KEY, "left_anti"
    ).withColumn("action", F.lit("kept"))
    upserts = revisions.join(actions, GLOBAL_CHART_KEY, "left").fillna(
        {"action": "inserted"}
    )
    # Small enough to broadcast: one row per week.
    job_ids_by_week = F.broadcast(
        stage.groupBy("week").agg(F.max("job_id").alias("job_id"))
    )
    return (
        upserts.drop("job_id")
        .join(job_ids_by_week, "week", "left")
        .unionByName(retained_rows, allowMissingColumns=True)
    )


def merge_catalog_records(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Upsert the latest crawled record for each id into ``titles``, returning one row per id with its ``action``."""
    content = F.struct(*CATALOG_RECORD.names)
    valid_records = records.filter(is_valid_job() & F.isnotnull("id"))
    latest_records = first_per_group(
        valid_records,
        ["id"],
        [job_order().desc(), F.desc("response_id"), F.desc("show_pos")],
    )
    joined = latest_records.select("id", content.alias("new"), "job_id").join(
        deduplicate_by_id(titles).select("id", content.alias("old")), "id", "full"
    )
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("winner", F.coalesce("new", "old")).select(
        "winner.*", action.alias("action"), "job_id"
    )


def deduplicate_in_load_order(records: DataFrame, key: str) -> DataFrame:
    """Keep the earliest valid job's record per ``key``, matching sequential loads without having to run them."""
    return first_per_group(
        records.filter(is_valid_job() & F.isnotnull(key)), [key], [job_order()]
    )
