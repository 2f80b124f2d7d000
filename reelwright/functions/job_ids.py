"""Helpers for job ids, which consist of a 12- or 14-digit start timestamp, a hyphen and a UUID."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.parsing import day

_JOB_ID_PATTERN = r"\A(\d{12}|\d{14})-([a-f0-9-]+)\z"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def new_job_id(started: datetime | None = None) -> str:
    return f"{started or utc_now():%Y%m%d%H%M}-{uuid.uuid4()}"


def is_valid_job(job_id: Column | str = "job_id") -> Column:
    return F.regexp_like(job_id, F.lit(_JOB_ID_PATTERN))


def job_order(job_id: str = "job_id") -> Column:
    """Return a sort key that orders jobs from oldest to newest, or null for an invalid id."""
    start_time = F.rpad(F.regexp_extract(job_id, _JOB_ID_PATTERN, 1), 14, "0").alias(
        "started"
    )
    suffix = F.regexp_extract(job_id, _JOB_ID_PATTERN, 2).alias("suffix")
    return F.when(is_valid_job(job_id), F.struct(start_time, suffix, job_id))


def snapshot_tuesday(job_id: Column | str = "job_id") -> Column:
    """Return the Tuesday of the Monday-to-Sunday week in which the job started, or null if its id has no valid date."""
    start_date = day(
        F.concat_ws(
            "-",
            F.substring(job_id, 1, 4),
            F.substring(job_id, 5, 2),
            F.substring(job_id, 7, 2),
        )
    )
    return F.date_add(start_date, 1 - F.weekday(start_date))
