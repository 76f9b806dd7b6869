"""Helpers for the timezone-naive timestamps stored in all tables."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as a naive datetime, converting to UTC if it has an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def make_batch_id(run_time: datetime) -> str:
    """Return the batch ID shared by all output of the run that started at ``run_time``."""
    return f"batch_{run_time:%Y%m%d_%H%M%S}"
