"""Wall-clock timestamp literals.

Times in the ledger are UTC wall-clock values without a zone (TIMESTAMP_NTZ).
A Python ``datetime`` handed to Spark as a literal would be read in the
Python process's local zone, so literals go through their ISO text instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: datetime | str | Column) -> Column:
    """A TIMESTAMP_NTZ column for a datetime, an ISO text or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
