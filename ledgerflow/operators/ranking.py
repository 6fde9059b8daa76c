"""Numbering the copies of each transaction id.

Copies are ordered by event time (NULL last), then load time, file name and
line number. The rows are shuffled once, by id. An id with very many copies
(a replayed event, or all rows without an id) is cut into slices of an hour, so
that no task holds all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import accumulate, heavy_keys, hours

ORDER = ["transaction_at", "loaded_at", "file_name", "line_no"]


def rank_occurrences(typed: DataFrame) -> DataFrame:
    """``typed`` plus ``occurrence_rank`` and ``total_occurrences`` (BIGINT).

    Ranks within an id are exactly 1..total; rows equal in all four ordering
    columns get consecutive ranks in an unspecified order.
    """
    one = F.lit(1).cast("bigint")
    # Copies without an event time come last, by load time.
    slices = [*hours(F.col("transaction_at")), F.date_trunc("hour", "loaded_at").cast("timestamp_ntz")]
    slices[2] = F.when(F.col("transaction_at").isNull(), slices[2])
    return accumulate(
        typed, ["transaction_id"], [F.col(c).asc_nulls_last() for c in ORDER], slices,
        {"occurrence_rank": one}, {"total_occurrences": one}, heavy_keys(typed, ["transaction_id"]))
