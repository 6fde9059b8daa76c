"""Following events from the topic into the landing files and the raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import payload as P

LOADED = "LOADED"
LANDED = "LANDED"
MISSING = "MISSING"


def event_id(text: str) -> Column:
    """The top-level event_id of one complete JSON object, if it is text."""
    parsed = P.parse(F.col(text))
    found = F.try_variant_get(parsed, "$[0].event_id", "variant")
    return F.when(P.is_complete(parsed) & P.is_object_text(text) & (P.json_type(found) == "string"),
                  P.field_text(parsed, "event_id"))


def delivery_audit(records: DataFrame, lines: DataFrame, raw: DataFrame) -> DataFrame:
    """How often each event of the topic arrived there, in the landing files and
    in the raw table, and how far it has come.

    records: topic records; lines: lines of the landing files; raw: the raw table.
    The three are counted together by event id, each task's share first, so an
    event that repeats very often makes no large group.
    """
    where = ["in_topic", "in_landing", "in_raw"]
    sources = [(records, "record_value", F.col("record_ts")), (lines, "line", None), (raw, "raw_payload", None)]
    seen = reduce(DataFrame.unionByName, [
        df.select(
            event_id(text).alias("event_id"),
            (F.lit(None) if arrival is None else arrival).cast("timestamp_ntz").alias("_arrival"),
            *[F.lit(int(k == n)).cast("bigint").alias(name) for k, name in enumerate(where)])
        for n, (df, text, arrival) in enumerate(sources)
    ])
    counts = seen.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        *[F.sum(name).alias(name) for name in where], F.min("_arrival").alias("first_arrival"))
    status = F.when(F.col("in_raw") > 0, LOADED).when(F.col("in_landing") > 0, LANDED).otherwise(MISSING)
    return counts.where("in_topic > 0").select("event_id", *where, "first_arrival", status.alias("status"))
