"""What the schemaless payloads hold: their keys and the types of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import payload as P

INVALID = "invalid"


def payload_schema_profile(raw: DataFrame) -> DataFrame:
    """Payloads that hold each top-level key with each type of value, and when
    the first and the last of them were loaded.

    A payload that is not an object counts under a NULL key with its own type,
    or as ``invalid`` when it is not one complete JSON value. Of a key that
    repeats in one object, the last value counts. Each payload is parsed once;
    keys are counted where they are read, so only one row for each key and type
    of a task is shuffled.
    """
    parsed = raw.select("loaded_at", P.parse(F.col("raw_payload")).alias("_v"))
    checked = parsed.select("loaded_at", F.when(P.is_complete(F.col("_v")), P.value("_v")).alias("_v"))
    kind = F.coalesce(P.json_type(F.col("_v")), F.lit(INVALID))
    fields = F.map_entries(F.try_variant_get("_v", "$", "map<string,variant>"))
    of_object = F.transform(fields, lambda x: F.struct(
        x["key"].alias("json_key"), F.coalesce(P.json_type(x["value"]), F.lit("null")).alias("value_type")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("json_key"), kind.alias("value_type")))
    found = checked.select("loaded_at", F.inline(F.when(kind == "object", of_object).otherwise(itself)))
    return found.groupBy("json_key", "value_type").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
    )
