"""Typing raw JSON payloads into transaction fields.

One pass: each payload is parsed once into a VARIANT and nine fields are read
from it. Rows that cannot be typed (a payload that is not a JSON object, an
amount that is not a number or does not fit DECIMAL(18,2), a time that is not a
valid date-time) are never turned into NULLs, because a NULL amount would pass
validation; they are routed to a side table or stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import payload as P

ID_WIDTH = 50
TYPE_WIDTH = 20
DIRECTION_WIDTH = 10

# Payload keys read as text, their columns and widths.
TEXT_FIELDS = [
    ("event_id", "transaction_id", ID_WIDTH), ("account_id", "account_id", ID_WIDTH),
    ("customer_id", "customer_id", ID_WIDTH), ("txn_type", "transaction_type", TYPE_WIDTH),
    ("direction", "direction", DIRECTION_WIDTH), ("ref_txn_id", "reference_transaction_id", ID_WIDTH),
    ("transfer_id", "transfer_id", ID_WIDTH),
]

NOT_AN_OBJECT = "NOT_AN_OBJECT"
BAD_AMOUNT = "BAD_AMOUNT"
BAD_TIME = "BAD_TIME"

REJECT_COLUMNS = ["file_name", "line_no", "raw_payload", "loaded_at", "reject_reason"]


def with_typed_fields(raw: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Raw rows plus the typed fields and ``reject_reason`` (NULL when typable).

    ``extra_keys`` are further payload keys read as text in the same parse
    (such as the audit keys of adjustments or the optional status), so each
    row keeps the values of its own payload.

    The payload is parsed once per row. The extracted fields come out of a
    one-row generator, which filters cannot be pushed through, so a later
    filter on the typed fields (such as dropping rejects) never drags copies
    of the parse into the scan.
    """
    extras = list(extra_keys or [])
    v, payload = F.col("_v"), F.col("raw_payload")

    def text(key: str) -> Column:
        found = P.field_text(v, key)
        return F.when(F.col("_numbers"), P.number_as_written(payload, found, key)).otherwise(found)

    fields = F.struct(
        *[P.cut(text(key), width).alias(name) for key, name, width in TEXT_FIELDS],
        P.field_text(v, "amount").alias("_amount_text"),
        P.field_text(v, "event_time").alias("_time_text"),
        (P.is_complete(v) & P.is_object_text(payload)).alias("_is_object"),
        *[text(k).alias(k) for k in extras],
    )
    typed = raw.select(
        "file_name", "line_no", "raw_payload", "loaded_at", P.parse(payload).alias("_v"),
        P.has_number(payload, [*[key for key, _, _ in TEXT_FIELDS], *extras]).alias("_numbers"),
    ).select("file_name", "line_no", "raw_payload", "loaded_at", F.inline(F.array(fields)))
    amount = P.to_money(F.col("_amount_text"))
    at = P.to_wall_clock(F.col("_time_text"))
    return typed.select(
        "transaction_id", "account_id", "customer_id", "transaction_type",
        amount.alias("amount"), "direction", "reference_transaction_id", "transfer_id",
        at.alias("transaction_at"), "loaded_at", "file_name", "line_no", "raw_payload",
        F.when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT))
        .when(F.col("_amount_text").isNotNull() & amount.isNull(), F.lit(BAD_AMOUNT))
        .when(F.col("_time_text").isNotNull() & at.isNull(), F.lit(BAD_TIME))
        .alias("reject_reason"),
        *extras,
    )


def parse_events(raw: DataFrame, on_error: str = "quarantine",
                 extra_keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (typed rows, rejected rows).

    ``on_error="quarantine"`` returns the rejects as a side table with
    file_name, line_no, payload and reason. ``on_error="fail"`` makes the job
    raise at the first row that cannot be typed, as a strict load would.
    Typed rows carry the text of ``extra_keys`` after their typed columns.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    extras = list(extra_keys or [])
    rows = with_typed_fields(raw, extras)
    if on_error == "fail":
        rows = rows.withColumn(
            "reject_reason",
            F.when(
                F.col("reject_reason").isNotNull(),
                F.raise_error(F.concat(
                    F.lit("cannot type raw row "), F.col("file_name"), F.lit(":"),
                    F.col("line_no").cast("string"), F.lit(" ("), F.col("reject_reason"),
                    F.lit(")"))),
            ).cast("string"),
        )
    typed = rows.where(F.col("reject_reason").isNull()).select(
        *schemas.columns(schemas.TYPED), *extras)
    rejects = rows.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
    return typed, rejects


def write_parsed(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``raw`` once and store typed and rejected rows in one write,
    under ``outcome=typed`` and ``outcome=rejected``. Returns both, read back.

    Downstream jobs then scan the columnar typed table, reading only the
    columns they need, instead of parsing the payloads again. Only rejected rows
    keep their payload.
    """
    rejected = F.col("reject_reason").isNotNull()
    rows = with_typed_fields(raw).withColumns({
        "outcome": F.when(rejected, F.lit("rejected")).otherwise(F.lit("typed")),
        "raw_payload": F.when(rejected, F.col("raw_payload")),
    })
    rows.write.mode("errorifexists").partitionBy("outcome").option("compression", "zstd").parquet(path)
    # Read with the declared schema: an empty input writes no partition folder.
    stored = raw.sparkSession.read.schema(
        f"{schemas.TYPED}, raw_payload STRING, reject_reason STRING, outcome STRING"
    ).parquet(path)
    typed = stored.where(F.col("outcome") == "typed").select(*schemas.columns(schemas.TYPED))
    rejects = stored.where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)
    return typed, rejects
