"""The audit of all rules, and counter-transactions that are loaded again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_root
from ledgerflow.operators.ledger import ledger_entries
from ledgerflow.plans import audit
from ledgerflow.plans import reference_sql as sql
from ledgerflow.plans.context import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", [
    (audit.invariant_audit, sql.INVARIANT_AUDIT), (audit.counter_transactions, sql.COUNTER_TRANSACTIONS)])
def test_matches_reference_sql(spark, job, query, folder):
    root = f"{data_root()}/{folder}"
    assert_same(job(spark, root), root, query)


def test_loaded_counter_transactions_balance_and_are_not_written_again(spark, sf001, scratch_dir):
    found = audit.counter_transactions(spark, sf001, messages_path=f"{scratch_dir}/messages")
    countered = {row.countered_id: row.event_id for row in found.collect()}
    assert countered and len(set(countered.values())) == len(countered)
    t = Tables(spark, sf001)
    latest = F.lit(t.latest_load()).cast("timestamp_ntz")
    messages = spark.read.parquet(f"{scratch_dir}/messages").select(
        F.lit("corrections").alias("file_name"), F.monotonically_increasing_id().cast("int").alias("line_no"),
        F.col("record_value").alias("raw_payload"), latest.alias("loaded_at"))
    t.raw.unionByName(messages.select(*[F.col(c).cast(t.raw.schema[c].dataType) for c in t.raw.columns])).write.parquet(
        f"{scratch_dir}/tables/wallet_raw")
    t.blocked.write.parquet(f"{scratch_dir}/tables/blocked_event_ids")
    after = Tables(spark, f"{scratch_dir}/tables")
    ids = [*countered, *countered.values()]
    sums = ledger_entries(after.valid()).where(F.col("transaction_id").isin(ids)).groupBy("account_id").agg(
        F.sum("amount").alias("left"), F.count("*").alias("n")).collect()
    assert sum(row.n for row in sums) == len(ids)
    assert all(row.left == 0 for row in sums)
    assert audit.counter_transactions(spark, f"{scratch_dir}/tables").count() == 0
