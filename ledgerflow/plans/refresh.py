"""Refresh jobs: rebuild all derived tables, run the scheduled batch, compare
ledger versions and update balances incrementally."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.clock import wall_clock
from ledgerflow.operators import checks as C
from ledgerflow.operators import ledger as L
from ledgerflow.operators import reconcile as R
from ledgerflow.operators import reports
from ledgerflow.operators.parse import write_parsed
from ledgerflow.operators.silver import silver_transactions as build_silver
from ledgerflow.operators.silver import mark_blocked, valid_only
from ledgerflow.plans.context import Tables
from ledgerflow.plans.ingestion import default_load_time
from ledgerflow.session import new_run_dir
from ledgerflow.sources.raw_store import RawStore
from ledgerflow.sources.tables import materialize
from ledgerflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MART_NAMES = ["silver_transactions", "ledger_entries", "balance_snapshots",
              "transfer_reconciliation", "daily_summary"]


def refresh_tables(spark: SparkSession, raw: DataFrame, blocked: DataFrame,
                   computed_at: datetime, warehouse: Warehouse) -> tuple[str, DataFrame]:
    """Write the typed table and the four marts from ``raw`` into a new
    refresh folder and publish it. The payloads are parsed once into ``_parsed``
    (typed and rejected rows, split by outcome), which the typed table is ranked from."""
    refresh = warehouse.new_refresh()
    typed, _ = write_parsed(raw, f"{refresh}/_parsed")
    return refresh, publish(build_silver(typed, blocked), computed_at, warehouse, refresh)


def publish(silver: DataFrame, computed_at: datetime, warehouse: Warehouse, refresh: str) -> DataFrame:
    """Write the typed table ``silver`` and the four marts built from it, and publish
    them together; one row per table with its row count."""
    silver = warehouse.write(refresh, "silver_transactions", silver)
    valid = valid_only(silver)
    ledger = warehouse.write(refresh, "ledger_entries", L.ledger_entries(valid))
    warehouse.write(refresh, "balance_snapshots", L.balance_snapshots(ledger, computed_at))
    warehouse.write(refresh, "transfer_reconciliation",
                    R.reconcile_transfers(R.transfer_legs(valid)))
    warehouse.write(refresh, "daily_summary", reports.daily_summary(valid))
    counts = [
        silver.sparkSession.read.parquet(f"{refresh}/{name}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        for name in MART_NAMES
    ]
    return warehouse.commit(refresh, reduce(DataFrame.unionByName, counts))


def full_refresh(spark: SparkSession, root: str, computed_at: datetime | None = None,
                 warehouse_path: str | None = None) -> DataFrame:
    """Rebuild the typed table and the four marts from the whole raw table;
    one row per written table with its row count.

    The tables are published under ``warehouse_path``, by default a folder of the
    session's warehouse, where they take the place of the last refresh's at once."""
    t = Tables(spark, root)
    at = computed_at or t.default_computed_at()
    path = warehouse_path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgerflow-marts"
    _, summary = refresh_tables(t.spark, t.raw, t.blocked, at, Warehouse(t.spark, path))
    return summary


def daily_batch_run(spark: SparkSession, root: str, run_time: datetime | None = None) -> DataFrame:
    """Scheduled run: ingest new landing files, refresh every derived table
    over raw including them, then run the column tests. A failed step stops
    the later ones, which report SKIPPED."""
    t = Tables(spark, root)
    landing = t.table("landing_files")
    at = run_time or default_load_time(landing)
    run = new_run_dir(t.spark, "daily_batch")
    steps: list[tuple[str, str, int]] = []
    appended = None
    try:
        store = RawStore(t.spark, f"{run}/raw_store", seed_log=t.table("ingestion_log"))
        appended = store.load(landing, at)
        steps.append(("ingest", "SUCCESS", appended.count()))
    except Exception:
        log.exception("ingest failed")
        steps.append(("ingest", "FAILED", 0))
    refresh = None
    if steps[-1][1] == "SUCCESS":
        try:
            warehouse = Warehouse(t.spark, f"{run}/warehouse")
            raw = t.raw.unionByName(appended)
            refresh, _ = refresh_tables(t.spark, raw, t.blocked, at, warehouse)
            written = warehouse.read("silver_transactions", refresh).count()
            steps.append(("refresh", "SUCCESS", written))
        except Exception:
            log.exception("refresh failed")
            steps.append(("refresh", "FAILED", 0))
    else:
        steps.append(("refresh", "SKIPPED", 0))
    if steps[-1][1] == "SUCCESS":
        try:
            tests = C.column_tests(
                warehouse.read("silver_transactions", refresh),
                warehouse.read("transfer_reconciliation", refresh),
            )
            failing = tests.where(F.col("status") == "FAIL").count()
            steps.append(("tests", "SUCCESS", failing))
        except Exception:
            log.exception("tests failed")
            steps.append(("tests", "FAILED", 0))
    else:
        steps.append(("tests", "SKIPPED", 0))
    return t.spark.createDataFrame(steps, "step STRING, status STRING, rows BIGINT")


def _versions(t: Tables, cutoff: datetime | None) -> DataFrame:
    """Balances of the rows loaded before ``cutoff`` beside those of all rows."""
    at = t.default_computed_at()
    before = t.ledger_before(cutoff or t.default_cutoff())
    return _compare_snapshots(L.balance_snapshots(before, at), L.balance_snapshots(t.ledger(), at))


def late_event_restatement(spark: SparkSession, root: str,
                           cutoff: datetime | None = None) -> DataFrame:
    """Balances that changed once the rows loaded at or after ``cutoff`` were
    added: late rows land on their event date and restate later days."""
    compared = _versions(Tables(spark, root), cutoff)
    return compared.where(~F.col("_same")).select(
        "account_id", "snapshot_date", F.col("_before").alias("before_balance"),
        F.col("_after").alias("after_balance"),
    )


def snapshot_replay(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    """Stored snapshots (raw loaded before ``cutoff``) against a replay of the
    whole ledger, row by row."""
    compared = _versions(Tables(spark, root), cutoff)
    return compared.select(
        "account_id", "snapshot_date", F.col("_before").alias("stored_balance"),
        F.col("_after").alias("replayed_balance"), F.col("_same").alias("matches"),
    )


def _compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.select(F.col("account_id").alias("_ba"), F.col("snapshot_date").alias("_bd"),
                      F.col("end_of_day_balance").alias("_before"), F.lit(True).alias("_in_b"))
    a = after.select(F.col("account_id").alias("_aa"), F.col("snapshot_date").alias("_ad"),
                     F.col("end_of_day_balance").alias("_after"), F.lit(True).alias("_in_a"))
    joined = b.join(a, (b["_ba"] == a["_aa"]) & b["_bd"].eqNullSafe(a["_ad"]), "full")
    return joined.select(
        F.coalesce("_ba", "_aa").alias("account_id"),
        F.when(F.col("_in_b").isNotNull(), F.col("_bd")).otherwise(F.col("_ad"))
        .alias("snapshot_date"),
        "_before", "_after", F.col("_before").eqNullSafe(F.col("_after")).alias("_same"),
    )


def ledger_immutability(spark: SparkSession, root: str,
                        cutoff: datetime | None = None) -> DataFrame:
    """Entries of the older ledger version (raw before ``cutoff``) with no
    identical entry in the newer one, as CHANGED or REMOVED."""
    t = Tables(spark, root)
    old = t.ledger_before(cutoff or t.default_cutoff())
    new = t.ledger()
    return _label_changes(old.exceptAll(new), new)


def _label_changes(gone: DataFrame, new: DataFrame) -> DataFrame:
    """CHANGED when the newer ledger still has an entry with the same id."""
    ids = new.select(F.col("entry_id").alias("_new_id"), F.lit(True).alias("_present")).distinct()
    joined = gone.join(ids, gone["entry_id"].eqNullSafe(ids["_new_id"]), "left")
    return joined.select(
        *schemas.columns(schemas.LEDGER),
        F.when(F.col("_present").isNotNull(), F.lit("CHANGED")).otherwise(F.lit("REMOVED"))
        .alias("change"),
    )


def incremental_snapshots(spark: SparkSession, root: str, cutoff: datetime | None = None,
                          computed_at: datetime | None = None,
                          published: Warehouse | None = None) -> DataFrame:
    """Daily balances after new raw rows, without rebuilding untouched accounts.

    Starts from the ``published`` tables of a refresh over the rows loaded before
    ``cutoff``; without them, from a typed table and balances made here. Only
    ids that appear among the new rows can change validity, and the ranking
    of an id depends only on its own copies, so the typed rows of those ids
    (stored copies plus new ones) are re-flagged. Blocked ids never count and are
    left out. Every account holding a copy of such an id, before or after, is restated
    from its full new history; all other accounts keep their stored snapshots.
    """
    t = Tables(spark, root)
    x = wall_clock(cutoff or t.default_cutoff())
    at = computed_at or t.default_computed_at()
    if published is None:
        typed = t.typed()
        old_silver = materialize(t.spark, build_silver(typed.where(F.col("loaded_at") < x), t.blocked), "old_silver")
        old_snapshots = L.balance_snapshots(L.ledger_entries(valid_only(old_silver)), at)
        new_typed = typed.where(F.col("loaded_at") >= x)
    else:
        old_silver, old_snapshots = (published.read(n) for n in ("silver_transactions", "balance_snapshots"))
        new_typed = t.typed(t.raw.where(F.col("loaded_at") >= x))
    new_typed = mark_blocked(new_typed, t.blocked).where(~F.col("_blocked")).drop("_blocked")
    touched = new_typed.select(F.col("transaction_id").alias("_tid")).distinct()

    def match(df: DataFrame, how: str) -> DataFrame:
        return df.join(touched, df["transaction_id"].eqNullSafe(touched["_tid"]), how)

    again = match(old_silver, "left_semi")
    rerun = materialize(t.spark, valid_only(build_silver(
        again.select(*schemas.columns(schemas.TYPED)).unionByName(new_typed), t.blocked)), "flagged_again")
    accounts = again.where("is_valid").select("account_id").unionByName(rerun.select("account_id")).distinct()
    valid_now = valid_only(match(old_silver, "left_anti")).unionByName(rerun)
    restated = L.balance_snapshots(
        L.ledger_entries(valid_now.join(accounts, "account_id", "left_semi")), at)
    kept = old_snapshots.join(accounts, "account_id", "left_anti")
    return kept.unionByName(restated).select(*schemas.columns(schemas.SNAPSHOTS))
