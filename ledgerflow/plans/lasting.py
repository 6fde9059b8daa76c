"""A ledger that lasts between runs, and the jobs that build on it.

The store keeps the raw rows with the log of loaded files, the typed rows of each
load, and the published tables. A run takes in new files only, parses only their
rows and ranks only the ids that they bring. The tables keep their names: a reader gets the last complete set, until
the next one is complete.
"""

from __future__ import annotations

import uuid
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import total
from ledgerflow.operators.journal import COLUMNS, journal
from ledgerflow.operators.parse import write_parsed
from ledgerflow.operators.silver import silver_transactions
from ledgerflow.plans.context import Tables
from ledgerflow.plans.refresh import publish, refresh_tables
from ledgerflow.plans.streams import run_twice
from ledgerflow.session import configure, new_run_dir
from ledgerflow.sources.landing import landing_day
from ledgerflow.sources.raw_store import LOG, RAW, RawStore
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topic import encode_events
from ledgerflow.sources.warehouse import Warehouse, committed_folders, file_system
from ledgerflow.streaming.file_ingest import ingest_landing
from ledgerflow.streaming.topic_landing import land_records

#: Messages in one landing file of a batch of requests.
FILE_MESSAGES = 10_000

#: Beside the published tables: the loads and the blocked ids that they were made from.
BASIS = "_basis"

RUNS = ("run_date DATE, files_loaded BIGINT, rows_appended BIGINT, raw_rows BIGINT, silver_rows BIGINT, "
        "ledger_rows BIGINT, total_balance DECIMAL(38,2)")


class LedgerStore:
    """Raw rows, typed rows and published tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self.raw = RawStore(spark, f"{self.path}/raw")
        self.warehouse = Warehouse(spark, f"{self.path}/published")

    def typed(self, done: set[str] = frozenset()) -> tuple[DataFrame, list[str]]:
        """The typed rows of all loads but those in ``done``, and the loads' names.
        Loads without them, new or left over from a stopped run, are parsed first."""
        root = f"{self.path}/typed"
        known = {x.rsplit("/", 1)[1].rsplit("-", 1)[0]: x for x in committed_folders(self.spark, root, "load-")}
        for load in self.raw.loads():
            name = load.rsplit("/", 1)[1]
            if name not in known:
                known[name] = f"{root}/{name}-{uuid.uuid4().hex}"
                write_parsed(self.raw.raw([load]), known[name])
        new = sorted(known.keys() - done)
        parts = [f"{known[x]}/outcome=typed" for x in new]
        fs, _ = file_system(self.spark, root)
        there = [x for x in parts if fs.exists(file_system(self.spark, x)[1])]
        if not there:
            return self.spark.createDataFrame([], schemas.TYPED), new
        return self.spark.read.schema(schemas.TYPED).parquet(*there), new

    def refresh(self, blocked: DataFrame, computed_at: datetime) -> None:
        """Publish all tables anew, as they follow from all loads.

        A row's flags depend only on the copies of its id and on the blocked ids.
        So the published typed table is taken over, save for rows of ids in
        new loads and of ids that were blocked or freed since.
        """
        refresh, ids = self.warehouse.new_refresh(), blocked.select("event_id").distinct()
        latest = self.warehouse.latest()
        fs, path = file_system(self.spark, f"{latest or self.path}/{BASIS}")
        if not fs.exists(path):
            typed, loads = self.typed()
            silver = silver_transactions(typed, blocked)
        else:
            basis, old = self.table(BASIS), self.table("silver_transactions")
            done = {x.load for x in basis.where("load IS NOT NULL").collect()}
            new, loads = self.typed(done)
            loads = [*done, *loads]
            before = basis.where("load IS NULL").select("event_id")
            changed = before.exceptAll(ids).unionByName(ids.exceptAll(before))
            # A short hash will do: ids that share one by chance are ranked again for nothing.
            # Stored, the list has a known size, so Spark broadcasts it if it is small.
            touched = self.warehouse.write(refresh, "_touched", new.select("transaction_id").unionByName(
                changed.select(F.col("event_id").alias("transaction_id"))).select(F.hash("transaction_id").alias("_id")).distinct())
            own = F.hash(old["transaction_id"]) == touched["_id"]
            again = old.join(touched, own, "left_semi").select(*schemas.columns(schemas.TYPED)).unionByName(new)
            silver = old.join(touched, own, "left_anti").unionByName(silver_transactions(again, blocked))
        made_from = self.spark.createDataFrame([(x,) for x in loads], "load STRING")
        self.warehouse.write(refresh, BASIS, made_from.unionByName(ids, allowMissingColumns=True).coalesce(1))
        publish(silver, computed_at, self.warehouse, refresh)

    def table(self, name: str) -> DataFrame:
        """A published table, as the last complete run left it."""
        return self.warehouse.read(name)

    def run(self, landing: DataFrame, blocked: DataFrame, loaded_at: datetime) -> tuple:
        """Load the files of ``landing`` that are new and publish all tables anew.

        Returns the files and rows loaded, the rows of the raw table, the typed
        table and the ledger after it, and the ledger's total. A run that fails
        publishes nothing; the next one makes up for it.
        """
        load = self.raw.append(landing, loaded_at)
        self.refresh(blocked, loaded_at)
        ledger = self.table("ledger_entries").agg(F.count(F.lit(1)), total(F.col("amount"))).first()
        return (self.raw.count(LOG, [load]), self.raw.count(RAW, [load]), self.raw.count(RAW),
                self.table("silver_transactions").count(), *ledger)


def successive_daily_runs(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """The daily batch, day after day: one row for each run.

    There is a run for each landing day with new files. It sees the files of that
    day and earlier, and those in no day folder, and loads them at midnight after
    it. A store that is new starts with the stored raw table and ingestion log; one
    that has lasted since an earlier call goes on from where it was.
    """
    t = Tables(spark, root)
    store = LedgerStore(spark, store_path or new_run_dir(t.spark, "ledger_store"))
    if not store.raw.loads():
        store.raw.adopt(t.raw, t.table("ingestion_log"))
    landing = t.table("landing_files")
    day = landing_day(F.col("object_key"))
    days = store.raw.eligible(landing).select(day.alias("day")).where("day IS NOT NULL").distinct().orderBy("day")
    runs = []
    for (date,) in days.collect():
        seen = landing.where(day.isNull() | (day <= F.lit(date)))
        runs.append((date, *store.run(seen, t.blocked, datetime.combine(date, time()) + timedelta(days=1))))
    return t.spark.createDataFrame(runs, RUNS)


def append_only_journal(spark: SparkSession, root: str, journal_path: str | None = None) -> DataFrame:
    """The journal of all changes of the ledger, day by day.

    Rows are only ever added, each run's in a folder of their own. A journal that
    exists already gets the days after its last one, from the ids that they bring;
    so book a day when its loads are over.
    """
    t = Tables(spark, root)
    path = journal_path or new_run_dir(t.spark, "journal")
    typed, booked = t.typed(), read_journal(t.spark, path)
    last = booked.agg(F.max("booked_on")).first()[0]
    if last is None:
        rows = journal(typed, t.blocked)
    else:
        ids = typed.where(F.to_date("loaded_at") > F.lit(last)).select(F.col("transaction_id").alias("_id")).distinct()
        touched = typed.join(ids, typed["transaction_id"].eqNullSafe(ids["_id"]), "left_semi")
        rows = journal(touched, t.blocked).where(F.col("booked_on") > F.lit(last))
    rows.write.parquet(f"{path}/booked-{uuid.uuid4().hex}")
    return read_journal(t.spark, path)


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """All rows booked so far."""
    ddl = ("booked_on DATE, transaction_id STRING, entry_kind STRING, account_id STRING, amount DECIMAL(18,2), "
           "direction STRING, transfer_id STRING, event_time TIMESTAMP_NTZ")
    folders = committed_folders(spark, path, "booked-")
    rows = spark.read.schema(ddl).parquet(*folders) if folders else spark.createDataFrame([], ddl)
    return rows.select(*COLUMNS)


def requests_to_balances(spark: SparkSession, root: str) -> DataFrame:
    """Transaction requests taken the whole way to daily balances, in one run.

    Each stage works on what the one before has committed: messages, landing files,
    raw rows with their log, typed table and marts.
    """
    configure(spark)
    run = new_run_dir(spark, "requests")
    requests = read_table(spark, root, "wallet_requests")
    at = requests.agg(F.coalesce(F.max("requested_at"), F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"))).first()[0]
    encode_events(requests).select(
        F.spark_partition_id().alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        "record_key", "record_value", F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz").alias("record_ts"),
    ).write.parquet(f"{run}/messages")
    messages = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(f"{run}/messages")
    run_twice(lambda: land_records(messages, f"{run}/bucket", f"{run}/landing", max_records=FILE_MESSAGES))
    run_twice(lambda: ingest_landing(spark, f"{run}/bucket", f"{run}/store", f"{run}/ingest", suffix=".txt"))
    warehouse = Warehouse(spark, f"{run}/published")
    refresh_tables(spark, RawStore(spark, f"{run}/store").raw(), read_table(spark, root, "blocked_event_ids"), at, warehouse)
    return warehouse.read("balance_snapshots").select("account_id", "snapshot_date", "end_of_day_balance")
