"""Shared inputs of the jobs: the stored tables under one root and the
derived frames every mart starts from."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.clock import wall_clock
from ledgerflow.operators.ledger import ledger_entries
from ledgerflow.operators.parse import write_parsed
from ledgerflow.operators.silver import silver_transactions, valid_only
from ledgerflow.session import configure, new_run_dir
from ledgerflow.sources.tables import read_table

# Point in time the balance-as-of job uses when none is given.
DEFAULT_AS_OF = "2026-03-01 00:00:00"
# How far before the latest load the version-comparing jobs cut the raw table.
DEFAULT_CUTOFF_LAG = timedelta(days=7)


class Tables:
    """Lazy access to the tables under ``root`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root
        self._typed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw(self) -> DataFrame:
        """The raw table."""
        return self.table("wallet_raw")

    @property
    def blocked(self) -> DataFrame:
        return self.table("blocked_event_ids")

    def typed(self, raw: DataFrame | None = None) -> DataFrame:
        """Typed rows of ``raw`` (the whole raw table by default).

        The payloads are parsed once and stored in a fresh run folder; every
        later use (ranking reads the rows and a bucket count) scans that
        columnar copy instead of parsing the JSON again.
        """
        if raw is not None:
            return write_parsed(raw, f"{new_run_dir(self.spark, 'parsed')}/parsed")[0]
        if self._typed is None:
            self._typed = write_parsed(self.raw, f"{new_run_dir(self.spark, 'parsed')}/parsed")[0]
        return self._typed

    def silver(self, raw: DataFrame | None = None) -> DataFrame:
        return silver_transactions(self.typed(raw), self.blocked)

    def valid(self, raw: DataFrame | None = None) -> DataFrame:
        return valid_only(self.silver(raw))

    def ledger(self, raw: DataFrame | None = None) -> DataFrame:
        return ledger_entries(self.valid(raw))

    def ledger_before(self, cutoff: datetime) -> DataFrame:
        """The ledger of the rows loaded before ``cutoff``, from the same stored parse."""
        typed = self.typed().where(F.col("loaded_at") < wall_clock(cutoff))
        return ledger_entries(valid_only(silver_transactions(typed, self.blocked)))

    def stored_parse(self, purpose: str) -> tuple[DataFrame, DataFrame]:
        """Parse the raw table once into a fresh run folder; (typed, rejects)."""
        return write_parsed(self.raw, f"{new_run_dir(self.spark, purpose)}/parsed")

    def stored_silver(self, purpose: str) -> tuple[DataFrame, DataFrame]:
        """The typed table written once to a fresh run folder, for jobs that
        read it more than once; (silver, rejects), both read back."""
        run = new_run_dir(self.spark, purpose)
        typed, rejects = write_parsed(self.raw, f"{run}/parsed")
        silver = silver_transactions(typed, self.blocked)
        silver.write.parquet(f"{run}/silver_transactions")
        return self.spark.read.parquet(f"{run}/silver_transactions"), rejects

    def latest_load(self) -> datetime | None:
        """Latest ``loaded_at`` of the raw table (one aggregate row)."""
        return self.table("wallet_raw").agg(F.max("loaded_at")).first()[0]

    def default_computed_at(self) -> datetime:
        """Run time of a refresh when none is given: the latest load, so that
        a rerun over unchanged input writes identical tables."""
        latest = self.latest_load()
        return latest if latest is not None else datetime(1970, 1, 1)

    def default_cutoff(self) -> datetime:
        """Load-time cutoff splitting raw into an older and a newer version."""
        return self.default_computed_at() - DEFAULT_CUTOFF_LAG
