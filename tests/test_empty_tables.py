"""Jobs over tables with no rows return empty results (or zero counts)."""

from __future__ import annotations

import os

import pytest

from ledgerflow.plans import ingestion, marts, quality, refresh, reporting
from ledgerflow.sources.tables import SOURCE_SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, ddl in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(os.path.join(root, name))
    return root


@pytest.mark.parametrize("job", [
    marts.silver_transactions, marts.ledger_entries, marts.balance_snapshots,
    marts.transfer_reconciliation, marts.daily_summary, quality.refund_linkage,
    quality.negative_balance_intraday, reporting.dense_daily_balances,
    reporting.transfer_network_components, ingestion.incremental_ingest,
    refresh.incremental_snapshots,
], ids=lambda j: j.__name__)
def test_no_rows(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0


def test_zero_counts(spark, empty_root):
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, empty_root).collect()}
    assert counts and set(counts.values()) == {0}
    tests = {r.test_name: r.status for r in quality.data_quality_tests(spark, empty_root).collect()}
    assert set(tests.values()) == {"PASS"}
