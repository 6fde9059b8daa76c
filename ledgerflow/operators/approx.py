"""Approximate aggregates for dashboards over large ledgers.

Each uses a mergeable sketch, so the work is a map-side partial aggregate and
a merge of small per-partition states: theta sketches for distinct counts,
Greenwald-Khanna summaries for quantiles, and exact per-key counts with a
share threshold for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import TOTAL

# Base-2 logarithm of the ids a distinct-count sketch keeps. Up to so many it
# counts exactly; beyond, its standard error is below 1%.
DISTINCT_LOG_SIZE = 14
# Quantile sketch accuracy: relative rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_active_customers(valid: DataFrame) -> DataFrame:
    """Estimated distinct customers per event day (within a few percent)."""
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy(F.to_date("transaction_at").alias("report_date"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", DISTINCT_LOG_SIZE)).cast("bigint")
             .alias("active_customers"))
    )


def approx_balance_quantiles(snapshots: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of end-of-day balances per
    day; the account count is exact.

    The sketch works in doubles, which cannot hold every cent of a large
    balance, so each sketch answer is snapped to the smallest stored balance at
    or above it: a second pass that joins one row per day (bounded by the
    calendar) and takes a grouped minimum.
    """
    dated = snapshots.where(F.col("snapshot_date").isNotNull())
    as_double = F.col("end_of_day_balance").cast("double")
    sketch = dated.groupBy("snapshot_date").agg(
        F.percentile_approx(as_double, list(QUANTILES), QUANTILE_ACCURACY).alias("_q")
    )
    joined = dated.join(sketch, "snapshot_date")

    def snap(i: int):
        return F.min(F.when(as_double >= F.col("_q")[i], F.col("end_of_day_balance")))

    return joined.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        *[snap(i).cast(TOTAL).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def heavy_accounts(valid: DataFrame, share: float = 0.0075) -> DataFrame:
    """Accounts holding at least ``share`` of the valid rows, with their counts.

    Counting per account is a partial aggregate per partition (one row per
    account and partition) merged by key, so even an account with a large
    share of all rows costs one counter per partition. The threshold sits
    between the 0.5% an account must exceed to be listed and the 1% at which
    it must be; counts are exact, so the estimate error is zero.
    """
    rows = valid.where(F.col("account_id").isNotNull())
    counts = rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_rows"))
    n = rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= n * F.lit(share)).select(
        "account_id", F.col("est_rows").cast("bigint")
    )
