"""Running sums that stay small per task when one key is very large.

A running sum per key is a window partitioned by the key, so every row of a
key lands in one task. Here the rows of a key are cut into time buckets that
agree with the sort order (NULL times last): a window runs within each bucket,
and a table of bucket sums (one row per key and bucket, combined map-side)
gives each bucket the total of the buckets before it. Only that small table
is partitioned by the key alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FAR_FUTURE = "9999-12-31 23:59:59"

#: A key with more rows than this is cut into slices; one row in SAMPLED tells which.
#: So there is at most one such key for each HEAVY_ROWS rows.
HEAVY_ROWS = 1_000_000
SAMPLED = 1_000


def hours(time: Column) -> list[Column]:
    """Slices of rows ordered by ``time`` with NULL times last: one an hour."""
    far = F.lit(_FAR_FUTURE).cast("timestamp_ntz")
    return [time.isNull(), F.coalesce(F.date_trunc("hour", time).cast("timestamp_ntz"), far)]


def heavy_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """The keys that hold too many rows for one task, or None. This only
    decides how the rows are dealt out, so a sample will do."""
    found = df.sample(1 / SAMPLED, seed=0).groupBy(*keys).count().where(
        F.col("count") > HEAVY_ROWS // SAMPLED).select(*keys)
    rows = found.collect()
    return df.sparkSession.createDataFrame(rows, found.schema) if rows else None


def _matching(left: DataFrame, right: DataFrame, names: list[str], prefix: str) -> Column:
    return reduce(Column.__and__, [left[n].eqNullSafe(right[prefix + n]) for n in names])


def accumulate(df: DataFrame, keys: list[str], order: list[Column], slices: list[Column],
               running: dict[str, Column], totals: dict[str, Column] | None = None,
               heavy: DataFrame | None = None) -> DataFrame:
    """``df`` plus running sums and whole sums for each value of ``keys``.

    ``running`` and ``totals`` name the new columns and what they add up. The
    rows of a key are ordered by ``order``, and NULL keys form one group. NULL
    values are skipped; a sum is NULL while it has none.

    The rows are shuffled once, by key. Only the rows of ``heavy`` keys (see
    :func:`heavy_keys`) are dealt out by ``slices`` too, expressions that agree
    with the order; a table with one row for each of their slices carries the
    sums on from slice to slice.
    """
    totals = totals or {}
    cuts = [f"_slice_{k}" for k in range(len(slices))]
    rows, parts = df, list(keys)
    if heavy is not None:
        marks = heavy.select(*[F.col(k).alias(f"_h_{k}") for k in keys], F.lit(True).alias("_heavy"))
        rows = df.join(F.broadcast(marks), _matching(df, marks, keys, "_h_"), "left").drop(
            *[f"_h_{k}" for k in keys])
        rows = rows.withColumns({c: F.when(F.col("_heavy"), x) for c, x in zip(cuts, slices, strict=True)})
        parts += cuts
    whole = Window.partitionBy(*parts)
    so_far = whole.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumns({n: F.sum(x).over(so_far) for n, x in running.items()}
                           | {n: F.sum(x).over(whole) for n, x in totals.items()})
    if heavy is None:
        return out
    names = [*running, *totals]
    sums = rows.where("_heavy").groupBy(*parts).agg(
        *[F.sum(x).alias(f"_sum_{n}") for n, x in (running | totals).items()])
    of_key = Window.partitionBy(*keys)
    earlier = of_key.orderBy(*cuts).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        *[F.col(c).alias(f"_c_{c}") for c in parts],
        *[F.sum(f"_sum_{n}").over(earlier if n in running else of_key).alias(f"_carried_{n}") for n in names])
    joined = out.join(carried, _matching(out, carried, parts, "_c_"), "left")
    added = {
        n: F.coalesce(F.col(n) + F.col(f"_carried_{n}"), F.col(n), F.col(f"_carried_{n}")) for n in running
    } | {n: F.when(F.col("_heavy"), F.col(f"_carried_{n}")).otherwise(F.col(n)) for n in totals}
    return joined.withColumns(added).select(*df.columns, *names)


def running_sum(df: DataFrame, keys: list[str], time_col: str, order: list[Column],
                value: str, out: str, unit: str = "hour") -> DataFrame:
    """``df`` plus ``out``: the running sum of ``value`` per ``keys`` in the
    order (``time_col`` ascending with NULLs last, then ``order``), rows frame,
    NULL values skipped (NULL while nothing has been summed).

    ``unit`` is the bucket width (a ``date_trunc`` unit); it bounds one window
    to the rows of one key within one bucket. Key values must not be NULL.
    """
    bucket_cols = ["_rs_tnull", "_rs_bucket"]
    rows = df.withColumns({
        "_rs_tnull": F.col(time_col).isNull(),
        "_rs_bucket": F.coalesce(
            F.date_trunc(unit, F.col(time_col)).cast("timestamp_ntz"),
            F.lit(_FAR_FUTURE).cast("timestamp_ntz"),
        ),
    })
    within = (
        Window.partitionBy(*keys, *bucket_cols)
        .orderBy(F.col(time_col).asc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = rows.withColumn("_rs_within", F.sum(value).over(within))
    earlier = (
        Window.partitionBy(*keys).orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (
        rows.groupBy(*keys, *bucket_cols).agg(F.sum(value).alias("_rs_sum"))
        .withColumn("_rs_before", F.sum("_rs_sum").over(earlier))
        .drop("_rs_sum")
    )
    joined = running.join(sums, [*keys, *bucket_cols])
    both_null = F.col("_rs_before").isNull() & F.col("_rs_within").isNull()
    combined = F.when(~both_null, F.coalesce(F.col("_rs_before"), F.lit(0))
                      + F.coalesce(F.col("_rs_within"), F.lit(0)))
    return joined.withColumn(out, combined).drop(
        *bucket_cols, "_rs_within", "_rs_before")
