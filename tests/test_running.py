"""Running sums over heavy keys equal plain windows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators import running
from ledgerflow.operators.ranking import rank_occurrences


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: half of them under one key, a third under NULL, some without time or value."""
    draw = random.Random(5)
    start = datetime(2026, 3, 1)
    data = []
    for n in range(600):
        at = start + timedelta(minutes=draw.randrange(600)) if draw.random() > 0.1 else None
        loaded = start + timedelta(days=1, minutes=draw.randrange(600))
        key = draw.choice(["hot", "hot", "hot", None, None, f"k{n % 40}"])
        data.append((key, at, loaded, "f", n, draw.choice([None, 1, -2, 5])))
    return spark.createDataFrame(
        data, "transaction_id STRING, transaction_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, file_name STRING, "
              "line_no BIGINT, value BIGINT").repartition(7).cache()


@pytest.fixture()
def all_heavy(monkeypatch):
    monkeypatch.setattr(running, "SAMPLED", 1)
    monkeypatch.setattr(running, "HEAVY_ROWS", 50)


def test_sums_carry_over_slices(rows, all_heavy):
    heavy = running.heavy_keys(rows, ["transaction_id"])
    assert {r[0] for r in heavy.collect()} == {"hot", None}
    order = [F.col("transaction_at").asc_nulls_last(), F.col("line_no")]
    found = running.accumulate(
        rows, ["transaction_id"], order, running.hours(F.col("transaction_at")),
        {"so_far": F.col("value")}, {"all": F.col("value")}, heavy)
    key = Window.partitionBy("transaction_id")
    plain = rows.withColumns({
        "so_far": F.sum("value").over(key.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)),
        "all": F.sum("value").over(key)})
    assert found.columns == plain.columns
    assert found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0


def test_ranks_of_heavy_ids(rows, all_heavy):
    ranked = rank_occurrences(rows)
    order = [F.col(c).asc_nulls_last() for c in ("transaction_at", "loaded_at", "file_name", "line_no")]
    plain = rows.withColumns({
        "occurrence_rank": F.row_number().over(Window.partitionBy("transaction_id").orderBy(*order)).cast("bigint"),
        "total_occurrences": F.count(F.lit(1)).over(Window.partitionBy("transaction_id"))})
    assert ranked.exceptAll(plain).count() == plain.exceptAll(ranked).count() == 0


def test_ordinary_keys_are_not_cut(rows):
    assert running.heavy_keys(rows, ["transaction_id"]) is None
