"""Loading landing files once each: file-stream ingest and the raw store.

The landing files are written by the tests, with made-up events.
"""

from __future__ import annotations

import json
import os
import shutil
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources.landing import scan_landing_table
from ledgerflow.sources.raw_store import MalformedInput, RawStore
from ledgerflow.streaming.file_ingest import ingest_landing

FOLDER = "topics/wallet-transactions/year=2026/month=03/day=01"


def line(eid: str) -> str:
    return json.dumps({"event_id": eid, "account_id": "A1", "customer_id": "C1",
                       "txn_type": "TOPUP", "amount": 5.0, "direction": "CREDIT",
                       "event_time": "2026-03-01T09:00:00Z"})


def put(root: str, name: str, lines: list[str], crlf: bool = False) -> str:
    path = os.path.join(root, FOLDER, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8") as f:
        f.write(end.join(lines) + end)
    return path


def run(spark, landing, store, checkpoint):
    query = ingest_landing(spark, landing, store, checkpoint)
    query.awaitTermination()
    assert query.exception() is None
    raw = RawStore(spark, store)
    return raw


def test_file_stream_loads_each_file_once(spark, scratch_dir):
    landing, store, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "store", "ckpt"))
    put(landing, "wallet-transactions+0+1.json", [line("a"), "", line("b")], crlf=True)
    put(landing, "wallet-transactions+0+2.json", [line("c"), '{"event_id": "d", "amo'])
    put(landing, "wallet-transactions+0+3.json.tmp", [line("x")])
    raw = run(spark, landing, store, ckpt)
    rows = sorted((r.file_name, r.line_no, json.loads(r.raw_payload)["event_id"])
                  for r in raw.raw().collect())
    assert rows == [(f"{FOLDER}/wallet-transactions+0+1.json", 1, "a"),
                    (f"{FOLDER}/wallet-transactions+0+1.json", 2, "b"),
                    (f"{FOLDER}/wallet-transactions+0+2.json", 1, "c")]
    assert [r.line_no for r in raw.quarantined().collect()] == [2]
    assert raw.log().count() == 2

    # Rerun: nothing new. Rewrite a loaded file: ignored. Copy under a new name: loaded.
    run(spark, landing, store, ckpt)
    assert raw.raw().count() == 3
    first = put(landing, "wallet-transactions+0+1.json", [line("z")])
    shutil.copy(first, os.path.join(landing, FOLDER, "wallet-transactions+0+1.copy.json"))
    # A new file whose modification time is weeks old still loads.
    old = put(landing, "wallet-transactions+0+9.json", [line("old")])
    weeks_ago = time.time() - 40 * 86400
    os.utime(old, (weeks_ago, weeks_ago))
    run(spark, landing, store, ckpt)
    ids = sorted(json.loads(r.raw_payload)["event_id"] for r in raw.raw().collect())
    assert ids == ["a", "b", "c", "old", "z"]
    assert raw.log().count() == 4


def test_many_files_load_in_one_batch_and_are_read_once(spark, scratch_dir):
    landing, store, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "store", "ckpt"))
    for k in range(1100):
        put(landing, f"wallet-transactions+0+{k}.json", [line(str(k))])
    query = ingest_landing(spark, landing, store, ckpt)
    query.awaitTermination()
    assert [x.numInputRows for x in query.recentProgress if x.numInputRows] == [1100]
    raw = RawStore(spark, store)
    assert raw.raw().count() == raw.log().count() == 1100


def landing_table(spark, files: dict[str, str]):
    rows = [(k, v, len(v.encode()), datetime(2026, 3, 1)) for k, v in files.items()]
    return spark.createDataFrame(
        rows, "object_key STRING, body STRING, size_bytes BIGINT, last_modified TIMESTAMP_NTZ")


def test_store_load_is_idempotent_and_logs_every_file(spark, scratch_dir):
    landing = landing_table(spark, {
        f"{FOLDER}/wallet-transactions+0+1.json": line("a") + "\n" + line("b") + "\n",
        f"{FOLDER}/wallet-transactions+0+2.json": "",
        f"{FOLDER}/wallet-transactions+0+3.json": "not json\n",
        "topics/other-topic/year=2026/month=03/day=01/other-topic+0+1.json": line("q") + "\n",
    })
    store = RawStore(spark, os.path.join(scratch_dir, "store"))
    added = store.load(landing, datetime(2026, 3, 2))
    assert added.count() == 2
    assert store.log().count() == 3
    assert store.quarantined().count() == 1
    assert store.load(landing, datetime(2026, 3, 3)).count() == 0
    assert store.log().count() == 3


def test_strict_load_refuses_malformed_input(spark, scratch_dir):
    landing = landing_table(spark, {f"{FOLDER}/wallet-transactions+0+1.json": line("a") + "\n{\n"})
    store = RawStore(spark, os.path.join(scratch_dir, "store"))
    with pytest.raises(MalformedInput):
        store.load(landing, datetime(2026, 3, 2), on_error="fail")
    assert store.raw().count() == 0 and store.log().count() == 0


def test_stopped_load_commits_nothing(spark, scratch_dir):
    key = f"{FOLDER}/wallet-transactions+0+1.json"
    landing = landing_table(spark, {key: line("a") + "\n", f"{FOLDER}/wallet-transactions+0+2.json":
                                    line("b") + "\n"})
    store = RawStore(spark, os.path.join(scratch_dir, "store"))
    with pytest.raises(Exception):
        store.load(landing.withColumn("body", F.raise_error(F.lit("stopped")).cast("string")), datetime(2026, 3, 2))
    # Made up for the test: a load whose files are partly visible, without the marker.
    landing.selectExpr("object_key AS file_name", "1L AS line_no", "body AS raw_payload", "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS loaded_at",
                       "'raw' AS record_kind").write.partitionBy("record_kind").parquet(f"{store.path}/load-part")
    os.remove(f"{store.path}/load-part/_SUCCESS")
    assert store.raw().count() == 0 and store.log().count() == 0
    store.load(landing, datetime(2026, 3, 2))
    assert store.raw().where(F.col("file_name") == key).count() == 1
    assert store.log().count() == 2


def test_loads_at_the_same_time_return_their_own_rows(spark, scratch_dir):
    first = landing_table(spark, {f"{FOLDER}/wallet-transactions+0+1.json": line("a") + "\n"})
    second = landing_table(spark, {f"{FOLDER}/wallet-transactions+0+2.json": line("b") + "\n"})
    at = datetime(2026, 3, 2)
    path = os.path.join(scratch_dir, "store")
    assert RawStore(spark, path).load(first, at).count() == 1
    assert RawStore(spark, path).load(first, at).count() == 0
    assert RawStore(spark, path).load(first.union(second), at).count() == 1
    assert RawStore(spark, path).raw().count() == 2


def test_one_carriage_return_is_removed(spark):
    landing = landing_table(spark, {f"{FOLDER}/wallet-transactions+0+1.json": "a\r\nb\r\r\n\r\n"})
    assert [r.line for r in scan_landing_table(landing).collect()] == ["a", "b\r"]
