"""Exact deduplication of documents by two passes of Bloom filtering.

The first pass builds a filter of the hash positions that were hit at least
twice. A text whose positions are not all in it occurs once for certain, so it
passes straight through; only the others are shuffled and grouped. A falsely
matched text is grouped with nothing, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import BLANKS, chunks
from ledgerflow.sources.tables import materialize, read_table

#: The filter has about this many bits for each document, up to MAX_BITS (128
#: MB). Beyond that it lets more single texts through to the grouping.
BITS_PER_TEXT = 16
SEGMENT_BITS = 1 << 20
MAX_BITS = 1 << 30


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        kept = ~BLANKS[data]
        ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
        packed = memoryview(data[kept])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        sha = [hashlib.sha256(packed[a:b]).digest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.record_batch(
            [rows.column("doc_id"), pa.array(np.diff(points)), pa.array(sha, pa.binary())],
            ["doc_id", "n_points", "sha"],
        )


def _positions(sha: pa.Array, bits: int) -> np.ndarray:
    """Two filter positions for each digest."""
    words = np.frombuffer(b"".join(sha.to_pylist()), np.uint64).reshape(-1, 4)
    return (words[:, :2] % np.uint64(bits)).astype(np.int64)


def _hits(bits: int):
    """First pass: the positions each batch hits once, and those it hits again."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, times = np.unique(_positions(batch.column("sha"), bits), return_counts=True)
            cuts = np.flatnonzero(np.diff(at // SEGMENT_BITS)) + 1
            for part, n in zip(np.split(at, cuts), np.split(times, cuts), strict=True):
                if len(part):
                    inner = (part % SEGMENT_BITS).astype(np.uint32)
                    yield pa.record_batch(
                        [pa.array([int(part[0] // SEGMENT_BITS)]),
                         pa.array([inner.tobytes()]), pa.array([inner[n > 1].tobytes()])],
                        ["segment", "hit", "again"],
                    )

    return hits


def _merge(hits: pa.Table) -> pa.Table:
    """One segment of the filter: the positions that any two texts hit."""
    times = np.zeros(SEGMENT_BITS, np.uint8)
    for name in ("hit", "again"):
        for part in hits.column(name).to_pylist():
            at = np.frombuffer(part, np.uint32)
            times[at] = np.minimum(times[at] + 1, 2)
    packed = np.packbits(times > 1, bitorder="little").tobytes()
    return pa.table({"segment": hits.column("segment")[:1], "bits": pa.array([packed])})


def repeat_filter(digests: DataFrame, bits: int) -> np.ndarray:
    """Bits of the positions that at least two rows of ``digests`` hit."""
    merged = (
        digests.select("sha")
        .mapInArrow(_hits(bits), "segment long, hit binary, again binary")
        .groupBy("segment")
        .applyInArrow(_merge, "segment long, bits binary")
    )
    found = np.zeros(bits // 8, np.uint8)
    for segment, part in merged.collect():
        at = segment * SEGMENT_BITS // 8
        found[at : at + SEGMENT_BITS // 8] = np.frombuffer(part, np.uint8)
    return found


def _flag(bits: int, shared):
    """Second pass: whether a text may occur more than once."""

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            if batch.num_rows:
                at = _positions(batch.column("sha"), bits)
                maybe = ((found[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)
                yield batch.append_column("maybe", pa.array(maybe))

    return flag


def deduplicate(documents: DataFrame) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays.

    Texts are equal when they are identical without spaces, tabs and line
    breaks (``[\\x20\\x09-\\x0D]``). The longest original stays, measured in code
    points; the smallest doc_id breaks ties. Null texts count as empty, and all
    empty ones form a group. Returns doc_id, keep_id, group_size, kept and
    text_sha256 for each row; other columns are ignored. An empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    digests = documents.select("doc_id", "text").mapInArrow(
        _digests, "doc_id long, n_points long, sha binary"
    )
    digests = materialize(spark, digests, "text-digests")
    wanted = max(SEGMENT_BITS, BITS_PER_TEXT * digests.count())
    bits = min(MAX_BITS, 1 << (wanted - 1).bit_length())
    shared = spark.sparkContext.broadcast(repeat_filter(digests, bits))
    flagged = digests.mapInArrow(
        _flag(bits, shared), "doc_id long, n_points long, sha binary, maybe boolean"
    )
    repeated = flagged.where("maybe")
    groups = repeated.groupBy("sha").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("n_points", (-F.col("doc_id")).alias("negative_id"))).alias("best"),
    ).select("sha", "group_size", (-F.col("best.negative_id")).alias("keep_id"))
    single = flagged.where("NOT maybe").select(
        "doc_id", "sha", F.lit(1).cast("long").alias("group_size"), F.col("doc_id").alias("keep_id")
    )
    rows = repeated.join(groups, "sha").select("doc_id", "sha", "group_size", "keep_id").union(single)
    return rows.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its group of equal texts that stays."""
    return deduplicate(read_table(spark, root, "documents"))
