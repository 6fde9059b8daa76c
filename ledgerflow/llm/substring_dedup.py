"""Removing byte strings of 200 bytes or more that occur more than once.

Equal strings of 200 bytes hold the same anchor: the byte run of ANCHOR bytes
with the smallest hash. Only around anchors that occur more than once can such a
string repeat, so the text around these is gathered by anchor.

There the fragments are lined up at the anchor and sorted by a positional
Burrows-Wheeler transform: from the last column to the first, each step extends
all strings by one character to the left, keeps equal ones together, and derives
the common prefix of each row with the next from the step before. Once it
reaches the minimum length, both rows hold a repeated string; nothing longer is
followed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import CHUNK_BYTES, chunks, prefix_codes, span_hashes
from ledgerflow.sources.tables import materialize, read_table

LENGTH = 200
ANCHOR = 100
SIDE = LENGTH - ANCHOR  # bytes that a repeated string can have on either side of its anchor
ROWS = 4096  # fragments that are hashed at once
_PAD = 0xFF  # no byte of UTF-8

_PLACE = np.uint64((1 << 24) - 1)

ANCHORS = "part long, anchors binary, texts binary, places binary"
FRAGMENTS = "part long, anchors binary, texts binary, places binary, bytes binary"


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and texts of the anchors; of equal ones, the last of a string counts."""
    at = np.arange(max(len(data) - ANCHOR + 1, 0))
    if len(at) <= SIDE:
        return at[:0], at[:0].astype(np.uint64), at[:0]
    hashes = span_hashes(prefix_codes(data), at, at + ANCHOR)
    least, span = (hashes & ~_PLACE) | (_PLACE - (at.astype(np.uint64) & _PLACE)), 1
    while span < SIDE + 1:
        step = min(span, SIDE + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    starts = np.arange(len(least))
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = texts[starts] == texts[starts + LENGTH - 1]
    starts, least = starts[inside], least[inside]
    # The place is known modulo 2**24, and lies at most SIDE bytes behind the start.
    ahead = ((_PLACE - (least & _PLACE)) - starts.astype(np.uint64)) & _PLACE
    places = np.unique(starts + ahead.astype(np.int64))
    return places, hashes[places], texts[places]


def _binary(part: int, *arrays: np.ndarray) -> tuple:
    return (part, *(x.tobytes() for x in arrays))


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)


def _by_part(parts: np.ndarray) -> list[np.ndarray]:
    """The indexes of each part's entries."""
    order = np.argsort(parts, kind="stable")
    return [x for x in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1) if len(x)]


def _deal_anchors(parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, limit=CHUNK_BYTES // 2):
            places, hashes, texts = _anchors(data, offsets)
            keys = rows.column("text_key").to_numpy()[texts]
            local = (places - offsets[texts]).astype(np.int64)
            part = (hashes % np.uint64(parts)).astype(np.int64)
            if len(places):
                yield _rows([_binary(int(part[x[0]]), hashes[x], keys[x], local[x]) for x in _by_part(part)], ANCHORS)

    return deal


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """For each text, the places of its anchors that occur elsewhere too."""
    columns = [_column(table, name, np.int64) for name in ("places", "texts", "anchors")]
    order = np.lexsort(columns)
    places, texts, anchors = (x[order] for x in columns)
    # Several tasks may have met copies of the same text.
    new = np.append(True, (places[1:] != places[:-1]) | (texts[1:] != texts[:-1]) | (anchors[1:] != anchors[:-1]))
    places, texts, anchors = places[new], texts[new], anchors[new]
    same = anchors[1:] == anchors[:-1]
    again = np.append(False, same) | np.append(same, False)
    places, texts = places[again], texts[again]
    rows = [(int(texts[x[0]]), places[x].tobytes()) for x in _by_part(texts)]
    return pa.table({"text_key": pa.array([x[0] for x in rows], pa.int64()), "places": pa.array([x[1] for x in rows], pa.binary())})


def _deal_fragments(parts: int):
    """Cut the text around repeated anchors out, and deal it by anchor."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, data, offsets in chunks(batches):
            found = []
            for k, (key, places) in enumerate(zip(rows.column("text_key").to_pylist(), rows.column("places").to_pylist(), strict=True)):
                if key not in seen:
                    seen.add(key)
                    own = np.frombuffer(b"".join(places), np.int64)
                    found.append((np.full(len(own), k), own))
            if not found:
                continue
            texts, local = (np.concatenate(x) for x in zip(*found, strict=True))
            places = local + offsets[texts]
            hashes = span_hashes(prefix_codes(data), places, places + ANCHOR)
            fragments = np.full((len(places), SIDE + LENGTH), _PAD, np.uint8)
            for column, at in enumerate(range(-SIDE, LENGTH)):
                inside = np.flatnonzero((places + at >= offsets[texts]) & (places + at < offsets[texts + 1]))
                fragments[inside, column] = data[places[inside] + at]
            keys = rows.column("text_key").to_numpy()[texts]
            part = (hashes % np.uint64(parts)).astype(np.int64)
            yield _rows([_binary(int(part[x[0]]), hashes[x], keys[x], local[x], fragments[x]) for x in _by_part(part)], FRAGMENTS)

    return deal


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of values[first..last] for each pair."""
    spans = last - first + 1
    levels = [values]
    while 2 << (len(levels) - 1) <= int(spans.max(initial=1)):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    out = np.empty(len(first), values.dtype)
    level = np.frexp(spans.astype(float))[1] - 1
    for k, own in enumerate(levels):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(own[first[at]], own[last[at] - (1 << k) + 1])
    return out


def repeated_starts(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which strings of LENGTH bytes two rows of a group share, by row and start column.

    rows: different fragments with the anchor in the same columns; groups: the
    anchor of each, in ascending order.
    """
    found = np.zeros((len(rows), SIDE + 1), bool)
    order = np.arange(len(rows))
    common = np.where(np.append(False, groups[1:] == groups[:-1]), 0, -1)  # with the row before; -1: another anchor
    columns = np.ascontiguousarray(rows.T)
    for column in [*range(SIDE + LENGTH - 1, LENGTH - 1, -1), *range(SIDE - 1, -1, -1)]:
        if column == SIDE - 1:  # all rows of a group share the anchor itself
            common = np.where(common < 0, -1, common + ANCHOR)
            _mark(found, order, common, SIDE)
        key = groups[order] * 256 + columns[column][order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.append(False, key[1:] == key[:-1])
        at = np.flatnonzero(same)
        new = np.where(np.append(False, key[1:] >> 8 == key[:-1] >> 8), 0, -1)
        new[at] = np.minimum(_range_minimum(common, moved[at - 1] + 1, moved[at]) + 1, LENGTH)
        order, common = order[moved], new
        if column < SIDE:
            _mark(found, order, common, column)
    return found


def _mark(found: np.ndarray, order: np.ndarray, common: np.ndarray, column: int) -> None:
    at = np.flatnonzero(common >= LENGTH)
    found[order[at], column] = found[order[at - 1], column] = True


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    ends = np.arange(1, len(rows) + 1) * rows.shape[1]
    return span_hashes(prefix_codes(rows.ravel()), ends - rows.shape[1], ends)


def _repeats(table: pa.Table) -> pa.Table:
    """Stretches of texts that repeated strings cover."""
    anchors, texts, places = (_column(table, name, np.int64) for name in ("anchors", "texts", "places"))
    fragments = _column(table, "bytes", np.uint8).reshape(-1, SIDE + LENGTH)
    # Equal fragments are one row: all strings in them are repeated.
    codes = np.concatenate([_row_hashes(fragments[k : k + ROWS]) for k in range(0, len(fragments), ROWS)])
    order = np.lexsort((codes, anchors))
    new = np.append(True, (codes[order][1:] != codes[order][:-1]) | (anchors[order][1:] != anchors[order][:-1]))
    row = np.cumsum(new) - 1
    distinct, counts = order[new], np.bincount(row)
    group = np.unique(anchors[distinct], return_inverse=True)[1]
    starts = np.repeat(counts[:, None] > 1, SIDE + 1, axis=1)
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(several):
        starts[several] |= repeated_starts(fragments[distinct[several]], group[several])
    # Strings that would reach beyond their text do not count.
    first, last = (fragments[distinct, k : k + SIDE] == _PAD for k in (0, LENGTH))
    columns = np.arange(SIDE + 1)
    starts &= (columns >= first.sum(axis=1)[:, None]) & (columns <= SIDE - last.sum(axis=1)[:, None])
    edges = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    owner, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1] - 1 + LENGTH
    # Give each fragment the stretches of its row.
    first = np.searchsorted(owner, np.arange(len(distinct) + 1))
    n = np.diff(first)[row]
    index = np.arange(n.sum()) + np.repeat(first[row] - np.cumsum(n) + n, n)
    base = np.repeat(places[order] - SIDE, n)
    return pa.table({"text_key": np.repeat(texts[order], n), "begin": base + begin[index], "end": base + end[index]})


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        out = []
        for k, stretches in enumerate(rows.column("stretches").to_pylist()):
            own, spans = data[offsets[k] : offsets[k + 1]], []
            for begin, end in sorted((x["begin"], x["end"]) for x in stretches or ()):
                if spans and begin <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], end)
                else:
                    spans.append({"begin": begin, "end": end})
            kept = np.ones(len(own), bool)
            for span in spans:
                kept[span["begin"] : span["end"]] = False
            out.append((len(own), spans, own[kept].tobytes()))
        yield pa.record_batch(
            [rows.column("doc_id"), pa.array([x[0] for x in out], pa.int64()),
             pa.array([x[1] for x in out], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
             pa.array([x[2] for x in out], pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Cut out every byte that a string of 200 bytes found elsewhere too covers.

    Texts are UTF-8 bytes and strings lie within one document; other places of
    the same document count, overlapping ones included, and so do rows with the
    same doc_id. Returns doc_id, n_bytes, removed (maximal runs, as begin and end)
    and kept (the other bytes). Null texts count as empty; other columns are
    ignored.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text: Column = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    anchors = (
        rows.select("text_key", "text").mapInArrow(_deal_anchors(parts), ANCHORS)
        .groupBy("part").applyInArrow(_repeated_anchors, "text_key long, places binary")
        .groupBy("text_key").agg(F.collect_list("places").alias("places"))
    )
    # Stored, both sides of the joins are plain tables, so that Spark can split a hot text.
    anchors = materialize(spark, anchors, "anchors")
    stretches = (
        rows.join(anchors.hint("shuffle_hash"), "text_key").select("text_key", "text", "places")
        .mapInArrow(_deal_fragments(parts), FRAGMENTS)
        .groupBy("part").applyInArrow(_repeats, "text_key long, begin long, end long")
    )
    # A text with a copy is repeated as a whole.
    copies = rows.groupBy("text_key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("end"))
    copies = copies.where(f"n > 1 AND end >= {LENGTH}").select("text_key", F.lit(0).cast("long").alias("begin"), F.col("end").cast("long"))
    gone = stretches.union(copies).groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))
    gone = materialize(spark, gone, "repeated-strings")
    return rows.join(gone.hint("shuffle_hash"), "text_key", "left").select("doc_id", "text", "stretches").mapInArrow(
        _cut_out, "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary"
    )


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    found = remove_repeated_strings(read_table(spark, root, "documents"))
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select(
        "doc_id", "n_bytes", total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
