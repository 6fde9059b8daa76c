"""Scoring documents with a masked language model: a bidirectional window network.

The network sees the words on both sides of a masked one and tells how much more
likely each word of the corpus is there than elsewhere. With the word's share of
the corpus this gives its probability. The sum of the log-probabilities of all
words, each masked in turn, is the document's pseudo-log-likelihood.

Documents are kept in blocks of numbered words. A block gets the totals and the
vectors of just the words in it, trains them on its documents, and hands them
back; there the blocks' vectors of each word are averaged by its number of
occurrences. So no task holds the whole vocabulary, however large it grows.
Words travel as numbers after the first exchange, and vectors as what training
has added to their first values, which every block can tell from the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import LOWER, NOT_BLANK, chunks, mix, prefix_codes, runs, span_hashes
from ledgerflow.sources.tables import materialize, read_table

BLOCK_WORDS = 3_500_000
TASK_BYTES = 64 << 20  # text that one task gathers in blocks, at least
SIDE = 2  # words seen on each side
HIDDEN = 16
ROUNDS = 2  # shares of a block's text, between which the vectors are averaged
RARE = 5  # words with fewer occurrences have too few to learn from, and share their vectors
BATCH = 1024
OTHERS = 128  # words that a right one is told from in training
DRAWN = 512  # words of the corpus by which probabilities are made to add up to one
RATE = 0.2
LARGEST = 4  # weights are kept between blocks up to this size

_WEIGHTS = np.arange(256, dtype=np.uint8).view(np.int8).astype(np.float32) / 127
_WEIGHTS *= np.abs(_WEIGHTS) * LARGEST

# The first vectors belong to no word: the layer's weights, its bias, and two stand-ins.
_BIAS = 2 * SIDE * HIDDEN
_OUTSIDE, _RARE, _SHARED = _BIAS + 1, _BIAS + 2, _BIAS + 3

BLOCKS = "block long, doc_ids array<long>, sizes binary, n long, places binary, words binary, drawn binary"
COUNTED = "part long, block long, words binary, totals binary"
NUMBERED = "block long, part long, totals binary, numbers binary"
TRAINED = "part long, block long, numbers binary, seen binary, vectors binary"
AVERAGED = "block long, part long, vectors binary"


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = runs(NOT_BLANK[data], offsets)
    return np.maximum(span_hashes(prefix_codes(data), starts, ends), np.uint64(_SHARED)), np.diff(first)


def _packed(values: np.ndarray) -> bytes:
    """An array with its shape. Bytes of the same place in all numbers are much alike, so they lie side by side."""
    n, width = len(values), math.prod(values.shape[1:])
    planes = np.ascontiguousarray(np.frombuffer(values.tobytes(), np.uint8).reshape(n, width * values.itemsize).T)
    return np.array([n, width], "<i8").tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = np.frombuffer(data, "<i8", 2).tolist()
    size = np.dtype(kind).itemsize * width
    planes = np.frombuffer(pa.decompress(memoryview(data)[16:], n * size, codec="zstd", asbytes=True), np.uint8)
    return np.frombuffer(np.ascontiguousarray(planes.reshape(size, n).T).tobytes(), kind).reshape(n, width)


def _packed_words(words: np.ndarray) -> bytes:
    """Hashes as the steps between them, which are small where they ascend."""
    return _packed(np.diff(words, prepend=np.uint64(0)))


def _unpacked_words(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64).ravel(), dtype=np.uint64)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)
    types = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    columns = zip(*([x.tobytes() if isinstance(x, np.ndarray) else x for x in row] for row in rows), strict=True)
    return pa.record_batch([pa.array(x, types[kind]) for x, kind in zip(columns, kinds, strict=True)], list(names))


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents in blocks, with each word as its place among the block's words."""
    block, held = TaskContext.get().partitionId() << 32, []

    def packed() -> pa.RecordBatch:
        ids, hashes, sizes = zip(*held, strict=True)
        hashes = np.concatenate(hashes)
        words, places, times = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")  # frequent words get small numbers
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        drawn = np.random.default_rng(block).choice(hashes, DRAWN) if len(hashes) else hashes
        return _batch([(block, [x for part in ids for x in part], np.concatenate(sizes), len(hashes), _packed(ranks[places].astype(np.int32)), _packed_words(words[order]), drawn)], BLOCKS)

    for rows, data, offsets in chunks(batches):
        held.append((rows.column("doc_id").to_pylist(), *_word_hashes(data, offsets)))
        if sum(len(x[1]) for x in held) >= BLOCK_WORDS:
            yield packed()
            block, held = block + 1, []
    if held:
        yield packed()


def _coded(values: np.ndarray) -> np.ndarray:
    """One byte for each weight between -LARGEST and LARGEST, finer for small ones."""
    return np.rint(np.sign(values) * np.sqrt(np.minimum(np.abs(values) / LARGEST, 1)) * 127).astype(np.int8)


def _decoded(codes: np.ndarray) -> np.ndarray:
    return _WEIGHTS[codes.view(np.uint8)]


def _cuts(parts: int, words: np.ndarray) -> list[tuple[int, slice]]:
    """Cut ascending words where the parts' ranges of hashes begin."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    cuts = [0, *np.searchsorted(words, edges).tolist(), len(words)]
    return [(k, slice(*x)) for k, x in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if x[0] < x[1]]


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time, as each is large."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _cells(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All blocks' different words, each block's places among them, and where the blocks end."""
    cells = [_unpacked_words(x) for x in table.column(name).to_pylist()]
    words, at = np.unique(np.concatenate(cells), return_inverse=True)
    return words, at, np.cumsum([len(x) for x in cells])[:-1]


def _number_words(table: pa.Table) -> pa.Table:
    """Give each block the sum of all blocks' totals of its words, and numbers for those that have vectors."""
    words, at, ends = _cells(table, "words")
    own = np.concatenate([_unpacked(x, np.float32).ravel() for x in table.column("totals").to_pylist()])
    totals = np.bincount(at, own).astype(np.float32)
    numbers = _SHARED + np.cumsum(totals >= RARE, dtype=np.uint64)  # the smaller ones are the shared vectors'
    rows = [(totals[x], numbers[x[totals[x] >= RARE]]) for x in np.split(at, ends)]
    return pa.table({
        "block": table.column("block"), "part": table.column("part"),
        "totals": pa.array([_packed(x) for x, _ in rows], pa.binary()),
        "numbers": pa.array([_packed_words(x) for _, x in rows], pa.binary()),
    })


def _average(table: pa.Table) -> pa.Table:
    """Give each block the mean vectors of its words over all blocks."""
    words, at, ends = _cells(table, "numbers")
    seen = np.concatenate([_unpacked(x, np.float32).ravel() for x in table.column("seen").to_pylist()])
    total = np.bincount(at, seen)
    vectors = np.concatenate([_unpacked(x, np.int8) for x in table.column("vectors").to_pylist()])
    mean = np.empty((len(words), vectors.shape[1]), np.int8)
    for k in range(vectors.shape[1]):
        mean[:, k] = _coded(np.bincount(at, seen * _decoded(vectors[:, k])) / total)
    return pa.table({
        "block": table.column("block"), "part": table.column("part"),
        "vectors": pa.array([_packed(x) for x in np.split(mean[at], ends)], pa.binary()),
    })


def _start(words: np.ndarray) -> np.ndarray:
    """The same first vectors for a word in every block: how it is seen, and how it is told."""
    vectors = np.zeros((len(words), 2 * HIDDEN), np.float32)
    for k in range(0, len(words), BATCH):
        codes = mix(mix(words[k : k + BATCH])[:, None] + np.arange(1, HIDDEN + 1, dtype=np.uint64))
        vectors[k : k + BATCH, :HIDDEN] = (codes >> np.uint64(40)).astype(np.float32) / (1 << 24) - 0.5
    return vectors


class Block:
    """Some documents, with the totals and vectors of their words and the drawn ones."""

    def __init__(self, row: dict, drawn: np.ndarray):
        words = _unpacked_words(row["words"])
        known = np.union1d(words, drawn)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        places = np.searchsorted(known, words).astype(np.int32)[_unpacked(row["places"], np.int32).ravel()]
        shares = sorted(row["counted"] or (), key=lambda x: x["part"])
        totals = np.concatenate([np.zeros(0), *(_unpacked(x["totals"], np.float32).ravel() for x in shares)])
        own = totals >= RARE
        index = np.where(own, _SHARED + np.cumsum(own) - 1, _RARE).astype(np.int32)
        self.keys = np.concatenate([np.arange(_SHARED, dtype=np.uint64), known[own]])
        self.numbers = {x["part"]: _unpacked_words(x["numbers"]) for x in shares}
        self.vectors, at = _start(self.keys), 0
        for share in sorted(row.get("learned") or (), key=lambda x: x["part"]):
            added = _decoded(_unpacked(share["vectors"], np.int8))
            self.vectors[at : at + len(added)] += added
            at += len(added)
        self.drawn = index[np.searchsorted(known, drawn)]
        self.totals = totals[places].astype(np.float32)
        # Texts lie one after another, with the outside between them.
        self.at = np.repeat(np.arange(1, len(self.sizes) + 1, dtype=np.int32) * SIDE, self.sizes)
        self.at += np.arange(len(places), dtype=np.int32)
        self.stream = np.full(len(places) + SIDE * (len(self.sizes) + 1), _OUTSIDE, np.int32)
        self.stream[self.at] = index[places]

    def spans(self) -> list[tuple[int, int]]:
        end = len(self.stream) - SIDE
        return [(k, min(k + BATCH, end)) for k in range(SIDE, end, BATCH)]

    def hidden(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is seen around each place, the layer's weights, and its values."""
        seen = self.vectors[self.stream[begin - SIDE : end + SIDE], :HIDDEN]
        layer = self.vectors[:_BIAS, :HIDDEN].reshape(2 * SIDE, HIDDEN, HIDDEN)
        total = sum(seen[k : k + end - begin] @ layer[n] for n, k in enumerate(_STEPS))
        return seen, layer, np.tanh(total + self.vectors[_BIAS, :HIDDEN])

    def learn(self, begin: int, end: int, others: np.ndarray, paces: np.ndarray) -> None:
        """One step towards telling the words from others, with a pace of its own for each weight."""
        n, right = end - begin, self.stream[begin:end]
        seen, layer, hidden = self.hidden(begin, end)
        told, wrong = self.vectors[right, HIDDEN:], self.vectors[others, HIDDEN:]
        scores = hidden @ wrong.T
        scores -= (hidden * told).sum(axis=1, keepdims=True)
        np.exp(np.minimum(scores, 60, out=scores), out=scores)  # how likely the others are for each right word
        scale = 1 / (1 + scores @ np.ones((len(others), 1), np.float32))
        real = (right != _OUTSIDE)[:, None]
        missed, scale = (scale - 1) * real, scale * real
        inner = (missed * told + scale * (scores @ wrong)) * (1 - hidden * hidden)
        slopes = np.zeros((_BIAS + 1 + n + 2 * SIDE + len(others), 2 * HIDDEN), np.float32)
        around = slopes[_BIAS + 1 : _BIAS + 1 + n + 2 * SIDE]
        for k, at in enumerate(_STEPS):
            slopes[k * HIDDEN : (k + 1) * HIDDEN, :HIDDEN] = seen[at : at + n].T @ inner
            around[at : at + n, :HIDDEN] += inner @ layer[k].T
        slopes[_BIAS, :HIDDEN] = inner.sum(axis=0)
        around[SIDE : SIDE + n, HIDDEN:] = missed * hidden
        slopes[-len(others) :, HIDDEN:] = scores.T @ (scale * hidden)
        owners = np.concatenate([np.arange(_BIAS + 1), self.stream[begin - SIDE : end + SIDE], others])
        owners, places = np.unique(owners, return_inverse=True)
        places = places[:, None] * slopes.shape[1] + np.arange(slopes.shape[1])
        slopes = np.bincount(places.ravel(), slopes.ravel()).reshape(len(owners), -1).astype(np.float32)
        pace = paces[owners] + slopes * slopes
        paces[owners] = pace
        self.vectors[owners] -= RATE * slopes / np.sqrt(pace)

    def logs(self, total: int) -> np.ndarray:
        """The log-probability of each word at its place."""
        logs = np.empty(len(self.at))
        drawn, times = np.unique(self.drawn, return_counts=True)
        times = (times / times.sum()).astype(np.float32)
        spans = self.spans()
        edges = np.searchsorted(self.at, [x for span in spans for x in span]).reshape(-1, 2).tolist()
        for (begin, end), edge in zip(spans, edges, strict=True):
            mine = slice(*edge)
            hidden = self.hidden(begin, end)[2][self.at[mine] - begin]
            share = self.totals[mine].astype(float) / total
            told = self.vectors[self.stream[self.at[mine]], HIDDEN:]
            right = share * np.exp((hidden * told).sum(axis=1, dtype=float))
            others = (1 - share) * (np.exp(hidden @ self.vectors[drawn, HIDDEN:].T) @ times)
            logs[mine] = np.log(right / (right + others))
        return logs


_STEPS = [k for k in range(2 * SIDE + 1) if k != SIDE]


def _count(parts: int, drawn: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            words = _unpacked_words(row["words"])
            known = np.union1d(words, drawn)
            totals = np.zeros(len(known))
            totals[np.searchsorted(known, words)] = np.bincount(_unpacked(row["places"], np.int32).ravel(), minlength=len(words))
            if len(known):
                cuts, totals = _cuts(parts, known), totals.astype(np.float32)
                yield _batch([(k, row["block"], _packed_words(known[x]), _packed(totals[x])) for k, x in cuts], COUNTED)

    return count


def _train(parts: int, drawn: np.ndarray, turn: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            block, draw = Block(row, drawn), np.random.default_rng(turn)
            spans, paces = block.spans()[turn::ROUNDS], np.ones_like(block.vectors)
            for k in draw.permutation(len(spans)).tolist() if len(block.at) else ():
                block.learn(*spans[k], block.stream[draw.choice(block.at, OTHERS)], paces)
            del paces
            seen = np.bincount(block.stream, minlength=len(block.keys)) + 1e-3
            seen[:_SHARED] = len(block.at) + 1
            seen, rows = seen.astype(np.float32), []
            for part, x in _cuts(parts, block.keys):
                numbers = block.numbers.get(part, block.keys[:0])
                if part == 0:
                    numbers = np.concatenate([block.keys[:_SHARED], numbers])
                added = _coded(block.vectors[x] - _start(block.keys[x]))
                rows.append((part, row["block"], _packed_words(numbers), _packed(seen[x]), _packed(added)))
            yield _batch(rows, TRAINED)

    return train


def _score(drawn: np.ndarray, total: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            block = Block(row, drawn)
            ends = np.concatenate([[0], np.cumsum(block.sizes)])
            sums = np.diff(np.concatenate([[0], np.cumsum(block.logs(total))])[ends])
            mean = pa.array(sums / np.maximum(block.sizes, 1), mask=block.sizes == 0)
            yield pa.record_batch(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(block.sizes), pa.array(sums), mean],
                ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"],
            )

    return score


def _by_block(shares: DataFrame, name: str) -> DataFrame:
    kept = F.struct(*(x for x in shares.columns if x != "block"))
    return shares.groupBy("block").agg(F.collect_list(kept).alias(name))


def score_documents(documents: DataFrame) -> DataFrame:
    """How well each document's words fit between their neighbours.

    Returns doc_id, n_words, log_likelihood (the sum over all words) and
    mean_log_likelihood; texts that are null or have no words get 0, 0 and null.
    Words are parted by spaces, tabs and line breaks and compared in lower case
    (A-Z). Other columns are ignored.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Blocks are the better the fuller they are: a word travels once for each that holds it.
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = documents.select("doc_id", "text").coalesce(size // TASK_BYTES + 1)
    blocks = materialize(spark, rows.mapInArrow(_number, BLOCKS), "blocks")
    found = blocks.select("block", "drawn", "n").orderBy("block").collect()
    total = sum(row.n for row in found)
    draw = np.random.default_rng(0)
    times = draw.multinomial(DRAWN, [row.n / total for row in found]) if total else []
    drawn = [np.frombuffer(row.drawn, np.uint64)[:n] for row, n in zip(found, times, strict=bool(total))]
    drawn = np.concatenate([np.zeros(0, np.uint64), *drawn])
    blocks = blocks.drop("drawn")
    counted = blocks.mapInArrow(_count(parts, drawn), COUNTED).groupBy("part").applyInArrow(_number_words, NUMBERED)
    counted = materialize(spark, _by_block(counted, "counted"), "counted")
    # All joins are left ones, so that Spark shuffles the blocks once and uses them again.
    rows = blocks.join(counted.hint("shuffle_hash"), "block", "left")
    learned = rows
    for turn in range(ROUNDS):
        trained = learned.mapInArrow(_train(parts, drawn, turn), TRAINED)
        vectors = _by_block(trained.groupBy("part").applyInArrow(_average, AVERAGED), "learned")
        learned = rows.join(vectors.hint("shuffle_hash"), "block", "left")
    return learned.mapInArrow(
        _score(drawn, total), "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a model of the whole corpus."""
    return score_documents(read_table(spark, root, "documents"))
