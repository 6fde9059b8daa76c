"""Packing documents into training sequences with a grouping genetic algorithm.

Tokenized documents are cut into pieces of at most one sequence and dealt into
groups of a bounded number of pieces. Each group is packed on several islands.
An island breeds packings: a child takes whole well-filled sequences from one
parent, drops the other parent's sequences that share pieces with them, and
puts the displaced pieces back where they fit best. Between epochs the best
packing of every island migrates to all islands of its group.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import chunks
from ledgerflow.llm.tokens import WordEncoder
from ledgerflow.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
GROUP_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenizer_config(path: str | None = None) -> str:
    """The tokenizer file's content; by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _cut(shared, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for rows, data, offsets in chunks(batches):
            ids, first = encoder.encode(data, offsets)
            out = []
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                own = np.append(ids[a:b], END_OF_TEXT).astype("<u4")
                for piece, at in enumerate(range(0, len(own), SEQUENCE_TOKENS)):
                    part = own[at : at + SEQUENCE_TOKENS]
                    out.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds)][: len(names)], names)

    return cut


def tokenized_pieces(documents: DataFrame, config: str, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and an end token, cut into pieces of one sequence.

    ``with_ids`` adds the ids themselves. A null or empty text is an end token alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(config)
    return documents.select("doc_id", "text").mapInArrow(
        _cut(shared, with_ids), PIECE + ", ids array<int>" * with_ids
    )


class _Packing:
    """Sequences as lists of pieces, the best fit being found by free room."""

    def __init__(self, lengths: list[int], bins: list[list[int]]):
        self.lengths, self.bins = lengths, [own for own in bins if own]
        self.free = [SEQUENCE_TOKENS - sum(lengths[k] for k in own) for own in self.bins]

    def place(self, pieces: list[int]) -> _Packing:
        """Best-fit the pieces, the longest first."""
        rooms: dict[int, list[int]] = {}
        for k, room in enumerate(self.free):
            rooms.setdefault(room, []).append(k)
        sizes = sorted(rooms)
        for piece in sorted(pieces, key=lambda k: -self.lengths[k]):
            at = bisect_left(sizes, self.lengths[piece])
            if at < len(sizes):
                room = sizes[at]
                chosen = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], sizes[at]
            else:
                chosen, room = len(self.bins), SEQUENCE_TOKENS
                self.bins.append([])
                self.free.append(room)
            self.bins[chosen].append(piece)
            self.free[chosen] = room = room - self.lengths[piece]
            if room not in rooms:
                rooms[room] = []
                insort(sizes, room)
            rooms[room].append(chosen)
        return self

    def cost(self) -> tuple[int, int]:
        """Fewer sequences are better, then the ones with the free room gathered in few."""
        return len(self.bins), -sum(x * x for x in self.free)

    def crossed(self, other: _Packing, rng: np.random.Generator) -> _Packing:
        full = [own for own, room in zip(other.bins, other.free, strict=True) if room == 0]
        given = [full[k] for k in np.flatnonzero(rng.random(len(full)) < 0.5)]
        inside = {k for own in given for k in own}
        # The worst sequences are opened too, so that their pieces find new company.
        worst = np.quantile(self.free, 0.95) if self.free else 0
        kept, displaced = [], []
        for own, room in zip(self.bins, self.free, strict=True):
            if room and room >= worst or not inside.isdisjoint(own):
                displaced += [k for k in own if k not in inside]
            else:
                kept.append(own[:])
        return _Packing(self.lengths, [own[:] for own in given] + kept).place(displaced)

    def places(self) -> np.ndarray:
        """The sequence of each piece."""
        out = np.zeros(len(self.lengths), np.int32)
        for k, own in enumerate(self.bins):
            out[own] = k
        return out


def evolve(lengths: np.ndarray, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The best packing of one island, as the sequence of each piece."""
    rng, sizes = np.random.default_rng(seed), lengths.tolist()
    fewest = -(-int(lengths.sum()) // SEQUENCE_TOKENS)
    people = []
    for elite in elites:
        bins: list[list[int]] = [[] for _ in range(int(elite.max()) + 1)]
        for piece, k in enumerate(elite.tolist()):
            bins[k].append(piece)
        people.append(_Packing(sizes, bins))
    while len(people) < POPULATION:
        # The first takes the longest pieces first; the others start with some at random.
        some = rng.permutation(len(sizes))[: len(sizes) // 4 * (len(people) > 0)].tolist()
        start = _Packing(sizes, [])
        for at in range(0, len(some), 64):
            start.place(some[at : at + 64])
        people.append(start.place(list({*range(len(sizes))} - {*some})))
    for _ in range(GENERATIONS):
        people.sort(key=_Packing.cost)
        if len(people[0].bins) == fewest:
            break
        a, b = rng.permutation(len(people))[:2]
        people[-1] = people[a].crossed(people[b], rng)
    return min(people, key=_Packing.cost).places()


_ORDER = [("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending"), ("ids_crc32", "ascending")]


def _island(key: tuple, pieces: pa.Table, elites: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(_ORDER)
    lengths = pieces.column("length").to_numpy()
    known = [np.frombuffer(x, np.int32) for x in elites.column("places").to_pylist()]
    seed = zlib.crc32(repr((key[0].as_py(), key[1].as_py(), len(known))).encode())
    places = evolve(lengths, known, seed)
    return pa.table({
        "pack": [key[0].as_py()], "island": [key[1].as_py()],
        "sequences": [int(places.max()) + 1], "places": [places.tobytes()],
    })


def _settle(key: tuple, pieces: pa.Table, elites: pa.Table) -> pa.Table:
    """Number the sequences of a group and give each piece its offset there."""
    pieces = pieces.sort_by(_ORDER)
    places = np.frombuffer(elites.column("places")[0].as_py(), np.int32)
    lengths = pieces.column("length").to_numpy()
    order = np.argsort(places, kind="stable")
    ahead = np.cumsum(lengths[order]) - lengths[order]
    begins = np.flatnonzero(np.diff(places[order], prepend=-1))
    offsets = np.zeros(len(places), np.int64)
    offsets[order] = ahead - np.repeat(ahead[begins], np.diff(np.append(begins, len(places))))
    ids = key[0].as_py() * (1 << 32) + places.astype(np.int64)
    return pieces.drop_columns(["pack"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, in as few sequences as found.

    Sequences hold at most SEQUENCE_TOKENS tokens and their pieces lie in them
    without gaps. The group of a piece follows from its doc_id and number;
    pieces that are equal in all columns are interchangeable.
    """
    pieces = materialize(pieces.sparkSession, pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    pieces = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    islands = F.explode(F.expr(f"sequence(0L, {ISLANDS - 1}L)")).alias("island")
    elites = pieces.sparkSession.createDataFrame([], "pack long, island long, sequences long, places binary")
    for _ in range(EPOCHS):
        settlers = pieces.select("*", islands).groupBy("pack", "island")
        arrived = elites.drop("island").select("*", islands).groupBy("pack", "island")
        elites = materialize(
            pieces.sparkSession, settlers.cogroup(arrived).applyInArrow(_island, elites.schema), "elites"
        )
    best = elites.groupBy("pack").agg(F.min_by("places", F.struct("sequences", "island")).alias("places"))
    return pieces.groupBy("pack").cogroup(best.groupBy("pack")).applyInArrow(
        _settle, PIECE + ", sequence_id long, offset long"
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    ``tokenizer`` is the path of a tokenizer file. Null texts count as empty;
    other columns than doc_id and text are ignored; an empty table has no pieces.
    """
    return pack_pieces(tokenized_pieces(documents, tokenizer_config(tokenizer)))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
