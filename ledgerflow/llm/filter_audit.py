"""How document filters interact: what each removes, in every order of applying them.

The words of all texts get numbers from one dictionary, and the documents become
shards of a sparse matrix with a row for each document, a column for each word and
the word's count in between (compressed sparse rows). Its row sums are the word
counts, its numbers of filled cells the counts of different words. Other
properties of the texts are kept beside the rows.

No order is played through. A filter's effect depends only on the set of filters
before it, so documents are counted by the set of filters that they fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import NOT_BLANK, chunks, flat, prefix_codes, runs, span_hashes
from ledgerflow.sources.tables import materialize, read_table

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << k for k in range(len(FILTERS)))

LEAST_WORDS = 50
LEAST_DISTINCT = 65  # percent of the words
MOST_CAPITALS = 5  # percent of the characters

SHARD_BYTES = 2 << 20
HASHED_BYTES = 256 << 10  # hashed at once, as this takes many times their memory; a longer word is hashed alone
#: Words of all shards that one task of the dictionary numbers.
PART_BYTES = 8 << 20
PART_SHIFT = 32  # a word's number is its part's, shifted so far, and its place there

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True

#: What is known of each row besides its words; one list for a shard each.
ROW_FIELDS = "doc_id long, part string, text_a long, text_b long, points long, capitals long, symbols long"
_NAMES = [x.split()[0] for x in ROW_FIELDS.split(", ")]
_MATRIX = "rows array<struct<" + ROW_FIELDS.replace(" ", ": ").replace(",: ", ", ") + ">>, row_starts array<int>, columns binary, counts binary"


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


def _only(values: pa.Array) -> pa.Array:
    """A list column with one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _narrow(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs, and that size at the end.

    The lowest bytes of all come first, then the next ones: the highest hardly change,
    so they vanish when Spark compresses its files.
    """
    size = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes() + bytes([size])


def _widen(cells: pa.Scalar | bytes) -> np.ndarray:
    """The numbers that :func:`_narrow` has packed."""
    data = unpack(cells, np.uint8)
    by_place = data[:-1].reshape(int(data[-1]), -1)
    numbers = np.zeros((by_place.shape[1], 8), np.uint8)
    numbers[:, : len(by_place)] = by_place.T
    return numbers.view("<i8").ravel()


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, for a limited run of bytes at a time."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        own = slice(done, max(done + 1, int(np.searchsorted(ends, at + HASHED_BYTES, "right"))))
        hashes[own] = span_hashes(prefix_codes(data[at : ends[own][-1]]), starts[own] - at, ends[own] - at)
        done = own.stop
    return hashes


def _make_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards whose columns are numbered by their own words, in the order of the words' hashes."""
    number = TaskContext.get().partitionId() << 32
    for rows, data, offsets in chunks(batches, limit=SHARD_BYTES):
        starts, ends, first = runs(NOT_BLANK[data], offsets)
        _, at, column = np.unique(_word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        text = data.tobytes()
        words = b" ".join(text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True))
        owners = np.repeat(np.arange(rows.num_rows), np.diff(first))
        cells, counts = np.unique(owners * max(len(at), 1) + column, return_counts=True)
        row_starts = np.searchsorted(cells, np.arange(rows.num_rows + 1) * max(len(at), 1))
        points = np.diff(offsets) - _per_text((data & 0xC0) == 0x80, offsets)
        capitals, symbols = (_per_text(x, offsets) for x in ((data >= 0x41) & (data <= 0x5A), _SYMBOL[data]))
        known = [*(rows.column(name) for name in _NAMES[:4]), *map(pa.array, (points, capitals, symbols))]
        shard = [
            pa.array([number]), _only(pa.StructArray.from_arrays(known, _NAMES)), _only(pa.array(row_starts, pa.int32())),
            *(pa.array([_narrow(x)]) for x in (cells % max(len(at), 1), counts)), pa.array([words], pa.binary()),
        ]
        yield pa.record_batch(shard, ["shard", "rows", "row_starts", "columns", "counts", "words"])
        number += 1


def unpack(cells: pa.Scalar | bytes, kind: type) -> np.ndarray:
    """The numbers in a binary column of the matrix."""
    return np.frombuffer(cells.as_buffer() if isinstance(cells, pa.Scalar) else cells, kind)


def _hashed_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of word lists, their words' starts, ends and hashes, and each list's first word."""
    data, offsets = flat(words)
    starts, ends, first = runs(NOT_BLANK[data], offsets)
    return data, starts, ends, _word_hashes(data, starts, ends), first


def _deal_words(parts: int):
    """Cut each shard's words into the parts of the dictionary, by hash."""
    edges = np.array([(k << 64) // parts for k in range(parts)], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, shard in enumerate(batch.column("shard").to_pylist()):
                data, starts, ends, hashes, _ = _hashed_words(batch.column("words").slice(k, 1))
                cuts = np.append(np.searchsorted(hashes, edges), len(hashes))
                own = np.flatnonzero(np.diff(cuts))
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(starts[cuts[own]].tolist(), ends[cuts[own + 1] - 1].tolist(), strict=True)]
                yield pa.record_batch([pa.array(own), pa.array([shard] * len(own), pa.int64()), pa.array(words, pa.binary())], ["part", "shard", "words"])

    return deal


def _number_words(part: pa.Table) -> pa.Table:
    """For each shard, the numbers of its words in this part; and a row without a shard, with the part's words."""
    data, starts, ends, hashes, first = _hashed_words(part.column("words"))
    _, at, number = np.unique(hashes, return_index=True, return_inverse=True)
    text = data.tobytes()
    words = b" ".join(text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True))
    numbers = [_narrow(number[a:b]) for a, b in pairwise(first)]
    return pa.table({
        "shard": pa.array([*part.column("shard").to_pylist(), None], pa.int64()),
        "part": pa.array(part.column("part").to_pylist()[:1] * (len(numbers) + 1), pa.int64()),
        "numbers": pa.array([*numbers, None], pa.binary()), "words": pa.array([*[None] * len(numbers), words], pa.binary()),
    })


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the dictionary's numbers in place of the shard's own."""
    for batch in batches:
        for k in range(batch.num_rows):
            shard = batch.slice(k, 1)
            parts = sorted((x["part"], x["numbers"]) for x in shard.column("coded")[0].as_py() or ())
            numbers = np.concatenate([np.zeros(0, np.int64), *((part << PART_SHIFT) + _widen(x) for part, x in parts)])
            cells = numbers[_widen(shard.column("columns")[0])], _widen(shard.column("counts")[0]).astype(np.int32)
            yield pa.record_batch(
                [shard.column("rows"), shard.column("row_starts"), *(pa.array([x.tobytes()]) for x in cells)],
                ["rows", "row_starts", "columns", "counts"],
            )


def _coded_shards(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shards with the dictionary's numbers of their words, for :func:`_renumber`; and the dictionary."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"), text.alias("text"),
    )
    shards = materialize(spark, rows.mapInArrow(_make_shards, f"shard long, {_MATRIX}, words binary"), "term-shards")
    size = shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    dealt = shards.select("shard", "words").mapInArrow(_deal_words(parts), "part long, shard long, words binary")
    numbered = dealt.repartition(parts, "part").groupBy("part").applyInArrow(
        _number_words, "shard long, part long, numbers binary, words binary"
    )
    numbered = materialize(spark, numbered, "dictionary")
    dictionary = numbered.where("shard IS NULL").select(
        "part", F.posexplode(F.split(F.col("words").cast("string"), " ")).alias("number", "word")
    ).select("word", (F.shiftleft("part", PART_SHIFT) + F.col("number")).alias("word_id"))
    coded = numbered.where("shard IS NOT NULL").groupBy("shard").agg(F.collect_list(F.struct("part", "numbers")).alias("coded"))
    return shards.drop("words").join(coded, "shard", "left"), dictionary


def document_term_matrix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sparse matrix of word counts, and the dictionary of its columns.

    Words are runs of characters other than ``[\\x20\\x09-\\x0D]``, case-sensitive. Each
    row of the matrix is a shard of some whole documents: their ``rows``
    (ROW_FIELDS), where the cells of each begin (``row_starts``, and the end), and for
    each cell its word's number (``columns``, packed 64-bit integers) and count
    (``counts``, packed 32-bit integers). The dictionary has word and word_id; words are told
    apart by 64-bit hashes.
    """
    shards, dictionary = _coded_shards(documents)
    return shards.mapInArrow(_renumber, _MATRIX), dictionary


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that each document fails by its own text."""
    for batch in batches:
        for k in range(batch.num_rows):
            shard = batch.slice(k, 1)
            rows = shard.column("rows").flatten()
            starts = shard.column("row_starts").flatten().to_numpy()
            words = np.diff(np.concatenate([[0], np.cumsum(unpack(shard.column("counts")[0], np.int32))])[starts])
            points, capitals, symbols = (rows.field(name).to_numpy() for name in _NAMES[4:])
            failed = (
                SHORT * (words < LEAST_WORDS) + REPETITIVE * (100 * np.diff(starts) < LEAST_DISTINCT * words)
                + CAPITALS * (100 * capitals > MOST_CAPITALS * points) + SYMBOLS * (symbols > 0)
            )
            yield pa.record_batch([*(rows.field(name) for name in _NAMES[:4]), pa.array(failed, pa.int32())], [*_NAMES[:4], "failed"])


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters.

    Returns part, failed (the sum of the filters' numbers), good, toxic and n.
    """
    shards, _ = _coded_shards(documents)
    # Each part of the matrix is judged where it is made, so it need not leave its task.
    judged = shards.mapInArrow(lambda batches: _judge(_renumber(batches)), "doc_id long, part string, text_a long, text_b long, failed int")
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kinds = ["part", "failed", "good", "toxic"]
    # Equal texts are counted before they meet, however many there are.
    by_id = judged.join(marked, "doc_id", "left").groupBy("doc_id", "text_a", "text_b", *kinds).agg(F.count("*").alias("n"))
    last = F.lit(np.iinfo(np.int64).max)
    by_text = by_id.groupBy("text_a", "text_b", *kinds).agg(
        F.sum("n").alias("n"), F.min(F.struct(F.coalesce("doc_id", last).alias("doc_id"), "n")).alias("first")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("text_a", "text_b"))
    originals = F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    split = by_text.withColumn("originals", originals).select(
        "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.inline(F.array(
            F.struct("failed", F.col("originals").alias("n")),
            F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    return split.groupBy(*kinds).agg(F.sum("n").alias("n"))


def _steps() -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: the filter's number, and the sum of those before it."""
    return [
        ("".join(order), k + 1, 1 << FILTERS.index(own), sum(1 << FILTERS.index(x) for x in order[:k]))
        for order in permutations(FILTERS) for k, own in enumerate(order)
    ]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of the documents, in all 120 orders.

    A document fails A with under 50 words, B if under 65% of its words are
    different, C if over 5% of its characters are ``[A-Z]``, D if it holds any of
    ``#$%&*|``, and E if a document with a smaller doc_id has the same text.
    Null texts count as empty. A part is a value of source; null counts as the
    empty string. ``labels`` has doc_id, quality and toxic.

    Returns part, filter_order and step, and counts of documents: kept after the step,
    removed by it, redundant (failing its filter, but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (of those removed),
    and shapley (removed by this filter, summed over all orders).

    Rows with the same doc_id are no copies of each other; rows without one count as
    the last. Texts of any length count as a whole. Other columns are ignored. An empty table of documents
    gives an empty result, one of labels no losses.
    """
    spark = documents.sparkSession
    steps = _steps()
    sets = sorted({step[2:] for step in steps})
    own, before = F.col("filter"), F.col("before")
    failed, n = F.col("failed"), F.col("n")
    fails, gone = failed.bitwiseAND(own) > 0, failed.bitwiseAND(before) > 0
    removed = fails & ~gone

    def count(wanted: Column, name: str) -> Column:
        return F.sum(F.when(wanted, n).otherwise(0)).alias(name)

    # In so many orders, this filter comes before the others that fail.
    first = F.expr(f"n * {factorial(len(FILTERS))} div bit_count(failed)")
    effects = failures(documents, labels).select(
        "*", F.inline(F.array(*(F.struct(F.lit(a).alias("filter"), F.lit(b).alias("before")) for a, b in sets)))
    ).groupBy("part", "filter", "before").agg(
        count(~fails & ~gone, "kept"), count(removed, "removed"), count(fails & gone, "redundant"),
        count(failed == own, "unique_fails"), count(removed & F.col("good"), "good_lost"), count(removed & F.col("toxic"), "toxic_lost"),
        F.sum(F.when(fails, first).otherwise(0)).alias("shapley"),
    )
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return effects.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The effect of each filter on the documents of each source, in every order."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
