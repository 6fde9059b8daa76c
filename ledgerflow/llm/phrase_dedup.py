"""Removing passages of 35 words or more that occur more than once.

Every suffix of a text, cut after 35 words, is read as five steps of seven words.
Suffixes with a common prefix form a subtree of the corpus's suffix tree. Prefixes
are one step long where few suffixes share them and up to five where many do, so
each subtree fits in memory; a prefix of all five steps needs no tree. In a
subtree, the inner nodes that lie 35 words deep are the repeated passages.

Only suffixes that may branch are dealt out: a passage can repeat only if the run
of seven words with the smallest hash in it does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import NOT_BLANK, chunks, joined_hashes, prefix_codes, runs, span_hashes
from ledgerflow.sources.tables import materialize, read_table

STEP = 7
DEPTH = 5
LENGTH = STEP * DEPTH
#: Suffixes in one subtree, and in the subtrees that one task builds at once.
SUBTREE_SUFFIXES = 100_000
GROUP_SUFFIXES = 200_000
#: Groups that lie in one shuffle partition on average.
PARTITION_GROUPS = 4

STEPS = [f"step_{k}" for k in range(DEPTH)]
#: Runs of words by their hashes. The first is whole, half of each other will do: 192 bits tell passages apart.
SUFFIXES = f"{STEPS[0]} long, " + ", ".join(f"{name} int" for name in STEPS[1:])
#: Two hashes of a text, which tell it apart from all others.
TEXT = ["text_a", "text_b"]
PLACES = "text_a long, text_b long, place int"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words, and each text's first word."""
    starts, ends, first = runs(NOT_BLANK[data], offsets)
    return starts, ends, span_hashes(prefix_codes(data), starts, ends), first


def _passages(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every STEP words, the words at which a passage of LENGTH starts,
    and for each passage the place of the smallest hash in it."""
    steps = joined_hashes(words, np.arange(len(words) - STEP + 1), np.full(1, len(words)), STEP)
    least, span = np.arange(len(steps)), 1
    while span < LENGTH - STEP + 1:
        step = min(span, LENGTH - STEP + 1 - span)
        one, other = least[:-step], least[step:]
        least, span = np.where(steps[one] <= steps[other], one, other), span + step
    ends = np.repeat(first[1:], np.diff(first))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends)
    return steps, starts, least[starts]


class _Copies:
    """Tells the first row with a text from its copies in the same task."""

    def __init__(self):
        self.seen: set[tuple[int, int]] = set()

    def new(self, rows: pa.RecordBatch) -> np.ndarray:
        keys = zip(*(rows.column(name).to_pylist() for name in TEXT), strict=True)
        return np.array([key not in self.seen and not self.seen.add(key) for key in keys])


def _passages_of_new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    copies = _Copies()
    for rows, data, offsets in chunks(batches):
        _, _, words, first = _words(data, offsets)
        new = copies.new(rows)
        if len(words) >= LENGTH:
            steps, starts, least = _passages(words, first)
            texts = np.searchsorted(first, starts, "right") - 1
            kept = new[texts]
            yield rows, first, steps, starts[kept], least[kept]


def _places(rows: pa.RecordBatch, first: np.ndarray, words: np.ndarray) -> list[pa.Array]:
    """The texts and places of some words."""
    texts = np.searchsorted(first, words, "right") - 1
    return [*(rows.column(name).take(pa.array(texts)) for name in TEXT), pa.array((words - first[texts]).astype(np.int32))]


def _find_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of STEP words that are the smallest of a passage, each once for a place."""
    for rows, first, steps, _, least in _passages_of_new_texts(batches):
        marks = np.unique(least)
        yield pa.record_batch([pa.array(steps[marks].view(np.int64)), *_places(rows, first, marks)], ["mark", *TEXT, "place"])


def _deal_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of the passages whose smallest run occurs elsewhere too."""
    for rows, first, steps, starts, least in _passages_of_new_texts(batches):
        known = np.unique(rows.column("marks").flatten().to_numpy())
        starts = starts[np.isin(steps[least].view(np.int64), known)]
        read = [pa.array(steps[starts + k * STEP].astype(np.uint32).view(np.int32)) for k in range(1, DEPTH)]
        read.insert(0, pa.array(steps[starts].view(np.int64)))
        yield pa.record_batch([*read, *_places(rows, first, starts)], [*STEPS, *TEXT, "place"])


def _deep_nodes(suffixes: pa.Table) -> pa.Table:
    """The suffixes below the inner nodes of full depth, of some whole subtrees.

    In order, the steps that neighbours have in common give the tree's nodes.
    """
    columns = [suffixes.column(name).to_numpy() for name in [*STEPS, *TEXT, "place"]]
    order = np.lexsort(columns[::-1])
    differs = [np.append(True, x[order][1:] != x[order][:-1]) for x in columns]
    # Copies of a text that different tasks have met count once.
    order = order[np.logical_or.reduce(differs)]
    common = np.full(len(order), DEPTH)
    for k in reversed(range(DEPTH)):
        own = columns[k][order]
        common[np.append(True, own[1:] != own[:-1])] = k
    deep = common == DEPTH
    return suffixes.select([*TEXT, "place"]).take(pa.array(order[deep | np.append(deep[1:], False)]))


def _repeated_passages(suffixes: DataFrame) -> DataFrame:
    """Texts and places of the passages that start elsewhere too."""
    spark = suffixes.sparkSession
    groups = suffixes.count() // GROUP_SUFFIXES + 1
    found = []
    for length in range(1, DEPTH):
        suffixes = suffixes.withColumn("prefix", F.xxhash64(*STEPS[:length]))
        large = suffixes.groupBy("prefix").count().where(F.col("count") > SUBTREE_SUFFIXES).select("prefix")
        large = materialize(spark, large, "large-prefixes")
        trees = suffixes.join(large, "prefix", "left_anti").select(*STEPS, *TEXT, "place", F.pmod("prefix", F.lit(groups)).alias("group"))
        trees = trees.repartition(groups // PARTITION_GROUPS + 1, "group")
        found.append(trees.groupBy("group").applyInArrow(_deep_nodes, PLACES))
        if large.isEmpty():
            break
        suffixes = suffixes.join(large, "prefix", "left_semi")
    else:
        # Whole passages as prefixes: those with two places are deep nodes themselves.
        place = F.xxhash64(*TEXT, "place")
        nodes = suffixes.groupBy(*STEPS).agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other")
        found.append(suffixes.join(materialize(spark, nodes, "deep-nodes"), STEPS, "left_semi").select(*TEXT, "place"))
    return reduce(DataFrame.unionByName, found)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        starts, ends, first = runs(NOT_BLANK[data], offsets)
        n = np.diff(first)
        places = rows.column("places").fill_null([])
        at = np.repeat(first[:-1], places.value_lengths().to_numpy()) + places.flatten().to_numpy()
        edges = np.zeros(len(starts) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + LENGTH, -1)
        gone = np.cumsum(edges[:-1]) > 0
        gone |= np.repeat((rows.column("copies").fill_null(1).to_numpy() > 1) & (n >= LENGTH), n)
        # Keep the other words, and one space behind each but a text's last.
        kept = np.flatnonzero(~gone)
        last = np.searchsorted(kept, first[1:]) - 1
        followed = np.ones(len(kept), bool)
        followed[last[last >= 0]] = False
        marked = np.zeros(len(data) + 1, np.int8)
        marked[starts[kept]] += 1
        np.add.at(marked, ends[kept] + followed, -1)
        inside = np.cumsum(marked[:-1], dtype=np.int8) > 0
        text = np.where(NOT_BLANK[data], data, np.uint8(0x20))[inside].tobytes()
        cuts = np.concatenate([[0], np.cumsum(inside)])[offsets].tolist()
        begin, end, owners = runs(gone, first)
        begin, end = (x - np.repeat(first[:-1], np.diff(owners)) for x in (begin, end))
        spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["begin", "end"])
        yield pa.record_batch(
            [rows.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(pa.array(owners.astype(np.int32)), spans),
             pa.array([text[a:b].decode() for a, b in pairwise(cuts)], pa.string())],
            ["doc_id", "n_words", "removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut out every word that a passage of 35 words found elsewhere too covers.

    Words are runs of characters other than ``[\\x20\\x09-\\x0D]``, compared as they
    are. Passages lie within one document; other places of the same document
    count, overlapping ones included, and so do rows with the same doc_id. All
    passages are judged on the texts as given.

    Returns doc_id, n_words, removed (maximal runs of words, as begin and end) and
    kept (the other words, joined by single spaces). Null texts have no words, texts of
    fewer than 35 words stay whole, and very long ones are handled whole, each in
    one task. Other columns are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))
    # Stored tables on both sides of a join let Spark split a hot key.
    marks = materialize(spark, rows.select(*TEXT, "text").mapInArrow(_find_marks, f"mark long, {PLACES}"), "passage-marks")
    place = F.xxhash64(*TEXT, "place")
    repeated = marks.groupBy("mark").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other")
    repeated = materialize(spark, repeated.select("mark"), "repeated-marks")
    own = marks.join(repeated, "mark", "left_semi").groupBy(*TEXT).agg(F.collect_set("mark").alias("marks"))
    own = materialize(spark, own, "marks-of-texts")
    suffixes = rows.join(own.hint("shuffle_hash"), TEXT).select(*TEXT, "text", "marks").mapInArrow(
        _deal_suffixes, f"{SUFFIXES}, {PLACES}"
    )
    passages = _repeated_passages(materialize(spark, suffixes, "suffixes"))
    # A text with a copy is repeated as a whole.
    copies = rows.groupBy(*TEXT).agg(F.count("*").alias("copies")).where("copies > 1")
    gone = passages.withColumn("copies", F.lit(1).cast("long")).unionByName(copies, allowMissingColumns=True)
    gone = gone.groupBy(*TEXT).agg(F.collect_set("place").alias("places"), F.max("copies").alias("copies"))
    gone = materialize(spark, gone, "repeated-passages")
    return rows.join(gone.hint("shuffle_hash"), TEXT, "left").select("doc_id", "text", "places", "copies").mapInArrow(
        _cut_out, "doc_id long, n_words long, removed array<struct<begin: long, end: long>>, kept string"
    )


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, root, "documents"))
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select("doc_id", "n_words", total.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
