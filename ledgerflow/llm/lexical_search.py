"""Ranked lexical search without an index: the best documents for each query text.

One Aho-Corasick automaton holds the terms of all queries, each between two
spaces. Run over a text whose other characters are spaces too, it finds exactly
the whole terms, so a single scan counts them for every query at once. The
counts are stored; with the statistics of all documents they give the scores,
as products of matrices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.textarrays import ALNUM, LOWER, chunks, flat, runs
from ledgerflow.sources.tables import materialize, read_table

#: Query text that is searched for at once. More text is taken in several parts,
#: each with its own scan of the documents.
PART_BYTES = 8 << 20
#: Queries scored at once, and the numbers in one matrix of documents and terms.
BLOCK_QUERIES = 256
BLOCK_WEIGHTS = 4 << 20
#: Above this many terms in one query, scores could outgrow exact doubles.
EXACT_TERMS = 200_000
#: The candidates of one query are ranked in so many groups before the last ranking.
SPREAD = 64

_SPACED = np.where(ALNUM[LOWER], LOWER, np.uint8(0x20))
_NO_ID = np.iinfo(np.int64).max  # rows without a doc_id rank behind equal ones

COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


@dataclass
class Queries:
    """Query texts as the terms they hold."""

    terms: list[str]
    used: list[tuple[np.ndarray, np.ndarray]]  # for each query: its terms, and how often it has each

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Queries:
        data, offsets = flat(column)
        text = _SPACED[data].tobytes().decode("latin-1")
        split = [text[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        number = {term: k for k, term in enumerate(sorted({x for own in split for x in own}))}
        return cls(list(number), [np.unique(np.array([number[x] for x in own], np.int64), return_counts=True) for own in split])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, term in enumerate(self.terms):
            found.add_word(f" {term} ", k)
        found.make_automaton()
        return found


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """One list for each of n owners; owners are sorted."""
    at = np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values.astype(np.int32)))


def _count_terms(shared, n_terms: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for rows, data, offsets in chunks(batches):
            first = runs(_SPACED[data] != 0x20, offsets)[2]
            # A space before each text and one at the end, so that no term crosses texts.
            n = rows.num_rows
            spaced = np.full(len(data) + n + 1, 0x20, np.uint8)
            spaced[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(offsets))] = _SPACED[data]
            hits = np.fromiter(automaton.iter(spaced.tobytes().decode("latin-1")), "i8, i8")
            # A match ends one place behind its term, which may be where the next text begins.
            texts = np.searchsorted(offsets + np.arange(n + 1), hits["f0"] - 1, "right") - 1
            codes, counts = np.unique(texts * n_terms + hits["f1"], return_counts=True)
            texts = codes // n_terms
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(np.diff(first)), _lists(codes % n_terms, texts, n), _lists(counts, texts, n)],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return count


def _frequencies(n_terms: int):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["term", "df"])

    return frequencies


def term_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Whole numbers that are the higher the fewer documents hold a term."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)


class _Best:
    """The highest-scoring documents of each query met so far; of equal ones, those with the least ids."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        old_ids, old_scores = self.found[query]
        at = np.flatnonzero(scores >= (old_scores[-1] if len(old_scores) == self.most else 1))
        if len(at) > self.most:
            at = at[scores[at] >= np.partition(scores[at], -self.most)[-self.most]]
        if len(at):
            ids, scores = np.concatenate([old_ids, ids[at]]), np.concatenate([old_scores, scores[at].astype(np.int64)])
            order = np.lexsort((ids, -scores))[: self.most]
            self.found[query] = ids[order], scores[order]


def _blocks(used: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some queries at a time: the first one's number, the column of each term, and how often each query has it."""
    for start in range(0, len(used), BLOCK_QUERIES):
        own = used[start : start + BLOCK_QUERIES]
        terms = np.unique(np.concatenate([x for x, _ in own]))
        exact = max(int(n.sum()) for _, n in own) <= EXACT_TERMS
        times = np.zeros((len(terms), len(own)), np.float64 if exact else np.int64)
        for k, (x, n) in enumerate(own):
            times[np.searchsorted(terms, x), k] = n
        column = np.full(n_terms, -1)
        column[terms] = np.arange(len(terms))
        if len(terms):
            yield start, column, times


def _score(queries, weights: np.ndarray, documents: int, total_terms: int, most: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = queries.value
        best = _Best(len(used), most)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            counts = pc.list_value_length(batch.column("terms")).to_numpy()
            rows, first = np.repeat(np.arange(len(ids)), counts), np.concatenate([[0], np.cumsum(counts)])
            terms = batch.column("terms").flatten().to_numpy()
            times = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * batch.column("n_terms").to_numpy() * documents // max(total_terms, 1)
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[rows]))
            for start, column, wanted in _blocks(used, len(weights)):
                step = max(BLOCK_WEIGHTS // max(wanted.shape), 1)
                for low in range(0, len(ids), step):
                    high = min(low + step, len(ids))
                    part = slice(first[low], first[high])
                    at = column[terms[part]]
                    there = at >= 0
                    matrix = np.zeros((high - low, len(wanted)), wanted.dtype)
                    matrix[rows[part][there] - low, at[there]] = values[part][there]
                    for k, own in enumerate(np.ascontiguousarray((matrix @ wanted).T)):
                        best.add(start + k, ids[low:high], own)
        ids, scores = (np.concatenate(x) for x in zip(*best.found, strict=True))
        owners = np.repeat(np.arange(len(used)), [len(x) for x, _ in best.found])
        yield pa.record_batch([pa.array(owners), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return score


def _best(rows: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search_part(documents: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """Search for queries that fit in memory."""
    spark = documents.sparkSession
    items = queries.toArrow()
    wanted = Queries.of(items.column("text"))
    n_terms = len(wanted.terms)
    if not n_terms:
        return spark.createDataFrame([], _result_schema(queries))
    automaton = spark.sparkContext.broadcast(wanted.automaton())
    counted = documents.select("doc_id", "text").mapInArrow(_count_terms(automaton, n_terms), COUNTS)
    counted = materialize(spark, counted, "query-terms")
    n, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found = counted.select("terms").mapInArrow(_frequencies(n_terms), "term long, df long")
    frequencies = np.zeros(n_terms, np.int64)
    for term, df in found.groupBy("term").agg(F.sum("df")).collect():
        frequencies[term] = df
    scored = counted.mapInArrow(
        _score(spark.sparkContext.broadcast(wanted.used), term_weights(frequencies, n), n, total, most),
        "query long, doc_id long, score long",
    ).withColumn("spread", F.pmod("doc_id", F.lit(SPREAD)))
    ranked = _best(_best(scored, ["query", "spread"], most), ["query"], most)
    names = spark.createDataFrame(
        list(enumerate(items.column("item_id").to_pylist())), T.StructType().add("query", "long").add("item_id", queries.schema["item_id"].dataType)
    )
    doc_id = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(names, "query").select("item_id", F.col("rank").cast("int"), doc_id, "score")


def _result_schema(queries: DataFrame) -> T.StructType:
    return T.StructType().add("item_id", queries.schema["item_id"].dataType).add("rank", "integer").add("doc_id", "long").add("score", "long")


def search(documents: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` highest-scoring documents of each query text.

    Terms are runs of ASCII letters, digits and non-ASCII characters, compared in
    lower case (A-Z). Each occurrence of a term in the query adds to the score; a
    rare term counts more, and so does one that is frequent in a short document.
    Scores are whole numbers above 0; of equal ones, the smaller doc_id is first.

    Returns item_id, rank (from 1), doc_id and score. Null and empty texts have no
    terms, so they are never found and find nothing. Each row of ``queries`` is
    searched for on its own, also if its item_id repeats; documents with the same
    doc_id are ranked each on its own, and those without one behind equal ones.
    Texts of any length count as a whole. Other columns are ignored. An empty table on either
    side gives an empty result.
    """
    size = queries.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    parts = size // PART_BYTES + 1
    items = queries.select("item_id", "text")
    own = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) for part in range(parts)]
    return reduce(DataFrame.unionByName, [_search_part(documents, x, most) for x in own])


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
