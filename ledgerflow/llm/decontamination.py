"""Finding benchmark passages in documents by winnowing.

Of every 13 consecutive words, the smallest hash of 5 words is kept as a
fingerprint. Equal passages of 13 words keep equal fingerprints, so a document
window whose fingerprint no benchmark has cannot be a benchmark window. The few
others are extended to all 13 words and looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import (
    ALNUM, LOWER, chunks, flat, joined_hashes, prefix_codes, runs, sequence_hashes, span_hashes,
)
from ledgerflow.sources.tables import read_table

WINDOW = 13
GRAM = 5
#: Benchmark text that is indexed and broadcast at once. A larger benchmark is
#: taken in several parts, each with its own pass over the documents.
PART_BYTES = 32 << 20


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word."""
    data = LOWER[data]
    starts, ends, first = runs(ALNUM[data], offsets)
    return span_hashes(prefix_codes(data), starts, ends), first


def _fingerprints(words: np.ndarray) -> np.ndarray:
    """The smallest hash of GRAM words in each run of WINDOW words."""
    least, span = joined_hashes(words, np.arange(len(words) - GRAM + 1), np.full(1, len(words)), GRAM), 1
    wanted = WINDOW - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return least


@dataclass
class Index:
    """Benchmark windows by hash, with the items that hold them."""

    fingerprints: np.ndarray
    first_words: np.ndarray  # of items shorter than a window
    short_lengths: list[int]
    windows: np.ndarray
    owners: np.ndarray
    items: list[str]

    @classmethod
    def of(cls, items: pa.Table) -> Index:
        words, first = _word_hashes(*flat(items.column("text")))
        windows, starts = sequence_hashes(words, first, WINDOW)
        counts = np.diff(first)
        short = np.flatnonzero((counts > 0) & (counts < WINDOW))
        prints = [_fingerprints(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True) if b - a >= WINDOW]
        order = np.argsort(windows, kind="stable")
        owners = np.repeat(np.arange(len(counts)), np.diff(starts))
        return cls(
            np.unique(np.concatenate([np.zeros(0, np.uint64), *prints])),
            np.unique(words[first[short]]), sorted({int(n) for n in counts[short]}),
            windows[order], owners[order], [x or "" for x in items.column("item_id").to_pylist()],
        )

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Starts and length of the spans of ``words`` that may be benchmark windows.

        ``ends``: where the text of each word ends.
        """
        if len(words) >= WINDOW and len(self.fingerprints):
            prints = _fingerprints(words)
            new = np.concatenate([[True], prints[1:] != prints[:-1]])
            shared = _among(prints[new], self.fingerprints)[np.cumsum(new) - 1]
            yield np.flatnonzero(shared & (np.arange(len(prints)) + WINDOW <= ends[: len(prints)])), WINDOW
        if self.short_lengths:
            begun = np.flatnonzero(_among(words, self.first_words))
            for length in self.short_lengths:
                yield begun[begun + length <= ends[begun]], length


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted, not empty array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _scan(shared):
    """Adds the hits of one part of the benchmark to those found before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for rows, data, offsets in chunks(batches):
            words, first = _word_hashes(data, offsets)
            counts = np.diff(first)
            ends = np.repeat(first[1:], counts)
            hit = np.zeros(len(words) + 1, np.int64)
            pairs = set()
            for at, length in index.candidates(words, ends) if len(words) else ():
                code = joined_hashes(words, at, at + length, WINDOW)
                low, high = (np.searchsorted(index.windows, code, side) for side in ("left", "right"))
                at, low, high = at[high > low], low[high > low], high[high > low]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + length, -1)
                texts = np.searchsorted(first, at, "right") - 1
                for text, a, b in set(zip(texts.tolist(), low.tolist(), high.tolist(), strict=True)):
                    pairs.update((text, int(k)) for k in index.owners[a:b])
            found = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
            hits, items = rows.column("hit_words").to_pylist(), rows.column("item_ids").to_pylist()
            cuts = np.searchsorted(found, first)
            for text in {text for text, _ in pairs}:
                own = (found[cuts[text] : cuts[text + 1]] - first[text]).tolist()
                hits[text] = sorted({*hits[text], *own})
                items[text] = sorted({*items[text], *(index.items[k] for t, k in pairs if t == text)})
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("text"), pa.array(counts),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "hit_words", "item_ids"],
            )

    return scan


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    in lower case (A-Z). A passage is 13 consecutive words of an item, or the
    whole item if it has fewer. Returns doc_id, text, n_words, hit_words (places
    of the words, from 0) and item_ids, both empty where nothing is found. Null
    texts have no words and a null item_id counts as an empty one. Other columns
    are ignored; rows with the same doc_id are judged each on its own.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    rows = documents.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("item_ids"),
    )
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(Index.of(own.toArrow()))
        rows = rows.mapInArrow(_scan(shared), rows.schema)
    return rows


def is_contaminated(n_hit: str | F.Column, n_words: str | F.Column) -> F.Column:
    """At least one word in twenty lies in a benchmark passage."""
    n_hit, n_words = (F.col(x) if isinstance(x, str) else x for x in (n_hit, n_words))
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Rows are told apart by doc_id: those of a contaminated doc_id all go, those
    without one all stay.
    """
    found = find_contamination(documents, benchmark)
    gone = found.where(is_contaminated(F.size("hit_words"), "n_words")).select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how much of it repeats benchmark passages, and of which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(hits, "n_words").alias("contaminated"),
    )
