"""Deleting repeated runs of lines by prefix doubling.

Every line has a hash as its name, and the name of 2, 4, 8... lines is made of
the names of their halves. Rows with the same name share that many lines: they
are one interval of the suffix array of all line sequences, whose common prefix
is at least so long. Grouping the names finds these intervals; each copy after
the first is deleted, and overlapping copies join to maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerflow.llm.textarrays import NOT_BLANK, chunks, mix, prefix_codes, runs, span_hashes
from ledgerflow.sources.tables import materialize, read_table

#: A repeated run with fewer words stays: greetings, headings and other short lines.
MIN_WORDS = 10


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and words of all lines that have words, and each text's first one."""
    starts, ends, _ = runs(data != 0x0A, offsets)
    words = runs(NOT_BLANK[data], offsets)[0]
    counts = np.searchsorted(words, ends) - np.searchsorted(words, starts)
    starts, ends, counts = starts[counts > 0], ends[counts > 0], counts[counts > 0]
    return starts, ends, counts, np.searchsorted(starts, offsets)


def _deciding_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of the shortest runs with MIN_WORDS words.

    These are the shortest run that begins with each line and the shortest that
    ends with it. Every longer run is covered by those inside it.
    """
    total, lines = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    begins = np.concatenate([lines, np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1])
    ends = np.concatenate([np.searchsorted(total, total[:-1] + MIN_WORDS), lines + 1])
    inside = (begins >= 0) & (ends <= len(words))
    begins, ends = begins[inside], ends[inside]
    inside = texts[begins] == texts[ends - 1]
    found = np.unique(np.stack([begins[inside], ends[inside] - begins[inside]]), axis=1)
    return found[0], found[1]


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of all runs of lines that can decide over a line.

    A run whose length is no power of 2 takes its name from the two overlapping
    ones that cover it.
    """
    for rows, data, offsets in chunks(batches):
        starts, ends, words, first = _lines(data, offsets)
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        at, lengths = _deciding_runs(words, texts)
        if not len(at):
            continue
        names, size = span_hashes(prefix_codes(data), starts, ends), 1
        found = np.zeros(len(at), np.uint64)
        while size <= lengths.max():
            own = (lengths >= size) & (lengths < 2 * size)
            begin, length = at[own], lengths[own]
            found[own] = mix(names[begin] * (2 * length + 1).astype(np.uint64) + names[begin + length - size])
            names = mix(names[:-size] * np.uint64(2 * size + 1) + names[size:])
            size *= 2
        yield pa.record_batch(
            [pa.array(found.view(np.int64)), rows.column("doc_id").take(pa.array(texts[at])),
             pa.array((at - first[texts[at]]).astype(np.int32)), pa.array(lengths.astype(np.int32))],
            ["name", "doc_id", "line", "lines"],
        )


def _delete(schema: list[str]):
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            starts, ends, _, first = _lines(data, offsets)
            texts = rows.column("text").to_pylist()
            removed = np.zeros(rows.num_rows, np.int64)
            for k, copies in enumerate(rows.column("copies").to_pylist()):
                if not copies:
                    continue
                own = slice(first[k], first[k + 1])
                edges = np.zeros(first[k + 1] - first[k] + 1, np.int64)
                for copy in copies:
                    edges[copy["line"]] += 1
                    edges[copy["line"] + copy["lines"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.ones(offsets[k + 1] - offsets[k] + 1, bool)
                for a, b in zip(starts[own][gone] - offsets[k], ends[own][gone] - offsets[k], strict=True):
                    kept[a : b + 1] = False
                texts[k] = data[offsets[k] : offsets[k + 1]][kept[:-1]].tobytes().decode()
                removed[k] = gone.sum()
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(np.diff(first)), "n_removed": pa.array(removed)}
            yield pa.record_batch([new[x] if x in new else rows.column(x) for x in schema], schema)

    return delete


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that repeat earlier ones.

    A line goes, with its line break, if it lies in a run of lines with at least
    MIN_WORDS words that occurs earlier: in a document with a smaller doc_id or
    further up in the same one. Lines are equal when all their bytes are, which
    64-bit hashes tell; those without words are passed over and stay. Adds n_lines (lines with
    words) and n_removed. Null texts stay null. Rows with the same doc_id count as
    one document; those without a doc_id stay as they are.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_removed")
    named = documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _name_runs, "name long, doc_id long, line int, lines int"
    )
    named = materialize(spark, named, "line-names")
    place = F.struct("doc_id", "line")
    first = named.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Stored, both sides of the join are plain tables, whose hot names Spark can split.
    first = materialize(spark, first.where("first < last").select("name", "first"), "first-lines")
    later = named.join(first, "name").where(place > F.col("first"))
    copies = later.groupBy("doc_id").agg(F.collect_list(F.struct("line", "lines")).alias("copies"))
    schema = StructType(list(documents.schema)).add("n_lines", LongType()).add("n_removed", LongType())
    return documents.join(copies, "doc_id", "left").mapInArrow(_delete(schema.names), schema)


def line_deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines, and how many it had and lost."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
