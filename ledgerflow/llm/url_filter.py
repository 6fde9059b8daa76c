"""URL filtering by rules, and by character language models where no rule fits.

The URLs that the rules allow and block teach one Markov model each. A model's
estimate for a character mixes contexts of 0 to 4 characters, the longer ones
counting more the more often they were seen. A URL's score is the difference
of its log-likelihoods, per character; the limit between allowed and blocked is
set on ruled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ledgerflow.llm.textarrays import LOWER, chunks
from ledgerflow.sources.tables import read_table

LONGEST_CONTEXT = 4
TABLE_BITS = 17  # counters for each length of context
WEIGHT = 2.0  # of the shorter context's estimate, in characters seen
SCORE_STEPS = 100  # in which the limit is set, per unit of score


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    letters = "".join(map(chr, range(65, 91)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), letters, letters.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def _slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of context: the characters that have it, and the counters of
    the context and of the context with the character."""
    data = LOWER[data].astype(np.uint64)
    ahead = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    shift, factor = np.uint64(64 - TABLE_BITS), np.uint64(0x9E3779B97F4A7C15)
    context = np.zeros(len(data), np.uint64)
    for n in range(LONGEST_CONTEXT + 1):
        if n:
            context[n:] |= data[:-n] << np.uint64(8 * n)
        at = np.flatnonzero(ahead >= n)
        base = 2 * n << TABLE_BITS
        alone = ((context[at] + np.uint64(n + 1)) * factor >> shift).astype(np.int64) + base
        whole = ((context[at] + data[at] + np.uint64(n + 1)) * factor >> shift).astype(np.int64)
        yield at, alone, whole + base + (1 << TABLE_BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, "url"):
        allowed = np.repeat(rows.column("allowed").to_numpy(zero_copy_only=False), np.diff(offsets))
        for at, *slots in _slots(data, offsets):
            for slot in slots:
                found, inverse = np.unique(slot, return_inverse=True)
                good = np.bincount(inverse, allowed[at], len(found)).astype(np.int64)
                both = np.bincount(inverse, minlength=len(found))
                yield pa.record_batch([pa.array(found), pa.array(good), pa.array(both - good)], ["slot", "good", "bad"])


def _log_likelihood(counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean logarithm of the characters' estimates, 0 for an empty URL."""
    estimate = np.full(len(data), 1 / 256)
    for at, alone, whole in _slots(data, offsets):
        estimate[at] = (counts[whole] + WEIGHT * estimate[at]) / (np.maximum(counts[alone], counts[whole]) + WEIGHT)
    total = np.concatenate([[0], np.cumsum(np.log(estimate))])[offsets]
    return np.diff(total) / np.maximum(np.diff(offsets), 1)


def _score(shared, schema: StructType):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = shared.value
        for rows, data, offsets in chunks(batches, "url"):
            scores = _log_likelihood(good, data, offsets) - _log_likelihood(bad, data, offsets)
            yield pa.record_batch([*rows.columns, pa.array(scores)], schema.names)

    return score


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict, allow or block, on each row's url.

    Returns page_id, host, path, rule (the longest that fits, else null), verdict
    and score (above 0: nearer to the allowed URLs). Where no rule fits, the score
    decides. A null or empty url scores 0 before the limit is taken off. Without
    ruled URLs of both kinds all scores are equal and allow. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    found = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = found.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    found = found.select("page_id", "url", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    ruled = found.where("ruled IS NOT NULL").select("url", (F.col("ruled") == "allow").alias("allowed"))
    kept = F.pmod(F.xxhash64("url", F.lit("limit")), F.lit(5)) == 0
    counts = (
        ruled.where(~kept).mapInArrow(_count, "slot long, good long, bad long")
        .groupBy("slot").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()
    )
    tables = np.zeros((2, 2 * (LONGEST_CONTEXT + 1) << TABLE_BITS), np.float32)
    if counts.num_rows:
        for table, name in zip(tables, ("good", "bad"), strict=True):
            table[counts.column("slot").to_numpy()] = counts.column(name).to_numpy()
    if not tables.any(axis=1).all():
        tables[:] = 0
    shared = spark.sparkContext.broadcast(tables)

    def scored(rows: DataFrame) -> DataFrame:
        schema = StructType(list(rows.schema)).add("score", DoubleType())
        return rows.mapInArrow(_score(shared, schema), schema)

    steps = scored(ruled.where(kept)).groupBy(F.round(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")
    )
    limit = _limit(np.array(steps.orderBy("step").collect(), float).reshape(-1, 3))
    return scored(found).withColumn("score", F.col("score") - limit).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"), "score",
    )


def _limit(steps: np.ndarray) -> float:
    """The score from which on a URL is allowed, so that both kinds err least.

    steps: rows of a score step and how many allowed and blocked URLs have it.
    """
    if not len(steps) or not steps[:, 1:].any(axis=0).all():
        return 0.0
    lost, caught = (np.concatenate([[0], np.cumsum(x) / x.sum()]) for x in steps[:, 1:].T)
    best = np.flatnonzero((gain := caught - lost) >= gain.max() - 1e-9)
    edges = np.concatenate([steps[:1, 0] - 1, steps[:, 0], steps[-1:, 0] + 1]) / SCORE_STEPS
    return float(np.mean([(edges[k] + edges[k + 1]) / 2 for k in best]))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return filter_urls(read_table(spark, root, "pages"))
