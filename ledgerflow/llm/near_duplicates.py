"""Near-duplicate documents: a Jaccard join of word n-gram sets by prefix trees.

The n-grams are ordered by the number of different sets that hold them. Similar
sets must share one of their rarest n-grams, so a set whose n-grams occur nowhere
else drops out at once, and only sets connected by rare n-grams are compared.
They are stored in a trie, the common n-grams first: sets that begin alike share
the counting of their overlap, and subtrees are left when what remains of them,
or of the set looked up, cannot reach the threshold any more.

Only links between different sets are searched. Documents with the same set are
joined by its hash, and a set already linked to all sets below a node skips it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.textarrays import (
    LOWER, NOT_BLANK, chunks, mix, prefix_codes, runs, sequence_hashes, span_hashes,
)
from ledgerflow.operators.components import component_labels
from ledgerflow.sources.tables import materialize, read_table

SHINGLE_WORDS = 5
#: Similar: SHARE[1] * intersection >= SHARE[0] * union.
SHARE = (75, 100)
#: N-grams of connected sets that one task compares; more are dealt into slices
#: of half of it, and each pair of slices is compared by a task.
TASK_GRAMS = 4_000_000

#: Bytes that name an n-gram among those of connected sets.
SHORT = 5

#: The order of n-grams tells numbers of sets apart up to this one.
MOST_COUNTED = 255


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of rows, with the sorted distinct n-gram hashes of each."""
    for rows, data, offsets in chunks(batches):
        data = LOWER[data]
        starts, ends, first = runs(NOT_BLANK[data], offsets)
        grams, at = sequence_hashes(span_hashes(prefix_codes(data), starts, ends), first, SHINGLE_WORDS)
        yield rows, [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def _key(grams: np.ndarray) -> int:
    """A name for a set, the same wherever it occurs."""
    return int(mix(mix(grams).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, sets in _sets(batches):
        yield pa.record_batch(
            [rows.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([_key(x) for x in sets], pa.int64())],
            ["doc_id", "n_shingles", "set_key"],
        )


def _planes(numbers: np.ndarray) -> bytes:
    """Small numbers as bytes of equal rank side by side: Spark's compression then
    removes the upper ones, which are nearly all zero."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(table: pa.Table, name: str) -> np.ndarray:
    rows = [np.frombuffer(x, np.uint8).reshape(4, -1).T for x in table.column(name).to_pylist()]
    return np.ascontiguousarray(np.concatenate(rows)).view("<u4").ravel() if rows else np.zeros(0, np.uint32)


PACKED = "part long, keys binary, sizes binary, counts binary, grams binary, found binary"


def _packed(
    parts: np.ndarray, keys: np.ndarray, sizes: np.ndarray, owners: np.ndarray, grams: np.ndarray,
    found: np.ndarray | None = None,
) -> pa.RecordBatch:
    """A row for each part, with the n-grams of many sets; those of a set lie together.

    keys and sizes: of all sets; owners, grams and found (in how many sets) have
    an entry for each n-gram.
    """
    rows = []
    order = np.lexsort((owners, parts))
    for own in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
        if len(own):
            begins = np.flatnonzero(np.diff(owners[own], prepend=-1))
            sets = owners[own][begins]
            rows.append((
                int(parts[own[0]]), keys[sets].tobytes(), _planes(sizes[sets]), _planes(np.diff(np.append(begins, len(own)))),
                grams[own].tobytes(), b"" if found is None else found[own].tobytes(),
            ))
    kinds = [pa.int64()] + [pa.binary()] * 5
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
    return pa.record_batch(columns, [x.split()[0] for x in PACKED.split(", ")])


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _deal(parts: int):
    """Deal the n-grams of each different set of a task out by hash."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _sets(batches):
            new = {}
            for grams in sets:
                if len(grams) and (key := _key(grams)) not in seen:
                    seen.add(key)
                    new[key] = grams
            if new:
                sizes = np.array([len(x) for x in new.values()])
                grams = np.concatenate([*new.values()])
                yield _packed(
                    (grams % np.uint64(parts)).astype(np.int64), np.array([*new], np.int64), sizes,
                    np.repeat(np.arange(len(sizes)), sizes), (grams >> np.uint64(32)).astype(np.uint32),
                )

    return deal


def _shared_grams(parts: int):
    """Keep the n-grams that several sets hold, with their number, and deal them by set."""

    def shared(key: tuple, table: pa.Table) -> pa.Table:
        grams = _unpacked(table, "grams", np.uint32)
        keys, at = np.unique(_unpacked(table, "keys", np.int64), return_inverse=True)
        sizes = np.zeros(len(keys), np.int64)
        sizes[at] = _from_planes(table, "sizes")
        owners = np.repeat(at, _from_planes(table, "counts"))
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        # Tasks that met the same set have each dealt it.
        once = np.append(True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1]))
        grams, owners = grams[once], owners[once]
        _, at, found = np.unique(grams, return_inverse=True, return_counts=True)
        several = found[at] > 1
        owners = owners[several]
        rows = _packed(
            (keys % parts)[owners], keys, sizes, owners, grams[several],
            np.minimum(found[at][several], MOST_COUNTED).astype(np.uint8),
        )
        return pa.table(rows).append_column("origin", pa.array([key[0].as_py()] * rows.num_rows, pa.int64()))

    return shared


def _short(grams: np.ndarray) -> bytes:
    """The lower five bytes of each n-gram: enough to tell those of connected sets apart."""
    return np.ascontiguousarray(grams.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :SHORT]).tobytes()


def _from_short(table: pa.Table, name: str) -> np.ndarray:
    short = _unpacked(table, name, np.uint8).reshape(-1, SHORT)
    grams = np.zeros((len(short), 8), np.uint8)
    grams[:, :SHORT] = short
    return grams.view("<i8").ravel()


def _promising(key: tuple, table: pa.Table) -> pa.Table:
    """The sets whose shared n-grams suffice for a similar partner.

    Gives each its shared n-grams in short, and the rarest of them in full: as many
    as it takes for any similar set to share one.
    """
    keys, at = np.unique(_unpacked(table, "keys", np.int64), return_inverse=True)
    sizes = np.zeros(len(keys), np.int64)
    sizes[at] = _from_planes(table, "sizes")
    owners = np.repeat(at, _from_planes(table, "counts"))
    lengths = [len(x) for x in table.column("found").to_pylist()]
    grams = np.repeat(table.column("origin").to_numpy(), lengths) << 32 | _unpacked(table, "grams", np.uint32)
    found = _unpacked(table, "found", np.uint8)
    order = np.lexsort((grams, found, owners))
    grams = grams[order]
    shared = np.bincount(owners, minlength=len(keys))
    least = -(-SHARE[0] * sizes // SHARE[1])  # n-grams in common with any similar set
    ends = np.cumsum(shared)
    rows = [
        (int(keys[k]), int(sizes[k]), int(shared[k]), _short(own), own[: shared[k] - least[k] + 1].tobytes())
        for k in np.flatnonzero(shared >= least)
        for own in [grams[ends[k] - shared[k] : ends[k]]]
    ]
    kinds = {"set_key": pa.int64(), "size": pa.int64(), "shared": pa.int64(), "grams": pa.binary(), "rarest": pa.binary()}
    return pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(kinds.items())})


def _deal_prefixes(parts: int):
    """Deal the rarest n-grams of each set, of which it shares one with any similar set."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = batch.column("rarest").to_pylist()
            if rarest:
                sizes = np.array([len(x) // 8 for x in rarest])
                grams = mix(np.frombuffer(b"".join(rarest), np.uint64))
                yield _packed(
                    (grams % np.uint64(parts)).astype(np.int64), batch.column("set_key").to_numpy(), sizes,
                    np.repeat(np.arange(len(sizes)), sizes), (grams >> np.uint64(32)).astype(np.uint32),
                )

    return deal


def _hubs(table: pa.Table) -> pa.Table:
    """Links each set with the first that has the same rare n-gram."""
    keys = np.repeat(_unpacked(table, "keys", np.int64), _from_planes(table, "counts"))
    grams = _unpacked(table, "grams", np.uint32)
    order = np.lexsort((keys, grams))
    keys, grams = keys[order], grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    hubs = np.repeat(keys[first], np.diff(np.append(first, len(keys))))
    links = np.unique(np.stack([keys[keys != hubs], hubs[keys != hubs]]), axis=1)
    return pa.table({"src": links[0], "dst": links[1]})


class _Node:
    """Consecutive n-grams that all sets below share; sets: those that end here."""

    __slots__ = ("grams", "children", "sets", "least", "rest", "one")

    def __init__(self, grams: np.ndarray, least: int, rest: int, one: int | None):
        self.grams, self.children, self.sets = grams, {}, []
        self.least, self.rest = least, rest  # smallest set below; most n-grams on a path below this node
        self.one = one  # a set that all sets below are linked with, if known


class PrefixTree:
    """Sets of numbers in ascending order, joined with each set that is added."""

    def __init__(self, sizes: np.ndarray, numbers: int):
        self.sizes, self.parent = sizes, list(range(len(sizes)))
        self.root = _Node(np.zeros(0, np.int64), 1 << 60, 0, None)
        self.marked = np.zeros(numbers + 1, bool)

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def add(self, k: int, grams: np.ndarray) -> None:
        self._link(k, grams)
        self._insert(k, grams)

    def _link(self, k: int, grams: np.ndarray) -> None:
        """Link the set with the group of every similar one in the tree."""
        low, both, size = SHARE[0], sum(SHARE), int(self.sizes[k])
        self.marked[grams] = True
        stack = [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if node.one is not None and self.find(node.one) == self.find(k):
                continue
            if len(node.grams):
                overlap += int(np.count_nonzero(self.marked[node.grams]))
                left = len(grams) - int(np.searchsorted(grams, node.grams[-1], "right"))
            else:
                left = len(grams)
            if both * (overlap + min(left, node.rest)) < low * (size + node.least):
                continue
            for other in node.sets:
                if both * overlap >= low * (size + int(self.sizes[other])):
                    self.parent[self.find(k)] = self.find(other)
            stack += [(child, overlap) for child in node.children.values()]
        self.marked[grams] = False

    def _insert(self, k: int, grams: np.ndarray) -> None:
        node, at, size = self.root, 0, int(self.sizes[k])
        while True:
            node.least, node.rest = min(node.least, size), max(node.rest, len(grams) - at)
            if node.one is not None and self.find(node.one) != self.find(k):
                node.one = None
            if at == len(grams):
                node.sets.append(k)
                return
            child = node.children.get(int(grams[at]))
            if child is None:
                node.children[int(grams[at])] = leaf = _Node(grams[at:], size, 0, k)
                leaf.sets.append(k)
                return
            n = min(len(child.grams), len(grams) - at)
            same = child.grams[:n] == grams[at : at + n]
            n = n if same.all() else int(same.argmin())
            if n < len(child.grams):  # split the node where the sets part
                upper = _Node(child.grams[:n], child.least, child.rest + len(child.grams) - n, child.one)
                child.grams = child.grams[n:]
                upper.children[int(child.grams[0])] = child
                node.children[int(grams[at])] = child = upper
            node, at = child, at + n


def _join(key: tuple, table: pa.Table) -> pa.Table:
    """Links (src, dst) that connect all similar sets of a task."""
    keys, sizes = table.column("set_key").to_numpy(), table.column("size").to_numpy()
    counts = table.column("shared").to_numpy()
    names, numbers, found = np.unique(_from_short(table, "grams"), return_inverse=True, return_counts=True)
    rank = np.empty(len(names), np.int64)
    rank[np.lexsort((names, -found))] = np.arange(len(names))  # the most common first
    numbers, ends = rank[numbers], np.cumsum(counts)
    tree = PrefixTree(sizes, len(names))
    for k in np.argsort(keys):
        tree.add(int(k), np.sort(numbers[ends[k] - counts[k] : ends[k]]))
    roots = np.array([tree.find(k) for k in range(len(keys))], np.int64)
    linked = roots != np.arange(len(keys))
    return pa.table({"src": keys[linked], "dst": keys[roots[linked]]})


def similar_sets(documents: DataFrame) -> DataFrame:
    """(node, label): the keys of different sets that are linked with others, and a
    label for each group of linked ones."""
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = materialize(
        spark,
        documents.select("text").mapInArrow(_deal(parts), PACKED)
        .groupBy("part").applyInArrow(_shared_grams(parts), PACKED + ", origin long")
        .groupBy("part").applyInArrow(_promising, "set_key long, size long, shared long, grams binary, rarest binary"),
        "gram-sets",
    )
    edges = (
        sets.select("set_key", "rarest").mapInArrow(_deal_prefixes(parts), PACKED)
        .groupBy("part").applyInArrow(_hubs, "src long, dst long")
    )
    blocks = materialize(spark, component_labels(edges).withColumnsRenamed({"node": "set_key", "label": "block"}), "blocks")
    # A block that is too large for a task is cut into slices, and every two meet. The
    # n-grams stay out of these joins: they are read when it is settled where each set goes.
    members = sets.select("set_key", "shared").join(blocks, "set_key")
    slices = members.groupBy("block").agg(F.ceil(F.sum("shared") * 2 / F.lit(TASK_GRAMS)).alias("slices"))
    slices = slices.withColumn("slices", F.when(F.col("slices") <= 2, 1).otherwise(F.col("slices")))
    own = F.pmod(F.xxhash64("set_key"), F.col("slices"))
    places = materialize(spark, members.join(slices, "block").select("set_key", "block", "slices", own.alias("own")), "places")
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda x: (x != F.col("own")) | (F.col("slices") == 1)
    )
    met = sets.drop("rarest").join(places, "set_key").select("*", F.explode(others).alias("other"))
    pair = [F.least("own", "other").alias("slice_a"), F.greatest("own", "other").alias("slice_b")]
    links = met.select("block", *pair, "set_key", "size", "shared", "grams").groupBy("block", "slice_a", "slice_b")
    return component_labels(links.applyInArrow(_join, "src long, dst long"))


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more.

    A document's set holds its distinct runs of 5 words, in lower case (A-Z),
    words being parted by spaces, tabs and line breaks; with fewer words, all of
    them are one run. Returns doc_id, n_shingles (the size of the set) and
    component_id, the smallest doc_id that links lead to. Null texts and those
    without words have an empty set and no link. Other columns are ignored.
    """
    spark = documents.sparkSession
    described = materialize(
        spark, documents.select("doc_id", "text").mapInArrow(_describe, "doc_id long, n_shingles long, set_key long"),
        "set-keys",
    )
    # Stored, the sides of the joins below are plain tables, whose hot keys Spark can split.
    labels = materialize(spark, similar_sets(documents).withColumnRenamed("node", "set_key"), "set-labels")
    alone = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = described.where("n_shingles > 0").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_key").alias("label")
    )
    smallest = materialize(spark, grouped.groupBy("label").agg(F.min("doc_id").alias("component_id")), "components")
    return grouped.join(smallest, "label").select("doc_id", "n_shingles", "component_id").union(alone)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one of each group of near-duplicates, all columns kept.

    The smallest doc_id stays; of several rows with it, any one. Rows without a
    doc_id are compared with no others and stay.
    """
    known = documents.where("doc_id IS NOT NULL")
    best = link_near_duplicates(known).where("doc_id = component_id").select("doc_id").distinct()
    kept = known.join(best, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id IS NULL"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return link_near_duplicates(read_table(spark, root, "documents"))
