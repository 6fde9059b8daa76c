import re
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import filter_audit
from ledgerflow.llm.filter_audit import audit_filters, document_term_matrix, unpack


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(documents, labels):
    last = 1 << 63
    rows = []
    for doc_id, text, source in documents:
        text, own = text or "", words(text)
        failed = {
            "A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((x or "") == text and (last if k is None else k) < (last if doc_id is None else doc_id) for k, x, _ in documents),
        }
        rows.append((source or "", {k for k, bad in failed.items() if bad}, *labels.get(doc_id, (0, 0))))
    for part in {row[0] for row in rows}:
        own, lines, total = [row[1:] for row in rows if row[0] == part], {}, Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                total[name] += len(out)
                lines["".join(order), step] = (
                    len(left), len(out), sum(name in row[0] for row in own) - len(out), sum(row[0] == {name} for row in own),
                    sum(row[1] == 1 for row in out), sum(row[2] == 1 for row in out),
                )
        for (order, step), line in lines.items():
            yield part, order, step, *line, total[order[step - 1]]


def test_report_matches_playing_all_orders_through(spark, table, prose, odd_rows):
    sources = ["web", None, "", "books"]
    rows = [(doc_id, text, sources[k % 4]) for k, (doc_id, text) in enumerate(odd_rows)] + [
        (20 + k, " ".join(f"{prefix}{x}" for x in range(n)), sources[k % 3])
        for k, (prefix, n) in enumerate([("A", 49), ("A", 50), ("a", 60), ("#", 70), ("ABCDEF", 70), ("a", 60), ("é", 60), ("a", 60)])
    ] + [(40, "same " * 60, "web"), (41, "same " * 60, "web"), (39, " ".join(map(str, range(65))) + " 1" * 35, "web"), (38, " ".join(map(str, range(64))) + " 1" * 36, "web")]
    labels = {20: (1, 0), 22: (1, 1), 25: (0, 1), 27: (None, 1), 2: (1, None), 40: (1, 1)}
    documents = table(rows, "doc_id long, text string, source string")
    marked = spark.createDataFrame([(k, *x) for k, x in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(documents, marked).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, labels))


@pytest.mark.parametrize("part", [1000, 1 << 24])
def test_matrix_gives_the_word_counts_back(table, odd_rows, part, monkeypatch):
    monkeypatch.setattr(filter_audit, "PART_BYTES", part)
    rows = [(k, text, "x") for k, (_, text) in enumerate(odd_rows)]
    matrix, dictionary = document_term_matrix(table(rows, "doc_id long, text string, source string"))
    names = {row.word_id: row.word for row in dictionary.collect()}
    assert len(names) == len(set(names.values())) == len({x for _, text, _ in rows for x in words(text)})
    found = {}
    for shard in matrix.collect():
        for k, row in enumerate(shard.rows):
            cells = slice(shard.row_starts[k], shard.row_starts[k + 1])
            columns, counts = unpack(shard.columns, np.int64)[cells], unpack(shard.counts, np.int32)[cells]
            found[row.doc_id] = {names[a]: n for a, n in zip(columns.tolist(), counts.tolist(), strict=True)}
    assert found == {k: Counter(words(text)) for k, text, _ in rows}


def test_empty_tables(spark, table):
    none = table([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(none, labels).collect() == []
    some = audit_filters(table([(1, "one", "x")], "doc_id long, text string, source string"), labels)
    assert some.count() == 600


def test_hashing_words_takes_little_more_memory_than_the_words():
    lists = pa.array([b"some words of a list " * 50_000] * 4)
    tracemalloc.start()
    data, starts, ends, hashes, first = filter_audit._hashed_words(lists)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first.tolist() == [250_000 * k for k in range(5)]
    assert len(np.unique(hashes)) == 5
    assert peak < 16 * len(data)


def test_words_have_the_same_hash_in_every_piece(monkeypatch):
    text = b"a " + b"long" * 20 + b" word, a word, " + "größer ".encode() + b"a" * 7
    whole = filter_audit._hashed_words(pa.array([text]))[3]
    monkeypatch.setattr(filter_audit, "HASHED_BYTES", 8)
    assert filter_audit._hashed_words(pa.array([text]))[3].tolist() == whole.tolist()


@pytest.mark.parametrize("numbers", [[], [0], [255, 0], [256, 1, 65_536, 7], [1 << 31, 3]])
def test_packed_numbers_come_back(numbers):
    packed = filter_audit._narrow(np.array(numbers, np.int64))
    assert filter_audit._widen(packed).tolist() == numbers
