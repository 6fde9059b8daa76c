import math
import re

from ledgerflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in TERM.findall(text or "")]


def expected(documents, queries, most):
    own = [(doc_id, terms(text)) for doc_id, text in documents]
    n, total = sum(bool(x) for _, x in own), sum(len(x) for _, x in own)
    for item_id, text in queries:
        found = []
        for doc_id, words in own:
            score = 0
            for term in terms(text):
                df, tf = sum(term in x for _, x in own), words.count(term)
                m = 75 + 25 * len(words) * n // total
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                found.append((-score, 1 << 63 if doc_id is None else doc_id, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(found)[:most], 1):
            yield item_id, rank, doc_id, -score


def test_ranking_matches_brute_force(spark, table, prose, odd_rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(lexical_search, "BLOCK_WEIGHTS", 100)
    short = [row for row in odd_rows if row[0] != 12] + [(12, prose(3, 900)), (30, "Ä ä maple9,maple9 x\x00y")]
    queries = [
        (1, prose(1, 40)), (2, "maple9 MAPLE9 ok-OK"), (3, None), (4, "..."), (5, "Ä"), (6, "漢字 é"), (7, prose(3, 8)), (7, "one"), (8, "nowhere"), (None, "two y"),
    ]
    found = lexical_search.search(table(short), spark.createDataFrame(queries, "item_id long, text string"), most=4)
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(short, queries, 4), key=key)


def test_parts_of_the_queries_give_the_same(spark, table, prose, monkeypatch):
    documents = table([(k, prose(k, 40)) for k in range(60)])
    queries = spark.createDataFrame([(k, prose(k + 20, 6)) for k in range(9)], "item_id long, text string")
    whole = sorted(lexical_search.search(documents, queries).collect())
    monkeypatch.setattr(lexical_search, "PART_BYTES", 200)
    assert whole and sorted(lexical_search.search(documents, queries).collect()) == whole


def test_empty_tables(spark, table):
    some, none = table([(1, "one two")]), table([])
    item = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(none, item).collect() == []
    assert lexical_search.search(some, item.where("false")).collect() == []
