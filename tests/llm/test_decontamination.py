import re

from ledgerflow.llm import decontamination
from ledgerflow.llm.decontamination import find_contamination, remove_contaminated

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(texts, items):
    out = []
    for text in texts:
        own, hits, found = words(text), set(), set()
        for item_id, item in items:
            parts = words(item)
            n = min(13, len(parts))
            windows = {tuple(parts[k : k + n]) for k in range(len(parts) - n + 1)} if parts else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hits.update(range(k, k + n))
                    found.add(str(item_id))
        out.append((len(own), sorted(hits), sorted(found)))
    return out


def test_hits_match_brute_force(spark, table, prose, odd_rows, monkeypatch):
    items = [(1, prose(50, 40)), (2, prose(51, 13)), (3, "short item"), (4, "solo"), (5, None), (6, "!?"), (7, prose(50, 40)[20:])]
    rows = odd_rows + [
        (20, prose(60, 30) + " " + prose(50, 40).upper() + "; " + prose(61, 10)), (21, prose(51, 13)), (22, "a Short, ITEM!"),
        (23, "solo solo"), (24, " ".join(prose(50, 40).split()[5:17])), (25, " ".join(prose(50, 40).split()[5:18])),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 200):  # in one part, and in several
        monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
        found = {(row.doc_id, row.text): row for row in find_contamination(table(rows), benchmark).collect()}
        for row, wanted in zip(rows, expected([x[1] for x in rows], items), strict=True):
            got = found[row]
            assert (got.n_words, got.hit_words, got.item_ids) == wanted
    kept = {row.doc_id for row in remove_contaminated(table(rows), benchmark).collect()}
    assert not kept & {20, 21, 22, 23, 25} and {1, 6, 7, 12, 24, None} <= kept


def test_empty_tables(spark, table):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(table([(1, "some text")]), nothing).first().hit_words == []
    assert find_contamination(table([]), nothing).collect() == []
