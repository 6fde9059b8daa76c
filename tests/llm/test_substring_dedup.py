from collections import Counter

from ledgerflow.llm.substring_dedup import LENGTH, remove_repeated_strings


def expected(texts):
    counts = Counter(text[k : k + LENGTH] for text in texts for k in range(len(text) - LENGTH + 1))
    for text in texts:
        covered = [False] * len(text)
        for k in range(len(text) - LENGTH + 1):
            if counts[text[k : k + LENGTH]] > 1:
                covered[k : k + LENGTH] = [True] * LENGTH
        yield bytes(x for x, gone in zip(text, covered, strict=True) if not gone)


def test_rest_matches_brute_force(table, prose, odd_rows):
    passage = prose(70, 40)
    rows = [row for row in odd_rows if row[0] != 12] + [
        (40, prose(71, 50) + passage[:199] + prose(72, 50)), (41, prose(73, 50) + passage + prose(74, 30)),
        (42, passage[50:252]), (43, "ab" * 150 + prose(75, 30) + "ab" * 101), (44, "x" * 200), (45, "é" * 99), (46, "y" * 200 + "z" + "y" * 199),
        (47, prose(76, 9) + passage[3:203]), (48, "\x00" * 230), (49, prose(77, 60) + "\x00" * 60),
    ]
    texts = [(text or "").encode() for _, text in rows]
    found = {(row.doc_id, row.n_bytes): row for row in remove_repeated_strings(table(rows)).collect()}
    for (doc_id, _), text, kept in zip(rows, texts, expected(texts), strict=True):
        row = found[doc_id, len(text)]
        assert bytes(row.kept) == kept
        assert sum(x.end - x.begin for x in row.removed) == len(text) - len(kept)


def test_empty_table(table):
    assert remove_repeated_strings(table([])).collect() == []
