import re
from collections import Counter

import pytest

from ledgerflow.llm import phrase_dedup
from ledgerflow.llm.phrase_dedup import LENGTH, remove_repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(texts):
    own = [words(text) for text in texts]
    counts = Counter(tuple(x[k : k + LENGTH]) for x in own for k in range(len(x) - LENGTH + 1))
    for x in own:
        gone = set()
        for k in range(len(x) - LENGTH + 1):
            if counts[tuple(x[k : k + LENGTH])] > 1:
                gone.update(range(k, k + LENGTH))
        yield [word for k, word in enumerate(x) if k not in gone]


@pytest.mark.parametrize("subtree", [1, 20, 100_000])
def test_rest_matches_brute_force(table, prose, odd_rows, subtree, monkeypatch):
    monkeypatch.setattr(phrase_dedup, "SUBTREE_SUFFIXES", subtree)
    monkeypatch.setattr(phrase_dedup, "GROUP_SUFFIXES", 50)
    passage = prose(70, 45)
    exactly, short = (" ".join(passage.split()[:n]) for n in (LENGTH, LENGTH - 1))
    rows = odd_rows + [
        (40, f"{prose(71, 50)} {passage}\n{prose(72, 50)}"), (41, f"{prose(73, 50)}\t{exactly} {prose(74, 3)}"),
        (42, short), (43, f"{prose(75, 40)} {short} {prose(76, 40)}"), (44, "a b " * 40), (45, exactly), (46, "x " * 36), (47, "y " * 35),
        (48, passage.upper()), (49, " ".join([passage] * 3) + " end"), (50, f" {exactly} "), (51, "\x00   " * 50 + "漢字"),
    ]
    found = {(row.doc_id, row.n_words): row for row in remove_repeated_passages(table(rows)).collect()}
    for (doc_id, text), kept in zip(rows, expected([text for _, text in rows]), strict=True):
        row = found[doc_id, len(words(text))]
        assert row.kept == " ".join(kept)
        assert sum(x.end - x.begin for x in row.removed) == row.n_words - len(kept)


def test_empty_table(table):
    assert remove_repeated_passages(table([])).collect() == []
