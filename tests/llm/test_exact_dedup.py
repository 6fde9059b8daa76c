import hashlib
import re

import pytest

from ledgerflow.llm import exact_dedup


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()


@pytest.mark.parametrize("bits", [8, exact_dedup.SEGMENT_BITS])
def test_groups_match_brute_force(table, odd_rows, bits, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BITS_PER_TEXT", bits)
    found = exact_dedup.deduplicate(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    groups = {}
    for doc_id, text in odd_rows:
        groups.setdefault(normal(text), []).append((-len(text or ""), doc_id if doc_id is not None else 1 << 60, doc_id))
    texts = dict(odd_rows)
    for row in found:
        own = groups[normal(texts[row.doc_id])]
        assert (row.keep_id, row.group_size) == (min(own)[2], len(own))
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(normal(texts[row.doc_id])).hexdigest()


def test_empty_table(table):
    assert exact_dedup.deduplicate(table([])).collect() == []
