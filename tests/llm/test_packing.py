import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerflow.llm import packing


def test_pieces_and_places(table, odd_rows, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 12)
    rows = [*odd_rows[:-2], (30, "It's <|endoftext|> 12,5 ÀÉ ÿ İstanbul e\u0301 don't\u00a0stop...")]
    found = packing.pack_documents(table(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted = [(at, min(4096, len(ids) - at), zlib.crc32(ids[at : at + 4096].tobytes())) for at in range(0, len(ids), 4096)]
        own = sorted((row.piece, row.start, row.length, row.ids_crc32) for row in found if row.doc_id == doc_id)
        assert own == [(k, *x) for k, x in enumerate(wanted)]
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(table([])).collect() == []


def test_islands_come_near_the_bound():
    draw = np.random.default_rng(3)
    lengths = draw.integers(1, 4097, 900)
    first = packing.evolve(lengths, [], 1)
    second = packing.evolve(lengths, [first], 2)
    fill = np.bincount(second, lengths)
    assert fill.max() <= 4096 and len(second) == len(lengths)
    assert second.max() <= first.max()
    # Pieces longer than half a sequence cannot share one.
    assert len(fill) <= max(-(-lengths.sum() // 4096), (lengths > 2048).sum()) * 1.03
