import random

from ledgerflow.llm.pseudo_likelihood import score_documents


def test_order_of_words_counts(table):
    """Made-up sentences follow a fixed pattern; shuffled ones hold the same words."""
    draw = random.Random(1)
    parts = [["the", "a"], ["old", "red", "big"], ["cat", "dog", "bird"], ["sees", "likes"]]
    sentence = lambda: [draw.choice(part) for part in parts]
    rows = []
    for k in range(600):
        words = [word for _ in range(30) for word in sentence()]
        if k % 20 == 0:
            draw.shuffle(words)
        rows.append((k, " ".join(words)))
    found = {row.doc_id: row.mean_log_likelihood for row in score_documents(table(rows)).collect()}
    shuffled = [found[k] for k in range(0, 600, 20)]
    assert max(shuffled) < min(value for k, value in found.items() if k % 20)


def test_odd_rows(table, odd_rows):
    found = score_documents(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        assert row.log_likelihood <= 0
        assert (row.mean_log_likelihood is None) == (row.n_words == 0) == (row.doc_id in (6, 7, 8))
    assert score_documents(table([])).collect() == []
    assert [row[1:] for row in score_documents(table([(1, None), (2, " ")])).collect()] == [(0, 0.0, None)] * 2


def test_words_are_told_from_their_neighbours_in_a_large_vocabulary(table):
    """Made-up texts of 1500 words, each always followed by the same other; no text is like another."""
    draw = random.Random(2)
    pairs = [(f"left{k}", f"right{k}") for k in range(750)]
    rows = []
    for k in range(1200):
        words = [word for pair in draw.choices(pairs, k=100) for word in pair]
        if k % 20 == 0:
            lefts, rights = words[::2], words[1::2]
            draw.shuffle(rights)
            words = [word for pair in zip(lefts, rights, strict=True) for word in pair]
        rows.append((k, " ".join(words)))
    found = {row.doc_id: row.mean_log_likelihood for row in score_documents(table(rows)).collect()}
    mixed = [found[k] for k in range(0, 1200, 20)]
    assert max(mixed) < min(value for k, value in found.items() if k % 20)


def test_scores_of_rare_words_do_not_depend_on_unrelated_ones(table):
    """Made-up words that occur once are equally likely, however many others there are."""
    rows = [(k, " ".join(f"w{k}x{n}" for n in range(1000))) for k in range(200)]
    found = [row.mean_log_likelihood for row in score_documents(table(rows)).collect()]
    assert max(found) - min(found) < 0.02
