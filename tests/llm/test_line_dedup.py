from ledgerflow.llm.line_dedup import MIN_WORDS, remove_repeated_lines


def expected(rows):
    """The rule word for word: runs of any number of lines that occur earlier."""
    lines = {doc_id: [x for x in (text or "").split("\n") if x.encode().split()] for doc_id, text in rows}
    seen, gone = {}, set()
    for size in range(1, 1 + max(map(len, lines.values()))):
        for doc_id in sorted(lines):
            for k in range(len(lines[doc_id]) - size + 1):
                run = tuple(lines[doc_id][k : k + size])
                if sum(len(x.encode().split()) for x in run) >= MIN_WORDS:
                    if run in seen:
                        gone.update((doc_id, k + j) for j in range(size))
                    seen.setdefault(run, (doc_id, k))
    return {
        doc_id: ([x for k, x in enumerate(own) if (doc_id, k) not in gone], len(own)) for doc_id, own in lines.items()
    }


def test_runs_match_the_rule(table, prose):
    shared = "\n".join(prose(k, 3) for k in range(6))  # lines that are too short alone
    rows = [
        (1, prose(20, 30) + "\n" + shared + "\n\n" + prose(21, 12)), (2, prose(22, 15) + "\n" + shared), (3, prose(21, 12)),
        (4, "Yes.\nYes.\n" + prose(23, 11)), (5, "Yes."), (6, None), (7, ""), (8, "\n \n"), (9, prose(20, 30) + "\n" + prose(20, 30)),
        (10, "\n".join(["same short line"] * 40)), (11, prose(24, 20) + "\r\né\n" + prose(20, 30)),
        # Three lines that have enough words together only, and a short line before a long one.
        (12, "\n".join([prose(30, 4), prose(31, 4), prose(32, 4), prose(33, 20)])), (13, "\n".join([prose(34, 20), prose(30, 4), prose(31, 4), prose(32, 4)])),
        (14, "\n".join([prose(35, 5), prose(36, 4), prose(37, 45)])), (15, "\n".join([prose(35, 5), prose(36, 4), prose(37, 45), prose(38, 3)])),
    ]
    found = {row.doc_id: row for row in remove_repeated_lines(table(rows)).collect()}
    for doc_id, (kept, total) in expected(rows).items():
        row = found[doc_id]
        assert [x for x in (row.text or "").split("\n") if x.encode().split()] == kept
        assert (row.n_lines, row.n_removed) == (total, total - len(kept))
    assert found[6].text is None and found[8].text == "\n \n"
    assert found[1].text == rows[0][1]


def test_odd_rows_and_empty_table(table, odd_rows):
    found = remove_repeated_lines(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert [row.n_removed for row in found if row.doc_id in (1, 2, None)].count(0) == 2
    assert remove_repeated_lines(table([])).collect() == []
