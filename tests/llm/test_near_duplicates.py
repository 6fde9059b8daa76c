import random

import pytest

from ledgerflow.llm import near_duplicates
from ledgerflow.llm.near_duplicates import keep_one_of_each, link_near_duplicates


def expected(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if x == old else x for x in group]
    ids = [row[0] for row in rows]
    return {
        ids[k]: (len(sets[k]), min((ids[j] for j in range(len(rows)) if group[j] == group[k] and ids[j] is not None), default=None))
        for k in range(len(rows))
    }


@pytest.mark.parametrize("task_grams", [near_duplicates.TASK_GRAMS, 500])
def test_groups_match_brute_force(table, prose, odd_rows, task_grams, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_GRAMS", task_grams)
    draw, rows = random.Random(5), list(odd_rows)
    for family in range(6):
        words = prose(100 + family, 80).split()
        for copy in range(12):
            own = words[:]
            for _ in range(copy % 5):
                own[draw.randrange(80)] = f"changed{draw.randrange(3)}"
            rows.append((100 + 20 * family + copy, " ".join(own)))
    found = link_near_duplicates(table(rows)).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected(rows)


def test_one_of_each_group_stays(table, odd_rows):
    kept = [row.doc_id for row in keep_one_of_each(table(odd_rows)).collect()]
    wanted = {component for doc_id, (_, component) in expected(odd_rows[:-1]).items()}
    assert sorted(x for x in kept if x is not None) == sorted(wanted)
    assert None in kept
    assert link_near_duplicates(table([])).collect() == []
