"""Small document tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone lantern maple harbour quiet copper meadow signal winter orchard velvet".split()


@pytest.fixture(scope="session")
def prose():
    """A function giving n words of made-up prose, the same for the same seed."""

    def write(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ing"]) + str(draw.randrange(50)) for _ in range(n))

    return write


@pytest.fixture(scope="session")
def table(spark):
    """A function making a table of (doc_id, text) with columns whose names clash."""

    def make(rows: list[tuple], schema: str = "doc_id long, text string"):
        extra = [(*row, "x", 7, None) for row in rows]
        return spark.createDataFrame(extra, schema + ", score string, part int, kept boolean").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Copies, near copies, a long text, nulls, blanks, and a repeated row."""
    base = prose(1, 120)
    return [
        (1, base), (2, base), (3, base + " "), (4, base.replace("maple", "birch", 2)), (5, prose(2, 90)),
        (6, None), (7, ""), (8, " \n\t "), (9, "one two"), (10, "One\ntwo"), (11, "é ß 漢字 ok"), (12, prose(3, 9000)),
        (13, "a" * 700), (14, prose(4, 60) + "\n" + base[:600]), (15, prose(5, 80)), (15, prose(5, 80)), (None, prose(6, 50)),
    ]
