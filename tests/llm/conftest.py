import random

import pytest

WORDS = "the of and to in a is that for it was on with as be river stone light paper garden window morning".split()


def prose(seed: int, n: int) -> str:
    """Text made up for the tests."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "er", "ing", "s"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, very long, repeated, near copies, other scripts."""
    base, passage = prose(1, 200), prose(2, 90)
    return [
        None, "", " \n\t ", "one", "one two three", "One  TWO\nthree", base, base, base + " end", base.replace("river", "lake", 1),
        prose(3, 60) + " " + passage + " " + prose(4, 40), passage + "\n" + prose(5, 80), "a" * 3000, "日本語 текст 🙂 " * 30,
        "line one\nline one\nline two\nline one\n" + prose(6, 60), prose(7, 6000), "x " * 900,
    ]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The odd texts with ids, a repeated row, a repeated id, a null id and columns whose names operators use too."""
    rows = [(i, t, "kept", i) for i, t in enumerate(odd_texts)]
    rows += [rows[6], (3, "another text under a known id", None, None), (None, prose(8, 70), "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, text_id long").repartition(3)
