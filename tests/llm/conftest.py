import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, row string, digest string, print string, label string, n string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with a language and further columns whose names operators use inside."""

    def make(rows, lang=None):
        return spark.createDataFrame([(i, t, lang, None, "r", "d", "p", "l", "n") for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank and very long ones, copies, near copies and repeated rows."""
    rng = random.Random(5)
    words = ["sun", "river", "stone", "été", "über", "cloud,", "Tree.", "of", "the", "42"]
    page = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = page(60), page(30_000)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, long), (6, long), (7, shared), (8, page(30) + " " + shared)]
    rows += [(i, page(40)) for i in range(10, 40)] + [(i, shared) for i in range(40, 60)]
    rows += [(60 + i, shared + f" end{i}") for i in range(5)] + [(70, "twice"), (70, "twice"), (None, shared), (None, "no id")]
    return rows
