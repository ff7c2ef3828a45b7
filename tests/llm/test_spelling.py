import random
import re
from collections import Counter

from tidemark.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, ratio):
    form, rows = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = [n, len(others), counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, *rows[word])
    return rows


def test_equals_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 7))) for _ in range(400)}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in words} | {"colour": 1, "color": 5, "colors": 25, "colder": 5}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(table, ratio=5).collect()}
    assert found == brute_force(counts, 5)
    assert found["colour"][:2] == ("color", "colors")


def test_counts_runs_of_letters(spark, make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    docs = odd_rows + [(300, "ÉTÉ été ÀÿÉabc x1y river_RIVER\x00rivers naïve")]
    found = {r.word: r.n for r in spelling.count_words(make_docs(docs), min_length=3, min_count=2).collect()}
    lowered = ["".join(c.lower() if c.isascii() else c for c in t or "") for _, t in docs]
    want = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 3)
    assert found == {w: n for w, n in want.items() if n >= 2}


def test_empty_tables(spark, make_docs):
    for docs in ([], [(1, None), (2, ""), (3, "a b c")]):
        words = spelling.count_words(make_docs(docs))
        assert spelling.group_variants(words).collect() == []
