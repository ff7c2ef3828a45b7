import random
import re

import pytest

from tidemark.llm import contamination


def split(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, window):
    """Words hit and items found, by comparing every window with every place."""
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        item_words = split(item_text)
        size = min(window, len(item_words))
        for i in range(len(item_words) - size + 1 if size else 0):
            for p in range(len(words) - size + 1):
                if words[p : p + size] == item_words[i : i + size]:
                    hit |= set(range(p, p + size))
                    found.add(item)
    return len(words), len(hit), found


@pytest.fixture(scope="module")
def tables(odd_rows):
    """Made-up items, some planted in the documents whole, in part, twice or with other punctuation."""
    rng = random.Random(8)
    letters = lambda n: " ".join(rng.choices("abc", k=n))
    items = [(i, letters(rng.randint(4, 30))) for i in range(12)]
    items += [(20, None), (21, " .,! "), (22, "One"), (23, "a a a a a a a"), (24, "Été, ÉTÉ été × 7 7"), (3, items[3][1]), (25, items[4][1])]
    docs = [(i, t) for i, t in odd_rows if len(t or "") < 10_000] + [(100 + i, letters(rng.randint(0, 60))) for i in range(60)]
    docs += [(200, f"x {items[0][1]} y {items[1][1]}"), (201, items[5][1].upper().replace(" ", " -\n")), (202, "a " * 500)]
    docs += [(203, "été × 7 7"), (204, "Été ÉTÉ été×7 7 é")]
    return docs, items


@pytest.mark.parametrize("block_bytes,shard_words", [(1 << 20, 1 << 22), (200, 300)])
def test_equals_brute_force(spark, make_docs, tables, monkeypatch, block_bytes, shard_words):
    monkeypatch.setattr(contamination, "SHARD_WORDS", shard_words)
    docs, items = tables
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(make_docs(docs), benchmark, window=5, block_bytes=block_bytes).collect()
    text = dict(docs)
    assert sorted(r.doc_id or 0 for r in found) == sorted(i or 0 for i, _ in docs)
    for r in found:
        if r.doc_id is None:
            continue
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == brute_force(text[r.doc_id], items, 5), r.doc_id
        words = split(text[r.doc_id])
        for m in r.matches:
            theirs = split(next(t for i, t in items if i == m.item_id))[m.item_word : m.item_word + m.n_words]
            assert words[m.first_word : m.first_word + m.n_words] == theirs


def test_longest_match_and_its_place(spark, make_docs):
    benchmark = spark.createDataFrame([("q", "p q r s t u v w")], "item_id string, text string")
    found = contamination.find_passages(make_docs([(1, "a q r s t b s t u v w")]), benchmark, window=3).first()
    assert [(m.item_id, m.item_word, m.first_word, m.n_words) for m in found.matches] == [("q", 1, 1, 4), ("q", 3, 6, 5)]
    assert found.n_hit == 9


def test_removes_only_affected_documents(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = make_docs([(1, "one two three four five"), (1, "clean"), (None, "One, two three. Four"), (None, None), (2, "two three four")])
    kept = contamination.remove_contaminated(docs, benchmark, window=4)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "clean"), (None, None), (2, "two three four")}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(make_docs([]), none).collect() == []
    assert [(r.n_words, r.n_hit, r.matches) for r in contamination.find_passages(make_docs([(1, "a b")]), none).collect()] == [(2, 0, [])]
