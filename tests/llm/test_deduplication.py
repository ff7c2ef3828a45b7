"""Exact, near and passage deduplication against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import exact, passages, simhash


@given(st.lists(st.integers(0, 2**48 - 1), unique=True))
def test_golomb_round_trip(values):
    values = np.array(sorted(values), np.uint64)
    assert exact.golomb_decode(exact.golomb_encode(values)).tolist() == values.tolist()


def test_exact_groups(make_docs, odd_rows):
    found = exact.mark_duplicates(make_docs(odd_rows)).collect()
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[hashlib.sha256((text or "").encode()).digest()].append(-1 if i is None else i)
    assert len(found) == len(odd_rows)
    for digest, ids in groups.items():
        rows = [r for r in found if bytes(r.digest) == digest]
        assert {r.group_size for r in rows} == {len(ids)}
        assert {-1 if r.keep_id is None else r.keep_id for r in rows} == {max(ids)}
        assert [r.doc_id for r in rows if r.kept] == [None if max(ids) == -1 else max(ids)]


def test_exact_drop_keeps_one_row_of_each_text(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t in odd_rows})


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints):
    """For each fingerprint the smallest position that a chain of close ones leads to."""
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            best = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= best < least[i]
            least[i] = min(least[i], best)
    return least


def test_near_duplicates(make_docs, odd_rows):
    rows = [(i, t) for i, t in odd_rows if i is not None and i != 70]
    found = {r.doc_id: r for r in simhash.near_duplicates(make_docs(rows)).collect()}
    prints = [brute_simhash(t) for _, t in rows]
    assert [found[i].print % 2**64 for i, _ in rows] == prints
    assert [found[i].component_id for i, _ in rows] == [rows[j][0] for j in reachable(prints)]


def test_crowded_buckets_lose_no_link(spark):
    """Many fingerprints around one, more than a bucket pairs up, and a chain that leaves them."""
    near = [0] + [1 << i for i in range(50)] + [3 << 60, 15 << 60, (1 << 40) - 1]
    signed = [p - 2**64 if p >> 63 else p for p in near]
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"))
    roots = {r.node: r.root for r in simhash.components(edges).collect()}
    group = reachable(near)
    for i, p in enumerate(signed):
        for j, q in enumerate(signed):
            assert (roots.get(p, p) == roots.get(q, q)) == (group[i] == group[j])


def test_near_duplicate_stage_keeps_the_smallest_id(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert kept.columns == docs.columns
    assert ids.count(70) == 1 and 7 in ids and not set(range(40, 60)) & set(ids)


def test_near_duplicate_stage_tells_texts_with_one_id_apart(make_docs, odd_rows):
    page, other, third = (" ".join(f"{w}{i * k % 89}" for i in range(300)) for w, k in (("a", 7), ("b", 11), ("c", 13)))
    rows = [(1, page), (5, page), (5, other), (5, other), (6, other), (5, third), (7, "short text")]
    kept = simhash.keep_one_of_each(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, page), (5, other), (5, third), (7, "short text")])


@pytest.mark.parametrize("stage", [exact.drop_duplicates, simhash.keep_one_of_each])
def test_stages_accept_columns_with_inner_names(make_docs, stage):
    """The names are those that the stages use inside."""
    docs = make_docs([(1, "a b c d"), (2, "a b c d"), (3, "x"), (3, "x")])
    for name in ("_id", "_digest", "stays", "first", "kept", "root", "component_id", "group_size", "keep_id"):
        docs = docs.withColumn(name, docs.text)
    found = stage(docs)
    assert found.columns == docs.columns and sorted(r.text for r in found.collect()) == ["a b c d", "x"]


@pytest.mark.parametrize("block_bytes", [1 << 22, 20_000])
def test_repeated_passages(make_docs, odd_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    rows = [(i, t) for i, t in odd_rows if i is not None]
    found = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeats(make_docs(rows)).collect())
    seen, expected = set(), []
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert found == sorted(expected)


@pytest.mark.parametrize("operator", [exact.mark_duplicates, exact.drop_duplicates, simhash.near_duplicates, simhash.keep_one_of_each, passages.remove_repeats])
def test_empty_table(make_docs, operator):
    assert operator(make_docs([])).count() == 0
