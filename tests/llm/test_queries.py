"""The corpus queries over whole tables, against plain Python or numpy over the same rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from compare import tables_dir
from tokenizers import Tokenizer

from tidemark.llm import queries

TABLES = ["sf0.001", "odd"]
TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def read(spark, sf, table, *columns):
    return spark.read.parquet(f"{tables_dir(sf)}/{table}.parquet").select(*columns).collect()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("sf", TABLES)
def test_whitened_embeddings(spark, sf):
    rows = {i: v for i, v in read(spark, sf, "embeddings", "vec_id", "embedding") if v and None not in v and np.isfinite(v).all()}
    x = {i: np.floor(64 * np.array(v)) + 1_000_000 for i, v in rows.items()}
    fitted = np.unique(list(x.values()), axis=0)
    mean, sums = fitted.mean(axis=0), [int(s) for s in fitted.sum(axis=0)]
    values, axes = np.linalg.eigh((fitted - mean).T @ (fitted - mean) / len(fitted))
    values, axes = values[::-1], axes[:, ::-1]
    found = queries.whitened_embeddings(spark, tables_dir(sf)).toPandas()
    assert len(found) == 16 * len(rows)
    for component, part in found.groupby("component"):
        want = np.array([(x[i] - mean) @ axes[:, component - 1] for i in part["vec_id"]]) / np.sqrt(values[component - 1])
        got = part["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-7)
        assert np.allclose(part["explained"], values[component - 1] / values.sum())
    first = found[found["component"] == 1]
    for vec_id, deviation in zip(first["vec_id"], first["deviation"]):
        assert deviation == sum((len(fitted) * int(a) - s) ** 2 for a, s in zip(x[vec_id], sums))
    assert set(found["n"]) == {len(fitted)} and found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("sf", TABLES)
def test_benchmark_passages(spark, sf):
    windows = {}
    for item, text in read(spark, sf, "benchmark", "item_id", "text"):
        words = TOKEN.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    want = {}
    for doc_id, text in read(spark, sf, "documents", "doc_id", "text"):
        words, hit, items = TOKEN.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        want[doc_id] = (doc_id, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    found = [tuple(r) for r in queries.benchmark_passages(spark, tables_dir(sf)).collect()]
    assert sorted(found) == sorted(want.values())
    assert any(r[-1] for r in found)


def documents(spark, sf):
    return {i: t or "" for i, t in read(spark, sf, "documents", "doc_id", "text")}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.mark.parametrize("sf", TABLES)
def test_packed_sequences(spark, sf):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = queries.packed_sequences(spark, tables_dir(sf)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    docs = documents(spark, sf)
    assert pieces.keys() == docs.keys()
    for doc_id, text in docs.items():
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert sum(r.length for r in rows) > 0.9 * 4096 * (len(sequences) - 1)


@pytest.mark.parametrize("sf", TABLES)
def test_exact_duplicates(spark, sf):
    docs, groups = documents(spark, sf), defaultdict(list)
    for i, text in docs.items():
        groups[text].append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t)) for i, t in docs.items()}
    found = queries.exact_duplicates(spark, tables_dir(sf)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("sf", TABLES)
def test_repeated_passages(spark, sf):
    seen, want = set(), set()
    for i, text in sorted(documents(spark, sf).items()):
        words, gone = split(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want.add((i, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert {tuple(r) for r in queries.repeated_passages(spark, tables_dir(sf)).collect()} == want


@pytest.mark.parametrize("sf", TABLES)
def test_near_duplicates(spark, sf):
    prints = {}
    for i, text in documents(spark, sf).items():
        words = split(lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(axis=0)
        prints[i] = sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(hashes))
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids.tolist()], np.uint64)
    close = [np.flatnonzero(np.bitwise_count(values ^ v) <= 2) for v in values]
    component, before = ids.copy(), None
    while before is None or (component != before).any():
        before = component
        component = np.array([before[c].min() for c in close])
    found = {tuple(r)[:3] for r in queries.near_duplicates(spark, tables_dir(sf)).collect()}
    assert found == {(i, f"{prints[i]:016x}", c) for i, c in zip(ids.tolist(), component.tolist())}


@pytest.mark.parametrize("sf", TABLES)
def test_quality_ledger(spark, sf):
    found = {r.doc_id: r for r in queries.quality_ledger(spark, tables_dir(sf)).collect()}
    for i, text in documents(spark, sf).items():
        words = split(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {at for k, w in enumerate(windows) if often[w] > 1 for at in range(k, k + 5)}
        lines = [line for line in text.split("\n") if split(line)]
        r = found.pop(i)
        measured = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.kept and r.base_failed)
    assert not found


@pytest.mark.parametrize("sf", TABLES)
def test_license_notices(spark, sf):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = {r.doc_id: r for r in queries.license_notices(spark, tables_dir(sf)).collect()}
    for i, text in documents(spark, sf).items():
        words = TOKEN.findall(lower(text))
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r, starts = found.pop(i), [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert not found


def test_learned_queries_on_held_out_documents(spark):
    folder = tables_dir("sf0.01")
    docs = {i: (t, lang) for i, t, lang in read(spark, "sf0.01", "documents", "doc_id", "text", "lang")}
    toxic = dict(read(spark, "sf0.01", "labels", "doc_id", "toxic"))
    languages = queries.predicted_languages(spark, folder).collect()
    scores = queries.toxicity_scores(spark, folder).collect()
    for rows in (languages, scores):
        assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 5 == 0 for i in docs}
        assert all(0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", docs[r.doc_id][0] or "")) for r in languages)
    known = [r.lang_pred == docs[r.doc_id][1] for r in languages if r.held_out and docs[r.doc_id][1] and r.lang_pred != "und"]
    assert np.mean(known) > 0.95
    assert all(r.predicted == (r.score >= 0.5) for r in scores)
    high, low = ([r.score for r in scores if toxic.get(r.doc_id) == label and r.held_out] for label in (1, 0))
    assert np.mean([a > b for a in high for b in low]) > 0.7
