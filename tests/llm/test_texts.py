"""Scoring, scanning, tokenising and packing, on texts made up for the tests."""

import heapq
import math
import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import language, licenses, packing, quality, secrets, segmentation, toxicity


def test_quality_measurements():
    text = "a b c d e\n\na b c d e\n#1 é"
    assert quality.measure(text.encode()) == (12, 13, 1, 3, 1, 10, 0)
    assert quality.measure(None) == quality.measure(b"") == (0,) * 7


def test_quality_policies_and_ablation(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    entries = quality.ledger(docs)
    assert entries.count() == len(odd_rows)
    kept = quality.keep_passing(docs, quality.BASE)
    assert kept.columns == docs.columns
    passing = entries.where(quality.passes(F.col("failed"), quality.BASE)).count()
    assert 0 < kept.count() == passing < len(odd_rows)
    few, repeated = sorted(quality.ablation(entries, [quality.BASE]).collect(), key=lambda r: r.rule)
    assert few.documents == len(odd_rows) and few.rejected == len(odd_rows) - passing
    assert few.rejected_alone == few.rejected - repeated.failing


def test_language(make_docs, spark):
    english, german = "the river and the stone of the hill ", "der Fluss und der Stein von dem Berg "
    known = make_docs([(1, english * 9)], "en").union(make_docs([(2, german * 9), (3, None)], "de"))
    model = language.train(known)
    texts = make_docs([(1, english), (2, german), (3, None), (4, "12 ?"), (5, german * 20_000), (6, "")])
    found = texts.select("doc_id", language.predict(texts, model, F.col("text")).alias("p")).collect()
    assert [r.p.lang for r in sorted(found)] == ["en", "de", "und", "und", "de", "und"]
    assert all(0 <= r.p.score <= 1 for r in found)
    chances = np.exp2(-model.bits).reshape(-1, int(model.symbols.max()) + 1, 2).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-3)  # each context's predictions are a distribution
    nothing = language.train(make_docs([]))
    assert texts.select(language.predict(texts, nothing, F.col("text")).alias("p")).where("p.lang <> 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(200)]
    rows = [(" ".join(rng.choice(words, 60)) + " dreadful insulting" * (i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame(rows[:600], "text string, label int"))
    held = spark.createDataFrame([*rows[600:], (None, 0), ("", 0), ("word " * 100_000, 0)], "text string, label int")
    found = held.select("label", toxicity.score(held, model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    nothing = toxicity.train(held.limit(0))
    assert nothing.score(b"any") == 0.5


def test_toxicity_scores_do_not_depend_on_the_sampling_share(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghij"), 7)) for _ in range(200)]
    # Made-up texts: a tenth is toxic, but half of those say nothing that tells.
    tail = lambda i: " dreadful insulting" if i % 20 == 0 else ""
    rows = [(" ".join(rng.choice(words, 40)) + tail(i), int(i % 10 == 0)) for i in range(6000)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"), per_class=600)
    scores = [model.score(text.encode()) for text, label in rows if not label]
    assert 0.03 < np.mean(scores) < 0.08


def test_secrets(make_docs):
    key = lambda i: f"{i * 7919:08x}" * 4  # invented, not a key of anything
    rows = [(i, f'write token = "{key(i)}" here, host{i}.mail.example.com and 4000{i:012d}') for i in range(1, 60)]
    docs = make_docs([*rows, (70, None), (71, ""), (72, "plain"), (72, "plain")])
    words = secrets.common_words(docs)
    forest = secrets.train(secrets.labelled_findings(docs, words))
    found = secrets.scan(docs, forest, words)
    assert {r.candidate for r in found.where("is_secret").collect()} == {key(i) for i in range(1, 60)}
    masked = {r.doc_id: r.text for r in docs.withColumn("text", secrets.mask(F.col("text"), forest, words)).collect()}
    assert masked[5] == rows[4][1].replace(key(5), secrets.MASK)
    assert (masked[70], masked[71], masked[72]) == (None, "", "plain")
    assert secrets.train(secrets.labelled_findings(make_docs([]), [])) == [0.0]


def test_secrets_are_learned_from_findings_with_equal_signs(make_docs):
    # Invented numbers and keys; all numbers have the same signs, and so have all keys.
    rows = [(i, f"card 4000{i:012d} was used") for i in range(3000)]
    docs = make_docs(rows + [(i, f'token = "{i}abcdefabcdefabcdef"') for i in range(5000, 8000)])
    labelled = secrets.labelled_findings(docs, [])
    forest = secrets.train(labelled, per_class=40)
    found = secrets.scan(docs, forest, [])
    assert found.where("is_secret <> (doc_id >= 5000)").count() == 0


def test_short_passwords_and_keys_of_letters_are_found(make_docs):
    # Invented passwords and keys.
    secret = {1: ('password = "{}"', "Tr0ub4dor&3"), 2: ("api_key: '{}'", "QwXrTzUiOpKsDfGh"), 3: ("DB_PASSWORD={} ", "x7Kp!2vQz")}
    plain = {4: "The password: please choose a new one.", 5: 'token = "required"', 6: "max_tokens: 4096"}
    known = [(i, f'token = "{i * 7919:08x}{i * 104729:032x}" and 4000{i:012d}') for i in range(10, 200)]
    docs = make_docs([*known, *((i, form.format(value)) for i, (form, value) in secret.items()), *plain.items()])
    words = secrets.common_words(docs)
    forest = secrets.train(secrets.labelled_findings(docs, words))
    masked = docs.where("doc_id < 10").select("doc_id", secrets.mask(F.col("text"), forest, words).alias("text"))
    expected = {i: form.format(secrets.MASK) for i, (form, _) in secret.items()} | plain
    assert {r.doc_id: r.text for r in masked.collect()} == expected


def test_language_sample_takes_some_of_many_equal_texts(make_docs):
    model = language.train(make_docs([(i, "the same text") for i in range(2000)], "en"), per_language=100)
    assert model.languages == ("en",)


def test_license_notices(make_docs):
    texts = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "x All rights reserved. cc by cc BY",
        3: "Released under the, well, MIT License",
        4: None,
        5: "by",
        6: "of the under the by all general rights",
        7: "word " * 50_000 + "GNU General Public License",
    }
    found = {r.doc_id: r for r in licenses.find_notices(make_docs(texts.items())).collect()}
    labels = {i: sorted((p.label, p.first_word) for p in r.places) for i, r in found.items()}
    assert labels[1] == [("apache-2.0", 0)]
    assert labels[2] == [("cc-by", 4), ("cc-by", 6), ("reserved", 1)]
    assert labels[4] == labels[5] == labels[6] == []
    assert labels[7] == [("gpl", 50_001)]
    assert found[4].n_words == 0 and found[7].n_words == 50_004


def test_license_notices_need_their_words_in_order(make_docs):
    texts = {
        1: "ratings 4.0 4.0 4.0 4.0 4.0 4.0 4.0",
        2: "2.0 " * 9,
        3: "4.0 4.0 licensed under CC BY-NC 4.0 4.0 4.0",
        4: "version 2 0 license version apache license the apache under the licensed under",
    }
    found = {r.doc_id: [p.label for p in r.places if not p.exact] for r in licenses.find_notices(make_docs(texts.items())).collect()}
    assert found == {1: [], 2: [], 3: ["cc-by-nc-4.0"], 4: []}


def test_usual_wordings_of_licenses(make_docs):
    texts = {
        "Licensed under the MIT License": "mit",
        "This tool is distributed under the terms of the MIT licence.": "mit",
        "It is available under the Apache License 2.0": "apache-2.0",
        "released under the GNU General Public License, version 2": "gpl-2.0",
        "released under the GNU General Public License v3": "gpl-3.0",
        "licensed under the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "you can change it under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, version 3 of the License, or (at your option) any later version": "agpl-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
        "published under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
        "licensed under the 3-Clause BSD License": "bsd",
        "licensed under the terms that the buyer and the seller agree on": None,
    }
    found = licenses.find_notices(make_docs(enumerate(texts))).collect()
    labels = {r.doc_id: [p.label for p in r.places if not p.exact] for r in found}
    assert labels == {i: [label] if label else [] for i, label in enumerate(texts.values())}


@pytest.fixture(scope="module")
def segmenter():
    return segmentation.Segmenter(segmentation._model(None))


@pytest.mark.parametrize("text", ["the cat", "ab\ncd", "año x,", "", "  two  sp", "hello 日x", "▁"])
def test_best_segmentations(segmenter, text):
    normal = segmenter.model.normalize(text)
    every = []

    def extend(at, score, ids):
        if at == len(normal):
            every.append((score, ids))
            return
        for end in range(at + 1, len(normal) + 1):
            if normal[at:end] in segmenter.pieces:
                piece, gain = segmenter.pieces[normal[at:end]]
                extend(end, score + gain, ids + piece)
        if normal[at] not in segmenter.pieces:
            gain, piece = segmenter._fallback(normal[at])
            extend(at + 1, score + gain, ids + piece)

    extend(0, 0.0, b"")
    (found,) = segmenter.encode([text], 4)
    assert len(found) == min(4, len(every)) and len({ids for _, ids in found}) == len(found)
    assert all(math.isclose(a, b, abs_tol=1e-9) for (a, _), b in zip(found, sorted((s for s, _ in every), reverse=True)))


def test_side_by_side_pass_equals_single_pass(segmenter):
    words = ["▁theatre", "▁mañana", "▁a", "xyzzy", "▁été", "1234567", "▁international"]
    segmenter._viterbi_side_by_side(words)
    for word in words:
        score, ids, loss = segmenter._viterbi(word)
        assert segmenter.solved[word][1] == ids
        assert np.allclose(segmenter.solved[word][::2], (score, loss))


@pytest.mark.parametrize("text", ["".join(random.Random(1).choices("ACGT", k=20_000)), "ab" * 4_000])
def test_long_stretches_take_bounded_work(segmenter, text):
    pushed = []
    push = heapq.heappush
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segmentation.heapq, "heappush", lambda queue, entry: (pushed.append(1), push(queue, entry)))
        (found,) = segmenter.encode([text], 3)
    assert len({ids for _, ids in found}) == 3 and [s for s, _ in found] == sorted((s for s, _ in found), reverse=True)
    assert len(pushed) <= 3 * len(text) * segmenter.longest


def test_more_alternatives_begin_with_the_same_ones(segmenter):
    text = "international theatre mañana extraordinary " * 15
    (ten,), (three,) = segmenter.encode([text], 10), segmenter.encode([text], 3)
    assert len({ids for _, ids in ten}) == 10
    assert np.allclose([s for s, _ in ten[:3]], [s for s, _ in three])


def test_segmentation_round_trip(make_docs, odd_rows):
    found = segmentation.encode(make_docs(odd_rows), n_best=2, with_text=True)
    assert found.where(~F.col("decoded").eqNullSafe(segmentation.decode(found, F.col("ids")))).count() == 0
    back = found.where("rank = 1").select("doc_id", segmentation.decode(found, F.col("ids")).alias("text")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t in odd_rows)
    assert segmentation.encode(make_docs([])).count() == 0


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.Encoder(f.read())


def test_packing_holds_every_token_once(make_docs, odd_rows):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(i, t) for i, t in odd_rows if i not in (None, 70)]
    rows += [(90, "It's 12,5 Été Straße İI ΟΔΟΣ <|endoftext|> a b don't..., x.y,")]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(make_docs(rows)).collect():
        assert crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p for _, p in sorted(pieces[i])), "<u4").tolist() == ids
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert packing.pack(make_docs([])).count() == 0


@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \t\n\x1c\x1d\x85\xa0\u2028'sté.,A<|endoftext|>"))))
def test_ids_equal_the_tokenizers(encoder, text):
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(text), "<u4").tolist() == ids


def test_packing_balances_cost():
    sequences, costs = packing.balance([900, 100, 500, 500, 1000, 0, 2100], 1000, lambda n: n + n * n / 1000)
    assert sorted(sum(n for *_, n in s) for s in sequences)[1:] == [1000] * (len(sequences) - 1) or max(costs) <= 2000
    assert sum(n for s in sequences for *_, n in s) == 5100
