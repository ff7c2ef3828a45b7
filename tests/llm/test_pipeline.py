"""The pipeline from raw documents to sequences, with a stop on the way."""

import hashlib

import pytest
from compare import tables_dir

import corpus_pipeline


def test_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    folder, results = tables_dir("sf0.001"), str(tmp_path)
    calls = []

    def watched(name, stage, stop=False):
        def run(*args):
            calls.append(name)
            if stop:
                raise RuntimeError("stopped")
            return stage(*args)

        return name, run

    stages = list(corpus_pipeline.STAGES)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, stop=i == 3) for i, (n, s) in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, results)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s) for n, s in stages])
    packed = corpus_pipeline.run(spark, folder, results)
    names = [n for n, _ in stages]
    assert calls == names[:4] + names[3:]

    read = lambda number: {r.doc_id: r.text for r in spark.read.parquet(f"{results}/{number}").collect()}
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    good, once, apart, masked = map(read, range(4))
    assert good.keys() <= docs.keys() and len(good) > len(docs) / 2
    digests = [hashlib.sha256((t or "").encode()).digest() for t in good.values()]
    assert len(once) == len(set(digests)) == len({t or "" for t in once.values()})
    assert apart.keys() <= once.keys() and masked.keys() == apart.keys()
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == masked.keys()
