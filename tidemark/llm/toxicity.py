"""Toxicity by compression distance.

Two zstandard dictionaries are built, one from toxic and one from ordinary
text.  A text is cut into windows, and each is compressed with both; toxic
wording takes fewer bytes with the toxic dictionary.  How many windows save
how much decides, by thresholds and weights calibrated on labelled texts that
the dictionaries were not built from.

A window is one word with the blanks around it.  That keeps the comparison
sharp, as nothing else in the window can outweigh the word, and lets a word met
again be looked up.  A fixed frame around it, of which the dictionaries know the
first part, makes so short an input compress at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import sample_per_class
from tidemark.sources import cut_lineage

_WORD = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")  # letters, and whatever is not ASCII
_FRAME = b" 0123456789abcdef", bytes(range(1, 9))
SAVINGS = tuple(range(1, 9))
CACHED_WORDS = 1_000_000


def words(data: bytes) -> list[bytes]:
    return _WORD.findall(data.lower())


def word_counts(texts: DataFrame) -> DataFrame:
    """In how many ordinary and toxic texts (``label`` 0 and 1) each word occurs; the empty word counts the texts."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text, label in zip(batch["text"], batch["label"]):
                found.update((w, label) for w in {b"", *words(text)})
            yield pd.DataFrame([(w, n * (1 - y), n * y) for (w, y), n in found.items()], columns=["word", "ordinary", "toxic"])

    counted = texts.select("text", "label").mapInPandas(run, "word binary, ordinary long, toxic long")
    return counted.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def dictionaries(counts: DataFrame, common: int = 300, own: int = 400, min_z: float = 5.0) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary, of equal length.

    Each holds the words that mark its class, then the ``common`` ones of
    ordinary text, as zstandard finds what stands last most cheaply.  A word
    marks toxic text if its share of toxic texts lies ``min_z`` standard errors
    above its share of ordinary ones; the strongest ``own`` are taken.
    """
    total = counts.where(F.length("word") == 0).first()
    n_ordinary, n_toxic = (max(1, total[c]) for c in ("ordinary", "toxic")) if total else (1, 1)
    share = (F.col("toxic") + F.col("ordinary") + 1) / (n_ordinary + n_toxic + 2)
    z = (F.col("toxic") / n_toxic - F.col("ordinary") / n_ordinary) / F.sqrt(
        share * (1 - share) * (1 / n_ordinary + 1 / n_toxic)
    )
    texts = counts.where(F.length("word") > 0)
    marking = texts.where(F.length("word") > 3).withColumn("z", z).where(F.col("z") > min_z)
    toxic = [bytes(r.word) for r in marking.orderBy(F.desc("z"), "word").limit(own).collect()]
    frequent = [bytes(r.word) for r in texts.orderBy(F.desc("ordinary"), "word").limit(common + 3 * own).collect()]
    frequent = [word for word in frequent if word not in set(toxic)]
    shared = b" " + b" ".join(frequent[:common][::-1]) + b" " + _FRAME[0]
    special = b" " + b" ".join(toxic[::-1])
    plain = b" " + b" ".join(frequent[common:])
    return plain[: len(special)].ljust(len(special)) + shared, special + shared


@dataclass
class Model:
    """The two dictionaries, and the weights of the savings."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVINGS) + 3))
    _saved: dict[bytes, int] = field(default_factory=dict, repr=False)
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> tuple:
        return self.ordinary, self.toxic, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def saving(self, word: bytes) -> int:
        """By how many bytes the toxic dictionary shortens a word's window more than the ordinary one."""
        known = self._saved.get(word)
        if known is None:
            if not self._compressors:
                settings = zstandard.ZstdCompressionParameters(
                    window_log=17, hash_log=15, chain_log=15, search_log=6, min_match=5,
                    strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0,
                )
                for content in (self.ordinary, self.toxic):
                    known_text = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                    self._compressors.append(
                        zstandard.ZstdCompressor(dict_data=known_text, compression_params=settings)
                    )
            if len(self._saved) > CACHED_WORDS:
                self._saved.clear()
            window = b"%b %b %b" % (_FRAME[0], word, _FRAME[1])
            plain, toxic = (len(c.compress(window)) for c in self._compressors)
            known = self._saved[word] = plain - toxic
        return known

    def features(self, data: bytes | None) -> np.ndarray:
        """How many windows save at least so many bytes, how many lose some, and how many there are, as logarithms."""
        saved = np.array([self.saving(w) for w in words(data or b"")], np.int64)
        counts = [(saved >= s).sum() for s in SAVINGS] + [(saved < 0).sum(), len(saved)]
        return np.append(1.0, np.log1p(counts))

    def score(self, data: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(data) @ self.weights, -30, 30))))


def calibrate(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; each row stands for as many texts as ``counts`` says."""
    counts = counts / counts.mean()
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (labels - p)) - ridge * weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(
    texts: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    per_class: int = 5000,
    weight_col: str | None = None,
) -> Model:
    """Fit a model to about ``per_class`` whole texts of each class (labels 0 and 1).

    Half of them build the dictionaries, the other half calibrate.  There each
    text counts for all those of its class that the sample left out, so scores
    mean the same however many texts there are.  If ``texts`` is itself such a
    sample, ``weight_col`` says how many texts each row stands for.  Null texts
    count as empty.  With no labelled text at all every score is 0.5; with one
    class only, scores lean towards it.
    """
    labelled = texts.select(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.col(label_col).cast("long").alias("label"),
        (F.col(weight_col) if weight_col else F.lit(1.0)).alias("given"),
    )
    sample = sample_per_class(labelled, "label", F.col("text"), per_class)
    half = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2))
    model = Model(*dictionaries(cut_lineage(word_counts(sample.where(half == 0)))))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [model.features(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "n": batch["given"] * batch["weight"], "features": features})

    rows = sample.where(half == 1).mapInPandas(run, "label long, n double, features array<double>").toPandas()
    if len(rows):
        model.weights = calibrate(np.stack(rows["features"]), rows["label"].to_numpy(float), rows["n"].to_numpy())
    return model


def score(docs: DataFrame, model: Model, text: Column) -> Column:
    """How likely each text is toxic, from 0 to 1; null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return scored(text.cast("binary"))
