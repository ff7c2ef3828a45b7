"""Language identification by prediction with partial matching.

For each language a tree of byte contexts, up to three bytes long, holds how
often each byte followed.  The code length of a text is the number of bits it
takes when every byte is predicted from the longest known context, escaping to
shorter ones for bytes not seen there.  The language with the shortest code
wins.

The statistics are frozen after training: each context's predictions, escapes
included, are worked out once into a table, so scoring is a lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import sample_per_class

UNKNOWN = "und"
CHUNK = 1 << 18
_START = b"\n\n\n"


def _grams(data: bytes) -> np.ndarray:
    """Every byte with its three predecessors, as one number; ASCII letters lower-cased."""
    s = np.frombuffer(_START + data.lower(), np.uint8).astype(np.uint32)
    return s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]


def count_grams(texts: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """How often each run of four bytes occurs in each language."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                grams, n = np.unique(np.concatenate([_grams(t) for t in group["text"]]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype("int64"), "n": n})

    rows = texts.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counted = rows.where("text is not null").mapInPandas(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """Frozen context trees of all languages over one alphabet."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # byte -> symbol; 0 stands for bytes not seen in training
    states: np.ndarray  # three preceding symbols -> longest known context
    bits: np.ndarray  # (context, symbol) -> code length in each language

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that the text takes in each language."""
        size = self.symbols.max() + 1
        total = np.zeros(len(self.languages))
        data = _START + data.lower()
        for at in range(0, len(data) - 3, CHUNK):
            s = self.symbols[np.frombuffer(data[at : at + CHUNK + 3], np.uint8)]
            state = self.states[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
            total += self.bits[state * size + s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, and its probability if all were equally likely before."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text.encode())
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after a context: seen symbols by their counts, the rest escape to a shorter context.

    The shorter context need not predict what was seen here, so its
    probabilities are shared out among the unseen symbols.
    """
    n = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    escaped = kinds * unseen / unseen.sum(axis=-1, keepdims=True)
    after = np.where(counts > 0, counts, escaped) / np.maximum(n + kinds, 1)
    return np.where(n > 0, after, shorter)


def freeze(counts: pd.DataFrame, min_context: int = 20) -> Model:
    """Work out every prediction from counts of four-byte runs (``lang``, ``gram``, ``n``).

    Contexts of three bytes seen fewer than ``min_context`` times are left to
    their last two bytes.
    """
    languages = tuple(sorted(counts["lang"].unique()))
    grams = counts["gram"].to_numpy(np.int64)
    parts = np.stack([grams >> shift & 255 for shift in (24, 16, 8, 0)])
    symbols = np.zeros(256, np.int64)
    seen = np.unique(np.append(parts, _START[0]))
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    a, b, c, d = symbols[parts]
    lang = np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else grams
    n = counts["n"].to_numpy(float)

    one = np.zeros((len(languages), size, size))
    np.add.at(one, (lang, c, d), n)
    none = _escape(one.sum(axis=1), np.full(size, 1 / size))
    one = _escape(one, none[:, None])

    # Only contexts that were seen get predictions of their own; the others use those of their last byte.
    pairs, place = np.unique(b * size + c, return_inverse=True)
    two = np.zeros((len(languages), len(pairs), size))
    np.add.at(two, (lang, place, d), n)
    two = _escape(two, one[:, pairs % size])

    contexts, place = np.unique((a * size + b) * size + c, return_inverse=True)
    often = np.bincount(place, n, len(contexts)) >= min_context
    known, deep = contexts[often], often[place]
    three = np.zeros((len(languages), len(known), size))
    np.add.at(three, (lang[deep], (np.cumsum(often) - 1)[place[deep]], d[deep]), n[deep])
    three = _escape(three, two[:, np.searchsorted(pairs, known % (size * size))])

    states = np.tile(np.arange(size, dtype=np.int32), size)
    states[pairs] = size + np.arange(len(pairs))
    states = np.tile(states, size)
    states[known] = size + len(pairs) + np.arange(len(known))
    chances = np.concatenate([one, two, three], axis=1).reshape(len(languages), (size + len(pairs) + len(known)) * size)
    return Model(languages, symbols, states, np.ascontiguousarray(-np.log2(chances).T, np.float32))


def train(
    texts: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 1000, id_col: str = "doc_id"
) -> Model:
    """Fit the context trees to about ``per_language`` whole texts of each language."""
    row = F.struct(id_col, text_col)
    sample = sample_per_class(texts.where(F.col(text_col).isNotNull()), lang_col, row, per_language)
    return freeze(count_grams(sample, lang_col, text_col).toPandas())


def predict(docs: DataFrame, model: Model, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    A text that is null or has no letter is ``und`` with score zero, and so is
    every text if nothing was there to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predicted(text)
