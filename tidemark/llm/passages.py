"""Removing passages that repeat earlier text.

A window is a run of consecutive words.  Every word covered by a window whose
words also start earlier (in a document with a smaller id, or earlier in the
same one) is removed; the first occurrence stays.

1. Documents are dealt into blocks of a few megabytes in the order of their
   ids.  Each block sends the hashes of its windows, sorted and compressed, to
   the owners of hash ranges, who answer which of them an earlier block has.
   This confirms the recurring passages.
2. Each block joins its recurring windows to passages, compiles these into
   Aho-Corasick automata, in shards of bounded size, and streams its documents
   through them.  That finds every occurrence of a passage, word by word.

An automaton thus holds only passages that can occur in the texts it reads, and
the work grows with the text, not with texts times passages.

Words are runs of characters other than ASCII white space.  A null or empty text
has none.  Ids are integers; null ids count as the largest, and rows that share
an id are taken in the order of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.llm.exact import golomb_decode, golomb_encode

BLOCK_BYTES = 4 << 20
SHARD_WORDS = 1_000_000  # so that a shard's words fit the alphabet of a Python string
PASSAGE_WINDOWS = 100_000  # longer passages are compiled in overlapping parts
KNOTS = 200
_MULTIPLIER = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def window_hashes(texts: list[list[bytes]], window: int) -> list[np.ndarray]:
    """For each list of words the hashes of its windows."""
    known = _WordHashes()
    found = []
    for words in texts:
        n = max(0, len(words) - window + 1)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        rolled = np.zeros(n, np.uint64)
        for i in range(window if n else 0):
            rolled = rolled * np.uint64(_MULTIPLIER) + hashes[i : i + n]
        found.append(rolled)
    return found


def id_blocks(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Block numbers that rise with the id and share out the texts evenly.

    The ids' distribution is estimated by a few quantiles and interpolated.
    """
    points = [i / KNOTS for i in range(KNOTS + 1)]
    size, knots = docs.agg(
        F.sum(F.octet_length(text_col)), F.percentile_approx(id_col, points, 10 * KNOTS)
    ).first()
    n_blocks = (size or 0) // BLOCK_BYTES + 1
    if not knots:
        return F.lit(0).cast("long")
    # Of knots with the same id the last one counts, which keeps the numbers rising.
    rank = {knot: i for i, knot in enumerate(knots)}
    steps = F.array(*[F.struct(F.lit(k).alias("id"), F.lit(r).alias("rank")) for k, r in rank.items()])
    at = F.col(id_col)
    below = F.element_at(F.filter(steps, lambda s: s["id"] <= at), -1)
    above = F.get(F.filter(steps, lambda s: s["id"] > at), 0)
    part = (at - below["id"]) / (above["id"] - below["id"]) * (above["rank"] - below["rank"])
    place = F.when(at < F.lit(knots[0]), 0.0).when(at.isNull(), float(KNOTS)).otherwise(
        below["rank"] + F.coalesce(part, F.lit(0.0))
    )
    return F.least(F.floor(place * (n_blocks / KNOTS)), F.lit(n_blocks - 1)).cast("long")


def _in_order(block: pa.Table) -> tuple[pa.Array, list[list[bytes]]]:
    """A block's ids and words, in the order that decides what comes first."""
    block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    return block["id"], [(t or b"").split() for t in block["text"].to_pylist()]


def _distinct(hashes: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The distinct hashes in order, where each occurs first, which one stands at each place, and how often each does."""
    every = np.concatenate([np.zeros(0, np.uint64), *hashes])
    return np.unique(every, return_index=True, return_inverse=True, return_counts=True)


def _earlier(sent: pa.Table) -> pa.Table:
    """For the hashes that blocks sent to one owner: which of them an earlier block sent too."""
    lists = [golomb_decode(p) for p in sent["prints"].to_pylist()]
    blocks = np.repeat(sent["block"].to_numpy(), list(map(len, lists)))
    values = np.concatenate(lists)
    order = np.lexsort((blocks, values))
    seen = np.zeros(len(values), bool)
    seen[order[1:]] = values[order[1:]] == values[order[:-1]]
    marks = [np.packbits(m).tobytes() for m in np.split(seen, np.cumsum(list(map(len, lists)))[:-1])]
    return pa.table({
        "block": sent["block"],
        "owner": sent["owner"],
        "n": pa.array(list(map(len, lists)), pa.int64()),
        "marks": pa.array(marks, pa.binary()),
    })


def passages(texts: list[list[bytes]], recurring: list[np.ndarray], window: int) -> list[list[bytes]]:
    """The distinct runs of words that recurring windows cover without a gap."""
    found: dict[bytes, list[bytes]] = {}
    for words, flags in zip(texts, recurring):
        edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
        for start, end in edges.reshape(-1, 2).tolist():
            for at in range(start, end, PASSAGE_WINDOWS):
                run = words[at : min(end, at + PASSAGE_WINDOWS) + window - 1]
                found.setdefault(b" ".join(run), run)
    return list(found.values())


def occurrences(texts: list[list[bytes]], phrases: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """Every place of every phrase, as (text, first word, number of words).

    In a shard each word stands for one character, so the automaton compares
    whole words.
    """
    ends = np.cumsum([len(p) for p in phrases]) // SHARD_WORDS
    for shard in np.split(np.arange(len(phrases)), np.flatnonzero(np.diff(ends)) + 1) if phrases else ():
        letters: dict[bytes, str] = {}
        automaton = ahocorasick.Automaton()
        for phrase in map(phrases.__getitem__, shard.tolist()):
            for word in phrase:
                if word not in letters:
                    code = len(letters) + 1
                    letters[word] = chr(code if code < 0xD800 else code + 0x800)
            automaton.add_word("".join(map(letters.__getitem__, phrase)), len(phrase))
        automaton.make_automaton()
        letter = letters.get
        for i, words in enumerate(texts):
            for end, length in automaton.iter("".join([letter(w, "\0") for w in words])):
                yield i, end - length + 1, length


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by spaces."""
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(
        id_blocks(docs, id_col, text_col).alias("block"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("binary").alias("text"),
    )

    def send(key: tuple, block: pa.Table) -> pa.Table:
        distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *window_hashes(_in_order(block)[1], window)]))
        limits = [(i << 64) // owners for i in range(1, owners)]
        parts = np.split(distinct, np.searchsorted(distinct, np.array(limits, np.uint64)))
        sent = [
            {"block": key[0].as_py(), "owner": owner, "prints": golomb_encode(part)}
            for owner, part in enumerate(parts)
            if len(part)
        ]
        return pa.Table.from_pylist(
            sent, pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("prints", pa.binary())])
        )

    def clean(block: pa.Table, marks: pa.Table) -> pa.Table:
        ids, texts = _in_order(block)
        hashes = window_hashes(texts, window)
        _, first, of, counts = _distinct(hashes)
        answers = marks.sort_by("owner").select(["n", "marks"]).to_pylist()
        earlier = np.concatenate(
            [np.zeros(0, np.uint8), *[np.unpackbits(np.frombuffer(a["marks"], np.uint8), count=a["n"]) for a in answers]]
        ).astype(bool)
        by_text = np.cumsum(list(map(len, hashes)))[:-1]
        recurring = np.split((earlier | (counts > 1))[of], by_text)
        repeats = np.split(earlier[of] | (first[of] != np.arange(len(of))), by_text)
        found = [np.zeros(len(h), bool) for h in hashes]
        for i, start, length in occurrences(texts, passages(texts, recurring, window)):
            found[i][start : start + length - window + 1] = True
        removed = []
        for words, here, again in zip(texts, found, repeats):
            change = np.zeros(len(words) + window + 1, np.int32)
            starts = np.flatnonzero(here & again)
            change[starts] += 1
            change[starts + window] -= 1
            removed.append(np.cumsum(change)[: len(words)] > 0)
        kept = [b" ".join(compress(words, (~out).tolist())) for words, out in zip(texts, removed)]
        return pa.table({
            id_col: ids,
            "n_words": pa.array(list(map(len, texts)), pa.int64()),
            "n_removed": pa.array([int(r.sum()) for r in removed], pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    sent = dealt.groupBy("block").applyInArrow(send, "block long, owner int, prints binary")
    marks = sent.groupBy("owner").applyInArrow(_earlier, "block long, owner int, n long, marks binary")
    schema = StructType([
        StructField(id_col, dealt.schema["id"].dataType),
        *StructType.fromDDL("n_words long, n_removed long, kept_text string"),
    ])
    return dealt.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(clean, schema)
