"""Finding passages of a benchmark in training documents with suffix arrays.

Each task builds a suffix array over the words of its documents, one shard of a
few million words at a time, and looks up every suffix of the benchmark's items
in it by binary search, word by word.  A suffix's range of places narrows as
its match grows; the places that fall out of the range after k words are those
whose longest verbatim match has k words.  Documents never move.

Words are runs of letters, digits and characters beyond ASCII; A-Z is
lower-cased.  A passage counts from ``window`` words on, or if it is a whole
item of fewer words.  Items without words match nothing, and neither do null or
empty texts.

Only words that occur in the benchmark take part: any other word ends every
match, and stretches between such words that are shorter than the shortest
passage are left out of the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.sources import cut_lineage

BLOCK_BYTES = 8 << 20  # of benchmark text that a task holds at once
SHARD_WORDS = 1 << 22
_LETTERS = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() and c < 128 else 32
    for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


@dataclass
class Items:
    """A block of benchmark items as one array of word codes, each item followed by a 0."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray
    item: np.ndarray  # which item each code belongs to
    word: np.ndarray  # and which of its words it is
    needed: np.ndarray  # words that must match from here on for a passage; 0: no passage starts here
    ids: pa.Array

    @classmethod
    def of(cls, rows: list[Row], id_type: pa.DataType, window: int) -> Items:
        texts = [words(r["text"]) for r in rows]
        vocabulary: dict[bytes, int] = {}
        codes = [vocabulary.setdefault(w, len(vocabulary) + 1) if w else 0 for t in texts for w in [*t, b""]]
        lengths = np.array([len(t) for t in texts], np.int64)
        item = np.repeat(np.arange(len(texts)), lengths + 1)
        word = np.arange(len(codes)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
        left = lengths[item] - word
        needed = np.where(left >= window, window, np.where((word == 0) & (left > 0), left, 0))
        return cls(vocabulary, np.array(codes, np.int64), item, word, needed, pa.array([r["id"] for r in rows], id_type))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``codes``, in the order of at least their first ``depth`` codes."""
    rank, length = codes.astype(np.int64), 1
    while length < depth and len(codes):
        after = np.zeros_like(rank)
        after[:-length] = rank[length:]
        values, rank = np.unique(rank << 32 | after, return_inverse=True)
        length = depth if len(values) == len(codes) else 2 * length
    return np.argsort(rank, kind="stable")


def _first_at_least(codes: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Binary search in many ranges of a suffix array at once, by the code that stands ``depth`` into each suffix."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = open_ & (codes[order[np.where(open_, middle, 0)] + depth] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of many ranges, and the range that each is from."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of], of


def longest_matches(codes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage shared with an item that cannot be extended: its place in ``codes``, in the items, and its words.

    ``codes`` ends with a 0, which no item's word has.
    """
    depth = int(np.diff(np.flatnonzero(items.codes == 0), prepend=-1).max(initial=1))
    order = suffix_array(codes, depth)
    codes = np.concatenate([codes, np.zeros(depth, codes.dtype)])
    active = np.flatnonzero(items.needed)
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(order))
    found = [(np.zeros(0, np.int64),) * 3]
    for length in range(depth + 1):
        wanted = items.codes[active + length]
        below = _first_at_least(codes, low, high, wanted, order, length)
        above = _first_at_least(codes, below, high, wanted + 1, order, length)
        ends = wanted == 0  # of the item: all places left in the range have matched it to its end
        below, above = np.where(ends, low, below), np.where(ends, low, above)
        whole = np.flatnonzero(length >= items.needed[active])
        for start, end in ((low, below), (above, high)):  # these places match no further
            places, of = _spread(start[whole], end[whole])
            found.append((order[places], active[whole][of], np.full(len(of), length)))
        goes_on = below < above
        active, low, high = active[goes_on], below[goes_on], above[goes_on]
        if not len(active):
            break
    at, start, length = map(np.concatenate, zip(*found))
    # What also matches one word earlier is part of a longer passage.
    first = (items.word[start] == 0) | (at == 0) | (codes[at - 1] != items.codes[start - 1])
    return at[first], start[first], length[first]


def _search(items: Items, keep_text: bool):
    shortest = int(items.needed[items.needed > 0].min(initial=1 << 30))

    def shard(rows: list[pa.RecordBatch], codes: list[np.ndarray]) -> pa.Table:
        table = pa.Table.from_batches(rows)
        lengths = np.array([len(c) for c in codes])
        every = np.concatenate(codes)
        runs = np.flatnonzero(np.diff((every > 0).astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
        place, _ = _spread(runs[:, 0], runs[:, 1] + 1)
        at, start, n_words = longest_matches(every[place], items)
        first = place[at]
        order = np.lexsort((n_words, start, first))
        first, start, n_words = first[order], start[order], n_words[order]
        begins = np.cumsum(lengths) - lengths
        doc = np.searchsorted(begins, first, "right") - 1
        fields = {
            "item_id": items.ids.take(pa.array(items.item[start])),
            "item_word": pa.array(items.word[start], pa.int32()),
            "first_word": pa.array(first - begins[doc], pa.int64()),
            "n_words": pa.array(n_words, pa.int32()),
        }
        ends = pa.array(np.searchsorted(doc, np.arange(len(codes) + 1)), pa.int32())
        table = table.append_column("n_words", pa.array(lengths - 1, pa.int64()))
        table = table.append_column("more", pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(fields.values()), list(fields))))
        return table

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = items.vocabulary.get
        rows, codes, held = [], [], 0
        for batch in batches:
            start, texts = 0, batch["text"]
            batch = batch if keep_text else batch.drop_columns(["text"])
            for i, text in enumerate(texts):
                found = words(text.as_py())
                codes.append(np.fromiter(map(code, [*found, b""], repeat(0)), np.int32, len(found) + 1))
                held += len(codes[-1])
                if held >= SHARD_WORDS:
                    yield from shard([*rows, batch.slice(start, i + 1 - start)], codes).to_batches()
                    rows, codes, held, start = [], [], 0, i + 1
            rows.append(batch.slice(start))
        if codes:
            yield from shard(rows, codes).to_batches()

    return run


def _covered(matches: Column) -> Column:
    """Words that lie in at least one match; the matches are ordered by their first word."""
    step = lambda seen, m: F.struct(
        (seen["n"] + F.greatest(F.lit(0), m["first_word"] + m["n_words"] - F.greatest(seen["end"], m["first_word"]))).alias("n"),
        F.greatest(seen["end"], m["first_word"] + m["n_words"]).alias("end"),
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(matches, start, step, lambda seen: seen["n"])


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` and ``matches``.

    ``matches`` holds every longest verbatim match: ``first_word`` (from 0) and
    ``n_words`` in the document, ``item_id`` and ``item_word`` in the benchmark.
    ``n_hit`` counts the words that lie in one.  Repeated rows each get theirs;
    repeated items count once.  A benchmark of more than ``block_bytes`` is
    searched for in blocks, one pass over the documents for each.
    """
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    id_type = StructField("id", items.schema["id"].dataType)
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    match = StructType([
        StructField("item_id", id_type.dataType),
        StructField("item_word", IntegerType()),
        StructField("first_word", LongType()),
        StructField("n_words", IntegerType()),
    ])
    found = found.withColumn("matches", F.array().cast(ArrayType(match)))
    arrow_id = items.select("id").limit(0).toArrow().schema.field("id").type
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == number).orderBy("id", "text").collect()
        last = number == n_blocks - 1
        fields = [f for f in found.select("id", "text", "matches").schema if f.name != "text" or not last]
        schema = StructType([*fields, StructField("n_words", LongType()), StructField("more", ArrayType(match))])
        found = found.select("id", "text", "matches").mapInArrow(_search(Items.of(block, arrow_id, window), not last), schema)
        found = found.withColumn("matches", F.concat("matches", "more")).drop("more")
        found = found if last else cut_lineage(found)
    if n_blocks > 1:
        place = lambda a, b: F.when(a["first_word"] < b["first_word"], -1).when(a["first_word"] > b["first_word"], 1).otherwise(0)
        found = found.withColumn("matches", F.array_sort("matches", place))
    return found.select(F.col("id").alias(id_col), "n_words", _covered(F.col("matches")).alias("n_hit"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns.

    Decides by id and text, so a clean row stays even if a row with the same id does not.
    """
    text = lambda d: F.sha2(F.coalesce(d[text_col], F.lit("")).cast("binary"), 256)
    keyed = docs.select(F.struct(docs[id_col].alias("id"), text(docs).alias("digest")).alias("key"), docs[text_col].alias("text"))
    hit = find_passages(keyed, benchmark, window, "key", "text").where("n_hit > 0").select("key").distinct()
    same = docs[id_col].eqNullSafe(hit["key"]["id"]) & (text(docs) == hit["key"]["digest"])
    return docs.join(hit, same, "left_anti")
