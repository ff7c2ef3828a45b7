"""Packing tokenised documents into training sequences of equal cost.

The cost of a piece of ``n`` tokens is estimated as ``linear * n + quadratic *
n**2``: the layers that see one token at a time, and attention.  Documents go,
longest first, to the sequence that costs least so far and has room; one that
does not fit is cut and its rest goes on to the next such sequence.

Each task packs its own documents in blocks of a few million tokens, so there
is no shuffle, memory does not grow with the input, and a lost task is simply
run again.  A block opens only as many sequences as its tokens need, which
leaves less than one sequence of padding in a block.

A null or empty text is a document with nothing but the end token.  Repeated
rows and null ids are packed like any other row.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 1_000_000
TOKEN_BYTES = 4

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, sequence_cost double, ids binary"
)


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Where a tokenizer drops white space, a text's ids are those of its words
    in a row, so each word is encoded once and then looked up.  Words of plain
    letters skip normalising and splitting, which leaves them as they are.
    Both short cuts are taken only if the tokenizer passes the trials made
    here; the ids are the tokenizer's own either way.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        plain = self._plain
        self.by_word = plain(" \n ") == b"" and plain("ab \n ab") == plain("ab") * 2 and plain("a' b") == plain("a'") + plain("b")
        # Characters that end a word for Python and yet have ids of their own.
        self.kept = [c for c in map(chr, range(0x3001)) if c.isspace() and plain(c)]
        self.letters = self._letter_names() if self.by_word else {}

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letter_names(self) -> dict[int, str]:
        """What the model calls each Latin letter, if it takes words of letters whole."""
        split = lambda text: self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        if not (self.tokenizer.normalizer and self.tokenizer.pre_tokenizer):
            return {}
        names = {}
        for letter in filter(str.isalpha, map(chr, range(0x100))):
            found = split(letter)
            if len(found) != 1:
                return {}
            names[ord(letter)] = found[0][0]
        every = "".join(map(chr, names))
        whole = [piece for piece, _ in split(every)]
        apart = [piece for piece, _ in split("ab,")]
        return names if whole == [every.translate(names)] and apart[:1] == ["ab"] and len(apart) == 2 else {}

    def _word(self, word: str) -> bytes:
        if self.letters and word[-1] in ",." and len(word) > 1 and word[:-1].isalpha():
            return self._known(word[:-1]) + self._known(word[-1])
        if self.letters and word.isalpha() and max(word) < "Ā":
            return array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()
        return self._plain(word)

    def _known(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = self._word(word)
        return ids

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(c in text for c in self.kept):
            return self._plain(text)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        words = text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            return b"".join(map(self._known, words))


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    """One encoder for each Python worker, with the words it has met in earlier tasks."""
    return Encoder(spec)


def balance(lengths: list[int], capacity: int, cost: Callable[[int], float]) -> tuple[list[list[tuple[int, int, int]]], list[float]]:
    """Spread documents over as few sequences as hold them, at even cost.

    Returns for each sequence its pieces (document, start, length), and its cost.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    costs: list[float] = []
    rests = []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            sequences.append([(doc, start, capacity)])
            costs.append(cost(capacity))
        if length > whole:
            rests.append((length - whole, doc, whole))
    first = len(sequences)
    n_open = -(-sum(length for length, *_ in rests) // capacity)
    sequences += [[] for _ in range(n_open)]
    costs += [0.0] * n_open
    room = {first + i: capacity for i in range(n_open)}
    cheapest = [(0.0, i) for i in room]
    for length, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while length:
            _, i = heapq.heappop(cheapest)
            piece = min(length, room[i])
            sequences[i].append((doc, start, piece))
            costs[i] += cost(piece)
            room[i] -= piece
            start, length = start + piece, length - piece
            if room[i]:
                heapq.heappush(cheapest, (costs[i], i))
    return sequences, costs


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = 4096,
    linear: float = 1.0,
    quadratic: float = 1 / 4096,
) -> DataFrame:
    """Tokenise and pack documents; one row per piece of a document.

    A piece covers the tokens ``start`` to ``start + length`` of its document,
    which has ``doc_tokens`` with the end token, and lies at ``offset`` in
    sequence ``sequence_id``.  ``ids`` holds its token ids as little-endian
    unsigned 32-bit numbers and ``ids_crc32`` their checksum.  The sequence
    has ``sequence_tokens`` in all and the estimated ``sequence_cost``.

    ``tokenizer_file`` defaults to the word-level vocabulary in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spec = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    end = array("I", [end_id]).tobytes()
    id_field = StructField(id_col, docs.schema[id_col].dataType)
    schema = StructType([id_field, *StructType.fromDDL(PIECES)])
    names, kinds = schema.fieldNames(), to_arrow_schema(schema).types

    def packed(ids: list, tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = [len(t) // TOKEN_BYTES for t in tokens]
        sequences, costs = balance(lengths, capacity, lambda n: linear * n + quadratic * n * n)
        rows: list[list] = [[] for _ in names]
        for number, (pieces, cost) in enumerate(zip(sequences, costs)):
            offset = 0
            total = sum(length for *_, length in pieces)
            for doc, start, length in pieces:
                part = tokens[doc][start * TOKEN_BYTES : (start + length) * TOKEN_BYTES]
                row = (ids[doc], start, length, crc32(part), lengths[doc], first + number, offset, total, cost, part)
                for column, value in zip(rows, row):
                    column.append(value)
                offset += length
        columns = [pa.array(values, kind) for values, kind in zip(rows, kinds)]
        return pa.RecordBatch.from_arrays(columns, names=names), len(sequences)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(spec.value)
        ids: list = []
        tokens: list[bytes] = []
        held = 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i in range(batch.num_rows):
                ids.append(batch[0][i].as_py())
                tokens.append(encode(batch[1][i].as_py() or "") + end)
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS * TOKEN_BYTES:
                    out, n = packed(ids, tokens, sequence)
                    yield out
                    ids, tokens, held, sequence = [], [], 0, sequence + n
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
