"""SentencePiece encoding with the n best segmentations, and decoding.

All ways to cut a text into pieces of the vocabulary form a lattice.  A forward
Viterbi pass finds the best score up to each position.  These scores then guide
an A* search backwards from the end: as they are exact, each path it completes
is the next best one.

No piece spans the start of a word, so the lattice falls apart into short
stretches.  Each is solved once and looked up when it comes again, and the
alternatives of a whole text are combined from the stretches where another
choice costs least.

A null or empty text has one segmentation, without pieces.  Rows are encoded
one by one, so repeated rows and null ids do no harm.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SPACE = "▁"
CACHED_STRETCHES = 200_000
SHORT = 64  # characters of a stretch that is solved side by side with others
OUT_ROWS = 500
OUT_CHARACTERS = 1_500_000

Path_ = tuple[float, bytes]  # score, piece ids as little-endian unsigned 32-bit numbers


def piece_scores(model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Log-probabilities of the pieces.

    A unigram model states them.  One that merges pairs has ranks instead
    (whole numbers from zero down); they are read as frequencies by Zipf's law.
    """
    scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
    if (scores == np.round(scores)).all():
        return -np.log(1 - scores) - math.log(math.log(len(scores)) + 0.5772)
    return scores


class Segmenter:
    """The lattice of a SentencePiece model."""

    def __init__(self, spec: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=spec)
        scores = piece_scores(model)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        usual = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (array("I", [i]).tobytes(), float(scores[i])) for i in usual}
        self.longest = max(map(len, self.pieces), default=1)
        self.rare = float(scores[usual].min()) - 10 if usual else -10.0  # a character without a piece
        self.unknown = array("I", [model.unk_id()]).tobytes()
        self.covered = {char for p in self.pieces for char in p}
        self.single = self.covered & self.pieces.keys()
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces.keys() | self.covered:
            ids, score = self.pieces.get(piece) or self._fallback(piece)[::-1]
            self.automaton.add_word(piece, (len(piece), score, ids))
        self.automaton.make_automaton()
        self._plant()
        apart = not any(re.search(rf"[^{SPACE}]{SPACE}|\n.|.\n", p) for p in self.pieces)
        self.stretch = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else r"(?s).+")
        self.solved: dict[str, tuple[float, bytes, float]] = {}

    def _fallback(self, char: str) -> Path_:
        if not self.bytes:
            return self.rare, self.unknown
        data = char.encode()
        return self.rare * len(data), array("I", [self.bytes[b] for b in data]).tobytes()

    def paths(self, text: str, n_best: int) -> Iterator[Path_]:
        """The ``n_best`` segmentations of a text, best first.

        None of them needs a position's worse continuations than its ``n_best``
        first, so a position is left that often at most.
        """
        best = [0.0] + [-math.inf] * len(text)
        arcs: list[list[tuple[int, float, bytes]]] = [[]]
        for end in range(1, len(text) + 1):
            into = []
            for start in range(max(0, end - self.longest), end):
                known = self.pieces.get(text[start:end])
                if known:
                    into.append((start, known[1], known[0]))
            if text[end - 1] not in self.pieces:
                cost, ids = self._fallback(text[end - 1])
                into.append((end - 1, cost, ids))
            best[end] = max(best[start] + score for start, score, _ in into)
            arcs.append(into)
        # Entries: minus the score of the best whole path through here, order of entry, position, score behind, pieces behind.
        queue: list[tuple] = [(-best[-1], 0, len(text), 0.0, None)]
        entered, left = 0, [0] * (len(text) + 1)
        while queue:
            _, _, at, behind, pieces = heapq.heappop(queue)
            left[at] += 1
            if left[at] > n_best:
                continue
            if at == 0:
                ids = []
                while pieces:
                    ids.append(pieces[0])
                    pieces = pieces[1]
                yield behind, b"".join(ids)
                continue
            for start, score, ids in arcs[at]:
                entered += 1
                heapq.heappush(queue, (-(best[start] + score + behind), entered, start, score + behind, (ids, pieces)))

    def _solve(self, stretches: Iterable[str]) -> None:
        """Add stretches to the solved ones: best score, its pieces, and how much less the second best path scores."""
        short = []
        for text in stretches:
            if len(text) <= SHORT and self.single.issuperset(text):
                short.append(text)
                continue
            # A character that is in no piece has one way to be written; what stands between such characters is solved on its own.
            parts = []
            for covered, run in groupby(text, self.covered.__contains__):
                parts += [self._viterbi("".join(run))] if covered else [(*self._fallback(c), math.inf) for c in run]
            self.solved[text] = sum(p[0] for p in parts), b"".join([p[1] for p in parts]), min(p[2] for p in parts)
        if short:
            self._viterbi_side_by_side(short)

    def _plant(self) -> None:
        """Lay the beginnings of all pieces out as a tree in arrays.

        A node's ``edges`` entry is its parent's number and its last character.
        Nodes are numbered in the order of these entries, from one; zero is the root.
        """
        letters = sorted(self.covered)
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        number, edges = {"": 0}, []
        for size in range(1, self.longest + 1):
            level = {p[:size] for p in self.pieces if len(p) >= size}
            for edge, start in sorted((number[p[:-1]] * (len(letters) + 1) + int(self.letter[ord(p[-1])]), p) for p in level):
                edges.append(edge)
                number[start] = len(edges)
        self.edges = np.array([*edges, np.iinfo(np.int64).max])
        self.sizes, self.ids = np.zeros(len(number), np.int64), np.zeros(len(number), "<u4")
        self.scores = np.full(len(number), -np.inf)  # stays so where a beginning is no piece
        for piece, (ids, score) in self.pieces.items():
            node = number[piece]
            self.sizes[node], self.scores[node], self.ids[node] = len(piece), score, int.from_bytes(ids, "little")

    def _viterbi_side_by_side(self, texts: list[str]) -> None:
        """The forward pass over many short stretches at once, one starting place after the other."""
        letters = self.letter[np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le"), "<u4")]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(lengths + 1) - lengths - 1
        best, second, came = np.full(len(letters), -np.inf), np.full(len(letters), -np.inf), np.zeros(len(letters), np.int64)
        best[begins] = 0
        width = np.int64(self.letter.max() + 1)
        for place in range(lengths.max()):
            end = begins[lengths > place] + place
            through, other, node = best[end], second[end], np.zeros(len(end), np.int64)
            while True:
                end = end + 1
                edge = node * width + letters[end]
                node = np.searchsorted(self.edges, edge)
                on = np.flatnonzero(self.edges[node] == edge)
                if not len(on):
                    break
                end, through, other, node = end[on], through[on], other[on], node[on] + 1
                score, so_far = through + self.scores[node], best[end]
                second[end] = np.maximum(np.minimum(score, so_far), np.maximum(second[end], other + self.scores[node]))
                came[end] = np.where(score > so_far, node, came[end])
                best[end] = np.maximum(score, so_far)
        last = at = begins + lengths
        is_begin, is_cut = np.zeros(len(letters), bool), np.zeros(len(letters), bool)
        is_begin[begins] = True
        while len(at):
            is_cut[at] = True
            at = at - self.sizes[came[at]]
            at = at[~is_begin[at]]
        ids = self.ids[came[is_cut]].tobytes()
        upto = (4 * np.cumsum(is_cut)[last]).tolist()
        for text, low, high, score, loss in zip(texts, [0, *upto], upto, best[last].tolist(), (best[last] - second[last]).tolist()):
            self.solved[text] = score, ids[low:high], loss

    def _viterbi(self, text: str) -> tuple[float, bytes, float]:
        """Best and second best score at each position, from the pieces that the automaton finds ending there."""
        # One place for the end of each character; the last one, which is also number -1, is the beginning.
        best, second = [-math.inf] * len(text) + [0.0], [-math.inf] * (len(text) + 1)
        came = [None] * len(text)
        for end, piece in self.automaton.iter(text):
            size, score, _ = piece
            through = best[end - size] + score
            if through > best[end]:
                other = second[end - size] + score
                second[end] = other if other > best[end] else best[end]
                best[end], came[end] = through, piece
            elif through > second[end]:
                second[end] = through
        at, ids = len(text) - 1, []
        while at >= 0:
            size, _, piece_ids = came[at]
            ids.append(piece_ids)
            at -= size
        ids.reverse()
        return best[-2], b"".join(ids), best[-2] - second[-2]

    def encode(self, texts: Iterable[str], n_best: int) -> list[list[Path_]]:
        """The ``n_best`` segmentations of each whole text, best first; fewer if there are no more."""
        if len(self.solved) > CACHED_STRETCHES:
            self.solved.clear()
        cut = [self.stretch.findall(self.model.normalize(text)) for text in texts]
        self._solve(set().union(*cut) - self.solved.keys())
        return [self._combine(stretches, n_best) for stretches in cut]

    def _combine(self, stretches: list[str], n_best: int) -> list[Path_]:
        solved = [self.solved[s] for s in stretches]
        scores, best, losses = zip(*solved) if solved else ((), (), ())
        total, parts = math.fsum(scores), list(best)
        # Changing one of the n-1 cheapest stretches already gives n-1 alternatives, so no other one is needed.
        open_ = [i for i in heapq.nsmallest(n_best - 1, range(len(losses)), key=losses.__getitem__) if losses[i] < math.inf]
        ranked: list[tuple[float, tuple[bytes, ...]]] = [(0.0, ())]  # what is lost, and the pieces of the open stretches so far
        for i in open_:
            choices = [(solved[i][0] - score, ids) for score, ids in self.paths(stretches[i], n_best)]
            ranked = heapq.nsmallest(n_best, [(a + b, (*chosen, ids)) for a, chosen in ranked for b, ids in choices], key=itemgetter(0))
        found = []
        for lost, chosen in ranked:
            for i, ids in zip(open_, chosen):
                parts[i] = ids
            found.append((total - lost, b"".join(parts)))
        return found


@lru_cache(maxsize=1)
def _segmenter(spec: bytes) -> Segmenter:
    """One lattice for each Python worker, with the stretches it has met in earlier tasks."""
    return Segmenter(spec)


class Joiner:
    """The text that piece ids stand for, without the space that encoding puts before the first word."""

    def __init__(self, spec: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=spec)
        every = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for i in every:
            if model.is_byte(i):
                self.texts[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            elif model.is_control(i):
                self.texts[i] = b""
            elif model.is_unknown(i):
                self.texts[i] = " \u2047 ".encode()
        self.prefix = b" " if model.normalize("a").startswith(SPACE) or model.encode("a", out_type=str)[0][0] == SPACE else b""

    def join(self, ids: bytes) -> str:
        text = b"".join(map(self.texts.__getitem__, memoryview(ids).cast("I")))
        return text.removeprefix(self.prefix).decode(errors="replace")


@lru_cache(maxsize=1)
def _joiner(spec: bytes) -> Joiner:
    return Joiner(spec)


def _model(path: str | None) -> bytes:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of limited size; a longer text is a group alone."""
    first = characters = 0
    for row, size in enumerate(pc.fill_null(pc.utf8_length(batch[1]), 0).to_pylist()):
        if row > first and (row - first == OUT_ROWS or characters + size > OUT_CHARACTERS):
            yield batch.slice(first, row - first)
            first, characters = row, 0
        characters += size
    if batch.num_rows:
        yield batch.slice(first)


def encode(
    docs: DataFrame,
    n_best: int = 3,
    model_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_text: bool = False,
) -> DataFrame:
    """One row per document and segmentation: the id, ``rank`` from 1, ``score`` (log-probability), ``n_pieces`` and ``ids``.

    ``ids`` holds the piece ids as little-endian unsigned 32-bit numbers.
    ``with_text`` adds ``decoded``, the text that the pieces stand for, made in
    the same pass.  ``model_file`` defaults to the vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_model(model_file))
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType),
        *StructType.fromDDL("rank int, score double, n_pieces long, ids binary" + ", decoded string" * with_text),
    ])
    kinds = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, join = _segmenter(spec.value), _joiner(spec.value).join
        for batch in batches:
            for part in _groups(batch):
                found = segmenter.encode((text.as_py() or "" for text in part[1]), n_best)
                rows = [
                    (doc_id.as_py(), rank, score, len(ids) // 4, ids, *([join(ids)] if with_text else []))
                    for doc_id, paths in zip(part[0], found)
                    for rank, (score, ids) in enumerate(paths, 1)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def decode(segmented: DataFrame, ids: Column, model_file: str | None = None) -> Column:
    """The text that a column of piece ids stands for; null for null."""
    spec = segmented.sparkSession.sparkContext.broadcast(_model(model_file))

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        join = _joiner(spec.value).join
        return pa.array((join(v.as_py()) if v.is_valid else None for v in column), pa.string())

    return decoded(ids)
