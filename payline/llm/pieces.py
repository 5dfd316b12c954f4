"""Splitting text into subword pieces and joining them again.

A vocabulary of pieces with log scores sits in a double-array trie. The best
split of a text is the path with the highest total score (Viterbi). A space is
part of the piece that follows it. A character that no piece covers is written
as its UTF-8 bytes, so decoding returns exactly the text that was encoded.

No piece goes on past the end of a word, so words are split on their own and each
worker process remembers the words it has seen. New words of a few texts are split
side by side: one step reads the next byte of all of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

MARKER = "▁"
#: Words that a worker process remembers at most before it starts afresh.
MEMORY = 100_000
#: Bytes up to which words are split side by side, and characters of text looked at together.
SHORT, TOGETHER = 48, 1_000_000
#: How much worse than the worst piece a byte is.
BYTE_PENALTY = 10.0


class DoubleArrayTrie:
    """Trie over byte strings in two arrays: child ``c`` of ``s`` is at
    ``base[s] + c`` and is real if ``check`` there is ``s``."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = [0], [-1], [-1]
        children: dict[bytes, list[int]] = {}
        for key in {k[:n] for k in keys for n in range(1, len(k) + 1)}:
            children.setdefault(key[:-1], []).append(key[-1])
        waiting, free, roomy = [(b"", 0)], 257, 257  # every byte fits below the first free place
        while waiting:
            prefix, state = waiting.pop()
            self.value[state] = keys.get(prefix, -1)
            if not (below := sorted(children.get(prefix, ()))):
                continue
            self._grow(free + 512)
            while self.check[free] >= 0:
                free += 1
                self._grow(free + 512)
            # One child fits any gap; for several, the search skips the crowded start.
            begin = base = (free if len(below) == 1 else max(free, roomy)) - below[0]
            self._grow(base + 512)
            while any(self.check[base + c] >= 0 for c in below):
                base += 1
                self._grow(base + 512)
            if base - begin > 50:
                roomy = base + below[0] - 40
            self.base[state] = base
            for c in below:
                self.check[base + c] = state
                waiting.append((prefix + bytes([c]), base + c))

    def _grow(self, size: int) -> None:
        if (more := size - len(self.check)) > 0:
            more += len(self.check) // 2
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (a space for the marker), their log scores, and the ids of
    the 256 single bytes; pieces without a score are never chosen."""

    pieces: tuple[bytes, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte fallback.

    Models made by merging pairs store the merge order in place of log scores.
    Their pieces get the log probability of a Zipf law over that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    scores = [model.get_score(i) for i in range(n)]
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    if all(float(scores[i]).is_integer() for i in plain):
        total = math.log(sum(1 / (1 - scores[i]) for i in plain))
        scores = [-math.log(1 - s) - total if s <= 0 else s for s in scores]
    pieces, byte_ids = [b""] * n, {}
    for i in range(n):
        if model.is_byte(i):
            pieces[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            byte_ids[pieces[i][0]] = i
    for i in plain:
        pieces[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
    if len(byte_ids) < 256:
        raise ValueError(f"{path} has no pieces for single bytes")
    chosen = set(plain)
    return Vocabulary(tuple(pieces), tuple(scores[i] if i in chosen else None for i in range(n)),
                      tuple(byte_ids[b] for b in range(256)))


class Splitter:
    """Best pieces of texts; ``known`` has those of the words seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        keys = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.scores[i] is not None}
        trie = DoubleArrayTrie(keys)
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.byte_ids
        self.byte_score = min(vocabulary.scores[i] for i in keys.values()) - BYTE_PENALTY
        self.known: dict[str, bytes] = {}
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (trie.base, trie.check, trie.value))
        self.all_scores = np.array([-math.inf if x is None else x for x in vocabulary.scores])
        # A unit is a word with the spaces before it, unless some piece goes on past a word.
        apart = not any(b" " in p.lstrip(b" ") for p in keys)
        self.unit = re.compile(r" *[^ ]+| +" if apart else r"(?s).+")

    def learn(self, units: set[str]) -> None:
        """Split those of the units that are not known yet."""
        new = units.difference(self.known)
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = units
        words = list(new)
        coded = [w.encode() for w in words]
        order = np.argsort([len(c) for c in coded], kind="stable").tolist()
        short = sum(len(c) <= SHORT for c in coded)
        # Words of like length share a table, so little of it is empty.
        for at in range(0, short, 4096):
            some = order[at:min(at + 4096, short)]
            self.known.update(zip([words[i] for i in some], self.best_splits([coded[i] for i in some])))
        self.known.update((words[i], np.array(self.best_split(coded[i]), np.int32).tobytes()) for i in order[short:])

    def best_splits(self, words: list[bytes]) -> list[bytes]:
        """``best_split`` of many short words at once, each as 32-bit numbers."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        text = np.frombuffer(b"".join(w.ljust(width + 4, b"\0") for w in words), np.uint8).reshape(len(words), -1).astype(np.int32)
        best = np.full((len(words), width + 4), -math.inf)
        back = np.zeros((len(words), width + 4, 2), np.int32)
        best[:, 0] = 0.0

        def reach(rows, end, total, at, piece) -> None:
            better = total > best[rows, end]
            rows, end, piece = rows[better], end[better], piece[better]
            best[rows, end], back[rows, end, 0], back[rows, end, 1] = total[better], at, piece

        for at in range(width):
            rows = np.flatnonzero((best[:, at] > -math.inf) & (sizes > at))
            here, state, end = best[rows, at], np.zeros(len(rows), np.int32), at
            walking, so_far = rows, here
            while len(walking) and end < width:
                child = self.base[state] + text[walking, end]
                on = (self.check[child] == state) & (child > 0) & (sizes[walking] > end)
                walking, so_far, state, end = walking[on], so_far[on], child[on], end + 1
                piece = self.value[state]
                whole = piece >= 0
                reach(walking[whole], np.full(int(whole.sum()), end), so_far[whole] + self.all_scores[piece[whole]], at, piece[whole])
            # One whole character as bytes; its first byte tells its length.
            first = text[rows, at]
            length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
            reach(rows, at + length, here + self.byte_score * length, at, np.full(len(rows), -1))
        return self.walk_back(text, sizes, back)

    def walk_back(self, text: np.ndarray, sizes: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Pieces of the best paths, from the last link of all words to the first."""
        # Pieces are written from the right end of each row.
        ids = np.zeros((len(sizes), int(sizes.max())), np.int32)
        left, end, rows = np.full(len(sizes), ids.shape[1]), sizes.copy(), np.flatnonzero(sizes)
        byte_ids = np.array(self.byte_ids, np.int32)
        while len(rows):
            at, piece = back[rows, end[rows], 0], back[rows, end[rows], 1]
            as_byte = piece < 0
            # Bytes of a character leave one by one.
            start = np.where(as_byte, end[rows] - 1, at)
            left[rows] -= 1
            ids[rows, left[rows]] = np.where(as_byte, byte_ids[text[rows, end[rows] - 1]], piece)
            inside = as_byte & (start > at)
            back[rows[inside], start[inside]] = back[rows[inside], end[rows[inside]]]
            end[rows] = start
            rows = rows[start > 0]
        packed, width = ids.tobytes(), 4 * ids.shape[1]
        return [packed[row + 4 * first:row + width] for row, first in zip(range(0, len(packed), width), left.tolist())]

    def best_split(self, text: bytes) -> tuple[int, ...]:
        """The ids of the path with the highest total score."""
        base, check, value, scores = memoryview(self.base), memoryview(self.check), memoryview(self.value), self.scores
        n = len(text)
        best, back = [-math.inf] * (n + 1), [(0, -1)] * (n + 1)
        best[0] = 0.0
        for at in range(n):
            here = best[at]
            if here == -math.inf:
                continue
            state, end = 0, at
            while end < n:
                child = base[state] + text[end]
                if check[child] != state or not child:
                    break
                state, end = child, end + 1
                if value[state] >= 0 and here + scores[value[state]] > best[end]:
                    best[end], back[end] = here + scores[value[state]], (at, value[state])
            # One whole character as bytes.
            end = at + 1
            while end < n and text[end] & 0xC0 == 0x80:
                end += 1
            if here + self.byte_score * (end - at) > best[end]:
                best[end], back[end] = here + self.byte_score * (end - at), (at, -1)
        out, end = [], n
        while end:
            at, piece = back[end]
            out.append((piece,) if piece >= 0 else tuple(self.byte_ids[b] for b in text[at:end]))
            end = at
        return tuple(chain.from_iterable(reversed(out)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        units = [self.unit.findall(" " + text) if text else () for text in texts]
        self.learn(set(chain.from_iterable(units)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, u)), np.int32) for u in units]


_splitters: dict[int, Splitter] = {}


def _kept_splitter(number: int, splitter: Splitter) -> Splitter:
    """The splitter that earlier tasks of this worker process have filled."""
    if number not in _splitters:
        _splitters.clear()
        _splitters[number] = splitter
    return _splitters[number]


def _parts(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows in runs of about TOGETHER characters, and their texts."""
    part, size, first = [], 0, 0
    for row, body in enumerate(batch.column(text), 1):
        part.append(body.as_py() or "")
        size += len(part[-1])
        if size >= TOGETHER or row == len(batch):
            yield batch.slice(first, row - first), part
            part, size, first = [], 0, row


def with_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``decoded``, the text joined again
    from the ids. Columns of these names are replaced.

    Null texts count as empty and have no pieces. Repeated rows are each split, and an
    empty table stays empty. Texts are split whole, whatever their length. Encoding and
    decoding are one pass, so each task keeps one Python process.
    """
    vocabulary = load_vocabulary(model_path)
    fresh, number, pieces = Splitter(vocabulary), hash(vocabulary), vocabulary.pieces

    kept = [c for c in docs.columns if c not in ("piece_ids", "n_pieces", "decoded")]
    source = docs.select(*kept, *({text}.difference(kept)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _kept_splitter(number, fresh)
        for batch in batches:
            for rows, texts in _parts(batch, text):
                ids = splitter.encode(texts)
                joined = [b"".join(map(pieces.__getitem__, x.tolist()))[1:].decode("utf-8", "replace") for x in ids]
                sizes = np.array([len(x) for x in ids])
                ends = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(sizes, pa.int64()),
                     pa.array(joined, pa.string())], [*kept, "piece_ids", "n_pieces", "decoded"])

    schema = StructType([docs.schema[c] for c in kept]).add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "long").add("decoded", "string")
    return source.mapInArrow(split, schema)
