"""Finding and removing benchmark passages in training text.

The words of the test items form a generalised suffix automaton: every phrase of
any item leads to one state. A document is read once, word by word; the state
and the length of the longest phrase ending here follow each word. Where that
length reaches the window, the last ``window`` words stand in a test item.

Most words of a document occur in no item at all. They are told apart by hash in
bulk, so the automaton only walks the stretches between them.

Test items are read in blocks of at most ``BLOCK_WORDS`` words. Each block makes
one automaton of bounded size, sent to all tasks, and all documents pass it; the
findings of several blocks are joined per document. Repeated rows stay apart, so the
result doesn't depend on the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.textbytes import ALNUM, piece_hash, prefix_hash, text_slices, word_bounds

BLOCK_WORDS = 200_000


class PhraseAutomaton:
    """Suffix automaton over the words of several items.

    ``windows[state]`` names the items with the phrase of ``window`` words that
    the state holds; ``whole[state]`` lists (length, items) of items shorter
    than the window that end in this state or a shorter suffix of it.
    """

    def __init__(self, window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, set] = {}
        self.whole: dict[int, list] = {}
        self._items: list[tuple[object, list[int]]] = []

    def _state(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state for the phrases of ``target`` that ``state`` plus ``word`` can end."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, item, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, self.next[last][word], word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, self.next[state][word], word)
            last = new
        if words:
            self._items.append((item, words))

    def finish(self) -> PhraseAutomaton:
        """Note which items own each window; call once after the last item."""
        # Suffixes are shorter, so by length each state finds those of its own suffixes ready.
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.at_window = [0] * len(self.next)
        for state in by_length:
            up = self.link[state]
            self.at_window[state] = state if self.length[up] < self.window else self.at_window[up]
        whole: dict[int, dict[int, set]] = {}
        for item, words in self._items:
            for _, state, length in self.walk(words):
                if length >= self.window:
                    self.windows.setdefault(self.at_window[state], set()).add(item)
            if len(words) < self.window:
                whole.setdefault(state, {}).setdefault(len(words), set()).add(item)
        if whole:
            for state in by_length:
                if found := [*whole.get(state, {}).items(), *self.whole.get(self.link[state], ())]:
                    self.whole[state] = found
        self._items = []
        return self

    def walk(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest matching length) after each word."""
        arcs, link, lengths = self.next, self.link, self.length
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in arcs[state]:
                state = link[state]
                length = lengths[state]
            if word in arcs[state]:
                state = arcs[state][word]
                length += 1
            yield at, state, length

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words covered by test passages, end exclusive, and the items."""
        spans: list[tuple[int, int]] = []
        items: set = set()

        def hit(begin: int, end: int) -> None:
            while spans and spans[-1][1] >= begin:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, end))

        for at, state, length in self.walk(words):
            if length >= self.window:
                hit(at + 1 - self.window, at + 1)
                items |= self.windows[self.at_window[state]]
            for size, owners in self.whole.get(state, ()):
                if size <= length:
                    hit(at + 1 - size, at + 1)
                    items |= owners
        return spans, items


def _item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """(item, word hashes) in blocks of bounded size."""
    block, size = [], 0
    for item, body in items.select(key, text).toLocalIterator():
        for _, data, offsets in text_slices(pa.array([body], pa.string())):
            begin, end, _ = word_bounds(data, offsets, ALNUM)
            words = piece_hash(prefix_hash(data, lower=True), begin, end)
        block.append((item, words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


_FOUND = ("id {key}, body_hash long, n_words long, spans array<struct<begin: long, stop: long, begin_byte: long, stop_byte: long>>, "
          "items array<string>")


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Where test items occur in each document.

    Returns ``key``, ``n_words``, ``spans`` (words and bytes covered, in order,
    apart from each other) and ``items`` (ids as strings, sorted). Words are
    lower-cased runs of ASCII letters, digits and non-ASCII characters. An item
    shorter than ``window`` words counts when all of it occurs. Null text has no
    words; an item without words, or an empty list of items, matches nothing. An
    item without id marks words and is not listed.
    """
    kind = docs.schema[key].dataType
    schema = _FOUND.format(key=kind.simpleString())
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    spark, parts = docs.sparkSession, []
    for block in _item_blocks(items, item_key, item_text):
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in block)]))
        machine = PhraseAutomaton(window)
        for item, words in block:
            machine.add(None if item is None else str(item), np.searchsorted(vocabulary, words).tolist())
        shared = spark.sparkContext.broadcast((vocabulary, machine.finish()))

        def find(batches, shared=shared):
            vocabulary, machine = shared.value
            shortest = min([window, *(size for x in machine.whole.values() for size, _ in x)])
            for batch in batches:
                n_words, spans, found, texts = [], [], [], []
                for _, data, offsets in text_slices(batch.column("body")):
                    begin, end, rows = word_bounds(data, offsets, ALNUM)
                    sums = prefix_hash(data, lower=True)
                    texts.append(piece_hash(sums, offsets[:-1], offsets[1:]))
                    hashes = piece_hash(sums, begin, end)
                    place = np.searchsorted(vocabulary, hashes)
                    known = np.zeros(len(hashes) + 2, bool)
                    if len(vocabulary):
                        known[1:-1] = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes
                    for row in range(len(rows) - 1):
                        first, last = rows[row], rows[row + 1]
                        mine = known[first:last + 2].copy()
                        mine[[0, -1]] = False
                        edges = np.flatnonzero(mine[1:] != mine[:-1]).reshape(-1, 2)
                        marks, owners = [], set()
                        for a, b in edges[edges[:, 1] - edges[:, 0] >= shortest]:
                            hits, who = machine.search(place[first + a:first + b].tolist())
                            owners |= who
                            marks += [{"begin": int(a + x), "stop": int(a + y),
                                       "begin_byte": int(begin[first + a + x] - offsets[row]),
                                       "stop_byte": int(end[first + a + y - 1] - offsets[row])} for x, y in hits]
                        n_words.append(int(last - first))
                        spans.append(marks)
                        found.append(sorted(owners - {None}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.concatenate([np.zeros(0, np.uint64), *texts]).view(np.int64)), pa.array(n_words, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([(x, pa.int64()) for x in ("begin", "stop", "begin_byte", "stop_byte")]))),
                     pa.array(found, pa.list_(pa.string()))], ["id", "body_hash", "n_words", "spans", "items"])

        parts.append(source.mapInArrow(find, schema))
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionAll(part)
        merged = F.reduce(
            F.array_sort(F.flatten(F.collect_list("spans"))), F.array().cast(found.schema["spans"].dataType),
            lambda done, x: F.when(
                (F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= x["begin"]),
                F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                    F.element_at(done, -1)["begin"].alias("begin"),
                    F.greatest(F.element_at(done, -1)["stop"], x["stop"]).alias("stop"),
                    F.element_at(done, -1)["begin_byte"].alias("begin_byte"),
                    F.greatest(F.element_at(done, -1)["stop_byte"], x["stop_byte"]).alias("stop_byte")))))
            .otherwise(F.concat(done, F.array(x))))
        # Rows of one id and text have the same findings; each of them was counted once per block.
        found = found.groupBy("id", "body_hash").agg(
            F.first("n_words").alias("n_words"), merged.alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            (F.count(F.lit(1)) / len(parts)).cast("int").alias("copies"))
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    found = found.select("id", "n_words", "spans", "items")
    return found.withColumnRenamed("id", key)


def hit_words(spans="spans"):
    """Number of words that the spans cover."""
    return F.reduce(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["begin"])


def decontaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without test passages, all columns kept.

    A document with more than ``max_coverage`` of its words in test passages is
    left out; at 0 every document with a passage is. From the others the
    passages are cut. Texts without a passage stay as they are, null included.
    ``docs`` needs unique ids.
    """
    hits = benchmark_hits(docs, items, key, text, window=window).where(F.size("spans") > 0)
    hits = hits.select(F.col(key).alias("hit_id"), "spans", (hit_words() / F.col("n_words")).alias("coverage"))
    out = hits.where(F.col("coverage") > max_coverage)
    clean = docs.join(out, docs[key].eqNullSafe(out["hit_id"]), "left_anti")
    if max_coverage <= 0:
        return clean
    cut = hits.where(F.col("coverage") <= max_coverage).select(F.col("hit_id").alias("cut_id"), F.col("spans").alias("cut_spans"))
    body = F.encode(clean[text], "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("cut_spans.stop_byte"))
    begins = F.concat(F.col("cut_spans.begin_byte"), F.array(F.octet_length(clean[text]).cast("long")))
    kept = F.array_join(F.transform(F.arrays_zip(ends.alias("a"), begins.alias("b")), lambda x: F.decode(
        F.substring(body, x["a"].cast("int") + 1, (x["b"] - x["a"]).cast("int")), "UTF-8")), "")
    return clean.join(cut, clean[key].eqNullSafe(F.col("cut_id")), "left").select(
        *(F.when(F.col("cut_id").isNull(), clean[c]).otherwise(kept).alias(c) if c == text else clean[c]
          for c in docs.columns))


def without_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", window: int = 10,
                  short_items: float = 0.5) -> DataFrame:
    """``docs`` without those that quote ``window`` words of a test item, all columns kept.

    Items of fewer words are common phrases in many texts. They count only where they
    make up more than the share ``short_items`` of a document.
    """
    hits = benchmark_hits(docs, items, key, text, window=window).where(F.size("spans") > 0)
    quoted = F.exists("spans", lambda s: s["stop"] - s["begin"] >= window) | (hit_words() > short_items * F.col("n_words"))
    out = hits.where(quoted).select(F.col(key).alias("hit_id"))
    return docs.join(out, docs[key].eqNullSafe(out["hit_id"]), "left_anti")


def items_digest(items="items"):
    """SHA-256 of the item ids, comma-joined."""
    return F.sha2(F.array_join(F.col(items), ","), 256)
