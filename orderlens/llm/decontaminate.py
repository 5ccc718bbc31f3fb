"""Benchmark passages inside training documents.

The benchmark items form a generalised suffix automaton over words.  A
document's words run through it, which gives at every word the longest
stretch ending there that some item contains.  Stretches of at least a window's length are
contamination.  Only stretches in which each pair of neighbours also stands
in an item go through the automaton word by word; numpy finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import word_arrays as wa
from orderlens.llm.batches import limit_batches

WINDOW = 10
"""Words that an item and a document must share in a row; a shorter item must occur whole."""

ITEM_WORDS = 2_000_000
"""Words of benchmark items in one automaton.  The items are the question set, held by every task: a larger benchmark is refused."""


class Automaton:
    """A generalised suffix automaton of word sequences, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names = [name for name, _ in items]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Only now, as a later item can split the states of earlier ones.
        visited: list[set[int]] = [set() for _ in self.next]  # items that have the state's stretches
        for number, (_, words) in enumerate(items):
            state = 0
            for word in words:
                state = self.next[state][word]
                at = state
                while at > 0 and number not in visited[at]:
                    visited[at].add(number)
                    at = self.link[at]
        self.items = visited
        # For each state, the ancestor that holds its last ``window`` words, and the short items that it ends with.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.last_window = [0] * len(self.next)
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        ending: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(items):
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                ending.setdefault(state, []).append((len(words), number))
        for state in order:
            above = self.link[state]
            if self.length[state] >= window:
                self.last_window[state] = state if self.length[above] < window else self.last_window[above]
            self.short[state] = self.short[above] + tuple(ending.get(state, ()))

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._add({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def _add(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """A state of its own for the shorter stretches of ``old``."""
        copy = self._add(dict(self.next[old]), self.length[last] + 1)
        self.link[copy], self.link[old] = self.link[old], copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def matches(self, words: list[int], hit: np.ndarray, found: set[int]) -> None:
        """Mark the words inside windows in ``hit`` and add the windows' items to ``found``."""
        state = length = 0
        following, link, longest = self.next, self.link, self.length
        for place, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                length = longest[state]
            state = following[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.window:
                hit[place + 1 - length : place + 1] = True
                found.update(self.items[self.last_window[state]])
            for size, item in self.short[state]:
                if size <= length:
                    hit[place + 1 - size : place + 1] = True
                    found.add(item)


class Benchmark:
    """Items ready for matching: automaton, vocabulary and pairs of neighbours."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        data, offsets = wa.text_buffers(pa.array([text for _, text in items], pa.string()))
        words = wa.find_words(data, offsets, wa.ALPHANUMERIC)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        sequences = [codes[i:j].tolist() for i, j in zip(words.bounds[:-1], words.bounds[1:])]
        self.pairs = np.unique([a << 32 | b for s in sequences for a, b in zip(s, s[1:])]).astype(np.int64)
        self.shortest = min([min(len(s), window) for s in sequences if s], default=window)
        self.automaton = Automaton([(name, s) for (name, _), s in zip(items, sequences)], window)

    def scan(self, words: wa.Words, hit: np.ndarray, found: list[set[str | None]]) -> None:
        """Mark the words that are hit, and add the ids of the items found in each text."""
        if not len(self.vocabulary) or not len(words.hashes):
            return
        code = _places(self.vocabulary, words.hashes)
        near = np.flatnonzero((code[:-1] >= 0) & (code[1:] >= 0))
        pair = np.zeros(len(code), dtype=bool)  # words that go on to the next one as in some item
        pair[near] = _places(self.pairs, code[near] << 32 | code[near + 1]) >= 0
        pair[words.bounds[1:][words.bounds[1:] > 0] - 1] = False
        goes_on = np.concatenate([[False], pair[:-1]])
        first = np.flatnonzero((code >= 0) & ~goes_on)
        last = np.flatnonzero((code >= 0) & ~pair) + 1
        long_enough = last - first >= self.shortest
        texts = np.searchsorted(words.bounds, first[long_enough], side="right") - 1
        for text, i, j in zip(texts.tolist(), first[long_enough].tolist(), last[long_enough].tolist()):
            numbers: set[int] = set()
            self.automaton.matches(code[i:j].tolist(), hit[i:j], numbers)
            found[text].update(self.automaton.names[n] for n in numbers)


def _places(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in ``ordered``, -1 if it isn't there."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def read_benchmark(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> Benchmark:
    """The items ready for matching.  Items without words, NULL texts included, match nothing.

    Every task holds the automaton, so its size is checked first; split a benchmark of over ``ITEM_WORDS`` words and scan for each part.
    """
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    words = rows.agg(F.sum(F.size(F.split("text", r"\s+")).cast("long"))).first()[0] or 0
    if words > ITEM_WORDS:
        raise ValueError(f"a benchmark of {words} words is too large for one automaton of {ITEM_WORDS}")
    return Benchmark([(row["id"], row["text"]) for row in rows.collect()], window)


REPORT = "struct<n_words: long, n_hit: long, items: array<string>, clean: string>"


def contamination(text: Column, benchmark: Benchmark, keep_text: bool = False) -> Column:
    """Contamination of each whole text: its words, the words inside windows, the items' ids, and the text without those words.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    ``items`` are distinct and sorted as strings (items without an id aren't listed).  ``clean`` is only made with ``keep_text``; a
    removed stretch leaves one space.  A NULL text has no words and stays NULL.
    """

    @F.arrow_udf(REPORT)
    def report(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = wa.text_buffers(texts)
            size, hits, items, clean = [], [], [], []
            for i, j in wa.slices(offsets):
                part = data[offsets[i] : offsets[j]]
                words = wa.find_words(part, offsets[i : j + 1] - offsets[i], wa.ALPHANUMERIC)
                hit, found = np.zeros(len(words.hashes), dtype=bool), [set() for _ in range(j - i)]
                benchmark.scan(words, hit, found)
                total = np.concatenate([[0], np.cumsum(hit)])
                size.append(np.diff(words.bounds))
                hits.append(np.diff(total[words.bounds]))
                items += [sorted(ids - {None}) for ids in found]
                if keep_text:
                    clean += [_without(texts[i + k].as_py(), offsets[i + k] - offsets[i], words, hit, k) if hits[-1][k] else texts[i + k].as_py() for k in range(j - i)]
            columns = [
                pa.array(np.concatenate(size) if size else [], pa.int64()),
                pa.array(np.concatenate(hits) if hits else [], pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array(clean if keep_text else [None] * len(texts), pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "items", "clean"])

    limit_batches()
    # Otherwise a filter on the result would scan every text twice.
    return report.asNondeterministic()(text)


def _without(text: str, start: int, words: wa.Words, hit: np.ndarray, k: int) -> str:
    data = text.encode()
    kept, at = [], 0
    i, j = words.bounds[k], words.bounds[k + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[i:j], [False]]).astype(np.int8)))
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(data[at : words.starts[i + first] - start])
        at = words.ends[i + last - 1] - start
    return b" ".join([*kept, data[at:]]).decode().strip()


def remove_benchmark(documents: DataFrame, benchmark: Benchmark, coverage: float = 0.5, text_col: str = "text") -> DataFrame:
    """Cut benchmark passages out of the documents; drop a document if they cover over ``coverage`` of its words.

    All columns stay as they are but for the text of contaminated documents.
    """
    found = documents.select(F.struct("*").alias("row"), contamination(F.col(text_col), benchmark, keep_text=True).alias("found"))
    found = found.where(F.col("found.n_hit") <= coverage * F.col("found.n_words"))
    return found.select(*(F.col("found.clean").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))
