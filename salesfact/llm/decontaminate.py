"""Find benchmark passages in training documents with an FM-index of each shard.

A shard is one batch of documents.  Its words are numbered by the benchmark's vocabulary,
and only runs of such words that are long enough to hold a phrase are indexed, since no
phrase can occur elsewhere.  All phrases are searched backwards at once through a wavelet
matrix, occurrences are located from sampled suffix positions, and their spans merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesfact.operators.lineage import materialize

# Letters, digits and everything outside ASCII make words; A-Z is lower-cased.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                    for c in range(256))
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
# Every so many positions of a shard's text are kept to locate occurrences.
SAMPLE = 8
# Benchmark text that one pass over the documents searches for.
PASS_CHARS = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """All windows of the benchmark items, as word numbers from 1."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        self.items = [item for item, _ in items]
        for number, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[at:at + window]), set()).add(number)
        self.owners = list(found.values())
        self.length = np.array([len(p) for p in found], np.int64)
        self.shortest = int(self.length.min(initial=window))
        self.words = np.zeros((len(found), window), np.int64)
        for row, phrase in enumerate(found):
            self.words[row, :len(phrase)] = phrase


class FMIndex:
    """Full-text index of numbers up to ``highest``; 0 ends a run and is never searched for."""

    def __init__(self, text: np.ndarray, highest: int):
        n = len(text)
        ends = text == 0
        # Every 0 is a symbol of its own, so suffixes differ by the end of their run at the latest.
        key, step = np.where(ends, np.cumsum(ends) - 1, text + ends.sum()), 1
        while True:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            if rank.max() == n - 1:
                break
            following = np.full(n, -1, np.int64)
            following[:max(0, n - step)] = rank[step:]
            key, step = rank * (n + 1) + following + 1, 2 * step
        before = text[order - 1]
        self.levels = max(1, highest.bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=2 ** self.levels))])
        # Walks back stop at a sampled position, and never cross the start of a run.
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.places = np.r_[0, np.cumsum(sampled)], order[sampled]
        self.before = before
        self.ones, self.zeros, column = [], [], before
        for level in reversed(range(self.levels)):
            bit = column >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bit)])
            self.zeros.append(n - int(bit.sum()))
            column = np.concatenate([column[bit == 0], column[bit == 1]])

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where ``symbol`` put before the suffixes up to ``row`` leads: its rank plus its start."""
        low, high = np.zeros_like(row), row
        for depth, level in enumerate(reversed(range(self.levels))):
            bit, ones = symbol >> level & 1, self.ones[depth]
            low = np.where(bit, self.zeros[depth] + ones[low], low - ones[low])
            high = np.where(bit, self.zeros[depth] + ones[high], high - ones[high])
        return self.first[symbol] + high - low

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for at in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((at < length) & (low < high))
            symbol = phrases[live, at]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions in the text of suffixes, walked back to the nearest sampled one."""
        place, row = np.zeros(len(row), np.int64), row.copy()
        todo = np.arange(len(row))
        while len(todo):
            at = row[todo]
            known = self.sampled[at + 1] > self.sampled[at]
            place[todo[known]] += self.places[self.sampled[at[known]]]
            todo, at = todo[~known], at[~known]
            row[todo] = self.step(self.before[at], at)
            place[todo] += 1
        return place


def _occurrences(texts: list[np.ndarray], phrases: Phrases) -> Iterator[tuple]:
    """Document, word position and phrase of every occurrence in a shard's numbered words."""
    kept, document, word = [], [], []
    for number, ids in enumerate(texts):
        edges = np.flatnonzero(np.diff(np.r_[False, ids > 0, False]))
        for first, last in zip(edges[::2], edges[1::2]):
            if last - first >= phrases.shortest:
                kept += [ids[first:last], [0]]
                document.append(np.full(last - first + 1, number))
                word.append(np.arange(first, last + 1))
    if not kept:
        none = np.zeros(0, np.int64)
        return none, none, none
    index = FMIndex(np.concatenate(kept).astype(np.int64), len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.length)
    times = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(times)), times)
    row = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
    place = index.locate(row)
    return np.concatenate(document)[place], np.concatenate(word)[place], phrase


def _search_pass(documents: DataFrame, phrases: Phrases) -> DataFrame:
    """Add the spans and items that one set of phrases finds to those found before."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                part = batch.slice(first, 2048)
                texts = part.column("text").to_pylist()
                numbered = []
                for text in texts:
                    words = words_of(text)
                    numbered.append(np.fromiter(
                        (phrases.vocabulary.get(w, 0) for w in words), np.int64, len(words)))
                spans = part.column("word_spans").to_pylist()
                items = part.column("items").to_pylist()
                document, word, phrase = _occurrences(numbered, phrases)
                order = np.lexsort((word, document))
                edges = np.flatnonzero(np.diff(np.r_[-1, document[order], -1]))
                for low, high in zip(edges, edges[1:]):
                    own = order[low:high]
                    number = int(document[own[0]])
                    ends = word[own] + phrases.length[phrase[own]]
                    spans[number] = merged(
                        [(s["start"], s["end"]) for s in spans[number]]
                        + list(zip(word[own].tolist(), ends.tolist())))
                    items[number] = sorted(set(items[number]).union(
                        *({phrases.items[i] for i in phrases.owners[p]}
                          for p in np.unique(phrase[own]))) - {None})
                columns = dict(zip(part.schema.names, part.columns))
                columns["n_words"] = pa.array([len(x) for x in numbered], pa.int64())
                columns["word_spans"] = pa.array(spans, part.schema.field("word_spans").type)
                columns["items"] = pa.array(items, part.schema.field("items").type)
                yield pa.RecordBatch.from_pydict(columns)

    return documents.mapInArrow(search, documents.schema)


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def character_spans(text: str, word_spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Where spans of words lie in the characters of ``text``."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [{"start": words[s["start"]][0], "end": words[s["end"] - 1][1]} for s in word_spans]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10
                            ) -> DataFrame:
    """Add n_words, word_spans and items to every document of (text, ...).

    A phrase is ``window`` consecutive words of an item of ``benchmark`` (item_id, text); an item
    of fewer words is one phrase.  word_spans are the merged spans of words inside any occurrence
    and items the item ids that occur, sorted as strings; an item without an id is searched for
    like any other but not listed.  Null texts have no words, an empty benchmark finds nothing.
    Columns of the input named like the added ones are replaced.

    The benchmark is read in passes of bounded size: a larger one takes more passes over the
    documents, not more memory.
    """
    found = documents.selectExpr(
        *[f"`{c}`" for c in documents.columns if c not in ("n_words", "word_spans", "items")],
        "0L as n_words", "cast(array() as array<struct<start: long, end: long>>) as word_spans",
        "cast(array() as array<string>) as items")
    items, size = [], 0
    rows = benchmark.selectExpr("cast(item_id as string)", "text")
    for item in rows.toLocalIterator():
        items.append((item[0], item[1]))
        size += len(item[1] or "")
        if size > PASS_CHARS:
            # Written, so that no worker holds the phrases of two passes.
            found = materialize(_search_pass(found, Phrases(items, window)), "searched-documents")
            items, size = [], 0
    return _search_pass(found, Phrases(items, window))
