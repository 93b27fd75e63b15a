"""Tell the language of texts word by word, also where one text mixes several.

A linear-chain conditional random field labels every word: letters at its beginning and end,
letter pairs and triples and learned word lists speak for languages, and learned transitions say
how rarely one word's language differs from the last.  Forward-backward gives each word's
probabilities; a text's language is the one that most of its words are expected to have.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Labelled documents that a model is fitted on at most: of one language, and in all.
LANGUAGE_ROWS = 500
TRAINING_ROWS = 5000
# Passages taken from each of these, spread over the whole text, and their words.
PASSAGES = 3
PASSAGE_WORDS = 16
# Words of a training sequence, which joins passages of several languages.
SEQUENCE_WORDS = 64

BUCKETS = 1 << 17           # of hashed letter features
CACHED_WORDS = 200_000      # words whose scores a worker keeps
CHUNK_WORDS = 1 << 17       # words labelled at once
_STEPS = 64                 # words of a block; all blocks of a chunk take a step together
_SLICE = 1 << 20            # characters of a text that are split into words at once
_SPACE = re.compile(r"\s")
_MOST = 30.0                # largest difference of a word's scores


def text_words(text: str | None) -> Iterator[list[str]]:
    """All words of a text in lower case, in lists of bounded size."""
    text, at = text or "", 0
    while at < len(text):
        cut = _SPACE.search(text, at + _SLICE)
        end = cut.start() if cut else len(text)
        yield text[at:end].lower().split()
        at = end


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature and word number of each feature of ``words``; letters alone count.

    A word has its pairs and triples of letters, its first and last two to four, and the number of
    the word list it is in.
    """
    bare = [word if word.isalpha() else "".join(filter(str.isalpha, word)) for word in words]
    codes = np.frombuffer(f"   {'   '.join(bare)}   ".encode("utf-32-le"), "<u4").astype(np.uint64)
    size = np.array([len(word) for word in bare], np.int64)
    start = np.cumsum(size + 3) - size
    owner = np.repeat(np.arange(len(words)), size + 3)[:len(codes) - 3]
    end, letters = start + size, codes != 32

    def mixed(kind: int, parts: list[np.ndarray]) -> np.ndarray:
        value = np.full(len(parts[0]), kind, np.uint64)
        for part in parts:
            value = (value ^ part) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return (value % np.uint64(BUCKETS)).astype(np.int64)

    # Position 0 of a pair or triple is at most one before the word and belongs to the word there.
    n = len(owner)
    pair = np.flatnonzero(letters[1:n + 1] | letters[:n])
    triple = np.flatnonzero(letters[1:n + 1])
    whose = np.repeat(np.arange(len(words)), size + 3)
    at_word = np.concatenate([whose, whose[-1:], whose[-1:], whose[-1:]]) if len(words) else whose
    features = [mixed(1, [codes[pair], codes[pair + 1]]),
                mixed(2, [codes[triple], codes[triple + 1], codes[triple + 2]])]
    owners = [at_word[np.where(letters[pair], pair, pair + 1)], at_word[triple + 1]]
    some = np.flatnonzero(size)
    first, last = start[some], end[some] - 1
    for length in (2, 3, 4):
        inside = [np.minimum(first + k, last + 1) for k in range(length)]
        features.append(mixed(10 + length, [codes[i] for i in inside]))
        inside = [np.maximum(last - k, first - 1) for k in range(length)]
        features.append(mixed(20 + length, [codes[i] for i in inside]))
        owners += [some, some]
    listed = [(BUCKETS + lexicon[word], n) for n, word in enumerate(bare) if word in lexicon]
    features.append(np.array([f for f, _ in listed], np.int64))
    owners.append(np.array([n for _, n in listed], np.int64))
    return np.concatenate(features), np.concatenate(owners)


def _steps(likely: np.ndarray, starts: np.ndarray, move: np.ndarray, first: np.ndarray,
           before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward vectors of chains that go side by side: (chains, steps, labels).

    ``before`` and ``after`` are what the chains' surroundings say at their two ends.
    """
    forward, backward = np.empty_like(likely), np.empty_like(likely)
    for t in range(likely.shape[1]):
        before = np.where(starts[:, t, None], first, before @ move) * likely[:, t]
        before /= before.sum(1, keepdims=True)
        forward[:, t] = before
    for t in range(likely.shape[1] - 1, -1, -1):
        backward[:, t] = after
        after = np.where(starts[:, t, None], 1.0, (after * likely[:, t]) @ move.T)
        after /= after.sum(1, keepdims=True)
    return forward, backward


@dataclass(frozen=True)
class LanguageModel:
    """Scores by feature and label, transitions between labels, and word lists."""

    languages: list[str]
    weights: np.ndarray         # (features, labels)
    move: np.ndarray            # transition factors
    first: np.ndarray           # factors of a text's first word
    lexicon: dict[str, int]

    def word_scores(self, words: list[str]) -> np.ndarray:
        feature, word = word_features(words, self.lexicon)
        return np.stack([np.bincount(word, self.weights[feature, n], len(words))
                         for n in range(len(self.languages))], 1)


def _likely(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(-1, keepdims=True), -_MOST))


class Labeller:
    """Labels texts word by word and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._clear()

    def _clear(self) -> None:
        labels, fresh = len(self._model.languages), []

        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                fresh.append(word)
                return self.setdefault(word, len(self))

        self._numbers, self._fresh = Numbers(), fresh
        self._known, self._has_letter = np.zeros((0, labels), np.float32), np.zeros(0, bool)

    def _learn(self) -> None:
        """Score the words met since the last time."""
        words = self._fresh
        if words:
            self._known = np.concatenate([self._known, _likely(
                self._model.word_scores(words)).astype(np.float32)])
            self._has_letter = np.concatenate([self._has_letter, np.array(
                [word.isalpha() or any(map(str.isalpha, word)) for word in words])])
            words.clear()

    def label(self, texts: list[str | None]) -> list[tuple[np.ndarray, list[tuple[int, int, int]]]]:
        """For each text the expected words of each language, and its passages.

        A passage is (label, first word, words): neighbouring words that most likely share a language.
        """
        if len(self._numbers) > CACHED_WORDS:
            self._clear()
        numbers, lengths = [np.zeros(0, np.int32)], []
        for text in texts:
            lengths.append(0)
            for words in text_words(text):
                numbers.append(np.fromiter(map(self._numbers.__getitem__, words), np.int32, len(words)))
                lengths[-1] += len(words)
        self._learn()
        return self._labelled(np.concatenate(numbers), np.array(lengths, np.int64))

    def _labelled(self, words: np.ndarray, lengths: np.ndarray) -> list[tuple]:
        model, count, labels = self._model, len(words), len(self._model.languages)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.zeros(-(-count // _STEPS) * _STEPS, bool)
        starts[bounds[:-1][lengths > 0]] = True
        starts[count:] = True

        def chunk(at: int) -> tuple[np.ndarray, np.ndarray]:
            own = words[at:at + CHUNK_WORDS]
            likely = np.ones((-(-len(own) // _STEPS) * _STEPS, labels))
            likely[:len(own)] = self._known[own]
            return (likely.reshape(-1, _STEPS, labels),
                    starts[at:at + len(likely)].reshape(-1, _STEPS))

        # What each block does to any vector that enters it, so that blocks can be done side by side.
        passed = []
        for at in range(0, count, CHUNK_WORDS):
            likely, fresh = chunk(at)
            through = np.tile(np.eye(labels), (len(likely), 1, 1))
            for t in range(_STEPS):
                through = np.where(fresh[:, t, None, None], through.sum(2, keepdims=True) * model.first,
                                   through @ model.move) * likely[:, t, None]
                through /= through.sum((1, 2), keepdims=True)
            passed.append(through)
        passed = np.concatenate([np.zeros((0, labels, labels)), *passed])
        before, after = (np.full((len(passed), labels), 1 / labels) for _ in range(2))
        for n in range(1, len(passed)):
            vector = before[n - 1] @ passed[n - 1]
            before[n] = vector / vector.sum()
        for n in range(len(passed) - 1, 0, -1):
            vector = passed[n] @ after[n]
            after[n - 1] = vector / vector.sum()

        expected = np.zeros((len(lengths), labels))
        best = np.zeros(count, np.int16)
        for at in range(0, count, CHUNK_WORDS):
            likely, fresh = chunk(at)
            blocks = slice(at // _STEPS, at // _STEPS + len(likely))
            forward, backward = _steps(likely, fresh, model.move, model.first, before[blocks],
                                       after[blocks])
            share = (forward * backward).reshape(-1, labels)[:count - at]
            share /= share.sum(1, keepdims=True)
            best[at:at + len(share)] = share.argmax(1)
            share[~self._has_letter[words[at:at + len(share)]]] = 0
            owner = np.searchsorted(bounds, np.arange(at, at + len(share)), "right") - 1
            for n in range(labels):
                expected[:, n] += np.bincount(owner, share[:, n], len(lengths))
        turns = np.flatnonzero((best[1:] != best[:-1]) | starts[1:count]) + 1
        turns = np.concatenate([[0], turns, [count]]) if count else np.zeros(1, np.int64)
        runs = np.searchsorted(turns, bounds)
        turns, best = turns.tolist(), best[turns[:-1]].tolist()
        return [(expected[n], [(best[r], turns[r] - turns[a], turns[r + 1] - turns[r])
                               for r in range(a, b)])
                for n, (a, b) in enumerate(zip(runs.tolist(), runs[1:].tolist()))]


def fit(passages: list[tuple[str, str]], steps: int = 80, decay: float = 1e-6) -> LanguageModel:
    """Fit to (language, words) by gradient steps on the field's log-likelihood.

    Passages are joined in random order, so that sequences switch language as mixed texts do.
    """
    languages = sorted({language for language, _ in passages})
    labels = len(languages)
    order = sorted(passages)
    random.Random(1).shuffle(order)
    words = [word for _, text in order for word in text.split()]
    truth = np.array([languages.index(language) for language, text in order for _ in text.split()])
    # Words that are nearly always of one language, and occur often enough to tell.
    seen = Counter(zip(words, truth.tolist()))
    total = Counter(words)
    lexicon = {word: label for (word, label), n in seen.items() if n >= 3 and n >= 0.9 * total[word]}
    distinct = sorted(total)
    number = {word: n for n, word in enumerate(distinct)}
    used = len(words) // SEQUENCE_WORDS * SEQUENCE_WORDS or len(words)
    shape = (-1, min(SEQUENCE_WORDS, used))
    which = np.array([number[word] for word in words[:used]]).reshape(shape)
    truth = truth[:used].reshape(shape)
    feature, owner = word_features(distinct, lexicon)
    names, column = np.unique(feature, return_inverse=True)
    is_true = truth[..., None] == np.arange(labels)
    moved = np.zeros((labels, labels))
    np.add.at(moved, (truth[:, :-1], truth[:, 1:]), 1)
    starts = np.zeros(truth.shape, bool)
    starts[:, 0] = True
    flat = np.full((len(truth), labels), 1 / labels)

    size = len(names) * labels
    theta, mean, square = (np.zeros(size + labels * labels) for _ in range(3))
    first = np.full(labels, 1 / labels)
    for step in range(1, steps + 1):
        weight, move = theta[:size].reshape(-1, labels), np.exp(theta[size:].reshape(labels, labels))
        scores = np.stack([np.bincount(owner, weight[column, n], len(distinct))
                           for n in range(labels)], 1)
        likely = _likely(scores)[which]
        forward, backward = _steps(likely, starts, move, first, flat, flat)
        share = forward * backward
        norm = share.sum(2, keepdims=True)
        error = (share / norm - is_true).reshape(-1, labels)
        by_word = np.stack([np.bincount(which.ravel(), error[:, n], len(distinct))
                            for n in range(labels)], 1)
        # Expected transitions: forward to the word before, one move, backward from the next.
        ahead = likely[:, 1:] * backward[:, 1:]
        pair = ((forward[:, :-1] @ move) * ahead).sum(2, keepdims=True)
        expected = move * np.einsum("sti,stj->ij", forward[:, :-1], ahead / pair)
        slope = np.concatenate([
            np.stack([np.bincount(column, by_word[owner, n], len(names)) for n in range(labels)],
                     1).ravel(), (expected - moved).ravel()]) / used + decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros((BUCKETS + labels, labels), np.float32)
    weights[names] = theta[:size].reshape(-1, labels)
    return LanguageModel(languages, weights, np.exp(theta[size:].reshape(labels, labels)), first, lexicon)


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def _passages(text: str | None) -> list[str]:
    """A few runs of words from places all over a text."""
    words = [word for part in text_words(text) for word in part]
    if len(words) <= PASSAGES * PASSAGE_WORDS:
        return [" ".join(words)] if words else []
    room = len(words) // PASSAGES
    shift = crc32(text.encode()) % (room - PASSAGE_WORDS + 1)
    return [" ".join(words[n * room + shift:][:PASSAGE_WORDS]) for n in range(PASSAGES)]


def train(documents: DataFrame) -> LanguageModel | None:
    """Learn from documents (doc_id, text, lang) that are not held out and have a text and lang.

    At most ``LANGUAGE_ROWS`` of each language and ``TRAINING_ROWS`` in all take part, chosen by a
    hash of their id.  Returns None if there is none.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                             & F.col("doc_id").isNotNull() & ~held_out())
    # Of a language with very many documents, only those with small hashes are ranked.
    order, span = F.xxhash64("doc_id"), float(1 << 64)
    counts = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    usable = usable.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(
        order.cast("double") + span / 2 <= 4 * LANGUAGE_ROWS / F.col("texts") * span)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = (usable.select("doc_id", "lang", rank.alias("rank")).where(F.col("rank") <= LANGUAGE_ROWS)
              .orderBy("rank", "lang").limit(TRAINING_ROWS).select("doc_id", "lang"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, passage) for lang, text in zip(*map(pa.Array.to_pylist, batch.columns))
                     for passage in _passages(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[n] for f in found], pa.string()) for n in range(2)], ["lang", "words"])

    found = (documents.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
             .select("lang", "text").mapInArrow(cut, "lang string, words string").collect())
    return fit([tuple(row) for row in found]) if found else None


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each whole text of (doc_id, text): doc_id, lang_pred, score and passages.

    score is the expected share of words in that language.  passages tells where the text changes
    language: (lang, first, words), counting words from 0.  A null text, one without any letter, and
    every text if there is no model, is ``und`` with score 0 and no passages.  Repeated rows and null
    ids stay; other columns are left out.
    """
    kind = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int64()), ("words", pa.int64())]))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model) if model else None
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at < batch.num_rows and size < 4 * CHUNK_WORDS:
                    texts.append(batch.column(1)[at].as_py())
                    size += len(texts[-1] or "")
                    at += 1
                rows = []
                for expected, runs in labeller.label(texts) if labeller else [((), ())] * len(texts):
                    total = sum(expected)
                    if total > 0:
                        top = int(np.argmax(expected))
                        rows.append((model.languages[top], min(1.0, float(expected[top] / total)), [
                            {"lang": model.languages[n], "first": a, "words": b} for n, a, b in runs]))
                    else:
                        rows.append((UNKNOWN, 0.0, []))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at - len(texts), len(texts)),
                     *(pa.array([row[n] for row in rows], t) for n, t in
                       enumerate((pa.string(), pa.float64(), kind)))],
                    ["doc_id", "lang_pred", "score", "passages"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        labelled, f"doc_id {key}, lang_pred string, score double, "
                  "passages array<struct<lang: string, first: long, words: long>>")
