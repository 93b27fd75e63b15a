"""Score texts for toxicity with a classifier that treats identity groups alike.

A logistic model over the words and word beginnings present in a text is learned from
labelled documents; only those that clearly go with one label take part.  Wherever such a text names an identity group, a copy names another
group instead, and training penalises any change of the score between the two, so that
the mere mention of a group does not count as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfact.operators.lineage import materialize

# Labelled documents that a model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 12_000
# Terms that may stand for one another in a sentence, by kind of group.
IDENTITY_GROUPS = (
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "women men", "woman man", "female male transgender",
    "gay straight lesbian bisexual heterosexual",
    "african asian european american arab latino",
    "africans asians europeans americans arabs latinos",
    "immigrants refugees foreigners natives",
    "deaf blind disabled autistic", "old young elderly",
)
_WORD = re.compile(r"[^\W\d_]+")
_SWAP = {term: terms[(n + 1) % len(terms)] for terms in map(str.split, IDENTITY_GROUPS)
         for n, term in enumerate(terms)}
# Least chi-square of a feature's presence against the label; chance alone exceeds it once in
# several hundred thousand features.
LEAST_ASSOCIATION = 20.0
# Words whose known features a worker keeps.
CACHED_WORDS = 250_000


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its first four and six letters."""
    return tuple({crc32(word.encode()), crc32(b"4" + word[:4].encode()),
                  crc32(b"6" + word[:6].encode())})


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; a text's score is the logistic of the bias and its features' sum."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        weights, known = self.weights, {}

        def score(text: str | None) -> float:
            features = set()
            for word in text_words(text):
                own = known.get(word)
                if own is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    own = known[word] = tuple(f for f in word_features(word) if f in weights)
                features.update(own)
            total = self.bias + sum(map(weights.__getitem__, sorted(features)))
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return score


def _rows(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature and row number of every entry of a sparse matrix."""
    return (np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64),
            np.repeat(np.arange(len(lists)), [len(x) for x in lists]))


def telling_features(described: DataFrame) -> list[int]:
    """Features of at least three texts of (features, toxic) that clearly go with one label."""
    rows, toxic = described.agg(F.count("*"), F.sum("toxic")).first()
    share = (toxic or 0) / max(rows, 1)
    counted = (described.select("toxic", F.explode("features").alias("feature"))
               .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")))
    # Chi-square: the squared difference from the expected count over its spread.
    expected = F.col("n") * share
    spread = expected * (1 - share) * (1 - F.col("n") / max(rows, 1))
    telling = counted.where((F.col("n") >= 3) & (spread > 0) & (
        F.pow(F.col("toxic") - expected, 2) >= LEAST_ASSOCIATION * spread))
    return sorted(row.feature for row in telling.select("feature").collect())


def fit(texts: list[np.ndarray], toxic: np.ndarray, swapped: list[np.ndarray | None],
        fairness: float = 1.0, decay: float = 1e-5, steps: int = 300) -> ToxicityModel:
    """Fit by gradient steps on logistic loss, weight decay and squared score changes.

    ``swapped`` holds the features of each text after its identity terms were swapped, or None
    where it has no such term.
    """
    terms = [(term, other) for term, other in _SWAP.items()]
    # Every term is also compared with its counterpart alone, however rare it is in the texts.
    alone = [(np.array(word_features(a)), np.array(word_features(b))) for a, b in terms]
    pairs = alone + [(a, b) for a, b in zip(texts, swapped) if b is not None]
    feature, row = _rows(texts)
    names, column = np.unique(feature, return_inverse=True)
    left, right = _rows([a for a, _ in pairs]), _rows([b for _, b in pairs])
    sides = []
    for (ids, at), sign in ((left, -1.0), (right, 1.0)):
        where = np.searchsorted(names, ids)
        known = (where < len(names)) & (names[np.minimum(where, len(names) - 1)] == ids) \
            if len(names) else np.zeros(len(ids), bool)
        sides.append((where[known], at[known], np.full(int(known.sum()), sign)))
    pair_column, pair_row, pair_sign = map(np.concatenate, zip(*sides))

    n, size = len(texts), len(names)
    weight, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weight[column], n) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) / n
        change = np.bincount(pair_row, pair_sign * weight[pair_column], len(pairs)) / len(pairs)
        slope = np.append(np.bincount(column, error[row], size), error.sum())
        slope[:-1] += decay * weight[:-1] + 2 * fairness * np.bincount(
            pair_column, pair_sign * change[pair_row], size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weight -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    keep = np.abs(weight[:-1]) > 0.01
    return ToxicityModel(dict(zip(names[keep].tolist(), weight[:-1][keep].tolist())),
                         float(weight[-1]))


def held_out(key: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents that are not held out.

    ``labels`` is (doc_id, toxic); rows with a null id or label are ignored.  Without any labelled
    document the model gives every text the score 0.5.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int64())
        for batch in batches:
            own, other = [], []
            for text in batch.column(2):
                words = text_words(text.as_py())
                own.append(sorted({f for w in words for f in word_features(w)}))
                other.append(sorted({f for w in words for f in word_features(_SWAP.get(w, w))})
                             if words & _SWAP.keys() else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(own, kind), pa.array(other, kind)],
                ["doc_id", "toxic", "features", "swapped"])

    key = documents.schema["doc_id"].dataType.simpleString()
    described = materialize(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", "text")
        .mapInArrow(describe, f"doc_id {key}, toxic int, features array<long>, "
                              "swapped array<long>"), "labelled-texts")
    known = F.array(*map(F.lit, telling_features(described))).cast("array<long>")
    sample = (described.select("doc_id", "toxic", F.array_intersect("features", known).alias("own"),
                               F.array_intersect("swapped", known).alias("other"),
                               (F.size("swapped") > 0).alias("named")).toPandas()
              .sort_values(["doc_id", "toxic"], kind="stable"))
    if sample.empty:
        return ToxicityModel({}, 0.0)
    swapped = [other if named else None for other, named in zip(sample.other, sample.named)]
    return fit(list(sample.own), sample.toxic.to_numpy(float), swapped)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``threshold``) to documents of (text, ...).

    Only the text is scored; null and empty texts get the model's bias.  Input columns named like
    the added ones are replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["score"] = pa.array([score(t.as_py()) for t in columns["text"]], pa.float64())
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.drop("score", "predicted").withColumn("score", F.lit(0.0))
    return rows.mapInArrow(scored, rows.schema).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
