"""Count a text's tokens by merging byte pairs, without producing any ids.

Follows a ``sentencepiece`` BPE model: symbols start as characters in a linked list, a heap
yields the adjacent pair whose joined piece ranks first, and every merge saves one token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Counted segments kept by one worker, and the longest one kept.
CACHED_SEGMENTS = 1_000_000
CACHED_LENGTH = 64


class PairMerger:
    """Counts the tokens that a BPE model with byte fallback cuts texts into."""

    def __init__(self, model: str):
        self._model = SentencePieceProcessor(model_file=model)
        size = range(self._model.get_piece_size())
        own = [i for i in size if not (
            self._model.is_byte(i) or self._model.is_control(i)
            or self._model.is_unknown(i) or self._model.is_unused(i))]
        own.sort(key=lambda i: (-self._model.get_score(i), i))
        self._rank = {self._model.id_to_piece(i): rank for rank, i in enumerate(own)}
        # No merge crosses a place that no piece spans: before a space, or around a line end.
        apart = not any(SPACE in p.lstrip(SPACE) or len(p) > 1 and "\n" in p for p in self._rank)
        self._segments = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else "(?s).+")
        self._cache: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of the text, without begin or end tokens; none for a null or empty text."""
        if not text:
            return 0
        cache, total = self._cache, 0
        for segment in self._segments.findall(SPACE + text.replace(" ", SPACE)):
            tokens = cache.get(segment)
            if tokens is None:
                tokens = self._merge(segment)
                if len(segment) <= CACHED_LENGTH:
                    if len(cache) >= CACHED_SEGMENTS:
                        cache.clear()
                    cache[segment] = tokens
            total += tokens
        return total

    def _merge(self, segment: str) -> int:
        rank = self._rank
        if segment in rank and len(segment) == 1:
            return 1
        symbols: list[str | None] = list(segment)
        tokens = sum(1 if c in rank else len(c.encode()) for c in segment)
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        heap = [(rank[pair], at, pair) for at in range(len(symbols) - 1)
                if (pair := segment[at:at + 2]) in rank]
        heapify(heap)
        while heap:
            _, left, piece = heappop(heap)
            right = after[left]
            # An earlier merge may have taken either symbol; the pair is then out of date.
            if symbols[left] is None or right < 0 or symbols[left] + symbols[right] != piece:
                continue
            tokens -= 1
            symbols[left], symbols[right] = piece, None
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                pair = piece + symbols[following]
                if pair in rank:
                    heappush(heap, (rank[pair], left, pair))
            if (previous := before[left]) >= 0:
                pair = symbols[previous] + piece
                if pair in rank:
                    heappush(heap, (rank[pair], previous, pair))
        return tokens


@lru_cache(maxsize=2)
def pair_merger(model: str) -> PairMerger:
    return PairMerger(model)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Size of every text of (doc_id, text): n_bytes (UTF-8), n_tokens and over_limit.

    A null or empty text has no bytes and no tokens.  Other columns are left out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([merger.count(t.as_py()) for t in batch.column(2)], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return (documents
            .selectExpr("doc_id", "cast(coalesce(octet_length(text), 0) as long) as n_bytes", "text")
            .mapInArrow(counted, f"doc_id {key}, n_bytes long, n_tokens long")
            .selectExpr("*", f"n_tokens > {limit} as over_limit"))
