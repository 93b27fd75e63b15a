"""Token ids of whole texts from a ``tokenizers`` vocabulary file, with a per-worker chunk cache.

A text is cut only where the tokenizer itself always ends a token, so the ids of
the chunks, put together, are the ids of the whole text.  Corpora repeat most of
their words, which makes a cache of chunk ids much faster than encoding each text.  A full
cache gives way to a new one, which takes over what is still in use; a worker's memory
stays bounded.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Chunks of one cache, about 250 bytes each, and their bytes.
CACHED_CHUNKS = 350_000
CACHED_BYTES = 20_000_000
# Characters whose chunks are looked up together; the texts repeat many of them.
BATCH_CHARS = 2_000_000

_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
_WORD = re.compile(f" ?[{_LETTERS}]+")

# Kinds of bytes in UTF-8: a cut may come after a letter or visible character.
_LETTER, _VISIBLE, _LONG = 1, 2, 4
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = _VISIBLE
_KIND[[b for b in range(0x80) if chr(b).isalpha()]] = _LETTER | _VISIBLE
_KIND[0x80:] = _LONG
# The last but one byte of every white space character beyond ASCII.
_BEFORE_LAST_OF_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def _chunk_starts(data: np.ndarray, enders: np.ndarray) -> np.ndarray:
    """Where a token always begins in UTF-8 text: at a space or line break behind a visible
    character, and at an ASCII digit or mark behind a letter.

    Vocabularies that keep white space join at most the last space of a run to the next word.
    ``enders`` tells which bytes may begin a chunk.
    """
    at = np.flatnonzero(enders.take(data))
    at = at[at > 0]
    last, before_last = data.take(at - 1), data.take(at - 2, mode="clip")
    kind, long = _KIND.take(last), last >= 0x80
    visible = (kind & _VISIBLE > 0) | long & ~_BEFORE_LAST_OF_SPACE.take(before_last)
    # À to ÿ begin with the byte C3; × and ÷ among them are no letters.
    letter = (kind & _LETTER > 0) | long & (before_last == 0xC3) & (last != 0x97) & (last != 0xB7)
    return at[np.where(data.take(at) <= 0x20, visible, letter)]


class ChunkEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, path: str, cached_chunks: int = CACHED_CHUNKS):
        # Spark runs a worker for every core; the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lowers = self._tokenizer.encode("Éa B").ids == self._tokenizer.encode("éa b").ids
        self._spaces = self._tokenizer.encode(" a \n b\n").ids != self._tokenizer.encode("a b").ids
        # No cut may fall into a special token.
        special = {c for token in self._tokenizer.get_added_tokens_decoder().values()
                   for c in token.content[1:]}
        self._enders = np.array([b in (0x0A, 0x20) or 0x20 < b < 0x7F and not chr(b).isalpha()
                                 for b in range(256)])
        self._enders[[ord(c) for c in special if ord(c) < 0x80]] = False
        # How the model sees the characters of a plain word.
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._seen = str.maketrans({c: split(c)[0][0] for c in _LETTERS}
                                   | {" ": split(" a")[0][0][:-1]})
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._held, self._cached_chunks = 0, cached_chunks

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        out, batch, size = [], [], 0
        for text in texts:
            batch.append(self._prepared(text or "").encode())
            size += len(text or "")
            if size >= BATCH_CHARS:
                out.extend(self._encode(batch))
                batch, size = [], 0
        return out + self._encode(batch)

    def _prepared(self, text: str) -> str:
        """Make more chunks alike ahead of a tokenizer that does the same.

        A capital sigma depends on its neighbours in Python only, a dotted capital I becomes two
        characters that marks behind it would reorder, and "<" may begin a special token.
        """
        if not self._spaces:
            text = text.replace("\n", " ")
        return text.lower() if self._lowers and not any(map(text.count, "<Σİ")) else text

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        bounds = np.cumsum([0, *map(len, texts)])
        data = b"".join(texts)
        if not data:
            return [b""] * len(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[_chunk_starts(np.frombuffer(data, np.uint8), self._enders)] = True
        begins[bounds] = True
        places = np.flatnonzero(begins)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(places) - 1,
                                       [None, pa.py_buffer(places), pa.py_buffer(data)])
        chunks = chunks.dictionary_encode()
        found = self._ids_of(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = chunks.indices.to_numpy()
        # Put the ids of all chunks in a row: each id's place among those of the distinct chunks.
        sizes = np.array([len(ids) // 4 for ids in found])
        lengths = sizes.take(which)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes).take(which) - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4").take(
            np.repeat(shift, lengths) + np.arange(ends[-1])).tobytes()
        cuts = (4 * ends[np.searchsorted(places, bounds)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of distinct chunks, from the caches where they are known."""
        held, older, new = self._ids, self._older, []
        out = list(map(held.get, chunks))
        for n, ids in enumerate(out):
            if ids is None:
                chunk = chunks[n]
                ids = older.get(chunk)
                if ids is None:
                    text = chunk.decode()
                    if not _WORD.fullmatch(text):
                        new.append(n)
                        continue
                    ids = self._word_ids(text)
                    self._held += len(chunk)
                out[n] = held[chunk] = ids
        for at in range(0, len(new), 64):   # small batches stay in the processor's cache
            some = new[at:at + 64]
            for n, found in zip(some, self._tokenizer.encode_batch_fast(
                    [chunks[n].decode() for n in some], add_special_tokens=False)):
                out[n] = held[chunks[n]] = array("I", found.ids).tobytes()
                self._held += len(chunks[n])
        if len(held) > self._cached_chunks or self._held > CACHED_BYTES:
            self._ids, self._older, self._held = {}, held, 0
        return out

    def _word_ids(self, word: str) -> bytes:
        """Ids of a plain word, which the tokenizer would hand to its model in one piece."""
        word = (word.lower() if self._lowers else word).translate(self._seen)
        return array("I", [token.id for token in self._tokenizer.model.tokenize(word)]).tobytes()


@lru_cache(maxsize=2)
def chunk_encoder(path: str, cached_chunks: int = CACHED_CHUNKS) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return ChunkEncoder(path, cached_chunks)
