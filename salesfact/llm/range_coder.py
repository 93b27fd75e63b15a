"""An adaptive range coder for token ids that codes many blocks side by side.

Every block starts afresh and can be decoded alone.  Per id, an order-2 and an order-1 context
each predict the id that followed them last, and order 0 predicts ids by how often the block had
them.  The coder codes which prediction holds; an id that none predicts is coded by its bit length
and lower bits.  The odds of these events are mixed from what the block has shown in the same state
and in all states.  All blocks take the same step at once, as one array operation.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK_IDS = 4096
MAX_ID = (1 << 16) - 1

_SLOTS = 1024               # remembered contexts of each order
_ID_SLOTS = 4096            # places by which the encoder finds known ids; one of two may be lost
_STATES = 6                 # by the order whose last prediction held, and whether both agree
_EVENTS = 3 + 17            # order 2, 1 or 0 holds, or the bit length of the id
_SCALE = 12                 # odds add up to 2 ** _SCALE
_REFRESH = 1024             # ids between two updates of the odds, once as many are known
_COUNTED = (32, 128, 512, 2048)     # ids after which order 0 counts them; powers of two
_FIELD = 20                 # bits of each number that tells of a run
_FIELD_MASK = (1 << _FIELD) - 1
_WORD = 28                  # bits written at a time; the coder's window has two words
_WORD_MASK = np.uint64((1 << _WORD) - 1)
_U = np.uint64

_LENGTH = np.zeros(MAX_ID + 1, np.int64)
for _bits in range(16):
    _LENGTH[1 << _bits:] += 1
_LOWER = np.maximum(np.arange(_EVENTS) - 4, 0).astype(np.uint64)    # lower bits after an event
_LEAST = np.where(np.arange(_EVENTS) > 3, 1 << np.maximum(np.arange(_EVENTS) - 4, 0), 0)
_HELD = 2 * np.minimum(np.arange(_EVENTS), 2)
# For every id the event of its bit length, and above that its lower bits.
_CODE_OF = (3 + _LENGTH | np.arange(MAX_ID + 1) - _LEAST[3 + _LENGTH] << 8).astype(np.int32)


class _Model:
    """What each of the blocks coded side by side has learned so far."""

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.starts, self.rows = np.arange(blocks) * _SLOTS, np.arange(blocks) * _STATES
        self.last = [np.zeros(blocks * _SLOTS, np.uint16) for _ in range(2)]
        self.held = np.zeros(blocks, np.int64)
        self.counts = np.zeros((blocks, _STATES, _EVENTS))
        self.seen: list[np.ndarray] = []
        self.known, self.next_refresh = 0, 16
        self.lower = _LOWER.copy()
        self.counted = 0
        self._refresh()

    def _refresh(self) -> None:
        if self.seen:
            seen = np.concatenate(self.seen)
            self.counts += np.bincount(seen, minlength=self.counts.size).reshape(self.counts.shape)
            self.seen.clear()
        mixed = 4 * self.counts + self.counts.sum(1, keepdims=True) + 0.4
        share = np.cumsum(mixed, axis=2)
        ends = (share / share[..., -1:] * ((1 << _SCALE) - _EVENTS) + np.arange(1, _EVENTS + 1)).astype(np.uint16)
        ends[..., -1] = 1 << _SCALE
        self.ends = ends.reshape(-1, _EVENTS)
        first = np.zeros(ends.shape, np.uint64)
        first[..., 1:] = ends[..., :-1]
        # Where an event's share begins, and above that its size.
        self.odds = (first | (ends - first) << _U(16)).reshape(-1)

    def _count(self, ids: np.ndarray) -> None:
        """Let order 0 know the ids so far, a column for each block."""
        size = self.counted = len(ids)
        self.lower[2] = size.bit_length() - 1
        ordered = np.sort(np.ascontiguousarray(ids.T), axis=1, kind="stable")    # a radix sort
        fresh = np.ones(ordered.shape, bool)
        fresh[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
        # Runs of equal ids: the id, the place in its block and the length, all in one number.
        begin = np.flatnonzero(fresh)
        self.run_size = np.diff(begin, append=ordered.size)
        self.run_ids, self.run_block = ordered.reshape(-1)[begin], (begin // size).astype(np.int32)
        self.runs = self.run_ids | begin % size << _FIELD | self.run_size << 2 * _FIELD

    def count_for_encoding(self, ids: np.ndarray) -> None:
        self._count(ids)
        self.run_of = np.full(self.blocks * _ID_SLOTS, len(self.runs), np.int32)    # none
        self.run_of[self.run_block * _ID_SLOTS + (self.run_ids & _ID_SLOTS - 1)] = np.arange(len(self.runs))
        self.runs = np.append(self.runs, _FIELD_MASK)

    def count_for_decoding(self, ids: np.ndarray) -> None:
        self._count(ids)
        self.bases = np.arange(self.blocks) * self.counted
        self.run_at = np.repeat(np.arange(len(self.runs), dtype=np.int32), self.run_size)

    def predict(self, before: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The predictions of order 2 and 1 after the last two ids."""
        n = len(before)
        start = self.starts[:n]
        self.place = (start + ((before * 40503 + earlier * 30011 >> 4) & _SLOTS - 1),
                      start + (before & _SLOTS - 1))
        second, first = self.last[0].take(self.place[0]), self.last[1].take(self.place[1])
        self.row = self.rows[:n] + self.held[:n] + (second == first)
        return second, first

    def learn(self, ids: np.ndarray, event: np.ndarray, place: np.ndarray) -> bool:
        """Take in a step's ids, events and their places in the odds; tells if order 0 should count."""
        self.last[0][self.place[0]] = ids
        self.last[1][self.place[1]] = ids
        self.held[:len(ids)] = _HELD.take(event)
        self.seen.append(place)
        self.known += 1
        if self.known == self.next_refresh:
            self._refresh()
            self.next_refresh += min(self.known, _REFRESH)
        return self.known in _COUNTED


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks from the longest, and how many still go on at each step."""
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    return order, len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids from 0 to 65535; an empty block gives a few bytes as well."""
    if any(block.max(initial=0) > MAX_ID for block in blocks):
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    lengths = np.array([len(b) for b in blocks], np.int64)
    order, live = _side_by_side(lengths)
    n = len(blocks)
    ids = np.zeros((len(live), n), np.uint16)
    for lane, block in enumerate(order):
        ids[:lengths[block], lane] = blocks[block]
    before = earlier = np.zeros(n, np.int64)
    model = _Model(n)
    low, width = np.zeros(n, np.uint64), np.full(n, 1 << 2 * _WORD, np.uint64)
    # Words of a block lie in a row; ``used`` is where its next one goes.
    row = len(live) + 4
    words, used = np.zeros(n * row, np.uint32), np.arange(n) * row + 1
    slots = np.arange(n) * _ID_SLOTS
    for step, count in enumerate(live.tolist()):
        now = ids[step, :count].astype(np.int64)
        second, first = model.predict(before[:count], earlier[:count])
        code, size = _CODE_OF.take(now), None
        event, lower = (code & 0xFF).astype(np.int64), (code >> 8).astype(np.int64)
        if model.counted:
            run = model.runs.take(model.run_of.take(slots[:count] + (now & _ID_SLOTS - 1)))
            known = (run & _FIELD_MASK) == now
            size = (run >> 2 * _FIELD).view(np.uint64)
            np.copyto(event, 2, where=known)
            np.copyto(lower, run >> _FIELD & _FIELD_MASK, where=known)
        np.copyto(event, 1, where=first == now)
        np.copyto(event, 0, where=second == now)
        place = model.row * _EVENTS + event
        odds = model.odds.take(place)
        a, w = low[:count], width[:count]
        w >>= _U(_SCALE)
        a += (odds & _U(0xFFFF)) * w
        w *= odds >> _U(16)
        w >>= model.lower.take(event)
        lower *= event > 1
        a += lower.view(np.uint64) * w
        if size is not None:
            np.multiply(w, size, out=w, where=event == 2)
        over = np.flatnonzero(a >> _U(2 * _WORD))
        if len(over):
            # A carry goes to the last word written; what it may set off there is settled at the end.
            words[used[over] - 1] += np.uint32(1)
            a[over] -= _U(1 << 2 * _WORD)
        full = np.flatnonzero(w < _U(1 << _WORD))
        value, at = a.take(full), used.take(full)
        words[at] = value >> _U(_WORD)
        used[full] = at + 1
        a[full] = (value & _WORD_MASK) << _U(_WORD)
        w[full] <<= _U(_WORD)
        if model.learn(now, event, place):
            model.count_for_encoding(ids[:step + 1])
        before, earlier = now, before
    words[used], words[used + 1] = low >> _U(_WORD), low & _WORD_MASK
    used -= np.arange(n) * row
    words = words.reshape(n, row)
    while (carry := words >> np.uint32(_WORD)).any():
        words &= np.uint32(_WORD_MASK)
        words[:, :-1] += carry[:, 1:]
    out: list[bytes] = [b""] * n
    for lane, block in enumerate(order):
        own = words[lane, 1:used[lane] + 2].astype(np.uint64)
        own = np.append(own, np.zeros(len(own) % 2, np.uint64))
        pairs = (own[::2] << _U(_WORD) | own[1::2]).astype(">u8")
        out[block] = pairs.view(np.uint8).reshape(-1, 8)[:, 1:].tobytes()
    return out


def decode_blocks(codes: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of blocks coded by ``encode_blocks``, given how many each has."""
    size = np.array(lengths, np.int64)
    order, live = _side_by_side(size)
    n = len(codes)
    words = np.zeros((n, 2 * max([len(c) // 7 for c in codes], default=0) + 2), np.uint32)
    for lane, block in enumerate(order):
        pairs = np.zeros((len(codes[block]) // 7, 8), np.uint8)
        pairs[:, 1:] = np.frombuffer(codes[block], np.uint8).reshape(-1, 7)
        pairs = pairs.view(">u8")[:, 0].astype(np.uint64)
        words[lane, :2 * len(pairs):2] = pairs >> _U(_WORD)
        words[lane, 1:2 * len(pairs):2] = pairs & _WORD_MASK
    model = _Model(n)
    ids = np.zeros((len(live), n), np.uint16)
    before = earlier = np.zeros(n, np.int64)
    value = words[:, 0].astype(np.uint64) << _U(_WORD) | words[:, 1]
    width, used = np.full(n, 1 << 2 * _WORD, np.uint64), np.arange(n) * words.shape[1] + 2
    words = words.reshape(-1)
    for step, count in enumerate(live.tolist()):
        second, first = model.predict(before[:count], earlier[:count])
        v, w = value[:count], width[:count]
        w >>= _U(_SCALE)
        event = (model.ends.take(model.row, 0) <= (v // w).astype(np.uint16)[:, None]).argmin(1)
        place = model.row * _EVENTS + event
        odds = model.odds.take(place)
        v -= (odds & _U(0xFFFF)) * w
        w *= odds >> _U(16)
        w >>= model.lower.take(event)
        lower = v // w * (event > 1)
        now = _LEAST.take(event) + lower.astype(np.int64)
        if model.counted:
            known = np.flatnonzero(event == 2)
            run = model.runs.take(model.run_at.take(model.bases.take(known) + now.take(known)))
            now[known] = run & _FIELD_MASK
            lower[known] = run >> _FIELD & _FIELD_MASK
            v -= lower * w
            w[known] *= (run >> 2 * _FIELD).view(np.uint64)
        else:
            v -= lower * w
        np.copyto(now, first, where=event == 1)
        np.copyto(now, second, where=event == 0)
        full = np.flatnonzero(w < _U(1 << _WORD))
        at = used.take(full)
        v[full] = v.take(full) << _U(_WORD) | words.take(at)
        used[full] = at + 1
        w[full] <<= _U(_WORD)
        ids[step, :count] = now
        if model.learn(now, event, place):
            model.count_for_decoding(ids[:step + 1])
        before, earlier = now, before
    out: list[np.ndarray] = [ids[:0, 0]] * n if n else []
    for lane, block in enumerate(order):
        out[block] = ids[:size[block], lane].astype("<u4")
    return out


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return crc32(ids.astype("<u4").tobytes())
