"""Blocks of token ids, compressed by a context-mixing range coder in numpy.

A block is coded on its own: its model starts empty and its bytes end in a
checksum, so blocks can be read, lost or repaired one by one.

The ids of a block are laid out in lanes of `STEPS` ids that advance together.
At each step three predictions are mixed into one distribution for each lane:

* order 0: how often each id has occurred in the block so far;
* order 1: the id that last followed the previous id;
* order 2: the id that last followed the previous two.

Orders 1 and 2 each add weight to their id.  The weight is the odds, seen so far
in the block, that a prediction of the same order and the same run of hits comes
true.  The mixed interval drives a carry-less range coder of 64 bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

STEPS = 256
#: Ids of a block at most, so that the coder's totals fit its range.
MOST = 1 << 21
_MAGIC = b"IDR1"
_HEAD = struct.Struct("<4sIII")
_TOP, _BOTTOM, _WORD = np.uint64(1 << 48), np.uint64(1 << 40), np.uint64(16)
_CONTEXTS = 1 << 17
_RUN_BITS = 4
_RUNS = 1 << _RUN_BITS
#: The run after a miss, for each run, and after a hit.
_NEXT_RUN = np.array([0] * _RUNS + [*range(1, _RUNS), _RUNS - 1])
#: Weight of one occurrence in order 0, against 1 for an id not seen yet.
_SEEN = 24
#: Steps after which order 0 takes in what was coded.
_REFRESH = 8


class _Model:
    """What a block has shown so far; the coder and the decoder keep the same."""

    def __init__(self, alphabet: int, lanes: int):
        self.alphabet = alphabet
        self.counts = np.ones(alphabet, np.int64)
        self.below = np.zeros(alphabet + 1, np.int64)
        self.fresh: list[np.ndarray] = []
        self.before = np.zeros((2, lanes), np.int64)
        #: For orders 1 and 2, the predicted id and its run of hits of each context, in one number.
        self.states = [np.zeros(_CONTEXTS, np.int64) for _ in range(2)]
        #: Misses and hits so far of the predictions with each run.
        self.outcomes = [np.repeat([[8], [1]], _RUNS, axis=1) for _ in range(2)]
        self._take_in()

    def _take_in(self) -> None:
        if self.fresh:
            self.counts += _SEEN * np.bincount(np.concatenate(self.fresh), minlength=self.alphabet)
            self.fresh.clear()
        np.cumsum(self.counts, out=self.below[1:])

    def predict(self, lanes: int) -> None:
        """Sets the two predicted ids, the weight that each adds, and the total
        of all weights, for the first `lanes` lanes."""
        last, earlier = self.before[:, :lanes]
        seen = self.below[-1]
        self.contexts = [last & (_CONTEXTS - 1), (last * 40_503 + earlier * 77_731 + 1) & (_CONTEXTS - 1)]
        found = [states[context] for states, context in zip(self.states, self.contexts)]
        self.runs = [state & (_RUNS - 1) for state in found]
        self.guesses = [state >> _RUN_BITS for state in found]
        odds = [np.minimum(hits * seen // misses, seen << 9) for misses, hits in self.outcomes]
        self.weights = [of_run[run] for of_run, run in zip(odds, self.runs)]
        self.total = self.weights[0] + self.weights[1] + seen

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, size = self.below[ids], self.counts[ids]
        for guess, weight in zip(self.guesses, self.weights):
            start += weight * (guess < ids)
            size += weight * (guess == ids)
        return start, size

    def find(self, target: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the targets."""
        (one, two), (one_weight, two_weight) = self.guesses, self.weights
        low_weight = np.where(one < two, one_weight, two_weight)
        high_weight = one_weight + two_weight - low_weight
        # Without the added weights, each target still lies in the interval of its id.
        for guess, weight in ((np.minimum(one, two), low_weight), (np.maximum(one, two), high_weight)):
            target = target - np.minimum(np.maximum(target - self.below[guess], 0), weight)
        # In ascending order, since neighbours in `below` are found much faster one after another.
        keys = np.sort((target << 16) + np.arange(len(target)))
        ids = np.empty(len(target), np.int64)
        ids[keys & 0xFFFF] = np.searchsorted(self.below, keys >> 16, side="right") - 1
        return ids

    def learn(self, ids: np.ndarray, step: int) -> None:
        for order in range(2):
            outcome = self.runs[order] + _RUNS * (self.guesses[order] == ids)
            self.outcomes[order] += np.bincount(outcome, minlength=2 * _RUNS).reshape(2, _RUNS)
            self.states[order][self.contexts[order]] = (ids << _RUN_BITS) + _NEXT_RUN[outcome]
        self.before[1, : len(ids)] = self.before[0, : len(ids)]
        self.before[0, : len(ids)] = ids
        self.fresh.append(ids)
        if step % _REFRESH == _REFRESH - 1 or step < _REFRESH:
            self._take_in()


def _settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The lanes whose first word can no longer change; cuts the widths of those
    that are too narrow to wait."""
    fixed = (low ^ (low + width)) < _TOP
    narrow = width < _BOTTOM
    if narrow.any():
        narrow &= ~fixed
        width[narrow] = (~low[narrow] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
        fixed |= narrow
    return np.flatnonzero(fixed)


def _shifts(low: np.ndarray, width: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Moves settled words out of `low` until none is left; yields the lanes and
    their words each time."""
    lanes = _settled(low, width)
    lows, widths = low[lanes], width[lanes]
    while len(lanes):
        yield lanes, lows >> np.uint64(48)
        lows <<= _WORD
        widths <<= _WORD
        low[lanes], width[lanes] = lows, widths
        again = _settled(lows, widths)  # only a lane that has just moved can move again
        lanes, lows, widths = lanes[again], lows[again], widths[again]


def encode_block(ids: np.ndarray) -> bytes:
    """The bytes of a block of at most `MOST` ids."""
    if len(ids) > MOST:
        raise ValueError(f"a block holds at most {MOST} ids")
    lanes = -(-len(ids) // STEPS)
    alphabet = int(ids.max(initial=0)) + 1
    model = _Model(alphabet, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
    words: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    for step in range(min(STEPS, len(ids))):
        now = ids[step::STEPS].astype(np.int64)  # a copy, whose ids lie side by side
        n = len(now)
        model.predict(n)
        start, size = model.interval(now)
        unit = width[:n] // model.total.astype(np.uint64)
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)
        for ready, settled in _shifts(low[:n], width[:n]):
            words.append(settled.astype("<u2"))
            owners.append(ready.astype(np.uint16))
        model.learn(now, step)
    for shift in (48, 32, 16, 0):
        words.append((low >> np.uint64(shift)).astype("<u2"))
        owners.append(np.arange(lanes, dtype=np.uint16))
    owner = np.concatenate(owners)
    payload = np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    sizes = np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
    body = _HEAD.pack(_MAGIC, len(ids), alphabet, lanes) + sizes + payload
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block, as unsigned 32-bit integers."""
    body, (checksum,) = data[:-4], struct.unpack("<I", data[-4:])
    magic, count, alphabet, lanes = _HEAD.unpack_from(body)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged block of token ids")
    sizes = np.frombuffer(body, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(body, "<u2", offset=_HEAD.size + 4 * lanes)
    ids = np.empty(count, np.uint32)
    model = _Model(alphabet, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max, np.uint64)
    at = np.cumsum(sizes) - sizes
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << _WORD) | words[at].astype(np.uint64)
        at += 1
    for step in range(min(STEPS, count)):
        n = len(ids[step::STEPS])
        model.predict(n)
        unit = width[:n] // model.total.astype(np.uint64)
        now = model.find(((code[:n] - low[:n]) // unit).astype(np.int64))
        start, size = model.interval(now)
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)
        for ready, _ in _shifts(low[:n], width[:n]):
            place = at[ready]
            code[ready] = (code[ready] << _WORD) | words[place].astype(np.uint64)
            at[ready] = place + 1
        model.learn(now, step)
        ids[step::STEPS] = now
    return ids
