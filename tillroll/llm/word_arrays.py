"""Words of many texts at once, as arrays of 64-bit hashes.

The UTF-8 bytes of a block of texts are hashed with a polynomial whose running
sum gives the hash of every word by one subtraction.  A to Z count as a to z.
"""

from __future__ import annotations

import numpy as np

#: Bytes summed up in one go.
_SPAN = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(outside: str) -> np.ndarray:
    """For each byte, whether it is part of a word: all but those in ``outside``."""
    table = np.ones(256, bool)
    table[list(outside.encode("latin-1"))] = False
    return table


#: All but white space, and letters, digits and whatever is not ASCII.
SPACED = byte_set(" \t\n\x0b\x0c\r")
ALPHANUMERIC = byte_set("".join(c for c in map(chr, range(128)) if not c.isalnum()))

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


class _Powers:
    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full((2, max(n, _SPAN + 1)), [[_BASE], [_INVERSE]], np.uint64)
            steps[:, 0] = 1
            cls.up, cls.down = np.multiply.accumulate(steps, axis=1)
        return cls.up[:n], cls.down[:n]


class Words:
    """The words of a block of texts in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in the text) and
    ``texts`` (which text) have one entry a word; null texts have no words.
    """

    def __init__(self, texts: list[bytes | None], part_of_word: np.ndarray = SPACED):
        texts = [t or b"" for t in texts]
        self.n_texts = len(texts)
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = part_of_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        self.hashes = np.empty(len(first), np.uint64)
        at = 0
        while at < len(first):
            to = max(at + 1, int(np.searchsorted(last, first[at] + _SPAN, "right")))
            low, high = first[at], last[to - 1]
            up, down = _Powers.to(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_VALUES[data[low:high]] * up[:-1], out=sums[1:])
            self.hashes[at:to] = mix((sums[last[at:to] - low] - sums[first[at:to] - low]) * down[first[at:to] - low])
            at = to
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.texts = np.searchsorted(begins, first, "right") - 1
        self.starts, self.ends = first - begins[self.texts], last - begins[self.texts]

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.texts, minlength=self.n_texts)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` successive words, from their hashes: the
    difference of two running sums."""
    if len(hashes) < size:
        return hashes[:0]
    up, down = _Powers.to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1])
