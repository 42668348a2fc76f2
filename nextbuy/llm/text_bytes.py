"""Words and lines of a whole batch of texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE, LETTER, UPPER, DIGIT, STOP, MARK, OTHER = range(7)
_CLASS = np.full(256, OTHER, np.uint8)  # beyond ASCII
_CLASS[:128] = MARK
_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE
_CLASS[ord("a") : ord("z") + 1] = LETTER
_CLASS[ord("A") : ord("Z") + 1] = UPPER
_CLASS[ord("0") : ord("9") + 1] = DIGIT
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = STOP

_FACTOR = 0x9E3779B97F4A7C15
_POWERS = _INVERSES = np.ones(1, np.uint64)


def _series(factor: int, n: int) -> np.ndarray:
    """1, factor, factor**2, ... modulo 2**64."""
    steps = np.full(n + 1, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _powers(n: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64, kept for the next batch."""
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = _series(_FACTOR, int(n * 1.2))
    return _POWERS[:n]


class TextBytes:
    """``data`` holds all texts, each followed by a line end; ``ends`` is where each text's line end stands."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.sizes = np.array([len(x) for x in texts], np.int64)
        self.ends = np.cumsum(self.sizes + 1) - 1
        self.kind = _CLASS[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words, the stretches between white space."""
        edge = np.flatnonzero(np.diff((self.kind != SPACE).view(np.int8), prepend=0))
        return edge[::2], edge[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the lines that are not empty."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
        return starts[ends > starts], ends[ends > starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of stretches; equal stretches have equal hashes wherever they stand."""
        powers = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _inverse_powers(len(self.data) + 1)[starts])

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The number of the text in which each stretch starts."""
        return np.searchsorted(self.ends, starts)

    def per_text(self, owner: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Number of stretches, or sum of their values, per text."""
        return np.bincount(owner, values, len(self.sizes))


def _inverse_powers(n: int) -> np.ndarray:
    global _INVERSES
    if len(_INVERSES) < n:
        _INVERSES = _series(pow(_FACTOR, -1, 1 << 64), int(n * 1.2))
    return _INVERSES[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
