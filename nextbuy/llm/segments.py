"""Encoding texts by their distinct segments.

Corpora repeat their words, so a tokenizer only needs to see each distinct
segment once. A table lives as long as its Python worker and serves all tasks
that run there; when it is full it starts anew, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextbuy.llm.text_bytes import TextBytes

TABLE_SEGMENTS = 3_000_000
#: Longer segments hardly ever return and are encoded each time.
KEPT_BYTES = 200


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class SegmentTable:
    """Token ids of segments by their 64-bit hash. ``encode`` gets the bytes of new segments in one call."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], most: int = TABLE_SEGMENTS):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _add(self, hashes: np.ndarray, segments: list[bytes]) -> None:
        found = self.encode(segments)
        sizes = np.array([len(x) for x in found], np.int32)
        flat = np.fromiter((i for x in found for i in x), np.int32, int(sizes.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, int(1.5 * (self.used + len(flat))))
        self.ids[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used += len(flat)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def texts(self, t: TextBytes, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of ``t``, whose segments, in order, stand at ``starts`` to ``ends``."""
        if not len(starts):
            return [np.zeros(0, np.int32)] * len(t.sizes)
        hashes, first, place = np.unique(t.hashes(starts, ends), return_index=True, return_inverse=True)
        short = ends[first] - starts[first] <= KEPT_BYTES
        new = np.flatnonzero(short & ~self._known(hashes))
        data = t.data.tobytes()
        cut = lambda which: [data[a:b] for a, b in zip(starts[first[which]].tolist(), ends[first[which]].tolist())]
        if len(self.hashes) + len(new) > self.most:
            self._clear()
            new = np.flatnonzero(short)
        if len(new):
            self._add(hashes[new], cut(new))
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        sizes, begins, ids = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), self.ids
        if short.any():
            sizes[short], begins[short] = self.sizes[at[short]], self.starts[at[short]]
        if not short.all():
            found = self.encode(cut(~short))
            sizes[~short] = [len(x) for x in found]
            begins[~short] = len(ids) + np.cumsum(sizes[~short]) - sizes[~short]
            ids = np.concatenate([ids, np.array([i for x in found for i in x], np.int32)])
        flat = _gather(ids, begins[place], sizes[place])
        per_text = t.per_text(t.owner(starts), sizes[place]).astype(np.int64)
        return np.split(flat, np.cumsum(per_text)[:-1])


def small_batches(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 20) -> Iterable[pa.RecordBatch]:
    """Slices of ``batch`` with about a megabyte of text each, or a single longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    turn = lengths.astype(np.int64).cumsum() // most_bytes
    starts = np.flatnonzero(np.diff(turn, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
