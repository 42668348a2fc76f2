"""Canonical Huffman codes of bounded length, packed and unpacked with NumPy.

A code book is fully described by one code length per id. Streams are made of
documents; each starts on a byte, and every ``STEP`` ids its bit offset is noted,
so that decoding can start at any of these checkpoints. Unpacking walks all
checkpointed stretches of a batch side by side, one table lookup per id.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STEP = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    max_bits = max(max_bits, int(np.ceil(np.log2(n))))
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.int64)[order]
    single, packages = [], weights[:0]
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        single.append(rank < n)
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    sorted_lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(single):
        singles = int(is_single[:take].sum())
        sorted_lengths[:singles] += 1
        take = 2 * (take - singles)
    lengths = np.empty(n, np.int64)
    lengths[order] = sorted_lengths
    return lengths


class CodeBook:
    """Codes and decoding table that follow from ids and their code lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        self.bits = int(lengths.max(initial=1))
        if self.bits > 25:
            raise ValueError("codes of more than 25 bits are not supported")
        width = 1 << (self.bits - lengths)
        first = np.cumsum(width) - width
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = first >> (self.bits - lengths), lengths
        self.id_at = np.zeros(1 << self.bits, np.uint32)
        self.length_at = np.ones(1 << self.bits, np.uint8)
        self.id_at[: width.sum()] = np.repeat(ids, width)
        self.length_at[: width.sum()] = np.repeat(lengths, width)

    def pack(self, documents: list[np.ndarray]) -> tuple[list[bytes], list[np.ndarray]]:
        """Each document's stream, and the bit offsets of its ids number STEP, 2 * STEP, ..."""
        counts = np.array([len(ids) for ids in documents], np.int64)
        ids = np.concatenate([*documents, np.zeros(0, np.uint32)]).astype(np.int64)
        lengths = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        first = np.concatenate([[0], np.cumsum(counts)])
        bits = ends[first[1:]] - ends[first[:-1]]
        # Documents start on a 64-bit word while they are packed together.
        words = (bits + 63) // 64
        start_word = np.cumsum(words) - words
        within = ends[:-1] - np.repeat(ends[first[:-1]], counts)
        at = within + np.repeat(start_word * 64, counts)
        word, room = at >> 6, 64 - (at & 63) - lengths
        codes = self.code[ids]
        out = np.zeros(int(words.sum()) + 1, np.uint64)
        if len(ids):
            fits = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[starts]] = np.add.reduceat(fits, starts)
            over = np.flatnonzero(room < 0)
            out[word[over] + 1] += codes[over] << (64 + room[over]).astype(np.uint64)
        stream = out.astype(">u8").tobytes()
        packed = [stream[8 * s : 8 * s + (b + 7) // 8] for s, b in zip(start_word.tolist(), bits.tolist())]
        return packed, [within[a:b][STEP::STEP].astype(np.uint32) for a, b in zip(first[:-1], first[1:])]

    def unpack(self, streams: list[bytes], counts: np.ndarray, checkpoints: list[np.ndarray]) -> list[np.ndarray]:
        """The ids (uint32) of each stream, given how many it holds and its checkpoints."""
        counts = np.asarray(counts, np.int64)
        data = np.frombuffer(b"".join(streams) + bytes(8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        sizes = np.array([len(x) for x in streams], np.int64)
        start_bit = (np.cumsum(sizes) - sizes) * 8
        stretches = (counts + STEP - 1) // STEP
        owner = np.repeat(np.arange(len(streams)), stretches)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = start_bit[owner]
        at[turn > 0] += np.concatenate([*checkpoints, np.zeros(0, np.uint32)]).astype(np.int64)
        first = np.cumsum(counts) - counts
        to, left = first[owner] + turn * STEP, np.minimum(STEP, counts[owner] - turn * STEP)
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        ids = np.empty(int(counts.sum()), np.uint32)
        active = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
        drop = np.uint32(32 - self.bits)
        mask = np.uint32((1 << self.bits) - 1)
        for i, n in enumerate(active.tolist()):
            bit = at[:n]
            code = window[bit >> 3] >> (drop - (bit & 7).astype(np.uint32)) & mask
            ids[to[:n] + i] = self.id_at[code]
            bit += self.length_at[code]
        return np.split(ids, first[1:]) if len(streams) else []
