"""A quality score from lookup tables: a generalised additive model with pairwise interactions.

Texts are described by counts over their whole length. Each feature is cut into
bins at quantiles. Shallow trees are boosted in cycles, one feature at a time and
each with a small step, so that a feature's trees add up to one table over its
bins; then tables over pairs of features take up what is left. A score is the sum
of a text's table entries, so every part of it can be read off.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.segments import small_batches
from nextbuy.llm.text_bytes import DIGIT, MARK, OTHER, SPACE, STOP, UPPER, TextBytes
from nextbuy.sources.storage import cut

FEATURES = (
    "log_bytes", "upper_share", "digit_share", "stop_share", "mark_share", "other_share", "space_share",
    "word_length", "long_word_share", "short_word_share", "marked_word_share", "lone_mark_share",
    "distinct_word_share", "top_word_share", "line_length", "distinct_line_share", "sentence_share", "same_word_again_share",
)
#: Labelled rows that the model is fitted on, on average; more labels are thinned out evenly by a hash of their id.
MAX_LABELLED = 100_000


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, all zero for an empty one."""
    t = TextBytes(texts)
    starts, ends = t.words()
    owner = t.owner(starts)
    words, sizes = np.maximum(t.per_text(owner), 1), np.maximum(t.sizes, 1)
    length = ends - starts
    # Each text is counted with its closing line end, which is white space.
    share = {k: np.add.reduceat(t.kind == k, t.ends - t.sizes, dtype=np.int64) / sizes for k in range(7)}
    last, first = t.kind[ends - 1], t.kind[starts]
    hashes = t.hashes(starts, ends)
    again = (np.diff(hashes, prepend=0) == 0) & (np.diff(owner, prepend=-1) == 0)
    order = np.lexsort((hashes, owner))
    fresh = np.flatnonzero((np.diff(hashes[order], prepend=0) != 0) | (np.diff(owner[order], prepend=-1) != 0))
    repeats, top = np.diff(fresh, append=len(order)), np.zeros(len(sizes))
    np.maximum.at(top, owner[order][fresh], repeats)
    line_starts, line_ends = t.lines()
    line_owner = t.owner(line_starts)
    lines = np.maximum(t.per_text(line_owner), 1)
    pairs = np.unique(np.stack([line_owner.astype(np.uint64), t.hashes(line_starts, line_ends)]), axis=1)
    columns = [
        np.log1p(t.sizes), *(share[k] for k in (UPPER, DIGIT, STOP, MARK, OTHER, SPACE)),
        t.per_text(owner, length) / words, t.per_text(owner, length > 12) / words, t.per_text(owner, length < 4) / words,
        t.per_text(owner, last == MARK) / words, t.per_text(owner, (length == 1) & (first == MARK)) / words,
        t.per_text(owner[order][fresh]) / words, top / words,
        np.log1p(t.sizes / lines), t.per_text(pairs[0].astype(np.int64)) / lines, t.per_text(owner, last == STOP) / words,
        t.per_text(owner, again) / words,
    ]
    return np.where(t.sizes[:, None] > 0, np.stack(columns, axis=1), 0.0)


@dataclass
class AdditiveModel:
    """Tables over the bins of single features and of pairs of features."""

    edges: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.base)
        for k, table in enumerate(self.single):
            out += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            out += table[bins[:, a], bins[:, b]]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(x))))


def _tree_table(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """Leaf values, per bin, of the best tree of up to ``leaves`` leaves over one ordered feature."""
    cuts = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in itertools.pairwise(cuts):
            at = np.arange(a + 1, b)
            fits = (w[at] - w[a] >= least) & (w[b] - w[at] >= least)
            if fits.any():
                gains = np.where(fits, gain(a, at) + gain(at, b) - gain(a, b), 0)
                best = max(best, (float(gains.max()), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = np.zeros(len(gradient))
    for a, b in itertools.pairwise(cuts):
        values[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return values


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, n_bins: int = 32, cycles: int = 300, n_pairs: int = 6, step: float = 0.1, leaves: int = 3
) -> AdditiveModel:
    """Fit to labels ``y`` (0 or 1). Without both labels, the score is the share of ones everywhere."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    bins, least = model.bins(x), 2.0
    margin = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return y - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(cycles):
        for k, table in enumerate(model.single):
            gradient, weight = slopes()
            if len(table) > 1 and weight.sum() > 2 * least:
                change = step * _tree_table(
                    np.bincount(bins[:, k], gradient, len(table)), np.bincount(bins[:, k], weight, len(table)), leaves, least
                )
                table += change
                margin += change[bins[:, k]]

    def grid(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(edges[a]) + 1, len(edges[b]) + 1
        return np.bincount(bins[:, a] * shape[1] + bins[:, b], values, shape[0] * shape[1]).reshape(shape)

    gradient, weight = slopes()
    left = {p: (grid(*p, gradient) ** 2 / (grid(*p, weight) + 5.0)).sum() for p in itertools.combinations(range(len(edges)), 2)}
    for a, b in sorted(left, key=left.get, reverse=True)[:n_pairs]:
        model.pairs[a, b] = np.zeros((len(edges[a]) + 1, len(edges[b]) + 1))
    for _ in range(cycles // 5):
        for (a, b), table in model.pairs.items():
            gradient, weight = slopes()
            g, w = grid(a, b, gradient), grid(a, b, weight)
            # A tree of depth two: one cut on the first feature, then one cut on the second on either side.
            rows = _tree_table(g.sum(axis=1), w.sum(axis=1), 2, least)
            change = np.zeros_like(table)
            for side in np.unique(rows):
                change[rows == side] = _tree_table(g[rows == side].sum(axis=0), w[rows == side].sum(axis=0), 2, least)
            table += step * change
            margin += step * change[bins[:, a], bins[:, b]]
    return model


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``features`` (array of double, in the order of FEATURES)."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                x = text_features(batch.column("text"))
                rows = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), rows], names=["id", "features"])

    read = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return read.mapInArrow(run, f"id {id_type}, features array<double>").withColumnRenamed("id", id_col)


def held_out(id_column: Column) -> Column:
    """A quarter of all ids, kept out of the fit so that the model can be judged on them."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, id_col: str = "doc_id", label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``).

    The model learns from labels of documents that are not held out, about
    ``max_labelled`` of them at most. Null labels teach nothing. A null text
    counts as empty; empty texts have a score too. Without any usable labels,
    every score is 0.5. An empty table gives an empty result.
    """
    described = cut(describe(docs, id_col), "text-features")
    usable = labels.select(labels[id_col].alias("labelled_id"), labels[label_col].alias("label")).where(
        F.col("label").isNotNull() & F.col("labelled_id").isNotNull() & ~held_out(F.col("labelled_id"))
    )
    share = max_labelled / max(usable.count(), 1)
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = described.join(usable, described[id_col] == usable["labelled_id"]).select("labelled_id", "label", "features")
    rows = sample.toPandas().sort_values("labelled_id", kind="stable")
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit_additive_model(x, rows["label"].to_numpy(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x))], names=["id", "score"])

    id_type = described.schema[id_col].dataType.simpleString()
    scored = described.withColumnRenamed(id_col, "id").mapInArrow(run, f"id {id_type}, score double")
    return scored.select(
        F.col("id").alias(id_col),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
