"""Ranked lexical search: the documents that match each query text best, by whole-number BM25 scores.

For each query, a batch of documents is grouped by which of the query's terms they
hold, as a mask of bits set term by term. A mask has a highest possible score, so
masks are evaluated from the best one down, and the batch is finished as soon as no
mask left can reach the query's current results. Results carry over from batch to
batch of a task; of each task only its best rows are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.segments import small_batches
from nextbuy.llm.text_bytes import TextBytes
from nextbuy.sources.storage import cut

#: Query text that is searched for in one pass over the documents and travels with its tasks; more takes more passes.
QUERY_BYTES = 1 << 20
MASK_BITS = 63

# Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A to Z are lower-cased.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of the texts, in order, and the number of the text that each stands in."""
    t = TextBytes(texts)
    t.data = _LOWER[t.data]
    edge = np.flatnonzero(np.diff(_IN_TERM[t.data].view(np.int8), prepend=0))
    return t.hashes(edge[::2], edge[1::2]), t.owner(edge[::2])


@dataclass
class Queries:
    """Query ids with the vocabulary they share: each query's terms (places in ``vocabulary``) and how often it has them."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @staticmethod
    def read(ids: list, texts: list[str | None]) -> Queries:
        hashes, owner = term_hashes(pa.array(texts, pa.string()))
        vocabulary, place = np.unique(hashes, return_inverse=True)
        own = [np.unique(place[owner == k], return_counts=True) for k in range(len(ids))]
        return Queries(ids, vocabulary, [terms for terms, _ in own], [repeats for _, repeats in own])


def _postings(docs: DataFrame, queries: Queries, id_col: str, text_col: str) -> DataFrame:
    """Per document its id, number of terms, and those of the vocabulary with their counts."""
    vocabulary = queries.vocabulary
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                hashes, owner = term_hashes(batch.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                keys, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                offsets = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys % len(vocabulary), counts)]
                size = pa.array(np.bincount(owner, minlength=batch.num_rows).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("id"), size, *lists], names=["id", "size", "terms", "counts"])

    read = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return read.mapInArrow(run, f"id {id_type}, size bigint, terms array<int>, counts array<int>")


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(0, np.int64)
    for batch in batches:
        here = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(found))
        here[: len(found)] += found
        found = here
    terms = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], names=["term", "docs"])


class Batch:
    """Documents of one batch with the score that each of their terms adds when a query has it once."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, docs: int, length: int):
        self.ids = rows.column("id").to_numpy(zero_copy_only=False)
        lists, counts = rows.column("terms"), rows.column("counts").flatten().to_numpy().astype(np.int64)
        self.terms = lists.flatten().to_numpy()
        self.ends = np.cumsum(lists.value_lengths().to_numpy())
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        norm = 25 + 75 * rows.column("size").to_numpy() * docs // length
        owner = np.repeat(np.arange(len(self.ids)), self.ends - self.starts)
        self.scores = weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[owner]))
        order = np.argsort(self.terms, kind="stable")
        self.holders, self.term_ends = owner[order], np.cumsum(np.bincount(self.terms, minlength=len(weights)))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.scores)

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """Per document a bit for each of the terms that it holds."""
        out = np.zeros(len(self.ids), np.int64)
        for bit, term in enumerate(terms.tolist()):
            out[self.holders[self.term_ends[term - 1] if term else 0 : self.term_ends[term]]] |= 1 << bit
        return out

    def score(self, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``repeats`` says how often the query has each term of the vocabulary."""
        sizes = self.ends[rows] - self.starts[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(self.scores[places] * repeats[self.terms[places]])])
        return sums[ends] - sums[ends - sizes]


def _improve(best: tuple[np.ndarray, np.ndarray], batch: Batch, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) of a query after one more batch; equal scores by ascending id."""
    highest = batch.highest[terms] * repeats
    order = np.argsort(-highest, kind="stable")
    masked, rest = order[:MASK_BITS], highest[order[MASK_BITS:]].sum()
    # Terms beyond the bits of a mask count as held by every document.
    masks, group = np.unique(batch.masks(terms[masked]), return_inverse=True)
    bounds = np.full(len(masks), rest)
    for bit, high in enumerate(highest[masked].tolist()):
        bounds += (masks >> bit & 1) * high
    rows = np.argsort(-bounds[group], kind="stable")
    bounds = bounds[group][rows]
    per_term = np.zeros(len(batch.highest), np.int64)
    per_term[terms] = repeats
    done, turn = 0, 4 * k
    while done < len(rows):
        least = max(best[0][k - 1] if len(best[0]) == k else 0, 1)
        end = min(done + turn, int(np.searchsorted(-bounds, -least, side="right")))
        if end <= done:
            break
        scores, ids = batch.score(rows[done:end], per_term), batch.ids[rows[done:end]]
        scores, ids = np.concatenate([best[0], scores[scores > 0]]), np.concatenate([best[1], ids[scores > 0]])
        first = np.lexsort((ids, -scores))[:k]
        best, done, turn = (scores[first], ids[first]), end, turn * 2
    return best


def _search(docs: DataFrame, queries: Queries, k: int, id_col: str, text_col: str) -> DataFrame:
    """(query, id, score): for each query, by its place in the list, the best ``k`` rows of every task."""
    postings = cut(_postings(docs, queries, id_col, text_col), "postings")
    n, length = postings.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    # One row per term of the vocabulary.
    held = postings.select("terms").mapInArrow(_holders, "term bigint, docs bigint").groupBy("term").sum("docs").collect()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
        for rows in batches:
            if rows.num_rows:
                batch = Batch(rows, weights, n, length)
                best = [_improve(b, batch, t, r, k) if len(t) else b for b, t, r in zip(best, queries.terms, queries.repeats)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])),
                pa.array(np.concatenate([ids for _, ids in best]), pa.int64()),
                pa.array(np.concatenate([scores for scores, _ in best]), pa.int64()),
            ],
            names=["query", "id", "score"],
        )

    return postings.where("id IS NOT NULL").mapInArrow(run, "query bigint, id bigint, score bigint")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    query_id_col: str = "item_id",
    id_col: str = "doc_id",
    text_col: str = "text",
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """(query id, ``rank``, document id, ``score``): the ``k`` best documents of each row of ``queries``.

    Both tables have their text in ``text_col``. Document ids are whole numbers; a
    row without one counts in the statistics but is no result. Null and empty texts
    have no terms: such queries find nothing, such documents are not found. Repeated
    documents and repeated queries each have their own rows.
    """
    text = queries.select(queries[query_id_col].alias("id"), queries[text_col].alias("text"))
    passes = math.ceil((text.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / query_bytes)
    id_type = text.schema["id"].dataType
    out = None
    for turn in range(passes):
        rows = text.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == turn).collect()
        some = Queries.read([r["id"] for r in rows], [r["text"] for r in rows])
        if not len(some.vocabulary):
            continue
        names = docs.sparkSession.createDataFrame(list(enumerate(some.ids)), f"query bigint, query_id {id_type.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = _search(docs, some, k, id_col, text_col).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.join(names, "query").select(
            F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
        )
        out = found if out is None else out.unionByName(found)
    if out is None:
        none = f"{query_id_col} {id_type.simpleString()}, rank int, {id_col} bigint, score bigint"
        return docs.sparkSession.createDataFrame([], none)
    return out
