"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table projects vectors on a few Gaussian directions and cuts each direction
into slots, which gives buckets. A query estimates for every bucket how likely a
neighbour lies there, from where the query stands between the cuts and how far
neighbours usually are, and visits buckets in that order until they hold a
neighbour with the wanted probability. All visited rows are ranked by exact distance.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

SLOTS = 4
#: Vectors that the cuts and the usual distance of neighbours are fitted on.
SAMPLE = 4000
#: Rows that a query could be compared with in the time that it takes to send it to one more bucket.
VISIT_ROWS = 50
#: Vectors of one bucket that are dealt to one task.
ROWS_PER_PLACE = 50_000
#: Neighbours that a task holds before it merges them.
MOST_HELD = 500_000

_normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])


class HashTables:
    """Projections and cuts of all tables, fitted on a sample of vectors. Each direction gives SLOTS times as many buckets."""

    def __init__(self, sample: np.ndarray, directions: int, k: int, tables: int, recall: float, seed: int):
        rng = np.random.default_rng(seed)
        half = sample[: min(len(sample), 300)]
        distances = np.sqrt(np.maximum(0, (half**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * half @ sample.T))
        # Neighbours in a sample are farther than in the whole table, so this errs towards more visits.
        self.reach = float(np.median(np.sort(distances, axis=1)[:, min(k, len(sample) - 1)])) + 1e-9
        self.directions = directions
        self.axes = rng.standard_normal((tables, sample.shape[1], self.directions))
        inner = np.linspace(0, 1, SLOTS + 1)[1:-1]
        self.cuts = np.quantile(np.einsum("nd,tdk->tnk", sample, self.axes), inner, axis=1).transpose(1, 2, 0)
        self.weights = SLOTS ** np.arange(self.directions)
        # Real neighbours don't spread evenly in all directions: visit as much as finds those of the sample.
        buckets = self.buckets(sample)
        nearest = np.argsort(distances, axis=1, kind="stable")[:, 1 : k + 1]
        self.per_table = 1 - (1 - recall) ** (1 / tables)
        while self.per_table < 0.999:
            found = np.zeros(nearest.shape, bool)
            for i, vector in enumerate(half):
                for table, visited in self.visits(vector):
                    found[i] |= np.isin(buckets[table][nearest[i]], visited)
            if found.size == 0 or found.mean() >= recall:
                break
            self.per_table = 1 - (1 - self.per_table) * 0.7

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        at = np.einsum("nd,tdk->tnk", vectors, self.axes)
        return ((at[..., None] >= self.cuts[:, None]).sum(-1) * self.weights).sum(-1)

    def visits(self, vector: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per table, the buckets to visit, most promising first."""
        for table, (axes, cuts) in enumerate(zip(self.axes, self.cuts)):
            # A neighbour's projection spreads around the query's by its distance.
            below = _normal((cuts - (vector @ axes)[:, None]) / self.reach)
            edge = np.zeros((len(below), 1))
            chance = np.diff(np.concatenate([edge, below, edge + 1], axis=1), axis=1)
            most, places, success = 1024, np.zeros(0, int), np.zeros(0)
            while len(places) < SLOTS**self.directions and success.sum() < self.per_table:
                places, success = self._promising(chance, most)
                most *= 8
            needed = int(np.searchsorted(np.cumsum(success), self.per_table)) + 1
            yield table, places[:needed]

    def _promising(self, chance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` likeliest buckets in order, with their chances, from the chance of each slot per direction.

        The best combinations of some directions always begin with the best ones of all but the last of them.
        """
        places, success = np.zeros(1, int), np.ones(1)
        for weight, slots in zip(self.weights, chance):
            places = (places[:, None] + weight * np.arange(SLOTS)).ravel()
            success = np.outer(success, slots).ravel()
            best = np.argsort(-success, kind="stable")[:most]
            places, success = places[best], success[best]
        return places, success

    def cost(self, sample: np.ndarray, rows: int) -> float:
        """Rows that a query is compared with, on average, where going to a bucket costs as much as VISIT_ROWS of them."""
        visited = [len(places) for vector in sample[:100] for _, places in self.visits(vector)]
        tables = len(self.axes)
        return tables * float(np.mean(visited)) * (rows / SLOTS**self.directions + VISIT_ROWS)


def fit_tables(sample: np.ndarray, rows: int, k: int, tables: int, recall: float, seed: int) -> HashTables:
    """Tables with as many buckets as make a query cheapest: more for larger tables, fewer where neighbours are hardly nearer than others."""
    best, least = None, float("inf")
    for directions in range(1, 2 + max(1, round(math.log(max(rows / 100, 1), SLOTS)))):
        index = HashTables(sample, directions, k, tables, recall, seed)
        cost = index.cost(sample, rows)
        if cost >= least:
            break
        best, least = index, cost
    return best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k nearest different rows of each query among (query, row, distance) arrays."""
    query, row, distance = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((row, distance, query))
    query, row, distance = query[order], row[order], distance[order]
    new = (np.diff(query, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0)
    new[:1] = True
    query, row, distance = query[new], row[new], distance[new]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], row[kept], distance[kept]


def _nearest_in_places(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k nearest rows of each query within the places of a task; a place's queries come before its rows.

    What several places find for a query is merged before it leaves the task.
    """
    found, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    names = ["query_id", "vec_id", "score"]
    place, ids, queries = None, np.zeros(0, np.int64), np.zeros((0, 0))
    for batch in batches:
        places, kinds = batch.column("place").to_numpy(), batch.column("is_row").to_numpy()
        all_ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
        edges = np.flatnonzero((np.diff(places) != 0) | (np.diff(kinds) != 0)) + 1
        for a, b in itertools.pairwise([0, *edges.tolist(), len(places)]):
            if a == b:
                continue
            if places[a] != place:
                place, ids, queries = places[a], np.zeros(0, np.int64), np.zeros((0, vectors.shape[1]))
            if not kinds[a]:
                ids, queries = np.concatenate([ids, all_ids[a:b]]), np.concatenate([queries, vectors[a:b]])
                continue
            rows, row_ids = vectors[a:b], all_ids[a:b]
            for low in range(0, len(ids), 500):
                some, some_ids = queries[low : low + 500], ids[low : low + 500]
                rough = (some**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * some @ rows.T
                rough[some_ids[:, None] == row_ids] = np.inf
                last = np.partition(rough, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
                # The rough distances decide who is compared exactly, with room for their rounding.
                q, r = np.nonzero((rough <= last[:, None] + 1e-6 * (1 + np.abs(last[:, None]))) & np.isfinite(rough))
                exact = np.sqrt(((some[q] - rows[r]) ** 2).sum(axis=1))
                found.append(_best([(some_ids[q], row_ids[r], exact)], k))
                held += len(found[-1][0])
                if held > MOST_HELD:
                    found = [_best(found, k)]
                    held = len(found[0][0])
                    if held > MOST_HELD // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[0]], names=names)
                        found, held = [tuple(x[:0] for x in found[0])], 0
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best(found, k)], names=names)


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest ``rows`` of each of ``queries`` among those dealt to the same places (place, id, vector)."""
    both = queries.withColumn("is_row", F.lit(0)).unionByName(rows.withColumn("is_row", F.lit(1)))
    found = (
        both.repartition("place")
        .sortWithinPartitions("place", "is_row")
        .mapInArrow(lambda batches: _nearest_in_places(batches, k), "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, tables: int = 2, seed: int = 42,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k nearest other rows found for each row where ``is_query`` holds.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id. Null vectors, zero vectors, and those with null or non-finite components
    take no part, nor do vectors of another length than most. ``recall`` is the
    share of true neighbours aimed at. A query whose buckets hold fewer than k rows is compared with all.
    """
    usable = (
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    read = vectors.select(
        vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"), is_query.alias("is_query")
    ).where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    sizes = read.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return read.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    read = read.where(F.size("vector") == sizes["size"])
    # Of equal vectors only the smallest ids can be among the k nearest.
    same = Window.partitionBy("vector").orderBy("id")
    rows = cut(read.select("id", "vector").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = read.where("is_query").select("id", "vector")

    count = rows.count()
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < math.ceil(1_000_000 * SAMPLE / count))
    sample = np.array([r["vector"] for r in chosen.orderBy("id").limit(2 * SAMPLE).select("vector").collect()] or [rows.first()["vector"]])
    index = fit_tables(sample, count, k, tables, recall, seed)
    parts = math.ceil(count / SLOTS**index.directions / ROWS_PER_PLACE)

    def deal_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, buckets in enumerate(index.buckets(_matrix(batch.column("vector"))) if batch.num_rows else []):
                yield batch.add_column(0, "bucket", pa.array(buckets * tables + table, pa.int64()))

    def deal_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, vector in enumerate(_matrix(batch.column("vector")) if batch.num_rows else []):
                places = np.concatenate([buckets * tables + table for table, buckets in index.visits(vector)])
                yield batch.take(pa.array(np.full(len(places), i))).add_column(0, "bucket", pa.array(places, pa.int64()))

    layout = "bucket bigint, id bigint, vector array<double>"
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    all_parts = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    place = F.xxhash64("bucket", F.col("part").cast("bigint")).alias("place")
    near = cut(
        _search(
            rows.mapInArrow(deal_rows, layout).withColumn("part", part).select(place, "id", "vector"),
            queries.mapInArrow(deal_queries, layout).withColumn("part", all_parts).select(place, "id", "vector"),
            k,
        ),
        "neighbours",
    )
    full = near.where(F.col("rank") == min(k, count - 1)).select(F.col("query_id").alias("id"))
    short = cut(queries.join(full, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        parts = math.ceil(count / ROWS_PER_PLACE)
        exact = _search(
            rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("bigint").alias("place"), "id", "vector"),
            short.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).cast("bigint").alias("place"), "id", "vector"),
            k,
        )
        near = near.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(exact)
    return near.select("query_id", "rank", "vec_id", "score")
