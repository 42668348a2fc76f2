"""Near-duplicate texts by the Jaccard similarity of their word shingles (chosen-path join).

Every text becomes a set of tokens (i, i-th min-hash). A run starts with all
texts in one bucket and splits it: a text goes on along each of its tokens with
a probability that leaves 1 / threshold branches on average, and texts that chose
the same token share the next bucket. Similar texts tend to stay together, others
part soon. Buckets with few dissimilar texts are compared by brute force, others
are split again; independent runs are repeated until the target recall.

The buckets only propose groups. Within a group, texts are then compared by their
whole shingle sets, so links and their number are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.components import components
from nextbuy.llm.segments import small_batches
from nextbuy.llm.text_bytes import TextBytes, mix
from nextbuy.sources.storage import cut

TOKENS = 64
START_DEPTH = 2
#: How often a bucket can be split again.
MORE_SPLITS = 2
#: Dissimilar texts that a bucket may hold before it is split again.
MOST_LEADERS = 48
#: Buckets up to this size are compared by brute force.
SMALL_BUCKET = 500
#: Texts that are compared in one piece; larger groups are dealt out in pairs of pieces.
PIECE = 1000

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, text by text, and how many each text has.

    A text with fewer words than a shingle has one shingle of all its words; a text without words has none.
    """
    t = TextBytes(texts)
    starts, ends = t.words()
    hashes, owner = t.hashes(starts, ends), t.owner(starts)
    count = t.per_text(owner)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    shingles = np.zeros(len(owner), np.uint64)
    for k in range(words):
        part = hashes[k:] if k else hashes
        here = place[: len(part)] + k < count[owner[: len(part)]]
        shingles[: len(part)] = mix(shingles[: len(part)] * np.uint64(31) + np.where(here, part, np.uint64(0)))
    first = (place == 0) | (place + words <= count[owner])
    shingles, owner = shingles[first], owner[first]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    fresh = (np.diff(shingles, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0)
    return shingles[fresh], np.bincount(owner[fresh], minlength=len(count))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """TOKENS min-hashes (32 bits) of each set; sets must not be empty."""
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), TOKENS), np.uint32)
    low = shingles.astype(np.uint32)
    for k, seed in enumerate(_SEEDS.tolist()):
        # Multiplication by an odd number and addition permute the 32-bit values.
        out[:, k] = np.minimum.reduceat((low ^ np.uint32(seed >> 32)) * np.uint32(seed & 0xFFFFFFFF | 1), starts)
    return out


def choose(paths: np.ndarray, signature: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The next buckets: each row's path goes on along the tokens it chooses. Returns row numbers and new paths."""
    tokens = mix(signature.astype(np.uint64) + _SEEDS[None, :])
    following = mix(tokens ^ mix(paths + np.uint64(1))[:, None])
    rows, columns = np.nonzero(following < np.uint64(2**64 / (threshold * TOKENS)))
    return rows, mix(following[rows, columns] + np.uint64(1))


def runs_for(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has shared a bucket of this depth with the target probability."""
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def first_buckets(signature: np.ndarray, threshold: float, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and paths of the buckets that each run starts with.

    There are enough runs for pairs whose buckets are all split as often as can be.
    """
    for run in range(runs_for(recall, START_DEPTH + MORE_SPLITS)):
        rows, paths = np.arange(len(signature)), np.full(len(signature), run, np.uint64)
        for _ in range(START_DEPTH):
            chosen, paths = choose(paths, signature[rows], threshold)
            rows = rows[chosen]
        yield rows, paths


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole, "text"):
            shingles, counts = shingle_sets(batch.column("text"))
            filled = np.flatnonzero(counts)
            if len(filled) == 0:
                continue
            starts = np.cumsum(counts) - counts
            signature = signatures(shingles, counts[filled])
            same = np.stack([np.add.reduceat(mix(shingles ^ s), starts[filled]) for s in _SEEDS[:2]], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(filled)),
                    pa.array([x.tobytes() for x in same], pa.binary()),
                    pa.array([x.tobytes() for x in signature], pa.binary()),
                ],
                names=["id", "set_key", "signature"],
            )


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def _groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[tuple[object, pa.Table, bool]]:
    """Runs of rows with the same key, and whether the run ends there. Runs over ``most`` rows come in pieces."""
    held, rows, current = [], 0, None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and keys[a] != current:
                yield current, pa.Table.from_batches(held), True
                held, rows = [], 0
            current = keys[a]
            held.append(batch.slice(a, b - a))
            rows += b - a
            if most and rows > most:
                yield current, pa.Table.from_batches(held), False
                held, rows = [], 0
    if held:
        yield current, pa.Table.from_batches(held), True


def _least(linked: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per row, the smallest value among the columns it is linked to; row by row, as large groups would need much memory."""
    return np.array([np.min(values, where=row, initial=np.iinfo(np.int64).max) for row in linked], np.int64)


def _by_brute_force(ids: np.ndarray, signature: np.ndarray, least: float) -> np.ndarray:
    """For each text of a small bucket, the smallest id among all that estimates connect it with."""
    alike = np.zeros((len(ids), len(ids)), np.uint8)
    for column in signature.T:
        alike += column[:, None] == column[None, :]
    linked, label = alike >= least, ids
    while True:
        lower = _least(linked, label)
        if (lower == label).all():
            return label
        label = lower


def _compared(batches: Iterator[pa.RecordBatch], threshold: float, level: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the similar texts of each bucket, and (a, path) for buckets that must be split again.

    In a large bucket every text is compared with a few leaders; one that no leader covers becomes a
    leader. As Jaccard distances obey the triangle inequality, a text within the threshold of a covered
    one is not far from the leader either, so linking all that are near a leader misses no pair. A bucket
    that comes in pieces may need too many leaders only from a later piece on. The texts from there on are
    split, and also linked to the leaders of the pieces before, which cover all of those pieces' texts. What
    still has too many leaders after two more splits agrees in so many tokens that it is one group.
    """
    room = 3 * math.sqrt(0.25 / TOKENS)
    covered = threshold * (1 - level / 3) * TOKENS
    near = covered - (1 - threshold + room) * TOKENS
    links, splits = ([], []), ([], [])
    last, leaders, leader_ids, split = None, np.zeros((0, TOKENS), np.uint32), [], False
    for path, table, ends in _groups(batches, "path", 4096):
        ids, signature = table.column("id").to_numpy(), _matrix(table.column("signature"), np.uint32)
        if path != last:
            leaders, leader_ids, split = leaders[:0], [], False
            if ends and len(ids) <= SMALL_BUCKET:
                label = _by_brute_force(ids, signature, (threshold - room) * TOKENS)
                links[0].append(ids[label < ids])
                links[1].append(label[label < ids])
                last = path
                continue
        last = path
        if level >= MORE_SPLITS:
            leader_ids = leader_ids or [ids[0]]
            links[0].append(ids)
            links[1].append(np.full(len(ids), leader_ids[0]))
            continue
        open_rows, to = np.ones(len(ids), bool), np.full(len(ids), -1)
        k, joined, before = 0, [], len(leader_ids)
        while k < len(leader_ids) or (open_rows.any() and not split):
            if k == len(leader_ids):
                if k == MOST_LEADERS:
                    split = True
                    leaders, leader_ids = leaders[:before], leader_ids[:before]
                    break
                first = int(open_rows.argmax())
                leaders, leader_ids = np.concatenate([leaders, signature[first : first + 1]]), [*leader_ids, ids[first]]
                open_rows[first] = False
            alike = (signature == leaders[k]).sum(axis=1)
            joined += [(k, x) for x in np.unique(to[(alike >= near) & (to >= 0)])]
            to[(alike >= near) & (to < 0)] = k
            open_rows &= alike < covered
            k += 1
        names = np.array(leader_ids, np.int64)
        to[to >= len(names)] = -1
        pairs = np.array([pair for pair in joined if pair[0] < len(names)], np.int64).reshape(-1, 2)
        links[0].extend([ids[to >= 0], names[pairs[:, 0]]])
        links[1].extend([names[to[to >= 0]], names[pairs[:, 1]]])
        if split:
            rows, paths = choose(np.full(len(ids), path).astype(np.int64).view(np.uint64), signature, threshold)
            splits[0].append(ids[rows])
            splits[1].append(paths.view(np.int64))
        if len(links[0]) + len(splits[0]) > 2000:
            yield _link_rows(links, splits)
            links, splits = ([], []), ([], [])
    yield _link_rows(links, splits)


def _link_rows(links: tuple[list, list], splits: tuple[list, list]) -> pa.RecordBatch:
    a, b, ids, paths = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (*links, *splits))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([a, ids])),
            pa.concat_arrays([pa.array(b), pa.nulls(len(ids), pa.int64())]),
            pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(paths)]),
        ],
        names=["a", "b", "path"],
    )


def _proposed_links(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) between texts that met in a bucket; they connect all texts within the threshold."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signature = _matrix(batch.column("signature"), np.uint32)
            ids = batch.column("id").to_numpy()
            for rows, paths in first_buckets(signature, threshold, recall):
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(paths.view(np.int64))], names=["id", "path"])

    buckets = cut(sets.select("id", "signature").mapInArrow(start, "id bigint, path bigint").distinct(), "buckets")
    links, level = None, 0
    while True:
        shared = buckets.groupBy("path").count().where("count > 1").select("path")
        members = buckets.join(shared, "path").join(sets.select("id", "signature"), "id").select("path", "id", "signature")
        found = cut(
            members.repartition("path")
            .sortWithinPartitions("path", "id")
            .mapInArrow(lambda batches, level=level: _compared(batches, threshold, level), "a bigint, b bigint, path bigint"),
            "proposed",
        )
        here = found.where("b IS NOT NULL").select("a", "b")
        links = here if links is None else links.unionByName(here)
        buckets = found.where("path IS NOT NULL").select(F.col("a").alias("id"), "path").distinct()
        if buckets.isEmpty():
            return links
        level += 1


def _exact_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per text and piece: how many documents it is linked to, and links that connect what is linked."""
    for _, table, _ in _groups(batches, "place"):
        ids, sizes = table.column("id").to_numpy(), table.column("size").to_numpy()
        sides = table.column("side").to_numpy()
        sets = [shingle_sets(part.column("text")) for batch in table.to_batches() for part in small_batches(batch, "text")]
        shingles, counts = (np.concatenate(x) for x in zip(*sets))
        owner = np.repeat(np.arange(len(ids)), counts)
        _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
        owner, column = owner[column >= 0], column[column >= 0]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(column.max(initial=-1)) + 1, 1024):
            part = (column >= low) & (column < low + 1024)
            has = np.zeros((len(ids), 1024), np.float32)
            has[owner[part], column[part] - low] = 1
            common += has @ has.T
        linked = np.empty(common.shape, bool)
        for row, shared in enumerate(common):
            linked[row] = shared >= threshold * (counts[row] + counts - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if sides.any():  # two different pieces: only links across
            linked &= sides[:, None] != sides[None, :]
        smallest = _least(linked, ids)
        # A text and the smallest one it is linked to, then what that leaves apart, by spreading labels.
        label = np.minimum(ids, smallest)
        while True:
            lower = np.minimum(label, _least(linked, label))
            if (lower == label).all():
                break
            label = lower
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array((linked @ sizes).astype(np.int64)), pa.array(label)], names=["id", "links", "linked_to"]
        )


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``n_links``.

    Two texts are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``; ``n_links`` counts the other documents a
    document is linked to, copies included. Linked documents share a class, named
    after its smallest id. Words are what stands between white space, as written. A
    text of fewer words has one shingle; a null text or one without words is
    linked to nothing. Ids are integers; of rows with a null id, each is
    returned with a null class. Repeated ids with the same text count as copies.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    layout = "id bigint, set_key binary, signature binary"
    signed = cut(rows.where("id IS NOT NULL").mapInArrow(_signed, layout), "signatures")
    # Texts with equal sets are compared once; a large group of copies becomes one row.
    sets = cut(
        signed.groupBy("set_key").agg(F.min(F.struct("id", "signature")).alias("first"), F.count(F.lit(1)).alias("size"))
        .select("first.id", "first.signature", "size", "set_key"),
        "sets",
    )
    groups = cut(components(_proposed_links(sets, threshold, recall)), "groups")
    pieces = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    placed = groups.join(pieces, "component").join(sets.select("id", "size"), "id").withColumn(
        "piece", F.pmod(F.xxhash64("id"), "pieces")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    dealt = placed.select("id", "size", "component", "piece", other).select(
        "id",
        "size",
        F.xxhash64("component", F.least("piece", "other"), F.greatest("piece", "other")).alias("place"),
        F.when(F.col("piece") == F.col("other"), 0).otherwise(F.when(F.col("piece") < F.col("other"), 1).otherwise(2)).alias("side"),
    )
    texts = rows.join(groups.select("id"), "id", "left_semi").dropDuplicates(["id"])
    exact = cut(
        dealt.join(texts, "id").select("place", "id", "size", "side", "text").repartition("place")
        .sortWithinPartitions("place", "id")
        .mapInArrow(lambda batches: _exact_links(batches, threshold), "id bigint, links bigint, linked_to bigint"),
        "exact-links",
    )
    classes = components(exact.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    per_set = (
        sets.join(exact.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
        .select("set_key", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    )
    members = signed.select("id", "set_key").join(per_set, "set_key").select("id", "class_id", "n_links")
    found = members.groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
