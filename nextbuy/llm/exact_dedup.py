"""Groups of identical texts, found by inserting whole texts into Patricia tries.

Texts meet twice. First every input partition inserts its texts into a trie of
its own and passes on one row per distinct text, so a text that fills a third
of the corpus shrinks to one row per partition before anything is shuffled.
Those rows are then partitioned by text length and content hash, and each
partition's trie finds the owner of every text by comparing whole byte strings;
the hash only decides where texts meet, never whether they are equal.

A trie holds a bounded number of bytes. Beyond that its largest subtree is
spilled: its texts leave the task as unresolved rows, and another pass, dealt
over more partitions, settles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

TRIE_BYTES = 96 << 20
NODE_BYTES = 400


def shared_length(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of ``a`` and ``b[start:]``."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes, value: dict | None = None):
        self.edge, self.value, self.children = edge, value, {}


class PatriciaTrie:
    """A compressed radix trie from byte strings to values (dicts), with subtrees that can be taken out."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = 0

    def slot(self, text: bytes) -> dict:
        """The value stored at ``text``; an empty one is added for a new text."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(child.edge) + NODE_BYTES
                at = len(text)
            elif text.startswith(child.edge, at):
                at += len(child.edge)
            else:
                k = shared_length(child.edge, text, at)
                upper = node.children[text[at]] = Node(child.edge[:k])
                child.edge = child.edge[k:]
                upper.children[child.edge[0]] = child
                self.size += NODE_BYTES
                child, at = upper, at + k
            node = child
        if node.value is None:
            node.value = {}
        return node.value

    def items(self, node: Node | None = None, before: bytes = b"") -> Iterator[tuple[bytes, dict]]:
        """Every text below ``node`` with its value; ``before`` is the path above ``node``."""
        waiting = [(node or self.root, before)]
        while waiting:
            node, before = waiting.pop()
            text = before + node.edge
            if node.value is not None:
                yield text, node.value
            waiting += [(child, text) for child in node.children.values()]

    def take_largest_subtree(self) -> tuple[bytes, list[tuple[bytes, dict]]] | None:
        """Remove the largest subtree below the first branching node and return its path and contents.

        A subtree of one text is left in place (None): dealing it out again would not make it smaller.
        """
        node, path = self.root, b""
        while len(node.children) == 1:
            (node,) = node.children.values()
            path += node.edge
        if not node.children:
            return None
        found = {k: list(self.items(child, path)) for k, child in node.children.items()}
        key = max(found, key=lambda k: sum(len(text) for text, _ in found[k]))
        if len(found[key]) == 1:
            return None
        del node.children[key]
        self.size -= sum(len(text) + NODE_BYTES for text, _ in found[key])
        return path + bytes([key]), found[key]


def _local_groups(batches: Iterator[pa.RecordBatch], schema: pa.Schema, trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per input row with the first row that has its text, and one per distinct text with the text."""
    trie = PatriciaTrie()

    def distinct_rows() -> Iterator[pa.RecordBatch]:
        rows = []
        held = 0
        for text, v in trie.items():
            rows.append({"first_row": v["first"], "text": text})
            held += len(text)
            if held > 8 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    for batch in batches:
        rows, texts, firsts = batch.column("row").to_pylist(), batch.column("text"), []
        for row, text in zip(rows, texts):
            firsts.append(trie.slot(text.as_py()).setdefault("first", row))
            if trie.size > trie_bytes:
                yield from distinct_rows()
                trie = PatriciaTrie()
        columns = {"row": batch.column("row"), "id": batch.column("id"), "text_sha256": batch.column("text_sha256"), "first_row": pa.array(firsts, pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [columns.get(f.name, pa.nulls(batch.num_rows, f.type)).cast(f.type) for f in schema], schema=schema
        )
    yield from distinct_rows()


def _owners(batches: Iterator[pa.RecordBatch], schema: pa.Schema, trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """The owner (smallest first row) of each text; texts of spilled subtrees come back unresolved, with the text."""
    trie, spilled = PatriciaTrie(), []
    for batch in batches:
        unresolved = []
        for first_row, text in zip(batch.column("first_row").to_pylist(), batch.column("text")):
            text = text.as_py()
            if spilled and text.startswith(tuple(spilled)):
                unresolved.append({"first_row": first_row, "text": text})
                continue
            trie.slot(text).setdefault("rows", []).append(first_row)
            if trie.size > trie_bytes:
                taken = trie.take_largest_subtree()
                if taken is None:
                    trie_bytes = 2 * trie.size
                else:
                    spilled.append(taken[0])
                    unresolved += [{"first_row": r, "text": t} for t, v in taken[1] for r in v["rows"]]
        if unresolved:
            yield pa.RecordBatch.from_pylist(unresolved, schema=schema)
    for _, value in trie.items():
        rows = value["rows"]
        yield pa.RecordBatch.from_pydict(
            {"first_row": rows, "owner": [min(rows)] * len(rows), "text": [None] * len(rows)}, schema=schema
        )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some thousands."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 5000 or batch.nbytes > 4 << 20:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def identical_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows form a group when their texts are identical byte for byte; a null text
    counts as empty. The row with the largest (or ``keep="smallest"``) id stays.
    Exactly one row of each group is ``kept``, also where ids repeat or are
    null; a null id stays only if the group has no other. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(docs[text_col], F.lit(""))
    numbered = docs.select(
        docs[id_col].alias("id"),
        text.cast("binary").alias("text"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    local_type = f"row bigint, id {id_type}, text_sha256 string, first_row bigint, text binary"
    local_schema = _arrow_schema(docs, local_type)
    local = cut(
        numbered.mapInArrow(lambda batches: _local_groups(batches, local_schema, trie_bytes), local_type), "texts"
    )

    owner_type = "first_row bigint, owner bigint, text binary"
    owner_schema = _arrow_schema(docs, owner_type)
    waiting = local.where("text IS NOT NULL").select("first_row", "text")
    owners, turn = None, 0
    while True:
        place = [F.length("text"), F.xxhash64("text", F.lit(turn))]
        dealt = waiting.repartition(*place) if turn == 0 else waiting.repartition(_partitions(docs) * 4**turn, *place)
        found = cut(
            dealt.mapInArrow(lambda batches: _merged(_owners(batches, owner_schema, trie_bytes)), owner_type), "owners"
        )
        resolved = found.where("text IS NULL").select("first_row", "owner")
        owners = resolved if owners is None else owners.unionByName(resolved)
        waiting = found.where("text IS NOT NULL").select("first_row", "text")
        if waiting.isEmpty():
            break
        turn += 1

    best = F.max if keep == "largest" else F.min
    members = local.where("row IS NOT NULL").select("row", "id", "text_sha256", "first_row")
    # The best row of each partition's group first, so that a large group is small before it meets.
    choice = F.struct(F.col("id").isNull() == F.lit(keep == "smallest"), "id", "row")
    local_best = members.groupBy("first_row").agg(best(choice).alias("choice"), F.count(F.lit(1)).alias("size"))
    owned = local_best.join(owners, "first_row")
    kept = owned.groupBy("owner").agg(best("choice").alias("choice"), F.sum("size").alias("group_size"))
    groups = owners.join(kept, "owner").select(
        "first_row", "group_size", F.col("choice.id").alias("keep_id"), F.col("choice.row").alias("keep_row")
    )
    return members.join(groups, "first_row").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], ddl).schema)
