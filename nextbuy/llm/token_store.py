"""Token files: a tokenised corpus as Huffman-coded streams in ascending document order.

A store is a folder with three Parquet tables:

``codebook``   (id, bits): the code length of every id that occurs. Codes are canonical, so lengths are enough.
``documents``  one row per document, sorted by document id within and across the files of ascending ``shard``:
               the id, how many ids it holds, their packed codes, the checkpoints (bit offset of every 256th id)
               and how many ids of its shard come before it.
``shards``     (shard, shard_start): how many ids of the store come before the shard.

Every document is an independent block. Reading some documents decodes only those.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm.huffman import MAX_BITS, CodeBook, code_lengths
from nextbuy.llm.segments import SegmentTable, small_batches
from nextbuy.llm.text_bytes import TextBytes
from nextbuy.sources.storage import drop_scratch, scratch_dir, write_table

PLAIN_WORD = re.compile(b"[a-z]+").fullmatch
_SPACE, _PLAIN, _MARK = 1, 2, 3
_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum()]] = _MARK
_CLASS[[b for b in range(128) if chr(b).isalnum()]] = _PLAIN
_TABLES: dict[int, tuple[SegmentTable, Callable[[list[str]], list[list[int]]]]] = {}


def _table(tokenizer: str) -> tuple[SegmentTable, Callable[[list[str]], list[list[int]]]]:
    """The worker's table for this tokenizer (the text of its JSON file), kept between tasks, and the plain encoder."""
    if hash(tokenizer) not in _TABLES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer)
        merge = library.model.tokenize

        def encode(texts: list[str]) -> list[list[int]]:
            return [found.ids for found in library.encode_batch_fast(texts, add_special_tokens=False)]

        def encode_segments(segments: list[bytes]) -> list[list[int]]:
            # Lower-case ASCII words need none of the steps before the merges.
            others = iter(encode([s.decode() for s in segments if not PLAIN_WORD(s)]))
            return [[token.id for token in merge(s.decode())] if PLAIN_WORD(s) else next(others) for s in segments]

        _TABLES[hash(tokenizer)] = SegmentTable(encode_segments), encode
    return _TABLES[hash(tokenizer)]


def _segments(t: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Stretches between white space, cut once more where marks follow an ASCII letter or digit.

    The tokenizer always cuts there. After other letters it may not, since lower-casing or composing them can leave
    a combining sign that belongs to the marks.
    """
    kind = _CLASS[t.data]
    before = np.concatenate([[_SPACE], kind[:-1]])
    inside = kind != _SPACE
    starts = inside & ((before == _SPACE) | ((before == _PLAIN) & (kind == _MARK)))
    after = np.concatenate([starts[1:] | ~inside[1:], [True]])
    return np.flatnonzero(starts), np.flatnonzero(inside & after) + 1


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, little-endian unsigned 32-bit integers closed by ``end_id``.

    For tokenizers that lower-case texts, drop white space and treat words and marks
    on their own, so that what stands between spaces can be encoded once for all
    texts. A text that may name special tokens goes to the tokenizer whole. A
    null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, encode = _table(tokenizer)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                texts = batch.column("text").to_pylist()
                special = [k for k, text in enumerate(texts) if "<|" in text]
                # Lower-casing ASCII letters first changes no id and leaves fewer distinct segments.
                t = TextBytes(pa.array([b"" if "<|" in text else text.encode().lower() for text in texts], pa.large_binary()))
                ids = table.texts(t, *_segments(t))
                for k, found in zip(special, encode([texts[k] for k in special])):
                    ids[k] = np.array(found, "<i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([x.tobytes() + end for x in ids], pa.binary())], names=["id", "ids"]
                )

    read = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return read.mapInArrow(run, f"id {id_type}, ids binary").withColumnRenamed("id", id_col)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
        longer, shorter = (found, counts) if len(found) > len(counts) else (counts, found)
        longer[: len(shorter)] += shorter
        counts = longer
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "count"])


def write_store(tokens: DataFrame, path: str, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> None:
    """Write documents' ``ids`` (as ``tokenize`` gives them) as a store at the new folder ``path``.

    Codes follow from the counts of all ids in all documents. Null document ids
    come first, repeated ones next to each other; an empty table gives an empty store.
    """
    spark = tokens.sparkSession
    id_type = tokens.schema[id_col].dataType.simpleString()
    plain_dir, coded_dir = scratch_dir(spark, "ids"), scratch_dir(spark, "codes")
    plain = write_table(tokens.select(F.col(id_col).alias("doc"), "ids"), plain_dir)

    # One row per id of the vocabulary.
    counts = plain.select("ids").mapInArrow(_counted, "id bigint, count bigint").groupBy("id").sum("count").toPandas()
    ids, lengths = counts["id"].to_numpy(), code_lengths(counts["sum(count)"].to_numpy(), max_bits)
    spark.createDataFrame(
        list(zip(ids.tolist(), lengths.tolist())), "id bigint, bits bigint"
    ).coalesce(1).sortWithinPartitions("id").write.parquet(f"{path}/codebook")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(ids, lengths)
        for whole in batches:
            for batch in small_batches(whole, "ids"):
                documents = [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]
                codes, checkpoints = book.pack(documents)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc"),
                        pa.array([len(x) for x in documents], pa.int64()),
                        pa.array(codes, pa.binary()),
                        pa.array([x.astype("<u4").tobytes() for x in checkpoints], pa.binary()),
                    ],
                    names=["doc", "n_tokens", "codes", "checkpoints"],
                )

    layout = f"doc {id_type}, n_tokens bigint, codes binary, checkpoints binary"
    coded = write_table(plain.mapInArrow(pack, layout), coded_dir)
    drop_scratch(spark, plain_dir)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            yield batch.append_column("before", pa.array(ends - batch.column("n_tokens").to_numpy()))
            before = int(ends[-1]) if len(ends) else before

    ordered = coded.repartitionByRange("doc").withColumn("shard", F.spark_partition_id()).sortWithinPartitions("doc")
    documents = write_table(ordered.mapInArrow(number, f"{layout}, shard int, before bigint"), f"{path}/documents")
    drop_scratch(spark, coded_dir)
    # One row per shard.
    totals = documents.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start")).write.parquet(f"{path}/shards")


def read_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a store: id, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    ids, lengths = book["id"].to_numpy(), book["bits"].to_numpy()
    documents = spark.read.parquet(f"{path}/documents")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = CodeBook(ids, lengths)
        for whole in batches:
            for batch in small_batches(whole, "codes", 2 << 20):
                found = codes.unpack(
                    batch.column("codes").to_pylist(),
                    batch.column("n_tokens").to_numpy(),
                    [np.frombuffer(x, "<u4") for x in batch.column("checkpoints").to_pylist()],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c) for c in ("doc", "shard", "before")),
                        pa.array([len(x) for x in found], pa.int64()),
                        pa.array([x.astype("<u4").tobytes() for x in found], pa.binary()),
                    ],
                    names=["doc", "shard", "before", "n_tokens", "ids"],
                )

    id_type = documents.schema["doc"].dataType.simpleString()
    decoded = documents.select("doc", "shard", "before", "n_tokens", "codes", "checkpoints").mapInArrow(
        unpack, f"doc {id_type}, shard int, before bigint, n_tokens bigint, ids binary"
    )
    return decoded.join(spark.read.parquet(f"{path}/shards"), "shard").select(
        F.col("doc").alias(id_col), (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
