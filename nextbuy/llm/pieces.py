"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Each segment (a run of word marks with the letters that follow) starts as
single characters. An agenda holds its adjacent symbol pairs that form a piece,
ordered by the piece's score and then from left to right; the best pair is
merged and the new neighbours join the agenda, until no pair is left. No piece
spans two segments, so segments are encoded on their own, and once per worker.
Every batch of new segments is checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.segments import SegmentTable, small_batches
from nextbuy.llm.text_bytes import TextBytes

MARK = "▁"


class PieceEncoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.pieces = {
            library.id_to_piece(i): (-library.get_score(i), i)
            for i in ids
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        }
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(library.is_byte(i) for i in self.byte_ids):
            self.byte_ids = None
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that span several words")
        # A line end that no longer piece contains separates segments too.
        self.lines_apart = not any("\n" in piece and len(piece) > 1 for piece in self.pieces)
        self.table = SegmentTable(self.encode_segments)

    def merge(self, segment: str) -> list[int]:
        """Token ids of one segment by the agenda."""
        symbols: list[str] = list(segment)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        pieces, agenda = self.pieces, []
        for left in range(len(symbols) - 1):
            if found := pieces.get(symbols[left] + symbols[left + 1]):
                agenda.append((found[0], left, symbols[left] + symbols[left + 1]))
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            # One of the two may have been merged with another neighbour meanwhile.
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
                if found := pieces.get(piece + symbols[following]):
                    heapq.heappush(agenda, (found[0], left, piece + symbols[following]))
            if (previous := before[left]) >= 0 and (found := pieces.get(symbols[previous] + piece)):
                heapq.heappush(agenda, (found[0], previous, symbols[previous] + piece))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if found := pieces.get(symbol):
                ids.append(found[1])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in symbol.encode()]
            else:
                ids.append(self.library.unk_id())
        return ids

    def encode_segments(self, segments: list[bytes]) -> list[list[int]]:
        """The ids of new segments by the agenda; where the library differs, its answer holds."""
        plain = [segment.decode() for segment in segments]
        ids = [self.merge(text.replace(" ", MARK)) for text in plain]
        # The library puts a word mark before its input, and a line end keeps what follows from joining it.
        inner = self.merge(f"{MARK}\n")
        given = [text[1:] if text[:1] == " " else f"\n{text}" for text in plain]
        for k, (text, theirs) in enumerate(zip(plain, self.library.encode(given, num_threads=1))):
            theirs = theirs if text[:1] == " " else theirs[len(inner) :]
            if ids[k] != theirs and text != " ":
                ids[k] = theirs
        return ids

    def encode(self, texts: list[str], end_id: bool = True) -> list[np.ndarray]:
        """The ids of whole texts, each closed by the end id if asked for."""
        # A word mark in a text counts as a space, and each text starts with one.
        t = TextBytes(pa.array([" " + text.replace(MARK, " ") if text else "" for text in texts], pa.large_string()))
        space, line_end = t.data == 32, t.data == 10
        starts = space & ~np.concatenate([[False], space[:-1]])
        starts[0] = True
        closing = np.zeros(len(starts), bool)
        closing[t.ends] = True
        apart = line_end if self.lines_apart else closing
        starts |= apart
        starts[1:] |= apart[:-1]
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(t.data))
        inner = ~closing[starts]
        end = [self.library.eos_id()] if end_id else []
        return [np.append(ids, end).astype("<i4") for ids in self.table.texts(t, starts[inner], ends[inner])]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.library.decode(x.tolist()) for x in ids]


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for this model, kept between tasks."""
    if hash(model) not in _ENCODERS:
        _ENCODERS[hash(model)] = PieceEncoder(model)
    return _ENCODERS[hash(model)]


def encode_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: bool = True
) -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (array of int) and ``decoded``, the text made from them again.

    A null text counts as empty and has no id but the end id. Repeated rows are
    encoded each; null document ids are kept; other columns are not read.
    ``model_file`` is read on the driver and travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                ids = own.encode(batch.column("text").to_pylist(), end_id)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                        pa.array(own.decode(ids), pa.string()),
                    ],
                    names=["id", "ids", "decoded"],
                )

    read = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return read.mapInArrow(run, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def piece_digests(encoded: DataFrame) -> DataFrame:
    """``encode_pieces`` rows with the number of ids and SHA-256 digests in place of ids and text."""
    return encoded.select(
        *[c for c in encoded.columns if c not in ("ids", "decoded")],
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
