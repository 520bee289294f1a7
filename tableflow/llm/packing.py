"""Packing tokenised documents into fixed-length training sequences (sum-of-squares packing).

Each partition packs its own documents as they stream by, so nothing is shuffled. Open windows are
tracked in an array that counts them by fill level. A document goes to the level that makes the sum of
squared counts smallest, which keeps levels varied and so leaves a partner for most later lengths.
Documents longer than a window first fill whole windows of their own.

When a partition ends, the windows still open are cut together into full ones, and what is left over is
cut into lengths that are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import read_corpus
from tableflow.llm.words import encoder_for, tokenizer_path

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
# A piece: (doc_id, start in its document, packed ids, tokens of the document).
Piece = tuple


class SumOfSquaresPacker:
    """Open windows of one stream; ``place`` and ``close`` return the windows they complete."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)  # open windows by fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def _best_level(self, size: int) -> int:
        """Fill level to put ``size`` tokens on (0: a new window); ties go to the fullest level."""
        last = self.window - size
        here, there = self.counts[1:last + 1], self.counts[size + 1:self.window + 1]
        change = 2 * (there - here) + 2
        if last >= 1:
            change[-1] = 1 - 2 * here[-1]  # a full window leaves the count
        change = np.where(here > 0, change, np.iinfo(np.int64).max)
        best = last - int(np.argmin(change[::-1])) if last >= 1 else 0
        return best if best and change[best - 1] <= 2 * self.counts[size] + 1 else 0

    def place(self, doc_id, ids: bytes) -> Iterator[list[Piece]]:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            yield [(doc_id, start, ids[4 * start:4 * (start + self.window)], total)]
            start += self.window
        size = total - start
        if not size:
            return
        level = self._best_level(size)
        pieces: list[Piece] = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append((doc_id, start, ids[4 * start:], total))
        if level + size == self.window:
            yield pieces
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self.counts[level + size] += 1

    def close(self) -> Iterator[list[Piece]]:
        """The open windows, fullest first, cut into full windows and then into powers of two."""
        left = int(np.dot(self.counts, np.arange(self.window + 1)))
        room, pieces = 0, []
        for level in sorted(self.open, reverse=True):
            for piece in (p for window in self.open[level] for p in window):
                doc_id, start, ids, total = piece
                while ids:
                    if not room:
                        room = min(self.window, 1 << (left.bit_length() - 1))
                    part = ids[:4 * room]
                    pieces.append((doc_id, start, part, total))
                    taken = len(part) // 4
                    start, ids, room, left = start + taken, ids[4 * taken:], room - taken, left - taken
                    if not room:
                        yield pieces
                        pieces = []
        self.open, self.counts[:] = {}, 0


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_OF_DOCUMENT,
                   window: int = WINDOW_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens (a power of two); one row per piece.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers, ``start`` its place in the
    document, ``sequence_id`` and ``offset`` its place in the output. Every document ends with ``end_id``,
    so an empty or null text is packed as that one token. Rows are independent: a repeated or null id
    keeps all its pieces. An empty table gives no pieces. Other columns are ignored.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = encoder_for(tokenizer_file), SumOfSquaresPacker(window)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence, rows, held = TaskContext.get().partitionId() << 32, [], 0

        def frame() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                                ).astype({"doc_id": "Int64"})

        def windows():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    yield from packer.place(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text) + end)
            yield from packer.close()

        for pieces in windows():
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((doc_id, start, length, ids, total, sequence, offset))
                offset += length
            sequence, held = sequence + 1, held + offset
            if held >= 1_000_000:
                yield frame()
                rows, held = [], 0
        if rows:
            yield frame()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(pack, PIECES)


def packed_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents with their token ids and a checksum of them."""
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 2,048-token sequences, one row per piece with a checksum in place of its ids."""
    return packed_corpus(read_corpus(spark, data_dir)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
