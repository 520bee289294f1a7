"""Token files: every document compressed on its own with a shared zstandard dictionary.

A store is a folder of shard files in ascending document order. A shard holds one zstandard frame per
document, then the index (document ids, frame offsets, token counts), then a fixed-length footer with
the number of documents, the place of the index and the SHA-256 of the dictionary. A reader that wants
one short document reads the footer, the index and that frame; the dictionary makes short frames small.

Ids are serialised as little-endian unsigned integers of 16 bits when the vocabulary allows, else 32.

Tasks write shards under names of their own, and only the names that successful tasks report enter the
manifest. A task that is lost and run again therefore cannot leave a half-written shard in a store.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.corpus import read_corpus
from tableflow.llm.words import encoder_for, tokenizer_path
from tableflow.sources.tables import shared_dir

DICTIONARY_BYTES = 112_640
# The dictionary is fitted on about this many documents; every document is stored, whatever the sample.
DICTIONARY_SAMPLE_DOCS = 2_000
# Longer texts gain nothing from a dictionary and are left out of its sample.
DICTIONARY_SAMPLE_TEXT_BYTES = 65_536
END_OF_DOCUMENT = 0
FOOTER = "<8sQQB32s"  # magic, documents, index offset, bytes per id, dictionary hash
MAGIC = b"TOKDOCS1"
MANIFEST = "shard int, path string, documents long, tokens long"


def _filesystem(path: str):
    """The file system and inner path of a folder URI or plain path."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _serialise(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes() if width == 2 else ids


def train_dictionary(docs: DataFrame, tokenizer_file: str, width: int, size: int = DICTIONARY_BYTES,
                     sample_docs: int = DICTIONARY_SAMPLE_DOCS) -> bytes:
    """A zstandard dictionary for serialised id arrays; empty when there is too little text to fit one."""
    import zstandard

    def serialised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            yield pd.DataFrame({"ids": [_serialise(encoder.encode(t), width) for t in batch["text"]]})

    share = sample_docs / max(docs.count(), 1)
    chosen = docs if share >= 1 else docs.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    rows = (chosen.where(F.octet_length("text").between(1, DICTIONARY_SAMPLE_TEXT_BYTES)).select("text")
            .mapInPandas(serialised, "ids binary").limit(2 * sample_docs).collect())
    samples = [bytes(r.ids) for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # raised for very few or very small samples
        return b"".join(samples)[:size]


def _compression_dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT,
                 id_col: str = "doc_id", text_col: str = "text", level: int = 3) -> list[dict]:
    """Encode every document, append ``end_id`` and write the store; returns its manifest.

    The manifest has a row per shard: path, documents, tokens and ``start``, the tokens of all shards
    before it. It is also written to ``manifest.json``, next to ``dictionary.zdict``. Ids take two bytes each, or four when
    the tokenizer or ``end_id`` needs them. A null text counts
    as empty (only the end id). Rows with a null id come first; rows that repeat an id are each stored,
    ordered by text. An empty table gives an empty manifest. Other columns are ignored.
    """
    import zstandard

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    id_width = 2 if max(encoder_for(tokenizer_file).largest_id(), end_id) < 1 << 16 else 4
    data = train_dictionary(docs, tokenizer_file, id_width)
    dictionary_hash = hashlib.sha256(data).digest()
    filesystem, inner = _filesystem(folder)
    filesystem.create_dir(inner, recursive=True)
    with filesystem.open_output_stream(f"{inner}/dictionary.zdict") as out:
        out.write(data)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = encoder_for(tokenizer_file), TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_compression_dictionary(data))
        end = np.array([end_id], dtype="<u4").tobytes()
        target, path = _filesystem(folder)
        name = f"{shard:06d}-{uuid.uuid4().hex}.tokens"
        doc_ids, offsets, counts, at = [], [], [], 0
        with target.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = encoder.encode(text) + end
                    frame = compressor.compress(_serialise(ids, id_width))
                    out.write(frame)
                    doc_ids.append(-1 << 63 if pd.isna(doc_id) else int(doc_id))
                    offsets.append(at)
                    counts.append(len(ids) // 4)
                    at += len(frame)
            for column in (doc_ids, [*offsets, at], counts):
                out.write(np.array(column, dtype="<i8").tobytes())
            out.write(struct.pack(FOOTER, MAGIC, len(doc_ids), at, id_width, dictionary_hash))
        yield pd.DataFrame({"shard": [shard], "path": [name], "documents": [len(doc_ids)], "tokens": [sum(counts)]})

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = sorted(ordered.mapInPandas(write, MANIFEST).collect(), key=lambda r: r.shard)
    manifest, start = [], 0
    for r in shards:
        if r.documents:
            manifest.append({"path": r.path, "documents": r.documents, "tokens": r.tokens, "start": start})
            start += r.tokens
    with filesystem.open_output_stream(f"{inner}/manifest.json") as out:
        out.write(json.dumps({"dictionary": dictionary_hash.hex(), "shards": manifest}).encode())
    return manifest


class ShardReader:
    """Random access to the documents of one shard file."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        import zstandard

        filesystem, inner = _filesystem(folder)
        self._file = filesystem.open_input_file(f"{inner}/{name}")
        size = self._file.size()
        magic, n, index, self._width, wanted = struct.unpack(
            FOOTER, self._file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC or wanted != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is not a token shard of this dictionary")
        table = np.frombuffer(self._file.read_at(8 * (3 * n + 1), index), "<i8")
        self.doc_ids, self.offsets, self.counts = table[:n], table[n:2 * n + 1], table[2 * n + 1:]
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_compression_dictionary(dictionary))

    def read(self, k: int) -> np.ndarray:
        """Token ids of the shard's k-th document."""
        return self._decode(self._file.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k])))

    def _decode(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self._decompressor.decompress(frame), f"<u{self._width}").astype("<u4")

    def __iter__(self) -> Iterator[np.ndarray]:
        """All documents in order, read a few megabytes at a time."""
        k, n = 0, len(self.doc_ids)
        while k < n:
            upto = max(k + 1, int(np.searchsorted(self.offsets, self.offsets[k] + (4 << 20), "right")) - 1)
            block, base = self._file.read_at(int(self.offsets[upto] - self.offsets[k]), int(self.offsets[k])), self.offsets[k]
            for i in range(k, upto):
                yield self._decode(block[self.offsets[i] - base:self.offsets[i + 1] - base])
            k = upto


def read_dictionary(folder: str) -> bytes:
    filesystem, inner = _filesystem(folder)
    with filesystem.open_input_file(f"{inner}/dictionary.zdict") as file:
        return file.read()


def read_tokens(spark: SparkSession, folder: str, manifest: list[dict]) -> DataFrame:
    """Documents of a store in order of ``start``: ``doc_id``, ``start`` (tokens before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit). One task per shard."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionary = read_dictionary(folder)
        for batch in batches:
            for name, start in zip(batch["path"], batch["start"]):
                shard = ShardReader(folder, name, dictionary)
                starts = start + np.cumsum(shard.counts) - shard.counts
                rows, held = [], 0
                for k, ids in enumerate(shard):
                    doc_id = int(shard.doc_ids[k])
                    rows.append((None if doc_id == -1 << 63 else doc_id, int(starts[k]), len(ids), ids.tobytes()))
                    held += len(ids)
                    if held >= 1_000_000:
                        yield _token_frame(rows)
                        rows, held = [], 0
                if rows:
                    yield _token_frame(rows)

    shards = spark.createDataFrame([(m["path"], m["start"]) for m in manifest], "path string, start long")
    return (shards.repartition(max(1, len(manifest))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary"))


def _token_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})


def token_store_table(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token store of all documents and list its documents as read back from the files."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    manifest = write_tokens(read_corpus(spark, data_dir), folder, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return read_tokens(spark, folder, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
