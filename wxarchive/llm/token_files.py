"""Token-id files: documents as compressed id arrays with random access.

Layout of a file (integers little-endian)::

    documents   one zstandard frame each, of the ids as unsigned 32-bit integers
    index       a zstandard frame: doc ids, offsets of the frames and token counts,
                each as 64-bit integers, then one byte per document, 1 where its id is NULL
    footer      SHA-256 of the dictionary (32 bytes), offset of the index (8),
                number of documents (8), b"IDS1"

All frames of documents share one dictionary, so that short documents compress
well by themselves; it lies beside the files as ``<hash>.dict``.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxarchive.llm import files
from wxarchive.llm.piece_cache import PieceEncoder
from wxarchive.llm.tasks import map_batches
from wxarchive.plans.workspace import fresh_path, saved

FOOTER = "<32sQQ4s"
MAGIC = b"IDS1"

#: White space as the split pattern of byte-level tokenizers sees it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Such a tokenizer always splits before white space that follows something
#: else, and between a letter or digit and a following sign.
PIECE = rf"[{_WHITE}]*(?:[^\W_]+|(?:_|[^\w{_WHITE}])+[^\W_]*)|[{_WHITE}]+"
BOUNDARY = rf"(?<=[^{_WHITE}])(?=[{_WHITE}])"


class TokenFiles(NamedTuple):
    """What :func:`write_token_files` wrote: one row per file, and the dictionary's path."""

    manifest: DataFrame
    dictionary: str


@lru_cache(maxsize=2)
def byte_level_encoder(definition: str) -> PieceEncoder:
    """Encoder to little-endian 32-bit ids for a byte-level tokenizer given as JSON.

    Tokens added to the vocabulary, such as one for the end of a text, are found
    first, wherever they occur. The longest counts where several begin at one place.
    """
    tokenizer = Tokenizer.from_str(definition)
    added = tokenizer.get_added_tokens_decoder().values()
    if any(t.lstrip or t.rstrip or t.single_word for t in added):
        raise ValueError("added tokens that take in white space or match whole words only are not supported")
    ids = lambda pieces: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    return PieceEncoder(PIECE, BOUNDARY, ids, special=sorted((t.content for t in added), key=len, reverse=True), combine=b"".join)


def encoded(definition: str, texts: list[str], end_id: int) -> Iterator[bytes]:
    """The ids of each text, ``end_id`` appended, as little-endian unsigned 32-bit integers."""
    end, parts, at = struct.pack("<I", end_id), [], 0
    for batch in byte_level_encoder(definition).batches(texts):
        for i, values in batch:
            while at < i:
                yield b"".join(parts) + end
                parts, at = [], at + 1
            parts.append(values)
    if texts:
        yield b"".join(parts) + end


def train_dictionary(docs: DataFrame, definition: str, end_id: int, samples: int = 1000, size: int = 65_536) -> bytes:
    """A zstandard dictionary from the id arrays of at most ``samples`` texts of 1 to 10,000 characters.

    The dictionary is meant for short documents. Only this bounded sample
    reaches the driver. Too small a sample serves as a dictionary itself.
    """
    short = docs.where(F.length("text").between(1, 10_000)).select("text")
    texts = [r[0] for r in short.sample(fraction=0.2, seed=7).limit(samples).collect()] or [r[0] for r in short.limit(samples).collect()]
    arrays = list(encoded(definition, texts, end_id))
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:size]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, folder: str | None = None
) -> TokenFiles:
    """Encode every text and write the ids in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on the driver.
    NULL texts count as empty, NULL ids come first, and rows that repeat an id
    follow each other in the order of their text's hash. Each task writes the
    documents of one range of ids to one file. ``manifest`` has ``ordinal, path,
    documents, tokens`` per file.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer).read_text(encoding="utf-8")
    folder = folder or fresh_path(spark, "token-files", "run")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trained = train_dictionary(rows, definition, end_id)
    dictionary, stream = files.create(folder, ".dict")
    with stream:
        stream.write(trained)
    shared = spark.sparkContext.broadcast((definition, trained))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, trained = shared.value
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained))
        ids, offsets, counts, at, path, out = [], [], [], 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                path, out = files.create(folder, ".ids")
            ids += batch.column(0).to_pylist()
            for data in encoded(definition, batch.column(1).to_pylist(), end_id):
                frame = compressor.compress(data)
                out.write(frame)
                offsets.append(at)
                counts.append(len(data) // 4)
                at += len(frame)
        if out is None:
            return
        index = b"".join(np.array(x, "<i8").tobytes() for x in ([i or 0 for i in ids], offsets, counts))
        out.write(zstandard.ZstdCompressor().compress(index + bytes(i is None for i in ids)))
        out.write(struct.pack(FOOTER, hashlib.sha256(trained).digest(), at, len(ids), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "ordinal": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path],
            "documents": pa.array([len(ids)], pa.int64()), "tokens": pa.array([sum(counts)], pa.int64())})

    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    manifest = map_batches(ordered, write, "ordinal long, path string, documents long, tokens long")
    return TokenFiles(saved(manifest, "token-manifest"), dictionary)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str, dictionary: bytes):
        self.stream = files.read(path)
        size = self.stream.size()
        self.stream.seek(size - struct.calcsize(FOOTER))
        digest, self.end, n, magic = struct.unpack(FOOTER, self.stream.read(struct.calcsize(FOOTER)))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file or was written with another dictionary")
        self.stream.seek(self.end)
        index = zstandard.ZstdDecompressor().decompress(self.stream.read(size - struct.calcsize(FOOTER) - self.end))
        self.doc_ids, self.offsets, self.counts = np.frombuffer(index[: 24 * n], "<i8").reshape(3, n)
        self.null = np.frombuffer(index[24 * n:], np.uint8).astype(bool)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def __len__(self) -> int:
        return len(self.offsets)

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of the ``k``-th document, read without any other."""
        end = self.offsets[k + 1] if k + 1 < len(self) else self.end
        self.stream.seek(int(self.offsets[k]))
        return np.frombuffer(self.decompressor.decompress(self.stream.read(int(end - self.offsets[k]))), "<u4")


def read_token_counts(written: TokenFiles) -> DataFrame:
    """Read all files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the unsigned CRC-32 of the ids as stored.
    """
    manifest, dictionary = written.manifest, written.dictionary
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    with files.read(dictionary) as stream:
        shared = manifest.sparkSession.sparkContext.broadcast(stream.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path, shared.value)
                starts = start + np.cumsum(file.counts) - file.counts
                for a in range(0, len(file), 10_000):
                    part = slice(a, a + 10_000)
                    sums = [zlib.crc32(file[k].tobytes()) for k in range(*part.indices(len(file)))]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(file.doc_ids[part], pa.int64(), mask=file.null[part]),
                        "start": pa.array(starts[part], pa.int64()), "n_tokens": pa.array(file.counts[part], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64())})

    located = manifest.select("path", before.alias("start")).repartition(max(1, manifest.count()))
    return map_batches(located, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
