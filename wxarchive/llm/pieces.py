"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf message. :func:`read_model` takes from it what the
tokenizers library needs: the pieces with their scores and kinds, the character
map of the normaliser and its white-space rules. :func:`build` turns that into a
unigram or BPE tokenizer with the same metaspace marker and byte fallback.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.piece_cache import PieceEncoder
from wxarchive.llm.tasks import map_batches

MARK = "▁"

#: Kinds of pieces, and model types, as numbered in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


class Model(NamedTuple):
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    model_type: int
    byte_fallback: bool
    charsmap: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The ``(number, value)`` fields of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = varint() if wire == 2 else {1: 8, 5: 4}[wire]
        yield number, message[at:at + size]
        at += size


def read_model(content: bytes) -> Model:
    """Parse a model file's content."""
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(content):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    if any(kind == USER_DEFINED for _, _, kind in pieces):
        raise ValueError("models with user-defined pieces are not supported")
    return Model(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                 bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def build(model: Model):
    """A ``tokenizers.Tokenizer`` that encodes and decodes like the model."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    vocab = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), None)
    if model.model_type == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    elif model.model_type == BPE:
        usable = {p: (-s, i) for i, (p, s, kind) in enumerate(model.pieces) if kind == NORMAL}
        merges = sorted(
            (usable[p], len(p[:k]), (p[:k], p[k:])) for p in usable for k in range(1, len(p)) if p[:k] in usable and p[k:] in usable)
        core = models.BPE(vocab, [m for _, _, m in merges], unk_token=model.pieces[unknown][0] if unknown is not None else None,
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + ([decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []))
    return tokenizer


class Unverified(bytes):
    """Ids of a word that the SentencePiece library encodes otherwise, or that decode to something else."""


class Codec:
    """Encodes and decodes with a model, and checks itself against the SentencePiece library.

    Where no piece has the metaspace marker after another character, no token
    crosses the start of a word. Each distinct word is then encoded and checked
    once and looked up after that. New words are strung together for it, as a text
    costs both libraries less than its words by themselves.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

        self.model = read_model(content)
        self.tokenizer = build(self.model)
        self.normalizer = self.tokenizer.normalizer
        self.tokenizer.normalizer = None  # texts are normalised whole, before they are cut into words
        self.reference = SentencePieceProcessor(model_proto=content)
        self.reference_normalizer = SentencePieceNormalizer(model_proto=content)
        crossing = any(MARK in piece.lstrip(MARK) for piece, _, kind in self.model.pieces if kind == NORMAL)
        self.strung = self.model.add_dummy_prefix and not crossing
        self.opening = np.array([piece.startswith(MARK) for piece, _, _ in self.model.pieces])
        self.written = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode() for p, _, kind in self.model.pieces]
        self.words = PieceEncoder(
            r"(?s:.+)" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+",
            r"(?!)" if crossing else f"(?<=[^{MARK}])(?={MARK})", self._encode, remembered=250_000, block=200_000)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of normalised words, as signed 32-bit integers."""
        strung = [w for w in words if w.rfind(MARK) == 0] if self.strung else []
        found: dict[str, bytes] = {}
        groups = list(batched(strung, 50))
        texts = ["".join(group) for group in groups]
        plain = [t[1:].replace(MARK, " ") for t in texts]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for group, own, expected, decoded, p in zip(groups, ids, self.reference.encode(plain, num_threads=1), self.decode(ids), plain):
            starts = np.flatnonzero(self.opening[own])
            if len(starts) == len(group) and own == expected and decoded == p:
                data, ends = array("i", own).tobytes(), [*(4 * starts).tolist(), 4 * len(own)]
                found.update(zip(group, (data[a:b] for a, b in zip(ends, ends[1:]))))
        others = [w for w in words if w not in found]
        found.update(zip(others, self._encode_singly(others)))
        return [found[w] for w in words]

    def _encode_singly(self, words: list[str]) -> list[bytes]:
        plain = [w[self.model.add_dummy_prefix and w.startswith(MARK):].replace(MARK, " ") for w in words]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        expected = self.reference.encode(plain, num_threads=1)
        mark = [self.reference.piece_to_id(MARK)]
        return [
            (bytes if i == (e if p else mark) and d == p else Unverified)(array("i", i).tobytes())
            for i, e, d, p in zip(ids, expected, self.decode(ids), plain)
        ]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bool, bool]]:
        """Ids of each text, whether its normalised form and every word of it passed the checks, and whether the ids spell that form."""
        found: list[list[bytes]] = [[] for _ in texts]
        normalized = list(map(self.normalizer.normalize_str, texts))
        verified = [n == self.reference_normalizer.normalize(t) for n, t in zip(normalized, texts)]
        for batch in self.words.batches(normalized):
            for i, values in batch:
                found[i].append(b"".join(values))
                verified[i] &= Unverified not in map(type, values)
        for parts, passed, text in zip(found, verified, normalized):
            ids = np.frombuffer(b"".join(parts), "i4")
            yield ids, passed, b"".join(map(self.written.__getitem__, ids.tolist())) == text.replace(MARK, " ").encode()

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts of id lists."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _codec(content: bytes, threads: int) -> Codec:
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    return Codec(content)


def encode_texts(docs: DataFrame, model: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), threads: int = 2) -> DataFrame:
    """Columns ``keep`` and the SentencePiece ids of every whole text.

    Returns ``keep``, ``ids`` (array of int), ``n_tokens`` (long), ``restored``
    (decoding the ids gives the normalised text back) and ``verified``: the text was normalised as the SentencePiece library does it, every
    word got the ids which that library gives it, and decoding them gives the
    normalised word back. ``model`` is the path of
    the model file on the driver; the file is small and travels with the job.
    NULL texts count as empty, with no ids.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"), *[F.col(c) for c in keep])
    shared = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, threads)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids, verified, restored = zip(*codec.encode(batch.column(0).to_pylist()))
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], lists, pa.array(sizes), pa.array(verified), pa.array(restored)],
                    [*keep, "ids", "n_tokens", "verified", "restored"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return map_batches(rows, encode, kept + "ids array<int>, n_tokens long, verified boolean, restored boolean")


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the ``text`` that ids stand for; NULL ids give NULL."""
    rows = encoded.select(F.col(ids).cast("array<int>").alias("_ids"), *[F.col(c) for c in keep])
    shared = encoded.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, 2)
        for batch in batches:
            lists = batch.column(0).to_pylist()
            texts = codec.decode([x or [] for x in lists])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([None if x is None else t for x, t in zip(lists, texts)], pa.string())], [*keep, "text"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[1:])
    return map_batches(rows, decode, kept + "text string")
