"""Packing: examples placed into training sequences under several limits at once.

A sequence takes at most so many tokens, segments (pieces of examples) and
loss-bearing tokens. Each example is a vector of these three needs, each sequence a
vector of the room left, both as shares of the limits. Sequences are filled one
after another, always with the waiting example that has the greatest dot product
with the room left, where scarce dimensions weigh more. When no whole example fits,
one is cut to fill the gap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wxarchive.llm.tasks import map_batches
from wxarchive.llm.token_files import encoded


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A stretch of an example's ids, with a flag per id that says whether it bears loss; all do where ``loss`` is None."""

    example: tuple
    start: int
    ids: np.ndarray
    loss: np.ndarray | None = None

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) if self.loss is None else int(np.count_nonzero(self.loss))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = (None, None) if self.loss is None else (self.loss[:at], self.loss[at:])
        return Piece(self.example, self.start, self.ids[:at], head), Piece(self.example, self.start + at, self.ids[at:], tail)


class Packer:
    """Fills sequences from a pool of waiting pieces.

    A sequence ends up as long as the token limit or a power of two, so that none
    needs padding to one of these lengths.
    """

    def __init__(self, limits: Limits, pool: int = 512):
        self.limits, self.pool = limits, pool
        self.shares = 1 / np.array(limits, float)
        self.waiting: list[Piece] = []
        self.needs = np.zeros((3, pool + 2 * limits.segments + 2))

    def add(self, piece: Piece) -> None:
        """Let a piece wait that fits an empty sequence."""
        self.needs[:, len(self.waiting)] = piece.needs()
        self.waiting.append(piece)

    def _take(self, i: int) -> Piece:
        last = len(self.waiting) - 1
        piece, self.waiting[i] = self.waiting[i], self.waiting[last]
        self.needs[:, i] = self.needs[:, last]
        self.waiting.pop()
        return piece

    def _fitting(self, piece: Piece, room: np.ndarray) -> int:
        """How many of a piece's first ids fit the room."""
        at = min(len(piece.ids), int(room[0]))
        if piece.loss is None:
            return min(at, int(room[2]))
        return at if room[2] >= at else int(np.searchsorted(np.cumsum(piece.loss[:at], dtype=np.int64), room[2], side="right"))

    def split(self, piece: Piece) -> Iterator[Piece]:
        """Cut an example into pieces that each fit an empty sequence."""
        while (at := self._fitting(piece, np.array(self.limits))) < len(piece.ids):
            head, piece = piece.cut(at)
            yield head
        yield piece

    def sequence(self) -> list[Piece]:
        """Fill one sequence."""
        room, placed = np.array(self.limits, float), []
        scarcity = self.needs[:, :len(self.waiting)].sum(1) * self.shares ** 3
        while self.waiting and room[0] and room[1]:
            needs = self.needs[:, :len(self.waiting)]
            products = (scarcity * room) @ needs
            fits = (needs <= room[:, None]).all(0)
            if fits.any():
                piece = self._take(int(np.where(fits, products, -1).argmax()))
            else:
                i = int(products.argmax())
                at = self._fitting(self.waiting[i], room)
                if not at:
                    break
                piece, rest = self._take(i).cut(at)
                self.add(rest)
            placed.append(piece)
            room -= piece.needs()
        return self._shortened(placed, int(self.limits.tokens - room[0]))

    def _shortened(self, placed: list[Piece], length: int) -> list[Piece]:
        """Send back what exceeds a power of two, unless the sequence is full."""
        excess = 0 if length == self.limits.tokens else length - (1 << length.bit_length() - 1)
        while excess:
            piece = placed.pop()
            if len(piece.ids) > excess:
                head, piece = piece.cut(len(piece.ids) - excess)
                placed.append(head)
            self.add(piece)
            excess -= len(piece.ids)
        return placed

    def sequences(self, pieces: Iterator[Piece]) -> Iterator[list[Piece]]:
        """Pack everything, holding no more than the pool."""
        for example in pieces:
            for piece in self.split(example):
                self.add(piece)
                while len(self.waiting) >= self.pool:
                    yield self.sequence()
        while self.waiting:
            yield self.sequence()


COLUMNS = "start long, length long, ids binary, example_tokens long, sequence_id long, offset long"


def _packed(examples: Iterator[Piece], kind: pa.DataType, limits: Limits) -> Iterator[pa.RecordBatch]:
    """Pack examples named ``(id, tokens)`` and return batches of the id and :data:`COLUMNS`."""
    sequence_id, rows, size = TaskContext.get().partitionId() << 40, [], 0
    for sequence in Packer(limits).sequences(examples):
        offset = 0
        for piece in sequence:
            name, tokens = piece.example
            rows.append((name, piece.start, len(piece.ids), piece.ids.tobytes(), tokens, sequence_id, offset))
            offset += len(piece.ids)
        sequence_id, size = sequence_id + 1, size + offset
        if size > 500_000:
            yield _batch(rows, kind)
            rows, size = [], 0
    if rows:
        yield _batch(rows, kind)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    long = pa.int64()
    kinds = kind, long, long, pa.binary(), long, long, long
    return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), ["id", *(c.split()[0] for c in COLUMNS.split(", "))])


def pack_examples(examples: DataFrame, example_id: str = "doc_id", ids: str = "ids", loss: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Pack encoded examples, such as instructions with answers, into sequences.

    ``ids`` is a binary column of little-endian unsigned 32-bit token ids, ``loss``
    one with a byte per id, 1 where it bears loss; without it, or where it is NULL,
    all do. Returns a row per piece: ``example_id``, ``start`` (ids of the example
    before it), ``length``, its ``ids``, ``example_tokens`` (of the whole example),
    ``sequence_id`` and ``offset`` (ids of the sequence before it). Every id is in
    exactly one piece. Examples without ids have no pieces; NULL and repeated
    example ids stay, other columns are ignored.

    Each task packs the examples it reads, so nothing is shuffled, and holds a few
    hundred pieces at a time.
    """
    rows = examples.select(F.col(example_id).alias("id"), F.col(ids), (F.col(loss) if loss else F.lit(None).cast("binary")).alias("_loss"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for name, ids, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if ids:
                    yield Piece((name, len(ids) // 4), 0, np.frombuffer(ids, "<u4"), None if loss is None else np.frombuffer(loss, np.uint8))

    return _pack(rows, read, limits).withColumnRenamed("id", example_id)


def _pack(rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]], limits: Limits) -> DataFrame:
    """Pack what ``read`` makes of the batches of ``rows``, whose first column is ``id``."""
    schema = StructType([rows.schema["id"], *StructType.fromDDL(COLUMNS)])
    kind = to_arrow_schema(schema).field(0).type
    return map_batches(rows, lambda batches: _packed(read(batches), kind, limits), schema)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Encode whole texts with a byte-level tokenizer, append ``end_id`` to each, and pack them as :func:`pack_examples` does.

    ``tokenizer`` is the path of its JSON file where the job starts. NULL texts count as empty.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoded(shared.value, batch.column(1).to_pylist(), end_id)):
                yield Piece((name, len(ids) // 4), 0, np.frombuffer(ids, "<u4"))

    return _pack(rows, encode, limits).withColumnRenamed("id", doc_id)
