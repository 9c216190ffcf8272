"""Structure repair: conversations turned into an optional system turn and pairs of user and assistant turns.

Each turn is kept, given another role or deleted, and missing turns are inserted
empty. The cheapest such edits are a lightest derivation. An item ``(i, last)`` says
that i turns are read and the repaired conversation ends with a turn of role
``last``; every edit that the roles allow there deduces another item. Items are
weighted by cost and, where costs are equal, by the audit: the initials of the
edits so far (Keep, Rerole, Delete, Insert). An edit never makes an item lighter
and keeps the order of items, so Knuth's agenda holds: the lightest item popped is
final, and the work ends with the first complete conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import batched, chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wxarchive.llm.tasks import map_batches

#: Initials of the roles that may follow each role, and those that may end a conversation; "" is its start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

#: What separates and ends words.
SPACE = " \t\n\x0b\f\r"

#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Faults of a turn, by number: the first that applies counts.
FAULTS = ("sound", "blank", "duplicate", "truncated")

#: Turns that one agenda spans. Longer conversations go through several, each taking up the items that the last one ended with.
SPAN = 256


def _edits(initial: str, fault: int) -> list[tuple[str | None, int, str]]:
    """What can be done with a turn: ``(role it gives, cost, initial of the edit)``."""
    deleted = [(None, DELETE, "D")]
    if FAULTS[fault] in ("blank", "duplicate"):
        return deleted
    extra = TRUNCATED * (FAULTS[fault] == "truncated")
    kept = [(initial, extra, "K")] if initial in ("s", "u", "a") else []
    return deleted + kept + [(role, REROLE + extra, "R") for role in NAMES if role != initial]


EDITS = {(initial, fault): _edits(initial, fault) for initial in ("s", "u", "a", "") for fault in range(len(FAULTS))}


def lightest(turns: list[tuple[str, int]], items: dict[str, tuple[int, str]], complete: bool) -> dict[str, tuple[int, str]]:
    """Lightest ``(cost, audit)`` per last role after ``turns``, from that of the ``items`` before them.

    ``turns`` holds each turn's role initial and fault. Where the conversation is
    ``complete`` with them, only the lightest repaired conversation is returned.
    """
    agenda = [(cost, audit, 0, last) for last, (cost, audit) in items.items()]
    heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, audit, i, last = heappop(agenda)
        if (i, last) in final:
            continue
        final.add((i, last))
        if i == len(turns):
            if complete and last in ENDS:
                return {last: (cost, audit)}
            ends[last] = cost, audit
        else:
            for role, price, edit in EDITS[turns[i]]:
                if role is None:
                    heappush(agenda, (cost + price, audit + edit, i + 1, last))
                elif role in FOLLOWS[last]:
                    heappush(agenda, (cost + price, audit + edit, i + 1, role))
        for role in NAMES:
            if role in FOLLOWS[last]:
                heappush(agenda, (cost + INSERT, audit + "I", i, role))
    return ends


class _Conversation:
    """What is known of a conversation while its turns pass by in order."""

    def __init__(self):
        self.settled, self.items, self.waiting = [], {"": (0, "")}, []
        self.faults, self.illegal, self.role = [0] * len(FAULTS), 0, None
        self.least, self.last, self.numbers = None, None, 0

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        if turn is not None and turn != self.last:
            self.least, self.last, self.numbers = turn if self.least is None else self.least, turn, self.numbers + 1
        if len(self.waiting) == SPAN:
            self.items, self.waiting = lightest(self.waiting, self.items, False), []
            shared = commonprefix([audit for _, audit in self.items.values()])
            self.settled.append(shared)
            self.items = {last: (cost, audit[len(shared):]) for last, (cost, audit) in self.items.items()}
        self.waiting.append((initial if initial in ("s", "u", "a") else "", fault))

    def repair(self) -> tuple:
        (cost, audit), = lightest(self.waiting, self.items, True).values()
        gaps = 0 if self.last is None else self.last - self.least + 1 - self.numbers
        return gaps, *self.faults[1:], self.illegal, cost, "".join([*self.settled, audit])


def _each(rows: DataFrame, columns: list[str], function: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """What ``function`` makes of each conversation's rows, which it gets one by one in order.

    ``rows`` are partitioned by conversation, and ``function`` sees their ``columns``
    behind the conversation's id. Its own rows have the given ``fields``, and the
    result has the id before them.
    """
    schema = StructType([rows.schema["conversation"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        made = ((key, *row) for key, own in groupby(passing, itemgetter(0)) for row in function(own))
        for some in batched(made, 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    ordered = rows.sortWithinPartitions("conversation", "turn", "role", "text")
    return map_batches(ordered.select("conversation", *columns), stream, schema)


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        filled(role).alias("role"), filled(text).alias("text"))


def find_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of each conversation.

    Returns ``conversation``; ``gaps`` (numbers missing between the least and the
    greatest turn); how many turns are ``blank``, ``duplicate`` (role and text as in
    an earlier turn) or ``truncated`` (no full stop, exclamation or question mark at
    the end), each counted under its first fault; ``illegal`` (neighbouring turns
    whose roles don't follow each other); ``cost`` and ``audit`` of the repair, the
    initials of its edits in order. Blank and duplicate turns must go. Of equally
    cheap repairs, that with the least audit counts.

    Turns go by number, NULL first, then by role and text; repeated rows are turns
    of their own. NULL roles and texts count as empty. Rows without a conversation
    id form the conversation NULL. Other columns are ignored. A conversation passes
    through its task turn by turn, and only the letters of its edits are kept, so
    one of any length can be repaired.
    """
    rows = _turns(turns, conversation, turn, role, text).repartition("conversation")
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) - 1
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", FAULTS.index("blank")).when(earlier > 0, FAULTS.index("duplicate"))
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), FAULTS.index("truncated")).otherwise(0).cast("int"))
    judged = rows.withColumn("fault", fault).withColumn("initial", F.left("role", F.lit(1)))

    def repair(own: Iterator[tuple]) -> Iterator[tuple]:
        conversation = _Conversation()
        for _, turn, initial, fault in own:
            conversation.add(turn, initial, fault)
        yield conversation.repair()

    return _each(judged, ["turn", "initial", "fault"], repair,
                 "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` turns that the edits of ``audit`` make of ``turns``."""
    given, position = iter(turns), 0
    left = len(audit) - audit.count("D")  # a conversation of odd length starts with a system turn, which is always a kept one
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(given)
        if edit != "D":
            yield role if edit == "K" else ("user", "assistant")[(position + left) % 2], text
            position += 1


def _with_audits(turns: DataFrame, repairs: DataFrame, *columns: str) -> DataFrame:
    """Turns partitioned by conversation, where a row with the ``audit`` sorts ahead of each conversation's turns."""
    audits = repairs.select("conversation", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                            F.lit(None).cast("string").alias("text"), "audit")
    return _turns(turns, *columns).withColumn("audit", F.lit(None).cast("string")).unionByName(audits).repartition("conversation")


def _repaired_stream(own: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    audit = next(own)[3]
    return repaired(((role, text) for _, role, text, _ in own), audit)


def apply_repairs(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """The repaired conversations, one row per turn: ``conversation, position`` (from 0), ``role, text``.

    ``repairs`` is what :func:`find_repairs` made of the same ``turns``.
    """
    def apply(own: Iterator[tuple]) -> Iterator[tuple]:
        return ((position, *given) for position, given in enumerate(_repaired_stream(own)))

    return _each(_with_audits(turns, repairs, conversation, turn, role, text), ["role", "text", "audit"], apply,
                 "position long, role string, text string")


def repaired_checksums(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """``conversation`` and the ``repaired_sha256`` of its repaired turns, as ``role:text`` joined by line feeds."""
    def checksum(own: Iterator[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for position, (role, text) in enumerate(_repaired_stream(own)):
            digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())
        yield digest.hexdigest(),

    return _each(_with_audits(turns, repairs, conversation, turn, role, text), ["role", "text", "audit"], checksum, "repaired_sha256 string")
