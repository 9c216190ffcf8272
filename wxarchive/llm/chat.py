"""Chat formatting: conversations as one training text each, with a loss mask.

A formatted conversation is a sequence of blocks, one per run of turns by the
same role::

    <|start|>role<|message|>first turn<|next|>second turn<|end|>

Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so a
control string in the data never reads as one of the template's, and undoing
both replacements gives back every turn exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.tasks import map_batches

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` with its control strings disarmed; NULL becomes the empty string."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    """The original of an escaped text."""
    return text.replace("<\\|", "<|").replace("\\\\", "\\")


def format_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One row per conversation: ``conversation, text, loss_mask, n_turns``.

    Turns are sorted by ``turn``, equal numbers by role and text, NULL first;
    adjacent turns of one role share a block. Repeated rows are turns of their
    own. NULL roles and texts count as empty, and rows without a conversation id
    form the conversation NULL. Other columns are ignored.

    ``loss_mask`` lists runs ``(chars, loss)`` that cover ``text`` from its start:
    the code points under loss are the texts of ``loss_roles`` and nothing else.
    """
    collected = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), escaped(F.col(role)).alias("role"), escaped(F.col(text)).alias("text")).alias("t"),
    ).groupBy("conversation").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    opens = lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])
    runs = collected.select(
        "conversation", "turns", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens).alias("first"))
    merged = lambda i, k: F.struct(
        F.get("turns", i)["role"].alias("role"),
        F.transform(F.slice("turns", i + 1, F.coalesce(F.get("first", k + 1), F.size("turns")) - i), lambda t: t["text"]).alias("texts"),
    )
    blocks = runs.select("conversation", F.size("turns").cast("long").alias("n_turns"), F.transform("first", merged).alias("blocks"))
    rendered = F.transform("blocks", lambda b: F.concat(
        F.lit(START), b["role"], F.lit(MESSAGE), F.array_join(b["texts"], NEXT), F.lit(END)))
    return blocks.select(
        "conversation",
        F.array_join(rendered, "").alias("text"),
        F.flatten(F.transform("blocks", lambda b: _mask(b, loss_roles))).alias("loss_mask"),
        "n_turns",
    )


def _mask(block: Column, loss_roles: Sequence[str]) -> Column:
    run = lambda chars, loss: F.struct(chars.cast("int").alias("chars"), loss.alias("loss"))
    learned = block["role"].isin([r.replace("\\", "\\\\").replace("<|", "<\\|") for r in loss_roles])
    last = F.size(block["texts"]) - 1
    head = F.array(run(F.length(block["role"]) + len(START + MESSAGE), F.lit(False)))
    texts = F.transform(block["texts"], lambda x, i: F.array(
        run(F.length(x), learned), run(F.when(i == last, len(END)).otherwise(len(NEXT)), F.lit(False))))
    return F.concat(head, F.flatten(texts))


def parse(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = []
    for block in text.split(END)[:-1]:
        role, _, body = block[len(START):].partition(MESSAGE)
        turns += [(unescaped(role), unescaped(x)) for x in body.split(NEXT)]
    return turns


def under_loss(text: str, mask) -> str:
    """What the loss mask covers, unescaped and joined."""
    at, found = 0, []
    for run in mask:
        if run["loss"]:
            found.append(unescaped(text[at:at + run["chars"]]))
        at += run["chars"]
    return "".join(found)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader gets back from formatted conversations.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, line feed, text, line
    feed of each turn), ``loss_chars, loss_sha256`` (of the text under the loss
    mask) and ``formatted_chars``. Comparing them with the source shows whether
    formatting lost or changed anything.
    """
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[], [], [], [], []]
            for text, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns, learned = parse(text), under_loss(text, mask)
                values = len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)
                for column, value in zip(found, values):
                    column.append(value)
            kinds = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, found, kinds)],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conversation"].dataType.simpleString()
    return map_batches(formatted.select("conversation", "text", "loss_mask"), read_back,
                       f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
