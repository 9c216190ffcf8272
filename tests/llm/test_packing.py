"""Packing into sequences: nothing lost, all limits kept, no padding."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxarchive.llm import packing, token_files

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _check(pieces, examples, masks, limits):
    """Pieces tile their examples and sequences, and every sequence keeps the limits."""
    by_example, by_sequence = {}, {}
    for p in pieces:
        by_example.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for name, ids in examples.items():
        own = sorted(by_example.pop(name, []), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == np.array(ids, "<u4").tobytes()
        assert all(p.example_tokens == len(ids) and len(p.ids) == 4 * p.length for p in own)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() if own else not ids
    assert not by_example
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(p.length for p in own)])
        assert [p.offset for p in own] == ends[:-1].tolist()
        assert ends[-1] == limits.tokens or ends[-1].bit_count() == 1
        assert ends[-1] <= limits.tokens and len(own) <= limits.segments
        assert sum(sum(masks[p.doc_id][p.start:p.start + p.length]) for p in own) <= limits.loss_tokens


def test_instructions_under_three_limits(spark):
    """Made-up examples whose answers bear loss, some longer than a sequence, many tiny."""
    rng, limits = random.Random(6), packing.Limits(100, 7, 40)
    examples = {i: [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 1, 2, 5, 30, 90, 700]))] for i in range(900)}
    masks = {i: [int(k >= len(ids) // 2) for k in range(len(ids))] for i, ids in examples.items()}
    rows = [(i, np.array(ids, "<u4").tobytes(), bytes(masks[i])) for i, ids in examples.items()]
    frame = spark.createDataFrame(rows, "doc_id long, ids binary, answers binary").repartition(2)
    pieces = packing.pack_examples(frame, loss="answers", limits=limits).collect()
    _check(pieces, examples, masks, limits)
    assert len({p.sequence_id for p in pieces}) < 1.15 * sum(map(sum, masks.values())) / limits.loss_tokens


def test_whole_texts_fill_their_sequences(spark):
    texts = ["", "one", "<|endoftext|>", "word " * 9000, *("some words of text " * k for k in range(1, 200))]
    tokenizer = Tokenizer.from_file(DEFINITION)
    examples = {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_texts(frame, DEFINITION, end_id=1).collect()
    _check(pieces, examples, {i: [1] * len(ids) for i, ids in examples.items()}, packing.Limits())
    full = {p.sequence_id for p in pieces if p.offset + p.length == 2048}
    assert len(full) >= 0.95 * sum(map(len, examples.values())) / 2048
    odd = spark.createDataFrame([(None, None), (None, ""), (3, "a"), (3, "a")], "doc_id long, text string")
    assert sorted((p.doc_id or 0, p.length) for p in packing.pack_texts(odd, DEFINITION, end_id=1).collect()) == [(0, 1), (0, 1), (3, 2), (3, 2)]
    assert packing.pack_texts(odd.where(F.lit(False)), DEFINITION, end_id=1).count() == 0


def test_tokens_added_to_the_vocabulary():
    """The tokenizer's own end-of-text string, at either end, in the middle and doubled."""
    end = "<|endoftext|>"
    texts = [end, f"{end}bar", f"foo{end}", f"foo {end} bar", f"foo  {end}{end}\n bar", "<|endoftext|", f"<{end}>", "a" + end * 3, "plain"]
    with open(DEFINITION, encoding="utf-8") as file:
        got = list(token_files.encoded(file.read(), texts, 2))
    tokenizer = Tokenizer.from_file(DEFINITION)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
