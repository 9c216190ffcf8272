"""Periodic runs against comparing words at every distance."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from wxarchive.llm import runs


def _brute_force(words):
    """Longest stretches for every period, without those that a shorter period explains."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _made_up(rng):
    """Random words with repeated stretches, some nested and some cut short or broken by a word."""
    words = []
    while len(words) < rng.randrange(1, 500):
        unit = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklmnop", k=rng.randrange(1, 60))
        if rng.random() < 0.3:
            unit = unit[:5] * 6 + unit
        part = unit * rng.randrange(1, 6)
        words += part[:len(part) - rng.randrange(3)] + rng.choices("xyz", k=rng.randrange(2))
    return words


def test_runs_match_brute_force():
    rng = random.Random(8)
    texts = [_made_up(rng) for _ in range(300)] + [[], ["a"], ["a"] * 23, ["a"] * 24, list("ab" * 12), list("abcdefgh" * 3), list("abcdefghi" * 3)[:-1]]
    assert sum(len(runs.find_runs(words)) for words in texts) > 300
    for words in texts:
        assert runs.find_runs(words) == _brute_force(words)


def test_long_periods_of_recurring_words():
    """Every stretch of 16 words also recurs within the period, so that only longer stretches show it."""
    passage = [str(i) for i in range(200)]
    period = passage + ["x"] + passage + ["y"]
    assert runs.find_runs(["start", *period * 3, "x"]) == [(1, 3 * len(period), len(period))]


def test_documents(spark):
    looped = "one two " * 30 + "end"
    texts = [None, "", " \n", looped, "é a\t" * 40, "a b c", looped + " " + "x " * 24]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, looped, "clash"), (None, looped, "clash")]
    found = runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.count() == len(rows)
    assert {r.collapsed for r in found.where("doc_id = 3 or doc_id is null").collect()} == {"one two end"}
    for r in runs.summarize_runs(found).where("doc_id is not null").collect():
        words = (texts[r.doc_id] or "").encode().split()
        own = _brute_force(words)
        most = max(own, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2])) if own else (None,) * 3
        assert (r.n_runs, r.start, r.length, r.period) == (len(own), *most)
        assert r.exponent_milli == (1000 * most[1] // most[2] if own else None)
        dropped = {i for start, length, q in own for i in range(start + q, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.collapsed_sha256 == hashlib.sha256(left).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{q}\n" for a, b, q in own).encode()).hexdigest()
    assert runs.collapse_runs(found.limit(0).withColumn("text", found.collapsed)).count() == 0
