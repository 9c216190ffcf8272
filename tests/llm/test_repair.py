"""Conversation repair against trying all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from wxarchive.llm import repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def _cheapest(rows):
    """All edits of ``(initial, fault)`` rows, with up to one insertion before each row and two at the end."""
    inserts = [("", 0, ""), ("u", 3, "I"), ("a", 3, "I")]
    ending = inserts + [(x + y, 6, "II") for x, y in product("ua", repeat=2)]
    own = []
    for initial, fault in rows:
        late = 3 * (fault == 3)
        own.append([("", 4, "D")] + ([] if fault in (1, 2) else [(initial or "?", late, "K"), ("u", 3 + late, "R"), ("a", 3 + late, "R")]))
    choices = [part for edits in own for part in (inserts, edits)] + [ending]
    every = ((sum(c for _, c, _ in way), "".join(e for _, _, e in way)) for way in product(*choices)
             if re.fullmatch("(s?(ua)+)?", "".join(r for r, _, _ in way)))
    return min(every)


def test_agenda_finds_the_least_edits():
    rng = random.Random(1)
    for n in [0, 1, 2, 3, 3] * 12:
        rows = [(rng.choice(["s", "u", "a", "u", "a", ""]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)]
        assert list(repair.lightest(rows, {"": (0, "")}, True).values()) == [_cheapest(rows)], rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    some = [None, "", " \t", "Yes.", "No", "Why? ", "So!\n", "Yes."]
    made = [(c, rng.choice([None, *range(5)]), rng.choice(["system", "user", "assistant", "assistant", "user", None, "tool"]), rng.choice(some), "clash")
            for c in range(40) for _ in range(rng.randrange(1, 9))]
    return made + made[:5] + [(None, 0, "user", "Hm.", ""), (99, None, "user", "", "")] + [(98, i, "tool", f"{i}.", "") for i in range(700)]


def test_repairs_of_whole_conversations(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    repairs = repair.find_repairs(turns).cache()
    texts = {}
    for r in sorted(repair.apply_repairs(turns, repairs).collect(), key=lambda r: r.position):
        texts.setdefault(r.conversation, []).append((r.role, r.text))
    sums = dict(repair.repaired_checksums(turns, repairs).collect())
    found = {r.conversation: r for r in repairs.collect()}
    assert set(found) == {r[0] for r in rows} == set(sums)
    for key, r in found.items():
        own = sorted(((t, role or "", text or "") for c, t, role, text, _ in rows if c == key), key=lambda x: (x[0] is not None, x))
        kinds, seen = [], set()
        for _, role, text in own:
            fault = 1 if not text.strip() else 2 if (role, text) in seen else 3 * (text.strip()[-1] not in ".!?")
            seen.add((role, text))
            kinds.append((role[:1] if role[:1] in ("s", "u", "a") else "", fault))
        numbers = {t for t, _, _ in own if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated) == tuple(sum(f == k for _, f in kinds) for k in (1, 2, 3))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert [(r.cost, r.audit)] == list(repair.lightest(kinds, {"": (0, "")}, True).values())
        left = texts.get(key, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))
        assert sums[key] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
    assert repair.find_repairs(turns.limit(0)).count() == 0
