"""Rule-based quality filter: text measures and a short-circuit cascade of rules.

Everything here is a Spark expression; nothing leaves the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.text import SPACE, words
from wxarchive.plans.workspace import saved

#: Words in the windows that :func:`measures` compares for repetition.
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A named reason to reject a document.

    ``rejects`` is a boolean column over the text and its measures. ``prepare`` adds
    measures that only this rule looks at, so that they are taken when its turn comes.
    """

    name: str
    rejects: Column
    prepare: Callable[[DataFrame], DataFrame] = lambda docs: docs


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :data:`MEASURES` (all long) to ``docs``.

    - ``n_words``: runs of characters other than ASCII white space
    - ``word_chars``: code points in words
    - ``n_symbols``: characters out of ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside a window of 8 words that occurs at least
      twice in the text, the first occurrence included

    A NULL or empty text measures 0 everywhere. Columns of ``docs`` with the
    names of measures are replaced. Windows are compared by 64-bit hash inside
    the row, so a text of n words costs n log n at most and nothing is shuffled.
    """
    return _with_repeats(_counted(docs, text))


def _counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all measures but the repeated words, and with its ``_words``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    split = docs.select(*kept, _in_place(words(F.col(text))).alias("_words"), lines.alias("_lines"),
                        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).alias("_symbols"))
    return split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "_words",
    )


def _with_repeats(counted: DataFrame) -> DataFrame:
    """Replace the ``_words`` of :func:`_counted` with ``n_repeat_words``."""
    base = [F.col(f"`{c}`") for c in counted.columns if c != "_words"]
    last = F.size("_words") - WINDOW
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    hashed = counted.select(
        *base,
        F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>")).alias("_hashes"),
    )
    ranked = F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.select(*base, F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), ranked).alias("_ranked"))
    twice = lambda x, j: (x["h"] == F.get("_ranked", j - 1)["h"]) | (x["h"] == F.get("_ranked", j + 1)["h"])
    starts = F.sort_array(F.transform(F.filter("_ranked", lambda x, j: F.coalesce(twice(x, j), F.lit(False))), lambda x: x["i"]))
    found = sorted_.select(*base, starts.alias("_starts"))
    covered = F.transform("_starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - s, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    return found.select(*base, _in_place(repeated).alias("n_repeat_words"))


def _in_place(column: Column) -> Column:
    """``column``, computed in this step only.

    The partition id, which always holds, keeps a later filter above the step. Spark would
    otherwise copy the steps into the filter, each as often as the next one mentions it.
    """
    return F.when(F.spark_partition_id() >= 0, column)


def base_rules() -> list[Rule]:
    """Under 20 words, or more than 30% of the words in repeated windows."""
    return [
        Rule("few words", F.col("n_words") < 20),
        Rule("repeated words", 100 * F.col("n_repeat_words") > 30 * F.col("n_words"), _with_repeats),
    ]


def _count(pattern: str) -> Column:
    """Characters of the text that match a class, given the class of all others."""
    return F.length(F.regexp_replace(F.coalesce("text", F.lit("")), pattern, ""))


def standard_rules() -> list[Rule]:
    """Rules for prose in any language with letter case or without."""
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    return [
        Rule("symbols", 100 * F.col("n_symbols") > 20 * F.col("n_words")),
        Rule("word length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        Rule("repeated lines", 100 * F.col("n_dup_lines") > 30 * lines),
        Rule("capitals", 2 * _count(r"[^\p{Lu}]+") > _count(r"[^\p{L}]+")),
    ]


def timed_rejections(sample: DataFrame, rejects: Column) -> tuple[float, int]:
    """Seconds it takes to apply a rule to the sample, and how many documents it rejects."""
    began = time.monotonic()
    rejected = sample.agg(F.count_if(rejects & F.col("text").isNotNull())).first()[0]
    return time.monotonic() - began, rejected


def order_rules(sample: DataFrame, rules: Sequence[Rule], measure: Callable[[DataFrame, Column], tuple[float, int]] = timed_rejections) -> list[Rule]:
    """``rules`` sorted by rejections per unit of cost, the best first.

    ``sample`` holds measured documents, and ``measure`` gives a rule's cost over
    them, its own measures included, and what it rejects. The cost of reading them
    is taken off. The order decides how soon the cascade can stop, never what it rejects.
    """
    measure(sample, F.lit(False))
    reading = measure(sample, F.lit(False))[0]
    value = {}
    for rule in rules:
        cost, rejected = measure(rule.prepare(sample), rule.rejects)
        value[rule.name] = rejected / max(cost - reading, 1e-3)
    return sorted(rules, key=lambda rule: -value[rule.name])


def cascade(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejected_by``: the first of ``rules`` that rejects a document, NULL if none does.

    The rules after the first hit are not evaluated.
    """
    first = F.lit(None).cast("string")
    for rule in reversed(rules):
        first = F.when(rule.rejects, F.lit(rule.name)).otherwise(first)
    return measured.withColumn("rejected_by", first)


def _some(docs: DataFrame) -> DataFrame:
    """About 4,000 texts, on which rules are timed."""
    return docs.select("text").sample(fraction=min(1.0, 4000 / max(1, docs.count())), seed=5)


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every document and decide whether to keep it.

    Adds the columns of :data:`MEASURES`, ``base_failed`` (some rule of
    :func:`base_rules` rejects it), ``rejected_by`` (the rule that
    rejected it, if any) and ``kept``. NULL and empty texts fail the base rules.
    """
    named = docs if text == "text" else docs.withColumn("text", F.col(text))
    rules = order_rules(saved(measures(_some(named)), "rule-measures"), standard_rules())
    few, repeated = base_rules()
    measured = measures(named).withColumn("base_failed", few.rejects | repeated.rejects)
    return cascade(measured, [Rule("base", F.col("base_failed")), *rules]).withColumn("kept", F.col("rejected_by").isNull())


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with the columns of ``docs`` alone.

    A document leaves at the first rule that rejects it. The base rules take their
    place in the order like all others, so repeated words, the dearest measure, are
    looked for only in documents that the rules before have let through.
    """
    left = _counted(docs)
    for rule in order_rules(saved(_counted(_some(docs)), "rule-counts"), [*base_rules(), *standard_rules()]):
        left = rule.prepare(left).where(~rule.rejects)
    return left.select([F.col(f"`{c}`") for c in docs.columns])
