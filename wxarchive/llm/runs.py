"""Periodic runs: stretches of text that say the same words over and over.

A run is a stretch of at least :data:`SHORTEST` words that repeats its first q
words at least :data:`TIMES` times, where q is the smallest such number, and that
no neighbouring word continues. Words q apart are then equal: the text agrees with
itself along a diagonal of lag q, over the run's length less q.

Every run of lag q thus holds two equal k-grams q apart, for any k up to that
overlap. With k of at least q, the two are neighbouring occurrences. So it is
enough to index the k-grams, look from each occurrence to the next one, and extend
such pairs along their diagonal; k grows with the lags looked for. A table of how
far each lag is covered keeps a diagonal from being extended twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.tasks import map_batches

SHORTEST, TIMES = 24, 3

#: The least overlap that a run of any lag has with itself.
OVERLAP = min(max(SHORTEST, TIMES * q) - q for q in range(1, SHORTEST))

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers, equal for equal pairs."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def _to_next(grams: np.ndarray) -> np.ndarray:
    """How far it is from each k-gram to its next occurrence; 0 where there is none."""
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    lags = np.zeros(len(grams), np.int64)
    lags[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return lags


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays are equal."""
    at, step = 0, 64
    while at < len(a):
        differing = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(differing):
            return at + int(differing[0])
        at, step = at + step, 4 * step
    return len(a)


def find_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """All runs in a sequence of words as ``(start, length, period)``, by start and then period."""
    known: dict = {}
    text = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    found, covered, grams, size = [], {}, text, 1
    below, k = 0, OVERLAP  # lags over `below` and up to k are looked for with k-grams
    while len(text) >= max(SHORTEST, TIMES * (below + 1)):
        while size < k:
            step = min(size, k - size)
            grams, size = _numbered(grams[:-step], grams[step:]), size + step
        lags = _to_next(grams)
        if not lags.any():
            break  # without a repeated k-gram there is no longer one either
        for i in np.flatnonzero((lags > below) & (lags <= k) & (lags != np.append(0, lags[:-1]))).tolist():
            lag = int(lags[i])
            if i < covered.get(lag, 0):
                continue
            start = i - _agreeing(text[:i][::-1], text[lag:i + lag][::-1])
            covered[lag] = end = i + k + _agreeing(text[i + k:len(text) - lag], text[i + k + lag:])
            if end + lag - start >= max(SHORTEST, TIMES * lag):
                found.append((start, end + lag - start, lag))
        below, k = k, 2 * k
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence, runs: Sequence[tuple[int, int, int]]) -> list:
    """The words without repetitions: of each run only the first period stays, unless another run drops it."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else list(words)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's periodic runs, and its words without the repetitions.

    Returns ``doc_id, runs`` (array of ``start, length, period`` in words, by start
    and period) and ``collapsed`` (the words left, joined by spaces). Words are runs
    of characters other than ASCII white space. NULL and empty texts have no words.
    Repeated rows and NULL ids stay, other columns are ignored. Documents are
    handled one by one where they lie, so nothing is shuffled.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            runs = [find_runs(words) for words in texts]
            left = [b" ".join(collapsed(words, r)) for words, r in zip(texts, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[dict(zip(RUN.names, r)) for r in one] for one in runs], pa.list_(RUN)),
                 pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_batches(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), collapse,
                       f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line about each document's runs, from the result of :func:`collapse_runs`.

    Returns ``doc_id, n_runs``; ``start, length, period, exponent_milli`` of the run
    that repeats itself most often (of equal ones the first, then that with the
    shortest period; NULL without a run), where ``exponent_milli`` is 1000 times its
    length over its period, rounded down; and SHA-256 checksums ``runs_sha256`` of
    the list of runs (``start,length,period`` and a line feed each) and
    ``collapsed_sha256`` of the words left.
    """
    oftener = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    first = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    order = lambda a, b: F.signum(F.when(oftener(a, b) != 0, oftener(a, b)).otherwise(first(a, b))).cast("int")
    most = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", most.alias("most")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
