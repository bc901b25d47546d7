"""Passages that repeat one phrase over and over, found exactly and cut to their first round.

A run is a stretch of words that repeats with a period and that no neighbouring
word extends. Two occurrences of a passage are a maximal pair if the words to
their left differ and the words to their right differ. If a maximal pair is
closer than its passage is long, both occurrences together are exactly a run, so
none has to be extended.

All maximal pairs come from the intervals of suffixes with a common prefix, the
nodes of a text's suffix tree, visited bottom-up. Each interval keeps the places
of its passage in text order, each with the word to its left as its class. When
intervals are joined, the smaller ones are sorted into the largest, and only
places that become neighbours are compared: the period is the smallest one, so
the passage doesn't occur in between.

Runs have four rounds and six words at least, so their passages have five words or
more. Suffixes whose first four words occur once in the text are never sorted further.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scanfold.llm.shingles import chunks, text_bytes

ROUNDS = 4
MIN_WORDS = 6
_KNOWN = 4  # words that all sorted suffixes share with a neighbour, a power of two
_MIN_PASSAGE = 5
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULTS = {"runs": "array<struct<start: long, length: long, period: long>>", "strongest": "struct<start: long, length: long, period: long>", "collapsed": "string"}


def repeated_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``_KNOWN`` words with another one, in order, and whether each does with the one before it.

    Sorts by the first word, then by twice as many words each time, and leaves out suffixes whose place is settled.
    """
    n = len(words)
    rank = np.zeros(n + 1, np.int64)  # 0 is the end of the text
    active, slots, known = np.argsort(words, kind="stable"), np.arange(n), 1
    key, order, shared, joined = words[active], np.empty(n, np.int64), slots[:0], slots[:0] > 0
    while len(active):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[active] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        order[slots] = active
        tied = ~new | ~np.concatenate([new[1:], [True]])
        active, slots = active[tied], slots[tied]
        if known == _KNOWN:
            shared, joined = slots, ~new[tied]
        key = rank[active] * (n + 2) + rank[np.minimum(active + known, n)]
        by_key = np.argsort(key, kind="stable")
        active, key, known = active[by_key], key[by_key], 2 * known
    return order[shared], joined


def common_lengths(words: list[int], order: list[int], joined: list[bool]) -> list[int]:
    """How many words each suffix shares with the one before it; 0 where that is less than ``_KNOWN``.

    In text order each suffix shares at most one word less than the suffix one word earlier.
    """
    before = {here: there for there, here, tie in zip(order, order[1:], joined[1:]) if tie}
    found, last, common, n = {}, -2, 0, len(words)
    for here in sorted(before):
        there = before[here]
        common = max(common - 1, _KNOWN) if here == last + 1 else _KNOWN
        room = n - max(here, there)
        while common < room and words[here + common] == words[there + common]:
            common += 1
        found[here] = common
        last = here
    return [found.get(here, 0) for here in order]


class RunFinder:
    """Joins the intervals of one text and collects its runs as (start, length, period)."""

    def __init__(self, words: list[int]):
        self.words = words
        self.left = [-1, *words[:-1]]  # the word to the left of each place
        self.found: list[tuple[int, int, int]] = []

    def compare(self, first: int, second: int, common: int) -> None:
        period = second - first
        if (ROUNDS - 1) * period <= common >= MIN_WORDS - period and self.left[first] != self.left[second]:
            self.found.append((first, common + period, period))

    def join(self, parts: list[list[int]], common: int) -> list[int]:
        """The places of a passage of ``common`` words, from those of the longer passages that begin with it."""
        parts.sort(key=len)
        places = parts.pop()
        part_of = {place: i for i, part in enumerate(parts) for place in part}
        if 16 * len(part_of) > len(places):
            places = sorted([*places, *part_of])
        else:
            for place in part_of:
                insort(places, place)
        for place, part in part_of.items():
            at = bisect_left(places, place)
            if at and part_of.get(places[at - 1]) != part:
                self.compare(places[at - 1], place, common)
            if at + 1 < len(places) and places[at + 1] not in part_of:
                self.compare(place, places[at + 1], common)
        return places

    def runs(self) -> list[tuple[int, int, int]]:
        order, joined = repeated_suffixes(np.array(self.words, np.int64))
        order = order.tolist()
        open_intervals: list[tuple[int, list[list[int]]]] = []
        last: list[int] = []
        for place, common in zip([*order, -1], [*common_lengths(self.words, order, joined.tolist()), 0]):
            while open_intervals and open_intervals[-1][0] > common:
                length, parts = open_intervals.pop()
                last = self.join([*parts, last], length)
            if common >= _MIN_PASSAGE:
                if open_intervals and open_intervals[-1][0] == common:
                    open_intervals[-1][1].append(last)
                else:
                    open_intervals.append((common, [last]))
            last = [place]
        return self.found


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # a new word gets the next number
    return sorted(RunFinder([numbers[word] for word in words]).runs(), key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that only repeat a run's first round."""
    if runs:
        kept = bytearray(b"\1" * len(words))
        for start, length, period in runs:
            kept[start + period:start + length] = bytes(length - period)
        words = compress(words, kept)
    return b" ".join(words)


def collapse_runs(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add each text's runs and the text with every run cut to its first round.

    New columns: ``runs``, an array of ``start`` (word number), ``length`` and
    ``period`` in words, ordered by start, then period; ``strongest``, the run
    with most rounds, the earliest of equals, null without runs; ``collapsed``, the remaining words joined by single
    blanks. Words are separated by blanks, tabs and line breaks. Null and empty texts have no
    runs and an empty ``collapsed``. Columns of these names are replaced, all others pass through.
    """
    kept = docs.drop(*RESULTS)
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in RESULTS.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(text_bytes(batch[text])[1]):
                part = batch.slice(a, b - a)
                found, strongest, collapsed = [], [], []
                for value in part[text]:
                    words = value.as_buffer().to_pybytes().split() if value.is_valid else []
                    runs = find_runs(words)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    best = min(range(len(runs)), key=lambda i: (-Fraction(runs[i][1], runs[i][2]), i), default=None)
                    strongest.append(None if best is None else found[-1][best])
                    collapsed.append(collapse(words, runs))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                 names=schema.names)

    return kept.mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    line: Column = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(line, F.lit("\n"))).otherwise("")
    best = F.col("strongest")
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"), best.length.alias("length"), best.period.alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
