"""Stretches of text that repeat the same few words over and over.

Words are appended to a catcher, which keeps the blocks of 1, 2, 4, 8, ... words that are
complete.  A block of L words watches the words that come 2L-1 to 4L-2 places after it:
when the last L words equal the block at a distance p, and the words before them stand
twice in a row with length p, a new square is caught.  Its suffix is compared on, word by
word as they come, until a word differs; squares with the same period that follow each
other are one run.  Every distance belongs to exactly one block length, and only two
blocks of each length watch a given word, so work grows with n log n.

Words that have arrived together are compared together, as arrays; appending them one by
one gives the same runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.word_arrays import BASE, hashed_texts

# A run has its period at least so many times, and at least so many words.
REPEATS = 4
LEAST_WORDS = 6
# Words appended to a catcher at once.
PORTION = 1 << 18

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _powers(first: int, base: int, n: int) -> np.ndarray:
    """``first`` times the powers 0 to ``n`` of a base, modulo 2 to the 64th."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = first
    return np.multiply.accumulate(out)


class SquareCatcher:
    """Finds runs in words that arrive in order, in portions of any size.

    ``repeats`` is the least number of times a run has its period, 3 or more.
    """

    def __init__(self, repeats: int = REPEATS):
        if repeats < 3:
            raise ValueError("a run repeats its period at least three times")
        self.repeats = repeats
        self.words = np.zeros(0, np.uint64)
        # Running sums of words times powers of a base: any stretch has a hash from two of them.
        self.sums = np.zeros(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)
        self.matched: list[int] = []  # for each block length, how many suffixes were compared
        self.runs: list[list[int]] = []  # [start, end, period]; those that end with the last word may go on

    def append(self, words: np.ndarray) -> None:
        """Take the next words, as 64-bit hashes."""
        before, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        powers = _powers(pow(BASE, before, 1 << 64), BASE, len(words))
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(words * powers[:-1], dtype=np.uint64)])
        self.inverse = np.concatenate([self.inverse[:-1], _powers(int(self.inverse[-1]), pow(BASE, -1, 1 << 64), len(words))])
        for run in self.runs:
            if run[1] == before:
                run[1] = self._agrees_until(before, run[2])
        length, level = 1, 0
        while self.repeats * (2 * length - 1) <= n:
            if level == len(self.matched):
                self.matched.append(0)
            self._catch(length, self.matched[level])
            self.matched[level] = n - length + 1
            length, level = 2 * length, level + 1

    def _stretch(self, start, length):
        """Hashes of the stretches of ``length`` words at ``start``."""
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def _catch(self, length: int, first: int) -> None:
        """Match all suffixes of ``length`` words from place ``first`` on with the two blocks that watch them."""
        n = len(self.words)
        suffixes = (self.sums[first + length:] - self.sums[first:n - length + 1]) * self.inverse[first:n - length + 1]
        squares = []
        for nearest in (2 * length - 1, 3 * length - 1):
            begin = max(first, nearest)  # the first place that a block of this distance watches
            if begin > n - length:
                continue
            block = (begin - nearest) // length
            starts = np.arange(block * length, n - length + 1 - nearest, length)
            watching = np.repeat(self._stretch(starts, length), length)
            offset = begin - nearest - block * length
            at = begin + np.flatnonzero(suffixes[begin - first:] == watching[offset:offset + n - length + 1 - begin])
            period = at - (at - nearest) // length * length
            whole = at >= 2 * period
            at, period = at[whole], period[whole]
            twice = self._stretch(at - period, period) == self._stretch(at - 2 * period, period)
            squares.append((at[twice], period[twice]))
        if squares:
            self._merge(*(np.concatenate(side) for side in zip(*squares, strict=True)), length)

    def _merge(self, at: np.ndarray, period: np.ndarray, length: int) -> None:
        """Turn squares that end at ``at`` into runs, leaving out those that a known run explains."""
        if self.runs and len(at):
            known = np.array(self.runs)
            # A run with a shorter period than all blocks of this length catch ...
            shorter = known[known[:, 2] < 2 * length - 1]
            new = ~_inside(shorter[:, 0], shorter[:, 1], at - 2 * period, at + length)
            # ... or one with the same period, told apart by adding a different large number for each period.
            apart = 2 * len(self.words)
            new &= ~_inside(known[:, 0] + apart * known[:, 2], known[:, 1] + apart * known[:, 2],
                            at - 2 * period + apart * period, at + length + apart * period)
            at, period = at[new], period[new]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        i = 0
        while i < len(at):
            p = int(period[i])
            end = self._agrees_until(int(at[i]), p)
            self.runs.append([self._agrees_from(int(at[i]) - p, p), end, p])
            same = int(np.searchsorted(period, p, "right"))
            i += int(np.searchsorted(at[i:same], end - length, "right")) or 1

    def _agrees_until(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word differs from the one a period earlier."""
        step = 32
        while at < len(self.words):
            new = self.words[at:at + step]
            differs = new != self.words[at - period:at - period + len(new)]
            if differs.any():
                return at + int(differs.argmax())
            at, step = at + len(new), 2 * step
        return at

    def _agrees_from(self, at: int, period: int) -> int:
        """The first place of the stretch before ``at`` whose words equal those a period later."""
        step = 32
        while at > 0:
            old = self.words[max(at - step, 0):at]
            differs = old != self.words[at - len(old) + period:at + period]
            if differs.any():
                return at - int(differs[::-1].argmax())
            at, step = at - len(old), 2 * step
        return at

    def found(self, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, by start, then period; periods are the smallest ones."""
        smallest: dict[tuple[int, int], int] = {}
        for start, end, period in self.runs:
            if end - start >= max(least_words, self.repeats * period):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in smallest.items())


def _inside(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which stretches from ``first`` to ``last`` lie inside one of the stretches from ``starts`` to ``ends``."""
    if not len(starts):
        return np.zeros(len(first), bool)
    order = np.argsort(starts)
    reach = np.maximum.accumulate(ends[order])
    place = np.searchsorted(starts[order], first, "right") - 1
    return (place >= 0) & (reach[place] >= last)


def runs_of(words: np.ndarray, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """The runs in the words of one text."""
    if len(words) < least_words:
        return []
    catcher = SquareCatcher(repeats)
    for start in range(0, len(words), PORTION):
        catcher.append(words[start:start + PORTION])
    return catcher.found(least_words)


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """The words of a text without those that a run holds after its first period."""
    words = text.split()  # bytes are split at blanks and the control characters tab to carriage return
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """The runs of every whole text of ``docs`` (doc_id, text), and the text without their repeats.

    A run is a stretch of words in which words ``period`` places apart are equal, with the
    smallest such period, that no neighbouring word extends; it is reported if it has at
    least ``least_words`` words and ``repeats`` periods.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (by start, then period) and ``collapsed``: the words
    that no run holds after its first period, joined by single blanks.

    A null text counts as empty: no words, no runs, an empty text.  Ids play no part in the
    search, so null or repeated ones are kept as they are; further columns are left out.
    Very long texts are read in portions, and memory grows with the longest text of a batch.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            runs, sizes, collapsed = [], [], []
            for first, hashes, offsets in hashed_texts(texts):
                for i in range(len(offsets) - 1):
                    found = runs_of(hashes[offsets[i]:offsets[i + 1]], repeats, least_words)
                    runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                    sizes.append(int(offsets[i + 1] - offsets[i]))
                    collapsed.append(_collapse(texts[first + i].as_py().encode(), found))
            found_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, found_type), pa.array(collapsed, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(find, RUNS)


def run_digests(found: DataFrame) -> DataFrame:
    """Runs in short: their number, the one with the greatest length per period, and digests.

    Among equal ones the run that starts first counts, then the one with the shorter period.
    ``runs_sha256`` is of a line ``start,length,period`` for each run, ``collapsed_sha256``
    of the collapsed text.  A text without runs has null for the single run's columns.
    """
    # Fractions are compared by cross products, which stay exact.
    best = F.expr("""aggregate(runs, cast(null AS struct<start:long,length:long,period:long>), (a, x) ->
                     CASE WHEN a IS NULL OR x.length * a.period > a.length * x.period THEN x ELSE a END)""")
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    *[F.col("best")[c].alias(c) for c in ("start", "length", "period")],
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
