"""Removing passages that documents repeat from earlier documents.

Suffixes of the texts, taken word by word, are sorted in groups that share a prefix, as
the subtrees of a suffix tree: a node as deep as the window is a passage, its leaves are
the places where the passage stands, and every leaf outside the document with the
smallest id is a repeat.

Only suffixes around anchors are sorted.  An anchor is the prefix with the least hash
among those inside a window, so equal windows hold equal anchors; a prefix that stands
in one document only cannot belong to a repeat and is dropped first.  Prefixes are as
long as their group needs: where one has more places than a task should hold, it grows
to the full window.  Such a group is a single deep node, whose smallest id comes from an
ordinary grouped minimum, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.word_arrays import hashed_texts, window_hashes
from cohortforge.session import run_dir

WINDOW = 50
PREFIX = 25
# Windows under one prefix that are sorted in one task; prefixes with more places grow.
GROUP_PLACES = 4_000
# Windows at most in one piece of a run under a prefix that has grown to the whole window.
PIECE = 1_024
# Suffixes sorted at once.
BATCH_SUFFIXES = 40_000
NO_ID = 2 ** 63 - 1


def _anchors(prefixes: np.ndarray, n_windows: int, reach: int) -> np.ndarray:
    """For each window the place of its anchor: the least prefix hash inside it, leftmost first."""
    views = np.lib.stride_tricks.sliding_window_view(prefixes, reach)[:n_windows]
    return np.arange(n_windows) + views.argmin(axis=1)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end index of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])


def _signed(a: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(a).view(np.int64))


def _each_text(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, np.ndarray]]:
    for first, hashes, offsets in hashed_texts(batch.column(text)):
        for i in range(len(offsets) - 1):
            yield first + i, hashes[offsets[i]:offsets[i + 1]]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(prefix, id, row, windows) of the anchors of every text, with the number of windows each stands for.

    ``row`` tells texts with one id apart.
    """
    for batch in batches:
        ids, rows = batch.column("id").to_numpy(), batch.column("row").to_numpy()
        found, owner, windows = [], [], []
        for i, words in _each_text(batch, "text"):
            if len(words) >= WINDOW:
                prefixes = window_hashes(words, PREFIX)
                anchors, counts = np.unique(prefixes[_anchors(prefixes, len(words) - WINDOW + 1, WINDOW - PREFIX + 1)],
                                            return_counts=True)
                found.append(anchors)
                windows.append(counts)
                owner.append(np.full(len(anchors), i))
        if found:
            at = np.concatenate(owner)
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found)), pa.array(ids[at]), pa.array(rows[at]),
                                              pa.array(np.concatenate(windows).astype(np.int64))],
                                             ["prefix", "id", "row", "windows"])


def _cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows around shared anchors: (prefix, id, row, start, words, windows).

    ``words`` holds 32 bits of every word's hash, then 32 of every window's, which tell apart
    windows whose words happen to agree.  Where the prefix has grown to the whole window,
    ``windows`` holds the hashes of the run's windows instead, and ``prefix`` is a hash of them
    all, so copies of a passage bring equal rows.  Such runs are cut into pieces of equal length.
    """
    names = ["prefix", "id", "row", "start", "words", "windows"]
    for batch in batches:
        ids, rows = batch.column("id").to_numpy(), batch.column("row").to_numpy()
        shared, wide = batch.column("shared"), batch.column("wide")
        out: list[list] = [[], [], [], [], [], []]
        for i, words in _each_text(batch, "text"):
            prefixes = window_hashes(words, PREFIX)
            anchors = prefixes[_anchors(prefixes, len(words) - WINDOW + 1, WINDOW - PREFIX + 1)]
            narrow = np.isin(anchors, np.array(shared[i].as_py(), np.int64).view(np.uint64))
            grown = np.isin(anchors, np.array(wide[i].as_py(), np.int64).view(np.uint64))
            windows = window_hashes(words, WINDOW)
            short_words, short_windows = ((h >> np.uint64(32)).astype(np.uint32) for h in (words, windows))
            for start, end in zip(*_runs(anchors), strict=True):
                if narrow[start]:
                    out[0].append(anchors[start:start + 1])
                    out[3].append([start])
                    out[4].append(short_words[start:end + WINDOW - 1].tobytes() + short_windows[start:end].tobytes())
                    out[5].append(None)
                    out[1].append([ids[i]])
                    out[2].append([rows[i]])
                for at in range(start, end, PIECE) if grown[start] else ():
                    piece = windows[at:min(at + PIECE, end)]
                    out[0].append(window_hashes(piece, len(piece)))
                    out[3].append([at])
                    out[4].append(None)
                    out[5].append(piece.view(np.int64))
                    out[1].append([ids[i]])
                    out[2].append([rows[i]])
        if out[0]:
            yield pa.RecordBatch.from_arrays(
                [_signed(np.concatenate(out[0])), *[pa.array(np.concatenate(c).astype(np.int64)) for c in out[1:4]],
                 pa.array(out[4], pa.binary()), pa.array(out[5], pa.list_(pa.int64()))], names)


def _subtree(segments: pa.Table) -> pa.RecordBatch:
    """Sort the suffixes of some prefix groups and return the repeated stretches of windows."""
    ids, rows, starts = (segments.column(c).to_numpy() for c in ("id", "row", "start"))
    words = [np.frombuffer(w.as_py(), np.uint32) for w in segments.column("words")]
    counts = np.array([(len(w) - WINDOW + 1) // 2 for w in words])
    owner = np.repeat(np.arange(len(words)), counts)
    place = np.concatenate([np.arange(n) for n in counts]) + starts[owner]
    suffixes = np.empty((len(owner), WINDOW + 1), np.uint32)
    suffixes[:, :WINDOW] = np.concatenate(
        [np.lib.stride_tricks.sliding_window_view(w[:-n], WINDOW) for w, n in zip(words, counts, strict=True)])
    suffixes[:, WINDOW] = np.concatenate([w[-n:] for w, n in zip(words, counts, strict=True)])
    order = np.argsort(suffixes.view(f"V{4 * (WINDOW + 1)}").ravel(), kind="stable")
    ordered = suffixes[order]
    # Neighbours in order that agree on a whole window hang below one deep node.
    same = (ordered[1:] == ordered[:-1]).all(axis=1)
    nodes = np.concatenate([[0], np.flatnonzero(~same) + 1])
    first = np.minimum.reduceat(ids[owner[order]], nodes)
    repeated = np.empty(len(order), bool)
    repeated[order] = ids[owner[order]] > np.repeat(first, np.diff(np.append(nodes, len(order))))
    at = np.flatnonzero(repeated)
    if not len(at):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["row", "start", "end"])
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1
    begin, end = at[np.concatenate([[0], cut])], at[np.concatenate([cut - 1, [len(at) - 1]])]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[owner[begin]]), pa.array(place[begin]), pa.array(place[end] + WINDOW)], ["row", "start", "end"])


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work through rows in order of prefix, a few whole groups at a time."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("words").nbytes // 4 // 5
        if size >= BATCH_SUFFIXES:
            table = pa.Table.from_batches(held)
            prefix = table.column("prefix").to_numpy()
            whole = int(np.searchsorted(prefix, prefix[-1]))  # the last group may go on
            if whole:
                yield _subtree(table.slice(0, whole))
            held, size = table.slice(whole).to_batches(), 0
    if held and sum(map(len, held)):
        yield _subtree(pa.Table.from_batches(held))


def _drop_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            words = (text.as_py() or "").encode().split()  # splits bytes at exactly the blanks
            total = len(words)
            if found.is_valid:
                gone = np.zeros(total, bool)
                for x in found.as_py():
                    gone[x["start"]:x["end"]] = True
                words = [words[i] for i in np.flatnonzero(~gone)]
            n_words.append(total)
            n_removed.append(total - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept),
             pa.array([hashlib.sha256(k.encode()).hexdigest() for k in kept])],
            ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row_key().alias("row"))


def repeated_stretches(keyed: DataFrame) -> DataFrame:
    """(row, found): per document the word stretches that earlier documents hold too.

    ``row`` is the hash of id and text; ``found`` lists start and end of stretches, which may
    overlap.  Documents without a repeat have no row.

    Anchors are kept on shared storage, by column: ids and rows repeat and take little room there.
    """
    ident = F.coalesce("doc_id", F.lit(NO_ID)).alias("id")
    path = f"{run_dir(keyed.sparkSession, 'passages')}/anchors"
    (keyed.select(ident, "row", "text").mapInArrow(_find_anchors, "prefix long, id long, row long, windows long")
     .write.parquet(path))
    anchors = keyed.sparkSession.read.parquet(path)
    groups = (anchors.groupBy("prefix").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum("windows").alias("places"))
              .where("low < high").select("prefix", (F.col("places") > GROUP_PLACES).alias("wide")))
    per_row = (anchors.join(groups, "prefix").groupBy("row").agg(
        F.collect_set(F.when(~F.col("wide"), F.col("prefix"))).alias("shared"),
        F.collect_set(F.when(F.col("wide"), F.col("prefix"))).alias("wide")))

    def suffixes(shared: Column, wide: Column) -> DataFrame:
        wanted = per_row.select("row", shared.alias("shared"), wide.alias("wide")).where("size(shared) + size(wide) > 0")
        return keyed.join(wanted, "row").select(ident, "row", "text", "shared", "wide").mapInArrow(
            _cut_suffixes, "prefix long, id long, row long, start long, words binary, windows array<long>")

    none = F.array().cast("array<long>")
    trees = (suffixes(F.col("shared"), none).drop("windows").repartition("prefix").sortWithinPartitions("prefix")
             .mapInArrow(_sort_suffixes, "row long, start long, end long"))
    nodes = _common_stretches(suffixes(none, F.col("wide")))
    return trees.unionByName(nodes).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("found"))


def _common_stretches(grown: DataFrame) -> DataFrame:
    """(row, start, end) of the repeated stretches in runs whose windows are groups of their own.

    Equal runs are combined before they are shuffled, and the smallest id of each window is
    looked up once for all of them; a document then brings one row per run, not per window.
    """
    runs = grown.groupBy("prefix").agg(F.min("id").alias("id"), F.first("windows").alias("windows"))
    windows = runs.select("prefix", "id", F.posexplode("windows").alias("at", "window"))
    lowest = windows.groupBy("window").agg(F.min("id").alias("first"))
    firsts = (windows.join(lowest, "window").groupBy("prefix")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "first"))), lambda x: x["first"]).alias("firsts")))
    found = grown.select("prefix", "id", "row", "start").join(firsts, "prefix")
    # Neighbouring repeated windows are one stretch: it begins, and ends, where the next one is no repeat.
    found = (found.withColumn("begins", F.expr("""filter(sequence(0, size(firsts) - 1),
                 i -> firsts[i] < id AND (i = 0 OR get(firsts, i - 1) >= id))"""))
             .withColumn("ends", F.expr("""filter(sequence(0, size(firsts) - 1),
                 i -> firsts[i] < id AND (i = size(firsts) - 1 OR get(firsts, i + 1) >= id))""")))
    stretches = F.zip_with("begins", "ends", lambda b, e: F.struct(
        (F.col("start") + b).alias("start"), (F.col("start") + e + WINDOW).alias("end")))
    return found.select("row", F.explode(stretches).alias("x")).select("row", "x.start", "x.end")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop every word inside a 50-word window that also starts in a document with a smaller id.

    Windows are judged on the texts as given.  Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept`` (the words left, joined by one space) and ``kept_sha256``, one row per input row.
    Null texts have no words.  Repeated rows, and texts that share an id, are never earlier
    than each other; a missing id comes after all others.

    Texts are dealt out by row once: finding stretches and dropping them are parts of one
    query and read the same shuffled texts.
    """
    keyed = _keyed(docs)
    joined = keyed.join(repeated_stretches(keyed), "row", "left")
    return joined.select("doc_id", "text", "found").mapInArrow(
        _drop_stretches, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
