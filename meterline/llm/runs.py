"""Periodic runs: stretches of words that repeat themselves, such as looping output or pasted blocks.

Every run contains a Lyndon word (a word sequence smaller than all its own
suffixes) of its period's length that is the longest one starting there, in one
of the two orders of words. So a run is found by extending such roots:

1. Phase one of Baier's suffix sorter groups all suffixes by their longest
   Lyndon prefix. Its groups yield the Lyndon array directly; it runs once with
   the order of words and once with that order reversed.
2. A root is compared with what follows and what precedes it at the distance of
   its length. The longest common extensions to both sides give the run.

Each word of a run lies in a phrase of PHRASE words that recurs in the run, so
only the stretches of a text that recurring phrases cover are searched.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import as_bytes, hashes_between, prefix_sums, window_hashes, word_hashes

#: Words that a run has at least; it also spans its period twice.
SHORTEST = 12
PHRASE = SHORTEST // 2


def with_runs(docs: DataFrame) -> DataFrame:
    """Add n_words, runs and collapsed to docs (text); columns of these names are replaced.

    A run is a stretch of at least SHORTEST words and two periods in which words
    one period apart are identical and which no neighbouring word extends; its
    period is the smallest one. runs lists start (a word number from 0), length
    and period by start, then period. collapsed joins by one space the words
    that are in no run or in the first period of each run that holds them.

    Words lie between white space and are compared as they are. Null, empty and
    blank texts have no words and no runs. Each row is searched for itself, so
    repeated rows give equal results and no rows give none.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "runs": none, "collapsed": F.lit("").cast("string")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for i in range(batch.num_rows):
                data = as_bytes(batch["text"], i)
                words, runs = data.tobytes().split(), runs_of(word_hashes(data))
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
                texts.append(b" ".join(_collapsed(words, runs)).decode())
            new = {"n_words": counts, "runs": found, "collapsed": texts}
            yield pa.record_batch([pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema], schema=batch.schema)

    return docs.mapInArrow(search, docs.schema)


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of word hashes: rows of start, length and period, sorted by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    for start, end in _recurring(words):
        part = words[start:end]
        ranks = np.unique(part, return_inverse=True)[1]
        for order in (ranks, -ranks):
            found.append(_extended(part, lyndon_lengths(order)) + [start, 0, 0])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _recurring(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of SHORTEST words or more that phrases cover which recur in the same stretch."""
    phrases = window_hashes(words, PHRASE)
    at = np.arange(len(phrases))
    stretch = np.zeros(len(phrases), np.int64)
    for _ in range(2):  # a phrase that recurs in the text may not recur in its stretch
        if not len(at):
            return []
        order = np.lexsort((phrases[at], stretch))
        same = (np.diff(phrases[at][order]) == 0) & (np.diff(stretch[order]) == 0)
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at = at[again]
        stretch = np.cumsum(np.diff(at, prepend=0) > PHRASE)
    edges = np.flatnonzero(np.diff(stretch)) + 1
    bounds = [(int(part[0]), int(part[-1]) + PHRASE) for part in np.split(at, edges) if len(part)]
    return [b for b in bounds if b[1] - b[0] >= SHORTEST]


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """For every position the length of the longest Lyndon word that starts there, by grouping suffixes.

    Groups start as the suffixes with equal first words. They are processed from
    the highest down. Each member points to the nearest suffix before it in a
    lower group, whose Lyndon prefix is then followed by that of the member. So
    suffixes that the same number of members point to leave their group together
    for a new one just above it.
    """
    n = len(values)
    groups, group = np.unique(values, return_inverse=True)
    members = [part.tolist() for part in np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group, minlength=1))[:-1])]
    group = group.tolist()
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    length = [1] * n
    left = list(range(n + 1))  # leads from each place, counted from 1, to the nearest one before it that is unprocessed
    current = len(groups) - 1
    while current >= 0:
        here = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in here:
            left[i + 1] = i
        pointed: Counter[int] = Counter()
        for i in here:
            while left[i] != i:
                left[i] = i = left[left[i]]
            if i:
                pointed[i - 1] += 1
        moved: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        size = length[here[0]] if here else 0
        for j, times in pointed.items():
            moved[times, group[j]].append(j)
            length[j] += times * size
        for times, old in sorted(moved, reverse=True):
            new, next_up = len(members), above[old]
            members.append(moved[times, old])
            below.append(old)
            above.append(next_up)
            above[old] = below[next_up] = new
            for j in members[new]:
                group[j] = new
        current = below[current]
    return np.array(length, np.int64)


def _extended(words: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """The runs (start, length, period) that hold a root of the given length at its place."""
    total, n = prefix_sums(words), len(words)
    same = np.append(words, 0)
    i = np.arange(n)
    j = i + roots
    before = (i > 0) & (words[i - 1] == words[j - 1])
    i = np.flatnonzero(before | ((j < n) & (same[i] == same[j])))
    period = roots[i]
    j = i + period

    def common(room: np.ndarray, way: int) -> np.ndarray:
        """How many words after (way 1) or before (way -1) the places i and j are alike."""
        alike, step = np.zeros(len(i), np.int64), 1 << n.bit_length()
        while step := step >> 1:
            at = np.flatnonzero(alike + step <= room)
            shift = alike[at] if way > 0 else -alike[at] - step
            a, b = i[at] + shift, j[at] + shift
            alike[at] += step * (hashes_between(total, a, a + step) == hashes_between(total, b, b + step))
        return alike

    back = common(i, -1)
    length = back + period + common(n - j, 1)
    long = length >= np.maximum(SHORTEST, 2 * period)
    return np.stack([i - back, length, period], axis=1)[long]


def _collapsed(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
