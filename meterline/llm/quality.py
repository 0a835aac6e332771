"""Quality classifier from weak labels: heuristic detectors, their estimated reliability, and a hashed linear scorer.

A text can be unfit for training in several ways (FAULTS): words decorated with
symbols, shouting, cells torn from tables, words repeated over and over,
insults. Three detectors look for each fault by different signs. Their votes over
all documents go through expectation-maximisation (weak_labels), fault by fault,
and the probability that a text has any fault trains a logistic regression over
the votes and hashed words and word shapes, which scores every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.weak_labels import posteriors
from meterline.llm.words import LOWER, as_bytes, bounds, sums_over

#: Documents, about, that the scorer is trained on, and flagged documents that
#: insults are learnt from; both picked by the hash of their id.
SAMPLE = 5000
#: Different words that must precede a word in flagged documents before it counts as an insult, and
#: the documents for which one more is needed, as edited copies of one document differ a little;
#: the times it must be more frequent in flagged documents than in others, and the insults kept.
LEAST_CONTEXTS, DOCUMENTS_PER_CONTEXT, LIFT, MOST_INSULTS = 4, 25, 20, 2000
FAULTS = ("decorated", "shouted", "torn", "stuttered", "insulting")
#: Detectors of each fault.
VIEWS = 3
FEATURES = 1 << 15
STEPS, RATE = 300, 1.0
#: Common English insults.
INSULTS = "bastard bitch clown cretin despicable disgusting dumbass fool garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag shithead slut stupid trash vermin worthless".split()

_TABLE = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
#: Kinds of characters: lower-case, upper-case and digits stand for their kind, others for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = _KIND[128:] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("9")
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*!@^~=<>{}[]|\\"))
_UPPER, _LETTER = _KIND == ord("A"), np.isin(_KIND, (ord("a"), ord("A")))


class Text:
    """The parts of a text that detectors and features share."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.starts, self.ends = bounds(data)
        self.n = len(self.starts)
        letters = LOWER[data]
        self.bare = sums_over(_TABLE[letters], *bounds(letters, _LETTER))  # words of letters alone
        self.keys = sums_over(_TABLE[letters], self.starts, self.ends)
        self.repeated = np.zeros(self.n, bool)
        self.repeated[1:] = self.keys[1:] == self.keys[:-1]


def votes(text: Text, insults: np.ndarray) -> list[bool]:
    """Which detectors fire; insults are sorted word hashes."""
    if not text.n:
        return [False] * (VIEWS * len(FAULTS))
    data, starts, ends, n = text.data, text.starts, text.ends, text.n
    symbol, upper, letter, bar = _SYMBOL[data], _UPPER[data], _LETTER[data], data == ord("|")
    symbols = _within(symbol, starts, ends)
    insults_found = text.bare[insults[np.searchsorted(insults, text.bare) % len(insults)] == text.bare]
    counts = np.bincount(np.unique(text.keys, return_inverse=True)[1])
    again = np.concatenate([[False] * 2, text.keys[2:] == text.keys[:-2]])[:n] | text.repeated
    return [bool(x) for x in (
        np.count_nonzero(symbols >= 2) > 0.1 * n, symbol.sum() > 0.03 * len(data), np.count_nonzero(symbol[starts] | symbol[ends - 1]) > 0.15 * n,
        n >= 5 and upper.sum() > 0.5 * letter.sum(), n >= 5 and np.count_nonzero(_within(upper, starts, ends) >= 2) > 0.5 * n, n >= 5 and np.count_nonzero(upper[starts] & upper[np.minimum(starts + 1, ends - 1)]) > 0.4 * n,
        np.count_nonzero((ends - starts == 1) & bar[starts]) > 0.1 * n, bar.sum() > 0.01 * len(data), np.count_nonzero(bar[starts]) > 0.08 * n,
        n >= 10 and text.repeated.sum() > 0.2 * n, n >= 10 and again.sum() > 0.25 * n, n >= 10 and counts.max() > 0.2 * n,
        len(insults_found) >= 2, len(insults_found) > 0.01 * n, len(np.unique(insults_found)) >= 2,
    )]


def _within(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marked bytes of each word."""
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return total[ends] - total[starts]


def features(text: Text) -> np.ndarray:
    """A hashed feature for every word and every word's shape: its first and last two characters by kind."""
    kinds = _KIND[text.data].astype(np.uint64)
    last, before = text.ends - 1, np.maximum(text.ends - 2, text.starts)
    shape = kinds[text.starts] | kinds[before] << np.uint64(8) | kinds[last] << np.uint64(16) | text.repeated.astype(np.uint64) << np.uint64(24)
    spread = (shape + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([text.bare >> np.uint64(49), spread >> np.uint64(49)]).astype(np.int64)


def known_insults(docs: DataFrame | None = None, flagged: DataFrame | None = None) -> np.ndarray:
    """Sorted hashes of the built-in insults and of words typical of flagged documents.

    flagged has doc_id and toxic (1 or 0; null is ignored). About SAMPLE of its documents are read.
    A word must follow several different words: in the copies of one flagged document, each
    ordinary word always follows the same one, however many copies there are.
    """
    listed = np.frombuffer(" ".join(INSULTS).encode(), np.uint8)
    known = sums_over(_TABLE[listed], *bounds(listed))
    if flagged is not None:
        flags = flagged.where("toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
        rate = SAMPLE / max(1, flags.count())
        sample = flags.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < rate)
        words = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(_distinct_words, "word long, before long, toxic long")
        toxic, all_docs = sample.agg(F.sum("toxic"), F.count("*")).first()
        counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"), F.count_distinct(F.when(F.col("toxic") == 1, F.col("before"))).alias("contexts"))
        often = F.col("contexts") * max(1, (all_docs or 0) - (toxic or 0)) > F.lit(LIFT * (toxic or 0)) * (F.col("n") - F.col("toxic"))
        rows = counts.where((F.col("contexts") >= LEAST_CONTEXTS + F.col("toxic") / DOCUMENTS_PER_CONTEXT) & often).orderBy(F.desc("toxic"), "word").limit(MOST_INSULTS).collect()
        known = np.concatenate([known, np.array([row["word"] for row in rows], np.int64).view(np.uint64)])
    return np.unique(known)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of a text once, with the word before its first occurrence (0 for none)."""
    for batch in batches:
        found, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for i in range(batch.num_rows):
            words = Text(as_bytes(batch["text"], i)).bare
            distinct, first = np.unique(words, return_index=True)
            found.append(distinct)
            before.append(np.concatenate([np.zeros(1, np.uint64), words])[first])
        toxic = np.repeat(np.asarray(batch["toxic"]), [len(x) for x in found[1:]])
        yield pa.record_batch([*(pa.array(np.concatenate(x).view(np.int64)) for x in (found, before)), pa.array(toxic)], ["word", "before", "toxic"])


def unfit(counts: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """The probability that a text has any fault, for each pattern of votes and its count."""
    fine = dict.fromkeys(counts, 1.0)
    for k in range(0, VIEWS * len(FAULTS), VIEWS):
        views: Counter[tuple[bool, ...]] = Counter()
        for cast, n in counts.items():
            views[cast[k : k + VIEWS]] += n
        belief = posteriors(views)
        fine = {cast: p * (1 - belief[cast[k : k + VIEWS]]) for cast, p in fine.items()}
    return {cast: 1 - p for cast, p in fine.items()}


def learned(docs: DataFrame, insults: np.ndarray) -> np.ndarray:
    """Weights of the scorer, for hashed features, votes and the intercept, trained on the texts of docs.

    The detectors' reliabilities come from all documents, the weights from about SAMPLE of them.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(Text(as_bytes(batch["text"], i)), insults) for i in range(batch.num_rows)]
            yield pa.record_batch([pa.array(found, pa.list_(pa.bool_()))], ["votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Text(as_bytes(batch["text"], i)) for i in range(batch.num_rows)]
            found = [votes(text, insults) for text in texts], [features(text).astype(np.int32) for text in texts]
            yield pa.record_batch([batch["doc_id"], pa.array(found[0], pa.list_(pa.bool_())), pa.array(found[1], pa.list_(pa.int32()))], ["doc_id", "votes", "keys"])

    counts = docs.select("text").mapInArrow(vote, "votes array<boolean>").groupBy("votes").count().collect()
    counts = {tuple(row["votes"]): row["count"] for row in sorted(counts, key=lambda row: row["votes"])}
    belief = unfit(counts)
    picked = docs.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < SAMPLE / max(1, sum(counts.values())))
    rows = picked.select("doc_id", "text").mapInArrow(describe, "doc_id long, votes array<boolean>, keys array<int>").toArrow().sort_by("doc_id")
    cast = rows["votes"].to_pylist()
    return fitted([np.asarray(keys.values) for keys in rows["keys"]], np.array(cast, float).reshape(-1, VIEWS * len(FAULTS)), np.array([belief[tuple(v)] for v in cast]))


def fitted(examples: list[np.ndarray], cast: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels, over the mean of a text's hashed features and its votes."""
    weights = np.zeros(FEATURES + VIEWS * len(FAULTS) + 1)
    kept = [i for i, keys in enumerate(examples) if len(keys)]
    if not kept:
        return weights
    sizes = np.array([len(examples[i]) for i in kept])
    cells, counts = np.unique(np.repeat(np.arange(len(kept)), sizes) * FEATURES + np.concatenate([examples[i] for i in kept]), return_counts=True)
    row, key = np.divmod(cells, FEATURES)
    value, wanted = counts / sizes[row], wanted[kept]
    dense = np.column_stack([cast[kept], np.ones(len(kept))])
    squares = np.full(len(weights), 1e-12)
    for _ in range(STEPS):
        scores = np.bincount(row, value * weights[key], len(kept)) + dense @ weights[FEATURES:]
        error = 1 / (1 + np.exp(-scores)) - wanted
        slope = np.concatenate([np.bincount(key, value * error[row], FEATURES), error @ dense]) / len(kept)
        squares += slope**2
        weights -= RATE * slope / np.sqrt(squares)
    return weights


def scored(docs: DataFrame, insults: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Add unfit, the probability that a text is unfit for training, to docs.

    Null and blank texts get 1.0. A column named unfit is replaced.
    """
    docs = docs.drop("unfit").withColumn("unfit", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                text = Text(as_bytes(batch["text"], i))
                keys = features(text)
                score = shared.value[keys].sum() / max(1, len(keys)) + np.append(votes(text, insults), 1.0) @ shared.value[FEATURES:]
                out.append(float(1 / (1 + np.exp(-score))) if text.n else 1.0)
            yield pa.record_batch([pa.array(out, pa.float64()) if f.name == "unfit" else batch[f.name] for f in batch.schema], schema=batch.schema)

    return docs.mapInArrow(score, docs.schema)


def classified(docs: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Train on docs (doc_id, text) and score them; see known_insults for flagged, and scored for the result."""
    insults = known_insults(docs, flagged)
    return scored(docs, insults, learned(docs, insults))
