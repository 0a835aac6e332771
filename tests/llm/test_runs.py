"""Periodic runs against a search over all periods, on texts made up here."""

import random

import numpy as np

from meterline.llm.runs import lyndon_lengths, with_runs


def made_up(seed=4, count=120):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "A a " * 30]
    for _ in range(count):
        letters = "abcdefghij"[: rng.choice([1, 2, 3, 10])]
        words = []
        while len(words) < rng.choice([5, 40, 150]):
            part = rng.choices(letters, k=rng.randrange(1, 25))
            words += part * rng.choice([1, 1, 2, 3, 9])
            words = words[: -rng.randrange(1, 5)] if len(words) > 9 else words
        texts.append("  ".join(words))
    return texts


def expected(words):
    """Every run, by trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        for i in range(period, n + 1):
            if i == n or words[i] != words[i - period]:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i - start), period)  # the smallest comes first
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_lyndon_lengths_end_at_the_next_smaller_suffix():
    rng = random.Random(3)
    for _ in range(300):
        values = rng.choices(range(rng.choice([1, 2, 3, 20])), k=rng.randrange(1, 40))
        want = [next((j for j in range(i + 1, len(values)) if values[j:] < values[i:]), len(values)) - i for i in range(len(values))]
        assert lyndon_lengths(np.array(values)).tolist() == want


def test_runs_equal_a_search_over_all_periods(spark):
    texts = made_up()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    seen = 0
    for r in with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect():
        words = (texts[r.doc_id] or "").split()
        runs = expected(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        seen += len(runs)
    assert seen > 100
    assert with_runs(spark.createDataFrame([], "text string")).count() == 0


def test_a_very_long_text(spark):
    unit = [f"w{i}" for i in range(40_000)]
    (row,) = with_runs(spark.createDataFrame([(" ".join(["start", *unit, *unit, *unit[:7], "end"]),)], "text string")).collect()
    assert [tuple(x) for x in row.runs] == [(1, 80_007, 40_000)] and row.collapsed == " ".join(["start", *unit, "end"])
