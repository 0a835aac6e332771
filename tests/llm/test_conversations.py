"""Conversation repair against a search over all edits, on small conversations made up here."""

import random
from collections import defaultdict
from functools import lru_cache

import pytest

from meterline.llm import conversations
from meterline.llm.conversations import repaired

WHITE = " \t\n\x0b\x0c\r"


def made_up(seed=1, count=150):
    """Rows (conv_id, turn, role, text) with every kind of fault, ties and nulls."""
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Hi.", "Yes!", "Why?\n", "cut", "cut off, ", "", " \t", None, "é.", "A."]) if rng.random() < 0.6 else f"Text {rng.random()}."
            rows += [(conv, None if rng.random() < 0.05 else turn + turn // 3, role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def expected(rows):
    """Faults and the least of the cheapest repairs, by trying every edit."""
    rows = [(turn, role or ("" if role == "" else " "), " " if text is None else text) for _, turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {t for t, _, _ in rows if t is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    fits = lambda before, new: (before + new) in ("^s", "^u", "su", "ua", "au")

    @lru_cache(None)
    def best(i, before):
        """(cost, audit, turns) from row i on."""
        found = [(0, "", ())] if i == len(rows) and before in "^a" else []
        for inserted in (False, True):
            last, cost, audit, turns = before, 0, "", ()
            if inserted:
                last = "a" if before == "u" else "u"
                cost, audit, turns = 5, "I", (("user" if last == "u" else "assistant", ""),)
                if i == len(rows) and last == "a":
                    found.append((cost, audit, turns))
            if i == len(rows):
                continue
            _, role, text = rows[i]
            more = [(2, "D", last, ())]
            if faults[i] in ("", "truncated"):
                late = 5 * (faults[i] == "truncated")
                more += [(late, "K", role[0], ((role, text),))] if role and fits(last, role[0]) else []
                more += [(1 + late, "R", new[0], ((new, text),)) for new in ("user", "assistant") if fits(last, new[0])]
            for c, a, after, t in more:
                rest = best(i + 1, after)
                found.append((cost + c + rest[0], audit + a + rest[1], turns + t + rest[2]))
        return min(found, default=(10**6, "", ()))

    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best(0, "^"))


@pytest.mark.parametrize("segment", [4096, 2])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rows = made_up()
    by_conv = defaultdict(list)
    for row in rows:
        by_conv[row[0]].append(row)
    got = repaired(spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string").repartition(3))
    turns = defaultdict(list)
    for r in got.turns.orderBy("place", "part").collect():
        turns[r.conv_id].append((r.role, r.text))
    summary = {r.conv_id: r for r in got.summary.collect()}
    assert len(summary) == len(by_conv)
    for conv, group in by_conv.items():
        r = summary[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, tuple(turns[conv])) == expected(group)


def test_a_long_conversation_keeps_its_order(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(9001)] + [(None, 1, "user", "Hi.")]
    got = repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    (row,) = got.summary.collect()
    assert (row.conv_id, row.cost, row.audit) == (1, 2, "K" * 9000 + "D")
    assert [r.text for r in got.turns.orderBy("place", "part").collect()] == [f"Turn {t}." for t in range(9000)]


def test_no_rows_give_no_conversations(spark):
    got = repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert got.summary.count() == 0 and got.turns.count() == 0
