"""Find benchmark passages in documents: Wu-Manber search over words.

Patterns are all windows of 10 consecutive words of the benchmark items; an
item with fewer words is one pattern. Patterns of one length share a table of
shifts: for each block of up to 3 words, how far the search may move on before
a pattern can end. Most blocks occur in no pattern and skip 8 words at once.
Where the shift is 0, the patterns that end in that block are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import saved

WINDOW, BLOCK = 10, 3
#: Benchmark text, in bytes, whose tables one search holds in memory; more is searched in several rounds.
ROUND_BYTES = 8_000_000
#: Words of lower-cased UTF-8 text: digits, letters and all that is not ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

Words = tuple[bytes, ...]


def words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; none for null."""
    return WORD.findall((text or "").encode().lower())


class Patterns:
    """Search tables for the patterns of one length."""

    def __init__(self, length: int, items: dict[Words, set[str]]):
        self.length, self.items = length, items
        self.block = min(BLOCK, length)
        self.skip = length - self.block + 1
        self.shifts: dict[Words, int] = {}
        self.ending: dict[Words, list[Words]] = defaultdict(list)
        for pattern in items:
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), length - end)
            self.ending[pattern[-self.block :]].append(pattern)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, Words]]:
        """(first word, pattern) of every occurrence, in order."""
        shifts, block, skip, end = self.shifts, self.block, self.skip, self.length
        while end <= len(text):
            last = tuple(text[end - block : end])
            if shift := shifts.get(last, skip):
                end += shift
                continue
            for pattern in self.ending[last]:
                if tuple(text[end - self.length : end]) == pattern:
                    yield end - self.length, pattern
            end += 1


def compiled(items: list[tuple[str, str | None]]) -> list[Patterns]:
    by_length: dict[int, dict[Words, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        found = words(text)
        size = min(WINDOW, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            by_length[size][tuple(found[i : i + size])].add(item)
    return [Patterns(n, by_length[n]) for n in sorted(by_length)]


class Items:
    """Benchmark items (id, text); their search tables are built once in each Python worker."""

    def __init__(self, rows: list[tuple[str, str | None]]):
        self.rows = rows

    @cached_property
    def tables(self) -> list[Patterns]:
        return compiled(self.rows)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search the texts of docs for the passages of benchmark (item_id, text).

    Adds n_words, hits (disjoint spans of hit words: start, end) and items (ids of
    the items found, as sorted strings) to docs; columns of these names are
    replaced. Null texts have no words. An item without words is never found; a
    null item_id is named "". Repeated items and documents are handled alike.
    """
    docs = docs.drop("n_words", "hits", "items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast("array<struct<start:int,end:int>>"),
        "items": F.array().cast("array<string>"),
    })
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = 1 + size // ROUND_BYTES
    ids = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    for k in range(rounds):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).select(ids, "text")
        items = docs.sparkSession.sparkContext.broadcast(Items([tuple(row) for row in part.collect()]))
        docs = docs.mapInArrow(_searcher(items), docs.schema)
        if k + 1 < rounds:
            docs = saved(docs, "decontamination")
    return docs


def _searcher(items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = items.value.tables
        for batch in batches:
            counts, hits, names = [], [], []
            for text, old, before in zip(batch["text"], batch["hits"], batch["items"]):
                found = words(text.as_py())
                spans, named = [(x["start"], x["end"]) for x in old.as_py()], set(before.as_py())
                for table in tables:
                    for start, pattern in table.find(found):
                        spans.append((start, start + table.length))
                        named |= table.items[pattern]
                counts.append(len(found))
                hits.append([{"start": a, "end": b} for a, b in united(spans)])
                names.append(sorted(named))
            new = {"n_words": counts, "hits": hits, "items": names}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema]
            yield pa.record_batch(columns, schema=batch.schema)

    return search


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
