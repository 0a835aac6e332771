"""Language identification by rank order: a text's most frequent letter groups against those of each language.

The profile of a language, or of a text, lists its most frequent groups of one
to three characters, where every run of other characters counts as one blank.
The out-of-place distance adds up how far each group of the text is from its
place in the language's profile; the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.tables import join_narrow, saved

#: Groups in a profile.
PROFILE = 400
#: Labelled documents, about, that the profile of a language is learnt from.
SAMPLE = 3000
UNKNOWN = "und"

Profiles = dict[str, np.ndarray]


@lru_cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Groups of 1 to 3 characters of a text (21 bits each) and their counts, most frequent first."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    letter = _letters()[codes]
    kept = letter | np.concatenate([[True], letter[:-1]])  # the first of each run of others
    codes, letter = np.where(letter, codes, 0)[kept], letter[kept]
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = ((pairs[:-1] << np.uint64(21)) | codes[2:])[letter[1:-1]]
    groups, counts = np.unique(np.concatenate([codes[letter], pairs, triples]), return_counts=True)
    order = np.lexsort((groups, -counts))
    return groups[order], counts[order]


def learned_profiles(labelled: DataFrame, sample: int = SAMPLE) -> Profiles:
    """The profile of every language in labelled (text, lang), ignoring rows without text or lang.

    A language with more than `sample` rows is learnt from about so many, picked by the hash of their text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chance = F.xxhash64("text") / 2.0**64 + 0.5
    picked = join_narrow(labelled, saved(shares, "languages"), "lang").where(chance < F.col("share")).select("text", "lang")
    counts = picked.mapInArrow(_counted, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE)
    lists = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "letters")))["letters"].alias("letters"))
    return {row["lang"]: np.array(row["letters"], np.uint64) for row in lists.orderBy("lang").collect()}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            groups, counts = letter_groups(text.as_py())
            yield pa.record_batch([pa.repeat(lang, len(groups)), pa.array(groups.view(np.int64)), pa.array(counts)], ["lang", "letters", "n"])


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language of a text and 1 minus its distance as a share of the greatest possible."""
    groups = letter_groups(text)[0][:PROFILE]
    if not len(groups) or not profiles:
        return UNKNOWN, 0.0
    places = np.arange(len(groups))
    best = (2.0, UNKNOWN)
    for lang, profile in profiles.items():
        order = np.argsort(profile)
        at = order[np.minimum(np.searchsorted(profile, groups, sorter=order), len(profile) - 1)]
        out_of_place = np.where(profile[at] == groups, np.abs(at - places), PROFILE)
        best = min(best, (float(out_of_place.mean()) / PROFILE, lang))
    return best[1], 1 - best[0]


def identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score (0 to 1) to docs, from the whole text alone.

    A null text or one without a letter is "und" with score 0; equal distances
    go to the first language by name. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)})

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(text.as_py(), profiles) for text in batch["text"]]
            new = {"lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema]
            yield pa.record_batch(columns, schema=batch.schema)

    return docs.mapInArrow(identify, docs.schema)
