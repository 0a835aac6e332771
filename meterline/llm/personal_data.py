"""Personal data in texts: fixed patterns, and further spans found by weak supervision, in Spark SQL functions only.

Four kinds follow fixed rules: email, ip, card and phone. Other sensitive spans
(national phone and identity numbers, account numbers, spelt-out addresses,
credentials) have no sure pattern, so for each candidate three kinds of
labelers vote: its shape (regular expressions), known words in it (gazetteer)
and cue words before it (context). Expectation-maximisation over the counts of
all vote patterns estimates how reliable the labelers are; the resulting
probabilities train a naive Bayes classifier over the span's traits, and the
spans it accepts are added.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import saved
from meterline.llm.weak_labels import posteriors

#: Kinds with fixed rules, in the order of the output. Where a match could start later in the same run
#: of characters, it is tied to the run's start (or the last match), which finds the same spans in linear time.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Candidates for the other kinds.
CANDIDATES = {
    "credential": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{24,}+=*",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}",
    "spelt_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]+ ?[\[(]dot[\])] ?[A-Za-z]{2,}",
}
#: Shapes that only real values have, cue words before a span, and known parts of one.
STRICT = r"^(?:[0-9a-fA-F]{32,}|(?:AKIA|ghp_|sk-|xox)[A-Za-z0-9_-]{12,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7})$"
CUES = r"(?i)\b(?:token|secret|password|passwd|key|auth|bearer|ssn|social security|phone|tel|call|fax|mobile|iban|account|mail|contact)\b[^A-Za-z0-9]{0,5}$"
KNOWN = r"(?i)(?:^(?:AKIA|ghp_|sk-|xox|eyJ)|^(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)[0-9]{2}|gmail|yahoo|outlook|hotmail|proton|icloud|555[ .-])"
MARK = "\x01"
MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def parted(text: Column, pattern: str) -> Column:
    """A text cut at its leftmost non-overlapping matches: text, match, text, ..., text."""
    return F.split(F.regexp_replace(F.translate(text, MARK, "\x02"), pattern, f"{MARK}$0{MARK}"), MARK)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The combination of each value of an array with all before it, in as many passes as the array's size has bits.

    Growing an array value by value would copy it each time, which takes
    quadratic time on texts with very many matches.
    """
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(steps, values, lambda sofar, step: F.transform(sofar, lambda x, i: F.when(i >= step, combine(x, F.get(sofar, i - step))).otherwise(x)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(parts: Column) -> Column:
    """The matches of a parted text: array of (start, end, value, before), in code points."""
    def spans(parts: Column, ends: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: F.struct(
            F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"), F.get(parts, i).alias("value"), F.right(F.get(parts, i - 1), F.lit(30)).alias("before")))

    def found(parts: Column) -> Column:
        lengths = F.transform(parts, F.char_length)
        ends = once(lengths, lambda lengths: running(lengths, lambda x, before: x + before))
        return F.when(F.size(parts) > 2, once(ends, lambda ends: spans(parts, ends))).otherwise(F.array().cast(MATCHES))

    return F.coalesce(once(parts, found), F.array().cast(MATCHES))


def apart(spans: Column, base: Column) -> Column:
    """The spans that overlap none of base: none before them ends later than they start, none after them starts before they end."""
    def free(rows: Column) -> Column:
        last = running(F.transform(rows, lambda r: F.when(r["fixed"], r["end"]).otherwise(0)), F.greatest)
        after = running(F.transform(F.reverse(rows), lambda r: F.when(r["fixed"], r["start"]).otherwise(2**31 - 1)), F.least)
        return once(F.arrays_zip(rows.alias("row"), last.alias("last"), F.reverse(after).alias("after")), lambda zipped: F.transform(
            F.filter(zipped, lambda z: ~z["row"]["fixed"] & (z["last"] <= z["row"]["start"]) & (z["after"] >= z["row"]["end"])),
            lambda z: F.struct(*(z["row"][c].alias(c) for c in ("start", "end", "value", "before")))))

    def marked(rows: Column, fixed: bool) -> Column:
        text = (lambda r, c: F.lit(None).cast("string")) if fixed else (lambda r, c: r[c])
        return F.transform(rows, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), F.lit(fixed).alias("fixed"), *(text(r, c).alias(c) for c in ("value", "before"))))

    ordered = F.array_sort(F.concat(marked(base, True), marked(spans, False)))
    return F.when((F.size(spans) > 0) & (F.size(base) > 0), once(ordered, free)).otherwise(spans)


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a fixed kind counts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in the whole texts of docs (doc_id, text).

    Returns doc_id, base (spans of the fixed kinds) and spans (all), arrays of
    kind, start and end in code points, by kind and then start. Null and empty
    texts have none. Added spans never overlap one of the fixed kinds. Repeated
    rows are searched each for itself; other columns are ignored.
    """
    text = F.col("text")
    worth = text.rlike(r"[0-9@]|[\[(]at[\])]")
    patterns = FIXED | {"other": "|".join(f"(?:{p})" for p in CANDIDATES.values())}
    parts = docs.select("doc_id", *(F.when(worth, parted(text, p)).alias(kind) for kind, p in patterns.items()))
    rows = saved(parts.select("doc_id", *(matches(F.col(kind)).alias(kind) for kind in patterns)), "matches")

    def fixed(kind: str) -> Column:
        spans = F.filter(kind, lambda s: valid(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    rows = rows.withColumn("base", F.concat(*map(fixed, FIXED)))
    rows = rows.withColumn("other", F.transform(apart(F.col("other"), F.col("base")), _traits))
    accepted = _classifier(rows.select(F.explode("other").alias("s")).select("s.*"))
    added = F.transform(F.filter("other", accepted), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", "base", F.concat("base", F.array_sort(added)).alias("spans"))


#: What the classifier knows of a span.
TRAITS = ("kind", "strict", "known", "cued", "length", "after")


def _traits(span: Column) -> Column:
    value = span["value"]
    kind = reduce(lambda rest, k: F.when(value.rlike(f"^(?:{CANDIDATES[k]})$"), k).otherwise(rest), reversed(CANDIDATES), F.lit("credential"))
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        value.rlike(STRICT).alias("strict"), value.rlike(KNOWN).alias("known"), span["before"].rlike(CUES).alias("cued"),
        F.least(F.length(value) / 8, F.lit(9)).cast("int").alias("length"), F.right(span["before"], F.lit(1)).alias("after"),
    )


def _classifier(candidates: DataFrame):
    """A test for spans: naive Bayes on their traits, trained on the labelers' estimated verdicts.

    Only counts reach the driver: one per combination of votes, and sums per value of each trait.
    """
    votes = ["strict", "known", "cued"]
    counts = {tuple(row[v] for v in votes): row["count"] for row in candidates.groupBy(*votes).count().orderBy(*votes).collect()}
    belief = posteriors(counts)
    likely = F.lit(0.0)
    for cast, p in belief.items():
        likely = F.when(reduce(Column.__and__, (F.col(v) == F.lit(x) for v, x in zip(votes, cast))), F.lit(p)).otherwise(likely)
    traits = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).cast("string").alias("value")) for t in TRAITS))).alias("t")
    sums = candidates.withColumn("p", likely).select("p", traits).groupBy("t.trait", "t.value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    rows = sums.orderBy("trait", "value").collect()
    total = sum(counts.values())
    yes = sum(n * belief[cast] for cast, n in counts.items())
    prior = log((yes + 1) / (total - yes + 1))
    weights = {(row["trait"], row["value"]): log((row["yes"] + 0.5) / (yes + 1)) - log((row["no"] + 0.5) / (total - yes + 1)) for row in rows}

    def accepted(span: Column) -> Column:
        score = F.lit(prior)
        for trait in TRAITS:
            known = {value: w for (t, value), w in weights.items() if t == trait and value is not None}
            if known:
                table = F.create_map(*(F.lit(x) for item in known.items() for x in item))
                score = score + F.coalesce(F.try_element_at(table, span[trait].cast("string")), F.lit(0.0))
        return score > 0

    return accepted


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
