"""Quality rules: text statistics and a learned decision list, all in Spark expressions.

Sequential covering learns from labelled documents: a rule is a conjunction of
thresholds that grows until it covers hardly any good document, is pruned on rows
held back, and then its rows are set aside for the next one. The outcome is
an ordered list that people can read and that Spark evaluates as one CASE expression.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.common import free_name

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: What rules may compare: shares and means that don't depend on a text's length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is then computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more; every occurrence counts."""

    def positions(windows: Column) -> Column:
        """Ascending starts of the windows that occur more than once."""
        pairs = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return let(pairs, lambda p: F.array_sort(F.transform(F.filter(p, lambda x, k: (
            F.coalesce(x["w"] == F.get(p, k - 1)["w"], F.lit(False)) | F.coalesce(x["w"] == F.get(p, k + 1)["w"], F.lit(False)))),
            lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
                           F.lit(0), lambda a, x: a + x)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
                              lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                   .otherwise(let(positions(w), covered)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text, as longs; a null text counts as empty.

    n_words; word_chars (code points in words); n_symbols (of ``#*$%&|<>``); n_dup_lines (lines with a word
    that equal an earlier line); n_repeat_words (words in five-word windows found more than once);
    n_marks (exclamation marks); n_capitals (upper-case letters). Columns of these names are replaced.
    """
    whole, words = F.coalesce(F.col(text), F.lit("")), free_name(docs.columns, "words")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern))
    split = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    found = {
        "n_words": F.size(words), "word_chars": F.char_length(whole) - count(r"[\x20\x09-\x0D]"), "n_symbols": count(f"[{SYMBOLS}]"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(F.col(words)), "n_marks": count("!"),
        "n_capitals": count(r"\p{Lu}"),
    }
    return docs.withColumn(words, split).withColumns({k: v.cast("long") for k, v in found.items()}).drop(words)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.try_divide(*FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def bits(flags) -> int:
    """Rows as the bits of one integer, which makes counting their intersections cheap."""
    return int("0" + "".join("1" if f else "0" for f in flags), 2)


def learn_rules(rows: list[dict], *, steps: int = 32, precision: float = 0.97, least: int = 8, longest: int = 4) -> list[tuple[Condition, ...]]:
    """An ordered list of conjunctions that find the bad ones of ``rows`` (features, and ``bad``).

    Every third row is held back for pruning. A rule stays if at least ``precision`` of the
    held-back rows that it covers are bad (with one good row added to be careful) and it covers ``least``
    bad rows. Without bad or good rows there are no rules.
    """
    if not rows:
        return []
    conditions = {}
    for name in FEATURES:
        values = sorted(r[name] for r in rows)
        for t in sorted({values[len(values) * k // steps] for k in range(steps)}):
            # Halfway to the next value, so that new rows near the known ones fall on their side.
            t = (t + next((v for v in values[bisect.bisect_right(values, t):]), t)) / 2
            over = bits(r[name] > t for r in rows)
            conditions[Condition(name, True, t)] = over
            conditions[Condition(name, False, t)] = ~over & ((1 << len(rows)) - 1)
    bad = bits(r["bad"] for r in rows)
    held = bits(i % 3 == 0 for i in range(len(rows)))
    good, left, rules = ~bad & ((1 << len(rows)) - 1), (1 << len(rows)) - 1, []

    def worth(covered: int, among: int) -> float:
        """Bad rows found, less those that good rows cost."""
        return (covered & bad & among).bit_count() - (covered & good & among).bit_count() / (1 - precision)

    while True:
        rule, covered, grow = [], left, left & ~held
        while len(rule) < longest and (covered & good & grow):
            share = lambda c: ((b := (c & bad & grow).bit_count()) + 0.1) ** 1.5 / (b + (c & good & grow).bit_count() + 1)
            best = max(conditions, key=lambda c: share(covered & conditions[c]))
            if share(covered & conditions[best]) <= share(covered):
                break
            rule.append(best)
            covered &= conditions[best]

        def cover(some: list[Condition]) -> int:
            out = left
            for c in some:
                out &= conditions[c]
            return out

        while len(rule) > 1 and (shorter := max(([c for c in rule if c != x] for x in rule), key=lambda r: worth(cover(r), held))):
            if worth(cover(shorter), held) < worth(cover(rule), held):
                break
            rule = shorter
        covered = cover(rule)
        hits, misses = (covered & bad & held).bit_count(), (covered & good & held).bit_count()
        if not rule or (covered & bad).bit_count() < least or hits < precision * (hits + misses) or misses and hits < precision * (hits + misses + 1):
            return rules
        rules.append(tuple(rule))
        left &= ~covered


def fit_rules(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", sample: int = 10_000) -> list[tuple[Condition, ...]]:
    """Learn rules from at most ``sample`` labelled documents that pass the fixed limits (``quality`` 0 is bad, 1 good; null is no label).

    The sample is fixed by a hash of the ids. A document with both labels counts as good.
    """
    labels = (labels.where(F.col(id_col).isNotNull() & F.col("quality").isin(0, 1)).groupBy(id_col).agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64(id_col)).limit(sample))
    # Labels are few by the limit above, so that the texts stay where they are.
    found = judge(docs.select(id_col, "text").join(F.broadcast(labels), id_col), [])
    found = found.select(F.col(id_col).alias("id"), *(F.try_divide(*f).alias(n) for n, f in FEATURES.items()),
                         (F.col("label") == 0).alias("bad"), "base_failed").dropDuplicates(["id"])
    return learn_rules([r.asDict() for r in sorted(found.collect()) if not r["base_failed"]])


def judge(docs: DataFrame, rules: list[tuple[Condition, ...]], *, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed``, ``rule`` (what rejected it, else null) and ``kept``.

    A text fails at once with fewer than ``least_words`` words or more than ``most_repeated`` per cent of
    its words in repeated windows. So empty and null texts are rejected. Columns of those names are replaced.
    """
    docs = text_statistics(docs)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = rule[0].column()
        for condition in rule[1:]:
            met &= condition.column()
        verdict = F.when(met, " and ".join(map(str, rule))).otherwise(verdict)
    docs = docs.withColumn("base_failed", failed)
    docs = docs.withColumn("rule", F.when(failed, "too short or repetitive").otherwise(verdict))
    return docs.withColumn("kept", F.col("rule").isNull())
