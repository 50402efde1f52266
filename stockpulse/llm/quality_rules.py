"""Quality rules: learned threshold rules over text statistics, applied as one Spark expression.

Everything on the data path is built-in Spark functions. The rules are a decision list learned by sequential
covering: grow a conjunction of thresholds on labelled statistics, prune it on held-back rows, keep it if it is
precise, remove what it covers, repeat. The list becomes an ordered ``CASE WHEN`` over the statistics of a text.

Null and empty texts have no words and fail the length rule. Repeated rows are judged alike, row by row; extra
columns pass through untouched.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Statistics a learned rule may test: shares and means, so that a rule reads alike for short and long texts.
FEATURES = ("symbols_per_char", "marks_per_char", "capitals_per_char", "repeat_share", "same_next_share", "chars_per_word", "distinct_share")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _windows(words: Column) -> Column:
    """A 64-bit hash of every eight-word window, by doubling: pairs, pairs of pairs, pairs of those."""
    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(
            F.slice(h, F.lit(1), F.size(h) - step), lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    return joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more: the union of their eight-word spans."""
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    repeated = let(ordered, lambda s: F.filter(s, lambda e, j: F.coalesce(
        F.get(s, j - 1)["x"] == e["x"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["x"] == e["x"], F.lit(False))))
    starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
    return let(starts, lambda p: F.aggregate(
        F.transform(p, lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b))


def repeated_words(words: Column) -> Column:
    """Number of words in eight-word windows found at least twice in the array ``words``, the first included."""
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(_windows(words), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered_words(w))))


def statistics(text: Column) -> Column:
    """One struct of counts and shares for a text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def removed(pattern: str, t: Column) -> Column:
        return F.length(t) - F.length(F.regexp_replace(t, pattern, ""))

    def counts(t: Column, words: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            removed(r"[#*$%&|<>]", t).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            removed(r"[!?=_~^]+", t).alias("marks"),
            removed(r"\p{Lu}+", t).alias("capitals"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias("same_next"),
            F.size(F.array_distinct(words)).alias("distinct"),
        )

    def shares(s: Column) -> Column:
        chars, words = F.greatest(s["word_chars"], F.lit(1)), F.greatest(s["n_words"], F.lit(1))
        return F.struct(
            *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            (s["n_symbols"] / chars).alias("symbols_per_char"),
            (s["marks"] / chars).alias("marks_per_char"),
            (s["capitals"] / chars).alias("capitals_per_char"),
            (s["n_repeat_words"] / words).alias("repeat_share"),
            (s["same_next"] / words).alias("same_next_share"),
            (s["word_chars"] / words).alias("chars_per_word"),
            (s["distinct"] / words).alias("distinct_share"),
        )

    return let(text, lambda t: let(F.array_remove(F.split(t, SPACE), ""), lambda w: let(counts(t, w), shares)))


@dataclass(frozen=True)
class Test:
    """One threshold: the feature is at least (or at most) the value."""

    feature: str
    at_least: bool
    value: float

    def holds(self, row: dict) -> bool:
        return row[self.feature] >= self.value if self.at_least else row[self.feature] <= self.value

    def column(self, stats: Column) -> Column:
        return stats[self.feature] >= self.value if self.at_least else stats[self.feature] <= self.value


Rule = tuple[Test, ...]


def _covers(rule: Rule, rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(t.holds(r) for t in rule)]


def _counts(rows: list[dict]) -> tuple[int, int]:
    bad = sum(r["bad"] for r in rows)
    return bad, len(rows) - bad


def _gain(covered: list[dict], before: tuple[int, int]) -> float:
    bad, good = _counts(covered)
    if not bad:
        return -1.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(before[0] / sum(before)))


def _thresholds(rows: list[dict], feature: str, steps: int = 24) -> list[float]:
    values = sorted(r[feature] for r in rows)
    return sorted({round(values[i * (len(values) - 1) // steps], 4) for i in range(steps + 1)})


def _grow(rows: list[dict], max_tests: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_tests and 0 < _counts(rows)[0] < len(rows):
        before = _counts(rows)
        options = [Test(f, up, v) for f in FEATURES for v in _thresholds([r for r in rows if r["bad"]], f) for up in (True, False)]
        best = max(options, key=lambda t: _gain(_covers((t,), rows), before))
        if _gain(_covers((best,), rows), before) <= 1e-9:
            break
        rule, rows = (*rule, best), _covers((best,), rows)
    return rule


def _prune(rule: Rule, rows: list[dict]) -> Rule:
    """The prefix of the conjunction with the best (bad - good) / covered on held-back rows."""
    def worth(size: int) -> float:
        bad, good = _counts(_covers(rule[:size], rows))
        return (bad - good) / (bad + good) if bad + good else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def learn_rules(rows: list[dict], min_precision: float = 0.95, max_rules: int = 12, max_tests: int = 3) -> list[Rule]:
    """A decision list for rejecting texts from labelled statistics (``FEATURES`` and ``bad``, 0 or 1).

    Two of three rows grow rules and the third prunes them. Learning stops when a new rule would reject good rows
    too often, so an unlearnable or one-sided sample gives an empty list, which rejects nothing.
    """
    grow, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while len(rules) < max_rules and _counts(grow)[0] and _counts(grow)[1]:
        rule = _prune(_grow(grow, max_tests), held)
        bad, good = _counts(_covers(rule, grow + held))
        if not rule or bad < 3 or bad / (bad + good) < min_precision:
            break
        rules.append(rule)
        grow, held = ([r for r in part if not all(t.holds(r) for t in rule)] for part in (grow, held))
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = 5000) -> list[dict]:
    """Statistics of at most ``max_rows`` labelled documents, an even sample by the hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The bound keeps the sample small enough to broadcast and
    to learn from on the driver; the rules it gives are applied to every document. Rows that the fixed rules reject
    are left out, as learned rules only judge what those pass.
    """
    sample = (labels.filter("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "bad").limit(max_rows))
    stats = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "bad", statistics(F.col("text")).alias("s"))
    stats = stats.select("doc_id", "bad", "s", base_failed(F.col("s")).alias("failed"))
    rows = sorted(stats.collect(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, r["doc_id"]))
    return [r["s"].asDict() | {"bad": r["bad"]} for r in rows if not r["failed"]]


def base_failed(stats: Column) -> Column:
    """Too few words, or over 30 % of them in repeated eight-word windows."""
    return (stats["n_words"] < MIN_WORDS) | (stats["n_repeat_words"] * 100 > stats["n_words"] * MAX_REPEAT_PERCENT)


def verdict(stats: Column, rules: list[Rule]) -> Column:
    """True for texts to keep: the first rule that holds decides, and a text no rule describes stays."""
    branches = F.when(base_failed(stats), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for test in rule:
            holds = holds & test.column(stats)
        branches = branches.when(holds, F.lit(False))
    return branches.otherwise(F.lit(True))


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document: its id, word statistics, ``base_failed`` and ``kept``."""
    row = let(statistics(F.col("text")), lambda s: F.struct(
        *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(s).alias("base_failed"), verdict(s, rules).alias("kept")))
    return docs.select("doc_id", row.alias("r")).select("doc_id", "r.*")


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return docs.filter(let(statistics(F.col("text")), lambda s: verdict(s, rules)))
