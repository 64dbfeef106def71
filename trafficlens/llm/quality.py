"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated without labels.

A document is good or bad, which isn't seen; each rule fires on a part of the bad documents and on a few good
ones. Expectation-maximisation estimates these rates from how often the rules vote together, and the posterior
probability that a document is good decides, instead of every rule having a veto.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.frames import stored

GAP = r"[\x20\x09-\x0D]+"
#: Each rule: what it measures, from where on it votes good and from where on bad; between them it abstains.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", "{} < 0.05", "{} > 0.1"),
    "symbol_share": ("n_symbols / word_chars", "{} < 0.01", "{} > 0.03"),
    "repeated_words": ("n_repeat_words / n_words", "{} < 0.02", "{} > 0.1"),
    "repeated_lines": ("n_dup_lines / n_lines", "{} = 0", "{} > 0.3"),
    "word_length": ("word_chars / n_words", "{} BETWEEN 3.5 AND 7", "{} < 2.5 OR {} > 10"),
}
#: What is assumed of bad documents' share, and of how often a rule fires on bad and on good ones, before any data.
BAD, FIRES_ON_BAD, FIRES_ON_GOOD = 0.1, 0.5, 0.02
#: The assumption's weight, as a part of the documents, so that tables of any size behave alike.
PRIOR_WEIGHT = 0.1
STEPS = 100


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words stand in a 5-word window that occurs more than once in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bound(hashes, lambda h: F.transform(F.slice(h, F.lit(1), F.size(h) - 4), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, 5)))))

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        same = lambda s, x, i: (x["gram"] == F.get(s, i)["gram"])
        twice = bound(placed, lambda s: F.transform(F.filter(s, lambda x, i: F.coalesce(same(s, x, i - 1), F.lit(False)) | F.coalesce(same(s, x, i + 1), F.lit(False))), lambda x: x["at"]))
        # Each repeated window covers five words, less where the next one begins.
        return bound(F.sort_array(twice), lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(5), F.coalesce(F.get(at, i + 1) - p, F.lit(5)))), F.lit(0), lambda a, b: a + b))

    none = lambda grams: F.size(F.array_distinct(grams)) == F.size(grams)
    return F.when(F.size(words) < 5, 0).otherwise(bound(windows, lambda g: F.when(none(g), 0).otherwise(covered(g))))


def signals(documents: DataFrame) -> DataFrame:
    """Add counts of the whole text to every document: words, characters, symbols, repeated lines and words.

    A null text has no words, and all counts are 0. Columns of these names that were there are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    counts = bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    line_counts = bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counted = documents.withColumn("_words", counts).withColumn("_lines", line_counts).withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
    named = {f"{name}": F.col(f"{of}.{name}") for of, names in (("_words", ("n_words", "word_chars", "n_repeat_words")), ("_lines", ("n_lines", "n_dup_lines"))) for name in names}
    return counted.withColumns(named).drop("_words", "_lines")


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad and 0 for an abstention, by rule."""
    say = lambda condition, measure: F.expr(condition.replace("{}", f"try_divide({measure.replace(' / ', ', ')})"))
    return {name: F.when(say(bad, measure), -1).when(say(good, measure), 1).otherwise(0) for name, (measure, good, bad) in RULES.items()}


def base_failed() -> Column:
    """Too few words, or more than a fifth of them repeated: no vote can save such a document."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """From the votes' patterns and counts: the share of bad documents, and each rule's rates on bad and good ones."""
    rules, total = len(RULES), sum(count for _, count in patterns)
    share, rates = BAD, [(FIRES_ON_BAD, FIRES_ON_GOOD)] * rules
    extra = PRIOR_WEIGHT * total
    for _ in range(STEPS if total else 0):
        beliefs = [(votes, count, 1 / (1 + math.exp(min(700, log_odds(votes, share, rates))))) for votes, count in patterns]
        bad = sum(count * belief for _, count, belief in beliefs)
        share, rates = (bad + extra * BAD) / (total + extra), [
            tuple(
                (sum(c * side(b) for v, c, b in beliefs if v[k] < 0) + extra * fires) / (sum(c * side(b) for v, c, b in beliefs if v[k]) + extra)
                for side, fires in ((lambda b: b, FIRES_ON_BAD), (lambda b: 1 - b, FIRES_ON_GOOD))
            )
            for k in range(rules)
        ]
    return share, rates


def log_odds(votes, share: float, rates: list[tuple[float, float]]):
    """Log odds that a document with these votes is good; works on numbers and on columns."""
    total = math.log((1 - share) / share)
    for vote, (on_bad, on_good) in zip(votes, rates):
        good, bad = math.log((1 - on_good) / (1 - on_bad)), math.log(on_good / on_bad)
        total = total + (F.when(vote > 0, good).when(vote < 0, bad).otherwise(0.0) if isinstance(vote, Column) else (0.0, good, bad)[vote])
    return total


def fit(counted: DataFrame) -> tuple[float, list[tuple[float, float]]]:
    """Estimate the rules' rates over all documents that pass the base rules.

    Only the counts of vote patterns, at most three to the number of rules, reach the driver.
    """
    passed = counted.where(~base_failed()).groupBy(*(v.alias(k) for k, v in votes().items())).count()
    return estimate([(tuple(row[k] for k in RULES), row["count"]) for row in passed.collect()])


def judge(counted: DataFrame, model: tuple[float, list[tuple[float, float]]]) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability that the document is good) and ``kept`` to counted documents."""
    odds = log_odds(list(votes().values()), *model)
    judged = counted.withColumn("base_failed", base_failed()).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judged_documents(documents: DataFrame) -> DataFrame:
    """doc_id, all counts, ``quality`` and the verdict for every document; the texts are read once."""
    counted = stored(signals(documents.select("doc_id", "text")).drop("text"))
    return judge(counted, fit(counted))
