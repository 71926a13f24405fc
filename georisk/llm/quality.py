"""Quality rules whose cutoffs come with a guarantee against losing good documents.

Every document gets a handful of signals (share of symbols, of repeated lines, ...).
A rule rejects documents whose signal lies above a cutoff. Cutoffs are not chosen by
taste: for each stratum (language) the documents labelled good serve as a holdout, and
a cutoff is admissible only if the exact binomial tail shows that it rejects at most
`max_false_rejection` of the good documents, with probability `confidence` over all
tests made at once (Bonferroni over strata, rules and cutoffs; the allowance is split
evenly over the rules, so that it bounds all of them together). The lowest admissible
cutoff is used. A stratum with too few labels proves nothing, and then only the plain
base rules apply to it.

Everything is built from Spark's own functions. The corpus is scanned once; what is
joined and counted afterwards are rows of a few numbers.

Defined results for unusual input: NULL or empty text has no words and fails the base
rules; a NULL stratum is a stratum of its own; NULL labels are ignored; repeated rows are
judged alike, one by one; without any label no cutoff is set; an empty table gives an
empty result. Only the named columns are used, whatever other columns are there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.llm.words import spaced, split_words, window_hashes, without
from georisk.workspace import stage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Signals that rules test, each 0 or more, higher meaning more suspect.
RULES = ("symbol_share", "shout_share", "repeat_share", "dup_line_share", "long_words")
# Candidate cutoffs of every rule, as powers of 2^(1/3) from 0.01 to 41: fixed in advance, so
# that the number of tests is known before any label is read.
N_CUTOFFS = 37


def cutoff(index: Column) -> Column:
    """The candidate cutoff with this index, 0 to N_CUTOFFS - 1."""
    return F.lit(0.01) * F.pow(F.lit(2.0), index / F.lit(3.0))


def text_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text, with the counts of its words, symbols and repeats.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are exact counts over the
    whole text; n_repeat_words counts words inside three-word windows that occur at least
    twice in the text. n_lines and n_shouts (exclamation marks) serve the rules."""
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = docs.withColumns({"_text": raw, "_spaced": spaced(raw)}).withColumn("_words", split_words(F.col("_spaced")))
    counted = lines.withColumns({
        "_lines": F.filter(F.split("_text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0),
        "_windows": window_hashes(F.col("_words"), 3),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(without(F.col("_spaced"), " ")).cast("long"),
        "n_symbols": (F.length("_text") - F.length(without(F.col("_text"), SYMBOLS))).cast("long"),
        "n_shouts": (F.length("_text") - F.length(without(F.col("_text"), "!"))).cast("long"),
    })
    # Only texts that repeat a window pay for sorting their windows by hash and place.
    placed = counted.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    return placed.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_repeated_words(F.col("_placed")), F.lit(0)).cast("long"),
    }).drop(text, "_text", "_spaced", "_words", "_lines", "_windows", "_placed")


def _repeated_words(placed: Column) -> Column:
    """Words covered by three-word windows that share their hash with a neighbour in `placed`."""
    repeated = F.filter(
        placed,
        lambda x, k: F.coalesce(F.get(placed, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(placed, k + 1)["h"] == x["h"], F.lit(False)),
    )
    # Windows are three words long: each adds the words that the one before it left uncovered.
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered")),
        lambda a, i: F.struct(i.alias("last"), (a["covered"] + F.least(F.lit(3), i - a["last"])).alias("covered")),
        lambda a: a["covered"],
    )


def rule_values() -> dict[str, Column]:
    """The tested signals as shares, from the counts of `text_signals`."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "shout_share": F.col("n_shouts") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)).cast("double"),
        "long_words": F.col("word_chars") / words,
    }


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 8, where it is exact to double precision."""
    z = n + F.lit(8.0)
    series = (z + 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series + 1 / (1260 * F.pow(z, F.lit(5.0))) - sum((F.log(n + float(i)) for i in range(1, 9)), F.lit(0.0))


def binomial_tail(x: Column, n: Column, p: float, terms: int = 1000) -> Column:
    """P(X <= x) for X ~ Binomial(n, p), where x < n p; 1 from there on.

    The largest `terms` terms are summed; the rest is bounded from above by a geometric
    series, so the result is never too small."""
    x, n = x.cast("double"), n.cast("double")
    log_pmf = _log_factorial(n) - _log_factorial(x) - _log_factorial(n - x) + x * math.log(p) + (n - x) * math.log1p(-p)
    ratio = lambda i: i * (1 - p) / ((n - i + 1) * p)
    summed = F.aggregate(
        F.sequence(F.lit(0), F.least(x, F.lit(float(terms))).cast("int")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda a, j: F.struct((a["term"] * ratio(x - j)).alias("term"), (a["total"] + a["term"]).alias("total")),
        lambda a: a["total"] + F.when(x > terms, a["term"] / (1 - ratio(x))).otherwise(0.0),
    )
    return F.when(x < n * p, F.least(F.lit(1.0), F.exp(log_pmf) * summed)).otherwise(1.0)


def controlled_cutoffs(
    signals: DataFrame, good: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """(stratum, rule, cutoff): the lowest admissible cutoff of every rule and stratum.

    `signals` has doc_id, stratum and one column per rule; `good` has the doc_id of every
    document labelled good. Rules without an admissible cutoff are absent."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES])
    held = signals.join(good, "doc_id", "left_semi").select("stratum", F.explode(pairs).alias("p"))
    # Number of cutoffs that lie below the value, and so would reject the document.
    below = F.when(F.col("p.value") > 0.01, F.least(F.lit(N_CUTOFFS), F.ceil(3 * F.log2(F.col("p.value") / 0.01)))).otherwise(0)
    counts = held.groupBy("stratum", F.col("p.rule").alias("rule"), below.cast("int").alias("below")).count()
    per_rule = counts.groupBy("stratum", "rule").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("below", "count")).alias("hits")
    )
    strata = counts.agg(F.greatest(F.count_distinct(F.coalesce("stratum", F.lit(""))), F.lit(1)).alias("strata"))
    tested = per_rule.crossJoin(F.broadcast(strata)).select(
        "stratum", "rule", "n", "strata", "hits", F.explode(F.sequence(F.lit(0), F.lit(N_CUTOFFS - 1))).alias("k")
    ).withColumn(
        "rejected", F.aggregate("hits", F.lit(0).cast("long"), lambda a, h: a + F.when(h["below"] > F.col("k"), h["count"]).otherwise(0))
    )
    allowed = max_false_rejection / len(RULES)
    proven = binomial_tail(F.col("rejected"), F.col("n"), allowed) <= (1 - confidence) / (len(RULES) * N_CUTOFFS * F.col("strata"))
    return tested.filter(proven).groupBy("stratum", "rule").agg(F.min(cutoff(F.col("k"))).alias("cutoff"))


def judge(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """One row per document: its counts, base_failed, the rules it broke, and kept.

    `docs` has doc_id, text and the stratum column; `labels` has doc_id and quality (1 good)."""
    signals = stage(
        text_signals(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")).withColumns(rule_values()),
        "text-signals",
    )
    good = labels.filter(F.col("quality") == 1).select("doc_id")
    # A row per stratum, written so that the planner knows how small it is.
    limits = stage(
        controlled_cutoffs(signals, good, max_false_rejection, confidence)
        .groupBy("stratum")
        .agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in RULES])
        .withColumnRenamed("stratum", "limit_stratum"),
        "quality-cutoffs",
    )
    broken = F.filter(
        F.array(*[F.when(F.col(r) > F.col(f"max_{r}"), F.lit(r)) for r in RULES]), lambda r: r.isNotNull()
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        signals.join(limits, F.col("stratum").eqNullSafe(F.col("limit_stratum")), "left")
        .withColumns({"base_failed": base_failed, "broken_rules": broken})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "broken_rules",
        )
    )
