"""Mixing sources so that small ones are heard, without repeating them too often.

Every source gets a weight: its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as they come). The exponent is bisected until the most repeated
source reaches the allowed number of passes, or until the weights reach a target entropy.
The weights are then turned into documents. A source is read in passes, each a new
permutation of its documents in blocks; the last pass stops at the block that spends the
source's budget. Which block a document is in follows from its id, so no document has to
move: only sums per source and block are shuffled, whatever share one source holds.

By default the budget is the least that uses every document at least once. With a smaller
one, the plan leaves out what the weights leave no room for; a larger one never repeats a
source more than the allowed number of passes, even if tokens of the budget are left.
A target entropy without a budget uses every document and knows no limit of passes. Budgets
are met to within one block, a 4096th of a source or one document.

Defined results for unusual input: NULL and empty texts have 1 token, so they stay; a NULL
source is a source; repeated rows go through the same passes; a single source is passed
once; an empty table gives an empty result; columns named like a result are replaced. `place`
orders the whole mix such that every stretch of it holds the sources in their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.workspace import stage

BLOCKS = 4096
SECTIONS = 16  # exponents tried at once: each step narrows the range as four halvings do
STEPS = 6


def text_tokens(text: Column) -> Column:
    """A quick estimate: a token for every four bytes."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def fitted_exponent(
    sizes: DataFrame, max_passes: float, target_entropy: float | None = None, budget: float | None = None
) -> float:
    """The lowest exponent whose weights keep to `max_passes`, or reach down to `target_entropy` nats.

    `sizes` has one row per source with its `tokens`. Both measures fall or rise steadily
    with the exponent. Only numbers per tried exponent reach the driver, not the sources."""
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        powers = sizes.select("tokens", F.explode(F.array(*map(F.lit, tried))).alias("a"))
        power = F.pow(F.col("tokens").cast("double"), F.col("a"))
        # ln w = a ln t - ln Z, so the entropy is ln Z - a E[ln t].
        entropy = F.log(F.sum(power)) - F.max("a") * F.sum(power * F.log("tokens")) / F.sum(power)
        density = power / F.col("tokens")
        # The least repeated source is passed once, unless a budget says how often all are.
        spent = F.least(F.lit(float(budget)), max_passes * F.sum("tokens")) / F.sum(power) if budget else 1 / F.min(density)
        passes = F.round(F.max(density) * spent, 9)
        rows = powers.groupBy("a").agg(entropy.alias("entropy"), passes.alias("passes")).collect()
        keeps = lambda r: r.passes <= max_passes if target_entropy is None else r.entropy <= target_entropy
        good = [r.a for r in rows if keeps(r)]
        high = min(good, default=1.0)
        low = max([r.a for r in rows if r.a < high], default=0.0)
    return high


def plan(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    max_passes: float = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
) -> DataFrame:
    """One row per source: tokens, weight, passes, and last_blocks, the blocks of its last pass."""
    rows = docs.select("doc_id", F.col(source).alias("mix_source"), text_tokens(F.col(text)).alias("tokens"))
    rows = stage(rows, "mix-tokens")
    sizes = stage(rows.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = fitted_exponent(sizes, max_passes, target_entropy, budget)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    per_power = F.col("tokens") / power
    total = sizes.agg(F.sum(power).alias("powers"), F.max(per_power).alias("longest"), F.min(per_power).alias("shortest"))
    # Passes of a source are its power per token times this.
    spent = F.least(F.lit(float(budget)) / F.col("powers"), max_passes * F.col("shortest")) if budget else F.col("longest")
    weighted = sizes.crossJoin(F.broadcast(total)).select(
        "mix_source", "tokens", (power / F.col("powers")).alias("weight"),
        (power * spent / F.col("tokens")).alias("passes"),
    )
    # Rounding must not cost a source its last document.
    weighted = stage(weighted.withColumn("passes", F.round("passes", 9)), "mix-weights")
    partial = rows.join(weighted.select("mix_source", F.floor("passes").alias("pass")).withColumnRenamed("mix_source", "s"), F.col("mix_source").eqNullSafe(F.col("s")))
    blocks = partial.groupBy("mix_source", block_of(F.col("doc_id"), F.col("pass")).alias("block")).agg(F.sum("tokens").alias("sum"))
    filled = blocks.groupBy("mix_source").agg(F.sort_array(F.collect_list(F.struct("block", "sum"))).alias("blocks"))
    room = (F.col("passes") - F.floor("passes")) * F.col("tokens")
    start = F.struct(F.lit(0).cast("long").alias("spent"), F.lit(0).cast("long").alias("next"))
    spend = lambda a, b: F.when(
        a["spent"] < F.col("room"), F.struct((a["spent"] + b["sum"]).alias("spent"), (b["block"] + 1).alias("next"))
    ).otherwise(a)
    return (
        weighted.withColumnRenamed("mix_source", "s").join(filled, F.col("s").eqNullSafe(F.col("mix_source")))
        .withColumn("room", room)
        .select("mix_source", "tokens", "weight", "passes", F.aggregate("blocks", start, spend, lambda a: a["next"]).alias("last_blocks"))
    )


def block_of(doc_id: Column, turn: Column) -> Column:
    """The block of a document in the given pass."""
    return F.pmod(F.xxhash64(doc_id, turn.cast("long")), F.lit(BLOCKS)).cast("long")


def mix(docs: DataFrame, source: str = "source", text: str = "text", **targets: float | None) -> DataFrame:
    """`docs` as the plan uses them, once for every pass, with mix_pass, mix_weight and mix_place (0 to 1)."""
    docs = docs.drop("mix_pass", "mix_weight", "mix_place")
    sources = stage(plan(docs, source, text, **targets), "mix-plan").select(F.col("mix_source").alias("source"), "weight", "passes", "last_blocks")
    sources = sources.select(*[F.col(c).alias(f"_mix_{c}") for c in sources.columns])
    turns = F.sequence(F.lit(0).cast("long"), F.floor("_mix_passes"))
    within = F.pmod(F.xxhash64(F.lit("place"), F.col("doc_id"), F.col("mix_pass")), F.lit(BLOCKS)) / BLOCKS
    place = (F.col("mix_pass") + (block_of(F.col("doc_id"), F.col("mix_pass")) + within) / BLOCKS) / F.col("_mix_passes")
    used = (F.col("mix_pass") < F.floor("_mix_passes")) | (block_of(F.col("doc_id"), F.col("mix_pass")) < F.col("_mix_last_blocks"))
    return (
        docs.join(sources, F.col(source).eqNullSafe(F.col("_mix_source")))
        .withColumn("mix_pass", F.explode(turns))
        .filter(used)
        .select(*docs.columns, "mix_pass", F.col("_mix_weight").alias("mix_weight"), F.least(place, F.lit(1.0)).alias("mix_place"))
    )
