"""Toxic passages in texts, and the chance that a document is toxic.

Words, and their first letters for the sake of inflected forms, get log-odds of occurring
in toxic rather than clean documents. The counts are
smoothed by a Dirichlet prior in proportion to how common a word is at all, so a rare word
needs evidence before it counts. A text is then a sequence of scores, mostly a little below
zero, and its toxic passages are the stretches with the highest sums; a single pass finds
them all. How high a sum must be to mean anything depends on the length of the text: the
best passage of n harmless words follows an extreme-value law, 1 - exp(-K n e^(-L s)), whose
L and K are fitted to clean documents. What the significant passages exceed by is added up,
and its relation to the labels gives the final score.

Training reads at most `MAX_LABELLED` labelled documents, chosen by hash. The word table that
workers get holds at most `MAX_WORDS` words, those that tell most. Every document is scored,
as a whole. Defined results for unusual input: NULL and empty texts are scored as texts
without evidence; NULL labels are ignored; repeated rows are scored alike; without labelled
toxic documents every score is 0; an empty table stays empty; only the named columns are read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 200_000
MAX_WORDS = 50_000
PRIOR = 1000.0  # pseudo-words of the Dirichlet prior for each class
LEAST_Z = 3.0  # a word is used if its log-odds lie so many standard errors from 0
DRIFT = 0.1  # taken off every word's score, so that harmless text scores below zero
SIGNIFICANT = 0.05  # expected number of harmless passages as high, in a text of this length
STEMS = (5, 4)  # letters of the word starts that stand in for inflected forms without a score of their own
KEPT_FORMS = 300_000  # looked-up words a worker remembers
STEP = 0.25  # width of the classes in which evidence is compared with labels

WORD = r"[^\W\d_]+"


class Forms(dict):
    """Scores of words as written: their own, else that of their longest known start, else None."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: str) -> float | None:
        forms = (word, *[word[:n] + "*" for n in STEMS if len(word) >= n])
        score = next((self.scores[f] for f in forms if f in self.scores), None)
        if len(self) >= KEPT_FORMS:
            self.clear()
        self[word] = score
        return score


@dataclass(frozen=True)
class Model:
    """Scores by word, the extreme-value parameters, and the chance of each class of evidence."""

    words: dict[str, float]
    rate: float = 1.0
    scale: float = 1.0
    chances: tuple[float, ...] = (0.0,)

    def passages(self, text: str | None, forms: Forms) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and every highest-scoring passage as (first word, last word, sum).

        Words without a score only lower the sum, so the pass goes from one scored word to the
        next. A passage joins an earlier one when that makes a higher sum than either alone."""
        scores = list(map(forms.__getitem__, re.findall(WORD, text.lower()))) if text else []
        total, after = 0.0, -1
        found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
        for place in [i for i, s in enumerate(scores) if s is not None]:
            total -= DRIFT * (place - after - 1)
            before, total, after = total, total + scores[place] - DRIFT, place
            if total <= before:
                continue
            item = (before, total, place, place)
            while True:
                k = len(found) - 1
                while k >= 0 and found[k][0] >= item[0]:
                    k -= 1
                if k < 0 or found[k][1] >= item[1]:
                    break
                item = (found[k][0], item[1], found[k][2], item[3])
                del found[k:]
            found.append(item)
        return len(scores), [(first, last, high - low) for low, high, first, last in found]

    def evidence(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        """What significant passages exceed by, in nats below the expected number of their kind."""
        expected = math.log(max(n_words, 1) * self.scale)
        surprise = [self.rate * s - expected for _, _, s in passages]
        return sum(x for x in surprise if x > -math.log(SIGNIFICANT))

    def chance(self, evidence: float) -> float:
        return self.chances[min(int(evidence / STEP), len(self.chances) - 1)]


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the training documents; the labels sent around are bounded in number."""
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = MAX_LABELLED / max(known.count(), 1)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).limit(MAX_LABELLED)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def word_scores(texts: DataFrame) -> dict[str, float]:
    """Log-odds by word, from counts over all training texts."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    seen = texts.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    starts = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    counts = seen.select(F.explode(F.array_compact(F.array("word", *starts))).alias("word"), "t", "c").groupBy("word").agg(
        F.sum("t").alias("t"), F.sum("c").alias("c")
    )
    totals = seen.agg(F.sum("t").alias("nt"), F.sum("c").alias("nc"))
    prior = PRIOR * (F.col("t") + F.col("c")) / (F.col("nt") + F.col("nc"))
    odds = lambda k, n: F.log((F.col(k) + prior) / (F.col(n) + PRIOR - F.col(k) - prior))
    scored = counts.crossJoin(F.broadcast(totals)).filter("nt > 0 and nc > 0").select(
        "word",
        (odds("t", "nt") - odds("c", "nc")).alias("score"),
        F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior)).alias("error"),
    )
    telling = F.abs("score") / F.col("error")
    top = scored.filter(telling >= LEAST_Z).orderBy(telling.desc(), "word").limit(MAX_WORDS).collect()
    return {r.word: r.score for r in top}


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn the word scores and both calibrations from `labels` (doc_id, toxic 0 or 1)."""
    texts = labelled_texts(docs, labels)
    words = word_scores(texts)
    if not any(s > DRIFT for s in words.values()):
        return Model(words)
    # Passages that harmless words start have the law of a random walk with these steps.
    shared = docs.sparkSession.sparkContext.broadcast(Model(words))

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms = Forms(shared.value.words)
        for frame in frames:
            rows = [shared.value.passages(t, forms) for t in frame["text"]]
            yield pd.DataFrame({
                "toxic": frame["toxic"], "n": [float(n) for n, _ in rows],
                "best": [max((s for *_, s in p), default=0.0) for _, p in rows],
            })

    clean = texts.filter("toxic = 0").mapInPandas(best, "toxic int, n double, best double")
    # Maximum likelihood of the extreme-value law, on a grid of rates; K follows from each.
    rates = [0.05 * 1.25**i for i in range(20)]
    sums = clean.filter("n > 0").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("best").alias("sum"), F.sum(F.log("n")).alias("logs"),
        *[F.sum(F.col("n") * F.exp(-r * F.col("best"))).alias(f"s{i}") for i, r in enumerate(rates)],
    ).first()
    if not sums.docs:
        return Model(words)
    fits = [(sums.docs * math.log(r * sums.docs / sums[f"s{i}"]) - r * sums.sum, r, sums.docs / sums[f"s{i}"]) for i, r in enumerate(rates)]
    _, rate, scale = max(fits)
    model = Model(words, rate, scale)
    classes = score(texts.select(F.lit(0).cast("long").alias("doc_id"), "text", "toxic"), model, "toxic").groupBy(
        F.least(F.floor(F.col("evidence") / STEP), F.lit(400)).cast("int").alias("class")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).collect()
    return Model(words, rate, scale, chances({r["class"]: (r.n, r.toxic) for r in classes}))


def chances(classes: dict[int, tuple[int, int]]) -> tuple[float, ...]:
    """Share of toxic documents by class of evidence, made to rise with it.

    Neighbouring classes in the wrong order are pooled; within a pool, more evidence still
    scores a little higher, so that documents keep their order."""
    pools: list[list[float]] = []  # toxic, all, classes
    for k in range(max(classes) + 1):
        n, toxic = classes.get(k, (0, 0))
        pools.append([toxic, n, 1])
        while len(pools) > 1 and (not pools[-1][1] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    shares = np.repeat([(t + 0.5) / (n + 1) for t, n, _ in pools], [int(k) for *_, k in pools])
    return tuple(np.minimum(shares * 0.99 + 0.01 * np.arange(1, len(shares) + 1) / (len(shares) + 1), 1.0))


def score(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """(doc_id, passages, evidence, score) and the columns to `keep`, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select("doc_id", "text", *keep)
    types = "".join(f", {f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name in keep)

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, forms = shared.value, Forms(shared.value.words)
        for frame in frames:
            rows = [model.passages(t, forms) for t in frame.pop("text")]
            evidence = [model.evidence(n, p) for n, p in rows]
            passages = [[{"first": a, "last": b, "sum": s} for a, b, s in p] for _, p in rows]
            yield frame.assign(passages=passages, evidence=evidence, score=[model.chance(e) for e in evidence])

    return kept.mapInPandas(
        batches, f"doc_id long{types}, passages array<struct<first:int,last:int,sum:double>>, evidence double, score double"
    )
