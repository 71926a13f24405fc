"""Collocations: phrases whose words occur together far more often than apart.

Every word starts a path of up to four words of its piece of text. The paths of a shard, in
order, make an acyclic automaton: a state for every distinct beginning, an arc for every next
word, and as a state's weight how often its words occur in a row. Tasks build these counts shard
by shard and deal them out by ranges of hashed beginnings of two words, so that frequent first
words are spread. Each range is united by summing the weights of equal paths, which completes the
count of every phrase that starts there. The counts are then composed with themselves: looking
up the parts of every frequent phrase gives its score.

Defined results for unusual input: a NULL language is `und`; NULL, empty and blank texts have no
words; repeated rows count again; an empty table gives an empty result; columns other than the
named ones are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from georisk.workspace import stage

LONGEST = 4
LEAST_COUNT = 30
COVERED = 80  # a phrase goes if a longer one has so many percent of its count
TOP = 2000
SCALE = 2_000_000
SHARD_BYTES = 2 << 20  # text whose paths are sorted together, in some 70 times the memory
RANGE_BYTES = 12 << 20  # text for each range of paths
BREAK = 0xFF  # never part of UTF-8
# A to Z in lower case, and whatever ends a piece as BREAK.
PREPARED = bytes(BREAK if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def stretches(text: str | None, size: int) -> Iterator[bytes]:
    """The prepared text, in parts of about `size` bytes that end where a piece ends."""
    whole, start = (text or "").encode("utf-8", "surrogatepass").translate(PREPARED), 0
    while start < len(whole):
        end = whole.find(BREAK, start + size)
        end = len(whole) if end < 0 else end
        yield whole[start:end]
        start = end


def paths(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of the texts, and a row of LONGEST word numbers for every word.

    Numbers start at 1; 0 fills the row where the piece ends."""
    words = bytes([BREAK, 32]).join(texts).replace(bytes([BREAK]), bytes([32, BREAK, 32])).split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    known = coded.dictionary.to_pylist()
    numbers = np.arange(1, len(known) + 1)
    if bytes([BREAK]) in known:
        numbers[known.index(bytes([BREAK]))] = 0
    ids = np.append(numbers[coded.indices.to_numpy()], [0] * LONGEST).astype(np.int64)
    rows = np.stack([ids[i : len(ids) - LONGEST + i] for i in range(LONGEST)], axis=1)
    for i in range(1, LONGEST):
        rows[:, i] *= rows[:, i - 1] > 0
    return known, rows[rows[:, 0] > 0]


def distinct(rows: np.ndarray, weights: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in `order`, equal neighbours united and their weights summed."""
    rows = rows[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
    return rows[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def in_order(rows: np.ndarray, *before: np.ndarray) -> np.ndarray:
    pairs = rows[:, ::2] << 32 | rows[:, 1::2]
    return np.lexsort((*pairs.T[::-1], *before))


def shard(texts: list[bytes], ranges: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(range, words, paths, weights) of the count automaton of some texts, cut into ranges."""
    known, rows = paths(texts)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in known], np.uint64)
    hashes = np.append(np.uint64(0), hashes)
    begin = (hashes[rows[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[rows[:, 1]]) >> np.uint64(20)
    part = (begin % np.uint64(ranges)).astype(np.int64)
    order = in_order(rows, part)
    rows, weights = distinct(np.column_stack([rows, part]), np.ones(len(rows), np.int64), order)
    edges = np.flatnonzero(np.append(True, rows[1:, LONGEST] != rows[:-1, LONGEST])[: len(rows)])
    for start, end in zip(edges, np.append(edges[1:], len(rows))):
        used, numbers = np.unique(rows[start:end, :LONGEST], return_inverse=True)
        if used[0]:
            numbers, used = numbers + 1, np.append(0, used)
        kind = "<u2" if len(used) < 1 << 16 else "<u4"
        # One word position after the other: the first ones change seldom and compress well.
        packed = numbers.reshape(-1, LONGEST).T.astype(kind).tobytes()
        yield int(rows[start, LONGEST]), b"\n".join([known[i - 1] for i in used[1:]]), packed, weights[start:end].astype("<u4").tobytes()


def shard_counts(docs: DataFrame, ranges: int, text: str, lang: str, shard_bytes: int) -> DataFrame:
    """(lang, part, words, paths, weights): the counts of all shards."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def counted(name: str) -> pd.DataFrame:
            rows = [(name, *row) for row in shard(held.pop(name), ranges)]
            del sizes[name]
            return pd.DataFrame(rows, columns=["lang", "part", "words", "paths", "weights"])

        for frame in frames:
            for name, value in zip(frame["lang"], frame["text"]):
                for stretch in stretches(value, shard_bytes):
                    held.setdefault(name, []).append(stretch)
                    sizes[name] = sizes.get(name, 0) + len(stretch)
                    # Few languages are common; what is held of all others stays small as well.
                    if sizes[name] >= shard_bytes:
                        yield counted(name)
                    elif sum(sizes.values()) >= 4 * shard_bytes:
                        yield counted(max(sizes, key=sizes.get))
        for name in list(held):
            yield counted(name)

    named = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return named.mapInPandas(batches, "lang string, part int, words binary, paths binary, weights binary")


def united(frame: pd.DataFrame, least: int) -> pd.DataFrame:
    """The phrases of one range with their counts: all single words, and longer ones that are frequent."""
    words, rows = [b""], []
    for own, packed in zip(frame["words"], frame["paths"]):
        own = own.split(b"\n")
        numbers = np.frombuffer(packed, "<u2" if len(own) + 1 < 1 << 16 else "<u4").reshape(LONGEST, -1).T
        rows.append(np.where(numbers > 0, numbers.astype(np.int64) + len(words) - 1, 0))
        words += own
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names, rows = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)[np.concatenate(rows)]
    weights = np.frombuffer(b"".join(frame["weights"]), "<u4").astype(np.int64)
    rows, weights = distinct(rows, weights, in_order(rows))
    found = []
    for length in range(1, LONGEST + 1):
        # A state is a distinct beginning; its weight sums up all that goes on from it.
        states = rows[:, :length]
        first = np.flatnonzero(np.append(True, (states[1:] != states[:-1]).any(axis=1))[: len(rows)])
        total = np.add.reduceat(weights, first) if len(first) else weights[:0]
        keep = (states[first, length - 1] > 0) & (total >= (1 if length == 1 else least))
        phrases = [b" ".join([names[i] for i in state]).decode("utf-8", "replace") for state in states[first[keep]].tolist()]
        found.append(pd.DataFrame({"phrase": phrases, "length": length, "n": total[keep]}))
        if length > 1:  # no longer phrase is more frequent than its beginning
            stays = np.repeat(keep, np.diff(np.append(first, len(rows))))
            rows, weights = rows[stays], weights[stays]
    return pd.concat(found).assign(lang=frame["lang"].iat[0])


def big(column: Column | str) -> Column:
    """A whole number with room for exact products."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def phrase_counts(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """(lang, phrase, length, n): all single words, and phrases with `least` occurrences or more."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = shard_counts(docs, max(32, -(-size // RANGE_BYTES)), text, lang, shard_bytes)
    ranges = shards.groupBy("lang", "part").applyInPandas(lambda frame: united(frame, least), "phrase string, length int, n long, lang string")
    return ranges.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, least: int = LEAST_COUNT, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of every language.

    a, l and r count the phrase and its two parts, n all words. The score is SCALE * a / (l + r)
    for the cut where that is lowest."""
    counts = stage(phrase_counts(docs, text, lang, least, shard_bytes), "phrase-counts")
    totals = counts.filter("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = counts.filter(F.col("n") >= least)
    phrases = counts.filter("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("length") - F.col("k")), " ").alias("rest"),
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumns(
        {"up": big("a") * SCALE, "down": big("l") + big("r")}
    )
    scored = scored.withColumn("score", F.expr("up div down")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    spans = [(length, start, size) for length in range(3, LONGEST + 1) for size in range(2, length) for start in range(1, length - size + 2)]
    inner = F.array(*[F.when(F.col("length") == n, F.array_join(F.slice(words, start, size), " ")) for n, start, size in spans])
    longer = phrases.filter("length > 2").select("lang", F.explode(F.array_compact(inner)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longest").isNull() | (big("longest") * 100 < big("a") * COVERED)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
