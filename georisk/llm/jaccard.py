"""Groups of near-copies: documents linked by a high Jaccard similarity of their shingles.

Two sets of similar size whose similarity reaches the threshold differ in few elements, k at
most. Cut the domain of all shingles into more than k parts, and such sets agree in whole
parts. So every set gets signatures, each the content of a part, or of two parts for small
sets, and sets that are similar enough share one. The number of parts depends on the size, so
sizes are cut into bands; a set also gets signatures of the next band if a partner could lie
there. Empty parts say nothing and have no signature. A set that fills too few parts gets
further signatures from another cut of the domain.

Unrelated texts meet where a part holds nothing but a common line. Linked sets therefore share
`room` signatures more than one, and every set leaves out as many of those that it shares with
the most others. The rarest common signature of two linked sets always stays.

Equal sets are one node, however many documents have them. Nodes that share signatures are
compared in steps, so that a large group of near-copies doesn't lead to all its pairs: first
each with the two outermost nodes that it meets most often; then, a few times, each with the
most similar of those that come next to it when every signature's nodes are shuffled; at last,
since similarity isn't transitive, all that are still in different components. Before two texts are fetched for the
exact count, 512 parity bits of each must allow the similarity: every unequal bit proves an
unequal element.

A document's shingles are its distinct runs of `SHINGLE` words, with A to Z in lower case; with
fewer words, all of them are one. Defined results for unusual input: NULL, empty and blank
texts have no shingles and link with nothing; repeated rows of a doc_id count as copies; an
empty table gives an empty result; only doc_id and the text column are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georisk.llm.bpe import free_kept
from georisk.llm.sized import MOST_BROADCAST, ids_for_join
from georisk.operators.clusters import connected_labels
from georisk.workspace import stage

SHINGLE = 4
PERCENT = 85
BAND = 2  # upper by lower end of a size band
PARITY_BITS = 512
FEW = 4  # up to so many differences, subsets of two parts are enumerated
MOST_ROOM = 31
CUTS = 3  # so often is the domain cut anew for sets that fill too few parts
ROUNDS = 3  # so often are nodes compared with neighbours of other components
NEIGHBOURS = 3  # with so many of them each time
BLOCK = 1000  # nodes compared with the same other node in one task
FIRST = -1  # marks the node that the following ones are compared with; nodes are never negative
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_hashes(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs, length = max(1, len(words) - length + 1), min(length, len(words))
    mixed = np.full(runs, length, np.uint64)
    for i in range(length):
        mixed = scatter(mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + runs])
    return np.unique(mixed)


def scatter(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that leaves no pattern."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def differences(size: float, percent: int = PERCENT) -> int:
    """Most elements in which two linked sets of up to `size` elements can differ."""
    return math.floor(2 * size * (100 - percent) / (100 + percent) + 1e-9)


@cache
def band_parts(band: int, percent: int = PERCENT) -> tuple[int, int, int]:
    """(k, number of parts, room) of a band of sizes; room is how many signatures may be left out."""
    k = differences(BAND**band, percent)
    if k <= FEW:
        return k, k + 2, 0
    smallest, room = BAND ** (band - 1) * percent / 100, min(MOST_ROOM, 4 + k // 10)
    parts = k + 1 + room
    for _ in range(6):  # more for the empty parts that the smallest sets of the band have
        empty = parts * math.exp(-smallest / parts)
        parts = math.ceil(k + 1 + room + empty + 5 * math.sqrt(empty))
    return k, parts, room


def part_contents(shingles: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of what a sorted set has in each part of the domain, and which parts it fills."""
    # A part is a range of hashes, so it lies together in the sorted set.
    edges = (np.arange(parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)
    starts = np.searchsorted(shingles, edges)
    filled = np.append(starts[1:], len(shingles)) > starts
    content = np.zeros(parts, np.uint64)
    content[filled] = np.add.reduceat(scatter(shingles), starts[filled])
    return content, filled


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The signatures of a sorted set. Their last 5 bits hold the room, the 10 before the band and cut."""
    size, found = len(shingles), []
    own, largest = (size - 1).bit_length(), size * 100 // percent
    for band in (own, own + 1):
        if band > own and largest <= BAND**own:
            break  # no partner is so large
        most, parts, room = band_parts(band, percent)
        if not most:
            continue  # linked sets of this size are equal
        k = differences((size + min(largest, BAND**band)) / 2, percent)
        numbers = np.arange(parts, dtype=np.uint64)
        for cut in range(CUTS):
            kind = np.uint64(band * 8 + cut)
            content, filled = part_contents(np.sort(scatter(shingles + np.uint64(cut))) if cut else shingles, parts)
            if room:
                marks, differ = scatter(content[filled] + scatter((kind << np.uint64(32)) + numbers[filled])), k
            else:
                a, b = np.array([(a, b) for a, b in combinations(range(parts), 2) if filled[a] or filled[b]]).T
                marks = scatter(scatter(content[a] + (kind << np.uint64(32)) + numbers[a]) + content[b] + numbers[b])
                differ = math.comb(parts, 2) - math.comb(parts - k, 2)
            # Linked sets share all but `differ` of their signatures, so the lowest of each contain enough common ones.
            needed = differ + 1 + room
            kept = np.partition(marks, needed - 1)[:needed] if len(marks) > needed else marks
            found.append(kept & ~np.uint64(0x7FFF) | kind << np.uint64(5) | np.uint64(room))
            if len(marks) >= needed:
                break
        else:
            found.append(np.array([(band * 8 + CUTS) << 5], np.uint64))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def summaries(docs: DataFrame, length: int, text: str) -> DataFrame:
    """(doc_id, n_shingles, node, parity) of every document; node is a hash of the set."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_kept()
        for frame in frames:
            rows = []
            for doc_id, value in zip(frame["doc_id"], frame["text"]):
                s = shingle_hashes(value, length)
                odd = np.packbits(np.bincount((s & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1).view(np.int64)
                rows.append((doc_id, len(s), xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 if len(s) else None, odd))
            found = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "parity"])
            # Made from the integers themselves: beside a missing one, the frame holds them as rounded floats.
            yield found.assign(node=pd.array([row[2] for row in rows], dtype="Int64"))
        frame = found = rows = None
        free_kept()

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(
        batches, "doc_id long, n_shingles long, node long, parity array<long>"
    )


def marked(docs: DataFrame, percent: int, length: int, text: str) -> DataFrame:
    """(node, mark): every signature of the documents' sets."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_kept()
        for frame in frames:
            nodes, marks = [], [np.empty(0, np.uint64)]
            for value in frame["text"]:
                s = shingle_hashes(value, length)
                marks.append(signatures(s, percent) if len(s) else marks[0])
                nodes.append(xxhash.xxh3_64_intdigest(s.tobytes()) >> 1)
            node = np.repeat(np.array(nodes, np.int64), [len(m) for m in marks[1:]])
            yield pd.DataFrame({"node": node, "mark": np.concatenate(marks).view(np.int64)})
        frame = nodes = marks = node = None
        free_kept()

    return docs.select(F.col(text).alias("text")).mapInPandas(batches, "node long, mark long")


def least_difference(a: str, b: str) -> Column:
    """How many elements of two nodes differ at least, by their sizes and parity bits."""
    unequal = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return F.greatest(unequal, F.abs(F.col(f"{a}.n_shingles") - F.col(f"{b}.n_shingles")))


def can_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity bits of two nodes allow the similarity."""
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return least_difference(a, b) * (100 + percent) <= sizes * (100 - percent)


def neighbours(mixed: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a_node, b_node): for every node the most similar nodes of other components next to it.

    The nodes of each signature are put in an order that looks random and differs by signature
    and `turn`, so the pairs looked at are no more than the rows of `mixed`."""
    one = F.struct("node", "label", "n_shingles", "parity")
    order = Window.partitionBy("mark").orderBy(F.xxhash64("node", "mark", F.lit(turn)), "node")
    met = mixed.select(one.alias("a"), F.lead(one).over(order).alias("b")).filter(F.col("a.label") != F.col("b.label"))
    met = met.filter(can_link("a", "b", percent)).select("a.node", F.col("b.node").alias("other"), least_difference("a", "b").alias("gap"))
    both = met.union(met.select("other", "node", "gap"))
    nearest = both.groupBy("node").agg(F.slice(F.sort_array(F.collect_set(F.struct("gap", "other"))), 1, NEIGHBOURS).alias("near"))
    pairs = nearest.select("node", F.explode("near.other").alias("other"))
    return pairs.select(F.least("node", "other").alias("a_node"), F.greatest("node", "other").alias("b_node"))


def shared_signatures(docs: DataFrame, percent: int, length: int, text: str) -> DataFrame:
    """(node, mark, low, high): signatures that several nodes have, without those left out.

    low and high are the outermost nodes with that signature."""
    group = Window.partitionBy("mark")
    commonest = Window.partitionBy("node", F.shiftrightunsigned(F.col("mark").bitwiseAND(0x7FFF), 5)).orderBy(F.desc("size"), F.desc("mark"))
    return (
        marked(docs, percent, length, text)
        .withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group), "size": F.count("node").over(group)})
        .filter("low < high")
        .repartition("node")
        .withColumn("place", F.row_number().over(commonest))
        .filter(F.col("place") > F.col("mark").bitwiseAND(MOST_ROOM))
        .select("node", "mark", "low", "high")
    )


def verified(docs: DataFrame, pairs: DataFrame, percent: int, length: int, text: str) -> DataFrame:
    """The `pairs` (a, a_doc, b, b_doc) whose sets are similar enough, as (src, dst).

    The text of `a` goes first through a task, then those to compare it with. A node with many
    partners is sent to one task for every `BLOCK` of them."""
    blocks = pairs.groupBy("a", "a_doc").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = pairs.join(blocks.select("a", "blocks"), "a").select(
        F.col("b_doc").alias("doc_id"), "a", F.pmod(F.hash("b"), "blocks").alias("block"), F.col("b").alias("other")
    )
    firsts = blocks.select(F.col("a_doc").alias("doc_id"), "a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    needed = stage(dealt.unionByName(firsts.withColumn("other", F.lit(FIRST).cast("long"))), "comparisons")
    if needed.count() <= MOST_BROADCAST:
        needed = F.broadcast(needed)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = np.empty(0, np.uint64)
        for frame in frames:
            found = []
            for a, other, value in zip(frame["a"], frame["other"], frame["text"]):
                s = shingle_hashes(value, length)
                if other == FIRST:
                    first = s
                else:
                    both = len(np.intersect1d(first, s, assume_unique=True))
                    if 100 * both >= percent * (len(first) + len(s) - both):
                        found.append((a, other))
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return (
        docs.select("doc_id", F.col(text).alias("text"))
        .join(needed, "doc_id")
        .repartition("a", "block")
        .sortWithinPartitions("a", "block", "other")
        .select("a", "other", "text")
        .mapInPandas(compare, "src long, dst long")
    )


def near_copies(
    docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE, text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id, linked_id) of every document.

    component_id is the smallest doc_id reachable by links, its own included; linked_id is a
    document that is similar enough itself, NULL if there is none."""
    spark = docs.sparkSession
    rows = stage(summaries(docs, length, text), "shingle-sets")
    nodes = stage(
        rows.filter("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc"), F.max("doc_id").alias("last_doc"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")
        ),
        "distinct-sets",
    )
    one_each = docs.join(ids_for_join(nodes.select(F.col("doc").alias("doc_id")), "set-documents"), "doc_id", "left_semi")
    # All signatures are by far the most rows here, so they are shuffled once and never written.
    members = stage(shared_signatures(one_each, percent, length, text), "signature-groups")
    known = lambda name: nodes.select(F.struct("n_shingles", "parity").alias(name), F.col("node").alias(f"{name}_node"), F.col("doc").alias(f"{name}_doc"))

    def compared(pairs: DataFrame) -> DataFrame:
        """The links among candidate pairs (a_node, b_node)."""
        full = pairs.distinct().join(known("a"), "a_node").join(known("b"), "b_node").filter(can_link("a", "b", percent))
        full = stage(full.select(F.col("a_node").alias("a"), "a_doc", F.col("b_node").alias("b"), "b_doc"), "candidate-pairs")
        return stage(verified(docs, full, percent, length, text), "links")

    def labelled(links: DataFrame) -> DataFrame:
        both = links.union(links.select("dst", "src")).distinct()
        return connected_labels(spark, both.select(F.col("src").alias("node")).distinct(), both)

    usual = members.groupBy("node").agg(F.mode("low", True).alias("low"), F.mode("high", True).alias("high"))
    links = compared(usual.select(F.explode(F.array("low", "high")).alias("a_node"), F.col("node").alias("b_node")).filter("a_node != b_node"))
    labels = labelled(links)

    def mixed_groups() -> DataFrame:
        """The signatures that nodes of several components have, with these nodes."""
        group = Window.partitionBy("mark")
        mixed = (
            members.select("mark", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
            .withColumns({"least": F.min("label").over(group), "most": F.max("label").over(group)}).filter("least < most")
            .select("mark", "node", "label").join(nodes.select("node", "n_shingles", "parity"), "node")
        )
        return stage(mixed, "mixed-groups")

    mixed = mixed_groups()
    for turn in range(ROUNDS):
        more = compared(neighbours(mixed, turn, percent))
        if more.isEmpty():
            break
        links = links.union(more)
        labels = labelled(links)
        mixed = mixed_groups()
    rest = mixed.alias("a").join(
        mixed.alias("b"), (F.col("a.mark") == F.col("b.mark")) & (F.col("a.label") < F.col("b.label")) & can_link("a", "b", percent)
    )
    more = compared(rest.select(F.least("a.node", "b.node").alias("a_node"), F.greatest("a.node", "b.node").alias("b_node")))
    if not more.isEmpty():
        links = links.union(more)
        labels = labelled(links)
    grouped = stage(nodes.select("node", "doc", "last_doc").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled-sets")
    partners = links.union(links.select("dst", "src")).groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("partner"))
    partners = partners.join(nodes.select(F.col("node").alias("partner"), F.col("doc").alias("partner_doc")), "partner").drop("partner")
    components = (
        grouped.join(grouped.groupBy("label").agg(F.min("doc").alias("component_id")), "label").join(partners, "node", "left").drop("label")
    )
    other_copy = F.when(F.col("doc") != F.col("doc_id"), F.col("doc")).when(F.col("last_doc") != F.col("doc_id"), F.col("last_doc"))
    return rows.select("doc_id", "n_shingles", "node").join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(other_copy, "partner_doc").alias("linked_id"),
    )
