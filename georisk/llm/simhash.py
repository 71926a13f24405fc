"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint has a bit set where most hashes of the document's shingles have it. Comparing all
fingerprints is avoided by an index over their halves: if two differ in at most three bits, one
half differs in at most one. So each fingerprint is listed under both halves, and looked up
under both and under all halves one bit away. Of two halves that differ in one bit, only the
one with the set bit is looked up without it, so that every pair meets from one side. What is
fetched counts as a link only if the whole distance is small enough.

Equal fingerprints are one node, however many documents have them. Documents link through
others: component_id is the smallest doc_id reachable. A large group of near-copies has very many
close pairs, far more than are needed to hold it together. So each fingerprint is first listed
under itself and all that differ in one bit. Those that meet there differ in two bits at most,
and each is linked with the smallest of them. This joins everything up to two bits apart with
at most 65 links for each, and the index need only find links between the resulting groups.

Defined results for unusual input: NULL, empty and blank texts have fingerprint zero and link
like any other; repeated rows get equal results; an empty table gives an empty result; only
doc_id and the text column are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georisk.operators.clusters import connected_labels
from georisk.workspace import stage

SHINGLE = 3
DISTANCE = 3  # two halves leave one that differs in at most one bit; more bits would need more parts
SEED = 42
HALF = 32
AT_ONCE = 1 << 16  # hashes of a text whose bits are counted together
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined, length = b" ".join(words), min(SHINGLE, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[: len(words) - length] + 1).tolist()
    spans = list(zip(starts, ends[length - 1 :].tolist()))
    times = np.zeros(64, np.int64)
    for i in range(0, len(spans), AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i : i + AT_ONCE]], "<u8")
        times += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * times > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, node): the fingerprint of every document as a signed 64-bit number."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([fingerprint(t) for t in frame.pop("text")], np.uint64)
            yield frame.assign(node=found.view(np.int64))

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(batches, "doc_id long, node long")


def star_links(nodes: DataFrame) -> DataFrame:
    """(src, dst): links that connect all fingerprints of `nodes` within two bits, directly or through others."""
    flipped = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("node").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    listed = nodes.select("node", F.explode(F.concat(F.array("node"), flipped)).alias("centre"))
    met = listed.withColumn("low", F.min("node").over(Window.partitionBy("centre")))
    return met.filter("low < node").select(F.col("node").alias("src"), F.col("low").alias("dst")).distinct()


def close_pairs(nodes: DataFrame) -> DataFrame:
    """(src, dst): all pairs of different fingerprints of `nodes` within `DISTANCE` bits.

    If `nodes` has a column `label`, only pairs with different labels. A pair whose halves are
    both close comes twice."""
    if "label" not in nodes.columns:
        nodes = nodes.withColumn("label", F.col("node"))
    low = F.col("node").bitwiseAND((1 << HALF) - 1)
    high = F.shiftrightunsigned("node", HALF)
    halves = F.posexplode(F.array(low, high)).alias("side", "half")
    listed = nodes.select("node", "label", halves)
    cleared = F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda i: F.col("half").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))))
    asked = listed.select(
        F.col("node").alias("other"), F.col("label").alias("other_label"), "side", F.col("half").alias("own"),
        F.explode(F.concat(F.array("half"), F.filter(cleared, lambda h: h != F.col("half")))).alias("half"),
    )
    near = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= DISTANCE
    once = (F.col("half") != F.col("own")) | (F.col("node") < F.col("other"))
    return listed.join(asked.hint("merge"), ["side", "half"]).filter(near & once & (F.col("label") != F.col("other_label"))).select(F.col("node").alias("src"), F.col("other").alias("dst"))


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Fingerprints are about as many as documents, so every join shuffles both sides."""
    rows = stage(fingerprints(docs, text), "fingerprints")
    nodes = stage(rows.groupBy("node").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")

    def labelled(links: DataFrame) -> DataFrame:
        both = links.union(links.select("dst", "src"))
        labels = connected_labels(docs.sparkSession, links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), both)
        return nodes.join(labels.hint("merge"), "node", "left").withColumn("label", F.coalesce("label", "node"))

    stars = stage(star_links(nodes.select("node")), "fingerprint-stars")
    across = stage(close_pairs(stage(labelled(stars), "star-groups").select("node", "label")).distinct(), "fingerprint-links")
    grouped = labelled(stars.union(across))
    grouped = stage(grouped, "labelled-fingerprints")
    smallest = grouped.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    components = grouped.join(smallest.hint("merge"), "label")
    return rows.join(components.select("node", "component_id").hint("merge"), "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id"
    )
