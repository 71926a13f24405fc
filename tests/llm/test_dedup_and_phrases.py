"""Fingerprints, collocations and tokenizer alignment against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import xxhash

from georisk.llm import alignment, bpe, jaccard, simhash
from georisk.operators.clusters import connected_labels


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower)


def plain_fingerprint(text: str | None) -> int:
    words = words_of(text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(linked: list[list[int]]) -> list[int]:
    found = list(range(len(linked)))
    while True:
        spread = [min(found[j] for j in [i, *linked[i]]) for i in range(len(linked))]
        if spread == found:
            return found
        found = spread


def test_close_fingerprints_are_found_whatever_bits_differ(spark):
    chance, nodes = random.Random(5), set()
    for _ in range(40):
        base = chance.getrandbits(64)
        for bits in range(5):
            nodes.add(base ^ sum(1 << b for b in chance.sample(range(64), bits)))
    signed = sorted(n - (1 << 64) if n >> 63 else n for n in nodes)
    found = simhash.close_pairs(spark.createDataFrame([(n,) for n in signed], "node long")).collect()
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(min(r), max(r)) for r in found} == want


def test_a_dense_group_of_fingerprints_needs_few_links(spark):
    near = [sum(1 << b for b in bits) for n in range(4) for bits in itertools.combinations(range(12), n)]
    nodes = spark.createDataFrame([(n,) for n in near], "node long")
    links = {(r.src, r.dst) for r in simhash.star_links(nodes).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    assert len(links) < 12 * len(near) < simhash.close_pairs(nodes).distinct().count() / 2
    both = spark.createDataFrame([*links, *[(b, a) for a, b in links]], "src long, dst long")
    labels = connected_labels(spark, nodes, both)
    assert {r.label for r in labels.collect()} == {0}
    assert simhash.close_pairs(labels).count() == 0


def test_components_of_long_paths_and_lone_nodes(spark):
    chance, order = random.Random(3), list(range(300))
    chance.shuffle(order)
    path = [(a, b) for a, b in zip(order[:200], order[1:200])]
    both = spark.createDataFrame([*path, *[(b, a) for a, b in path], (order[250], order[250])], "src long, dst long")
    got = {r.node: r.label for r in connected_labels(spark, spark.range(300).toDF("node"), both).collect()}
    assert got == {n: min(order[:200]) if i < 200 else n for i, n in enumerate(order)}


def plain_collocations(docs: list[tuple[str, str | None]], least: int) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    best = {}
    for lang, f in counts.items():
        n, rows = sum(c for w, c in f.items() if len(w) == 1), []
        frequent = {w: c for w, c in f.items() if len(w) > 1 and c >= least}
        inside = lambda w, v: any(v[i : i + len(w)] == w for i in range(len(v) - len(w) + 1))
        for w, a in frequent.items():
            if not any(len(v) > len(w) and 100 * c >= 80 * a and inside(w, v) for v, c in frequent.items()):
                score, _, l, r = min((2_000_000 * a // (f[w[:k]] + f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
                rows.append((-score, -a, " ".join(w).encode(), l, r, n))
        best[lang] = [(i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r, n) in enumerate(sorted(rows))]
    return best


class Tasks:
    """Stands in for a table and returns the function that would run in its tasks."""

    def select(self, *columns):
        return self

    def mapInPandas(self, function, schema):
        return function


def test_later_steps_free_what_an_encoder_kept(spark):
    for step in (jaccard.summaries(Tasks(), 4, "text"), jaccard.marked(Tasks(), 85, 4, "text"), alignment.same_counts(Tasks(), np.array([0]))):
        bpe.kept_in_worker(str, "anything")
        list(step(iter(())))
        assert not bpe._kept
