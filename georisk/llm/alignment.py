"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

The tokens of both cut the same bytes. Where tokens of both end at the same byte, a group ends.
Most groups are one token each with the same bytes; which pairs these can be is known from the
two vocabularies, before any text is read. So they are kept as bare ids of the first tokenizer
and counted in a vector as long as its vocabulary. Only the tokens of other groups become pairs
that Spark counts in a shuffle and looks up again for the documents they came from.

Neither tokenizer joins a word with the space after it. Texts are therefore cut before plain
spaces, and words seen before are looked up, not encoded.

Defined results for unusual input: NULL and empty texts, and texts that one of the tokenizers
doesn't give back byte by byte, have no tokens, zero counts and no groups; repeated rows of a
doc_id are separate documents; an empty table stays empty; only doc_id and the text column are
read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.llm.bpe import _PLAIN_SPACE, SPLIT_PATTERN, OddSpace, WordMemo, free_kept, kept_in_worker
from georisk.llm.sized import MOST_BROADCAST
from georisk.llm.token_counts import byte_letters
from georisk.workspace import stage

KEPT_WORDS = 450_000
ROWS_AT_ONCE = 200
SECOND_IDS = 1 << 20  # a pair is one number: first id * SECOND_IDS + second id
COLUMNS = "doc_id long, n_a long, n_b long, groups string, same binary, pairs array<long>, times array<long>"


class Aligner(WordMemo):
    """Aligned tokens of texts; the value of a word is its packed ids by both tokenizers and its groups.

    None stands for a word of which a tokenizer loses some bytes."""

    def __init__(self, first: bytes, second: bytes):
        super().__init__(KEPT_WORDS)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters, file = byte_letters(), json.loads(first)
        special = {t["id"] for t in file["added_tokens"]}
        spelled = {t: i for t, i in file["model"]["vocab"].items() if i not in special}
        self.a_bytes = [b""] * (max(spelled.values()) + 1)
        for token, i in spelled.items():
            self.a_bytes[i] = bytes(map(letters.__getitem__, token))
        # The ids of this vocabulary family follow the order of its merges.
        self.a = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t}, special_tokens={})
        self.b_bytes = [self.second_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, parts))) for parts in (self.a_bytes, self.b_bytes))
        by_bytes = {t: i for i, t in enumerate(self.b_bytes) if t}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes])

    def second_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()

    def of_piece(self, text: str) -> tuple[bytes, bytes, str] | None:
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:])
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == text.encode():
            return None
        written, others, reached = "", zip(b, map(len, b_parts)), 0
        for i, size in zip(a, map(len, a_parts)):
            # `reached` is how many bytes the second side is ahead; at 0 both end and a group is whole.
            written += f",{i}" if reached else f";{i}"
            if not reached:
                second = ""
            reached -= size
            while reached < 0:
                j, more = next(others)
                second += f",{j}"
                reached += more
            if not reached:
                written += f"|{second[1:]}"
        return np.array(a, "<u4").tobytes(), np.array(b, "<u4").tobytes(), written[1:]

    def align(self, text: str | None) -> tuple:
        """A row of COLUMNS without its doc_id."""
        nothing = (0, 0, "", b"", [], [])
        if not text:
            return nothing
        try:
            words = list(map(self.__getitem__, text.split(" ")))
        except OddSpace:
            words = [self.of_piece(" " + w) if w[0].isspace() or w[-1].isspace() else self[w] for w in _PLAIN_SPACE.split(text)]
        if None in words:
            return nothing
        *ids, groups = zip(*words)
        a, b = (np.frombuffer(b"".join(packed), "<u4").astype(np.int64) for packed in ids)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Between two neighbouring ends of either side lies one pair of tokens that overlap.
        ends = np.sort(np.append(a_ends, b_ends), kind="stable")
        ends = ends[np.append(True, ends[1:] > ends[:-1])]
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        both = (a_ends[a_at] == ends) & (b_ends[b_at] == ends)
        alone = both & np.append(True, both[:-1]) & (self.same[a[a_at]] == b[b_at])
        pairs = np.sort(a[a_at[~alone]] * SECOND_IDS + b[b_at[~alone]])
        starts = np.flatnonzero(np.append(True, pairs[1:] > pairs[:-1])[: len(pairs)])
        times = np.diff(np.append(starts, len(pairs)))
        return len(a), len(b), ";".join(groups), a[a_at[alone]].astype("<u4").tobytes(), pairs[starts], times


def aligned(docs: DataFrame, first: bytes, second: bytes, text: str = "text") -> DataFrame:
    """COLUMNS of every whole text, tokenized with a space before it.

    `groups` is written as "a1,a2|b1;a3|b2,b3" with token ids; `same` packs the first ids of
    groups of one token each with equal bytes; `pairs` are the links of all other groups and
    `times` how often the document has them."""
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = kept_in_worker(Aligner, *shared.value)
        for frame in frames:
            for start in range(0, len(frame), ROWS_AT_ONCE):
                part = frame.iloc[start : start + ROWS_AT_ONCE]
                found = pd.DataFrame([aligner.align(t) for t in part["text"]], columns=[c.split()[0] for c in COLUMNS.split(", ")[1:]])
                found.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield found

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(batches, COLUMNS)


def same_counts(rows: DataFrame, same: np.ndarray) -> DataFrame:
    """(pair, n) of the groups kept as bare ids, summed in one vector for each task."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_kept()
        total = np.zeros(len(same), np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["same"]), "<u4"), minlength=len(same))
        ids = np.flatnonzero(total)
        yield pd.DataFrame({"pair": ids * SECOND_IDS + same[ids], "n": total[ids]})

    return rows.select("same").mapInPandas(batches, "pair long, n long")


def align_corpus(docs: DataFrame, first: bytes, second: bytes, text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups_sha256, n_links, n_best, count_sum.

    A pair's count is how many links of the corpus it has. n_best counts the document's links
    whose pair has the highest count of its second token; count_sum adds up all their counts."""
    spark, same = docs.sparkSession, Aligner(first, second).same
    rows = aligned(docs, first, second, text).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "same", "pairs", "times",
        F.when(F.col("n_a") > 0, F.length(F.translate("groups", "0123456789,|", "")) + 1).otherwise(0).cast("long").alias("n_groups"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )
    rows = stage(rows, "aligned-documents")
    others = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    counts = others.groupBy("pair").agg(F.sum("times").alias("n")).union(same_counts(rows, same))
    counts = stage(counts.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("second", F.col("pair") % SECOND_IDS), "pair-counts")
    highest = counts.groupBy("second").agg(F.max("n").alias("highest"))
    counts = stage(counts.join(highest, "second").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")), "ranked-pairs")

    # At most one row for each token of the first vocabulary.
    known = spark.createDataFrame([(i * SECOND_IDS + s,) for i, s in enumerate(same.tolist()) if s >= 0], "pair long")
    weights = np.zeros((2, len(same)), np.int64)
    for pair, n, best in counts.join(F.broadcast(known), "pair", "left_semi").collect():
        weights[:, pair // SECOND_IDS] = n, best
    shared = spark.sparkContext.broadcast(weights)

    def of_same(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_kept()
        for frame in frames:
            ids = [np.frombuffer(s, "<u4") for s in frame.pop("same")]
            n, best = np.array([shared.value[:, i].sum(1) for i in ids], np.int64).reshape(-1, 2).T
            yield frame.assign(links=list(map(len, ids)), counts=n, bests=best)

    small = counts.count() <= MOST_BROADCAST
    of_others = others.join(F.broadcast(counts) if small else counts, "pair").groupBy("row").agg(
        F.sum("times").alias("links"), F.sum(F.col("times") * F.col("n")).alias("counts"), F.sum(F.col("times") * F.col("best")).alias("bests")
    )
    sums = rows.select("row", "same").mapInPandas(of_same, "row long, links long, counts long, bests long").union(of_others)
    sums = sums.groupBy("row").agg(F.sum("links").alias("n_links"), F.sum("bests").alias("n_best"), F.sum("counts").alias("count_sum"))
    return rows.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
