"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding most of them.

Many pieces of text are tokens as they stand. Which strings of the vocabulary come out of
the merges whole, when nothing else is around them, is worked out once, before the job
starts; not all do, so each is proven. While counting, such a piece adds one and is never
merged; only the other pieces go through the merges, and words seen before are looked up.

Special tokens inside a text count as one token each, as the vocabulary file's own library
does by default. Defined results for unusual input: NULL and empty texts have no bytes and
no tokens; repeated rows are counted alike; an empty table stays empty; columns other than
the named ones are not read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.llm.bpe import SPLIT_PATTERN, Transducer, WordMemo, kept_in_worker


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files of this kind.

    Printable Latin-1 characters stand for themselves, all other bytes for the letters from
    U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Counter(WordMemo):
    """Token counts of texts."""

    def __init__(self, vocabulary: bytes, whole: str | None = None):
        super().__init__()
        file = json.loads(vocabulary)
        letters = byte_letters()
        spelled = lambda token: bytes(map(letters.__getitem__, token))
        ranks = {bytes([b]): b for b in range(256)}
        for merge in file["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks.setdefault(spelled(left + right), len(ranks))
        special = [t["content"] for t in file["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.transducer = Transducer(ranks)
        self.whole = self.proven_whole() if whole is None else frozenset(whole.split("\0"))

    def proven_whole(self) -> frozenset[str]:
        """The strings of the vocabulary that are one piece of text and merge into one token."""
        found = set()
        for token, rank in self.transducer.ranks.items():
            try:
                piece = token.decode()
            except UnicodeDecodeError:
                continue  # part of a character: no text consists of it alone
            if self.pieces(piece) == [piece] and self.transducer.encode(token) == [rank]:
                found.add(piece)
        return frozenset(found)

    def of_piece(self, text: str) -> int:
        if text in self.whole:
            return 1
        return sum(1 if p in self.whole else len(self.transducer.encode(p.encode())) for p in self.pieces(text))

    def count(self, text: str | None) -> int:
        parts = self.special.split(text) if text else []
        return max(0, len(parts) - 1) + sum(sum(self.of_text(part)) for part in parts if part)


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = 1024, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    `vocabulary` is the content of the vocabulary's JSON file; it and the proven strings are
    sent to the workers, a few megabytes whatever the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, "\0".join(sorted(Counter(vocabulary).whole))))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = kept_in_worker(Counter, *shared.value)
        for frame in frames:
            n_tokens = [counter.count(t) for t in frame.pop("text")]
            yield frame.assign(n_tokens=n_tokens)

    sized = docs.select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text")
    )
    return sized.mapInPandas(batches, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
