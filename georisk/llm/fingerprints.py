"""Document fingerprints from the words that tell documents apart.

Very common words say nothing about a text, very rare ones are often slips. Only words whose
inverse document frequency lies in a chosen band form the lexicon. A single hash over all of
a text's lexicon words would change with every edit, so each part of the fingerprint uses a
random piece of the lexicon: those words whose hash begins with the part's number. The piece
is halved as long as its lower half has a word of the text; what is left is sorted and hashed.
A part whose piece has no word of the text takes over the next part that has. The more words
two texts share, the more parts agree, for short and long texts alike.

Document frequencies are counted over the whole corpus in `BUCKETS` classes of word hashes, so
what is kept of them has a fixed size. A class also counts the rare words that fall into it,
about a thousandth of all documents at most, far below the band's upper end.

Defined results for unusual input: NULL and empty texts, and texts without lexicon words, all
have the fingerprint of an empty set of words; equal texts have equal fingerprints; an empty
table has no lexicon words to exclude; only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.llm.words import spaced, split_words

BUCKETS = 1 << 18
PART_BITS = 4
PARTS = 1 << PART_BITS
HASH_BITS = 62
PIECE = 1 << (HASH_BITS - PART_BITS)  # hashes that begin with the same part number
MIN_IDF = 3.0  # words in more than a twentieth of the documents are left out
MAX_IDF = 16.0  # and those in fewer than one of nine million


def word_hashes(text: Column) -> Column:
    """Distinct hashes of the lower-case words of a text."""
    words = split_words(spaced(F.lower(text)))
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << HASH_BITS) - 1))))


def lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF, text: str = "text") -> bytes:
    """A byte for every class of words: 1 if its inverse document frequency lies in the band."""
    classes = docs.select(F.explode(word_hashes(F.col(text))).alias("word")).groupBy((F.col("word") % BUCKETS).alias("class"))
    n_docs = max(docs.count(), 1)
    idf = F.log(F.lit(float(n_docs)) / F.col("count"))
    outside = classes.count().filter(~idf.between(min_idf, max_idf)).select("class").collect()
    kept = bytearray(b"\x01" * BUCKETS)
    for row in outside:
        kept[row[0]] = 0
    return bytes(kept)


def lexicon_words(text: Column, kept: bytes) -> Column:
    """The hashes of a text's words that belong to the lexicon."""
    return F.filter(
        word_hashes(text), lambda w: F.substring(F.lit(kept), (w % BUCKETS + 1).cast("int"), F.lit(1)) == F.lit(b"\x01")
    )


def piece_words(words: Column) -> Column:
    """What halving leaves of every part's piece, in order, from the sorted word hashes of a text.

    The first word of a part settles how often its piece is halved, so one walk is enough."""
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("piece_end"), zero.alias("part_end"), F.array().cast("array<bigint>").alias("kept"))

    def add(a: Column, w: Column) -> Column:
        inside = w.bitwiseAND(F.lit(PIECE - 1))
        size = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(inside)))
        kept = F.concat(a["kept"], F.array(w)).alias("kept")
        first = F.struct((w - inside + size).alias("piece_end"), (w - inside + F.lit(PIECE)).alias("part_end"), kept)
        further = F.struct(a["piece_end"].alias("piece_end"), a["part_end"].alias("part_end"), kept)
        return F.when(w >= a["part_end"], first).when(w < a["piece_end"], further).otherwise(a)

    return F.aggregate(words, start, add, lambda a: a["kept"])


def part_hashes(kept: Column, numbers: Column) -> Column:
    """A hash for every part, NULL where the text has no word. `numbers` are the parts of the `kept` words."""

    def of_part(i: Column) -> Column:
        first = F.array_position(numbers, i)
        count = F.size(numbers) - F.size(F.array_remove(numbers, i))
        return F.when(first > 0, F.substring(F.lpad(F.hex(F.xxhash64(F.slice(kept, first.cast("int"), count))), 16, "0"), 1, 8))

    return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")), of_part)


def joined_parts(parts: Column) -> Column:
    """The fingerprint: every part, or the next one that has words."""
    following = lambda i: F.get(F.array_compact(F.slice(F.concat(parts, parts), i + 1, F.lit(PARTS))), F.lit(0))
    return F.array_join(F.transform(parts, lambda p, i: F.coalesce(p, following(i), F.lit("0" * 8))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1."""
    same = F.zip_with(F.split(a, ","), F.split(b, ","), lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.lit(float(PARTS))


def fingerprints(docs: DataFrame, kept: bytes, *texts: str) -> DataFrame:
    """`docs` with a column <text>_fingerprint for every text column named."""
    # Each step reads the stored column of the one before it more than once.
    steps = (
        ("words", lambda t: F.sort_array(lexicon_words(F.col(t), kept))),
        ("kept", lambda t: piece_words(F.col(f"_{t}_words"))),
        ("numbers", lambda t: F.transform(f"_{t}_kept", lambda w: F.shiftright(w, HASH_BITS - PART_BITS))),
        ("parts", lambda t: part_hashes(F.col(f"_{t}_kept"), F.col(f"_{t}_numbers"))),
    )
    found = docs
    for name, step in steps:
        found = found.withColumns({f"_{t}_{name}": step(t) for t in texts})
    return found.withColumns({f"{t}_fingerprint": joined_parts(F.col(f"_{t}_parts")) for t in texts}).drop(
        *[f"_{t}_{name}" for t in texts for name, _ in steps]
    )
