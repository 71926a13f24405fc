"""Secrets in texts, and which of them look live.

Patterns find candidates; whether one matters is a question for the whole corpus. A value
that many owners have, in documents of their own, is an example that people copied from some
manual, often with the lines around it. A value that one owner uses, in however many places,
is a credential, and so is one in a single document that others have copied whole. So the
hashes of all candidates are counted over distinct owners and distinct documents.

Texts are scanned once; only the candidates are shuffled, never the texts. Spans count in
code points, with an exclusive end. Defined results for unusual input: NULL and empty texts
hold no secrets; a NULL owner is an owner; repeated rows are scanned alike; an empty table
gives an empty result; columns other than the named ones are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.workspace import stage

# Kind of secret: pattern, group that holds the value, least length of the value. The order settles
# which of two spans with the same start comes first.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "key": (
        r"gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
        0,
        20,
    ),
}
EXAMPLE_OWNERS = 3  # a value with at least so many owners and different documents is an example
MASK = "[secret removed]"


def _placed(gaps: Column, found: Column, values: Column) -> Column:
    """Spans of the matches, from the texts between them and the texts they matched."""
    at = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(a: Column, m: Column) -> Column:
        start = a["end"] + F.length(m["gap"])
        end = start + F.length(m["match"])
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(a["spans"], F.array(span)).alias("spans"))

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))
    return F.aggregate(matches, at, add, lambda a: a["spans"])


def _spans_of(kind: str, rank: int) -> Column:
    """Spans of one kind in column text, whose matches are in the column named after the kind."""
    pattern, group, least = KINDS[kind]
    found = F.col(f"_{kind}")
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else found
    placed = F.when(F.size(found) > 0, _placed(F.split("text", pattern, -1), found, values))
    span = lambda s: F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), s["start"], s["end"], s["value"])
    return F.transform(F.filter(F.coalesce(placed, F.array()), lambda s: F.length(s["value"]) >= least), span)


def candidates(docs: DataFrame, owner: str = "source", text: str = "text") -> DataFrame:
    """One row per candidate: doc_id, owner, kind, rank of the kind, start, end, value, document."""
    scanned = docs.select("doc_id", F.col(owner).alias("owner"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    scanned = scanned.withColumns({f"_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, (p, _, _) in KINDS.items()})
    scanned = scanned.filter(F.greatest(*[F.size(f"_{k}") for k in KINDS]) > 0)
    spans = F.concat(*[_spans_of(kind, rank) for rank, kind in enumerate(KINDS)])
    return scanned.select("doc_id", "owner", F.xxhash64("text").alias("document"), F.explode(spans).alias("s")).select(
        "doc_id", "owner", "s.*", "document"
    )


def find_secrets(docs: DataFrame, owner: str = "source", text: str = "text") -> DataFrame:
    """Every candidate with the spread of its value and whether it looks live.

    Columns: doc_id, kind, rank, start, end, value_start, owners, documents, live."""
    found = stage(
        candidates(docs, owner, text).withColumns({
            "value_start": F.col("end") - F.length("value"), "value": F.sha2("value", 256),
        }),
        "secret-candidates",
    )
    spread = found.groupBy("value").agg(
        F.count_distinct(F.coalesce("owner", F.lit("\0"))).alias("owners"), F.count_distinct("document").alias("documents")
    )
    example = (F.col("owners") >= EXAMPLE_OWNERS) & (F.col("documents") >= EXAMPLE_OWNERS)
    return found.join(spread, "value").select(
        "doc_id", "kind", "rank", "start", "end", "value_start", "owners", "documents", (~example).alias("live")
    )


def by_document(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, spans): every document with its spans in order of start, then kind."""
    span = F.struct("start", "rank", "kind", "end", "value_start", "live")
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    return docs.select("doc_id").join(spans, "doc_id", "left")


def mask_live(docs: DataFrame, owner: str = "source", text: str = "text") -> DataFrame:
    """`docs` with the values of live-looking secrets replaced by a fixed mask; examples stay."""
    live = find_secrets(docs, owner, text).filter("live").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.sort_array(F.collect_set(F.struct("value_start", "end"))).alias("_spans")
    )
    # Spans that overlap or lie in each other are masked as one.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def cut(a: Column, s: Column) -> Column:
        between = F.substring(F.col(text), a["end"] + 1, s["value_start"] - a["end"])
        apart = s["value_start"] >= a["end"]
        return F.struct(
            F.when(apart, F.concat(a["text"], between, F.lit(MASK))).otherwise(a["text"]).alias("text"),
            F.greatest(a["end"], s["end"]).alias("end"),
        )

    rest = lambda a: F.concat(a["text"], F.substring(F.col(text), a["end"] + 1, F.length(text)))
    masked = F.when(live["_spans"].isNotNull(), F.aggregate(live["_spans"], start, cut, rest)).otherwise(docs[text])
    return docs.join(live, docs["doc_id"] == live["_doc"], "left").select(
        *[masked.alias(c) if c == text else docs[c] for c in docs.columns]
    )
