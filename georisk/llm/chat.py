"""Conversations cut into training windows of limited length.

A fold over the lengths of a conversation's turns finds where windows begin: each takes turns
as long as they fit the budget, together with all that is repeated in it. The system turn is
repeated in every window, and the last turns before a window up to a limited number of tokens,
fewer if its first new turn needs the room. No turn is ever cut. What is repeated is masked:
the loss covers every assistant turn in exactly one window.

A turn is written as <s>role, line break, text</s>. Strings that control this or another
common template lose their meaning inside a text by a backslash, which `unescape` takes out
again; texts that already hold such backslashes get one more.

Defined results for unusual input: NULL texts and roles are empty; turns are ordered by turn,
role and text, NULL first; repeated rows are turns of their own; a turn that doesn't fit the
budget beside the system turn shares its window with that alone, and only such a window is over
the budget; an empty table gives an empty result; only conv_id, turn, role
and text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
TURN_TOKENS = 4  # for role and marks
_CONTROL = r"(?=/?(?:s>|INST\]|SYS>>)|\|)"


def escape(text: Column) -> Column:
    """`text` without any control string of a chat template."""
    return F.regexp_replace(text, rf"([<\[]\\*){_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def tokens(text: Column) -> Column:
    """An estimate of a turn's tokens, those around the text included."""
    return (F.ceil(F.octet_length(text) / 4) + TURN_TOKENS).cast("long")


def _cuts(turns: Column, systems: Column, room: Column, history: int) -> Column:
    """Where windows begin: the places of each one's first repeated and first new turn.

    `turns` holds (place, end, tokens) in order, the first `systems` of them system turns; `room`
    is what a window has for the others."""
    most = history // TURN_TOKENS  # turns in the history

    def add(a: Column, t: Column) -> Column:
        start = t["end"] - t["tokens"]
        spare = F.least(F.lit(history), room - t["tokens"])
        before = F.slice(turns, F.greatest(t["place"] - most, F.lit(1)), F.least(t["place"] - 1, F.lit(most)))
        back = F.filter(before, lambda b: (b["place"] > systems) & (b["end"] - b["tokens"] >= start - spare))
        first = F.get(back, F.lit(0))
        begun = F.struct(
            (room + F.coalesce(first["end"] - first["tokens"], start)).alias("edge"),
            F.concat(a["cuts"], F.array(F.struct(F.coalesce(first["place"], t["place"]).alias("back"), t["place"].alias("new")))).alias("cuts"),
        )
        return F.when((t["place"] > systems + 1) & (t["end"] > a["edge"]), begun).otherwise(a)

    whole = F.array(F.struct(F.lit(1).alias("back"), F.lit(1).alias("new")))
    return F.aggregate(turns, F.struct(room.alias("edge"), whole.alias("cuts")), add, lambda a: a["cuts"])


def windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """(conv_id, window, n_turns, n_repeated, text, loss): the windows of every conversation.

    `loss` holds the spans (start, end) of the assistant texts to learn, in code points of
    `text`. The first n_repeated turns of a window are repeated ones. `history` is at most `budget`."""
    if not 0 <= history <= budget:
        raise ValueError("history must lie between 0 and the budget")
    conv = Window.partitionBy("conv_id")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("place", F.row_number().over(conv.orderBy("turn", "role", "text")))
    # Turn `place` ends `end` tokens into the conversation; a system turn at its start counts apart.
    system = (F.col("place") == 1) & (F.col("role") == "system")
    lengths = turns.select("conv_id", "place", system.alias("system"), tokens("text").alias("tokens")).withColumn(
        "end", F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).over(conv.orderBy("place"))
    )
    folded = lengths.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "end", "tokens"))).alias("t"),
        F.max(F.col("system").cast("int")).alias("systems"),
        F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))), F.lit(0)).alias("system_tokens"),
    ).withColumn("cuts", _cuts(F.col("t"), F.col("systems"), budget - F.col("system_tokens"), history))
    cut = lambda c, i: F.struct(
        (i + 1).alias("window"), c["back"].alias("back"), c["new"].alias("new"),
        F.coalesce(F.get("cuts", i + 1)["new"] - 1, F.size("t")).alias("last"),
    )
    again = F.when((F.col("systems") == 1) & (F.col("c.window") > 1), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    uses = (
        folded.select("conv_id", "systems", F.explode(F.transform("cuts", cut)).alias("c"))
        .select("conv_id", "c.window", "c.new", F.explode(F.concat(again, F.sequence("c.back", "c.last"))).alias("place"))
        .select("conv_id", "place", F.struct("window", (F.col("place") < F.col("new")).alias("repeated")).alias("use"))
    )
    # A NULL conv_id is a conversation too.
    u = uses.withColumnsRenamed({"conv_id": "_conv", "place": "_place"})
    placed = turns.join(u, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    turn = F.struct("place", F.col("use.repeated").alias("repeated"), "role", head.alias("head"), body.alias("body"))
    grouped = placed.groupBy("conv_id", F.col("use.window").alias("window")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    learn = lambda t: ~t["repeated"] & (t["role"] == "assistant")
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def span(a: Column, t: Column) -> Column:
        start = a["end"] + F.length(t["head"])
        end = start + F.length(t["body"])
        spans = F.when(learn(t), F.concat(a["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(a["spans"])
        return F.struct((end + len(CLOSE)).alias("end"), spans.alias("spans"))

    return grouped.select(
        "conv_id", "window", F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("turns", nothing, span, lambda a: a["spans"]).alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted_chars) from the windows' text and masks alone.

    `turns` lists role, line break and text of every turn, `learned` every text under the loss."""
    parts = F.slice(F.split("text", CLOSE, -1), F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    turns = F.transform(parts, lambda p: unescape(F.substring(p, F.lit(len(OPEN) + 1), F.length(p))))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    window = F.struct("window", turns.alias("turns"), learned.alias("learned"))
    by_conv = formatted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(window)).alias("w"), F.sum(F.length("text")).alias("formatted_chars")
    )
    return by_conv.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "formatted_chars")
