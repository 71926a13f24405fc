"""Which licences a text grants, read from its sentences.

A licence notice is a sequence of set phrases. The text is normalised (lower case, single
spaces, no punctuation around words) and cut into pieces where a sentence or line ends. Runs
of up to `MOST_PIECES` pieces are looked up by their hash among the known licence sentences,
so a sentence is found however it was wrapped, commented out or punctuated, but not in the
middle of another. The identifiers found, in text order, are then matched against rules: a
licence is recognised where the identifiers of its rule stand next to each other in that
order. Of the rules that match from one place on, the longest counts.

Known sentences and rules are tables; `catalogue` makes them from the constants below, and
`recognise` takes others, of any length, in their place. They are broadcast, so no text is
shuffled, only recognised sentences. A line that goes on in lower case continues the one
before it. Defined results for unusual input: NULL, empty and licence-free texts have no row;
repeated notices count once; an empty table gives an empty result; columns other than the
named ones are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, {2} of the License, or (at your option) any later version."
_AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS"'

# Known sentences by identifier, as published.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-notice-3": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "This project is licensed under the MIT License.",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": f"{_AS_IS}, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-opening": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-as-is": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.',
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl3-notice": "This work is licensed under the GNU General Public License version 3.",
    "gpl3-free": _GNU.format("program", "General Public License", "either version 3"),
    "gpl2-free": _GNU.format("program", "General Public License", "either version 2"),
    "agpl3-free": _GNU.format("program", "Affero General Public License", "either version 3"),
    "lgpl3-free": _GNU.format("program", "Lesser General Public License", "either version 3"),
    "lgpl3-free-2": _GNU.format("library", "Lesser General Public License", "either version 3"),
    "lgpl21-free": _GNU.format("library", "Lesser General Public License", "either version 2.1"),
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
}
# Sequences of identifiers and the licence that each shows.
RULES = [
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-notice-2"]), ("Apache-2.0", ["apache-notice-3"]),
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-condition", "mit-as-is"]),
    ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-2"]),
    ("BSD", ["bsd-opening", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-opening", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-opening", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl3-free"]), ("GPL-2.0", ["gpl2-free"]), ("AGPL-3.0", ["agpl3-free"]),
    ("LGPL-3.0", ["lgpl3-free"]), ("LGPL-3.0", ["lgpl3-free-2"]), ("LGPL-2.1", ["lgpl21-free"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
]
# What may follow a licence in a line "SPDX-License-Identifier: ...".
SPDX_ENDINGS = ("", "-only", "-or-later", "+")
HINT = r"(?i)licen[sc]|copyright|redistribut|warrant"
MOST_PIECES = 16

# Words that open a comment line; other comment markers are punctuation.
COMMENT = r"(?im)^[ \t]*(?:dnl|rem)[ \t]+"


def pieces(text: Column) -> Column:
    """The sentences and lines of a text, normalised and in order."""
    ended = F.regexp_replace(F.regexp_replace(text, COMMENT, ""), r"(?m)(SPDX-License-Identifier:.*)$", "$1.")
    joined = F.regexp_replace(ended, r"(?<![.:!?;])\r?\n[ \t]*(?=[a-z(])", " ")
    lines = F.regexp_replace(joined, r"[\r\n]+|(?<=[.:!?;])\s+", "\n")
    plain = F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}./+\n-]+|(?<![\p{L}\p{N}])[./+-]+|[./-]+(?![\p{L}\p{N}])", " ")
    return F.array_remove(F.transform(F.split(F.regexp_replace(plain, " +", " "), "\n"), lambda piece: F.trim(piece)), "")


def catalogue(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The known sentences (id, sentence) and the rules (licence, ids)."""
    named = sorted({licence for licence, _ in RULES})
    spdx = [(f"spdx-{n}{e}", f"SPDX-License-Identifier: {n}{e}", n) for n in named for e in SPDX_ENDINGS]
    sentences = [*SENTENCES.items(), *[(i, s) for i, s, _ in spdx]]
    return (
        spark.createDataFrame(sentences, "id string, sentence string"),
        spark.createDataFrame([*RULES, *[(n, [i]) for i, _, n in spdx]], "licence string, ids array<string>"),
    )


def recognise(docs: DataFrame, text: str = "text", known: DataFrame | None = None, rules: DataFrame | None = None) -> DataFrame:
    """(doc_id, licenses, sentence_ids) of every document in which a licence is recognised."""
    sentences, own_rules = catalogue(docs.sparkSession)
    rules = own_rules if rules is None else rules
    known = (sentences if known is None else known).select(F.xxhash64(F.array_join(pieces(F.col("sentence")), " ")).alias("hash"), "id")
    cut = docs.filter(F.col(text).rlike(HINT)).select("doc_id", pieces(F.col(text)).alias("pieces"))
    run = lambda place, n: F.xxhash64(F.array_join(F.slice("pieces", place, n), " "))
    starts = F.transform(
        "pieces",
        lambda _, i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(MOST_PIECES), F.size("pieces") - i)),
            lambda n: F.struct((i + 1).alias("place"), run(i + 1, n).alias("hash")),
        ),
    )
    found = (
        cut.select("doc_id", F.explode(F.flatten(starts)).alias("run")).select("doc_id", "run.*")
        .join(F.broadcast(known), "hash")
        .groupBy("doc_id")
        .agg(F.transform(F.sort_array(F.collect_set(F.struct("place", "id"))), lambda s: s["id"]).alias("sentence_ids"))
    )
    matched = found.select("doc_id", "sentence_ids", F.posexplode("sentence_ids").alias("at", "first")).join(
        F.broadcast(rules.withColumn("first", F.get("ids", F.lit(0)))), "first"
    ).filter(F.slice("sentence_ids", F.col("at") + 1, F.size("ids")) == F.col("ids"))
    longest = matched.groupBy("doc_id", "sentence_ids", "at").agg(F.max_by("licence", F.size("ids")).alias("licence"))
    return longest.groupBy("doc_id", "sentence_ids").agg(F.sort_array(F.collect_set("licence")).alias("licenses")).select(
        "doc_id", "licenses", "sentence_ids"
    )
