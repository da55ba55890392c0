"""Recognises licence texts and notices in documents by their sentences.

Each sentence of a document is normalised (lower case, letters and digits
only) and looked up among known licence sentences, which gives a sequence of
sentence identifiers.  A rule names the identifiers of one licence text in
their order; it matches where they follow one another with no other known
sentence in between, so unrelated prose inside a licence does no harm.
Where several rules start at one sentence, the longest counts, and a match
within a longer one (the notice that a licence text ends with) is left out.

Empty and NULL texts match nothing.  Rows that share a doc_id count as one
document of several texts, in the order of their hashes; a repeated row counts
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _free_software(thing: str, terms: str, version: str) -> str:
    """The first sentence of the notices that the Free Software Foundation's licences ask for."""
    return (f"this {thing} is free software you can redistribute it and or modify it under the terms of the gnu {terms} as "
            f"published by the free software foundation either version {version} of the license or at your option any later version")


# Known sentences by identifier, as they read after normalisation.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-terms": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-warranty": "unless required by applicable law or agreed to in writing software distributed under the license "
                       "is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation "
                 "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                 "permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                "portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the "
             "warranties of merchantability fitness for a particular purpose and noninfringement",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the "
                "implied warranty of merchantability or fitness for a particular purpose",
    "gpl-free": _free_software("program", "general public license", "3"),
    "gpl2-free": _free_software("program", "general public license", "2"),
    "gpl2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                 "public license version 2 as published by the free software foundation",
    "agpl-free": _free_software("program", "affero general public license", "3"),
    "lgpl2-free": _free_software("library", "lesser general public license", "2 1"),
    "lgpl3-free": _free_software("library", "lesser general public license", "3"),
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-copy": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "apache-text": "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 "
                   "through 9 of this document",
    "apache-notice-terms": "licensed under the apache license version 2 0 the license you may not use this file except in "
                           "compliance with the license",
    "gpl2-text": "gnu general public license version 2 june 1991",
    "gpl3-text": "this license refers to version 3 of the gnu general public license",
    "agpl-text": "this license refers to version 3 of the gnu affero general public license",
    "lgpl2-text": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-text": "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of "
                  "the gnu general public license supplemented by the additional permissions listed below",
    "mpl-text": "mozilla public license version 2 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that "
                 "the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc0-notice": "this work is dedicated to the public domain under cc0 1 0",
}

# Other wordings of these sentences in common use.
WORDINGS = [
    ("apache-notice", "licensed under the apache license version 2 0 the license"),
    ("apache-copy", "you may obtain a copy of the license at"),
    ("apache-copy", "you may obtain a copy of the license at https www apache org licenses license 2 0"),
    ("gpl-hope", SENTENCES["gpl-hope"].replace("program", "library")),
    ("lgpl2-free", _free_software("program", "lesser general public license", "2 1")),
    ("lgpl3-free", _free_software("program", "lesser general public license", "3")),
    ("mpl-copy", SENTENCES["mpl-copy"].replace("http", "https")),
    ("bsd-names", SENTENCES["bsd-names"].replace("copyright holder", "university")),
]

# Sentence identifiers of each licence text, in order.
RULES = [
    ("Apache-2.0", ["apache-text", "apache-notice-terms", "apache-copy", "apache-warranty"]),
    ("Apache-2.0", ["apache-text"]),
    ("Apache-2.0", ["apache-notice", "apache-terms", "apache-copy", "apache-warranty"]),
    ("Apache-2.0", ["apache-notice-terms", "apache-copy", "apache-warranty"]),
    ("Apache-2.0", ["apache-notice-terms"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant", "mit-keep", "as-is"]),
    ("MIT", ["mit-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0", ["gpl3-text", "gpl-free", "gpl-hope"]),
    ("GPL-3.0", ["gpl3-text"]),
    ("GPL-2.0-or-later", ["gpl2-free", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("GPL-2.0", ["gpl2-text", "gpl2-free", "gpl-hope"]),
    ("GPL-2.0", ["gpl2-text"]),
    ("GPL-2.0", ["gpl2-only", "gpl-hope"]),
    ("GPL-2.0", ["gpl2-only"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gpl-hope"]),
    ("AGPL-3.0-or-later", ["agpl-free"]),
    ("AGPL-3.0", ["agpl-text", "agpl-free", "gpl-hope"]),
    ("AGPL-3.0", ["agpl-text"]),
    ("LGPL-2.1-or-later", ["lgpl2-free", "gpl-hope"]),
    ("LGPL-2.1-or-later", ["lgpl2-free"]),
    ("LGPL-2.1", ["lgpl2-text", "lgpl2-free", "gpl-hope"]),
    ("LGPL-2.1", ["lgpl2-text"]),
    ("LGPL-3.0-or-later", ["lgpl3-free", "gpl-hope"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("LGPL-3.0", ["lgpl3-text"]),
    ("MPL-2.0", ["mpl-text", "mpl-notice", "mpl-copy"]),
    ("MPL-2.0", ["mpl-text"]),
    ("MPL-2.0", ["mpl-notice", "mpl-copy"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
]

# A sentence ends with its paragraph, and at a mark followed by white space and a capital or digit.  Lines may start with
# the marks of a comment.
_SENTENCE_END = r"\n[\s#*/;%-]*\n|(?<=[.:;!?])\s+(?=[\p{Lu}\d\"(])|(?<=[.!?])\n"
# It may also end with a line before a capitalised word, or after a colon or semicolon.  Where lines are wrapped it goes on
# there, so a sentence is looked up whole and in these pieces, which count where the whole is unknown.
_PIECE_END = r"(?<=[:;])\n|\n[\s#*/;%-]*(?=\p{Lu}\p{Ll})"


def known_sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, position, sentence_id) of every known licence sentence in ``docs`` (doc_id, text)."""
    table = docs.sparkSession.createDataFrame([*SENTENCES.items(), *WORDINGS], "sentence_id string, words string")
    lengths = [len(words) for words in [*SENTENCES.values(), *(words for _, words in WORDINGS)]]
    shortest, longest = min(lengths), max(lengths)
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("part"),
                        F.posexplode(F.split("text", _SENTENCE_END)).alias("place", "whole")).where(F.length("whole") >= shortest)
    pieces = whole.withColumn("pieces", F.split("whole", _PIECE_END))
    sentences = pieces.select("doc_id", "part", "place", F.posexplode(
        F.when(F.size("pieces") > 1, F.concat(F.array("whole"), "pieces")).otherwise(F.col("pieces"))).alias("piece", "sentence"))
    # Normalising only drops or keeps characters one by one, so a sentence shorter than the shortest known one is out.
    words = F.trim(F.regexp_replace(F.lower("sentence"), r"[^\p{L}\p{N}]+", " "))
    known = (sentences.where(F.length("sentence") >= shortest)
             .select("doc_id", "part", "place", "piece", words.alias("words"))
             .where(F.length("words").between(shortest, longest))
             .join(F.broadcast(table), "words"))
    return (known.groupBy("doc_id", "part", "place")
            .agg(F.min("piece").alias("first"), F.collect_set(F.struct("piece", "sentence_id")).alias("pieces"))
            .select("doc_id", "part", "place", F.explode(
                F.filter("pieces", lambda p: (F.col("first") > 0) | (p["piece"] == 0))).alias("known"))
            .select("doc_id", F.struct("part", "place", "known.piece").alias("position"), "known.sentence_id"))


def license_matches(docs: DataFrame) -> DataFrame:
    """(doc_id, license, sentences, first_sentence) of every rule match in ``docs`` (doc_id, text).

    ``sentences`` is the length of the rule, ``first_sentence`` the number of
    its first sentence among the document's known ones, from 0.
    """
    sequences = known_sentences(docs).groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "sentence_id"))),
                    lambda s: s["sentence_id"]).alias("ids"))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, ids)).alias("ids"))
                      for name, ids in sorted(RULES, key=lambda rule: -len(rule[1]))])

    def longest_at(start):
        return F.get(F.filter(rules, lambda r: F.slice("ids", start + 1, F.size(r["ids"])) == r["ids"]), F.lit(0))

    starts = F.sequence(F.lit(0), F.size("ids") - 1)
    found = F.filter(F.transform(starts, lambda i: F.struct(i.alias("first"), longest_at(i).alias("rule"))),
                     lambda m: m["rule"].isNotNull())
    reach = max(len(ids) for _, ids in RULES) - 1  # matches that start further back end before

    def is_outermost(match, i):
        before = F.slice("found", F.greatest(i - reach + 1, F.lit(1)), F.least(i, F.lit(reach)))
        end = match["first"] + F.size(match["rule"]["ids"])
        return ~F.exists(before, lambda m: m["first"] + F.size(m["rule"]["ids"]) >= end)

    matches = sequences.select("doc_id", found.alias("found")).select("doc_id", F.filter("found", is_outermost).alias("found"))
    return matches.select("doc_id", F.explode("found").alias("m")).select(
        "doc_id", F.col("m.rule.license").alias("license"),
        F.size("m.rule.ids").cast("long").alias("sentences"), F.col("m.first").cast("long").alias("first_sentence"))
