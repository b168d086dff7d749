"""Licences in texts, recognised by their sentences.

A text is cut into sentences, which are reduced to letters and digits and
looked up in a table of known licence sentences. What is left is a short
sequence of identifiers per text, and rules say which sequences make a
licence: the longest rules come first, and what a rule has used is gone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.common import row_key
from tabwise.sources.tables import read_table

#: Sentences of full licence texts and of notices, by identifier. The GPL's begin
#: after "... is free software", where programs put their own names.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl-grant-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-grant-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-grant-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-grant-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-grant-3": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

#: Names of licences as notices of one sentence give them, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License", "MIT licence"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD License"],
    "ISC": ["ISC License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

#: How a notice of one sentence begins, up to the licence's name.
OPENINGS = [f"{what}{how} under the{terms}" for what in ("", "This work is ", "This software is ", "This project is ", "This file is ", "The code is ")
            for how in ("licensed", "released", "distributed", "available", "made available") for terms in ("", " terms of the")]

#: Sequences of sentences that make a licence; the first that fits is taken.
RULES = [
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["apache-grant", "apache-use"], "Apache-2.0"),
    (["apache-grant"], "Apache-2.0"),
    (["isc-grant"], "ISC"),
    (["gpl-grant-2"], "GPL-2.0-or-later"),
    (["gpl-grant-3"], "GPL-3.0-or-later"),
    (["lgpl-grant-2.1"], "LGPL-2.1-or-later"),
    (["lgpl-grant-3"], "LGPL-3.0-or-later"),
    (["agpl-grant-3"], "AGPL-3.0-or-later"),
    (["mpl-grant"], "MPL-2.0"),
    (["unlicense-grant"], "Unlicense"),
    *(([f"notice-{name}"], name) for name in NAMES),
]
TAGGED = sorted({name for _, name in RULES})
RULES += [([f"tag-{name}"], name) for name in TAGGED]

#: What no known sentence lacks: single words, since a line may end between any two.
LIKELY = r"(?i)(?<![\p{L}\p{N}])(under|option)(?![\p{L}\p{N}])|permission|copyright|redistribut|domain|compliance|mozilla|identifier"

#: Where a sentence ends: after its last sign, or at an empty line. The points of "v. 2.0"
#: and "Inc." are no ends, nor is the colon of a licence tag.
BETWEEN_SENTENCES = r"(?<=[.;:!?])(?!(?<=\b[vV]\.)\W+\d)(?<!License-Identifier:)(?<!\bInc\.)(?<!\bLtd\.)(?<!\bCorp\.)(?<!\bCo\.)\s+|\n\s*\n"

#: Signs that begin or end the lines of comments in source files.
COMMENT_SIGNS = r"(?m)^[ \t]*(?:/{2,}|/\*+|\*+/?|#+|;+|--+|%+|<!--|\"{3}|'{3})[ \t]*|[ \t]*(?:\*+/|-->)[ \t]*\r?$"

#: Lines that name the holder of a copyright; they end no sentence, but stand before the first.
COPYRIGHT_LINES = r"(?im)^[ \t]*(?:copyright[ \t]*(?:\(c\)|©|[0-9]{4})|\(c\)|©).*$|^[ \t]*all rights reserved\.?[ \t]*\r?$"

#: The holder in the clause on names, which each project puts in for itself.
HOLDER = r"^neither (?:the )?names? of .{1,300}? nor the names of (?:its|their|the) contributors\b"


def reduced(sentence: Column) -> Column:
    """Small letters and digits with single spaces; "the" before a name doesn't count."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    named = F.regexp_replace(plain, HOLDER, "neither the name of the copyright holder nor the names of its contributors")
    return F.regexp_replace(named, r"\bunder the\b", "under")


def _parts(identifier: str) -> dict[str, str]:
    """The sentences of a known text, cut like any text; where there are several, their identifiers have numbers."""
    parts = re.split(BETWEEN_SENTENCES, SENTENCES.get(identifier, ""))
    return {identifier: parts[0]} if len(parts) == 1 else {f"{identifier}/{n}": part for n, part in enumerate(parts, 1)}


def known_sentences(spark: SparkSession) -> DataFrame:
    """The table of known sentences: identifier and reduced sentence."""
    rows = [part for i in SENTENCES for part in _parts(i).items()]
    rows += [(f"notice-{i}", f"{opening} {name}") for i, names in NAMES.items() for name in names for opening in OPENINGS]
    rows += [(f"tag-{name}", f"SPDX-License-Identifier: {name}") for name in TAGGED]
    return spark.createDataFrame(rows, "sentence_id string, sentence string").select(
        "sentence_id", reduced(F.col("sentence")).alias("sentence")).distinct()


def _candidates(text: Column) -> Column:
    """The sentences of a text without comment signs, and the lines of those that run over several."""
    plain = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), COMMENT_SIGNS, ""), COPYRIGHT_LINES, "\n")
    sentences = F.split(plain, BETWEEN_SENTENCES)

    def with_lines(s: Column) -> Column:
        lines = F.filter(F.split(s, "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]"))
        # A single line would be listed a second time.
        return F.when(F.contains(s, F.lit("\n")) & (F.size(lines) > 1), F.concat(F.array(s), lines)).otherwise(F.array(s))

    return F.flatten(F.transform(sentences, with_lines))


def _licences(sequence: Column) -> Column:
    """The licences in a sequence of sentence identifiers, each between two spaces of its own."""
    state = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(" " + "  ".join(part for i in ids for part in _parts(i)) + " ").alias("ids"), F.lit(name).alias("name"))
                       for ids, name in RULES])
    return F.aggregate(rules, state, lambda s, rule: F.when(F.contains(s["left"], rule["ids"]), F.struct(
        F.replace(s["left"], rule["ids"], F.lit(" | ")).alias("left"),
        F.array_union(s["found"], F.array(rule["name"])).alias("found"))).otherwise(s))["found"]


def find_licenses(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``rows``: identifier, ``licenses`` (SPDX, in order) and ``sentences``.

    ``sentences`` are the identifiers of all known sentences in order. NULL and
    empty texts have none; repeated rows each get their row; other columns are
    ignored.
    """
    keyed = rows.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    each = keyed.select("key", _candidates(F.col("text")).alias("s")).select("key", F.posexplode_outer("s").alias("at", "s"))
    # Every known sentence has one of these; the others need not be reduced.
    likely = each.where(F.col("s").rlike(LIKELY))
    found = (likely.select("key", "at", reduced(F.col("s")).alias("sentence"))
                   .join(F.broadcast(known_sentences(rows.sparkSession)), "sentence")
                   .groupBy("key").agg(F.array_sort(F.collect_set(F.struct("at", "sentence_id")))["sentence_id"].alias("sentences")))
    named = found.select("key", "sentences", F.array_sort(_licences(F.concat(
        F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")))).alias("licenses"))
    none = F.array().cast("array<string>")
    return keyed.drop("text").join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("licenses", none).alias("licenses"), F.coalesce("sentences", none).alias("sentences"))


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """The licences that each of the ``documents`` names or contains."""
    return find_licenses(read_table(spark, table_dir, "documents"))
