"""Finding licence notices in documents.

Texts are compared with licence templates by the Dice coefficient over sets of
word pairs.  A notice may fill a line, a sentence or a paragraph, or stand
amid other words.  So besides whole passages, the words from each place on
where a template's opening words occur are compared, as many as the template
has.  Whatever is similar enough to a template has a good part of its word
pairs, so one search for a few pairs of each template passes over most texts
and passages.  Everything is built-in column functions on a single row: no
Python workers, no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_corpus

#: What licences are called after "under", "under the" and the like.
NAMES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0")),
    ("MIT", ("MIT License", "MIT licence")),
    ("BSD", ("BSD License", "BSD licence")),
    ("BSD-2-Clause", ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                      "BSD-3-Clause")),
    ("BSD-4-Clause", ("BSD 4-Clause License", "4-Clause BSD License", "Original BSD License", "BSD-4-Clause")),
    ("ISC", ("ISC License",)),
    ("MPL-1.1", ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1")),
    ("MPL-2.0", ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0")),
    ("EPL-1.0", ("Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "EPL 1.0")),
    ("EPL-2.0", ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0")),
    ("BSL-1.0", ("Boost Software License, Version 1.0", "Boost Software License 1.0")),
    ("Artistic-2.0", ("Artistic License 2.0",)),
    ("Zlib", ("zlib License",)),
    ("CC0-1.0", ("CC0 1.0", "Creative Commons Zero 1.0", "CC0 1.0 Universal")),
)
#: Names that mean other things as well, and the words before "under" that make them licences.
INSTITUTIONS = ("MIT",)
GRANTS = ("licensed", "released", "distributed", "available", "published", "provided", "shared")
#: GNU licences: short and full name, and versions.
GNU = (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
       ("AGPL", "Affero General Public License", ("3.0",)))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. ")
#: Standard file headers and the texts by which variants differ.
HEADERS: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS "
                            "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                            "endorse or promote products derived from this software without specific prior written "
                            "permission."),
    ("BSD-4-Clause", _BSD + "3. All advertising materials mentioning features or use of this software must display the "
                            "following acknowledgement: This product includes software developed by"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
                "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, full, versions in GNU:
        for name in (f"GNU {full}", f"GNU {short}", short):
            yield from ((short, text) for text in _under(name))
            for version in versions:
                forms = {version, version.removesuffix(".0")}
                for form in sorted({f"{name}{v}{f}" for f in forms for v in (", version ", " v", " ")} | {f"{name}v{f}" for f in forms}):
                    yield from ((f"{short}-{version}", text) for text in _under(form))
        for work in ("program", "library", "file"):
            header = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                      f"{full} as published by the Free Software Foundation")
            yield short, header
            for version in versions:
                yield f"{short}-{version}", (f"{header}, either version {version.removesuffix('.0')} of the License, or (at "
                                             "your option) any later version.")


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, full in CREATIVE_COMMONS:
        for version, reach in (("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            for text in (f"CC {short} {version}", f"the CC {short} {version} license",
                         *(f"{a} Creative Commons {full} {version} {end}" for a in ("a", "the")
                           for end in (f"{reach} License", "License"))):
                yield f"CC-{short}-{version}", f"under {text}"


def _under(name: str) -> list[str]:
    return [f"under {name}", f"under the {name}", f"under the terms of the {name}"]


TEMPLATES: tuple[tuple[str, str], ...] = (
    *((license, text) for license, names in NAMES for name in names for text in _under(name)),
    *((name, f"{grant} under {article}{name}") for name in INSTITUTIONS for grant in GRANTS for article in ("", "the ")),
    *_gnu_notices(), *_creative_commons_notices(), *HEADERS)
LEAST = 0.8
#: Words of a template that open a window: its first pair.
OPENING = 2
_NOISE = r"[^\p{L}\p{N}]+"


def template_words(text: str) -> list[str]:
    """The words of a template, normalised as documents are."""
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template."""
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def needed_pairs(pairs: list[str], least: float) -> list[str]:
    """Pairs of a template of which every passage that is similar enough has at least one.

    Such a passage lacks fewer pairs than these.  The longest are taken, as
    other texts seldom have them.
    """
    shared = math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    return sorted(pairs, key=lambda p: (-len(p), p))[:len(pairs) - shared + 1]


def any_of(texts: set[str]) -> str:
    """A regular expression for any of ``texts`` as whole words, each letter read once."""
    tails: dict[str, set[str]] = {}
    for text in texts:
        tails.setdefault(text[:1], set()).add(text[1:])
    found = [r"(?![\p{L}\p{N}])" if not first else (_NOISE if first == " " else first) + any_of(rest)
             for first, rest in sorted(tails.items())]
    return found[0] if len(found) == 1 else f"(?:{'|'.join(found)})"


def _pairs(words: Column) -> Column:
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _passages(text: Column, openings: set[str], longest: int) -> Column:
    """Lines, paragraphs, sentences and the words from every opening on."""
    flat = F.regexp_replace(text, _NOISE, " ")
    window = rf"(?<![^ ])(?=((?:{'|'.join(sorted(openings))})(?: [^ ]++){{0,{longest}}}+))"
    whole = F.flatten(F.array(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.split(text, r"[.!?]+\s+")))
    return F.array_union(F.transform(whole, lambda p: F.trim(F.regexp_replace(p, _NOISE, " "))),
                         F.regexp_extract_all(flat, F.lit(window), F.lit(1)))


def license_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences whose notices a document holds.

    Each passage counts for its most similar template; among equally similar
    ones for that with more word pairs, then for the greater name.  Returns
    one row per input row: the id, ``license`` (that of the most similar
    passage; null if none reaches ``least``), ``similarity`` (its Dice
    coefficient) and ``licenses`` (those of all passages that reach it,
    sorted).  A licence without a version or variant (``GPL``) is left out
    beside one that has it (``GPL-2.0``).  Null and empty texts hold none.
    """
    known = [(name, template_words(text), template_pairs(text)) for name, text in templates]
    by_size: dict[int, list[Column]] = {}
    for name, words, pairs in known:
        by_size.setdefault(len(words), []).append(F.struct(
            F.lit(name).alias("name"), F.lit(" ".join(words[:OPENING])).alias("opening"),
            F.split(F.lit("|".join(pairs)), r"\|").alias("pairs")))
    table = F.array(*[F.struct(F.lit(n).alias("n"), F.array(*own).alias("templates")) for n, own in sorted(by_size.items())])
    needed = rf"(?:^|[^\p{{L}}\p{{N}}]){any_of({p for _, _, pairs in known for p in needed_pairs(pairs, least)})}"
    openings = {" ".join(words[:OPENING]) for _, words, _ in known}

    def compared(pairs: Column, templates: Column) -> Column:
        return F.transform(templates, lambda t: F.struct(
            (2 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))).alias("dice"),
            F.size(t["pairs"]).alias("size"), t["name"].alias("name")))

    def near(pairs: Column, templates: Column) -> Column:
        # sets can only be similar if their sizes are close
        return F.filter(templates, lambda t: (F.size(pairs) * (2 - least) >= F.size(t["pairs"]) * least - 1e-9)
                        & (F.size(t["pairs"]) * (2 - least) >= F.size(pairs) * least - 1e-9))

    def opened(passage: Column, group: Column) -> Column:
        # as many words as the templates have, if the passage begins as they do
        own = F.filter(group["templates"], lambda t: t["opening"] == F.get(passage["pairs"], F.lit(0)))
        return F.flatten(F.transform(F.array(F.struct(
            own.alias("templates"), _pairs(F.slice(passage["words"], F.lit(1), group["n"])).alias("pairs"))),
            lambda x: compared(x["pairs"], x["templates"])))

    def best(passage: Column) -> Column:
        return F.array_max(F.flatten(F.transform(table, lambda group: F.concat(
            compared(passage["pairs"], near(passage["pairs"], group["templates"])), opened(passage, group)))))

    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    passages = F.filter(_passages(text, openings, max(by_size) - OPENING), lambda p: p.rlike(needed))
    words = F.transform(passages, lambda p: F.split(p, " "))
    paired = F.transform(words, lambda w: F.struct(w.alias("words"), _pairs(w).alias("pairs")))
    matches = docs.select(F.col(id_col), F.when(text.rlike(needed), F.filter(
        F.transform(paired, best), lambda m: m["dice"] >= least)).otherwise(F.array()).alias("_all"))
    named = matches.select(id_col, "_all", F.array_distinct(F.transform("_all", lambda m: m["name"])).alias("_names"))
    own = named.select(id_col, F.filter("_all", lambda m: ~F.exists(
        F.col("_names"), lambda other: F.startswith(other, F.concat(m["name"], F.lit("-"))))).alias("_matches"))
    top = F.array_max("_matches")
    return own.select(id_col, top["name"].alias("license"), top["dice"].alias("similarity"),
                      F.array_sort(F.array_distinct(F.transform("_matches", lambda m: m["name"]))).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(read_corpus(spark, folder, "documents"))
