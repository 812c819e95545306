"""Recognises licence statements by their sentences.

A document is normalised and cut into sentences, which are looked up among the known
licence sentences, also where they are wrapped over several lines. A licence rule is an ordered sequence of such sentence
identifiers. It matches where the document's known sentences hold that sequence
without another known one in between; sentences that belong to no licence don't
interrupt it.

Statements such as "This project is released under the terms of the MIT License" differ in
their first words only. These are normalised to "licensed under", so that one known
sentence for each name of a licence is enough.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.rows import named

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.",
)
_BSD_DISCLAIMER = ("... \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties "
                   "of merchantability and fitness for a particular purpose are disclaimed.")

_GPL_NOTICE = "You can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} ..."

#: Licence name -> its rules, each a sequence of sentences. One that starts with "..." may begin
#: within a sentence of the text, after words that differ from notice to notice, such as a holder's
#: name. One that ends with " ..." may go on there.
LICENCE_RULES: dict[str, tuple[tuple[str, ...], ...]] = {
    "Apache-2.0": (
        ("Licensed under the Apache License, Version 2.0.",),
        ("Licensed under the Apache License, Version 2.0 (the \"License\").",
         "You may not use this file except in compliance with the License."),
        ("Apache License Version 2.0, January 2004",),
    ),
    "MIT": (
        ("Released under the MIT License.",),
        ("Licensed under the MIT License.",),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial "
         "portions of the Software.", "The Software is provided \"as is\", without warranty of any kind."),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial "
         "portions of the Software.",
         "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited "
         "to the warranties of merchantability, fitness for a particular purpose and noninfringement."),
    ),
    "GPL-3.0": (
        ("This work is licensed under the GNU General Public License, version 3.",),
        # Programs put their own name before "is free software:".
        ("You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
         "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",),
        ("GNU General Public License Version 3, 29 June 2007",),
    ),
    "GPL-2.0": (
        (_GPL_NOTICE.format("General Public License", "; either version 2 of the License"),),
        (_GPL_NOTICE.format("General Public License", ", either version 2 of the License"),),
        ("GNU General Public License Version 2, June 1991",),
    ),
    "LGPL-2.1": (
        (_GPL_NOTICE.format("Lesser General Public License", "; either version 2.1 of the License"),),
        ("GNU Lesser General Public License Version 2.1, February 1999",),
    ),
    "LGPL-3.0": (
        (_GPL_NOTICE.format("Lesser General Public License", ", either version 3 of the License"),),
        ("GNU Lesser General Public License Version 3, 29 June 2007",),
    ),
    "AGPL-3.0": (
        (_GPL_NOTICE.format("Affero General Public License", ", either version 3 of the License"),),
        ("GNU Affero General Public License Version 3, 19 November 2007",),
    ),
    "MPL-2.0": (
        ("This Source Code Form is subject to the terms of the Mozilla Public License ...",),
        ("Mozilla Public License Version 2.0",),
    ),
    "ISC": (
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    ),
    "CC0-1.0": (("... has waived all copyright and related or neighboring rights to ...",),),
    "Unlicense": (("This is free and unencumbered software released into the public domain.",),),
    "CC-BY-NC-4.0": (
        ("Licensed under CC BY-NC 4.0.",),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",),
    ),
    "CC-BY-4.0": (
        ("Licensed under CC BY 4.0.",),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    ),
    "CC-BY-SA-4.0": (
        ("Licensed under CC BY-SA 4.0.",),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
    ),
    "BSD-2-Clause": ((*_BSD_CONDITIONS, _BSD_DISCLAIMER),),
    "BSD-3-Clause": (
        (*_BSD_CONDITIONS, "... be used to endorse or promote products derived from this software without specific prior "
                           "written permission."),
    ),
}


#: What licences are called in statements, after "licensed under the".
LICENCE_NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2.0", "Apache 2 License",
                   "Apache 2.0 License"),
    "MIT": ("MIT", "MIT License", "MIT Licence", "Expat License"),
    "GPL-2.0": ("GPL 2.0", "GPLv2", "GPL v2", "GPL version 2", "GNU GPL v2", "GNU GPLv2", "GNU GPL version 2",
                "GNU General Public License v2", "GNU General Public License v2.0", "GNU General Public License version 2",
                "GNU General Public License version 2.0"),
    "GPL-3.0": ("GPL 3.0", "GPLv3", "GPL v3", "GPL version 3", "GNU GPL v3", "GNU GPLv3", "GNU GPL version 3",
                "GNU General Public License v3", "GNU General Public License v3.0", "GNU General Public License version 3",
                "GNU General Public License version 3.0"),
    "LGPL-2.1": ("LGPL 2.1", "LGPLv2.1", "LGPL v2.1", "GNU LGPL v2.1", "GNU Lesser General Public License v2.1",
                 "GNU Lesser General Public License version 2.1"),
    "LGPL-3.0": ("LGPL 3.0", "LGPLv3", "LGPL v3", "GNU LGPL v3", "GNU Lesser General Public License v3",
                 "GNU Lesser General Public License v3.0", "GNU Lesser General Public License version 3"),
    "AGPL-3.0": ("AGPL 3.0", "AGPLv3", "AGPL v3", "GNU AGPL v3", "GNU AGPLv3", "GNU Affero General Public License v3",
                 "GNU Affero General Public License v3.0", "GNU Affero General Public License version 3"),
    "MPL-2.0": ("MPL 2.0", "MPLv2", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC", "ISC License"),
    "CC0-1.0": ("CC0", "CC0 1.0", "Creative Commons Zero"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "Unlicense": ("Unlicense",),
}

#: Before "is licensed under", these words mean that a sentence doesn't state its own licence.
_NO_STATEMENT = ("not", "never", "no", "neither", "if", "unless", "whether", "that", "which", "who", "when", "where", "whose",
                 "because", "since", "what", "anything", "nothing", "most", "many", "some", "few", "other", "others")
_OWN_WORD = rf"(?!(?:{'|'.join(_NO_STATEMENT)})[ \n])[^ \n|]+[ \n]"
_STATEMENT = (
    rf"(?<![^|\n])(?:(?:{_OWN_WORD}){{1,10}}?(?:is|are)[ \n](?:hereby[ \n]|made[ \n])?|copyright[ \n](?:[^ \n|]+[ \n]){{0,10}}?)?"
    r"(?:licensed|released|distributed|available|published|provided)[ \n]under[ \n]"
    r"(?:the[ \n])?(?:terms[ \n](?:and[ \n]conditions[ \n])?of[ \n])?(?:the[ \n]|an?[ \n])?"
    r"|(?<![^|\n ])spdx[ \n]license[ \n]identifier[ \n|]")


def licence_sentences(text: F.Column) -> F.Column:
    """``marked_sentences`` with the first words of licence statements made alike."""
    def normalised(marked: F.Column) -> F.Column:
        stated = marked.contains("under") | marked.contains("spdx")  # spares other texts the search
        return F.when(stated, F.regexp_replace(marked, _STATEMENT, "licensed under ")).otherwise(marked)
    return F.transform(F.array(marked_sentences(text)), normalised)[0]  # works the marked text out once


def marked_sentences(text: F.Column) -> F.Column:
    """The text in lower case, with one sign between words: a blank, a line break, or ``|`` where a
    sentence surely ends. Only letters, digits and the dots within numbers are kept.

    A sentence ends at ``.``, ``!``, ``?``, ``:`` or ``;`` before a blank or the end, and at a line
    without letters and digits. At other line breaks it may end or go on, as in wrapped paragraphs.
    """
    marked = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    marked = F.regexp_replace(marked, r"[^\p{L}\p{N}\n.!?:;]+|[!?:;](?=[\p{L}\p{N}])|\.(?=\p{L})", " ")
    marked = F.regexp_replace(marked, r"[.!?:;]+(?=[ \n]|$)[ \n]*|\n *\n[ \n]*", "|")
    return F.regexp_replace(marked, r" +(?=[ \n|]|$)|(?<=[\n|]) +|^ +", "")


def _known_sentences(rules: list[tuple[str, bool, bool]]) -> str:
    """Pattern that finds sentences, given as (words, may begin within one, may go on)."""
    kinds = []
    for goes_on in (False, True):  # whole sentences first
        for within in (False, True):
            # Longer ones first: the start of a wrapped sentence can be a known sentence too.
            by_first: dict[str, list[str]] = {}  # one look at the first word rules out most places
            for s, *kind in sorted(rules, key=lambda r: (-len(r[0]), r)):
                if kind == [within, goes_on]:
                    first, *others = re.escape(s).split("\\ ")
                    by_first.setdefault(first, []).append("".join(f"[ \\n]{w}" for w in others))
            if by_first:
                words = "|".join(f"{first}(?:{'|'.join(others)})" for first, others in by_first.items())
                kinds.append(rf"(?<![^|\n{' ' * within}])(?:{words})(?![^|\n{' ' * goes_on}])")
    # All begin with a word, so places within words are ruled out first.
    return rf"(?<![^|\n ])(?:{'|'.join(kinds) or '(?!)'})"


def recognise_licences(docs: DataFrame, rules: dict[str, tuple[tuple[str, ...], ...]] | None = None,
                       text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``licences`` (names found, sorted) and ``licence_sentences`` (how many of the
    document's sentences are known ones).

    A null or empty text has no licence. A licence stated several times is named once. The
    rules are part of the plan, so they should number hundreds, not millions.
    """
    if rules is None:
        rules = {name: LICENCE_RULES.get(name, ()) + tuple((f"Licensed under {n} ...",) for n in LICENCE_NAMES.get(name, ()))
                 for name in {**LICENCE_RULES, **LICENCE_NAMES}}
    spark = docs.sparkSession
    sentences = sorted({s for sequences in rules.values() for sequence in sequences for s in sequence})
    marked = spark.range(1).select(*[licence_sentences(F.lit(s)).alias(f"s{k}") for k, s in enumerate(sentences)]).first()
    # A rule's sentence may itself be cut, as after a colon. Only its first piece can begin within
    # another sentence, and only its last one can go on.
    pieces = {s: [p.strip() for p in m.replace("\n", " ").split("|") if p.strip()] for s, m in zip(sentences, marked)}
    ids = {p: str(k) for k, p in enumerate(sorted({p for found in pieces.values() for p in found}))}
    pattern = _known_sentences(list({(p, k == 0 and s.startswith("..."), k == len(found) - 1 and s.endswith(" ...")) for s, found in pieces.items()
                                     for k, p in enumerate(found)}))
    known = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
    patterns = F.array(*[F.struct(F.lit("," + "".join(f"{ids[p]}," for s in sequence for p in pieces[s])).alias("ids"),
                                  F.lit(name).alias("name"))
                         for name, sequences in sorted(rules.items()) for sequence in sequences])

    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("licences", "licence_sentences")]
    found = F.transform(F.regexp_extract_all(licence_sentences(named(text)), F.lit(pattern), F.lit(0)),
                        lambda s: known[F.translate(s, "\n", " ")])
    marked = docs.select(*map(named, kept), F.coalesce(found, F.array().cast("array<string>")).alias("__ids"))
    # A comma on both sides of each id keeps 1 from matching within 11.
    held = F.concat(F.lit(","), F.array_join("__ids", ","), F.lit(","))
    names = F.transform(F.filter(patterns, lambda r: held.contains(r["ids"])), lambda r: r["name"])
    return marked.select(*map(named, kept), F.when(F.size("__ids") > 0, F.array_sort(F.array_distinct(names)))
                         .otherwise(F.array().cast("array<string>")).alias("licences"),
                         F.size("__ids").cast("long").alias("licence_sentences"))
