"""Licence recognition from known sentences.

Texts are normalised: comment marks at line starts go, and lower-case letters and digits are left. Known licence
sentences are then found wherever they stand, however their lines are wrapped, and replaced by identifiers. A
licence rule is an ordered run of identifiers; a document carries every licence whose run appears in its own
sequence, in which other text does not count. A notice, such as "released under the MIT License", is an
introduction and a licence's name. Everything is built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import read_table

# Identifier and wording of known licence sentences. Case, punctuation and line breaks do not count, and
# <...> stands for up to twelve words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without restriction, including'
    " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
    " of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software.",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-hope": "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-permit": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and"
    " the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
    " and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of <...> nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.",
    "isc-permit": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
    " fee is hereby granted, provided that the above copyright notice and this permission notice appear in all"
    " copies.",
    "0bsd-permit": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
    " fee is hereby granted. THE SOFTWARE IS PROVIDED",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl2-title": "Mozilla Public License Version 2.0 1. Definitions",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "cc0-title": "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
    "cc0-deed": "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the"
    " software and accompanying documentation covered by this license",
    "zlib-permit": "Permission is granted to anyone to use this software for any purpose, including commercial"
    " applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "zlib-altered": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the"
    " original software.",
    "gnu-sample": "How to Apply These Terms to Your New Programs",
    "lgpl-sample": "How to Apply These Terms to Your New Libraries",
}
# Sentences after which the next notice is a sample for others to copy, not a statement about the text.
SAMPLES = ("gnu-sample", "lgpl-sample")
# Licence names and the sentences that show them, in order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-permit", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-permit",)),
    ("0BSD", ("0bsd-permit",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("Unlicense", ("unlicense-free",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-deed",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-permit", "zlib-altered")),
)
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_LATER = " (?:of the (?:gnu )?(?:lesser |affero )?(?:general public )?licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer)"


def _gnu(name: str, short: str, version: str) -> str:
    """The names of one version of a GNU licence."""
    return f"(?:(?:gnu )?{name}general public licen[sc]e|(?:gnu )?{short}){_BY_FSF}(?: version| v)? ?v?{version}"


# Identifier, licence and normalised names, as a regular expression, of licences that notices refer to. The
# first that fits counts.
NOTICES = {
    "mit-name": ("MIT", "(?:mit|expat)(?! 0)(?: licen[sc]e)?"),
    "apache-name": ("Apache-2.0", "apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?v?2(?: 0)?"),
    "gpl3-later-name": ("GPL-3.0-or-later", _gnu("", "gpl", "3(?: 0)?") + _LATER),
    "gpl3-name": ("GPL-3.0-only", _gnu("", "gpl", "3(?: 0)?")),
    "cc-by-nc-name": ("CC-BY-NC-4.0", "(?:cc by nc|creative commons attribution non ?commercial)(?: 4 0| international){1,2}"),
    "cc-by-name": ("CC-BY-4.0", "(?:cc by|creative commons attribution)(?: 4 0| international){1,2}"),
    "cc-by-sa-name": ("CC-BY-SA-4.0", "(?:cc by sa|creative commons attribution share ?alike)(?: 4 0| international){1,2}"),
    "gpl2-later-name": ("GPL-2.0-or-later", _gnu("", "gpl", "2(?: 0)?") + _LATER),
    "gpl2-name": ("GPL-2.0-only", _gnu("", "gpl", "2(?: 0)?")),
    "lgpl21-later-name": ("LGPL-2.1-or-later", _gnu("lesser ", "lgpl", "2 1") + _LATER),
    "lgpl21-name": ("LGPL-2.1-only", _gnu("lesser ", "lgpl", "2 1")),
    "lgpl3-later-name": ("LGPL-3.0-or-later", _gnu("lesser ", "lgpl", "3(?: 0)?") + _LATER),
    "lgpl3-name": ("LGPL-3.0-only", _gnu("lesser ", "lgpl", "3(?: 0)?")),
    "agpl3-later-name": ("AGPL-3.0-or-later", _gnu("affero ", "agpl", "3(?: 0)?") + _LATER),
    "agpl3-name": ("AGPL-3.0-only", _gnu("affero ", "agpl", "3(?: 0)?")),
    "mpl2-name": ("MPL-2.0", "(?:mozilla public licen[sc]e|mpl)(?: version| v)? ?v?2(?: 0)?"),
    "epl2-name": ("EPL-2.0", "(?:eclipse public licen[sc]e|epl)(?: version| v)? ?v?2(?: 0)?"),
    "bsd3-name": ("BSD-3-Clause", "(?:(?:bsd )?(?:3|three) clause(?: bsd)?|(?:new|modified|revised) bsd|bsd 3)(?: licen[sc]e)?"),
    "bsd2-name": ("BSD-2-Clause", "(?:(?:bsd )?(?:2|two) clause(?: bsd)?|simplified bsd|bsd 2)(?: licen[sc]e)?"),
    "isc-name": ("ISC", "isc(?: licen[sc]e)?"),
    "0bsd-name": ("0BSD", "0bsd"),
    "zlib-name": ("Zlib", "zlib(?: licen[sc]e)?"),
    "boost-name": ("BSL-1.0", "(?:boost software licen[sc]e(?: version)?|bsl) 1 0"),
    "unlicense-name": ("Unlicense", "unlicense"),
    "cc0-name": ("CC0-1.0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-sa-name": ("CC-BY-NC-SA-4.0", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: 4 0| international){1,2}"),
    "cc-by-nd-name": ("CC-BY-ND-4.0", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: 4 0| international){1,2}"),
    "cc-by-nc-nd-name": ("CC-BY-NC-ND-4.0", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: 4 0| international){1,2}"),
}
# What comes before a licence's name in a notice; further names may follow the first.
_INTRODUCTION = (
    r"(?:(?<!not )(?<!never )(?<!no longer )(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered|shared|offered|dual licen[sc]ed)"
    r" (?:under|by)|under the terms(?: and conditions)? of|subject to(?: the terms of)?|spdx licen[sc]e identifier)"
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?|\G (?:and|or))(?: the| an?)? "
)
# Every known sentence and notice holds one of these; texts without them are passed over.
CUES = (
    "(?i)licen[sc]e|permission|redistribut|warranty|public\\s+domain|altered\\s+source|apply\\s+these\\s+terms|creative\\s+commons"
    "|\\b(?:MIT|Expat|0?BSD|ISC|[AL]?GPL|MPL|EPL|BSL|Apache|zlib|CC0|CC[\\s-]+BY)"
)
_COMMENT_MARKS = r"(?m)^[ \t]*(?:(?://+|/?\*+/?|#+|;+|--+|%+|<!--+|>+|dnl\b|REM\b)[ \t]*)++"


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, with one space between groups of them; a plus means later versions too."""
    return " ".join(re.findall("[a-z0-9]+", sentence.lower().replace("+", " or later ")))


def _pattern(wording: str) -> str:
    """A wording as a regular expression for normalised text."""
    return "(?: [a-z0-9]+){0,12} ".join(normalised(part) for part in wording.split("<...>"))


def _sentence_ids(text: Column, patterns: Mapping[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    plain = F.replace(F.regexp_replace(text, _COMMENT_MARKS, ""), F.lit("+"), F.lit(" or later "))
    plain = F.btrim(F.regexp_replace(F.lower(plain), "[^a-z0-9]+", " "))
    known = rf"(?<![a-z0-9])(?:{'|'.join(patterns.values())})(?![a-z0-9])"
    # The leading space of a further name is part of its match.
    known = known.replace("(?<![a-z0-9])", r"(?:(?<![a-z0-9])|\G)", 1)
    found = F.regexp_extract_all(plain, F.lit(known), F.lit(0))

    def identifier(match: Column) -> Column:
        return F.coalesce(*(F.when(match.rlike(f"^(?:{_follow(p)})$"), F.lit(name)) for name, p in patterns.items()))

    return F.transform(found, identifier)


def _follow(pattern: str) -> str:
    """A pattern for a match taken out of its text, where it follows nothing."""
    return pattern.replace(r"\G ", " ")


def _without_samples(ids: Column, samples: Sequence[str], notices: Sequence[str]) -> Column:
    """Identifiers without each first notice after a sentence that announces a sample."""
    start = F.struct(F.lit(False).alias("open"), F.array().cast("array<string>").alias("left"))

    def step(state: Column, id_: Column) -> Column:
        sample = state["open"] & id_.isin(*notices)
        left = F.when(sample, state["left"]).otherwise(F.array_append(state["left"], id_))
        return F.struct((id_.isin(*samples) | (state["open"] & ~sample)).alias("open"), left.alias("left"))

    return F.aggregate(ids, start, step, lambda state: state["left"])


def _take_run(licenses: Column, name: str, run: Sequence[str]) -> Column:
    """``licenses`` (``names``, and the identifiers ``left``) after a rule has taken its run as often as it is there.

    Identifiers of a run that stays incomplete are left for shorter rules.
    """
    none, size = F.array().cast("array<string>"), len(run)
    start = F.struct(F.lit(False).alias("found"), none.alias("held"), none.alias("left"))

    def step(state: Column, id_: Column) -> Column:
        fits = F.get(F.array(*map(F.lit, run)), F.size(state["held"])) == id_
        last = fits & (F.size(state["held"]) == size - 1)
        held = F.when(last, none).when(fits, F.array_append(state["held"], id_)).otherwise(state["held"])
        left = F.when(fits, state["left"]).otherwise(F.array_append(state["left"], id_))
        return F.struct((state["found"] | last).alias("found"), held.alias("held"), left.alias("left"))

    def end(state: Column) -> Column:
        names = F.when(state["found"], F.array_append(licenses["names"], F.lit(name))).otherwise(licenses["names"])
        return F.struct(names.alias("names"), F.concat(state["left"], state["held"]).alias("left"))

    return F.aggregate(licenses["left"], start, step, end)


def find_licenses(
    docs: DataFrame,
    text_col: str = "text",
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    notices: Mapping[str, tuple[str, str]] = NOTICES,
    cues: str = CUES,
    samples: Sequence[str] = SAMPLES,
) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in order) and ``licenses`` (names, sorted).

    Other licences' sentences may stand between those of a rule. Each sentence counts for the longest rule
    that it completes, so a three-clause text is not also a two-clause one. Null and empty texts have none. Columns of these names are replaced.
    Other tables of sentences, rules and notices have the form of this module's; texts without ``cues`` are
    passed over.
    """
    none = F.array().cast("array<string>")
    patterns = {name: _pattern(wording) for name, wording in sentences.items()}
    patterns |= {name: f"{_INTRODUCTION}{names}" for name, (_, names) in notices.items()}
    rules = [*rules, *((licence, (name,)) for name, (licence, _) in notices.items())]
    ids = F.when(F.col(text_col).rlike(cues), _sentence_ids(F.col(text_col), patterns)).otherwise(none)
    stated = _without_samples(F.col("license_sentences"), samples, tuple(notices))
    state = F.struct(F.array().cast("array<string>").alias("names"), stated.alias("left"))
    found = docs.withColumn("license_sentences", ids).withColumn("licenses", state)
    for name, run in sorted(rules, key=lambda rule: -len(rule[1])):
        if len(run) > 1:
            found = found.withColumn("licenses", _take_run(F.col("licenses"), name, run))
    single = [F.when(F.array_contains("licenses.left", run[0]), F.lit(name)) for name, run in rules if len(run) == 1]
    names = F.concat("licenses.names", F.array_compact(F.array(*single)))
    return found.withColumn("licenses", F.when(F.size("license_sentences") > 0, F.array_sort(F.array_distinct(names))).otherwise(none))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licences and the licence sentences that show them."""
    return find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
