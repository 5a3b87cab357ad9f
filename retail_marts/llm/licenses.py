"""Which licenses a text names, grants or quotes, by ordered signature rules.

Texts are compared as words: runs of letters and digits, joined by single spaces, in
either case. Hundreds of patterns describe how licenses are tagged, granted, named and
quoted. A pattern is tried only where its keyword stands. Where detections overlap, one that lies within another
of a stronger kind, or within a longer one of its own kind, is suppressed: "GNU
General Public License version 3" isn't also a license without a version.
Plain phrases come first of all and are never suppressed.

A text that holds a word typical of licenses is cut into parts of a fixed number of words. Each
is searched together with its two neighbours, so a detection costs the same in a very long text as in a short one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that by themselves tell the license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, keyword, and how the license is called. A version's dot is a space here.
NAMES = [
    ("0bsd", "bsd", r"0bsd|bsd zero clause|zero clause bsd"),
    ("afl-3", "academic", r"academic free licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "gpl", r"agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("apache-1.1", "apache", r"apache (?:software )?(?:licen[cs]e )?(?:version |v)?1 1"),
    ("apache-2", "apache", r"apache (?:software )?(?:licen[cs]e )?(?:version |v)?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("artistic-1", "artistic", r"(?:perl )?artistic (?:licen[cs]e )?(?:version |v)?1(?: 0)?"),
    ("artistic-2", "artistic", r"(?:perl )?artistic (?:licen[cs]e )?(?:version |v)?2(?: 0)?"),
    ("beerware", "beer", r"beer ?ware|beer ware"),
    ("boost-1", "boost", r"boost software licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("boost-1", "boost", r"boost(?: software)?"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd|three clause bsd|new bsd|revised bsd|modified bsd"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|4 clause bsd|four clause bsd|original bsd"),
    ("bsd", "bsd", r"bsd(?: style)?|berkeley software distribution"),
    ("busl-1.1", "business", r"business source licen[cs]e(?: version)?(?: 1 1)?"),
    ("cc0-1", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1", "zero", r"creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] \d)?"),
    ("cc-by", "attribution", r"creative commons attribution(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] \d)?"),
    ("cc-by-sa", "attribution", r"creative commons attribution share ?alike(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] \d)?"),
    ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial(?: [1-4] \d)?(?: international| unported)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] \d)?"),
    ("cc-by-nd", "attribution", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "attribution", r"creative commons attribution non ?commercial share ?alike(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "attribution", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] \d)?"),
    ("cc", "commons", r"creative commons"),
    ("cddl-1", "common", r"common development and distribution licen[cs]e(?: version)?(?: 1 [01])?"),
    ("cddl-1", "cddl", r"cddl(?: v?1 [01])?"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: [12] [01])?"),
    ("cpal-1", "common", r"common public attribution licen[cs]e(?: version)?(?: 1 0)?"),
    ("cpl-1", "common", r"common public licen[cs]e(?: version)?(?: 1 0)?"),
    ("ecl-2", "educational", r"educational community licen[cs]e(?: version)?(?: 2 0)?"),
    ("elastic-2", "elastic", r"elastic licen[cs]e(?: version)?(?: 2 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: version| v)?(?: 1 [12])?"),
    ("eupl-1.2", "eupl", r"eupl(?: v?1 [12])?"),
    ("gfdl", "free", r"(?:gnu )?free documentation(?: licen[cs]e(?: version)?(?: 1 [1-3])?)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-2", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-3", "general", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "general", r"(?:gnu )?general public"),
    ("isc", "isc", r"isc|internet systems consortium"),
    ("lgpl-2.1", "gpl", r"(?:gnu )?lgpl ?v?2(?: [01])?(?: only| or later)?"),
    ("lgpl-2.1", "general", r"(?:gnu )?(?:lesser|library) general public licen[cs]e(?: version| v)? ?2(?: [01])?"),
    ("lgpl-3", "gpl", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3", "general", r"(?:gnu )?(?:lesser|library) general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public"),
    ("lppl", "latex", r"latex project public(?: licen[cs]e(?: version)?(?: 1 3[ac]?)?)?"),
    ("mit", "mit", r"mit|mit x11|x11 mit"),
    ("mit", "expat", r"expat"),
    ("mit-0", "mit", r"mit 0|mit no attribution"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?1(?: [01])?"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "microsoft", r"microsoft reciprocal"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)?(?: open source)?"),
    ("odbl-1", "open", r"open (?:data commons open )?database licen[cs]e(?: odbl)?(?: v?1 0)?"),
    ("odc-by-1", "open", r"open data commons attribution(?: licen[cs]e(?: v?1 0)?)?"),
    ("ofl-1.1", "sil", r"sil open font(?: licen[cs]e(?: version)?(?: 1 [01])?)?"),
    ("osl-3", "open", r"open software licen[cs]e(?: version| v)?(?: 3 0)?"),
    ("php-3", "php", r"php(?: licen[cs]e(?: version)? 3(?: 01?)?)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("proprietary", "proprietary", r"proprietary|commercial and proprietary"),
    ("python-2", "python", r"python(?: software foundation)?(?: licen[cs]e(?: version)? 2)?"),
    ("rail", "rail", r"(?:big ?science |creative ?ml )?(?:open )?rail(?: m| ?\+\+)?"),
    ("sspl-1", "server", r"server side public(?: licen[cs]e(?: version)?(?: 1)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1", "universal", r"universal permissive(?: licen[cs]e(?: version)?(?: 1 0)?)?"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)?"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("zpl-2", "zope", r"zope public(?: licen[cs]e(?: version)?(?: 2 [01])?)?"),
]

# How a license is referred to, strongest first, with the share of certainty that it applies to the text.
FORMS = {
    "tag": (0.95, r"spdx licen[cs]e identifier (?:{name})"),
    "grant": (
        0.9,
        r"(?:licen[cs]ed|released|distributed|available|published|provided|covered|shared|used|redistributed) under "
        r"(?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?(?:{name})(?: licen[cs]e)?",
    ),
    "name": (0.6, r"(?:{name}) (?:public )?licen[cs]e"),
}

# Sentences that stand in only one license, or in one family.
QUOTES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice this list of conditions"),
    ("apache-2", "apache", r"you may not use this file except in compliance with the licen[cs]e you may obtain a copy of the licen[cs]e at http www apache org"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("boost-1", "machine", r"machine executable object code generated by a source language processor"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in ?to|in|to) the public domain"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("proprietary", "rights", r"all rights reserved (?:no part of this|unauthori[sz]ed copying)"),
]

# A text without any of these words holds nothing that a rule describes.
TYPICAL = r"licen[cs]|spdx|cc by|hereby granted|redistribut|unencumbered|public domain|executable object code|misrepresented|all rights reserved|"
TYPICAL += r"(?:released|distributed|available|published|provided|covered|shared|used) under"
KINDS = ("phrase", "quote", *FORMS)
CERTAINTY = {"phrase": 0.9, "quote": 1.0} | {kind: share for kind, (share, _) in FORMS.items()}

# Words of a part; no rule matches more than that.
PART_WORDS = 64
FOUND = "array<struct<start:int,end:int,kind:string,label:string,kept:boolean>>"
RULE = "array<struct<level:int,kind:string,label:string,keyword:string,pattern:string>>"


def rules() -> list[dict[str, str | int]]:
    """Every rule with its keyword and whole pattern, strongest kind first."""
    found = [("phrase", label, phrase.split()[-1], phrase) for phrase, label in PHRASES.items()]
    found += [("quote", *quote) for quote in QUOTES]
    found += [(kind, label, keyword, form.format(name=name)) for kind, (_, form) in FORMS.items() for label, keyword, name in NAMES]
    return [
        {"level": KINDS.index(kind), "kind": kind, "label": label, "keyword": keyword, "pattern": f"(?i)(?<![^ ])(?:{pattern})(?![^ ])"}
        for kind, label, keyword, pattern in found
    ]


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _detections(around: Column, known: Column) -> Column:
    """All places in a text where a rule matches, counted in words from its start."""

    def places(rule: Column) -> Column:
        # A mark before every match tells how many words stand before it.
        marked = F.regexp_replace(around, rule["pattern"], F.lit("\u0001$0"))

        def place(match: Column, n: Column) -> Column:
            start = _spaces(F.call_function("substring_index", marked, F.lit("\u0001"), n + 1))
            return F.struct(start.alias("start"), (start + _spaces(match) + 1).alias("end"), rule["level"].alias("level"), rule["kind"].alias("kind"), rule["label"].alias("label"))

        return F.transform(F.regexp_extract_all(around, rule["pattern"], F.lit(0)), place)

    tried = _bound(F.lower(around), lambda lower: F.filter(known, lambda rule: F.contains(lower, rule["keyword"])))
    return F.flatten(F.transform(tried, places))


def _resolved(found: Column) -> Column:
    """The same detections, each with whether it is kept."""

    def stronger(one: Column, other: Column) -> Column:
        within = (other["start"] <= one["start"]) & (other["end"] >= one["end"])
        longer = other["end"] - other["start"] > one["end"] - one["start"]
        return within & ((other["level"] < one["level"]) | ((other["level"] == one["level"]) & longer))

    def judged(one: Column) -> Column:
        kept = (one["level"] == 0) | ~F.exists(found, lambda other: stronger(one, other))
        return F.struct(one["start"], one["end"], one["kind"], one["label"], kept.alias("kept"))

    return F.transform(found, judged)


def find_licenses(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row, ``n_words``, and ``found``: all detections by their first word.

    Each has its first word, the word after its last (from 0), kind and label, and whether it is
    kept or suppressed. A null or empty text has no words and no detections.
    """
    joined = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    words = df.select(*keys, joined.alias("_words"))
    part = F.regexp_extract_all("_words", F.lit(rf"(?:[^ ]++ ?+){{1,{PART_WORDS}}}+"), F.lit(0))
    typical = F.col("_words").rlike(f"(?i)(?<![^ ])(?:{TYPICAL})")
    cut = words.select(
        *keys,
        F.when(F.col("_words") == "", 0).otherwise(_spaces(F.col("_words")) + 1).cast("long").alias("n_words"),
        F.when(typical, part).otherwise(F.array().cast("array<string>")).alias("_parts"),
    )
    known = F.from_json(F.lit(json.dumps(rules())), RULE)

    def within(part: Column, n: Column) -> Column:
        before, after = (F.coalesce(F.get("_parts", n + step), F.lit("")) for step in (-1, 1))
        first = F.when(n > 0, PART_WORDS).otherwise(0)
        around = F.concat(before, part, after)
        resolved = _bound(around, lambda a: _bound(_detections(a, known), _resolved))
        own = F.filter(resolved, lambda d: (d["start"] >= first) & (d["start"] < first + PART_WORDS))
        shift = n * PART_WORDS - first
        moved = F.transform(own, lambda d: F.struct((d["start"] + shift).alias("start"), (d["end"] + shift).alias("end"), d["kind"], d["label"], d["kept"]))
        return F.when(around.rlike(f"(?i)(?<![^ ])(?:{TYPICAL})"), moved).otherwise(F.array().cast(FOUND))

    return cut.select(*keys, "n_words", F.array_sort(F.flatten(F.transform("_parts", within))).cast(FOUND).alias("found"))


def certainty(found: Column) -> Column:
    """How certain it is that any license applies, from 0 to 1: that of the strongest kind kept."""
    shares = F.create_map(*[F.lit(x) for pair in CERTAINTY.items() for x in pair])
    return F.coalesce(F.array_max(F.transform(F.filter(found, lambda d: d["kept"]), lambda d: F.element_at(shares, d["kind"]))), F.lit(0.0))
