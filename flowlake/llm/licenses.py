"""Finding licence notices with ordered signature rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import let, lower_ascii, text_or_empty

#: Phrases that are counted wherever their words stand in a row, and what they are labelled.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Labels of licences, the word that any mention has, and how texts name the licence: a regular
#: expression over lower-case words with one space between two. Narrower licences come first.
LICENSES = [
    ("apache-2.0", "apache", "apache (?:software )?(?:license |licence )?(?:version |v ?)?2(?: 0)?(?: license)?"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license |licence )?(?:version |v ?)?1 1(?: license)?"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("mit-0", "mit", "mit (?:0|no attribution)(?: license)?"),
    ("mit", "mit", "mit (?:x11 |expat )?licen[cs]e"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause(?: license)?"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause(?: license)?"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause(?: license)?"),
    ("bsd-0-clause", "bsd", "bsd (?:0|zero) clause(?: license)?"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]e"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("gpl-3.0", "general", "(?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("gpl-1.0", "general", "(?:gnu )?general public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?(?:licen[cs]e )?(?:version |v ?)?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:licen[cs]e )?(?:version |v ?)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:licen[cs]e )?(?:version |v ?)?2 1"),
    ("lgpl-2.0", "lgpl", "(?:gnu )?lgpl ?(?:licen[cs]e )?(?:version |v ?)?2(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:licen[cs]e )?(?:version |v ?)?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:licen[cs]e )?(?:version |v ?)?2(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gfdl-1.3", "documentation", "gnu free documentation licen[cs]e (?:version |v ?)?1 3"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e (?:version |v ?)?1 1"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e(?: (?:version |v ?)?1(?: 0)?)?"),
    ("cddl-1.0", "distribution", "common development and distribution licen[cs]e"),
    ("cpl-1.0", "common", "common public licen[cs]e"),
    ("eupl-1.2", "union", "european union public licen[cs]e"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("artistic-1.0", "artistic", "artistic licen[cs]e"),
    ("bsl-1.0", "boost", "boost software licen[cs]e"),
    ("busl-1.1", "business", "business source licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("python-2.0", "python", "python software foundation licen[cs]e"),
    ("php-3.01", "php", "php licen[cs]e"),
    ("ofl-1.1", "font", "sil open font licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl(?: license)?"),
    ("odbl-1.0", "database", "open database licen[cs]e"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
]
#: Names that mean a licence only after a notice, in rows like those above.
SHORT_NAMES = [
    ("mit", "mit", "mit"), ("apache", "apache", "apache"), ("bsd", "bsd", "bsd"), ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib"), ("mpl-1.1", "mpl", "mpl ?(?:version |v ?)?1 1"),
    ("mpl-2.0", "mpl", "mpl ?(?:version |v ?)?2(?: 0)?"), ("mpl", "mpl", "mpl"),
    ("epl-2.0", "epl", "epl ?(?:version |v ?)?2(?: 0)?"), ("epl-1.0", "epl", "epl(?: ?(?:version |v ?)?1(?: 0)?)?"),
    ("cddl-1.0", "cddl", "cddl"), ("eupl-1.2", "eupl", "eupl"), ("ofl-1.1", "ofl", "(?:sil )?ofl"),
    ("odbl-1.0", "odbl", "odbl"), ("unlicense", "unlicense", "unlicense"),
]
#: Addresses of licences, as words. Those of Creative Commons are made below.
LINKS = [
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu org", "gnu org (?:licenses|copyleft) lgpl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org", "mozilla org mpl 2 0"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("cc0-1.0", "creativecommons org", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("public-domain", "creativecommons org", "creativecommons org publicdomain mark(?: 1 0)?"),
]
#: How the texts of licences begin. The BSD licences differ only further on.
OPENINGS = [
    ("ofl-1.1", "font", "permission is hereby granted free of charge to any person obtaining a copy of the font"),
    ("bsl-1.0", "organization", "permission is hereby granted free of charge to any person or organization"),
    ("mit", "hereby", "permission is hereby granted free of charge"),
    ("isc", "distribute", "permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("zlib", "provided", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", "this is free and unencumbered software"),
]
#: Sentences by which licence texts and notices are known, and names of rarer licences, by label.
SENTENCES = {
    "academic-3.0": ["academic free licen[cs]e"],
    "agpl": ["you should have received a copy of the gnu affero general public license",
             "if you modify the program your modified version must prominently offer all users"],
    "agpl-3.0": ["the gnu affero general public license is a free copyleft license"],
    "apache-1.1": ["this product includes software developed by the apache software foundation"],
    "apache-2.0": ["you may not use this file except in compliance with the license",
                   "unless required by applicable law or agreed to in writing software distributed under the license",
                   "terms and conditions for use reproduction and distribution",
                   "each contributor hereby grants to you a perpetual worldwide"],
    "apple-2.0": ["apple public source license"],
    "artistic-1.0": ["the intent of this document is to state the conditions under which a package"],
    "artistic-2.0": ["this license establishes the terms under which a given free software package may be copied"],
    "beerware": ["the beer ware license"],
    "blueoak-1.0.0": ["blue oak model license"],
    "bsd": ["redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice",
            "this software is provided by the copyright holders and contributors as is"],
    "bsd-3-clause": ["neither the name of (?:[^ ]+ ){1,6}nor the names of"],
    "bsd-4-clause": ["all advertising materials mentioning features or use of this software must display"],
    "bsl-1.0": ["the copyright notices in the software and this entire statement"],
    "busl-1.1": ["the licensor hereby grants you the right to copy modify create derivative works",
                 "effective on the change date or the fourth anniversary"],
    "cc-by": ["you must give appropriate credit provide a link to the license"],
    "cc-by-nc": ["you may not use the material for commercial purposes"],
    "cc-by-nd": ["if you remix transform or build upon the material you may not distribute"],
    "cc-by-sa": ["if you remix transform or build upon the material you must distribute your contributions"],
    "cc0-1.0": ["the person who associated a work with this deed has dedicated the work",
                "to the extent possible under law (?:[^ ]+ ){1,6}has waived"],
    "cddl-1.0": ["the contents of this file are subject to the terms of the common development",
                 "when distributing covered code include this cddl header"],
    "cdla": ["community data license agreement"],
    "cecill": ["cecill (?:free software )?licen[cs]e"],
    "commons-clause": ["the software is provided to you by the licensor under the license"],
    "cpal-1.0": ["common public attribution license"],
    "cpl-1.0": ["the accompanying program is provided under the terms of this common public license"],
    "ecl-2.0": ["educational community license"],
    "elastic-2.0": ["elastic license (?:version |v ?)?2(?: 0)?",
                    "you may not provide the software to third parties as a hosted or managed service"],
    "epl": ["the accompanying program is provided under the terms of this eclipse public license",
            "this program and the accompanying materials are made available under the terms"],
    "eupl-1.2": ["you may not use this work except in compliance with the licence"],
    "free-art": ["free art license"],
    "freetype": ["freetype project license", "portions of this software are copyright (?:[^ ]+ ){0,4}the freetype project"],
    "fsf-all-permissive": ["copying and distribution of this file with or without modification are permitted"],
    "gfdl": ["permission is granted to copy distribute and or modify this document",
             "with no invariant sections no front cover texts and no back cover texts"],
    "gpl": ["this program is free software you can redistribute it and or modify it",
            "this program is distributed in the hope that it will be useful",
            "you should have received a copy of the gnu general public license",
            "everyone is permitted to copy and distribute verbatim copies of this license document"],
    "gpl-2.0": ["either version 2 of the license or at your option any later version",
                "the licenses for most software are designed to take away your freedom"],
    "gpl-3.0": ["either version 3 of the license or at your option any later version",
                "the gnu general public license is a free copyleft license"],
    "hippocratic": ["hippocratic license"],
    "ibm-1.0": ["ibm public license"],
    "ijg": ["this software is based in part on the work of the independent jpeg group"],
    "isc": ["provided that the above copyright notice and this permission notice appear in all copies",
            "the software is provided as is and the author disclaims all warranties"],
    "json": ["the software shall be used for good not evil"],
    "latex": ["latex project public license", "this work may be distributed and or modified under the conditions of the latex"],
    "lgpl": ["this library is free software you can redistribute it and or modify it",
             "this library is distributed in the hope that it will be useful",
             "you should have received a copy of the gnu lesser general public license"],
    "lgpl-2.0": ["you should have received a copy of the gnu library general public license"],
    "lgpl-2.1": ["either version 2 1 of the license or at your option any later version"],
    "lgpl-3.0": ["this version of the gnu lesser general public license incorporates"],
    "llama": ["llama [0-9]+(?: [0-9]+)? community license"],
    "microsoft-public": ["microsoft public license"],
    "microsoft-reciprocal": ["microsoft reciprocal license"],
    "mit": ["the above copyright notice and this permission notice shall be included in all copies",
            "the software is provided as is without warranty of any kind"],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license",
                "if a copy of the mpl was not distributed with this file"],
    "mulan-2.0": ["mulan permissive software license", "mulan psl v2"],
    "nasa-1.3": ["nasa open source agreement"],
    "ncsa": ["university of illinois ncsa open source license"],
    "odbl-1.0": ["is made available under the open database license",
                 "any rights in individual contents of the database are licensed under"],
    "odc-by-1.0": ["open data commons attribution license"],
    "ofl-1.1": ["with reserved font name", "neither the font software nor any of its individual components"],
    "open-government": ["open government licen[cs]e"],
    "openrail": ["creativeml open rail m"],
    "openssl": ["this product includes software developed by the openssl project",
                "this product includes cryptographic software written by eric young"],
    "osl-3.0": ["open software license"],
    "pddl-1.0": ["public domain dedication and license"],
    "php-3.01": ["products derived from this software may not be called php", "this product includes php software freely available"],
    "polyform": ["polyform (?:noncommercial|small business|shield|strict) license"],
    "postgresql": ["permission to use copy modify and distribute this software and its documentation for any purpose",
                   "in no event shall the university of california be liable to any party"],
    "proprietary": ["this software is proprietary and confidential", "unauthorized copying of this file via any medium is strictly prohibited",
                    "this software is the confidential and proprietary information of"],
    "python-2.0": ["this license agreement is between the python software foundation",
                   "psf hereby grants licensee a nonexclusive royalty free world wide license"],
    "qpl-1.0": ["q public license"],
    "reserved": ["no part of this publication may be reproduced", "reproduction without permission is prohibited",
                 "this material may not be published broadcast rewritten or redistributed"],
    "rpl-1.5": ["reciprocal public license"],
    "sleepycat": ["sleepycat license"],
    "sspl-1.0": ["server side public license"],
    "unicode": ["unicode license agreement"],
    "unlicense": ["anyone is free to copy modify publish use compile sell or distribute this software",
                  "we make this dedication for the benefit of the public at large"],
    "upl-1.0": ["universal permissive license"],
    "vim": ["vim license"],
    "w3c": ["w3c software (?:notice and )?license"],
    "x11": ["except as contained in this notice the name of"],
    "zlib": ["permission is granted to anyone to use this software for any purpose",
             "the origin of this software must not be misrepresented",
             "altered source versions must be plainly marked as such",
             "this notice may not be removed or altered from any source distribution"],
    "zpl-2.1": ["zope public license"],
}
#: The optional terms of a Creative Commons licence, in short and in words.
CC_TERMS = [("by-nc-nd", "noncommercial noderivatives"), ("by-nc-sa", "noncommercial sharealike"),
            ("by-nc", "noncommercial"), ("by-nd", "noderivatives"), ("by-sa", "sharealike"), ("by", "")]
CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0", ""]
#: What stands before the licence's name in a notice.
NOTICES = ["licensed under", "released under", "distributed under", "published under", "available under"]
#: How sure a rule is, by its kind.
TAG, NOTICE, NAME, PHRASE = 1.0, 0.9, 0.6, 0.5
#: Words that a detection spans at most.
SPAN = 16


@dataclass(frozen=True)
class Rule:
    """``pattern`` at a place that begins with ``start``, tried if ``keyword`` follows within the span."""

    label: str
    start: str
    keyword: str
    pattern: str
    weight: float


def creative_commons() -> list[tuple[str, str, str]]:
    """The rows of :data:`LICENSES` for every Creative Commons licence, the most special first."""
    rows = []
    for terms, words in CC_TERMS:
        for version in CC_VERSIONS:
            label, number = f"cc-{terms}" + f"-{version}" * bool(version), " " + version.replace(".", " ") if version else ""
            rows.append((label, "cc", f"cc {terms.replace('-', ' ')}{number}"))
            rows.append((label, "creativecommons", f"creativecommons org licenses {terms.replace('-', ' ')}{number}"))
            long = re.sub(r"(non|no|share)(commercial|derivatives|alike)", r"\1 ?\2", words)
            rows.append((label, "creative", f"creative commons attribution{' ' + long if long else ''}"
                                            f"(?: international)?{number}"))
    return rows


def beginning(sentence: str) -> str:
    """The words before the first that is a pattern, four at most."""
    words = sentence.split(" ")
    return " ".join(words[:next((i for i, w in enumerate(words[:4]) if not w.isalnum()), 4)])


def any_beginning(texts: list[str]) -> str:
    """A regular expression for any of ``texts``, in which texts with equal first words share them."""
    rest: dict[str, list[str]] = {}
    for text in texts:
        word, _, more = text.partition(" ")
        rest.setdefault(word, []).append(more)
    return "|".join(word if "" in more else f"{word} (?:{any_beginning(more)})" for word, more in rest.items())


def signature_rules() -> list[Rule]:
    """All rules in the order of their priority: tags, notices, then names, links, opening and other sentences."""
    known = LICENSES + creative_commons()
    labels = {label: re.sub("[-.]", " ", label) for label, _, _ in known}
    tags = [Rule(label, "spdx license", "identifier", f"spdx license identifier {words}(?: only| or later)?", TAG)
            for label, words in labels.items()]
    listed = [(label, "org licens", f"(?:opensource|spdx) org licenses? {words}") for label, words in labels.items()]
    notices = [Rule(label, "", keyword, f"(?:{'|'.join(NOTICES)}) (?:the )?(?:terms of )?(?:the )?(?:{name})", NOTICE)
               for label, keyword, name in known + SHORT_NAMES]
    sentences = [Rule(label, beginning(text), "", text, NAME) for label, texts in SENTENCES.items() for text in texts]
    return (tags + notices + [Rule(label, "", keyword, name, NAME) for label, keyword, name in LINKS + known + listed + OPENINGS]
            + sentences)


#: The beginnings of all signatures: what the text is searched for before any rule is tried.
STARTS = [*PHRASES, *NOTICES, "spdx license", "apache", "mit", "bsd", "gnu", "affero general", "lesser general",
          "library general", "general public", "agpl[0-9v]*", "lgpl[0-9v]*", "gpl[0-9v]*", "mozilla public",
          "eclipse public", "common development", "common public", "european union", "artistic", "boost software",
          "business source", "isc", "zlib", "python software", "php", "sil open", "openssl", "postgresql",
          "the unlicense", "wtfpl", "open database", "cc0", "cc by", "creative commons", "(?:in|into|to) the public",
          "(?:creativecommons|opensource|spdx|mozilla|unlicense) org", "permission is hereby granted",
          "permission to use copy", "redistribution and use", "this software is provided as is",
          "this is free and unencumbered"]
#: Starts that are common words by themselves count only with what must follow.
FOLLOWED = {"mit": "mit (?:0|no|x11|expat|licen)", "isc": "isc licen", "php": "php licen"}


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc, n_words, phrases, detections): each row of ``docs`` as a struct, and where its text names licences.

    ``phrases`` are the places of :data:`PHRASES`, as structs (start, label).
    ``detections`` are structs (start, stop, label, weight), in words from 0.
    At a place the first rule that fits wins; a detection that lies inside
    another of at least its weight is dropped. Words are runs of letters,
    digits and characters beyond ASCII, with A-Z in lower case.

    One search for the beginnings of signatures decides whether and where any
    rule is tried, so texts without them cost that search only. Every row is
    worked out by itself. A null or empty text has no words and no places.
    """
    starts = any_beginning([FOLLOWED.get(s, s) for s in STARTS] + [beginning(t) for texts in SENTENCES.values() for t in texts])
    rules = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in vars(r).items()]) for r in signature_rules()])
    phrases = F.array(*[F.struct(F.lit(p + " ").alias("phrase"), F.lit(v).alias("label")) for p, v in PHRASES.items()])

    def at(words: Column, place: Column) -> Column:
        """The text from a place on, as far as a detection can span."""
        return F.concat(F.translate(F.array_join(F.slice(words, place + 1, SPAN), " "), "\x01", ""), F.lit(" "))

    def first_rule(context: Column, place: Column) -> Column:
        fits = F.filter(rules, lambda r: F.startswith(context, r["start"]) & F.contains(context, r["keyword"])
                        & F.call_function("rlike", context, F.concat(F.lit("^(?:"), r["pattern"], F.lit(") "))))

        def spanned(r: Column) -> Column:
            found = F.call_function("regexp_extract", context, F.concat(F.lit("^(?:"), r["pattern"], F.lit(") ")), F.lit(0))
            length = F.char_length(found) - F.char_length(F.translate(found, " ", ""))
            return F.when(r.isNotNull(), F.struct(place.alias("start"), (place + length).alias("stop"),
                                                  r["label"].alias("label"), r["weight"].alias("weight")))

        return let(F.get(fits, F.lit(0)), spanned)

    def outermost(found: Column) -> Column:
        """Without what lies inside another; that one starts at one of the last few places."""
        return F.filter(found, lambda d, i: ~F.exists(
            F.slice(found, F.greatest(i - SPAN, F.lit(0)) + 1, F.least(i, F.lit(SPAN))),
            lambda o: (o["stop"] >= d["stop"]) & (o["weight"] >= d["weight"])))

    def searched(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(F.startswith(w, F.lit("\x01")), i)),
                          lambda i: i.isNotNull())
        contexts = F.transform(places, lambda i: F.struct(i.alias("place"), at(words, i).alias("text")))
        return let(contexts, lambda cs: F.struct(
            F.flatten(F.transform(cs, lambda c: F.transform(
                F.filter(phrases, lambda p: F.startswith(c["text"], p["phrase"])),
                lambda p: F.struct(c["place"].alias("start"), p["label"].alias("label"))))).alias("phrases"),
            let(F.filter(F.transform(cs, lambda c: first_rule(c["text"], c["place"])), lambda d: d.isNotNull()),
                outermost).alias("detections")))

    words = F.btrim(F.regexp_replace(lower_ascii(text_or_empty(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    marked = F.regexp_replace(F.concat(F.lit(" "), F.col("plain")), f" (?={starts})", " \x01")
    rows = docs.select(F.struct("*").alias("doc"), words.alias("plain"))
    found = rows.select("doc", F.when(F.col("plain") == "", 0).otherwise(
        F.char_length("plain") - F.char_length(F.translate("plain", " ", "")) + 1).cast("long").alias("n_words"),
        let(marked, lambda m: F.when(F.contains(m, F.lit("\x01")), let(F.split(F.btrim(m), " "), searched))).alias("found"))
    return found.select("doc", "n_words", F.coalesce("found.phrases", F.array()).alias("phrases"),
                        F.coalesce("found.detections", F.array()).alias("detections"))
