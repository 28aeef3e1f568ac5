"""Recognise licence texts and notices in documents by their sentences.

Each sentence is brought to a plain form (lower case, no punctuation, list number
or names of persons and organisations) and looked up among known licence sentences. A notice ("licensed under ...") may have other
words around it, and SPDX tags name licences by their identifiers. The
identifiers found, in the order of the text, are matched against ordered rules:
a rule is a licence and the sequence of sentences that makes it up. Longer
rules come first, so a full licence text isn't taken for its short notice.

Everything is DataFrame expressions. Sentences without one of a few cue words
are dropped before the lookup, which is where nearly all text goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import table

#: Names under which a licence is granted in a notice ("licensed under ..."), in plain form.
NOTICE_NAMES = {
    "MIT": ["mit license", "mit licence", "mit"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0"],
    "BSD-2-Clause": ["bsd 2 clause license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "new bsd license"],
    "GPL-2.0": ["gnu general public license version 2",
                "gnu general public license version 2.0", "gnu gpl version 2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3",
                "gnu general public license version 3.0", "gnu gpl version 3", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2.1", "lgplv2.1"],
    "LGPL-3.0": ["gnu lesser general public license version 3",
                "gnu lesser general public license version 3.0", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3",
                "gnu affero general public license version 3.0", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2.0", "mpl 2.0"],
    "ISC": ["isc license"],
    "Unlicense": ["unlicense"],
    "0BSD": ["bsd zero clause license", "zero clause bsd license"],
    "Zlib": ["zlib license"],
    "BSL-1.0": ["boost software license version 1.0", "boost software license 1.0"],
    "EPL-2.0": ["eclipse public license version 2.0", "eclipse public license 2.0"],
    "CC0-1.0": ["creative commons zero version 1.0", "creative commons zero 1.0"],
}
#: Parts of Creative Commons licences; notices name each with its version.
CREATIVE_COMMONS = ["by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"]
CREATIVE_COMMONS_WORDS = {"by": "attribution", "sa": "sharealike", "nd": "noderivatives",
                          "nc": "noncommercial"}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Sentences of full licence texts, in plain form.
TEXT_SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of "
                 "this software and associated documentation files the software to deal in the "
                 "software without restriction including without limitation the rights to use "
                 "copy modify merge publish distribute sublicense and or sell copies of the "
                 "software and to permit persons to whom the software is furnished to do so "
                 "subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose "
                 "with or without fee is hereby granted provided that the above copyright notice "
                 "and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose "
                  "with or without fee is hereby granted",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including "
                  "commercial applications and to alter it and redistribute it freely subject to "
                  "the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization "
                   "obtaining a copy of the software and accompanying documentation covered by "
                   "this license the software to use reproduce display distribute execute and "
                   "transmit the software and to prepare derivative works of the software and to "
                   "permit third parties to whom the software is furnished to do so all subject to "
                   "the following",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
                 "are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this "
                  "list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this "
                  "list of conditions and the following disclaimer in the documentation and or "
                  "other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may "
                 "be used to endorse or promote products derived from this software without "
                 "specific prior written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
}

#: Licences and their sentences, longest first.
TEXT_RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["notice:Apache-2.0", "apache-comply", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-free"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
]

#: Names that stand inside a known sentence, as a pattern and what the known sentence has there.
NAMES_INSIDE = [
    ("^neither the names? of .{1,200}? nor the names of (?:its|their|the|any) contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
    ("^the names? of .{1,200}? may not be used to endorse",
     "neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
]
#: A list number before a condition.
_NUMBER = "^(?:[0-9]{1,2}|[a-z]|i{1,3}) (?=redistributions |neither |the name)"

_CUES = (r"(?i)licen[cs]|copyright|permission|redistribut|apache|mozilla|\bcc\b|creative commons"
         r"|unencumbered")
_GRANT = (r"(?:licen[cs]ed under|released under|distributed under|available under|"
          r"published under|provided under|modify it under|subject to) "
          r"(?:the )?(?:terms of )?(?:the |an? )?")
#: Words that may follow a licence's name in a notice.
_AFTER = (r"(?= (?:the|see|or|and|as|which|with|in|for|licen[cs]e|copyright|you|only|universal|"
          r"international|unported|generic)\b|$)")
_SPDX = "SPDX-License-Identifier"
#: A line break inside a licence's or its publisher's name, with any comment marks.
_BROKEN_NAME = (r"\b(the|GNU|Lesser|Affero|General|Public|Mozilla|Free|Software|Apache|MIT|BSD|"
                r"License,)[ \t]*\r?\n[\s*#/;]*(?=(?:GNU|Lesser|Affero|General|Public|Mozilla|Free|"
                r"Software|Foundation|Apache|MIT|BSD|Licen[cs]e|Version)\b)")
_COMMENT_LINE = r"\n[ \t]*(?:#+|//+|\*+)[ \t]+(?=[\p{Ll}(])"


def known_sentences() -> dict[str, str]:
    """Identifiers by plain sentence."""
    known = {text: name for name, text in TEXT_SENTENCES.items()}
    for licence, names in NOTICE_NAMES.items():
        short = licence.lower().replace("-", " ")  # "GPL-3.0" in a notice
        known |= {f"under {name}": f"notice:{licence}" for name in [*names, short]}
    for parts in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            licence = f"CC-{parts.upper().replace(' ', '-')}-{version}"
            known[f"under cc {parts} {version}"] = f"notice:{licence}"
            words = " ".join(CREATIVE_COMMONS_WORDS[part] for part in parts.split())
            for name in (parts, words, f"{words} license", f"{words} version", f"{words} license version"):
                known[f"under creative commons {name} {version}"] = f"notice:{licence}"
    return known


def licence_rules() -> list[tuple[str, list[str]]]:
    """Every licence with a sequence of sentence identifiers, in the order of matching."""
    notices = sorted({x for x in known_sentences().values() if x.startswith("notice:")})
    return TEXT_RULES + [(x.removeprefix("notice:"), [x]) for x in notices]


def _plain(sentence: Column) -> Column:
    """A sentence's plain form."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\d)", " "))
    words = F.regexp_replace(F.regexp_replace(words, " +", " "), r"\bv ?(?=\d)", "version ")
    for pattern, instead in [(_NUMBER, ""), *NAMES_INSIDE]:
        words = F.regexp_replace(words, pattern, instead)
    return F.regexp_replace(words, "(public license) as published by the free software foundation "
                            r"(?:either )?(version [\d.]+)(?: of the license)?", "$1 $2")


def _sentences(text: Column) -> Column:
    """The sentences of a text, with notices in comments and SPDX tags each in one piece."""
    for pattern, instead in ((_BROKEN_NAME, "$1 "), (_COMMENT_LINE, "\n"),
                             (r"(?i)(free\s+software\s+foundation);", "$1,"),
                             (rf"(?i){_SPDX}:[ \t]*([^\r\n]*)", f"\n\n{_SPDX} $1\n\n")):
        text = F.regexp_replace(text, pattern, instead)
    return F.split(text, r"(?<!\bv)[.!?;:]+[)\"']*(?=\s|$)|\n\s*\n"
                         r"|\n(?=\s*(?:\p{Lu}|[*\-#]|\d+[.)]))")


def _identifiers(sentence: Column, known: dict[str, str]) -> Column:
    """The identifiers that a sentence stands for: several only for an SPDX tag."""
    names = sorted((k.removeprefix("under ") for k in known if k.startswith("under ")),
                   key=len, reverse=True)
    notice = F.regexp_extract(
        _plain(sentence), rf"(?<!\bnot ){_GRANT}({'|'.join(names).replace('.', '[.]')}){_AFTER}", 1)
    tags = _map({x.removeprefix("notice:").lower(): x for x in known.values()
                 if x.startswith("notice:")})
    tagged = F.transform(F.regexp_extract_all(sentence, F.lit(r"([\w.+\-]+)"), F.lit(1)),
                         lambda x: F.try_element_at(tags, F.regexp_replace(
                             F.lower(x), r"(-only|-or-later|\+)$", "")))
    found = F.try_element_at(_map(known), F.when(notice != "", F.concat(F.lit("under "), notice))
                                           .otherwise(_plain(sentence)))
    return F.when(sentence.startswith(_SPDX), tagged).otherwise(F.array(found))


def _map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


def find_licences(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``licence_sentences`` and ``licences`` to every row.

    ``licence_sentences`` are the identifiers of known sentences in the order of
    the text. ``licences`` are the names of the licences whose rules they
    match, each once, in order of first appearance. Both are empty for null
    texts and texts without known sentences. A sentence ends at a full stop or
    other end mark followed by white space, at an empty line, and where a line
    starts with a capital letter or a list mark. Existing columns of the two
    names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns
            if c not in ("licence_sentences", "licences")]
    text = F.col(text_col).cast("string")
    # Only texts with a cue word are split; most sentences of those go right after.
    split = F.when(text.rlike(_CUES), _sentences(text))
    cued = F.filter(F.coalesce(split, F.array()), lambda s: s.rlike(_CUES)
                    | s.rlike("(?i)in compliance with|redistributions|may not be used to endorse"))
    known = known_sentences()
    identifiers = F.filter(F.flatten(F.transform(cued, lambda s: _identifiers(s, known))),
                           lambda x: x.isNotNull())
    rules = licence_rules()
    pattern = "|".join(f"<{'><'.join(names)}>".replace(".", "[.]") for _, names in rules)
    licence_of = _map({f"<{'><'.join(names)}>": licence for licence, names in rules})
    joined = F.concat(F.lit("<"), F.array_join("licence_sentences", "><"), F.lit(">"))
    matches = F.regexp_extract_all(joined, F.lit(f"({pattern})"), F.lit(1))
    return (documents.select(*kept, identifiers.alias("licence_sentences"))
                     .withColumn("licences", F.array_distinct(
                         F.transform(matches, lambda m: F.try_element_at(licence_of, m)))))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or quoted in every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return find_licences(documents).drop("text")
