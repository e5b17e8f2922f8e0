"""Licence recognition by sentence rules.

Sentences are normalised and mapped to identifiers of known licence sentences. A document's
sequence of identifiers is then matched against ordered rules, longest and most specific first;
each match uses up its identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Licences named by a short name beside the word "licence", as words of normalised text.
SHORT_NAMES = {
    "MIT": "(?:mit|expat)", "ISC": "isc", "Zlib": "zlib", "BSL-1.0": "boost software", "NCSA": "university of illinois ncsa",
    "PostgreSQL": "postgresql", "PSF-2.0": "python software foundation", "Vim": "vim", "Ruby": "ruby", "OpenSSL": "openssl",
    "MS-PL": "microsoft public", "WTFPL": "do what the fuck you want to public", "UPL-1.0": "universal permissive",
    "ODbL-1.0": "open database", "SSPL-1.0": "server side public", "BUSL-1.1": "business source", "X11": "x11",
}
#: Licences named in full with a version.
VERSIONED_NAMES = {
    "Apache-2.0": ("apache(?: software)?(?: licen[sc]e)?", "2.0"), "Apache-1.1": ("apache software licen[sc]e", "1.1"),
    "MPL-2.0": ("mozilla public licen[sc]e", "2.0"), "MPL-1.1": ("mozilla public licen[sc]e", "1.1"),
    "EPL-2.0": ("eclipse public licen[sc]e", "2.0"), "EPL-1.0": ("eclipse public licen[sc]e", "1.0"),
    "CPL-1.0": ("common public licen[sc]e", "1.0"), "CDDL-1.0": ("common development and distribution licen[sc]e", "1.0"),
    "Artistic-2.0": ("artistic licen[sc]e", "2.0"), "AFL-3.0": ("academic free licen[sc]e", "3.0"),
    "OSL-3.0": ("open software licen[sc]e", "3.0"), "OFL-1.1": ("sil open font licen[sc]e", "1.1"),
    "EUPL-1.2": ("european union public licen[sc]e", "1.2"), "Elastic-2.0": ("elastic licen[sc]e", "2.0"),
    "GFDL-1.3": ("gnu free documentation licen[sc]e", "1.3"), "GFDL-1.2": ("gnu free documentation licen[sc]e", "1.2"),
    "MulanPSL-2.0": ("mulan permissive software licen[sc]e", "2.0"), "PHP-3.01": ("php licen[sc]e", "3.01"),
}
GPL = (r"(?:gnu general public licen[sc]e|(?:gnu )?gpl) ?(?:as published by the free software foundation )?"
       r"(?:version |v ?)?{}(?: 0)?+\b")
LATER = r"(?{} (?:of the licen[sc]e )?or (?:at your option )?(?:any )?later)"
#: Relatives of the GPL: their name's own word, short name and version.
GNU_RELATIVES = {
    "LGPL-2.0": ("(?:lesser|library)", "lgpl", "2(?! 1)(?: 0)?+"), "LGPL-2.1": ("(?:lesser|library)", "lgpl", "2 1"),
    "LGPL-3.0": ("(?:lesser|library)", "lgpl", "3(?: 0)?+"), "AGPL-3.0": ("affero", "agpl", "3(?: 0)?+"),
}
GNU_RELATIVE = (r"(?:(?:gnu )?{} general public licen[sc]e|(?:gnu )?{}) ?(?:as published by the free software foundation )?"
                r"(?:either )?(?:version |v ?)?{}\b")
#: What stands before a name that does not apply.
NEGATED = re.compile(r"\b(?:not|never)(?: be)?(?: (?:released|licensed|distributed|available|published))?(?: under)?(?: the)?(?: terms of the)? $")
#: Known sentences: identifier and pattern over normalised text (lower case, words and numbers only).
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 r"associated documentation files",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or "
                  r"substantial portions of the software",
    "as-is": r"the software is provided as is without warranty of any kind",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee "
                 r"is hereby granted",
    "bsd-named": r"(?:released|licensed|distributed|available) under the (?:terms of the )?(?:[23] clause )?bsd "
                 r"(?:[23] clause )?licen[sc]e",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted "
                 r"provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"be used to endorse or promote products derived from this software",
    "named:BSD-3-Clause": r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e)",
    "named:BSD-2-Clause": r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd licen[sc]e)",
    "gpl-3-named": GPL.format(3) + LATER.format("!"),
    "gpl-2-named": GPL.format(2) + LATER.format("!"),
    "gpl-3-later": GPL.format(3) + LATER.format("="),
    "gpl-2-later": GPL.format(2) + LATER.format("="),
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu "
                r"general public licen[sc]e",
    "gpl-either-3": r"either version 3 of the licen[sc]e or at your option any later version",
    "gpl-either-2": r"either version 2 of the licen[sc]e or at your option any later version",
    "lgpl-named": r"gnu (?:lesser|library) general public licen[sc]e",
    "agpl-named": r"gnu affero general public licen[sc]e",
    **{f"named:{name}-only": GNU_RELATIVE.format(*words) + LATER.format("!") for name, words in GNU_RELATIVES.items()},
    **{f"named:{name}-or-later": GNU_RELATIVE.format(*words) + LATER.format("=") for name, words in GNU_RELATIVES.items()},
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc0": r"(?:cc0 1 0|creative commons zero)",
    "cc": r"(?:cc|creative commons) (?P<cc>by(?: (?:nc|nd|sa))*|attribution(?: (?:non ?commercial|share ?alike|"
          r"no ?deriv(?:ative)?s?(?: works)?))*) (?:(?:international |public )*licen[sc]e )?(?:version |v ?)?(?P<version>\d \d)",
    "reserved": r"all rights reserved",
    **{f"named:{name}": rf"(?:{words} licen[sc]e|licen[sc]ed? (?:under )?(?:the )?(?:terms of the )?{words})" for name, words in SHORT_NAMES.items()},
    **{f"named:{name}": rf"{words} (?:version |v ?)?{version.replace('.', ' ')}" for name, (words, version) in VERSIONED_NAMES.items()},
}
#: Licence and the identifiers it needs, in their order in the text; others may stand between.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-either-3")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-either-2")),
    ("GPL-3.0-only", ("gpl-free", "gpl-3-named")),
    ("GPL-2.0-only", ("gpl-free", "gpl-2-named")),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("BSD", ("bsd-named",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-only", ("gpl-3-named",)),
    ("GPL-2.0-only", ("gpl-2-named",)),
    ("GPL", ("gpl-free",)),
    ("LGPL", ("lgpl-named",)),
    ("AGPL", ("agpl-named",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
)
#: Every known sentence holds one of these.
ANCHORS = re.compile(r"licen[sc]e|permission|redistribution|software|rights reserved|neither the name|\bcc|"
                     r"creative\s+commons", re.I)
#: Notices run on after ":" and ";"; "v. 2.0" is no end either.
SENTENCE_END = re.compile(r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n")
#: An SPDX line and its expression, read from the text as written.
SPDX_NAME = r"\(*[A-Za-z0-9](?:[\w.:+-]*[\w+])?\)*"
SPDX = re.compile(rf"(?i:\bspdx-licen[sc]e-identifier)[ \t]*:[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)")
#: Words of the written-out Creative Commons names and their short forms.
CC_WORDS = ((r"attribution", "by"), (r"non ?commercial", "nc"), (r"share ?alike", "sa"),
            (r"no ?deriv(?:ative)?s?(?: works)?", "nd"))
PATTERNS = {name: re.compile(rf"\b{pattern}\b") for name, pattern in SENTENCES.items()}
NOT_WORDS = re.compile(r"[^a-z0-9]+")


def cc_name(variant: str, version: str) -> str:
    """The short name, such as CC-BY-SA-4.0, from normalised words."""
    for written_out, short in CC_WORDS:
        variant = re.sub(written_out, short, variant)
    return f"CC-{variant.upper().replace(' ', '-')}-{version.replace(' ', '.')}"


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences in ``text``, in order.

    Creative Commons sentences give their variant and version, SPDX lines their expression.
    """
    found = []
    for sentence in SENTENCE_END.split(text):
        if not ANCHORS.search(sentence):
            continue
        # Names within an SPDX line are read from its expression alone.
        words = NOT_WORDS.sub(" ", SPDX.sub(" ", sentence).lower())
        hits = [(match.start(), 0, f"cc:{cc_name(match['cc'], match['version'])}" if name == "cc" else name)
                for name, pattern in PATTERNS.items() for match in pattern.finditer(words)
                if not NEGATED.search(words, max(0, match.start() - 80), match.start())]
        for match in SPDX.finditer(sentence):
            expression = match[1]
            while expression.count(")") > expression.count("("):
                expression = expression[:-1]
            hits.append((len(NOT_WORDS.sub(" ", SPDX.sub(" ", sentence[:match.start()]).lower())), match.start() + 1, f"spdx:{expression}"))
        found += [name for *_, name in sorted(hits)]
    return found


def licences(ids: list[str]) -> list[str]:
    """Licences whose rules the identifiers satisfy, in the order of their first identifier.

    A family's name without a version, such as BSD, is left out beside a version of it.
    """
    places: dict[str, list[int]] = {}
    for at, name in enumerate(ids):
        places.setdefault(name, []).append(at)
    found = []
    for name, needed in RULES:
        used = _sequences([places.get(want, []) for want in needed])
        found += [(sequence[0], name) for sequence in used]
        for want, taken in zip(needed, map(set, zip(*used))):
            places[want] = [at for at in places[want] if at not in taken]
    found += [(own[0], name.partition(":")[2]) for name, own in places.items() if ":" in name]
    names = list(dict.fromkeys(name for _, name in sorted(found)))
    return [name for name in names if not any(other.startswith(f"{name}-") for other in names)]


def _sequences(places: list[list[int]]) -> list[list[int]]:
    """Ascending places, one from each list and none twice, the earliest first."""
    found, next_at = [], [0] * len(places)
    while True:
        sequence: list[int] = []
        for k, own in enumerate(places):
            while next_at[k] < len(own) and sequence and own[next_at[k]] <= sequence[-1]:
                next_at[k] += 1
            if next_at[k] == len(own):
                return found
            sequence.append(own[next_at[k]])
        found.append(sequence)
        next_at = [n + 1 for n in next_at]


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, licences, sentences`` (the identifiers found, in order).

    Whole texts are read. Both arrays are empty for a null text or one without licence
    sentences; sentences that satisfy no rule are still listed.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [sentence_ids(t) if ANCHORS.search(t) else [] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licences": [licences(i) for i in ids], "sentences": ids})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(scan, "doc_id long, licences array<string>, sentences array<string>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or granted in all documents."""
    return licence_report(read_table(spark, data_dir, "documents"))
