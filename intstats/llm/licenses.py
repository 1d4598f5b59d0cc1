"""Licence detection by sentence rules.

Texts are cut into sentences; each normalised sentence gets an identifier for
every known phrase in it; the sequence of identifiers is matched against
ordered rules, so a licence whose text runs over several sentences is told
from one that only shares some of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intstats.llm.text import batch_of, in_tasks

#: Known sentences: identifier and pattern of the whole normalised sentence.
SENTENCES = {
    "apache-2": r".*\blicensed under (the )?apache licen[cs]e,? (version )?2(\.0)?\b.*",
    "apache-copy": r".*\bmay not use this file except in compliance with the licen[cs]e.*",
    "mit": r".*\b(released|licensed|distributed|available) under (the )?(terms of the )?mit licen[cs]e.*",
    "mit-grant": r".*\bpermission is hereby granted, free of charge, to any person obtaining a copy.*",
    "mit-notice": r".*\bcopyright notice and this permission notice shall be included in all copies.*",
    "isc-grant": r".*\bpermission to use, copy, modify, and(/or)? distribute this software for any purpose.*",
    "gpl-3": r".*\blicensed under (the )?gnu general public licen[cs]e,? (version |v)3.*",
    "gpl-2": r".*\blicensed under (the )?gnu general public licen[cs]e,? (version |v)2.*",
    "gpl-grant": r".*\bredistribute it and/or modify it under the terms of the gnu general public licen[cs]e.*",
    "lgpl-grant": r".*\bredistribute it and/or modify it under the terms of the gnu lesser general public licen[cs]e.*",
    "agpl": r".*\bgnu affero general public licen[cs]e.*",
    "gnu-3-or-later": r".*\b(either )?version 3 of the licen[cs]e, or \(?at your option\)? any later version.*",
    "gnu-2-or-later": r".*\b(either )?version 2 of the licen[cs]e, or \(?at your option\)? any later version.*",
    "gnu-2.1-or-later": r".*\b(either )?version 2\.1 of the licen[cs]e, or \(?at your option\)? any later version.*",
    "bsd-grant": r".*\bredistribution and use in source and binary forms, with or without modification, are permitted.*",
    "bsd-source": r".*\bredistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r".*\bredistributions in binary form must reproduce the above copyright notice.*",
    "bsd-names": r".*\bneither the name of .* may be used to endorse or promote products.*permission.*",
    "mpl-2": r".*\bsubject to the terms of the mozilla public licen[cs]e,? v(ersion|\.)? ?2\.0.*",
    "cc-by": r".*\blicensed under (a |the )?(cc[ -]by|creative commons attribution)\b(?![- ](sa|nc|nd|share|non-?commercial|no-?deriv)).*",
    "cc-by-sa": r".*\blicensed under (a |the )?(cc[ -]by-sa|creative commons attribution-sharealike)\b.*",
    "cc-by-nc": r".*\blicensed under (a |the )?(cc[ -]by-nc|creative commons attribution-noncommercial)( \d.*| licen[cs]e.*|)",
    "unlicense": r".*\bthis is free and unencumbered software released into the public domain.*",
}

#: Licences and the sentences that make them up, in order; longer rules are tried first.
LICENSES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2", "apache-copy")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-or-later", ("gpl-grant", "gnu-3-or-later")),
    ("GPL-2.0-or-later", ("gpl-grant", "gnu-2-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-grant", "gnu-3-or-later")),
    ("LGPL-2.1-or-later", ("lgpl-grant", "gnu-2.1-or-later")),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit",)),
    ("MIT", ("mit-grant",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("AGPL-3.0", ("agpl",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY", ("cc-by",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("Unlicense", ("unlicense",)),
)

# a tag such as "SPDX-License-Identifier: MIT OR Apache-2.0" names licences by identifier, some with a version or suffix
_NAMES = sorted({name for name, _ in LICENSES})
SENTENCES |= {
    f"tag-{name}": rf".*\bspdx-license-identifier:.*(?<![\w.-]){re.escape(name.lower())}(-\d\.\d|-only|-or-later)?(?![\w.-]).*" for name in _NAMES
}
LICENSES += tuple((name, (f"tag-{name}",)) for name in _NAMES)

#: Every known sentence holds one of these, so texts without any need no closer look.
ANCHORS = ("licen", "permission", "redistribution", "public domain")

# a line break ends a sentence unless the words run on; the dot of "v. 2.0" does not
_SENTENCE = re.compile(r"(?:[^\n.!?;]|[.!?;](?![\s]|$)|(?<=\b[vV])\.(?=\s*\d)|(?<=[\w,])\n(?!\s*\n))+[.!?;]*")
_MARKS = re.compile(r"(?m)\s*^[\s*#/;%>-]+|\s+")
# just before a phrase, this denies it: "not under the", "no longer"
_DENIED = re.compile(r"\b(not(?! only\b)|never|no longer)( [\w'-]+){0,4} ?\Z")
# searched for without the words before it, so that a match begins where the phrase does
_KNOWN = {name: re.compile(rf"(?:{pattern.removeprefix('.*')})\Z") for name, pattern in SENTENCES.items()}


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifiers and bounds (in characters) of the known sentences of a text.

    A sentence that holds several known phrases has an identifier for each,
    in the order of their places.  A phrase that the words before it deny does
    not count.
    """
    found = []
    for m in _SENTENCE.finditer(text):
        sentence = _MARKS.sub(" ", m[0]).strip(" .!?;*").lower()
        if any(a in sentence for a in ANCHORS):
            places = sorted((hit.start(), name) for name, pattern in _KNOWN.items() if (hit := pattern.search(sentence)) and not _DENIED.search(sentence[: hit.start()]))
            found += [(name, m.start(), m.end()) for _, name in places]
    return found


def match_licenses(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Licences whose sentences follow one another in the sequence, with their bounds."""
    found, i = [], 0
    while i < len(sentences):
        names = tuple(name for name, _, _ in sentences[i : i + 4])
        match = next(((licence, len(rule)) for licence, rule in LICENSES if names[: len(rule)] == rule), None)
        if match:
            found.append((match[0], sentences[i][1], sentences[i + match[1] - 1][2]))
        i += match[1] if match else 1
    return found


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence found: doc_id, license, and where its sentences begin and end in the text.

    Texts that name no known licence, null and empty ones included, have no
    rows; a licence stated twice has two.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            hits = [(i, *hit) for i, text in enumerate(rows.column("text")) for hit in match_licenses(known_sentences(text.as_py()))]
            at, names, starts, ends = zip(*hits, strict=True) if hits else ([], [], [], [])
            yield batch_of(
                doc_id=rows.column("doc_id").take(pa.array(at, pa.int64())),
                license=pa.array(names, pa.string()),
                start=pa.array(starts, pa.int64()),
                end=pa.array(ends, pa.int64()),
            )

    lower = F.lower(F.col(text_column))
    worth = lower.contains(ANCHORS[0])
    for anchor in ANCHORS[1:]:
        worth |= lower.contains(anchor)
    columns = docs.where(worth).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = columns.schema[0].dataType.simpleString()
    return in_tasks(columns, find, f"doc_id {kind}, license string, start bigint, end bigint")
