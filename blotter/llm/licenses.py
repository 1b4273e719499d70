"""Recognise licences in texts by their sentences.

Each sentence that speaks of licensing is normalised and looked up among
known licence sentences, which gives a sequence of sentence identifiers.
Ordered rules then read the sequence from its start: the first rule whose
identifiers come next names the licence and uses them up.  Machine-readable
licence tags count as sentences of their own.  A reference after "not" isn't one.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.words import slices
from blotter.sources.tables import read_input

#: A sentence is looked at only if it has one of these.
SIGNS = re.compile(r"licen[sc]|copyright|permission|warrant|redistribut|public domain|rights reserved|\bcc0\b|as[ -]is\W{1,3}basis", re.I)
#: Semicolons don't end a sentence, nor does the point of "v. 2.0": licence notices have them within one.
SENTENCE_END = re.compile(r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n")
#: A tag that names licences by their short identifiers, joined by AND, OR and WITH.
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)")
#: What stands before a reference that a text denies.
DENIAL = re.compile(r"\b(?:not(?! only)|never|no longer|isn t|aren t)(?: \w+){0,2} ?$")
COMMENT_MARKS = re.compile(r"^[ \t]*(?://+|/?\*+/?|#+|;+|--+|<!--|%+)[ \t]?", re.M)

#: Licences that texts mostly refer to by name, and their normalised names.
NAMED = [
    ("AFL-3.0", r"academic free licen[sc]e{v}3\.0"),
    ("AGPL-3.0", r"(?:gnu )?(?:affero general public licen[sc]e|agpl){v}3"),
    ("Apache-1.1", r"apache (?:software )?licen[sc]e{v}1\.1"),
    ("Artistic-2.0", r"artistic licen[sc]e{v}2\.0"),
    ("BSL-1.0", r"boost software licen[sc]e"),
    ("BlueOak-1.0.0", r"blue oak model licen[sc]e"),
    ("CC-BY-NC-ND-4.0", r"(?:cc|creative commons) (?:by nc nd|attribution noncommercial noderivatives) 4\.0"),
    ("CC-BY-NC-SA-4.0", r"(?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike) 4\.0"),
    ("CC-BY-ND-4.0", r"(?:cc|creative commons) (?:by nd|attribution noderivatives) 4\.0"),
    ("CC0-1.0", r"(?:cc0|creative commons zero)\b"),
    ("CDDL-1.0", r"(?:common development and distribution licen[sc]e|cddl){v}1\.0"),
    ("CECILL-2.1", r"cecill(?: free software licen[sc]e)?(?: agreement)?{v}2\.1"),
    ("ECL-2.0", r"educational community licen[sc]e{v}2\.0"),
    ("EPL-1.0", r"eclipse public licen[sc]e{v}1\.0"),
    ("EPL-2.0", r"eclipse public licen[sc]e{v}2\.0"),
    ("EUPL-1.2", r"(?:european union public licen[sc]e|eupl){v}1\.2"),
    ("Elastic-2.0", r"elastic licen[sc]e{v}2\.0"),
    ("GFDL-1.3", r"gnu free documentation licen[sc]e{v}1\.3"),
    ("MPL-1.1", r"mozilla public licen[sc]e{v}1\.1"),
    ("MS-PL", r"microsoft public licen[sc]e"),
    ("MS-RL", r"microsoft reciprocal licen[sc]e"),
    ("MulanPSL-2.0", r"mulan psl ?v2"),
    ("NCSA", r"university of illinois/ncsa open source licen[sc]e"),
    ("ODbL-1.0", r"open (?:data commons open )?database licen[sc]e"),
    ("OFL-1.1", r"sil open font licen[sc]e{v}1\.1"),
    ("OSL-3.0", r"open software licen[sc]e{v}3\.0"),
    ("PSF-2.0", r"(?:python software foundation|psf) licen[sc]e"),
    ("PostgreSQL", r"postgresql licen[sc]e"),
    ("UPL-1.0", r"universal permissive licen[sc]e"),
    ("Unlicense", r"unlicen[sc]e\b"),
    ("Zlib", r"zlib(?: libpng)? licen[sc]e"),
]
VERSION = r",? (?:\w+ )?(?:version |v\. ?|v ?)?"
UNDER = r"\b(?:under|subject to) (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"

#: Known licence sentences: identifier, and what the normalised sentence contains.  Gaps are short, which keeps very long sentences fast.
SENTENCES = [
    ("apache-2-reference", r"\blicensed under (?:the )?apache licen[sc]e,? (?:version )?2(?:\.0)?"),
    ("apache-2-condition", r"\byou may not use this file except in compliance with the licen[sc]e"),
    ("as-is-distribution", r"\bdistributed on an as is basis"),
    ("mit-reference", r"\b(?:released|licensed|distributed|available) under the (?:terms of the )?mit licen[sc]e"),
    ("mit-grant", r"\bpermission is hereby granted,? free of charge,? to any person obtaining a copy"),
    ("mit-notice", r"\babove copyright notice and this permission notice shall be included"),
    ("mit-warranty", r"\bthe software is provided as is,? without warranty of any kind"),
    ("isc-grant", r"\bpermission to use,? copy,? modify,? and/?\s?(?:or )?distribute this software for any purpose"),
    ("bsd-reference", r"\b(?:released|licensed|distributed) under (?:the |a )?(?:terms of the )?(?:[23] clause )?bsd"),
    ("bsd-grant", r"\bredistribution and use in source and binary forms"),
    ("bsd-endorsement", r"\bneither the name of .{0,200} may be used to endorse"),
    ("bsd-warranty", r"\bthis software is provided by the .{0,200} as is"),
    ("gpl-3-reference", r"\blicensed under the gnu general public licen[sc]e,? (?:version |v)3"),
    ("gpl-2-reference", r"\blicensed under the gnu general public licen[sc]e,? (?:version |v)2"),
    ("gpl-grant-3", r"\bgnu general public licen[sc]e as published by the free software foundation.{0,200} version 3"),
    ("gpl-grant-2", r"\bgnu general public licen[sc]e as published by the free software foundation.{0,200} version 2"),
    ("gpl-warranty", r"\bwithout any warranty,? without even the implied warranty"),
    ("lgpl-reference", r"\bgnu lesser general public licen[sc]e"),
    ("mpl-2-reference", r"\bsubject to the terms of the mozilla public licen[sc]e,? (?:v\. |version )?2\.0"),
    ("cc-by-nc-4-reference", r"\blicensed under (?:a )?(?:cc|creative commons) (?:by nc|attribution noncommercial) 4\.0"),
    ("cc-by-sa-4-reference", r"\blicensed under (?:a )?(?:cc|creative commons) (?:by sa|attribution sharealike) 4\.0"),
    ("cc-by-4-reference", r"\blicensed under (?:a )?(?:cc|creative commons) (?:by|attribution) 4\.0"),
    ("public-domain", r"\b(?:is|placed|dedicated|released) (?:in|into|to) the public domain"),
    ("rights-reserved", r"\ball rights reserved"),
    ("0bsd-grant", r"\bpermission to use,? copy,? modify,? and/?\s?(?:or )?distribute this software for any purpose with or without fee is hereby granted\.?$"),
    ("isc-warranty", r"\bthe software is provided as is and the author disclaims all warranties"),
    ("agpl-grant-3", r"\bgnu affero general public licen[sc]e as published by the free software foundation.{0,200} version 3"),
    ("boost-grant", r"\bpermission is hereby granted,? free of charge,? to any person or organi[sz]ation obtaining a copy"),
    ("unlicense-dedication", r"\bthis is free and unencumbered software"),
    ("zlib-warranty", r"\bthis software is provided as is,? without any express or implied warranty"),
    ("zlib-grant", r"\bpermission is granted to anyone to use this software for any purpose"),
    *((f"{licence.lower()}-reference", UNDER + name.replace("{v}", VERSION)) for licence, name in NAMED),
]

#: Licence rules in order: the licence, and the sentence identifiers that say it, one after the other.
RULES = [
    ("Apache-2.0", ["apache-2-reference", "apache-2-condition", "as-is-distribution"]),
    ("Apache-2.0", ["apache-2-reference"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-reference"]),
    ("MIT-0", ["mit-grant", "mit-warranty"]),
    ("0BSD", ["0bsd-grant", "isc-grant", "isc-warranty"]),
    ("0BSD", ["0bsd-grant", "isc-grant"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("ISC", ["isc-grant", "mit-warranty"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorsement", "bsd-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-warranty"]),
    ("BSD", ["bsd-reference"]),
    ("GPL-3.0", ["gpl-grant-3", "gpl-warranty"]),
    ("GPL-3.0", ["gpl-grant-3"]),
    ("GPL-3.0", ["gpl-3-reference"]),
    ("GPL-2.0", ["gpl-grant-2", "gpl-warranty"]),
    ("GPL-2.0", ["gpl-grant-2"]),
    ("GPL-2.0", ["gpl-2-reference"]),
    ("LGPL", ["lgpl-reference"]),
    ("MPL-2.0", ["mpl-2-reference"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-reference"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-reference"]),
    ("CC-BY-4.0", ["cc-by-4-reference"]),
    ("AGPL-3.0", ["agpl-grant-3", "gpl-warranty"]),
    ("AGPL-3.0", ["agpl-grant-3"]),
    ("BSL-1.0", ["boost-grant", "mit-warranty"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-warranty", "zlib-grant"]),
    ("Unlicense", ["unlicense-dedication", "public-domain", "mit-warranty"]),
    ("Unlicense", ["unlicense-dedication", "public-domain"]),
    *((licence, [f"{licence.lower()}-reference"]) for licence, _ in NAMED),
    ("public domain", ["public-domain"]),
    ("all rights reserved", ["rights-reserved"]),
]

_PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES]


def normalise(sentence: str) -> str:
    """Lower case, with comment marks, quotes, hyphens and white space as single spaces."""
    return re.sub(r" (?=[.,])", "", " ".join(re.sub(r"[^\w.,/+]+", " ", COMMENT_MARKS.sub("", sentence).lower()).split()))


def sentence_ids(text: str) -> tuple[list[str], int]:
    """Identifiers of a text's known licence sentences in order, and the number of its other ones that speak of licensing."""
    known, unknown = [], 0
    for sentence in SENTENCE_END.split(text) if SIGNS.search(text) else ():
        if SIGNS.search(sentence):
            tags = [f"tag {x}" for tag in TAG.findall(sentence) for x in re.findall(r"[\w.+-]+", re.sub(r"\bWITH\s+\S+", "", tag)) if x not in ("AND", "OR")]
            plain = normalise(TAG.sub("", sentence))
            found = [(m.start(), name) for name, pattern in _PATTERNS
                     if (m := next((m for m in pattern.finditer(plain) if not (name.endswith("-reference") and DENIAL.search(plain[max(0, m.start() - 80) : m.start()]))), None))]
            known += tags + [name for _, name in sorted(found)]
            unknown += not found and not tags
    return known, unknown


def match_rules(ids: list[str]) -> tuple[list[str], list[str]]:
    """Licences that the rules read from a sequence of identifiers, and the identifiers that no rule used."""
    licences, left, at = [], [], 0
    while at < len(ids):
        if ids[at].startswith("tag "):
            licences.append(ids[at].removeprefix("tag "))
            at += 1
            continue
        for licence, needed in RULES:
            if ids[at : at + len(needed)] == needed:
                licences.append(licence)
                at += len(needed)
                break
        else:
            left.append(ids[at])
            at += 1
    return licences, left


def _scan(batches):
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = []
            for text in batch.column("text"):
                ids, unknown = sentence_ids(text.as_py() or "")
                licences, left = match_rules(ids)
                rows.append((list(dict.fromkeys(licences)), ids, left, unknown))
            licences, ids, left, unknown = zip(*rows)
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(licences, strings), pa.array(ids, strings), pa.array(left, strings), pa.array(unknown, pa.int64())],
                                             names=["doc_id", "licences", "sentences", "unmatched", "n_unknown"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Recognise the licences that each document states.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each document: ``doc_id``; ``licences`` in order of their
    first statement; ``sentences``, the identifiers of all known sentences;
    ``unmatched``, those that no rule used; and ``n_unknown``, the number of
    sentences that speak of licensing but aren't known.  Null and empty
    texts have none.  Rows that repeat an id are scanned each by itself.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {id_type}, licences array<string>, sentences array<string>, unmatched array<string>, n_unknown long")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return scan_licences(read_input(spark, data_dir, "documents"))
