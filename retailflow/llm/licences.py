"""Licence texts found by a canonical digest.

A text and a known licence are the same when they agree after lower-casing, dropping
punctuation and copyright lines, and writing equivalent spellings and the holders' names one
way. So both are reduced to one digest and joined on it. Each document is looked up as a
whole, by its lines and by its sentences, since notices mostly stand inside other text.

Complete licences, kept in the folder ``licence_texts`` from their first words after the
title, run over many lines. So wherever a document has the first words of one, the digest of
as much text as the licence has is looked up too. Title lines in front of it do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.passages import units
from retailflow.llm.storage import with_computed

# Licence notices and the shortest licences in full, by SPDX name.
KNOWN = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
)

# Spellings that licence texts use for the same thing.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "favour": "favor", "modelled": "modeled", "v2": "version 2",
    "v3": "version 3", "https": "http", "noninfringement": "non infringement", "v4": "version 4",
}

# Texts of so many words are looked for across lines, by their first words.
COMPLETE_WORDS = 40
START_WORDS = 8
# The terms of some licences end here; advice on how to apply them may follow.
TERMS_END = "END OF TERMS AND CONDITIONS"

# Words of the lines that usually stand above a licence: its name, version, date and publisher.
TITLE_WORDS = frozenset("""
the a an of for and license licenses licensed under text full version v mit expat x11 isc bsd zero 0 0bsd 1 2 3 4 clause
new revised simplified modified apache january 2004 http www org html txt gnu general lesser library public affero gpl
lgpl free documentation software foundation inc fsf february 1989 june 1991 1999 november 2002 2007 2008 29 3rd
mozilla mpl cc0 universal creative commons attribution sharealike international legal code sil open font ofl 26
university illinois ncsa source all rights reserved 51 59 franklin street st temple place suite 330 fifth floor boston ma
02110 02111 1301 1307 usa
""".split())

# What each user of a licence words differently: names of holders, and numbers or bullets.
_HOLDERS = (
    (re.compile(r"neither the names? of .{1,120}? nor the names of (?:its |their |any )?contributors"),
     "neither the name of the copyright holder nor the names of its contributors"),
    (re.compile(r"this software is provided by .{1,120}? as is and any express"),
     "this software is provided by the copyright holders as is and any express"),
    (re.compile(r"in no event shall .{1,120}? be liable for any direct"),
     "in no event shall the copyright holders be liable for any direct"),
    (re.compile(r"(?<= )[1-4] (?=redistributions (?:of source code|in binary form) must|neither the name of)"), ""),
)

_DIGESTS = "array<struct<whole:boolean,digest:binary>>"
_COPYRIGHT = re.compile(r"(?im)^\W*(?:copyright|©|\(c\)).*$")
_WORD = re.compile(r"[^\W_]+")


def canonical(text: str) -> str:
    """A text's words in the form in which licences are compared."""
    words = " ".join([SPELLINGS.get(word, word) for word in _WORD.findall(_COPYRIGHT.sub("", text).lower())])
    if "redistributions" in words:
        for pattern, usual in _HOLDERS:
            words = pattern.sub(usual, words)
    return words


def _digest(words: str) -> bytes | None:
    return blake2b(words.encode("utf-8", "replace"), digest_size=16).digest() if words else None


def canonical_digest(text: str) -> bytes | None:
    """The digest of a text's canonical form; None when nothing is left of it."""
    return _digest(canonical(text))


def _complete(words: str, starts: dict[str, list[int]]) -> Iterator[tuple[bool, bytes]]:
    """Digests of the places in canonical text where a licence may stand in full, each with
    whether it has nothing but a title around it."""
    for start, sizes in starts.items():
        at = words.find(start)
        while at >= 0:
            for end in (at + size for size in sizes):
                if end == len(words) or words[end:end + 1] == " ":
                    yield end == len(words) and TITLE_WORDS.issuperset(words[:at].split()), _digest(words[at:end])
            at = words.find(start, at + 1)


def _digests(text: str | None, starts: dict[str, list[int]]) -> list[tuple[bool, bytes]]:
    if not text:
        return []
    words = canonical(text)
    parts = {*text.split("\n"), *(text[a:b] for a, b in units(text))} - {text}
    found = {(False, canonical_digest(part)) for part in parts} | {(True, _digest(words))}
    found.update(_complete(words, starts))
    return [digest for digest in found if digest[1]]


def complete_licences() -> list[tuple[str, str]]:
    """(SPDX name, text) of the licences in ``licence_texts``, with and without what follows
    their terms."""
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
             for file in files("retailflow.llm").joinpath("licence_texts").iterdir()]
    return texts + [(name, text[:text.index(TERMS_END) + len(TERMS_END)]) for name, text in texts if TERMS_END in text]


def known_licences(spark: SparkSession, texts=None) -> DataFrame:
    """(licence, digest, start, size) of the licence texts to look for, by default all known
    ones. ``start`` has the first words of a complete licence and ``size`` its length in
    canonical form; both are null for notices."""
    rows = set()
    for name, text in (*KNOWN, *complete_licences()) if texts is None else texts:
        words = canonical(text)
        complete = words.count(" ") >= COMPLETE_WORDS
        rows.add((name, _digest(words), " ".join(words.split()[:START_WORDS]) if complete else None,
                  len(words) if complete else None))
    return spark.createDataFrame([(name, bytearray(digest), *rest) for name, digest, *rest in rows],
                                 "licence string, digest binary, start string, size int")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``licences``, ``is_licence``) for every document with a known licence text: the
    licences' names, sorted, and whether one of them is the entire document.

    Null and empty texts match nothing. Rows that repeat an id are one document. Other
    columns of ``docs`` play no part."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # One row for each opening of a known licence.
    starts = {row.start: row.sizes for row in known.filter("start is not null").groupBy("start")
              .agg(F.collect_set("size").alias("sizes")).collect()}
    # ``known`` has a few rows for each licence, however many documents there are.
    return (with_computed(texts, "digests", _DIGESTS, lambda text: _digests(text, starts), "text").select("id", F.explode("digests").alias("part"))
            .select("id", "part.*").join(F.broadcast(known.select("licence", "digest")), "digest")
            .groupBy("id").agg(F.sort_array(F.collect_set("licence")).alias("licences"),
                               F.max("whole").alias("is_licence"))
            .withColumnRenamed("id", id_col))
