"""Licence texts recognised by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "licencing": "licensing",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "organisation": "organization",
    "favour": "favor",
    "per cent": "percent",
    "https": "http",
}
"""Spellings that mean the same in a licence."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""

_BSD_THREE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENSE_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_TWO}\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_TWO}\n{_BSD_THREE}\n{_BSD_WARRANTY}"),
]
"""Short licence texts by SPDX identifier, without their copyright lines."""

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _long_texts() -> list[tuple[str, str]]:
    """The files of ``license_texts``, named by SPDX identifier: whole, and without the advice on use that follows the terms."""
    found = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms = text.partition(_END_OF_TERMS)[0]
        found += [(path.stem, part) for part in dict.fromkeys([text, terms, terms + _END_OF_TERMS] if terms != text else [text])]
    return found


LICENSE_TEXTS += _long_texts()

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0-only", "Licensed under the GNU General Public License v3.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
]
"""Short notices that stand on a line of their own, by SPDX identifier."""

NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in LICENSE_TEXTS} | {"AGPL-3.0-only"})]

_GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]

HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
"""Standard wordings at the top of source files, by SPDX identifier.  They are found wherever their lines break."""

for _short, _name, _version in _GNU:
    _terms = f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation, "
    _id = f"{_short}-{_version if '.' in _version else _version + '.0'}"
    HEADERS += [(f"{_id}-or-later", f"{_terms}either version {_version} of the License, or"), (f"{_id}-only", f"{_terms}version {_version}")]
    NOTICES += [(f"{_id}-or-later", f"SPDX-License-Identifier: {_id}-or-later")]

_COPYRIGHT_LINE = r"(?m)^\W*(?:copyright|\(c\)|©)\s*(?:\(c\)|©|[\[<{]?(?:\d{4}|year|yyyy)).*$|^\W*all rights reserved\W*$"

_TITLE_WORD = (
    r"(?:the|0?bsd|mit|isc|x11|expat|apache|gnu|mozilla|boost|artistic|zlib|general|lesser|library|affero|public|software|free|documentation|licen[cs]es?"
    r"|clause|zero|two|three|new|or|revised|simplified|modified|version|v?\d+(?:th)?|january|february|march|june|august|november|https?|www|org)(?![\p{L}\p{N}])"
)
_TITLE = rf"\A[^\p{{L}}\p{{N}}]*+(?=[^\n]*licen[cs]e)(?:{_TITLE_WORD}(?:[^\p{{L}}\p{{N}}\n]++{_TITLE_WORD})*+[^\p{{L}}\p{{N}}\n]*+\n[^\p{{L}}\p{{N}}]*+)+(?=[\p{{L}}\p{{N}}])"
"""Lines at the start that only name a licence, its version and its address."""

_ADDRESS = r" (?:\d{2,3} (?:franklin|temple|mass)\p{L}*(?: [\p{L}\p{N}]+){1,9}? usa|http fsf org)(?= )"
"""Addresses of the Free Software Foundation, which has moved since its licences came out."""


def canonical(text: Column) -> Column:
    """A text without case, punctuation, licence titles, copyright lines and differences of spelling."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " "), _TITLE, " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(words, _ADDRESS, ""))


def digest(text: Column) -> Column:
    """Digest of the canonical text; NULL if nothing is left of it."""
    return F.transform(F.array(canonical(text)), lambda words: F.when(F.length(words) > 0, F.sha2(words, 256)))[0]


def find_licenses(documents: DataFrame, known: DataFrame, notices: DataFrame, headers: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence that each whole text is, and the licence notices in it.

    ``known``, ``notices`` and ``headers`` have the columns ``license`` and ``text``.  A notice is a line of its own, a header stands
    anywhere in a text that is no known licence.  Returns for each row the id, ``digest`` of the canonical text, ``license``
    (NULL if the text is no known licence) and ``notices`` (distinct, sorted).
    A text that is NULL or has neither letter nor digit has digest NULL and no licence.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda line: F.lower(line).rlike("licen[cs]e"))
    wordings = headers.select("license", canonical(F.col("text")).alias("words")).collect() if headers is not None else []

    def headers_in(words: Column) -> Column:
        found = F.array(*(F.when(F.contains(words, F.lit(row["words"])), F.lit(row["license"])) for row in wordings)).cast("array<string>")
        return F.when(F.contains(words, F.lit("license")), F.array_compact(found)).otherwise(F.array().cast("array<string>"))

    texts = documents.select(
        F.col(id_col).alias("id"),
        digest(F.col(text_col)).alias("digest"),
        F.transform(lines, digest).alias("lines"),
        F.when(F.size(lines) > 0, F.transform(F.array(canonical(F.col(text_col))), headers_in)[0]).alias("headers"),
    )
    whole = known.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))
    by_line = notices.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))
    by_line = by_line.agg(F.map_from_entries(F.collect_list(F.struct("digest", "license")))).first()[0]
    names = F.create_map(*[F.lit(x) for pair in sorted((by_line or {"": ""}).items()) for x in pair])
    in_lines = F.filter(F.transform("lines", lambda line: names[line]), lambda name: name.isNotNull())
    in_text = F.when(F.col("license").isNull() & F.col("headers").isNotNull(), F.col("headers")).otherwise(F.array().cast("array<string>"))
    found = F.sort_array(F.array_distinct(F.concat(in_lines, in_text)))
    return texts.join(F.broadcast(whole), "digest", "left").select(F.col("id").alias(id_col), "digest", "license", found.alias("notices"))


def known_licenses(spark) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The licence texts, notices and headers of this module as tables for :func:`find_licenses`."""
    return tuple(spark.createDataFrame(rows, "license string, text string") for rows in (LICENSE_TEXTS, NOTICES, HEADERS))
