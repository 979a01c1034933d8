"""Finding texts that are known licences, whatever their case, punctuation or copyright lines."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import bounded_broadcast
from sylva.sources.tables import table_path

# Spellings that licence texts use for one another.
EQUIVALENT_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized", "favour": "favor",
    "acknowledgement": "acknowledgment", "behaviour": "behavior", "cancelled": "canceled", "honour": "honor",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful", "noncommercial": "non commercial",
    "merchantibility": "merchantability", "copyright holder": "copyright owner", "copyright holders": "copyright owners",
    # Addresses that copies of one licence give differently.
    "https www apache org": "http www apache org", "https www gnu org": "http www gnu org",
    "https fsf org": "http fsf org", "https unlicense org": "http unlicense org",
    **dict.fromkeys(["59 temple place suite 330 boston ma 02111 1307 usa", "675 mass ave cambridge ma 02139 usa",
                     "51 franklin st fifth floor boston ma 02110 1301 usa"],
                    "51 franklin street fifth floor boston ma 02110 1301 usa"),
}

# Short notices and licences by their SPDX identifiers; the folder license_texts has longer ones.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]

# Other headings of licences that are often copied with one.
HEADINGS = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)",
            "This software is released under the MIT license:"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"], "Zlib": ["The zlib License"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "BSD License", "The BSD License", "New BSD License"],
}

# Where a licence may begin when its heading is left out, and where the advice on how to use it begins.
BEGINNING = re.compile(
    r"^\W*(?:Permission (?:is hereby|to use)|Redistribution and use|This software is provided 'as-is'|This is free and unenc"
    r"|TERMS AND CONDITIONS FOR USE|Everyone is permitted|(?:0\. )?Preamble|1\. Definitions|This version of the GNU"
    r"|CC0 1\.0 Universal|CREATIVE COMMONS CORPORATION|Statement of Purpose)", re.I | re.M)
ADVICE = re.compile(r"^\W*(?:END OF TERMS AND CONDITIONS|(?:Appendix: )?How to apply|ADDENDUM: How|EXHIBIT A -)", re.I | re.M)

# A copyright line has a year, a copyright sign, or a name after the word; "copyright" also begins lines inside licences.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n(©]*(?:(?i:copyright\b|\(c\)|©)[^\n]*\b[0-9]{4}\b[^\n]*"
    r"|(?:(?i:copyright)[ \t]*(?:\([cC]\)|©)|©|Copyright[ \t]+(?!(?i:licen[sc]e|notice|holder|owner|law|act\b|treat|statement))"
    r"[\p{Lu}\[{<])[^\n]*)$")

# Where a text on one line is broken, so that a copyright notice has a line of its own: before the notice, before the
# words that licences begin with, and between sentences.
LINE_BREAK = (
    r"(?<![ \t])[ \t]++(?=(?i:copyright[ \t]+(?:\(c\)|©|[0-9]{4}))|©[ \t]*[0-9]{4}|Permission (?:is hereby|to use)"
    r"|Redistribution and use|This software is provided|This is free and unencumbered|Licensed under)"
    r"|(?<=[\p{Ll}0-9)>][\p{Ll}0-9)>]\.)[ \t]++(?=\p{Lu})(?!(?i:all rights reserved))")


def license_forms(name: str, text: str) -> set[str]:
    """The forms in which a licence is copied: with and without its heading, its closing advice and its list numbers."""
    starts = [0, *(m.start() for m in BEGINNING.finditer(text[:1500]))]
    ends = [len(text), *(m.start() for m in ADVICE.finditer(text)), *(m.end() for m in ADVICE.finditer(text) if "END OF" in m[0])]
    forms = {text[a:b] for a in starts for b in ends}
    if len(text) < 3000 and len(starts) > 1:
        heading, body = text[:starts[1]], text[starts[1]:]
        forms |= {f"{h}\n{reserved}{body}" for h in ("", heading, *HEADINGS.get(name, ())) for reserved in ("", "All rights reserved.\n")}
        forms |= {re.sub(r"(?m)^\s*[1-9]\. ", "", form) for form in forms}
    return forms


def common_licenses() -> list[tuple[str, str]]:
    """All built-in licences and notices as (SPDX identifier, text) pairs, each in all of its forms."""
    stored = [(f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8"))
              for f in files("sylva.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    # ISC is also copied with the copyright holder in place of the author.
    stored += [(name, text.replace("THE AUTHOR", "THE COPYRIGHT HOLDER")) for name, text in KNOWN_TEXTS if name == "ISC"]
    return [(name, form) for name, text in KNOWN_TEXTS + stored for form in sorted(license_forms(name, text))]


def normal_text(text: Column) -> Column:
    """A text in the form in which licences are compared.

    Copyright notices go, with or without a year, up to the end of their line or sentence or to where a
    licence begins; then letters are lower-cased, each run of other
    characters than letters and digits becomes one space, and equivalent spellings become one.
    """
    body = F.regexp_replace(F.regexp_replace(text, LINE_BREAK, "\n"), COPYRIGHT_LINE, "")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    # Few texts have any of these words, so most skip the replacements.
    some = "|".join(sorted(EQUIVALENT_WORDS, key=len, reverse=True))
    respelled = words
    for spelling in sorted(EQUIVALENT_WORDS, key=len, reverse=True):
        respelled = F.replace(respelled, F.lit(f" {spelling} "), F.lit(f" {EQUIVALENT_WORDS[spelling]} "))
    return F.trim(F.when(words.rlike(f" (?:{some}) "), respelled).otherwise(words))


def license_digest(text: Column) -> Column:
    """SHA-256 of the normal form; null texts count as empty."""
    return F.sha2(normal_text(F.coalesce(text, F.lit(""))), 256)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """The given (identifier, text) pairs, or the built-in ones, as a table `license_id`, `text`."""
    return spark.createDataFrame(texts or common_licenses(), "license_id string, text string")


def find_licenses(df: DataFrame, licenses: DataFrame, text: str = "text", max_broadcast: int = 100_000) -> DataFrame:
    """Add `digest` and `license_id` to each row: the licence that is the row's whole text, else null.

    Where several known licences have one digest, the first identifier counts. Licences without a
    letter or digit match nothing, nor do null and empty texts. Columns named like a new one are replaced.
    """
    known = (licenses.select(license_digest(F.col("text")).alias("digest"), "license_id")
             .where(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("license_id").alias("license_id")))
    marked = df.withColumn("digest", license_digest(F.col(text))).drop("license_id")
    return marked.join(bounded_broadcast(known, max_broadcast) or known, "digest", "left").select(*marked.columns, "license_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document and the licence that it is a copy of."""
    found = find_licenses(spark.read.parquet(table_path(folder, "documents")), known_licenses(spark))
    return found.select("doc_id", "digest", "license_id")
