"""Finds the licence of every file of a source tree.

A file's notices are its lines and sentences that speak of licences, and the
passages that begin with such a line, wherever they stand. Each is compared with
known templates by the cosine of sparse TF-IDF vectors, and the best match is the
file's licence. A file without a notice of its own inherits from the licence file in
the nearest directory above it. A file that states a licence that no template
matches has a notice of its own, so it inherits nothing, and a licence file like that
leaves nothing to inherit. Files without text, or without any licence above them,
get a null licence; rows without a path are kept and get none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
    " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
    " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software"
    " is furnished to do so, subject to the following conditions:",
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE"
    " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR"
    " COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,"
    " ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met:",
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution."
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,"
    " BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT"
    " SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL"
    " DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS"
    " INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING"
    " NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)
_GNU = "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Standard notices by SPDX identifier: short forms, titles and openings of the long ones, and full texts of those of a page.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", _MIT[0]),
    ("MIT", "".join(_MIT)),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the License"),
    ("GPL-3.0", "redistribute it and/or modify " + _GNU.format("General Public License", "3")),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "redistribute it and/or modify " + _GNU.format("General Public License", "2")),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "redistribute it and/or modify " + _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", "redistribute it and/or modify " + _GNU.format("Affero General Public License", "3")),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", _BSD[0]),
    ("BSD-3-Clause", "".join(_BSD)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in _CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for kind, name in _CREATIVE_COMMONS.items()),
)
#: Least cosine between a notice and a template.
MIN_COSINE = 0.5

_WORDS = r"licen[cs]|copyright|permission|redistribut|warrant"
_NOTICE = rf"(?i){_WORDS}"
# A paragraph from its first line that speaks of licences to its end, the next line without a word.
_PARAGRAPH = rf"(?im)^[^\n]*(?:{_WORDS})[^\n]*(?:\n[^\n]*[\p{{L}}\p{{N}}][^\n]*)*+"
# A notice may also start further down in its paragraph: 41 lines from every line that speaks of licences.
_PASSAGE = rf"(?im)^(?=([^\n]*(?:{_WORDS})[^\n]*(?:\n[^\n]*[\p{{L}}\p{{N}}][^\n]*){{0,40}}))"
# Lines that put the file under some licence, unlike those that only mention one or name the owner.
_STATED = (
    r"(?i)\blicen[cs]ed\s+under\b|\b(?:released|distributed|published|provided|available|covered)\s+under\b.*\blicen[cs]e"
    r"|\bsubject to the terms of\b.*\blicen[cs]e|\bpermission\b.*\bis\b.*\bgranted\b|\bredistribution\b.*\b(?:permitted|prohibited|forbidden)\b"
    r"|\bSPDX-License-Identifier:|^\W*licen[cs]e\s*:"
)
# The licence stated is that of the tree's licence file.
_REFERS = r"(?i)\b(?:licen[cs]e|copying)(?:\.\w+)?\s+file\b|\b(?:see|in)\s+(?:the\s+)?(?:file\s+)?(?-i:LICEN[CS]E|COPYING)\b"
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"
_FULL_TEXT_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[^/]*)?$"


def templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license`` and ``notice``."""
    return spark.createDataFrame(TEMPLATES, "license string, notice string")


def _terms(notice: Column) -> Column:
    return F.filter(F.split(F.lower(notice), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def license_notices(files: DataFrame, known: DataFrame) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of the files with a notice of their own.

    Both are null if the file states a licence that matches no template. ``known``
    holds a few dozen templates. A term's document frequency is taken over them; a
    term in none of them counts as rarest, so a notice about something else matches
    nothing. Of equal cosines the first licence by name wins.
    """
    first_line = lambda passage: F.substring_index(passage, "\n", 1)
    passages = F.array_distinct(F.concat(
        F.regexp_extract_all("text", F.lit(_PARAGRAPH), F.lit(0)), F.regexp_extract_all("text", F.lit(_PASSAGE), F.lit(1))
    ))
    found = files.where(F.col("path").isNotNull() & F.col("text").rlike(_NOTICE)).select("path", passages.alias("passages"))
    lines = F.transform("passages", first_line)
    sentences = F.filter(F.flatten(F.transform(lines, lambda line: F.split(line, r"[.;]\s+"))), lambda s: s.rlike(_NOTICE))
    stated = F.exists("passages", lambda p: first_line(p).rlike(_STATED) & ~p.rlike(_REFERS)) | F.col("path").rlike(_FULL_TEXT_FILE)
    notices = found.select("path", stated.alias("stated"), F.posexplode(F.array_distinct(F.concat("passages", lines, sentences))).alias("notice", "words"))
    notices = notices.select("path", "stated", "notice", F.explode(_terms(F.col("words"))).alias("term"))
    numbered = known.select("license", "notice", F.xxhash64("license", "notice").alias("template"))
    template_terms = numbered.select("license", "template", F.explode(_terms(F.col("notice"))).alias("term"))
    n = known.count()
    idf = template_terms.groupBy("term").agg(F.log((1 + n) / (1 + F.countDistinct("template"))).alias("idf") + 1)
    idf = idf.toDF("term", "idf")
    rarest = F.log(F.lit(1.0 + n)) + 1
    weighed = template_terms.groupBy("license", "template", "term").count().join(idf, "term")
    weighed = weighed.withColumn("weight", F.col("count") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("template")))
    unit = weighed.select("term", "idf", "license", "template", (F.col("weight") / length).alias("unit"))
    # One row per term of the templates, with the templates that hold it.
    vocabulary = unit.groupBy("term", "idf").agg(F.collect_list(F.struct("license", "template", "unit")).alias("in"))
    counted = notices.groupBy("path", "stated", "notice", "term").count().join(F.broadcast(vocabulary), "term", "left")
    weight = F.col("count") * F.coalesce(F.col("idf"), rarest)
    lengths = counted.groupBy("path", "stated", "notice").agg(F.sqrt(F.sum(weight * weight)).alias("length"))
    dots = (
        counted.where(F.col("in").isNotNull())
        .select("path", "stated", "notice", weight.alias("weight"), F.explode("in").alias("in"))
        .groupBy("path", "stated", "notice", "in.license", "in.template")
        .agg(F.sum(F.col("weight") * F.col("in.unit")).alias("dot"))
    )
    scored = lengths.join(dots, ["path", "stated", "notice"], "left").withColumn("cosine", F.round(F.col("dot") / F.col("length"), 9))
    match = F.when(F.col("cosine") >= MIN_COSINE, F.struct((-F.col("cosine")).alias("far"), "license"))
    best = scored.groupBy("path").agg(F.min(match).alias("best"), F.max("stated").alias("stated"))
    return best.where(F.col("best").isNotNull() | F.col("stated")).select("path", "best.license", (-F.col("best.far")).alias("cosine"))


def licensed(files: DataFrame, known: DataFrame) -> DataFrame:
    """Adds ``license``, ``cosine`` and ``licensed_by`` to every file.

    ``licensed_by`` is the path whose notice applies: the file itself or the
    licence file it inherits from, null without a licence. Columns of ``files`` with these names are replaced.
    """
    files = files.drop("license", "cosine", "licensed_by")
    own = license_notices(files, known)
    folder = lambda path: F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    notice = F.struct("license", "cosine", F.when(F.col("license").isNotNull(), F.col("path")).alias("path"))
    # The licence of a directory: its best-matching licence file. If none matches, it is unknown, whatever lies above.
    by_folder = (
        own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENSE_FILE))
        .groupBy(folder(F.col("path")).alias("above"))
        .agg(F.min_by(notice, F.struct(F.col("license").isNull(), -F.col("cosine"), "path")).alias("found"))
    )
    # Each directory once, joined with all those above it; the longest path is the nearest.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = files.select(folder(F.col("path")).alias("folder")).where("folder IS NOT NULL").distinct()
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(by_folder, "above")
        .groupBy("folder").agg(F.max_by("found", F.length("above")).alias("inherited"))
    )
    mine = own.select(F.col("path").alias("own_path"), notice.alias("own"))
    with_own = files.join(mine, F.col("path") == F.col("own_path"), "left")
    found = F.coalesce("own", "inherited")
    return with_own.join(inherited, folder(F.col("path")) == F.col("folder"), "left").select(
        *(files[c] for c in files.columns),
        found["license"].alias("license"), found["cosine"].alias("cosine"), found["path"].alias("licensed_by"),
    )
