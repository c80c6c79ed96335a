from pyspark.sql import functions as F

from tarmac.llm.license_scan import licensed, templates

# A made-up source tree.
FILES = [
    ("app/LICENSE", "Some project\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software\nand more."),
    ("app/main.c", "int main() {}"),
    ("app/lib/deep/er/x.c", "code\nLicensed under the Apache License, Version 2.0.\ncode"),
    ("app/lib/deep/er/y.c", "the and of a to"),
    ("app/lib/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("app/lib/note.txt", "No licence was ever granted for the garden party, said the mayor of the town."),
    ("apple/z.c", "outside"),
    ("top.txt", None),
    (None, "Released under the MIT License."),
]


def test_own_and_inherited_licences(spark):
    files = spark.createDataFrame(FILES, "path string, text string").withColumn("license", F.lit("clash"))
    got = {r["path"]: (r["license"], r["licensed_by"]) for r in licensed(files, templates(spark)).collect()}
    copying = ("GPL-3.0", "app/lib/COPYING.txt")
    assert got == {
        "app/LICENSE": ("MIT", "app/LICENSE"), "app/main.c": ("MIT", "app/LICENSE"),
        "app/lib/deep/er/x.c": ("Apache-2.0", "app/lib/deep/er/x.c"), "app/lib/deep/er/y.c": copying,
        "app/lib/COPYING.txt": copying, "app/lib/note.txt": copying,
        "apple/z.c": (None, None), "top.txt": (None, None), None: (None, None),
    }


def test_every_template_matches_itself_best(spark):
    known = templates(spark)
    files = known.select(F.concat(F.lit("f"), F.monotonically_increasing_id()).alias("path"), F.col("notice").alias("text"), F.col("license").alias("expected"))
    rows = licensed(files, known).collect()
    assert all(r["license"] == r["expected"] and r["cosine"] > 0.99 for r in rows if r["license"])
    assert licensed(files.limit(0), known).count() == 0


MIT_FILE = """MIT License

Copyright (c) 2020 Some Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_FILE = """Copyright (c) 2020, Some Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""


def test_full_texts_short_notices_and_unknown_ones(spark):
    # A made-up source tree with owners and a licence that do not exist.
    files = [
        ("a/LICENSE", MIT_FILE), ("a/flat.txt", BSD_FILE.replace("\n", " ")), ("b/LICENSE", BSD_FILE),
        ("a/nc.txt", "some prose\nLicensed under CC BY-NC 4.0."),
        ("a/long.c", "Part of the Example tool by Some Person. Released under the MIT License. More is told in the manual."),
        ("a/own.c", "Licensed under the Example Corporation Proprietary Terms."),
        ("a/owner.c", "Copyright 2020 Some Person. All rights reserved."),
        ("a/refers.c", "Licensed under the terms found in the LICENSE file."),
        ("a/closed/LICENSE", "Example Corporation customers with a paid licence key may run this program."),
        ("a/closed/x.c", "int x;"),
    ]
    table = spark.createDataFrame(files, "path string, text string")
    got = {r["path"]: (r["license"], r["licensed_by"]) for r in licensed(table, templates(spark)).collect()}
    own = {"a/LICENSE": "MIT", "a/flat.txt": "BSD-3-Clause", "b/LICENSE": "BSD-3-Clause", "a/nc.txt": "CC-BY-NC-4.0", "a/long.c": "MIT"}
    assert got == {path: (name, path) for path, name in own.items()} | {
        "a/own.c": (None, None), "a/owner.c": ("MIT", "a/LICENSE"), "a/refers.c": ("MIT", "a/LICENSE"),
        "a/closed/LICENSE": (None, None), "a/closed/x.c": (None, None),
    }


def test_a_text_on_many_lines_matches_as_well_as_on_one(spark):
    # A made-up source tree: full texts with one word on a line, and a very long paragraph about nothing.
    files = [
        ("a/LICENSE", " ".join(MIT_FILE.split())), ("b/LICENSE", "\n".join(MIT_FILE.split())),
        ("c/LICENSE", "\n".join(BSD_FILE.split())), ("x.txt", "the copyright\n" + "of a b\n" * 200_000),
    ]
    rows = licensed(spark.createDataFrame(files, "path string, text string"), templates(spark)).collect()
    assert {r["path"]: r["license"] for r in rows} == {"a/LICENSE": "MIT", "b/LICENSE": "MIT", "c/LICENSE": "BSD-3-Clause", "x.txt": None}
    cosine = {r["path"]: r["cosine"] for r in rows}
    assert cosine["b/LICENSE"] >= cosine["a/LICENSE"]
