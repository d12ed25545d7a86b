"""Licence notices, headers, full texts and their inheritance. File contents are made up,
but for the licences' own words."""

import re

import pytest

from blendline.llm.licenses import (GRANTING, corpus_licenses, load_templates,
                                    scan_licenses)

FILES = [
    ("LICENSE", "Released under the MIT License."),
    ("a/main.py", "print(1)"),
    ("a/b/COPYING.txt", "Some project\nLicensed under the Apache License, Version 2.0\n"),
    ("a/b/c/d/deep.py", "the version is under the work"),
    ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3.\nx = 1"),
    ("a/b/cc.md", "text " * 30_000 + "\nLicensed under CC BY-NC 4.0."),
    ("a/license", "no notice here"), ("e.py", None), ("f.py", ""), ("f.py", ""),
    (None, "x"), (None, "Licensed under CC BY-SA 4.0")]
FILLER = [(f"filler/{i}", f"the plain words of file {i} under this version") for i in range(60)]
TEXTS = {(name, len(text)): text for name, text in load_templates()}
LONGEST = {name: TEXTS[name, max(n for other, n in TEXTS if other == name)] for name, _ in TEXTS}


def comment(text):
    """A text as the head of a source file."""
    return "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()) + "\nimport os\n"


def header(name):
    return next(t for n, t in load_templates()[::-1] if n == name and "\n\n" in t
                and len(t) < 1000)


def scanned(spark, files):
    df = spark.createDataFrame(files + FILLER, "path string, text string")
    return [(r.path, r.license, r.inherited)
            for r in scan_licenses(df.selectExpr("*", "1 as license")).collect()
            if not (r.path or "").startswith("filler")]


def test_own_and_inherited_licenses(spark):
    assert sorted(scanned(spark, FILES), key=str) == sorted([
        ("LICENSE", "MIT", False), ("a/main.py", "MIT", True),
        ("a/b/COPYING.txt", "Apache-2.0", False), ("a/b/c/d/deep.py", "Apache-2.0", True),
        ("a/b/own.py", "GPL-3.0", False), ("a/b/cc.md", "CC-BY-NC-4.0", False),
        ("a/license", "MIT", True), ("e.py", "MIT", True), ("f.py", "MIT", True),
        ("f.py", "MIT", True), (None, None, False), (None, "CC-BY-SA-4.0", False)], key=str)


def test_headers_tags_full_texts_and_denials(spark):
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. "
           "If a copy of the MPL was not distributed with this\nfile, You can obtain one at "
           "https://mozilla.org/MPL/2.0/.")
    expected = {
        "gpl.py": (comment("Tool for maps.\n\n" + header("GPL-3.0")), "GPL-3.0"),
        "gpl2.py": (comment(header("GPL-2.0")), "GPL-2.0"),
        "lgpl.py": (comment(header("LGPL-2.1")), "LGPL-2.1"),
        "agpl.py": (comment(header("AGPL-3.0")), "AGPL-3.0"),
        "mpl.py": (comment(mpl), "MPL-2.0"),
        "apache.py": (comment("Copyright 2020 Somebody\n\n" + header("Apache-2.0")), "Apache-2.0"),
        "bsd2.c": ("/* Redistribution and use in source and binary forms, with or without\n"
                   " * modification, are permitted provided that the following conditions\n"
                   " * are met: */\nint x;", "BSD-2-Clause"),
        "bsd3.py": (comment(LONGEST["BSD-3-Clause"]), "BSD-3-Clause"),
        "tag.js": ("// SPDX-License-Identifier: MIT\nlet x = 1", "MIT"),
        "two.js": ("/* SPDX-License-Identifier: Apache-2.0 OR MIT */", "Apache-2.0 OR MIT"),
        "title.txt": ("   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n", "GPL-3.0"),
        "denied.md": ("This work is not licensed under the GNU General Public License, version 3",
                      None),
        "talk.md": ("A licence is a permission, and every version of the work needs one.", None),
    } | {f"full/{name}.txt": (f"Copyright 2021 Somebody\n\n{text}", name)
         for name, text in LONGEST.items() if len(text) > 700}
    got = {path: found for path, found, _ in
           scanned(spark, [(path, text) for path, (text, _) in expected.items()])}
    assert got == {path: license for path, (_, license) in expected.items()}


def test_every_template_has_a_granting_word():
    for _, text in load_templates():
        assert set(GRANTING.split()) & set(text.lower().replace(",", " ").split())


@pytest.mark.parametrize("files", [[], [("a", None)]])
def test_empty_tables_and_texts(spark, files):
    df = spark.createDataFrame(files, "path string, text string")
    assert [tuple(r) for r in scan_licenses(df).select("path", "license").collect()] == files


def test_notices_in_documents_and_pages(spark, data_dir):
    """Every notice line of the tables is recognised, and no other line."""
    folder = f"{data_dir}/sf0.1"
    lines = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.":
             "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    expected = {}
    for name, key, text in (("documents", "doc_id", "text"), ("pages", "page_id", "html")):
        for number, value in spark.read.parquet(f"{folder}/{name}.parquet").select(
                key, text).collect():
            stated = {lines[line] for line in re.split(r"\n|<[^>]*>", value or "")
                      if line in lines}
            if stated:
                expected[key, number] = stated
    found = {("doc_id", r.doc_id) if r.page_id is None else ("page_id", r.page_id): r.license
             for r in corpus_licenses(spark, folder).where("license is not null").collect()}
    assert set(found) == set(expected)
    assert all(found[i] in expected[i] for i in found)
