"""Licences of files, from notices in their text or from the folder they lie in.

The lines, the paragraphs and the whole of every text are compared with templates by the
cosine of their TF-IDF vectors: short notices, the standard headers of source files and the
full texts of widespread licences (``license_texts``). Document frequencies are counted
over all files. Words that no template has count as rare ones, so they set other sentences
apart, and a passage with more negations than its template states nothing. Of several
matches in a file the longest counts, so that a full text outweighs what it quotes. An SPDX
tag names the licence outright, and its expression is returned as written.

A file without a notice of its own inherits from the nearest folder above it that holds a
licence file (such as LICENSE or COPYING) with a recognised notice.

Files that match nothing have a null licence. Null and empty texts match nothing, and
null paths lie in no folder. Of several licence files in a folder the best match counts,
then the last by path. Rows that repeat a path are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files as package_files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from blendline.llm.tables import add_text_columns, read_table, saved
from blendline.llm.words import LOWER, hash_spans, slices, word_spans

#: Usual notices and titles of widespread licences.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MIT", "The MIT License (MIT)"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors "
     "may be used to endorse or promote products derived from this software without specific "
     "prior written permission"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
)
#: Every template has one of these words; passages without any are not compared.
GRANTING = "license licensed licenses licence licenced permission permitted domain cc cc0"
NEGATIONS = "not never isn aren cannot"
LIKE_FROM = 0.75
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
SPDX_TAG = (r"SPDX-License-Identifier:[ \t]*(?P<license>[A-Za-z0-9.+()-]+"
            r"(?: +(?:AND|OR|WITH) +[A-Za-z0-9.+()-]+)*)")

#: Bytes of words: letters, digits and hyphens; other ASCII marks turn to spaces.
LETTERS = np.where((np.arange(256) < 128) & ~np.isin(LOWER, [
    10, 45, *range(48, 58), *range(97, 123)]), 32, LOWER).astype(np.uint8)


class Notices(NamedTuple):
    """The templates' words, their weights, and the templates as unit columns.

    ``granting`` and ``negating`` mark words, with a last place for all unknown ones;
    ``negations`` counts the latter in each template.
    """

    words: np.ndarray
    weights: np.ndarray
    other: float
    columns: np.ndarray
    granting: np.ndarray
    negating: np.ndarray
    negations: np.ndarray


def load_templates() -> list[tuple[str, str]]:
    """Licence and text of each template: notices, headers, their first paragraphs (which
    often stand alone) and full texts."""
    found = list(NOTICES)
    for file in sorted(package_files("blendline.llm").joinpath("license_texts").iterdir(),
                       key=lambda f: f.name):
        text, name = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
        found.append((name.removesuffix(".header"), text))
        if name.endswith(".header"):
            found.append((name.removesuffix(".header"), text.split("\n\n")[0]))
    return found


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, starts, ends, counts = word_spans(pa.array(texts), LETTERS)
    return hash_spans(data, starts, ends), counts


def template_words(templates: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct words of all templates, and how often each one has them."""
    hashes, counts = hash_words([text for _, text in templates] + [f"{GRANTING} {NEGATIONS}"])
    words, places = np.unique(hashes, return_inverse=True)
    held = np.zeros((len(words), len(counts)))
    np.add.at(held, (places, np.repeat(np.arange(len(counts)), counts)), 1)
    return words, held[:, :-1]


def find_words(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the sorted words, or their number if it is none."""
    places = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[places] == hashes, places, len(words))


def weigh_notices(files: DataFrame, templates: list[tuple[str, str]]) -> Notices:
    """Template vectors, weighted by how many of all files have their words."""
    words, held = template_words(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(words) + 1, dtype=np.int64), 0
        for batch in batches:
            for start, stop in slices(batch.column(0)):
                data, starts, ends, counts = word_spans(
                    batch.column(0).slice(start, stop - start), LETTERS)
                places = find_words(words, hash_spans(data, starts, ends))
                row = np.repeat(np.arange(len(counts)), counts)
                pairs = np.unique(row * (len(words) + 1) + places)
                found += np.bincount(pairs % (len(words) + 1), minlength=len(words) + 1)
                rows += stop - start
        found[-1] = rows
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(found)), "n": found})

    sums = dict(files.select("text").mapInArrow(count, "word long, n long")
                .groupBy("word").agg(F.sum("n")).collect())  # a row per word of the templates
    total = sums.get(len(words), 0)
    weights = np.log((total + 2) / (1 + np.array([sums.get(i, 0) for i in range(len(words))])))
    columns = held * weights[:, None]
    granting, negating = (np.isin(np.arange(len(words) + 1), find_words(words, hash_words([w])[0]))
                          for w in (GRANTING, NEGATIONS))
    return Notices(words, weights, float(np.log(total + 2)),
                   columns / np.linalg.norm(columns, axis=0), granting, negating,
                   held[negating[:-1]].sum(axis=0))


def compare_passages(notices: Notices, passage: np.ndarray, hashes: np.ndarray,
                     places: np.ndarray) -> tuple[np.ndarray, ...]:
    """The passages like a template: number, template, cosine and length of the vector.

    ``passage`` numbers the passage of each word, ascending.
    """
    stating = np.zeros(passage[-1] + 1 if len(passage) else 0, dtype=bool)
    stating[passage[notices.granting[places]]] = True
    use = stating[passage]
    hashes, places = hashes[use], places[use]
    numbers, passage = np.unique(passage[use], return_inverse=True)
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(passage[order]) != 0)
    at = np.flatnonzero(new)
    often = np.diff(np.append(at, len(order)))
    passage, places = passage[order][at], places[order][at]
    value = often * np.append(notices.weights, notices.other)[places]
    lengths = np.sqrt(np.bincount(passage, value * value, len(numbers)))
    columns = np.vstack([notices.columns, np.zeros(notices.columns.shape[1])])
    template, best = np.zeros(len(numbers), dtype=np.int64), np.zeros(len(numbers))
    for i, column in enumerate(columns.T):
        cosine = np.bincount(passage, value * column[places], len(numbers)) / lengths
        template, best = np.where(cosine > best, i, template), np.maximum(cosine, best)
    negations = np.bincount(passage, often * notices.negating[places], len(numbers))
    like = (best >= LIKE_FROM) & (negations <= 1.1 * notices.negations[template])
    return numbers[like], template[like], best[like], lengths[like]


def match_notices(notices: Notices, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The template that the longest matching passage of each text is like (-1: none), and
    its cosine. Passages are lines, paragraphs (lines up to one without words) and texts."""
    data, starts, ends, counts = word_spans(texts, LETTERS)
    hashes, row = hash_spans(data, starts, ends), np.repeat(np.arange(len(counts)), counts)
    places = find_words(notices.words, hashes)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    new_row = np.diff(row, prepend=0) > 0
    steps = np.diff(line, prepend=line[:1])
    matches = []
    for passage in (np.cumsum(new_row | (steps > 0)), np.cumsum(new_row | (steps > 1)), row):
        number, *match = compare_passages(notices, passage, hashes, places)
        matches.append((row[np.searchsorted(passage, number)], *match))
    of, template, cosine, length = (np.concatenate(m) for m in zip(*matches))
    order = np.lexsort((cosine, length, of))
    found, score = np.full(len(counts), -1), np.zeros(len(counts))
    found[of[order]], score[of[order]] = template[order], cosine[order]  # the last one stays
    return found, score


def own_licenses(files: DataFrame) -> DataFrame:
    """Add each file's ``own_license``, if it states one, and its ``likeness`` to the
    template (1 for a tag, 0 without a match)."""
    templates = load_templates()
    notices = files.sparkSession.sparkContext.broadcast(weigh_notices(files, templates))
    names = np.array([name for name, _ in templates] + [None], dtype=object)

    def match(texts: pa.Array) -> list[pa.Array]:
        found, score = match_notices(notices.value, texts)
        tagged = pc.struct_field(pc.extract_regex(texts, SPDX_TAG), "license")
        return [pc.coalesce(tagged.cast(pa.string()), pa.array(names[found], pa.string())),
                pc.if_else(tagged.is_valid(), 1.0, pa.array(score, pa.float64()))]

    fields = [StructField("own_license", StringType()), StructField("likeness", DoubleType())]
    return add_text_columns(files, "text", fields, match,
                            keep=[c for c in files.columns if c != "text"])


def folder_licenses(files: DataFrame) -> DataFrame:
    """The licence that each ``folder`` gives to its files, from the nearest licence file
    in it or above it."""
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    stated = saved(files.where(F.col("path").rlike(LICENSE_FILE) & F.col("own_license").isNotNull())
                   .groupBy(folder.alias("above")).agg(
        F.max_by("own_license", F.struct("likeness", "path")).alias("license")), "folder-licenses")
    parts = F.split("folder", "/")
    up = files.where("path is not null").select(folder.alias("folder")).distinct().select(
        "folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).withColumn(
        "above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    return up.join(stated, "above").groupBy("folder").agg(
        F.max_by("license", "depth").alias("inherited"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """Add to files (``path``, ``text``) their ``license`` and whether it is ``inherited``;
    the text is left out."""
    scanned = saved(own_licenses(files), "scanned-licenses")
    given = saved(folder_licenses(scanned).withColumnRenamed("folder", "its_folder"), "given")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    kept = [f"`{c}`" for c in files.columns if c not in ("text", "license", "inherited")]
    return scanned.join(given.withColumnRenamed("inherited", "given"),
                        folder == F.col("its_folder"), "left").select(
        *kept, "likeness", F.coalesce("own_license", "given").alias("license"),
        (F.col("own_license").isNull() & F.col("given").isNotNull()).alias("inherited"))


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents (``doc_id``) and web pages (``page_id``).

    Documents have no path and state a licence themselves or have none. Pages lie at their
    address, below the licence files of their site; tags split their lines, except those
    that only mark words.
    """
    address = F.regexp_replace(F.regexp_replace("url", r"^\w+://", ""), r"[?#].*$", "")
    words = F.regexp_replace("html", r"(?i)</?(a|b|i|em|strong|span|code)(\s[^>]*)?>", " ")
    pages = read_table(spark, folder, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", address.alias("path"),
        F.regexp_replace(words, r"<[^>]*>", "\n").alias("text"))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("string").alias("path"), "text")
    return scan_licenses(documents.unionByName(pages))
