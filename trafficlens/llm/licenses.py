"""Find the license of every file: from notices in its own text, else from the nearest folder with a license file.

Every stretch of a text that is as long as a template is compared with it by the cosine of their TF-IDF vectors, so
a notice is found wherever it stands. Folders inherit by joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.frames import stored

#: Usual notices of each license, under its SPDX identifier. They quote the licenses' own wording.
TEMPLATES = {
    "AGPL-3.0": ["under the GNU Affero General Public License, version 3", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Creative Commons CC0 1.0 Universal", "Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "under the terms of the Eclipse Public License v2.0", "under the terms of the Eclipse Public License 2.0"],
    "GPL-2.0": ["under the GNU General Public License, version 2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["under the GNU General Public License, version 3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["Licensed under the ISC License", "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "LGPL-2.1": ["under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0"],
    "Unlicense": ["Released under the Unlicense", "This is free and unencumbered software released into the public domain"],
}
#: How the whole text of a license begins, and about how many words it has. What it says about other licenses is no
#: notice of theirs.
WHOLE_TEXTS = {
    "AGPL-3.0": ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.", 5600),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", 1600),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", 1090),
    "EPL-1.0": ("Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE", 1750),
    "EPL-2.0": ("Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE", 2250),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.", 2980),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.", 5700),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.", 4410),
    "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.", 1240),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity", 2420),
}
#: Files that state the terms of their whole folder.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
WORD = re.compile("[a-z0-9]+")
#: Texts are searched together in blocks of at least this many words, which bounds the arrays' number, not the texts' length.
BLOCK_WORDS = 1 << 19


class Template(NamedTuple):
    license: str
    length: int
    #: What each word adds to the cosine's numerator, by word number.
    gains: np.ndarray
    #: Word numbers of its version; a stretch that lacks one of them names another version.
    version: list[int]
    #: How many words from its start on belong to the license's own text.
    covers: int


class Model(NamedTuple):
    """Words of the templates by number; the next two numbers stand for any other word and for no word."""

    words: dict[str, int]
    idf: np.ndarray
    templates: list[Template]


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def all_templates(templates: dict[str, list[str]], whole_texts: dict[str, tuple[str, int]]) -> list[tuple[str, str, int]]:
    """Every template with its license and the number of words it covers; a notice covers itself."""
    notices = [(name, text, 0) for name, texts in sorted(templates.items()) for text in texts]
    return notices + [(name, *whole) for name, whole in sorted(whole_texts.items())]


def vocabulary(templates: list[tuple[str, str, int]]) -> list[str]:
    return sorted({word for _, text, _ in templates for word in words_of(text)})


def build_model(templates: list[tuple[str, str, int]], files: int, files_with: dict[str, int]) -> Model:
    """Weigh words by how few files hold them; a word that is in no template weighs as much as their mean."""
    words = {word: i for i, word in enumerate(vocabulary(templates))}
    idf = [1 + math.log((1 + files) / (1 + files_with.get(word, 0))) for word in words]
    idf = np.array([*idf, sum(idf) / max(1, len(idf)), 0.0])
    built = []
    for name, text, covers in templates:
        counts = Counter(words_of(text))
        vector = np.zeros(len(idf))
        for word, count in counts.items():
            vector[words[word]] = count * idf[words[word]]
        gains = vector / np.linalg.norm(vector) * idf
        built.append(Template(name, counts.total(), gains, [words[w] for w in counts if w.isdigit()], max(covers, counts.total())))
    return Model(words, idf, built)


def cosine(model: Model, template: Template, stretch: np.ndarray) -> float:
    """Cosine of a stretch of word numbers and a template, 0 if the version differs. Other words count as all different."""
    counts = np.bincount(stretch, minlength=len(model.idf))
    if not all(counts[template.version]):
        return 0.0
    other = len(model.words)
    norm = np.sum((counts[:other] * model.idf[:other]) ** 2) + counts[other] * model.idf[other] ** 2
    return float(template.gains[stretch].sum() / math.sqrt(norm))


def search(model: Model, block: list[list[int]], threshold: float) -> list[dict[str, float]]:
    """For every text, given as word numbers, the licenses it names and the best cosine of each.

    Where the stretches of several templates overlap, only the most similar one counts; the whole text of a license
    goes before the notices in it.
    """
    gap = [len(model.idf) - 1] * max(t.length for t in model.templates)
    numbers = np.array([n for text in block for n in (*text, *gap)], dtype=np.int32)
    starts = np.cumsum([0, *(len(text) + len(gap) for text in block)])
    sums = lambda values: np.concatenate([[0.0], np.cumsum(values)])
    squares = sums(model.idf[numbers] ** 2)
    hits = []
    for template in model.templates:
        products, length = sums(template.gains[numbers]), template.length
        # A stretch's norm is least when no word repeats, so this bound misses none.
        likely = products[length:] - products[:-length] >= (threshold - 1e-6) * np.sqrt(np.maximum(squares[length:] - squares[:-length], 1e-9))
        for start in np.flatnonzero(likely & (numbers[: len(likely)] != gap[0])):
            score = cosine(model, template, numbers[start : start + length])
            if score >= threshold:
                hits.append((template.covers == length, -score, -length, int(start), template.covers, template.license))
    taken, found = np.zeros(len(numbers), dtype=bool), [{} for _ in block]
    for _, score, length, start, covers, name in sorted(hits):
        if not taken[start : start - length].any():
            text = np.searchsorted(starts, start, side="right") - 1
            taken[start : min(start + covers, starts[text + 1])] = True
            licenses = found[text]
            licenses[name] = max(licenses.get(name, 0.0), min(1.0, -score))
    return found


def finder(model: Model, threshold: float):
    """A column function: the licenses that a text names, in order, and the best cosine."""

    @F.pandas_udf("licenses array<string>, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        found, block, size, other = [], [], 0, len(model.words)
        for text in texts:
            block.append([model.words.get(word, other) for word in words_of(text or "")])
            size += len(block[-1])
            if size >= BLOCK_WORDS:
                found, block, size = found + search(model, block, threshold), [], 0
        found += search(model, block, threshold) if block else []
        return pd.DataFrame({"licenses": [sorted(f) for f in found], "score": [max(f.values(), default=None) for f in found]})

    return find


def word_files(files: DataFrame, words: list[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and of files that hold each of ``words``; one row for each word reaches the driver."""
    held = F.array_intersect(F.split(F.lower(F.coalesce("text", F.lit(""))), "[^a-z0-9]+"), F.array(*map(F.lit, words)))
    counts = files.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count()
    by_word = {row["word"]: row["count"] for row in counts.collect()}
    return by_word.pop("", 0), by_word


def folders_above(folder: Column) -> Column:
    """The folder itself and all above it, up to the root, which is empty."""
    parts = F.split(folder, "/")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))


def scan(
    files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.85, whole_texts: dict[str, tuple[str, int]] = WHOLE_TEXTS
) -> DataFrame:
    """Replace ``text`` by ``licenses`` (sorted identifiers), ``score`` and ``licensed_by`` for every file.

    ``files`` has path (parts joined by ``/``) and text; other columns are carried along, save for any of the three
    new names. A file with notices, or with the whole text of licenses, has their licenses, its best cosine, and its own path as ``licensed_by``. Any other
    file takes the licenses of the license files in the nearest folder that has some, with the first of these as
    ``licensed_by`` and no score; if nothing in them is recognised, its licenses are unknown and the list is empty.
    Without such a folder the list is empty and ``licensed_by`` null, as for a file that has neither notices nor
    path. A null text names no license. Repeated rows stay, and files of one path are judged one by one.
    """
    files = files.drop("licenses", "score", "licensed_by")
    known = all_templates(templates, whole_texts)
    model = build_model(known, *word_files(files, vocabulary(known)))
    found = files.withColumn("_found", finder(model, threshold)("text")).drop("text")
    found = stored(found.withColumn("_folder", F.regexp_extract("path", "(?s)^(.*)/", 1)))
    named = F.size("_found.licenses") > 0

    terms = found.where(F.regexp_extract("path", "(?s)([^/]*)$", 1).rlike(LICENSE_FILE))
    terms = terms.select(F.col("_folder").alias("_above"), "path", F.explode_outer("_found.licenses").alias("_license"))
    terms = terms.groupBy("_above").agg(F.sort_array(F.collect_set("_license")).alias("licenses"), F.min("path").alias("licensed_by"))
    folders = found.where(~named).select("_folder").distinct().withColumn("_above", F.explode(folders_above(F.col("_folder"))))
    nearest = folders.join(terms, "_above").groupBy(F.col("_folder").alias("_below"))
    nearest = nearest.agg(F.max_by(F.struct("licenses", "licensed_by"), F.length("_above")).alias("_terms"))

    joined = found.join(nearest, ~named & (F.col("_folder") == F.col("_below")), "left")
    return joined.withColumns({
        "licenses": F.when(named, F.col("_found.licenses")).otherwise(F.coalesce("_terms.licenses", F.array().cast("array<string>"))),
        "score": F.col("_found.score"),
        "licensed_by": F.when(named, F.col("path")).otherwise(F.col("_terms.licensed_by")),
    }).drop("_found", "_folder", "_below", "_terms")
