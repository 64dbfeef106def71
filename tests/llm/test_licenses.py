"""License notices and their inheritance on small made-up files."""

from __future__ import annotations

import os

import numpy as np
import pytest

from trafficlens.llm import licenses

#: Where Debian and its relatives keep license texts.
INSTALLED = "/usr/share/common-licenses"
PROSE = "nothing here speaks of any terms at all " * 4
FILES = [
    ("a/LICENSE", "Released under the MIT License."),
    ("a/one.py", PROSE),
    ("a/b/c/two.py", None),
    ("a/b/three.py", f"{PROSE}\n# Licensed under the Apache License,\n# Version 2.0 (the \"License\")\n{PROSE}"),
    ("a/d/COPYING.txt", "Terms on request."),
    ("a/d/e/four.py", ""),
    ("ab/five.py", PROSE),
    ("six.py", PROSE * 3000 + "This work is licensed under the GNU General Public License, version 3."),
    ("seven.py", "Licensed under CC BY-NC 4.0.\n" + PROSE + "\nreleased under the MIT license"),
    ("eight.py", "Licensed under the Apache License, Version 1.1"),
    (None, "Licensed under CC BY 4.0"),
    (None, PROSE),
    ("a/one.py", PROSE),
    ("nine.py", "the license " * 50),
]
EXPECTED = [
    (["MIT"], "a/LICENSE"),
    (["MIT"], "a/LICENSE"),
    (["MIT"], "a/LICENSE"),
    (["Apache-2.0"], "a/b/three.py"),
    ([], "a/d/COPYING.txt"),
    ([], "a/d/COPYING.txt"),
    ([], None),
    (["GPL-3.0"], "six.py"),
    (["CC-BY-NC-4.0", "MIT"], "seven.py"),
    ([], None),
    (["CC-BY-4.0"], None),
    ([], None),
    (["MIT"], "a/LICENSE"),
    ([], None),
]


def test_notices_and_nearest_license_files(spark):
    rows = [(i, path, text, "old") for i, (path, text) in enumerate(FILES)]
    files = spark.createDataFrame(rows, "id long, path string, text string, score string").repartition(3)
    found = licenses.scan(files)
    assert set(found.columns) == {"id", "path", "licenses", "score", "licensed_by"}
    result = sorted(found.collect(), key=lambda r: r["id"])
    assert [(r["licenses"], r["licensed_by"]) for r in result] == EXPECTED
    assert all((r["score"] is not None) == (r["licensed_by"] == r["path"] and bool(r["licenses"]) or r["id"] == 10) for r in result)
    assert licenses.scan(files.limit(0)).count() == 0


def test_root_license_file_covers_all_folders(spark):
    files = spark.createDataFrame([("LICENSE", "Licensed under the MIT License"), ("x/y/z.py", "text"), ("w.py", None)], "path string, text string")
    assert {r["path"]: (r["licenses"], r["licensed_by"]) for r in licenses.scan(files).collect()} == dict.fromkeys(["LICENSE", "x/y/z.py", "w.py"], (["MIT"], "LICENSE"))


def test_search_finds_what_comparing_every_stretch_finds():
    model = licenses.build_model(licenses.all_templates(licenses.TEMPLATES, {}), 100, {"the": 90, "license": 5})
    numbers = lambda text: [model.words.get(w, len(model.words)) for w in licenses.words_of(text or "")]
    for _, text in FILES[:6] + FILES[8:]:
        text = numbers(text)
        best = {}
        for template in model.templates:
            for start in range(len(text)):
                stretch = np.array(text[start : start + template.length])
                score = licenses.cosine(model, template, stretch)
                if score >= 0.85:
                    best[template.license] = max(best.get(template.license, 0), score)
        found = licenses.search(model, [text], 0.85)[0]
        assert set(found) <= set(best) and bool(found) == bool(best)
        assert all(abs(best[name] - score) < 1e-9 for name, score in found.items())


def test_short_licenses_are_told_apart(spark):
    # Made-up files that quote the licenses' own wording.
    binary = "Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the distribution."
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = {
        "a/UNLICENSE": ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        "a/code.py": (PROSE, ["Unlicense"]),
        "b/two": (f"{binary}\n\n{end}", ["BSD-2-Clause"]),
        "b/three": (f"{binary}\n\n{third}\n\n{end}", ["BSD-3-Clause"]),
        "b/isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
        "b/cc0": ("Creative Commons Legal Code\n\nCC0 1.0 Universal", ["CC0-1.0"]),
        "b/cc0-deed": ("Licensed under CC0 1.0", ["CC0-1.0"]),
        "b/epl1": ("made available under the terms of the Eclipse Public License v1.0", ["EPL-1.0"]),
        "b/epl2": ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
        "b/mit": ("Licensed under the MIT License", ["MIT"]),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in texts.items()], "path string, text string")
    assert {r["path"]: r["licenses"] for r in licenses.scan(files).collect()} == {path: names for path, (_, names) in texts.items()}


def test_whole_license_texts_give_only_their_own_license(spark):
    # Made-up files: each begins as the license does and speaks of others, as the real texts do.
    others = "Secondary License means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1. " + PROSE
    others += "under the terms of the Eclipse Public License v2.0 or under the GNU General Public License, version 2 or under the GNU General Public License, version 3. "
    notice = "Licensed under the MIT License"
    rows = []
    for name, (opening, words) in licenses.WHOLE_TEXTS.items():
        text = f"{opening} {others * 3}"
        rest = " word" * (words - len(licenses.words_of(text)))
        rows += [(name, text, [name]), (f"{name}-after", f"{text}{rest} {notice}", sorted([name, "MIT"])), (f"{name}-before", f"{notice}\n\n{text}", sorted([name, "MIT"]))]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    assert {r["path"]: r["licenses"] for r in licenses.scan(files).collect()} == {path: names for path, _, names in rows}


@pytest.mark.skipif(not os.path.isdir(INSTALLED), reason="no license texts on this machine")
def test_installed_license_texts(spark):
    names = {"Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0"}
    rows = [(name, open(os.path.join(INSTALLED, file)).read()) for file, name in names.items() if os.path.exists(os.path.join(INSTALLED, file))]
    found = licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: r["licenses"] for r in found} == {name: [name] for name, _ in rows}
