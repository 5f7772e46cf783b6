"""Tests for license detection on a small synthetic file tree."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from textwrap import fill, indent

import pytest

from tests.llm import corpus
from tripmetrics.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tripmetrics.llm.licenses import UNRECOGNISED, scan_licenses

SCHEMA = "path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Works. All rights reserved.\n"
CODE = "\n\ndef main():\n    return 0\n"

# (path, text, expected license, path of the file the license is inherited from)
FILE_TREE = [
    ("a/LICENSE", f"{COPYRIGHT_NOTICE}\n{TEMPLATES['MIT'][-1]}", "MIT", None),
    ("a/x.py", CODE, "MIT", "a/LICENSE"),
    ("a/x.py", CODE, "MIT", "a/LICENSE"),
    ("a/x.py", "// SPDX-License-Identifier: GPL-2.0" + CODE, "GPL-2.0", None),
    ("/a/./deep//er/null.py", None, "MIT", "a/LICENSE"),
    (
        "a/license.py",
        "A driving licence was found under the bridge.",
        "MIT",
        "a/LICENSE",
    ),
    (
        "a/h.py",
        indent(COPYRIGHT_NOTICE + TEMPLATES["Apache-2.0"][-1], "# ") + CODE,
        "Apache-2.0",
        None,
    ),
    (
        "a/b/COPYING.txt",
        COPYRIGHT_NOTICE + TEMPLATES["BSD-3-Clause"][-1].upper(),
        "BSD-3-Clause",
        None,
    ),
    ("a/b/c/y.py", "", "BSD-3-Clause", "a/b/COPYING.txt"),
    ("a/bc/y.py", CODE, "MIT", "a/LICENSE"),
    ("a/vendor/LICENSE.md", "Ask our lawyers first.", UNRECOGNISED, None),
    ("a/vendor/z.py", CODE, UNRECOGNISED, "a/vendor/LICENSE.md"),
    ("tie/LICENSE-1", "Released under the MIT License.", "MIT", None),
    ("tie/LICENSE-2", "Released under the MIT License.", "MIT", None),
    ("tie/t.py", CODE, "MIT", "tie/LICENSE-1"),
    ("null/LICENSE", None, UNRECOGNISED, None),
    (
        "long.txt",
        "some words\n" * 100_000 + "Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        None,
    ),
    (
        "g",
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        None,
    ),
    ("closed.txt", COPYRIGHT_NOTICE, ALL_RIGHTS_RESERVED, None),
    ("loose.txt", CODE, None, None),
    (None, "Licensed under the ISC License.", "ISC", None),
    (None, None, None, None),
]


def test_resolves_license_from_inline_notice_or_nearest_license_file(spark):
    files_df = spark.createDataFrame(
        [(*row[:2], n) for n, row in enumerate(FILE_TREE)], f"{SCHEMA}, n int"
    )
    result_df = scan_licenses(
        corpus.with_conflicting_columns(
            files_df, "license", "folder", "match", "text_hash"
        )
    )
    rows = sorted(result_df.collect(), key=lambda row: row.n)
    actual = [
        (row.path, row.license, row.license_path if row.inherited else None)
        for row in rows
    ]
    assert actual == [
        (path, name, inherited_from) for path, _, name, inherited_from in FILE_TREE
    ]
    assert {(row.folder, row.match, row.text_hash) for row in rows} == {("mine",) * 3}


def test_header_includes_paragraphs_without_license_keywords(spark):
    def make_header(name, owner):
        license_text = " ".join(TEMPLATES[name][-1].split())
        license_text = re.sub("the copyright holders?", owner, license_text)
        formatted_text = re.sub(r" (?=\d\. |This software is)", "\n\n", license_text)
        return indent(f"{COPYRIGHT_NOTICE}\n{formatted_text}", "# ", lambda line: True)

    rows = [
        (name, make_header(name, "Example Inc.") + body)
        for name in ("BSD-2-Clause", "BSD-3-Clause")
        for body in (CODE, 50 * CODE + "\nprint(license)")
    ]
    actual = (
        scan_licenses(spark.createDataFrame(rows, SCHEMA))
        .select("path", "license")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(name, name) for name, _ in rows]


def test_detects_full_license_texts_after_editing_and_rewrapping(spark):
    license_dir = Path(__file__).parents[2] / "tripmetrics" / "llm" / "license_texts"
    texts = {
        file.stem: file.read_text(encoding="utf-8")
        for file in license_dir.glob("*.txt")
    }
    # Synthetic test data: retitle licenses to mimic closely related ones, then edit every text.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("29 June", "19 November")
    texts["AGPL-3.0"] = re.sub(
        "(?i)GNU General", "GNU Affero General", texts["AGPL-3.0"]
    )
    texts["CC-BY-NC-4.0"] = texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")
    rows = [(f"{name}/x.py", CODE) for name in texts]
    for name, text in texts.items():
        wrapped = (
            fill(" ".join(paragraph.split()), 60) for paragraph in text.split("\n\n")
        )
        rows.append(
            (
                f"{name}/LICENSE",
                "\n\n".join([COPYRIGHT_NOTICE, *wrapped, "Ask us for other terms."]),
            )
        )
    actual = (
        scan_licenses(spark.createDataFrame(rows, SCHEMA))
        .select("path", "license")
        .collect()
    )
    assert dict(actual) == {path: path.split("/")[0] for path, _ in rows}


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"one": ["licensed to use and to share"], "two": ["licensed to keep"]}
    template_texts = [
        *sum(templates.values(), []),
        *(f"spdx license identifier {n}" for n in templates),
    ]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(
                    5
                    / (
                        1
                        + max(
                            1,
                            sum(
                                term in count_terms(template)
                                for template in template_texts
                            ),
                        )
                    )
                )
            )
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice = "licensed to use and to sell"
    cosine = sum(
        weight * vectorize(template_texts[0]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    files_df = spark.createDataFrame([("LICENSE", notice), ("in/root", "")], SCHEMA)
    actual = (
        scan_licenses(files_df, templates).select("license", "similarity").collect()
    )
    assert actual == 2 * [("one", pytest.approx(cosine))]


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
