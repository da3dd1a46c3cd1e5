"""Tests for license detection. The files and their authors are fictitious."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from leadhouse.llm import license_templates as wording
from leadhouse.llm.licenses import scan_licenses
from leadhouse.operators.shaping import literal_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_text, with_clashing_columns

GPL_2 = wording.GNU_HEADER.format(kind="General", version="2")
BSD_FILE = (
    "Copyright 2020 Some Authors. All rights reserved.\n\n"
    + wording.BSD_3_CLAUSE.replace("holder", "owner")
)
LONG_LICENSE = (
    "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n"
    + random_text(1, 3000)
)


def make_file_tree_df(spark, files):
    rows = [(None, path, text) for path, text, *_ in files]
    return with_clashing_columns(
        literal_rows(spark, rows, "doc_id bigint, path string, text string")
    )


def test_files_use_declared_license_or_inherit_from_nearest_license_file(spark):
    commented_header = "".join(
        f"# {line}\n" for line in wording.APACHE_HEADER.split("\n")
    )
    files = [
        (
            "a/LICENSE",
            "Copyright (c) 2021 Somebody\n\n" + wording.MIT,
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        (
            "a/COPYING",
            "See the other file.",
            "NOASSERTION",
            "license_file",
            "a/COPYING",
        ),
        ("a/x.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
        ("a/x.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
        ("a/deep/er/y.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/license.py",
            "My driving licence has expired.",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        (
            "a/own.py",
            commented_header + random_text(2, 500),
            "Apache-2.0",
            "header",
            "a/own.py",
        ),
        ("a/own.c", f"/* {GPL_2} */ int x;", "GPL-2.0", "header", "a/own.c"),
        (
            "a/late.txt",
            random_text(3, 60_000) + " Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "a/late.txt",
        ),
        (
            "a/lib/Licence.txt",
            BSD_FILE,
            "BSD-3-Clause",
            "license_file",
            "a/lib/Licence.txt",
        ),
        ("a/lib/sub/z.c", "", "BSD-3-Clause", "inherited", "a/lib/Licence.txt"),
        ("a/library/z.c", "", "MIT", "inherited", "a/LICENSE"),
        ("a/secret/LICENSE", None, "NOASSERTION", "license_file", "a/secret/LICENSE"),
        ("a/secret/s.c", "", "NOASSERTION", "inherited", "a/secret/LICENSE"),
        ("b/x.py", "print(1)", None, None, None),
        (
            "b/y.py",
            "# SPDX-License-Identifier: LGPL-2.1\nx = 1",
            "LGPL-2.1",
            "header",
            "b/y.py",
        ),
        ("c/COPYING", LONG_LICENSE, "GPL-3.0", "license_file", "c/COPYING"),
        (None, "Released under the MIT licence", "MIT", "header", None),
        (None, None, None, None, None),
    ]
    licenses_df = scan_licenses(make_file_tree_df(spark, files)).select(
        "path", "license", "origin", "stated_in"
    )
    assert_same_rows(licenses_df, [(path, *expected) for path, _, *expected in files])


def test_detects_license_anywhere_in_plain_text(spark):
    license_texts = {
        "MIT": wording.MIT,
        "BSD-3-Clause": wording.BSD_3_CLAUSE,
        "BSD-2-Clause": wording.BSD_2_CLAUSE,
    }
    body = random_text(4, 2000)
    files = [
        *(
            (f"{name}/first.txt", f"Copyright 2021 Somebody\n\n{text}\n\n{body}", name)
            for name, text in license_texts.items()
        ),
        *(
            (f"{name}/inner.txt", f"{body}\n\n\n{text}\n \n{body}", name)
            for name, text in license_texts.items()
        ),
        ("windows.txt", f"{wording.MIT}\n\n{body}".replace("\n", "\r\n"), "MIT"),
        (
            "essay.txt",
            f"Copyright law is old.\n\nA licence to fish is older.\n\n{body}",
            None,
        ),
    ]
    licenses_df = scan_licenses(make_file_tree_df(spark, files)).select(
        "path", "license"
    )
    assert_same_rows(licenses_df, [(path, name) for path, _, name in files])


def test_plain_text_header_match_includes_sections_without_legal_keywords(spark):
    body = random_text(5, 600)
    files = [
        (f"{name}/{n}.txt", text, name)
        for name, header in {
            "ISC": wording.ISC,
            "MPL-2.0": wording.MOZILLA_HEADER,
        }.items()
        for n, text in enumerate(
            [
                header,
                f"Copyright 2021 Somebody\n\n{header}\n\n{body}",
                f"{body}\n{header}\nThis is the end of the terms.\n{body}".replace(
                    "\n", "\r\n"
                ),
                f"{body} All rights reserved. {header} {body}".replace("\n", " "),
                "\n".join(header.split()),
            ]
        )
    ]
    licenses_df = scan_licenses(make_file_tree_df(spark, files)).select(
        "path", "license", "similarity", "origin"
    )
    assert_same_rows(
        licenses_df, [(path, name, 1.0, "header") for path, _, name in files]
    )


def test_custom_templates_do_not_require_default_legal_keywords(spark):
    secret = "Confidential material of the owners"
    shared = "Share this with whomever you like"
    templates_df = literal_rows(
        spark, [("Secret", secret), ("Shared", shared)], "license string, text string"
    )
    files = [
        ("a/LICENSE", shared, "Shared"),
        ("a/x.c", "", "Shared"),
        ("a/y.c", f"/* {secret} */ int y;", "Secret"),
    ]
    licenses_df = scan_licenses(
        make_file_tree_df(spark, files), templates_df, legal_words="(?i)confidential"
    ).select("path", "license")
    assert_same_rows(licenses_df, [(path, name) for path, _, name in files])


def test_similarity_is_tf_idf_cosine_to_closest_template(spark):
    templates = [
        ("A", "license to fish and to hunt"),
        ("B", "license to drive a bus"),
        ("C", "license to drive a bus"),
    ]
    texts = ["a license to fish fish fish", "license to drive a red bus", "license"]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        return max(
            (
                sum(
                    w * vectorize(t).get(term, 0) for term, w in vectorize(text).items()
                ),
                name,
            )
            for name, t in templates
        )

    templates_df = literal_rows(
        spark,
        [*templates, templates[0], (None, "license")],
        "license string, text string",
    )
    licenses_df = scan_licenses(
        make_file_tree_df(spark, [(f"{text}.txt.c", text) for text in texts]),
        templates_df,
        min_similarity=0.01,
    )
    assert not re.search(
        "Python|Arrow", licenses_df._jdf.queryExecution().executedPlan().toString()
    )
    for row in licenses_df.collect():
        similarity, name = find_best_match(row.path.removesuffix(".txt.c"))
        assert (row.similarity, row.license) == (
            pytest.approx(similarity, abs=1e-6),
            name,
        )


def test_empty_file_tree_returns_no_licenses(spark):
    assert scan_licenses(make_file_tree_df(spark, [])).collect() == []
