"""All files and authors in this module are synthetic test data."""

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from muster.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEMPLATES
from muster.llm.licenses import scan_licenses
from muster.workspace import create_small_dataframe
from tests.llm.corpus import random_text

FILES_SCHEMA = "doc_id long, path string, text string"


def get_license_text(spdx):
    return max((text for name, text in LICENSE_TEMPLATES if name == spdx), key=len)


def make_source_file(spdx):
    comment = textwrap.indent(textwrap.fill(get_license_text(spdx), 70), " * ")
    return f"/*\n * Copyright (c) 2019 Jo Example. All rights reserved.\n *\n{comment}\n */\nint x;\n{random_text(1)}"


LONG_LICENSE_TEXT = f"{random_text(2, 900)}\n\n{get_license_text('GPL-2.0')}"

# Each case is (path, text, expected license, expected origin, expected license_path).
REPO_FILE_CASES = [
    (
        "one/LICENSE",
        f"Copyright 2020 Jo Example\n\n{get_license_text('MIT')}",
        "MIT",
        "license_file",
        "one/LICENSE",
    ),
    ("one/a/b/c/deep.py", "pass", "MIT", "inherited", "one/LICENSE"),
    ("one/./a//empty.py", None, "MIT", "inherited", "one/LICENSE"),
    (
        "one/license.py",
        "def check_license(key): ...",
        "MIT",
        "inherited",
        "one/LICENSE",
    ),
    (
        "one/lib/COPYING.txt",
        LONG_LICENSE_TEXT,
        "GPL-2.0",
        "license_file",
        "one/lib/COPYING.txt",
    ),
    ("one/lib/x/y.c", "", "GPL-2.0", "inherited", "one/lib/COPYING.txt"),
    ("one/library/z.c", "", "MIT", "inherited", "one/LICENSE"),
    (
        "one/lib/own.c",
        "// SPDX-License-Identifier: BSD-3-Clause",
        "BSD-3-Clause",
        "notice",
        "one/lib/own.c",
    ),
    (
        "one/odd/LICENSE",
        "Ask me first.",
        "NOASSERTION",
        "license_file",
        "one/odd/LICENSE",
    ),
    ("one/odd/tool.sh", "ls", "NOASSERTION", "inherited", "one/odd/LICENSE"),
    ("two/LICENSE-MIT", "MIT License", "MIT", "license_file", "two/LICENSE-MIT"),
    ("two/LICENSE-ISC", "ISC License", "ISC", "license_file", "two/LICENSE-ISC"),
    ("two/tied.rs", "", "ISC", "inherited", "two/LICENSE-ISC"),
    (
        "3/end.txt",
        f"{random_text(3, 50_000)} Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        "3/end.txt",
    ),
    (
        "3/closed.txt",
        "Text.\nAll rights reserved.",
        ALL_RIGHTS_RESERVED,
        "notice",
        "3/closed.txt",
    ),
    (
        "3/story.txt",
        "They lost their driving license under the bridge.",
        None,
        "none",
        None,
    ),
    ("3/heading.md", "License\nUnder the license.", None, "none", None),
    (None, "Released under the MIT License.", "MIT", "notice", None),
    (None, None, None, "none", None),
    *(
        (f"4/{spdx}.c", make_source_file(spdx), spdx, "notice", f"4/{spdx}.c")
        for spdx in dict(LICENSE_TEMPLATES)
    ),
]


def test_detects_notices_and_inherits_nearest_license_file(spark, many_partitions):
    files_df = create_small_dataframe(
        spark,
        [(doc_id, *case[:2]) for doc_id, case in enumerate(REPO_FILE_CASES)],
        FILES_SCHEMA,
    )
    rows = sorted(scan_licenses(files_df).collect())
    assert [(row.path, row.license, row.origin, row.license_path) for row in rows] == [
        (case[0], *case[2:]) for case in REPO_FILE_CASES
    ]


def test_similarity_matches_tf_idf_cosine_similarity(spark):
    templates = [("A", "free to use free to copy"), ("B", "never copy")]

    def count_terms(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tf_idf(text):
        doc_freqs = {
            term: sum(term in count_terms(template) for _, template in templates)
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(3 / (1 + n)) if n else (1 + math.log(3)) / 2
            for term, n in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "free to copy to friends"
    cosine = sum(
        weight * compute_tf_idf(templates[0][1]).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    row = scan_licenses(
        create_small_dataframe(spark, [(1, "LICENSE", text)], FILES_SCHEMA),
        templates,
        min_similarity=0.1,
    ).first()
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_handles_edge_case_and_empty_inputs(spark):
    rows = [
        (None, "LICENSE", "MIT License"),
        (None, "LICENSE", "MIT License"),
        (2, "a/b", "x"),
        (2, "a/b", "x"),
    ]
    files_df = create_small_dataframe(spark, rows, FILES_SCHEMA).withColumns(
        {name: lit(1) for name in ("license", "folder", "file")}
    )
    assert [
        (row.license, row.similarity) for row in scan_licenses(files_df).collect()
    ] == [("MIT", 1.0)] * 4
    assert (
        scan_licenses(create_small_dataframe(spark, [], FILES_SCHEMA)).collect() == []
    )
