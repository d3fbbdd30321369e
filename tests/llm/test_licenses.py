import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tabsift.llm import license_templates as wording
from tabsift.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    NOTICES,
    PROPRIETARY,
    Template,
)
from tabsift.llm.licenses import UNRECOGNISED, scan_licenses
from tabsift.runtime import create_small_dataframe
from tests.checks import get_executed_plan
from tests.llm.corpus import prose, with_extra_columns

FILE_SCHEMA = "file_id bigint, repository string, path string, text string"
MULTI_LICENSE_TEXT = f"Apache License\nVersion 2.0, January 2004\n\n{prose(0, 1500)}\n\nThird-party code:\n\n{wording.MIT_GRANT}"

GPL_TITLE = "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n"


def make_source_with_header(notice):
    paragraphs = "\n\n".join(
        textwrap.fill(paragraph, 70) for paragraph in notice.split("\n\n")
    )
    comment = textwrap.indent(
        f"Copyright 2020 Nobody. All rights reserved.\n\n{paragraphs}", "# ", bool
    )
    return f"{comment}\n\nimport os\n{prose(1)}"


# Synthetic files (repository, path, text), each followed by its expected license, origin and license path.
CASES = [
    (
        "r",
        "LICENSE",
        f"Copyright (c) 2019 Nobody\n\n{wording.MIT_GRANT}",
        "MIT",
        "license_file",
        "LICENSE",
    ),
    ("r", "main.py", prose(2), "MIT", "inherited", "LICENSE"),
    ("r", "/src//deep/./er/a.py", None, "MIT", "inherited", "LICENSE"),
    (
        "r",
        "src/license.py",
        "Copyright 2021 Nobody. All rights reserved.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    (
        "r",
        "lib/COPYING.txt",
        wording.APACHE_NOTICE,
        "Apache-2.0",
        "license_file",
        "lib/COPYING.txt",
    ),
    (
        "r",
        "lib/LICENSE-ISC",
        wording.ISC_GRANT,
        "ISC",
        "license_file",
        "lib/LICENSE-ISC",
    ),
    ("r", "lib/x/y.c", "", "Apache-2.0", "inherited", "lib/COPYING.txt"),
    (
        "r",
        "library/y.c",
        "Her driving licence and her rights were restored.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    (
        "r",
        "lib/z.md",
        f"{prose(3)}\n" * 3000 + "Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "lib/z.md",
    ),
    (
        "r",
        "odd/LICENSE",
        "Licensed under the Frobnicator Terms.",
        UNRECOGNISED,
        "license_file",
        "odd/LICENSE",
    ),
    ("r", "odd/a", prose(4), UNRECOGNISED, "inherited", "odd/LICENSE"),
    (
        "r",
        "w/LICENSE.GPL",
        f"{GPL_TITLE}\n{prose(6)}",
        "GPL-3.0",
        "license_file",
        "w/LICENSE.GPL",
    ),
    ("r", "w/license_plates.txt", "AB 123", "GPL-3.0", "inherited", "w/LICENSE.GPL"),
    ("r", "w/x.c", "", "GPL-3.0", "inherited", "w/LICENSE.GPL"),
    (
        "r",
        "v/COPYING.LESSER",
        GPL_TITLE.replace("GNU", "GNU LESSER"),
        "LGPL-3.0",
        "license_file",
        "v/COPYING.LESSER",
    ),
    ("r", "v/x.c", "", "LGPL-3.0", "inherited", "v/COPYING.LESSER"),
    (
        "r",
        "a.c",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */",
        "GPL-2.0",
        "header",
        "a.c",
    ),
    (
        "r",
        "b.c",
        "// SPDX-License-Identifier: MIT AND GPL-3.0-only",
        "MIT AND GPL-3.0",
        "header",
        "b.c",
    ),
    (
        "r",
        "c.c",
        "SPDX-License-Identifier: (mit or ISC) AND Zlib+",
        "(MIT OR ISC) AND Zlib",
        "header",
        "c.c",
    ),
    (
        "r",
        "d.c",
        "SPDX-License-Identifier: MIT AND Frob-1.0",
        UNRECOGNISED,
        "header",
        "d.c",
    ),
    (
        "r",
        "e.c",
        "All rights reserved. Proprietary and confidential.",
        PROPRIETARY,
        "header",
        "e.c",
    ),
    (
        "r",
        "f.c",
        "All rights reserved. Licensed under special Frobnicator rules.",
        UNRECOGNISED,
        "header",
        "f.c",
    ),
    ("r", "g.c", f"{GPL_TITLE}int main;", "GPL-3.0", "header", "g.c"),
    ("r", None, prose(5), None, "none", None),
    ("other", "main.py", prose(2), None, "none", None),
    ("other", "b.py", "ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED, "header", "b.py"),
    (
        "bundle",
        "LICENSE.APACHE",
        MULTI_LICENSE_TEXT,
        "Apache-2.0",
        "license_file",
        "LICENSE.APACHE",
    ),
    (None, "UNLICENSE", None, UNRECOGNISED, "license_file", "UNLICENSE"),
    (None, "a/b", "x", UNRECOGNISED, "inherited", "UNLICENSE"),
    *(
        ("h", name, make_source_with_header(notice), name, "header", name)
        for name, notice in NOTICES
        if name != "Unlicense"
    ),
]


@pytest.mark.parametrize("shuffled", [False, True])
def test_resolves_declared_and_inherited_licenses(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rows = [(file_id, *case[:3]) for file_id, case in enumerate(CASES)]
    files_df = with_extra_columns(
        create_small_dataframe(
            spark, [*rows, *[(None, *CASES[0][:3])] * 2], FILE_SCHEMA
        ),
        "license",
        "own",
        "id",
    )
    licenses_df = scan_licenses(files_df)
    results = sorted(
        licenses_df.collect(), key=lambda row: (row.file_id is None, row.file_id)
    )
    assert [(row.license, row.origin, row.license_path) for row in results] == [
        c[3:] for c in CASES + CASES[:1] * 2
    ]
    assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(licenses_df))


def test_distinguishes_related_licenses_and_versions(spark):
    aliases = [
        (identifier, name)
        for identifier, names in wording.NAMES.items()
        for name in names
    ]
    rows = [
        (n, "r", f"{n}.md", f"{prose(n)}\nLicensed under the {name}.")
        for n, (_, name) in enumerate(aliases)
    ]
    results = sorted(
        scan_licenses(create_small_dataframe(spark, rows, FILE_SCHEMA)).collect()
    )
    assert [row.license for row in results] == [identifier for identifier, _ in aliases]


def test_similarity_is_tf_idf_cosine(spark):
    templates = [Template("A", "license alpha"), Template("B", "license beta")]
    files_df = create_small_dataframe(
        spark, [(1, "r", "a", "License alpha gamma")], FILE_SCHEMA
    )
    # 'license' appears in both templates, so its IDF is ln 2; every other unigram or bigram has IDF ln 3.
    shared, rare = 0.693147**2, 1.098612**2
    expected = (shared + 2 * rare) / ((shared + 2 * rare) * (shared + 4 * rare)) ** 0.5
    assert scan_licenses(files_df, templates).first().similarity == pytest.approx(
        expected, abs=1e-5
    )


def test_non_english_templates_match_license_files_and_headers(spark):
    grant = "Die Nutzung und Weitergabe dieses Werkes ist jedermann unentgeltlich gestattet."
    rows = [
        (1, "r", "LICENSE", grant),
        (2, "r", "a", prose(1)),
        (3, "s", "a", f"{prose(1)}\n# {grant}\n{prose(2)}"),
    ]
    results = sorted(
        scan_licenses(
            create_small_dataframe(spark, rows, FILE_SCHEMA), [Template("Frei", grant)]
        ).collect()
    )
    assert [row.origin for row in results if row.license == "Frei"] == [
        "license_file",
        "inherited",
        "header",
    ]


def test_random_directory_trees_match_reference_similarity_and_inheritance(spark):
    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text):
        weights = {
            term: (1 + math.log(n)) * math.log1p(6 / max(1, doc_freq[term]))
            for term, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def match_license(text):
        vector = compute_tf_idf(text)
        cosine, name = max(
            (
                sum(vector[term] * w for term, w in compute_tf_idf(t.text).items()),
                t.license,
            )
            for t in templates
        )
        return (
            (name, pytest.approx(cosine, abs=1e-6))
            if cosine >= 0.6
            else (UNRECOGNISED, None)
        )

    rng = random.Random(0)
    templates = [
        Template(f"T{n}", f"{prose('shared', 10)} {prose(n, 30)}") for n in range(6)
    ]
    doc_freq = Counter(
        term for template in templates for term in count_terms(template.text)
    )
    folders = sorted(
        {
            "".join(rng.choices(["a/", "b/", "ab/"], k=rng.randrange(1, 6)))
            for _ in range(200)
        }
    )
    license_texts = {
        folder: " ".join(
            word if rng.random() > index % 5 / 10 else "other"
            for word in template.text.split()
        )
        for index, (folder, template) in enumerate(
            zip(rng.sample(folders, 30), rng.choices(templates, k=30))
        )
    }
    rows = [(n, "r", f"{folder}x.c", "") for n, folder in enumerate(folders)]
    rows += [
        (-1, "r", f"{folder}LICENSE", text) for folder, text in license_texts.items()
    ]
    results = sorted(
        scan_licenses(create_small_dataframe(spark, rows, FILE_SCHEMA), templates)
        .filter("file_id >= 0")
        .collect()
    )
    for row, folder in zip(results, folders, strict=True):
        nearest_ancestor = max(
            filter(folder.startswith, license_texts), key=len, default=None
        )
        assert (row.license, row.similarity) == (
            match_license(license_texts[nearest_ancestor])
            if nearest_ancestor
            else (None, None)
        )
    assert {UNRECOGNISED, "T0"} <= {row.license for row in results}


def test_handles_empty_input(spark):
    assert scan_licenses(create_small_dataframe(spark, [], FILE_SCHEMA)).collect() == []
