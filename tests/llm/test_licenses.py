"""License detection tests. All files and copyright holders are fictional."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from factorloom.llm.license_templates import (
    PROPRIETARY,
    TEMPLATES,
    UNRECOGNIZED,
    load_full_texts,
)
from factorloom.llm.licenses import scan_licenses
from tests.llm.corpus import to_multiset, prose, with_conflicting_columns
from tests.tables import column, table

LICENSE_TEXTS = load_full_texts()


def files(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, path string, text string", *rows)
    )


def header(license_name: str) -> str:
    notice = max(TEMPLATES[license_name], key=len)
    lines = [
        "Copyright 2020 Nobody Ltd. All rights reserved.",
        "",
        *notice.splitlines(),
        "",
    ]
    return "".join(f"# {line}\n" for line in lines) + prose(1, 200)


def test_prefers_inline_notice_and_falls_back_to_nearest_license_file(
    spark, any_group_size
):
    cases = {
        (
            "LICENSE",
            f"MIT License\n\nCopyright 2020 Nobody and Friends Ltd.\n\n{LICENSE_TEXTS['MIT']}",
        ): ("MIT", None),
        ("main.c", "no notice"): ("MIT", ""),
        ("./a//b/c/deep.c", None): ("MIT", ""),
        ("a/b/license_checker.py", "a licence to grill, by permission"): ("MIT", ""),
        ("vendor/COPYING.txt", LICENSE_TEXTS["GPL-2.0"]): ("GPL-2.0", None),
        ("vendor/x/y.c", ""): ("GPL-2.0", "vendor"),
        ("vendored/y.c", ""): ("MIT", ""),
        ("vendor/x/own.c", f"{prose(2, 30_000)}\nLicenced under CC BY-NC 4.0."): (
            "CC-BY-NC-4.0",
            None,
        ),
        (
            "vendor/closed.c",
            "(c) 2021 Somebody Else Incorporated. All rights reserved.",
        ): (PROPRIETARY, None),
        ("dual/LICENSE-MIT", "MIT License"): ("MIT", None),
        ("dual/LICENSE-APACHE", "Apache License\nVersion 2.0, January 2004"): (
            "Apache-2.0",
            None,
        ),
        ("dual/lib.rs", "fn main"): ("Apache-2.0 AND MIT", "dual"),
        ("odd/LICENSE", "Ask us first."): (UNRECOGNIZED, None),
        ("odd/x.c", "x"): (UNRECOGNIZED, "odd"),
        (None, "// SPDX-License-Identifier: LGPL-2.1"): ("LGPL-2.1", None),
        (None, "nothing"): (None, None),
    } | {(f"src/{name}.c", header(name)): (name, None) for name in TEMPLATES}
    scanned_df = scan_licenses(
        files(
            spark,
            [(None, *file) for file in cases] + [(1, *file) for file in cases] * 2,
        )
    )
    expected = [(path, *result) for (path, _), result in cases.items()] * 3
    assert to_multiset(
        scanned_df.select("path", "license", "inherited_from")
    ) == to_multiset(expected)


def test_recognizes_all_templates_regardless_of_punctuation(spark):
    templates = TEMPLATES | {
        "Cake": ["Bake us a cake if we ever meet"],
        "Short": ["NOPL"],
    }
    notices = [
        (name, "-".join(text.lower().split()))
        for name, texts in templates.items()
        for text in texts
    ]
    rows = [
        (n, f"{name}.c", f"{prose(n, 50)}\n{text}\n{prose(n, 50)}")
        for n, (name, text) in enumerate(notices)
    ]
    scanned_df = scan_licenses(files(spark, rows), templates)
    assert to_multiset(scanned_df.select("path", "license", "cosine")) == to_multiset(
        (f"{name}.c", name, 1.0) for name, _ in notices
    )


def test_license_file_is_scored_on_full_text(spark):
    license_text = "Bake us a cake if we ever meet"
    files_df = files(
        spark, [(1, "LICENSE", license_text.replace(" ", "\n\n")), (2, "main.c", "")]
    )
    assert [
        row.license
        for row in scan_licenses(files_df, {"Cake": [license_text]}).collect()
    ] == ["Cake"] * 2


def test_results_match_reference_tf_idf(spark):
    rng = random.Random(0)
    templates = {"A": ["red green blue red"], "B": ["blue sky", "grey"], "C": ["grey"]}
    words = "red green blue sky grey one two three four five".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(1000)]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term
            for notices in templates.values()
            for term in set().union(*map(count_terms, notices))
        )
        weights = {
            term: (1 + math.log(n)) * math.log1p(3 / max(doc_freq[term], 1))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [
        (name, vectorize(notice))
        for name, notices in templates.items()
        for notice in notices
    ]
    expected = []
    for doc_vector in map(vectorize, texts):
        cosines = (
            (sum(doc_vector.get(term, 0) * template[term] for term in template), name)
            for name, template in template_vectors
        )
        cosine, name = max((round(cosine, 9), name) for cosine, name in cosines)
        expected.append(
            (name, pytest.approx(cosine)) if cosine >= 0.5 else (None, None)
        )
    assert sum(name is not None for name, _ in expected) > 50
    scanned_df = scan_licenses(
        files(spark, [(n, "x", text) for n, text in enumerate(texts)]),
        templates,
        {},
        0.5,
    )
    assert [
        tuple(row)
        for row in scanned_df.orderBy("doc_id").select("license", "cosine").collect()
    ] == expected


def test_distinguishes_full_texts_and_marks_ambiguous_licenses_unrecognized(spark):
    spdx_tag = "SPDX-License-Identifier:"
    gpl_notice = max(TEMPLATES["GPL-2.0"], key=len)
    warranty = "See the\nGNU General Public License for more details.\n\nGNU General Public License"
    notice_cases = {
        f"/* {spdx_tag} GPL-2.0 WITH Linux-syscall-note */": "GPL-2.0 WITH Linux-syscall-note",
        f"<!-- {spdx_tag} BUSL-1.1 -->": "BUSL-1.1",
        f"# {spdx_tag}  MIT  or GPL-2.0+\nReleased under the MIT License.": "MIT OR GPL-2.0+",
        f"{spdx_tag} MIT OR ( ISC AND Zlib )\n{spdx_tag} CC0-1.0\n{spdx_tag} CC0-1.0": "CC0-1.0 AND (MIT OR (ISC AND Zlib))",
        f"{spdx_tag} MIT, GPL-2.0": UNRECOGNIZED,
        f"{spdx_tag} (MIT OR": UNRECOGNIZED,
        f"{spdx_tag} ask our lawyers": UNRECOGNIZED,
        "Licensed under CC BY-NC 3.0.": UNRECOGNIZED,
        "Apache License, Version 1.1": UNRECOGNIZED,
        "Licensed under the Business Source License 1.1.": UNRECOGNIZED,
        "All rights reserved.\nUse of this code is governed by a BSD-style license.": UNRECOGNIZED,
        "Dual licensed under the MIT or GPL Version 2 licenses.": UNRECOGNIZED,
        "not released under the MIT License": UNRECOGNIZED,
        "This file is not\nreleased under the MIT License.": UNRECOGNIZED,
        "Do not edit.\nReleased under the MIT License.": "MIT",
        "Released under the MIT License. The fonts are licensed under the Open Font License.": "MIT AND NOASSERTION",
        "Released under the MIT License.\n\nLicensed under the GPLv3 license.": "GPL-3.0 AND MIT",
        f"{gpl_notice}\n\n{warranty}": "GPL-2.0",
        gpl_notice.replace("GNU General", "GNU Library General"): "LGPL-2.0",
        f"{LICENSE_TEXTS['BSD-3-Clause']}\n\n{prose(1, 2000)}": "BSD-3-Clause",
        LICENSE_TEXTS["Apache-2.0"].rpartition("Copyright")[2]
        + prose(1, 500): "Apache-2.0",
        "Stanford\nMIT\nCaltech": "ISC",
    }
    license_file_cases = {text: name for name, text in LICENSE_TEXTS.items()} | {
        " ".join(LICENSE_TEXTS["MPL-1.1"].split()): "MPL-1.1",
        LICENSE_TEXTS["GPL-3.0"].replace(
            "GNU GENERAL", "GNU AFFERO GENERAL"
        ): UNRECOGNIZED,
        LICENSE_TEXTS["GPL-3.0"].replace("Version 3", "Version 4"): UNRECOGNIZED,
        "Copyright"
        + LICENSE_TEXTS["Apache-2.0"].rpartition("Copyright")[2]: "Apache-2.0",
        f"{LICENSE_TEXTS['MIT']}\n\nThe Software may never be sold or offered as a service.": UNRECOGNIZED,
        f"{prose(1, 300)}\n\nChange License: Apache License, Version 2.0": UNRECOGNIZED,
    }
    repo_files = [("src/x.c", text) for text in notice_cases] + [
        (f"{n}/LICENSE", text) for n, text in enumerate(license_file_cases)
    ]
    scanned_df = scan_licenses(
        files(
            spark,
            [
                (n, *file)
                for n, file in enumerate(
                    [*repo_files, ("LICENSE", LICENSE_TEXTS["ISC"])]
                )
            ],
        )
    )
    assert column(scanned_df, "license", "doc_id") == [
        *notice_cases.values(),
        *license_file_cases.values(),
        "ISC",
    ]


def test_common_words_and_numbers_do_not_cause_false_positives(spark):
    cases = {
        ("a/brief.txt", "Kommst du? Ja. Mit. Oder ohne."): None,
        ("a/range.py", "unit = (\n[0, 1]\n)"): None,
        ("a/CHANGES", "Version 2.1"): None,
        ("a/README.md", "Terms of use\n\nLicense: MIT"): "MIT",
        ("a/schools.txt", "Stanford\nMIT\nThe MIT\nCaltech"): None,
        ("b/LICENSE", "mit"): "MIT",
    }
    scanned_df = scan_licenses(files(spark, [(1, *file) for file in cases]))
    assert to_multiset(scanned_df.select("path", "license")) == to_multiset(
        (path, name) for (path, _), name in cases.items()
    )


def test_cosine_matches_hand_computed_value(spark):
    scanned_df = scan_licenses(
        files(spark, [(1, "x", "red license now")]),
        {"A": ["red license"], "B": ["blue license"]},
    )
    rare_idf_sq = math.log(3) ** 2
    common_idf_sq = math.log(2) ** 2
    assert scanned_df.first()[2:4] == (
        "A",
        pytest.approx(
            math.sqrt(
                (2 * rare_idf_sq + common_idf_sq) / (4 * rare_idf_sq + common_idf_sq)
            )
        ),
    )


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).collect() == []
