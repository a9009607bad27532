"""Test license matching against dense cosine similarity, and inheritance against handwritten cases."""

import math
import random
from collections import Counter

import pyarrow as pa

from starloom.llm.license_texts import STANDARD_TEXTS
from starloom.llm.licenses import scan_licenses
from tests.llm.samples import make_df, random_text
from tests.support import assert_same_rows


def files(spark, rows):
    return make_df(
        spark, {"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()}, rows
    )


def test_detects_notices_and_standard_texts_anywhere_in_file(spark):
    # The copyright holder is fictional.
    copyright_header = "Copyright (c) 2020 Example Org\nAll rights reserved.\n\n"
    cases = [
        ("Released under the MIT License.", "MIT"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("// SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
        ("All rights reserved.", "LicenseRef-Proprietary"),
        ("Copyright 2020 Example Org. All rights reserved.", "LicenseRef-Proprietary"),
        ("All rights reserved. Licensed under the MIT License.", "MIT"),
        ("She lost her driving licence at MIT last spring.", None),
        ("License", None),
        (random_text(1, 200_000) + "\nReleased under the ISC License.", "ISC"),
        *(
            (copyright_header + text.replace("\n", "\n# "), name)
            for name, text in STANDARD_TEXTS.items()
        ),
    ]
    rows = [
        (i, f"{i}.py", f"{random_text(i, 99)}\n\n{text}\n\nend")
        for i, (text, _) in enumerate(cases)
    ]
    licenses_by_doc = dict(
        scan_licenses(files(spark, rows)).select("doc_id", "license").collect()
    )
    assert licenses_by_doc == {i: name for i, (_, name) in enumerate(cases)}


def test_detects_notices_embedded_in_other_text(spark):
    # The notices and copyright holders are fictional.
    cases = {
        "This project is licensed under the MIT License.": "MIT",
        "This library is licensed under the MIT License - see LICENSE.md for details.": "MIT",
        "This package is available under the permissive [ISC License](LICENSE).": "ISC",
        "# Example Org licenses this widget to you under\n# the MIT license found above.": "MIT",
        f"{random_text(1, 300)} licensed under the MIT License {random_text(2, 300)}": "MIT",
        "Our little widget is MIT-licensed.": "MIT",
        "Widget toolkit, license: ISC, maintained by Example Org": "ISC",
        "Widget is released under the Apache License, Version 2.0 by Example Org.": "Apache-2.0",
        "Widget toolkit uses the GNU General Public License v3.0 throughout.": "GPL-3.0",
        "Widget toolkit is distributed under the GPL, version 2, by Example Org.": "GPL-2.0",
        "These photos are licensed under CC BY-NC 4.0 by Example Org.": "CC-BY-NC-4.0",
        "Copyright 2020 Example Widget Org, all rights reserved": "LicenseRef-Proprietary",
        "Released under the ISC License.\nIts parser came under the Apache License 2.0.": "ISC",
        "This project is not licensed under the MIT License.": None,
        "This project is not MIT licensed.": None,
        "This work is not licensed under the MIT License.": None,
        "Not licensed under the Apache License, Version 2.0.": None,
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "/* SPDX-License-Identifier: LGPL-3.0-or-later */": "LGPL-3.0",
        "This project is licensed under the Apache License, Version 1.1.": None,
        "This project is licensed under the Example Public License.": None,
        "0. Preamble\nKomm. Mit. Uns. The nd is by.": None,
        "The album was released under a new license.": None,
        "She studied under MIT, then lost her driving license at MIT.": None,
    }
    rows = [(i, f"{i}.py", text) for i, text in enumerate(cases)]
    rows += [(-1, "r/LICENSE", rows[0][2]), (-2, "r/a/b.py", "code")]
    licenses_by_doc = dict(
        scan_licenses(files(spark, rows)).select("doc_id", "license").collect()
    )
    assert {text: licenses_by_doc[i] for i, text in enumerate(cases)} == cases
    assert licenses_by_doc[-1] == licenses_by_doc[-2] == "MIT"


def test_files_inherit_from_nearest_license_file(spark, as_if_large):
    mit = STANDARD_TEXTS["MIT"]
    isc = STANDARD_TEXTS["ISC"]
    cases = [
        (1, "r/LICENSE", mit, "MIT", "own", "r/LICENSE"),
        (2, "/r//a/./b/deep.py", "code", "MIT", "inherited", "r/LICENSE"),
        (3, "r/v/COPYING.txt", isc, "ISC", "own", "r/v/COPYING.txt"),
        (3, "r/v/COPYING.txt", isc, "ISC", "own", "r/v/COPYING.txt"),
        (4, "r/v/LICENSE-MIT", mit, "MIT", "own", "r/v/LICENSE-MIT"),
        (5, "r/v/x/lib.c", None, "ISC", "inherited", "r/v/COPYING.txt"),
        (6, "r/vv/lib.c", "", "MIT", "inherited", "r/LICENSE"),
        (7, "r/a/license.py", isc, "ISC", "own", "r/a/license.py"),
        (8, "r/odd/LICENSE", "Ask us first.", "NOASSERTION", "own", "r/odd/LICENSE"),
        (9, "r/odd/f", "code", "NOASSERTION", "inherited", "r/odd/LICENSE"),
        (10, "r/blank/LICENSE", None, "MIT", "inherited", "r/LICENSE"),
        (11, "other/f", "code", None, "none", None),
        (12, "", "code", None, "none", None),
        (None, None, mit, "MIT", "own", None),
        (None, None, None, None, "none", None),
    ]
    result_df = scan_licenses(files(spark, cases))
    columns = "doc_id", "path", "license", "origin", "declared_in"
    assert_same_rows(
        result_df.select(*columns), [(*case[:2], *case[3:]) for case in cases]
    )


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = {
        "A": "use it freely freely and share",
        "B": "never use it",
        "C": "share alike",
    }
    text = "use it freely and share share with friends"

    def to_unit_vector(text):
        vector = {}
        for term, count in Counter(text.split()).items():
            doc_freq = sum(term in template.split() for template in templates.values())
            vector[term] = (1 + math.log(count)) * math.log(4 / max(doc_freq, 1))
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    cosine = sum(
        w * to_unit_vector(text)[term]
        for term, w in to_unit_vector(templates["A"]).items()
    )
    templates_df = spark.createDataFrame(
        [*templates.items(), (None, "x")], "license string, text string"
    )
    result_df = scan_licenses(
        files(spark, [(1, "LICENSE", text), (2, "a/b", "x")]), templates_df, 0.1
    )
    assert_same_rows(
        result_df.select("license", "similarity"), [("A", round(cosine, 6))] * 2
    )


def test_identifies_full_text_by_title_and_all_licenses_in_spdx_expression(spark):
    # The license titles are real, but the bodies are synthetic.
    body = f"{random_text(1, 900)}\n\nYou may convey it under the GNU General Public License, version 3."
    body += "\n\n" + STANDARD_TEXTS["LGPL-2.1"].replace("version 2.1 of", "that of")
    titles = {
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999": "LGPL-2.1",
        "  MOZILLA PUBLIC LICENSE\n    Version 1.1": "MPL-1.1",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
    }
    cases = [
        (f"{name}/LICENSE", f"{title}\n\n{body}", [name])
        for title, name in titles.items()
    ]
    cases += [
        ("a.c", "// SPDX-License-Identifier: MIT AND GPL-3.0", ["GPL-3.0", "MIT"]),
        (
            "b.c",
            "SPDX-License-Identifier: (MPL-2.0 WITH a-waiver) OR ISC",
            ["ISC", "MPL-2.0"],
        ),
    ]
    result_df = scan_licenses(files(spark, [(1, *case) for case in cases])).select(
        "path", "licenses"
    )
    assert dict(result_df.collect()) == {path: names for path, _, names in cases}


def test_long_repetitions_do_not_overflow_regex_stack(spark):
    fragments = [
        "1.",
        "a-",
        " ",
        "\n ",
        "(",
        "not ",
        "under ",
        "is ",
        "v ",
        "# ",
        "license ",
    ]
    rows = [
        (n, "LICENSE", f"see the license {fragment * 5000}1")
        for n, fragment in enumerate(fragments)
    ]
    assert {row.license for row in scan_licenses(files(spark, rows)).collect()} == {
        "NOASSERTION"
    }


def test_template_without_legal_keywords_matches_header(spark):
    # The license terms are fictional.
    templates = {
        "Tea": "Do as you please and buy us a tea",
        "Mine": "Hands off, this is ours",
    }
    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    rows = [
        (1, "a.py", f"{random_text(1, 50)}\n# {templates['Tea']}.\ncode"),
        (2, "b.py", "buy a hat"),
    ]
    result_df = scan_licenses(files(spark, rows), templates_df).select(
        "doc_id", "license"
    )
    assert dict(result_df.collect()) == {1: "Tea", 2: None}


def test_random_directory_tree_matches_reference_similarity_and_inheritance(spark):
    rng = random.Random(0)
    vocabulary = [f"{a}{b}term" for a in "bcdfgh" for b in "aeiou"]
    templates = {name: rng.choices(vocabulary, k=12) for name in "ABCDE"}

    def compute_tf_idf(terms):
        doc_freqs = [
            max(sum(word in template for template in templates.values()), 1)
            for word in vocabulary
        ]
        term_freqs = [terms.count(word) for word in vocabulary]
        return [
            tf and (1 + math.log(tf)) * math.log(6 / doc_freq)
            for tf, doc_freq in zip(term_freqs, doc_freqs)
        ]

    def cosine_similarity(a, b):
        return sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b) or 1)

    terms_by_path, declarations = {}, {}
    for i in range(200):
        name = rng.choice(["LICENSE", *[f"{i}.c"] * 4])
        terms = rng.sample(templates[rng.choice("ABCDE")], rng.choice([0, 5, 9, 12]))
        terms += rng.choices(vocabulary, k=rng.randrange(4))
        terms_by_path["/".join([*rng.choices("xyz", k=rng.randint(2, 4)), name])] = (
            terms
        )
    for path, terms in terms_by_path.items():
        best_score, name = max(
            (cosine_similarity(compute_tf_idf(terms), compute_tf_idf(templates[n])), n)
            for n in templates
        )
        if best_score >= 0.75:
            declarations[path] = name, round(best_score, 6), path
        elif terms and path.endswith("LICENSE"):
            declarations[path] = "NOASSERTION", 0.0, path

    def resolve_license(path):
        parts = path.split("/")
        ancestor_paths = [
            "/".join([*parts[:depth], "LICENSE"])
            for depth in reversed(range(len(parts)))
        ]
        return next(
            (
                declarations[candidate]
                for candidate in [path, *ancestor_paths]
                if candidate in declarations
            ),
            (None, None, None),
        )

    rows = [
        (None, path, " ".join(terms) or None) for path, terms in terms_by_path.items()
    ] * 2
    template_rows = [(name, " ".join(terms)) for name, terms in templates.items()]
    result_df = scan_licenses(
        files(spark, rows), spark.createDataFrame(template_rows, ["license", "text"])
    )
    expected = [(path, *resolve_license(path)) for _, path, _ in rows]
    assert_same_rows(
        result_df.select("path", "license", "similarity", "declared_in"), expected
    )
    assert {row.origin for row in result_df.collect()} == {"own", "inherited", "none"}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
