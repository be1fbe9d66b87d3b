import math
from collections import Counter
from importlib import resources

from pyspark.sql import functions as F

from tastemill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from tastemill.llm.licenses import score_templates, scan_licenses
from tastemill.sources.tables import literal_table
from tests.llm.support import by_id, random_text
from tests.support import assert_same_rows

FILES_SCHEMA = "doc_id bigint, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_template_scores_match_reference_tf_idf_cosine(spark):
    templates = {"a": ["red red green"], "b": ["green blue", "blue"]}
    passages = ["red green other", "blue blue", "none"]
    variants = {
        name: [*texts, f"spdx license identifier {name}"]
        for name, texts in templates.items()
    }
    doc_freq = Counter(
        term for texts in variants.values() for term in set(" ".join(texts).split())
    )

    def vectorise(text):
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(a, b):
        return sum(
            weight * vectorise(b).get(term, 0) for term, weight in vectorise(a).items()
        )

    expected = [
        (text, name, max(cosine(text, variant) for variant in variants[name]))
        for text in passages
        for name in variants
    ]
    actual = score_templates(
        literal_table(
            spark, "passage string, text string", [(text, text) for text in passages]
        ),
        templates,
    )
    assert_same_rows(actual, [row for row in expected if row[2]], tolerance=1e-8)


def test_detects_and_classifies_notices_at_any_position(spark):
    def as_header(text):
        lines = [
            "Copyright (c) 2020 A Made-up Holder",
            "All rights reserved.",
            "",
            *text.splitlines(),
        ]
        return "".join(f"# {line.strip()}\n" for line in lines) + "import os\n"

    cases = [
        (as_header(text), name) for name, texts in TEMPLATES.items() for text in texts
    ]
    cases += [
        (f"// SPDX-License-Identifier: {name}\nint x;", name) for name in TEMPLATES
    ]
    cases += [
        (
            f"{random_text(50_000)}\nreleased under the MIT licence\n{random_text(20)}",
            "MIT",
        ),
        ("Copyright 2021 Somebody. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("The lorry was parked under the bridge without a license plate.", None),
        ("# a comment\n" * 20_000 + "rights", None),
    ]
    files = literal_table(
        spark,
        FILES_SCHEMA,
        [(n, "r", f"{n}.py", text) for n, (text, _) in enumerate(cases)],
    )
    actual = by_id(scan_licenses(files))
    assert [actual[n]["license"] for n in range(len(cases))] == [
        name for _, name in cases
    ]


def test_detects_full_texts_and_headers_with_and_without_blank_lines(spark):
    license_dir = resources.files("tastemill.llm") / "license_texts"
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in license_dir.iterdir()
    }
    headers = {
        "Apache-2.0": ("Licensed under the Apache", "limitations under the License."),
        "GPL-2.0": ("This program is free software;", "02110-1301 USA."),
        "LGPL-2.1": ("This library is free software;", "USA"),
    }
    variants = list(texts.items())
    for name, (prefix, suffix) in headers.items():
        variants.append(
            (
                name,
                prefix + texts[name].partition(prefix)[2].partition(suffix)[0] + suffix,
            )
        )
    cases = [
        (name, f"Copyright (c) 2020 A Made-up Holder\n{formatted}")
        for name, text in variants
        for formatted in (
            text,
            "\n".join(filter(str.strip, text.splitlines())),
            " ".join(text.split()),
        )
    ]
    rows = [
        (n, str(n), path, text)
        for n, (_, license_text) in enumerate(cases)
        for path, text in (
            ("LICENSE", "All rights reserved."),
            ("lib/LICENSE", license_text),
            ("lib/x.py", ""),
        )
    ]
    actual = scan_licenses(literal_table(spark, FILES_SCHEMA, rows)).filter(
        "path = 'lib/x.py'"
    )
    expected = [(n, name, "lib/LICENSE") for n, (name, _) in enumerate(cases)]
    assert_same_rows(actual.select("doc_id", "license", "stated_in"), expected)


def test_files_inherit_from_nearest_license_file_in_repository(spark, at_scale):
    cases = [
        ("r", "LICENSE", MIT, "MIT", "LICENSE", False),
        ("r", "lib/COPYING.txt", APACHE, "Apache-2.0", "lib/COPYING.txt", False),
        ("r", "lib/LICENSE-MIT", MIT, "MIT", "lib/LICENSE-MIT", False),
        ("r", "lib/a/LICENSE", "to be decided", "Apache-2.0", "lib/COPYING.txt", True),
        ("r", "./lib//a/b/deep.py", None, "Apache-2.0", "lib/COPYING.txt", True),
        ("r", "lib/own.py", MIT, "MIT", "lib/own.py", False),
        ("r", "library/own.py", APACHE, "Apache-2.0", "library/own.py", False),
        ("r", "library/x.py", "", "MIT", "LICENSE", True),
        ("r", "library/x.py", "", "MIT", "LICENSE", True),
        ("r", None, "x", None, None, None),
        ("r", None, MIT, "MIT", None, False),
        ("other", "lib/x.py", "x", None, None, None),
        (None, "license.md", APACHE, "Apache-2.0", "license.md", False),
        (None, "x.py", "x", "Apache-2.0", "license.md", True),
    ]
    files = literal_table(spark, FILES_SCHEMA, [(None, *case[:3]) for case in cases])
    files = files.withColumns(
        {name: F.lit("x") for name in ("license", "folder", "key")}
    )
    actual = scan_licenses(files).select(
        "repository", "path", "license", "stated_in", "inherited"
    )
    assert_same_rows(actual, [case[:2] + case[3:] for case in cases])


def test_detects_common_license_filenames(spark):
    license_filenames = [
        "LICENSE-2.0.txt",
        "LICENSE-APACHE-2.0",
        "MIT-LICENSE",
        "LICENCE.BSD",
        "COPYING.LIB",
        "COPYING3",
    ]
    license_filenames += ["COPYING.LESSER", "LICENSE.GPLv3", "UNLICENSE"]
    other_filenames = [
        "license.py",
        "license_check.c",
        "license-1.2.js",
        "check-license",
        "licenses",
        "LICENSE\n",
    ]
    rows = [
        row
        for name in license_filenames + other_filenames
        for row in ((1, name, name, MIT), (2, name, "src/x.py", ""))
    ]
    inherited = (
        scan_licenses(literal_table(spark, FILES_SCHEMA, rows))
        .filter("inherited")
        .select("repository", "stated_in")
    )
    assert_same_rows(inherited, [(name, name) for name in license_filenames])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(literal_table(spark, FILES_SCHEMA)).count() == 0


def test_file_level_notice_overrides_inherited_license(spark):
    expressions = (
        "GPL-2.0 WITH Linux-syscall-note",
        "MIT OR Apache-2.0",
        "EPL-2.0",
        "BSD-4-Clause",
        "LGPL-2.0+",
    )
    cases = {
        f"/* SPDX-License-Identifier: {expression} */\nint x;": expression
        for expression in expressions
    }
    cases |= {
        "# SPDX-License-Identifier: MIT OR ISC\n\n# SPDX-License-Identifier: Zlib": "(MIT OR ISC) AND Zlib",
        "Copyright (c) 2020 Jane Doe, released under the MIT License.": "MIT",
        "Copyright 2019, 2020 Jane Doe licensed under the Apache License, Version 2.0": "Apache-2.0",
        f"{random_text(30)}. {MIT} {random_text(30, 1)}.": "MIT",
        "Licensed under the Apache License, Version 1.1.": UNKNOWN,
        "Licensed under the Apache License.": UNKNOWN,
        "Released under the Mozilla Public License, Version 1.1.": UNKNOWN,
        "Licensed under the GNU General Public License, version 1.": UNKNOWN,
        "This work is licensed under the CC BY-NC 3.0.": UNKNOWN,
        "All rights reserved.\nMade available under the terms of the Eclipse Public License v1.0": UNKNOWN,
        "# License: house rules": UNKNOWN,
        "The driver showed a license and was released.": "Unlicense",
    }
    rows = [(n, "r", f"{n}.c", text) for n, text in enumerate(cases)]
    rows += [(-1, "r", "LICENSE", TEMPLATES["Unlicense"][0]), (-2, "r", "own/x.c", "")]
    rows += [(-3, "r", "own/LICENSE", "Ask Jane Doe for permission first.")]
    actual = by_id(scan_licenses(literal_table(spark, FILES_SCHEMA, rows)))
    assert {text: actual[n]["license"] for n, text in enumerate(cases)} == cases
    assert (actual[-2]["license"], actual[-2]["stated_in"]) == (UNKNOWN, "own/LICENSE")


def test_detects_corpus_notices_without_false_positives(spark, documents):
    license_by_phrase = {
        "Apache License": "Apache",
        "MIT License": "MIT",
        "General Public": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    license_by_phrase["rights reserved"] = ALL_RIGHTS_RESERVED
    rows = [(row["doc_id"], row["source"], None, row["text"]) for row in documents]
    actual = by_id(scan_licenses(literal_table(spark, FILES_SCHEMA, rows)))
    for document in documents:
        expected_prefixes = tuple(
            name
            for phrase, name in license_by_phrase.items()
            if phrase in document["text"]
        )
        assert (actual[document["doc_id"]]["license"] or "none").startswith(
            expected_prefixes or "none"
        )
