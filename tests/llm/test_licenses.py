"""Tests for license scanning. The sample files and copyright holders are fictional."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path, PurePosixPath

import pytest

from leadline.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEMPLATES
from leadline.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

CODE = "def area(width, height):\n    return width * height\n"
APACHE_TITLE = (
    "  Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/"
)


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = make_df(
        spark, "doc_id long, repo string, path string, text string", rows
    )
    return scan_licenses(add_conflicting_columns(files_df), **options)


def format_as_comment(text: str, prefix: str) -> str:
    return (
        textwrap.indent(textwrap.fill(" ".join(text.split()), 60), f"{prefix} ") + "\n"
    )


def test_detects_modified_headers_at_any_position(spark):
    copyright_notice = "# Copyright (c) 2020 Quill Works. All rights reserved.\n#\n"
    headers = {
        copyright_notice
        + format_as_comment(
            LICENSE_TEMPLATES["BSD-3-Clause"][1].replace(
                "the copyright holder", "Quill"
            ),
            "#",
        ): "BSD-3-Clause",
        copyright_notice
        + format_as_comment(LICENSE_TEMPLATES["BSD-2-Clause"][1], "#")
        + CODE: "BSD-2-Clause",
        copyright_notice + CODE: ALL_RIGHTS_RESERVED,
        format_as_comment(
            LICENSE_TEMPLATES["GPL-2.0"][2].replace("This program", "Quill"), " *"
        )
        + CODE: "GPL-2.0",
        format_as_comment(LICENSE_TEMPLATES["LGPL-3.0"][2], "//") + CODE: "LGPL-3.0",
        "// SPDX-License-Identifier: Apache-2.0\n" + CODE: "Apache-2.0",
        f"{generate_text(1, 100_000)}\nReleased under the MIT License.\n{generate_text(2, 50)}": "MIT",
        "# x\n" * 50_000 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "The professor at MIT lost a driving license near the Apache trail last spring.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    actual_df = run_license_scan(spark, [("repo", "file.py", text) for text in headers])
    assert [
        license for _, license in collect_sorted(actual_df, "doc_id", "license")
    ] == list(headers.values())


@pytest.mark.usefixtures("as_at_scale")
def test_files_inherit_from_nearest_license_file_in_same_repo(spark):
    files = {
        ("a", "LICENSE", LICENSE_TEMPLATES["MIT"][2]): (
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("a", "main.py", CODE): ("MIT", "inherited", "LICENSE"),
        ("a", "src/deep/er/license.py", None): ("MIT", "inherited", "LICENSE"),
        ("a", "lib/COPYING.txt", LICENSE_TEMPLATES["GPL-3.0"][1]): (
            "GPL-3.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("a", "./lib//x/y.c", CODE): ("GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("a", "lib/own.c", "// Licensed under the ISC License."): (
            "ISC",
            "header",
            "lib/COPYING.txt",
        ),
        ("a", "library/z.c", CODE): ("MIT", "inherited", "LICENSE"),
        ("a", "vendor/LICENSE", None): (
            UNKNOWN_LICENSE,
            "license_file",
            "vendor/LICENSE",
        ),
        ("a", "vendor/v.c", CODE): (UNKNOWN_LICENSE, "inherited", "vendor/LICENSE"),
        ("b", "two/LICENSE-MIT", LICENSE_TEMPLATES["MIT"][2]): (
            "MIT",
            "license_file",
            "two/LICENSE-ISC",
        ),
        ("b", "two/LICENSE-ISC", LICENSE_TEMPLATES["ISC"][1]): (
            "ISC",
            "license_file",
            "two/LICENSE-ISC",
        ),
        ("b", "two/tie.c", CODE): ("ISC", "inherited", "two/LICENSE-ISC"),
        ("c", "LICENSE.APACHE", f"{APACHE_TITLE}\n\n{CODE}"): (
            "Apache-2.0",
            "license_file",
            "LICENSE.APACHE",
        ),
        ("b", "main.py", CODE): (None, "none", None),
        (None, "main.py", CODE): (None, "none", None),
        ("a", None, CODE): (None, "none", None),
    }
    actual = collect_sorted(
        run_license_scan(spark, [*files, *files]),
        "doc_id",
        "license",
        "origin",
        "license_path",
    )
    assert [row[1:] for row in actual] == 2 * list(files.values())


def test_files_with_unrecognized_license_terms_do_not_inherit(spark):
    headers = {
        "// SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note": "GPL-2.0",
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */": "Apache-2.0 OR MIT",
        "<!-- SPDX-License-Identifier: MIT AND GPL-3.0-or-later -->": "GPL-3.0 AND MIT",
        "# Licensed under the MIT licence.\n\n# Released under the Mozilla Public License 2.0.": "MIT AND MPL-2.0",
        "# Copyright 2020 Quill Works": "MIT",
        "# The prisoner was released under guard.": "MIT",
    }
    unknown_headers = [
        f"// SPDX-License-Identifier: {name}"
        for name in ("BUSL-1.1", "EPL-2.0", "MIT-0", "MIT AND SSPL-1.0")
    ]
    unknown_headers += [
        "# Licensed under CC BY-NC 3.0.",
        "# Licensed under the MIT License.\n# Licensed under CC BY-NC 3.0.",
        "# Licensed under the Apache License, Version 1.1.",
        "# Proprietary and confidential. Copying without permission is prohibited.",
        "# All rights reserved.\n# Distributed under the Quill Community License",
        "# License: Quill-1",
        format_as_comment(
            f"{LICENSE_TEMPLATES['MIT'][-1]} It may not be used for commercial ends.",
            "#",
        ),
    ]
    headers |= dict.fromkeys(unknown_headers, UNKNOWN_LICENSE)
    files = [
        *[("a", "x.c", f"{header}\n{CODE}") for header in headers],
        ("a", "LICENSE", "MIT License"),
    ]
    assert [
        license
        for _, license in collect_sorted(
            run_license_scan(spark, files), "doc_id", "license"
        )
    ] == [*headers.values(), "MIT"]


def test_license_file_is_not_classified_by_partial_match(spark):
    texts = {
        f"MIT License\n\nCopyright (c) 2021 Quill\n\n{LICENSE_TEMPLATES['MIT'][-1].upper()}": "MIT",
        f"MIT License\n\nOnly members of the club may read this. {generate_text(1, 80)}": UNKNOWN_LICENSE,
        f"Quill Terms\n\n{generate_text(2, 300)}\n\nLicensed under the Apache License, Version 2.0.": UNKNOWN_LICENSE,
        f"MOZILLA PUBLIC LICENSE\nVersion 1.0\n\n{generate_text(3, 300)}": UNKNOWN_LICENSE,
        f"{APACHE_TITLE}\n\n{generate_text(4, 300)}\n\nSubject to the Commons Clause.": UNKNOWN_LICENSE,
        "SPDX-License-Identifier: ISC": "ISC",
    }
    actual_df = run_license_scan(
        spark, [(str(repo_id), "LICENSE", text) for repo_id, text in enumerate(texts)]
    )
    assert [
        license for _, license in collect_sorted(actual_df, "doc_id", "license")
    ] == list(texts.values())


def test_system_licenses_are_identified_correctly_or_marked_unknown(spark):
    if not (
        paths := sorted(
            path
            for path in Path("/usr/share/common-licenses").glob("*")
            if not path.is_symlink()
        )
    ):
        pytest.skip("This system keeps no licence texts")
    names = [
        {"BSD": "BSD-3-Clause"}.get(
            path.name, path.name if path.suffix else f"{path.name}.0"
        )
        for path in paths
    ]
    actual = collect_sorted(
        run_license_scan(
            spark, [(path.name, "COPYING", path.read_text()) for path in paths]
        ),
        "doc_id",
        "license",
    )
    assert [license for _, license in actual] == [
        name if name in LICENSE_TEMPLATES else UNKNOWN_LICENSE for name in names
    ]


def test_random_directory_trees_match_brute_force_reference(spark):
    rng = random.Random(3)
    vocabulary = "red fox hen owl elk yak bee cod ant ram".split()
    template_words = {f"L{i}": rng.choices(vocabulary, k=14) for i in range(6)}
    files = {}
    for _ in range(150):
        edited_words = [
            rng.choice(vocabulary) if rng.random() < 0.1 else word
            for word in rng.choice([*template_words.values()])
        ]
        path = PurePosixPath(
            *rng.choices("abc", k=rng.randrange(4)),
            rng.choice(["LICENSE", "x.c", "y.c", "z.c"]),
        )
        files[rng.choice("rs"), path] = edited_words

    def count_terms(words: list[str]) -> Counter:
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(words: list[str]) -> dict:
        doc_freq = Counter(
            term for text in template_words.values() for term in count_terms(text)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(7 / (1 + doc_freq[t])))
            for t, n in count_terms(words).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def resolve_license(repo: str, path: PurePosixPath) -> str | None:
        for vector in map(
            compute_tf_idf,
            filter(
                None, (files.get((repo, parent / "LICENSE")) for parent in path.parents)
            ),
        ):
            scores = [
                (
                    sum(
                        vector.get(t, 0) * w
                        for t, w in compute_tf_idf(template_words[name]).items()
                    ),
                    name,
                )
                for name in template_words
            ]
            *_, (second_score, _), (best_score, name) = sorted(scores)
            return (
                name
                if best_score >= max(0.75, second_score + 0.02)
                else UNKNOWN_LICENSE
            )
        return None

    rows = [(name, " ".join(words), True) for name, words in template_words.items()]
    templates_df = make_df(spark, "license string, text string, grants boolean", rows)
    actual_df = run_license_scan(
        spark,
        [(repo, str(path), " ".join(files[repo, path])) for repo, path in files],
        templates=templates_df,
    )
    assert [
        license for _, license in collect_sorted(actual_df, "doc_id", "license")
    ] == [resolve_license(*file) for file in files]


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    template_rows = [
        ("X", "red fox", True),
        ("Y", "red hen", None),
        (None, "red", True),
        ("Z", None, True),
    ]
    templates_df = make_df(
        spark, "license string, text string, grants boolean", template_rows
    )
    common_idf = 1.0
    rare_idf = math.log(3 / 2) + 1
    unseen_idf = math.log(3) + 1
    repeated_tf = 1 + math.log(2)
    # The terms are "red", "fox", "red fox" and, in the file only, "fox fox".
    template_vector = [common_idf, rare_idf, rare_idf, 0]
    file_vector = [common_idf, repeated_tf * rare_idf, rare_idf, unseen_idf]
    cosine = (
        sum(a * b for a, b in zip(template_vector, file_vector))
        / math.hypot(*template_vector)
        / math.hypot(*file_vector)
    )
    actual_df = run_license_scan(
        spark, [("a", "LICENSE", "Red fox, fox!")], templates=templates_df
    )
    assert collect_sorted(actual_df, "license", "similarity") == [
        ("X", pytest.approx(cosine, abs=1e-6))
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(run_license_scan(spark, []), "path", "license") == []
