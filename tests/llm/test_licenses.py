import math
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.failures import measure_shuffle_write_bytes
from tests.support.tables import assert_same_rows
from vacancylens.llm.license_matching import UNKNOWN_TERM_IDF
from vacancylens.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    WORDINGS,
    load_builtin_templates,
)
from vacancylens.llm.licenses import scan_licenses

LICENSE_TEXTS = {
    path.stem: path.read_text()
    for path in (Path(__file__).parent / "license_texts").glob("*.txt")
}


def make_license_notice(name, comment_prefix=""):
    """Build a license notice with a fictitious copyright holder."""
    body_lines = textwrap.wrap(" ".join(WORDINGS[name].split()))
    lines = ["Copyright (c) 2021 Ada Example. All rights reserved.", "", *body_lines]
    return "".join(f"{comment_prefix}{line}\n" for line in lines)


def files(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "path string, text string")
    )


def test_resolves_licenses_from_headers_license_files_and_inheritance(
    spark, as_if_large
):
    cases = [
        ("a/LICENSE", make_license_notice("MIT"), "MIT", "a/LICENSE"),
        ("a/main.py", "print('no license check here')", "MIT", "a/LICENSE"),
        ("a/main.py", "print('no license check here')", "MIT", "a/LICENSE"),
        ("a/main.py", "# SPDX-License-Identifier: ISC", "ISC", "a/main.py"),
        ("a/x//y/z/null.c", None, "MIT", "a/LICENSE"),
        ("a/x/LICENSE.md", "Ask us about a license for your team.", "MIT", "a/LICENSE"),
        (
            "a/own.py",
            make_license_notice("Apache-2.0", "# ") + "import os\n",
            "Apache-2.0",
            "a/own.py",
        ),
        (
            "a/own.c",
            f"/*\n{make_license_notice('LGPL-2.1', ' * ')} */\nint x;",
            "LGPL-2.1",
            "a/own.c",
        ),
        (
            "a/lib/COPYING",
            make_license_notice("BSD-3-Clause"),
            "BSD-3-Clause",
            "a/lib/COPYING",
        ),
        ("a/lib/deep/empty.c", "", "BSD-3-Clause", "a/lib/COPYING"),
        ("a/library/f.c", "/* " * 20_000 + "license", "MIT", "a/LICENSE"),
        (
            "a/late.txt",
            f"{generate_text(30_000, 1)}\nLicenced under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "a/late.txt",
        ),
        (
            "b/closed.txt",
            "Copyright 2020. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "b/closed.txt",
        ),
        (
            "b/license_check.py",
            "// Released under the MIT License",
            "MIT",
            "b/license_check.py",
        ),
        ("b/other.txt", "Licensed under the Example Corporation terms", None, None),
        ("c/LICENSE-A", make_license_notice("GPL-2.0"), "GPL-2.0", "c/LICENSE-A"),
        ("c/LICENSE-B", make_license_notice("GPL-2.0"), "GPL-2.0", "c/LICENSE-B"),
        ("c/tie.c", "int y;", "GPL-2.0", "c/LICENSE-B"),
        (None, make_license_notice("MPL-2.0", "// "), "MPL-2.0", None),
        (None, None, None, None),
        ("", "text", None, None),
    ]
    result_df = scan_licenses(files(spark, [row[:2] for row in cases]))
    assert_same_rows(
        result_df.drop("similarity"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_notice_embedded_in_header_overrides_license_file(spark):
    description_lines = [
        "Reads a sensor and keeps a running mean.",
        "Call init() once.",
        "Author: Ada Example",
        "See the manual.",
    ]

    def make_header(comment_prefix, notice, index):
        return (
            "".join(
                f"{comment_prefix} {line}\n"
                for line in [
                    *description_lines[:index],
                    notice,
                    *description_lines[index:],
                    "",
                ]
            )
            + "run()\n"
        )

    cases = [
        ("r/LICENSE", make_license_notice("MIT"), "MIT"),
        (
            "r/tag.c",
            make_header("//", "SPDX-License-Identifier: GPL-2.0", 0),
            "GPL-2.0",
        ),
        ("r/line.py", make_header("#", "Licensed under the GNU GPL v3", 2), "GPL-3.0"),
        (
            "r/block.c",
            f"/*\n{make_header(' *', 'License: GPLv3', 3) * 20}*/",
            "GPL-3.0",
        ),
        (
            "r/wrapped.py",
            make_header(
                "#", "It comes under the GNU Lesser General\n# Public License v2.1.", 1
            ),
            "LGPL-2.1",
        ),
        (
            "r/README.md",
            f"{' '.join(description_lines * 9)} It is released under the ISC License. {description_lines[3]}",
            "ISC",
        ),
        ("r/doc/README.md", "# Sensors\n\n## License\n\nISC\n", "ISC"),
        (
            "r/granted.ts",
            "// Copyright Example. All rights reserved.\n// Licensed under the ISC License.",
            "ISC",
        ),
    ]
    result_df = scan_licenses(files(spark, [row[:2] for row in cases]))
    assert_same_rows(
        result_df.drop("similarity"), [(path, name, path) for path, _, name in cases]
    )


def test_ignores_incidental_keywords_but_matches_bare_name_in_license_file(spark):
    cases = [
        ("r/LICENSE", make_license_notice("GPL-3.0"), "GPL-3.0", "r/LICENSE"),
        ("r/maths.py", "x = 8\n# divide by 4\nx /= 4\n", "GPL-3.0", "r/LICENSE"),
        (
            "r/CHANGES",
            "v2.1\n\n- Faster start\n\nReleased v2.0\n",
            "GPL-3.0",
            "r/LICENSE",
        ),
        (
            "r/AUTHORS",
            "Ada Example\nMIT\n1 Example Street\nCambridge, MA\n",
            "GPL-3.0",
            "r/LICENSE",
        ),
        ("r/brief.txt", "Mit\nfreundlichen Grüßen", "GPL-3.0", "r/LICENSE"),
        ("r/vendor/LICENSE", "MIT", "MIT", "r/vendor/LICENSE"),
        ("r/name.txt", "MIT", "GPL-3.0", "r/LICENSE"),
    ]
    result_df = scan_licenses(files(spark, [row[:2] for row in cases]))
    assert_same_rows(
        result_df.drop("similarity"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_detects_full_license_texts_with_or_without_appendix(spark):
    rows = []
    for name, text in LICENSE_TEXTS.items():
        text_without_appendix = text.partition("END OF TERMS AND CONDITIONS")[0]
        rows += [
            (f"{name}/LICENSE", text),
            (f"{name}/short/COPYING", text_without_appendix),
            (f"{name}/legal.txt", text),
        ]
    result_df = scan_licenses(files(spark, rows))
    assert len(rows) == 6
    assert_same_rows(
        result_df.drop("similarity"),
        [(path, path.split("/")[0], path) for path, _ in rows],
    )


def test_shuffle_size_grows_at_most_linearly_with_file_size(spark):
    def measure_scan_shuffle_bytes(text):
        return measure_shuffle_write_bytes(
            spark, lambda: scan_licenses(files(spark, [("LICENSE", text)])).collect()
        )

    assert measure_scan_shuffle_bytes(
        LICENSE_TEXTS["GPL-3.0"] * 4
    ) < 4 * measure_scan_shuffle_bytes(LICENSE_TEXTS["GPL-3.0"])


def test_empty_files_or_templates_table(spark):
    assert scan_licenses(files(spark, [])).collect() == []
    result_df = scan_licenses(
        files(spark, [("LICENSE", make_license_notice("MIT"))]),
        load_builtin_templates(spark).limit(0),
    )
    assert_same_rows(result_df, [("LICENSE", None, None, None)])


def test_detects_every_template_as_header_and_as_license_file(spark):
    cases = [
        ("near/a.c", "// Available under the GNU LGPL v2.1", "LGPL-2.1"),
        ("near/b.py", "# Distributed under the GNU GPL v3", "GPL-3.0"),
        ("near/c.py", "# MIT licence", "MIT"),
        ("near/bare.py", "# MIT", None),
        ("near/card.md", "license: mit", "MIT"),
        ("near/german.txt", "Mit freundlichen Grüßen", None),
    ]
    for i, (name, text) in enumerate(load_builtin_templates(spark).collect()):
        header = f"# {' '.join(text.split())}\nimport os\n"
        cases += [
            (f"{i}.py", header, name),
            (f"{i}/LICENSE", text, name),
            (f"{i}/a/b.c", "int x;", name),
        ]
    result_df = scan_licenses(files(spark, [row[:2] for row in cases]))
    assert_same_rows(
        result_df.select("path", "license"), [(path, name) for path, _, name in cases]
    )


@pytest.mark.parametrize("many_templates", [False, True])
def test_custom_templates_do_not_require_english_keywords(
    spark, request, many_templates
):
    if many_templates:
        request.getfixturevalue("as_if_large")
    # Fictitious license used only in this test.
    templates = spark.createDataFrame(
        [("Frei", "Jeder darf dieses Werk frei nutzen")], "license string, text string"
    )
    rows = [
        ("a.py", "# Jeder darf dieses Werk nutzen"),
        ("b.py", "# Werk"),
        ("c.py", "# Nichts"),
    ]
    for min_similarity, expected in [(0.6, ["a.py"]), (0.2, ["a.py", "b.py"])]:
        results = scan_licenses(files(spark, rows), templates, min_similarity).collect()
        assert sorted(row.path for row in results if row.license) == expected


def test_wrapped_notices_match_brute_force(spark):
    def tokenize(text):
        normalized = re.sub(
            r"v(?=\d)", " version ", re.sub(r"(?<=\d)\.0\b", "", text.lower())
        )
        return re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", normalized)

    def count_terms(tokens):
        return Counter([*tokens, *map(" ".join, zip(tokens, tokens[1:]))])

    templates = [
        (name, tokenize(text)) for name, text in load_builtin_templates(spark).collect()
    ]
    doc_freqs = Counter(
        term
        for _, term in {
            (name, term) for name, tokens in templates for term in count_terms(tokens)
        }
    )
    idf = {
        term: math.log((len(dict(templates)) + 1) / count)
        for term, count in doc_freqs.items()
    }

    def compute_tfidf(tokens):
        weights = {
            term: (1 + math.log(n)) * idf.get(term, UNKNOWN_TERM_IDF)
            for term, n in count_terms(tokens).items()
        }
        return weights, math.hypot(*weights.values())

    def find_matches(text):
        segments = list(
            filter(None, map(tokenize, re.split(r"\n|[.!?]\s+(?=[A-Z])", text)))
        )
        segment_vectors = [
            compute_tfidf(sum(segments[i : i + n], []))
            for n in (1, 2)
            for i in range(len(segments))
        ]
        tokens = tokenize(text)
        for name, template_tokens in templates:
            (template_weights, template_norm), stride = compute_tfidf(
                template_tokens
            ), math.ceil(2 ** (math.ceil(2 * math.log2(len(template_tokens) / 3)) / 2))
            starts = (
                range(0, max(len(tokens) - 3 * stride, 1), stride)
                if len(template_tokens) > 12
                else ()
            )
            for passage_weights, passage_norm in [
                *segment_vectors,
                *(
                    compute_tfidf(tokens[start : start + 4 * stride])
                    for start in starts
                ),
            ]:
                shared_terms = [
                    term for term in template_weights if term in passage_weights
                ]
                cosine = round(
                    sum(
                        passage_weights[term] * template_weights[term]
                        for term in shared_terms
                    )
                    / passage_norm
                    / template_norm,
                    9,
                )
                if cosine >= 0.6 and len(
                    set(template_tokens) & set(shared_terms)
                ) >= min(0.7 * len(set(template_tokens)), 8):
                    evidence = round(
                        sum(template_weights[term] ** 2 for term in shared_terms) ** 2
                        / template_norm**2,
                        6,
                    )
                    yield name != ALL_RIGHTS_RESERVED, evidence, cosine, name

    texts, interrupted_texts = {
        f"{name}/header.py": make_license_notice(name, "# ") for name in WORDINGS
    }, {}
    for name in (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "ISC",
        "MPL-2.0",
        "Unlicense",
    ):
        lines = make_license_notice(name).splitlines()
        filler = "See the manual for the options of this software."
        texts[f"{name}/header.txt"] = make_license_notice(name)
        texts[f"{name}/paragraphs.txt"] = "\n\n".join([filler, "====", *lines, filler])
        interrupted_texts[f"{name}/torn.txt"] = "\n\n".join(
            [*lines[:4], filler, "====", filler, *lines[4:], filler]
        )
        texts[f"{name}/amid.txt"] = "\n".join(
            [" ".join(generate_text(5_000, 1).split()), *lines, filler, lines[3]]
        )
    results = scan_licenses(
        files(spark, list((texts | interrupted_texts).items()))
    ).collect()
    license_by_path = {row.path: row.license for row in results}
    assert [license_by_path[path] for path in texts] == [
        path.split("/")[0] for path in texts
    ]
    for row in results:
        *_, cosine, name = max(find_matches((texts | interrupted_texts)[row.path]))
        assert (row.license, row.similarity) == (name, pytest.approx(cosine))
