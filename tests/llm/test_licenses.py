"""Tests for license scanning: cosine similarity against a dense reference, and directory inheritance. All files are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when

from feirascope import Outputs
from feirascope.llm import licenses
from feirascope.llm.__main__ import main
from feirascope.llm.license_templates import PUBLISHED_TEXTS, TEMPLATES
from feirascope.llm.licenses import UNRECOGNISED, scan_licenses
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, plan_of, make_prose
from tests.llm.license_headers import GPL_2, GPL_3, LGPL_2_1


def make_files_df(spark, rows):
    conflicting_columns = {
        name: lit(name) for name in ("file", "license", "score", "directory", "term")
    }
    return spark.createDataFrame(
        rows, "doc_id long, path string, text string"
    ).withColumns(conflicting_columns)


def full_license_text(name):
    return f"Copyright (c) 2021 Example Authors. All rights reserved.\n\n{PUBLISHED_TEXTS[name][0]}\n"


def as_block_comment(text):
    return (
        "/*\n"
        + "".join(f" * {line}\n" for line in text.splitlines())
        + " */\n\nint main() { return 0; }\n"
    )


def prefix_lines(prefix, text):
    return "".join(f"{prefix}{line}".rstrip() + "\n" for line in text.splitlines())


def tokenize(text):
    return re.findall(r"[a-z]+|\d+", text.lower())


def test_notices_headers_and_license_files_are_identified(spark):
    cases = [
        ("a.txt", f"{make_prose(1, 5000)}\nReleased under the MIT License.", "MIT"),
        (
            "a.txt",
            f"{make_prose(2)} Licensed under CC BY-NC 4.0. {make_prose(3)}",
            "CC-BY-NC-4.0",
        ),
        ("a.txt", "Text is available under the CC BY-SA 4.0 license", "CC-BY-SA-4.0"),
        (
            "a.txt",
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        (
            "a.txt",
            f"{make_prose(4)}\r\n\r\nALL RIGHTS RESERVED",
            "LicenseRef-All-Rights-Reserved",
        ),
        ("a.py", "# SPDX-License-Identifier: LGPL-2.1\nimport os\n", "LGPL-2.1"),
        (
            "a.txt",
            "Mit.\nThe driving license of the MIT professor was under the table.",
            None,
        ),
        *(
            ("a.c", as_block_comment(full_license_text(name)), name)
            for name in PUBLISHED_TEXTS
        ),
        *(
            ("a.py", f'"""{full_license_text(name)}"""\n\n{make_prose(5, 500)}', name)
            for name in PUBLISHED_TEXTS
        ),
        *(("LICENSE", full_license_text(name), name) for name in PUBLISHED_TEXTS),
    ]

    result_df = scan_licenses(
        make_files_df(
            spark, [(i, f"{i}/{name}", text) for i, (name, text, _) in enumerate(cases)]
        )
    )

    assert_rows(
        result_df.select("doc_id", "own_license"),
        [(i, case[2]) for i, case in enumerate(cases)],
    )


def test_full_gnu_headers_in_comments_override_directory_license(spark):
    headers = [
        (GPL_2, "GPL-2.0"),
        (GPL_3, "GPL-3.0"),
        (LGPL_2_1, "LGPL-2.1"),
        (GPL_3.replace("GNU General", "GNU Lesser General"), "LGPL-3.0"),
        (GPL_3.replace("GNU General", "GNU Affero General"), "AGPL-3.0"),
        (GPL_3.replace("version 3", "version 2"), "GPL-2.0"),
        (GPL_2.replace("version 2", "version 3"), "GPL-3.0"),
        (GPL_3.replace("program", "library"), "GPL-3.0"),
    ]
    cases = [
        (
            prefix_lines(prefix, f"Copyright (C) 2021 Example Authors\n\n{text}")
            + f"\n{make_prose(6)}",
            name,
        )
        for text, name in headers
        for prefix in ("# ", " * ")
    ]
    rows = [
        (-1, "p/LICENSE", full_license_text("MIT")),
        *((i, f"p/{i}.c", text) for i, (text, _) in enumerate(cases)),
    ]

    result_df = scan_licenses(make_files_df(spark, rows))

    assert_rows(
        result_df.select("doc_id", "license"),
        [(-1, "MIT"), *enumerate(name for _, name in cases)],
    )


def test_blank_comment_lines_separate_paragraphs(spark):
    comment = "\n\n".join([make_prose(7), GPL_3.split("\n\n")[0], make_prose(8)])
    prefixes = ("# ", " * ", "// ", "-- ", ";; ", "dnl ", "REM ")
    texts = [
        prefix_lines(prefix, comment).replace("\n", newline)
        for prefix in prefixes
        for newline in ("\n", "\r\n")
    ]

    result_df = scan_licenses(
        make_files_df(spark, [(i, None, text) for i, text in enumerate(texts)])
    )

    assert_rows(
        result_df.select("doc_id", "own_license"),
        [(i, "GPL-3.0") for i in range(len(texts))],
    )


def test_headers_match_fully_without_blank_line_before_long_body(spark):
    headers = [
        (PUBLISHED_TEXTS[name][0], name)
        for name in ("ISC", "MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0")
    ]
    headers += [(GPL_2, "GPL-2.0"), (GPL_3, "GPL-3.0"), (LGPL_2_1, "LGPL-2.1")]
    cases = [
        (
            preamble
            + prefix_lines("# ", textwrap.fill(text, width))
            + make_prose(9, 600),
            name,
        )
        for text, name in headers
        for preamble, width in (
            ("", 72),
            (f"{make_prose(10, 600)}\n", 72),
            (f"{make_prose(11, 600)} ", 10_000),
        )
    ]

    result_df = scan_licenses(
        make_files_df(spark, [(i, None, text) for i, (text, _) in enumerate(cases)])
    )

    assert_rows(
        result_df.select("doc_id", "own_license", "score"),
        [(i, name, 1.0) for i, (_, name) in enumerate(cases)],
    )


def test_longest_template_matches_at_every_line_offset(spark):
    words = "share share share this freely with everyone".split()
    texts = [
        "\n".join([*["x"] * before, *words, *["y"] * after])
        for before in range(22)
        for after in (0, 1, 9)
    ]
    files_df = make_files_df(spark, [(i, None, text) for i, text in enumerate(texts)])

    result_df = scan_licenses(files_df, {"Sharing": [" ".join(words)]}, threshold=1.0)

    assert_rows(
        result_df.select("own_license", "score"), [("Sharing", 1.0)] * len(texts)
    )


def test_notice_matches_across_lines_but_not_across_sentences(spark):
    notices = [
        "Licensed under\nCC BY\n4.0.",
        "Licensed under CC BY 4.0.\nSA.",
        "ND. Licensed under CC BY 4.0.",
    ]
    rows = [
        (i, None, f"{make_prose(12)}\n{notice}\n{make_prose(13)}")
        for i, notice in enumerate(notices)
    ]

    result_df = scan_licenses(make_files_df(spark, rows))

    assert_rows(
        result_df.select("own_license", "score"), [("CC-BY-4.0", 1.0)] * len(notices)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scores_match_dense_cosine_similarity(spark, threshold):
    doc_freq = Counter(
        term for texts in TEMPLATES.values() for term in set(tokenize(" ".join(texts)))
    )

    def tfidf_vector(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, count in Counter(tokenize(text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_texts = [text for texts in TEMPLATES.values() for text in texts]
    template_vectors = list(map(tfidf_vector, template_texts))

    def best_score(text):
        query = tfidf_vector(text)
        overlaps = (
            (query.keys() & template.keys(), template) for template in template_vectors
        )
        scores = [
            sum(query[term] * template[term] for term in terms)
            for terms, template in overlaps
            if len(terms) >= 3
        ]
        return max(
            (round(score, 9) for score in scores if score >= threshold), default=None
        )

    rng = random.Random(0)
    noisy_texts = [
        " ".join(
            term if rng.random() < 0.8 else rng.choice(["", "other", "the", "gnu"])
            for term in tokenize(text)
        )
        for text in template_texts
    ]

    result_df = scan_licenses(
        make_files_df(spark, [(i, None, text) for i, text in enumerate(noisy_texts)]),
        threshold=threshold,
    )

    assert_rows(
        result_df.select("doc_id", "score"), enumerate(map(best_score, noisy_texts))
    )


def test_skips_passage_splitting_for_text_with_low_template_overlap(spark, monkeypatch):
    texts = [
        "Wir fahren mit dem Zug.\nEr kommt mit.",
        "The Apache helicopter.",
        "Licensed under MIT.",
    ]
    original_split = licenses._stretches

    def guarded_split(lines, max_length):
        error = raise_error(concat(lit("prose was cut into passages: "), "text"))
        return when(
            col("text") == texts[-1], original_split(lines, max_length)
        ).otherwise(error)

    monkeypatch.setattr(licenses, "_stretches", guarded_split)

    result_df = scan_licenses(
        make_files_df(spark, [(i, None, text) for i, text in enumerate(texts)])
    )

    assert_rows(
        result_df.select("doc_id", "own_license"), [(0, None), (1, None), (2, "MIT")]
    )


def test_files_inherit_from_the_nearest_license_file(spark):
    tree = [
        ("p/LICENSE", full_license_text("MIT"), "MIT", "p/LICENSE"),
        ("p/a/b/c/deep.py", "", "MIT", "p/LICENSE"),
        ("/p//./odd.py", None, "MIT", "p/LICENSE"),
        ("p/license.py", "import os", "MIT", "p/LICENSE"),
        (
            "p/own.py",
            "# Licensed under the Apache License, Version 2.0",
            "Apache-2.0",
            "p/LICENSE",
        ),
        (
            "p/lib/COPYING.txt",
            full_license_text("GPL-3.0"),
            "GPL-3.0",
            "p/lib/COPYING.txt",
        ),
        ("p/lib/x/y.c", "", "GPL-3.0", "p/lib/COPYING.txt"),
        ("p/library/z.c", "", "MIT", "p/LICENSE"),
        ("p/vendor/licence.md", "Ask us first.", UNRECOGNISED, "p/vendor/licence.md"),
        ("p/vendor/v.c", "", UNRECOGNISED, "p/vendor/licence.md"),
        ("q/LICENSE-A", PUBLISHED_TEXTS["MIT"][0], "MIT", "q/LICENSE-B"),
        ("q/LICENSE-B", PUBLISHED_TEXTS["ISC"][0], "ISC", "q/LICENSE-B"),
        ("q/tie.c", "", "ISC", "q/LICENSE-B"),
        ("r/p/alone.c", "", None, None),
        (None, "", None, None),
    ]

    result_df = scan_licenses(
        make_files_df(
            spark, [(i, path, text) for i, (path, text, _, _) in enumerate(tree)]
        )
    )

    assert_rows(
        result_df.select("path", "license", "inherited_from"),
        [(path, *rest) for path, _, *rest in tree],
    )


def test_scan_preserves_edge_case_rows_and_uses_only_builtin_functions(
    spark, monkeypatch
):
    rows = [(doc_id, "x/y.txt", text) for doc_id, text in EDGE_CASE_ROWS] + [
        (None, "LICENSE", full_license_text("ISC"))
    ] * 2
    plans, original_settle = [], licenses.settle
    monkeypatch.setattr(
        licenses, "settle", lambda df: plans.append(plan_of(df)) or original_settle(df)
    )

    result_df = scan_licenses(make_files_df(spark, rows))

    assert_rows(
        result_df.select("doc_id", "path", "license"),
        [(doc_id, path, "ISC") for doc_id, path, _ in rows],
    )
    assert result_df.agg(F.max("score")).first()[0] <= 1
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, plan_of(result_df)]),
    )


def test_scan_from_the_command_line(spark, tmp_path):
    make_files_df(
        spark, [(1, "p/LICENSE", full_license_text("MIT")), (2, "p/a.py", "")]
    ).write.parquet(str(tmp_path / "files.parquet"))

    main(["file_licenses", str(tmp_path), str(tmp_path / "out")])

    output_df = Outputs(spark, tmp_path / "out").read("results/file_licenses")
    assert_rows(output_df.select("doc_id", "license"), [(1, "MIT"), (2, "MIT")])


def test_empty_table(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
