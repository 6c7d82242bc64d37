"""Tests for the compiled quality rules against a pure-Python reference and quality labels."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_join, avg, col

from feirascope.llm import jobs
from feirascope.llm.quality_rules import (
    QualityRule,
    assess_documents,
    filter_by_quality_rules,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    plan_of,
    make_prose,
    read_stored_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *EDGE_CASE_ROWS,
            (20, "a " * 5),
            (21, "a " * 6),
            (22, "a b c d e X a b c d E"),
        ],
    ],
)
def test_edge_case_counts_match_reference(spark, rows):
    result_df = assess_documents(documents(spark, rows)).select(*BASE_COLUMNS)

    assert_rows(result_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows])


def test_each_defect_fails_only_the_matching_rule(spark):
    # Each variant deliberately violates the one rule named by its key.
    text = make_prose(0, 240)
    lines = text.split("\n")
    text_by_rule = {
        "": text,
        "n_words": "Far too short.",
        "mean_word_length": " ".join(word * 6 for word in text.split()[:40]),
        "symbol_ratio": text.replace("a ", "a# ").replace("o ", "o% "),
        "letter_ratio": text.replace(" ", " 1234567890 "),
        "capital_ratio": text.upper(),
        "stop_word_ratio": text.replace(" ", "x "),
        "repeat_word_ratio": f"{text} {' '.join(lines[:4])}",
        "dup_line_ratio": text.replace("\n", "\nHome\nContact\n"),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": text.replace(".", "... "),
    }

    result_df = assess_documents(
        documents(spark, list(enumerate(text_by_rule.values())))
    )

    assert_rows(
        result_df.select("doc_id", array_join("broken_rules", ",")),
        enumerate(text_by_rule),
    )


def test_thresholds_are_inclusive_and_filter_keeps_all_columns(spark):
    rows = [
        (1, "a"),
        (2, "a b"),
        (2, "a b"),
        (None, "a b c"),
        (4, "a b c d"),
        (5, None),
    ]

    filtered_df = filter_by_quality_rules(
        documents(spark, rows), [QualityRule("n_words", low=2, high=3)]
    )

    assert_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[1:4]])
    assert filter_by_quality_rules(documents(spark, rows), []).count() == len(rows)


def test_rejects_unknown_measure():
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty", low=1)


def test_plan_has_single_scan_and_splits_text_once(spark, typical_dir):
    docs = jobs.read_table(spark, typical_dir)

    for plan in map(
        plan_of,
        (jobs.quality_rule_verdicts(spark, typical_dir), filter_by_quality_rules(docs)),
    ):
        assert plan.count("FileScan") == 1
        assert not any(
            node in plan for node in ("Exchange", "Python", "Arrow", "Generate")
        )
        assert plan[: plan.index("FileScan")].count("array_remove(") == 1


def test_job_matches_reference_counts_and_labels(spark, typical_dir):
    result_df = jobs.quality_rule_verdicts(spark, typical_dir)

    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_stored_rows(typical_dir)
    ]
    assert_rows(
        result_df.select(*BASE_COLUMNS, "base_failed"),
        [(*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected],
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        jobs.read_quality_labels(spark, typical_dir), "doc_id"
    )
    keep_rate = dict(
        labelled_df.groupBy("good").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate[True] > 0.98 and keep_rate[False] < 0.1
