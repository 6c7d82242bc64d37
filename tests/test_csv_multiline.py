"""Multiline CSV files are parsed correctly when split across tasks. All test data is synthetic."""

import csv
import gzip
import io
import random

import pytest

from feirascope import Marketplace
from feirascope.sources import csv_multiline
from feirascope.sources.csv_text import split_into_fields
from tests import markets
from tests.compare import assert_rows, settings


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_match_sequential_csv_parser(spark, tmp_path, ending):
    rng = random.Random(3)
    # Covers a stray quote, review comments that look like records, and a record spanning several input splits.
    fields = [
        "",
        "plain",
        'tela de 5" ruim',
        '""',
        '""""',
        '"\n"',
        '",\n,"',
        '"a\r\n\r\nb"',
        '"x\n""y"",z\n"',
    ]
    records = [",".join(rng.choices(fields, k=3)) for _ in range(400)] + [""] * 20
    records.append('long,"' + "r1,o1,5\n" * 400 + '",comment')
    rng.shuffle(records)
    text = ending.join(["", "a,b,c", *records])
    (tmp_path / "reviews.csv").write_bytes(text.encode("utf-8-sig"))
    paths = [str(tmp_path / "reviews.csv")]

    actual = csv_multiline.read_records(spark, paths).selectExpr(
        "record_no", split_into_fields("record")
    )

    assert spark.read.text(paths).rdd.getNumPartitions() > 10
    assert_rows(
        actual, enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))))
    )


@pytest.mark.parametrize(
    ("ending", "flaw"), [("", "unclosed_quote"), ('"', "record_too_long")]
)
def test_lines_after_stray_quote_are_flagged_not_concatenated(
    spark, tmp_path, ending, flaw
):
    (tmp_path / "payments.csv").write_text(
        'a,b\n"one\ntwo",3\n4,"stray\n' + "5,6\n" * 2000 + ending
    )

    actual = csv_multiline.read_records(
        spark, [str(tmp_path / "payments.csv")], max_record_bytes=1000
    )

    assert_rows(
        actual.drop("file"),
        [(0, "a,b", None), (1, '"one\ntwo",3', None), (2, None, flaw)],
    )


def test_multi_file_table_preserves_all_comments(spark, tmp_path):
    (tmp_path / "reviews.csv").mkdir()
    comments = [comment for comment in markets.COMMENTS if len(comment) < 100]
    for name, opener in (("a.csv", open), ("b.csv.gz", gzip.open)):
        with opener(
            tmp_path / "reviews.csv" / name, "wt", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows(
                [
                    ("review_comment_message", "review_id"),
                    *((text, name) for text in comments),
                ]
            )

    actual = Marketplace.at(spark, str(tmp_path)).reviews.select(
        "review_id", "review_comment_message"
    )

    assert_rows(
        actual, [(name, text) for name in ("a.csv", "b.csv.gz") for text in comments]
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "reviews.csv").mkdir()
    (tmp_path / "reviews.csv" / "a.csv").write_text(
        'review_id,review_comment_message\nr1,"um\ndois"'
    )
    (tmp_path / "reviews.csv" / "b.csv").write_text(
        "review_comment_message,review_id\nbom,r2"
    )

    with pytest.raises(ValueError, match="do not share one header"):
        Marketplace.at(spark, str(tmp_path)).table("reviews")


def test_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "reviews.csv").write_bytes(
        b'review_id,review_comment_message\rr1,"um\rdois"\rr2,bom'
    )

    with pytest.raises(ValueError, match="LF or CRLF"):
        Marketplace.at(spark, str(tmp_path)).table("reviews")
