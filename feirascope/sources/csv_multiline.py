"""Parallel reader for CSV files with line breaks inside quoted fields.

Spark's `multiLine` mode uses one task per file, because a task that starts mid-file cannot tell
whether it is inside quotes. This reader speculatively parses each block under both starting
states, then uses one summary row per block to select the correct result.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    every,
    lag,
    last,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from feirascope.sources.csv_text import UNCLOSED_QUOTE, leaves_quote_open
from feirascope.sources.scratch import materialize

_BLOCK_KEY = ["file", "block"]
_RECORD_KEY = ["file", "record_no"]
_BLANK_LINES = ("", "\r")
# Larger than any valid record. Guards against two stray quotes enclosing an arbitrarily large span.
_MAX_RECORD_BYTES = 64 << 20


def read_records(
    spark: SparkSession, paths: list[str], max_record_bytes: int = _MAX_RECORD_BYTES
) -> DataFrame:
    """Return each non-blank raw `record` with its `file` and zero-based `record_no` within that file.

    Records that have an unclosed quote or are too long are not reassembled. They have an error
    code in `flaw` and a null `record`.
    """
    lines = materialize(_parse_lines_speculatively(spark, paths))
    resolved_lines = lines.join(
        materialize(_resolve_block_starts(lines)), _BLOCK_KEY
    ).select(
        "file",
        (col("records_before") + _select_by_quote_state("record_no")).alias(
            "record_no"
        ),
        *(
            _select_by_quote_state(field).alias(field)
            for field in ("is_whole", "is_open")
        ),
        struct("block", "line_no", "line").alias("part"),
    )
    single_line_records = resolved_lines.filter(
        col("is_whole") & ~col("part.line").isin(*_BLANK_LINES)
    )
    fragments = resolved_lines.filter("NOT is_whole")
    is_too_long = F.sum(octet_length("part.line") + 1) > max_record_bytes
    error_expr = when(every("is_open"), UNCLOSED_QUOTE).when(
        is_too_long, "record_too_long"
    )
    malformed_records = materialize(
        fragments.groupBy(*_RECORD_KEY).agg(error_expr.alias("flaw")).dropna()
    )
    multiline_records = (
        fragments.join(malformed_records, _RECORD_KEY, "left_anti")
        .groupBy(*_RECORD_KEY)
        .agg(array_join(sort_array(collect_list("part"))["line"], "\n").alias("line"))
    )
    records = single_line_records.select(*_RECORD_KEY, "part.line").unionByName(
        multiline_records
    )
    valid_records = records.selectExpr(
        *_RECORD_KEY, r"trim(TRAILING '\r' FROM line) AS record"
    )
    return valid_records.unionByName(malformed_records, allowMissingColumns=True)


def _select_by_quote_state(field: str) -> Column:
    return when(col("starts_inside"), col("if_inside")[field]).otherwise(
        col("if_outside")[field]
    )


def _parse_lines_speculatively(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each line with its parse state for both cases: its block starts outside or inside quotes."""
    lines = spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        f"{leaves_quote_open('value')} AS open_from_outside",
        f"{leaves_quote_open('value', begins_in_quotes=True)} AS open_from_inside",
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")

    def build_parse_state(is_open: Column, starts_inside: bool) -> Column:
        ends_record = (~is_open & ~col("line").isin(*_BLANK_LINES)).cast("int")
        record_count = F.sum(ends_record).over(block_window)
        return struct(
            is_open.alias("is_open"),
            record_count.alias("records"),
            (record_count - ends_record).alias("record_no"),
            (~is_open & ~lag(is_open, default=starts_inside).over(block_window)).alias(
                "is_whole"
            ),
        )

    return _accumulate_quote_state(lines, block_window).select(
        *_BLOCK_KEY,
        "line_no",
        "line",
        build_parse_state(col("open_from_outside"), starts_inside=False).alias(
            "if_outside"
        ),
        build_parse_state(col("open_from_inside"), starts_inside=True).alias(
            "if_inside"
        ),
    )


def _resolve_block_starts(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (`starts_inside`) and record offset (`records_before`)."""
    blocks = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(max_by(struct("if_outside", "if_inside"), "line_no").alias("last_line"))
        .select(*_BLOCK_KEY, "last_line.*")
        .selectExpr(
            "*",
            "if_outside.is_open AS open_from_outside",
            "if_inside.is_open AS open_from_inside",
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    count = _select_by_quote_state("records")
    return (
        _accumulate_quote_state(blocks, file_window)
        .withColumn(
            "starts_inside", lag("open_from_outside", default=False).over(file_window)
        )
        .select(
            *_BLOCK_KEY,
            "starts_inside",
            (F.sum(count).over(file_window) - count).alias("records_before"),
        )
    )


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Make `open_from_outside` and `open_from_inside` cumulative over the text segments in `window`.

    Each segment preserves the incoming quote state, toggles it or resets it to a fixed value. The state
    after a segment is therefore the last reset value (or the initial state) with all later toggles applied.
    """
    outside = col("open_from_outside")
    inside = col("open_from_inside")
    flipped = col("flipped")
    last_reset = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    return (
        segments.withColumn(
            "flipped", count_if(outside & ~inside).over(window) % 2 == 1
        )
        .withColumns(
            {
                "open_from_outside": coalesce(last_reset, lit(False)) != flipped,
                "open_from_inside": coalesce(last_reset, lit(True)) != flipped,
            }
        )
        .drop("flipped")
    )
