"""Read tables from CSV files with headers. Malformed files are rejected, never partially loaded."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feirascope.functions.text import quote_identifier
from feirascope.sources import csv_multiline, filesystem
from feirascope.sources.csv_cells import MISSING_TOKENS, TOOL_TOKENS, cast_cell
from feirascope.sources.csv_text import EMPTY, TOO_MANY_FIELDS, split_into_fields
from feirascope.sources.schemas import TEXT, TIME, Table
from feirascope.sources.scratch import materialize


class BrokenCsvError(ValueError):
    """Raised when CSV files cannot be read without losing or misaligning data."""


def find_csv(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Find a table's CSV files in `folder`, trying `<name>.csv` before the bulk download pattern."""
    if table.download is None:
        return []
    return filesystem.glob(spark, folder, f"{table.name}.csv") or filesystem.glob(
        spark, folder, table.download
    )


def read_csv(spark: SparkSession, paths: list[str], table: Table) -> DataFrame:
    """Validate CSV files, cast columns by header name and materialize them as Parquet in shared storage.

    The text is scanned once, in parallel even for multiline records, and later scans benefit from pruning.
    Columns outside the schema remain strings. All files must have the same header. An empty file, an
    unclosed quote or a record with more fields than the header raises `BrokenCsvError` naming the file.
    """
    records = csv_multiline.read_records(spark, paths).withColumn(
        "fields", expr(split_into_fields("record"))
    )
    header = _resolve_header(records, spark.read.text(paths).inputFiles())
    cells = ", ".join(
        f"{_cast_with_null_tokens(f'get(fields, {i})', table.columns.get(name, TEXT))} AS {quote_identifier(name)}"
        for i, name in enumerate(header)
    )
    error_expr = (
        f"coalesce(flaw, IF(size(fields) > {len(header)}, '{TOO_MANY_FIELDS}', NULL))"
    )
    parsed = materialize(
        records.selectExpr(
            "file", "record_no", f"{error_expr} AS flaw", f"struct({cells}) AS cells"
        )
    )
    for malformed_row in (
        parsed.filter("flaw IS NOT NULL")
        .drop("cells")
        .orderBy("file", "record_no")
        .take(1)
    ):
        raise _broken_csv_error(*malformed_row)
    return parsed.filter("record_no > 0").select("cells.*")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Project `read_csv` output onto the declared schema and enforce the primary key, if any.

    In keyed tables, exact duplicates are dropped, and null keys or conflicting rows raise `BrokenCsvError`.
    """
    input_columns = set(df.columns)
    projected = df.selectExpr(
        *(
            name if name in input_columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )
    if table.key is None or not _find_invalid_keys(projected, table.key):
        return projected
    deduplicated = materialize(projected.distinct())
    for key, row_count in _find_invalid_keys(deduplicated, table.key):
        problem = (
            f"rows without {table.key}"
            if key is None
            else f"{row_count} different rows for {table.key} {key!r}"
        )
        raise BrokenCsvError(f"the CSV files of {table.name} hold {problem}")
    return deduplicated


def _find_invalid_keys(df: DataFrame, key: str) -> list:
    """Return the first null or duplicate key, if any, with its row count."""
    return (
        df.groupBy(key)
        .count()
        .filter(f"count > 1 OR {key} IS NULL")
        .orderBy(key)
        .take(1)
    )


def _resolve_header(records: DataFrame, files: list[str]) -> list[str]:
    """Validate the shared header and return its column names, replacing blanks and duplicates with `_c<index>`."""
    headers = {
        urlparse(row.file).path: row
        for row in records.filter("record_no = 0").collect()
    }
    for file in sorted(files):
        header = headers.get(urlparse(file).path)
        if header is None or header.flaw:
            raise _broken_csv_error(file, 0, header.flaw if header else EMPTY)
    distinct_headers = {tuple(row.fields) for row in headers.values()}
    if len(distinct_headers) != 1 or "\r" in "".join(names := distinct_headers.pop()):
        raise BrokenCsvError(
            f"the CSV files do not share one header line ending in LF or CRLF: {', '.join(files[:9])}"
        )
    lowercase_names = [name.lower() for name in names]
    return [
        name if name and lowercase_names.index(name.lower()) == i else f"_c{i}"
        for i, name in enumerate(names)
    ]


def _broken_csv_error(file: str, record_no: int, reason: str) -> BrokenCsvError:
    return BrokenCsvError(f"{file} is refused: {reason} at record {record_no}")


def _cast_with_null_tokens(cell: str, dtype: str) -> str:
    if dtype == TIME:
        # Unlike the nightly exports, these files may use any ISO 8601 timestamp format with a full date.
        return rf"IF({cell} RLIKE r'\A\d{{4}}-\d\d-\d\d', try_cast({cell} AS {TIME}), NULL)"
    return cast_cell(cell, dtype, MISSING_TOKENS + TOOL_TOKENS)
