"""Test helpers for comparing DataFrames with DuckDB or expected rows, and for overriding Spark settings."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that `df` contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"found {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


@contextmanager
def settings(spark, changed):
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row):
    non_float_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
