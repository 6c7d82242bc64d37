"""Cast raw CSV cells to typed values. Cells that are invalid for their type become null."""

from collections.abc import Sequence

from feirascope.functions.text import sql_string
from feirascope.sources.schemas import INTEGER, MONEY, REAL, TEXT, TIME

# Tokens parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "null", "NULL", "None")
# Additional null tokens written by spreadsheets, C libraries and pandas. Treated as text in the nightly exports.
TOOL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "nan",
    "-nan",
    "-NaN",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts are more lenient than the export format, e.g. accepting `2018` as a timestamp or `1d` as a number.
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?\z"
_TYPE_PATTERNS = {
    TIME: r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z",
    INTEGER: r"\A[+-]?\d+(\.0*)?\z",
    MONEY: _NUMBER_PATTERN,
    REAL: _NUMBER_PATTERN,
}


def cast_cell(
    cell: str, data_type: str, null_tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Return a SQL expression that casts the string expression `cell` to `data_type`."""
    if data_type == TEXT:
        return (
            f"IF({cell} IN ({', '.join(map(sql_string, null_tokens))}), NULL, {cell})"
        )
    value = f"substring_index({cell}, '.', 1)" if data_type == INTEGER else cell
    return f"IF({cell} RLIKE {sql_string(_TYPE_PATTERNS[data_type])}, try_cast({value} AS {data_type}), NULL)"
