"""Parse RFC 4180 text into records and fields. Each function takes and returns a SQL expression.

A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
"""

from feirascope.functions.text import sql_string

# File validation statuses.
OK = "ok"
EMPTY = "empty"
UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"

# Possessive quantifiers never backtrack, so long comment fields match in linear time without growing the stack.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_UNTERMINATED_LINE_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def split_into_records(text: str) -> str:
    """Split a file's text into non-blank records. Text without quotes, the common case, is split on newlines."""
    lines = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    records = f"regexp_extract_all({text}, {sql_string(_RECORD_PATTERN)})"
    return f"""array_remove(IF(contains({text}, '"'), {records}, {lines}), '')"""


def split_into_fields(record: str) -> str:
    """Split a record into fields and unquote them."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), {sql_string(f',({_FIELD_PATTERN})')})"
    unquoted = (
        """IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""IF(contains({record}, '"'), transform({raw_fields}, f -> {unquoted}), split({record}, ','))"""


def leaves_quote_open(line: str, begins_in_quotes: bool = False) -> str:
    """Check whether a line ends inside a quoted field, meaning its record continues on the next line."""
    text = f"""concat('"', {line})""" if begins_in_quotes else line
    return f"""IF(contains({line}, '"'), {text} RLIKE {sql_string(_UNTERMINATED_LINE_PATTERN)}, {begins_in_quotes})"""
