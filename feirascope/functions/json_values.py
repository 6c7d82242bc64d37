"""Strict parsing of JSON with an unknown schema. Each function takes and returns SQL expressions."""

from feirascope.functions.text import sql_string

_NUMBER_PATTERN = "[-0-9][-+.0-9eE]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++)*+)({_NUMBER_PATTERN})'
# Two Unicode noncharacters, which are reserved for internal use.
_NUMBER_SENTINEL = "\ufdd0\ufdef"


def parse_with_end_marker(text: str) -> str:
    """Parse `text` into the variant array `[<text>, <marker>]` for `extract_valid_json` to validate.

    Spark's parser stops after the first JSON value and ignores trailing content. The marker, a hash
    of the text, is parsed as the second element only if the text is exactly one JSON value.
    """
    return f"try_cast(try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']')) AS ARRAY<VARIANT>)"


def extract_valid_json(parsed: str, text: str) -> str:
    """Return the value of `text` as a variant, or null unless the entire text is valid JSON."""
    return f"IF(size({parsed}) = 2 AND try_cast(get({parsed}, 1) AS BIGINT) = xxhash64({text}), {parsed}[0], NULL)"


def extract_json_string(variant: str, path: str) -> str:
    """Return the variant field at `path` if it is a JSON string, otherwise null."""
    field = f"try_variant_get({variant}, '{path}')"
    return f"IF(schema_of_variant({field}) = 'STRING', CAST({field} AS STRING), NULL)"


def extract_raw_json(text: str, path: str) -> str:
    """Extract the value at `path` as compact JSON, preserving key order and number formatting.

    `text` must hold valid JSON, and `path` is a SQL expression. A variant would reorder object keys and
    `get_json_object` would reformat numbers, so numbers pass through the latter as sentinel-prefixed strings.
    """
    quoted = f"""regexp_replace({text}, {sql_string(_NEXT_NUMBER_PATTERN)}, '$1"{_NUMBER_SENTINEL}$2"')"""
    return f"""regexp_replace(get_json_object({quoted}, {path}), '"?{_NUMBER_SENTINEL}({_NUMBER_PATTERN})"?', '$1')"""
