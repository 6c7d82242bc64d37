"""SQL quoting helpers, and text normalization functions that take and return SQL expressions."""

import unicodedata

# Unicode whitespace: six control characters plus all separators (category Z).
_WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c)[0] == "Z"
)
# Captures the content between optional opening and closing fences. Anchored, so it is tried at one position only.
_CODE_FENCE_PATTERN = r"(?s)\A(?:```(?:json)?)?+(.*+(?<!```)|.*(?=```)|.*)"

# Maps each precomposed Latin letter to its unaccented base letter.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x2130))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.isalpha()
}


def sql_string(text: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(column: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes ASCII spaces."""
    return f"btrim({text}, {sql_string(_WHITE_SPACE)})"


def strip_code_fence(text: str) -> str:
    """Strip the Markdown code fence that LLMs often wrap around JSON."""
    return strip_whitespace(
        f"regexp_extract({strip_whitespace(text)}, {sql_string(_CODE_FENCE_PATTERN)})"
    )


def fold_case_and_accents(text: str) -> str:
    """Lowercase text and strip accents, both precomposed and decomposed."""
    accented = "".join(_ACCENT_MAP)
    unaccented = "".join(_ACCENT_MAP.values())
    return rf"regexp_replace(translate(lower(upper({text})), '{accented}', '{unaccented}'), r'\p{{M}}', '')"
