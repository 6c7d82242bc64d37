"""Parse evidence sections from briefs that are stored only as text."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feirascope.functions.text import sql_string
from feirascope.operators.briefs import SECTION_TITLES

BRIEF_KEY = ("brief_id",)
EVIDENCE_SECTIONS = (
    "forecast",
    "categories",
    "payments",
    "satisfaction",
    "delivery",
    "states",
)

# Only forecast bullets with this suffix are predictions; the remaining one reports error metrics.
PREDICTION_SUFFIX = "orders"


def extract_section_bullets(text: str, section: str) -> str:
    """Return SQL that extracts a section's bullets from `text` as a non-null array, without the `- ` prefix.

    The section starts after the first line that exactly matches its title and ends at the first line
    that is neither a bullet nor a repeat of the title. Later occurrences of the section are ignored.
    """
    title = re.escape(SECTION_TITLES[section])
    # A literal prefix lets the regex engine skip ahead, which is several times faster.
    title_pattern = rf"{title}(?<![^\r\n]{title})(?![^\r\n])"
    section_pattern = (
        rf"{title_pattern}((?:(?:\r\n|\r|\n)(?:- [^\r\n]*+|{title_pattern}))*+)"
    )
    suffix = PREDICTION_SUFFIX if section == "forecast" else ""
    bullet_pattern = rf"[\r\n]- ([^\r\n]*{suffix})(?![^\r\n])"
    return f"regexp_extract_all(coalesce(regexp_extract({text}, {sql_string(section_pattern)}), ''), {sql_string(bullet_pattern)})"


def parse_brief_sections(
    briefs: DataFrame, key: Sequence[str] = BRIEF_KEY
) -> DataFrame:
    """Return one row per `bullet` of each evidence `section` in `brief_text`, with its 1-based `position`."""
    sections_sql = ", ".join(
        f"'{name}', {extract_section_bullets('brief_text', name)}"
        for name in EVIDENCE_SECTIONS
    )
    return (
        briefs.selectExpr(
            *key,
            f"stack({len(EVIDENCE_SECTIONS)}, {sections_sql}) AS (section, bullets)",
        )
        .selectExpr(*key, "section", "posexplode(bullets) AS (position, bullet)")
        .selectExpr(*key, "section", "position + 1 AS position", "bullet")
    )
