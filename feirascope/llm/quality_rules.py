"""Rule-based text quality: a table of thresholds, compiled into one projection of built-in functions.

The projection needs no shuffle, no second scan and no Python on the executors. Words are the runs
of characters other than ASCII white space. Lines are split at line feeds and count only if they
hold a word.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feirascope.llm.frames import let, sanitize_text

REPEAT_WINDOW = 5

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from have not or "
    "der die und den von zu das sich mit auf für des ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour par avec qui dans pas sur au "
    "el y los se las del por con no una para su es al lo"
).split()

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Numerator and denominator. A ratio over nothing is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A text of at least `from_words` words must have `measure` between `low` and `high`, both included."""

    measure: str
    low: float = 0
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self):
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join((*COUNTS, *RATIOS))}"
            )

    def is_broken(self, counts: Column) -> Column:
        return (counts["n_words"] >= self.from_words) & ~_compute_metric(
            counts, self.measure
        ).between(self.low, self.high)


PROSE_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("mean_word_length", low=2, high=15),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("letter_ratio", low=0.5),
    QualityRule("capital_ratio", high=0.5),
    # A few sentences may lack function words by chance.
    QualityRule("stop_word_ratio", low=0.05, from_words=50),
    QualityRule("repeat_word_ratio", high=0.2),
    QualityRule("dup_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3, from_words=50),
)


def assess_text(
    text: Column | str,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A struct of a text's `COUNTS`, its `RATIOS`, the measures of its `broken_rules` and whether it `passed`."""

    def verdict(counts: Column) -> Column:
        names = [when(rule.is_broken(counts), rule.measure) for rule in rules]
        broken = array_compact(array(*names).cast("array<string>"))
        measures = [
            _compute_metric(counts, name).alias(name) for name in (*COUNTS, *RATIOS)
        ]
        return struct(
            *measures, broken.alias("broken_rules"), (size(broken) == 0).alias("passed")
        )

    return let(
        let(sanitize_text(text), lambda whole: _compute_text_counts(whole, stop_words)),
        verdict,
    )


def assess_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """`doc_id` and the fields of `assess`, for every row.

    A null or empty text has all measures 0. A measure that ties with its threshold passes. Texts
    of any length are measured whole, in time close to linear. Each row is judged alone, so
    repeated rows and null ids pass through, other columns are ignored and no rows give no rows.
    """
    return docs.select(
        "doc_id", assess_text("text", rules, stop_words).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, with all their columns."""
    return docs.filter(assess_text("text", rules, stop_words)["passed"])


def _compute_metric(counts: Column, name: str) -> Column:
    if name in COUNTS:
        return counts[name]
    part, whole = RATIOS[name]
    return counts[part] / greatest(counts[whole], lit(1))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def characters(kind: str) -> Column:
        return length(regexp_replace(text, f"[^{kind}]+", ""))

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": characters("#*$%&|<>"),
            "n_letters": characters(r"\p{L}"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z"))
            ),
        }
        return struct(*[counts[name].cast("long").alias(name) for name in COUNTS])

    all_words = array_remove(split(text, r"\s+"), "")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: count(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of `REPEAT_WINDOW` words that the text holds more than once.

    Windows are compared by a 64-bit hash. Sorting brings equal ones together, and is skipped for
    the usual text, in which all differ.
    """

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return (get(ordered, i - 1)["hash"] == window["hash"]) | (
                get(ordered, i + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        # A window adds its words up to where the next one starts. `least` skips the null after the last.
        spans = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(spans, lit(0), lambda total, span: total + span)

    def count(hashes: Column) -> Column:
        ordered = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_differ = size(array_distinct(hashes)) == size(hashes)
        return when(all_differ, 0).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    positions = sequence(lit(0), size(words) - REPEAT_WINDOW)
    windows = transform(
        positions,
        lambda i: xxhash64(*[words[i + step] for step in range(REPEAT_WINDOW)]),
    )
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(let(windows, count))
