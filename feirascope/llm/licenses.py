"""Detect each file's licence from its own text, falling back to the nearest licence file up the directory tree.

A notice can appear anywhere, so every sentence and paragraph is a candidate passage, as are headers
(consecutive paragraphs that all contain licence terms) and entire licence files. A notice may not be
delimited from the surrounding text, so every span of consecutive lines or sentences is also a candidate,
up to the length of the longest template. Multi-sentence spans are compared only with multi-sentence
templates; otherwise an unrelated "SA." after a notice would turn CC BY into CC BY-SA.

Passages and templates are sparse TF-IDF vectors, compared by cosine similarity through a join on term.
A term's weight is (1 + ln tf) x (1 + ln((1 + L) / (1 + df))), where df of the L licences contain it. Terms
that distinguish licences therefore count most, and a file's result is independent of other projects in the corpus.

Only built-in Spark functions are used, and only passages that could match are shuffled: upper bounds on
cosine similarity filter out ordinary prose during the scan, with no false negatives.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from feirascope.llm.frames import let, settle, text_hash, sanitize_text
from feirascope.llm.license_templates import TEMPLATES

# SPDX value for a licence that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?\z"
)
_PARAGRAPH_BREAK = r"\n[^\S\n]*+\n"
# Inside a comment, the line between two paragraphs still contains comment markers.
_COMMENT_BREAK = r"(?i)\n[^\p{L}\p{N}]*((dnl|rem|c)[^\S\n]*+)?\n"
_SENTENCE_BREAK = r"\n| (?<=[.!?] )"
_SEVERAL_SENTENCES = r"[.!?]\s[^\p{L}\p{N}.!?]*+\p{Lu}"
# Upper bound on a term's squared tf per occurrence: (1 + ln n)^2 / n peaks at n = 3.
_MASS_PER_OCCURRENCE = (1 + math.log(3)) ** 2 / 3


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.75,
    min_terms: int = 3,
) -> DataFrame:
    """Return the applicable `license` and its source for each (`doc_id`, `path`, `text`) row.

    A passage matches the template with the highest cosine similarity, provided it reaches `threshold` and
    they share at least `min_terms` terms. A file's `own_license` comes from the match that maximises
    similarity times shared terms, and `score` is that match's similarity. `inherited_license` comes from
    the licence file `inherited_from`, in the nearest enclosing directory that has one. An unrecognised
    licence file still overrides those higher up. `license` is `own_license`, else `inherited_license`,
    else null. Ties are broken by identifier, then by path, in ascending order.

    Paths are split on "/" and should start with the project name. Null or empty text matches nothing,
    and a null path inherits nothing. Duplicate rows and rows with null ids each produce one output row.
    Extra columns are ignored, and empty input produces empty output.
    """
    file_key = struct("doc_id", "path", text_hash()).alias("file")
    file_texts = files.select(file_key, sanitize_text().alias("text"))
    postings = _build_template_postings(files.sparkSession, templates)
    matches = settle(
        _find_best_matches(file_texts, postings, len(templates), threshold, min_terms)
    )

    is_license_file = col("file.path").rlike(_LICENSE_FILE).eqNullSafe(True)
    own_licenses = settle(
        file_texts.select("file")
        .join(matches, "file", "left")
        .select(
            "file.doc_id",
            "file.path",
            _parent_directory(col("file.path")).alias("directory"),
            is_license_file.alias("is_license_file"),
            coalesce("license", when(is_license_file, UNRECOGNISED)).alias(
                "own_license"
            ),
            "score",
        )
    )
    return own_licenses.join(
        _resolve_inherited_licenses(own_licenses), "directory", "left"
    ).select(
        "doc_id",
        "path",
        coalesce("own_license", "inherited_license").alias("license"),
        "own_license",
        "score",
        "inherited_license",
        "inherited_from",
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of consecutive letters or consecutive digits."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+|\p{N}+"), 0), lambda term: lower(term)
    )


def _term_frequencies(text: Column | str) -> Column:
    """Return an array of (term, tf) with sublinear tf scaling, by run-length encoding the sorted terms."""

    def run_length_encode(terms: Column) -> Column:
        def build_entry(ends: Column, end: Column, i: Column) -> Column:
            run_length = end - coalesce(get(ends, i - 1), lit(-1))
            return struct(terms[end].alias("term"), (1 + ln(run_length)).alias("tf"))

        run_ends = transform(
            terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i)
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda end, i: build_entry(ends, end, i)),
        )

    return let(sort_array(_tokenize(text)), run_length_encode)


def _build_template_postings(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of (term, idf, license, template, weight) rows, L2-normalised per template.

    `span` is the template's length in terms, and `several_sentences` flags templates with more than one sentence.
    """
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    entries = from_json(
        lit(json.dumps(records)), "array<struct<license: string, text: string>>"
    )
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * col("idf")
    return settle(
        spark.range(1)
        .coalesce(1)
        .select(posexplode(entries).alias("template", "entry"))
        .withColumn("span", size(_tokenize("entry.text")))
        .withColumn("several_sentences", col("entry.text").rlike(_SEVERAL_SENTENCES))
        .select(
            "template",
            "span",
            "several_sentences",
            "entry.license",
            inline(_term_frequencies("entry.text")),
        )
        .withColumn("idf", 1 + ln((1 + len(templates)) / (1 + doc_freq)))
        .withColumn(
            "weight",
            weight / sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
        )
        .drop("tf")
    )


def _select_prefilter_terms(postings: Sequence[Row], threshold: float) -> set[str]:
    """Select prefilter terms such that every match must contain at least one of them.

    Terms are added until each template's remaining norm is too small to reach the threshold. Long terms
    are selected first because they are rare in ordinary text, then short terms by descending weight.
    """
    prefilter_terms = set()
    remaining_sq_norm = defaultdict(lambda: 1.0)
    for posting in sorted(
        postings,
        key=lambda posting: (-max(len(posting.term), 4), -posting.weight, posting.term),
    ):
        if remaining_sq_norm[posting.template] >= threshold**2 - 1e-9:
            prefilter_terms.add(posting.term)
            remaining_sq_norm[posting.template] -= posting.weight**2
    return prefilter_terms


def _covers_template(
    text: Column,
    postings: Sequence[Row],
    vocabulary: Sequence[Column],
    threshold: float,
    min_terms: int,
) -> Column:
    """Check whether the text covers enough of any template's weight and terms for one of its passages to match.

    Weight alone would give many false positives: the German word "mit" accounts for most of the weight
    of a one-line MIT notice.
    """
    prefilter_terms = _select_prefilter_terms(postings, threshold)
    entries_by_template = defaultdict(list)
    templates_by_term = defaultdict(list)
    for posting in postings:
        entries_by_template[posting.template].append(
            {"term": posting.term, "mass": posting.weight**2}
        )
        if posting.term in prefilter_terms:
            templates_by_term[posting.term].append(posting.template)
    template_entries = [
        entries_by_template[template_id]
        for template_id in range(max(entries_by_template, default=-1) + 1)
    ]
    templates = from_json(
        lit(json.dumps(template_entries)),
        "array<array<struct<term: string, mass: double>>>",
    )
    inverted_index = from_json(
        lit(json.dumps(templates_by_term)), "map<string, array<int>>"
    )

    def covers_any_template(known_terms: Column) -> Column:
        def get_shared_entries(template: Column) -> Column:
            return F.filter(
                template, lambda entry: array_contains(known_terms, entry["term"])
            )

        def meets_thresholds(entries: Column) -> Column:
            sq_norm = aggregate(
                entries, lit(0.0), lambda acc, entry: acc + entry["mass"]
            )
            return (size(entries) >= min_terms) & (sq_norm >= threshold**2 - 1e-9)

        candidate_ids = array_distinct(
            flatten(
                array_compact(transform(known_terms, lambda term: inverted_index[term]))
            )
        )
        return exists(
            candidate_ids,
            lambda i: let(get_shared_entries(templates[i]), meets_thresholds),
        )

    return let(
        array_distinct(F.filter(_tokenize(text), lambda term: term.isin(vocabulary))),
        covers_any_template,
    )


def _vectorize_passage(
    text: Column | str, vocabulary: Sequence[Column], threshold: float, min_terms: int
) -> Column:
    """Return a passage's `known` terms and the summed squared tf of all other terms, or null if it cannot match."""

    def sum_squared_tf(terms: Column) -> Column:
        return aggregate(
            terms, lit(0.0), lambda acc, entry: acc + entry["tf"] * entry["tf"]
        )

    def vectorize(terms: Column) -> Column:
        def build_if_candidate(known_terms: Column) -> Column:
            # Out-of-vocabulary terms have the highest idf, so cosine similarity is at most
            # the square root of the known terms' share of the squared tf.
            is_candidate = (size(known_terms) >= min_terms) & (
                sum_squared_tf(known_terms)
                >= (threshold**2 - 1e-9) * sum_squared_tf(terms)
            )
            return when(
                is_candidate,
                struct(
                    known_terms.alias("known"),
                    (sum_squared_tf(terms) - sum_squared_tf(known_terms)).alias(
                        "unknown_mass"
                    ),
                ),
            )

        return let(
            F.filter(terms, lambda entry: entry["term"].isin(vocabulary)),
            build_if_candidate,
        )

    return let(_term_frequencies(text), vectorize)


def _stretches(lines: Column, longest: int) -> Column:
    """Split lines into overlapping chunks so that no single row holds all the spans of a long file.

    Every line has at least one term, so a span that starts in a chunk's first `longest` lines also ends in that chunk.
    """
    starts = sequence(lit(1), greatest(size(lines), lit(1)), lit(longest))
    return transform(starts, lambda start: F.slice(lines, start, 2 * longest))


def _multiline_passages(
    chunk: Column, longest: int, unknown_idf: float, threshold: float
) -> Column:
    """Return the text of each span of two or more lines in a chunk that has at most `longest` terms and could match."""

    def compute_prefix_sums(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0.0)),
            lambda sums, value: array_append(sums, element_at(sums, -1) + value),
        )

    def extract_spans_from(lines: Column, start: Column) -> Column:
        def sum_range(field: str, end: Column) -> Column:
            return lines[field][end + 1] - lines[field][start]

        def slice_range(field: str, end: Column) -> Column:
            return F.slice(lines[field], start + 1, end - start + 1)

        def could_match(end: Column) -> Column:
            # Bound the squared norm from above for known terms and from below for the rest, so no match is lost.
            known_sq_norm = sum_range("known_mass", end) * _MASS_PER_OCCURRENCE
            unknown_sq_norm = (
                size(array_distinct(flatten(slice_range("unknown", end))))
                * unknown_idf**2
            )
            is_valid_span = (
                (end > start)
                & (sum_range("terms", end) <= longest)
                & (sum_range("cued", end) > 0)
            )
            return is_valid_span & (
                known_sq_norm
                >= (threshold**2 - 1e-9) * (known_sq_norm + unknown_sq_norm)
            )

        ends = sequence(start, least(start + longest, size(chunk)) - 1)
        return transform(
            F.filter(ends, could_match),
            lambda end: array_join(slice_range("text", end), " "),
        )

    prefix_sums = (
        compute_prefix_sums(chunk[field].cast("array<double>")).alias(field)
        for field in ("terms", "cued", "known_mass")
    )
    line_features = struct(
        chunk["text"].alias("text"), chunk["unknown"].alias("unknown"), *prefix_sums
    )
    starts = sequence(lit(0), least(size(chunk), lit(longest)) - 1)
    return let(
        line_features,
        lambda lines: flatten(
            transform(starts, lambda start: extract_spans_from(lines, start))
        ),
    )


def _extract_candidate_passages(
    file_texts: DataFrame,
    postings: Sequence[Row],
    vocabulary: Sequence[Column],
    unknown_idf: float,
    threshold: float,
    min_terms: int,
) -> DataFrame:
    """Return each file's candidate passages with their `text`, a `joins_sentences` flag and a `passage` hash."""
    prefilter_terms = [
        lit(term) for term in sorted(_select_prefilter_terms(postings, threshold))
    ]
    max_template_length = max((posting.span for posting in postings), default=1)
    # Spark map lookups are linear scans, so put the most common terms first.
    sq_idf_by_term = {
        posting.term: posting.idf**2
        for posting in sorted(postings, key=lambda posting: posting.idf)
    }
    sq_idf_map = from_json(lit(json.dumps(sq_idf_by_term)), "map<string, double>")

    def has_prefilter_term(text: Column) -> Column:
        return exists(_tokenize(text), lambda term: term.isin(prefilter_terms))

    def extract_line_features(line: Column) -> Column:
        def build_struct(terms: Column) -> Column:
            known_terms = F.filter(terms, lambda term: term.isin(vocabulary))
            return struct(
                line.alias("text"),
                size(terms).alias("terms"),
                exists(terms, lambda term: term.isin(prefilter_terms)).alias("cued"),
                aggregate(
                    known_terms, lit(0.0), lambda acc, term: acc + sq_idf_map[term]
                ).alias("known_mass"),
                F.filter(terms, lambda term: ~term.isin(vocabulary)).alias("unknown"),
            )

        return let(_tokenize(line), build_struct)

    def extract_paragraph_passages(paragraph: Column) -> Column:
        """Return the sentences containing a prefilter term, then the paragraph, or an empty array if there are none."""
        sentences = F.filter(split(paragraph, _SENTENCE_BREAK), has_prefilter_term)
        return let(
            sentences,
            lambda hits: when(size(hits) > 0, array_append(hits, paragraph)).otherwise(
                hits
            ),
        )

    def with_headers(paragraphs: Column) -> Column:
        headers_text = array_join(
            transform(paragraphs, lambda parts: try_element_at(parts, lit(-1))),
            " ",
            "\n\n",
        )
        return array_union(
            flatten(paragraphs),
            transform(split(headers_text, "\n\n"), lambda header: trim(header)),
        )

    # Treat a comment block both as a single paragraph and as the separate paragraphs within it.
    splits = array_distinct(
        array(split("text", _PARAGRAPH_BREAK), split("text", _COMMENT_BREAK))
    )
    passages_per_split = transform(
        splits,
        lambda paragraphs: let(
            transform(paragraphs, extract_paragraph_passages), with_headers
        ),
    )
    distinct_passages = array_distinct(flatten(passages_per_split))
    license_file_text = when(col("file.path").rlike(_LICENSE_FILE), col("text"))
    passages = F.filter(
        array_append(distinct_passages, license_file_text),
        lambda text: _vectorize_passage(
            text, vocabulary, threshold, min_terms
        ).isNotNull(),
    )
    lines = F.filter(
        transform(split("text", _SENTENCE_BREAK), extract_line_features),
        lambda line: line["terms"] > 0,
    )
    chunks = let(
        lines, lambda line_features: _stretches(line_features, max_template_length)
    )
    chunk = col("stretch")
    is_candidate_chunk = _covers_template(
        array_join(chunk["text"], " "), postings, vocabulary, threshold, min_terms
    )
    spans = when(
        is_candidate_chunk,
        _multiline_passages(chunk, max_template_length, unknown_idf, threshold),
    ).otherwise(array())
    # Passages and chunks are zipped only to produce both in a single scan.
    return (
        file_texts.filter(
            _covers_template(col("text"), postings, vocabulary, threshold, min_terms)
        )
        .select(
            "file", inline(arrays_zip(passages.alias("text"), chunks.alias("stretch")))
        )
        .select("file", posexplode(concat(array("text"), spans)).alias("run", "text"))
        .filter(col("text").isNotNull())
        .select(
            "file",
            "text",
            ((col("run") > 0) & col("text").rlike(_SEVERAL_SENTENCES)).alias(
                "joins_sentences"
            ),
        )
        .withColumn(
            "passage", unhex(md5(concat(col("joins_sentences").cast("string"), "text")))
        )
    )


def _find_best_matches(
    file_texts: DataFrame,
    postings: DataFrame,
    num_licenses: int,
    threshold: float,
    min_terms: int,
) -> DataFrame:
    """Return (file, license, score) for each file with a match.

    Collected and broadcast data is bounded by the size of the templates. Notices are copied verbatim
    into many files, so passages are deduplicated before scoring.
    """
    posting_rows = postings.collect()
    vocabulary = [
        lit(term) for term in sorted({posting.term for posting in posting_rows})
    ]
    unknown_idf = 1 + math.log(1 + num_licenses)
    candidates = settle(
        _extract_candidate_passages(
            file_texts, posting_rows, vocabulary, unknown_idf, threshold, min_terms
        )
    )
    weight = col("tf") * col("idf")
    known_sq_norm = F.sum(weight**2).over(Window.partitionBy("passage"))
    scored = (
        candidates.drop("file")
        .distinct()
        .withColumn(
            "vector", _vectorize_passage("text", vocabulary, threshold, min_terms)
        )
        .select(
            "passage", "joins_sentences", "vector.unknown_mass", inline("vector.known")
        )
        .join(broadcast(postings.select("term", "idf").distinct()), "term")
        .withColumn(
            "share", weight / sqrt(known_sq_norm + col("unknown_mass") * unknown_idf**2)
        )
        .join(broadcast(postings.drop("idf")), "term")
        .filter(col("several_sentences") | ~col("joins_sentences"))
        .groupBy("passage", "license", "template")
        .agg(
            F.round(F.sum(col("share") * col("weight")), 9).alias("score"),
            count("*").alias("terms"),
        )
        .filter((col("score") >= threshold) & (col("terms") >= min_terms))
    )
    best_per_passage = scored.groupBy("passage").agg(
        expr("min(struct(-score, license, score, terms)) AS best")
    )
    best_file_match = expr(
        "min(struct(-best.score * best.terms, best.license, best.score)) AS best"
    )
    matched = candidates.select("file", "passage").join(
        settle(best_per_passage), "passage"
    )
    return (
        matched.groupBy("file")
        .agg(best_file_match)
        .select("file", "best.license", "best.score")
    )


def _parent_directory(path: Column) -> Column:
    """Return the normalised parent directory with a trailing slash: "a/b/" for "/a//b/c", or "" at the root."""
    return regexp_extract(regexp_replace(path, r"(?<![^/])\.?/", ""), r"(?s)^(.*/)", 1)


def _resolve_inherited_licenses(own_licenses: DataFrame) -> DataFrame:
    """Find the nearest licence file in or above each directory. Directories, not files, are joined to ancestors."""
    best_license_file = F.min(struct(-coalesce("score", lit(0)), "own_license", "path"))
    directory_licenses = (
        own_licenses.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_license_file.alias("by"))
    )
    ancestors_sql = (
        "transform(split(directory, '/'), (_, depth) -> "
        "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/')))"
    )
    return (
        own_licenses.select("directory")
        .distinct()
        .withColumn("ancestor", explode(expr(ancestors_sql)))
        .join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by("by", length("ancestor")).alias("nearest"))
        .selectExpr(
            "directory",
            "nearest.own_license AS inherited_license",
            "nearest.path AS inherited_from",
        )
    )
